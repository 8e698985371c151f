"""Byte-level BPE over texts of any length, by halves.

A text is encoded in halves, down to leaves that the ``tiktoken`` library
encodes at once. Two neighbours are joined by encoding a window around their
border anew. The window grows until both of its edges are places where a token
must end whatever lies beyond, so the tokens outside it can't change.
Decoding joins the bytes of tokens up the same kind of tree.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenflow.llm.storage import batch_of, map_batches

# How a text is split before merging: contractions, then runs of letters,
# numbers or other characters with a space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 512
FIRST_WINDOW = 16

# Under the pattern a new token begins at these places, whatever stands before
# and after: at white space after anything else, and at punctuation after a
# letter (for scripts that are written without spaces). Python counts the
# separators U+001C to U+001F as white space, the pattern doesn't.
_BORDER = re.compile(
    r"(?<=[\S\x1c-\x1f])(?=[^\S\x1c-\x1f])"
    r"|(?<=[A-Za-z\u0e01-\u0e30\u3041-\u3093\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3])(?=[!-/:-@\[-`{-~\u3001-\u3003\u3008-\u3011\uff01-\uff0f])"
)


class ByteEncoder:
    """Text -> ids by a file of merge ranks, and ids -> bytes."""

    def __init__(self, ranks_path: str, pattern: str = SPLIT_PATTERN, leaf_chars: int = LEAF_CHARS):
        import tiktoken

        with open(ranks_path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self._library = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._bytes = np.empty(max(ranks.values()) + 1, object)
        self._bytes[list(ranks.values())] = list(ranks)
        self._leaf = leaf_chars

    def encode(self, text: str) -> list[int]:
        if len(text) <= self._leaf:
            return self._library.encode_ordinary(text)
        half = len(text) // 2
        left, right = text[:half], text[half:]
        return self._join(left, self.encode(left), right, self.encode(right))

    def _join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        size, start, end = FIRST_WINDOW, None, None
        while start is None or end is None:
            if start is None:
                at = max(len(left) - size, 0)
                border = _BORDER.search(left, at)
                start = border.start() if border else 0 if at == 0 else None
            if end is None:
                border = _BORDER.search(right, 0, min(size, len(right)))
                end = border.start() if border else len(right) if size >= len(right) else None
            size *= 2
        whole = self._library.encode_ordinary
        kept = len(left_ids) - len(whole(left[start:]))
        return left_ids[:kept] + whole(left[start:] + right[:end]) + right_ids[len(whole(right[:end])) :]

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self._leaf:
            return b"".join(self._bytes[ids].tolist()) if ids else b""
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@lru_cache(maxsize=4)
def byte_encoder(ranks_path: str) -> ByteEncoder:
    """The encoder of a rank file, loaded once per worker process."""
    return ByteEncoder(ranks_path)


_IDS = pa.schema([("doc_id", pa.int64()), ("tokens", pa.binary())])


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``tokens`` (little-endian 32-bit ids) of every row.

    A null text is an empty one, with no ids. Other columns play no part.
    """

    def encoded(batches):
        encode = byte_encoder(ranks_path).encode
        for batch in batches:
            yield batch_of(_IDS, batch.column(0), [np.array(encode(t or ""), "<u4").tobytes() for t in batch.column(1).to_pylist()])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), encoded, "doc_id long, tokens binary")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``tokens`` stand for; null tokens stay null.

    A column of that name is replaced.
    """
    encoded = encoded.drop("decoded")

    def decoded(batches):
        decode = byte_encoder(ranks_path).decode
        for batch in batches:
            tokens = batch.column(batch.schema.get_field_index("tokens")).to_pylist()
            data = [None if t is None else decode(np.frombuffer(t, "<u4").tolist()) for t in tokens]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())], [*batch.schema.names, "decoded"])

    return map_batches(encoded, decoded, encoded.withColumn("decoded", F.lit(None).cast("binary")).schema)
