"""Token files whose documents can be read one by one.

A file holds one zstandard frame per document (its ids as little-endian 32-bit
integers), then a skippable frame with the document ids, then a seek table in
the layout of zstandard's seekable format: per frame its compressed size, its
plain size and a checksum. Every frame and the table are followed by an empty
skippable frame. Any zstandard tool can unpack a file from end to end; a reader
that wants a few documents reads the end of the file and then their frames.

Spark's own line writer puts the files down, with the empty frame as its line
separator. So files appear only when their task has committed, on any file
system that Spark can write to, and a retried task leaves no second copy.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenflow.llm.storage import batch_of, map_batches
from sirenflow.sources.files import open_input
from sirenflow.llm.word_tokens import END_ID, text_encoder

EMPTY_FRAME = b"P*M\x18\0\0\0\0"
DIRECTORY_MAGIC, SEEK_MAGIC, SEEKABLE_MAGIC = 0x184D2A51, 0x184D2A5E, 0x8F92EAB1
CHECKSUMS = 0x80
# A null document id in a file's list of ids.
NO_ID = -(2**63)
# Neighbouring frames are read together up to this many bytes.
READ_BYTES = 8 << 20

_ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_LINE = pa.schema([("value", pa.binary())])
_DOCUMENT = pa.schema([("path", pa.string()), ("doc_id", pa.int64()), ("position", pa.int64()), ("start", pa.int64()), ("tokens", pa.binary())])


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _tail(ids: list[int], entries: list[tuple[int, int, int]]) -> bytes:
    directory = np.array(ids, "<i8").tobytes()
    seek = np.array(entries, _ENTRY).tobytes() + struct.pack("<IBI", len(entries), CHECKSUMS, SEEKABLE_MAGIC)
    return b"".join(struct.pack("<II", magic, len(x)) + x for magic, x in ((DIRECTORY_MAGIC, directory), (SEEK_MAGIC, seek)))


def write_token_shards(docs: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Encode ``doc_id``, ``text`` and write token files to the new ``folder``.

    Documents lie in ascending ``doc_id`` order, within a file and from file to
    file; null ids come first, repeated ids are ordered by their text's hash.
    A null text is an empty one. ``end_id`` closes every document. Other
    columns are ignored; without documents no file holds data.
    """

    def frames(batches):
        encode, pack = text_encoder(vocabulary), zstandard.ZstdCompressor().compress
        end, ids, entries = struct.pack("<I", end_id), [], []
        for batch in batches:
            lines = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tokens = encode(text or "") + end
                lines.append(pack(tokens))
                ids.append(NO_ID if doc_id is None else doc_id)
                entries.append((len(lines[-1]) + len(EMPTY_FRAME), len(tokens), _checksum(tokens)))
            yield batch_of(_LINE, lines)
        if ids:
            yield batch_of(_LINE, [_tail(ids, entries)])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("tie"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    lines = map_batches(ordered, frames, "value binary").select(F.col("value").cast("string"))
    lines.write.option("lineSep", EMPTY_FRAME.decode()).text(folder)


def _read_tail(file, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The document ids and the seek table of a token file."""
    footer = 9 + len(EMPTY_FRAME)
    n, flags, magic = struct.unpack("<IBI", file.read_at(9, size - footer))
    if magic != SEEKABLE_MAGIC or flags != CHECKSUMS:
        raise ValueError("not a token file, or one that was cut short")
    tail = file.read_at(8 + 8 * n + 8 + _ENTRY.itemsize * n, size - footer - 16 - (8 + _ENTRY.itemsize) * n)
    return np.frombuffer(tail, "<i8", n, 8), np.frombuffer(tail, _ENTRY, n, 16 + 8 * n)


def _read_frames(file, table: np.ndarray, wanted: np.ndarray):
    """Yield (position, ids) of the wanted frames, in order, after checking them."""
    unpack = zstandard.ZstdDecompressor().decompress
    ends = np.cumsum(table["packed"], dtype=np.int64)
    i = 0
    while i < len(wanted):
        begin = int(ends[wanted[i]]) - int(table["packed"][wanted[i]])
        j = i + 1
        while j < len(wanted) and wanted[j] == wanted[j - 1] + 1 and ends[wanted[j]] - begin <= READ_BYTES:
            j += 1
        block, at = file.read_at(int(ends[wanted[j - 1]]) - begin, begin), 0
        for k in wanted[i:j]:
            packed, plain, checksum = map(int, table[k])
            tokens = unpack(block[at : at + packed - len(EMPTY_FRAME)], max_output_size=plain)
            if _checksum(tokens) != checksum:
                raise ValueError(f"damaged frame {k}")
            at += packed
            yield int(k), tokens
        i = j


def read_token_shards(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Read documents back from token files.

    Gives ``doc_id``, ``start`` (the ids of all documents before it in the
    folder) and ``tokens`` (little-endian 32-bit integers). With ``doc_ids``,
    only the frames of those documents are read and unpacked. A damaged frame
    raises an error.
    """
    chosen = None if doc_ids is None else np.array(sorted(set(doc_ids)), np.int64)

    def documents(batches):
        for path, size in ((p, n) for b in batches for p, n in zip(b.column(0).to_pylist(), b.column(1).to_pylist())):
            with open_input(path) as file:
                ids, table = _read_tail(file, size)
                counts = table["plain"].astype(np.int64) // 4
                starts = np.cumsum(counts) - counts
                wanted = np.arange(len(ids)) if chosen is None else np.flatnonzero(np.isin(ids, chosen))
                rows, held = [], 0
                for k, tokens in _read_frames(file, table, wanted):
                    rows.append((path, None if ids[k] == NO_ID else int(ids[k]), k, int(starts[k]), tokens))
                    held += len(tokens)
                    if held >= READ_BYTES:
                        yield batch_of(_DOCUMENT, *zip(*rows))
                        rows, held = [], 0
                if rows:
                    yield batch_of(_DOCUMENT, *zip(*rows))

    def totals(batches):
        for batch in batches:
            counts = []
            for path, size in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with open_input(path) as file:
                    counts.append(int(_read_tail(file, size)[1]["plain"].sum(dtype=np.int64)) // 4)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["path", "count"])

    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "length")
    # One row per file, so the running total and the broadcast stay small.
    part = F.regexp_extract("path", r"part-(\d+)", 1).cast("long")
    before = F.sum("count").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1))
    offsets = map_batches(files, totals, "path string, count long").select("path", F.coalesce(before, F.lit(0)).alias("before"))
    read = map_batches(files, documents, "path string, doc_id long, position long, start long, tokens binary")
    return read.join(F.broadcast(offsets), "path").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "tokens")
