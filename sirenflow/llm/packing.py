"""Packing documents into sequences of bounded length, best fit first.

Documents are sorted by length over the cluster, and sequences with room left
(gaps) by their room. A sweep over both gives every gap, the tightest first,
the longest document that still fits; documents and gaps of equal size are
told apart by their rank. Then the gaps shrink and the next sweep begins. Where
no gap is left for the remaining documents, new sequences open.

Lengths are whole numbers up to the capacity, so a sweep needs only how many
documents there are of each length and hands out ranges of ranks. Its cost
depends on the capacity, not on the number of documents; the documents
themselves are ranked, and take their places, in parallel.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenflow.llm.storage import batch_of, map_batches, stored
from sirenflow.llm.word_tokens import END_ID, text_encoder

CAPACITY = 4096
# Pieces leave a task in batches of about this many bytes.
BATCH_BYTES = 1 << 24

_PIECE = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("tokens", pa.binary())])


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Encode ``doc_id``, ``text`` and cut documents longer than ``capacity``.

    One row per piece: ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length`` and ``tokens``, its ids as little-endian 32-bit integers.
    Every document ends in ``end_id``; a null text is an empty one, so each
    document has a piece.
    """

    def pieces(batches):
        encode, end, width = text_encoder(vocabulary), end_id.to_bytes(4, "little"), 4 * capacity
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tokens = encode(text or "") + end
                for k, i in enumerate(range(0, len(tokens), width)):
                    part = tokens[i : i + width]
                    rows.append((doc_id, k, i // 4, len(part) // 4, part))
                    held += len(part)
                    if held >= BATCH_BYTES:
                        yield batch_of(_PIECE, *zip(*rows))
                        rows, held = [], 0
            if rows:
                yield batch_of(_PIECE, *zip(*rows))

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(rows, pieces, "doc_id long, piece int, start long, length long, tokens binary")


def _sweep(left: np.ndarray, taken: np.ndarray, gaps: dict[int, list], capacity: int, placed: list) -> dict[int, list]:
    """Give every gap one document, if any fits; return the gaps that remain."""
    fitting, remaining = [], {}
    for room in range(1, capacity + 1):
        if left[room]:
            fitting.append(room)
        for sequence, count in gaps.get(room, ()):
            while count and fitting:
                length = fitting[-1]
                n = min(count, int(left[length]))
                placed.append((int(taken[length]), sequence, capacity - room))
                taken[length] += n
                left[length] -= n
                if room > length:
                    remaining.setdefault(room - length, []).append((sequence, n))
                sequence, count = sequence + n, count - n
                if not left[length]:
                    fitting.pop()
    return remaining


def plan_places(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Places for documents ranked by ascending length.

    ``counts[n]`` documents have length ``n``. A row (rank, sequence, offset)
    says that documents from that rank on, up to the next row's, go to
    successive sequences from that one on, each at that offset.
    """
    left = counts.astype(np.int64)
    taken = np.cumsum(left) - left
    placed, opened = [], 0
    while tokens := int((left * np.arange(len(left))).sum()):
        new = -(-tokens // capacity)
        gaps, opened = {capacity: [(opened, new)]}, opened + new
        while gaps and left.any():
            gaps = _sweep(left, taken, gaps, capacity, placed)
    return np.array(sorted(placed), np.int64).reshape(-1, 3)


def pack(items: DataFrame, capacity: int = CAPACITY, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``items``.

    Rows of one sequence lie side by side from offset 0 and take at most
    ``capacity``. A length that is null, below 1 or above ``capacity`` has no
    place: both columns are null. Rows that repeat are packed one by one.
    Columns of ``items`` named like the two results are replaced.
    """
    fits = F.coalesce(F.col(length).between(1, capacity), F.lit(False))
    size = F.when(fits, F.col(length).cast("int")).otherwise(0).alias("_size")
    tie = F.xxhash64(*[c for c, t in items.dtypes if not t.startswith(("map", "variant"))])
    # Written once; only sizes and row numbers are sorted, and the places join the rows at the end.
    kept = [c for c in items.columns if c.lower() not in ("sequence_id", "offset")]
    sized = stored(items.select(*kept, size, tie.alias("_tie"), F.monotonically_increasing_id().alias("_item")), "sized")
    ranked = sized.select("_item", "_size", "_tie").repartitionByRange("_size", "_tie").sortWithinPartitions("_size", "_tie")
    ranked = stored(ranked.drop("_tie").withColumn("_row", F.monotonically_increasing_id()), "ranked-by-length")
    part = F.shiftright("_row", 33)
    # Rows are sorted by length, so this has one row per length and per partition at most.
    runs = np.array([tuple(r) for r in ranked.groupBy(part, "_size").count().collect()], np.int64).reshape(-1, 3)
    sizes = np.bincount(runs[:, 1], runs[:, 2], capacity + 1).astype(np.int64)
    parts = np.bincount(runs[:, 0], runs[:, 2]).astype(np.int64)
    before, unplaced = np.cumsum(parts) - parts, int(sizes[0])
    sizes[0] = 0
    places = plan_places(sizes, capacity)

    def place(batches):
        for batch in batches:
            row = batch.column(batch.schema.get_field_index("_row")).to_numpy(zero_copy_only=False)
            rank = before[row >> 33] + (row & (2**33 - 1)) - unplaced
            none = rank < 0
            at = np.maximum(np.searchsorted(places[:, 0], rank, "right") - 1, 0)
            found = places[at] if len(places) else np.zeros((len(rank), 3), np.int64)
            item = batch.column(batch.schema.get_field_index("_item"))
            sequence, offset = pa.array(found[:, 1] + rank - found[:, 0], mask=none), pa.array(found[:, 2], mask=none)
            yield pa.RecordBatch.from_arrays([item, sequence, offset], ["_item", "sequence_id", "offset"])

    found = map_batches(ranked, place, "_item long, sequence_id long, offset long")
    return sized.drop("_size", "_tie").join(found, "_item").drop("_item")
