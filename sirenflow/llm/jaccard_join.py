"""An exact join of documents whose word n-grams overlap, by parts of the universe.

All possible shingles are cut into segments, so every document's set falls into
as many subsets. Two similar sets differ in few shingles. With more segments
than that, some subsets must be equal, and documents that share one become
candidates (the pigeonhole principle). A segment counts twice if documents are
also listed under each of its subsets with one shingle deleted: then sets that
differ there by one shingle meet as well. Candidates are verified on whole sets,
so the result has every link and no other.

Documents are dealt into bands by the size of their sets, since similar sets
have similar sizes: a set meets those of its own band and of the one before. How
many segments a band has, how many of these list deletions, and how many equal
subsets are asked for is chosen by what keys and chance candidates cost.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sirenflow.llm.shingles import shingle_set
from sirenflow.llm.similar_sets import grouped, set_digest, shared_buckets, similar_components
from sirenflow.llm.storage import batch_of, map_batches, stored

LEAST_PERCENT = 80
SHINGLE_WORDS = 5
# A chance candidate costs as much as this many keys.
CANDIDATE_COST = 20
# How many units a band may ask for beyond the first one.
SPARE = (0, 1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 128, 256, 512)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Band:
    """Sets of ``low`` to ``high`` shingles, as the smaller ones of similar pairs."""

    low: int
    high: int
    # The size of their largest partners.
    partner: int
    # The most shingles in which such a pair differs.
    differs: int
    segments: int = 0
    # How many of the segments also list one-deletion subsets.
    deletions: int = 0
    # Similar sets have more than SPARE[spare] units of keys in common.
    spare: int = 0


def size_bands(largest: int, percent: int) -> list[Band]:
    """Bands up to ``largest``: the larger set of a pair is in the same band or the next."""
    bands, low = [], 1
    while low <= largest:
        high = 10000 * low // percent**2
        partner = 100 * high // percent
        bands.append(Band(low, high, partner, (high + partner) * (100 - percent) // (100 + percent)))
        low = high + 1
    return bands


def allocate(band: Band, n_sets: int) -> Band:
    """Choose the segments of a band with ``n_sets`` sets by their expected cost.

    A plain segment is worth one unit, one with deletions two; together they
    need a unit more than the sets may differ by, and one for each spare one.
    Chance candidates come from segments in which sets have an empty subset:
    they count for sets with more of these than can be spared.
    """
    if not band.differs:
        return band  # only equal sets are similar
    choices = []
    for spare, more in enumerate(SPARE):
        units = band.differs + 1 + more
        for deletions in {*range(0, units // 2, 1 + units // 100), units // 2}:
            segments = units - deletions
            size = band.low / segments
            if size < 2 and deletions < units // 2:
                continue
            plain, deleted = math.exp(-size), (1 + size) * math.exp(-size)
            rare = (segments - deletions) * plain + 2 * deletions * deleted
            # Greatest chance of more than that many rare events (Chernoff's bound).
            too_many = math.exp(more + 1 - rare + (more + 1) * math.log(rare / (more + 1))) if more + 1 > rare else 1.0
            chance = n_sets * ((segments - deletions) * plain**2 + deletions * deleted**2) * too_many
            choices.append((segments + deletions * size + CANDIDATE_COST * chance, spare, deletions, segments))
    _, spare, deletions, segments = min(choices)
    return replace(band, segments=segments, deletions=deletions, spare=spare)


def segment_keys(shingles: np.ndarray, number: int, band: Band) -> np.ndarray:
    """The keys of a sorted shingle set in the band of that number.

    The lowest bits of a key tell if its segment lists deletions, if the band's
    number is odd, and what its band can spare.
    """
    edges = np.arange(1, band.segments, dtype=np.uint64) * np.uint64((2**64 - 1) // band.segments)
    cuts = np.concatenate([[0], np.searchsorted(shingles, edges), [len(shingles)]])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
    subsets = sums[cuts[1:]] - sums[cuts[:-1]]
    segment = np.arange(band.segments)
    within = cuts[band.deletions]
    if within:
        of = np.repeat(segment[: band.deletions], np.diff(cuts[: band.deletions + 1]))
        subsets, segment = np.concatenate([subsets, subsets[of] - shingles[:within]]), np.concatenate([segment, of])
    keys = subsets * _ODD + (segment.astype(np.uint64) + np.uint64(number << 40)) * _MIX
    keys ^= keys >> np.uint64(32)
    keys *= _MIX
    keys ^= keys >> np.uint64(29)
    marks = (segment < band.deletions) + 2 * (number % 2) + 4 * band.spare
    return ((keys & np.uint64(2**64 - 64)) | marks.astype(np.uint64)).view(np.int64)


def set_keys(shingles: np.ndarray, bands: list[Band]) -> np.ndarray:
    """All keys of a set: in its own band and, if partners can be that small, in the one before."""
    own = bisect_right([b.low for b in bands], len(shingles)) - 1
    near = [own] if own == 0 or len(shingles) > bands[own - 1].partner else [own - 1, own]
    found = [segment_keys(shingles, k, bands[k]) for k in near if bands[k].differs]
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.int64)


_SIZE = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary())])
_KEYS = pa.schema([("doc_id", pa.int64()), ("digest", pa.binary()), ("keys", pa.list_(pa.int64()))])


def _set_sizes(docs: DataFrame, words: int) -> DataFrame:
    def sizes(batches):
        for batch in batches:
            sets = [shingle_set(t, words) for t in batch.column(1).to_pylist()]
            yield batch_of(_SIZE, batch.column(0), [len(s) for s in sets], [set_digest(s) for s in sets])

    return map_batches(docs, sizes, "doc_id long, n_shingles long, digest binary")


def _keyed_sets(docs: DataFrame, words: int, bands: list[Band]) -> DataFrame:
    def keyed(batches):
        for batch in batches:
            sets = [shingle_set(t, words) for t in batch.column(1).to_pylist()]
            keys = [set_keys(s, bands) if len(s) else np.empty(0, np.int64) for s in sets]
            lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, keys)]).astype(np.int32), pa.array(np.concatenate([*keys, np.empty(0, np.int64)])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(set_digest, sets), pa.binary()), lists], schema=_KEYS)

    return map_batches(docs, keyed, "doc_id long, digest binary, keys array<long>")


def _cheapest(members: DataFrame) -> DataFrame:
    """Members of buckets, less the largest buckets that each document can spare.

    In each band a document leaves out as many units as the band spares, in an
    order that is the same for all. Similar documents share more units than
    that, so the smallest bucket that they share is left out by neither.
    """
    spare = F.element_at(F.array(*map(F.lit, SPARE)), F.expr("int((bucket & 63) >> 2) + 1"))
    order = Window.partitionBy("doc_id", F.expr("bucket & 2")).orderBy(F.desc("n"), "bucket")
    units = F.sum(F.expr("1 + (bucket & 1)")).over(order)
    return members.withColumn("units", units).where(F.col("units") > spare).select("bucket", "doc_id")


def jaccard_components(docs: DataFrame, percent: int = LEAST_PERCENT, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    Two documents are linked if their sets of ``words``-word shingles share at
    least ``percent`` percent of their union; ``component_id`` is the least id
    reachable by links. A text with fewer words is one shingle; a null, empty or
    blank one has none and is linked with nothing. A row with a null id has a
    null component. Rows that repeat an id are one document with the links of
    all their texts. Other columns play no part.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sizes = stored(_set_sizes(docs, words), "set-sizes")
    largest = sizes.agg(F.max("n_shingles")).first()[0] or 0
    bands = size_bands(largest, percent)
    lows = F.array(*[F.lit(b.low).cast("long") for b in bands]) if bands else F.array()
    band = F.size(F.filter(lows, lambda low: low <= F.col("n_shingles")))
    counts = {r.band: r["count"] for r in sizes.groupBy(band.alias("band")).count().collect()}
    # Sets of the next band look for partners here too.
    bands = [allocate(b, counts.get(k, 0) + counts.get(k + 1, 0)) for k, b in enumerate(bands, 1)]

    keyed = _keyed_sets(docs.where("doc_id is not null"), words, bands).where("size(keys) > 0")
    classes = stored(keyed.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.min_by("keys", "doc_id").alias("keys")), "keyed-sets")
    shared = stored(shared_buckets(classes.select(F.explode("keys").alias("bucket"), F.col("first_id").alias("doc_id"))), "shared-keys")
    members = stored(shared_buckets(_cheapest(shared)), "candidates")
    firsts = sizes.where("doc_id is not null and n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    return grouped(sizes, firsts, similar_components(docs, members, percent, words)).drop("kept")
