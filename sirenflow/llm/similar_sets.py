"""Links between similar shingle sets that share a bucket, and the groups they form.

Whatever puts documents into buckets, the work after it is the same. Every
document is compared with its bucket's first one, and links join documents to
components. Only buckets that still hold several components are compared in
full, on whole sets, in blocks of bounded size. A bucket too large for one block
is dealt anew by its documents' rarest shingles, since similar sets must share
one of these. So no link is lost, and pairs that an earlier link settles are not
written out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenflow.llm.components import connected_components
from sirenflow.llm.shingles import shingle_set
from sirenflow.llm.storage import batch_of, map_batches, stored

BLOCK_ROWS = 512
# A lookup of bucket numbers is broadcast up to this many rows of 24 bytes.
MOST_BROADCAST = 1 << 20
# Bits of one bitmap of Spark's bitmap functions, bits spent on an id, and the most bitmaps (4 KB each) broadcast.
_BITMAP_BITS, _ID_BITS, _MOST_BITMAPS = 1 << 15, 16, 1 << 12
_VOCABULARY_BLOCK = 4096

_SET = pa.schema([("doc_id", pa.int64()), ("shingles", pa.binary())])
_LINK = pa.schema([("a", pa.int64()), ("b", pa.int64())])
_USE = pa.schema([("doc_id", pa.int64()), ("shingle", pa.int64())])


def set_digest(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def likely_rows(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """All rows of ``docs`` whose doc_id is in ``ids``, and few others.

    Bitmaps of the hashed ids are broadcast, so rows are left out where they
    are read. A join that follows then shuffles few texts in vain.
    """
    bitmaps = min(ids.count() * _ID_BITS // _BITMAP_BITS + 1, _MOST_BITMAPS)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(bitmaps * _BITMAP_BITS))
    part, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    marks = ids.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return docs.join(F.broadcast(marks), part == F.col("part")).where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(docs.columns)


def _shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    def sets(batches):
        for batch in batches:
            yield batch_of(_SET, batch.column(0), [shingle_set(t, words).tobytes() for t in batch.column(1).to_pylist()])

    return map_batches(docs, sets, "doc_id long, shingles binary")


def _linked(shared, size_a, size_b, percent: int):
    return 100 * shared >= percent * (size_a + size_b - shared)


def _confirm(pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b, set_a, set_b) that are similar enough, without the sets."""

    def links(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                possible = _linked(min(len(x), len(y)), len(x), len(y), percent)
                keep.append(possible and bool(_linked(len(np.intersect1d(x, y, True)), len(x), len(y), percent)))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return map_batches(pairs.select("a", "b", "set_a", "set_b"), links, "a long, b long")


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles every two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, shingle, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(uses > 1) - 1
    common = uses[shingle] > 1
    owner, shingle = owner[common], number[shingle[common]]
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, _VOCABULARY_BLOCK):
        i, j = np.searchsorted(shingle, [first, first + _VOCABULARY_BLOCK])
        has = np.zeros((len(sets), _VOCABULARY_BLOCK), np.float32)
        has[owner[i:j], shingle[i:j] - first] = 1
        shared += has @ has.T
    return shared.astype(np.int64)


def _compare_blocks(members: DataFrame, percent: int) -> DataFrame:
    """Links between the components of each bucket, no more than join them.

    ``members`` has merged, bucket, size, doc_id, component and shingles; the
    first two tell groups apart. A bucket is cut into blocks, and every two blocks meet in a group of their own.
    """
    blocks = F.ceil(F.col("size") / BLOCK_ROWS)
    dealt = members.withColumn("n", blocks).withColumn("own", F.pmod(F.xxhash64("doc_id"), "n")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1))
    )
    dealt = dealt.select("merged", "bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "doc_id", "component", "shingles")

    def compare(group: pa.Table) -> pa.Table:
        ids, component = group["doc_id"].to_pylist(), group["component"].to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in group["shingles"]]
        sizes = np.array([len(s) for s in sets])
        similar = _linked(shared_counts(sets), sizes[:, None], sizes[None, :], percent)
        parent, links = {c: c for c in component.tolist()}, []

        def root(c):
            while parent[c] != c:
                c = parent[c]
            return c

        for i, j in zip(*np.nonzero(np.triu(similar & (component[:, None] != component[None, :]), 1))):
            x, y = root(component[i]), root(component[j])
            if x != y:
                parent[max(x, y)] = min(x, y)
                links.append((ids[i], ids[j]))
        return pa.Table.from_batches([batch_of(_LINK, *(zip(*links) if links else ([], [])))])

    return dealt.groupBy("merged", "bucket", "low", "high").applyInArrow(compare, "a long, b long")


def shared_buckets(entries: DataFrame) -> DataFrame:
    """The rows of ``entries`` (bucket, doc_id) whose bucket holds several documents, with its first one as ``leader`` and their number ``n``.

    Most shared buckets hold two documents, which their least and greatest id
    name; only for larger ones are the entries looked up again.
    """
    shared = entries.groupBy("bucket").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
    shared = stored(shared.where("leader < last"), "shared-buckets")
    pairs = shared.where("n = 2").select("bucket", F.explode(F.array("leader", "last")).alias("doc_id"), "leader", "n")
    larger = shared.where("n > 2").select("bucket", "leader", "n")
    # Entries are far more than their files' sizes tell, so they are never broadcast.
    larger = F.broadcast(larger) if larger.count() <= MOST_BROADCAST else larger.hint("shuffle_merge")
    return pairs.unionByName(entries.join(larger, "bucket"))


def _pair_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    set_a, set_b = (sets.select(F.col("doc_id").alias(s), F.col("shingles").alias(f"set_{s}")) for s in "ab")
    return _confirm(pairs.join(set_a, "a").join(set_b, "b"), percent)


def _leader_components(members: DataFrame, sets: DataFrame, percent: int, known: DataFrame | None = None) -> DataFrame:
    """Components by links to the leaders of buckets, on top of the ``known`` ones.

    A document first meets the leader that it shares most buckets with, then
    one leader of every component that it is not part of yet.
    """
    met = stored(members.where("doc_id <> leader").groupBy(F.col("leader").alias("a"), F.col("doc_id").alias("b")).agg(F.count("*").alias("n")), "leaders")
    links = _pair_links(met.groupBy("b").agg(F.max_by("a", F.struct("n", -F.col("a"))).alias("a")), sets, percent)
    components = connected_components(links if known is None else links.unionByName(known.toDF("a", "b")))
    of_a, of_b = (components.select(F.col("node").alias(s), F.col("component").alias(f"of_{s}")) for s in "ab")
    apart = met.join(of_a, "a", "left").join(of_b, "b", "left").withColumn("of_a", F.coalesce("of_a", "a"))
    apart = apart.where(F.col("of_a") != F.coalesce("of_b", "b")).groupBy("b", "of_a").agg(F.max_by("a", F.struct("n", -F.col("a"))).alias("a"))
    return connected_components(_pair_links(apart.select("a", "b"), sets, percent).unionByName(components.toDF("a", "b")))


def _open_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Members of buckets with several components: bucket, size, doc_id and component."""
    placed = members.join(components, members["doc_id"] == components["node"], "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    split = placed.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"), F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("same")
    )
    # Buckets that hold the same documents are compared once.
    split = split.where("low < high").groupBy("size", "same").agg(F.min("bucket").alias("bucket")).drop("same")
    return placed.join(split, "bucket")


def _merged(members: DataFrame) -> DataFrame:
    """``members`` of open buckets, with overlapping buckets merged where that moves fewer sets.

    A set is sent to as many blocks as its bucket has. Documents of many small
    buckets that overlap are cheaper to compare in one group.
    """
    first = members.groupBy("bucket").agg(F.min("doc_id").alias("first"))
    clusters = connected_components(members.join(first, "bucket").select("first", "doc_id")).withColumnRenamed("component", "cluster")
    placed = members.join(clusters, members["doc_id"] == clusters["node"])
    blocks = F.ceil(F.col("size") / BLOCK_ROWS)
    cost = placed.groupBy("cluster", "doc_id").agg(F.sum(blocks).alias("sent")).groupBy("cluster").agg(F.sum("sent").alias("sent"), F.count("*").alias("together"))
    cheap = cost.where(F.col("together") * F.ceil(F.col("together") / BLOCK_ROWS) <= F.col("sent")).select("cluster", "together")
    placed = placed.join(cheap, "cluster", "left")
    bucket = F.when(F.col("together").isNull(), F.col("bucket")).otherwise(F.col("cluster"))
    return placed.select(
        F.col("together").isNotNull().alias("merged"), bucket.alias("bucket"), F.coalesce("together", "size").alias("size"), "doc_id", F.col("component")
    ).distinct()


def _rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Rows (bucket, doc_id): the shingles of each set of which a similar set must share one.

    Sets of n shingles that are similar share ``percent`` of n at least, so
    they also meet among the rarest n less that many, plus one.
    """

    def uses(batches):
        for batch in batches:
            found = [np.frombuffer(s.as_buffer(), np.int64) for s in batch.column(1)]
            yield batch_of(_USE, np.repeat(batch.column(0).to_numpy(), [len(f) for f in found]), np.concatenate([*found, np.empty(0, np.int64)]))

    each = stored(map_batches(sets.select("doc_id", "shingles"), uses, "doc_id long, shingle long"), "shingle-uses")
    rarity = each.groupBy("shingle").agg(F.count("*").alias("n"))
    ranked = each.join(rarity, "shingle").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("found"))
    needed = F.expr(f"int(size(found) - ceil({percent} * size(found) / 100) + 1)")
    return ranked.select("doc_id", F.explode(F.slice("found", F.lit(1), needed)).alias("x")).where("x.n > 1").select(F.col("x.shingle").alias("bucket"), "doc_id")


def similar_components(docs: DataFrame, members: DataFrame, percent: int, words: int) -> DataFrame:
    """``node`` and ``component`` of documents linked to another one.

    ``members`` has bucket, doc_id and leader (see ``shared_buckets``). Every
    two documents of a bucket are linked if they share ``percent`` percent of
    the union of their ``words``-word shingles; only links that join something
    are looked for.
    """
    ids = stored(members.select("doc_id").distinct(), "bucket-documents")
    sets = stored(_shingle_sets(likely_rows(docs, ids).join(ids, "doc_id"), words), "shingle-sets")
    components = _leader_components(members, sets, percent)
    left = stored(_merged(stored(_open_members(members, components), "open-buckets")), "open-groups")
    is_large = ~F.col("merged") & (F.col("size") > BLOCK_ROWS)
    links = [_compare_blocks(left.where(~is_large).join(sets, "doc_id"), percent)]
    large = left.where(is_large).select("doc_id").distinct()
    if not large.isEmpty():
        rare = stored(shared_buckets(_rarest_shingles(sets.join(large, "doc_id"), percent)), "rare-shingles")
        components = _leader_components(rare, sets, percent, components)
        links.append(_compare_blocks(_merged(stored(_open_members(rare, components), "open-buckets")).join(sets, "doc_id"), percent))
    for found in links:
        components = components.toDF("a", "b").unionByName(found)
    return connected_components(components)


def grouped(sketches: DataFrame, classes: DataFrame, components: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``sketches``.

    ``classes`` names a first document (``first_id``) for each ``digest`` of a
    set; all documents with that set share its component.
    """
    firsts = classes.select("digest", "first_id").join(components, F.col("first_id") == F.col("node"), "left")
    firsts = firsts.select("digest", F.coalesce("component", "first_id").alias("component"))
    found = sketches.select("doc_id", "n_shingles", "digest").join(firsts, "digest", "left")
    component = F.when(F.col("doc_id").isNull(), None).otherwise(F.coalesce("component", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )
