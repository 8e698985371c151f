"""Approximate nearest neighbours by inner product, over balanced posting lists.

Vectors are kept in lists around centroids; a vector near the border of several
lists is in all of them. A graph over the centroids, held in memory, finds the
lists of a vector or a query, and a query visits those whose centroid is not
much farther than its nearest one. How much is measured: a sample of queries is
compared with all vectors, and has to find nearly all true neighbours. Long lists are cut into parts, so that no
task holds more than a part and a block of queries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenflow.llm.storage import batch_of, map_batches, stored

# Rows from which the centroids are learned, and rows meant for one list.
SAMPLE_ROWS = 20_000
LIST_ROWS = 4_000
MOST_LISTS = 4_096
# Vectors go to up to MOST_COPIES lists within COPY_RATIO of the nearest
# centroid's distance; queries visit all lists within VISIT_RATIO of it, or
# within more if PROBES queries find less than LEAST_RECALL of their neighbours.
COPY_RATIO, MOST_COPIES = 1.02, 2
VISIT_RATIO = 1.12
PROBES, LEAST_RECALL = 200, 0.95
GRAPH_DEGREE = 16
PART_ROWS, BLOCK_QUERIES = 8_192, 1_024


def balanced_centroids(x: np.ndarray, rows: int, most: int = MOST_LISTS, seed: int = 0) -> np.ndarray:
    """Means of clusters of at most ``rows`` vectors, by halving the larger ones."""
    rng, open_, done = np.random.default_rng(seed), [np.arange(len(x))], []
    while open_:
        own = open_.pop(0)
        halves = []
        if len(own) > rows and len(open_) + len(done) + 2 <= most:
            pair = x[rng.choice(own, 2, replace=False)]
            for _ in range(8):
                side = ((x[own] - pair[0]) ** 2).sum(1) > ((x[own] - pair[1]) ** 2).sum(1)
                if side.all() or not side.any():
                    break
                pair = np.stack([x[own[~side]].mean(0), x[own[side]].mean(0)])
            else:
                halves = [own[~side], own[side]]
        if halves:
            open_ += halves
        else:
            done.append(own)
    return np.array([x[own].mean(0) for own in done])


class CentroidGraph:
    """Centroids tied to their nearest ones, searched from node to node."""

    def __init__(self, centroids: np.ndarray, degree: int = GRAPH_DEGREE):
        self.centroids = centroids
        near = np.argsort(self.distances(centroids, np.arange(len(centroids))), axis=1)[:, : degree + 1]
        self.linked = np.zeros((len(centroids), len(centroids)), bool)
        self.linked[np.arange(len(centroids))[:, None], near] = True
        # Each node is also tied to the next, so every node can be reached.
        self.linked[np.arange(len(centroids)), (np.arange(len(centroids)) + 1) % len(centroids)] = True
        self.linked |= self.linked.T

    def distances(self, x: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        c = self.centroids[nodes]
        return np.sqrt(np.maximum((x**2).sum(1)[:, None] + (c**2).sum(1)[None, :] - 2 * x @ c.T, 0))

    def search(self, x: np.ndarray, ratio: float) -> np.ndarray:
        """Distances to the centroids that were reached, infinite for the others.

        Starting from one node, the neighbours of every node within ``ratio``
        times the least distance so far are reached, until none is new.
        """
        found = np.full((len(x), len(self.centroids)), np.inf)
        if not len(x):
            return found
        if np.isinf(ratio):
            return self.distances(x, np.arange(len(self.centroids)))
        found[:, :1] = self.distances(x, np.array([0]))
        opened = np.zeros(found.shape, bool)
        while True:
            to_open = (found <= ratio * found.min(axis=1, keepdims=True)) & ~opened
            if not to_open.any():
                return found
            opened |= to_open
            for node in np.flatnonzero(to_open.any(axis=0)):
                rows, around = np.flatnonzero(to_open[:, node]), np.flatnonzero(self.linked[node])
                rows = rows[np.isinf(found[np.ix_(rows, around)]).any(axis=1)]
                if len(rows):
                    found[np.ix_(rows, around)] = self.distances(x[rows], around)


def _lift(x: np.ndarray, longest: float) -> np.ndarray:
    """One more coordinate gives all vectors the same length, so near means a large inner product."""
    rest = np.sqrt(np.maximum(longest**2 - (x**2).sum(1), 0))
    return np.hstack([x, rest[:, None]])


def _aim(q: np.ndarray, longest: float) -> np.ndarray:
    """Queries at the length of the lifted vectors."""
    return np.hstack([q * (longest / np.linalg.norm(q, axis=1, keepdims=True)), np.zeros((len(q), 1))])


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


_VECTOR = pa.schema([("id", pa.int64()), ("vector", pa.list_(pa.float64()))])
# Neighbours of a query by falling score, then id.
_NEIGHBOUR = pa.struct([("less", pa.float64()), ("vec_id", pa.int64())])
_PROBED = pa.schema([("probe", pa.int32()), ("less", pa.float64()), ("id", pa.int64()), ("list", pa.int32())])
_FOUND = pa.schema([("query_id", pa.int64()), ("near", pa.list_(_NEIGHBOUR))])


def _usable(vectors: DataFrame) -> DataFrame:
    """``id`` and ``vector`` of the vectors that have a direction."""
    x = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), x.alias("vector")).where("id is not null and size(vector) > 0")
    finite = F.forall("vector", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(F.coalesce(v, F.lit(0.0))))
    return rows.where(finite).where(F.exists("vector", lambda v: v != 0))


def _visited(graph: CentroidGraph, aimed: np.ndarray, sizes: np.ndarray, k: int, ratio: float) -> tuple[np.ndarray, np.ndarray]:
    """Lists by distance for every query, and which of them it visits."""
    near = graph.search(aimed, ratio)
    order = np.argsort(near, axis=1)
    near = np.take_along_axis(near, order, 1)
    # Enough lists to hold k others, even when copies repeat.
    before = np.cumsum(sizes[order], axis=1) - sizes[order]
    return order, np.isinf(ratio) | (near <= (0 if np.isinf(ratio) else ratio) * near[:, :1]) | (before < MOST_COPIES * (k + 1))


def _true_neighbours(lists: DataFrame, ids: np.ndarray, x: np.ndarray, k: int) -> DataFrame:
    """``probe`` and ``lists``, the lists that hold it, for each of the ``k`` nearest vectors of every probe."""

    def best(batches):
        kept = [(np.empty(0), np.empty(0, np.int64), np.empty(0, np.int32))] * len(x)
        for batch in batches:
            if not len(batch):
                continue
            places, own = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            first = np.unique(np.stack([own, places]), axis=1, return_index=True)[1]
            places, own = places[first], own[first]
            scores = x @ _matrix(batch.column(2))[first].T
            scores[ids[:, None] == own[None, :]] = -np.inf
            most = min(MOST_COPIES * k, len(own))
            for i, top in enumerate(np.argpartition(-scores, most - 1, axis=1)[:, :most]):
                joined = [np.append(a, b) for a, b in zip(kept[i], (scores[i, top], own[top], places[top]))]
                order = np.argsort(-joined[0])[: MOST_COPIES * k]
                kept[i] = tuple(a[order] for a in joined)
        for i, (score, own, places) in enumerate(kept):
            real = np.isfinite(score)
            yield batch_of(_PROBED, np.full(real.sum(), i), -score[real], own[real], places[real])

    found = map_batches(lists, best, "probe int, less double, id long, list int")
    each = found.groupBy("probe", "id").agg(F.min("less").alias("less"), F.collect_set("list").alias("lists"))
    nearest_first = F.slice(F.array_sort(F.collect_list(F.struct("less", "id", "lists"))), 1, k)
    return each.groupBy("probe").agg(nearest_first.alias("near")).select("probe", F.explode("near.lists").alias("lists"))


def _visit_ratio(lists: DataFrame, asked: DataFrame, graph: CentroidGraph, longest: float, sizes: np.ndarray, k: int) -> float:
    """The least ratio tried at which a sample of queries finds enough of its true neighbours."""
    probes = asked.orderBy(F.xxhash64("id"), "id").limit(PROBES).toArrow()
    if not len(probes):
        return VISIT_RATIO
    x = _matrix(probes["vector"])
    true = _true_neighbours(lists, probes["id"].to_numpy(), x, k).collect()
    for ratio in VISIT_RATIO * 1.03 ** np.arange(30):
        order, chosen = _visited(graph, _aim(x, longest), sizes, k, ratio)
        visits = np.zeros(chosen.shape, bool)
        np.put_along_axis(visits, order, chosen, 1)
        if sum(visits[r.probe, r.lists].any() for r in true) >= LEAST_RECALL * len(true):
            return float(ratio)
    return float("inf")


def _route(rows: DataFrame, graph: CentroidGraph, longest: float, visiting: np.ndarray | None, k: int, ratio: float = VISIT_RATIO) -> DataFrame:
    """Rows with the lists they belong to or, given the lists' sizes, visit."""

    def lists(batches):
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column(1))
            if visiting is None:
                near = graph.search(_lift(x, longest), COPY_RATIO)
                order = np.argsort(near, axis=1)[:, :MOST_COPIES]
                near = np.take_along_axis(near, order, 1)
                chosen = near <= COPY_RATIO * near[:, :1]
            else:
                order, chosen = _visited(graph, _aim(x, longest), visiting, k, ratio)
            row, place = np.nonzero(chosen)
            taken = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(order[row, place].astype(np.int32)), *taken.columns], ["list", "id", "vector"])

    return map_batches(rows, lists, "list int, id long, vector array<double>")


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for every query.

    Both tables have ``vec_id`` and ``embedding``; a query is not its own
    neighbour. Gives ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``,
    in double precision; ties go to the smaller id. Vectors that are null,
    empty, zero or hold a null or non-finite component take no part, nor do
    those of another length than most. Repeated rows count once.
    """
    usable = _usable(vectors)
    widths = usable.groupBy(F.size("vector").alias("width")).agg(
        F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v)).alias("square")
    )
    most = widths.orderBy(F.desc("n"), "width").first()
    if most is None:
        return usable.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable, asked = (t.where(F.size("vector") == most.width) for t in (usable, _usable(queries)))
    longest = float(np.sqrt(most.square))
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow()
    share = len(sample) / most.n
    graph = CentroidGraph(balanced_centroids(_lift(_matrix(sample["vector"]), longest), max(int(LIST_ROWS * share), 16)))

    lists = stored(_route(usable, graph, longest, None, k), "posting-lists")
    filled = lists.groupBy("list").agg(F.count("*").alias("rows"))
    sizes = np.zeros(len(graph.centroids), np.int64)
    for r in filled.collect():  # one row per list
        sizes[r.list] = r.rows
    ratio = _visit_ratio(lists, asked, graph, longest, sizes, k)
    visits = stored(_route(asked, graph, longest, sizes, k, ratio), "list-visits")
    asking = visits.groupBy("list").agg(F.count("*").alias("queries"))
    cut = F.broadcast(filled.join(asking, "list").select(
        "list", F.ceil(F.col("rows") / PART_ROWS).alias("parts"), F.ceil(F.col("queries") / BLOCK_QUERIES).alias("blocks")
    ))

    def dealt(rows: DataFrame, own: str, other: str, name: str, other_name: str) -> DataFrame:
        each = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other_name)
        return rows.join(cut, "list").select("list", F.pmod(F.xxhash64("id"), F.col(own)).alias(name), each, "id", "vector")

    def best(key, held: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(held) and len(asked):
            ids, x = held["id"].to_numpy(), _matrix(held["vector"])
            order = np.argsort(ids, kind="stable")
            ids, x = ids[order], x[order]
            first = np.append(True, ids[1:] != ids[:-1])
            ids, x = ids[first], x[first]
            queries, y = asked["id"].to_numpy(), _matrix(asked["vector"])
            rough = y @ x.T
            rough[queries[:, None] == ids[None, :]] = -np.inf
            least = np.partition(rough, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
            # Products of matrices round differently from place to place: score anew, then decide ties.
            slack = 1e-12 * np.abs(rough[np.isfinite(rough)]).max(initial=1.0)
            for i in range(len(queries)):
                near = np.flatnonzero((rough[i] >= least[i] - slack) & np.isfinite(rough[i]))
                score = (x[near] * y[i]).sum(axis=1)
                chosen = np.lexsort((ids[near], -score))[:k]
                found.append((queries[i], [{"less": -s, "vec_id": v} for s, v in zip(score[chosen].tolist(), ids[near[chosen]].tolist())]))
        return pa.Table.from_batches([batch_of(_FOUND, *(zip(*found) if found else ([], [])))])

    parts = dealt(lists, "parts", "blocks", "part", "block").groupBy("list", "part", "block")
    blocks = dealt(visits, "blocks", "parts", "block", "part").groupBy("list", "part", "block")
    found = parts.cogroup(blocks).applyInArrow(best, "query_id long, near array<struct<less: double, vec_id: long>>")
    # At most k neighbours come from every part that a query visits.
    merged = found.groupBy("query_id").agg(F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("near")))), 1, k).alias("near"))
    return merged.select("query_id", F.posexplode("near").alias("at", "v")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("v.vec_id").alias("vec_id"), (-F.col("v.less")).alias("score")
    )
