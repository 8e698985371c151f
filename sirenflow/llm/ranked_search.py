"""Ranked lexical search: the best documents for each query text, without random access.

Documents are cut into segments. In a segment every query term has a list of
the documents that hold it, sorted by impact, the term's share in a score. All
lists of a query are read from the top, in steps. What was read of a document
is its least possible score; the next impacts of the lists not yet seen for it
give the greatest. Reading ends once no other document can reach the best ones
and every score that counts is exact. The best of all segments are merged.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sirenflow.llm.storage import batch_of, map_batches, stored

BEST = 10
# Weight of a document's length in its score, in percent.
LENGTH_PERCENT = 90
# Query texts with together about this many terms are searched in one pass.
PASS_TERMS = 1 << 19
# A segment is closed once its lists hold this many entries.
SEGMENT_ENTRIES = 1 << 21
# Entries read of each list in the first step; every further step doubles what was read.
FIRST_READ = 512

# Terms are runs of ASCII letters, digits and all characters beyond ASCII; A-Z count as a-z.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text, in order and with repeats."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def impacts(uses: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Impact of terms by their number of uses in documents of the given relative length."""
    return 1_000_000_000 * uses // (1000 * uses + 8 * length)


class Segment:
    """Impact-sorted lists of some documents.

    ``docs`` are their ids, ``lengths`` their relative lengths. The entries are
    places in ``docs``, numbers of terms and numbers of uses.
    """

    def __init__(self, docs: np.ndarray, lengths: np.ndarray, places: np.ndarray, terms: np.ndarray, uses: np.ndarray):
        self.docs = docs
        # The least impact that any term has in a document.
        self.once = impacts(np.int64(1), lengths)
        impact = impacts(uses.astype(np.int64), lengths[places])
        order = np.lexsort((-impact, terms))
        self.places, self.impact = places[order], impact[order]
        found, first = np.unique(terms[order], return_index=True)
        self.lists = dict(zip(found.tolist(), zip(first.tolist(), [*first[1:].tolist(), len(order)])))

    def search(self, weights: dict[int, int], best: int, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the ``best`` documents of the segment with a score above ``floor``."""
        lists = [(w, *self.lists[t]) for t, w in weights.items() if w > 0 and t in self.lists]
        least, read, depth = np.zeros(len(self.docs), np.int64), [0] * len(lists), FIRST_READ
        while True:
            for k, (weight, begin, end) in enumerate(lists):
                new = slice(begin + read[k], min(begin + depth, end))
                least[self.places[new]] += weight * self.impact[new]
                read[k] = new.stop - begin
            # The greatest that the unread rest of each list can add.
            rest = [int(self.impact[begin + n]) if begin + n < end else 0 for (_, begin, end), n in zip(lists, read)]
            unseen = sum(weight * r for (weight, *_), r in zip(lists, rest))
            if len(least) > best:
                floor = max(floor, int(np.partition(least, -best)[-best]) - 1)
            near = np.flatnonzero((least > 0) & (least + unseen > floor))
            if not unseen:
                break
            if unseen <= floor and self._exact(near, least, lists, read, rest, floor):
                near = near[least[near] > floor]
                break
            depth *= 2
        near = near[least[near] > floor]
        near = near[np.lexsort((self.docs[near], -least[near]))][:best]
        return self.docs[near], least[near]

    def _exact(self, near: np.ndarray, least: np.ndarray, lists: list, read: list[int], rest: list[int], floor: int) -> bool:
        """Whether no document can still gain enough to count.

        A list can add to a document only if it was not seen there, and only if
        its next impact is not below the document's least one.
        """
        is_near = np.zeros(len(least), bool)
        is_near[near] = True
        gain = np.zeros(len(least), np.int64)
        for (weight, begin, _), n, r in zip(lists, read, rest):
            if r:
                gain[near] += np.where(self.once[near] <= r, weight * r, 0)
                seen = self.places[begin : begin + n]
                seen = seen[is_near[seen]]
                gain[seen] -= np.where(self.once[seen] <= r, weight * r, 0)
        return not ((gain[near] > 0) & (least[near] + gain[near] > floor)).any()


_ENTRY = pa.schema([("doc_id", pa.int64()), ("n_terms", pa.int64()), ("terms", pa.binary()), ("uses", pa.binary())])


def _term_uses(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document: its number of terms, and the known ones with their uses."""

    def counted(batches):
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                found = terms(text)
                known = [(numbers[t], n) for t, n in Counter(found).items() if t in numbers]
                rows.append((len(found), *(np.array(c, np.int32).tobytes() for c in (zip(*known) if known else ((), ())))))
            yield batch_of(_ENTRY, batch.column(0), *(zip(*rows) if rows else [[]] * 3))

    return map_batches(docs, counted, "doc_id long, n_terms long, terms binary, uses binary")


def _documents_by_term(entries: DataFrame) -> DataFrame:
    """``term`` and ``n``, the number of documents that hold it; several rows a term."""
    schema = pa.schema([("term", pa.int32()), ("n", pa.int64())])

    def counted(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32), minlength=len(total))
            found[: len(total)] += total
            total = found
        held = np.flatnonzero(total)
        yield batch_of(schema, held, total[held])

    return map_batches(entries.select("terms"), counted, "term int, n long")


def _best(rows: DataFrame, best: int, *groups: str | Column) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def _search_pass(docs: DataFrame, items: list, best: int) -> DataFrame:
    """The best documents for ``items``, rows of item_number and terms."""
    numbers = {t: k for k, t in enumerate(sorted({bytes(t) for item in items for t in item.terms}))}
    entries = stored(_term_uses(docs, numbers), "term-uses")
    n_docs, n_terms = entries.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = {r.term: r.n for r in _documents_by_term(entries).groupBy("term").agg(F.sum("n").alias("n")).collect()}
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in held.items()}
    queries = [(r.item_number, {k: weight[k] for k in (numbers[bytes(t)] for t in r.terms) if k in weight}) for r in items]
    schema = pa.schema([("item_number", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def search(batches):
        found = {}

        def close(rows):
            ids, counts, terms, uses = zip(*rows)
            lengths = 100 - LENGTH_PERCENT + LENGTH_PERCENT * np.array(counts, np.int64) * n_docs // n_terms
            places = np.repeat(np.arange(len(rows)), [len(t) // 4 for t in terms])
            segment = Segment(np.array(ids, np.int64), lengths, places, *(np.frombuffer(b"".join(c), np.int32) for c in (terms, uses)))
            for number, weights in queries:
                docs, scores = found.get(number, (np.empty(0, np.int64),) * 2)
                floor = int(scores[-1]) - 1 if len(scores) == best else 0
                more = segment.search(weights, best, floor)
                docs, scores = np.append(docs, more[0]), np.append(scores, more[1])
                top = np.lexsort((docs, -scores))[:best]
                found[number] = docs[top], scores[top]

        rows, held = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                rows.append(row)
                held += len(row[2]) // 4
                if held >= SEGMENT_ENTRIES:
                    close(rows)
                    rows, held = [], 0
        if rows:
            close(rows)
        for number, (docs, scores) in found.items():
            yield batch_of(schema, np.full(len(docs), number), docs, scores)

    matches = map_batches(entries.where("length(terms) > 0"), search, "item_number long, doc_id long, score long")
    # Every task gives each item's best; these are merged in two steps, so that no task gets all of an item.
    return _best(_best(matches, best, "item_number", F.pmod(F.xxhash64("doc_id"), F.lit(64))), best, "item_number")


def best_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of each item's best documents.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    Only scores above 0 count; equal scores rank by id. Null and empty texts
    have no terms. Rows with one ``item_id`` (null too) are one item with the
    terms of all. Rows of ``docs`` with a null id are left out; those that
    repeat an id are documents of their own. Other columns play no part.
    """

    def split(batches):
        for batch in batches:
            rows = [(i, t) for i, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) for t in set(terms(text))]
            yield batch_of(pa.schema([("row", pa.int64()), ("term", pa.binary())]), *(zip(*rows) if rows else ([], [])))

    rows = stored(items.select(F.monotonically_increasing_id().alias("row"), "item_id", F.col("text").cast("string")), "query-texts")
    asked = map_batches(rows.select("row", "text"), split, "row long, term binary").join(rows.select("row", "item_id"), "row")
    asked = asked.groupBy("item_id").agg(F.collect_set("term").alias("terms"))
    asked = stored(asked.withColumn("item_number", F.monotonically_increasing_id()), "query-terms")
    passes = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // PASS_TERMS)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    of_pass = F.pmod(F.xxhash64("item_number"), F.lit(passes or 1))
    found = [_search_pass(docs, asked.where(of_pass == k).select("item_number", "terms").collect(), best) for k in range(passes or 1)]
    found = reduce(DataFrame.unionByName, found).join(asked.select("item_number", "item_id"), "item_number")
    return found.select("item_id", "rank", "doc_id", "score")
