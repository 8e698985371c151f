"""Runs: stretches of words that repeat with a period, found through a suffix array.

The words of many documents form one sequence, each document closed by a mark
of its own, so no repeat crosses a border. Sorting its suffixes by doubling
gives the suffix array, and the lengths that neighbours share (LCPs) give its
intervals: all suffixes that begin with the same ``depth`` words. If two
suffixes of an interval lie ``depth`` words apart and go on differently, a
square (two equal halves) ends there. Every interval is looked through from its
smaller children only, so the checks grow with n log n. A square is then rotated
to the left as far as its period holds, which gives the whole run.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenflow.llm.storage import map_batches

LEAST_WORDS = 6
LEAST_REPEATS = 4
# Documents are searched together up to this many words; a longer one is searched alone.
GROUP_WORDS = 1 << 18
_JUMPS = 24


def suffix_ranks(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """The suffix array, the ranks at every width, and where neighbours part.

    Two positions have equal ranks at level k if their next 2**k symbols are
    equal. ``parted[i]`` is the first level at which suffix i of the array
    differs from the one before it. The last symbol must occur only once.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    is_first = np.ones(n, bool)
    is_first[1:] = np.diff(symbols[order]) != 0
    rank, parted = np.empty(n, np.int64), np.zeros(n, np.int64)
    rank[order] = np.flatnonzero(is_first)[np.cumsum(is_first) - 1]
    levels, is_alone = [rank], is_first & np.append(is_first[1:], True)
    open_places, was_first = np.flatnonzero(~is_alone), is_first[~is_alone]
    while len(open_places):
        at = order[open_places]
        key = rank[at] * n + rank[at + (1 << (len(levels) - 1))]
        by = np.argsort(key, kind="stable")
        at, key = at[by], key[by]
        order[open_places] = at
        is_first = np.ones(len(at), bool)
        is_first[1:] = np.diff(key) != 0
        rank = rank.copy()
        rank[at] = open_places[is_first][np.cumsum(is_first) - 1]
        parted[open_places[is_first & ~was_first]] = len(levels)
        levels.append(rank)
        is_alone = is_first & np.append(is_first[1:], True)
        open_places, was_first = open_places[~is_alone], is_first[~is_alone]
    return order, levels, parted


def shared_lengths(order: np.ndarray, levels: list[np.ndarray], parted: np.ndarray) -> np.ndarray:
    """How many symbols each suffix of the array shares with the one before it."""
    shared = np.zeros(len(order), np.int64)
    for k in range(len(levels) - 2, -1, -1):
        i = np.flatnonzero(parted > k)
        rank, done = levels[k], shared[i]
        shared[i] += (rank[order[i - 1] + done] == rank[order[i] + done]).astype(np.int64) << k
    return shared


def _smaller_before(values: np.ndarray) -> np.ndarray:
    """For every positive value the nearest place before it with a smaller one; the first value is negative."""
    at = np.arange(-1, len(values) - 1)
    left = np.flatnonzero(values > 0)
    for _ in range(_JUMPS):
        left = left[values[at[left]] >= values[left]]
        if not len(left):
            return at
        at[left] = at[at[left]]
    # Long stairs are walked down place by place: each walk starts from finished ones.
    for i, value in zip(left.tolist(), values[left].tolist()):
        j = at[i]
        while values[j] >= value:
            j = at[j]
        at[i] = j
    return at


def _branching_squares(symbols: np.ndarray, order: np.ndarray, place: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and half lengths of all squares that can't be rotated to the right."""
    n = len(order)
    lcp = np.append(shared, -1)
    lcp[0] = -1
    splits = np.flatnonzero(lcp > 0)
    if not len(splits):
        return splits, splits
    low, high = _smaller_before(lcp)[splits], n - _smaller_before(lcp[::-1])[n - splits]
    # The splits of one interval, in order, cut it into its children.
    by = np.argsort(low, kind="stable")
    splits, low, high, depth = splits[by], low[by], high[by], lcp[splits[by]]
    is_first = np.ones(len(splits), bool)
    is_first[1:] = (np.diff(low) != 0) | (np.diff(depth) != 0)
    interval = np.cumsum(is_first) - 1
    head = np.flatnonzero(is_first)
    heads = head + np.arange(len(head))
    total = len(splits) + len(head)
    begin, end = np.empty(total, np.int64), np.empty(total, np.int64)
    begin[np.arange(len(splits)) + interval + 1] = splits
    begin[heads] = low[head]
    end[:-1] = begin[1:]
    end[np.append(heads[1:], total) - 1] = high[head]
    size = end - begin
    largest = np.maximum.reduceat(size * total + np.arange(total), heads) % total
    of = np.repeat(head, np.diff(np.append(heads, total)))
    small = np.ones(total, bool)
    small[largest] = False
    begin, size, of = begin[small], size[small], of[small]

    of = np.repeat(of, size)
    at = order[np.arange(size.sum()) + np.repeat(begin - (np.cumsum(size) - size), size)]
    low, high, depth = low[of], high[of], depth[of]

    def squares(start, member, keep):
        """Squares at ``start`` whose other half, ``member``, is in the interval too."""
        start, member, half = start[keep], member[keep], depth[keep]
        inside = (place[member] >= low[keep]) & (place[member] < high[keep])
        start, half = start[inside], half[inside]
        branches = symbols[start + half] != symbols[start + 2 * half]
        return start[branches], half[branches]

    later = squares(at, at + depth, slice(None))
    earlier = squares(at - depth, at - depth, at >= depth)
    return np.concatenate([later[0], earlier[0]]), np.concatenate([later[1], earlier[1]])


def find_runs(symbols: np.ndarray, least_length: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> np.ndarray:
    """Rows (start, end, period) of all runs, by start, then period.

    A run is as long as it can be, ``period`` is its smallest one, and it has
    at least ``least_length`` symbols and ``least_repeats`` (2 or more) periods.
    """
    order, levels, parted = suffix_ranks(symbols)
    start, period = _branching_squares(symbols, order, levels[-1], shared_lengths(order, levels, parted))
    end = start + 2 * period
    for k in range(len(levels) - 2, -1, -1):
        before = start - (1 << k)
        start = np.where((before >= 0) & (levels[k][before] == levels[k][before + period]), before, start)
    runs = np.unique(np.column_stack([start, end, period]), axis=0) if len(start) else np.empty((0, 3), np.int64)
    # The same stretch also repeats with multiples of its period.
    smallest = np.ones(len(runs), bool)
    smallest[1:] = (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)
    length = runs[:, 1] - runs[:, 0]
    runs = runs[smallest & (length >= np.maximum(least_length, least_repeats * runs[:, 2]))]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _searched(ids: list, texts: list[list[bytes]], least_length: int, least_repeats: int) -> pa.RecordBatch:
    numbers = defaultdict()
    numbers.default_factory = numbers.__len__
    # A number of its own closes each document.
    closed = chain.from_iterable(chain(words, (k,)) for k, words in enumerate(texts))
    symbols = np.fromiter(map(numbers.__getitem__, closed), np.int64)
    runs = find_runs(symbols, least_length, least_repeats)
    ends = np.cumsum([len(words) + 1 for words in texts])
    begins = np.append(0, ends[:-1])
    owner = np.searchsorted(ends, runs[:, 0], "right")
    offsets = np.searchsorted(owner, np.arange(len(texts) + 1))
    # How many runs drop each word: those that hold it after their first period.
    drops = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(drops, runs[:, 0] + runs[:, 2], 1)
    np.add.at(drops, runs[:, 1], -1)
    dropped = np.cumsum(drops) > 0
    kept = [
        b" ".join(words if a == b else [w for w, gone in zip(words, dropped[begin : begin + len(words)].tolist()) if not gone])
        for words, begin, a, b in zip(texts, begins.tolist(), offsets, offsets[1:])
    ]
    columns = [pa.array(c, pa.int64()) for c in (runs[:, 0] - begins[owner], runs[:, 1] - runs[:, 0], runs[:, 2])]
    found = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(_RUN)))
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(map(len, texts), pa.int64()), found, pa.array(kept, pa.string())],
        ["doc_id", "n_words", "runs", "collapsed"],
    )


def collapse_runs(docs: DataFrame, least_length: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """Find the runs of every text and cut each to its first period.

    One row per row of ``docs``: ``doc_id``, ``n_words``, ``runs`` (start word,
    length and period in words, by start, then period) and ``collapsed``, the
    words that no run repeats, joined by one space. Words lie between ASCII
    white space and differ by case. A null or blank text has no words and no
    runs; rows that repeat are searched one by one; a null id stays null. Other
    columns play no part.
    """

    def search(batches):
        for batch in batches:
            ids, texts, held = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = (text.as_py() or "").encode().split()
                if texts and held + len(words) > GROUP_WORDS:
                    yield _searched(ids, texts, least_length, least_repeats)
                    ids, texts, held = [], [], 0
                ids.append(doc_id)
                texts.append(words)
                held += len(words) + 1
            if texts:
                yield _searched(ids, texts, least_length, least_repeats)

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), search, _SCHEMA)
