"""Periodic runs against a search period by period, and odd rows."""

import random

import numpy as np
import pytest

from sirenflow.llm import periodic_runs


def by_period(words, least_length, least_repeats):
    found = {}
    for period in range(1, len(words) // least_repeats + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j + period - i >= max(least_length, least_repeats * period):
                found.setdefault((i, j + period), period)
            i = j + 1
    return sorted(([s, e, p] for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least", [(6, 4), (2, 2), (3, 3)])
def test_runs_equal_a_search_by_period(least):
    rng = random.Random(least[0])
    for _ in range(500):
        kinds, n = rng.choice([1, 2, 2, 3, 5]), rng.randint(0, 50)
        words = [rng.randrange(kinds) for _ in range(n)]
        assert periodic_runs.find_runs(np.array([*words, -1]), *least).tolist() == by_period(words, *least)


def test_long_runs_are_one_run_each():
    words = np.array([0] * 30000 + [1, 2, 3] * 9000 + [-1])
    assert periodic_runs.find_runs(words).tolist() == [[0, 30000, 1], [30000, 57000, 3]]


# Made up: repeats with and without an end, a null id, missing and blank texts, a repeated row.
ODD = [
    (1, "x a b a b  a\tb\na b a y"),
    (1, "x a b a b  a\tb\na b a y"),
    (None, "go go go go go go"),
    (2, None),
    (3, " \n"),
    (4, "Go go Go go go"),
    (5, "é " * 7 + "ü"),
]


def test_runs_of_odd_rows(spark, monkeypatch):
    docs = spark.createDataFrame([(*r, 0) for r in ODD], "doc_id long, text string, runs int")
    found = periodic_runs.collapse_runs(docs)
    rows = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()]
    once = (1, 11, [(1, 9, 2)], "x a b y")
    wanted = [once, once, (None, 6, [(0, 6, 1)], "go"), (2, 0, [], ""), (3, 0, [], ""), (4, 5, [], "Go go Go go go"), (5, 8, [(0, 7, 1)], "é ü")]
    assert sorted(rows, key=str) == sorted(wanted, key=str)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_groups_of_documents_do_not_change_the_runs():
    texts = [b"a b a b a b a b".split(), b"b a b a b a b a".split(), []]
    together = periodic_runs._searched([1, 2, 3], texts, 6, 4).to_pylist()
    assert together == [periodic_runs._searched([i], [t], 6, 4).to_pylist()[0] for i, t in enumerate(texts, 1)]
