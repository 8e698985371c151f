"""Ranked search against scores of all documents, and odd rows."""

import math
import random
import re
from collections import Counter

import pytest

from sirenflow.llm import ranked_search


def plain_terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]


def all_scores(docs, items, best):
    docs = [(i, Counter(plain_terms(t))) for i, t in docs if i is not None]
    docs = [(i, c, c.total()) for i, c in docs if c]
    total, held = sum(n for *_, n in docs), Counter(t for _, c, _ in docs for t in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(plain_terms(text))
    rows = []
    for item, terms in wanted.items():
        scores = []
        for doc_id, uses, n in docs:
            length = 100 - 90 + 90 * n * len(docs) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * held[t] + 1))) * (10**9 * uses[t] // (1000 * uses[t] + 8 * length))
                for t in terms
                if t in uses
            )
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return sorted(rows, key=str)


# Made up: ties, repeated rows and ids, null ids and texts, texts without terms, signs beyond ASCII.
WORDS = ["the", "The", "of", "river", "stone", "Über", "naïve", "x1", "café", "w7", "日本", "end"]


def corpus(seed, size):
    rng = random.Random(seed)
    docs = [(i // 2 if i % 9 == 0 else i, " ".join(rng.choices(WORDS, range(len(WORDS), 0, -1), k=rng.randint(0, 30)))) for i in range(size)]
    return [*docs, docs[3], docs[3], (None, "river"), (size + 1, None), (size + 2, "-- ??"), (size + 3, "stone " * 20000)]


ITEMS = [(1, "The river of stone"), (2, "über-café, x1!"), (2, "日本 end"), (3, None), (4, "absent words"), (None, "w7 w7"), (5, " ".join(WORDS))]


@pytest.mark.parametrize("pass_terms", [1 << 19, 4])
def test_best_documents_equal_all_scores(spark, monkeypatch, pass_terms):
    monkeypatch.setattr(ranked_search, "PASS_TERMS", pass_terms)
    docs = corpus(pass_terms, 400)
    table = spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, text string, rank string")
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    found = sorted((tuple(r) for r in ranked_search.best_documents(table, items, best=7).collect()), key=str)
    assert found == all_scores(docs, ITEMS, 7)


def test_short_reads_find_the_same_documents(monkeypatch):
    import numpy as np

    rng = np.random.default_rng(5)
    n, n_terms = 500, 12
    holds = rng.random((n, n_terms)) < np.linspace(0.05, 0.95, n_terms)
    places, terms = np.nonzero(holds)
    uses, lengths = rng.geometric(0.6, len(places)), rng.integers(10, 300, n)
    segment = ranked_search.Segment(np.arange(n), lengths, places, terms, uses)
    weights = {t: int(w) for t, w in enumerate(rng.integers(0, 5000, n_terms))}
    scores = np.zeros(n, np.int64)
    np.add.at(scores, places, np.array([weights[t] for t in terms.tolist()]) * ranked_search.impacts(uses, lengths[places]))
    order = np.lexsort((np.arange(n), -scores))[:10]
    for first_read in (1, 7, 10000):
        monkeypatch.setattr(ranked_search, "FIRST_READ", first_read)
        docs, found = segment.search(weights, 10)
        assert docs.tolist() == order.tolist() and found.tolist() == scores[order].tolist()


def test_search_of_empty_tables(spark):
    docs, items = (spark.createDataFrame([(1, "a b")], f"{c} long, text string") for c in ("doc_id", "item_id"))
    assert ranked_search.best_documents(docs.limit(0), items).count() == 0
    assert ranked_search.best_documents(docs, items.limit(0)).count() == 0
