"""The partition join against comparisons of all pairs."""

import random

import numpy as np
import pytest

from sirenflow.llm import jaccard_join, similar_sets
from sirenflow.llm.jaccard_join import SPARE, allocate, set_keys, size_bands


@pytest.mark.parametrize("percent", [60, 80, 85, 95])
@pytest.mark.parametrize("n_sets", [10, 10**9])
def test_similar_sets_share_enough_keys(percent, n_sets):
    bands = [allocate(b, n_sets) for b in size_bands(1500, percent)]
    rng = np.random.default_rng(percent)
    tried = 0
    while tried < 1500:
        size = int(np.exp(rng.uniform(0, 7)))
        pool = np.unique(rng.integers(0, 2**64, 2 * size, np.uint64))
        a = np.sort(rng.choice(pool, size, replace=False))
        changed = rng.integers(0, max(1, size * (100 - percent) // 100) + 1)
        b = np.union1d(rng.choice(a, size - changed, replace=False), rng.integers(0, 2**64, rng.integers(0, changed + 1), np.uint64))
        shared = len(np.intersect1d(a, b))
        union = len(a) + len(b) - shared
        if not len(b) or shared == union or 100 * shared < percent * union:
            continue
        tried += 1
        keys = np.intersect1d(set_keys(a, bands), set_keys(b, bands))
        sides = [keys[(keys & 2) == odd] for odd in (0, 2)]
        assert any(len(k) and (1 + (k & 1)).sum() > SPARE[(k[0] & 63) >> 2] for k in sides), (len(a), len(b), shared)


def all_pairs(rows, percent, words):
    sets = {}
    for i, text in rows:
        tokens = (text or "").lower().split()
        n = min(words, len(tokens))
        sets[i] = {tuple(tokens[k : k + n]) for k in range(len(tokens) - n + 1)} if tokens else set()
    found = {i: i for i in sets}
    for _ in sets:
        before = dict(found)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    found[a] = found[b] = min(found[a], found[b])
        if found == before:
            return {i: (len(sets[i]), found[i]) for i in sets}


@pytest.mark.parametrize("block", [8, 512])
def test_components_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(similar_sets, "BLOCK_ROWS", block)
    rng, vocabulary = random.Random(block), [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=30)
    # Made up: missing, blank and short texts, then chains of near copies and texts around one passage.
    rows = [(0, None), (1, " "), (2, "two words"), (3, "TWO words"), (4, "x")]
    words = rng.choices(vocabulary, k=90)
    for i in range(5, 60):
        words = list(words) if i % 11 else rng.choices(vocabulary, k=rng.randint(5, 120))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        rows.append((i, " ".join(words)))
    rows += [(i, " ".join(passage + rng.choices(vocabulary, k=rng.randint(1, 12)))) for i in range(60, 90)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_shingles string")
    found = jaccard_join.jaccard_components(docs, 80, 4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == all_pairs(rows, 80, 4)


def test_join_of_odd_rows(spark):
    text = "one text that occurs a few times in here"
    # Made up: a null id, a repeated row, and an id with two texts.
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (5, text), (5, "another one"), (6, "Another one")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in jaccard_join.jaccard_components(docs).collect())
    assert found == [(0, 5, None), (5, 1, 5), (5, 5, 5), (6, 1, 5), (7, 5, 5), (7, 5, 5)]
    assert jaccard_join.jaccard_components(docs.limit(0)).count() == 0
