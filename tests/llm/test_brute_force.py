"""Line labels, rule counts, secret patterns and packing against plain enumerations of small cases."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from sirenflow.llm import packing, quality_rules, secret_scan
from sirenflow.llm.line_field import FEATURES, LineField, line_features

LINES = ["the sun over the lake", "BUY NOW!!! $$$", "page 3 | 17", "a", "All rights reserved.", "x y x y x y", "日本 12345"]


@pytest.mark.parametrize("seed", range(40))
def test_line_labels_and_marginals_equal_all_labellings(seed):
    rng = np.random.default_rng(seed)
    field = LineField(rng.normal(0, 1.5, 3 * len(FEATURES)), rng.normal(0, 1.5, (2, 2)))
    lines = [LINES[i] for i in rng.integers(0, len(LINES), rng.integers(1, 8))]
    evidence = line_features(lines) @ field.weights

    def score(labels):
        return sum(e for e, bad in zip(evidence, labels) if bad) + sum(field.chain[pair] for pair in itertools.pairwise(labels))

    scores = {labels: score(labels) for labels in itertools.product((0, 1), repeat=len(lines))}
    assert score(tuple(field.labels(lines))) == pytest.approx(max(scores.values()))
    total = sum(map(math.exp, scores.values()))
    expected = [sum(math.exp(s) for labels, s in scores.items() if labels[k]) / total for k in range(len(lines))]
    assert field.marginals(lines) == pytest.approx(expected)


def test_rule_counts_equal_a_plain_count():
    rng = random.Random(3)
    field = LineField(np.zeros(3 * len(FEATURES)), np.zeros((2, 2)))
    parts = ["a", "b", "é#", "$|", " ", " ", " ", "\n", "\n", "\t", "\x0b", "\r", "\x1c", "　", "a b a b a b"]
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 60)))
        words = re.findall("[^\x20\x09-\x0d]+", text)
        lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        assert quality_rules.inspect(text, field)[:6] == (
            len(words),
            sum(map(len, words)),
            len(re.findall("[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)),
            len(repeated),
            len(words) < 10 or 100 * len(repeated) > 20 * len(words),
        )


def test_secret_patterns_equal_a_plain_search():
    # All texts are made up for this test.
    rng = random.Random(4)
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
    parts = ["password", "Token", "SECRET", "api_key", "apikey", "passwd", "=", ":", " ", '"', "'", "abc", "AKIA", "ABCDEFGH01234567", "deadbeef", "0123456789", "ſ", "é", "\n", "x.y"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        expected = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 6]
        expected += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        expected += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        found = [s for s in secret_scan.find_secrets(text) if s[0] in ("assign", "access", "hex")]
        assert sorted(found) == sorted(expected), text


def fewest_sequences(lengths, capacity):
    """The least number of sequences, by trying every place for every document."""
    states = {()}
    for length in sorted(lengths, reverse=True):
        states = {
            tuple(sorted(filter(None, fill[:i] + (fill[i] + length,) + fill[i + 1 :])))
            for rooms in states
            for fill in [(*rooms, 0)]
            for i in range(len(fill))
            if fill[i] + length <= capacity
        }
    return min(map(len, states))


def test_packing_of_few_documents_is_gapless_and_near_the_fewest_sequences():
    rng, capacity, best = random.Random(6), 12, 0
    for _ in range(300):
        lengths = sorted(rng.choices(range(1, capacity + 1), k=rng.randint(1, 8)))
        places = packing.plan_places(np.bincount(lengths, minlength=capacity + 1), capacity).tolist()
        held = {}
        for (rank, sequence, offset), (end, *_) in zip(places, [*places[1:], [len(lengths)]]):
            for i in range(rank, end):
                held.setdefault(sequence + i - rank, []).append((offset, lengths[i]))
        assert sum(map(len, held.values())) == len(lengths)
        for rows in held.values():
            ends = [0, *itertools.accumulate(length for _, length in sorted(rows))]
            assert [offset for offset, _ in sorted(rows)] == ends[:-1] and ends[-1] <= capacity
        fewest = fewest_sequences(lengths, capacity)
        assert len(held) <= fewest + 1
        best += len(held) == fewest
    assert best >= 270
