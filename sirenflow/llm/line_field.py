"""A linear-chain conditional random field over the lines of a document.

Every line is good (prose) or bad (junk and boilerplate). A line's evidence
comes from its own features and those of its neighbours; a chain over
neighbouring labels smooths the rest. Lines have no labels of their own, so the
field is fitted to documents whose lines all carry the document's label.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenflow.llm.storage import batch_of, map_batches

SYMBOLS = b"#*$%&|<>"
_DIGITS = b"0123456789"
FEATURES = ("one", "length", "repeats", "echoes", "capitals", "symbols", "shouts", "digits", "word_length", "seen", "edge")


def line_features(lines: list[str]) -> np.ndarray:
    """One row per line: its features, then those of the lines before and after."""
    own, seen = [], set()
    for line in lines:
        words, data = line.split(), line.encode("utf-8", "surrogatepass")
        n, size = max(len(words), 1), max(len(data), 1)
        own.append((
            1.0,
            math.log1p(len(words)) / 5,
            1 - len(set(words)) / n,
            sum(map(eq, words, words[1:])) / n,
            sum(map(str.isupper, words)) / n,
            min((len(data) - len(data.translate(None, SYMBOLS))) / n, 3.0),
            min(line.count("!") / n, 3.0),
            (len(data) - len(data.translate(None, _DIGITS))) / size,
            min(len(line) / n, 30.0) / 10,
            float(line in seen),
            0.0,
        ))
        seen.add(line)
    x = np.zeros((len(lines) + 2, len(FEATURES)))
    x[1:-1] = own
    x[[0, -1], -1] = 1.0  # beyond the first and the last line
    return np.hstack([x[1:-1], x[:-2], x[2:]])


def text_lines(text: str | None) -> list[str]:
    """The lines of a text that hold a word."""
    return [line for line in (text or "").split("\n") if line and not line.isspace()]


@dataclass
class LineField:
    """Weights of the evidence for a bad line and of neighbouring labels."""

    weights: np.ndarray
    # chain[i, j]: log weight of label j after label i; 1 is bad.
    chain: np.ndarray

    def labels(self, lines: list[str]) -> list[int]:
        """The likeliest labels of all lines together (Viterbi): 1 is bad."""
        (a, b), (c, d) = self.chain.tolist()
        good, bad, steps = 0.0, 0.0, []
        for k, e in enumerate((line_features(lines) @ self.weights).tolist()):
            if k:
                to_good, to_bad = bad + c > good + a, bad + d > good + b
                good, bad = (bad + c if to_good else good + a), (bad + d if to_bad else good + b)
                steps.append((to_good, to_bad))
            bad += e
        out = [int(bad > good)]
        for step in reversed(steps):
            out.append(int(step[out[-1]]))
        return out[::-1]

    def marginals(self, lines: list[str]) -> list[float]:
        """The probability of every line to be bad (forward-backward)."""
        (a, b), (c, d) = np.exp(self.chain).tolist()
        odds = np.exp(np.clip(line_features(lines) @ self.weights, -30, 30)).tolist()
        forward, p = [], None
        for e in odds:
            good, bad = (1.0, e) if p is None else ((1 - p) * a + p * c, ((1 - p) * b + p * d) * e)
            p = bad / (good + bad)
            forward.append(p)
        out, good, bad = [], 1.0, 1.0
        for p, e in zip(reversed(forward), reversed(odds)):
            out.append(p * bad / (p * bad + (1 - p) * good))
            good, bad = a * good + b * e * bad, c * good + d * e * bad
            total = good + bad
            good, bad = good / total, bad / total
        return out[::-1]


def fit(documents: list[np.ndarray], bad: list[int], steps: int = 100, rate: float = 0.2, penalty: float = 3e-4) -> LineField:
    """Maximum likelihood by gradient steps, both labels weighing the same.

    ``documents`` holds the line features of each, ``bad`` their labels.
    Without documents of both labels every line is good.
    """
    width = 3 * len(FEATURES)
    if len(set(bad)) < 2:
        w = np.zeros(width)
        w[0] = -5.0
        return LineField(w, np.zeros((2, 2)))
    order = sorted(range(len(documents)), key=lambda i: -len(documents[i]))
    lengths = np.array([len(documents[i]) for i in order])
    y = np.array([bad[i] for i in order])
    # A document counts once, however many lines it has.
    share = np.where(y == 1, 0.5 / (y == 1).sum(), 0.5 / (y == 0).sum()) / lengths
    active = [int((lengths > t).sum()) for t in range(lengths[0])]
    rows = [slice(end - n, end) for n, end in zip(active, np.cumsum(active))]
    # All first lines, then all second lines, and so on.
    x = np.concatenate([[documents[i][t] for i in order[:n]] for t, n in enumerate(active)])
    target = np.concatenate([y[:n] for n in active])
    weight = np.concatenate([share[:n] for n in active])
    pairs = np.zeros((2, 2))
    for q in (0, 1):
        pairs[q, q] = (share * (lengths - 1))[y == q].sum()
    theta, m, v = np.zeros(width + 4), np.zeros(width + 4), np.zeros(width + 4)
    for step in range(1, steps + 1):
        chain = np.exp(theta[width:].reshape(2, 2))
        emission = np.ones((len(x), 2))
        emission[:, 1] = np.exp(np.clip(x @ theta[:width], -30, 30))
        alpha, beta = np.empty_like(emission), np.ones_like(emission)
        for t, (r, n) in enumerate(zip(rows, active)):
            a = emission[r] if t == 0 else alpha[rows[t - 1]][:n] @ chain * emission[r]
            alpha[r] = a / a.sum(axis=1, keepdims=True)
        expected = np.zeros((2, 2))
        for t in range(len(active) - 1, 0, -1):
            r, before, n = rows[t], rows[t - 1], active[t]
            after = beta[r] * emission[r]
            back = after @ chain.T
            scale = (alpha[before][:n] * back).sum(axis=1, keepdims=True)
            expected += (alpha[before][:n] * weight[r][:, None] / scale).T @ after * chain
            beta[before.start : before.start + n] = back / back.sum(axis=1, keepdims=True)
        p = alpha * beta
        gradient = np.concatenate([((target - p[:, 1] / p.sum(axis=1)) * weight) @ x, (pairs - expected).ravel()])
        gradient -= penalty * theta
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        theta = theta + rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    return LineField(theta[:width], theta[width:].reshape(2, 2))


_SAMPLE = pa.schema([("bad", pa.int32()), ("features", pa.binary())])


def fit_on_sample(docs: DataFrame, labels: DataFrame, per_label: int = 1000) -> LineField:
    """Fit a field on up to ``per_label`` good and as many bad documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). The documents
    are chosen by a hash of their id.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int")).where("doc_id is not null")
    few = [known.where(f"quality = {q}").orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for q in (0, 1)]
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    chosen = texts.join(F.broadcast(few[0].unionByName(few[1])), "doc_id").select("quality", "text")

    def features(batches):
        for batch in batches:
            rows = [(1 - q, text_lines(t)) for q, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            yield batch_of(_SAMPLE, *zip(*((q, line_features(x).tobytes()) for q, x in rows if x))) if any(x for _, x in rows) else batch_of(_SAMPLE, [], [])

    sample = map_batches(chosen, features, "bad int, features binary").collect()
    sample = [(np.frombuffer(r.features).reshape(-1, 3 * len(FEATURES)), r.bad) for r in sorted(sample, key=lambda r: (r.bad, r.features))]
    return fit([x for x, _ in sample], [q for _, q in sample])
