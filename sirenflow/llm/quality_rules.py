"""Quality rules: counts over words and lines, and the share of content lines.

A chain field labels the lines of a text together (Viterbi) as content or
boilerplate. A document stays if it passes the count rules and content lines
hold at least ``LEAST_CONTENT`` of its characters.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenflow.llm.line_field import SYMBOLS, LineField, text_lines
from sirenflow.llm.storage import batch_of, map_batches

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
LEAST_CONTENT = 0.5
_SPACE = b" \t\n\v\f\r"


class Findings(NamedTuple):
    """What the rules find in one text; without words all counts are 0."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    base_failed: bool
    content_share: float
    kept: bool


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words that lie in a window of words found twice or more in the text."""
    windows = list(zip(*(words[k:] for k in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, end = Counter(windows), 0, 0
    for i, w in enumerate(windows):
        if counts[w] > 1:
            covered += i + window - max(end, i)
            end = i + window
    return covered


def inspect(text: str | None, field: LineField) -> Findings:
    """Apply all rules to a whole text."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeats = repeated_words(words)
    failed = len(words) < LEAST_WORDS or 100 * repeats > MOST_REPEATED_PERCENT * len(words)
    content, shown = 0.0, text_lines(text)
    if shown:
        content = sum(len(line) for line, bad in zip(shown, field.labels(shown)) if not bad) / sum(map(len, shown))
    return Findings(
        len(words),
        len(text) - (len(data) - len(data.translate(None, _SPACE))),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeats,
        failed,
        content,
        not failed and content >= LEAST_CONTENT,
    )


_COLUMNS = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, content_share double, kept boolean"
)
_FINDINGS = pa.schema(
    [("doc_id", pa.int64())]
    + [(name, {int: pa.int64(), bool: pa.bool_(), float: pa.float64()}[kind]) for name, kind in (
        ("n_words", int), ("word_chars", int), ("n_symbols", int), ("n_dup_lines", int), ("n_repeat_words", int),
        ("base_failed", bool), ("content_share", float), ("kept", bool),
    )]
)


def inspect_documents(docs: DataFrame, field: LineField) -> DataFrame:
    """``doc_id`` and the findings for every row; other columns play no part."""

    def findings(batches):
        for batch in batches:
            rows = [inspect(t, field) for t in batch.column(1).to_pylist()]
            yield batch_of(_FINDINGS, batch.column(0), *(zip(*rows) if rows else [[]] * len(Findings._fields)))

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), findings, _COLUMNS)


def keep_passing(docs: DataFrame, field: LineField) -> DataFrame:
    """The rows of ``docs`` whose text passes all rules, all columns as they are."""

    def passing(batches):
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
            yield batch.filter(pa.array([inspect(t, field).kept for t in texts], pa.bool_()))

    return map_batches(docs, passing, docs.schema)
