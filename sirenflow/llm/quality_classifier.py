"""Document quality from labelled lines.

A chain field gives every line its probability to be good, seen together with
its neighbours; a document's score is their mean, weighted by line length.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenflow.llm.line_field import LineField, text_lines
from sirenflow.llm.storage import batch_of, map_batches

GOOD_FROM = 0.7

_SCORE = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])


def quality_score(text: str | None, field: LineField) -> float:
    """0 (bad) to 1 (good); 0 for a text without words."""
    lines = text_lines(text)
    if not lines:
        return 0.0
    good = sum(len(line) * (1 - bad) for line, bad in zip(lines, field.marginals(lines)))
    return min(max(good / sum(map(len, lines)), 0.0), 1.0)


def score_documents(docs: DataFrame, field: LineField) -> DataFrame:
    """``doc_id`` and ``score`` of every row; other columns play no part."""

    def scores(batches):
        for batch in batches:
            yield batch_of(_SCORE, batch.column(0), [quality_score(t, field) for t in batch.column(1).to_pylist()])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), scores, "doc_id long, score double")


def keep_good(docs: DataFrame, field: LineField, least: float = GOOD_FROM) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, all columns as they are."""

    def good(batches):
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
            yield batch.filter(pa.array([quality_score(t, field) >= least for t in texts], pa.bool_()))

    return map_batches(docs, good, docs.schema)
