"""Projections and row filters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def conform(df: DataFrame, columns: Sequence[str], renames: Mapping[str, str] | None = None) -> DataFrame:
    """Select ``columns`` in order, renaming source columns by ``renames`` (source -> target)."""
    back = {v: k for k, v in (renames or {}).items()}
    return df.select(*[F.col(back.get(c, c)).alias(c) for c in columns])


def exclude_value(df: DataFrame, col: str, value: str) -> DataFrame:
    """Drop rows equal to ``value``; NULLs are dropped too, as SQL ``<>`` does."""
    return df.where(F.col(col) != F.lit(value))


def where_flags(df: DataFrame, *cols: str, flag: str = "Y") -> DataFrame:
    """Keep rows where every named flag is exactly ``flag`` (case-sensitive)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) == F.lit(flag))
    return df.where(cond)
