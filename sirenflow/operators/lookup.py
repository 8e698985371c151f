"""Decode codes with a lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups above this many distinct codes are joined by shuffle instead of
# being broadcast to every task.
MAX_BROADCAST_ROWS = 200_000


def unique_codes(dim: DataFrame, code: str, value: str) -> DataFrame:
    """One row per non-NULL code; a code listed twice keeps its smallest value.

    Guarantees that a left join on the code never multiplies rows.
    """
    return dim.where(F.col(code).isNotNull()).groupBy(code).agg(F.min(value).alias(value))


def sized_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast only after checking it holds at most ``max_rows`` rows."""
    n = dim.count()
    return F.broadcast(dim) if n <= max_rows else dim


def prepare_lookup(dim: DataFrame, code: str, value: str, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Unique-code lookup, broadcast when its checked size allows."""
    return sized_broadcast(unique_codes(dim, code, value), max_rows)


def lookup(df: DataFrame, dim: DataFrame, key: str, code: str, value: str, out: str) -> DataFrame:
    """Left-join ``dim`` on ``df[key] == dim[code]`` and add ``dim[value]`` as ``out``.

    Matching is exact: case-sensitive and untrimmed; a NULL key matches
    nothing. Unmatched rows keep a NULL ``out``. ``dim`` should come from
    ``prepare_lookup`` so codes are unique and its size is checked.
    """
    d = dim.select(F.col(code).alias(f"_{out}_code"), F.col(value).alias(out))
    return df.join(d, df[key] == d[f"_{out}_code"], "left").drop(f"_{out}_code")


def shuffled(df: DataFrame) -> DataFrame:
    """Mark ``df`` to join by shuffle and sort-merge, never by broadcast.

    For joins between fact-sized inputs: the static planner's size estimates
    (from file sizes or earlier plans) can be far below the real size of an
    aggregated or exploded side, and a broadcast built on such an estimate
    can exhaust memory. Only lookups whose size was checked are broadcast.
    """
    return df.hint("shuffle_merge")
