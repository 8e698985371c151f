"""Calendar parts and threshold buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_week(c: Column | str) -> Column:
    """Day of week with Sunday as 0 and Saturday as 6 (Spark counts from 1)."""
    return (F.dayofweek(_col(c)) - 1).cast("bigint")


def calendar_parts(c: Column | str, prefix: str = "", suffix: str = "_of_incident") -> dict[str, Column]:
    """Day of week (Sunday 0), month, year and hour of a timestamp, as bigints."""
    t = _col(c)
    return {
        f"{prefix}day_of_week{suffix}": day_of_week(t),
        f"{prefix}month{suffix}": F.month(t).cast("bigint"),
        f"{prefix}year{suffix}": F.year(t).cast("bigint"),
        f"{prefix}hour{suffix}": F.hour(t).cast("bigint"),
    }


def bucket(c: Column | str, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """Label by the first upper bound the value is strictly below.

    ``labels`` has one more entry than ``bounds``; the last label takes
    everything else, NULL included.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("labels must have one more entry than bounds")
    v = _col(c)
    out = None
    for bound, label in zip(bounds, labels):
        out = F.when(v < bound, label) if out is None else out.when(v < bound, label)
    return labels[0] if out is None else out.otherwise(labels[-1])
