"""Arithmetic helpers that never fail under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Veltkamp's splitting constant for doubles (2**27 + 1).
_SPLIT = 134217729.0


def round_to(c: Column | str, digits: int = 2) -> Column:
    """Round a double half away from zero to ``digits`` decimals, judged by its exact binary value.

    A mean stored just below 1.005 rounds to 1.0, and 2.675 (stored as
    2.67499999...) to 2.67. Scaling by 10**digits in floating point can land
    exactly on a half (2.675 * 100 is 267.5 as a double); only then does the
    rounding error of that product decide. The error is computed exactly
    with Dekker's product (Veltkamp split of the value; the power of ten is
    short enough to need no split), all in JVM-side double arithmetic.
    """
    x = _col(c).cast("double")
    scale = F.lit(10.0 ** digits)
    p = x * scale
    hi = (x * F.lit(_SPLIT)) - ((x * F.lit(_SPLIT)) - x)
    lo = x - hi
    err = (hi * scale - p) + lo * scale
    base = F.round(p, 0)
    tie = (p - F.floor(p)) == F.lit(0.5)
    adjusted = (
        F.when(tie & (p > 0) & (err < 0), base - 1)
        .when(tie & (p < 0) & (err > 0), base + 1)
        .otherwise(base)
    )
    return adjusted / scale


def safe_ratio(a: Column | str, b: Column | str) -> Column:
    """a / b as a double; NULL when b is zero or either side is NULL."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Microseconds from start to end (end minus start); NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Seconds from start to end as a double, microsecond precision."""
    return elapsed_micros(start, end).cast("double") / F.lit(1_000_000.0)
