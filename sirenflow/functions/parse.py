"""Safe parsing of raw text into typed values.

Both parsers return NULL instead of failing, so a bad value never drops or
fails its row; Spark's ANSI mode stays on for everything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sirenflow.functions.text import clean_text

# ISO date, optionally followed by 'T' or a space and a time of day with
# optional seconds and fraction. Spark's own cast also accepts a bare year,
# a year-month and a trailing zone, which raw incident records never mean.
ISO_TIMESTAMP = r"\A\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_timestamp(c: Column | str, trimmed: bool = False) -> Column:
    """Zone-less timestamp from ISO text; NULL for anything else.

    Impossible calendar dates (February 30th, month 00) are NULL as well.
    Surrounding space separators are ignored (pass ``trimmed`` when the
    input is already trimmed).
    """
    s = _col(c) if trimmed else clean_text(_col(c))
    return F.when(s.rlike(ISO_TIMESTAMP), s.try_cast("timestamp_ntz"))


def safe_int(c: Column | str, trimmed: bool = False) -> Column:
    """32-bit integer from numeric text; NULL when unparseable or out of range.

    Signs, fractions, exponents and surrounding spaces are accepted; fractions
    are rounded half away from zero. Going through an exact decimal keeps
    ``12.5`` from turning into 12 (binary float) and lets ``1e2`` parse. Digits
    beyond the 27th decimal are cut first: the decimal type would round them,
    and a value just below a half would be rounded twice.
    """
    s = _col(c) if trimmed else clean_text(_col(c))
    cut = F.regexp_replace(s, r"(\.[0-9]{27})[0-9]+", "$1")
    exact = F.round(cut.try_cast("decimal(38,27)"), 0).try_cast("int")
    # Plain digits of at most nine places always fit and need no decimal.
    return F.when(s.rlike(r"\A[0-9]{1,9}\z"), s.try_cast("int")).otherwise(exact)
