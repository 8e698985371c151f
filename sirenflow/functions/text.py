"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode space separators (category Zs): U+0020, U+00A0, U+1680,
# U+2000 to U+200A, U+202F, U+205F and U+3000. Tabs and newlines are not
# among them and are kept.
SPACE_SEPARATORS = "\u0020\u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u202f\u205f\u3000"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A value needs trimming only when it starts or ends with a space separator.
_EDGE_SPACE = r"^\p{Zs}|\p{Zs}$"


def clean_text(c: Column | str, upper: bool = False) -> Column:
    """Trim Unicode space separators from both ends; optionally upper-case.

    JVM-side expressions only, inside whole-stage code generation. Most
    values have nothing to trim, so an anchored check of the two ends runs
    first and the set-based ``btrim`` only on values that need it.
    """
    v = _col(c)
    out = F.when(v.rlike(_EDGE_SPACE), F.btrim(v, F.lit(SPACE_SEPARATORS))).otherwise(v)
    return F.upper(out) if upper else out


def is_blank(c: Column | str) -> Column:
    """True for text that is empty once space separators are trimmed."""
    return F.length(clean_text(c)) == 0
