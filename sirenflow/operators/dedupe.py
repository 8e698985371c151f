"""Keep one version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order_by``, then by every other column.

    Each ordering column is compared descending with NULLs last, and any
    remaining tie is broken on the other columns in their frame order, so the
    winner never depends on partitioning or arrival order. All NULL keys form
    one group.

    Written as ``max(struct(...))`` grouped by the key rather than as a
    ``row_number`` window: the aggregate runs partially before the shuffle,
    so repeated rows and a hot key (for instance every NULL id) collapse on
    the map side instead of landing whole in one task. Struct comparison
    treats a NULL field as smallest, which is exactly "descending, NULLs last"
    under ``max``.
    """
    keys = list(keys)
    order_by = list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.max(F.struct(*order_by, *rest)).alias("_latest")
    winner = F.col("_latest")
    return (
        df.groupBy(*keys)
        .agg(packed)
        .select(*keys, *[winner.getField(c).alias(c) for c in order_by + rest])
        .select(*df.columns)
    )
