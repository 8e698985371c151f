"""The two code lookups as published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenflow import schema as S


def labelled_lookups(call_types: DataFrame, dispositions: DataFrame) -> DataFrame:
    """Rows of both lookups as (lookup, code, description), values exactly as stored."""
    calls = call_types.select(
        F.lit("call_types").alias("lookup"),
        F.col(S.CALL_TYPE_CODE).cast("string").alias("code"),
        F.col(S.CALL_TYPE_DESCRIPTION).cast("string").alias("description"),
    )
    outcomes = dispositions.select(
        F.lit("dispositions").alias("lookup"),
        F.col(S.DISPOSITION_CODE).cast("string").alias("code"),
        F.col(S.DISPOSITION_DESCRIPTION).cast("string").alias("description"),
    )
    return calls.unionByName(outcomes)
