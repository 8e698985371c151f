"""Reading stored tables: the raw feed, the page log and the two lookups."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sirenflow import schema as S

FEED = "incident_feed"
PAGES = "api_pages"
PULL_TOTALS = "pull_totals"
CALL_TYPES = "call_types"
DISPOSITIONS = "dispositions"


def table_path(data_dir: str, name: str) -> str:
    """Location of a table named ``name`` stored as Parquet under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table; filters and projections push down to the scan."""
    return spark.read.parquet(path)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw incident table: 31 text fields, run id and load time."""
    return conform_raw(read_table(spark, table_path(data_dir, FEED)))


def conform_raw(df: DataFrame) -> DataFrame:
    """Align any landed batch to the raw schema.

    Missing fields become NULL text, extra fields are dropped and values are
    read as text, so a pull in which a field was absent throughout still
    stages.
    """
    present = set(df.columns)
    cols = []
    for f in S.RAW_FIELDS + [S.RUN_ID]:
        cols.append((F.col(f).cast("string") if f in present else F.lit(None).cast("string")).alias(f))
    t = S.INGESTION_TIME
    cols.append((F.col(t).cast("timestamp_ntz") if t in present else F.lit(None).cast("timestamp_ntz")).alias(t))
    return df.select(*cols)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of page requests made by paged pulls."""
    return read_table(spark, table_path(data_dir, PAGES))


def read_call_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call-type lookup: ``call_type_code``, ``call_type_description`` (text)."""
    return read_table(spark, table_path(data_dir, CALL_TYPES)).select(
        F.col(S.CALL_TYPE_CODE).cast("string"), F.col(S.CALL_TYPE_DESCRIPTION).cast("string")
    )


def read_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disposition lookup: ``disposition_code``, ``disposition_description`` (text)."""
    return read_table(spark, table_path(data_dir, DISPOSITIONS)).select(
        F.col(S.DISPOSITION_CODE).cast("string"), F.col(S.DISPOSITION_DESCRIPTION).cast("string")
    )


def read_lookup(spark: SparkSession, path: str, code: str, description: str) -> DataFrame:
    """Read a two-column code/description CSV with a header row.

    Both columns are read as text under an explicit schema, so numeric-looking
    codes keep their exact spelling. Quoted fields may hold commas; CRLF line
    ends, backslashes, line breaks, non-ASCII text and outer spaces are kept as
    written; an empty value is NULL, quoted or not.
    """
    schema = T.StructType(
        [T.StructField(code, T.StringType(), True), T.StructField(description, T.StringType(), True)]
    )
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return rows.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in (code, description)])
