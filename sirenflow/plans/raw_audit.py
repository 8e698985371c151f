"""Audits of the raw feed: what each load brought, what failed to parse, what repeats.

All of these read the raw table directly. Where a result needs distinct
values per group, the rows are first reduced by a grouping that Spark combines
on the map side, so repeated rows and hot values never reach one task whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sirenflow import schema as S
from sirenflow.functions import clean_text, is_blank, safe_int, safe_timestamp
from sirenflow.plans.staging import clean_records, latest_versions


def _parsed(raw_field: str, value: Column) -> Column:
    """The parsed value of a typed raw field, or the value itself for text fields."""
    staged = S.RAW_TO_STAGED[raw_field]
    if staged in S.TIME_COLUMNS:
        return safe_timestamp(value)
    if staged in S.INT_COLUMNS:
        return safe_int(value)
    return value


def extract_window(feed: DataFrame, start: str = S.EXTRACT_START, end: str = S.EXTRACT_END) -> DataFrame:
    """Raw rows whose parsed incident time lies in [start, end], both inclusive; rows unchanged."""
    t = safe_timestamp("incident_datetime")
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return feed.where(t.between(lo, hi))


def _content() -> Column:
    """A SHA-256 digest of the 31 raw fields, byte for byte; it stands for a whole row in a shuffle.

    Lengths go before the values, so that neither NULL and empty text nor two
    ways to divide the same text get one digest.
    """
    parts = [F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), F.col(f)), F.lit("-")) for f in S.RAW_FIELDS]
    return F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256)).alias("content")


def load_summary(feed: DataFrame) -> DataFrame:
    """Per load: rows, distinct ids, missing ids, repeated rows and incident-time range."""
    tid = clean_text("cad_incident_id")
    t = safe_timestamp("incident_datetime")
    per_load = feed.groupBy(S.RUN_ID).agg(
        F.max(S.INGESTION_TIME).alias(S.INGESTION_TIME),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(tid).alias("distinct_ids"),
        F.count(F.when(tid.isNull() | (F.length(tid) == 0), 1)).alias("null_ids"),
        F.min(t).alias("min_incident_time"),
        F.max(t).alias("max_incident_time"),
    )
    distinct_rows = feed.select(S.RUN_ID, S.INGESTION_TIME, _content()).distinct().groupBy(S.RUN_ID).agg(F.count(F.lit(1)).alias("_distinct"))
    return per_load.join(distinct_rows, S.RUN_ID).select(
        S.RUN_ID,
        S.INGESTION_TIME,
        F.col("rows").cast("bigint"),
        F.col("distinct_ids").cast("bigint"),
        F.col("null_ids").cast("bigint"),
        (F.col("rows") - F.col("_distinct")).cast("bigint").alias("repeated_rows"),
        "min_incident_time",
        "max_incident_time",
    )


def _typed_fields() -> list[str]:
    return S.RAW_TIME_FIELDS + S.RAW_INT_FIELDS


def unparseable_values(feed: DataFrame) -> DataFrame:
    """One row per raw row and typed field whose non-NULL value parses to NULL.

    Columns: run_id, cad_incident_id (trimmed), field (raw name), raw_value.
    Repeated raw rows give repeated output rows.
    """
    cells = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("field"),
                    F.col(f).alias("raw_value"),
                    (F.col(f).isNotNull() & _parsed(f, F.col(f)).isNull()).alias("bad"),
                )
                for f in _typed_fields()
            ]
        )
    )
    return (
        feed.select(S.RUN_ID, clean_text("cad_incident_id").alias("cad_incident_id"), cells)
        .where("bad")
        .select(S.RUN_ID, "cad_incident_id", "field", "raw_value")
    )


def field_profile(feed: DataFrame) -> DataFrame:
    """Per raw field: NULLs, blanks, distinct values, unparseable values and longest value.

    The 31 fields are unpivoted to (field, value) and grouped by both, so each
    distinct value is counted and parsed once; partial aggregation collapses
    common values before the shuffle.
    """
    pairs = feed.select(
        F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in S.RAW_FIELDS]))
    )
    values = pairs.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
    typed = F.lit(None).cast("boolean")
    for f in _typed_fields():
        typed = F.when(F.col("field") == f, _parsed(f, F.col("value")).isNull()).otherwise(typed)
    is_typed = F.col("field").isin(_typed_fields())
    present = F.col("value").isNotNull()
    return values.groupBy("field").agg(
        F.sum(F.when(~present, F.col("n")).otherwise(0)).cast("bigint").alias("null_count"),
        F.sum(F.when(present & is_blank("value"), F.col("n")).otherwise(0)).cast("bigint").alias("blank_count"),
        F.count("value").cast("bigint").alias("distinct_values"),
        F.when(
            F.first(is_typed),
            F.sum(F.when(present & typed, F.col("n")).otherwise(0)),
        ).cast("bigint").alias("unparseable_count"),
        F.max(F.length("value")).cast("int").alias("max_length"),
    )


def exact_duplicates(feed: DataFrame) -> DataFrame:
    """Raw contents (31 fields, byte for byte) landed two or more times, with copies and loads."""
    per_load = feed.groupBy(_content(), "cad_incident_id", S.RUN_ID).agg(F.count(F.lit(1)).alias("n"))
    per_content = per_load.groupBy("content", "cad_incident_id").agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("loads")
    )
    return per_content.where(F.col("copies") >= 2).select(
        "cad_incident_id", F.col("copies").cast("bigint"), F.col("loads").cast("bigint")
    )


def _one_row(*counts: DataFrame) -> DataFrame:
    """Join one-row tables of counts into one row, each computed once."""
    stacked = [
        df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("bigint").alias("v")) for c in df.columns]))) for df in counts
    ]
    names = [c for df in counts for c in df.columns]
    return reduce(DataFrame.unionByName, stacked).agg(*[F.max(F.when(F.col("metric") == n, F.col("v"))).alias(n) for n in names])


def reconciliation(feed: DataFrame) -> DataFrame:
    """Row counts from raw records to staged incidents, one step at a time.

    ``id_groups - dropped_borough = staged_rows`` holds by construction: the
    staged count is taken from the same latest versions the drop is counted on.
    """
    tid = clean_text("cad_incident_id")
    latest = latest_versions(clean_records(feed))
    dropped = F.col("borough").isNull() | (F.col("borough") == S.UNKNOWN_BOROUGH)
    raw_counts = feed.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(tid.isNull() | (F.length(tid) == 0), 1)).alias("null_id_rows"),
    )
    groups = latest.agg(
        F.count(F.lit(1)).alias("id_groups"),
        F.count(F.when(dropped, 1)).alias("dropped_borough"),
        F.count(F.when(~dropped, 1)).alias("staged_rows"),
    )
    distinct = feed.select(*S.RAW_FIELDS).distinct().agg(F.count(F.lit(1)).alias("distinct_raw_rows"))
    return _one_row(raw_counts, distinct, groups).select(
        "raw_rows", "distinct_raw_rows", "null_id_rows", "id_groups", "dropped_borough", "staged_rows"
    )


def version_counts(feed: DataFrame) -> DataFrame:
    """Per trimmed id with two or more raw rows: rows, distinct cleaned versions, loads, load span."""
    cleaned = clean_records(feed, keep=(S.RUN_ID, S.INGESTION_TIME)).where(F.col("cad_incident_id").isNotNull())
    rest = [c for c in S.STAGED_COLUMNS if c != "cad_incident_id"]
    # Collapse repeats (same cleaned content in one load) before counting.
    per_content = cleaned.groupBy(*S.STAGED_COLUMNS, S.RUN_ID).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(S.INGESTION_TIME).alias("t0"),
        F.max(S.INGESTION_TIME).alias("t1"),
    )
    out = per_content.groupBy("cad_incident_id").agg(
        F.sum("n").alias("row_count"),
        F.count_distinct(F.struct(*rest)).alias("distinct_versions"),
        F.count_distinct(S.RUN_ID).alias("loads"),
        F.min("t0").alias("first_loaded"),
        F.max("t1").alias("last_loaded"),
    )
    return out.where(F.col("row_count") >= 2).select(
        "cad_incident_id",
        F.col("row_count").cast("bigint"),
        F.col("distinct_versions").cast("bigint"),
        F.col("loads").cast("bigint"),
        "first_loaded",
        "last_loaded",
    )


# Rows of the feed per task where versions are compared field by field.
ROWS_PER_PART = 100_000


def field_changes(feed: DataFrame) -> DataFrame:
    """Per staged field: incidents whose field changed between consecutive loads, and changed pairs.

    Versions are distinct cleaned rows (31 fields and load time) with an id.
    Every version of a load is compared with every version of the id's
    previous load, by counting: for each field the differing pairs are all
    pairs minus those that agree, and these are the sum over values of the
    product of both loads' counts of that value. So an id costs rows in
    proportion to its versions, not to their pairs. All steps work within one
    id, so the rows are shuffled by id once, into parts of bounded size: each
    version becomes thirty rows there.
    """
    fields = [c for c in S.STAGED_COLUMNS if c != "cad_incident_id"]
    key = "cad_incident_id"
    parts = feed.count() // ROWS_PER_PART + 1
    versions = clean_records(feed, keep=(S.INGESTION_TIME,)).where(F.col(key).isNotNull()).repartition(parts, key).distinct()
    by_load = Window.partitionBy(key).orderBy(S.INGESTION_TIME)
    numbered = versions.withColumn("load", F.dense_rank().over(by_load)).withColumn("loads", F.max("load").over(Window.partitionBy(key)))
    cells = numbered.where("loads > 1").select(
        key, "load", F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields]))
    )
    values = cells.groupBy(key, "field", "value", "load").agg(F.count("*").alias("n"))
    same_value = Window.partitionBy(key, "field", "value").orderBy("load")
    follows = F.lag("load").over(same_value) == F.col("load") - 1
    values = values.withColumn("agree", F.when(follows, F.col("n") * F.lag("n").over(same_value)).otherwise(0))
    steps = values.groupBy(key, "field", "load").agg(F.sum("n").alias("n"), F.sum("agree").alias("agree"))
    pairs = F.col("n") * F.lag("n").over(Window.partitionBy(key, "field").orderBy("load"))
    differing = steps.select(key, "field", (pairs - F.col("agree")).alias("diff")).where("diff > 0")
    per_field = differing.groupBy("field").agg(
        F.count_distinct("cad_incident_id").alias("changed_incidents"), F.sum("diff").alias("changes")
    )
    all_fields = feed.sparkSession.range(1).select(F.explode(F.array(*[F.lit(f) for f in fields])).alias("field"))
    return all_fields.join(per_field, "field", "left").select(
        "field",
        F.coalesce("changed_incidents", F.lit(0)).cast("bigint").alias("changed_incidents"),
        F.coalesce("changes", F.lit(0)).cast("bigint").alias("changes"),
    )


# Delay buckets of a landed row, by hours from incident time to load time.
DELAY_BUCKETS = [(24, "under_1d"), (24 * 7, "1d_to_7d"), (24 * 30, "7d_to_30d")]
DELAY_OVER = "over_30d"


def arrival_delays(feed: DataFrame) -> DataFrame:
    """Rows per cleaned borough and delay bucket, with the greatest delay in hours."""
    t = safe_timestamp("incident_datetime")
    hours = F.timestamp_diff("MICROSECOND", t, F.col(S.INGESTION_TIME)).cast("double") / F.lit(3_600_000_000.0)
    bucket = None
    for limit, label in DELAY_BUCKETS:
        cond = hours < limit
        bucket = F.when(cond, label) if bucket is None else bucket.when(cond, label)
    bucket = bucket.otherwise(DELAY_OVER)
    rows = feed.where(t.isNotNull()).select(
        clean_text("borough", upper=True).alias("borough"), hours.alias("h"), bucket.alias("delay_bucket")
    )
    return rows.groupBy("borough", "delay_bucket").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.max("h").alias("max_delay_hours")
    )


def approx_distinct_by_area_month(feed: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct incidents per dispatch area and year-month, by HyperLogLog sketches.

    A sketch with ``2 ** lg_k`` registers has a standard error below 1%. It
    holds a small group's hashes one by one, so small counts come out nearly exact.
    """
    t = safe_timestamp("incident_datetime")
    rows = feed.select(
        clean_text("incident_dispatch_area").alias("incident_dispatch_area"),
        F.date_format(t, "yyyy-MM").alias("year_month"),
        clean_text("cad_incident_id").alias("id"),
    ).where(F.col("id").isNotNull() & F.col("year_month").isNotNull())
    return rows.groupBy("incident_dispatch_area", "year_month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)).cast("bigint").alias("approx_incidents")
    )


def heavy_call_types(feed: DataFrame, share: float = 0.02) -> DataFrame:
    """Initial call types making up at least ``share`` of raw rows, with their row counts.

    Counts are exact: one partially aggregated shuffle over the (few) distinct
    codes, which also absorbs a code that carries a large part of all rows.
    """
    code = clean_text("initial_call_type").alias("initial_call_type")
    counts = feed.groupBy(code).agg(F.count(F.lit(1)).alias("approx_rows"))
    least = share * feed.count()
    return counts.where(F.col("approx_rows") >= F.lit(least)).select("initial_call_type", F.col("approx_rows").cast("bigint"))
