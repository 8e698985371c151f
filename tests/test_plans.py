"""Physical plans have the shapes the design relies on."""

from sirenflow import schema as S
from sirenflow.catalog import IncidentTables
from sirenflow.plans import monthly_parts, raw_audit, reports, staging
from sirenflow.sources.tables import conform_raw


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python(spark, sf001):
    e = IncidentTables(spark, sf001).enriched
    for build in reports.REPORTS.values():
        p = _plan(build(e))
        assert "EvalPython" not in p and "PythonUDF" not in p


def test_lookups_are_broadcast(spark, sf001):
    p = _plan(IncidentTables(spark, sf001, share=False).enriched)
    assert p.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in p


def test_version_choice_combines_before_the_shuffle(spark, sf001):
    p = _plan(IncidentTables(spark, sf001, share=False).staged)
    assert "partial_max" in p
    assert "Window" not in p


def test_parquet_scan_prunes_columns_and_pushes_filters(spark, sf001):
    from sirenflow.sources import tables

    feed = tables.read_table(spark, tables.table_path(sf001, tables.FEED))
    p = _plan(feed.select("cad_incident_id", "borough").where("borough = 'BRONX'"))
    scan = [line for line in p.split("\n") if "FileScan parquet" in line][0]
    schema = scan.split("ReadSchema: ")[1]
    assert "cad_incident_id" in schema and "borough" in schema
    assert "incident_close_datetime" not in schema
    assert "EqualTo(borough,BRONX)" in scan


def _few_rows(spark):
    from sirenflow.sources.tables import conform_raw

    # Made up: one repeated row, and rows that differ only by NULL, empty text or place.
    rows = [("1", "a", None, "r1"), ("1", "a", None, "r2"), ("1", "a", "", "r1"), ("1", "", "a", "r1")]
    return conform_raw(spark.createDataFrame(rows, "cad_incident_id string, borough string, zipcode string, run_id string"))


def _shuffled_keys(df):
    return [line for line in _plan(df).split("\n") if "Exchange hashpartitioning" in line]


def test_repeated_rows_are_shuffled_by_digest(spark):
    from sirenflow.plans import raw_audit

    found = raw_audit.exact_duplicates(_few_rows(spark))
    assert [tuple(r) for r in found.collect()] == [("1", 2, 2)]
    assert not any("zipcode" in line for line in _shuffled_keys(found))


def test_load_summary_shuffles_digests(spark):
    from sirenflow.plans import raw_audit

    found = raw_audit.load_summary(_few_rows(spark))
    assert {r.run_id: (r.rows, r.repeated_rows) for r in found.collect()} == {"r1": (3, 0), "r2": (1, 0)}
    assert not any("zipcode" in line for line in _shuffled_keys(found))


def _below_first_shuffle(df):
    """The plan's steps between the first shuffle by id and the scan below it."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" in plan
    return plan.split("REPARTITION_BY_COL", 1)[1].split("Scan", 1)[0]


def test_wide_rows_are_shuffled_by_id_before_they_are_sorted_or_combined(spark):
    from sirenflow import schema as S
    from sirenflow.plans import history, staging

    # Made up: two versions of one incident, one of another, and two rows without an id.
    rows = [("1", "2025-05-01T10:00:00", "BRONX"), ("1", "2025-05-01T11:00:00", "QUEENS"), ("2", None, "BRONX"), (None, None, "BRONX"), (" ", "2025-05-02", "BRONX")]
    few = spark.createDataFrame(rows, "cad_incident_id string, incident_close_datetime string, borough string")
    raw = few.selectExpr(*[f if f in few.columns else f"string(null) as {f}" for f in S.RAW_FIELDS])
    for df in (staging.stage_incidents(raw), history.consolidate_versions(raw)):
        below = _below_first_shuffle(df)
        assert "Aggregate" not in below and "Sort" not in below
    staged = sorted((r.cad_incident_id or "", r.borough) for r in staging.stage_incidents(raw).collect())
    assert staged == sorted((r.cad_incident_id or "", r.borough) for r in staging.latest_versions(staging.clean_records(raw)).collect())
    assert ("1", "QUEENS") in staged


def test_versions_are_compared_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(raw_audit, "ROWS_PER_PART", 10)
    rows = [(f"{i}", "BRONX") for i in range(95)]
    feed = conform_raw(spark.createDataFrame(rows, "cad_incident_id string, borough string"))
    plan = raw_audit.field_changes(feed)._jdf.queryExecution().toString()
    assert "hashpartitioning(cad_incident_id" in plan and ", 10), REPARTITION_BY_NUM" in plan


def _made_up_loads(spark, rows):
    given = spark.createDataFrame(rows, f"cad_incident_id string, incident_datetime string, borough string, {S.RUN_ID} string, {S.INGESTION_TIME} string")
    return conform_raw(given)


def test_versions_of_loads_are_shuffled_by_id_before_they_are_sorted(spark):
    # Made up: one incident in two loads, and rows without an id.
    rows = [("1", None, "BRONX", "a", "2025-05-02"), ("1", None, "QUEENS", "b", "2025-05-03"), (None, None, "BRONX", "b", "2025-05-03"), (None, None, "BRONX", "b", "2025-05-03")]
    found = staging.latest_of_raw(_made_up_loads(spark, rows), per=(S.RUN_ID,))
    below = _below_first_shuffle(found)
    assert "Aggregate" not in below and "Sort" not in below
    assert sorted((r.cad_incident_id or "", r[S.RUN_ID], r.borough) for r in found.collect()) == [("", "b", "BRONX"), ("1", "a", "BRONX"), ("1", "b", "QUEENS")]


def test_a_refresh_chooses_versions_only_of_incidents_that_it_brings(spark, tmp_path, monkeypatch):
    # Made up: ten incidents of one month, one of which a second load moves to another borough.
    rows = [(f"{i}", "2025-05-01T10:00:00", "BRONX", "a", "2025-05-02") for i in range(10)]
    feed = _made_up_loads(spark, [*rows, ("3", "2025-05-01T11:00:00", "QUEENS", "b", "2025-05-03")])
    codes = [spark.createDataFrame([("x", "y")], f"{c} string, {d} string") for c, d in ((S.CALL_TYPE_CODE, S.CALL_TYPE_DESCRIPTION), (S.DISPOSITION_CODE, S.DISPOSITION_DESCRIPTION))]
    parts = monthly_parts.MonthlyParts(spark, str(tmp_path / "months"), *codes)
    parts.refresh(feed, ["a"])
    seen = []
    monkeypatch.setattr(monthly_parts, "latest_by_id", lambda rows: seen.append(rows.count()) or staging.latest_by_id(rows))
    assert parts.refresh(feed, ["b"]) == ["2025-05-01"]
    assert seen == [1, 2]
    assert sorted((r.cad_incident_id, r.borough) for r in parts.table().collect()) == [(f"{i}", "QUEENS" if i == 3 else "BRONX") for i in range(10)]
    assert sorted((r[S.RUN_ID], r.incidents, r.changed_incidents) for r in parts.changes().collect()) == [("a", 10, 10), ("b", 10, 1)]
