"""Invariants of staging, enrichment and the count reports."""

from pyspark.sql import functions as F

from sirenflow.catalog import IncidentTables
from sirenflow.plans import reports, staging


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_staging_ignores_partitioning_order_and_repeats(spark, odd):
    t = IncidentTables(spark, odd, share=False)
    base = staging.stage_incidents(t.feed)
    shuffled = t.feed.repartition(13, F.rand(7)).orderBy(F.rand(3))
    assert _same(staging.stage_incidents(shuffled), base)
    assert _same(staging.stage_incidents(t.feed.unionByName(t.feed)), base)


def test_counts_sum_to_enriched_rows(spark, odd):
    t = IncidentTables(spark, odd, share=False)
    e = t.enriched
    n = t.staged.count()
    assert e.count() == n
    for build, col in [
        (reports.incidents_by_weekday, "total_incidents"),
        (reports.borough_ranking, "total_incidents"),
        (reports.response_mix, "total_incidents"),
        (reports.counts_by_final_call_type, "total_incidents"),
        (reports.counts_by_initial_call_type, "total_incidents"),
    ]:
        assert build(e).agg(F.sum(col)).collect()[0][0] == n, build.__name__
