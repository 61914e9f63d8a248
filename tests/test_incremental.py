"""Incremental merge and gold refresh, the end-to-end flow, and the
approximate summaries against exact answers."""

import math

from pyspark.sql import functions as F

from pitwall.operators import gold
from pitwall.operators.silver import SILVER_LAPS_SQL
from pitwall.plans import analytics, incremental, pipeline
from pitwall.plans.common import bronze_rows, silver_laps
from pitwall.sources.tables import work_dir

from conftest import check_against_sql, run_sql


def test_merge_equals_full_build_and_is_idempotent(spark, sf01):
    root = work_dir(spark, "merge-test")
    merged = incremental.merge_bronze_into_silver(spark, sf01, out=root)
    cols = ["record_id", "race_year", "race_round", "session", "driver", "lap_number", "lap_time_ms"]
    got = [tuple(r) for r in merged.select(*cols).collect()]
    want = run_sql(sf01, f"SELECT {', '.join(cols)} FROM ({SILVER_LAPS_SQL})")
    assert sorted(map(str, got)) == sorted(map(str, want))
    _, increment = incremental.split_by_landing(bronze_rows(spark, sf01))
    assert incremental.merge_into_silver(spark, increment, f"{root}/silver") == 0


def test_refresh_equals_full_gold(spark, sf01):
    check_against_sql(incremental.refresh_gold_for_sessions(spark, sf01), sf01, gold.DRIVER_PACE_SQL)


def test_only_folders_of_touched_seasons_are_read(spark, tmp_path):
    rows = [(2024, 1), (2025, 2), (None, 3)]
    spark.createDataFrame(rows, "race_year int, n int").write.partitionBy("race_year").parquet(str(tmp_path / "t"))
    table = spark.read.parquet(str(tmp_path / "t"))
    for years, want in (([2024], {1}), ([None, 2025], {2, 3}), ([], set())):
        found = incremental.in_seasons(table, years)
        assert {r.n for r in found.collect()} == want
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert not years or "race_year" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_end_to_end_rerun_leaves_gold_unchanged(spark, sf001):
    root = work_dir(spark, "e2e-test")
    first = pipeline.run_lap_timing_end_to_end(spark, sf001, "run_1", root)
    rows1 = sorted(map(tuple, first.collect()), key=str)
    second = pipeline.run_lap_timing_end_to_end(spark, sf001, "run_2", root)
    rows2 = sorted(map(tuple, second.collect()), key=str)
    assert rows1 == rows2 and len(rows1) > 0
    runs = spark.read.json(f"{root}/bronze").select("run_id").distinct().count()
    assert runs == 2


def test_approx_quantiles_rank_bound(spark, sf01):
    got = analytics.approx_lap_time_quantiles(spark, sf01).collect()
    silver = silver_laps(spark, sf01).select("race_year", "race_round", "session", "lap_time_ms").collect()
    groups = {}
    for r in silver:
        groups.setdefault((r[0], r[1], r[2]), []).append(r[3])
    for row in got:
        vals = sorted(groups[(row.race_year, row.race_round, row.session)])
        n = len(vals)
        assert row.laps == n and row.p10_ms <= row.p50_ms <= row.p90_ms
        for q, v in ((0.1, row.p10_ms), (0.5, row.p50_ms), (0.9, row.p90_ms)):
            lo = 1 + sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = math.ceil(q * n)
            assert v in vals and (lo - 0.01 * n <= target <= hi + 0.01 * n)


def test_approx_distinct_within_bound(spark, sf01):
    got = analytics.approx_distinct_records(spark, sf01).collect()
    exact = {(r[0], r[1]): (r[2], r[3]) for r in run_sql(
        sf01, "SELECT session, run_id, count(*), count(DISTINCT record_id) FROM bronze_laps GROUP BY ALL")}
    for r in got:
        rows, distinct = exact[(r.session, r.run_id)]
        assert r.rows == rows and abs(r.distinct_ids - distinct) <= max(1, 0.05 * distinct)


def test_heavy_drivers(spark, sf01):
    got = {r.driver: r.laps_estimate for r in analytics.approx_heavy_drivers(spark, sf01).collect()}
    silver = silver_laps(spark, sf01)
    n = silver.count()
    exact = {r[0]: r[1] for r in silver.groupBy("driver").count().collect()}
    for d, c in exact.items():
        if c >= 0.02 * n:
            assert d in got
        if c < 0.01 * n:
            assert d not in got
    for d, est in got.items():
        assert abs(est - exact[d]) <= 0.005 * n


def test_end_to_end_matches_sql(spark, sf01):
    check_against_sql(pipeline.run_lap_timing_end_to_end(spark, sf01), sf01, pipeline.END_TO_END_DRIVER_PACE_SQL)
