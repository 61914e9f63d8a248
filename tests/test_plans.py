"""Physical plan checks: no Python evaluation, no single-partition exchange,
pruned and filtered scans, and partial work before shuffles."""

import pytest

from pitwall.operators import dimensions, gold, sessions
from pitwall.plans.common import silver_laps


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    gold.driver_pace, gold.tire_performance, gold.sector_analysis, sessions.lap_positions,
    sessions.personal_best_deltas, sessions.tire_stints, sessions.session_summary, sessions.clean_driver_pace,
    sessions.fastest_sectors, sessions.stint_degradation,
])
def test_no_python_and_no_single_partition(spark, sf001, build):
    plan = _plan(build(silver_laps(spark, sf001)))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan


def test_scan_is_pruned_and_filtered(spark, sf001):
    plan = _plan(gold.driver_pace(silver_laps(spark, sf001)))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(event_ts), IsNotNull(LapNumber), IsNotNull(record_id)]" in scan
    assert "Sector1Time" not in scan and "_bronze_written_at" not in scan  # columns pruned


def test_dedupe_limits_before_shuffle(spark, sf001):
    plan = _plan(silver_laps(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    agg = _plan(gold.driver_pace(silver_laps(spark, sf001)))
    assert "partial_avg" in agg


def test_dimension_join_not_forced_to_broadcast(spark, sf001):
    drivers = spark.read.parquet(f"{sf001}/drivers.parquet")
    sessions_ = spark.read.parquet(f"{sf001}/race_sessions.parquet")
    df = dimensions.enrich_driver_pace(gold.driver_pace(silver_laps(spark, sf001)), drivers, sessions_)
    logical = df._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" not in logical.lower()
