"""Silver and gold against their SQL statements, plus hand-made edge rows."""

import pytest
from pyspark.sql import Row, functions as F

from pitwall.operators import gold
from pitwall.operators.silver import SILVER_LAPS_SQL, build_silver
from pitwall.plans import analytics, layers
from pitwall.plans.common import silver_laps
from pitwall.sources.tables import work_dir
from pitwall import schemas

from conftest import check_against_sql


def test_silver_matches_sql(spark, sf01):
    check_against_sql(silver_laps(spark, sf01), sf01, SILVER_LAPS_SQL)


def test_gold_tables_match_sql(spark, sf01):
    silver = silver_laps(spark, sf01)
    check_against_sql(gold.driver_pace(silver), sf01, gold.DRIVER_PACE_SQL)
    check_against_sql(gold.tire_performance(silver), sf01, gold.TIRE_PERFORMANCE_SQL)
    check_against_sql(gold.sector_analysis(silver), sf01, gold.SECTOR_ANALYSIS_SQL)


def test_build_gold_tables_counts(spark, sf001):
    counts = {r.table_name: r.row_count for r in layers.build_gold_tables(spark, sf001).collect()}
    silver = silver_laps(spark, sf001)
    assert counts["driver_pace"] == counts["sector_analysis"] == silver.select(*schemas.DRIVER_KEY).distinct().count()
    assert counts["tire_performance"] == silver.select(*schemas.SESSION_KEY, "tire_compound").distinct().count()


def _bronze(spark, rows):
    return spark.createDataFrame([Row(**{f: r.get(f) for f in schemas.BRONZE_FIELDS}) for r in rows], schemas.BRONZE)


def _valid(**over):
    row = dict(Driver="ZED", LapNumber=2.0, LapTime="00:01:31:4160", Sector1Time="00:00:30:1000",
               Sector2Time="00:00:20:3160", Sector3Time="00:00:41:0000", Compound="HARD",
               event_ts="2024-05-04T10:00:00.250000+00:00", race_year=2026, race_round=1, session="R",
               record_id="a" * 40, _kafka_topic="laps", _kafka_partition=0, _kafka_offset=1,
               _kafka_timestamp=1714816801000, _bronze_written_at="2024-05-04T10:00:02.500000+00:00")
    row.update(over)
    return row


def test_silver_edge_rows(spark):
    rows = [
        _valid(record_id="keep", Driver=" zed ", Compound="soft "),
        _valid(record_id="keep", _kafka_offset=2),                       # later copy of the same lap
        _valid(record_id="bad_ts", event_ts="not-a-time"),
        _valid(record_id="bad_lap", LapTime="NaT"),
        _valid(record_id="blank", Driver="   "),
        _valid(record_id=None),
        _valid(record_id="frac", LapNumber=2.9, Sector2Time="00:00:3x:1000"),
        _valid(record_id="legacy", LapTime="0 days 00:01:31.416000", Sector1Time="00:00:32.001"),
        _valid(record_id="dup_valid", event_ts="junk", _kafka_offset=5),  # invalid copy first by offset
        _valid(record_id="dup_valid", _kafka_offset=9),
    ]
    out = {r.record_id: r for r in build_silver(_bronze(spark, rows)).collect()}
    assert set(out) == {"keep", "frac", "legacy", "dup_valid"}
    assert (out["keep"].driver, out["keep"].tire_compound, out["keep"]._kafka_offset) == ("ZED", "SOFT", 1)
    assert out["frac"].lap_number == 2 and out["frac"].sector2_ms is None
    assert out["legacy"].lap_time_ms == 91416 and out["legacy"].sector1_ms == 32001
    assert out["dup_valid"]._kafka_offset == 9


def test_gold_from_stored_silver_behind_quality_checks(spark, sf001):
    root = work_dir(spark, "gold-test")
    silver = layers.build_silver_laps(spark, sf001, out=f"{root}/silver")
    rows = layers.gold_from_silver(spark, f"{root}/silver", out=f"{root}/gold").groupBy("table_name").agg(F.count("*").alias("n"), F.sum("laps").alias("laps"))
    found = {r.table_name: (r.n, r.laps) for r in rows.collect()}
    drivers = silver.select(*schemas.DRIVER_KEY).distinct().count()
    assert found["driver_pace"] == (drivers, silver.count()) and found["sector_analysis"] == (drivers, None)
    assert found["tire_performance"][1] == silver.count()
    # A table that fails a check leaves gold as it was.
    silver.limit(5).withColumn("tire_compound", F.lit(None).cast("string")).write.parquet(f"{root}/bad")
    silver.drop("sector1_ms").write.parquet(f"{root}/narrow")
    for name in ("bad", "narrow"):
        with pytest.raises(ValueError):
            layers.gold_from_silver(spark, f"{root}/{name}", out=f"{root}/gold", null_compounds=0.5)
    assert spark.read.parquet(f"{root}/gold/driver_pace").count() == drivers


def test_replay_schedule_follows_race_time(spark, sf001):
    plan = analytics.replay_schedule(spark, sf001)
    gaps = analytics.lap_completion_gaps(spark, sf001).select(*schemas.SESSION_KEY, "seq", "race_time_us")
    both = plan.join(gaps, [*schemas.SESSION_KEY, "seq"])
    start_us = 1767225600_000_000
    assert both.count() == plan.count() == gaps.count() > 0
    # A factor of 0.02 is a fiftieth, in whole microseconds.
    assert both.where(F.unix_micros("emit_at") != start_us + F.expr("race_time_us div 50")).count() == 0
    assert analytics.replay_schedule(spark, sf001, speed_factor=0).where(F.unix_micros("emit_at") != start_us).count() == 0
