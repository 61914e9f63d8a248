"""Pit stops, tire strategies and the audit of silver, against SQL and on laps made up for the tests."""

import pytest
from pyspark.sql import functions as F

from pitwall.operators import quality, strategy
from pitwall.plans import analytics, transport

from conftest import check_against_sql


@pytest.mark.parametrize("job, sql", [
    (analytics.stint_pit_loss, strategy.STINT_PIT_LOSS_SQL),
    (analytics.race_strategies, strategy.RACE_STRATEGIES_SQL),
    (transport.source_to_silver_audit, quality.SOURCE_TO_SILVER_AUDIT_SQL),
])
def test_matches_sql(spark, sf01, job, sql):
    assert check_against_sql(job(spark, sf01), sf01, sql)


SILVER = ("race_year int, race_round int, session string, driver string, lap_number int, lap_time_ms long, tire_compound string, "
          "record_id string, event_timestamp int")
STOPS = "stop_id long, race_year long, race_round long, session string, driver string, in_lap long"


def _silver(spark, laps):
    return spark.createDataFrame([(2024, 1, "R", d, n, ms, c, f"{d}{n}", 0) for d, n, ms, c in laps], SILVER)


def test_stops_with_missing_laps(spark):
    laps = [("AAA", n, 90_000 + n, "SOFT" if n < 4 else None) for n in (1, 2, 3, 4, 6, 7)]
    stops = spark.createDataFrame([(1, 2024, 1, "R", "aaa ", 3), (1, 2024, 1, "R", "aaa ", 3), (2, 2024, 1, "R", "AAA", 4), (3, 2024, 1, "R", "AAA", None),
                                   (4, 2024, 1, "R", "BBB", 2)], STOPS)
    silver = _silver(spark, laps)
    got = {(r.driver, r.in_lap): tuple(r)[5:] for r in strategy.stint_pit_loss(silver, stops).collect()}
    assert got == {("AAA", 3): ("SOFT", None, 90_003, 90_004, 90_004.0, -1.0), ("AAA", 4): (None, None, 90_004, None, 90_004.0, None),
                   ("BBB", 2): (None,) * 6}
    # Three stints, two of them without a compound.
    found = strategy.race_strategies(silver, stops).collect()
    assert [(r.strategy, r.stints, r.drivers, r.laps) for r in found] == [("SOFT-UNKNOWN-UNKNOWN", 3, ["AAA"], 6)]


def test_every_driver_has_one_strategy(spark, sf01):
    rows = analytics.race_strategies(spark, sf01)
    drivers = rows.select("race_year", "race_round", "session", F.explode("drivers").alias("driver"))
    assert drivers.count() == drivers.distinct().count() > 0


def test_audit_counts_planted_differences(spark):
    source = spark.createDataFrame([(2024, 1, "R", d, float(n), 90_000_000 + us, 1, 1, 1, "SOFT") for d, n, us in
                                    [("aaa ", 1, 0), ("AAA", 2, 400), ("AAA", 3, 0), ("AAA", 3, 5_000_000), ("AAA", 4, 0)]],
                                   "race_year int, race_round int, session string, driver string, lap_number double, lap_time_us long, sector1_us long, sector2_us long, sector3_us long, compound string")
    silver = _silver(spark, [("AAA", 1, 90_001, None), ("AAA", 2, 90_002, None), ("AAA", 3, 95_000, None), ("AAA", 9, 90_000, None)])
    nowhere = silver.limit(1).withColumn("race_year", F.lit(None).cast("int"))
    got = {r.race_year: tuple(r)[3:] for r in quality.source_to_silver_audit(source, silver.union(nowhere)).collect()}
    assert got == {2024: (4, 4, 3, 1, 1, 1), None: (0, 1, 0, 0, 1, 0)}
