"""Silver to gold: the three standing aggregates.

Each is one hash aggregation with partial aggregation before the shuffle, so a
driver holding a large share of all laps costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pitwall.schemas import DRIVER_KEY, SESSION_KEY
from pitwall.sql import over_silver


def driver_pace(silver: DataFrame) -> DataFrame:
    """Per session and driver: mean, fastest and sample deviation of lap
    time and the number of laps.  NULL key parts form their own groups."""
    return silver.groupBy(*DRIVER_KEY).agg(
        F.avg("lap_time_ms").alias("avg_lap_time_ms"),
        F.min("lap_time_ms").alias("fastest_lap_ms"),
        F.stddev_samp("lap_time_ms").alias("lap_std_dev_ms"),
        F.count(F.lit(1)).alias("laps_completed"),
    )


def tire_performance(silver: DataFrame) -> DataFrame:
    """Per session and compound, all drivers pooled: mean lap time and laps."""
    return silver.groupBy(*SESSION_KEY, "tire_compound").agg(
        F.avg("lap_time_ms").alias("avg_lap_time_ms"),
        F.count(F.lit(1)).alias("laps_run"),
    )


def sector_analysis(silver: DataFrame) -> DataFrame:
    """Per session and driver: mean of each sector, each skipping its own NULLs."""
    return silver.groupBy(*DRIVER_KEY).agg(
        F.avg("sector1_ms").alias("avg_sector1_ms"),
        F.avg("sector2_ms").alias("avg_sector2_ms"),
        F.avg("sector3_ms").alias("avg_sector3_ms"),
    )


GOLD_TABLES = {
    "driver_pace": driver_pace,
    "tire_performance": tire_performance,
    "sector_analysis": sector_analysis,
}


def build_gold(silver: DataFrame) -> dict[str, DataFrame]:
    """The three gold tables by name, in write order."""
    return {name: build(silver) for name, build in GOLD_TABLES.items()}

DRIVER_PACE_SQL = over_silver("""
SELECT race_year, race_round, session, driver, avg(lap_time_ms) AS avg_lap_time_ms,
       min(lap_time_ms) AS fastest_lap_ms, stddev_samp(lap_time_ms) AS lap_std_dev_ms,
       count(*) AS laps_completed
FROM silver GROUP BY race_year, race_round, session, driver
""")

TIRE_PERFORMANCE_SQL = over_silver("""
SELECT race_year, race_round, session, tire_compound, avg(lap_time_ms) AS avg_lap_time_ms,
       count(*) AS laps_run
FROM silver GROUP BY race_year, race_round, session, tire_compound
""")

SECTOR_ANALYSIS_SQL = over_silver("""
SELECT race_year, race_round, session, driver, avg(sector1_ms) AS avg_sector1_ms,
       avg(sector2_ms) AS avg_sector2_ms, avg(sector3_ms) AS avg_sector3_ms
FROM silver GROUP BY race_year, race_round, session, driver
""")
