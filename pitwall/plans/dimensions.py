"""Jobs joining laps with the session calendar and the driver dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators import dimensions as dim
from pitwall.operators.gold import driver_pace
from pitwall.plans.common import silver_laps
from pitwall.sources.tables import read_table


def _t(spark, base, name):
    return read_table(spark, base, name)


def enrich_driver_pace(spark: SparkSession, base: str) -> DataFrame:
    """Driver pace with driver and session attributes."""
    return dim.enrich_driver_pace(driver_pace(silver_laps(spark, base)), _t(spark, base, "drivers"),
                                  _t(spark, base, "race_sessions"))


def calendar_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Sessions with laps against the calendar."""
    return dim.calendar_coverage(silver_laps(spark, base), _t(spark, base, "race_sessions"))


def driver_dimension_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Drivers with laps but no driver row for the season."""
    return dim.driver_dimension_gaps(silver_laps(spark, base), _t(spark, base, "drivers"))


def race_distance_check(spark: SparkSession, base: str) -> DataFrame:
    """Laps completed against the scheduled race distance."""
    silver = silver_laps(spark, base)
    return dim.race_distance_check(silver, driver_pace(silver), _t(spark, base, "race_sessions"))


def teammate_pace_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Gap to the best teammate in each session."""
    return dim.teammate_pace_gaps(driver_pace(silver_laps(spark, base)), _t(spark, base, "drivers"))


def circuit_pace_trends(spark: SparkSession, base: str) -> DataFrame:
    """Fastest lap per circuit, season and session code over the years."""
    return dim.circuit_pace_trends(silver_laps(spark, base), _t(spark, base, "race_sessions"))


def lap_record_progression(spark: SparkSession, base: str) -> DataFrame:
    """Seasons in which each circuit's lap record improved."""
    return dim.lap_record_progression(silver_laps(spark, base), _t(spark, base, "race_sessions"))


def driver_head_to_head(spark: SparkSession, base: str) -> DataFrame:
    """Season head-to-head of every two drivers."""
    return dim.driver_head_to_head(driver_pace(silver_laps(spark, base)))
