"""Analytics jobs over silver laps built from the stored bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pitwall.operators import approx, gold, laps, race_plans, races, sessions, strategy
from pitwall.plans.common import bronze_rows, materialize, silver_laps
from pitwall.schemas import DRIVER_KEY

# Silver columns the multi-pass operators read.
_SCAN_COLUMNS = ["record_id", *DRIVER_KEY, "lap_number", "event_timestamp", "lap_time_ms", "tire_compound"]


def _stored_silver(spark: SparkSession, base: str) -> DataFrame:
    """Silver, pruned to the columns ordered scans use, written once to the
    work folder.  Ordered scans read their input twice (rows and per-chunk
    summary); reading a stored table twice is far cheaper than repeating the
    de-duplication shuffle over all of bronze."""
    return materialize(spark, silver_laps(spark, base).select(*_SCAN_COLUMNS), "silver")
from pitwall.sources.tables import read_table


def session_fastest_laps(spark: SparkSession, base: str) -> DataFrame:
    """Fastest-lap classification of every session."""
    return sessions.session_fastest_laps(silver_laps(spark, base))


def lap_positions(spark: SparkSession, base: str) -> DataFrame:
    """Running order after every lap."""
    return sessions.lap_positions(_stored_silver(spark, base))


def positions_gained(spark: SparkSession, base: str) -> DataFrame:
    """Positions gained between each driver's first and last counted lap."""
    positions = materialize(spark, sessions.lap_positions(_stored_silver(spark, base)), "positions")
    return sessions.positions_gained(positions)


def personal_best_deltas(spark: SparkSession, base: str) -> DataFrame:
    """Every lap's delta to the driver's best and personal-best flags."""
    return sessions.personal_best_deltas(_stored_silver(spark, base))


def tire_stints(spark: SparkSession, base: str) -> DataFrame:
    """Tire stints with length and pace."""
    return sessions.tire_stints(_stored_silver(spark, base))


def stint_degradation(spark: SparkSession, base: str) -> DataFrame:
    """Lap-time slope per stint."""
    return sessions.stint_degradation(_stored_silver(spark, base))


def theoretical_best_laps(spark: SparkSession, base: str) -> DataFrame:
    """Ideal lap from the best three sectors against the fastest lap."""
    return sessions.theoretical_best_laps(silver_laps(spark, base))


def fastest_sectors(spark: SparkSession, base: str) -> DataFrame:
    """Fastest time in each sector and its holders."""
    return sessions.fastest_sectors(silver_laps(spark, base))


def driver_consistency_ranking(spark: SparkSession, base: str, min_laps: int = 5) -> DataFrame:
    """Drivers ranked by the coefficient of variation of their lap times."""
    return sessions.driver_consistency_ranking(gold.driver_pace(silver_laps(spark, base)), min_laps)


def session_summary(spark: SparkSession, base: str) -> DataFrame:
    """One summary line per session."""
    return sessions.session_summary(silver_laps(spark, base))


def driver_season_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per driver and season totals."""
    return sessions.driver_season_summary(silver_laps(spark, base))


def compound_usage_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of laps and drivers per compound and session."""
    return sessions.compound_usage_share(silver_laps(spark, base))


def lap_time_histogram(spark: SparkSession, base: str, width_ms: int = 1000) -> DataFrame:
    """Lap-time distribution per session."""
    return sessions.lap_time_histogram(silver_laps(spark, base), width_ms)


def corrected_lap_report(spark: SparkSession, base: str) -> DataFrame:
    """Laps published in more than one version."""
    return sessions.corrected_lap_report(silver_laps(spark, base))


def clean_driver_pace(spark: SparkSession, base: str, threshold: float = 1.07) -> DataFrame:
    """Driver pace over representative laps only."""
    return sessions.clean_driver_pace(silver_laps(spark, base), threshold)


def sector_consistency(spark: SparkSession, base: str, threshold: float = 1.07) -> DataFrame:
    """Where each driver loses time: spread of the sector times per session."""
    return sessions.sector_consistency(silver_laps(spark, base), threshold)


def fuel_corrected_pace(spark: SparkSession, base: str, threshold: float = 1.07) -> DataFrame:
    """Driver pace without the session's trend over the lap number."""
    return sessions.fuel_corrected_pace(silver_laps(spark, base), threshold)


def replay_schedule(spark: SparkSession, base: str, start: str = "2026-01-01T00:00:00Z", speed_factor: float = 0.02) -> DataFrame:
    """When to send each lap message in a timed replay of all sessions."""
    return laps.replay_schedule(read_table(spark, base, "lap_source"), F.to_timestamp(F.lit(start)), speed_factor)


def lap_completion_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Race time at each lap completion and the gap to the previous one."""
    return laps.lap_completion_gaps(read_table(spark, base, "lap_source"))


def approx_lap_time_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate lap-time percentiles per session with a rank-error bound."""
    return approx.approx_lap_time_quantiles(silver_laps(spark, base))


def approx_distinct_records(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct record ids per session code and run."""
    return approx.approx_distinct_records(bronze_rows(spark, base))


def approx_heavy_drivers(spark: SparkSession, base: str, support: float = 0.02) -> DataFrame:
    """Drivers holding a large share of all laps."""
    return approx.heavy_drivers(silver_laps(spark, base), support)


def stint_pit_loss(spark: SparkSession, base: str) -> DataFrame:
    """What every pit stop cost against the driver's median racing lap."""
    return strategy.stint_pit_loss(_stored_silver(spark, base), read_table(spark, base, "pit_stops"))


def race_strategies(spark: SparkSession, base: str) -> DataFrame:
    """Tire strategies of every race and sprint, who ran them and how fast."""
    return strategy.race_strategies(_stored_silver(spark, base), read_table(spark, base, "pit_stops"))


def best_race_strategy(spark: SparkSession, base: str) -> DataFrame:
    """The fastest tire strategy for a race at each circuit, learned from past races."""
    return race_plans.best_race_strategies(_stored_silver(spark, base), read_table(spark, base, "pit_stops"), read_table(spark, base, "race_sessions"))


def race_results(spark: SparkSession, base: str) -> DataFrame:
    """Final classification of every race and sprint."""
    return races.race_results(silver_laps(spark, base))


def undercut_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Whether stopping before a rival paid off."""
    return races.undercut_outcomes(_stored_silver(spark, base), read_table(spark, base, "pit_stops"))
