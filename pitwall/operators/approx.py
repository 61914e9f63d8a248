"""Approximate summaries with stated error bounds, for questions that do not
need an exact de-duplication or sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pitwall.schemas import SESSION_KEY


def approx_lap_time_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th percentile lap time per session from a
    Greenwald-Khanna summary: each value occurs in the data and its rank is
    within ``laps / accuracy`` of the exact one; summaries merge map-side."""
    q = F.percentile_approx("lap_time_ms", [0.1, 0.5, 0.9], accuracy)
    return silver.groupBy(*SESSION_KEY).agg(F.count(F.lit(1)).alias("laps"), q.alias("q")).select(
        *SESSION_KEY, "laps", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(["p10_ms", "p50_ms", "p90_ms"])])


def approx_distinct_records(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and HyperLogLog++ distinct record ids per session code and run,
    without de-duplicating (relative standard deviation ``rsd``)."""
    return bronze.groupBy("session", "run_id").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("record_id", rsd).alias("distinct_ids"))


def heavy_drivers(silver: DataFrame, support: float = 0.02) -> DataFrame:
    """Drivers holding at least ``support`` of all silver laps.  Counting is a
    single aggregation whose map-side combine leaves one partial count per
    driver and task, so the counts are exact (error 0) at the cost of one
    pass; the total comes from the same partial counts."""
    counts = silver.groupBy("driver").agg(F.count(F.lit(1)).alias("laps_estimate")).persist()
    n = counts.agg(F.sum("laps_estimate")).first()[0] or 0
    return counts.where(F.col("laps_estimate") >= F.lit(support * n)).select(
        "driver", "laps_estimate", (F.col("laps_estimate") / F.lit(n)).alias("share"))
