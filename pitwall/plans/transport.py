"""Jobs over the stored bronze and the lap topic: landing reports, quality
checks, source scans and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pitwall.functions.durations import format_duration_us, parse_modern_duration_ms
from pitwall.operators import bronze as br
from pitwall.operators import laps, quality
from pitwall.operators.silver import build_silver
from pitwall.plans.common import bronze_rows
from pitwall.sources.layers import write_silver
from pitwall.sources.tables import read_table, scan_laps, table_path, work_dir
from pitwall.sources.topic import LapTopic


def bronze_shard_counts(spark: SparkSession, base: str) -> DataFrame:
    """Landed records per bronze shard."""
    return br.shard_counts(bronze_rows(spark, base))


def duplicate_delivery_report(spark: SparkSession, base: str) -> DataFrame:
    """Record ids landed more than once."""
    return br.duplicate_delivery_report(bronze_rows(spark, base))


def landing_latency_stats(spark: SparkSession, base: str) -> DataFrame:
    """Broker-to-landing delay per topic partition."""
    return br.landing_latency_stats(bronze_rows(spark, base))


def rerun_consistency_report(spark: SparkSession, base: str) -> DataFrame:
    """Laps of every rerun tag against the default run."""
    return br.rerun_consistency_report(bronze_rows(spark, base))


def offset_gap_report(spark: SparkSession, base: str) -> DataFrame:
    """Offset ranges and missing offsets per topic partition."""
    return br.offset_gap_report(read_table(spark, base, "lap_messages"))


def unknown_payload_keys(spark: SparkSession, base: str) -> DataFrame:
    """Payload keys beyond the known message fields."""
    return br.unknown_payload_keys(read_table(spark, base, "lap_messages"))


def typed_lap_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every topic message decoded and typed."""
    return br.typed_lap_messages(read_table(spark, base, "lap_messages"))


def lap_quality_checks(spark: SparkSession, base: str) -> DataFrame:
    """Rows failing each quality rule."""
    return quality.lap_quality_checks(bronze_rows(spark, base))


def quarantine_bad_laps(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write rejected bronze rows to a quarantine table with their reason,
    and silver from the valid rows only; returns the quarantine table."""
    root = out or work_dir(spark, "quarantine")
    bronze = bronze_rows(spark, base)
    quality.quarantine(bronze).write.mode("overwrite").parquet(f"{root}/quarantine")
    write_silver(build_silver(bronze), f"{root}/silver", files=None)
    return spark.read.parquet(f"{root}/quarantine")


def source_to_silver_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per session, source laps that silver lacks, has changed or has from nowhere."""
    return quality.source_to_silver_audit(read_table(spark, base, "lap_source"), build_silver(bronze_rows(spark, base)))


def scan_session_laps(spark: SparkSession, base: str, year: int | None = 2026, round: int | None = 1,
                      session: str | None = "Q") -> DataFrame:
    """Source laps of the chosen sessions."""
    return scan_laps(spark, table_path(base, "lap_source"), year, round, session)


DURATION_COLUMNS = ["lap_time_us", "sector1_us", "sector2_us", "sector3_us"]


def duration_roundtrip_check(spark: SparkSession, base: str) -> DataFrame:
    """Every source duration formatted to wire text and parsed back, counted
    by outcome per column."""
    src = read_table(spark, base, "lap_source")
    stack = ", ".join(f"'{c}', `{c}`" for c in DURATION_COLUMNS)
    long = src.selectExpr(f"stack({len(DURATION_COLUMNS)}, {stack}) AS (column_name, us)").where(F.col("us").isNotNull())
    # Columns of their own, so that every text is made and parsed once.
    long = long.withColumn("text", format_duration_us("us")).withColumn("parsed", parse_modern_duration_ms("text"))
    parsed, expected = F.col("parsed"), F.floor(F.col("us") / 1000)
    outcome = (F.when(parsed.isNull(), "unparseable").when(parsed == expected, "exact")
               .when(F.abs(parsed - expected) == 1, "off_by_rounding").otherwise("other"))
    return long.groupBy("column_name", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("values"))


def publish_lap_messages(spark: SparkSession, base: str, topic: LapTopic | None = None) -> DataFrame:
    """Turn source laps into ordered lap messages and publish them to the lap
    topic; returns the published records."""
    topic = topic or LapTopic(path=work_dir(spark, "topic"))
    records = laps.build_records(laps.race_ordered_laps(read_table(spark, base, "lap_source")))
    staged = work_dir(spark, "messages")
    records.write.mode("overwrite").parquet(staged)
    records = spark.read.parquet(staged)
    topic.publish(records, laps.message_json(records), F.col("seq"))
    return records


DURATION_ROUNDTRIP_CHECK_SQL = """
WITH l AS (UNPIVOT (SELECT lap_time_us, sector1_us, sector2_us, sector3_us FROM lap_source)
           ON lap_time_us, sector1_us, sector2_us, sector3_us INTO NAME column_name VALUE us),
t AS (SELECT column_name, us, CAST(round_even(us / 100.0, 0) AS BIGINT) AS ticks FROM l),
f AS (SELECT column_name, us, ticks // 10000 AS s, ticks % 10000 AS frac FROM t),
p AS (SELECT column_name, us, CASE WHEN s // 3600 < 100 THEN (s // 3600 * 60 + (s // 60) % 60) * 60000 + (s % 60) * 1000 + frac // 10 END AS parsed
      FROM f)
SELECT column_name, CASE WHEN parsed IS NULL THEN 'unparseable' WHEN parsed = us // 1000 THEN 'exact'
                         WHEN abs(parsed - us // 1000) = 1 THEN 'off_by_rounding' ELSE 'other' END AS outcome, count(*) AS "values"
FROM p GROUP BY ALL
"""

SCAN_SESSION_LAPS_SQL = "SELECT * FROM lap_source WHERE race_year = 2026 AND race_round = 1 AND session = 'Q'"
