"""Source laps to ordered lap messages.

Incomplete laps are dropped before the running race time is summed, so race
time is the sum of kept laps.  Messages of a session are numbered ``seq`` in
race-time order, which is the order a live feed would publish them in.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, functions as F

from pitwall.functions.durations import format_duration_us
from pitwall.functions.records import iso_timestamp, record_id
from pitwall.operators.ordered import ordered_scan
from pitwall.schemas import SESSION_KEY

# The seven lap fields a message needs; a lap missing any of them is not sent.
LAP_FIELDS = ["driver", "lap_number", "lap_time_us", "sector1_us", "sector2_us", "sector3_us", "compound"]
# Chunk sizes of the ordered scans: laps per driver chunk, race time per session chunk.
LAPS_PER_CHUNK = 1000
RACE_TIME_CHUNK_US = 600_000_000


def select_lap_columns(source: DataFrame) -> DataFrame:
    """Session key and the seven lap fields."""
    return source.select(*SESSION_KEY, *LAP_FIELDS)


def drop_incomplete_laps(df: DataFrame) -> DataFrame:
    """Drop a lap if any of the seven lap fields is missing."""
    return df.dropna(how="any", subset=LAP_FIELDS)


def cumulative_race_time(df: DataFrame, laps_per_chunk: int = LAPS_PER_CHUNK) -> DataFrame:
    """``race_time_us``: running total of kept lap times per session and
    driver in lap-number order."""
    out = ordered_scan(
        df, SESSION_KEY + ["driver"],
        [F.col(c) for c in ["lap_number", "lap_time_us", "sector1_us", "sector2_us", "sector3_us", "compound"]],
        F.floor(F.col("lap_number") / laps_per_chunk), total="lap_time_us")
    return out.withColumnRenamed("_run_total", "race_time_us")


def order_by_race_time(df: DataFrame, chunk_us: int = RACE_TIME_CHUNK_US) -> DataFrame:
    """``seq``: 1-based position in the session ordered by race time, driver,
    lap number; ``gap_us``: race time since the previous completion by any
    driver of the session (the first is measured from zero)."""
    out = ordered_scan(
        df, SESSION_KEY,
        [F.col("race_time_us"), F.col("driver"), F.col("lap_number"), F.col("lap_time_us"),
         F.col("sector1_us"), F.col("sector2_us"), F.col("sector3_us"), F.col("compound")],
        F.floor(F.col("race_time_us") / chunk_us), previous=["race_time_us"], number=True)
    return (out.withColumnRenamed("_seq", "seq")
            .withColumn("gap_us", F.col("race_time_us") - F.coalesce(F.col("_prev_race_time_us"), F.lit(0)))
            .drop("_prev_race_time_us"))


def race_ordered_laps(source: DataFrame) -> DataFrame:
    """Complete laps with their race time, session position and gap."""
    return order_by_race_time(cumulative_race_time(drop_incomplete_laps(select_lap_columns(source))))


def lap_completion_gaps(source: DataFrame) -> DataFrame:
    return race_ordered_laps(source).select(*SESSION_KEY, "seq", "driver", "lap_number", "race_time_us", "gap_us")


def build_records(laps: DataFrame, event_ts: Column | None = None) -> DataFrame:
    """Lap message fields: formatted durations, stable record id and the
    publish time as ISO-8601 UTC text (now, unless given)."""
    ts = event_ts if event_ts is not None else iso_timestamp(F.current_timestamp())
    lap_time = format_duration_us("lap_time_us")
    return laps.select(
        *SESSION_KEY, "seq", "driver", "lap_number",
        lap_time.alias("lap_time"),
        format_duration_us("sector1_us").alias("sector1_time"),
        format_duration_us("sector2_us").alias("sector2_time"),
        format_duration_us("sector3_us").alias("sector3_time"),
        "compound",
        record_id("race_year", "race_round", "session", "driver", "lap_number", lap_time).alias("record_id"),
        ts.alias("event_ts"),
    )


def message_json(records: DataFrame) -> Column:
    """The 12-field lap message as JSON text, NULL fields written as null."""
    payload = F.struct(
        F.col("driver").alias("Driver"), F.col("lap_number").alias("LapNumber"),
        F.col("lap_time").alias("LapTime"), F.col("sector1_time").alias("Sector1Time"),
        F.col("sector2_time").alias("Sector2Time"), F.col("sector3_time").alias("Sector3Time"),
        F.col("compound").alias("Compound"), F.col("event_ts"),
        F.col("race_year"), F.col("race_round"), F.col("session"), F.col("record_id"))
    return F.to_json(payload, {"ignoreNullFields": "false"})


def replay_schedule(source: DataFrame, start: Column, speed_factor: float = 0.02) -> DataFrame:
    """Timed replay of every session from ``start``: a lap message is due at its
    race time times ``speed_factor``, ``delay_ms`` after the one before.  Decimal
    arithmetic keeps due times exact to the microsecond."""
    due_us = F.floor(F.col("race_time_us").cast("decimal(19,0)") * F.lit(Decimal(str(speed_factor)))).cast("long")
    return race_ordered_laps(source).select(
        *SESSION_KEY, "seq", "driver", "lap_number",
        record_id("race_year", "race_round", "session", "driver", "lap_number", format_duration_us("lap_time_us")).alias("record_id"),
        (F.col("gap_us") * F.lit(float(speed_factor)) / 1000).alias("delay_ms"),
        F.timestamp_micros(F.unix_micros(start) + due_us).alias("emit_at"))


_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in LAP_FIELDS)

# Race time and completion gaps of complete source laps, as SQL.
LAP_COMPLETION_GAPS_SQL = f"""
WITH k AS (SELECT * FROM lap_source WHERE {_COMPLETE}),
r AS (SELECT *, sum(lap_time_us) OVER (PARTITION BY race_year, race_round, session, driver
        ORDER BY lap_number, lap_time_us, sector1_us, sector2_us, sector3_us, compound
        ROWS UNBOUNDED PRECEDING) AS race_time_us FROM k),
s AS (SELECT *, row_number() OVER (PARTITION BY race_year, race_round, session
        ORDER BY race_time_us, driver, lap_number) AS seq FROM r)
SELECT race_year, race_round, session, seq, driver, lap_number, CAST(race_time_us AS BIGINT) AS race_time_us,
       CAST(race_time_us - coalesce(lag(race_time_us) OVER (PARTITION BY race_year, race_round, session ORDER BY seq), 0) AS BIGINT) AS gap_us
FROM s
"""
