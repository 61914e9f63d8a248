"""Bronze to silver: type, validate, de-duplicate.

Validation runs before de-duplication so that an invalid copy of a record can
never displace a valid one.  De-duplication keeps the earliest valid copy of
each ``record_id`` (by producer time, then partition and offset), which makes
reruns repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from pitwall import schemas
from pitwall.functions.durations import parse_duration_ms
from pitwall.functions.records import record_id
from pitwall.functions.tokens import normalize_code
from pitwall.sql import SILVER_LAPS_SQL, TYPED_LAPS_SQL, VALID_SQL, over_silver

__all__ = ["SILVER_LAPS_SQL", "build_silver", "dedupe_records", "is_valid", "project_silver",
           "reject_reason", "repaired_laps", "type_laps", "valid_laps", "REJECT_REASONS", "REPAIRED_LAPS_SQL"]

# Validation checks in the order a rejected row reports them.
REJECT_REASONS = ["missing_record_id", "bad_event_ts", "missing_lap_number", "bad_lap_time", "blank_driver"]


def type_laps(bronze: DataFrame) -> DataFrame:
    """Add the typed silver columns to bronze rows, without filtering.

    The raw ``Driver`` column is kept: column names resolve case-insensitively,
    so the silver ``driver`` alias is only added by :func:`project_silver`."""
    return bronze.withColumns({
        "event_timestamp": F.try_to_timestamp(F.col("event_ts")),
        "bronze_written_at": F.try_to_timestamp(F.col("_bronze_written_at")),
        "driver_id": normalize_code("Driver"),
        "lap_number": F.col("LapNumber").try_cast("int"),
        "lap_time_ms": parse_duration_ms("LapTime"),
        "sector1_ms": parse_duration_ms("Sector1Time"),
        "sector2_ms": parse_duration_ms("Sector2Time"),
        "sector3_ms": parse_duration_ms("Sector3Time"),
        "tire_compound": normalize_code("Compound"),
    })


def reject_reason() -> Column:
    """First failing validation check of a typed row, NULL when it is valid."""
    checks = [
        F.col("record_id").isNull(),
        F.col("event_timestamp").isNull(),
        F.col("lap_number").isNull(),
        F.col("lap_time_ms").isNull(),
        F.col("driver_id").isNull() | (F.col("driver_id") == ""),
    ]
    expr = None
    for reason, failed in zip(REJECT_REASONS, checks):
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def is_valid() -> Column:
    """The silver validity rule on typed rows."""
    return (F.col("record_id").isNotNull() & F.col("event_timestamp").isNotNull()
            & F.col("lap_number").isNotNull() & F.col("lap_time_ms").isNotNull()
            & F.col("driver_id").isNotNull() & (F.col("driver_id") != ""))


def valid_laps(bronze: DataFrame) -> DataFrame:
    """Typed bronze rows that pass validation, copies included."""
    return type_laps(bronze).where(is_valid())


#: What tells apart copies with the same time, partition and offset.  Without the
#: sector times, so that jobs that don't use those needn't read them.
TIE_COLUMNS = ["race_year", "race_round", "session", "driver_id", "lap_number", "lap_time_ms", "tire_compound"]


def dedupe_records(df: DataFrame, key: str = "record_id", ties: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the earliest copy by producer time, then partition
    and offset, then by the content of the columns ``ties`` (all if None), so
    every run keeps the same values of those.  ``row_number() == 1`` plans as a
    partial window group limit before the shuffle, so a key repeated on many
    rows is reduced map-side."""
    w = Window.partitionBy(key).orderBy(
        F.col("event_timestamp").asc_nulls_last(), F.col("_kafka_partition").asc_nulls_last(),
        F.col("_kafka_offset").asc_nulls_last(), F.xxhash64(*(ties or df.columns)))
    return df.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def project_silver(df: DataFrame, *more: str) -> DataFrame:
    """The silver columns in their fixed order, then ``more``."""
    aliases = {"driver": F.col("driver_id").alias("driver"), "lap_time": F.col("lap_time_ms").alias("lap_time")}
    return df.select(*[aliases.get(c, F.col(c)) for c in schemas.SILVER_COLUMNS], *more)


def build_silver(bronze: DataFrame) -> DataFrame:
    """Typed, validated, de-duplicated silver laps from bronze rows."""
    return project_silver(dedupe_records(valid_laps(bronze), ties=TIE_COLUMNS))


def repaired_laps(bronze: DataFrame) -> DataFrame:
    """Rejected bronze rows that are valid laps once what is damaged is made up from the
    rest: silver columns and ``repaired``, the names of those made up.  Copies stay.

    The record id is hashed anew, the broker's time stands in for the producer's and the
    sum of the sectors for the lap time."""
    repairs = {
        "event_timestamp": F.timestamp_millis("_kafka_timestamp"),
        "lap_time_ms": F.col("sector1_ms") + F.col("sector2_ms") + F.col("sector3_ms"),
        "record_id": record_id("race_year", "race_round", "session", "Driver", "LapNumber", "LapTime"),
    }
    damaged = F.array_compact(F.array(*(F.when(F.col(c).isNull(), F.lit(c)) for c in repairs)))
    rows = type_laps(bronze).where(~is_valid()).withColumn("repaired", damaged)
    rows = rows.withColumns({c: F.coalesce(F.col(c), repair) for c, repair in repairs.items()}).where(is_valid())
    return project_silver(rows, "repaired")


REPAIRED_LAPS_SQL = over_silver(f"""
, t AS ({TYPED_LAPS_SQL}),
r AS (SELECT race_year, race_round, session, driver_id, lap_number, _kafka_partition, _kafka_offset,
             coalesce(record_id, sha1(concat_ws('|', coalesce(CAST(race_year AS VARCHAR), 'None'), coalesce(CAST(race_round AS VARCHAR), 'None'),
                 coalesce(session, 'None'), coalesce(Driver, 'None'), coalesce(CAST(LapNumber AS VARCHAR), 'None'), coalesce(LapTime, 'None')))) AS record_id,
             coalesce(event_timestamp, CAST(epoch_ms(_kafka_timestamp) AS TIMESTAMPTZ)) AS event_timestamp,
             coalesce(lap_time_ms, sector1_ms + sector2_ms + sector3_ms) AS lap_time_ms,
             [x FOR x IN [CASE WHEN t.event_timestamp IS NULL THEN 'event_timestamp' END, CASE WHEN t.lap_time_ms IS NULL THEN 'lap_time_ms' END,
                          CASE WHEN t.record_id IS NULL THEN 'record_id' END] IF x IS NOT NULL] AS repaired
      FROM t WHERE NOT ({VALID_SQL}))
SELECT record_id, race_year, race_round, session, driver_id AS driver, lap_number, lap_time_ms, event_timestamp, repaired
FROM r WHERE {VALID_SQL} AND record_id NOT IN (SELECT record_id FROM silver)
AND NOT EXISTS (SELECT 1 FROM silver s WHERE s.race_year IS NOT DISTINCT FROM r.race_year AND s.race_round IS NOT DISTINCT FROM r.race_round
                AND s.session IS NOT DISTINCT FROM r.session AND s.driver = r.driver_id AND s.lap_number = r.lap_number)
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY event_timestamp, _kafka_partition, _kafka_offset) = 1
""")
