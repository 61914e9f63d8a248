"""Session records as they fall, from the live lap topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pitwall.operators.ordered import ordered_scan
from pitwall.schemas import SESSION_KEY
from pitwall.sql import TYPED_MESSAGES_SQL, VALID_SQL
from pitwall.streaming.common import path_exists, run_to_completion
from pitwall.streaming.views import topic_laps

KEYS = ["topic", "partition", *SESSION_KEY]
OFFSETS_PER_CHUNK = 10_000
ALERTS = ("topic string, partition int, offset long, broker_time timestamp, race_year int, race_round int, session string, "
          "driver string, lap_number int, lap_time_ms long, previous_best_ms long, previous_driver string")


def record_laps(laps: DataFrame, earlier: DataFrame) -> DataFrame:
    """The laps that beat every lap before them in their session, with the time and
    driver they took the record from.

    ``laps`` come after those behind ``earlier``, the records so far.  The last record
    of a session is its best lap yet, so nothing else needs to be kept."""
    best = F.struct("lap_time_ms", "offset", "driver")
    laps = laps.select(*KEYS, "offset", "broker_time", "driver", "lap_number", "lap_time_ms", best.alias("best"))
    # A session that holds most messages is scanned in pieces.
    scanned = ordered_scan(laps, KEYS, [F.col("offset")], F.floor(F.col("offset") / OFFSETS_PER_CHUNK), minimum="best")
    beaten = lambda before: F.col(before).isNull() | (F.col("lap_time_ms") < F.col(before)["lap_time_ms"])
    scanned = scanned.where(beaten("_min_before"))
    known = earlier.groupBy(*(F.col(k).alias(f"_{k}") for k in KEYS)).agg(F.min(best).alias("_known"))
    both = scanned.join(known, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in KEYS], "left")
    both = both.withColumn("_before", F.least("_min_before", "_known")).where(beaten("_before"))
    return both.select("topic", "partition", "offset", "broker_time", *SESSION_KEY, "driver", "lap_number", "lap_time_ms",
                       F.col("_before.lap_time_ms").alias("previous_best_ms"), F.col("_before.driver").alias("previous_driver"))


def session_records(spark: SparkSession, topic: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Add an alert to the table at ``path`` for every session record on the topic, after
    every batch, until the backlog is drained; returns all alerts so far.

    A batch looks at the alerts of earlier batches only and replaces its own, so one that
    is repeated after a failure neither loses nor repeats an alert.  Batches must come in
    the order of offsets, as a broker delivers them."""
    def alerts(before: int | None = None) -> DataFrame:
        if not path_exists(spark, path):
            return spark.createDataFrame([], ALERTS)
        rows = spark.read.schema(f"{ALERTS}, batch long").parquet(path)
        return (rows if before is None else rows.where(F.col("batch") < before)).drop("batch")

    def write(batch: DataFrame, batch_id: int) -> None:
        laps = topic_laps(batch).withColumnsRenamed({"_kafka_topic": "topic", "_kafka_partition": "partition", "_kafka_offset": "offset"})
        found = record_laps(laps, alerts(before=batch_id)).withColumn("batch", F.lit(batch_id).cast("long"))
        found.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)

    query = topic.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_to_completion(query)
    return alerts()


_BEFORE_SQL = 'OVER (PARTITION BY topic, partition, race_year, race_round, session ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)'

STREAMING_SESSION_RECORDS_SQL = f"""
WITH v AS (SELECT * FROM ({TYPED_MESSAGES_SQL}) t WHERE {VALID_SQL}),
b AS (SELECT *, min((lap_time_ms, "offset", driver_id)) {_BEFORE_SQL} AS best FROM v)
SELECT topic, partition, "offset", "timestamp" AS broker_time, race_year, race_round, session, driver_id AS driver, lap_number, lap_time_ms,
       best[1] AS previous_best_ms, best[3] AS previous_driver
FROM b WHERE best IS NULL OR lap_time_ms < best[1]
"""
