"""Streaming jobs over the stored topic dump and bronze.

The stored ``lap_messages`` table is a dump of the lap topic.  Jobs replay it
onto a file topic in several segments and consume it with Structured
Streaming exactly as they would consume a broker; the stored ``bronze_laps``
table is replayed the same way for the jobs that stream bronze.  All state,
checkpoints and output live in a fresh folder under the cluster's checkpoint
directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pitwall import schemas
from pitwall.functions.tokens import safe_token
from pitwall.operators.bronze import route_records
from pitwall.operators.silver import build_silver
from pitwall.plans.common import bronze_rows
from pitwall.sources import bronze_store
from pitwall.sources.tables import read_table, work_dir
from pitwall.sources.topic import LapTopic, files_needed, stage_topic
from pitwall.streaming import records, views
from pitwall.streaming.common import path_exists
from pitwall.streaming.ingest import ingest_bronze
from pitwall.streaming.replace import replace_session

BRONZE_COLUMNS = schemas.BRONZE_FIELDS + ["raw", "session_key", "driver_key", "run_id"]
SEGMENTS = 8


def _topic(spark: SparkSession, base: str, root: str) -> LapTopic:
    return stage_topic(read_table(spark, base, "lap_messages"), f"{root}/topic", SEGMENTS)


def _bronze_stream(spark: SparkSession, base: str, root: str, segments_per_batch: int | None = 1) -> DataFrame:
    """The stored bronze replayed as a stream: ``SEGMENTS`` segments in offset
    order, ``segments_per_batch`` per micro-batch (``None``: all in one batch)."""
    path = f"{root}/bronze_replay"
    rows = bronze_rows(spark, base)
    files = files_needed(rows, SEGMENTS)
    rows.repartitionByRange(SEGMENTS * files, "_kafka_partition", "_kafka_offset").write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    reader = spark.readStream.schema(stored.schema)
    if segments_per_batch:
        reader = reader.option("maxFilesPerTrigger", segments_per_batch * files)
    return reader.parquet(path)


def ingest_bronze_stream(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """Land every message of the lap topic in bronze; returns the landed rows."""
    root = work_dir(spark, "ingest")
    ingest_bronze(spark, _topic(spark, base, root), f"{root}/bronze", f"{root}/checkpoints", run_id=run_id)
    return bronze_store.read_store(spark, f"{root}/bronze").select(*BRONZE_COLUMNS)


def ingest_bronze_restart(spark: SparkSession, base: str, run_id: str | None = "restart",
                          stop_after_batches: int = 2) -> DataFrame:
    """Ingest, stop after some committed batches, restart from the checkpoint
    until drained; returns landed copies per topic offset."""
    root = work_dir(spark, "restart")
    topic = _topic(spark, base, root)
    first = ingest_bronze(spark, topic, f"{root}/bronze", f"{root}/checkpoints", run_id=run_id,
                          max_per_trigger=1, stop_after_batches=stop_after_batches)
    if first.drained:
        raise RuntimeError("the first run drained the topic; nothing was left for the restart")
    ingest_bronze(spark, topic, f"{root}/bronze", f"{root}/checkpoints", run_id=run_id, max_per_trigger=1)
    landed = bronze_store.read_store(spark, f"{root}/bronze")
    return landed.groupBy("_kafka_topic", "_kafka_partition", "_kafka_offset").agg(F.count(F.lit(1)).alias("copies"))


def ingest_bronze_from_offsets(spark: SparkSession, base: str, starting="earliest") -> DataFrame:
    """Ingest from the earliest offsets, the latest, or a start per partition."""
    root = work_dir(spark, "offsets")
    ingest_bronze(spark, _topic(spark, base, root), f"{root}/bronze", f"{root}/checkpoints", starting=starting)
    columns = ["_kafka_topic", "_kafka_partition", "_kafka_offset", "record_id"]
    if not path_exists(spark, f"{root}/bronze"):
        return spark.createDataFrame([], bronze_store.STORE_SCHEMA).select(*columns)
    return bronze_store.read_store(spark, f"{root}/bronze").select(*columns)


def rerun_bronze_with_run_tag(spark: SparkSession, base: str, runs: tuple[str, str] = ("run_a", "run_b")) -> DataFrame:
    """Ingest the topic twice under two run tags; per tag, rows landed and the
    silver row count over both runs together."""
    root = work_dir(spark, "rerun")
    topic = _topic(spark, base, root)
    for tag in runs:
        ingest_bronze(spark, topic, f"{root}/bronze", f"{root}/checkpoints", run_id=tag)
    landed = bronze_store.read_store(spark, f"{root}/bronze")
    silver_rows = build_silver(landed).count()
    return landed.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "silver_rows", F.lit(silver_rows).cast("bigint"))


def compact_bronze_store(spark: SparkSession, base: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Upkeep of a store that ingest goes on writing to: stop midway, compact, resume
    from the old checkpoint, compact again.  Returns rows and data files per shard."""
    root = work_dir(spark, "compact")
    topic = _topic(spark, base, root)
    for stop in (SEGMENTS // 2, None):
        ingest_bronze(spark, topic, f"{root}/bronze", f"{root}/checkpoints", max_per_trigger=1, stop_after_batches=stop)
        bronze_store.compact(spark, f"{root}/bronze", rows_per_file)
    return bronze_store.shard_files(spark, f"{root}/bronze").select("session_key", "driver_key", "rows", "files")


def prune_bronze_runs(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Land the stored bronze in a store, then free it of rerun shards that hold nothing
    new; returns every shard with its rows and whether it was removed."""
    store = f"{out or work_dir(spark, 'prune')}/bronze"
    run = F.nullif(safe_token("run_id", ""), F.lit(""))
    bronze_store.write_batch(_routed_stored_bronze(spark, base).withColumn("run_id", run), store, 0)
    return bronze_store.prune_runs(spark, store)


def replace_bronze_session(spark: SparkSession, base: str, target: str | None = "R") -> DataFrame:
    """Land the stored bronze in the store, then clear every shard of one
    session code (all races and runs) and land that session's messages from
    the topic; returns rows per session key afterwards."""
    root = work_dir(spark, "replace")
    store = f"{root}/bronze"
    bronze_store.write_batch(_routed_stored_bronze(spark, base), store, 0)
    replace_session(spark, read_table(spark, base, "lap_messages"), store, target)
    landed = bronze_store.read_store(spark, store)
    return landed.groupBy("session_key").agg(F.count(F.lit(1)).alias("rows"))


def _routed_stored_bronze(spark: SparkSession, base: str) -> DataFrame:
    return route_records(bronze_rows(spark, base)).withColumn("raw", F.lit(None).cast("string"))


def streaming_silver_laps(spark: SparkSession, base: str) -> DataFrame:
    """Silver maintained from a bronze stream, de-duplicated across batches."""
    root = work_dir(spark, "stream-silver")
    return views.silver_stream(spark, _bronze_stream(spark, base, root), f"{root}/silver", f"{root}/checkpoint")


def _gold(spark: SparkSession, base: str, table: str) -> DataFrame:
    root = work_dir(spark, f"stream-{table}")
    return views.gold_stream(spark, _bronze_stream(spark, base, root), table, f"{root}/{table}", f"{root}/checkpoint")


def streaming_driver_pace(spark: SparkSession, base: str) -> DataFrame:
    """Driver pace kept current from a bronze stream."""
    return _gold(spark, base, "driver_pace")


def streaming_tire_performance(spark: SparkSession, base: str) -> DataFrame:
    """Tire performance kept current from a bronze stream."""
    return _gold(spark, base, "tire_performance")


def streaming_sector_analysis(spark: SparkSession, base: str) -> DataFrame:
    """Sector analysis kept current from a bronze stream."""
    return _gold(spark, base, "sector_analysis")


def streaming_laps_per_window(spark: SparkSession, base: str, files_per_batch: int | None = None) -> DataFrame:
    """Valid laps per session in ten-minute windows of producer time.  By
    default the stored table arrives as one backfill batch, so no lap is late;
    with ``files_per_batch`` it arrives in pieces and laps behind the
    watermark are dropped."""
    root = work_dir(spark, "stream-windows")
    return views.laps_per_window(spark, _bronze_stream(spark, base, root, files_per_batch), f"{root}/windows",
                                 f"{root}/checkpoint")


def streaming_shard_counts(spark: SparkSession, base: str) -> DataFrame:
    """Running message count per bronze shard."""
    root = work_dir(spark, "stream-shards")
    topic = _topic(spark, base, root)
    return views.shard_counts(spark, topic.read_stream(spark, max_per_trigger=1), f"{root}/counts", f"{root}/checkpoint")


def streaming_late_messages(spark: SparkSession, base: str, late_after_seconds: int = 60) -> DataFrame:
    """Messages reaching the broker long after their producer time."""
    root = work_dir(spark, "stream-late")
    topic = _topic(spark, base, root)
    return views.late_messages(spark, topic.read_stream(spark, max_per_trigger=1), f"{root}/late",
                               f"{root}/checkpoint", late_after_seconds)


def live_timing_board(spark: SparkSession, base: str) -> DataFrame:
    """Live timing board per session and driver from the topic."""
    root = work_dir(spark, "stream-board")
    topic = _topic(spark, base, root)
    return views.live_timing_board(spark, topic.read_stream(spark, max_per_trigger=1), f"{root}/board", f"{root}/checkpoint")


def streaming_session_records(spark: SparkSession, base: str) -> DataFrame:
    """An alert for every lap that beats the best of its session so far."""
    root = work_dir(spark, "stream-records")
    return records.session_records(spark, _topic(spark, base, root).read_stream(spark), f"{root}/alerts", f"{root}/checkpoint")


def streaming_bad_messages(spark: SparkSession, base: str) -> DataFrame:
    """Dead-letter table of unreadable or invalid messages; good ones land in bronze."""
    root = work_dir(spark, "stream-dlq")
    ingest_bronze(spark, _topic(spark, base, root), f"{root}/bronze", f"{root}/checkpoints",
                  max_per_trigger=1, dead_letter_path=f"{root}/dead_letter")
    kinds = "partition int, offset long, timestamp timestamp, value string, reason string"
    return spark.read.schema(kinds).parquet(f"{root}/dead_letter").drop("batch_id")
