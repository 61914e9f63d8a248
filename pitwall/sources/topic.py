"""The lap topic.

Messages travel on a topic with Kafka's record layout (key, value, topic,
partition, offset, timestamp, timestampType).  Two transports share it:

- ``kafka``: a real broker, read and written with Spark's Kafka connector;
- ``files``: a folder of Parquet segments with the same columns, for
  environments without a broker.  Publishing appends a segment; a stream
  reads segments as they appear.

A session always stays on one partition, and offsets number a partition's
messages in publish order.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from pitwall import schemas
from pitwall.operators.ordered import null_safe_keys

#: Rows that one task reads at a time from a staged topic.
ROWS_PER_FILE = 100_000


@dataclass(frozen=True)
class LapTopic:
    """Where the lap topic lives.  ``path`` selects the file transport,
    ``bootstrap_servers`` the Kafka transport."""

    name: str = "f1_lap_times"
    path: str | None = None
    bootstrap_servers: str | None = None
    partitions: int = 12
    #: Files that hold one segment of a file topic.
    segment_files: int = 1

    @property
    def is_kafka(self) -> bool:
        return self.bootstrap_servers is not None

    # -- reading ----------------------------------------------------------
    def read(self, spark: SparkSession) -> DataFrame:
        """The whole topic as a batch DataFrame."""
        if self.is_kafka:
            return (spark.read.format("kafka").option("kafka.bootstrap.servers", self.bootstrap_servers)
                    .option("subscribe", self.name).option("startingOffsets", "earliest").load())
        return spark.read.schema(schemas.TOPIC).parquet(self.path)

    def read_stream(self, spark: SparkSession, starting: str | dict = "earliest",
                    max_per_trigger: int | None = None) -> DataFrame:
        """The topic as a stream.  On Kafka, ``starting`` and the rate limit
        are the connector's own options; on files, the rate limit counts
        segments, and the starting position is applied by the ingest job (see
        :mod:`pitwall.streaming.ingest`)."""
        if self.is_kafka:
            reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", self.bootstrap_servers)
                      .option("subscribe", self.name))
            if isinstance(starting, dict):
                starting = json.dumps({self.name: {str(p): o for p, o in starting.items()}})
            reader = reader.option("startingOffsets", starting)
            if max_per_trigger:
                reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
            return reader.load()
        reader = spark.readStream.schema(schemas.TOPIC)
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_per_trigger * self.segment_files)
        return reader.parquet(self.path)

    # -- writing ----------------------------------------------------------
    def publish(self, records: DataFrame, value: Column, order: Column, timestamp: Column | None = None,
                segment_rows: int | None = None) -> DataFrame:
        """Send ``value`` of every row, unkeyed.

        Rows of one session go to one partition (a hash of the session key)
        in ``order``.  On Kafka the broker assigns offsets; on files they are
        assigned here: the session's position plus the number of messages of
        earlier sessions on the same partition, computed from per-session
        counts so no partition is ordered in a single task.  Returns the
        topic records written."""
        part = F.pmod(F.xxhash64(*[F.col(k) for k in schemas.SESSION_KEY]), F.lit(self.partitions)).cast("int")
        msgs = records.withColumns({"partition": part, "_order": order, "value": value.cast("binary")})
        if self.is_kafka:
            (kafka_records(msgs, self.name).write.format("kafka")
             .option("kafka.bootstrap.servers", self.bootstrap_servers).save())
            return msgs
        spark = records.sparkSession
        taken = self.next_offsets(spark)
        per_session = msgs.groupBy("partition", *schemas.SESSION_KEY).agg(F.count(F.lit(1)).alias("_n"))
        w = Window.partitionBy("partition").orderBy(*[F.col(k).asc_nulls_first() for k in schemas.SESSION_KEY])
        per_session = per_session.withColumn(
            "_base", F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        if taken:
            after = spark.createDataFrame(list(taken.items()), "partition int, _next long")
            per_session = per_session.join(after, "partition", "left").withColumn(
                "_base", F.col("_base") + F.coalesce(F.col("_next"), F.lit(0)))
        left, nk = null_safe_keys(msgs, schemas.SESSION_KEY)
        right, _ = null_safe_keys(per_session.select("partition", *schemas.SESSION_KEY, "_base"), schemas.SESSION_KEY)
        joined = left.join(right.drop(*schemas.SESSION_KEY), ["partition"] + nk, "inner").drop(*nk)
        ts = timestamp if timestamp is not None else F.current_timestamp()
        out = joined.select(
            F.lit(None).cast("binary").alias("key"), "value", F.lit(self.name).alias("topic"), "partition",
            (F.col("_base") + F.col("_order") - 1).cast("bigint").alias("offset"),
            ts.alias("timestamp"), F.lit(0).alias("timestampType"))
        out = out.repartitionByRange("partition", "offset").sortWithinPartitions("partition", "offset")
        out.write.mode("append").parquet(self.path)
        return out

    def next_offsets(self, spark: SparkSession) -> dict[int, int]:
        """The offset after the last message of each partition that has one."""
        try:
            existing = self.read(spark)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {r["partition"]: r["last"] + 1 for r in existing.groupBy("partition").agg(F.max("offset").alias("last")).collect()}


def kafka_records(messages: DataFrame, name: str) -> DataFrame:
    """What is sent to the broker: every message names its partition, and a
    session's messages are sent by one task in their order."""
    ordered = messages.repartition("partition", *schemas.SESSION_KEY).sortWithinPartitions(*schemas.SESSION_KEY, "_order")
    return ordered.select("value", F.lit(name).alias("topic"), "partition")


def files_needed(rows: DataFrame, segments: int, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Files for each of ``segments`` equal parts of ``rows``, so that many tasks share a large part."""
    return max(1, math.ceil(rows.count() / (segments * rows_per_file)))


def stage_topic(records: DataFrame, path: str, segments: int = 8, rows_per_file: int = ROWS_PER_FILE) -> LapTopic:
    """Copy stored topic records (Kafka layout) onto a file topic at ``path``
    as ``segments`` Parquet segments in offset order, so a stream replays them
    in several micro-batches.  A segment of more than ``rows_per_file`` rows has
    several files.  Rows are unchanged."""
    files = files_needed(records, segments, rows_per_file)
    (records.select(*[F.col(f.name).cast(f.dataType) for f in schemas.TOPIC.fields])
     .repartitionByRange(segments * files, "partition", "offset").sortWithinPartitions("partition", "offset")
     .write.mode("append").parquet(path))
    return LapTopic(path=path, segment_files=files)
