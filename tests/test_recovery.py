"""Jobs that start again, start empty, or share a store.  All laps are made up."""

from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.operators.silver import dedupe_records
from pitwall.plans.incremental import merge_into_silver, read_silver_table, write_silver_table
from pitwall.plans.common import bronze_rows, silver_laps
from pitwall.sources.topic import kafka_records


def test_merge_into_empty_silver(spark, sf001, tmp_path):
    silver = silver_laps(spark, sf001)
    path = str(tmp_path / "silver")
    write_silver_table(silver.limit(0), path)
    assert merge_into_silver(spark, bronze_rows(spark, sf001), path) == silver.count() == read_silver_table(spark, path).count()


def test_tied_copies_keep_the_same_row(spark):
    rows = [("r", 1, 1, 1, c) for c in "dbac"]
    frame = spark.createDataFrame(rows, "record_id string, event_timestamp int, _kafka_partition int, _kafka_offset int, driver string")
    assert len({dedupe_records(frame.repartition(n, "driver")).first()["driver"] for n in (1, 2, 3, 5)}) == 1


def test_kafka_records_name_partition_and_keep_order(spark):
    rows = [(i % 3, 2024, i % 3, "R", 100 - i, bytes([i])) for i in range(60)]
    sent = kafka_records(spark.createDataFrame(rows, "partition int, race_year int, race_round int, session string, _order int, value binary"), "laps")
    assert sent.columns == ["value", "topic", "partition"]
    by_task = sent.withColumn("task", F.spark_partition_id()).collect()
    for p in range(3):
        mine = [r for r in by_task if r["partition"] == p]
        assert len({r["task"] for r in mine}) == 1 and [r["value"][0] for r in mine] == sorted((r["value"][0] for r in mine), reverse=True)
    assert schemas.SESSION_KEY
