"""Streaming jobs: landing, restart, starting offsets, reruns, session
replacement, and streaming views ending equal to their batch results."""

import pytest
from pyspark.sql import Window, functions as F

from pitwall.operators import bronze as br, gold
from pitwall.operators.silver import SILVER_LAPS_SQL
from pitwall.plans import streams, transport
from pitwall.sources.tables import read_table
from pitwall.sources.topic import LapTopic
from pitwall.streaming import records

from conftest import check_against_sql, run_sql, assert_same_rows


def _messages(spark, base):
    return spark.read.parquet(f"{base}/lap_messages.parquet")


def test_ingest_lands_every_message_once(spark, sf01):
    landed = streams.ingest_bronze_stream(spark, sf01)
    msgs = _messages(spark, sf01)
    assert landed.count() == msgs.count()
    keys = landed.select("_kafka_topic", "_kafka_partition", "_kafka_offset").distinct()
    assert keys.count() == msgs.select("topic", "partition", "offset").distinct().count()
    # the payload is the value read with the fixed message schema
    expected = br.land_messages(msgs).select("_kafka_partition", "_kafka_offset", "record_id", "session_key", "driver_key")
    got = landed.select("_kafka_partition", "_kafka_offset", "record_id", "session_key", "driver_key")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_typed_messages_match_sql(spark, sf01):
    check_against_sql(transport.typed_lap_messages(spark, sf01), sf01, br.TYPED_LAP_MESSAGES_SQL)


def test_restart_loses_nothing_and_lands_once(spark, sf01):
    out = streams.ingest_bronze_restart(spark, sf01)
    msgs = _messages(spark, sf01)
    assert out.count() == msgs.select("topic", "partition", "offset").distinct().count()
    assert out.where(F.col("copies") != 1).count() == 0


def test_starting_offsets(spark, sf001):
    msgs = _messages(spark, sf001)
    assert streams.ingest_bronze_from_offsets(spark, sf001, "earliest").count() == msgs.count()
    assert streams.ingest_bronze_from_offsets(spark, sf001, "latest").count() == 0
    parts = [r[0] for r in msgs.select("partition").distinct().collect()]
    first = parts[0]
    start = msgs.where(F.col("partition") == first).agg(F.percentile_approx("offset", 0.5)).first()[0]
    got = streams.ingest_bronze_from_offsets(spark, sf001, {first: start})
    assert got.count() == msgs.where((F.col("partition") == first) & (F.col("offset") >= start)).count()


def test_rerun_keeps_runs_apart(spark, sf001):
    out = {r.run_id: r for r in streams.rerun_bronze_with_run_tag(spark, sf001).collect()}
    n = _messages(spark, sf001).count()
    assert set(out) == {"run_a", "run_b"} and all(r.rows == n for r in out.values())
    single = streams.ingest_bronze_stream(spark, sf001)
    from pitwall.operators.silver import build_silver
    assert out["run_a"].silver_rows == build_silver(single).count()


def test_replace_session(spark, sf001):
    out = {r.session_key: r.rows for r in streams.replace_bronze_session(spark, sf001, "R").collect()}
    before = {r.session_key: r.records for r in br.shard_counts(
        spark.read.parquet(f"{sf001}/bronze_laps.parquet")).groupBy("session_key").agg(
        F.sum("records").alias("records")).collect()}
    msgs = br.land_messages(_messages(spark, sf001))
    assert out.get("R", 0) == msgs.where(F.col("session_key") == "R").count()
    assert {k: v for k, v in out.items() if k != "R"} == {k: v for k, v in before.items() if k != "R"}
    blank = {r.session_key: r.rows for r in streams.replace_bronze_session(spark, sf001, "  ").collect()}
    assert blank == before


def test_streaming_silver_equals_batch(spark, sf01):
    cols = ["record_id", "race_year", "race_round", "session", "driver", "lap_number", "lap_time_ms"]
    got = streams.streaming_silver_laps(spark, sf01).select(*cols)
    assert got.count() == got.select("record_id").distinct().count()
    rows = [tuple(r) for r in got.collect()]
    assert_same_rows(rows, run_sql(sf01, f"SELECT {', '.join(cols)} FROM ({SILVER_LAPS_SQL})"))


@pytest.mark.parametrize("job, sql", [
    (streams.streaming_driver_pace, gold.DRIVER_PACE_SQL),
    (streams.streaming_session_records, records.STREAMING_SESSION_RECORDS_SQL),
])
def test_stream_ends_equal_to_sql(spark, sf01, job, sql):
    check_against_sql(job(spark, sf01), sf01, sql)


def test_stream_gold_counts(spark, sf01):
    for job, table in [(streams.streaming_tire_performance, gold.TIRE_PERFORMANCE_SQL),
                       (streams.streaming_sector_analysis, gold.SECTOR_ANALYSIS_SQL)]:
        got = job(spark, sf01)
        assert got.count() == len(run_sql(sf01, table))


def test_laps_per_window_in_pieces_drops_only_late_laps(spark, sf01):
    got = streams.streaming_laps_per_window(spark, sf01, files_per_batch=1)
    total = got.agg(F.sum("laps")).first()[0]
    silver = len(run_sql(sf01, SILVER_LAPS_SQL))
    assert 0 < total <= silver
    assert got.where(F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 10 MINUTES")).count() == 0


def _slices(messages, parts):
    """The messages with the number of their ``part``, in the order of offsets."""
    return messages.withColumn("part", F.ntile(parts).over(Window.orderBy("offset", "partition")))


def _publish(messages, path, parts):
    """Messages in so many files, each published after the one before."""
    for i in range(parts):
        _slices(messages, parts).where(F.col("part") == i + 1).drop("part").coalesce(1).write.mode("append").parquet(path)
    return LapTopic(path=path)


def test_session_records_in_any_batches(spark, sf01, tmp_path):
    messages = read_table(spark, sf01, "lap_messages")
    topic = _publish(messages, str(tmp_path / "topic"), 5)
    path, checkpoint = str(tmp_path / "alerts"), str(tmp_path / "checkpoint")
    got = records.session_records(spark, topic.read_stream(spark, max_per_trigger=1), path, checkpoint)
    check_against_sql(got, sf01, records.STREAMING_SESSION_RECORDS_SQL)
    assert spark.read.parquet(path).select("batch").distinct().count() > 1
    # The last batch is run again, as after a failure between its write and its commit.
    commits = sorted((tmp_path / "checkpoint" / "commits").glob("[0-9]*"), key=lambda f: int(f.name))
    commits[-1].rename(tmp_path / "undone")
    (tmp_path / "checkpoint" / "commits" / f".{commits[-1].name}.crc").rename(tmp_path / "undone.crc")
    again = records.session_records(spark, topic.read_stream(spark, max_per_trigger=1), path, checkpoint)
    check_against_sql(again, sf01, records.STREAMING_SESSION_RECORDS_SQL)
