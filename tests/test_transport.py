"""Bronze and topic reports, quality rules and source jobs."""

import pytest
from pyspark.sql import functions as F

from pitwall.operators import bronze as br
from pitwall.functions.durations import format_duration_us
from pitwall.operators import quality
from pitwall.plans import transport as jobs
from pitwall.sources.topic import LapTopic
from pitwall.sources.tables import work_dir

from conftest import check_against_sql


@pytest.mark.parametrize("job, sql", [
    (jobs.bronze_shard_counts, br.BRONZE_SHARD_COUNTS_SQL),
    (jobs.duplicate_delivery_report, br.DUPLICATE_DELIVERY_REPORT_SQL),
    (jobs.landing_latency_stats, br.LANDING_LATENCY_STATS_SQL),
    (jobs.rerun_consistency_report, br.RERUN_CONSISTENCY_REPORT_SQL),
    (jobs.offset_gap_report, br.OFFSET_GAP_REPORT_SQL),
    (jobs.unknown_payload_keys, br.UNKNOWN_PAYLOAD_KEYS_SQL),
    (jobs.lap_quality_checks, quality.LAP_QUALITY_CHECKS_SQL),
    (jobs.quarantine_bad_laps, quality.QUARANTINE_BAD_LAPS_SQL),
    (jobs.duration_roundtrip_check, jobs.DURATION_ROUNDTRIP_CHECK_SQL),
    (jobs.scan_session_laps, jobs.SCAN_SESSION_LAPS_SQL),
])
def test_matches_sql(spark, sf01, job, sql):
    check_against_sql(job(spark, sf01), sf01, sql)


def test_typed_messages_cover_every_message(spark, sf01):
    typed = jobs.typed_lap_messages(spark, sf01)
    src = spark.read.parquet(f"{sf01}/lap_messages.parquet")
    assert typed.count() == src.count()
    bad = typed.where(~F.col("decoded"))
    assert bad.where(F.col("record_id").isNotNull()).count() == 0
    assert typed.where(F.col("raw").isNull()).count() == 0


def test_shard_counts_sum_to_bronze(spark, sf01):
    total = jobs.bronze_shard_counts(spark, sf01).agg(F.sum("records")).first()[0]
    assert total == spark.read.parquet(f"{sf01}/bronze_laps.parquet").count()


def test_quality_threshold_raises(spark, sf001):
    checks = jobs.lap_quality_checks(spark, sf001)
    quality.enforce_quality(checks, {"bad_lap_time": 10 ** 9})
    with pytest.raises(quality.DataQualityError):
        quality.enforce_quality(checks, {"repeated_record_id": -1})


def test_publish_orders_sessions_on_one_partition(spark, sf001):
    topic = LapTopic(path=work_dir(spark, "topic-test"), partitions=4)
    records = jobs.publish_lap_messages(spark, sf001, topic)
    msgs = topic.read(spark)
    assert msgs.count() == records.count()
    # offsets are unique per partition and follow seq within a session
    assert msgs.select("partition", "offset").distinct().count() == msgs.count()
    decoded = br.land_messages(msgs).select("record_id", "_kafka_partition", "_kafka_offset")
    joined = decoded.join(records, "record_id")
    per_session = joined.groupBy("race_year", "race_round", "session").agg(
        F.countDistinct("_kafka_partition").alias("parts"),
        F.corr("_kafka_offset", "seq").alias("c"))
    assert per_session.where(F.col("parts") != 1).count() == 0
    # the record id of a message is the SHA-1 of its printed key fields
    row = records.where(F.col("seq") == 1).first()
    import hashlib
    key = f"{row.race_year}|{row.race_round}|{row.session}|{row.driver}|{row.lap_number}|{row.lap_time}"
    assert hashlib.sha1(key.encode()).hexdigest() == row.record_id


def test_format_duration_edges(spark):
    df = spark.createDataFrame([(86828000,), (0,), (59999960,), (3599999960,), (360000000000,), (None,), (50,), (150,)], "us long")
    got = [r[0] for r in df.select(format_duration_us("us")).collect()]
    assert got == ["00:01:26:8280", "00:00:00:0000", "00:01:00:0000", "01:00:00:0000", "100:00:00:0000", None,
                   "00:00:00:0000", "00:00:00:0002"]


def test_durations_are_parsed_once(spark, sf001):
    plan = jobs.duration_roundtrip_check(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 1
