"""Landing lap messages as bronze records, and reports over landed bronze
and the lap topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from pitwall import schemas
from pitwall.functions.records import iso_timestamp
from pitwall.functions.tokens import safe_token, safe_token_sql
from pitwall.operators.ordered import null_safe_keys
from pitwall.operators.silver import is_valid, type_laps
from pitwall.sql import TYPED_LAPS_SQL, TYPED_MESSAGES_SQL, VALID_SQL

UNKNOWN_SESSION = "UNKNOWN_SESSION"
UNKNOWN_DRIVER = "UNKNOWN_DRIVER"
KNOWN_KEYS = schemas.MESSAGE_FIELDS


def decode_messages(topic: DataFrame) -> DataFrame:
    """Topic records to message fields plus ``raw`` text.  The value is read
    with the fixed 12-field schema: unknown keys are ignored, a wrong-typed
    field is NULL and an unreadable value gives NULL in every field."""
    raw = F.col("value").cast("string")
    return topic.withColumn("raw", raw).withColumn("_m", F.from_json(F.col("raw"), schemas.MESSAGE))


def attach_transport_metadata(decoded: DataFrame, written_at: Column | None = None,
                              keep: tuple[str, ...] = ()) -> DataFrame:
    """Bronze fields: message fields, then topic, partition, offset, broker
    time in epoch milliseconds and the landing time as ISO-8601 text.
    Columns named in ``keep`` are carried along unchanged."""
    landed = written_at if written_at is not None else iso_timestamp(F.current_timestamp())
    return decoded.select(
        *[F.col("_m")[f].alias(f) for f in schemas.MESSAGE_FIELDS],
        F.col("topic").alias("_kafka_topic"), F.col("partition").alias("_kafka_partition"),
        F.col("offset").alias("_kafka_offset"), F.unix_millis(F.col("timestamp")).alias("_kafka_timestamp"),
        landed.alias("_bronze_written_at"), "raw", *keep)


def route_records(bronze: DataFrame) -> DataFrame:
    """Shard keys of each record: cleaned session and driver tokens, case kept."""
    return bronze.withColumns({
        "session_key": safe_token("session", UNKNOWN_SESSION),
        "driver_key": safe_token("Driver", UNKNOWN_DRIVER),
    })


def land_messages(topic: DataFrame, run_id: str | None = None, written_at: Column | None = None,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Topic records as bronze rows with shard keys and the run tag."""
    rows = route_records(attach_transport_metadata(decode_messages(topic), written_at, keep))
    tag = F.lit(None).cast("string") if not run_id else safe_token(F.lit(run_id), "default")
    return rows.withColumn("run_id", tag)


def shard_counts(bronze: DataFrame) -> DataFrame:
    """Records landed per shard (cleaned session and driver token)."""
    return route_records(bronze).groupBy("session_key", "driver_key").agg(F.count(F.lit(1)).alias("records"))


BRONZE_SHARD_COUNTS_SQL = f"""
SELECT {safe_token_sql('session', UNKNOWN_SESSION)} AS session_key, {safe_token_sql('Driver', UNKNOWN_DRIVER)} AS driver_key,
       count(*) AS records
FROM bronze_laps GROUP BY ALL
"""


SHARD = ["session_key", "driver_key", "run_id"]


def shard_records(bronze: DataFrame, *more: str) -> DataFrame:
    """How many ``rows`` every shard of a run has of each record id, valid and not."""
    return type_laps(bronze).groupBy(*SHARD, *more, "record_id", is_valid().alias("valid")).agg(F.count(F.lit(1)).alias("rows"))


def superseded_shards(records: DataFrame) -> DataFrame:
    """Per shard of a run its ``rows`` and whether it holds nothing new (``removed``): the
    default run or runs with a greater tag have all of its records, and a valid copy of
    every valid one.  Shards of the default run, and those with a row without record id,
    always hold something.  Takes :func:`shard_records`, read twice."""
    # In this order the default run comes after all tagged ones.
    run = F.struct(F.col("run_id").isNull().alias("default"), F.coalesce("run_id", F.lit("")).alias("tag"))
    last = records.where("record_id IS NOT NULL").groupBy("record_id").agg(F.max(run).alias("last"), F.max(F.when(F.col("valid"), run)).alias("last_valid"))
    held = F.coalesce(F.when(F.col("valid"), F.col("last_valid")).otherwise(F.col("last")) > run, F.lit(False))
    return records.join(last, "record_id", "left").groupBy(*SHARD).agg(F.sum("rows").alias("rows"), F.every(held).alias("removed"))


SUPERSEDED_SHARDS_SQL = f"""
WITH t AS (SELECT *, {safe_token_sql('session', UNKNOWN_SESSION)} AS session_key, {safe_token_sql('Driver', UNKNOWN_DRIVER)} AS driver_key,
                  nullif({safe_token_sql('run_id', '')}, '') AS run, coalesce({VALID_SQL}, false) AS valid FROM ({TYPED_LAPS_SQL})),
b AS (SELECT record_id, bool_or(run IS NULL) AS any_default, max(run) AS any_run,
             bool_or(run IS NULL AND valid) AS valid_default, max(run) FILTER (valid) AS valid_run FROM t WHERE record_id IS NOT NULL GROUP BY ALL)
SELECT session_key, driver_key, run AS run_id, count(*) AS "rows",
       run IS NOT NULL AND bool_and(coalesce(CASE WHEN valid THEN valid_default OR valid_run > run ELSE any_default OR any_run > run END, false)) AS removed
FROM t LEFT JOIN b USING (record_id) GROUP BY session_key, driver_key, run
"""


def duplicate_delivery_report(bronze: DataFrame) -> DataFrame:
    """Record ids landed more than once: copies, runs, producer times, offsets."""
    return bronze.where(F.col("record_id").isNotNull()).groupBy("record_id").agg(
        F.count(F.lit(1)).alias("copies"),
        (F.countDistinct("run_id") + F.max(F.col("run_id").isNull().cast("int"))).cast("bigint").alias("runs"),
        F.countDistinct("event_ts").alias("event_times"),
        F.min("_kafka_offset").alias("first_offset"), F.max("_kafka_offset").alias("last_offset"),
    ).where(F.col("copies") >= 2)


DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT record_id, count(*) AS copies,
       count(DISTINCT run_id) + max(CASE WHEN run_id IS NULL THEN 1 ELSE 0 END) AS runs,
       count(DISTINCT event_ts) AS event_times, min(_kafka_offset) AS first_offset, max(_kafka_offset) AS last_offset
FROM bronze_laps WHERE record_id IS NOT NULL GROUP BY record_id HAVING count(*) >= 2
"""


def landing_latency_stats(bronze: DataFrame, late_ms: int = 60000) -> DataFrame:
    """Delay from broker time to landing time per topic partition."""
    latency = F.unix_millis(F.try_to_timestamp(F.col("_bronze_written_at"))) - F.col("_kafka_timestamp")
    rows = bronze.select("_kafka_topic", "_kafka_partition", latency.alias("latency_ms")).where(F.col("latency_ms").isNotNull())
    return rows.groupBy("_kafka_topic", "_kafka_partition").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("latency_ms").alias("avg_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
        F.count(F.when(F.col("latency_ms") > late_ms, 1)).alias("late_rows"))


LANDING_LATENCY_STATS_SQL = """
WITH r AS (SELECT _kafka_topic, _kafka_partition,
                  epoch_us(TRY_CAST(_bronze_written_at AS TIMESTAMPTZ)) // 1000 - _kafka_timestamp AS latency_ms FROM bronze_laps)
SELECT _kafka_topic, _kafka_partition, count(*) AS rows, avg(latency_ms) AS avg_latency_ms, max(latency_ms) AS max_latency_ms,
       count(*) FILTER (WHERE latency_ms > 60000) AS late_rows
FROM r WHERE latency_ms IS NOT NULL GROUP BY ALL
"""


def offset_gap_report(topic: DataFrame) -> DataFrame:
    """Per topic partition: offset range, messages present, missing offsets
    and runs of missing offsets.  A run starts after every present offset
    (other than the last) whose successor is absent, which an anti-join on
    ``offset + 1`` finds without ordering a whole partition in one task."""
    present = topic.select("topic", "partition", "offset").distinct()
    stats = present.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("messages"))
    successors = present.select("topic", "partition", (F.col("offset") - 1).alias("offset"))
    run_starts = present.join(successors, ["topic", "partition", "offset"], "left_anti") \
        .groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("_ends"))
    return stats.join(run_starts, ["topic", "partition"], "left").select(
        "topic", "partition", "min_offset", "max_offset", "messages",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing"),
        (F.coalesce(F.col("_ends"), F.lit(0)) - 1).alias("gap_runs"))


OFFSET_GAP_REPORT_SQL = """
WITH p AS (SELECT DISTINCT topic, partition, "offset" FROM lap_messages),
g AS (SELECT *, "offset" - lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS d FROM p)
SELECT topic, partition, min("offset") AS min_offset, max("offset") AS max_offset, count(*) AS messages,
       max("offset") - min("offset") + 1 - count(*) AS missing, count(*) FILTER (WHERE d > 1) AS gap_runs
FROM g GROUP BY ALL
"""


def unknown_payload_keys(topic: DataFrame) -> DataFrame:
    """Top-level payload keys beyond the twelve known fields, with the number
    of messages carrying each and the earliest broker time among them."""
    keys = topic.select(F.array_distinct(F.json_object_keys(F.col("value").cast("string"))).alias("k"), "timestamp") \
        .where(F.col("k").isNotNull())
    extra = keys.select(F.explode(F.array_except("k", F.array(*[F.lit(k) for k in KNOWN_KEYS]))).alias("payload_key"),
                        "timestamp")
    return extra.groupBy("payload_key").agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"))


UNKNOWN_PAYLOAD_KEYS_SQL = f"""
WITH v AS (SELECT decode(value) AS t, "timestamp" AS ts FROM lap_messages),
o AS (SELECT t, ts FROM v WHERE json_valid(t) AND json_type(t) = 'OBJECT'),
k AS (SELECT DISTINCT t, ts, unnest(json_keys(t)) AS payload_key FROM o)
SELECT payload_key, count(*) AS messages, min(ts) AS first_seen FROM k
WHERE payload_key NOT IN ({', '.join("'" + k + "'" for k in KNOWN_KEYS)})
GROUP BY payload_key
"""


def typed_lap_messages(topic: DataFrame) -> DataFrame:
    """Every topic message decoded and typed like silver, without filtering or
    de-duplication; ``decoded`` is false when the value is not a JSON object."""
    decoded = decode_messages(topic)
    flat = decoded.select("partition", "offset", F.col("timestamp").alias("broker_time"),
                          F.json_object_keys("raw").isNotNull().alias("decoded"), "raw",
                          *[F.col("_m")[f].alias(f) for f in schemas.MESSAGE_FIELDS],
                          *[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.TRANSPORT.fields])
    typed = type_laps(flat)
    return typed.select("partition", "offset", "broker_time", "decoded", "record_id", "race_year", "race_round",
                        "session", "driver_id", "lap_number", "lap_time_ms", "sector1_ms", "sector2_ms", "sector3_ms",
                        "tire_compound", "event_timestamp", "raw")


def rerun_consistency_report(bronze: DataFrame) -> DataFrame:
    """For every rerun tag and session, the record ids it landed against those
    of the default run: in both, only in the rerun, only in the default run."""
    key = ["race_year", "race_round", "session"]
    ids = bronze.where(F.col("record_id").isNotNull())
    runs = ids.where(F.col("run_id").isNotNull()).select("run_id", *key, "record_id").distinct()
    default = ids.where(F.col("run_id").isNull()).select(*key, "record_id").distinct()
    r, nk = null_safe_keys(runs, key)
    d, _ = null_safe_keys(default.withColumn("_in_default", F.lit(1)), key)
    flagged = r.join(d.drop(*key), nk + ["record_id"], "left")
    per_run = flagged.groupBy("run_id", *nk).agg(
        F.first(F.struct(*key)).alias("_k"), F.count(F.lit(1)).alias("run_ids"),
        F.count("_in_default").alias("shared"))
    per_default = d.groupBy(*nk).agg(F.count(F.lit(1)).alias("default_ids"))
    out = per_run.join(per_default, nk, "left")
    default_ids = F.coalesce(F.col("default_ids"), F.lit(0))
    return out.select("run_id", "_k.race_year", "_k.race_round", "_k.session", "run_ids",
                      default_ids.alias("default_ids"), "shared",
                      (F.col("run_ids") - F.col("shared")).alias("only_in_run"),
                      (default_ids - F.col("shared")).alias("only_in_default"))


RERUN_CONSISTENCY_REPORT_SQL = """
WITH r AS (SELECT DISTINCT run_id, race_year, race_round, session, record_id FROM bronze_laps
           WHERE run_id IS NOT NULL AND record_id IS NOT NULL),
d AS (SELECT DISTINCT race_year, race_round, session, record_id FROM bronze_laps WHERE run_id IS NULL AND record_id IS NOT NULL),
dc AS (SELECT race_year, race_round, session, count(*) AS n FROM d GROUP BY ALL),
j AS (SELECT r.run_id, r.race_year, r.race_round, r.session, count(*) AS run_ids, count(d.record_id) AS shared
      FROM r LEFT JOIN d ON r.record_id = d.record_id AND r.race_year IS NOT DISTINCT FROM d.race_year
        AND r.race_round IS NOT DISTINCT FROM d.race_round AND r.session IS NOT DISTINCT FROM d.session
      GROUP BY ALL)
SELECT j.run_id, j.race_year, j.race_round, j.session, run_ids, coalesce(dc.n, 0) AS default_ids, shared,
       run_ids - shared AS only_in_run, coalesce(dc.n, 0) - shared AS only_in_default
FROM j LEFT JOIN dc ON j.race_year IS NOT DISTINCT FROM dc.race_year AND j.race_round IS NOT DISTINCT FROM dc.race_round
  AND j.session IS NOT DISTINCT FROM dc.session
"""


TYPED_LAP_MESSAGES_SQL = f"""
SELECT partition, "offset", "timestamp" AS broker_time, decoded, record_id, race_year, race_round, session, driver_id,
       lap_number, lap_time_ms, sector1_ms, sector2_ms, sector3_ms, tire_compound, event_timestamp, raw
FROM ({TYPED_MESSAGES_SQL}) t
"""
