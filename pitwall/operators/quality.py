"""Data-quality rules on bronze and the quarantine of rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pitwall.functions.tokens import normalize_code
from pitwall.operators.laps import drop_incomplete_laps
from pitwall.operators.silver import REJECT_REASONS, reject_reason, type_laps
from pitwall.schemas import DRIVER_KEY, SESSION_KEY
from pitwall.sql import TYPED_LAPS_SQL, over_silver


class DataQualityError(RuntimeError):
    """Raised when a quality rule fails on more rows than allowed."""


def _rules():
    sectors = ["sector1_ms", "sector2_ms", "sector3_ms"]
    texts = ["Sector1Time", "Sector2Time", "Sector3Time"]
    all_parse = F.col("lap_time_ms").isNotNull() & F.col("sector1_ms").isNotNull() \
        & F.col("sector2_ms").isNotNull() & F.col("sector3_ms").isNotNull()
    bad_sector = None
    missing_sector = None
    for t, s in zip(texts, sectors):
        b = F.col(t).isNotNull() & F.col(s).isNull()
        m = F.col(t).isNull()
        bad_sector = b if bad_sector is None else bad_sector | b
        missing_sector = m if missing_sector is None else missing_sector | m
    return {
        "missing_record_id": F.col("record_id").isNull() | (F.col("record_id") == ""),
        "bad_event_ts": F.col("event_timestamp").isNull(),
        "missing_lap_number": F.col("LapNumber").isNull(),
        "fractional_lap_number": F.col("LapNumber") != F.floor("LapNumber"),
        "bad_lap_time": F.col("lap_time_ms").isNull(),
        "blank_driver": F.col("driver_id").isNull() | (F.col("driver_id") == ""),
        "bad_sector": bad_sector,
        "missing_sector": missing_sector,
        "missing_compound": F.col("Compound").isNull() | (F.trim("Compound") == ""),
        "nonpositive_lap_time": F.col("lap_time_ms") <= 0,
        "sector_sum_mismatch": all_parse & ((F.col("sector1_ms") + F.col("sector2_ms") + F.col("sector3_ms"))
                                            != F.col("lap_time_ms")),
    }


# Rule names in report order.
RULES = ["missing_record_id", "bad_event_ts", "missing_lap_number", "fractional_lap_number", "bad_lap_time",
         "blank_driver", "bad_sector", "missing_sector", "missing_compound", "nonpositive_lap_time",
         "sector_sum_mismatch", "repeated_record_id"]


def lap_quality_checks(bronze: DataFrame) -> DataFrame:
    """Rows failing each rule, counted independently, with the total row
    count.  One aggregation by record id counts every rule per id (partial
    aggregation keeps a hot id cheap); a second folds the ids together and
    sums the rows of ids that occur more than once."""
    typed = type_laps(bronze)
    rules = _rules()
    per_id = typed.groupBy("record_id").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.coalesce(c, F.lit(False))).alias(name) for name, c in rules.items()])
    repeated = F.when(F.col("record_id").isNotNull() & (F.col("_n") >= 2), F.col("_n")).otherwise(F.lit(0))
    wide = per_id.agg(F.sum("_n").alias("total_rows"), *[F.sum(name).alias(name) for name in rules],
                      F.sum(repeated).alias("repeated_record_id"))
    stack = ", ".join(f"'{r}', CAST(coalesce(`{r}`, 0) AS BIGINT)" for r in RULES)
    return wide.selectExpr(f"stack({len(RULES)}, {stack}) AS (rule, failing_rows)",
                           "CAST(coalesce(total_rows, 0) AS BIGINT) AS total_rows")


LAP_QUALITY_CHECKS_SQL = f"""
WITH t AS ({TYPED_LAPS_SQL}),
c AS (SELECT count(*) AS total_rows,
  count(*) FILTER (WHERE record_id IS NULL OR record_id = '') AS missing_record_id,
  count(*) FILTER (WHERE event_timestamp IS NULL) AS bad_event_ts,
  count(*) FILTER (WHERE LapNumber IS NULL) AS missing_lap_number,
  count(*) FILTER (WHERE LapNumber <> floor(LapNumber)) AS fractional_lap_number,
  count(*) FILTER (WHERE lap_time_ms IS NULL) AS bad_lap_time,
  count(*) FILTER (WHERE driver_id IS NULL OR driver_id = '') AS blank_driver,
  count(*) FILTER (WHERE (Sector1Time IS NOT NULL AND sector1_ms IS NULL) OR (Sector2Time IS NOT NULL AND sector2_ms IS NULL)
                      OR (Sector3Time IS NOT NULL AND sector3_ms IS NULL)) AS bad_sector,
  count(*) FILTER (WHERE Sector1Time IS NULL OR Sector2Time IS NULL OR Sector3Time IS NULL) AS missing_sector,
  count(*) FILTER (WHERE Compound IS NULL OR trim(Compound, ' ') = '') AS missing_compound,
  count(*) FILTER (WHERE lap_time_ms <= 0) AS nonpositive_lap_time,
  count(*) FILTER (WHERE sector1_ms + sector2_ms + sector3_ms <> lap_time_ms) AS sector_sum_mismatch
  FROM t),
r AS (SELECT coalesce(sum(n), 0) AS repeated_record_id FROM (SELECT count(*) AS n FROM bronze_laps
      WHERE record_id IS NOT NULL GROUP BY record_id HAVING count(*) >= 2))
SELECT rule, failing_rows, total_rows FROM (
  UNPIVOT (SELECT * FROM c, r) ON {', '.join(RULES)} INTO NAME rule VALUE failing_rows)
"""


def enforce_quality(checks: DataFrame, thresholds: dict[str, int]) -> None:
    """Raise :class:`DataQualityError` when a configured rule fails on more
    rows than its threshold.  ``checks`` has one small row per rule."""
    failing = {r["rule"]: r["failing_rows"] for r in checks.collect()}
    over = {rule: failing.get(rule, 0) for rule, limit in thresholds.items() if failing.get(rule, 0) > limit}
    if over:
        raise DataQualityError(f"quality rules over threshold: {over}")


def quarantine(bronze: DataFrame) -> DataFrame:
    """Bronze rows that silver rejects, copies kept, with the first failing check."""
    typed = type_laps(bronze).withColumn("reason", reject_reason())
    return typed.where(F.col("reason").isNotNull()).select(
        "_kafka_topic", "_kafka_partition", "_kafka_offset", "run_id", "record_id",
        "Driver", "LapNumber", "LapTime", "event_ts", "reason")


QUARANTINE_BAD_LAPS_SQL = f"""
WITH t AS ({TYPED_LAPS_SQL}),
r AS (SELECT *, CASE WHEN record_id IS NULL THEN '{REJECT_REASONS[0]}' WHEN event_timestamp IS NULL THEN '{REJECT_REASONS[1]}'
                     WHEN lap_number IS NULL THEN '{REJECT_REASONS[2]}' WHEN lap_time_ms IS NULL THEN '{REJECT_REASONS[3]}'
                     WHEN driver_id IS NULL OR driver_id = '' THEN '{REJECT_REASONS[4]}' END AS reason FROM t)
SELECT _kafka_topic, _kafka_partition, _kafka_offset, run_id, record_id, Driver, LapNumber, LapTime, event_ts, reason
FROM r WHERE reason IS NOT NULL
"""


def source_to_silver_audit(source: DataFrame, silver: DataFrame) -> DataFrame:
    """Per session, whether the complete laps of the source are in silver.

    Copies and versions of a lap count as one lap.  ``changed`` laps are on both sides,
    but silver has a time that none of the source's is within a millisecond of."""
    sent = drop_incomplete_laps(source).select(
        *SESSION_KEY, normalize_code("driver").alias("driver"), F.col("lap_number").try_cast("int").alias("lap_number"), F.col("lap_time_us").alias("sent"))
    kept = silver.select(*DRIVER_KEY, "lap_number", F.col("lap_time_ms").alias("kept"))
    # Grouping takes NULL keys as equal, which a join would not.
    laps = sent.unionByName(kept, allowMissingColumns=True).groupBy(*DRIVER_KEY, "lap_number").agg(
        F.collect_set("sent").alias("sent"), F.collect_set("kept").alias("kept"))
    there, here = F.size("sent") > 0, F.size("kept") > 0
    changed = F.exists("kept", lambda ms: F.forall("sent", lambda us: F.abs(ms * 1000 - us) > 1000))
    return laps.groupBy(*SESSION_KEY).agg(
        F.count_if(there).alias("source_laps"), F.count_if(here).alias("silver_laps"), F.count_if(there & here).alias("matched"),
        F.count_if(there & ~here).alias("missing"), F.count_if(here & ~there).alias("unexpected"), F.count_if(there & here & changed).alias("changed"))


SOURCE_TO_SILVER_AUDIT_SQL = over_silver("""
, a AS (SELECT race_year, race_round, session, upper(trim(driver, ' ')) AS driver, CAST(trunc(lap_number) AS INTEGER) AS lap_number, list(lap_time_us) AS us
        FROM lap_source WHERE COLUMNS(['driver', 'lap_number', 'lap_time_us', 'sector1_us', 'sector2_us', 'sector3_us', 'compound']) IS NOT NULL GROUP BY ALL),
b AS (SELECT race_year, race_round, session, driver, lap_number, list(lap_time_ms) AS ms FROM silver GROUP BY ALL),
j AS (SELECT coalesce(a.race_year, b.race_year) AS race_year, coalesce(a.race_round, b.race_round) AS race_round, coalesce(a.session, b.session) AS session, us, ms
      FROM a FULL JOIN b ON a.race_year IS NOT DISTINCT FROM b.race_year AND a.race_round IS NOT DISTINCT FROM b.race_round
       AND a.session IS NOT DISTINCT FROM b.session AND a.driver IS NOT DISTINCT FROM b.driver AND a.lap_number IS NOT DISTINCT FROM b.lap_number)
SELECT race_year, race_round, session, count(us) AS source_laps, count(ms) AS silver_laps, count(*) FILTER (us IS NOT NULL AND ms IS NOT NULL) AS matched,
       count(*) FILTER (ms IS NULL) AS missing, count(*) FILTER (us IS NULL) AS unexpected,
       count(*) FILTER (len(list_filter(ms, lambda m: len(list_filter(us, lambda u: abs(m * 1000 - u) <= 1000)) = 0)) > 0 AND us IS NOT NULL) AS changed
FROM j GROUP BY race_year, race_round, session
""")
