"""Laps joined with the session calendar and the driver dimension.

Both dimensions are small (a calendar row per session, a driver row per code
and season) but they still grow with the data, so joins are left to the
optimizer: adaptive execution broadcasts them when their measured size is
under the broadcast threshold and falls back to a shuffle join otherwise.
Identical calendar copies are removed before joining, and a driver matched by
several rows keeps one, so a join never multiplies laps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pitwall.schemas import DRIVER_KEY, SESSION_KEY
from pitwall.sql import over_silver


def calendar(sessions: DataFrame) -> DataFrame:
    """Session calendar with identical copies counted once."""
    return sessions.dropDuplicates()


def driver_dimension(drivers: DataFrame) -> DataFrame:
    """One row per normalised driver code and season (any one of duplicates)."""
    d = drivers.withColumn("driver", F.upper(F.trim("driver_code")))
    return d.groupBy("driver", "season").agg(
        F.min_by(F.struct("full_name", "team", "car_number"), F.struct("full_name", "team", "car_number")).alias("d")
    ).select("driver", F.col("season").alias("race_year"), "d.full_name", "d.team", "d.car_number")


def enrich_driver_pace(pace: DataFrame, drivers: DataFrame, sessions: DataFrame) -> DataFrame:
    """Driver pace with the driver's name, team and number for the season and
    the event, circuit and start of the session; unmatched rows keep NULLs."""
    cal = calendar(sessions).groupBy(*SESSION_KEY).agg(
        F.min_by(F.struct("event_name", "circuit", "session_start"),
                 F.struct("event_name", "circuit", "session_start")).alias("c")
    ).select(*SESSION_KEY, "c.event_name", "c.circuit", "c.session_start")
    out = pace.join(driver_dimension(drivers), ["driver", "race_year"], "left").join(cal, SESSION_KEY, "left")
    return out.select(*DRIVER_KEY, "avg_lap_time_ms", "fastest_lap_ms", "lap_std_dev_ms", "laps_completed",
                      "full_name", "team", "car_number", "event_name", "circuit", "session_start")


def calendar_coverage(silver: DataFrame, sessions: DataFrame) -> DataFrame:
    """Sessions with laps against calendar sessions: both, laps only or calendar only."""
    laps = silver.where(F.col("race_year").isNotNull() & F.col("race_round").isNotNull() & F.col("session").isNotNull()) \
        .groupBy(*SESSION_KEY).agg(F.count(F.lit(1)).alias("laps"))
    cal = sessions.groupBy(*SESSION_KEY).agg(F.count(F.lit(1)).alias("calendar_rows"))
    out = laps.join(cal, SESSION_KEY, "full_outer")
    status = (F.when(F.col("laps").isNotNull() & F.col("calendar_rows").isNotNull(), "both")
              .when(F.col("laps").isNotNull(), "laps_only").otherwise("calendar_only"))
    return out.select(*SESSION_KEY, status.alias("status"), F.coalesce("laps", F.lit(0)).alias("laps"),
                      F.coalesce("calendar_rows", F.lit(0)).alias("calendar_rows"))


def driver_dimension_gaps(silver: DataFrame, drivers: DataFrame) -> DataFrame:
    """Drivers with laps in a season but no driver row for that season."""
    dims = drivers.select(F.upper(F.trim("driver_code")).alias("driver"), F.col("season").alias("race_year"))
    laps = silver.where(F.col("race_year").isNotNull())
    missing = laps.join(dims, ["driver", "race_year"], "left_anti")
    return missing.groupBy("race_year", "driver").agg(
        F.count(F.lit(1)).alias("laps"), F.countDistinct(F.struct("race_round", "session")).alias("sessions"))


def race_distance_check(silver: DataFrame, pace: DataFrame, sessions: DataFrame) -> DataFrame:
    """Laps each driver completed in a session with a scheduled distance."""
    sched = calendar(sessions).where(F.col("scheduled_laps").isNotNull()).groupBy(*SESSION_KEY).agg(
        F.min("scheduled_laps").alias("scheduled_laps"))
    laps = silver.groupBy(*DRIVER_KEY).agg(F.max("lap_number").alias("max_lap"),
                                          F.countDistinct("lap_number").alias("_distinct"))
    out = pace.join(sched, SESSION_KEY, "inner").join(laps, DRIVER_KEY, "inner")
    return out.select(*DRIVER_KEY, "scheduled_laps", "laps_completed", "max_lap",
                      (F.col("max_lap") - F.col("_distinct")).alias("laps_missing"),
                      (F.col("max_lap") >= F.col("scheduled_laps")).alias("finished"))


def teammate_pace_gaps(pace: DataFrame, drivers: DataFrame) -> DataFrame:
    """Gap of each driver's fastest lap to the best teammate's in the session.

    No driver pairs are formed: per session and team the best time, how many
    drivers share it and the best time above it are enough to give every
    driver the best of the others."""
    teams = driver_dimension(drivers).select("driver", "race_year", "team")
    rows = pace.join(teams, ["driver", "race_year"], "inner").where(F.col("team").isNotNull())
    w = Window.partitionBy(*SESSION_KEY, "team")
    f = F.col("fastest_lap_ms")
    rows = rows.withColumns({"_best": F.min(f).over(w), "_n": F.count(F.lit(1)).over(w)})
    rows = rows.withColumns({
        "_at_best": F.count(F.when(f == F.col("_best"), 1)).over(w),
        "_second": F.min(F.when(f > F.col("_best"), f)).over(w)})
    others_best = (F.when(F.col("_n") <= 1, F.lit(None))
                   .when((f > F.col("_best")) | (F.col("_at_best") > 1), F.col("_best"))
                   .otherwise(F.col("_second")))
    return rows.select(*SESSION_KEY, "team", "driver", "fastest_lap_ms",
                       (F.col("_n") - 1).cast("bigint").alias("teammates"), others_best.alias("teammate_best_ms"),
                       (f - others_best).alias("gap_ms"))


def laps_with_circuit(silver: DataFrame, sessions: DataFrame) -> DataFrame:
    """Silver laps that have a calendar row with a circuit, with that circuit."""
    cal = calendar(sessions).where(F.col("circuit").isNotNull()).select(*SESSION_KEY, "circuit").dropDuplicates()
    return silver.join(cal, SESSION_KEY, "inner")


def circuit_pace_trends(silver: DataFrame, sessions: DataFrame) -> DataFrame:
    """Fastest lap per circuit, season and session code, with the change
    from the nearest earlier season of the same circuit and session code."""
    per = laps_with_circuit(silver, sessions).groupBy("circuit", "race_year", "session").agg(
        F.min("lap_time_ms").alias("fastest_lap_ms"), F.count(F.lit(1)).alias("laps"),
        F.countDistinct("race_round").alias("rounds"))
    prev = F.lag("fastest_lap_ms").over(Window.partitionBy("circuit", "session").orderBy("race_year"))
    return per.withColumn("change_ms", F.col("fastest_lap_ms") - prev)


def lap_record_progression(silver: DataFrame, sessions: DataFrame) -> DataFrame:
    """Seasons in which a circuit's all-time fastest lap improved."""
    per = laps_with_circuit(silver, sessions).groupBy("circuit", "race_year").agg(
        F.min("lap_time_ms").alias("record_ms"),
        F.min_by("driver", F.struct("lap_time_ms", "driver")).alias("record_driver"))
    w = Window.partitionBy("circuit").orderBy("race_year").rowsBetween(Window.unboundedPreceding, -1)
    best_before = F.min("record_ms").over(w)
    return per.withColumn("previous_record_ms", best_before).where(
        F.col("previous_record_ms").isNull() | (F.col("record_ms") < F.col("previous_record_ms"))
    ).select("circuit", "race_year", "record_ms", "previous_record_ms", "record_driver")


def driver_head_to_head(pace: DataFrame) -> DataFrame:
    """Season head-to-head of every two drivers over the sessions both drove:
    who had the faster best lap.  The self-join pairs drivers within one
    session only, so its size is bounded by drivers per session squared."""
    p = pace.where(F.col("race_year").isNotNull() & F.col("race_round").isNotNull()
                   & F.col("session").isNotNull() & F.col("driver").isNotNull()).select(*DRIVER_KEY, "fastest_lap_ms")
    a, b = p.alias("a"), p.alias("b")
    pairs = a.join(b, [F.col(f"a.{k}") == F.col(f"b.{k}") for k in SESSION_KEY] + [F.col("a.driver") < F.col("b.driver")])
    fa, fb = F.col("a.fastest_lap_ms"), F.col("b.fastest_lap_ms")
    return pairs.groupBy(F.col("a.race_year").alias("race_year"), F.col("a.driver").alias("driver_a"),
                         F.col("b.driver").alias("driver_b")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count(F.when(fa < fb, 1)).alias("a_ahead"),
        F.count(F.when(fb < fa, 1)).alias("b_ahead"), F.count(F.when(fa == fb, 1)).alias("ties"))


_PACE = """, pace AS (SELECT race_year, race_round, session, driver, avg(lap_time_ms) AS avg_lap_time_ms,
       min(lap_time_ms) AS fastest_lap_ms, stddev_samp(lap_time_ms) AS lap_std_dev_ms, count(*) AS laps_completed
       FROM silver GROUP BY ALL)
, dims AS (SELECT upper(trim(driver_code, ' ')) AS driver, season AS race_year,
       arg_min((full_name, team, car_number), (full_name, team, car_number)) AS d FROM drivers GROUP BY ALL)
, cal AS (SELECT DISTINCT * FROM race_sessions)
"""

ENRICH_DRIVER_PACE_SQL = over_silver(_PACE + """
, c AS (SELECT race_year, race_round, session, arg_min((event_name, circuit, session_start), (event_name, circuit, session_start)) AS c
        FROM cal GROUP BY ALL)
SELECT p.race_year, p.race_round, p.session, p.driver, avg_lap_time_ms, fastest_lap_ms, lap_std_dev_ms, laps_completed,
       d.d[1] AS full_name, d.d[2] AS team, d.d[3] AS car_number, c.c[1] AS event_name, c.c[2] AS circuit, c.c[3] AS session_start
FROM pace p LEFT JOIN dims d ON p.driver = d.driver AND p.race_year = d.race_year
LEFT JOIN c ON p.race_year = c.race_year AND p.race_round = c.race_round AND p.session = c.session
""")

CALENDAR_COVERAGE_SQL = over_silver("""
, l AS (SELECT race_year, race_round, session, count(*) AS laps FROM silver
        WHERE race_year IS NOT NULL AND race_round IS NOT NULL AND session IS NOT NULL GROUP BY ALL),
c AS (SELECT race_year, race_round, session, count(*) AS calendar_rows FROM race_sessions GROUP BY ALL)
SELECT coalesce(l.race_year, c.race_year) AS race_year, coalesce(l.race_round, c.race_round) AS race_round,
       coalesce(l.session, c.session) AS session,
       CASE WHEN l.laps IS NOT NULL AND c.calendar_rows IS NOT NULL THEN 'both' WHEN l.laps IS NOT NULL THEN 'laps_only'
            ELSE 'calendar_only' END AS status, coalesce(l.laps, 0) AS laps, coalesce(c.calendar_rows, 0) AS calendar_rows
FROM l FULL OUTER JOIN c ON l.race_year = c.race_year AND l.race_round = c.race_round AND l.session = c.session
""")

DRIVER_DIMENSION_GAPS_SQL = over_silver("""
SELECT race_year, driver, count(*) AS laps, count(DISTINCT (race_round, session)) AS sessions
FROM silver s WHERE race_year IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM drivers d WHERE d.season = s.race_year AND upper(trim(d.driver_code, ' ')) = s.driver)
GROUP BY ALL
""")

RACE_DISTANCE_CHECK_SQL = over_silver(_PACE + """
, sched AS (SELECT race_year, race_round, session, min(scheduled_laps) AS scheduled_laps FROM cal
            WHERE scheduled_laps IS NOT NULL GROUP BY ALL)
, l AS (SELECT race_year, race_round, session, driver, max(lap_number) AS max_lap, count(DISTINCT lap_number) AS n
        FROM silver GROUP BY ALL)
SELECT p.race_year, p.race_round, p.session, p.driver, scheduled_laps, laps_completed, max_lap,
       max_lap - n AS laps_missing, max_lap >= scheduled_laps AS finished
FROM pace p JOIN sched s ON p.race_year = s.race_year AND p.race_round = s.race_round AND p.session = s.session
JOIN l ON p.race_year = l.race_year AND p.race_round = l.race_round AND p.session = l.session AND p.driver = l.driver
""")

TEAMMATE_PACE_GAPS_SQL = over_silver(_PACE + """
, r AS (SELECT p.*, d.d[2] AS team FROM pace p JOIN dims d ON p.driver = d.driver AND p.race_year = d.race_year
        WHERE d.d[2] IS NOT NULL)
SELECT a.race_year, a.race_round, a.session, a.team, a.driver, a.fastest_lap_ms, count(b.driver) AS teammates,
       min(b.fastest_lap_ms) AS teammate_best_ms, a.fastest_lap_ms - min(b.fastest_lap_ms) AS gap_ms
FROM r a LEFT JOIN r b ON a.race_year IS NOT DISTINCT FROM b.race_year AND a.race_round IS NOT DISTINCT FROM b.race_round
  AND a.session IS NOT DISTINCT FROM b.session AND a.team = b.team AND a.driver <> b.driver
GROUP BY a.race_year, a.race_round, a.session, a.team, a.driver, a.fastest_lap_ms
""")

_CIRCUIT_LAPS = """
, lc AS (SELECT s.*, c.circuit FROM silver s JOIN (SELECT DISTINCT race_year, race_round, session, circuit FROM race_sessions
         WHERE circuit IS NOT NULL) c ON s.race_year = c.race_year AND s.race_round = c.race_round AND s.session = c.session)
"""

CIRCUIT_PACE_TRENDS_SQL = over_silver(_CIRCUIT_LAPS + """
, p AS (SELECT circuit, race_year, session, min(lap_time_ms) AS fastest_lap_ms, count(*) AS laps,
               count(DISTINCT race_round) AS rounds FROM lc GROUP BY ALL)
SELECT *, fastest_lap_ms - lag(fastest_lap_ms) OVER (PARTITION BY circuit, session ORDER BY race_year) AS change_ms FROM p
""")

LAP_RECORD_PROGRESSION_SQL = over_silver(_CIRCUIT_LAPS + """
, p AS (SELECT circuit, race_year, min(lap_time_ms) AS record_ms, arg_min(driver, (lap_time_ms, driver)) AS record_driver
        FROM lc GROUP BY ALL),
q AS (SELECT *, min(record_ms) OVER (PARTITION BY circuit ORDER BY race_year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS previous_record_ms FROM p)
SELECT circuit, race_year, record_ms, previous_record_ms, record_driver FROM q
WHERE previous_record_ms IS NULL OR record_ms < previous_record_ms
""")

DRIVER_HEAD_TO_HEAD_SQL = over_silver(_PACE + """
, p AS (SELECT * FROM pace WHERE race_year IS NOT NULL AND race_round IS NOT NULL AND session IS NOT NULL AND driver IS NOT NULL)
SELECT a.race_year, a.driver AS driver_a, b.driver AS driver_b, count(*) AS sessions,
       count(*) FILTER (WHERE a.fastest_lap_ms < b.fastest_lap_ms) AS a_ahead,
       count(*) FILTER (WHERE b.fastest_lap_ms < a.fastest_lap_ms) AS b_ahead,
       count(*) FILTER (WHERE a.fastest_lap_ms = b.fastest_lap_ms) AS ties
FROM p a JOIN p b ON a.race_year = b.race_year AND a.race_round = b.race_round AND a.session = b.session AND a.driver < b.driver
GROUP BY ALL
""")
