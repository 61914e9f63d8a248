"""Race results, and what stopping before a rival brought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from pitwall.functions.tokens import strip_whitespace, strip_whitespace_sql
from pitwall.operators.sessions import counted_laps
from pitwall.operators.strategy import RACES, distinct_stops
from pitwall.schemas import DRIVER_KEY, SESSION_KEY
from pitwall.sql import over_silver


def _in_races(rows: DataFrame) -> DataFrame:
    """Rows of known races and sprints, driver codes without white space around them."""
    known = F.col("session").isin(*RACES) & F.col("race_year").isNotNull() & F.col("race_round").isNotNull()
    return rows.where(known).withColumn("driver", strip_whitespace("driver"))


def race_laps(silver: DataFrame) -> DataFrame:
    """The lap that counts for every driver and lap number of all races and sprints."""
    return counted_laps(_in_races(silver))


def race_results(silver: DataFrame) -> DataFrame:
    """Final classification of every race and sprint.

    Who drove more laps is ahead, then who needed less time.  A lap that was lost on the
    way counts with the driver's median lap, so nobody gains by it."""
    # Every lap up to the last one is due; a lap number below 1 adds time, but fills no gap.
    due = F.greatest(F.max("lap_number"), F.lit(0)) - F.count(F.when(F.col("lap_number") >= 1, 1))
    drivers = race_laps(silver).groupBy(*DRIVER_KEY).agg(
        F.max("lap_number").alias("laps"), due.cast("long").alias("missing_laps"),
        F.sum("lap_time_ms").alias("driven_ms"), F.median("lap_time_ms").alias("median_ms"))
    drivers = drivers.withColumn("total_ms", F.col("driven_ms") + F.col("missing_laps") * F.col("median_ms"))
    order = Window.partitionBy(*SESSION_KEY).orderBy(F.col("laps").desc(), "total_ms")
    behind = F.first("laps").over(order) - F.col("laps")
    return drivers.select(*DRIVER_KEY, F.rank().over(order).alias("position"), "laps", "missing_laps", "total_ms", behind.alias("laps_behind"),
                          F.when(behind == 0, F.col("total_ms") - F.first("total_ms").over(order)).alias("gap_ms"))


_RACE_LAPS_SQL = f"""
, e AS (SELECT * REPLACE ({strip_whitespace_sql('driver')} AS driver) FROM silver
        WHERE session IN ('R', 'S') AND race_year IS NOT NULL AND race_round IS NOT NULL),
c AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY race_year, race_round, session, driver, lap_number
                                                 ORDER BY event_timestamp DESC, record_id) = 1)"""

RACE_RESULTS_SQL = over_silver(_RACE_LAPS_SQL + """,
m AS (SELECT race_year, race_round, session, driver, max(lap_number) AS laps, sum(lap_time_ms) AS driven, median(lap_time_ms) AS usual,
             greatest(max(lap_number), 0) - count(*) FILTER (lap_number > 0) AS missing_laps FROM c GROUP BY ALL),
t AS (SELECT *, CAST(driven + missing_laps * usual AS DOUBLE) AS total_ms FROM m),
w AS (SELECT race_year, race_round, session, max(laps) AS most, min(total_ms) FILTER (laps = top) AS best
      FROM (SELECT *, max(laps) OVER (PARTITION BY race_year, race_round, session) AS top FROM t) GROUP BY ALL)
SELECT race_year, race_round, session, driver,
       1 + (SELECT count(*) FROM t o WHERE (o.race_year, o.race_round, o.session) = (t.race_year, t.race_round, t.session)
            AND (o.laps > t.laps OR o.laps = t.laps AND o.total_ms < t.total_ms)) AS position,
       laps, missing_laps, total_ms, most - laps AS laps_behind, CASE WHEN laps = most THEN total_ms - best END AS gap_ms
FROM t JOIN w USING (race_year, race_round, session)
""")


def undercut_outcomes(silver: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """For every stop and a rival's next one in the same race: how far the driver was
    behind before it, the time gained until the rival was out again, and whether that
    won the place.

    Only pairs without another stop of either driver in between are compared, over laps
    that both have.  ``silver`` is read twice, so it should be a stored table."""
    stops = _in_races(distinct_stops(pit_stops)).select(F.col("race_year").cast("int"), F.col("race_round").cast("int"), "session", "driver", "in_lap").distinct()
    in_turn = Window.partitionBy(*DRIVER_KEY).orderBy("in_lap")
    stops = stops.withColumns({"previous": F.lag("in_lap").over(in_turn), "next": F.lead("in_lap").over(in_turn)})
    rivals = stops.select(*SESSION_KEY, *(F.col(c).alias(f"rival_{c}") for c in ("in_lap", "previous", "next")), F.col("driver").alias("rival"))

    def only_stop(previous: str, following: str) -> Column:
        return (F.coalesce(F.col(previous) < F.col("in_lap") - 1, F.lit(True))
                & F.coalesce(F.col(following) > F.col("rival_in_lap") + 1, F.lit(True)))

    key = [*DRIVER_KEY, "in_lap", "rival", "rival_in_lap"]
    pairs = stops.join(rivals, SESSION_KEY).where((F.col("rival_in_lap") > F.col("in_lap")) & (F.col("driver") != F.col("rival")))
    pairs = pairs.where(only_stop("previous", "next") & only_stop("rival_previous", "rival_next")).select(*key)

    laps = race_laps(silver).select(*DRIVER_KEY, F.col("lap_number").cast("long").alias("lap"), "lap_time_ms")
    theirs = laps.select(*SESSION_KEY, F.col("driver").alias("rival"), "lap", F.col("lap_time_ms").alias("rival_ms"))
    both = pairs.join(laps, DRIVER_KEY).where("lap <= rival_in_lap + 1").join(theirs, [*SESSION_KEY, "rival", "lap"])
    both = both.select(*key, "lap", (F.col("lap_time_ms") - F.col("rival_ms")).alias("lost_ms"))
    # Pairs without a common lap stay as well.
    rows = both.unionByName(pairs, allowMissingColumns=True)
    needed = F.array("in_lap", F.col("in_lap") + 1, "rival_in_lap", F.col("rival_in_lap") + 1)
    found = rows.groupBy(*key).agg(
        F.sum(F.when(F.col("lap") < F.col("in_lap"), F.col("lost_ms"))).alias("gap_before_ms"),
        F.sum(F.when(F.col("lap") >= F.col("in_lap"), -F.col("lost_ms"))).alias("gained"),
        F.count(F.when(F.array_contains(needed, F.col("lap")), 1)).alias("there"))
    found = found.withColumn("gain_ms", F.when(F.col("there") == F.size(F.array_distinct(needed)), F.col("gained")))
    won = (F.col("gap_before_ms") > 0) & (F.col("gain_ms") > F.col("gap_before_ms"))
    known = F.col("gap_before_ms").isNotNull() & F.col("gain_ms").isNotNull()
    return found.select(*key, "gap_before_ms", "gain_ms", F.when(known, won).alias("undercut"))


UNDERCUT_OUTCOMES_SQL = over_silver(_RACE_LAPS_SQL + f""",
s AS (SELECT DISTINCT race_year, race_round, session, {strip_whitespace_sql("upper(trim(driver, ' '))")} AS driver, in_lap
      FROM pit_stops WHERE in_lap IS NOT NULL AND session IN ('R', 'S')),
p AS (SELECT a.*, b.driver AS rival, b.in_lap AS rival_in_lap FROM s a JOIN s b USING (race_year, race_round, session)
      WHERE a.driver <> b.driver AND b.in_lap > a.in_lap AND NOT EXISTS (
        FROM s x WHERE (x.race_year, x.race_round, x.session) = (a.race_year, a.race_round, a.session)
        AND x.in_lap BETWEEN a.in_lap - 1 AND b.in_lap + 1
        AND (x.driver = a.driver AND x.in_lap <> a.in_lap OR x.driver = b.driver AND x.in_lap <> b.in_lap))),
l AS (SELECT m.race_year, m.race_round, m.session, m.driver, o.driver AS rival, m.lap_number AS lap, m.lap_time_ms - o.lap_time_ms AS lost
      FROM c m JOIN c o USING (race_year, race_round, session, lap_number)),
g AS (SELECT p.*, CAST(sum(lost) FILTER (lap < in_lap) AS BIGINT) AS gap_before_ms,
             CASE WHEN bool_or(lap = in_lap) AND bool_or(lap = in_lap + 1) AND bool_or(lap = rival_in_lap) AND bool_or(lap = rival_in_lap + 1)
                  THEN CAST(-sum(lost) FILTER (lap BETWEEN in_lap AND rival_in_lap + 1) AS BIGINT) END AS gain_ms
      FROM p LEFT JOIN l USING (race_year, race_round, session, driver, rival) GROUP BY ALL)
SELECT race_year, race_round, session, driver, in_lap, rival, rival_in_lap, gap_before_ms, gain_ms,
       CASE WHEN gap_before_ms IS NOT NULL AND gain_ms IS NOT NULL THEN gap_before_ms > 0 AND gain_ms > gap_before_ms END AS undercut
FROM g
""")
