"""Pit stops: what they cost, and the tire strategies that they make up."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pitwall.functions.tokens import normalize_code
from pitwall.operators.ordered import ordered_scan
from pitwall.operators.sessions import LAPS_PER_CHUNK, counted_laps
from pitwall.schemas import DRIVER_KEY, SESSION_KEY
from pitwall.sql import over_silver

RACES = ("R", "S")


def distinct_stops(pit_stops: DataFrame) -> DataFrame:
    """Every stop with a lap number once, driver codes as in silver."""
    return pit_stops.where("in_lap IS NOT NULL").select(*SESSION_KEY, normalize_code("driver").alias("driver"), "in_lap").distinct()


def stint_pit_loss(silver: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Per stop, the time of the lap into the pit lane and of the one out of it over two
    racing laps, the driver's median lap of the session away from all stops.

    A stop stays without a loss if one of these laps is missing.  ``silver`` is read
    three times, so it should be a stored table."""
    stops = distinct_stops(pit_stops)
    laps = counted_laps(silver).select(*DRIVER_KEY, F.col("lap_number").cast("long").alias("lap_number"), "lap_time_ms", "tire_compound")
    into, out = (laps.select(*DRIVER_KEY, (F.col("lap_number") - after).alias("in_lap"), F.col("lap_time_ms").alias(f"{name}_lap_ms"),
                             F.col("tire_compound").alias(f"compound_{when}")) for after, name, when in ((0, "in", "before"), (1, "out", "after")))
    pit_laps = stops.select(*DRIVER_KEY, F.explode(F.array(F.col("in_lap"), F.col("in_lap") + 1)).alias("lap_number"))
    racing = laps.join(stops.select(*DRIVER_KEY).distinct(), DRIVER_KEY, "left_semi").join(pit_laps, [*DRIVER_KEY, "lap_number"], "left_anti")
    racing = racing.groupBy(*DRIVER_KEY).agg(F.median("lap_time_ms").alias("racing_lap_ms"))
    key = [*DRIVER_KEY, "in_lap"]
    found = stops.join(into, key, "left").join(out, key, "left").join(racing, DRIVER_KEY, "left")
    return found.select(*key, "compound_before", "compound_after", "in_lap_ms", "out_lap_ms", "racing_lap_ms",
                        (F.col("in_lap_ms") + F.col("out_lap_ms") - 2 * F.col("racing_lap_ms")).alias("pit_loss_ms"))


_STOPS_SQL = """
, c AS (SELECT * FROM silver QUALIFY row_number() OVER (PARTITION BY race_year, race_round, session, driver, lap_number
                                                       ORDER BY event_timestamp DESC, record_id) = 1),
s AS (SELECT DISTINCT race_year, race_round, session, upper(trim(driver, ' ')) AS driver, in_lap FROM pit_stops WHERE in_lap IS NOT NULL)"""

STINT_PIT_LOSS_SQL = over_silver(_STOPS_SQL + """,
p AS (SELECT race_year, race_round, session, driver, in_lap AS lap_number FROM s UNION SELECT race_year, race_round, session, driver, in_lap + 1 FROM s),
r AS (SELECT race_year, race_round, session, driver, median(lap_time_ms) AS racing_lap_ms
      FROM c ANTI JOIN p USING (race_year, race_round, session, driver, lap_number) GROUP BY ALL)
SELECT s.*, i.tire_compound AS compound_before, o.tire_compound AS compound_after, i.lap_time_ms AS in_lap_ms, o.lap_time_ms AS out_lap_ms,
       racing_lap_ms, i.lap_time_ms + o.lap_time_ms - 2 * racing_lap_ms AS pit_loss_ms
FROM s LEFT JOIN r USING (race_year, race_round, session, driver)
LEFT JOIN c i ON (i.race_year, i.race_round, i.session, i.driver, i.lap_number) = (s.race_year, s.race_round, s.session, s.driver, s.in_lap)
LEFT JOIN c o ON (o.race_year, o.race_round, o.session, o.driver, o.lap_number) = (s.race_year, s.race_round, s.session, s.driver, s.in_lap + 1)
""")


def laps_by_stint(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Counted laps with ``stint``, the number of the driver's stops before them."""
    laps = laps.select(*DRIVER_KEY, F.col("lap_number").cast("long").alias("lap_number"), F.lit(0).alias("stop"), "lap_time_ms", "tire_compound")
    # A stop follows the lap that it ends, so a lap's running total counts the stops before it.
    events = laps.unionByName(stops.select(*DRIVER_KEY, F.col("in_lap").alias("lap_number"), F.lit(1).alias("stop")), allowMissingColumns=True)
    events = ordered_scan(events, DRIVER_KEY, [F.col("lap_number"), F.col("stop")], F.floor(F.col("lap_number") / LAPS_PER_CHUNK), total="stop")
    return events.where("stop = 0").select(*DRIVER_KEY, "lap_number", "lap_time_ms", "tire_compound", F.col("_run_total").alias("stint"))


def race_strategies(silver: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Who ran which sequence of compounds in every race and sprint, and how fast.

    A stint is what a driver drove between two stops, also onto the same compound; its
    compound is the most frequent one, UNKNOWN if no lap has any."""
    races = F.col("session").isin(*RACES)
    laps = counted_laps(silver.where(races & F.col("race_year").isNotNull() & F.col("race_round").isNotNull()))
    by_compound = laps_by_stint(laps, distinct_stops(pit_stops.where(races))).groupBy(*DRIVER_KEY, "stint", "tire_compound").agg(
        F.count(F.lit(1)).alias("laps"), F.sum("lap_time_ms").alias("total_ms"))
    most = F.min(F.when(F.col("tire_compound").isNotNull(), F.struct((-F.col("laps")).alias("often"), F.col("tire_compound").alias("name"))))
    stints = by_compound.groupBy(*DRIVER_KEY, "stint").agg(F.coalesce(most["name"], F.lit("UNKNOWN")).alias("compound"), F.sum("laps").alias("laps"), F.sum("total_ms").alias("total_ms"))
    drivers = stints.groupBy(*DRIVER_KEY).agg(F.array_sort(F.collect_list(F.struct("stint", "compound"))).alias("stints"), F.sum("laps").alias("laps"), F.sum("total_ms").alias("total_ms"))
    drivers = drivers.withColumn("strategy", F.array_join(F.transform("stints", lambda x: x["compound"]), "-"))
    return drivers.groupBy(*SESSION_KEY, "strategy").agg(
        F.max(F.size("stints")).alias("stints"), F.array_sort(F.collect_list("driver")).alias("drivers"),
        F.sum("laps").alias("laps"), (F.sum("total_ms") / F.sum("laps")).alias("avg_lap_ms"))


RACE_STRATEGIES_SQL = over_silver(_STOPS_SQL + """,
l AS (SELECT c.*, (SELECT count(*) FROM s WHERE (s.race_year, s.race_round, s.session, s.driver) = (c.race_year, c.race_round, c.session, c.driver)
                   AND in_lap < lap_number) AS stint
      FROM c WHERE session IN ('R', 'S') AND race_year IS NOT NULL AND race_round IS NOT NULL),
n AS (SELECT race_year, race_round, session, driver, stint, tire_compound, count(*) AS n FROM l GROUP BY ALL),
t AS (SELECT race_year, race_round, session, driver, stint, coalesce(tire_compound, 'UNKNOWN') AS compound FROM n
      QUALIFY row_number() OVER (PARTITION BY race_year, race_round, session, driver, stint
                                 ORDER BY tire_compound IS NULL, n DESC, tire_compound) = 1),
d AS (SELECT race_year, race_round, session, driver, string_agg(compound, '-' ORDER BY stint) AS strategy, count(*) AS stints FROM t GROUP BY ALL)
SELECT race_year, race_round, session, strategy, CAST(max(stints) AS INTEGER) AS stints, list(DISTINCT driver ORDER BY driver) AS drivers,
       count(*) AS laps, avg(lap_time_ms) AS avg_lap_ms
FROM d JOIN l USING (race_year, race_round, session, driver) GROUP BY race_year, race_round, session, strategy
""")
