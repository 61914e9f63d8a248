"""Session classification and lap-by-lap analysis over silver laps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pitwall.operators.ordered import ordered_scan, segment_runs, with_group_aggregates
from pitwall.schemas import DRIVER_KEY, SESSION_KEY
from pitwall.sql import over_silver

LAPS_PER_CHUNK = 1000


def _lap_chunk():
    return F.floor(F.col("lap_number") / LAPS_PER_CHUNK)


def session_fastest_laps(silver: DataFrame) -> DataFrame:
    """Each driver's best lap, competition rank in the session (ties share a
    position) and gap to the session's best.  Ranking runs on one row per
    driver, so a session's window is small however many laps it has."""
    best = silver.groupBy(*DRIVER_KEY).agg(F.min("lap_time_ms").alias("fastest_lap_ms"),
                                          F.count(F.lit(1)).alias("laps"))
    w = Window.partitionBy(*SESSION_KEY)
    return best.select(
        *DRIVER_KEY, "fastest_lap_ms",
        F.rank().over(w.orderBy("fastest_lap_ms")).alias("position"),
        (F.col("fastest_lap_ms") - F.min("fastest_lap_ms").over(w)).alias("gap_to_best_ms"),
        "laps")


SESSION_FASTEST_LAPS_SQL = over_silver("""
, b AS (SELECT race_year, race_round, session, driver, min(lap_time_ms) AS fastest_lap_ms, count(*) AS laps
        FROM silver GROUP BY ALL)
SELECT race_year, race_round, session, driver, fastest_lap_ms,
       CAST(rank() OVER (PARTITION BY race_year, race_round, session ORDER BY fastest_lap_ms) AS INTEGER) AS position,
       fastest_lap_ms - min(fastest_lap_ms) OVER (PARTITION BY race_year, race_round, session) AS gap_to_best_ms, laps
FROM b
""")


def counted_laps(silver: DataFrame) -> DataFrame:
    """One lap per session, driver and lap number: the version whose first
    valid copy was published last (a correction supersedes the original),
    ties by the smaller record id."""
    w = Window.partitionBy(*DRIVER_KEY, "lap_number").orderBy(F.col("event_timestamp").desc(), F.col("record_id"))
    return silver.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v")


def lap_positions(silver: DataFrame) -> DataFrame:
    """Running order after every lap: race time, position, gap to the leader
    and interval to the car ahead at the same lap number."""
    laps = counted_laps(silver).select(*DRIVER_KEY, "lap_number", "lap_time_ms")
    timed = ordered_scan(laps, DRIVER_KEY, [F.col("lap_number")], _lap_chunk(), total="lap_time_ms") \
        .withColumnRenamed("_run_total", "race_time_ms")
    at_lap = Window.partitionBy(*SESSION_KEY, "lap_number")
    ahead = at_lap.orderBy("race_time_ms").rangeBetween(Window.unboundedPreceding, -1)
    return timed.select(
        *DRIVER_KEY, "lap_number", F.col("race_time_ms").cast("bigint").alias("race_time_ms"),
        F.rank().over(at_lap.orderBy("race_time_ms")).alias("position"),
        (F.col("race_time_ms") - F.min("race_time_ms").over(at_lap)).cast("bigint").alias("gap_to_leader_ms"),
        (F.col("race_time_ms") - F.max("race_time_ms").over(ahead)).cast("bigint").alias("interval_ms"))


LAP_POSITIONS_SQL = over_silver("""
, c AS (SELECT * FROM silver QUALIFY row_number() OVER (PARTITION BY race_year, race_round, session, driver, lap_number
                                                       ORDER BY event_timestamp DESC, record_id) = 1),
t AS (SELECT race_year, race_round, session, driver, lap_number,
             CAST(sum(lap_time_ms) OVER (PARTITION BY race_year, race_round, session, driver ORDER BY lap_number
                                         ROWS UNBOUNDED PRECEDING) AS BIGINT) AS race_time_ms FROM c)
SELECT race_year, race_round, session, driver, lap_number, race_time_ms,
       CAST(rank() OVER (PARTITION BY race_year, race_round, session, lap_number ORDER BY race_time_ms) AS INTEGER) AS position,
       race_time_ms - min(race_time_ms) OVER (PARTITION BY race_year, race_round, session, lap_number) AS gap_to_leader_ms,
       race_time_ms - max(race_time_ms) OVER (PARTITION BY race_year, race_round, session, lap_number ORDER BY race_time_ms
                                              RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS interval_ms
FROM t
""")


def positions_gained(positions: DataFrame) -> DataFrame:
    """Positions gained between a driver's first and last counted lap, and how
    often the position changed from one counted lap to the next."""
    scanned = ordered_scan(positions, DRIVER_KEY, [F.col("lap_number")], _lap_chunk(), previous=["position"])
    changed = (F.col("_prev_position").isNotNull() & (F.col("_prev_position") != F.col("position"))).cast("bigint")
    return scanned.groupBy(*DRIVER_KEY).agg(
        F.min("lap_number").alias("first_lap"), F.max("lap_number").alias("last_lap"),
        F.min_by("position", "lap_number").alias("start_position"),
        F.max_by("position", "lap_number").alias("finish_position"),
        F.sum(changed).alias("position_changes"),
    ).withColumn("positions_gained", F.col("start_position") - F.col("finish_position")).select(
        *DRIVER_KEY, "first_lap", "last_lap", "start_position", "finish_position", "positions_gained", "position_changes")


def personal_best_deltas(silver: DataFrame) -> DataFrame:
    """Each lap's delta to the driver's session best, whether it set a new
    personal best at the time, and the best so far."""
    order = [F.col("lap_number"), F.col("event_timestamp"), F.col("record_id")]
    scanned = ordered_scan(silver.select("record_id", *DRIVER_KEY, "lap_number", "event_timestamp", "lap_time_ms"),
                           DRIVER_KEY, order, _lap_chunk(), minimum="lap_time_ms", group_minimum=True)
    scanned = scanned.withColumnRenamed("_group_min", "_best")
    return scanned.select(
        "record_id", *DRIVER_KEY, "lap_number", "lap_time_ms",
        (F.col("lap_time_ms") - F.col("_best")).alias("delta_to_best_ms"),
        (F.col("_min_before").isNull() | (F.col("lap_time_ms") < F.col("_min_before"))).alias("is_personal_best"),
        F.least("lap_time_ms", "_min_before").alias("best_so_far_ms"))


def tire_stints(silver: DataFrame) -> DataFrame:
    """Stints: maximal runs of consecutive laps (by lap number, then record
    id) on one compound, NULL equal to NULL."""
    return stint_laps(silver).groupBy(*DRIVER_KEY, "stint").agg(
        F.first("tire_compound").alias("tire_compound"),
        F.min("lap_number").alias("first_lap"), F.max("lap_number").alias("last_lap"),
        F.count(F.lit(1)).alias("laps"), F.avg("lap_time_ms").alias("avg_lap_ms"),
        F.min("lap_time_ms").alias("best_lap_ms"))


def stint_laps(silver: DataFrame) -> DataFrame:
    """Silver laps with their stint number and 0-based age within the stint,
    from one chunked pass over each driver's laps."""
    base = silver.select("record_id", *DRIVER_KEY, "lap_number", "lap_time_ms", "tire_compound")
    runs = segment_runs(base, DRIVER_KEY, [F.col("lap_number"), F.col("record_id")], _lap_chunk(), "tire_compound")
    return runs.withColumnRenamed("_run", "stint").withColumnRenamed("_run_age", "age").drop("_pos")


def stint_degradation(silver: DataFrame) -> DataFrame:
    """Least-squares slope of lap time on lap number per stint, with
    intercept and R^2, for stints of at least 3 rows and 2 lap numbers."""
    laps = stint_laps(silver)
    x, y = F.col("lap_number").cast("double"), F.col("lap_time_ms").cast("double")
    fit = laps.groupBy(*DRIVER_KEY, "stint").agg(
        F.first("tire_compound").alias("tire_compound"), F.count(F.lit(1)).alias("laps"),
        F.countDistinct("lap_number").alias("_xs"),
        F.regr_slope(y, x).alias("slope_ms_per_lap"), F.regr_intercept(y, x).alias("intercept_ms"),
        F.var_pop(y).alias("_vy"), F.regr_r2(y, x).alias("_r2"))
    return fit.where((F.col("laps") >= 3) & (F.col("_xs") >= 2)).select(
        *DRIVER_KEY, "stint", "tire_compound", "laps", "slope_ms_per_lap", "intercept_ms",
        F.when(F.col("_vy") > 0, F.col("_r2")).alias("r2"))


def theoretical_best_laps(silver: DataFrame) -> DataFrame:
    """Sum of each driver's best three sectors against the fastest lap."""
    agg = silver.groupBy(*DRIVER_KEY).agg(
        F.min("sector1_ms").alias("best_sector1_ms"), F.min("sector2_ms").alias("best_sector2_ms"),
        F.min("sector3_ms").alias("best_sector3_ms"), F.min("lap_time_ms").alias("fastest_lap_ms"))
    ideal = F.col("best_sector1_ms") + F.col("best_sector2_ms") + F.col("best_sector3_ms")
    return agg.select(*DRIVER_KEY, "best_sector1_ms", "best_sector2_ms", "best_sector3_ms",
                      ideal.alias("theoretical_best_ms"), "fastest_lap_ms",
                      (F.col("fastest_lap_ms") - ideal).alias("potential_gain_ms"))


THEORETICAL_BEST_LAPS_SQL = over_silver("""
SELECT race_year, race_round, session, driver, min(sector1_ms) AS best_sector1_ms, min(sector2_ms) AS best_sector2_ms,
       min(sector3_ms) AS best_sector3_ms, min(sector1_ms) + min(sector2_ms) + min(sector3_ms) AS theoretical_best_ms,
       min(lap_time_ms) AS fastest_lap_ms,
       min(lap_time_ms) - (min(sector1_ms) + min(sector2_ms) + min(sector3_ms)) AS potential_gain_ms
FROM silver GROUP BY ALL
""")


def fastest_sectors(silver: DataFrame) -> DataFrame:
    """Fastest time in each sector of each session and every driver who set it.
    Per-driver minima come first, so the holder list is bounded by the
    session's driver count."""
    per_driver = silver.groupBy(*DRIVER_KEY).agg(*[F.min(f"sector{i}_ms").alias(f"s{i}") for i in (1, 2, 3)])
    long = per_driver.select(*DRIVER_KEY, F.inline(F.array(*[
        F.struct(F.lit(i).alias("sector"), F.col(f"s{i}").alias("ms")) for i in (1, 2, 3)])))
    long = long.where(F.col("ms").isNotNull())
    w = Window.partitionBy(*SESSION_KEY, "sector")
    best = long.withColumn("best_ms", F.min("ms").over(w)).where(F.col("ms") == F.col("best_ms"))
    return best.groupBy(*SESSION_KEY, "sector", "best_ms").agg(
        F.array_sort(F.collect_set("driver")).alias("drivers")).withColumn("holders", F.size("drivers")).select(
        *SESSION_KEY, F.col("sector").cast("int"), "best_ms", "drivers", F.col("holders").cast("int"))


FASTEST_SECTORS_SQL = over_silver("""
, l AS (SELECT race_year, race_round, session, driver, 1 AS sector, sector1_ms AS ms FROM silver
        UNION ALL SELECT race_year, race_round, session, driver, 2, sector2_ms FROM silver
        UNION ALL SELECT race_year, race_round, session, driver, 3, sector3_ms FROM silver),
b AS (SELECT race_year, race_round, session, sector, min(ms) AS best_ms FROM l WHERE ms IS NOT NULL GROUP BY ALL)
SELECT b.race_year, b.race_round, b.session, b.sector, b.best_ms,
       list_sort(list_distinct(list(l.driver))) AS drivers, CAST(len(list_distinct(list(l.driver))) AS INTEGER) AS holders
FROM b JOIN l ON b.race_year IS NOT DISTINCT FROM l.race_year AND b.race_round IS NOT DISTINCT FROM l.race_round
  AND b.session IS NOT DISTINCT FROM l.session AND b.sector = l.sector AND l.ms = b.best_ms
GROUP BY ALL
""")


def driver_consistency_ranking(pace: DataFrame, min_laps: int = 5) -> DataFrame:
    """Drivers with at least ``min_laps`` laps ranked in each session by the
    coefficient of variation of their lap times (ties share a rank)."""
    q = pace.where(F.col("laps_completed") >= min_laps).withColumn(
        "cv", F.when(F.col("avg_lap_time_ms") != 0, F.col("lap_std_dev_ms") / F.col("avg_lap_time_ms")))
    w = Window.partitionBy(*SESSION_KEY).orderBy(F.col("cv").asc_nulls_last())
    return q.select(*DRIVER_KEY, "laps_completed", "avg_lap_time_ms", "lap_std_dev_ms", "cv",
                    F.rank().over(w).alias("rank"))


def lower_median(c: str):
    """The ceil(n/2)-th smallest value.  Exact; the aggregate keeps one count
    per distinct value, so memory follows the value range, not the row count."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})").cast("bigint")


def session_summary(silver: DataFrame) -> DataFrame:
    """One line per session: drivers, laps, fastest lap and its driver (the
    smallest code on a tie), lower median lap, time span and compounds."""
    return silver.groupBy(*SESSION_KEY).agg(
        F.countDistinct("driver").alias("drivers"), F.count(F.lit(1)).alias("laps"),
        F.min("lap_time_ms").alias("fastest_lap_ms"),
        F.min_by("driver", F.struct("lap_time_ms", "driver")).alias("fastest_driver"),
        lower_median("lap_time_ms").alias("median_lap_ms"),
        F.min("event_timestamp").alias("first_event"), F.max("event_timestamp").alias("last_event"),
        F.countDistinct("tire_compound").alias("compounds"))


SESSION_SUMMARY_SQL = over_silver("""
SELECT race_year, race_round, session, count(DISTINCT driver) AS drivers, count(*) AS laps,
       min(lap_time_ms) AS fastest_lap_ms, arg_min(driver, (lap_time_ms, driver)) AS fastest_driver,
       CAST(quantile_disc(lap_time_ms, 0.5) AS BIGINT) AS median_lap_ms,
       min(event_timestamp) AS first_event, max(event_timestamp) AS last_event,
       count(DISTINCT tire_compound) AS compounds
FROM silver GROUP BY ALL
""")


def driver_season_summary(silver: DataFrame) -> DataFrame:
    """Per driver and season: sessions, races, laps, time on track and
    sessions in which the driver set the session's fastest lap."""
    laps = silver.where(F.col("race_year").isNotNull())
    per_session = laps.groupBy(*DRIVER_KEY).agg(F.count(F.lit(1)).alias("laps"),
                                               F.sum("lap_time_ms").alias("total"),
                                               F.min("lap_time_ms").alias("best"))
    per_session = per_session.withColumn(
        "is_best", (F.col("best") == F.min("best").over(Window.partitionBy(*SESSION_KEY))).cast("bigint"))
    return per_session.groupBy("race_year", "driver").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("session") == "R", 1)).alias("races"),
        F.sum("laps").alias("laps"), F.sum("total").cast("bigint").alias("total_lap_time_ms"),
        F.sum("is_best").alias("session_bests"))


DRIVER_SEASON_SUMMARY_SQL = over_silver("""
, p AS (SELECT race_year, race_round, session, driver, count(*) AS laps, sum(lap_time_ms) AS total,
               min(lap_time_ms) AS best FROM silver WHERE race_year IS NOT NULL GROUP BY ALL),
q AS (SELECT *, CAST(best = min(best) OVER (PARTITION BY race_year, race_round, session) AS BIGINT) AS is_best FROM p)
SELECT race_year, driver, count(*) AS sessions, count(*) FILTER (WHERE session = 'R') AS races,
       CAST(sum(laps) AS BIGINT) AS laps, CAST(sum(total) AS BIGINT) AS total_lap_time_ms,
       CAST(sum(is_best) AS BIGINT) AS session_bests
FROM q GROUP BY ALL
""")


def compound_usage_share(silver: DataFrame) -> DataFrame:
    """Laps, drivers and share of the session's laps on each compound."""
    per = silver.groupBy(*SESSION_KEY, "tire_compound").agg(
        F.count(F.lit(1)).alias("laps"), F.countDistinct("driver").alias("drivers"))
    return per.withColumn("share", F.col("laps") / F.sum("laps").over(Window.partitionBy(*SESSION_KEY)))


COMPOUND_USAGE_SHARE_SQL = over_silver("""
, p AS (SELECT race_year, race_round, session, tire_compound, count(*) AS laps, count(DISTINCT driver) AS drivers
        FROM silver GROUP BY ALL)
SELECT *, laps / sum(laps) OVER (PARTITION BY race_year, race_round, session) AS share FROM p
""")


def lap_time_histogram(silver: DataFrame, width_ms: int = 1000) -> DataFrame:
    """Laps per session in buckets of ``width_ms``; empty buckets are omitted."""
    bucket = (F.floor(F.col("lap_time_ms") / width_ms) * width_ms).cast("bigint")
    return silver.groupBy(*SESSION_KEY, bucket.alias("bucket_start_ms")).agg(F.count(F.lit(1)).alias("laps"))


LAP_TIME_HISTOGRAM_SQL = over_silver("""
SELECT race_year, race_round, session, CAST(floor(lap_time_ms / 1000) * 1000 AS BIGINT) AS bucket_start_ms,
       count(*) AS laps
FROM silver GROUP BY ALL
""")


def corrected_lap_report(silver: DataFrame) -> DataFrame:
    """Laps published in more than one version (same session, driver and lap
    number under different record ids)."""
    return silver.groupBy(*DRIVER_KEY, "lap_number").agg(
        F.count(F.lit(1)).alias("versions"), F.min("lap_time_ms").alias("min_lap_ms"),
        F.max("lap_time_ms").alias("max_lap_ms"), F.array_sort(F.collect_list("record_id")).alias("record_ids"),
    ).where(F.col("versions") >= 2)


CORRECTED_LAP_REPORT_SQL = over_silver("""
SELECT race_year, race_round, session, driver, lap_number, count(*) AS versions, min(lap_time_ms) AS min_lap_ms,
       max(lap_time_ms) AS max_lap_ms, list_sort(list(record_id)) AS record_ids
FROM silver GROUP BY ALL HAVING count(*) >= 2
""")


def representative_laps(silver: DataFrame, threshold: float = 1.07) -> DataFrame:
    """Laps within ``threshold`` times the driver's best lap of the session."""
    laps = with_group_aggregates(silver, DRIVER_KEY, {"_best": F.min("lap_time_ms")})
    return laps.where(F.col("lap_time_ms") <= F.lit(threshold) * F.col("_best")).drop("_best")


def sector_consistency(silver: DataFrame, threshold: float = 1.07) -> DataFrame:
    """Per session and driver, over representative laps: the deviation of each
    sector time, the mean time lost to the driver's own best in it, and the
    sector where that loss is largest."""
    sectors = (1, 2, 3)
    laps = representative_laps(silver.select(*DRIVER_KEY, "lap_time_ms", *(f"sector{i}_ms" for i in sectors)), threshold)
    spread = laps.groupBy(*DRIVER_KEY).agg(
        F.count(F.lit(1)).alias("laps"),
        *(F.stddev_samp(f"sector{i}_ms").alias(f"sector{i}_std_ms") for i in sectors),
        *((F.avg(f"sector{i}_ms") - F.min(f"sector{i}_ms")).alias(f"sector{i}_loss_ms") for i in sectors))
    losses = [F.col(f"sector{i}_loss_ms") for i in sectors]
    largest = F.greatest(*losses)
    return spread.withColumn("weakest_sector", F.coalesce(*(F.when(loss == largest, F.lit(i)) for i, loss in zip(sectors, losses))))


SECTOR_CONSISTENCY_SQL = over_silver("""
, b AS (SELECT *, min(lap_time_ms) OVER (PARTITION BY race_year, race_round, session, driver) AS best FROM silver),
s AS (SELECT race_year, race_round, session, driver, count(*) AS laps,
       stddev_samp(sector1_ms) AS sector1_std_ms, stddev_samp(sector2_ms) AS sector2_std_ms, stddev_samp(sector3_ms) AS sector3_std_ms,
       avg(sector1_ms) - min(sector1_ms) AS sector1_loss_ms, avg(sector2_ms) - min(sector2_ms) AS sector2_loss_ms,
       avg(sector3_ms) - min(sector3_ms) AS sector3_loss_ms
FROM b WHERE lap_time_ms <= 1.07 * best GROUP BY ALL)
SELECT *, CASE greatest(sector1_loss_ms, sector2_loss_ms, sector3_loss_ms)
       WHEN sector1_loss_ms THEN 1 WHEN sector2_loss_ms THEN 2 WHEN sector3_loss_ms THEN 3 END AS weakest_sector
FROM s
""")


def fuel_corrected_pace(silver: DataFrame, threshold: float = 1.07) -> DataFrame:
    """Driver pace without the trend that all cars of a session share as they
    burn fuel: one slope per session over the lap number, fitted by least squares
    with a level of its own for every driver.

    Deviations from each driver's means give the slope, so sums per driver
    are all that is needed of the laps."""
    laps = representative_laps(silver.select(*DRIVER_KEY, "lap_number", "lap_time_ms"), threshold)
    drivers = laps.groupBy(*DRIVER_KEY).agg(
        F.count(F.lit(1)).alias("laps"), F.avg("lap_time_ms").alias("avg_ms"), F.avg("lap_number").alias("_lap"),
        (F.covar_pop("lap_number", "lap_time_ms") * F.count(F.lit(1))).alias("_xy"),
        (F.var_pop("lap_number") * F.count(F.lit(1))).alias("_xx"))
    both = with_group_aggregates(drivers, SESSION_KEY, {
        "trend_ms_per_lap": F.coalesce(F.try_divide(F.sum("_xy"), F.sum("_xx")), F.lit(0.0)),
        "_middle": F.sum(F.col("_lap") * F.col("laps")) / F.sum("laps")})
    corrected = F.col("avg_ms") - F.col("trend_ms_per_lap") * (F.col("_lap") - F.col("_middle"))
    return both.select(*DRIVER_KEY, "laps", "avg_ms", corrected.alias("corrected_avg_ms"), "trend_ms_per_lap")


FUEL_CORRECTED_PACE_SQL = over_silver("""
, b AS (SELECT *, min(lap_time_ms) OVER (PARTITION BY race_year, race_round, session, driver) AS best FROM silver),
r AS (SELECT *, lap_number - avg(lap_number) OVER d AS x, lap_time_ms - avg(lap_time_ms) OVER d AS y,
       avg(lap_number) OVER (PARTITION BY race_year, race_round, session) AS middle
    FROM b WHERE lap_time_ms <= 1.07 * best WINDOW d AS (PARTITION BY race_year, race_round, session, driver)),
t AS (SELECT *, coalesce(sum(x * y) OVER s / nullif(sum(x * x) OVER s, 0), 0) AS trend
    FROM r WINDOW s AS (PARTITION BY race_year, race_round, session))
SELECT race_year, race_round, session, driver, count(*) AS laps, avg(lap_time_ms) AS avg_ms,
       avg(lap_time_ms - trend * (lap_number - middle)) AS corrected_avg_ms, any_value(trend) AS trend_ms_per_lap
FROM t GROUP BY ALL
""")


def clean_driver_pace(silver: DataFrame, threshold: float = 1.07) -> DataFrame:
    """Driver pace over representative laps: those within ``threshold`` times
    the driver's best lap of the session."""
    laps = with_group_aggregates(silver.select(*DRIVER_KEY, "lap_time_ms"), DRIVER_KEY, {"_best": F.min("lap_time_ms")})
    rep = F.col("lap_time_ms") <= F.lit(threshold) * F.col("_best")
    return laps.groupBy(*DRIVER_KEY).agg(
        F.avg(F.when(rep, F.col("lap_time_ms"))).alias("clean_avg_ms"),
        F.stddev_samp(F.when(rep, F.col("lap_time_ms"))).alias("clean_std_dev_ms"),
        F.count(F.when(rep, 1)).alias("clean_laps"),
        F.count(F.when(~rep, 1)).alias("excluded_laps"))


CLEAN_DRIVER_PACE_SQL = over_silver("""
, b AS (SELECT *, min(lap_time_ms) OVER (PARTITION BY race_year, race_round, session, driver) AS best FROM silver)
SELECT race_year, race_round, session, driver,
       avg(lap_time_ms) FILTER (WHERE lap_time_ms <= 1.07 * best) AS clean_avg_ms,
       stddev_samp(lap_time_ms) FILTER (WHERE lap_time_ms <= 1.07 * best) AS clean_std_dev_ms,
       count(*) FILTER (WHERE lap_time_ms <= 1.07 * best) AS clean_laps,
       count(*) FILTER (WHERE NOT (lap_time_ms <= 1.07 * best)) AS excluded_laps
FROM b GROUP BY ALL
""")


POSITIONS_GAINED_SQL = f"""
WITH p AS ({LAP_POSITIONS_SQL}),
l AS (SELECT *, lag(position) OVER (PARTITION BY race_year, race_round, session, driver ORDER BY lap_number) AS prev FROM p)
SELECT race_year, race_round, session, driver, min(lap_number) AS first_lap, max(lap_number) AS last_lap,
       arg_min(position, lap_number) AS start_position, arg_max(position, lap_number) AS finish_position,
       arg_min(position, lap_number) - arg_max(position, lap_number) AS positions_gained,
       CAST(count(*) FILTER (WHERE prev IS NOT NULL AND prev <> position) AS BIGINT) AS position_changes
FROM l GROUP BY ALL
"""

PERSONAL_BEST_DELTAS_SQL = over_silver("""
, o AS (SELECT record_id, race_year, race_round, session, driver, lap_number, lap_time_ms,
               min(lap_time_ms) OVER (PARTITION BY race_year, race_round, session, driver) AS best,
               min(lap_time_ms) OVER (PARTITION BY race_year, race_round, session, driver
                                      ORDER BY lap_number, event_timestamp, record_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
        FROM silver)
SELECT record_id, race_year, race_round, session, driver, lap_number, lap_time_ms, lap_time_ms - best AS delta_to_best_ms,
       (before IS NULL OR lap_time_ms < before) AS is_personal_best, least(lap_time_ms, coalesce(before, lap_time_ms)) AS best_so_far_ms
FROM o
""")

_STINT_LAPS_SQL = """
, o AS (SELECT *, lag(tire_compound) OVER w AS prev, row_number() OVER w AS pos FROM silver
        WINDOW w AS (PARTITION BY race_year, race_round, session, driver ORDER BY lap_number, record_id)),
s AS (SELECT *, CAST(sum(CASE WHEN pos = 1 OR prev IS DISTINCT FROM tire_compound THEN 1 ELSE 0 END)
                 OVER (PARTITION BY race_year, race_round, session, driver ORDER BY lap_number, record_id
                       ROWS UNBOUNDED PRECEDING) AS INTEGER) AS stint FROM o)
"""

TIRE_STINTS_SQL = over_silver(_STINT_LAPS_SQL + """
SELECT race_year, race_round, session, driver, stint, any_value(tire_compound) AS tire_compound,
       min(lap_number) AS first_lap, max(lap_number) AS last_lap, count(*) AS laps, avg(lap_time_ms) AS avg_lap_ms,
       min(lap_time_ms) AS best_lap_ms
FROM s GROUP BY race_year, race_round, session, driver, stint
""")

STINT_DEGRADATION_SQL = over_silver(_STINT_LAPS_SQL + """
SELECT race_year, race_round, session, driver, stint, any_value(tire_compound) AS tire_compound, count(*) AS laps,
       regr_slope(lap_time_ms, lap_number) AS slope_ms_per_lap, regr_intercept(lap_time_ms, lap_number) AS intercept_ms,
       CASE WHEN var_pop(lap_time_ms) > 0 THEN regr_r2(lap_time_ms, lap_number) END AS r2
FROM s GROUP BY race_year, race_round, session, driver, stint
HAVING count(*) >= 3 AND count(DISTINCT lap_number) >= 2
""")

DRIVER_CONSISTENCY_RANKING_SQL = over_silver("""
, p AS (SELECT race_year, race_round, session, driver, count(*) AS laps_completed, avg(lap_time_ms) AS avg_lap_time_ms,
               stddev_samp(lap_time_ms) AS lap_std_dev_ms FROM silver GROUP BY ALL),
q AS (SELECT *, CASE WHEN avg_lap_time_ms <> 0 THEN lap_std_dev_ms / avg_lap_time_ms END AS cv FROM p WHERE laps_completed >= 5)
SELECT race_year, race_round, session, driver, laps_completed, avg_lap_time_ms, lap_std_dev_ms, cv,
       CAST(rank() OVER (PARTITION BY race_year, race_round, session ORDER BY cv NULLS LAST) AS INTEGER) AS rank
FROM q
""")
