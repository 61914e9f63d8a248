"""The whole lap-timing flow in one application: source laps to messages on
the topic, bronze, silver and gold."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from pitwall import schemas
from pitwall.operators import gold, laps
from pitwall.operators.quality import enforce_quality, lap_quality_checks
from pitwall.operators.silver import build_silver
from pitwall.sources import bronze_store
from pitwall.sources.layers import write_silver
from pitwall.sources.releases import publish_release, release_path
from pitwall.sources.tables import read_table, stage, work_dir
from pitwall.sources.topic import LapTopic
from pitwall.streaming.ingest import ingest_bronze, start_after_present


@dataclass(frozen=True)
class PipelinePaths:
    root: str

    @property
    def topic(self) -> str:
        return f"{self.root}/topic"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def checkpoints(self) -> str:
        return f"{self.root}/checkpoints"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"


def run_pipeline(spark: SparkSession, source: DataFrame, root: str, run_id: str,
                 topic: LapTopic | None = None, files: int | None = 1, thresholds: dict[str, int] | None = None,
                 landed: Observation | None = None) -> dict[str, str]:
    """Publish the source laps, land them in bronze under ``run_id``, rebuild silver and
    publish the three gold tables together.  Returns the paths of the gold tables.

    A run lands the messages that were published since it began, not those that the topic
    held before.  A rerun with a new tag adds a bronze run; silver and gold come out
    unchanged because copies share their record id and the earliest copy is kept.

    ``thresholds`` limit how many bronze rows may fail each quality rule; beyond that the
    run raises an error, and silver and gold stay as they were.

    ``landed`` receives the ``rows`` of bronze and the ``run_rows`` among them that have this
    run's tag.  They are counted while silver is built, so bronze is not read again for them."""
    paths = PipelinePaths(root)
    topic = topic or LapTopic(path=paths.topic)
    start_after_present(spark, topic, paths.checkpoints, run_id)
    published = stage(laps.build_records(laps.race_ordered_laps(source)), "publish")
    topic.publish(published, laps.message_json(published), F.col("seq"))
    ingest_bronze(spark, topic, paths.bronze, paths.checkpoints, run_id=run_id, starting="latest")
    bronze = bronze_store.read_store(spark, paths.bronze)
    if thresholds:
        enforce_quality(lap_quality_checks(bronze), thresholds)
    if landed:
        # Counted rows keep all their columns, so only those that silver needs are read.
        bronze = bronze.select(*schemas.BRONZE_FIELDS, "run_id").observe(
            landed, F.count(F.lit(1)).alias("rows"), F.count_if(F.col("run_id") == run_id).alias("run_rows"))
    # A large silver table is written by many tasks; ``files`` is for the small gold tables.
    write_silver(build_silver(bronze), paths.silver, None)
    release = publish_release(spark, gold.build_gold(spark.read.parquet(paths.silver)), paths.gold, files)
    return {name: f"{release_path(paths.gold, release)}/{name}" for name in gold.GOLD_TABLES}


def run_lap_timing_end_to_end(spark: SparkSession, base: str, run_id: str = "run_1", root: str | None = None) -> DataFrame:
    """Source laps through messages, bronze, silver and gold; returns driver pace."""
    root = root or work_dir(spark, "pipeline")
    written = run_pipeline(spark, read_table(spark, base, "lap_source"), root, run_id)
    return spark.read.parquet(written["driver_pace"])


def backfill_by_season(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Load the stored laps season by season: one full run a season, oldest first, with the
    year as its tag, all over one topic and one bronze store.

    Returns per run the messages it published, the rows it landed, and the rows of bronze,
    silver and driver pace after it."""
    root = root or work_dir(spark, "backfill")
    paths = PipelinePaths(root)
    topic = LapTopic(path=paths.topic)
    source = read_table(spark, base, "lap_source")
    seasons = sorted(r[0] for r in laps.drop_incomplete_laps(source).select("race_year").distinct().collect())
    runs, before = [], 0
    for year in seasons:
        landed = Observation()
        written = run_pipeline(spark, source.where(F.col("race_year") == year), root, str(year), topic, landed=landed)
        on_topic = topic.read(spark).count()
        runs.append((str(year), year, on_topic - before, landed.get["run_rows"], landed.get["rows"], spark.read.parquet(paths.silver).count(), spark.read.parquet(written["driver_pace"]).count()))
        before = on_topic
    return spark.createDataFrame(runs, "run_id string, race_year int, messages long, landed_rows long, bronze_rows long, silver_rows long, pace_rows long")


# Driver pace of the end-to-end flow stated directly over the source laps:
# complete laps, lap time rounded half to even to 100 us ticks then truncated to
# ms, laps of 100 hours or more dropped, drivers upper-cased and space-trimmed,
# one lap per (session, raw driver, lap number, formatted lap time).
END_TO_END_DRIVER_PACE_SQL = """
WITH k AS (SELECT * FROM lap_source WHERE driver IS NOT NULL AND lap_number IS NOT NULL AND lap_time_us IS NOT NULL
           AND sector1_us IS NOT NULL AND sector2_us IS NOT NULL AND sector3_us IS NOT NULL AND compound IS NOT NULL),
t AS (SELECT *, CAST(round_even(lap_time_us / 100.0, 0) AS BIGINT) AS ticks FROM k),
d AS (SELECT DISTINCT race_year, race_round, session, driver, lap_number, ticks FROM t WHERE ticks < 3600000000),
l AS (SELECT race_year, race_round, session, upper(trim(driver, ' ')) AS drv, ticks // 10 AS lap_ms FROM d)
SELECT race_year, race_round, session, drv AS driver, avg(lap_ms) AS avg_lap_time_ms, min(lap_ms) AS fastest_lap_ms,
       stddev_samp(lap_ms) AS lap_std_dev_ms, count(*) AS laps_completed
FROM l WHERE drv <> '' GROUP BY race_year, race_round, session, drv
"""
