"""The bronze -> silver -> gold jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from pitwall import schemas
from pitwall.operators import gold
from pitwall.plans.common import bronze_rows, silver_laps
from pitwall.operators.silver import build_silver
from pitwall.sources.layers import read_bronze, read_silver, write_gold, write_silver
from pitwall.sources.tables import work_dir


def build_silver_laps(spark: SparkSession, base: str, files: int | None = 1, out: str | None = None) -> DataFrame:
    """Rebuild the silver lap table from stored bronze and return it as written."""
    path = out or work_dir(spark, "silver")
    write_silver(build_silver(bronze_rows(spark, base)), path, files)
    return read_silver(spark, path)


def silver_from_shard_files(spark: SparkSession, folder: str, files: int | None = None, out: str | None = None) -> DataFrame:
    """Replace the silver lap table from a folder of raw bronze files, run-tagged ones
    included, and return it as written.  Other files in the folder are left alone."""
    path = out or work_dir(spark, "silver")
    write_silver(build_silver(read_bronze(spark, folder)), path, files)
    return read_silver(spark, path)


def build_gold_tables(spark: SparkSession, base: str, files: int | None = 1, out: str | None = None) -> DataFrame:
    """Rebuild silver, then replace the three gold tables one after another.
    Returns one row per gold table with the number of rows written."""
    root = out or work_dir(spark, "gold")
    silver = build_silver_laps(spark, base, None, out=f"{root}/silver")
    written = write_gold(gold.build_gold(silver), f"{root}/gold", files)
    counts = None
    for name, path in written.items():
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def gold_from_silver(spark: SparkSession, silver: str, out: str | None = None, files: int | None = 1,
                     null_sectors: float = 1.0, null_compounds: float = 1.0, bad_times: float = 1.0) -> DataFrame:
    """Replace the three gold tables from the silver table stored at ``silver``.

    Before anything is written, the table must have the columns and types of
    silver, and the shares of laps with a missing sector, with a missing compound
    and with a time of 0 or less may not exceed the given ones; otherwise the job
    raises ``ValueError`` and gold stays as it was.  Returns the rows of all three
    tables, named in ``table_name``."""
    laps = read_silver(spark, silver)
    wanted = build_silver(spark.createDataFrame([], schemas.BRONZE)).schema
    if {f.name: f.dataType for f in laps.schema} != {f.name: f.dataType for f in wanted}:
        raise ValueError(f"{silver} does not have the columns and types of silver: {laps.schema.simpleString()}")
    no_sector = F.col("sector1_ms").isNull() | F.col("sector2_ms").isNull() | F.col("sector3_ms").isNull()
    limits = {"null sectors": (no_sector, null_sectors), "null compounds": (F.col("tire_compound").isNull(), null_compounds),
              "lap times of 0 or less": (F.col("lap_time_ms") <= 0, bad_times)}
    found = laps.agg(F.count(F.lit(1)).alias("laps"), *(F.count_if(rule).alias(name) for name, (rule, _) in limits.items())).first()
    over = [f"{found[name]} of {found['laps']} laps: {name}" for name, (_, most) in limits.items() if found[name] > most * found["laps"]]
    if over:
        raise ValueError(f"{silver} fails its quality checks: {'; '.join(over)}")
    written = write_gold(gold.build_gold(laps), out or work_dir(spark, "gold"), files)
    tables = [spark.read.parquet(path).withColumnsRenamed({"laps_completed": "laps", "laps_run": "laps"}).withColumn("table_name", F.lit(name))
              for name, path in written.items()]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    return rows.select("table_name", *schemas.DRIVER_KEY, "tire_compound", "avg_lap_time_ms", "fastest_lap_ms", "lap_std_dev_ms", "laps",
                       "avg_sector1_ms", "avg_sector2_ms", "avg_sector3_ms")


def _gold_job(spark: SparkSession, base: str, name: str, files: int | None, out: str | None) -> DataFrame:
    path = out or work_dir(spark, f"gold-{name}")
    written = write_gold({name: gold.GOLD_TABLES[name](silver_laps(spark, base))}, path, files)
    return spark.read.parquet(written[name])


def gold_driver_pace(spark: SparkSession, base: str, files: int | None = 1, out: str | None = None) -> DataFrame:
    """Driver pace per session from silver laps; replaces the gold table."""
    return _gold_job(spark, base, "driver_pace", files, out)


def gold_tire_performance(spark: SparkSession, base: str, files: int | None = 1, out: str | None = None) -> DataFrame:
    """Tire performance per session and compound; replaces the gold table."""
    return _gold_job(spark, base, "tire_performance", files, out)


def gold_sector_analysis(spark: SparkSession, base: str, files: int | None = 1, out: str | None = None) -> DataFrame:
    """Mean sector times per session and driver; replaces the gold table."""
    return _gold_job(spark, base, "sector_analysis", files, out)
