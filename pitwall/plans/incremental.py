"""Incremental maintenance: merge newly landed bronze into silver and
refresh gold only for the sessions it touched.

Silver is stored partitioned by ``race_year`` so a refresh reads only the
years of touched sessions.  Merging is an insert of record ids silver does not hold yet:
existing rows are never rewritten, so a repeated merge is a no-op.  Gold
tables are stored partitioned the same way, and a refresh rewrites only the
partitions of touched years, leaving every other file untouched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from pitwall import schemas
from pitwall.operators import gold
from pitwall.operators.ordered import null_safe_keys
from pitwall.operators.silver import build_silver, dedupe_records, repaired_laps
from pitwall.plans.common import bronze_rows
from pitwall.sources.releases import current_release, publish_release, read_release
from pitwall.sources.tables import stage, work_dir

DEFAULT_CUTOFF = "2022-01-01T00:00:00Z"


def split_by_landing(bronze: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """Rows landed before ``cutoff`` and all other rows (the increment)."""
    before = F.coalesce(F.try_to_timestamp(F.col("_bronze_written_at")) < F.to_timestamp(F.lit(cutoff)), F.lit(False))
    return bronze.where(before), bronze.where(~before)


def read_silver_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored silver table, which may hold no row yet."""
    try:
        return spark.read.parquet(path).select(*schemas.SILVER_COLUMNS)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return build_silver(spark.createDataFrame([], schemas.BRONZE)).select(*schemas.SILVER_COLUMNS)


def read_gold_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A stored gold table, which may hold no row yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return gold.GOLD_TABLES[name](build_silver(spark.createDataFrame([], schemas.BRONZE)))


def write_silver_table(silver: DataFrame, path: str) -> None:
    """Write a new silver table partitioned by season."""
    silver.write.mode("overwrite").partitionBy("race_year").parquet(path)


def merge_into_silver(spark: SparkSession, increment: DataFrame, silver_path: str) -> int:
    """Insert the increment's valid, de-duplicated laps whose record id silver
    does not hold yet; existing rows keep their values.  Returns the number of
    rows inserted (0 on a repeated merge)."""
    fresh = build_silver(increment)
    existing = read_silver_table(spark, silver_path).select("record_id")
    inserts = fresh.join(existing, "record_id", "left_anti")
    staged = work_dir(spark, "silver-merge")
    inserts.write.mode("overwrite").parquet(staged)
    staged_df = spark.read.parquet(staged)
    n = staged_df.count()
    if n:
        staged_df.select(*schemas.SILVER_COLUMNS).write.mode("append").partitionBy("race_year").parquet(silver_path)
    return n


def merge_bronze_into_silver(spark: SparkSession, base: str, cutoff: str = DEFAULT_CUTOFF,
                             out: str | None = None) -> DataFrame:
    """Build silver from bronze landed before ``cutoff``, then merge the rest
    into it in place; returns silver after the merge."""
    root = out or work_dir(spark, "merge")
    before, increment = split_by_landing(bronze_rows(spark, base), cutoff)
    write_silver_table(build_silver(before), f"{root}/silver")
    merge_into_silver(spark, increment, f"{root}/silver")
    return read_silver_table(spark, f"{root}/silver")


def touched_sessions(increment: DataFrame) -> DataFrame:
    """Session keys of the increment's valid rows."""
    return build_silver(increment).select(*schemas.SESSION_KEY).distinct()


def _restrict(df: DataFrame, keys: DataFrame, keep: bool, on: list[str] = schemas.SESSION_KEY) -> DataFrame:
    left, nk = null_safe_keys(df, on)
    right, _ = null_safe_keys(keys.select(*on), on)
    return left.join(right.drop(*on), nk, "left_semi" if keep else "left_anti").drop(*nk)


def repair_silver(spark: SparkSession, bronze: DataFrame, silver_path: str) -> DataFrame:
    """Add to a stored silver table the rejected laps of ``bronze`` that can be repaired
    and that it does not hold yet, by record id or by lap.  Returns the added laps, with
    the names of their ``repaired`` columns; a second run adds none."""
    found = stage(repaired_laps(bronze), "repaired-laps")
    silver = read_silver_table(spark, silver_path)
    for key in (["record_id"], [*schemas.DRIVER_KEY, "lap_number"]):
        # Silver is cut down to the few laps in question first, so it need not be shuffled.
        found = _restrict(found, _restrict(silver.select(*key), found, keep=True, on=key), keep=False, on=key)
    added = stage(dedupe_records(found), "added-laps")
    added.select(*schemas.SILVER_COLUMNS).write.mode("append").partitionBy("race_year").parquet(silver_path)
    return added


def repair_rejected_laps(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Build silver from the stored bronze, then add the laps it rejected for a damage
    that can be repaired; returns those."""
    silver_path = f"{out or work_dir(spark, 'repair')}/silver"
    bronze = bronze_rows(spark, base)
    write_silver_table(build_silver(bronze), silver_path)
    return repair_silver(spark, bronze, silver_path).select("record_id", *schemas.DRIVER_KEY, "lap_number", "lap_time_ms", "event_timestamp", "repaired")


def in_seasons(df: DataFrame, years: list[int | None]) -> DataFrame:
    """Rows of the given seasons.  The condition names them, so of a table stored by
    season only their folders are read."""
    known = F.col("race_year").isin([y for y in years if y is not None])
    return df.where(known | F.col("race_year").isNull() if None in years else known)


def refresh_gold(spark: SparkSession, silver_path: str, gold_root: str, touched: DataFrame) -> None:
    """Recompute the gold rows of touched sessions from silver and replace
    them in every gold table; rows of other sessions stay as they are, and
    partitions of untouched seasons are not rewritten."""
    touched = stage(touched, "touched-sessions")
    years = [r[0] for r in touched.select("race_year").distinct().collect()]
    silver = stage(_restrict(in_seasons(read_silver_table(spark, silver_path), years), touched, keep=True), "touched-silver")
    for name, build in gold.GOLD_TABLES.items():
        path = f"{gold_root}/{name}"
        current = read_gold_table(spark, path, name)
        kept = _restrict(in_seasons(current, years), touched, keep=False)
        fresh = build(silver).select(*current.columns)
        staged = work_dir(spark, f"gold-{name}")
        kept.unionByName(fresh).write.mode("overwrite").parquet(staged)
        (spark.read.parquet(staged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("race_year").parquet(path))


def refresh_gold_for_sessions(spark: SparkSession, base: str, cutoff: str = DEFAULT_CUTOFF,
                              out: str | None = None) -> DataFrame:
    """Initial silver and gold from bronze landed before ``cutoff``; merge the
    increment and refresh gold for the sessions it touched; returns driver
    pace after the refresh."""
    root = out or work_dir(spark, "refresh")
    before, increment = split_by_landing(bronze_rows(spark, base), cutoff)
    write_silver_table(build_silver(before), f"{root}/silver")
    silver = read_silver_table(spark, f"{root}/silver")
    for name, table in gold.build_gold(silver).items():
        table.write.mode("overwrite").partitionBy("race_year").parquet(f"{root}/gold/{name}")
    merge_into_silver(spark, increment, f"{root}/silver")
    refresh_gold(spark, f"{root}/silver", f"{root}/gold", touched_sessions(increment))
    pace = read_gold_table(spark, f"{root}/gold/driver_pace", "driver_pace")
    return pace.select(*schemas.DRIVER_KEY, "avg_lap_time_ms", "fastest_lap_ms", "lap_std_dev_ms", "laps_completed")


def publish_gold_releases(spark: SparkSession, base: str, cutoff: str = DEFAULT_CUTOFF, out: str | None = None) -> DataFrame:
    """Publish gold from bronze landed before ``cutoff``, then from all of it, each time
    the three tables together.  Lists both releases, their row counts and which is current."""
    root = out or work_dir(spark, "releases")
    bronze = bronze_rows(spark, base)
    for rows in (split_by_landing(bronze, cutoff)[0], bronze):
        publish_release(spark, gold.build_gold(stage(build_silver(rows), "release-silver")), root)
    current = current_release(spark, root)
    counts = [table.agg(F.lit(release).alias("release"), F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), F.lit(release == current).alias("is_current"))
              for release in (1, 2) for name, table in read_release(spark, root, list(gold.GOLD_TABLES), release).items()]
    return reduce(DataFrame.unionByName, counts)
