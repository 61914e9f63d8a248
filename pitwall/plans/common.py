"""Shared inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pitwall import schemas
from pitwall.operators.silver import build_silver
from pitwall.sources.tables import read_table, work_dir


def bronze_rows(spark: SparkSession, base: str) -> DataFrame:
    """Stored bronze under the fixed 17-field schema, plus the run tag."""
    raw = read_table(spark, base, "bronze_laps")
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.BRONZE.fields]
    run = F.col("run_id") if "run_id" in raw.columns else F.lit(None).cast("string")
    return raw.select(*cols, run.alias("run_id"))


def silver_laps(spark: SparkSession, base: str) -> DataFrame:
    """Silver laps built from the stored bronze (a lazy plan)."""
    return build_silver(bronze_rows(spark, base))


def materialize(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh Parquet table in the shared work folder and read
    it back, cutting the lineage of a result that several later steps reuse."""
    path = work_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
