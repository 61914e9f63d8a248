"""Stored tables of a lap-timing warehouse folder and scratch space for jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, functions as F

TABLES = ("lap_source", "lap_messages", "bronze_laps", "race_sessions", "drivers", "pit_stops")


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``: a ``name.parquet`` file or folder."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored Parquet table; the schema comes from the Parquet footers."""
    return spark.read.parquet(table_path(base, name))


def scan_laps(spark: SparkSession, path: str, year: int | None = 2026, round: int | None = 1,
              session: str | None = "Q") -> DataFrame:
    """Source laps of the chosen sessions.  Each given parameter must match
    exactly (session case-sensitive); ``None`` matches everything.  The
    filters reach the Parquet scan as pushed predicates."""
    df = spark.read.parquet(path)
    for column, value in (("race_year", year), ("race_round", round), ("session", session)):
        if value is not None:
            df = df.where(F.col(column) == F.lit(value))
    return df


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors share, as the cluster names
    it in ``spark.checkpoint.dir``.  A local session without one gets a
    temporary folder, set on the session; on a cluster a machine-local folder
    would lose data, so there the setting is required."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="pitwall-")
        spark.sparkContext.setCheckpointDir(base)
    return base


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for one job's intermediate tables and stream
    checkpoints, under the shared folder of the cluster."""
    base = shared_folder(spark)
    if base.startswith("file:"):
        base = "/" + base[len("file:"):].lstrip("/")
    return os.path.join(base, f"pitwall-{purpose}-{uuid.uuid4().hex[:12]}")


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh Parquet table in the shared work folder and
    read it back.  Iterative jobs call this between rounds: the next round's
    plan starts from the written table, so plans do not grow with the number
    of rounds, and a lost executor costs at most one round."""
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def log_rows(spark: SparkSession, path: str, schema: str) -> list[Row]:
    """All rows of a small log table; none if nothing was ever logged."""
    try:
        return spark.read.schema(schema).json(path).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def append_log(spark: SparkSession, path: str, schema: str, row: tuple) -> None:
    """Add one row to a small log table.  It is one file, so readers see all of it or nothing."""
    spark.createDataFrame([row], schema).coalesce(1).write.mode("append").json(path)
