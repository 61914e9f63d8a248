"""Bronze, silver and gold storage.

Raw bronze is a folder of newline-delimited JSON files, one per session, driver
and run.  Silver and
gold are Parquet tables replaced as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall import schemas


#: Names of raw bronze files: one per session and driver, and per run where it has a tag.
SHARD_FILES = "laps.ndjson.session-*.driver-*.ndjson"


def read_bronze(spark: SparkSession, folder: str, pattern: str = SHARD_FILES) -> DataFrame:
    """Raw bronze lines of every file in ``folder`` whose name matches ``pattern``, under
    the fixed 17-field schema.

    Unknown fields are left out.  A blank line gives no row; a line that is not a
    whole JSON object gives a row of NULLs, which silver drops, and harms no other line."""
    return (spark.read.schema(schemas.BRONZE).option("mode", "PERMISSIVE")
            .option("pathGlobFilter", pattern).json(folder))


def limit_output_files(df: DataFrame, n: int | None, *keys: str) -> DataFrame:
    """``df`` in ``n`` output files, with the work before it still spread out.
    ``None`` leaves the number to adaptive execution."""
    return df if n is None else df.repartition(n, *keys)


def write_table(df: DataFrame, path: str, files: int | None = 1, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path``.  ``files`` caps the number of output
    files (default 1, one file per table); ``None`` leaves the
    file count to adaptive execution, which is what large tables want."""
    writer = limit_output_files(df, files, *(partition_by or [])).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_silver(df: DataFrame, path: str, files: int | None = 1) -> None:
    """Replace the whole silver table."""
    write_table(df, path, files)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_gold(tables: dict[str, DataFrame], base_path: str, files: int | None = 1) -> dict[str, str]:
    """Replace each gold table in turn (not atomically across tables).
    The aggregation runs in parallel; only its small result is gathered in
    ``files`` files."""
    written = {}
    for name, df in tables.items():
        path = f"{base_path.rstrip('/')}/{name}"
        limit_output_files(df, files).write.mode("overwrite").parquet(path)
        written[name] = path
    return written
