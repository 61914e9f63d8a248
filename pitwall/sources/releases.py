"""Tables that are published together.

Every release writes its tables to a folder of its own and becomes current through
one row in a log, after all of them are complete.  Readers ask the log first, so they
get the tables of one release, wherever a publish broke off.  Earlier releases stay,
and one of them becomes current again with another row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.sources.layers import write_gold
from pitwall.sources.tables import append_log, log_rows

_LOG, _SCHEMA = "_releases", "turn long, release int"


def _history(spark: SparkSession, root: str) -> list[int]:
    """Releases in the order in which they became current."""
    rows = log_rows(spark, f"{root.rstrip('/')}/{_LOG}", _SCHEMA)
    return [r["release"] for r in sorted(rows, key=lambda r: r["turn"])]


def current_release(spark: SparkSession, root: str) -> int | None:
    """Number of the release that readers get; None before the first."""
    return next(reversed(_history(spark, root)), None)


def release_path(root: str, release: int) -> str:
    return f"{root.rstrip('/')}/release-{release}"


def publish_release(spark: SparkSession, tables: dict[str, DataFrame], root: str, files: int | None = 1) -> int:
    """Write ``tables`` as a new release and make it current; returns its number.
    One publish may run at a time.  What a broken one left is written over."""
    history = _history(spark, root)
    release = max(history, default=0) + 1
    write_gold(tables, release_path(root, release), files)
    append_log(spark, f"{root.rstrip('/')}/{_LOG}", _SCHEMA, (len(history) + 1, release))
    return release


def restore_release(spark: SparkSession, root: str, release: int) -> None:
    """Make an earlier release current again."""
    history = _history(spark, root)
    if release not in history:
        raise ValueError(f"{root} has no release {release}")
    append_log(spark, f"{root.rstrip('/')}/{_LOG}", _SCHEMA, (len(history) + 1, release))


def read_release(spark: SparkSession, root: str, names: list[str], release: int | None = None) -> dict[str, DataFrame]:
    """Tables of one release, the current one by default.  Ask for all tables that are
    used together in one call."""
    release = release or current_release(spark, root)
    if release is None:
        raise ValueError(f"{root} has no release yet")
    return {name: spark.read.parquet(f"{release_path(root, release)}/{name}") for name in names}
