"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_scalable_state(spark: SparkSession) -> None:
    """Keep streaming state (seen record ids, open aggregates) in RocksDB on
    local disk rather than on the JVM heap, unless the session already chose
    a state store.  Takes effect for checkpoints created afterwards."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def run_to_completion(query, stop_marker: str | None = None) -> bool:
    """Wait for a stream started with an available-now trigger.  Returns False
    when the query stopped on purpose by raising ``stop_marker`` inside a
    batch, True when it drained its backlog."""
    from pyspark.errors import StreamingQueryException
    try:
        query.awaitTermination()
    except StreamingQueryException as exc:
        if stop_marker and stop_marker in str(exc):
            return False
        raise
    return True
