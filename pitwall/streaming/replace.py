"""Replacing one session's bronze before a replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pitwall.functions.tokens import safe_token
from pitwall.operators.bronze import UNKNOWN_SESSION, land_messages
from pitwall.sources import bronze_store


def replace_session(spark: SparkSession, topic_records: DataFrame, store: str, target: str | None) -> bool:
    """Clear every bronze shard whose cleaned session equals the cleaned
    ``target`` (all races, drivers and runs) and land the topic's messages of
    that session in its place.  A blank or missing target does nothing.
    Other sessions' directories are not touched, and the replacement rows come
    from the topic, never from the shards being cleared."""
    if target is None or not target.strip():
        return False
    token = spark.range(1).select(safe_token(F.lit(target), UNKNOWN_SESSION)).first()[0]
    replay = land_messages(topic_records).where(F.col("session_key") == F.lit(token))
    directory = spark.range(1).select(bronze_store.dir_token(F.lit(token))).first()[0]
    bronze_store.replace_session_dir(replay, store, directory)
    return True
