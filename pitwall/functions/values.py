"""Small value conversions used at the edges of the pipeline."""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

from pitwall.functions.durations import parse_duration_ms
from pitwall.functions.tokens import safe_token


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_double(c) -> Column:
    """A value as a double, NULL when it does not convert."""
    return _col(c).try_cast("double")


def duration_seconds(c) -> Column:
    """A day-time interval as exact fractional seconds (microsecond precision)."""
    return _col(c).cast("decimal(18,6)")


def duration_to_ms(c) -> Column:
    """Duration text (current or older form) to whole milliseconds, else NULL."""
    return parse_duration_ms(c)


def parse_timestamp(c) -> Column:
    """ISO-8601 text to an instant, NULL when malformed."""
    return F.try_to_timestamp(_col(c))


def lap_number(c) -> Column:
    """A lap number as an int, truncated toward zero; NULL when out of range or NaN."""
    return _col(c).try_cast("int")


def encode_json(*cols) -> Column:
    """Columns as one JSON object text; NULL fields are written as null."""
    return F.to_json(F.struct(*[_col(c) for c in cols]), {"ignoreNullFields": "false"})


def decode_json(c, schema: T.StructType) -> Column:
    """UTF-8 JSON bytes or text to a record of ``schema``; unreadable input
    gives NULL fields, a wrong-typed field is NULL."""
    return F.from_json(_col(c).cast("string"), schema)


def shard_name(session, driver, run_id=None, prefix: str = "laps.ndjson") -> Column:
    """Name of a bronze shard as a lineage column:
    ``<prefix>.session-<S>.driver-<D>[.run-<R>].ndjson``."""
    parts = [F.lit(f"{prefix}.session-"), safe_token(session, "UNKNOWN_SESSION"),
             F.lit(".driver-"), safe_token(driver, "UNKNOWN_DRIVER")]
    if run_id is not None:
        run = _col(run_id)
        parts.append(F.when(run.isNotNull() & (F.trim(run) != ""),
                            F.concat(F.lit(".run-"), safe_token(run, "default"))).otherwise(F.lit("")))
    parts.append(F.lit(".ndjson"))
    return F.concat(*parts)
