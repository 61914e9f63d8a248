"""Column builders: pure ``Column -> Column`` functions that stay inside
Spark's generated code, so they run the same in batch and streaming plans."""

from pitwall.functions.durations import format_duration_us, parse_duration_ms, parse_modern_duration_ms, parse_legacy_duration_ms
from pitwall.functions.tokens import normalize_code, safe_token
from pitwall.functions.values import (decode_json, duration_seconds, duration_to_ms, encode_json, lap_number,
                                      lenient_double, parse_timestamp, shard_name)

__all__ = [
    "format_duration_us", "parse_duration_ms", "parse_modern_duration_ms", "parse_legacy_duration_ms",
     "normalize_code", "safe_token",
    "decode_json", "duration_seconds", "duration_to_ms", "encode_json", "lap_number", "lenient_double",
    "parse_timestamp", "shard_name",
]
