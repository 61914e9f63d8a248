"""Reference SQL building blocks.

Several queries carry an independent statement of their result in plain SQL
over the stored tables (registered as views under their table names).  The
tests run those statements in an embedded SQL engine and compare them with the
Spark result.  This module holds the shared pieces: silver laps as SQL.
"""

# Modern HH:MM:SS:FFFF and legacy [D days ]HH:MM:S[.fraction] duration forms.
MODERN_RE = "[0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{4}"
LEGACY_RE = r"(?:([0-9]+)\s+days\s+)?([0-9]{2}):([0-9]{2}):([0-9]+)(?:\.([0-9]+))?"


def duration_ms_sql(c: str) -> str:
    """SQL expression parsing duration text ``c`` to whole milliseconds."""
    def g(i: int) -> str:
        return f"regexp_extract({c}, '^{LEGACY_RE}$', {i})"

    legacy = (f"(((CASE WHEN {g(1)} = '' THEN 0 ELSE TRY_CAST({g(1)} AS BIGINT) END) * 1440 + CAST({g(2)} AS BIGINT) * 60 "
              f"+ CAST({g(3)} AS BIGINT)) * 60000 + TRY_CAST({g(4)} AS BIGINT) * 1000 "
              f"+ CAST(rpad(left({g(5)}, 3), 3, '0') AS BIGINT))")
    modern = (f"(((CAST({c}[1:2] AS BIGINT) * 60 + CAST({c}[4:5] AS BIGINT)) * 60 + CAST({c}[7:8] AS BIGINT)) * 1000 "
              f"+ CAST({c}[10:13] AS BIGINT) // 10)")
    return (f"CASE WHEN regexp_full_match({c}, '{MODERN_RE}') THEN {modern} "
            f"WHEN regexp_full_match({c}, '{LEGACY_RE}') THEN {legacy} END")


TYPED_LAPS_SQL = f"""
SELECT *,
  TRY_CAST(event_ts AS TIMESTAMPTZ) AS event_timestamp,
  TRY_CAST(_bronze_written_at AS TIMESTAMPTZ) AS bronze_written_at,
  upper(trim(Driver, ' ')) AS driver_id,
  TRY_CAST(trunc(LapNumber) AS INTEGER) AS lap_number,
  {duration_ms_sql('LapTime')} AS lap_time_ms,
  {duration_ms_sql('LapTime')} AS lap_time,
  {duration_ms_sql('Sector1Time')} AS sector1_ms,
  {duration_ms_sql('Sector2Time')} AS sector2_ms,
  {duration_ms_sql('Sector3Time')} AS sector3_ms,
  upper(trim(Compound, ' ')) AS tire_compound
FROM bronze_laps
"""

VALID_SQL = ("record_id IS NOT NULL AND event_timestamp IS NOT NULL AND lap_number IS NOT NULL "
             "AND lap_time_ms IS NOT NULL AND driver_id IS NOT NULL AND driver_id <> ''")

SILVER_LAPS_SQL = f"""
SELECT record_id, race_year, race_round, session, event_timestamp, bronze_written_at,
       driver_id, driver_id AS driver, lap_number, lap_time_ms, lap_time, sector1_ms, sector2_ms, sector3_ms,
       tire_compound, _kafka_topic, _kafka_partition, _kafka_offset, _kafka_timestamp
FROM ({TYPED_LAPS_SQL}) t
WHERE {VALID_SQL}
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY event_timestamp NULLS LAST,
                           _kafka_partition NULLS LAST, _kafka_offset NULLS LAST) = 1
"""


def over_silver(body: str) -> str:
    """A statement whose ``silver`` relation is silver laps over bronze_laps."""
    return f"WITH silver AS ({SILVER_LAPS_SQL})\n{body}"


def _json_string(field: str) -> str:
    return (f"CASE WHEN json_type(t, '$.{field}') IN ('VARCHAR') THEN json_extract_string(t, '$.{field}') "
            f"WHEN json_type(t, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(t, '$.{field}')::VARCHAR END")


def _json_double(field: str) -> str:
    return f"CASE WHEN json_type(t, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(t, '$.{field}') AS DOUBLE) END"


def _json_int(field: str) -> str:
    return f"CASE WHEN json_type(t, '$.{field}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(t, '$.{field}') AS INTEGER) END"


# Lap-topic messages decoded with the fixed message schema: unknown keys are
# ignored, a wrong-typed field is NULL, an unreadable value gives NULL fields.
MESSAGES_SQL = f"""
SELECT partition, "offset", "timestamp", topic, raw, decoded,
  CASE WHEN decoded THEN {_json_string('Driver')} END AS Driver,
  CASE WHEN decoded THEN {_json_double('LapNumber')} END AS LapNumber,
  CASE WHEN decoded THEN {_json_string('LapTime')} END AS LapTime,
  CASE WHEN decoded THEN {_json_string('Sector1Time')} END AS Sector1Time,
  CASE WHEN decoded THEN {_json_string('Sector2Time')} END AS Sector2Time,
  CASE WHEN decoded THEN {_json_string('Sector3Time')} END AS Sector3Time,
  CASE WHEN decoded THEN {_json_string('Compound')} END AS Compound,
  CASE WHEN decoded THEN {_json_string('event_ts')} END AS event_ts,
  CASE WHEN decoded THEN {_json_int('race_year')} END AS race_year,
  CASE WHEN decoded THEN {_json_int('race_round')} END AS race_round,
  CASE WHEN decoded THEN {_json_string('session')} END AS session,
  CASE WHEN decoded THEN {_json_string('record_id')} END AS record_id
FROM (SELECT *, CASE WHEN decoded THEN raw ELSE '{{}}' END AS t
      FROM (SELECT *, decode(value) AS raw,
                   coalesce(json_valid(decode(value)) AND json_type(CASE WHEN json_valid(decode(value)) THEN decode(value) END) = 'OBJECT', false) AS decoded
            FROM lap_messages) r) m
"""

TYPED_MESSAGES_SQL = f"""
SELECT *,
  TRY_CAST(event_ts AS TIMESTAMPTZ) AS event_timestamp,
  upper(trim(Driver, ' ')) AS driver_id,
  TRY_CAST(trunc(LapNumber) AS INTEGER) AS lap_number,
  {duration_ms_sql('LapTime')} AS lap_time_ms,
  {duration_ms_sql('Sector1Time')} AS sector1_ms,
  {duration_ms_sql('Sector2Time')} AS sector2_ms,
  {duration_ms_sql('Sector3Time')} AS sector3_ms,
  upper(trim(Compound, ' ')) AS tire_compound
FROM ({MESSAGES_SQL}) d
"""
