"""Column builders on hand-made edge values."""

import hashlib

from pyspark.sql import functions as F
from pitwall.functions import (format_duration_us, lap_number, parse_duration_ms,
                               safe_token, encode_json, decode_json)
from pitwall import schemas


def test_parse_durations(spark):
    cases = [("00:01:26:8280", 86828), ("00:00:00:0009", 0), ("00:99:99:0000", 6039000),
             ("0 days 00:01:26.828000", 86828), ("1 days 00:00:01", 86401000), ("00:01:26.5", 86500),
             ("00:01:5", 65000), ("00:00:32.001", 32001), ("00:01:26:828", None), ("100:00:00:0000", None),
             ("1 day 00:00:01", None), ("1:26.828", None), ("NaT", None), ("00:00:3x:1000", None), (None, None),
             ("99999999999999999999 days 00:00:01", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_duration_ms("t")).collect()]
    assert got == [e for _, e in cases]


def test_tokens(spark):
    # Made-up session and driver values covering white space and unsafe characters.
    cases = [("VER", "VER"), (" Sprint Race ", "Sprint_Race"), ("\tver", "ver"), ("../a b", "_a_b"), ("!!!", "_"),
             ("  ", "FB"), (None, "FB"), (" x　", "x"), ("a/b", "a_b")]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    assert [r[0] for r in df.select(safe_token("t", "FB")).collect()] == [e for _, e in cases]


def test_json_round_trip(spark):
    df = spark.createDataFrame([("VER", 2.0, None)], "Driver string, LapNumber double, LapTime string")
    text = df.select(encode_json("Driver", "LapNumber", "LapTime")).first()[0]
    assert text == '{"Driver":"VER","LapNumber":2.0,"LapTime":null}'
    back = spark.createDataFrame([(text,)], "v string").select(decode_json("v", schemas.MESSAGE).alias("m")).first().m
    assert back.Driver == "VER" and back.LapNumber == 2.0 and back.LapTime is None


def test_format_then_parse_whole_milliseconds(spark):
    df = spark.range(0, 200000, 997).withColumn("us", F.col("id") * 1000)
    bad = df.where(parse_duration_ms(format_duration_us("us")) != F.col("id")).count()
    assert bad == 0
