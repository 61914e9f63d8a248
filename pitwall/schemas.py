"""Fixed schemas of every layer.  Streams and JSON reads always bind these
instead of inferring, so a malformed record cannot change a table's shape."""

from pyspark.sql import types as T

# Source laps as delivered by the timing source (durations in microseconds).
LAP_SOURCE = T.StructType([
    T.StructField("race_year", T.IntegerType()),
    T.StructField("race_round", T.IntegerType()),
    T.StructField("session", T.StringType()),
    T.StructField("driver", T.StringType()),
    T.StructField("lap_number", T.DoubleType()),
    T.StructField("lap_time_us", T.LongType()),
    T.StructField("sector1_us", T.LongType()),
    T.StructField("sector2_us", T.LongType()),
    T.StructField("sector3_us", T.LongType()),
    T.StructField("compound", T.StringType()),
])

# The twelve fields of one lap message on the topic, in wire order.
MESSAGE = T.StructType([
    T.StructField("Driver", T.StringType()),
    T.StructField("LapNumber", T.DoubleType()),
    T.StructField("LapTime", T.StringType()),
    T.StructField("Sector1Time", T.StringType()),
    T.StructField("Sector2Time", T.StringType()),
    T.StructField("Sector3Time", T.StringType()),
    T.StructField("Compound", T.StringType()),
    T.StructField("event_ts", T.StringType()),
    T.StructField("race_year", T.IntegerType()),
    T.StructField("race_round", T.IntegerType()),
    T.StructField("session", T.StringType()),
    T.StructField("record_id", T.StringType()),
])
MESSAGE_FIELDS = [f.name for f in MESSAGE.fields]

# Transport metadata that bronze adds to every message.
TRANSPORT = T.StructType([
    T.StructField("_kafka_topic", T.StringType()),
    T.StructField("_kafka_partition", T.IntegerType()),
    T.StructField("_kafka_offset", T.LongType()),
    T.StructField("_kafka_timestamp", T.LongType()),
    T.StructField("_bronze_written_at", T.StringType()),
])
TRANSPORT_FIELDS = [f.name for f in TRANSPORT.fields]

# Bronze as silver reads it: message plus transport metadata, 17 fields.
BRONZE = T.StructType(MESSAGE.fields + TRANSPORT.fields)
BRONZE_FIELDS = [f.name for f in BRONZE.fields]

# Topic records in the layout of a Kafka source.
TOPIC = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

SESSION_KEY = ["race_year", "race_round", "session"]
DRIVER_KEY = SESSION_KEY + ["driver"]

SILVER_COLUMNS = [
    "record_id", "race_year", "race_round", "session",
    "event_timestamp", "bronze_written_at",
    "driver_id", "driver", "lap_number", "lap_time_ms", "lap_time",
    "sector1_ms", "sector2_ms", "sector3_ms", "tire_compound",
    "_kafka_topic", "_kafka_partition", "_kafka_offset", "_kafka_timestamp",
]
