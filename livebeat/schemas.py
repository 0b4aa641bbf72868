"""Declared schemas of the raw inputs and of the stored tables."""

from pyspark.sql import types as T

LOG_LINES = T.StructType([
    T.StructField("file_id", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

LOG_ARCHIVE = T.StructType([
    T.StructField("file_id", T.StringType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("stored_at", T.TimestampType()),
])

FILE_LEDGER = T.StructType([
    T.StructField("file_id", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

# The six additive measures every rollup carries.
MEASURES = ["plays", "alive", "dvr_alive", "bitrate", "bitrate_count", "buffer_time"]
LONG_MEASURES = MEASURES[:-1]

ROLLUP_HISTORY = T.StructType([
    T.StructField("entry_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("plays", T.LongType()),
    T.StructField("alive", T.LongType()),
    T.StructField("dvr_alive", T.LongType()),
    T.StructField("bitrate", T.LongType()),
    T.StructField("bitrate_count", T.LongType()),
    T.StructField("buffer_time", T.DoubleType()),
    T.StructField("written_at", T.TimestampType()),
])

REPORT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("report_type", T.StringType()),
    T.StructField("entry_ids", T.StringType()),
    T.StructField("partner_id", T.IntegerType()),
    T.StructField("is_live", T.BooleanType()),
    T.StructField("from_time", T.LongType()),
    T.StructField("to_time", T.LongType()),
    T.StructField("order_by", T.StringType()),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("page_index", T.IntegerType()),
])

IP_BLOCKS = T.StructType([
    T.StructField("ip_from", T.LongType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("time_zone", T.StringType()),
    T.StructField("isp", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("usage_type", T.StringType()),
])

COUNTRY_COORDS = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

# Columns of a typed beacon event, in output order.
EVENT_COLUMNS = [
    "file_id", "line_no", "event_time", "partner_id", "entry_id", "country", "city",
    "referrer", *MEASURES, "ip", "parse_status",
]

# Stored events and rejects; an empty table has no file to take them from.
STORED_EVENTS = T.StructType([
    T.StructField("file_id", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("partner_id", T.IntegerType()),
    *[T.StructField(name, T.StringType()) for name in ("entry_id", "country", "city", "referrer")],
    *[T.StructField(name, T.LongType()) for name in LONG_MEASURES],
    T.StructField("buffer_time", T.DoubleType()),
    T.StructField("ip", T.StringType()),
    T.StructField("parse_status", T.StringType()),
])

STORED_REJECTS = T.StructType([
    T.StructField("file_id", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
])
