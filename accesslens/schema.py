"""Record layouts shared by the operators."""

from __future__ import annotations

from pyspark.sql import types as T

# Text fields of an access event, in record order.
EVENT_STRING_FIELDS = (
    "device", "deviceType", "os", "event", "net", "channel", "uid",
)
# Integer fields: name -> bit width. An absent or null value means 0.
EVENT_INT_FIELDS = {"nu": 32, "nu2": 32, "time": 64}
# Text fields that follow ``time`` in the record.
EVENT_TRAILING_STRING_FIELDS = ("version", "province", "city")
# Text fields of the nested product record.
PRODUCT_FIELDS = ("category", "name")

# Flat column order of a parsed event (product flattened into two columns).
EVENT_COLUMNS = (
    "device", "deviceType", "os", "event", "net", "channel", "uid",
    "nu", "nu2", "ip", "time", "version", "province", "city",
    "product_category", "product_name",
)

EVENT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in EVENT_STRING_FIELDS]
    + [
        T.StructField("nu", T.IntegerType()),
        T.StructField("nu2", T.IntegerType()),
        T.StructField("ip", T.StringType()),
        T.StructField("time", T.LongType()),
    ]
    + [T.StructField(c, T.StringType()) for c in EVENT_TRAILING_STRING_FIELDS]
    + [
        T.StructField("product_category", T.StringType()),
        T.StructField("product_name", T.StringType()),
    ]
)

# Raw log lines as collectors ship them.
LOG_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# One column of text, the only schema a plain text source needs.
TEXT_SCHEMA = T.StructType([T.StructField("value", T.StringType())])

# Lines of the live ``province,nu`` feed.
FEED_LINE_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# Recorded replies of the IP geolocation service.
GEO_REPLY_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

IP_RANGE_SCHEMA = T.StructType([
    T.StructField("range_id", T.LongType()),
    T.StructField("ip_lo", T.LongType()),
    T.StructField("ip_hi", T.LongType()),
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
])

# The SQL result table of per-province totals.
PROVINCE_COUNTS_SCHEMA = T.StructType([
    T.StructField("province", T.StringType()),
    T.StructField("nu", T.IntegerType()),
    T.StructField("counts", T.LongType()),
])

# Entries of a key-value hash.
HASH_ENTRY_SCHEMA = T.StructType([
    T.StructField("hash_name", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("value", T.StringType()),
])

# Files of software projects.
SOURCE_FILE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("text", T.StringType()),
])
