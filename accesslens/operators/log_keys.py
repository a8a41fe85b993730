"""Which keys the log lines carry, known to the reports or not.

New app releases add keys and change the types of old ones. Here every line that
is a JSON object keeps all its outer keys with their values, whatever their types,
so that such changes can be followed by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.json_values import json_type, single_json_object, trim_json_whitespace
from accesslens.operators.parse import utc_date

# Strict JSON; a text that breaks its rules reads as NULL.
_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
}

LOG_OBJECTS_SCHEMA = ("file_name string, line_no long, fields array<struct<key: string, type: string, value: string>>,"
                      " day date")


def type_name(value: Column) -> Column:
    """JSON's own name of a value's type."""
    found = json_type(value)
    return (F.when(found.isNull() | (found == "VOID"), "null").when(found == "STRING", "string")
            .when(found == "BOOLEAN", "boolean").when(found.startswith("OBJECT"), "object")
            .when(found.startswith("ARRAY"), "array").otherwise("number"))


def _last_of_each(entries: Column, keys: Column) -> Column:
    """The entries without those whose key comes again later."""
    repeated = F.size(F.array_distinct(keys)) < F.size(keys)
    last = F.filter(entries, lambda entry, place: ~F.array_contains(F.slice(keys, place + 2, F.size(keys)), entry["key"]))
    return F.when(repeated, last).otherwise(entries)


def log_objects(lines: DataFrame) -> DataFrame:
    """The log lines that are one JSON object, each once: ``file_name``,
    ``line_no``, ``day`` (UTC date of arrival) and ``fields``, for each outer key its
    ``type`` and its ``value`` as JSON text. Of a key that is repeated in
    an object the last value counts."""
    text = trim_json_whitespace(F.col("value"))
    read = lines.dropDuplicates(["file_name", "line_no"]).select(
        "file_name", "line_no", utc_date(F.col("arrived_at")).alias("day"),
        F.inline(F.array(F.struct(text.alias("_text"), F.from_json(
            text, "map<string,variant>", _READ_OPTIONS).alias("_read")))))
    keys = F.map_keys("_read")
    entries = F.transform(F.map_entries("_read"), lambda entry: F.struct(
        entry["key"].alias("key"), type_name(entry["value"]).alias("type"), F.to_json(entry["value"]).alias("value")))
    return read.where(single_json_object(F.col("_text"), F.col("_read").isNotNull())).select(
        "file_name", "line_no", "day", _last_of_each(entries, keys).alias("fields"))


def key_changes(objects: DataFrame) -> DataFrame:
    """Per day the keys and value types that occur, with the number of ``lines``
    and the ``change``: ``new key``, ``new type`` of a known key, or NULL."""
    found = objects.select("day", F.inline("fields")).groupBy("day", "key", "type").agg(F.count("*").alias("lines"))
    first_of_key = F.min("day").over(Window.partitionBy("key"))
    first_of_type = F.min("day").over(Window.partitionBy("key", "type"))
    return found.withColumn("change", F.when(F.col("day") == first_of_key, "new key")
                            .when(F.col("day") == first_of_type, "new type"))
