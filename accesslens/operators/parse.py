"""From raw log lines to typed access events.

A line is kept or rejected as a whole: one badly typed field, even one no
report reads, rejects the line. Each line gets a status:

* ``blank``: empty, only white space, or the text ``null``; dropped silently;
* ``ok``: one JSON object whose known keys have the right types;
* ``bad``: anything else; set aside with its raw text.

The JSON text is read once per line, inside a generator so that filters on the
status are not pushed below it and do not parse the text again. Most lines are
written plainly: one pattern tells that all their fields have the right types,
and they are read as typed values at once. The fields of any other line are read
as VARIANT values, whose JSON types are then checked one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.functions.json_values import (
    json_type,
    lenient_integer_value,
    product_type_ok,
    single_json_object,
    string_type_ok,
    trim_json_whitespace,
)
from accesslens.schema import EVENT_COLUMNS, EVENT_INT_FIELDS, EVENT_SCHEMA, PRODUCT_FIELDS

STATUS_OK = "ok"
STATUS_BLANK = "blank"
STATUS_BAD = "bad"

# 0001-01-01 and 9999-12-31 as days since 1970-01-01.
FIRST_DAY, LAST_DAY = -719_162, 2_932_896


def _int_target(name: str) -> str:
    return "int" if EVENT_INT_FIELDS[name] == 32 else "bigint"


# Top-level keys of an access event, as written in the log.
EVENT_FIELDS = ("device", "deviceType", "os", "event", "net", "channel", "uid",
                "nu", "nu2", "ip", "time", "version", "province", "city", "product")


# Known keys read as VARIANT values, so that their JSON types can be checked;
# unknown keys are skipped by the reader.
_READ_SCHEMA = T.StructType(
    [T.StructField(name, T.VariantType()) for name in EVENT_FIELDS]
    + [T.StructField("_corrupt_record", T.StringType())])
# Strict JSON: no single quotes, NaN or leading zeros; a syntax error marks
# the whole line in the corrupt-record column instead of failing.
_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
}

# A plainly written event: one object of known keys only, each with a value of
# its own type. Strings are short and have no escapes, integers fit their type,
# and a product has its fields in record order, so none of them twice.
_TEXT = r'"[^"\\\x00-\x1f]{0,9999}+"'
_PLAIN_FIELD = "(?:" + "|".join([
    '"(?:' + "|".join(n for n in EVENT_FIELDS if n != "product" and n not in EVENT_INT_FIELDS) + ')": ?' + _TEXT,
    *[f'"{n}": ?(?:0|[1-9][0-9]{{0,{8 if bits == 32 else 17}}}+)' for n, bits in EVENT_INT_FIELDS.items()],
    '"product": ?\\{' + ", ?".join(f'"{n}": ?{_TEXT}' for n in PRODUCT_FIELDS) + r"\}",
]) + ")"
PLAIN_EVENT = r"^\{" + _PLAIN_FIELD + "(?:, ?" + _PLAIN_FIELD + r")*+\}\z"
_PLAIN_SCHEMA = T.StructType(
    [field for field in EVENT_SCHEMA if not field.name.startswith("product_")]
    + [T.StructField("product", T.StructType([T.StructField(n, T.StringType()) for n in PRODUCT_FIELDS]))])


def _plain_value(plain: Column, name: str) -> Column:
    """A field of a plainly written event; an absent integer is 0."""
    if name.startswith("product_"):
        return plain["product"][name[len("product_"):]]
    return F.coalesce(plain[name], F.lit(0)) if name in EVENT_INT_FIELDS else plain[name]


def parse_access(lines: DataFrame, value_col: str = "value",
                 keep: tuple[str, ...] | None = None,
                 with_product_flag: bool = False) -> DataFrame:
    """Parse every line into ``status`` plus the typed event fields.

    One output row per input row. ``keep`` names input columns carried
    through (by default every column except the line text). Fields of
    non-ok lines are NULL. Works on batch and streaming DataFrames. With
    ``with_product_flag`` a boolean ``has_product`` tells an event with a
    product object (even an empty one) from one without.

    The work is staged behind generators, which the optimizer does not
    merge or push filters through: the text is parsed once, then the JSON
    type and value of each field are read once, then the line is judged. A
    plainly written event is known to be ok after the first stage and passes
    through the others as it is.
    """
    if keep is None:
        keep = tuple(c for c in lines.columns if c != value_col)
    value = F.col(value_col)
    stage0 = lines.select(*keep, F.inline(F.array(F.struct(
        value.alias("_text"),
        F.when(value.rlike(PLAIN_EVENT), F.from_json(value, _PLAIN_SCHEMA)).alias("_plain")))))
    text, plain = F.col("_text"), F.col("_plain")
    trimmed = trim_json_whitespace(text)
    stage1 = stage0.select(
        *keep, "_plain",
        F.inline(F.array(F.when(plain.isNull(), F.struct(
            (text.isNull() | (text == "null")).alias("_null"),
            trimmed.alias("_trimmed"),
            F.from_json(trimmed, _READ_SCHEMA, _READ_OPTIONS).alias("_read"),
        )))),
    )
    read, trimmed = F.col("_read"), F.col("_trimmed")
    valid_start = read.isNotNull() & read["_corrupt_record"].isNull()
    product = read["product"]
    per_field = [single_json_object(trimmed, valid_start).alias("_object"),
                 json_type(product).alias("_t_product")]
    for name in EVENT_COLUMNS:
        if name.startswith("product_"):
            sub = f"$.{name[len('product_'):]}"
            per_field.append(json_type(product, sub).alias(f"_t_{name}"))
            per_field.append(F.try_variant_get(product, sub, "string").alias(f"_s_{name}"))
            continue
        field = read[name]
        per_field.append(json_type(field).alias(f"_t_{name}"))
        per_field.append(F.try_variant_get(field, "$", "string").alias(f"_s_{name}"))
        if name in EVENT_INT_FIELDS:
            per_field.append(
                F.try_variant_get(field, "$", _int_target(name)).alias(f"_n_{name}"))
    stage2 = stage1.select(
        *keep, "_plain", "_null", "_trimmed",
        F.inline(F.array(F.when(plain.isNull(), F.struct(*per_field)))),
    )
    checks: list[Column] = [F.col("_object"), product_type_ok(F.col("_t_product"))]
    values: dict[str, Column] = {}
    for name in EVENT_COLUMNS:
        t, s = F.col(f"_t_{name}"), F.col(f"_s_{name}")
        if name in EVENT_INT_FIELDS:
            ok, val = lenient_integer_value(t, s, F.col(f"_n_{name}"), _int_target(name))
        else:
            ok, val = string_type_ok(t), s
        checks.append(ok)
        values[name] = val
    valid = checks[0]
    for c in checks[1:]:
        valid = valid & c
    blank = F.col("_null") | (F.col("_trimmed") == "")
    known = {name: _plain_value(plain, name) for name in values}
    if with_product_flag:
        values["has_product"] = F.col("_t_product").startswith("OBJECT")
        known["has_product"] = F.when(plain["product"].isNotNull(), F.lit(True))
    def event(status: str, fields: dict[str, Column]) -> Column:
        return F.struct(F.lit(status).alias("status"), *[v.alias(n) for n, v in fields.items()])

    nothing = {n: F.lit(None).cast("boolean" if n == "has_product" else EVENT_SCHEMA[n].dataType) for n in values}
    return stage2.select(*keep, F.inline(F.array(
        F.when(plain.isNotNull(), event(STATUS_OK, known))
        .when(blank, event(STATUS_BLANK, nothing))
        .when(valid, event(STATUS_OK, values))
        .otherwise(event(STATUS_BAD, nothing)))))


def parse_access_with_text(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Like :func:`parse_access` but also keeps the raw line text, so that one
    parse serves both the events and the rejected lines."""
    return parse_access(lines, value_col=value_col, keep=tuple(lines.columns))


def ok_events(lines: DataFrame, value_col: str = "value",
              keep: tuple[str, ...] | None = None) -> DataFrame:
    """The ok events of ``lines`` (parse, then :func:`drop_malformed`)."""
    return drop_malformed(parse_access(lines, value_col=value_col, keep=keep))


def startup_events(lines: DataFrame, value_col: str = "value",
                   keep: tuple[str, ...] | None = None) -> DataFrame:
    """The ok events of ``lines`` named exactly ``startup``."""
    return only_event(ok_events(lines, value_col=value_col, keep=keep), "startup")


def drop_malformed(parsed: DataFrame) -> DataFrame:
    """Keep the ok lines, without the status column."""
    return parsed.where(F.col("status") == STATUS_OK).drop("status")


def rejected_lines(parsed: DataFrame, value_col: str = "value") -> DataFrame:
    """The bad lines with their raw text; blank lines are not listed.

    ``parsed`` must carry the raw text (see :func:`parse_access_with_text`).
    """
    keep = [c for c in parsed.columns if c in ("file_name", "line_no")]
    return parsed.where(F.col("status") == STATUS_BAD).select(*keep, value_col)


def only_event(events: DataFrame, name: str = "startup") -> DataFrame:
    """Events whose name equals ``name`` exactly: case-sensitive, untrimmed;
    a NULL name never matches."""
    return events.where(F.col("event") == F.lit(name))


def project_counts(events: DataFrame, *dims: str) -> DataFrame:
    """The input shape of a keyed count: the dimensions, ``nu`` and a one."""
    return events.select(*dims, "nu", F.lit(1).alias("one"))


def event_date(time_ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session
    time zone; 0 gives 1970-01-01. A time outside the years 1 to 9999 (often
    one logged in a finer unit) has no date."""
    days = F.floor(time_ms / F.lit(86_400_000))
    return F.date_from_unix_date(F.when(days.between(FIRST_DAY, LAST_DAY), days).cast("int"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)
