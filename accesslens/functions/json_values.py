"""Column expressions that validate and read JSON text exactly.

JSON is read on the JVM side with ``from_json`` into VARIANT-typed fields.
Two details need care for a whole-line accept-or-reject rule:

* the parser stops after the first complete value, so text after the
  closing brace must be detected separately (``single_json_object``);
* reading a field as ``string`` also accepts numbers, so the JSON type of
  every field is checked with ``schema_of_variant`` (``json_type``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON insignificant white space.
JSON_WHITESPACE = " \t\r\n"

# A JSON string literal, written with possessive loops so that long strings
# do not recurse in the regex engine.
_STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'

# One object, at most two levels deep, spanning the whole text: the common
# case, settled by one regex pass without walking the brackets.
_PLAIN = r'(?:' + _STRING_LITERAL + r'|[^"{}\[\]]++)'
_INNER = r'(?:\{' + _PLAIN + r'*+\}|\[' + _PLAIN + r'*+\])'
_SHALLOW_OBJECT = r'^\{(?:' + _PLAIN + r'|' + _INNER + r')*+\}\z'

# Optionally signed run of ASCII digits.
DECIMAL_INTEGER = r"^[+-]?[0-9]+\z"


def trim_json_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(JSON_WHITESPACE))


def single_json_object(trimmed: Column, valid_start: Column) -> Column:
    """True when ``trimmed`` is exactly one JSON object and nothing else.

    ``valid_start`` tells that a JSON parser read a valid value from the
    start of the text (parsers stop after the first value). The value is an
    object when the text starts with ``{``. Whether anything follows it is
    settled by one regex pass for objects up to two levels deep, else by
    walking the brackets outside string literals: the object is the whole
    text when the depth returns to zero exactly once, at the last bracket,
    and the text ends with ``}``.
    """
    starts = valid_start & trimmed.startswith("{") & trimmed.endswith("}")
    shallow = trimmed.rlike(_SHALLOW_OBJECT)
    return starts & F.when(shallow, F.lit(True)).otherwise(_closes_at_end(trimmed))


def _closes_at_end(trimmed: Column) -> Column:
    """Whether a text that starts with a valid JSON object has nothing after
    it, by walking its brackets outside string literals."""
    skeleton = F.regexp_replace(trimmed, _STRING_LITERAL, "s")
    brackets = F.regexp_replace(skeleton, r"[^\[\]{}]", "")
    walk = F.aggregate(
        F.split(brackets, ""),
        F.struct(F.lit(0).alias("depth"), F.lit(0).alias("closes")),
        lambda acc, ch: F.struct(
            (acc["depth"] + F.when(ch.isin("{", "["), 1).otherwise(-1)).alias("depth"),
            (acc["closes"] + F.when(
                acc["depth"] + F.when(ch.isin("{", "["), 1).otherwise(-1) == 0, 1
            ).otherwise(0)).alias("closes"),
        ),
    )
    return skeleton.endswith("}") & (walk["depth"] == 0) & (walk["closes"] == 1)


def json_type(parsed: Column, path: str = "$") -> Column:
    """JSON type name of the value at ``path``: NULL when absent, ``VOID`` for
    JSON null, ``STRING``, ``BIGINT`` for integers within 64 bits, ``DECIMAL(..)``
    or ``DOUBLE`` for other numbers, ``BOOLEAN``, ``OBJECT<..>``, ``ARRAY<..>``."""
    if path == "$":
        return F.schema_of_variant(parsed)
    return F.schema_of_variant(F.try_variant_get(parsed, path, "variant"))


def is_null_or_absent(type_name: Column) -> Column:
    return type_name.isNull() | (type_name == "VOID")


def string_type_ok(type_name: Column) -> Column:
    """A field that must be a string, null or absent."""
    return is_null_or_absent(type_name) | (type_name == "STRING")


def product_type_ok(type_name: Column) -> Column:
    """A field that must be an object, null or absent."""
    return is_null_or_absent(type_name) | type_name.startswith("OBJECT")


def lenient_integer_value(type_name: Column, text: Column, number: Column,
                          target: str) -> tuple[Column, Column]:
    """(ok, value) of an integer field with a default of 0.

    ``type_name`` is the field's :func:`json_type`, ``text`` its value read
    as a string and ``number`` its value read as ``target`` (``int`` or
    ``bigint``). Accepted: absent or null (0), a JSON integer, or a string
    holding an optionally signed decimal integer, the empty string meaning
    0. The value must fit ``target``.
    """
    from_text = F.when(text == "", F.lit(0).cast(target)).when(
        text.rlike(DECIMAL_INTEGER), text.try_cast(target)
    )
    value = (
        F.when(is_null_or_absent(type_name), F.lit(0).cast(target))
        .when(type_name == "BIGINT", number)
        .when(type_name == "STRING", from_text)
    )
    return value.isNotNull(), value


def json_field_text(value: Column) -> Column:
    """A VARIANT value as text: a string as is, absent or null as NULL, any
    other value as its compact JSON text (for example ``[]``)."""
    t = json_type(value)
    return (
        F.when(is_null_or_absent(t), F.lit(None).cast("string"))
        .when(t == "STRING", F.try_variant_get(value, "$", "string"))
        .otherwise(F.to_json(value))
    )
