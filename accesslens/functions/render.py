"""Text renderings of rows: printed tuples, hash entries, event records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_as_text(c: Column) -> Column:
    """The value as text, NULL written as ``null``."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def one_line(text: Column) -> Column:
    """A text written on one line of a file: line feeds and carriage returns
    become ``\\n`` and ``\\r``, and so that these stay apart from a backslash in the
    text, that becomes ``\\s``."""
    return F.replace(F.replace(F.replace(
        text, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))


def from_one_line(line: Column) -> Column:
    """The text that :func:`one_line` was given."""
    return F.replace(F.replace(F.replace(
        line, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")), F.lit("\\s"), F.lit("\\"))


def tuple_line(*cols: Column) -> Column:
    """``(a,b,c)``: values unchanged, NULL as ``null``, numbers plain decimal."""
    parts = [null_as_text(c) for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))


def hash_field(dim: Column, nu: Column) -> Column:
    """Hash field name ``<dim>_<nu>``; a NULL dimension is written ``null``."""
    return F.concat(null_as_text(dim), F.lit("_"), nu.cast("string"))


def _quoted(name: str) -> Column:
    return F.concat(F.lit(f"{name}='"), null_as_text(F.col(name)), F.lit("'"))


def _plain(name: str) -> Column:
    return F.concat(F.lit(f"{name}="), null_as_text(F.col(name)))


def access_record(has_product: Column) -> Column:
    """``Access{device='..', ..., product=...}`` for a parsed event.

    Text fields sit between single quotes, unescaped, with NULL as
    ``'null'``; numbers are plain decimal. The product is
    ``Product{category='..', name='..'}`` by the same rules, or ``null``
    without quotes when the event has no product.
    """
    product = F.when(
        has_product,
        F.concat(F.lit("Product{category='"), null_as_text(F.col("product_category")),
                 F.lit("', name='"), null_as_text(F.col("product_name")), F.lit("'}")),
    ).otherwise(F.lit("null"))
    parts = [
        _quoted("device"), _quoted("deviceType"), _quoted("os"), _quoted("event"),
        _quoted("net"), _quoted("channel"), _quoted("uid"), _plain("nu"), _plain("nu2"),
        _quoted("ip"), _plain("time"), _quoted("version"), _quoted("province"),
        _quoted("city"), F.concat(F.lit("product="), product),
    ]
    return F.concat(F.lit("Access{"), F.concat_ws(", ", *parts), F.lit("}"))
