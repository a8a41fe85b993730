"""The live ``province,nu`` feed: parsing and rejected lines.

A line is split at every comma and trailing empty fields are dropped. It is
good when at least two fields remain and field 2 is an optional sign and
ASCII digits that fit a 32-bit integer; field 1 is the province, unchanged
(it may be empty), and further fields are ignored. There is no trimming, so
``a, 1`` is bad, as is the empty line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.functions.json_values import DECIMAL_INTEGER


def _fields(value: Column) -> tuple[Column, Column, Column]:
    parts = F.split(value, ",", -1)
    province = F.get(parts, 0)
    nu_text = F.get(parts, 1)
    nu = F.when(nu_text.rlike(DECIMAL_INTEGER), nu_text.try_cast("int"))
    good = F.coalesce(nu.isNotNull(), F.lit(False))
    return good, province, nu


def feed_line_good(value: Column) -> Column:
    return _fields(value)[0]


def parse_delimited(lines: DataFrame, on_error: str = "fail",
                    value_col: str = "value") -> DataFrame:
    """Typed ``province`` and ``nu`` for every good line; the other input
    columns are kept, the text is dropped.

    ``on_error='fail'`` stops the job at the first bad line with an error
    that shows the line; ``'drop'`` skips bad lines (see
    :func:`rejected_delimited_lines` to keep them).
    """
    if on_error not in ("fail", "drop"):
        raise ValueError("on_error must be 'fail' or 'drop'")
    good, province, nu = _fields(F.col(value_col))
    keep = [c for c in lines.columns if c != value_col]
    if on_error == "drop":
        return lines.where(good).select(*keep, province.alias("province"), nu.alias("nu"))
    # The check is a filter, so it runs whichever columns are used later.
    error = F.raise_error(F.concat(F.lit("bad feed line: '"), F.col(value_col), F.lit("'")))
    return (lines.where(F.when(good, F.lit(True)).otherwise(error.cast("boolean")))
            .select(*keep, province.alias("province"), nu.alias("nu")))


def rejected_delimited_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """The lines that are not good, with their raw text and other columns."""
    return lines.where(~feed_line_good(F.col(value_col)))
