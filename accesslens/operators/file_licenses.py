"""The licence of every source file, its own or that of a licence file above it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TAG = "SPDX-License-Identifier:"
# First lines that name a licence without a tag.
TITLES = {
    "MIT License": "MIT",
    "Apache License 2.0": "Apache-2.0",
    "Mozilla Public License 2.0": "MPL-2.0",
}
_LICENSE_FILE = r"(?i)(?:\A|/)(?:LICENSE|LICENCE|COPYING)(?:\.txt|\.md)?\z"
_LINE = r"([^\n]*?)(?:\r?\n|\z)"
_BLANKS = " \t"


def declared_license(text: Column) -> Column:
    """What follows the first tag on its line, without the end of a comment; NULL
    without a tag, empty if nothing follows it."""
    rest = F.btrim(F.regexp_extract(text, TAG + _LINE, 1), F.lit(_BLANKS))
    return F.when(F.contains(text, F.lit(TAG)), F.regexp_replace(rest, r" *(?:\*/|-->)\z", ""))


def titled_license(text: Column) -> Column:
    """The licence that the first line with any text names, if any."""
    first = F.btrim(F.regexp_extract(text, r"\A(?:[ \t]*+\r?+\n)*+" + _LINE, 1), F.lit(_BLANKS))
    return F.create_map(*[F.lit(x) for pair in TITLES.items() for x in pair])[first]


def file_licenses(files: DataFrame) -> DataFrame:
    """Per file of ``files`` (``file_id``, ``path``, ``text``) its ``license`` and
    the ``license_path`` of the file that names it, both NULL if none does.

    A file that names no licence itself has that of the nearest directory at or
    above its own with a licence file that names one; of several there, that with
    the smallest path. Directories are looked up, not files: each asks once for
    all directories above it, so a directory of any size costs one row."""
    directory = F.regexp_extract("path", r"\A(?:.*/)?", 0)
    is_license_file = F.col("path").rlike(_LICENSE_FILE)
    declared = declared_license(F.col("text"))
    own = F.when(declared.isNotNull(), F.nullif(declared, F.lit(""))).when(is_license_file, titled_license(F.col("text")))
    named = files.select("file_id", "path", directory.alias("directory"), is_license_file.alias("covers"), own.alias("own"))
    covering = named.where("covers and own is not null").groupBy(F.col("directory").alias("above")).agg(
        F.min(F.struct("path", "file_id", F.col("own").alias("license"))).alias("by"))
    steps = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps) - 1), lambda depth: F.when(
        depth > 0, F.concat(F.array_join(F.slice(steps, 1, depth), "/"), F.lit("/"))).otherwise(""))
    nearest = (named.select("directory").distinct().select("directory", F.explode(above).alias("above"))
               .join(covering, "above").groupBy("directory")
               .agg(F.max_by("by", F.length("above")).alias("by")))
    return named.join(nearest, "directory", "left").select(
        "file_id", F.coalesce("own", "by.license").alias("license"),
        F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("by.path")).alias("license_path"))
