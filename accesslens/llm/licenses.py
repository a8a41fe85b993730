"""Licences of files, by TF-IDF similarity to notices and by directory.

Licence names after words like "licensed under", and titles, are brought to one
short form and compared with the names of known licences; headers and whole
files are compared with the full texts in ``license_texts``. A file without a
declaration of its own takes that of the nearest directory above it that has a
licence file. All of it is DataFrame operations."""

from __future__ import annotations

import math
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Long names and their short forms, in this order.
SHORT_FORMS = (
    ("as published by the free software foundation", ""), ("creativecommons.org", "cc"), ("creative commons", "cc"),
    ("cc zero", "cc0"), ("cc 0", "cc0"), ("attribution", "by"), ("non ?commercial", "nc"), ("share ?alike", "sa"),
    ("no ?deriv(?:ative)?s?", "nd"),
    ("(?:lesser|library) (?:general public licen[cs]e|gpl)", "lgpl"), ("affero (?:general public licen[cs]e|gpl)", "agpl"),
    ("general public licen[cs]e", "gpl"), ("free documentation licen[cs]e", "gfdl"), ("mozilla public licen[cs]e", "mpl"),
    ("eclipse public licen[cs]e", "epl"), ("european union public licen[cs]e", "eupl"), ("open font licen[cs]e", "ofl"),
    ("boost software licen[cs]e", "bsl"), ("academic free licen[cs]e", "afl"), ("bsd zero clause", "0bsd"),
    ("free and unencumbered software released into the public domain", "under unlicense"),
    ("(?:2|two) clause", "2clause"), ("(?:3|three) clause", "3clause"), ("(?:4|four) clause", "4clause"),
    ("simplified bsd", "2clause bsd"), ("(?:new|modified|revised) bsd", "3clause bsd"), ("original bsd", "4clause bsd"),
)
VERSIONS = {"gpl": ("GPL", "1.0 2.0 3.0"), "lgpl": ("LGPL", "2.0 2.1 3.0"), "agpl": ("AGPL", "1.0 3.0"),
            "gfdl": ("GFDL", "1.1 1.2 1.3"), "apache": ("Apache", "1.0 1.1 2.0"), "mpl": ("MPL", "1.0 1.1 2.0"),
            "epl": ("EPL", "1.0 2.0"), "eupl": ("EUPL", "1.0 1.1 1.2"), "ofl": ("OFL", "1.0 1.1"), "bsl": ("BSL", "1.0"),
            "afl": ("AFL", "1.1 1.2 2.0 2.1 3.0"), "artistic": ("Artistic", "1.0 2.0"),
            **{f"cc {kind}": (f"CC-{kind.upper().replace(' ', '-')}", "1.0 2.0 2.5 3.0 4.0")
               for kind in ("by", "by sa", "by nc", "by nd", "by nc sa", "by nc nd")}}
SINGLE = {"mit": "MIT", "isc": "ISC", "zlib": "Zlib", "unlicense": "Unlicense", "wtfpl": "WTFPL", "0bsd": "0BSD",
          "cc0": "CC0-1.0", "bsd": "BSD", "2clause bsd": "BSD-2-Clause", "3clause bsd": "BSD-3-Clause",
          "4clause bsd": "BSD-4-Clause"}
# SPDX identifiers and short forms; a name given without its version has none here.
TEMPLATES = (*((name, words) for words, name in SINGLE.items()),
             *((name, words) for words, (name, _) in VERSIONS.items()),
             *((f"{name}-{version}", f"{words} {version}")
               for words, (name, versions) in VERSIONS.items() for version in versions.split()))
UNVERSIONED = ("BSD", *(name for name, _ in VERSIONS.values()))
MIN_SIMILARITY = 0.9  # of names
MIN_TEXT_SIMILARITY = 0.8
OPENING_WORDS = 6
# Only texts with one of these declare a licence; the last ones open texts that have no title.
DECLARING = r"(?i)permission|redistribution|provided\s+.as.is|licen[cs]|public\s+domain|creative\s*commons|\bcc[ -]?(by|0|zero)\b|\bunder\b.*\b[al]?gpl"
BLOCK_TAG = (r"(?i)</?(address|article|aside|blockquote|body|br|button|caption|center|dd|details|dialog|div|dl|dt|fieldset|"
             r"figcaption|figure|footer|form|h[1-6]|head|header|hr|html|legend|li|main|nav|ol|option|p|pre|section|select|"
             r"summary|table|tbody|td|textarea|tfoot|th|thead|title|tr|ul)\b[^>]*>")
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|unlicense|notice)([.-].*)?$"

_FILLER = (r"(?: (?:\||the|an?|of|or|at|your|option|any|later|either|version|v|ver|only|gnu|terms|conditions|and|to|"
           r"licen[cs]e[ds]?|software|public|international|unported|generic|universal|sil|identifier|spdx|under))")
_VERSION = rf"(?:{_FILLER}{{0,12}} [0-9]\.[0-9](?= ))?"
_NAME = (r"(?: (?:mit|isc|zlib|unlicense|wtfpl|0bsd|cc0)(?= )"
         rf"|(?: [234]clause)? bsd(?= )(?:{_FILLER}{{0,2}} [234]clause(?= ))?"
         rf"|(?: [0-9]\.[0-9]{_FILLER}{{1,6}})? (?:[al]?gpl|gfdl|apache|mpl|epl|eupl|ofl|bsl|afl|artistic)(?= ){_VERSION}"
         rf"|(?: cc(?= ))(?:{_FILLER}{{0,2}} (?:by|nc|sa|nd)(?= )){{1,4}}{_VERSION})")
# A name that is declared, is the title on a line of its own, or says "licensed" itself.
_DECLARED = (rf"(?: (?:under|terms|licen[cs]e[ds]?|identifier)(?= ){_FILLER}{{0,8}}{_NAME})"
             rf"|(?: \|{_FILLER}{{0,3}}{_NAME}(?={_FILLER}{{0,4}} (?:\||mit|[0-9.]+|january|june|november) ))"
             rf"|(?:{_NAME}(?= licen[cs]ed ))|(?: cc0(?= ))|(?: cc by(?= )(?: (?:nc|sa|nd)(?= )){{0,2}} [0-9]\.[0-9](?= ))")


def _short(text: Column) -> Column:
    """Lower-case words between single spaces, with short forms of licence
    names; a bar stands for a line end."""
    text = F.concat(F.lit(" | "), F.regexp_replace(F.lower(text), r"\r\n?|\n", " | "), F.lit(" | "))
    text = F.regexp_replace(text, r"[^a-z0-9.|]+|(?<![0-9a-z])\.|\.(?![0-9a-z])", " ")
    text = F.regexp_replace(text, r"\b([al]?gpl|gfdl|[me]pl|eupl|apache|version|v) ?v?([0-9])", "$1 $2")
    text = F.regexp_replace(text, " +", " ")
    for long, short in SHORT_FORMS:
        text = F.regexp_replace(text, rf"(?<= ){long.replace(' ', r'(?: [|])? ').replace('(?: [|])? ?', ' ?')}(?= )", short)
    return F.regexp_replace(F.regexp_replace(text, " +", " "), "(?<= )([1-9])(?= )", "$1.0")


def declared_names(short: Column) -> Column:
    """The licence names that a text in short form declares, in order."""
    return F.transform(F.regexp_extract_all(short, F.lit(_DECLARED), F.lit(0)), lambda found: F.trim(
        F.regexp_replace(found, rf"(?:{_FILLER}(?= |$))+", "")))


def license_texts(spark: SparkSession) -> list[tuple[str, str]]:
    """Identifier and words of every full text in ``license_texts``."""
    texts = sorted((file.name.removesuffix(".txt"), file.read_text("utf-8"))
                   for file in package_files("accesslens.llm").joinpath("license_texts").iterdir())
    words = spark.range(1).select(*[_plain(_short(F.lit(text))) for _, text in texts]).first()
    return [(name, text) for (name, _), text in zip(texts, words)]


def _plain(short: Column) -> Column:
    return F.trim(F.regexp_replace(short, r"[ |]+", " "))


def quoted_texts(plain: Column, texts: list[tuple[str, str]]) -> Column:
    """What a text holds from the opening words of each licence text on, as
    long as that one; the whole text where none of them opens."""
    found = []
    for _, text in texts:
        place = F.locate(" ".join(text.split(" ")[:OPENING_WORDS]), plain)
        found.append(F.when(place > 0, F.substr(plain, place, F.lit(len(text)))))
    found = F.array_compact(F.array(*found))
    return F.when(F.size(found) > 0, found).otherwise(F.array(plain))


def _words(text: Column) -> Column:
    return F.filter(F.split(text, " +"), lambda word: word != "")


def template_vectors(spark: SparkSession, templates: tuple[tuple[str, str], ...]) -> tuple[DataFrame, DataFrame]:
    """``idf`` of every template word, and each template's unit vector as
    ``word``, ``template``, ``license`` and ``weight``."""
    rows = F.array(*[F.struct(F.lit(i).alias("template"), F.lit(name).alias("license"), F.lit(text).alias("text"))
                     for i, (name, text) in enumerate(templates)])
    words = (spark.range(1).select(F.explode(rows).alias("t")).select("t.*")
             .select("template", "license", F.explode(_words(F.col("text"))).alias("word"))
             .groupBy("template", "license", "word").agg(F.count("*").alias("tf")))
    idf = words.groupBy("word").agg((1 + F.ln((1 + len(templates)) / (1 + F.count("*")))).alias("idf"))
    weight = F.col("tf") * F.col("idf")
    norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    return idf, words.join(idf, "word").select("word", "template", "license", (weight / norm).alias("weight"))


def _similar(spark: SparkSession, lines: DataFrame, templates: tuple[tuple[str, str], ...], least: float) -> DataFrame:
    """The most similar template for each distinct ``line`` that has one, by
    ``id``. Words that no template has count as rare ones."""
    idf, vectors = template_vectors(spark, templates)
    idf, vectors = F.broadcast(idf), F.broadcast(vectors)  # the words of a fixed set of templates
    counted = (lines.select("id", "line").distinct().select("id", F.explode(_words(F.col("line"))).alias("word"))
               .groupBy("id", "word").agg(F.count("*").alias("tf")).join(idf, "word", "left")
               .select("id", "word", (F.col("tf") * F.coalesce("idf", F.lit(1 + math.log(1 + len(templates))))).alias("w")))
    norms = counted.groupBy("id").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return (counted.join(vectors, "word").groupBy("id", "template", "license")
            .agg(F.sum(F.col("w") * F.col("weight")).alias("dot")).join(norms, "id")
            .select("id", "license", F.round(F.col("dot") / F.col("norm"), 6).alias("similarity"))
            .filter(F.col("similarity") >= least)
            .groupBy("id").agg(F.max(F.struct("similarity", "license")).alias("best")))


def declared_licenses(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """The licence that each file declares by a name or text like a template.
    ``texts`` has ``file`` and ``text``; equal names and texts are scored once.
    Names without a version go last; else the most similar goes first, then a
    full text, then the first name."""
    known = license_texts(spark)
    short = texts.filter(F.col("text").rlike(DECLARING)).select("file", _short(F.col("text")).alias("short"))
    names = F.transform(declared_names(F.col("short")), lambda line, place: F.struct(
        F.lit(True).alias("named"), place.alias("place"), line.alias("line")))
    quotes = F.transform(quoted_texts(F.col("plain"), known), lambda line: F.struct(
        F.lit(False).alias("named"), F.lit(-1).alias("place"), line.alias("line")))
    # Kept, since several steps read them and finding them reads every text.
    lines = (short.withColumn("plain", _plain(F.col("short"))).select("file", F.inline(F.concat(names, quotes)))
             .withColumn("id", F.md5("line")).checkpoint())
    found = []
    for named, templates, least in ((True, TEMPLATES, MIN_SIMILARITY), (False, known, MIN_TEXT_SIMILARITY)):
        some = lines.filter(F.col("named") == named)
        found.append(some.select("file", "place", "id").join(_similar(spark, some, templates, least), "id"))
    rank = F.struct(~F.col("best.license").isin(*UNVERSIONED), F.col("best.similarity"), -F.col("place"))
    return (found[0].unionByName(found[1]).groupBy("file").agg(F.max_by("best", rank).alias("best"))
            .select("file", F.col("best.license").alias("license"), F.col("best.similarity").alias("similarity")))


def _directories(path: Column) -> Column:
    """All directories above a path, nearest first; the top one is empty."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.size(parts) - 1, F.lit(0), F.lit(-1)),
                       lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))


def scan_licenses(spark: SparkSession, files: DataFrame, path: str = "path", text: str = "text",
                  key: str | None = None) -> DataFrame:
    """Find the licence of every file.

    A licence file is named like one (LICENSE, COPYING, ...) or is the index of
    its directory (a path that ends in a slash). Returns one row per distinct
    path, or per distinct ``key`` and path where a key column is named: these,
    ``license`` (null if none is found), ``similarity`` to the template, and
    ``declared_in``: the path itself, or the directory that the licence comes
    from. Null texts declare nothing; rows with a null path are in no directory;
    repeated rows are one file. An empty table gives no rows; other columns are
    ignored."""
    names = [path] if key is None else [key, path]
    # Null keys and paths within a struct are equal to each other in joins.
    file = F.struct(*[F.col(name).alias(field) for name, field in zip(names[::-1], ("path", "key"))])
    rows = files.select(file.alias("file"), F.col(text).alias("text"))
    own = declared_licenses(spark, rows).checkpoint()
    above = _directories(F.col("file.path"))
    home = F.get(above, F.lit(0))
    paths = rows.select("file").distinct().join(own, "file", "left").withColumn("home", home)
    directories = (
        own.filter(F.element_at(F.split("file.path", "/"), -1).rlike(LICENSE_FILE) | F.col("file.path").endswith("/"))
        .groupBy(home.alias("directory"))
        .agg(F.max(F.struct("similarity", "license")).alias("found")))
    # Each directory looks up once; its files then join their own directory.
    homes = (paths.filter("license is null and home is not null").select("home").distinct()
             .select("home", F.posexplode(F.concat(F.array("home"), _directories(F.col("home")))).alias("steps", "directory"))
             .join(directories, "directory").groupBy("home")
             .agg(F.min_by(F.struct("directory", "found"), "steps").alias("inherited")))
    return paths.join(homes, "home", "left").select(
        *[F.col(f"file.{field}").alias(name) for name, field in zip(names, ("path",) if key is None else ("key", "path"))],
        F.coalesce("license", "inherited.found.license").alias("license"),
        F.coalesce("similarity", "inherited.found.similarity").alias("similarity"),
        F.when(F.col("license").isNotNull(), F.col("file.path")).otherwise(F.col("inherited.directory")).alias("declared_in"))


def page_licenses(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``scan_licenses`` over web pages, one row per ``page_id``: the address
    without scheme, query and fragment is the path, which finds directories;
    block tags end lines, others are left out."""
    address = F.regexp_replace("url", r"^[A-Za-z][A-Za-z0-9+.-]*://|[?#].*$", "")
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->", "")
    text = F.regexp_replace(F.regexp_replace(text, BLOCK_TAG, "\n"), "<[^>]*>", "")
    text = F.regexp_replace(text, "&(nbsp|#160|#xa0);", " ")
    return scan_licenses(spark, pages.select("page_id", address.alias("path"), text.alias("text")), key="page_id")
