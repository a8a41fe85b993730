"""How text filters interact, for every order in which they could run."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.llm.common import written

_SPACE = r"[\x20\x09-\x0D]+"
COUNTS = ("removed", "good_lost", "toxic_lost")


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text, by letter: too short, repetitive, in
    capitals, with markup characters."""
    words = F.filter(F.split(text, _SPACE), lambda word: word != "")
    n_words = F.size(words)
    return {
        "A": n_words < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * n_words,
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def removal_steps(filters: str) -> Iterator[tuple[int, int, int, int]]:
    """For every set of failed filters, as bits, the steps that remove it: the
    set, the step, and the first and last rank of the orders where that happens.

    Orders are ranked alphabetically. A step that fails after a given start
    removes the same documents whatever comes later, and all orders with one
    start have neighbouring ranks."""
    size = len(filters)
    ranked = {order: rank for rank, order in enumerate(permutations(range(size)))}
    for failed in range(1, 1 << size):
        for step in range(1, size + 1):
            for start in permutations(range(size), step):
                if failed >> start[-1] & 1 and not any(failed >> letter & 1 for letter in start[:-1]):
                    first = ranked[start + tuple(sorted(set(range(size)) - set(start)))]
                    yield failed, step, first, first + factorial(size - step) - 1


def audit_orders(spark: SparkSession, counts: DataFrame, filters: str) -> DataFrame:
    """What each filter removes at each step of every order, by part.

    ``counts`` has ``part``, ``failed`` (a document's failed filters as bits, the
    first letter lowest), ``docs``, ``good`` and ``toxic``. Each count is added
    where a range of orders begins and taken off after it ends; running sums
    over the ranks then give all orders at once."""
    size, orders = len(filters), factorial(len(filters))
    names = ["".join(order) for order in permutations(filters)]
    steps = spark.createDataFrame(list(removal_steps(filters)), "failed int, step int, first int, last int")
    plan = spark.createDataFrame(
        [(rank, name, step + 1, filters.index(name[step])) for rank, name in enumerate(names) for step in range(size)],
        "rank int, filter_order string, step int, filter int")
    ends = F.explode(F.array(F.struct(F.col("first").alias("rank"), F.lit(1).alias("sign")),
                             F.struct((F.col("last") + 1).alias("rank"), F.lit(-1).alias("sign"))))
    changes = counts.join(F.broadcast(steps), "failed").select("part", "step", "docs", "good", "toxic", ends.alias("end")).groupBy(
        "part", "step", F.col("end.rank").alias("rank")).agg(
        *[F.sum(F.col(of) * F.col("end.sign")).alias(name) for of, name in zip(("docs", "good", "toxic"), COUNTS, strict=True)])
    parts = counts.groupBy("part").agg(
        F.sum("docs").alias("all"),
        F.array(*[F.sum(F.when(F.col("failed").bitwiseAND(1 << i) != 0, F.col("docs")).otherwise(0)) for i in range(size)]).alias("failing"),
        F.array(*[F.sum(F.when(F.col("failed") == 1 << i, F.col("docs")).otherwise(0)) for i in range(size)]).alias("alone"))
    along = Window.partitionBy("part", "step").orderBy("rank")
    every = parts.withColumn("rank", F.explode(F.sequence(F.lit(0), F.lit(orders - 1))))
    grid = every.join(F.broadcast(plan), "rank").join(changes, ["part", "step", "rank"], "left").select(
        "part", "all", "failing", "alone", "rank", "filter_order", "step", "filter",
        *[F.sum(F.coalesce(name, F.lit(0))).over(along).alias(name) for name in COUNTS])
    so_far = F.sum("removed").over(Window.partitionBy("part", "rank").orderBy("step"))
    failing = F.get("failing", F.col("filter"))
    return grid.select(
        "part", "filter_order", "step", (F.col("all") - so_far).alias("kept"), "removed",
        (failing - F.col("removed")).alias("redundant"), F.get("alone", F.col("filter")).alias("unique_fails"),
        "good_lost", "toxic_lost", F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"))


def audit_filters(spark: SparkSession, docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  part: str = "lang", failures: Mapping[str, Column] | None = None) -> DataFrame:
    """Audit text filters, and the removal of copies, in every order.

    The filters are those of :func:`text_failures`, or ``failures`` (conditions
    on the column ``text``), and after them one that fails every text that some
    smaller key has too. ``labels`` has ``key``, ``quality`` and ``toxic``.

    Returns one row per part, order and step: ``kept`` (documents left after the
    step), ``removed`` by it, ``redundant`` (failing its filter but removed
    before), ``unique_fails`` (failing that filter alone), ``good_lost`` and
    ``toxic_lost`` (of those removed) and ``shapley`` (removed by the filter in
    all orders together).

    Null texts count as empty and null parts as the empty string. Rows with a
    null key are no copies, nor are repeated rows of one key copies of each
    other. A key with several labels is good, or toxic, if one of them says so.
    An empty table gives no rows; other columns are ignored.

    Whole texts are read once, into a bit for each filter and a hash; only
    counts for each set of failed filters go further."""
    row = docs.select(F.col(key).alias("key"), F.coalesce(F.col(part), F.lit("")).alias("part"),
                      F.coalesce(F.col(text), F.lit("")).alias("text"))
    failures = dict(failures or text_failures(F.col("text")))
    filters = "".join(failures) + chr(ord(max(failures)) + 1)
    bits = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures.values())), F.lit(0))
    seen = written(spark, row.select("key", "part", bits.cast("int").alias("bits"), F.md5("text").alias("hash")), "filter_bits")
    first = written(spark, seen.groupBy("hash").agg(F.min("key").alias("first")), "first_texts")
    known = labels.groupBy(F.col(key).alias("key")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    copy = F.when(F.col("key") > F.col("first"), 1 << len(failures)).otherwise(0)
    counts = (seen.join(first, "hash").join(known, "key", "left")
              .groupBy("part", F.col("bits").bitwiseOR(copy).alias("failed"))
              .agg(F.count("*").alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")))
    return audit_orders(spark, written(spark, counts, "failure_counts"), filters)
