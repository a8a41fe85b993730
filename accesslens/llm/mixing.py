"""Mix the sources of a corpus to target weights, in DataFrame operations only.

The mix works on words. Each source's documents are put in a pseudo-random
order on one long line of words. A source takes as many words as its target
says: the line is walked once per full pass, and the start of one more pass
fills the rest. What is taken is cut into blocks, and a splitting tree deals
each source's exact number of blocks out to the output shards, as a shuffle of
all blocks would, without shuffling any text for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.llm.common import running_offset, written

WEIGHTS = (1, 2, 3)
MAX_PASSES = 3
LEVELS = 4
BLOCKS = 1024
SEED = 20240
ORDER_PIECES = 1024
SHARD_PIECES = 64


def word_count(text: Column) -> Column:
    """Words are runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _named(source: Column) -> Column:
    """A source's name as a join key that is never null."""
    return F.concat(F.when(source.isNull(), "n").otherwise("s"), F.coalesce(source, F.lit("")))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_passes: int = MAX_PASSES) -> DataFrame:
    """Share the words of all sources by weight, each source's at most
    ``max_passes`` times its own words.

    ``sizes`` has one row per source (``source``, ``source_size``); weights
    repeat over the sources in code point order, null last. What a source
    cannot take is shared again by weight among the others. That ends where
    every source takes ``min(limit, rate * weight)`` for one common rate,
    which running sums over the sources, fullest first, give directly."""
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    fullest = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    rest = fullest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    capped = (
        sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * max_passes)
        .withColumn("rate", (F.sum("source_size").over(everything)
                             - F.coalesce(F.sum("cap").over(before), F.lit(0)))
                    / F.sum("weight").over(rest))
        .withColumn("free", F.col("rate") * F.col("weight") <= F.col("cap")))
    # The first source that can take its share sets the rate for all after it.
    rate = F.min_by("rate", F.when(F.col("free"), F.col("cap") / F.col("weight"))).over(everything)
    return (capped.withColumn("common", rate)
            .select("source", "source_size", F.least(
                F.col("cap").cast("double"),
                F.coalesce(F.col("common") * F.col("weight"), F.col("cap").cast("double"))).alias("target")))


def shard_quotas(blocks: DataFrame, levels: int = LEVELS, seed: int = SEED) -> DataFrame:
    """Deal each source's blocks out to ``2 ** levels`` shards.

    ``blocks`` has one row per source (``source_key``, ``n``). At every node
    of the tree half of all its blocks, drawn without replacement, go left:
    the numbers per source follow a multivariate hypergeometric law, and every
    shard gets as many blocks as the next, give or take one a level. Returns
    ``source_key``, ``shard``, ``first`` and ``n``: disjoint runs of the
    source's blocks, which lie in random order already."""
    nodes = blocks.select("source_key", F.lit(0).alias("node"), "n").repartition(1)
    for level in range(levels):
        draw = Window.partitionBy("node").orderBy(
            F.xxhash64(F.lit(seed + level), "node", "source_key", "i"), "source_key", "i")
        left = F.row_number().over(draw) * 2 <= F.count("*").over(Window.partitionBy("node"))
        nodes = (
            nodes.filter("n > 0").withColumn("i", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))))
            .select("source_key", (F.col("node") * 2 + F.when(left, 0).otherwise(1)).alias("node"))
            .groupBy("source_key", "node").agg(F.count("*").alias("n")))
    earlier = Window.partitionBy("source_key").orderBy("node").rowsBetween(Window.unboundedPreceding, -1)
    return nodes.select("source_key", F.col("node").cast("int").alias("shard"), "n",
                        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))


def plan_mix(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text",
             source: str = "source", weights: tuple[int, ...] = WEIGHTS,
             max_passes: int = MAX_PASSES, levels: int = LEVELS, seed: int = SEED) -> DataFrame:
    """Decide how much of every document the mix takes, and where it goes.

    Returns one row per input row: the key, ``size`` (words), ``source_size``,
    ``target`` (the source's), ``taken`` (words, repeats counted) and
    ``copies``, an array of (``shard``, ``pass``, ``words``), and ``draw``, the
    number that orders the documents. Only one document
    per source is taken in part, so each source's total is its target rounded
    down. Null sources form a source of their own. Documents without words
    take none; an empty table gives no rows. Repeated rows are separate
    documents. The same rows give the same mix, however they are partitioned.

    The number of blocks is fixed (``BLOCKS`` plus one per source), however
    large the corpus; a block then holds more documents."""
    narrow = docs.select(
        F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(key), F.col(text)).alias("draw"))
    # Equal rows travel as one with their number, and part again at the end.
    narrow = narrow.groupBy(*narrow.columns).agg(F.count("*").alias("rows"))
    narrow = written(spark, narrow.withColumn("source_key", _named(F.col("source")))
                     .withColumn("piece", F.pmod("draw", F.lit(ORDER_PIECES))), "mix")
    sizes = narrow.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    targets = source_targets(sizes, weights, max_passes).select(
        _named(F.col("source")).alias("source_key"),
        "source_size", "target", F.floor("target").alias("words"))
    block = F.greatest(F.lit(1), F.ceil(F.sum("words").over(Window.partitionBy()) / BLOCKS))
    targets = written(spark, targets.withColumn("block_words", block), "mix_targets")
    quotas = shard_quotas(targets.select(
        "source_key", F.ceil(F.col("words") / F.col("block_words")).alias("n")), levels, seed)
    quotas = quotas.groupBy("source_key").agg(F.sort_array(F.collect_list(
        F.struct("first", "n", "shard"))).alias("runs"))

    # One row per source and piece carries the source's figures to its documents,
    # so a source of any share joins without gathering in one task.
    per_piece = (narrow.select("source_key", "piece").distinct()
                 .join(targets.join(quotas, "source_key", "left"), "source_key"))
    placed = running_offset(narrow, F.col("size") * F.col("rows"), [F.col("draw"), F.col("key")],
                            "piece", ["source_key"])
    joined = (placed.join(per_piece, ["source_key", "piece"])
              .withColumn("row", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)))
              .withColumn("offset", F.col("offset") + F.col("row") * F.col("size")))

    def copy(number: Column) -> Column:
        start = number * F.col("source_size") + F.col("offset")
        words = F.greatest(F.lit(0), F.least(F.col("size"), F.col("words") - start))
        at = F.floor(start / F.greatest(F.col("block_words"), F.lit(1)))
        run = F.filter("runs", lambda r: (r["first"] <= at) & (at < r["first"] + r["n"]))
        return F.struct(F.get(run, F.lit(0))["shard"].alias("shard"), number.alias("pass"),
                        words.cast("long").alias("words"))

    copies = F.filter(F.array(*[copy(F.lit(i)) for i in range(max_passes)]), lambda c: c["words"] > 0)
    return (joined.withColumn("copies", copies)
            .select(F.col("key").alias(key), "size", "source_size", "target",
                    F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"]).alias("taken"),
                    "copies", "draw"))


def mix_documents(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text",
                  seed: int = SEED, **options) -> DataFrame:
    """The mix itself: whole documents with all their columns, one row for each
    pass that takes any of their words, shuffled within their output shards.

    Options are those of ``plan_mix``. Equal rows share their passes evenly.
    Columns of ``docs`` may have any names."""
    draw = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    plan = (plan_mix(spark, docs, key, text, seed=seed, **options).groupBy("draw")
            .agg(F.avg(F.size("copies")).alias("passes"), F.first("copies").alias("copies"))
            .filter("passes > 0"))
    spread = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1000)) / 1000
    rows = docs.select(F.struct("*").alias("row"), draw.alias("draw"), spread.alias("spread"))
    passes = F.floor(F.col("passes") + F.col("spread")).cast("int")
    taken = (rows.join(plan, "draw").withColumn("passes", passes).filter("passes > 0")
             .withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("passes") - 1)))
             .withColumn("shard", F.coalesce(F.get("copies", F.col("pass")), F.get("copies", F.lit(0)))["shard"])
             .withColumn("at", F.xxhash64("draw", "pass")))
    return (taken.select("row", "shard", "at", F.pmod("at", F.lit(SHARD_PIECES)).alias("piece"))
            .repartition("shard", "piece").sortWithinPartitions("shard", "piece", "at").select("row.*"))
