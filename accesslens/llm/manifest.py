"""A Merkle manifest of a table, with a proof for every record.

The tree is worked out by time-forward processing. Nodes are labelled by level
and place, children before parents, and digests travel as messages to the label
that needs them. Between tasks Spark's sorted shuffle is the queue that delivers
them, within a block of neighbouring nodes a heap is. A sweep in reverse then
hands every leaf its proof."""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.llm.common import running_offset, written

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Levels of the tree that one task works out at once, for a block of nodes.
BLOCK_LEVELS = 10
# One step of a proof: the side of the sibling, ``l`` or ``r``, and its digest,
# or ``-`` where a node has no sibling. The steps go from the leaf to the root.
NO_SIBLING = "-"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _part(value: Column) -> Column:
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(values: Sequence[Column]) -> Column:
    """The digest of one record: each value after its length in bytes, or ``-``."""
    return F.sha2(F.concat(*[_part(value) for value in values]), 256)


def sweep(leaves: Sequence[str], levels: int) -> dict[tuple[int, int], str]:
    """The digests of neighbouring leaves and of all nodes above them, by
    (level, place). Each node waits in the queue until its label is the least;
    by then all its children have sent their digests."""
    known = {(0, place): leaf for place, leaf in enumerate(leaves)}
    queue = [(1, place // 2, place % 2, leaf) for place, leaf in enumerate(leaves)] if levels else []
    while queue:
        level, place = queue[0][:2]
        children = []
        while queue and queue[0][:2] == (level, place):
            children.append(heapq.heappop(queue)[3])
        own = known[level, place] = digest("".join(children))
        if level < levels:
            heapq.heappush(queue, (level + 1, place // 2, place % 2, own))
    return known


def proofs(known: Mapping[tuple[int, int], str], levels: int, above: Sequence[str]) -> list[list[str]]:
    """The proof of every leaf, given that of the top node: parents come before
    children and hand theirs on, with one step more."""
    found = {(levels, 0): list(above)}
    for level, place in sorted(known, reverse=True):
        if level < levels:
            sibling = known.get((level, place ^ 1))
            step = ("l" if place % 2 else "r") + sibling if sibling else NO_SIBLING
            found[level, place] = [step, *found[level + 1, place // 2]]
    return [found[0, place] for place in range(sum(level == 0 for level, _ in known))]


def fold(leaf: str, proof: Sequence[str]) -> str:
    """The root that a leaf and its siblings give."""
    for step in proof:
        side, sibling = step[0], step[1:]
        leaf = digest(sibling + leaf if side == "l" else leaf + sibling if side == "r" else leaf)
    return leaf


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of one block at a time, from rows sorted by block."""
    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and (row["tree"], row["block"]) != (held[0]["tree"], held[0]["block"]):
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def _by_block(nodes: DataFrame, run: Callable, depth: int, schema: str) -> DataFrame:
    """Deliver nodes to the task of their block, in order, and let it work.
    ``depth`` is the number of levels that a block spans at most."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            yield pa.RecordBatch.from_pylist(run(block, depth), form)

    spark = nodes.sparkSession
    form = pa.schema([(name, {"long": pa.int64(), "string": pa.string()}[kind])
                      for name, kind in (column.split() for column in schema.split(", "))])
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (nodes.repartition(tasks, "tree", "block").sortWithinPartitions("tree", "block", "place")
            .mapInArrow(work, schema))


def _levels(count: int, depth: int) -> int:
    """Levels above the nodes of a tree within one block."""
    return min(depth, (count - 1).bit_length())


def _climb(block: list[dict], depth: int) -> list[dict]:
    levels = _levels(block[0]["count"], depth)
    top = sweep([row["digest"] for row in block], levels)[levels, 0]
    return [{"tree": block[0]["tree"], "place": block[0]["block"],
             "count": -(-block[0]["count"] >> depth), "digest": top}]


def _proven(block: list[dict], depth: int) -> Iterator[tuple[dict, list[str]]]:
    """The nodes of a block with their proofs. Its first row brings the proof of
    the node above."""
    above, rows = block[0]["digest"], block[1:]
    levels = _levels(rows[0]["count"], depth)
    known = sweep([row["digest"] for row in rows], levels)
    return zip(rows, proofs(known, levels, above.split(",") if above else []), strict=True)


def _descend(block: list[dict], depth: int) -> list[dict]:
    return [{"tree": row["tree"], "place": row["place"], "proof": ",".join(proof)} for row, proof in _proven(block, depth)]


def _check(block: list[dict], depth: int) -> list[dict]:
    return [{"row": row["row"], "proof": ",".join(proof), "folded_root": fold(row["presented"], proof)}
            for row, proof in _proven(block, depth)]


def _with_block(nodes: DataFrame, depth: int) -> DataFrame:
    return nodes.withColumn("block", F.shiftright("place", depth))


def _with_proofs_above(nodes: DataFrame, above: DataFrame, depth: int) -> DataFrame:
    """Nodes, and before those of each block the proof of the node above it."""
    sent = above.select("tree", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"),
                        F.col("proof").alias("digest"))
    return _with_block(nodes, depth).unionByName(sent, allowMissingColumns=True)


def _roots(spark: SparkSession, nodes: DataFrame, depth: int) -> list[DataFrame]:
    """The nodes of all trees, from the given ones up to one for each tree."""
    steps = [nodes]
    while (steps[-1].agg(F.max("count")).first()[0] or 0) > 1:
        steps.append(written(spark, _by_block(
            _with_block(steps[-1], depth), _climb, depth, "tree long, place long, count long, digest string"), "tree_nodes"))
    return steps


def check_records(spark: SparkSession, table: DataFrame, fields: Sequence[str] = FIELDS, key: str = "doc_id",
                  group: str = "lang", presented: Mapping[str, Column] | None = None,
                  block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the manifest of a table and check records against it.

    Every record is a leaf: the SHA-256 of its ``fields``. The leaves of a group,
    in order of ``key``, form a binary tree; the roots of the groups, in order of
    the group's name, form the tree above. ``presented`` gives other values for
    some fields, as in a copy that is to be checked.

    Returns one row per record: the key, ``leaf``, ``subroot`` (its group's),
    ``root``, ``proof`` (the siblings from leaf to root with their sides, joined
    by commas), ``folded_root`` (what the presented record and the proof give)
    and ``verified``, whether that is the root. Null keys and groups come first.
    Rows with one key are ordered by digest, so equal rows are interchangeable.
    An empty table gives no rows; other columns are ignored.

    A group of any size is spread over tasks in blocks of ``2 ** block_levels``
    nodes. Each round of messages leaves one node of a block."""
    given = [F.col(name) for name in fields]
    shown = [(presented or {}).get(name, F.col(name)) for name in fields]
    leaves = written(spark, table.select(
        F.col(key).alias("key"), F.col(group).alias("group"), leaf_digest(given).alias("digest"),
        leaf_digest(shown).alias("presented")), "leaves")
    trees = written(spark, leaves.groupBy("group").agg(F.count("*").alias("count")).withColumn(
        "tree", F.row_number().over(Window.orderBy("group")).cast("long") - 1), "trees")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = written(spark, leaves.join(trees, leaves["group"].eqNullSafe(trees["group"])).select(
        "tree", "count", "key", "digest", "presented").repartitionByRange(tasks, "tree", "key", "digest").select(
        "*", F.spark_partition_id().alias("slice"), F.monotonically_increasing_id().alias("row")), "ordered_leaves")
    nodes = written(spark, running_offset(
        ordered, F.lit(1), [F.col("key"), F.col("digest"), F.col("row")], "slice", ["tree"], "place").select(
        "tree", "place", "count", "digest", "presented", "row"), "placed_leaves")

    steps = _roots(spark, nodes, block_levels)
    subroots = steps[-1].select("tree", F.col("digest").alias("subroot"))
    above = _roots(spark, written(spark, steps[-1].select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(trees.count()).cast("long").alias("count"),
        "digest"), "subroots"), block_levels)
    root = above[-1].first()
    proof = above[-1].select("tree", "place", F.lit("").alias("proof"))
    for step in reversed(above[:-1]):
        proof = _by_block(_with_proofs_above(step, proof, block_levels), _descend, block_levels, "tree long, place long, proof string")
    proof = written(spark, proof.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "proof"), "proofs")
    for step in reversed(steps[1:-1]):
        proof = written(spark, _by_block(
            _with_proofs_above(step, proof, block_levels), _descend, block_levels, "tree long, place long, proof string"), "proofs")
    checked = _by_block(_with_proofs_above(nodes, proof, block_levels), _check, block_levels, "row long, proof string, folded_root string")
    return checked.join(ordered.select("row", "tree", "key", "digest"), "row").join(subroots, "tree").select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", F.lit(root and root["digest"]).alias("root"),
        "proof", "folded_root", (F.col("folded_root") == F.lit(root and root["digest"])).alias("verified"))
