"""Near-duplicate embeddings, found through the spherical caps that they share."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.common import written
from accesslens.llm.components import connected_components

COSINE = 0.9
# Caps of each turn that a vector lies in, on average; more caps or turns miss
# fewer pairs.
CAPS = 100
TURNS = 2
PARTS = 2
# Caps for each vector of the table; with more, fewer unrelated vectors meet.
SPARSE = 256
LEAST_WIDTH = 16
# Vectors that are compared at once when balls are made, and members of a ball
# that are compared with those of another at once.
BLOCK = 1024
CELL_WORDS = 64
CHUNK = 128
# Products of vectors and words that are held at once, for each part of a code.
SCORES = 1 << 22
_SLACK = 1e-9
_UNIT = "place long, weight long, vec array<double>, rho double, cell long"
_BALL = "place long, weight long, vec array<double>, ball long, centre array<double>, rho double"


def _groups(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Vectors of equal length as one matrix each, with their row numbers."""
    lengths = np.asarray(column.value_lengths())
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        flat = column.take(pa.array(rows)).flatten()
        yield rows, np.asarray(flat, np.float64).reshape(len(rows), length)


def _vectors(matrix: np.ndarray) -> pa.Array:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel()))


class CapCode:
    """A structured code of cap directions for vectors of one length.

    The space is turned at random and cut into parts. Each part has ``words``
    random directions; every combination of one word a part is a direction of
    the whole space. So ``words ** PARTS`` caps need few numbers, and the caps
    that hold a vector are listed without a look at the others."""

    def __init__(self, length: int, words: int, caps: float, turn: int):
        draw = np.random.default_rng([length, turn])
        width = max(length, LEAST_WIDTH)
        axes = np.linalg.qr(draw.standard_normal((width, width)))[0][:length]
        self.codes = []
        for own in np.array_split(np.arange(width), PARTS):
            code = draw.standard_normal((len(own), words))
            self.codes.append(axes[:, own] @ (code / np.linalg.norm(code, axis=0) / math.sqrt(PARTS)))
        # The height above which a cap holds its share of the sphere.
        heights = np.linspace(-1, 1, 200_001)
        above = np.cumsum(((1 - heights**2) ** ((width - 3) / 2))[::-1])[::-1]
        self.height = heights[np.searchsorted(-above / above[0], -min(1.0, caps / words**PARTS))]
        self.words, self.first = words, turn * words**PARTS

    def cells(self, units: np.ndarray) -> np.ndarray:
        """A coarse place on the sphere: the best of a few words of every part."""
        cell = np.zeros(len(units), np.int64)
        for code in self.codes:
            cell = cell * CELL_WORDS + np.argmax(units @ code[:, :CELL_WORDS], axis=1)
        return cell

    def caps(self, units: np.ndarray) -> Iterator[np.ndarray]:
        """The numbers of all caps that hold each vector.

        A larger table has more words, so fewer vectors are scored at once."""
        rows = max(1, SCORES // self.words)
        for start in range(0, len(units), rows):
            yield from self._block_caps(units[start:start + rows])

    def _block_caps(self, units: np.ndarray) -> Iterator[np.ndarray]:
        scores = [units @ code for code in self.codes]
        best = [score.max(axis=1) for score in scores]
        for row in range(len(units)):
            sums, found = np.zeros(1), np.full(1, self.first)
            top = sum(score[row] for score in best)
            for part in range(PARTS):
                score = scores[part][row]
                words = np.flatnonzero(score >= self.height - top + best[part][row])
                words = words[np.argsort(-score[words])]
                rest = sum(best[later][row] for later in range(part + 1, PARTS))
                counts = np.searchsorted(-score[words], sums + rest - self.height, "right")
                owner = np.repeat(np.arange(len(sums)), counts)
                word = words[np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)]
                place = self.words ** (PARTS - 1 - part)
                sums, found = sums[owner] + score[word], found[owner] + word * place
            yield found


@lru_cache
def cap_code(length: int, words: int, caps: float, turn: int) -> CapCode:
    """A code for vectors of one length, made once a worker."""
    return CapCode(length, words, caps, turn)


def _units(rows: DataFrame, words: int, caps: float) -> DataFrame:
    """Vectors scaled to length 1, with their cell."""
    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, matrix in _groups(batch.column(2)):
                length = matrix.shape[1]
                code = cap_code(length, words, caps, 0)
                units = matrix / np.abs(matrix).max(axis=1)[:, None]
                units /= np.linalg.norm(units, axis=1)[:, None]
                own = batch.take(pa.array(at))
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), own.column(1), _vectors(units), pa.array(np.zeros(len(at))),
                     pa.array(code.cells(units) + (length << 40))], ["place", "weight", "vec", "rho", "cell"])

    return rows.select("place", "weight", "vec").mapInArrow(scale, _UNIT)


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _balls(items: DataFrame, reach: float) -> DataFrame:
    """Join items into balls whose members all lie within ``reach`` of one of them.

    Items are sorted by cell, so that near ones mostly meet in a block of rows;
    those that don't stay in balls of their own, which costs time but no link.
    The first item of a ball carries its ``centre`` and its radius ``rho``."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = batch.slice(start, BLOCK)
                for at, units in _groups(block.column(2)):
                    own = block.take(pa.array(at))
                    places, rho = np.asarray(own.column(0)), np.asarray(own.column(3))
                    angles = _angles(units @ units.T) + rho
                    np.fill_diagonal(angles, rho)
                    near = angles <= reach
                    leader = np.arange(len(at))
                    free = np.ones(len(at), bool)
                    centres, radius = units.copy(), rho.copy()
                    for i in np.flatnonzero(near.sum(axis=1) > 1):
                        if free[i] and near[i, i]:
                            members = np.flatnonzero(near[i] & free)
                            free[members] = False
                            leader[members] = i
                            if len(members) > 1:
                                centre = units[members].sum(axis=0)
                                centres[i] = centre / np.linalg.norm(centre)
                                radius[i] = (_angles(units[members] @ centres[i]) + rho[members]).max()
                    heads = leader == np.arange(len(at))
                    centre = pa.array([c if head else None for c, head in zip(centres, heads, strict=True)],
                                      pa.list_(pa.float64()))
                    yield pa.RecordBatch.from_arrays(
                        [own.column(0), own.column(1), own.column(2), pa.array(places[leader]), centre,
                         pa.array(radius)], ["place", "weight", "vec", "ball", "centre", "rho"])

    tasks = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (items.repartitionByRange(tasks, "cell", "place").sortWithinPartitions("cell", "place")
            .mapInArrow(join, _BALL))


def _caps(members: DataFrame, words: int, caps: float) -> DataFrame:
    """The caps that hold any member of each ball."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            balls = np.asarray(batch.column(0))
            for at, units in _groups(batch.column(1)):
                length = units.shape[1]
                for turn in range(TURNS):
                    found = list(cap_code(length, words, caps, turn).caps(units))
                    owner = np.repeat(balls[at], [len(x) for x in found])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(owner), length, np.int32)), pa.array(np.concatenate(found)),
                         pa.array(owner)], ["length", "cap", "ball"])

    return members.select("ball", "vec").mapInArrow(decode, "length int, cap long, ball long").distinct()


def _judged(pairs: DataFrame, angle: float, least: float) -> DataFrame:
    """Pairs of balls whose members are all linked (``sure``) or may be."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, left in _groups(batch.column(2)):
                own = batch.take(pa.array(at))
                right = np.asarray(own.column(3).flatten()).reshape(left.shape)
                cosine, spread = (left * right).sum(axis=1), np.asarray(own.column(4))
                apart = _angles(cosine)
                sure = np.where(spread > 0, apart + spread <= angle - _SLACK, cosine >= least)
                maybe = np.where(spread > 0, apart - spread <= angle + _SLACK, sure)
                kept = own.filter(pa.array(maybe))
                yield pa.RecordBatch.from_arrays(
                    [kept.column(0), kept.column(1), pa.array(sure[maybe])], ["a", "b", "sure"])

    return pairs.mapInArrow(judge, "a long, b long, sure boolean")


def _chunk(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, weights and vectors of the members in a column of one row."""
    places, weights, vectors = column.flatten().flatten()
    return np.asarray(places), np.asarray(weights), np.asarray(vectors.flatten()).reshape(len(places), -1)


def _compared(chunks: DataFrame, least: float) -> DataFrame:
    """How many vectors of the other ball each vector is linked with, for two
    chunks of members at a time."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                (left_places, left_weights, left), (right_places, right_weights, right) = map(
                    _chunk, (row.column(2), row.column(3)))
                linked = (left @ right.T) >= least
                sums = np.concatenate([linked @ right_weights, linked.T @ left_weights])
                places = np.concatenate([left_places, right_places])
                hit = sums > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(hit.sum(), row.column(0)[0].as_py())),
                     pa.array(np.full(hit.sum(), row.column(1)[0].as_py())),
                     pa.array(places[hit]), pa.array(sums[hit].astype(np.int64))], ["a", "b", "place", "n"])

    return chunks.mapInArrow(compare, "a long, b long, place long, n long")


def link_embeddings(spark: SparkSession, table: DataFrame, key: str = "vec_id", vector: str = "embedding",
                    least: float = COSINE, caps: float = CAPS) -> DataFrame:
    """Link vectors whose cosine is at least ``least`` and group what is linked.

    Returns one row per input row: the key, ``n_links`` (other rows linked
    directly), ``component_id`` (the least key reachable by links, itself
    included) and ``kept``, whether that is the row's own key. Vectors that are
    null, empty or zero, or hold null or non-finite numbers, link with nothing,
    nor do vectors of different lengths. Repeated rows are linked with each
    other. An empty table gives no rows; other columns are ignored.

    Two near vectors share one of the caps that hold them with high
    probability, so only vectors that share a cap are compared, and each
    comparison is exact. The number of caps grows with the table, so a vector
    meets about as many others at any size. ``caps`` sets how many hold a vector.

    Equal vectors are compared once. Vectors within half the linking angle of
    one are all linked with each other: they form a ball and meet other balls
    as one, by the triangle inequality. Members are compared one by one only
    where two balls are neither surely linked nor surely apart. So a large
    group of near copies costs in proportion to its size."""
    numbers = F.col("vec")
    usable = F.coalesce(
        (F.size(numbers) > 0) & F.exists(numbers, lambda x: x != 0)
        & F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))
    rows = written(spark, table.select(
        F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vec")).select(
        "key", F.when(usable, F.col("vec")).alias("vec"), F.monotonically_increasing_id().alias("row")).select(
        "*", F.xxhash64("vec").alias("hash"), F.xxhash64(F.lit(1), "vec").alias("hash2")), "vectors")
    # A class is all rows with one vector; its number is the place of its first row.
    classes = written(spark, rows.where("vec is not null").groupBy("hash", "hash2").agg(
        F.min("row").alias("place"), F.count("*").alias("weight"), F.min("key").alias("least"),
        F.first("vec").alias("vec")), "vector_classes")
    words = max(32, math.ceil((SPARSE * classes.count()) ** (1 / PARTS)))
    angle = math.acos(least)

    members = written(spark, _balls(written(spark, _units(classes, words, caps), "units"), angle / 2), "balls")
    balls = members.where("centre is not null").select(
        "ball", F.col("centre").alias("vec"), "rho")
    # Balls of one large group are joined once more, so that few remain of it.
    dense = balls.where("rho > 0").select(F.col("ball").alias("place"), F.lit(1).cast("long").alias("weight"), "vec", "rho")
    joined = written(spark, _balls(dense.withColumn("cell", F.size("vec").cast("long")), angle / 2), "joined_balls")
    into = joined.select(F.col("place").alias("ball"), F.col("ball").alias("into"))
    members = written(spark, members.select("place", "weight", "vec", "ball").join(into, "ball", "left").select(
        "place", "weight", "vec", F.coalesce("into", "ball").alias("ball")), "members")
    balls = written(spark, balls.where("rho = 0").union(
        joined.where("centre is not null").select("ball", F.col("centre").alias("vec"), "rho")).join(
        members.groupBy("ball").agg(F.sum("weight").alias("weight"), F.count("*").alias("size")), "ball"), "all_balls")

    held = written(spark, _caps(members, words, caps), "caps")
    a, b = held.alias("a"), held.alias("b")
    meet = a.join(b, (F.col("a.cap") == F.col("b.cap")) & (F.col("a.length") == F.col("b.length"))
                  & (F.col("a.ball") < F.col("b.ball"))).select(
        F.col("a.ball").alias("a"), F.col("b.ball").alias("b")).distinct()
    at = [balls.select(F.col("ball").alias(side), F.col("vec").alias(f"vec_{side}"), F.col("rho").alias(f"rho_{side}"))
          for side in "ab"]
    judged = written(spark, _judged(meet.join(at[0], "a").join(at[1], "b").select(
        "a", "b", "vec_a", "vec_b", (F.col("rho_a") + F.col("rho_b")).alias("spread")), angle, least), "judged")

    sure = judged.where("sure").select("a", "b")
    around = sure.union(sure.select("b", "a")).toDF("ball", "other").join(
        balls.select(F.col("ball").alias("other"), "weight"), "other").groupBy("ball").agg(F.sum("weight").alias("around"))
    unsure = judged.where("not sure").select("a", "b")
    open_balls = unsure.select(F.explode(F.array("a", "b")).alias("ball")).distinct().join(balls.select("ball", "size"), "ball")
    chunks = written(spark, members.join(open_balls, "ball").groupBy(
        "ball", F.pmod(F.xxhash64("place"), F.ceil(F.col("size") / CHUNK)).alias("chunk")).agg(
        F.collect_list(F.struct("place", "weight", "vec")).alias("of")), "member_chunks")
    compared = written(spark, _compared(
        unsure.join(chunks.select(F.col("ball").alias("a"), F.col("of").alias("left")), "a")
        .join(chunks.select(F.col("ball").alias("b"), F.col("of").alias("right")), "b")
        .select("a", "b", "left", "right"), least), "compared")
    beside = compared.groupBy("place").agg(F.sum("n").alias("beside"))

    roots = connected_components(spark, sure.union(compared.select("a", "b").distinct()))
    rooted = members.select("place", "ball").join(roots.withColumnRenamed("node", "ball"), "ball", "left").select(
        "place", "ball", F.coalesce("root", "ball").alias("root"))
    named = written(spark, classes.select("hash", "hash2", "place", "least").join(rooted, "place")
                    .join(balls.select("ball", "weight"), "ball").join(around, "ball", "left").join(beside, "place", "left")
                    .select("hash", "hash2", "least", "root", (F.col("weight") - 1 + F.coalesce("around", F.lit(0))
                                                               + F.coalesce("beside", F.lit(0))).alias("n_links")), "named")
    least_key = named.groupBy("root").agg(F.min("least").alias("component_id"))
    found = named.join(least_key, "root").select("hash", "hash2", "n_links", "component_id")
    known = rows.where("vec is not null").select("key", "hash", "hash2").join(found, ["hash", "hash2"]).select(
        "key", "n_links", "component_id")
    alone = rows.where("vec is null").select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    return known.union(alone).select(
        F.col("key").alias(key), "n_links", "component_id", F.col("key").eqNullSafe(F.col("component_id")).alias("kept"))
