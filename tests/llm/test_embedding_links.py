"""Linked embeddings against all pairs compared one by one."""

import math
import random
import tracemalloc

import numpy as np
import pytest

from accesslens.llm import embedding_links

SCHEMA = "vec_id long, embedding array<float>, label int, kept string, vec string"


def linked(rows: list[tuple], least: float) -> dict[int, tuple[int, int]]:
    """Links and least reachable key of every row, by comparing all pairs."""
    def usable(vector):
        return vector and all(x is not None and math.isfinite(x) for x in vector) and any(vector)

    keys = [row[0] for row in rows]
    near = {i: set() for i in range(len(rows))}
    for i, (_, left, *_) in enumerate(rows):
        for j, (_, right, *_) in enumerate(rows[:i]):
            if usable(left) and usable(right) and len(left) == len(right):
                a, b = np.array(left, np.float32).astype(float), np.array(right, np.float32).astype(float)
                if a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= least:
                    near[i].add(j)
                    near[j].add(i)
    found = {}
    for i in near:
        reached, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - reached
            reached |= new
            todo += new
        found[i] = (keys[i], len(near[i]), min(keys[j] for j in reached))
    return found


@pytest.fixture(scope="module")
def rows():
    """Single vectors, pairs on both sides of the limit, a chain, a dense and a
    loose group, copies, scaled copies, and vectors that cannot be compared."""
    draw = random.Random(3)
    gauss = lambda n=12: [draw.gauss(0, 1) for _ in range(n)]
    found = [gauss() for _ in range(60)]
    for spread in (0.02, 0.1, 0.3, 0.45):
        centre = gauss()
        found += [[x + spread * draw.gauss(0, 1) for x in centre] for _ in range(40)]
    found += [found[0]] * 5 + [[2 * x for x in found[1]], [-x for x in found[2]]]
    found += [None, [], [0.0] * 12, [1.0, None] * 6, [float("nan")] * 12, [float("inf")] * 12, found[3][:6], [3.0], [1e-30] * 12]
    draw.shuffle(found)
    return [(i + 5, vector, i % 3, "x", None) for i, vector in enumerate(found)]


def test_links_equal_all_pairs(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = embedding_links.link_embeddings(spark, table).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == sorted(linked(rows, 0.9).values())
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_repeated_rows_null_keys_and_empty_tables(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [1.0, 0.1]), (None, None), (2, [0.0, 1.0])]
    found = embedding_links.link_embeddings(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(1, 2, 1, True), (1, 2, 1, True), (None, 2, 1, False), (None, 0, None, True), (2, 0, 2, True)], key=str)
    assert embedding_links.link_embeddings(spark, spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("length", [16, 64])
def test_near_vectors_share_a_cap(length):
    draw = np.random.default_rng(1)
    left, other = draw.standard_normal((2, 400, length))
    left /= np.linalg.norm(left, axis=1)[:, None]
    other -= (other * left).sum(axis=1)[:, None] * left
    right = 0.9 * left + math.sqrt(1 - 0.81) * other / np.linalg.norm(other, axis=1)[:, None]
    shared = np.zeros(400, bool)
    for turn in range(embedding_links.TURNS):
        code = embedding_links.cap_code(length, 1000, embedding_links.CAPS, turn)
        found = [[set(caps.tolist()) for caps in code.caps(side)] for side in (left, right)]
        shared |= np.array([bool(a & b) for a, b in zip(*found, strict=True)])
    assert shared.mean() > 0.98


def test_listed_caps_are_those_above_the_height():
    code = embedding_links.CapCode(8, 20, 30, 1)
    units = np.linalg.qr(np.random.default_rng(2).standard_normal((8, 8)))[0]
    scores = (units @ code.codes[0])[:, :, None] + (units @ code.codes[1])[:, None, :]
    for row, caps in enumerate(code.caps(units)):
        assert sorted(caps - 400) == np.flatnonzero(scores[row].ravel() >= code.height).tolist()


def test_large_codes_are_searched_in_bounded_memory():
    code = embedding_links.CapCode(16, 20_000, 20, 0)
    units = np.random.default_rng(4).standard_normal((2000, 16))
    units /= np.linalg.norm(units, axis=1)[:, None]
    tracemalloc.start()
    try:
        assert sum(1 for _ in code.caps(units)) == len(units)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 200e6
