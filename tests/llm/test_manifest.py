"""The manifest against a tree built level by level in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from accesslens.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string, tree long"


def plain(rows, shown):
    """Per row: leaf, subroot, root, siblings from the bottom up, and the root that the shown row gives."""
    def h(text):
        return sha256(text.encode()).hexdigest()

    def leaf(row):
        return h("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row[:5]))

    def tree(leaves):
        steps = [[] for _ in leaves]
        under, level = [[i] for i in range(len(leaves))], list(leaves)
        while len(level) > 1:
            for i, group in enumerate(under):
                side = "" if i ^ 1 >= len(level) else "lr"[i % 2 == 0] + level[i ^ 1]
                for at in group:
                    steps[at].append(side)
            level = [h("".join(level[i:i + 2])) for i in range(0, len(level), 2)]
            under = [sum(under[i:i + 2], []) for i in range(0, len(under), 2)]
        return level[0], steps

    langs = sorted({row[2] for row in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((row for row in rows if row[2] == lang), key=lambda x: (x[0] is not None, x[0] or 0, leaf(x))) for lang in langs]
    trees = [tree([leaf(row) for row in group]) for group in groups]
    root, above = tree([subroot for subroot, _ in trees])
    found = []
    for group, (subroot, steps), top in zip(groups, trees, above, strict=True):
        for row, own in zip(group, steps, strict=True):
            at = leaf(shown(row))
            for step in own + top:
                at = h(step[1:] + at if step[:1] == "l" else at + step[1:])
            found.append((row[0], leaf(row), subroot, root, ",".join(x or "-" for x in own + top), at, at == root))
    return found


def shown(row):
    return (*row[:3], row[3] + 1, *row[4:]) if row[3] is not None and row[3] % 5 == 0 else row


@pytest.mark.parametrize("block_levels", [1, 2, 10])
def test_manifest_equals_a_plain_tree(spark, block_levels):
    langs = ["en"] * 13 + ["de"] * 8 + ["", None, None, None, "é", "zz"]
    rows = [(i * 3 % 40, [None, "", "web"][i % 3], lang, None if i % 7 == 1 else i, ["", None, "naïve 東京", "x" * 9000][i % 4], "r", 1)
            for i, lang in enumerate(langs)]
    rows += [rows[0], (None, None, "en", None, None, "r", 1)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    changed = F.when(F.col("n_chars") % 5 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    found = manifest.check_records(spark, table, presented={"n_chars": changed}, block_levels=block_levels).collect()
    assert sorted(map(tuple, found), key=str) == sorted(plain(rows, shown), key=str)


def test_one_row_and_no_rows(spark):
    one = manifest.check_records(spark, spark.createDataFrame([(1, "s", "en", 1, "t", "r", 1)], SCHEMA)).first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.proof == "" and one.verified
    assert manifest.check_records(spark, spark.createDataFrame([], SCHEMA)).count() == 0
