"""The filter audit against every order run document by document."""

from collections import Counter
from itertools import permutations

from accesslens.llm import filter_audit

DOCS = "doc_id long, text string, lang string, rank int, failed string"


def failures(rows, i):
    key, text = rows[i][0], rows[i][1] or ""
    words = [w for w in text.replace("\t", " ").replace("\n", " ").split(" ") if w]
    found = "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
    found += "C" * (100 * sum("A" <= x <= "Z" for x in text) > 3 * len(text)) + "D" * any(x in "#$%&*|" for x in text)
    copy = any((other[1] or "") == text and None not in (key, other[0]) and other[0] < key for other in rows)
    return set(found + "E" * copy)


def plain(rows, good, toxic):
    found = Counter()
    failed = [failures(rows, i) for i in range(len(rows))]
    parts = {row[2] or "" for row in rows}
    for order in map("".join, permutations("ABCDE")):
        for i, row in enumerate(rows):
            part = row[2] or ""
            out = next((step for step, letter in enumerate(order, 1) if letter in failed[i]), 9)
            for step, letter in enumerate(order, 1):
                at = (part, order, step)
                found[at, "kept"] += out > step
                found[at, "removed"] += out == step
                found[at, "redundant"] += letter in failed[i] and out < step
                found[at, "unique_fails"] += failed[i] == {letter}
                found[at, "good_lost"] += out == step and row[0] in good
                found[at, "toxic_lost"] += out == step and row[0] in toxic
                found[part, letter] += out == step
    return {(part, order, step): (*(found[(part, order, step), name] for name in (
        "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")), found[part, order[step - 1]])
        for part in parts for order in map("".join, permutations("ABCDE")) for step in range(1, 6)}


def test_audit_equals_every_order_run_plainly(spark):
    long = " ".join(f"w{i}" for i in range(250))
    texts = [long, long, long + " $", "short text", "SHORT TEXT", "a a a a", "", None, " \t\n", "w " * 300, ("W " * 300) + "#",
             long.upper(), "é東京 x", long + " y", "a|b", "w" * 50_000]
    rows = [(i, text, ["en", None, "", "de"][i % 4 if i > 1 else 0], 1, "x") for i, text in enumerate(texts)]
    rows += [rows[1], rows[3], (None, long, "en", 1, "x"), (99, long, "fr", 1, "x")]
    labels = [(0, 1, 0), (1, 1, 1), (3, 0, 1), (3, 1, None), (4, None, 1), (500, 1, 1), (None, 1, 1)]
    found = filter_audit.audit_filters(spark, spark.createDataFrame(rows, DOCS).repartition(3),
                                       spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    expected = plain(rows, {0, 1, 3}, {1, 3, 4})
    assert len(found) == len(expected) and {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected


def test_no_documents_give_no_rows(spark):
    empty = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(spark, empty, labels).count() == 0
