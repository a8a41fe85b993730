"""The corpus operators against brute force, on small rows that include odd ones."""

import hashlib
import math
import os
import random
import re
import string
import zlib
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from accesslens.llm import (
    components,
    decontaminate,
    fingerprints,
    language,
    licenses,
    mixing,
    secret_spans,
    sharding,
    simhash,
    token_counts,
    token_files,
)
from accesslens.llm import tokenizer as tokenizers

SCHEMA = "doc_id long, text string, lang string, source string, shard int, n_tokens string"


def prose(seed: int, words: int, stem: str = "") -> str:
    draw = random.Random(seed)
    return " ".join(stem + "".join(draw.choices("abdeilnorst", k=draw.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Nulls, empty and blank texts, repeated rows, a long text and characters
    of many kinds; the last two columns clash with names that operators return."""
    texts = [prose(i, 40 + 7 * i) for i in range(20)]
    texts += [texts[3], texts[3] + " end", None, "", " \t\n", "1 2 3", "<|endoftext|> x", "naïve café 東京 Ω ½ it's",
              prose(99, 30_000), "a٣b   c\x85d"]
    found = [(i, text, ["en", "xx", None][i % 3], ["a", "b", None, ""][i % 4], 7, "old") for i, text in enumerate(texts)]
    return [*found, (None, texts[0], None, "a", 7, "old")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(spark, docs, rows, empty):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer())
    found = {r.doc_id: r for r in token_counts.count_tokens(spark, docs, tokenizer()).collect()}
    assert len(found) == len(rows)
    for key, text, *_ in rows:
        text = text or ""
        expected = len(library.encode(text, add_special_tokens=False).ids)
        assert (found[key].n_bytes, found[key].n_tokens) == (len(text.encode()), expected)
        assert found[key].over_limit == (expected > 1024)
    assert token_counts.count_tokens(spark, empty, tokenizer()).count() == 0


def test_token_counts_with_sentencepiece(spark, docs, rows):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    found = {r.doc_id: r.n_tokens for r in
             token_counts.count_tokens(spark, docs, tokenizer("piece_bpe_32k.model")).collect()}
    assert found == {key: len(library.encode(text or "")) for key, text, *_ in rows}


def test_split_rule_matches_the_library_for_its_characters():
    from accesslens.llm.tokenizer import OTHER_CHARACTER, PRE_TOKEN, Vocabulary
    library = Vocabulary(tokenizer())._tokenizer.pre_tokenizer
    for code in range(0x2100):
        text = f"a{chr(code)}1{chr(code)}-{chr(code)} " if not 0xD800 <= code < 0xE000 else ""
        if not OTHER_CHARACTER.search(text):
            assert [m.span() for m in PRE_TOKEN.finditer(text)] == [at for _, at in library.pre_tokenize_str(text)]


def test_pre_tokens_of_every_latin_character_give_the_ids_of_the_library():
    from accesslens.llm.tokenizer import Vocabulary
    words = Vocabulary(tokenizer())
    marks = ["", " ", "  ", "\n", "'", "'s", "7", "a", "\xa0 "]
    for text in (f"{before}{chr(code)}{after}{chr(code)}x" for code in range(0x250) for before in marks for after in marks):
        pieces = words.split(text)
        assert b"".join(words.piece_ids[piece] for piece in pieces) == np.array(words.encode(text), "<u4").tobytes(), repr(text)


@pytest.mark.parametrize("seed", range(5))
def test_rank_coding_round_trip(seed):
    draw = np.random.default_rng(seed)
    numbers = (draw.integers(0, 2 ** 32, draw.integers(0, 70), np.uint64) >> np.uint64(draw.integers(0, 32))).astype(np.uint32)
    control, data = token_files.encode_ranks(numbers)
    assert len(control) == -(-len(numbers) // 4)
    assert (token_files.decode_ranks(control, data, len(numbers)) == numbers).all()


def test_token_files_round_trip(spark, docs, rows, empty):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer())
    found = token_files.token_digest(spark, docs, tokenizer()).orderBy("start").collect()
    start, expected = 0, []
    for key, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in found] == expected
    assert token_files.token_digest(spark, empty, tokenizer()).count() == 0


def expected_targets(sizes: dict, weights=(1, 2, 3), most=3) -> dict:
    """Share by weight; move what exceeds a limit to the others until none does."""
    names = sorted(sizes, key=lambda n: (n is None, n or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[n] for n in full)
        rate = left / max(1, sum(weight[n] for n in names if n not in full))
        over = {n for n in names if n not in full and rate * weight[n] > most * sizes[n]}
        if not over:
            return {n: most * sizes[n] if n in full else rate * weight[n] for n in names}
        full |= over


def test_mix_meets_its_targets(spark, docs, rows, empty):
    found = mixing.plan_mix(spark, docs.union(docs.limit(4))).join(
        docs.select("doc_id", "source").distinct(), "doc_id").collect()
    again = mixing.plan_mix(spark, docs.union(docs.limit(0)).repartition(5))
    assert mixing.plan_mix(spark, docs).exceptAll(again).count() == 0
    sizes: dict = {}
    for row in found:
        assert 0 <= row.taken <= 3 * row.size
        assert sum(copy["words"] for copy in row.copies) == row.taken
        assert all(0 <= copy["shard"] < 16 for copy in row.copies)
    plain = [r for r in mixing.plan_mix(spark, docs).collect()]
    source_of = {key: source for key, _, _, source, *_ in rows}
    for row in plain:
        sizes[source_of[row.doc_id]] = sizes.get(source_of[row.doc_id], 0) + row.size
    targets = expected_targets(sizes)
    for source in sizes:
        own = [r for r in plain if source_of[r.doc_id] == source]
        assert own[0].target == pytest.approx(targets[source])
        assert sum(r.taken for r in own) == pytest.approx(targets[source], abs=1)
    mixed = mixing.mix_documents(spark, docs)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert mixing.plan_mix(spark, empty).count() == 0
    assert mixing.mix_documents(spark, empty).count() == 0


def test_mix_plan_has_no_python(spark, docs):
    plan = mixing.plan_mix(spark, docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan


def test_fingerprints_estimate_likeness():
    common, left, right = prose(1, 3000), prose(2, 1500), prose(3, 1500)
    a, b = common + " " + left, common + " " + right
    sets = [set(zip(*(x.split()[i:] for i in range(5)), strict=False)) for x in (a, b)]
    truth = len(sets[0] & sets[1]) / len(sets[0] | sets[1])
    one, two = fingerprints.fingerprint(a), fingerprints.fingerprint(b)
    assert fingerprints.resemblance(one, two) == pytest.approx(truth, abs=0.15)
    assert fingerprints.containment(fingerprints.fingerprint(common), one) > 0.8
    assert fingerprints.distinct_shingles(one) == pytest.approx(len(sets[0]), rel=0.3)
    assert (fingerprints.from_string(fingerprints.to_string(one)) == one).all()


def test_fingerprints_of_parts_merge(spark, docs, rows):
    merged = fingerprints.merge_fingerprints(
        fingerprints.fingerprints(docs).join(docs.select("doc_id", "source"), "doc_id"), "source").collect()
    for row in merged:
        hashes = [fingerprints.shingle_hashes(r[1] or "") for r in rows if r[3] == row.source and r[0] is not None]
        assert fingerprints.to_string(np.unique(np.concatenate(hashes))[:128]) == row.fingerprint


def plain_resemblance(a: str, b: str) -> float:
    """The share of common shingles among the 128 least hashes of both texts."""
    one, two = (set(fingerprints.shingle_hashes(text).tolist()) for text in (a, b))
    least = sorted(one | two)[:128]
    return sum(x in one and x in two for x in least) / len(least) if least else 1.0


def test_edited_neighbours(spark, docs, rows, empty):
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(spark, docs).collect()}
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0]))
    for row, after in zip(ordered, [*ordered[1:], ordered[0]], strict=True):
        text, follows = row[1] or "", after[1] or ""
        edited = text[:len(text) - len(text) // 2] + follows[:len(text) // 2]
        got = found[row[0]]
        assert (got.n_chars, got.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (got.near_edited, got.near_next) == (plain_resemblance(text, edited), plain_resemblance(text, follows))
    assert found[3].fingerprint == found[20].fingerprint
    assert fingerprints.compare_with_edits(spark, empty).count() == 0


def test_overlaps_equal_brute_force(spark, docs, rows, empty):
    texts = [r[1] for r in rows if r[1]]
    items = [(1, " ".join(texts[5].split()[10:40])), (2, "A, b!"), (2, " ".join(texts[6].upper().split()[:13])),
             (3, None), (4, ""), (5, " ".join(texts[5].split()[20:33])), (6, "1 2 3")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows: dict = {}
    for item, text in items:
        words = decontaminate.normal_words(text)
        width = min(13, len(words))
        for at in range(len(words) - width + 1 if words else 0):
            windows.setdefault(tuple(words[at:at + width]), set()).add(str(item))
    for limit in (2_000_000, 20):  # one pass, and several
        found = {r.doc_id: r for r in decontaminate.contamination_report(
            spark, docs, benchmark, max_words=limit).collect()}
        for key, text, *_ in rows:
            words, hit, names = decontaminate.normal_words(text), set(), set()
            for window, owners in windows.items():
                for at in range(len(words) - len(window) + 1):
                    if tuple(words[at:at + len(window)]) == window:
                        hit.update(range(at, at + len(window)))
                        names |= owners
            digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
            assert tuple(found[key]) == (key, len(words), len(hit), len(names), digest,
                                         bool(hit) and 20 * len(hit) >= len(words))
        clean = {key for key, r in found.items() if not r.contaminated}
        for cut in (False, True):
            kept = decontaminate.decontaminate(spark, docs, benchmark, cut=cut, max_words=limit)
            assert kept.columns == docs.columns
            assert {r.doc_id for r in kept.collect()} == clean
    assert decontaminate.contamination_report(spark, empty, benchmark).count() == 0
    assert decontaminate.contamination_report(spark, docs, benchmark.limit(0)).filter("n_hit > 0").count() == 0


def test_short_quotes_are_cut_and_long_ones_drop_the_text(spark):
    quote = " ".join(f"q{i}" for i in range(13))
    rows = [(1, f"{prose(1, 400)} {quote} {prose(2, 5)}", 4), (2, f"{prose(3, 100)} {quote}", 5), (3, None, 6)]
    data = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    items = spark.createDataFrame([(1, quote)], "item_id long, text string")
    found = decontaminate.decontaminate(spark, data, items, cut=True).collect()
    assert {tuple(r) for r in found} == {(1, f"{prose(1, 400)}  {prose(2, 5)}", 4), (3, None, 6)}


def test_spans_are_cut_from_the_text():
    text = "Keep this, drop all of that! Keep the end."
    assert decontaminate.remove_spans(text, [(2, 6)]) == "Keep this, ! Keep the end."


def test_simhash_links_equal_brute_force(spark):
    draw = random.Random(5)
    values = [draw.getrandbits(64) for _ in range(60)]
    for value in list(values):
        for bits in range(1, 6):
            values.append(value ^ sum(1 << i for i in draw.sample(range(64), bits)))
    values = sorted(set(values))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "bits long")).collect()
    expected = {(min(a, b), max(a, b)) for a, b in combinations(signed, 2) if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 3}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def plain_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_bits_equal_a_plain_count(spark, docs, rows):
    odd = ["É one TWO three", "a", "a b", "x\x85y z\u00a0w", "one two three " * 50]
    assert [simhash.simhash(text) for text in odd] == [plain_simhash(text) for text in odd]
    found = {r.doc_id: r.fingerprint for r in simhash.near_duplicates(spark, docs).collect()}
    assert found == {key: f"{plain_simhash(text):016x}" for key, text, *_ in rows}


def test_near_duplicate_groups(spark, docs, rows, empty):
    found = {r.doc_id: r for r in simhash.near_duplicates(spark, docs).collect()}
    assert found[20].component_id == found[3].component_id == 3
    assert found[None].component_id == 0
    assert {found[i].fingerprint for i in (22, 23, 24)} == {"0" * 16}
    kept = simhash.drop_near_duplicates(spark, docs)
    assert kept.columns == docs.columns and kept.count() == len({r.component_id for r in found.values()})
    assert simhash.near_duplicates(spark, empty).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 260)]
    found = components.connected_components(spark, spark.createDataFrame([*chain, *star, (5, 5)], "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(i, 100) for i in range(101, 141)} | {(i, 7) for i in range(200, 260)}


def test_secrets(spark, empty):
    # Made-up credentials for this test.
    draw = random.Random(1)
    key = "".join(draw.choices(string.ascii_letters + string.digits, k=40))
    texts = ['API_KEY = "abcd1234" x', "token: short", "secret: token: abcd12345", f"AKIA{'A1' * 6} AKIA12",
             "f" * 31 + " " + "0a" * 20, f"see {key} here", "the_quick_brown_fox_jumps_over_lazy_dogs", None, "",
             "Paſſword=12345678 PASSWD='longenough'"]
    pangrams = "the quick brown fox jumps over the lazy dogs while seven wizards mix quartz and judge my vow"
    samples = secret_spans.labelled_strings(spark.createDataFrame([(pangrams,)], "text string"))
    data = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in secret_spans.find_secrets(spark, data, samples=samples).collect()}
    spans = {key: r.spans for key, r in found.items()}
    assert spans == {0: "assign:0:19", 1: "", 2: "", 3: "access:0:16", 4: "random:0:31,hex:32:72", 5: "random:4:44", 6: "",
                     7: "", 8: "", 9: "assign:18:36"}
    for row in found.values():
        base = [span for span in row.spans.split(",") if span and not span.startswith("random")]
        assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [
            sum(span.startswith(kind) for span in base) for kind in ("assign", "access", "hex")]
    assert secret_spans.mask_secrets(texts[5], spans[5]) == "see <random> here"
    assert secret_spans.find_secrets(spark, empty).count() == 0


def test_secrets_in_long_repeated_and_clashing_rows(spark):
    # Made-up credentials for this test.
    long = "word " * 200_000 + "secret=abcdefgh1 é " + "0f" * 16
    data = spark.createDataFrame([(1, long, "x", 5), (1, long, "x", 5), (None, "token=12345678", None, 6)],
                                 "doc_id long, text string, spans string, n_hex int")
    found = secret_spans.find_secrets(spark, data).collect()
    assert sorted((r.doc_id or 0, r.n_assign, r.n_hex, r.spans) for r in found) == [
        (0, 1, 0, "assign:0:14"), *[(1, 1, 1, "assign:1000000:1000016,hex:1000019:1000051")] * 2]


def test_random_strings_are_told_from_names():
    draw = random.Random(3)
    words = [prose(i, 1) + prose(i + 500, 1) for i in range(400)]
    names = ["_".join(draw.choices(words, k=4)) for _ in range(4000)]
    keys = ["".join(draw.choices(string.ascii_letters + string.digits, k=40)) for _ in range(4000)]
    ratio = secret_spans.random_ratio([*((n, False) for n in names[200:]), *((k, True) for k in keys[200:])])
    found = [bool(secret_spans.random_spans(text, ratio, [])) for text in [*names[:200], *keys[:200]]]
    assert sum(found[:200]) <= 2 and sum(found[200:]) >= 195


def test_languages_on_held_out_texts(spark, empty):
    english = "the and that with this from which have were their would about other into only could these"
    german = "der und nicht mit eine auch sich nach wird über werden einer durch haben können während"
    draw = random.Random(2)
    rows = [(i, " ".join(draw.choices((english if i % 2 else german).split(), k=30)), "en" if i % 2 else "de")
            for i in range(120)]
    odd = [(200, None, "en"), (201, "123 !!", "de"), (202, "", None), (203, "½ Ⅷ", "en"),
           (None, "the other", None)]
    data = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.predict_languages(spark, data).collect()}
    assert all(found[key].held_out == (zlib.crc32(str(key).encode()) % 3 == 1) for key, *_ in rows)
    assert all(found[key].lang_pred == lang for key, _, lang in rows)
    assert {found[k].lang_pred for k in (200, 201, 202, 203)} == {"und"} and found[None].lang_pred == "en"
    noise = spark.createDataFrame([(300, " ".join("".join(draw.choices("qxzjkvw", k=9)) for _ in range(9)), None)],
                                  data.schema)
    kept = {r.doc_id for r in language.keep_identified(spark, data.union(noise)).collect()}
    assert kept == {key for key, *_ in rows} | {None}
    assert language.predict_languages(spark, empty).count() == 0
    assert language.keep_identified(spark, empty).count() == 0


def test_code_lengths_equal_plain_context_trees(spark):
    words = {"a": "abba abab", "b": "bbbb cab"}
    rows = spark.createDataFrame([(text, lang) for lang, text in words.items()], "text string, lang string")
    trees = language.ContextTrees([tuple(r) for r in language.count_contexts(rows).collect()])

    def bits(text: str, own: str) -> float:
        """Escape from the longest known context to shorter ones until the byte is known."""
        after: dict = {}
        for word in own.split():
            framed = f" {word} "
            for end in range(1, len(framed)):
                for start in range(max(0, end - language.MAX_ORDER), end + 1):
                    after.setdefault(framed[start:end], []).append(framed[end])
        total, framed = 0.0, f" {text} "
        for end in range(1, len(framed)):
            for start in range(max(0, end - language.MAX_ORDER), end + 1):
                seen = after.get(framed[start:end])
                if seen is None:
                    continue
                size = len(seen) + len(set(seen))
                if framed[end] in seen:
                    total -= math.log2(seen.count(framed[end]) / size)
                    break
                total -= math.log2(len(set(seen)) / size)
            else:
                total += 8
        return total

    for text in ("abba", "cab", "xa", "bbbbbbbb", "zz"):
        expected = [bits(text, own) for own in words.values()]
        assert trees.word_cost(text) == pytest.approx(expected)
        lang, score, rate = language.Identifier(trees)(text)
        assert lang == "ab"[expected.index(min(expected))] and rate == pytest.approx(min(expected) / (len(text) + 1))
        assert score == pytest.approx(1 / sum(2 ** (min(expected) - x) for x in expected))


def test_licenses_of_files_and_directories(spark):
    rows = [("a/LICENSE", "Apache License Version 2.0, January 2004\n..."), ("a/b/c/x.py", "import os"),
            ("a/b/COPYING", "The MIT License (MIT)"), ("a/y.py", None), ("a/y.py", None),
            ("z.py", "# Licensed under the BSD 3-Clause License."), ("q/z.py", "a licence to print money"), (None, "x")]
    data = spark.createDataFrame(rows, "path string, text string")
    found = licenses.scan_licenses(spark, data)
    assert {r.path: (r.license, r.declared_in) for r in found.collect()} == {
        "a/LICENSE": ("Apache-2.0", "a/LICENSE"), "a/b/c/x.py": ("MIT", "a/b"), "a/b/COPYING": ("MIT", "a/b/COPYING"),
        "a/y.py": ("Apache-2.0", "a"), "z.py": ("BSD-3-Clause", "z.py"), "q/z.py": (None, None), None: (None, None)}
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
    assert licenses.scan_licenses(spark, data.limit(0)).count() == 0


def test_pages_told_apart_by_query_keep_their_own_licence(spark):
    # made-up pages
    rows = [(1, "http://a.example/index.php?id=1", "<p>Released under the MIT License</p>"),
            (2, "http://a.example/index.php?id=2", "<p>Licensed under the Apache License, Version 2.0</p>"),
            (3, "http://a.example/index.php?id=3", "<p>none</p>"), (4, None, None), (None, None, "<p>The MIT License (MIT)</p>")]
    found = licenses.page_licenses(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == len(rows)
    assert {r.page_id: r.license for r in found} == {1: "MIT", 2: "Apache-2.0", 3: None, 4: None, None: "MIT"}


def test_close_licence_names_are_told_apart(spark):
    long = "licensed under a Creative Commons Attribution"
    expected = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", f"{long} 4.0 International License": "CC-BY-4.0",
        f"{long}-NonCommercial 4.0 International License": "CC-BY-NC-4.0", f"{long}-ShareAlike 3.0 Unported": "CC-BY-SA-3.0",
        f"{long}-NonCommercial-ShareAlike 4.0 International": "CC-BY-NC-SA-4.0", f"{long}-NoDerivatives 4.0": "CC-BY-ND-4.0",
        "CC BY-NC-ND 2.5": "CC-BY-NC-ND-2.5", "under the GNU Lesser General Public License v2.1": "LGPL-2.1",
        "under the GNU General Public License, version 2": "GPL-2.0", "Licensed under GPLv3": "GPL-3.0",
        "under the GNU Affero General Public License v3.0": "AGPL-3.0", "licensed under the 3-clause BSD license": "BSD-3-Clause",
        "Licensed under the BSD 2-Clause License": "BSD-2-Clause", "Licensed under the GPL, version 7": None}
    data = spark.createDataFrame([(text, text) for text in expected], "path string, text string")
    assert {r.path: r.license for r in licenses.scan_licenses(spark, data).collect()} == expected


def test_headers_and_texts_without_title_declare_licences(spark):
    texts = {name: (Path(licenses.__file__).parent / "license_texts" / f"{name}.txt").read_text()
             for name in ("MIT", "MIT-0", "ISC", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "GFDL-1.3")}
    expected = {text: name for name, text in texts.items()}
    expected |= {"/* " + text.replace("\n", "\n * ") + "*/\nint main() { return 0; }": name for name, text in texts.items()}
    expected |= {"# SPDX-License-Identifier: MIT\nimport os": "MIT",
                 " * under the terms of the GNU General Public License as published by\n * the Free Software Foundation, either"
                 " version 3 of the License, or\n * (at your option) any later version.": "GPL-3.0"}
    data = spark.createDataFrame([(text, text) for text in expected], "key string, text string").withColumn("path", F.lit("x"))
    found = {r.key: r.license for r in licenses.scan_licenses(spark, data, key="key").collect()}
    assert [found[text] for text in expected] == list(expected.values())
    page = [(1, "http://a.example/b", "<p>Licensed under the <a href='x'>Apache License</a>, Version 2.0</p>")]
    pages = spark.createDataFrame(page, "page_id long, url string, html string")
    assert licenses.page_licenses(spark, pages).first().license == "Apache-2.0"


def test_shards_are_stable_and_gapless(spark, docs, rows, empty):
    found = sharding.assign_shards(spark, docs).collect()
    assert len(found) == len(rows)
    for shard in range(8):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    texts = {key: (text or "").encode() for key, text, *_ in rows}
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id])) for r in found)
    eight = {r.doc_id: r.shard for r in found}
    nine = {r.doc_id: r.shard for r in sharding.assign_shards(spark, docs, (1.0,) * 9).collect()}
    assert {r.doc_id: r.grown_shard for r in found} == nine
    assert all(nine[key] in (eight[key], 8) for key in eight) and 8 in nine.values()
    many = spark.range(20_000).select(
        sharding.rendezvous_shard(F.col("id"), [1.0, 1.0, 2.0]).alias("old"),
        sharding.rendezvous_shard(F.col("id"), [1.0, 1.0, 2.0, 1.0]).alias("new"))
    assert many.filter("new <> old and new <> 3").count() == 0
    shares = {r.old: r["count"] / 20_000 for r in many.groupBy("old").count().collect()}
    assert shares == {0: pytest.approx(0.25, abs=0.02), 1: pytest.approx(0.25, abs=0.02), 2: pytest.approx(0.5, abs=0.02)}
    assert sharding.assign_shards(spark, empty).count() == 0


def test_random_spans_touch_no_known_span_in_a_long_dump():
    draw = random.Random(5)
    # made-up keys, some of a known form
    keys = ["".join(draw.choices(string.ascii_letters + string.digits, k=40)) for _ in range(20_000)]
    text = "\n".join(f"token={key}" if i % 3 else f"{key} " for i, key in enumerate(keys))
    words = prose(6, 400).split()
    names = [draw.choice("_-/").join(draw.choices(words, k=5)) for _ in range(4_000)]
    ratio = secret_spans.random_ratio([(key, True) for key in keys[:2_000]] + [(name, False) for name in names[:2_000]])
    known = secret_spans.known_spans(text)
    found = secret_spans.random_spans(text, ratio, known)
    covered = set().union(*(range(a, b) for a, _, b in known))
    assert not any(a in covered or b - 1 in covered for a, _, b in found)
    # Most keys without a known form, and hardly any name.
    assert len(found) > 0.93 * (len(keys) // 3)
    assert len(secret_spans.random_spans(" ".join(names[2_000:]), ratio, [])) < 20


@pytest.mark.parametrize("text", ["Καλημέρα κόσμε, it's 5 €", "привет, мир! 42", "東京は日本の首都です。 x", "a😀b  ½ Ⅷ\u2003x", "ñ" * 100 + "\u0301 कि"])
def test_texts_in_any_script_are_looked_up_by_pieces(text):
    vocabulary = tokenizers.Vocabulary(tokenizer())
    pieces = vocabulary.split(text)
    assert "".join(pieces) == text
    assert sum(vocabulary.piece_lengths[piece] for piece in pieces) == len(vocabulary.encode(text))


def test_frequent_pieces_come_from_all_texts(spark):
    texts = ["the same words again"] * 50 + [prose(i, 50) for i in range(20)] + [None, "", "late " * 99]
    table = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)
    found = token_counts.frequent_lengths(table, tokenizers.Vocabulary(tokenizer()), limit=30)
    assert set(found) == {" late", " same", " words", " again", "the"} and found[" late"] == 1
