"""The dataset manifest, quality scores and spelling variants on rows made up for these tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from rowtide.llm import manifest, quality, spelling


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over some digests, and for each the (before, after) siblings on its way up."""
    paths, places, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for path, i in zip(paths, places):
            beside = level[i ^ 1] if i ^ 1 < len(level) else ""
            path.append((beside, "") if i % 2 else ("", beside))
        places = [i // 2 for i in places]
        level = [digest("".join(level[i:i + 2])) for i in range(0, len(level), 2)]
    return level[0], paths


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 2, None: 3, "é": 1}, {"b": 600, "a": 257, "": 5}], ids=str)
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = [(g, k if k else None, digest(f"{g}{k}")) for g, n in sizes.items() for k in range(n)]
    random.Random(4).shuffle(rows)
    df = spark.createDataFrame(rows, "tree string, place long, leaf string").repartition(3).withColumn(
        "claimed", F.when(F.col("place") % 5 == 1, F.sha2("leaf", 256)).otherwise(F.col("leaf")))
    got = {r["leaf"]: r for r in manifest.verify_rows(df, "tree", "place", keep=["place"]).collect()}
    assert len(got) == len(rows)
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    leaves = {g: [digest(f"{g}{k}") for k in range(sizes[g])] for g in groups}
    own = {g: tree(leaves[g]) for g in groups}
    root, above = tree([own[g][0] for g in groups])
    for g, way in zip(groups, above):
        for k, (leaf, path) in enumerate(zip(leaves[g], own[g][1])):
            folded = digest(leaf) if k % 5 == 1 else leaf
            for before, after in path + way:
                folded = digest(before + folded + after)
            r = got[leaf]
            assert (r["subroot"], r["root"], r["folded_root"]) == (own[g][0], root, folded)
            assert r["verified"] == (k % 5 != 1) and r["proof_sha256"] == digest("".join(b + a for b, a in path + way))


def test_manifest_of_odd_rows(spark):
    """Repeated rows are leaves of their own, and an empty table has no manifest."""
    df = spark.createDataFrame([("a", 1, "x" * 50_000, None)] * 3 + [(None, None, None, None)], "g string, k long, t string, item string")
    rows = df.withColumn("leaf", manifest.row_digest([F.col("k"), F.col("t"), F.col("item")])).withColumn("claimed", F.col("leaf"))
    got = manifest.verify_rows(rows, "g", "k", keep=["k"]).collect()
    assert len(got) == 4 and all(r["verified"] for r in got) and len({r["root"] for r in got}) == 1
    assert digest("1:150000:" + "x" * 50_000 + "-") in {r["leaf"] for r in got} and digest("---") in {r["leaf"] for r in got}
    assert manifest.verify_rows(rows.limit(0), "g", "k", keep=["k"]).count() == 0


def labelled_texts(n: int, seed: int) -> list[tuple[int, str, int]]:
    """Invented sentences; every third one is spoiled by signs, capitals or repetition."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        words = ["".join(rng.choice("bcdfglmn") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(40, 200))]
        if i % 3 == 0:
            words = rng.choice([[w + "###" for w in words], [w.upper() + "!!" for w in words], [words[0]] * len(words)])
        rows.append((i, " ".join(words) + ".", int(i % 3 > 0)))
    return rows


def test_quality_on_unseen_texts(spark):
    schema = "doc_id long, text string, label int"
    known = quality.add_statistics(spark.createDataFrame(labelled_texts(600, 1), schema)).withColumn("part", F.col("doc_id"))
    model = quality.train(known.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(100))))
    odd = [(9000, None, 0), (9001, "", 0), (9002, " \n", 0), (9003, "word " * 60_000, 0), (9004, "퟿é \U0001f600", 0)]
    new = quality.add_statistics(spark.createDataFrame(labelled_texts(300, 2) + odd, schema))
    got = {r["doc_id"]: (r["score"], r["label"]) for r in quality.score(new, model, ["doc_id", "label"]).collect()}
    assert all(0 <= s <= 1 for s, _ in got.values())
    assert sum((s >= 0.7) == bool(label) for i, (s, label) in got.items() if i < 9000) >= 297
    assert got[9003][0] < 0.5
    assert quality.train(known.limit(0)) == 0.5
    assert quality.train(known.where("label = 1")) == 1.0
    assert {r["score"] for r in quality.score(new, 1.0, ["doc_id"]).collect()} == {1.0}


def test_statistics_are_sums_over_whole_texts():
    long = "one two. " * 30_000
    assert len(quality.statistics_of(long)) == len(quality.STATISTICS) == len(quality.statistics_of(None))
    assert quality.statistics_of(long) != quality.statistics_of(long + "#" * 5000)


def near(a: str, b: str) -> bool:
    """Exactly one character inserted, deleted or replaced."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_neighbours_equal_a_comparison_of_all_words(spark):
    rng = random.Random(8)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 7))) for _ in range(700)} | {"aaaaaaa", "aaaaaaaa", "\U0001f600aa", "aa"}
    counts = {w: rng.choice([1, 2, 3, 40, 40, 500]) for w in words}
    df = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(4)
    got = {r["word"]: r for r in spelling.spelling_variants(df.withColumn("root", F.lit(1))).collect()}
    forms = {}
    for w in words:
        beside = [u for u in words if near(u, w)]
        best = min(beside, key=lambda u: (-counts[u], u), default=None)
        forms[w] = best if best is not None and counts[best] >= 10 * counts[w] else None
        assert (got[w]["n_near"], got[w]["form"]) == (len(beside), forms[w])
        assert got[w]["form_n"] == (counts[forms[w]] if forms[w] else None)
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        assert got[w]["root"] == root
    assert spelling.spelling_variants(df.limit(0)).count() == 0


def test_vocabulary_counts_whole_texts(spark):
    texts = [None, "", "Straße Größen GRÖSSEN größen", "abcdefg ABCDEFG abcdefg1abcdefg", "größen größen " * 9000, "ÀÉabcde ×÷×÷×÷×"]
    df = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    got = {r["word"]: r["n"] for r in spelling.vocabulary(df.union(df)).collect()}
    assert all(len(w) >= 7 and n >= 2 for w, n in got.items())
    assert sum(n for w, n in got.items() if w == "abcdefg") in (0, 8) and "größen" not in got
