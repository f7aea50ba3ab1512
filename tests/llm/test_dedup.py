"""Exact and near duplicates of texts and vectors against all-pairs versions."""

import hashlib
import random
import re

import numpy as np
import xxhash

from rowtide.llm.components import connected_components
from rowtide.llm.embedding_dedup import bucket_keys, near_duplicate_vectors, table_shape
from rowtide.llm.exact_dedup import drop_exact_duplicates, exact_groups
from rowtide.llm.simhash import drop_near_duplicates, fingerprint, near_duplicate_components


def roots(nodes, linked):
    """The smallest node of each one's component, from all linked pairs."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_random_graphs(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [(n, n + 1) for n in range(1000, 1200)]
    edges += [(5000, n) for n in range(5001, 5300)] + [(7, 7)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    linked = [(a, b) for a, b in edges if a != b]
    wanted = roots({n for e in linked for n in e}, linked)
    assert got == wanted
    assert connected_components(spark.createDataFrame([(1, 1), (None, 2)], "a long, b long")).count() == 0


def test_exact_groups(spark):
    texts = ["a b", "ab", " a\tb ", None, "", "  ", "a b", "é" * 3, "é é é", "x" * 50_000, "x" * 50_000 + "\n", "AB"] + ["same text"] * 40
    rows = [(i * 7 - 50, t, i, "other") for i, t in enumerate(texts)] + [(-50, "a b", 0, "again"), (None, "ab", 1, "no id"), (None, "lone", 1, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string, keep_id int, kept string").repartition(5)
    groups = {}
    for row_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), row_id is None, row_id))
    got = exact_groups(df).collect()
    assert len(got) == len(rows)
    by_digest = {}
    for r in got:
        by_digest.setdefault(r["text_sha256"], []).append(r)
    assert set(by_digest) == {hashlib.sha256(k.encode()).hexdigest() for k in groups}
    for body, members in groups.items():
        found = by_digest[hashlib.sha256(body.encode()).hexdigest()]
        assert {r["group_size"] for r in found} == {len(members)} == {len(found)}
        stays = min(members, key=lambda m: (m[0], m[1], m[2] or 0))[2]
        assert {r["keep_id"] for r in found} == {stays}
        assert [r["doc_id"] for r in found if r["kept"]] == [stays]
    left = drop_exact_duplicates(df)
    assert left.columns == df.columns and left.count() == len(groups)
    assert exact_groups(df.limit(0)).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicate_components(spark):
    """Base texts with one word changed here and there, all made up for the test."""
    rng = random.Random(4)
    texts = [None, "", " \n", "One", "one two", "ÉCOLE École", "a b c d", " "]
    for _ in range(30):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice((40, 300)))]
        for _ in range(rng.choice((1, 2, 8))):
            texts.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = "new"
    texts += [texts[-1]] * 50
    df = spark.createDataFrame([(i, t, "f") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string").repartition(4)
    prints = [plain_fingerprint(t) for t in texts]
    assert [fingerprint(t or "") % 2 ** 64 for t in texts] == prints
    linked = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    wanted = roots(range(len(texts)), linked)
    assert len(set(wanted.values())) < len(set(prints))     # some different fingerprints are linked
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicate_components(df).collect()}
    assert got == {i: (f"{prints[i]:016x}", wanted[i]) for i in range(len(texts))}
    assert {r["doc_id"] for r in drop_near_duplicates(df).collect()} == set(wanted.values())
    assert near_duplicate_components(df.limit(0)).count() == 0


def test_near_duplicate_vectors(spark):
    noise = np.random.default_rng(3)
    rows = []
    for group in range(60):
        centre = noise.normal(size=24)
        for _ in range(noise.choice([1, 2, 12])):
            rows.append((len(rows), [float(x) for x in centre + noise.normal(size=24) * 0.1], int(group % 3)))
    rows += [(len(rows) + i, rows[5][1], rows[5][2]) for i in range(30)]     # copies of one vector
    rows += [(len(rows) + i, rows[5][1], None) for i in range(2)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 2.0]]
    rows += [(len(rows) + i, v, 1) for i, v in enumerate(odd)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, n_links int").repartition(4)

    def cosine(a, b):
        return np.dot(a, b) / np.sqrt(np.dot(a, a) * np.dot(b, b))

    good = [(i, np.array(v), g) for i, v, g in rows if g is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    linked = [(a, b) for i, (a, u, g) in enumerate(good) for b, v, h in good[:i] if g == h and len(u) == len(v) and cosine(u, v) >= 0.98]
    wanted = roots([r[0] for r in rows], linked)
    counts = dict.fromkeys(wanted, 0)
    for a, b in linked:
        counts[a] += 1
        counts[b] += 1
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_duplicate_vectors(df).collect()}
    found = sum(x[0] for x in got.values())
    assert all(got[i][0] <= counts[i] for i in counts) and found >= 0.995 * sum(counts.values())
    assert {i: x[1] for i, x in got.items()} == wanted
    assert all(x[2] == (i == x[1]) for i, x in got.items())
    assert near_duplicate_vectors(df.limit(0)).count() == 0


def test_vectors_of_two_sizes_in_one_label(spark):
    """Made-up vectors: half have 8 components and half 16; each has one near copy of its own size."""
    rng = np.random.default_rng(3)
    base = [rng.normal(size=8 if i % 2 else 16) for i in range(60)]
    rows = [(i, (v * 3).tolist(), 1) for i, v in enumerate(base)] + [(100 + i, (v + 1e-4).tolist(), 1) for i, v in enumerate(base)]
    got = {r["vec_id"]: r["component_id"] for r in near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert got == {i: i % 100 for i, _, _ in rows}


def test_vector_tables_grow_slowly_with_the_rows():
    """More rows need longer keys; tables make up for the pairs that longer keys would part."""
    shapes = [table_shape(n, 0.98) for n in (0, 10, 10_000, 10_000_000)]
    assert shapes == sorted(shapes) and shapes[-1][0] < 100
    close = np.random.default_rng(3).normal(size=(4000, 2, 64))      # made-up pairs, 0.98 apart in cosine
    close[:, 0] /= np.linalg.norm(close[:, 0], axis=1, keepdims=True)
    close[:, 1] -= (close[:, 0] * close[:, 1]).sum(axis=1, keepdims=True) * close[:, 0]
    close[:, 1] /= np.linalg.norm(close[:, 1], axis=1, keepdims=True)
    close[:, 1] = 0.98 * close[:, 0] + (1 - 0.98 ** 2) ** 0.5 * close[:, 1]
    for shape in shapes:
        met = (bucket_keys(close[:, 0], *shape) == bucket_keys(close[:, 1], *shape)).any(axis=1)
        assert met.mean() > 0.995
