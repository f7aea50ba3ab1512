"""Packing: every token once, no sequence over its limit, and few sequences."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from rowtide.llm.bpe import load_bpe, word_bpe_path
from rowtide.llm.packing import pack, pack_documents, plan_bins


def placed(counts, capacity):
    """Each item of a plan as (bin, offset, length)."""
    rules = defaultdict(list)
    for length, first, *rest in plan_bins(counts, capacity):
        rules[length].append((first, *rest))
    for length, many in counts.items():
        for n in range(many):
            first, start, per_bin, offset = max(r for r in rules[length] if r[0] <= n)
            yield start + (n - first) // per_bin, offset + (n - first) % per_bin * length, length


def best_fit(lengths, capacity):
    """The number of bins when each item, largest first, goes where the least room is left over."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        fitting = [i for i, r in enumerate(rooms) if r >= n]
        if fitting:
            rooms[min(fitting, key=lambda i: rooms[i])] -= n
        else:
            rooms.append(capacity - n)
    return len(rooms)


def test_plans_fill_bins_without_gaps():
    rng = random.Random(8)
    for capacity, many in ((10, 40), (100, 300), (100, 7), (2048, 800), (1, 3)):
        for _ in range(12):
            lengths = [min(capacity, max(1, int(rng.expovariate(2.5 / capacity)))) for _ in range(many)]
            bins = defaultdict(list)
            for where, offset, length in placed(Counter(lengths), capacity):
                bins[where].append((offset, length))
            for items in bins.values():
                at = 0
                for offset, length in sorted(items):
                    assert offset == at
                    at += length
                assert at <= capacity
            assert sum(map(len, bins.values())) == many
            assert math.ceil(sum(lengths) / capacity) <= len(bins) <= best_fit(lengths, capacity)


def test_documents(spark):
    texts = [None, "", "word " * 5000, "one two", "x" * 300] + [f"text number {i} " * (i % 90) for i in range(300)]
    df = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, length int, offset int").repartition(6)
    got = pack_documents(df).collect()
    bpe, seen = load_bpe(word_bpe_path()), defaultdict(list)
    for r in got:
        seen[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
    for i, text in enumerate(texts):
        ids = np.array(bpe.encode(text or "") + [0], "<u4")
        cut = [ids[a:a + 2048] for a in range(0, len(ids), 2048)]
        assert sorted(seen[i]) == [(k, k * 2048, len(c), zlib.crc32(c.tobytes())) for k, c in enumerate(cut)]
    sequences = defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for items in sequences.values():
        assert [o for o, _ in sorted(items)] == [sum(n for _, n in sorted(items)[:k]) for k in range(len(items))]
        assert sum(n for _, n in items) <= 2048
    assert pack_documents(df.limit(0)).count() == 0


def test_other_columns_stay(spark):
    items = spark.createDataFrame([("a", 3), ("b", 3), ("c", 4)], "name string, size int")
    got = pack(items, "size", 7).collect()
    assert {r["name"] for r in got} == {"a", "b", "c"} and len({r["sequence_id"] for r in got}) == 2
