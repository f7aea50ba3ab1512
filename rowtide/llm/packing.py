"""Pack tokenised documents into sequences of a fixed length.

How well pieces fit depends on their lengths alone, and there are no more
lengths than tokens in a sequence. So the packing is worked out once on the
counts per length, as rules such as "the first 900 pieces of 1,200 tokens share
a sequence each with the first 900 of 848", and every piece then finds its
place from its number among the pieces of its length. The rules are as good as
packing piece by piece, and their number does not grow with the documents.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from rowtide.llm.batches import append_columns, column
from rowtide.llm.bpe import load_bpe, word_bpe_path
from rowtide.llm.staging import written

CAPACITY = 2048
END_OF_DOCUMENT = 0


def token_pieces(df: DataFrame, id_column: str = "doc_id", text: str = "text", capacity: int = CAPACITY,
                 path: str | None = None) -> DataFrame:
    """Documents as token pieces: id, ``piece``, ``start``, ``length`` and ``ids_crc32``.

    A document is its token ids and one end-of-document id, so a null or empty
    text has one token. Only documents longer than ``capacity`` are cut.
    """
    source = df.select(column(id_column), column(text).alias("__text"))
    schema = StructType([source.schema[0], StructField("piece", IntegerType()),
                         *(StructField(c, LongType()) for c in ("start", "length", "ids_crc32"))])
    end, step = END_OF_DOCUMENT.to_bytes(4, "little"), 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_bpe(word_bpe_path(path), automaton=False).encode_bytes
        for batch in batches:
            rows, made = [], []
            for row, text in enumerate(batch.column(1)):
                ids = encode(text.as_py() or "") + end
                for at in range(0, len(ids), step):
                    part = ids[at:at + step]
                    rows.append(row)
                    made.append((at // step, at // 4, len(part) // 4, zlib.crc32(part)))
            piece, start, length, crc = zip(*made) if made else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, "int64")), pa.array(piece, "int32"),
                 *(pa.array(x, "int64") for x in (start, length, crc))], names=schema.names)

    return source.mapInArrow(run, schema)


def plan_bins(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Rules (length, first, bin, per_bin, offset) that place all items of the given lengths.

    Item ``n`` of a length follows the last rule whose ``first`` is at most
    ``n``: it goes to bin ``bin + (n - first) // per_bin``, after ``offset``
    tokens and the items of its own length before it there.

    Items above a third of the capacity come first. No bin holds three of them,
    so each is matched, largest first, with the largest one that still fits.
    Smaller items then go, largest first, where the least room is left over.
    """
    left = {n: c for n, c in counts.items() if c}
    placed: dict[int, int] = defaultdict(int)
    rules: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)      # room left -> runs of bins (first, how many)
    bins = 0

    def put(length: int, first_bin: int, items: int, per_bin: int, offset: int) -> None:
        rules.append((length, placed[length], first_bin, per_bin, offset))
        placed[length] += items
        left[length] -= items

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for a in large:
        while left[a]:
            b = next((n for n in large if n <= min(a, capacity - a) and left[n] > (n == a)), None)
            many = left[a] if b is None else left[a] // 2 if a == b else min(left[a], left[b])
            if a == b:
                put(a, bins, 2 * many, 2, 0)
            else:
                put(a, bins, many, 1, 0)
                if b is not None:
                    put(b, bins, many, 1, a)
            gaps[capacity - a - (b or 0)].append((bins, many))
            bins += many
    for s in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[s]:
            room = min((g for g in gaps if g >= s and gaps[g]), default=capacity)
            per_bin = room // s
            if gaps[room]:
                first, many = gaps[room].pop()
            else:
                first, many = bins, -(-left[s] // per_bin)
                bins += many
            full = min(many, left[s] // per_bin)
            if full:
                put(s, first, full * per_bin, per_bin, capacity - room)
                gaps[room - per_bin * s].append((first, full))
            if full < many and 0 < left[s] < per_bin:
                rest = left[s]
                put(s, first + full, rest, rest, capacity - room)
                gaps[room - rest * s].append((first + full, 1))
                full += 1
            if full < many:
                gaps[room].append((first + full, many - full))
    return rules


def pack(items: DataFrame, length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """``items`` with ``sequence_id`` and ``offset``, in as few sequences as best fit finds.

    Lengths are whole numbers from 1 to ``capacity``; a null or other length is
    an error. Each task numbers its own items by length, and the tasks' counts
    give the number to start from, so no task sees all items of a length.
    """
    def number():
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)

        def run(lengths):
            ranks = []
            for n in lengths.to_pylist():
                if n is None or not 0 < n <= capacity:
                    raise ValueError(f"length {n} is not from 1 to {capacity}")
                ranks.append(int(seen[n]))
                seen[n] += 1
            return [[part] * len(ranks), ranks]
        return run

    numbered = written(append_columns(items, [length], number, [StructField("__part", LongType()),
                                                               StructField("__rank", LongType())]), "pieces")
    counts = numbered.groupBy("__part", column(length).alias("__length")).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("__length").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col("__part").alias("__from"), "__length",
                           F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    histogram = {r[0]: r[1] for r in counts.groupBy("__length").agg(F.sum("__n")).collect()}
    rules = np.array(sorted(plan_bins(histogram, capacity)), np.int64).reshape(-1, 5)

    def locate():
        keys = rules[:, 0] << 40 | rules[:, 1]

        def run(lengths, numbers):
            n, k = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in (lengths, numbers))
            rule = rules[np.searchsorted(keys, n << 40 | k, side="right") - 1]
            past = k - rule[:, 1]
            return [pa.array(rule[:, 2] + past // rule[:, 3]), pa.array(rule[:, 4] + past % rule[:, 3] * n)]
        return run

    found = numbered.join(starts, (F.col("__part") == F.col("__from")) & (column(length) == F.col("__length")))
    return append_columns(found.withColumn("__number", F.col("__start") + F.col("__rank")), [length, "__number"], locate,
                          [StructField("sequence_id", LongType()), StructField("offset", LongType())], items.columns,
                          rows_per_step=8192)


def pack_documents(df: DataFrame, id_column: str = "doc_id", text: str = "text", capacity: int = CAPACITY,
                   path: str | None = None) -> DataFrame:
    """Every piece of every document with its sequence and its place there."""
    return pack(token_pieces(df, id_column, text, capacity, path), "length", capacity)
