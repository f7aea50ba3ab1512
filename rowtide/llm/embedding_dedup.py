"""Near-duplicate vectors by p-stable hashing of their Euclidean distance.

Vectors are scaled to length one, so a cosine is a distance. Every hash table
cuts the space by rounding several random projections; vectors that agree on
all of them share a bucket, and pairs in a bucket are compared exactly.

The number of projections grows with the logarithm of the largest label, so
that unrelated vectors seldom meet however many there are. The number of tables
follows from it: a pair just at the limit shares at least one bucket with a
chance above 99.9 %.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from rowtide.llm.batches import append_columns, column
from rowtide.llm.components import connected_components
from rowtide.llm.staging import written

WIDTH = 3.0         # of a cell, in distances between vectors of length one
MISSED = 0.0005     # chance that a pair just at the limit shares no bucket
BLOCK = 1024        # vectors of a bucket that one step compares with as many others


def _same_cell(distance: float) -> float:
    """Chance that one random projection puts two vectors at this distance into the same cell."""
    r = WIDTH / distance
    return math.erf(r / math.sqrt(2)) - math.sqrt(2 / math.pi) / r * (1 - math.exp(-r * r / 2))


def table_shape(vectors: int, least: float) -> tuple[int, int]:
    """(tables, projections in each) for so many vectors of one label.

    With these projections a vector meets about one unrelated other in each table.
    """
    far, near = _same_cell(math.sqrt(2)), _same_cell(math.sqrt(max(2 - 2 * least, 1e-6)))
    projections = max(8, math.ceil(math.log(max(vectors, 1)) / -math.log(far)))
    return math.ceil(math.log(MISSED) / math.log1p(-near ** projections)), projections


@functools.lru_cache(maxsize=4)
def _directions(size: int, tables: int, projections: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random directions, offsets and odd multipliers that mix the rounded values into one number."""
    noise = np.random.default_rng(size)
    return (noise.normal(size=(size, tables * projections)), noise.uniform(0, WIDTH, tables * projections),
            noise.integers(1, 2 ** 62, (tables, projections)) * 2 + 1)


def bucket_keys(vectors: np.ndarray, tables: int, projections: int) -> np.ndarray:
    """One bucket number per table for every row."""
    directions, offsets, mix = _directions(vectors.shape[1], tables, projections)
    scaled = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cells = np.floor((scaled @ directions + offsets) / WIDTH).astype(np.int64).reshape(len(vectors), tables, projections)
    with np.errstate(over="ignore"):
        return (cells * mix).sum(axis=2)


def _with_keys(classes: DataFrame, tables: int, projections: int) -> DataFrame:
    def start():
        def run(vectors):
            keys = np.zeros((len(vectors), tables), np.int64)
            sizes = np.diff(vectors.offsets.to_numpy())
            flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            ends = np.cumsum(sizes)
            for size in set(sizes.tolist()):
                rows = np.flatnonzero(sizes == size)
                keys[rows] = bucket_keys(flat[(ends[rows] - size)[:, None] + np.arange(size)], tables, projections)
            return [pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype="i4") * tables), pa.array(keys.ravel()))]
        return run

    return append_columns(classes, ["vector"], start, [StructField("keys", ArrayType(LongType()))])


def _spread(linked: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The smallest node that each one reaches by the links of this block."""
    reached = nodes
    while True:
        new = np.minimum(reached, np.where(linked, reached, np.iinfo(np.int64).max).min(axis=1))
        if (new == reached).all():
            return reached
        reached = new


def _compare(run: pa.Table, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """(node, rows linked, smallest node reached) from one bucket, or from two blocks of a large one.

    A pair that met in an earlier table was counted there.
    """
    vectors = np.array(run["vector"].to_pylist(), np.float64)
    sizes = np.linalg.norm(vectors, axis=1)
    linked = vectors @ vectors.T / np.outer(sizes, sizes) >= least
    np.fill_diagonal(linked, False)
    first, second = run["first"][0].as_py(), run["second"][0].as_py()
    if first != second:     # pairs within either block belong to that block's own step
        block = run["block"].to_numpy()
        linked &= block[:, None] != block[None, :]
    a, b = np.nonzero(linked)
    if not len(a):
        return None
    nodes, copies, table = run["node"].to_numpy(), run["copies"].to_numpy(), run["table"][0].as_py()
    keys = np.array(run["keys"].to_pylist(), np.int64)[:, :table]
    new = np.ones(len(a), bool)
    for t in range(table):
        new &= keys[a, t] != keys[b, t]
    counts = np.bincount(a[new], copies[b[new]], len(nodes)).astype(np.int64)
    reached = _spread(linked, nodes)
    told = (counts > 0) | (reached != nodes)
    return nodes[told], counts[told], reached[told]


def _linked_nodes(members: DataFrame, least: float) -> DataFrame:
    """What ``_compare`` finds in all buckets; ``members`` is sorted so that each bucket stands together."""
    marks = ["label_key", "table", "key", "first", "second"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        found: list[tuple] = []

        def close() -> None:
            whole = pa.concat_tables(held)
            held.clear()
            if len(whole) > 1 and (made := _compare(whole, least)):
                found.append(made)

        def told() -> pa.RecordBatch:
            columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["node", "links", "reached"])

        last = None
        for batch in batches:
            part = pa.Table.from_batches([batch])
            values = np.stack([part[m].to_numpy() for m in marks], axis=1)
            starts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist(), len(part)]
            for a, b in zip(starts, starts[1:]):
                if a == b:
                    continue
                here = tuple(values[a])
                if held and here != last:
                    close()
                last = here
                held.append(part.slice(a, b - a))
            yield told()
        if held:
            close()
            yield told()

    return members.mapInArrow(run, "node long, links long, reached long")


def near_duplicate_vectors(df: DataFrame, id_column: str = "vec_id", vector: str = "embedding", label: str = "label",
                           least: float = 0.98) -> DataFrame:
    """One row per input row: id, ``n_links``, ``component_id`` and ``kept``.

    Vectors of one label (null is none) and one size are linked when their
    cosine is at least ``least``. ``n_links`` counts other rows linked directly,
    and ``component_id`` is the smallest id reachable by links. Vectors that are
    null, empty, zero or hold null or non-finite values have no links. Copies of
    one vector are compared once, with their number as weight. Buckets are found
    from bucket numbers alone; a vector travels only to buckets that it shares
    with another. A bucket larger than a block is compared by many tasks, block
    against block.
    """
    element = df.schema[vector].dataType.elementType.simpleString()
    numbers = column(vector)
    sound = column(label).isNotNull() & F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) \
        & F.exists(numbers, lambda x: x != 0)
    rows = df.select(column(id_column).alias("id"), F.when(sound, column(label)).alias("label"),
                     F.when(sound, numbers).cast(f"array<{element}>").alias("vector"))
    classes = rows.where("vector is not null").groupBy("label", "vector").agg(
        F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"))
    largest = rows.where("vector is not null").groupBy("label").count().agg(F.max("count")).first()[0]
    shape = table_shape(largest or 0, least)
    classes = written(_with_keys(classes.withColumn("node", F.monotonically_increasing_id()), *shape), "vectors")

    members = classes.select("node", F.xxhash64("label", F.size("vector")).alias("label_key"),
                             F.posexplode("keys").alias("table", "key"))
    bucket = ["label_key", "table", "key"]
    blocks = members.groupBy(*bucket).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"),
                                          F.count(F.lit(1)).alias("size")).where("size > 1").drop("size")
    shared = members.join(blocks, bucket).join(classes.select("node", "copies", "vector", "keys"), "node")
    dealt = shared.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn(
        "first", F.least("block", "other")).withColumn("second", F.greatest("block", "other"))
    place = [*bucket, "first", "second"]
    links = written(_linked_nodes(dealt.repartition(*place).sortWithinPartitions(*place), least), "vector_links")

    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = connected_components(links.select("node", "reached"))
    placed = nodes.join(classes.select("node", "first_id"), "node")
    lowest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    reached = placed.join(lowest, "component").select("node", "component_id")
    classes = classes.join(counts, "node", "left").join(reached, "node", "left").select(
        F.col("label").alias("__label"), F.col("vector").alias("__vector"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "first_id").alias("component_id"))
    found = rows.join(classes, (F.col("label") == F.col("__label")) & (F.col("vector") == F.col("__vector")), "left")
    component = F.coalesce("component_id", "id")
    return found.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        component.alias("component_id"), (F.col("id") == component).alias("kept"))
