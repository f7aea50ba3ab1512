"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within distance 2r share at least one 64-bit value at distance r
or less from both: their differing bits can be split in two halves. So every
different fingerprint emits all values within half the radius, and those that
meet on a value are compared.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from rowtide.llm.batches import append_columns, column
from rowtide.llm.components import connected_components
from rowtide.llm.staging import written

SEED = 42


def fingerprint(text: str, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = text.encode().lower().split()   # bytes: only A-Z change and only ASCII white space splits
    if not words:
        return 0
    if len(words) > shingle:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    else:
        shingles = [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[first:first + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(df: DataFrame, text: str = "text", name: str = "fingerprint", shingle: int = 3,
                       keep: list[str] | None = None) -> DataFrame:
    """Add the fingerprint of a text column as a signed 64-bit integer; null counts as empty."""
    def start():
        return lambda texts: [[fingerprint(t or "", shingle) for t in texts.to_pylist()]]

    return append_columns(df, [text], start, [StructField(name, LongType())], keep)


def flips(reach: int) -> list[int]:
    """Signed masks of at most ``reach`` bits, the empty one included."""
    masks = [sum(1 << b for b in bits) for n in range(reach + 1) for bits in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def linked_fingerprints(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Pairs (a, b) of different fingerprints that connect all those within ``radius`` bits.

    The fingerprints around one value are at most ``radius`` apart, so each is
    paired with the smallest of them only; that keeps them connected without
    listing every pair.
    """
    if radius % 2:
        raise ValueError("the radius must be even: both fingerprints of a pair reach half of it")
    (name,) = prints.columns
    variants = prints.select(F.col(name).alias("a"), F.explode(F.transform(
        F.array(*[F.lit(m) for m in flips(radius // 2)]), lambda m: m.bitwiseXOR(F.col(name)))).alias("value"))
    met = variants.withColumn("b", F.min("a").over(Window.partitionBy("value"))).where("a != b").select("a", "b")
    return met.distinct().where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)


def near_duplicate_components(df: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 3,
                              radius: int = 2) -> DataFrame:
    """One row per input row: id, ``fingerprint`` (hexadecimal) and ``component_id``.

    The component is the smallest id that chains of fingerprints at most
    ``radius`` bits apart can reach. Null and empty texts have fingerprint zero.
    Null ids stay out of the minimum; a component of null ids alone has a null
    component_id. Other columns play no part.
    """
    rows = written(fingerprint_column(df.select(column(id_column).alias("id"), column(text).alias("text")),
                                      keep=["id"], shingle=shingle), "fingerprints")
    classes = rows.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    nodes = connected_components(linked_fingerprints(classes.select("fingerprint"), radius))
    placed = classes.join(nodes.withColumnRenamed("node", "fingerprint"), "fingerprint")
    reached = placed.groupBy("component").agg(F.min("first_id").alias("reached"))
    linked = placed.join(reached, "component").select("fingerprint", "reached")
    # Written, so that the last join reads plain exchanges, whose hot fingerprints Spark can split.
    classes = written(classes.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("reached", "first_id").alias("component_id")), "fingerprint_groups")
    return rows.join(classes, "fingerprint").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def drop_near_duplicates(df: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 3,
                         radius: int = 2) -> DataFrame:
    """The rows of ``df`` whose id is the smallest of their component, with all their columns.

    Ids are expected to be unique here; rows that share the smallest id all stay,
    and so do rows without an id.
    """
    groups = near_duplicate_components(df, id_column, text, shingle, radius)
    gone = groups.where(column(id_column) != F.col("component_id")).select(column(id_column).alias("__id")).distinct()
    return df.join(gone, column(id_column) == F.col("__id"), "left_anti")
