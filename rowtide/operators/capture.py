"""Change events from snapshots and journal logs, and their shaping for topics.

A landed change log has ``seq, tx_id, op, entry_ts, <key>, before, after`` with
``before``/``after`` structs of the table's columns. ``seq`` is the journal
position: unique per entry, so rows equal in ``seq`` are copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.text import sanitize_names
from rowtide.model import TableSpec
from rowtide.sinks.topics import key_json, key_partition


def snapshot_events(snapshot: DataFrame, spec: TableSpec) -> DataFrame:
    """Every snapshot row as a read event: ``source_table, key_id, op='r', after``."""
    cols = [c for c in spec.column_names if c in snapshot.columns]
    return snapshot.select(F.lit(spec.name).alias("source_table"), F.col(spec.key).alias("key_id"),
                           F.lit("r").alias("op"), F.struct(*cols).alias("after"))


def after_snapshot(changes: DataFrame, position: int | None) -> DataFrame:
    """Entries past the snapshot position; the snapshot already reflects the rest."""
    if position is None:
        return changes.where(F.lit(False))
    return changes.where(F.col("seq") >= F.lit(position))


def unwrap_new_state(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Inserts and updates replaced by their new row image plus ``__seq``."""
    return (changes.where(F.col("op").isin("c", "u"))
                   .select(*[F.col(f"after.{c}").alias(c) for c in spec.column_names],
                           F.col("seq").alias("__seq")))


def rewrite_deletes(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Every change as a row image; a delete becomes its old row with ``__deleted`` true."""
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    return changes.select(*[image[c].alias(c) for c in spec.column_names],
                          (F.col("op") == "d").alias("__deleted"), F.col("seq").alias("__seq"))


def with_tombstones(changes: DataFrame, spec: TableSpec, keep: bool = True) -> DataFrame:
    """Rewritten deletes followed by a tombstone for the key.

    Columns are the row image (the after image, or the before image of a
    delete) with ``__deleted``; a tombstone repeats the delete's key and has
    every other image column NULL. ``order_key`` is ``2*seq`` for the change
    and ``2*seq+1`` for its tombstone, so a tombstone sorts directly after its
    delete. ``__key`` is the log's key column, the record key of the change.
    """
    copies = F.when(F.col("op") == "d", F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))) \
        if keep else F.array(F.lit(0))
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    exploded = changes.select("*", image.alias("__img"), F.explode(copies).alias("__copy"))
    tomb = F.col("__copy") == 1
    cols = [F.col(f"__img.{c}").alias(c) if c == spec.key else F.when(~tomb, F.col(f"__img.{c}")).alias(c)
            for c in spec.column_names]
    return exploded.select(*cols,
                           F.when(~tomb, F.col("op") == "d").alias("__deleted"),
                           tomb.alias("tombstone"),
                           (F.col("seq") * 2 + F.col("__copy")).alias("order_key"),
                           F.col(spec.key).alias("__key"))


def route(table: str, prefix: str = "erp", schema: str = "APP") -> Column:
    """The destination topic ``prefix.schema.TABLE``."""
    return F.concat_ws(".", F.lit(prefix), F.lit(schema), F.lit(table.upper()))


def record_key(spec: TableSpec, key: Column | None = None) -> Column:
    """The JSON record key, e.g. ``{"ORDER_ID":42}``."""
    return key_json([(spec.key.upper(), key if key is not None else F.col(spec.key))])


def keyed(df: DataFrame, spec: TableSpec, topic: Column, partitions: int) -> DataFrame:
    """Add ``record_key`` and a ``partition`` that depends only on topic and key."""
    rk = record_key(spec)
    return df.withColumn("record_key", rk).withColumn("partition", key_partition(topic, rk, partitions))


def image_json(image: Column, spec: TableSpec, upper: bool = True) -> Column:
    """A row image as a JSON object with every column present, NULLs written."""
    return F.to_json(F.struct(*[image[c].alias(c.upper() if upper else c) for c in spec.column_names]),
                     {"ignoreNullFields": "false"})


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to a safe identifier; fails before any job if two names collide."""
    return df.toDF(*sanitize_names(df.columns))
