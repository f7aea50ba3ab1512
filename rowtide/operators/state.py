"""Reduce change streams to keyed state.

Two reductions with different meanings:

* ``latest_by_offset`` works column by column and skips NULLs, like a streaming
  ``LATEST_BY_OFFSET`` table: a result may mix values from different records and
  a key is never removed.
* ``current_state`` keeps the newest whole row per key, NULLs included, and
  removes keys whose newest event is a delete.

Both are ``groupBy(key).agg(max_by(...))``: the aggregate is computed partially
on the map side before the shuffle, so a hot key that carries a large share of
all records collapses to one row per map task instead of landing whole in one
reducer. Recency is always a position (offset or journal sequence), never a
wall-clock time, ``last()`` or ``dropDuplicates``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _position(order: list[str]) -> Column:
    return F.col(order[0]) if len(order) == 1 else F.struct(*[F.col(c) for c in order])


def latest_by_offset(df: DataFrame, key: str, columns: list[str],
                     order: tuple[str, ...] = ("kafka_partition", "kafka_offset")) -> DataFrame:
    """Per key, each column's value from the highest-position row where it is not NULL.

    Rows with a NULL key are dropped. Re-delivered copies of a record do not
    change the result.
    """
    pos = _position(list(order))
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), pos)).alias(c) for c in columns]
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def current_state(df: DataFrame, key: str, columns: list[str], order: str = "seq",
                  deleted: Column | None = None, keep_position: str | None = None) -> DataFrame:
    """Newest whole row per key by ``order``; keys whose newest row is deleted are removed.

    ``deleted`` is a boolean expression over the input rows. The delete filter is
    applied after the reduction, otherwise an older row would come back.
    """
    flag = F.coalesce(deleted, F.lit(False)) if deleted is not None else F.lit(False)
    fields = [F.col(c).alias(c) for c in columns if c != key] + [flag.alias("__del"),
                                                                F.col(order).alias("__pos")]
    newest = (df.where(F.col(key).isNotNull())
                .groupBy(key)
                .agg(F.max_by(F.struct(*fields), F.col(order)).alias("__row")))
    out = newest.where(~F.col("__row.__del"))
    cols = [F.col(key)] + [F.col(f"__row.{c}").alias(c) for c in columns if c != key]
    if keep_position:
        cols.append(F.col("__row.__pos").alias(keep_position))
    return out.select(*cols)


def first_position_at_or_after(changes: DataFrame, instant: datetime | str, strict: bool = False,
                               position: str = "seq", time: str = "entry_ts") -> int | None:
    """The lowest position whose entry time is at (or strictly after) an instant.

    Journal time and position can disagree (clock skew), so an instant is turned
    into a position once and every later decision compares positions. This is a
    single-value aggregate, pruned to two columns at the scan. Give instants
    with an explicit zone (``...Z``) so the session time zone does not move them.
    """
    ts = F.lit(instant).cast("timestamp")
    cond = F.col(time) > ts if strict else F.col(time) >= ts
    return changes.where(cond).agg(F.min(position)).first()[0]


def dedup_log(changes: DataFrame, position: str = "seq") -> DataFrame:
    """Each journal entry once: rows equal in position are copies.

    Copies are rare, so entries are hash-partitioned on their (unique)
    position and copies dropped after the shuffle, instead of sorting every
    entry map-side for a partial de-duplication that removes almost nothing.
    """
    return changes.repartition(position).dropDuplicates([position])
