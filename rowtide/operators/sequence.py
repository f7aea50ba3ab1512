"""Order-dependent operations that stay balanced under skew.

A plain ``Window.partitionBy(key).orderBy(pos)`` sends every row of a key to one
task. On capture data that is a problem: one hot key (a counter till order,
a topic partition) can hold a third of all rows. These helpers split each key's
positions into fixed-width buckets:

1. inside a bucket, the ordinary window runs over at most ``width`` rows,
   because positions (offsets, journal sequence numbers) are unique in a key;
2. one summary row per (key, bucket) is aggregated map-side and carried to the
   next bucket by a second, ``width`` times smaller window;
3. the carried value fills the first row of each bucket.

The result is exact. Every shuffle is keyed by (key, bucket) except the small
summary window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WIDTH = 1 << 16


def bucket_of(order: str, width: int):
    # Integer division: positions such as journal sequence numbers exceed the
    # exact range of a double. Buckets stay contiguous ranges of positions.
    return F.expr(f"`{order}` div {int(width)}")


def width_for(df: DataFrame, order: str, rows: int = DEFAULT_WIDTH) -> int:
    """The width of a range of positions that holds about ``rows`` rows, for positions with gaps between them.

    Journal positions can lie millions apart; ranges of the default width would
    then hold a row each, and the summary would be as large as the table.
    """
    low, high, n = df.agg(F.min(order), F.max(order), F.count(order)).first()
    return max(min(rows, DEFAULT_WIDTH), (high - low + 1) * rows // n) if n else DEFAULT_WIDTH


def large_groups(df: DataFrame, group: list[str], rows: int = DEFAULT_WIDTH) -> DataFrame:
    """The groups of more than ``rows`` rows, the only ones that are worth cutting into ranges."""
    return df.groupBy(*group).count().where(F.col("count") > rows).select(*group)


def cut(df: DataFrame, group: list[str], order: str, width: int, large: DataFrame, out: str) -> DataFrame:
    """Add ``out``: the range of positions that a row of a ``large`` group lies in; NULL for rows of other groups."""
    return (df.join(F.broadcast(large.withColumn("__large", F.lit(True))), group, "left")
              .withColumn(out, F.when(F.col("__large"), bucket_of(order, width))).drop("__large"))


def previous_in_group(df: DataFrame, group: list[str], order: str, values: list[str],
                      width: int = DEFAULT_WIDTH, prefix: str = "prev_", large: DataFrame | None = None) -> DataFrame:
    """Add ``prev_<order>`` and ``prev_<value>``: the row before, by ``order``, in the group.

    ``order`` must be non-NULL and unique within a group. The first row of a
    group gets NULLs. With ``large`` (see ``large_groups``) only these groups are
    cut into ranges.
    """
    return _neighbour(df, group, order, values, width, prefix, forward=False, large=large)


def next_in_group(df: DataFrame, group: list[str], order: str, values: list[str],
                  width: int = DEFAULT_WIDTH, prefix: str = "next_", large: DataFrame | None = None) -> DataFrame:
    """Add ``next_<order>`` and ``next_<value>``: the row after, by ``order``, in the group.

    With ``large`` (see ``large_groups``) only these groups are cut into ranges,
    which saves most of the work where nearly all groups are small.
    """
    return _neighbour(df, group, order, values, width, prefix, forward=True, large=large)


def _neighbour(df: DataFrame, group: list[str], order: str, values: list[str], width: int,
               prefix: str, forward: bool, large: DataFrame | None = None) -> DataFrame:
    carried = [order] + [v for v in values if v != order]
    ordering = F.col(order).desc() if forward else F.col(order).asc()
    in_bucket = Window.partitionBy(*group, "__b").orderBy(ordering)
    bucketed = df.withColumn("__b", bucket_of(order, width)) if large is None else cut(df, group, order, width, large, "__b")
    staged = bucketed
    for c in carried:
        staged = staged.withColumn(f"__lag_{c}", F.lag(F.col(c)).over(in_bucket))

    # Edge row of every (group, bucket): the last one when looking back, the
    # first one when looking forward.
    edge = F.min_by if forward else F.max_by
    summary = (bucketed.where(F.col("__b").isNotNull()).groupBy(*group, "__b")
                     .agg(edge(F.struct(*[F.col(c) for c in carried]), F.col(order)).alias("__edge")))
    across = Window.partitionBy(*group).orderBy(F.col("__b").desc() if forward else F.col("__b").asc())
    summary = summary.select(*group, "__b", F.lag("__edge").over(across).alias("__carry"))

    joined = staged.join(summary, [*group, "__b"], "left")
    first_in_bucket = F.col(f"__lag_{order}").isNull()
    out = joined
    for c in carried:
        out = out.withColumn(prefix + c, F.when(first_in_bucket, F.col(f"__carry.{c}"))
                                          .otherwise(F.col(f"__lag_{c}")))
    return out.drop("__b", "__carry", *[f"__lag_{c}" for c in carried])


def max_before(df: DataFrame, group: list[str], order: str, value: str, out: str,
               width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over all rows of the group with a lower ``order``."""
    staged = df.withColumn("__b", bucket_of(order, width))
    in_bucket = (Window.partitionBy(*group, "__b").orderBy(order)
                 .rowsBetween(Window.unboundedPreceding, -1))
    staged = staged.withColumn("__within", F.max(value).over(in_bucket))
    summary = staged.groupBy(*group, "__b").agg(F.max(value).alias("__bmax"))
    across = Window.partitionBy(*group).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*group, "__b", F.max("__bmax").over(across).alias("__carry"))
    joined = staged.join(summary, [*group, "__b"], "left")
    return (joined.withColumn(out, F.greatest(F.col("__within"), F.col("__carry")))
                  .drop("__b", "__within", "__carry"))
