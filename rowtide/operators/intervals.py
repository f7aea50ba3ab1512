"""Which intervals hold a point, without comparing every point with every interval.

The number line is cut into blocks of one, two, four, ... positions. An interval
is the union of a few such blocks, and a point lies in one block of each size. So
a join on equal blocks finds the intervals around a point, whatever their number,
and intervals that share a block are summed up before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZES = 61          # block sizes; positions lie below 2 ** SIZES
NO_END = (1 << SIZES) - 1


def _blocks(start: Column, end: Column) -> Column:
    """The fewest blocks that make up ``[start, end)``: two of each size at most."""
    def of_size(k: Column) -> Column:
        width = F.call_function("shiftleft", F.lit(1).cast("bigint"), k)
        low = F.call_function("shiftright", start + width - 1, k)
        high = F.call_function("shiftright", end, k)
        block = lambda odd, at: F.when((low < high) & (odd % 2 == 1), F.struct(k.alias("size"), at.alias("at")))
        return F.array(block(low, low), block(high, high - 1))

    return F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(SIZES - 1)), of_size)))


def around(points: DataFrame, intervals: DataFrame, group: str, value: str) -> DataFrame:
    """Points with ``n``, the number of intervals that hold them, and ``least``, the smallest ``value`` of these.

    ``points`` has ``group`` and ``at``, unique in its group; ``intervals`` has ``group``,
    ``start``, ``end`` (not part of it; null for none) and ``value``. Points outside
    all intervals of their group are left out.
    """
    held = intervals.select(group, value, F.explode(_blocks(F.col("start"), F.coalesce("end", F.lit(NO_END)))).alias("block"))
    held = held.groupBy(group, "block").agg(F.count(F.lit(1)).alias("n"), F.min(value).alias("least"))
    inside = F.transform(F.sequence(F.lit(0), F.lit(SIZES - 1)), lambda k: F.struct(
        k.alias("size"), F.call_function("shiftright", F.col("at"), k).alias("at")))
    found = points.select(group, "at", F.explode(inside).alias("block")).join(held, [group, "block"])
    totals = found.groupBy(group, "at").agg(F.sum("n").alias("n"), F.min("least").alias("least"))
    return points.join(totals, [group, "at"])
