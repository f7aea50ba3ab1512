"""Dense row numbers in a sort order without a single-task window.

``row_number()`` over an unpartitioned window (or over a few huge groups, such
as three topic partitions) pulls everything into one task. Here the sort key is
cut into buckets of fixed width; rows are numbered inside their (group, bucket)
by an ordinary window, bucket sizes are counted and turned into start numbers
over that small table, and each row adds its bucket's start.

Buckets come from the values, not from task ids, so the numbering is the same on
every retry. The sort key must be unique within a group for the numbering to
be deterministic; a bucket then holds ``width`` rows at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.operators.sequence import DEFAULT_WIDTH, bucket_of


def number_rows(df: DataFrame, order: str, group: list[str] | None = None, out: str = "row_num",
                start: int = 1, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out``: the position of each row by the whole number ``order`` within ``group``, from ``start``."""
    group = group or []
    staged = df.withColumn("__bucket", bucket_of(order, width))
    counts = staged.groupBy(*group, "__bucket").agg(F.count("*").alias("__n"))
    earlier = (Window.partitionBy(*group) if group else Window).orderBy("__bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(*group, "__bucket",
                          F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__base"))
    inside = Window.partitionBy(*group, "__bucket").orderBy(order)
    return (staged.withColumn("__in", F.row_number().over(inside))
                  .join(bases, [*group, "__bucket"])
                  .withColumn(out, F.col("__base") + F.col("__in") + F.lit(start - 1))
                  .drop("__bucket", "__in", "__base"))
