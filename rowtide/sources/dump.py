"""Saved topic dumps: pretty-printed JSON objects written back to back.

Only a top-level closing brace starts a line (nested ones are indented, and
JSON strings cannot hold a raw newline), so ``"\\n}"`` separates objects. The
text source splits large files across tasks on that separator; each object is
then numbered in file order from the split it came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

OBJECT_END = "\n}"


def with_file_ordinal(df: DataFrame) -> DataFrame:
    """Number rows from 1 in file order without gathering them in one task.

    Rows are ordered by (file, split start, position within the split). Split
    sizes are counted per split, turned into start numbers over that small
    table, and joined back.
    """
    staged = df.withColumn("__file", F.col("_metadata.file_path")) \
               .withColumn("__block", F.col("_metadata.file_block_start")) \
               .withColumn("__row", F.monotonically_increasing_id())
    per_split = staged.groupBy("__file", "__block").agg(F.count("*").alias("__n"))
    starts = per_split.withColumn(
        "__start",
        F.sum("__n").over(Window.orderBy("__file", "__block")
                          .rowsBetween(Window.unboundedPreceding, -1))).fillna(0, ["__start"])
    in_split = Window.partitionBy("__file", "__block").orderBy("__row")
    return (staged.join(starts.select("__file", "__block", "__start"), ["__file", "__block"])
                  .withColumn("ordinal", F.col("__start") + F.row_number().over(in_split))
                  .drop("__file", "__block", "__row", "__start"))


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """One row per saved object: ``ordinal`` (from 1, file order) and its JSON ``text``."""
    chunks = spark.read.option("lineSep", OBJECT_END).text(path)
    body = F.regexp_replace(F.col("value"), r"^\s+", "")
    objects = chunks.where(body != "").withColumn("text", F.concat(body, F.lit("}")))
    return with_file_ordinal(objects).select("ordinal", "text")
