"""Exact duplicates of texts, found by combining copies in three steps.

Texts whose hash occurs once have no copy and are left where they are. Of the
others, every task first reduces its own copies of a text to one row. The
survivors meet in salted groups, so that a text that fills a third of the table
is merged by many tasks, and the winners of the salts meet in one last small
group. Every step, also the one that tells each copy its winner, compares the
whole normalised text beside its hash, so texts never count as equal by a hash
alone.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.batches import column
from rowtide.llm.staging import written

SALTS = 16
WHITE_SPACE = " \t\n\x0b\f\r"
ID_RANGE = Decimal(10 ** 20)        # above any difference of two 64-bit ids
ABOVE_IDS = Decimal(2 ** 63)


def without_spaces(text: Column) -> Column:
    """The text that two equal documents share; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _priority(length: Column, row_id: Column) -> Column:
    """One number that is largest for the longest text, then the smallest id; a null id comes last.

    A number of fixed width lets Spark aggregate by hashing, in place.
    """
    place = F.coalesce(F.lit(ABOVE_IDS) - row_id.cast("decimal(19,0)"), F.lit(Decimal(0)))
    return (length.cast("decimal(10,0)") * F.lit(ID_RANGE) + place).cast("decimal(38,0)")


def _combined(rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split rows with a ``body`` and its priority ``own``: those without a copy, the others, and a winner for each text of these.

    The others carry a ``line`` number of their own. Numbers and winners are
    written, so that work repeated after a loss cannot choose another of two
    rows that are alike.
    """
    keyed = rows.withColumn("key", F.xxhash64("body"))
    repeated = written(keyed.groupBy("key").count().where("count > 1").select("key"), "repeated_texts")
    copies = written(keyed.join(repeated, "key", "left_semi").withColumn("line", F.monotonically_increasing_id()), "copies")
    salted = copies.groupBy("key", (F.spark_partition_id() % SALTS).alias("salt"), "body").agg(
        F.max("own").alias("best"), F.max_by("line", "own").alias("line"), F.count(F.lit(1)).alias("n"))
    winners = salted.groupBy("key", "body").agg(
        F.max("best").alias("best"), F.max_by("line", "best").alias("stays"), F.sum("n").alias("group_size"))
    return keyed.join(repeated, "key", "left_anti"), copies, written(winners, "winners")


def exact_groups(df: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical without ASCII white space. Of equal
    texts the longest original stays, then the one with the smallest id (ids are
    64-bit integers; a null id comes last). Of rows that repeat both id and text
    one stays. An empty table gives an empty result; other columns play no part.
    """
    rows = df.select(column(id_column).alias("row_id"), without_spaces(column(text)).alias("body"),
                     _priority(F.char_length(F.coalesce(column(text), F.lit(""))), column(id_column)).alias("own"))
    alone, copies, winners = _combined(rows)
    place = F.col("best") % F.lit(ID_RANGE)
    winners = winners.select("key", "body", "stays", "group_size", F.sha2("body", 256).alias("text_sha256"),
                             F.when(place > 0, F.lit(ABOVE_IDS) - place).cast("long").alias("keep_id"))
    grouped = copies.join(winners, ["key", "body"]).select(
        F.col("row_id").alias(id_column), "keep_id", "group_size", (F.col("line") == F.col("stays")).alias("kept"), "text_sha256")
    return alone.select(F.col("row_id").alias(id_column), F.col("row_id").cast("long").alias("keep_id"),
                        F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"),
                        F.sha2("body", 256).alias("text_sha256")).unionByName(grouped)


def drop_exact_duplicates(df: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``df`` that stay, one for each different text, with all their columns, whatever these are called."""
    rows = df.select(F.struct(*[column(c) for c in df.columns]).alias("row"), without_spaces(column(text)).alias("body"),
                     _priority(F.char_length(F.coalesce(column(text), F.lit(""))), column(id_column)).alias("own"))
    alone, copies, winners = _combined(rows)
    stay = copies.join(winners.select(F.col("stays").alias("line")), "line", "left_semi")
    return alone.select("row").unionByName(stay.select("row")).select("row.*")
