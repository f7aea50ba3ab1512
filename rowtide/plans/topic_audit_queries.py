"""Checks of the capture topics against the source tables: what is wrong there, and how late it came."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.functions.envelope import encode_records, record_key as record_key_value
from rowtide.functions.times import utc_day
from rowtide.model import SOURCE_TABLES, TableSpec
from rowtide.operators.capture import after_snapshot, image_json, record_key
from rowtide.operators.flatten import decoded_records
from rowtide.operators.sequence import large_groups, previous_in_group
from rowtide.plans.capture_queries import _logs, _snaps, apply_changes, resync_diff, shared_position
from rowtide.plans.delivery_queries import current_rows
from rowtide.session import new_run_folder, staged
from rowtide.sinks.topics import publish_topics
from rowtide.sources.tables import table_path
from rowtide.sources.topics import read_topics
from rowtide.streaming.journal import row_text

PROBLEMS = {"c": "missing", "d": "extra", "u": "stale"}


def table_repair(source: DataFrame, topics: DataFrame, spec: TableSpec) -> DataFrame:
    """Keys whose newest topic record disagrees with the source, with the record that corrects it.

    ``record_key`` and ``value`` are written as the capture job writes them; a key
    that the source lacks gets a tombstone.
    """
    # The comparison reads both sides for their checksums and again for their rows; neither is worked out twice.
    differing = resync_diff(staged(current_rows(topics, spec), "consumer_state"), staged(source, "source_state"), spec)
    problem = F.create_map(*[F.lit(x) for pair in PROBLEMS.items() for x in pair])[F.col("op")]
    live = F.col("op") != "d"
    return differing.select(
        F.lit(spec.topic()).alias("topic"), F.col(spec.key).alias("key_id"), problem.alias("problem"),
        F.when(live, image_json(F.struct(*spec.column_names), spec)).alias("payload"), record_key(spec).alias("record_key"),
        F.when(live, encode_records(differing, spec, spec.topic(), deleted=F.lit(False))).alias("value"))


def topic_repair(snapshots: dict[str, DataFrame], logs: dict[str, DataFrame], topics: DataFrame) -> DataFrame:
    """The corrections of all three capture topics."""
    position = shared_position(logs)
    return reduce(DataFrame.unionByName, [table_repair(
        apply_changes(snapshots[s.name], logs[s.name], s, position), topics, s) for s in SOURCE_TABLES])


def topic_repair_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the capture topics have wrong; the correcting records are written as topic records."""
    path = os.path.join(new_run_folder(spark, "topic_repair"), "topics")
    found = topic_repair(_snaps(spark, data_dir), _logs(spark, data_dir),
                         read_topics(spark, table_path(data_dir, "topic_messages")))
    publish_topics(found, ["key_id"], path)
    return spark.read.schema(found.schema).parquet(path).select("topic", "key_id", "problem", "payload")


def _arrivals(snapshot: DataFrame, changes: DataFrame, topics: DataFrame, spec: TableSpec, position: int | None) -> DataFrame:
    """Every different new row image of a key, the day it was made, and its delay until the topic had it."""
    made = after_snapshot(changes, position).where("op in ('c', 'u') and after is not null").select(
        F.col(spec.key).alias("key"), F.struct(*[F.col(f"after.{c}").alias(c) for c in spec.column_names]).alias("image"),
        "seq", "entry_ts").groupBy("key", "image").agg(F.min_by("entry_ts", "seq").alias("entry_ts"))
    known = snapshot.select(F.col(spec.key).alias("key"), F.struct(*[
        (F.col(c) if c in snapshot.columns else F.lit(None)).cast(t).alias(c) for c, t in spec.columns]).alias("image"))
    records = decoded_records(topics, spec, distinct=True, keep=("msg_ts",)).where("not tombstone and not deleted")
    position_of = F.struct("kafka_partition", "kafka_offset")
    sent = records.select("key", F.struct(*spec.column_names).alias("image"), position_of.alias("at"), "msg_ts").groupBy(
        "key", "image").agg(F.min_by("msg_ts", "at").alias("msg_ts"))
    return made.join(known, ["key", "image"], "left_anti").join(sent, ["key", "image"], "left").select(
        F.lit(spec.name).alias("source_table"), utc_day(F.col("entry_ts")).alias("day"),
        (F.unix_micros("msg_ts") - F.unix_micros("entry_ts")).alias("delay"))


def capture_delay(snapshots: dict[str, DataFrame], logs: dict[str, DataFrame], topics: DataFrame) -> DataFrame:
    """Changes per table and day, those that never arrived readable, and exact delay quantiles.

    Quantiles come from counts per delay. Their running sum is made within each
    second of delay and over the seconds, so no task sorts a whole day.
    """
    position = shared_position(logs)
    rows = reduce(DataFrame.unionByName, [_arrivals(snapshots[s.name], logs[s.name], topics, s, position)
                                          for s in SOURCE_TABLES])
    group = ["source_table", "day"]
    counts = rows.groupBy(*group, "delay").agg(F.count("*").alias("n")).withColumn("second", F.floor(F.col("delay") / 1_000_000))
    totals = counts.groupBy(*group).agg(F.sum("n").alias("changes"), F.sum(
        F.when(F.col("delay").isNull(), F.col("n")).otherwise(0)).alias("unread"))
    before = Window.partitionBy(*group).orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    arrived = counts.where("delay is not null")
    seconds = arrived.groupBy(*group, "second").agg(F.sum("n").alias("__n")).select(
        *group, "second", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"),
        F.sum("__n").over(Window.partitionBy(*group)).alias("__all"))
    within = Window.partitionBy(*group, "second").orderBy("delay").rowsBetween(Window.unboundedPreceding, 0)
    ranked = arrived.withColumn("__rank", F.sum("n").over(within)).join(seconds, [*group, "second"])

    def quantile(percent: int):
        reached = (F.col("__rank") + F.col("__before")) * 100 >= F.col("__all") * percent
        return F.min(F.when(reached, F.col("delay"))) / 1000.0

    quantiles = ranked.groupBy(*group).agg(quantile(50).alias("median_ms"), quantile(99).alias("p99_ms"))
    return totals.join(quantiles, group, "left").select(*group, "changes", "unread", "median_ms", "p99_ms")


def capture_delay_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long changes take from the journal to their topic, per table and day."""
    return capture_delay(_snaps(spark, data_dir), _logs(spark, data_dir),
                         read_topics(spark, table_path(data_dir, "topic_messages")))


def topic_change_log(topics: DataFrame, spec: TableSpec) -> DataFrame:
    """The changes behind one topic's records: operation, old row and new row.

    A record tells only its key's new state, so the state before is that of the
    key's previous record. Records that leave the state as it was are no changes.
    """
    records = decoded_records(topics, spec)
    gone = F.col("tombstone") | F.coalesce(F.col("deleted"), F.lit(False))
    states = records.select(F.lit(spec.topic()).alias("topic"), F.col("key").alias("key_id"), "kafka_offset",
                            F.when(~gone, row_text(spec, F.col)).alias("after"))
    keys = topics.where(F.col("topic") == spec.topic()).select("topic", record_key_value(spec.key.upper()).alias("key_id"))
    chained = previous_in_group(states, ["topic", "key_id"], "kafka_offset", ["after"],
                                large=large_groups(keys, ["topic", "key_id"]))
    before, after = F.col("prev_after"), F.col("after")
    op = F.when(before.isNull() & after.isNotNull(), "c").when(before.isNotNull() & after.isNull(), "d").when(before != after, "u")
    return chained.withColumn("op", op).where("op is not null").select(
        "topic", "key_id", "kafka_offset", "op", before.alias("before"), "after")


def topic_change_log_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """A change log with operations and old rows, recovered from the capture topics."""
    topics = read_topics(spark, table_path(data_dir, "topic_messages"))
    return reduce(DataFrame.unionByName, [topic_change_log(topics, spec) for spec in SOURCE_TABLES])
