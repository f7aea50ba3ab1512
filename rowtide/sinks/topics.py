"""Topic sinks.

A topic folder is the file-backed stand-in for a Kafka topic: Parquet files
under ``<root>/<topic>/``. JSON topics hold ``kafka_partition, msg_key,
msg_value`` records, exactly what a Kafka producer would send; typed topics
hold the typed columns plus ``kafka_partition`` for intermediate streams that
only this library reads back. The partition is a hash of the record key, so all
records of one key share a partition and keep their order in it.

Writes append, never overwrite: a topic is an append-only log, and a path given
by the caller is never cleared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.model import TOPIC_PARTITIONS


def key_json(pairs: list[tuple[str, Column]]) -> Column:
    """A record key as JSON, e.g. ``{"ORDER_ID":42}``; NULL members are written."""
    return F.to_json(F.struct(*[c.alias(n) for n, c in pairs]), {"ignoreNullFields": "false"})


def row_json(columns: list[str], names: list[str] | None = None) -> Column:
    """The named columns as one JSON object, NULLs written as null, never omitted."""
    names = names or columns
    return F.to_json(F.struct(*[F.col(c).alias(n) for c, n in zip(columns, names)]),
                     {"ignoreNullFields": "false"})


def key_partition(topic: Column, key: Column, partitions: int = TOPIC_PARTITIONS) -> Column:
    """A stable partition in ``0..partitions-1`` that depends only on topic and key."""
    return F.pmod(F.xxhash64(topic, key), F.lit(partitions)).cast("int")


def topic_path(root: str, topic: str) -> str:
    return os.path.join(root, topic)


def write_json_topic(records: DataFrame, root: str, topic: str, key: Column, value: Column,
                     partitions: int = TOPIC_PARTITIONS, order: list[str] | None = None) -> str:
    """Append records to a JSON topic folder, keyed and partitioned by key.

    Topic partitions become ``kafka_partition=<n>`` directories written by all
    tasks in parallel (no shuffle into a handful of writers). ``order`` names
    position columns kept beside each record, so a reader restores every key's
    sequence; files are also sorted by them locally.
    """
    path = topic_path(root, topic)
    order = order or []
    out = records.select(key.alias("msg_key"), value.alias("msg_value"), *order)
    out = out.withColumn("kafka_partition", key_partition(F.lit(topic), F.col("msg_key"), partitions))
    if order:
        out = out.sortWithinPartitions("kafka_partition", *order)
    out.write.mode("append").partitionBy("kafka_partition").parquet(path)
    return path


def write_typed_topic(df: DataFrame, root: str, topic: str, key_cols: list[str],
                      partitions: int = TOPIC_PARTITIONS) -> str:
    """Append typed rows to a topic folder with a key-derived ``__partition``."""
    path = topic_path(root, topic)
    key = key_json([(c.upper(), F.col(c)) for c in key_cols])
    df.withColumn("__partition", key_partition(F.lit(topic), key, partitions)) \
      .write.mode("append").parquet(path)
    return path


def read_topic_folder(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """A typed topic folder without its partition column, or a JSON topic as written."""
    df = spark.read.parquet(topic_path(root, topic))
    return df.drop("__partition")


def publish_topics(records: DataFrame, order: list[str], root: str | None = None, brokers: str | None = None) -> None:
    """Append ``topic, record_key, value`` records of several topics, each key in ``order``.

    With ``brokers`` they go to Kafka (Spark's Kafka module is needed): a key's
    records pass through one task, which sends them in order. Else they go to
    folders under ``root``, with the order's columns beside each record.
    """
    if brokers:
        records.repartition("topic", "record_key").sortWithinPartitions("topic", "record_key", *order).select(
            "topic", F.col("record_key").alias("key"), "value").write.format("kafka").option(
            "kafka.bootstrap.servers", brokers).save()
        return
    placed = records.withColumn("partition", key_partition(F.col("topic"), F.col("record_key")))
    placed.sortWithinPartitions("topic", "partition", *order).write.mode("append").partitionBy(
        "topic", "partition").parquet(root)
