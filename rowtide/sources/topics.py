"""Capture topics as DataFrames.

A topic frame has the Kafka source's shape: ``topic, kafka_partition,
kafka_offset, msg_key, msg_value, msg_ts``. It can come from a Kafka cluster
(``format("kafka")``, where the module is installed) or from landed Parquet;
everything downstream only sees the frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_ID = ["topic", "kafka_partition", "kafka_offset"]

TOPIC_FRAME = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("msg_ts", T.TimestampType()),
])


def read_topics(spark: SparkSession, location: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Read landed topics from the earliest offset.

    ``fmt="kafka"`` reads a live cluster (``kafka.bootstrap.servers`` and
    ``subscribe`` in ``options``) and maps its columns to the topic frame.
    """
    if fmt == "kafka":
        raw = (spark.read.format("kafka").option("startingOffsets", "earliest")
               .options(**options).load())
        return from_kafka_columns(raw)
    return spark.read.format(fmt).options(**options).load(location)


def read_topics_stream(spark: SparkSession, location: str, fmt: str = "parquet",
                       max_files_per_trigger: int | None = None, **options: str) -> DataFrame:
    """The same topics as an unbounded stream, from the earliest offset."""
    if fmt == "kafka":
        raw = (spark.readStream.format("kafka").option("startingOffsets", "earliest")
               .options(**options).load())
        return from_kafka_columns(raw)
    reader = spark.readStream.format(fmt).schema(TOPIC_FRAME).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(location)


def from_kafka_columns(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("topic"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("msg_ts"),
    )


def distinct_records(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each landed record once, keeping ``columns`` (default: all).

    Rows with the same (topic, partition, offset) are identical copies. Copies
    are rare, so map-side partial de-duplication of whole records would hash
    every value for nothing; instead records are hash-partitioned on their id
    (unique, so the shuffle is balanced whatever the key skew) and copies are
    dropped after the shuffle, where decoding then runs on every task.
    Records re-sent with new offsets are distinct and stay.
    """
    cols = columns or df.columns
    return df.select(*cols).repartition(*RECORD_ID).dropDuplicates(RECORD_ID)


def distinct_positions(rows: DataFrame, position: list[str]) -> DataFrame:
    """Decoded rows once per position; positions are unique, so the shuffle is even."""
    return rows.repartition(*position).dropDuplicates(position)


def include_topics(df: DataFrame, topics: list[str]) -> DataFrame:
    """Keep records of the listed topics, exact and case-sensitive."""
    return df.where(F.col("topic").isin(list(topics)))


def topic_records(df: DataFrame, topic: str, dedup: bool = True) -> DataFrame:
    """Records of one topic, each once; the topic filter reaches the scan.

    ``dedup=False`` keeps landed copies, for reductions that copies cannot
    change (latest value by position), saving a shuffle.
    """
    records = df.where(F.col("topic") == F.lit(topic)).select(*RECORD_ID, "msg_key", "msg_value")
    return distinct_records(records) if dedup else records
