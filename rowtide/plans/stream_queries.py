"""Streaming queries over the landed topics read as a stream.

Each ``*_query(spark, data_dir)`` reads ``topic_messages`` or the journal logs from
``data_dir`` through the streaming file source, runs until all available
input is processed, and returns the final result of its sink.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.model import LANDED, ORDER_ITEMS, ORDERS, SOURCE_TABLES
from rowtide.operators.flatten import decoded_records, flatten_order_items
from rowtide.plans.capture_queries import SNAPSHOT_INSTANT, _snaps
from rowtide.plans.delivery_queries import newest_records
from rowtide.session import new_run_folder
from rowtide.sinks.replica import MirrorReplica
from rowtide.sources.tables import read_table_stream
from rowtide.sources.topics import TOPIC_FRAME, read_topics_stream
from rowtide.streaming.journal import SourceTables, TransactionEvents, journal_stream
from rowtide.streaming.pipelines import CurrentOrdersView, EnrichedOrdersView, FlattenSink, KeyedTableSink, ReplicaStream, \
    change_rate_stream, latest_stream, run_foreach_batch, run_to_folder

LATEST_ORDERS_SCHEMA = "order_id bigint, customer_id bigint, order_date string, status string"
REPLICA_COLUMNS = ["kafka_offset", "order_id", "customer_id", "status", "total_amount", "order_date"]


def topic_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic records in the files of ``folder`` (those that match ``file_glob``) as a stream."""
    options = {"pathGlobFilter": file_glob} if file_glob else {}
    return read_topics_stream(spark, folder, max_files_per_trigger=max_files_per_trigger, **options)


def landed_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed table ``topic_messages`` as a stream."""
    return read_table_stream(spark, data_dir, "topic_messages", TOPIC_FRAME)


def stream_flatten(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    sink = FlattenSink(spark, os.path.join(root, "ORDER_ITEMS_STREAM"), ORDER_ITEMS.topic(), flatten_order_items)
    run_foreach_batch(stream, sink, os.path.join(root, "checkpoint")).awaitTermination()
    return sink.read()


def stream_flatten_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order item records flattened by a stream into the ORDER_ITEMS_STREAM topic folder."""
    return stream_flatten(spark, landed_topics(spark, data_dir), new_run_folder(spark, "stream_flatten"))


def stream_latest(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    sink = KeyedTableSink(spark, os.path.join(root, "ORDERS_TABLE"), "order_id", LATEST_ORDERS_SCHEMA)
    run_foreach_batch(latest_stream(stream), sink, os.path.join(root, "checkpoint"),
                      output_mode="update").awaitTermination()
    return sink.read()


def stream_latest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest values per order kept by a streaming aggregation and written per batch."""
    return stream_latest(spark, landed_topics(spark, data_dir), new_run_folder(spark, "stream_latest"))


def stream_enriched_orders(spark: SparkSession, stream: DataFrame, root: str,
                           kind: type[EnrichedOrdersView] = EnrichedOrdersView) -> EnrichedOrdersView:
    """Run (or resume) a maintained view; state and checkpoint live under ``root``."""
    view = kind(spark, os.path.join(root, "state"))
    run_foreach_batch(stream, view, os.path.join(root, "checkpoint")).awaitTermination()
    return view


def stream_enriched_orders_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched orders view maintained by a stream over the capture topics."""
    root = new_run_folder(spark, "stream_enriched_orders")
    return stream_enriched_orders(spark, landed_topics(spark, data_dir), root).view()


def stream_current_orders_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched view of the orders that exist now: deleted orders, items and customers leave it."""
    root = new_run_folder(spark, "stream_current_orders")
    return stream_enriched_orders(spark, landed_topics(spark, data_dir), root, CurrentOrdersView).view()


def stream_mirror(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """The orders mirror replica after a stream's records, written batch by batch."""
    replica = MirrorReplica(spark, os.path.join(root, "ORDMIRROR"), "order_id")
    run_foreach_batch(stream.where(F.col("topic") == ORDERS.topic()),
                      lambda batch, batch_id: replica.apply(batch_id, newest_records(batch, ORDERS)) and None,
                      os.path.join(root, "checkpoint")).awaitTermination()
    return replica.read().select(*ORDERS.column_names)


def stream_mirror_replica_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per live order, kept up to date by a stream; deletes and replayed batches are honoured."""
    return stream_mirror(spark, landed_topics(spark, data_dir), new_run_folder(spark, "stream_mirror"))


def stream_replica(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    sink = ReplicaStream(spark, os.path.join(root, "ORDSINK"), lambda b: decoded_records(b, ORDERS))
    run_foreach_batch(stream.where(F.col("topic") == ORDERS.topic()), sink,
                      os.path.join(root, "checkpoint")).awaitTermination()
    return sink.read().select(*REPLICA_COLUMNS)


def stream_replica_sink_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders replica fed by a stream, batch by batch and replay-safe."""
    return stream_replica(spark, landed_topics(spark, data_dir), new_run_folder(spark, "stream_replica"))


def stream_source_tables(spark: SparkSession, snapshots: dict[str, DataFrame], changes: DataFrame, root: str) -> SourceTables:
    """Run (or resume) live copies of the source tables; state and checkpoint live under ``root``."""
    tables = SourceTables(spark, os.path.join(root, "tables"), SNAPSHOT_INSTANT)
    tables.load(snapshots)
    run_foreach_batch(changes, tables, os.path.join(root, "checkpoint")).awaitTermination()
    return tables


def stream_source_tables_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three source tables kept live: loaded from their snapshots, then fed by the journal as a stream."""
    return stream_source_tables(spark, _snaps(spark, data_dir), journal_stream(spark, data_dir),
                                new_run_folder(spark, "source_tables")).read()


def stream_transaction_events(spark: SparkSession, changes: DataFrame, root: str) -> TransactionEvents:
    """Run (or resume) the transaction events over the journal logs; what is not complete yet waits under ``root``."""
    events = TransactionEvents(spark, os.path.join(root, "events"))
    run_foreach_batch(changes, events, os.path.join(root, "checkpoint")).awaitTermination()
    return events


def stream_transaction_events_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One event per source transaction with the rows it changed, from the journal logs read to their end."""
    events = stream_transaction_events(spark, journal_stream(spark, data_dir), new_run_folder(spark, "transaction_events"))
    events.finish()
    return events.read()


def change_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The three journal logs read as one stream of ``seq, entry_ts, source_table, op, key_id``."""
    return reduce(DataFrame.unionByName, [read_table_stream(spark, folder, LANDED[s.name][1]).select(
        "seq", "entry_ts", F.lit(s.name).alias("source_table"), "op", F.col(s.key).alias("key_id")) for s in SOURCE_TABLES])


def stream_change_rate(spark: SparkSession, changes: DataFrame, root: str, delay: str = "10 minutes") -> DataFrame:
    """Run the per-minute change counts as a stream; return the windows the watermark closed.

    Repeated journal entries are dropped while they arrive within the
    watermark delay of each other. In append mode a window is written once,
    when the watermark (highest entry time seen minus ``delay``) passes its end.
    """
    deduped = changes.withWatermark("entry_ts", delay).dropDuplicatesWithinWatermark(["seq"])
    out = os.path.join(root, "CHANGE_RATE")
    query = run_to_folder(change_rate_stream(deduped, delay, add_watermark=False), out,
                          os.path.join(root, "checkpoint"))
    query.awaitTermination()
    return spark.read.parquet(out)


def stream_change_rate_per_minute_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute change counts from the journal logs read as a stream."""
    return stream_change_rate(spark, change_stream(spark, data_dir), new_run_folder(spark, "stream_change_rate"))


# Windows a single micro-batch closes: every distinct entry counted (nothing is
# late within one batch), windows ending at or before the final watermark.
STREAM_CHANGE_RATE_CLOSED_WINDOWS_SQL = """
WITH ch AS (SELECT DISTINCT seq, entry_ts, source_table, op FROM (
    SELECT seq, entry_ts, 'CUSTOMERS' AS source_table, op FROM customer_changes
    UNION ALL SELECT seq, entry_ts, 'ORDERS', op FROM order_changes
    UNION ALL SELECT seq, entry_ts, 'ORDER_ITEMS', op FROM order_item_changes)),
wm AS (SELECT max(entry_ts) - INTERVAL 10 MINUTE AS w FROM ch)
SELECT time_bucket(INTERVAL 1 MINUTE, entry_ts) AS window_start, source_table, op, count(*) AS changes
FROM ch GROUP BY 1, 2, 3
HAVING time_bucket(INTERVAL 1 MINUTE, entry_ts) + INTERVAL 1 MINUTE <= (SELECT w FROM wm)
"""
