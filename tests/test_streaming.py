"""Streamed results equal batch results, whatever the micro-batch split."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rowtide.plans import delivery_queries as dq
from rowtide.plans import enriched_orders as eo
from rowtide.plans import stream_queries as sq
from rowtide.streaming.state import BatchState
from support import assert_same_rows, duck_over, rows_of_spark


def split_topic(spark, data_dir, out_dir, parts):
    """Land the topic as ``parts`` files cut by offset, with copies spread over files."""
    topics = spark.read.parquet(os.path.join(data_dir, "topic_messages.parquet"))
    bucket = F.pmod(F.col("kafka_offset"), F.lit(parts))
    for i in range(parts):
        topics.where(bucket == i).coalesce(1).write.parquet(os.path.join(out_dir, f"p{i}"))
        f = [x for x in os.listdir(os.path.join(out_dir, f"p{i}")) if x.endswith(".parquet")][0]
        os.rename(os.path.join(out_dir, f"p{i}", f), os.path.join(out_dir, f"topic-{i}.parquet"))
    return out_dir


@pytest.fixture(scope="module")
def split_source(spark, sf_small, tmp_path_factory):
    return split_topic(spark, sf_small, str(tmp_path_factory.mktemp("split")), 4)


def test_stream_flatten_matches_batch(spark, sf_small, split_source, scratch_dir):
    got = sq.stream_flatten(spark, sq.topic_stream(spark, split_source, "topic-*.parquet", 1), scratch_dir)
    assert_same_rows(got, duck_over(sf_small), eo.FLAT_ORDER_ITEMS_SQL, got.columns)


def test_seen_records_are_kept_as_intervals(spark, sf_small, split_source, scratch_dir):
    """Every record of the topic is delivered, so one interval is left for each partition."""
    sq.stream_flatten(spark, sq.topic_stream(spark, split_source, "topic-*.parquet", 1), scratch_dir)
    state = BatchState(spark, os.path.join(scratch_dir, "ORDER_ITEMS_STREAM"))
    seen = {(r["kafka_partition"], r["low"], r["high"]) for r in spark.read.parquet(state.last()["tables"]["seen"]).collect()}
    offsets = duck_over(sf_small).execute("""SELECT kafka_partition, min(kafka_offset), max(kafka_offset), count(DISTINCT kafka_offset)
        FROM topic_messages WHERE topic = 'erp.APP.ORDER_ITEMS' GROUP BY 1""").fetchall()
    assert all(n == high - low + 1 for _, low, high, n in offsets)
    assert seen == {(p, low, high) for p, low, high, _ in offsets}


def test_stream_latest_matches_batch(spark, sf_small, split_source, scratch_dir):
    got = sq.stream_latest(spark, sq.topic_stream(spark, split_source, "topic-*.parquet", 1), scratch_dir)
    assert_same_rows(got, duck_over(sf_small), eo.LATEST_ORDERS_SQL, got.columns)


def test_stream_enriched_orders_matches_batch(spark, sf_small, split_source, scratch_dir):
    view = sq.stream_enriched_orders(spark, sq.topic_stream(spark, split_source, "topic-*.parquet", 1),
                                     scratch_dir)
    got = view.view()
    assert_same_rows(got, duck_over(sf_small), eo.ORDERS_AGGREGATED_SQL, got.columns)
    # The emitted changes, compacted to the last record per key, are the view.
    emitted = view.emitted()
    last = (emitted.groupBy("order_id", "item_id")
                   .agg(F.max_by(F.struct("tombstone", "value"), "batch_id").alias("r"))
                   .where(~F.col("r.tombstone")))
    assert last.count() == got.count()


def test_stream_replica_matches_batch(spark, sf_small, split_source, scratch_dir):
    got = sq.stream_replica(spark, sq.topic_stream(spark, split_source, "topic-*.parquet", 1), scratch_dir)
    assert_same_rows(got, duck_over(sf_small), dq.JDBC_INSERT_SINK_SQL, got.columns)


def test_single_file_queries(spark, sf_small):
    got = sq.stream_enriched_orders_query(spark, sf_small)
    assert rows_of_spark(got) == rows_of_spark(eo.orders_aggregated_view(
        spark.read.parquet(os.path.join(sf_small, "topic_messages.parquet"))))


def test_stream_change_rate_emits_closed_windows(spark, sf_small):
    got = sq.stream_change_rate_per_minute_query(spark, sf_small)
    assert_same_rows(got, duck_over(sf_small), sq.STREAM_CHANGE_RATE_CLOSED_WINDOWS_SQL, ["window_start", "source_table", "op", "changes"])


def test_streams_read_tables_stored_as_folders(spark, sf_small, tmp_path):
    """A landed table may be a folder of files as well as one file."""
    for name in ("topic_messages", "customer_changes", "order_changes", "order_item_changes"):
        spark.read.parquet(os.path.join(sf_small, f"{name}.parquet")).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    con = duck_over(sf_small)
    for query, sql in ((sq.stream_flatten_query, eo.FLAT_ORDER_ITEMS_SQL), (sq.stream_latest_query, eo.LATEST_ORDERS_SQL),
                       (sq.stream_mirror_replica_query, dq.JDBC_UPSERT_SINK_SQL),
                       (sq.stream_change_rate_per_minute_query, sq.STREAM_CHANGE_RATE_CLOSED_WINDOWS_SQL)):
        got = query(spark, str(tmp_path))
        assert_same_rows(got, con, sql, got.columns)
