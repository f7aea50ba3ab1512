"""The command-line entry runs named queries and the maintained view."""

from __future__ import annotations

import os

from rowtide.__main__ import main, query_functions
from rowtide.plans import enriched_orders as eo
from rowtide.streaming.pipelines import EnrichedOrdersView
from support import assert_same_rows, duck_over


def test_every_plan_query_is_available():
    names = query_functions()
    assert {"orders_aggregated", "sku_sales_current", "stream_enriched_orders"} <= set(names)


def test_query_command_writes_the_result(spark, sf_small, scratch_dir):
    out = os.path.join(scratch_dir, "result")
    main(["query", "orders_aggregated", "--data", sf_small, "--out", out])
    got = spark.read.parquet(out)
    assert_same_rows(got, duck_over(sf_small), eo.ORDERS_AGGREGATED_SQL, got.columns)


def test_view_command_processes_available_topics(spark, sf_small, scratch_dir):
    topics = os.path.join(scratch_dir, "topics")
    spark.read.parquet(os.path.join(sf_small, "topic_messages.parquet")).write.parquet(topics)
    state = os.path.join(scratch_dir, "view")
    main(["view", "--topics", topics, "--state", state])
    got = EnrichedOrdersView(spark, os.path.join(state, "state")).view()
    assert_same_rows(got, duck_over(sf_small), eo.ORDERS_AGGREGATED_SQL, got.columns)
