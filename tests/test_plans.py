"""Physical plans of the main queries keep the properties that matter at scale."""

from __future__ import annotations

import itertools
import os

import pytest

from rowtide.model import ORDERS
from rowtide.operators.flatten import decoded_records, flatten_topics
from rowtide.operators.record_schema import record_schemas, schema_fields
from rowtide.plans import capture_queries as cq
from rowtide.plans import delivery_queries as dq
from rowtide.plans import enriched_orders as eo
from rowtide.plans import journal_queries as jq
from rowtide.plans import topic_queries as tq
from rowtide.plans.topic_audit_queries import topic_change_log

_names = itertools.count()

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def plan_of(spark, df) -> str:
    name = f"plan_check_{next(_names)}"
    df.createOrReplaceTempView(name)
    return spark.sql(f"EXPLAIN FORMATTED SELECT * FROM {name}").collect()[0][0]


QUERIES = [
    ("orders_aggregated_view", lambda s, d: eo.orders_aggregated_view(s.read.parquet(f"{d}/topic_messages.parquet"))),
    ("join_order_items", eo.join_order_items_query),
    ("decode_rejects", tq.decode_rejects_query),
    ("dedup_deliveries", tq.dedup_deliveries_query),
    ("late_records", tq.late_records_query),
    ("top_changed_keys", tq.top_changed_keys_query),
    ("snapshot_then_changes", cq.snapshot_then_changes_query),
    ("current_state", cq.current_state_query),
    ("customer_history_scd2", cq.customer_history_scd2_query),
    ("order_business_event", dq.order_business_event_query),
    ("change_rate_per_minute", jq.change_rate_per_minute_query),
]


@pytest.mark.parametrize("name,query", QUERIES, ids=[q[0] for q in QUERIES])
def test_no_cartesian_joins_or_python_in_plan(spark, sf_small, name, query):
    plan = plan_of(spark, query(spark, sf_small))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plan contains {op}"


def test_topic_filter_and_columns_reach_the_scan(spark, sf_small):
    plan = plan_of(spark, eo.flat_streams(spark.read.parquet(f"{sf_small}/topic_messages.parquet"))["items"])
    assert "PushedFilters: [In(topic" in plan or "PushedFilters: [IsNotNull(topic), In(topic" in plan
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scans and all("msg_ts" not in line for line in scans)


def test_each_topic_record_is_parsed_once(spark, sf_small):
    """Conditions on decoded fields do not parse the record again."""
    topics = spark.read.parquet(f"{sf_small}/topic_messages.parquet")
    for rows in (flatten_topics(topics, eo.stream_specs()), decoded_records(topics, ORDERS, distinct=True).drop("key")):
        assert plan_of(spark, rows).count("parseJson(msg_value") == 1


def test_record_schemas_are_compared_as_written(spark, sf_small):
    """Each record is parsed once and its schema is not written anew; records are neither sorted nor shuffled."""
    topics = spark.read.parquet(f"{sf_small}/topic_messages.parquet")
    plan = schema_fields(record_schemas(topics))._jdf.queryExecution().executedPlan().toString()
    per_record = plan[plan.rindex("Exchange"):]
    assert per_record.count("parseJson(msg_value") == 1
    assert "HashAggregate" in per_record and "Sort" not in per_record and "StructsToJson" not in per_record


def test_top_k_is_limited_before_the_shuffle(spark, sf_small):
    plan = plan_of(spark, tq.top_changed_keys_query(spark, sf_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_latest_state_is_partially_aggregated(spark, sf_small):
    plan = plan_of(spark, eo.keyed_table(eo.flat_streams(spark.read.parquet(f"{sf_small}/topic_messages.parquet"))
                                         ["orders"], "orders"))
    assert "partial_max_by" in plan


def test_journal_position_filter_reaches_the_scan(spark, sf_small):
    plan = plan_of(spark, cq.snapshot_then_changes_query(spark, sf_small))
    assert "GreaterThanOrEqual(seq," in plan


def test_raw_records_are_decoded_before_any_shuffle(spark, sf_small):
    topics = spark.read.parquet(os.path.join(sf_small, "topic_messages.parquet"))
    for distinct in (True, False):
        for flat in eo.flat_streams(topics, distinct=distinct).values():
            plan = flat._jdf.queryExecution().executedPlan().toString()
            assert ("Exchange" in plan) == distinct
            for shuffled in plan.split("Exchange")[:-1]:
                assert "msg_value" not in shuffled      # printed above the scan: what reads the shuffle


DECODERS = [lambda t: tq.decode_rejects(t), lambda t: tq.decimal_precise(t), lambda t: tq.schemaless_json(t),
            lambda t: dq.mqtt_messages(t), lambda t: dq.sink_auto_create(t), lambda t: dq.order_business_event(t),
            lambda t: tq.distinct_positions(tq.classify_records(t, tq.ENVELOPE_ORDER_FIELDS), tq.RECORD_ID)]


@pytest.mark.parametrize("decoder", DECODERS, ids=["rejects", "decimals", "schemaless", "mqtt", "auto_create", "business_event", "envelope"])
def test_no_shuffle_holds_a_raw_record(spark, sf_small, decoder):
    df = decoder(spark.read.parquet(os.path.join(sf_small, "topic_messages.parquet")))
    shuffled = list(exchanged(df._jdf.queryExecution().executedPlan().initialPlan()))
    assert shuffled and not [columns for columns in shuffled if "msg_value" in columns]


def test_change_log_carries_only_large_keys_from_range_to_range(spark, sf_small):
    """Other keys are not cut, so their rows are neither summed up nor shuffled for it."""
    plan = topic_change_log(spark.read.parquet(f"{sf_small}/topic_messages.parquet"), ORDERS)._jdf.queryExecution().executedPlan().toString()
    summary = plan[plan.rindex("max_by"):]
    assert "__large" in summary


def exchanged(node):
    """The columns that each exchange below a plan node moves."""
    if "Exchange" in node.nodeName():
        yield node.output().mkString(",")
    for i in range(node.children().size()):
        yield from exchanged(node.children().apply(i))
