"""Replicas, MQTT publishing, keyed topics and business events."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from rowtide.plans import delivery_queries as dq
from rowtide.plans import enriched_orders as eo
from support import assert_same_rows, duck_over

CASES = [
    (dq.jdbc_insert_sink_query, dq.JDBC_INSERT_SINK_SQL),
    (dq.replicate_customers_history_query, dq.REPLICATE_CUSTOMERS_HISTORY_SQL),
    (dq.jdbc_delete_sink_query, dq.JDBC_DELETE_SINK_SQL),
    (dq.jdbc_upsert_sink_query, dq.JDBC_UPSERT_SINK_SQL),
    (dq.sink_auto_create_query, dq.SINK_AUTO_CREATE_SQL),
    (dq.sink_schema_evolution_query, dq.SINK_SCHEMA_EVOLUTION_SQL),
    (dq.replicate_customers_mirror_query, dq.REPLICATE_CUSTOMERS_MIRROR_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_medium, query, sql):
    df = query(spark, sf_medium)
    assert_same_rows(df, duck_over(sf_medium), sql, df.columns)


def test_schema_evolution_finds_order_date_and_double_amounts(spark, sf_medium):
    rows = {(r.field, r.action): r for r in dq.sink_schema_evolution_query(spark, sf_medium).collect()}
    assert set(rows) == {("ORDER_DATE", "add_column"), ("TOTAL_AMOUNT", "type_change")}
    assert rows[("ORDER_DATE", "add_column")].new_type == "string"
    assert rows[("TOTAL_AMOUNT", "type_change")].new_type == "double"
    con = duck_over(sf_medium)
    got = rows[("ORDER_DATE", "add_column")].first_offset
    want = con.execute("""SELECT min(kafka_offset) FROM topic_messages WHERE topic = 'erp.APP.ORDERS'
        AND (CASE WHEN json_valid(msg_value) THEN json_type(msg_value, '$.payload') END) = 'OBJECT'
        AND msg_value LIKE '%"field":"ORDER_DATE"%'""").fetchall()[0][0]
    assert got == want


def _payloads(con, where: str):
    return {(p, o): (k, json.loads(v)) for p, o, k, v in con.execute(f"""
        SELECT DISTINCT kafka_partition, kafka_offset, msg_key, json_extract(msg_value, '$.payload')::VARCHAR
        FROM topic_messages WHERE {where} AND msg_value IS NOT NULL
          AND (CASE WHEN json_valid(msg_value) THEN json_type(msg_value, '$.payload') END) = 'OBJECT'
    """).fetchall()}


def _exact(obj):
    return json.loads(json.dumps(obj), parse_float=Decimal) if obj is not None else None


def test_mqtt_publish_routes_every_record_once(spark, sf_medium):
    con = duck_over(sf_medium)
    rows = dq.mqtt_publish_query(spark, sf_medium).collect()
    routes = {"mqtt/customers": "erp.APP.CUSTOMERS", "mqtt/orders": "erp.APP.ORDERS",
              "mqtt/orderitems": "erp.APP.ORDER_ITEMS"}
    for target, topic in routes.items():
        want = _payloads(con, f"topic = '{topic}'")
        got = {(r.kafka_partition, r.kafka_offset): (r.msg_key, json.loads(r.payload)) for r in rows
               if r.target == target}
        assert got.keys() == want.keys()
        for k in want:
            assert got[k][0] == want[k][0]
            assert _exact(got[k][1]) == _exact(want[k][1])


def test_mqtt_publish_aggregates_matches_view(spark, sf_medium):
    rows = dq.mqtt_publish_aggregates_query(spark, sf_medium).collect()
    want = duck_over(sf_medium).execute(eo.ORDERS_AGGREGATED_SQL).fetchall()
    assert len(rows) == len(want)
    assert all(r.target == "orders/aggregates" for r in rows)
    msg = json.loads(rows[0].message)
    assert set(msg) == set(eo.ENRICHED_COLUMNS)


def test_topic_sink_values_match_latest_orders(spark, sf_medium):
    got = {r.key: json.loads(r.value) for r in dq.topic_sink_query(spark, sf_medium).collect()}
    want = duck_over(sf_medium).execute(eo.LATEST_ORDERS_SQL).fetchall()
    assert len(got) == len(want)
    for order_id, customer_id, order_date, status in want:
        assert got[order_id] == {"ORDER_ID": order_id, "CUSTOMER_ID": customer_id, "ORDER_DATE": order_date,
                                 "STATUS": status}


def test_business_events_agree_with_mirror_tables(spark, sf_medium):
    events = dq.order_business_event_query(spark, sf_medium)
    mirror = {r.order_id: r for r in dq.jdbc_upsert_sink_query(spark, sf_medium).collect()}
    rows = events.collect()
    assert {r.order_id for r in rows} == set(mirror)
    for r in rows:
        assert r.total_amount == mirror[r.order_id].total_amount
        assert [i.item_id for i in r.items] == sorted(i.item_id for i in r.items)
        if r.customer is not None:
            assert r.customer.customer_id == mirror[r.order_id].customer_id
    summary = dq.customer_order_summary_query(spark, sf_medium).collect()
    assert sum(s.orders for s in summary) == sum(1 for r in rows if mirror[r.order_id].customer_id is not None)


@pytest.mark.parametrize("query,sql", [(dq.order_business_event_query, dq.ORDER_BUSINESS_EVENT_SQL),
                                       (dq.customer_order_summary_query, dq.CUSTOMER_ORDER_SUMMARY_SQL)],
                         ids=["order_business_event", "customer_order_summary"])
def test_business_events_match_reference_sql(spark, sf_medium, query, sql):
    df = query(spark, sf_medium)
    assert_same_rows(df, duck_over(sf_medium), sql, df.columns)
