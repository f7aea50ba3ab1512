"""Invoices, the sales ledger, derived topics, capture restarts and checks of the topics."""

from __future__ import annotations

import base64
import json
import math
import os
from collections import defaultdict
from datetime import timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rowtide.model import LANDED, SOURCE_TABLES
from rowtide.plans import billing_queries as bq
from rowtide.plans import delivery_queries as dq
from rowtide.plans import enriched_orders as eo
from rowtide.plans import stream_queries as sq
from rowtide.plans import topic_audit_queries as aq
from rowtide.plans.capture_queries import _logs, _snaps, capture_run, captured_topics
from rowtide.sinks import mqtt
from rowtide.streaming.pipelines import CurrentOrdersView
from support import assert_same_rows, duck_over, rows_of_spark

CASES = [
    (bq.shipping_invoices_query, bq.SHIPPING_INVOICES_SQL),
    (bq.sku_sales_ledger_query, bq.SKU_SALES_LEDGER_SQL),
    (sq.stream_mirror_replica_query, dq.JDBC_UPSERT_SINK_SQL),
    (sq.stream_current_orders_query, dq.CURRENT_ORDERS_VIEW_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_medium, query, sql):
    df = query(spark, sf_medium)
    assert_same_rows(df, duck_over(sf_medium), sql, df.columns)


def tables(spark, folder):
    read = {t: spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for pair in LANDED.values() for t in pair}
    return {n: read[s] for n, (s, _) in LANDED.items()}, {n: read[c] for n, (_, c) in LANDED.items()}


@pytest.mark.parametrize("share", [0.0, 0.02, 0.5, 1.0])
def test_capture_in_two_runs_equals_one(spark, sf_small, tmp_path, share):
    snapshots, logs = tables(spark, sf_small)
    seqs = sorted(r[0] for log in logs.values() for r in log.select("seq").collect())
    cut = seqs[0] + (seqs[-1] + 1 - seqs[0]) * share
    columns = ["topic", "key_id", "seq", "partition", "deleted", "tombstone", "payload"]
    capture_run(spark, snapshots, logs, str(tmp_path / "whole"))
    capture_run(spark, snapshots, {n: log.where(F.col("seq") < cut) for n, log in logs.items()}, str(tmp_path / "parts"))
    capture_run(spark, snapshots, logs, str(tmp_path / "parts"))
    capture_run(spark, snapshots, logs, str(tmp_path / "parts"))
    parts = captured_topics(spark, str(tmp_path / "parts"))
    assert rows_of_spark(parts.select(columns)) == rows_of_spark(captured_topics(spark, str(tmp_path / "whole")).select(columns))
    assert parts.where("run = 3").count() == 0
    assert parts.where("run > 1 and seq is null").count() == 0


def test_current_view_follows_deletes_in_any_batch_order(spark, sf_small, tmp_path):
    topics = spark.read.parquet(os.path.join(sf_small, "topic_messages.parquet"))
    view = CurrentOrdersView(spark, str(tmp_path / "state"), compact_every=2)
    for batch, part in enumerate((2, 0, 0, 1)):     # out of order, one part twice
        view(topics.where(F.pmod("kafka_offset", F.lit(3)) == part), batch)
    got = view.view()
    assert_same_rows(got, duck_over(sf_small), dq.CURRENT_ORDERS_VIEW_SQL, got.columns)


def test_repaired_topics_need_no_repair(spark, sf_medium):
    snapshots, logs = tables(spark, sf_medium)
    topics = spark.read.parquet(os.path.join(sf_medium, "topic_messages.parquet"))
    gone = topics.where("not (topic = 'erp.APP.CUSTOMERS' and msg_key like '%7}')")     # so that rows are missing
    found = aq.topic_repair(snapshots, logs, gone).cache()
    assert found.where("problem = 'missing'").count() > 0 and found.where("problem = 'stale'").count() > 0
    added = found.select("topic", F.lit(9).alias("kafka_partition"), F.monotonically_increasing_id().alias("kafka_offset"),
                         F.col("record_key").alias("msg_key"), F.col("value").alias("msg_value"),
                         F.current_timestamp().alias("msg_ts"))
    assert aq.topic_repair(snapshots, logs, gone.unionByName(added)).count() == 0


def readable(value, spec):
    """The payload of a record as a tuple of the table's columns, or None."""
    try:
        payload = json.loads(value, parse_float=Decimal)["payload"]
        row = []
        for column, kind in spec.columns:
            cell = payload.get(column.upper())
            if kind.startswith("decimal") and isinstance(cell, str):
                raw = base64.b64decode(cell, validate=True)
                if not 1 <= len(raw) <= 8:
                    return None
                cell = Decimal(int.from_bytes(raw, "big", signed=True)) / 100
            row.append(cell)
        return None if payload.get("__deleted") in ("true", True) else tuple(row)
    except (ValueError, KeyError, TypeError):
        return None


def test_capture_delay_equals_a_plain_count(spark, sf_small):
    snapshots, logs = tables(spark, sf_small)
    topics = spark.read.parquet(os.path.join(sf_small, "topic_messages.parquet"))
    rows = {n: {r.seq: r for r in log.collect()} for n, log in logs.items()}
    start = min(r.seq for log in rows.values() for r in log.values()
                if r.entry_ts.astimezone(timezone.utc).isoformat() > "2026-03-02T00:00:00+00:00")
    wanted = defaultdict(list)
    for spec in SOURCE_TABLES:
        names = spec.column_names
        seen = {tuple(r.asDict().get(c) for c in names) for r in snapshots[spec.name].collect()}
        arrived = {}
        for r in sorted(topics.where(F.col("topic") == spec.topic()).collect(), key=lambda r: r.kafka_offset):
            if (row := readable(r.msg_value, spec)) is not None:
                arrived.setdefault(row, r.msg_ts)
        for seq, r in sorted(rows[spec.name].items()):
            if seq < start or r.op == "d" or r.after is None or (image := tuple(r.after[c] for c in names)) in seen:
                continue
            seen.add(image)
            at = arrived.get(image)
            wanted[spec.name, r.entry_ts.astimezone(timezone.utc).date()].append(
                None if at is None else (at - r.entry_ts).total_seconds() * 1000)
    got = {(r.source_table, r.day): r for r in aq.capture_delay(snapshots, logs, topics).collect()}
    assert got.keys() == wanted.keys()
    for key, delays in wanted.items():
        known = sorted(d for d in delays if d is not None)
        assert (got[key].changes, got[key].unread) == (len(delays), len(delays) - len(known))
        for percent, value in ((50, got[key].median_ms), (99, got[key].p99_ms)):
            assert value == (pytest.approx(known[math.ceil(len(known) * percent / 100) - 1]) if known else None)


def test_derived_topics_hold_the_streams_and_tables(spark, sf_small, tmp_path):
    topics = spark.read.parquet(os.path.join(sf_small, "topic_messages.parquet"))
    records = eo.publish_derived_topics(spark, topics, str(tmp_path)).cache()
    con = duck_over(sf_small)
    for topic, sql in {"CUSTOMERS_STREAM": eo.FLAT_CUSTOMERS_SQL, "ORDERS_STREAM": eo.FLAT_ORDERS_SQL,
                       "ORDER_ITEMS_STREAM": eo.FLAT_ORDER_ITEMS_SQL, "CUSTOMERS_TABLE": eo.LATEST_CUSTOMERS_SQL,
                       "ORDERS_TABLE": eo.LATEST_ORDERS_SQL, "ORDER_ITEMS_TABLE": eo.LATEST_ORDER_ITEMS_SQL,
                       "orders_aggregated": eo.ORDERS_AGGREGATED_SQL}.items():
        mine = records.where(F.col("topic") == topic)
        columns = list(json.loads(mine.first().value))
        kinds = {"price": "double", "quantity": "int"}
        typed = ", ".join(f"{c} {kinds.get(c, 'bigint' if c.endswith('_id') else 'string')}" for c in columns)
        assert_same_rows(mine.select(F.from_json("value", typed).alias("v")).select("v.*"), con, sql, columns)
    assert records.groupBy("topic", "record_key").agg(F.count_distinct("partition").alias("n")).where("n > 1").count() == 0


def test_messages_of_a_key_are_sent_in_order(spark, tmp_path):
    rows = spark.range(5000).select(F.lit("a").alias("target"), (F.col("id") % 7).cast("string").alias("key"),
                                    F.col("id").cast("string").alias("payload"), F.lit(0).alias("kafka_partition"),
                                    (F.lit(5000) - F.col("id")).alias("kafka_offset")).repartition(6)
    sent = mqtt.publish(rows, str(tmp_path / "receipts")).collect()
    assert len(sent) == 5000
    for key in range(7):
        mine = sorted((r for r in sent if r.key == str(key)), key=lambda r: r.sent_no)
        assert [r.kafka_offset for r in mine] == sorted(r.kafka_offset for r in mine)


def test_topic_repair_decodes_the_topics_once(spark, sf_small):
    """The comparison passes twice over both sides, so it must read stored rows instead of decoding again."""
    topics = spark.read.parquet(f"{sf_small}/topic_messages.parquet")
    found = aq.topic_repair(_snaps(spark, sf_small), _logs(spark, sf_small), topics)
    assert not set(topics.inputFiles()) & set(found.inputFiles())
