"""JSON-producing queries (compared as parsed JSON), round trips, and approximate estimates."""

from __future__ import annotations

import json
import os
from decimal import Decimal

from pyspark.sql import functions as F

from rowtide.functions.envelope import Field, field_column, parse_envelope
from rowtide.functions.text import transcode
from rowtide.plans import capture_queries as cq
from rowtide.plans import journal_queries as jq
from rowtide.plans import table_queries as tq
from support import data_root, duck_over


def parsed(text):
    return json.loads(text, parse_float=Decimal)


def test_snapshot_scan_rows_are_the_snapshots(spark, sf_medium):
    con = duck_over(sf_medium)
    got = {(r.source_table, r.key_id): (r.op, parsed(r.after_json))
           for r in cq.snapshot_scan_query(spark, sf_medium).collect()}
    want = {}
    for name, table, key in [("CUSTOMERS", "customer_snapshot", "customer_id"),
                             ("ORDERS", "order_snapshot", "order_id"),
                             ("ORDER_ITEMS", "order_item_snapshot", "item_id")]:
        cur = con.execute(f"SELECT * FROM {table}")
        cols = [d[0] for d in cur.description]
        for row in cur.fetchall():
            want[(name, row[cols.index(key)])] = ("r", dict(zip(cols, row)))
    assert got.keys() == want.keys()
    for k, (op, obj) in want.items():
        assert got[k][0] == op
        assert got[k][1] == {c: (Decimal(str(v)) if isinstance(v, Decimal) else v) for c, v in obj.items()}


def test_envelope_encode_round_trips_through_the_decoder(spark, sf_medium):
    encoded = tq.envelope_encode_query(spark, sf_medium)
    first = parsed(encoded.first().value)
    assert first["schema"] == {
        "type": "struct", "optional": False, "name": "erp.APP.CUSTOMERS.Value",
        "fields": [{"type": "int64", "optional": False, "field": "CUSTOMER_ID"},
                   {"type": "string", "optional": False, "field": "NAME"},
                   {"type": "string", "optional": False, "field": "EMAIL"}]}
    fields = [Field("customer_id", "CUSTOMER_ID", "bigint"), Field("name", "NAME", "string"),
              Field("email", "EMAIL", "string")]
    decoded = parse_envelope(encoded, value="value").select("key_id", *[field_column(f) for f in fields])
    snapshot = spark.read.parquet(f"{sf_medium}/customer_snapshot.parquet")
    assert decoded.drop("key_id").exceptAll(snapshot).count() == 0
    assert snapshot.exceptAll(decoded.drop("key_id")).count() == 0


def test_bulk_table_copy_copies_every_snapshot_row(spark, sf_medium):
    rows = tq.bulk_table_copy_query(spark, sf_medium).collect()
    by_topic = {}
    for r in rows:
        by_topic.setdefault(r.topic, []).append(r)
    con = duck_over(sf_medium)
    for table in ["customer_snapshot", "order_snapshot", "order_item_snapshot"]:
        n = con.execute(f"SELECT count(*) FROM {table}").fetchall()[0][0]
        copied = by_topic[f"copy-{table}"]
        assert len(copied) == n
        assert all(parsed(r.value)[next(iter(parsed(r.value)))] == r.key_id for r in copied)


def test_capture_to_topics_structure(spark, sf_medium):
    recs = cq.capture_to_topics_query(spark, sf_medium)
    # A key never appears in two partitions.
    spread = recs.groupBy("topic", "key_id").agg(F.countDistinct("partition").alias("n"))
    assert spread.where("n > 1").count() == 0
    # Every delete record is followed by its tombstone, and nothing else is a tombstone.
    deletes = recs.where("deleted").count()
    tombs = recs.where("tombstone").count()
    assert deletes == tombs and recs.where("tombstone AND payload IS NOT NULL").count() == 0
    con = duck_over(sf_medium)
    snap_rows = sum(con.execute(f"SELECT count(*) FROM {t}").fetchall()[0][0]
                    for t in ["customer_snapshot", "order_snapshot", "order_item_snapshot"])
    assert recs.where("seq IS NULL").count() == snap_rows
    changes = con.execute("""
        WITH u AS (SELECT seq, entry_ts, op FROM customer_changes UNION ALL SELECT seq, entry_ts, op FROM order_changes
                   UNION ALL SELECT seq, entry_ts, op FROM order_item_changes),
        d AS (SELECT DISTINCT * FROM u),
        p AS (SELECT min(seq) AS p FROM d WHERE entry_ts > TIMESTAMPTZ '2026-03-02 00:00:00+00')
        SELECT count(*) + count(*) FILTER (WHERE op = 'd') FROM d WHERE seq >= (SELECT p FROM p)
    """).fetchall()[0][0]
    assert recs.where("seq IS NOT NULL").count() == changes


def test_key_partition_is_stable_and_ordered(spark, sf_medium):
    rows = cq.key_partition_query(spark, sf_medium).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r.record_key, set()).add(r.partition)
        assert 0 <= r.partition <= 2
    assert all(len(p) == 1 for p in by_key.values())
    assert all(set(json.loads(k)) <= {"CUSTOMER_ID", "ORDER_ID", "ITEM_ID"} for k in by_key)
    per_partition = {}
    for r in rows:
        per_partition.setdefault((next(iter(json.loads(r.record_key))), r.partition), []).append((r.seq, r.position))
    for items in per_partition.values():
        items.sort()
        assert [p for _, p in items] == list(range(len(items)))


def test_ccsid_repair(spark):
    # The largest landed copy is the one holding mis-decoded names.
    rows = tq.ccsid_transcode_query(spark, os.path.join(data_root(), "sf0.1")).collect()
    assert any(r.changed for r in rows)
    for r in rows:
        if r.name.isascii():
            assert not r.changed and r.repaired == r.name
        try:
            expected = r.name.encode("latin-1").decode("utf-8")
        except (UnicodeEncodeError, UnicodeDecodeError):
            expected = r.name
        assert r.repaired == expected
        assert r.changed == (r.repaired != r.name)
    # Made-up mis-decoded names for the test.
    df = spark.createDataFrame([("CafÃ©",), ("Zoë ă",), ("plain",), ("Ã",)], "n string")
    out = [r[0] for r in df.select(transcode(F.col("n"))).collect()]
    assert out == ["Café", "Zoë ă", "plain", "Ã"]
    again = df.select(transcode(transcode(F.col("n")))).collect()
    assert [r[0] for r in again] == out


def test_approx_distinct_keys_within_five_percent(spark, sf_medium):
    got = {(r.source_table, r.day): r["keys"] for r in jq.approx_distinct_keys_changed_query(spark, sf_medium).collect()}
    want = {(t, d): n for t, d, n in duck_over(sf_medium).execute(jq.EXACT_DISTINCT_KEYS_SQL).fetchall()}
    assert got.keys() == want.keys()
    for k, n in want.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_order_value_quantiles_rank_error(spark, sf_medium):
    got = {r.status: r for r in tq.approx_order_value_quantiles_query(spark, sf_medium).collect()}
    con = duck_over(sf_medium)
    values = {}
    for status, amount in con.execute("SELECT status, total_amount FROM order_snapshot").fetchall():
        values.setdefault(status, []).append(float(amount))
    assert got.keys() == values.keys()
    for status, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            v = got[status][col]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
