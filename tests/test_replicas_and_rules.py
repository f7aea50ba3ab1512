"""Replicas that change without being rewritten, typing by record schemas, statements with rules, polls and code pages."""

from __future__ import annotations

import base64
import json
import os
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from rowtide.functions.text import CodePage
from rowtide.plans import billing_queries as bq
from rowtide.plans import delivery_queries as dq
from rowtide.plans import statement_queries as stq
from rowtide.plans import table_queries as tq
from rowtide.plans import topic_audit_queries as aq
from rowtide.sinks.replica import FileReplica
from support import assert_same_rows, data_root, duck_over


def folders():
    return [f for f in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_root(), f))]


@pytest.fixture(params=folders())
def folder(request):
    return os.path.join(data_root(), request.param)


def parsed(text):
    return None if text is None else json.loads(text, parse_float=Decimal)


def test_deletes_and_new_columns_leave_old_files_alone(spark, scratch_dir):
    replica = FileReplica(spark, scratch_dir, compact_every=5)
    replica.apply(0, spark.createDataFrame([(i, f"r{i}") for i in range(100)], "id int, name string").repartition(3), key="id")
    first = replica.state.last()["tables"]["layers"][0]["path"]
    replica.apply(1, deletes=spark.createDataFrame([(5,), (7,), (999,)], "id int"), key="id")
    assert replica.state.last()["tables"]["layers"][0]["path"] == first and replica.read().count() == 98
    deleted = spark.read.parquet(*replica.state.last()["tables"]["deleted"])
    assert deleted.count() == 2
    replica.add_columns({"id": "bigint", "size": "int"})
    assert not replica.apply(1, spark.createDataFrame([(1, "again")], "id int, name string"))
    replica.apply(2, spark.createDataFrame([(7, "new", 3), (8, "r8b", 4)], "id long, name string, size int"), key="id", merge=True)
    rows = {r["id"]: (r["name"], r["size"]) for r in replica.read().collect()}
    assert rows == {i: (f"r{i}", None) for i in range(100) if i not in (5, 7, 8)} | {7: ("new", 3), 8: ("r8b", 4)}
    replica.apply(3, deletes=spark.createDataFrame([(1,)], "id long"), key="id")        # now the layers become one
    assert len(replica.state.last()["tables"]["layers"]) == 1 and replica.read().count() == 98


def replicas_by_hand(path: str) -> dict:
    """What replicas typed by record schemas hold, from the records one by one."""
    records = {(r["topic"], r["kafka_partition"], r["kafka_offset"]): r for r in pq.read_table(path).to_pylist()}
    found, fields, tombs = {}, {}, {}
    for at, r in sorted(records.items()):
        if r["msg_value"] is None:
            tombs[r["topic"], r["msg_key"]] = at
            continue
        try:
            value = parsed(r["msg_value"])
            declared = {f["field"]: f for f in value["schema"]["fields"]}
            row = dict(value["payload"])
            for name, f in declared.items():
                if f["type"] == "bytes" and row.get(name) is not None:
                    raw = base64.b64decode(row[name], validate=True)
                    assert 1 <= len(raw) <= 8
                    row[name] = Decimal(int.from_bytes(raw, "big", signed=True)).scaleb(-int(f["parameters"]["scale"]))
        except (ValueError, TypeError, KeyError, AssertionError):
            continue
        fields.setdefault(r["topic"], {}).update(dict.fromkeys(declared))
        found[at] = (r["msg_key"], row)
    return {at: {c: row.get(c) for c in fields[at[0]] if c != "__deleted"} for at, (key, row) in found.items()
            if tombs.get((at[0], key), at) <= at}


def test_replicas_by_record_schema(spark, folder):
    got = {(r["topic"], r["kafka_partition"], r["kafka_offset"]): parsed(r["content"]) for r in
           dq.replicate_by_record_schema_query(spark, folder).collect()}
    want = replicas_by_hand(os.path.join(folder, "topic_messages.parquet"))
    assert got.keys() == want.keys()
    assert all(got[k] == want[k] for k in want)


def test_a_later_batch_brings_a_new_field_and_a_delete(spark, scratch_dir):
    """Made-up records: the second batch has a field that no model of the table knows, and wider numbers."""
    def record(offset, key, row, types):
        schema = {"type": "struct", "fields": [{"field": f, "type": t, "optional": True} for f, t in types.items()]}
        return ("t", 0, offset, key, None if row is None else json.dumps({"schema": schema, "payload": row}), None)

    frame = "topic string, kafka_partition int, kafka_offset long, msg_key string, msg_value string, msg_ts timestamp"
    first = spark.createDataFrame([record(i, f"k{i}", {"A": i}, {"A": "int32"}) for i in range(4)], frame)
    second = spark.createDataFrame([record(4, "k1", None, {}), record(5, "k9", {"A": 1 << 40, "Odd name": "x"}, {"A": "int64", "Odd name": "string"}),
                                    record(6, "k8", {"A": 1}, {"A": "int32"})], frame)
    for i, batch in enumerate((first, second, second)):
        replicas = dq.replicate_records(batch, dq.record_schemas(batch), scratch_dir, min(i, 1))
    rows = {r["kafka_offset"]: (r["A"], r["Odd name"]) for r in replicas["t"].read().collect()}
    assert rows == {0: (0, None), 2: (2, None), 3: (3, None), 5: (1 << 40, "x"), 6: (1, None)}


def test_statements_run_one_after_the_other(spark, folder):
    def table(name):
        return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()

    customers = {r["customer_id"] for r in table("customer_snapshot")}
    orders, items = ({r[k]: r for r in table(n)} for n, k in (("order_snapshot", "order_id"), ("order_item_snapshot", "item_id")))
    want, top = {}, max(orders, default=0)
    for name, rows, key, column, value, limit in (("status_updates", orders, "order_id", "status", "new_status", 20),
                                                  ("quantity_updates", items, "item_id", "qty", "new_qty", None)):
        for s in sorted(table(name), key=lambda s: s["stmt_id"]):
            before, new = rows.get(s[key]), s[value]
            outcome = "no_row" if before is None else "rejected" if new is None or limit and len(new) > limit else "applied"
            after = before | {column: new} if outcome == "applied" else None
            want[name, s["stmt_id"]] = (outcome, s[key], before if after else None, after)
            rows |= {s[key]: after} if after else {}
    for s in sorted(table("item_deletes"), key=lambda s: s["stmt_id"]):
        before = items.pop(s["item_id"], None)
        want["item_deletes", s["stmt_id"]] = ("applied" if before else "no_row", s["item_id"], before, None)
    for s in sorted(table("new_orders"), key=lambda s: s["request_id"]):
        row = {c: s[c] for c in ("customer_id", "status", "total_amount")}
        sound = None not in row.values() and len(row["status"]) <= 20 and row["customer_id"] in customers
        top += sound
        want["new_orders", s["request_id"]] = ("applied", top, None, {"order_id": top} | row) if sound else ("rejected", None, None, None)
    upper = lambda row: None if row is None else {k.upper(): v for k, v in row.items()}
    got = {(r["statement_table"], r["statement_id"]): (r["outcome"], r["key_id"], parsed(r["before"]), parsed(r["after"]))
           for r in stq.run_statements_query(spark, folder).collect()}
    assert got == {k: (o, i, upper(b), upper(a)) for k, (o, i, b, a) in want.items()}


@pytest.mark.parametrize("query, sql", [(stq.taken_emails_query, stq.TAKEN_EMAILS_SQL), (tq.poll_orders_daily_query, tq.POLL_ORDERS_DAILY_SQL),
                                        (bq.invoice_corrections_query, bq.INVOICE_CORRECTIONS_SQL)], ids=["emails", "polls", "corrections"])
def test_matches_reference_sql(spark, folder, query, sql):
    df = query(spark, folder)
    assert_same_rows(df, duck_over(folder), sql, df.columns)


def test_taken_emails_of_a_contested_address(spark):
    """Made-up customers who take and give up one address many times."""
    row = "customer_id long, name string, email string"
    snapshot = spark.createDataFrame([(1, "a", " Shop@x "), (2, "b", "b@x"), (3, "c", "shop@X")], row)
    steps = [(10, 2, "SHOP@x"), (20, 1, "a@x"), (30, 1, "shop@x"), (40, 3, None), (50, 2, "shop@x "), (60, 4, "shop@x"), (70, 1, "A@x")]
    log = spark.createDataFrame([(s * 10 ** 15, "u", c, None, (c, "n", e) if e else None) for s, c, e in steps],
                                f"seq long, op string, customer_id long, before struct<{row.replace(' ', ':').replace(',:', ',')}>, "
                                f"after struct<{row.replace(' ', ':').replace(',:', ',')}>")
    got = {r["seq"] // 10 ** 15: (r["customer_id"], r["holder_id"], r["holders"]) for r in stq.taken_emails(snapshot, log, 0).collect()}
    assert got == {10: (2, 1, 2), 30: (1, 2, 2), 60: (4, 1, 2)}


def test_polls_one_by_one_equal_one_catching_up(spark, folder, scratch_dir):
    log = spark.read.parquet(os.path.join(folder, "order_changes.parquet"))
    days = [date(2026, 3, 5), date(2026, 3, 5), date(2026, 3, 20), None, None]
    runs = [tq.daily_polls(spark, log, scratch_dir, d).count() for d in days]
    whole = duck_over(folder).execute(f"SELECT count(*) FROM ({tq.POLL_ORDERS_DAILY_SQL})").fetchone()[0]
    assert runs[1] == runs[4] == 0 and sum(runs) == whole


def test_a_poll_goes_on_from_its_cursor_in_any_time_zone(spark, folder, scratch_dir):
    images = spark.read.parquet(os.path.join(folder, "order_changes.parquet")).where("op <> 'd' and after is not null").select(
        "seq", "entry_ts", "after.order_id", "after.status", "after.total_amount")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", other)
            root = os.path.join(scratch_dir, other.replace("/", "-"))
            early = images.where("entry_ts < timestamp'2026-03-22 00:00:00Z'")
            first = tq.modified_rows_poll(spark, early, root).count()
            second = tq.modified_rows_poll(spark, images, root).count()
            both = images.where("entry_ts >= timestamp'2026-03-20 00:00:00Z'").select("order_id", "entry_ts").distinct().count()
            assert first > 0 and second > 0 and first + second == both
            assert tq.modified_rows_poll(spark, images, root).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_code_page_37(spark):
    texts = ["A a0 @é\n", "Łódź", "\U0001f600x", "é", "", None, "".join(map(chr, range(1, 256)))]
    page = CodePage("cp037")
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", page.encode(dq.F.col("t")).alias("stored"), page.missing(dq.F.col("t")).alias("lost"))
    for r in df.withColumn("back", page.decode(dq.F.col("stored"))).collect():
        if r["t"] is None:
            assert r["stored"] is None
            continue
        known = "".join(c if ord(c) < 256 else "\x1a" for c in r["t"])
        assert bytes(r["stored"]) == known.encode("cp037") and r["back"] == known
        assert r["lost"] == sum(ord(c) > 255 for c in r["t"])


def test_change_log_of_the_topics(spark, folder):
    """Each row before is the key's last row after, and the last one is the key's current row."""
    rows = {}
    for r in aq.topic_change_log_query(spark, folder).collect():
        rows.setdefault((r["topic"], r["key_id"]), []).append(r)
    for changes in rows.values():
        changes.sort(key=lambda r: r["kafka_offset"])
        assert changes[0]["op"] == "c"
        for old, new in zip([None, *changes], changes):
            assert (old["after"] if old else None) == new["before"] != new["after"]
            assert new["op"] == ("c" if new["before"] is None else "d" if new["after"] is None else "u")
    topics = spark.read.parquet(os.path.join(folder, "topic_messages.parquet"))
    for spec in aq.SOURCE_TABLES:
        now = {r[spec.key]: r for r in dq.current_rows(topics, spec).collect()}
        last = {key: parsed(c[-1]["after"]) for (topic, key), c in rows.items() if topic == spec.topic() and c[-1]["after"]}
        assert last == {k: {c.upper(): r[c] for c in spec.column_names} for k, r in now.items()}
