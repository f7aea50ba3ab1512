"""Edge cases on small hand-built inputs. All records here are made up for the tests."""

from __future__ import annotations

import json
import os
import subprocess
import sys
from decimal import Decimal

from pyspark.sql import functions as F

from rowtide.functions.envelope import field_column, parse_envelope
from rowtide.model import ORDER_ITEMS, ORDERS
from rowtide.operators import tables as tbl
from rowtide.operators.enrich import enrich_orders, join_order_customer
from rowtide.operators.flatten import flatten_orders
from rowtide.operators.record_schema import RecordColumn, merged_columns, typed_records
from rowtide.operators.state import latest_by_offset
from rowtide.plans.delivery_queries import current_rows, decoded_records, newest_records, record_schemas, sink_schema_evolution
from rowtide.plans.enriched_orders import flat_streams, keyed_tables, orders_aggregated_view, run_pipeline
from rowtide.plans.topic_queries import ENVELOPE_ORDER_FIELDS, decode_with_rejects, embedded_schema_decode
from rowtide.plans.table_queries import incrementing_poll
from rowtide.plans.topic_audit_queries import topic_change_log
from rowtide.sinks.replica import MirrorReplica, history_rows
from rowtide.streaming.pipelines import EnrichedOrdersView

TOPIC_SCHEMA = ("topic string, kafka_partition int, kafka_offset bigint, msg_key string, msg_value string, "
                "msg_ts timestamp")
V1 = {"type": "struct", "name": "erp.APP.ORDERS.Value", "optional": False, "fields": [
    {"type": "int64", "optional": False, "field": "ORDER_ID"},
    {"type": "int64", "optional": False, "field": "CUSTOMER_ID"},
    {"type": "string", "optional": False, "field": "STATUS"},
    {"type": "bytes", "optional": False, "name": "org.apache.kafka.connect.data.Decimal", "version": 1,
     "parameters": {"scale": "2", "connect.decimal.precision": "12"}, "field": "TOTAL_AMOUNT"},
    {"type": "string", "optional": True, "field": "__deleted"}]}
V2 = {**V1, "fields": V1["fields"][:3] + [{"type": "string", "optional": True, "field": "ORDER_DATE"},
                                          {"type": "double", "optional": False, "field": "TOTAL_AMOUNT"},
                                          V1["fields"][4]]}


def order(offset, order_id, status="CREATED", customer=1, amount="LxI=", deleted="false", schema=V1, extra=None):
    payload = {"ORDER_ID": order_id, "CUSTOMER_ID": customer, "STATUS": status, "TOTAL_AMOUNT": amount,
               "__deleted": deleted, **(extra or {})}
    return ("erp.APP.ORDERS", 0, offset, json.dumps({"ORDER_ID": order_id}),
            json.dumps({"schema": schema, "payload": payload}), None)


def record(topic, offset, key, payload, partition=0):
    name = {"erp.APP.CUSTOMERS": "CUSTOMER_ID", "erp.APP.ORDERS": "ORDER_ID", "erp.APP.ORDER_ITEMS": "ITEM_ID"}[topic]
    value = None if payload is None else json.dumps({"schema": {"type": "struct"}, "payload": payload})
    return (topic, partition, offset, json.dumps({name: key}), value, None)


def tombstone(offset, order_id):
    return ("erp.APP.ORDERS", 0, offset, json.dumps({"ORDER_ID": order_id}), None, None)


def frame(spark, rows):
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_newest_null_value(spark):
    topics = frame(spark, [order(0, 7, status="CREATED"), order(1, 7, status=None)])
    latest = latest_by_offset(flatten_orders(topics), "order_id", ["status"]).collect()
    assert [(r.order_id, r.status) for r in latest] == [(7, "CREATED")]
    mirror = current_rows(topics, ORDERS).collect()
    assert [(r.order_id, r.status) for r in mirror] == [(7, None)]


def test_insert_delete_tombstone_reinsert(spark):
    topics = frame(spark, [order(0, 7, "CREATED"), order(1, 7, "CREATED", deleted="true"), tombstone(2, 7),
                           order(3, 7, "PENDING")])
    mirror = current_rows(topics, ORDERS).collect()
    assert [(r.order_id, r.status) for r in mirror] == [(7, "PENDING")]
    history = history_rows(decoded_records(topics, ORDERS), "key").collect()
    assert [(r.kafka_offset, r.status) for r in history] == [(3, "PENDING")]


def test_old_update_after_delete_keeps_key_deleted(spark):
    # The delete has the higher offset even though the old update is listed last.
    topics = frame(spark, [order(5, 7, "CREATED", deleted="true"), tombstone(6, 7), order(4, 7, "SHIPPED")])
    assert current_rows(topics, ORDERS).count() == 0


def test_duplicate_delivery_changes_nothing(spark):
    rows = [order(0, 7, "CREATED"), order(1, 7, "SHIPPED")]
    once = orders_aggregated_view(frame(spark, rows)).collect()
    twice = orders_aggregated_view(frame(spark, rows + rows)).collect()
    assert once == twice and len(once) == 1


def test_broken_json_next_to_tombstone(spark):
    broken = ("erp.APP.ORDERS", 0, 1, json.dumps({"ORDER_ID": 7}), '{"schema":{},"payload":{"ORDER_', None)
    topics = frame(spark, [order(0, 7), broken, tombstone(2, 7)])
    good, rejected = decode_with_rejects(topics, ENVELOPE_ORDER_FIELDS)
    assert [(r.kafka_offset, r.reason) for r in rejected.collect()] == [(1, "not_json")]
    assert sorted((r.kafka_offset, r.tombstone) for r in good.collect()) == [(0, False), (2, True)]
    assert current_rows(topics, ORDERS).count() == 0


def test_bad_amounts_are_rejected_with_a_reason(spark):
    topics = frame(spark, [order(0, 1, amount="50.0"), order(1, 2, amount=""), order(2, 3, amount="AQIDBAUGBwgJ"),
                           order(3, 4, amount="/w==")])
    good, rejected = decode_with_rejects(topics, ENVELOPE_ORDER_FIELDS)
    assert sorted((r.kafka_offset, r.reason) for r in rejected.collect()) == [
        (0, "bad_amount"), (1, "bad_amount"), (2, "bad_amount")]
    assert [str(r.total_amount) for r in good.collect()] == ["-0.01"]


def test_two_record_schemas(spark):
    topics = frame(spark, [order(0, 1), order(1, 2, schema=V2, amount=12.5, extra={"ORDER_DATE": "2026-03-20"})])
    versions = {(r.field, r.type): r.versions for r in embedded_schema_decode(topics).collect()}
    assert versions[("ORDER_DATE", "string")] == 1
    assert versions[("TOTAL_AMOUNT", "bytes")] == 1 and versions[("TOTAL_AMOUNT", "double")] == 1
    assert versions[("ORDER_ID", "int64")] == 2
    evolution = {(r.field, r.action): (r.first_offset, r.new_type) for r in
                 sink_schema_evolution(record_schemas(topics)).collect()}
    assert evolution == {("ORDER_DATE", "add_column"): (1, "string"), ("TOTAL_AMOUNT", "type_change"): (1, "double")}
    decoded = {r.order_id: (r.order_date, str(r.total_amount)) for r in decoded_records(topics, ORDERS).collect()}
    assert decoded == {1: (None, "120.50"), 2: ("2026-03-20", "12.50")}


def test_only_objects_count_as_schema_and_payload(spark):
    """Made-up records: the schema may stand behind the payload or be laid out otherwise, but not be text, a list or null."""
    schema = {"type": "struct", "fields": [{"type": "int64", "optional": False, "field": "ORDER_ID"}]}
    payload = {"ORDER_ID": 1}
    values = [json.dumps({"schema": json.dumps(schema), "payload": payload}), json.dumps({"schema": schema, "payload": payload}),
              json.dumps({"payload": payload, "schema": schema}, indent=2), json.dumps({"schema": [schema], "payload": payload}),
              json.dumps({"schema": None, "payload": payload}), json.dumps({"payload": {}}), json.dumps({"schema": schema, "payload": None}),
              json.dumps({"schema": schema, "payload": "{}"}), json.dumps({"schema": schema, "payload": [payload]}), "", "5", "{", None]
    topics = frame(spark, [("erp.APP.ORDERS", i % 2, i, json.dumps({"ORDER_ID": i}), v, None) for i, v in enumerate(values)])
    found = record_schemas(topics)
    assert sorted((r.schema is not None, r.pos.kafka_offset) for r in found.collect()) == [(False, 0), (True, 1)]
    assert merged_columns(found) == {"erp.APP.ORDERS": [RecordColumn("ORDER_ID", "bigint")]}
    typed = typed_records(topics, merged_columns(found)["erp.APP.ORDERS"], ["kafka_offset"]).orderBy("kafka_offset").collect()
    assert [r.reason for r in typed] == ["no_schema", None, None, *["no_schema"] * 3, *["not_json"] * 6, None]
    assert [r.ORDER_ID for r in typed[1:3]] == [1, 1]


def test_change_log_of_records_that_come_twice(spark):
    """Made-up records: neither copies nor states sent again give a change, and a record without a key has its own state."""
    rows = [order(0, 7), order(1, 7), tombstone(2, 7), order(3, 7), order(4, 7, "SHIPPED"), ("erp.APP.ORDERS", 0, 5, "no key", order(5, 1)[4], None)]
    changes = topic_change_log(frame(spark, rows * 2), ORDERS).orderBy("kafka_offset", "op").collect()
    assert [(r.key_id, r.kafka_offset, r.op) for r in changes] == [(7, 0, "c"), (7, 2, "d"), (7, 3, "c"), (7, 4, "u"), (None, 5, "c")]
    assert changes[3].before == changes[2].after and json.loads(changes[3].after)["STATUS"] == "SHIPPED"


def test_statements_on_missing_keys_do_nothing(spark):
    table = spark.createDataFrame([(1, 10, "CREATED", Decimal("5.00"))], "order_id bigint, customer_id bigint, status string, "
                                                            "total_amount decimal(12,2)")
    stmts = spark.createDataFrame([(1, 99, "SHIPPED")], "stmt_id bigint, order_id bigint, new_status string")
    updated, events = tbl.update_by_key(table, stmts, ORDERS, "status", "new_status")
    assert [(r.status, r.changed) for r in updated.collect()] == [("CREATED", False)]
    assert events.count() == 0
    items = spark.createDataFrame([(1, 1, "SKU-1", 1, Decimal("2.00"))], ORDER_ITEMS.struct_ddl.replace(", order_date string", ""))
    remaining, removed = tbl.delete_by_key(items, spark.createDataFrame([(5,)], "item_id bigint"), ORDER_ITEMS)
    assert remaining.count() == 1 and removed.count() == 0


def test_update_events_chain_before_images(spark):
    table = spark.createDataFrame([(1, 10, "CREATED", Decimal("5.00"))], "order_id bigint, customer_id bigint, status string, "
                                                            "total_amount decimal(12,2)")
    stmts = spark.createDataFrame([(3, 1, "SHIPPED"), (1, 1, "PENDING"), (2, 1, None)],
                                  "stmt_id bigint, order_id bigint, new_status string")
    updated, events = tbl.update_by_key(table, stmts, ORDERS, "status", "new_status")
    assert [r.status for r in updated.collect()] == ["SHIPPED"]
    chain = [(r.seq, r.before.status, r.after.status) for r in events.orderBy("seq").collect()]
    assert chain == [(1, "CREATED", "PENDING"), (2, "PENDING", None), (3, None, "SHIPPED")]


def test_empty_input_keeps_full_schema(spark):
    topics = frame(spark, [])
    view = orders_aggregated_view(topics)
    assert view.count() == 0
    assert view.columns == ["order_id", "customer_id", "customer_name", "customer_email", "order_date", "status",
                            "item_id", "product", "quantity", "price"]
    tables = keyed_tables(flat_streams(topics))
    assert {n: t.count() for n, t in tables.items()} == {"customers": 0, "orders": 0, "items": 0}


def test_maintained_view_follows_late_parents_and_moving_items(spark, scratch_dir):
    view = EnrichedOrdersView(spark, os.path.join(scratch_dir, "state"))
    batches = [
        # The order arrives before its customer and items.
        [record("erp.APP.ORDERS", 0, 1, {"ORDER_ID": 1, "CUSTOMER_ID": 5, "STATUS": "CREATED"}),
         record("erp.APP.ORDERS", 1, 2, {"ORDER_ID": 2, "CUSTOMER_ID": 5, "STATUS": "CREATED"})],
        [record("erp.APP.CUSTOMERS", 0, 5, {"CUSTOMER_ID": 5, "NAME": "Ann", "EMAIL": "a@x"}),
         record("erp.APP.ORDER_ITEMS", 0, 9, {"ITEM_ID": 9, "ORDER_ID": 1, "SKU": "S", "QTY": 1, "UNIT_PRICE": 2.5})],
        # The item moves from order 1 to order 2.
        [record("erp.APP.ORDER_ITEMS", 1, 9, {"ITEM_ID": 9, "ORDER_ID": 2, "SKU": "S", "QTY": 1, "UNIT_PRICE": 2.5})],
    ]
    for i, rows in enumerate(batches):
        view(frame(spark, rows), i)
        view(frame(spark, rows), i)  # a replayed batch changes nothing
    final = sorted((r.order_id, r.item_id, r.customer_name) for r in view.view().collect())
    assert final == [(1, None, "Ann"), (2, 9, "Ann")]
    all_rows = [r for rows in batches for r in rows]
    batch_answer = sorted((r.order_id, r.item_id, r.customer_name)
                          for r in orders_aggregated_view(frame(spark, all_rows)).collect())
    assert final == batch_answer
    emitted = [(r.batch_id, r.order_id, r.item_id, r.tombstone) for r in view.emitted().collect()]
    assert (1, 1, None, True) in emitted      # padded row retracted when the first item arrives
    assert (2, 1, 9, True) in emitted         # item row retracted when it moves away
    assert (2, 1, None, False) in emitted     # padded row returns


def test_enrich_orders_keeps_unknown_customers_and_drops_orphan_items(spark):
    orders = spark.createDataFrame([(1, 77, None, "CREATED")], "order_id bigint, customer_id bigint, "
                                                                "order_date string, status string")
    customers = spark.createDataFrame([], "customer_id bigint, name string, email string")
    items = spark.createDataFrame([(9, 2, "S", 1, 1.0)], "item_id bigint, order_id bigint, product string, "
                                                          "quantity int, price double")
    rows = enrich_orders(orders, customers, items).collect()
    assert [(r.order_id, r.customer_name, r.item_id) for r in rows] == [(1, None, None)]


def test_null_keys_are_dropped_from_latest_state(spark):
    topics = frame(spark, [record("erp.APP.ORDERS", 0, 1, {"ORDER_ID": None, "STATUS": "X"})])
    assert latest_by_offset(flatten_orders(topics), "order_id", ["status"]).count() == 0


def test_encoded_records_decode_back_exactly(spark):
    from rowtide.functions.envelope import encode_records, spec_fields

    rows = [(1, 2, "CREATED", Decimal("120.50"), None), (2, None, "SHIPPED", Decimal("-0.01"), "2026-03-20"),
            (3, 4, "X" * 20, Decimal("9999999999.99"), None)]
    table = spark.createDataFrame(rows, ORDERS.struct_ddl)
    for mode in ["bytes", "double"]:
        values = table.select(F.col("order_id").alias("k"),
                              encode_records(table, ORDERS, ORDERS.topic(), mode, F.lit(False)).alias("v"))
        decoded = parse_envelope(values, value="v").select(*[field_column(f) for f in spec_fields(ORDERS)])
        assert sorted(decoded.collect()) == sorted(table.collect())
        schema_types = {f["field"]: f["type"] for f in json.loads(values.first().v)["schema"]["fields"]}
        assert schema_types["TOTAL_AMOUNT"] == mode


def test_sanitize_columns_renames_and_rejects_collisions(spark):
    import pytest

    from rowtide.operators.capture import sanitize_columns

    df = spark.createDataFrame([(1, 2, 3)], "`ORDER-ID` int, `1st` int, ok_name int")
    assert sanitize_columns(df).columns == ["ORDER_ID", "_1st", "ok_name"]
    with pytest.raises(ValueError):
        sanitize_columns(spark.createDataFrame([(1, 2)], "`a-b` int, a_b int"))


def test_maintained_view_compaction_keeps_the_answer(spark, sf_small, scratch_dir):
    topics = spark.read.parquet(os.path.join(sf_small, "topic_messages.parquet"))
    view = EnrichedOrdersView(spark, os.path.join(scratch_dir, "state"), compact_every=2)
    parts = 5
    for i in range(parts):
        view(topics.where(F.pmod(F.col("kafka_offset"), F.lit(parts)) == i), i)
    got = sorted(tuple(r) for r in view.view().collect())
    want = sorted(tuple(r) for r in orders_aggregated_view(topics).collect())
    assert got == want
    last = view.state.last()["tables"]
    assert last["delta:view"] == [] or len(last["delta:view"]) < 2


def test_streaming_sinks_compact_without_changing_results(spark, sf_small, scratch_dir):
    from rowtide.plans.delivery_queries import JDBC_INSERT_SINK_SQL, decoded_records
    from rowtide.streaming.pipelines import KeyedTableSink, ReplicaStream
    from support import assert_same_rows, duck_over

    topics = spark.read.parquet(os.path.join(sf_small, "topic_messages.parquet"))
    replica = ReplicaStream(spark, os.path.join(scratch_dir, "replica"), lambda b: decoded_records(b, ORDERS),
                            compact_every=2)
    sink = KeyedTableSink(spark, os.path.join(scratch_dir, "keyed"), "order_id",
                          "order_id bigint, status string", compact_every=2)
    orders = topics.where(F.col("topic") == ORDERS.topic())
    for i in range(4):
        part = orders.where(F.pmod(F.col("kafka_offset"), F.lit(4)) == i)
        replica(part, i)
        replica(part, i)  # replayed batch
        sink(flatten_orders(part).groupBy("order_id").agg(F.max("status").alias("status")), i)
    got = replica.read().select("kafka_offset", "order_id", "customer_id", "status", "total_amount", "order_date")
    assert_same_rows(got, duck_over(sf_small), JDBC_INSERT_SINK_SQL, got.columns)
    assert sink.read().count() == flatten_orders(orders).select("order_id").distinct().count()


def test_incrementing_poll_resumes_from_its_cursor(spark, sf_small, scratch_dir):
    from rowtide.plans.table_queries import incrementing_poll, lower_median

    orders = spark.read.parquet(os.path.join(sf_small, "order_snapshot.parquet"))
    root = os.path.join(scratch_dir, "poll")
    os.makedirs(root)
    median = lower_median(orders, "order_id")
    first = incrementing_poll(spark, orders, "order_id", root, median)
    assert first.count() == orders.where(F.col("order_id") > median).count()
    assert incrementing_poll(spark, orders, "order_id", root, median).count() == 0


def test_maintained_view_recovers_from_a_stop_inside_a_batch(spark, sf_small, scratch_dir):
    topics = spark.read.parquet(os.path.join(sf_small, "topic_messages.parquet"))
    batches = [topics.where(F.pmod(F.col("kafka_offset"), F.lit(3)) == i) for i in range(3)]
    root = os.path.join(scratch_dir, "state")
    first = EnrichedOrdersView(spark, root)
    first(batches[0], 0)
    first._stage(batches[1])                         # batch 1 starts, writes part of its state, then stops
    second = EnrichedOrdersView(spark, root)         # a restarted query replays batch 1
    for i in (1, 2):
        second(batches[i], i)
    got = sorted(tuple(r) for r in second.view().collect())
    assert got == sorted(tuple(r) for r in orders_aggregated_view(topics).collect())


def test_dump_reader_numbers_objects_across_file_splits(spark, scratch_dir):
    from rowtide.sources.dump import read_dump

    # Made-up pretty-printed records, written back to back into one file.
    objects = [{"schema": {"type": "struct"}, "payload": {"CUSTOMER_ID": i, "NAME": f"n{i} }}", "EMAIL": None}}
               for i in range(1, 3001)]
    path = os.path.join(scratch_dir, "dump.json")
    with open(path, "w", encoding="utf-8") as f:
        for obj in objects:
            f.write(json.dumps(obj, indent=4) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        splits = spark.read.option("lineSep", "\n}").text(path).rdd.getNumPartitions()
        assert splits > 1
        dump = read_dump(spark, path)
        rows = sorted((r.ordinal, json.loads(r.text)["payload"]["CUSTOMER_ID"]) for r in dump.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows == [(i, i) for i in range(1, 3001)]


def test_hot_keys_are_split_by_adaptive_execution(spark):
    """With rows from several map tasks, a customer join splits the hot customer's partition."""
    thresholds = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k", "spark.sql.autoBroadcastJoinThreshold": "-1",
                  "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                  "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in thresholds}
    orders = spark.range(60_000, numPartitions=8).selectExpr(
        "id AS order_id", "IF(id % 3 = 0, 1, id % 900) AS customer_id", "'2026-01-01' AS order_date", "'CREATED' AS status")
    customers = spark.range(900).selectExpr("id AS customer_id", "'n' AS name", "'e' AS email")
    try:
        for k, v in thresholds.items():
            spark.conf.set(k, v)
        joined = join_order_customer(orders, customers)
        assert len(joined.collect()) == 60_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_session_keeps_the_settings_of_the_submit_command():
    code = ("from rowtide.session import build_session; s = build_session(); "
            "print(s.sparkContext.master, s.conf.get('spark.sql.shuffle.partitions'))")
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.sql.shuffle.partitions=2000 pyspark-shell",
                        "PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))}
    said = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=120).stdout
    assert said.split() == ["local[2]", "2000"]


def test_view_takes_batches_of_tombstones_and_empty_topics(spark, sf_small, scratch_dir):
    topics = spark.read.parquet(os.path.join(sf_small, "topic_messages.parquet"))
    view = EnrichedOrdersView(spark, os.path.join(scratch_dir, "state"))
    view(topics.where("msg_value is null"), 0)
    assert view.view().count() == 0
    view(topics.where("msg_value is not null"), 1)
    assert sorted(map(tuple, view.view().collect())) == sorted(map(tuple, orders_aggregated_view(topics).collect()))
    assert run_pipeline(spark, topics.limit(0), os.path.join(scratch_dir, "empty")).count() == 0


def test_polls_return_each_row_once(spark, scratch_dir):
    seen = []
    for top in (5, 100, 2000, 30000):
        table = spark.range(1, top + 1).withColumnRenamed("id", "order_id")
        seen += [r[0] for r in incrementing_poll(spark, table, "order_id", scratch_dir).collect()]
    assert sorted(seen) == list(range(1, 30001))


def test_mirror_replica_applies_later_deletes_and_ignores_older_rows(spark, sf_small, scratch_dir):
    topics = spark.read.parquet(os.path.join(sf_small, "topic_messages.parquet"))
    replica = MirrorReplica(spark, os.path.join(scratch_dir, "mirror"), "order_id")
    for batch, part in enumerate((2, 0, 0, 1)):     # out of order, one part twice
        assert replica.apply(batch, newest_records(topics.where(F.pmod("kafka_offset", F.lit(3)) == part), ORDERS))
    assert not replica.apply(3, newest_records(topics, ORDERS))
    wanted = current_rows(topics, ORDERS)
    assert sorted(map(str, replica.read().select(*wanted.columns).collect())) == sorted(map(str, wanted.collect()))


def test_view_releases_scratch_and_superseded_layers(spark, sf_small, scratch_dir):
    topics = spark.read.parquet(os.path.join(sf_small, "topic_messages.parquet"))
    root = os.path.join(scratch_dir, "state")
    view = EnrichedOrdersView(spark, root, compact_every=2)
    for i in range(4):
        view(topics.where(F.pmod(F.col("kafka_offset"), F.lit(4)) == i), i)
    assert os.listdir(os.path.join(root, "staged")) == []
    assert os.listdir(os.path.join(root, "affected")) == []
    tables = view.state.last()["tables"]
    for n in ["customers", "orders", "items"]:
        assert os.listdir(os.path.join(root, f"delta-{n}")) == [os.path.basename(p) for p in tables[f"delta:{n}"]]
    assert len(view.emitted().select("batch_id").distinct().collect()) == 4
    got = sorted(tuple(r) for r in view.view().collect())
    assert got == sorted(tuple(r) for r in orders_aggregated_view(topics).collect())


def test_batch_state_releases_only_what_it_wrote(spark, scratch_dir):
    from rowtide.session import list_names
    from rowtide.streaming.state import BatchState

    root = os.path.join(scratch_dir, "state")
    state = BatchState(spark, root)
    mine = state.write("scratch", spark.createDataFrame([(1,)], "x int"))
    foreign = os.path.join(scratch_dir, "not-mine")
    os.makedirs(foreign)
    state.release([mine, foreign])
    assert not os.path.exists(mine) and os.path.exists(foreign)
    state.commit(0, {"t": "a"})
    state.commit(1, {"t": "b"})
    assert list_names(spark, os.path.join(root, "_commits")) == ["batch-000000000000000", "batch-000000000000001"]
    assert BatchState(spark, root).last()["tables"]["t"] == "b"
    assert BatchState(spark, root).is_applied(1) and not BatchState(spark, root).is_applied(2)
