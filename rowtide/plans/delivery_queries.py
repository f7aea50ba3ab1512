"""Delivery of capture topics and derived views: replicas, MQTT, keyed topics and business events.

Each ``*_query(spark, data_dir)`` reads ``topic_messages`` from ``data_dir`` and
writes its target (a replica folder, recorded MQTT messages or a topic folder)
under a fresh run folder, returning what was delivered.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.functions.envelope import DOC, FIELD_ARRAY, PAYLOAD, Field, deleted_flag, field_column, fields_valid, \
    parse_envelope, record_key, spec_fields
from rowtide.model import CUSTOMERS, ORDER_ITEMS, ORDERS, TableSpec
from rowtide.operators.enrich import ENRICHED_COLUMNS
from rowtide.operators.flatten import decoded_records
from rowtide.operators.record_schema import RecordColumn, merged_columns, record_schemas, typed_records
from rowtide.plans.enriched_orders import flat_streams, keyed_table, orders_aggregated_view
from rowtide.session import new_run_folder, staged
from rowtide.sinks import mqtt
from rowtide.sinks.replica import FileReplica, MirrorReplica, add_columns_sql, create_table_sql, history_rows, \
    last_tombstones, newest_rows
from rowtide.sinks.topics import row_json, write_json_topic
from rowtide.sources.tables import table_path
from rowtide.sources.topics import distinct_positions, include_topics, read_topics, topic_records


def _topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topics(spark, table_path(data_dir, "topic_messages"))


# ---------------------------------------------------------------------------
# Replicas

def replica_history(spark: SparkSession, topics: DataFrame, spec: TableSpec, columns: list[str],
                    replica: FileReplica) -> DataFrame:
    """Insert-mode replica with deletes by record key: the table is a history.

    The first applied batch creates the replica table from the rows' schema.
    """
    records = decoded_records(topics, spec)
    rows = history_rows(records, "key").select("kafka_offset", *columns)
    replica.apply(0, rows)
    return replica.read()


def jdbc_insert_sink_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders replica after every record: each key's rows after its last tombstone."""
    replica = FileReplica(spark, os.path.join(new_run_folder(spark, "orders_replica"), "ORDSINK"))
    cols = ["order_id", "customer_id", "status", "total_amount", "order_date"]
    return replica_history(spark, _topics(spark, data_dir), ORDERS, cols, replica)


def replicate_customers_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customers replica after every record: each key's rows after its last tombstone."""
    replica = FileReplica(spark, os.path.join(new_run_folder(spark, "customers_replica"), "CUSTSINK"))
    return replica_history(spark, _topics(spark, data_dir), CUSTOMERS, ["customer_id", "name", "email"], replica)


def jdbc_delete_sink_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item keys that a tombstone deletes from the items replica, and the rows each key has left there.

    The records are loaded first; the deletes are a batch of their own, which only
    marks the rows that go.
    """
    topics = _topics(spark, data_dir)
    replica = FileReplica(spark, os.path.join(new_run_folder(spark, "items_replica"), "ITEMSINK"))
    replica.apply(0, decoded_records(topics, ORDER_ITEMS).where("not tombstone").drop("deleted", "tombstone"))
    tombstones = last_tombstones(decoded_records(topics.where(F.col("msg_value").isNull()), ORDER_ITEMS, distinct=True), "key")
    replica.apply(1, deletes=tombstones, key="key")
    left = replica.read().groupBy("key").agg(F.count("*").alias("rows_after"))
    return tombstones.join(left, "key", "left").select(
        F.col("key").alias("item_id"), F.col("__last_tomb.kafka_offset").alias("last_tombstone_offset"),
        F.coalesce("rows_after", F.lit(0)).alias("rows_after"))


def jdbc_upsert_sink_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror replica of orders: one row per live key, merged idempotently by batch id."""
    cols = ["order_id", "customer_id", "status", "total_amount", "order_date"]
    replica = MirrorReplica(spark, os.path.join(new_run_folder(spark, "orders_mirror"), "ORDMIRROR"), "order_id")
    replica.apply(0, newest_records(_topics(spark, data_dir), ORDERS))
    return replica.read().select(*cols)


def replicate_customers_mirror_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror replica of customers: one row per live customer key, merged by batch id."""
    cols = ["customer_id", "name", "email"]
    replica = MirrorReplica(spark, os.path.join(new_run_folder(spark, "customers_mirror"), "CUSTMIRROR"), "customer_id")
    replica.apply(0, newest_records(_topics(spark, data_dir), CUSTOMERS))
    return replica.read().select(*cols)


REPLICATE_CUSTOMERS_MIRROR_SQL = """
WITH rec AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key, msg_value FROM topic_messages
             WHERE topic = 'erp.APP.CUSTOMERS'),
r AS (
  SELECT kafka_partition * 1000000000000 + kafka_offset AS pos, msg_value,
         TRY_CAST(json_extract_string(msg_key, '$.CUSTOMER_ID') AS BIGINT) AS key,
         msg_value IS NULL OR COALESCE(json_extract_string(msg_value, '$.payload.__deleted') = 'true', FALSE)
           AS gone
  FROM rec
  WHERE msg_value IS NULL
     OR (CASE WHEN json_valid(msg_value) THEN json_type(msg_value, '$.payload') END) = 'OBJECT'
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY pos DESC) AS rn FROM r WHERE key IS NOT NULL)
SELECT key AS customer_id, json_extract_string(msg_value, '$.payload.NAME') AS name,
       json_extract_string(msg_value, '$.payload.EMAIL') AS email
FROM ranked WHERE rn = 1 AND NOT gone
"""


# Reference SQL for the replica queries: decode each topic in DuckDB.
_ORDER_RECORDS_SQL = """
WITH rec AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key, msg_value FROM topic_messages
             WHERE topic = 'erp.APP.ORDERS'),
t AS (
  SELECT *, msg_value IS NULL AS tombstone,
         COALESCE((CASE WHEN json_valid(msg_value) THEN json_type(msg_value, '$.payload') END) = 'OBJECT',
                  FALSE) AS decodable,
         TRY_CAST(json_extract_string(msg_key, '$.ORDER_ID') AS BIGINT) AS key
  FROM rec
),
m AS (
  SELECT *, CASE WHEN decodable THEN json_type(msg_value, '$.payload.TOTAL_AMOUNT') END AS mt,
         CASE WHEN decodable THEN json_extract_string(msg_value, '$.payload.TOTAL_AMOUNT') END AS ms
  FROM t
),
b AS (SELECT *, CASE WHEN mt = 'VARCHAR' THEN try(from_base64(ms)) END AS mb FROM m),
r AS (
  SELECT kafka_partition, kafka_offset, key, tombstone,
         CASE WHEN NOT tombstone THEN TRY_CAST(json_extract_string(msg_value, '$.payload.ORDER_ID') AS BIGINT) END
           AS order_id,
         CASE WHEN NOT tombstone THEN TRY_CAST(json_extract_string(msg_value, '$.payload.CUSTOMER_ID') AS BIGINT) END
           AS customer_id,
         CASE WHEN NOT tombstone THEN json_extract_string(msg_value, '$.payload.STATUS') END AS status,
         CASE WHEN tombstone THEN NULL WHEN mt = 'VARCHAR' THEN
           CAST(CAST((('0x' || hex(mb))::HUGEINT - CASE WHEN substr(hex(mb), 1, 1) >= '8'
                 THEN (1::HUGEINT << (8 * octet_length(mb))) ELSE 0 END) AS DECIMAL(38,0)) / 100 AS DECIMAL(12,2))
           ELSE TRY_CAST(ms AS DECIMAL(12,2)) END AS total_amount,
         CASE WHEN NOT tombstone THEN json_extract_string(msg_value, '$.payload.ORDER_DATE') END AS order_date,
         CASE WHEN NOT tombstone THEN
           COALESCE(json_extract_string(msg_value, '$.payload.__deleted') = 'true', FALSE) END AS deleted
  FROM b
  WHERE tombstone OR (decodable AND (mt IS DISTINCT FROM 'VARCHAR'
                                     OR (mb IS NOT NULL AND octet_length(mb) BETWEEN 1 AND 8)))
)
"""

JDBC_INSERT_SINK_SQL = _ORDER_RECORDS_SQL + """
, lt AS (SELECT key, max(kafka_partition * 1000000000000 + kafka_offset) AS last FROM r WHERE tombstone GROUP BY key)
SELECT r.kafka_offset, r.order_id, r.customer_id, r.status, r.total_amount, r.order_date
FROM r LEFT JOIN lt ON lt.key = r.key
WHERE NOT r.tombstone AND (lt.last IS NULL OR r.kafka_partition * 1000000000000 + r.kafka_offset > lt.last)
"""

JDBC_UPSERT_SINK_SQL = _ORDER_RECORDS_SQL + """
, ranked AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY kafka_partition DESC, kafka_offset DESC) AS rn
             FROM r WHERE key IS NOT NULL)
SELECT key AS order_id, customer_id, status, total_amount, order_date FROM ranked
WHERE rn = 1 AND NOT tombstone AND NOT deleted
"""

REPLICATE_CUSTOMERS_HISTORY_SQL = """
WITH rec AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key, msg_value FROM topic_messages
             WHERE topic = 'erp.APP.CUSTOMERS'),
r AS (
  SELECT kafka_partition, kafka_offset, msg_value IS NULL AS tombstone,
         TRY_CAST(json_extract_string(msg_key, '$.CUSTOMER_ID') AS BIGINT) AS key,
         TRY_CAST(json_extract_string(msg_value, '$.payload.CUSTOMER_ID') AS BIGINT) AS customer_id,
         json_extract_string(msg_value, '$.payload.NAME') AS name,
         json_extract_string(msg_value, '$.payload.EMAIL') AS email
  FROM rec
  WHERE msg_value IS NULL
     OR (CASE WHEN json_valid(msg_value) THEN json_type(msg_value, '$.payload') END) = 'OBJECT'
),
lt AS (SELECT key, max(kafka_partition * 1000000000000 + kafka_offset) AS last FROM r WHERE tombstone GROUP BY key)
SELECT r.kafka_offset, r.customer_id, r.name, r.email
FROM r LEFT JOIN lt ON lt.key = r.key
WHERE NOT r.tombstone AND (lt.last IS NULL OR r.kafka_partition * 1000000000000 + r.kafka_offset > lt.last)
"""

JDBC_DELETE_SINK_SQL = """
WITH rec AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key, msg_value FROM topic_messages
             WHERE topic = 'erp.APP.ORDER_ITEMS'),
t AS (SELECT *, kafka_partition * 1000000000000 + kafka_offset AS pos, msg_value IS NULL AS tombstone,
             CASE WHEN json_valid(msg_value) THEN json_extract(msg_value, '$.payload') END AS payload,
             TRY_CAST(json_extract_string(msg_key, '$.ITEM_ID') AS BIGINT) AS item_id FROM rec),
r AS (SELECT *, json_type(payload) = 'OBJECT' AND (json_type(payload, '$.UNIT_PRICE') IS DISTINCT FROM 'VARCHAR'
               OR coalesce(octet_length(try(from_base64(json_extract_string(payload, '$.UNIT_PRICE')))), 0)
                  BETWEEN 1 AND 8) AS readable FROM t),
lt AS (SELECT item_id, max(pos) AS last, arg_max(kafka_offset, pos) AS last_offset FROM r WHERE tombstone
       GROUP BY item_id)
SELECT lt.item_id, lt.last_offset AS last_tombstone_offset,
       (SELECT count(*) FROM r WHERE r.item_id = lt.item_id AND r.readable AND r.pos > lt.last) AS rows_after
FROM lt
"""


# ---------------------------------------------------------------------------
# Replica schema management

SQL_TYPES = {"int64": "BIGINT", "int32": "INTEGER", "string": "VARCHAR", "double": "DOUBLE",
             "boolean": "BOOLEAN"}


def sql_type(field_type: Column, name: Column, params: Column) -> Column:
    decimal = F.concat(F.lit("DECIMAL("), params["connect.decimal.precision"], F.lit(","), params["scale"], F.lit(")"))
    mapped = F.create_map(*[x for k, v in SQL_TYPES.items() for x in (F.lit(k), F.lit(v))])[field_type]
    return F.when((field_type == "bytes") & (name == "org.apache.kafka.connect.data.Decimal"), decimal) \
            .otherwise(mapped)


def sink_auto_create(topics: DataFrame, spec: TableSpec = ORDERS) -> DataFrame:
    """Replica columns from the schema of a topic's first decodable record."""
    parsed = parse_envelope(topic_records(topics, spec.topic(), dedup=False)).where(F.col("is_decodable"))
    first = parsed.agg(F.min_by(F.to_json(F.try_variant_get(F.col(DOC), "$.schema", "variant")),
                                F.struct("kafka_partition", "kafka_offset")).alias("schema_text"))
    fields = F.try_variant_get(F.try_parse_json(F.col("schema_text")), "$.fields", FIELD_ARRAY)
    exploded = first.select(F.posexplode(fields).alias("pos", "f")).where(F.col("f.field") != "__deleted")
    return exploded.select(
        F.row_number().over(Window.orderBy("pos")).cast("int").alias("position"),
        F.col("f.field").alias("column_name"),
        sql_type(F.col("f.type"), F.col("f.name"), F.col("f.parameters")).alias("sql_type"),
        F.col("f.optional").alias("nullable"))


def sink_auto_create_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replica definition from the record schema; the table is created only when missing."""
    cols = staged(sink_auto_create(_topics(spark, data_dir)), "table_definition")
    rows = cols.orderBy("position").collect()
    root = new_run_folder(spark, "sink_auto_create")
    ddl = create_table_sql("ORDSINK", [(r.column_name, r.sql_type, bool(r.nullable)) for r in rows])
    spark.createDataFrame([(ddl,)], "ddl string").write.mode("append").text(os.path.join(root, "ddl"))
    spark_types = {"BIGINT": "bigint", "INTEGER": "int", "VARCHAR": "string", "DOUBLE": "double"}
    FileReplica(spark, os.path.join(root, "ORDSINK")).create_if_missing(
        {r.column_name: spark_types.get(r.sql_type, r.sql_type.lower()) for r in rows})
    return cols


def sink_schema_evolution(versions: DataFrame) -> DataFrame:
    """Columns to add as new record fields appear, and type changes to reject.

    ``versions`` are the :func:`record_schemas` of one topic. ``sql_type`` is the
    replica's type for the field.
    """
    fields = versions.select("pos", F.min("pos").over(Window.partitionBy(F.lit(0))).alias("base"), F.explode(
        F.try_variant_get(F.try_parse_json("schema"), "$.fields", FIELD_ARRAY)).alias("f")).where("f.field <> '__deleted'")
    typed = fields.select("pos", "base", F.col("f.field").alias("field"), F.col("f.type").alias("new_type"),
                          sql_type(F.col("f.type"), F.col("f.name"), F.col("f.parameters")).alias("sql_type"))
    seen = Window.partitionBy("field")
    first_type = F.min_by("new_type", "pos").over(seen)
    action = F.when(F.col("new_type") != first_type, "type_change").when(F.min("pos").over(seen) > F.col("base"), "add_column")
    first = F.min_by(F.struct(F.col("pos.kafka_offset").alias("first_offset"), "new_type", "sql_type"), "pos")
    return typed.withColumn("action", action).where("action is not null").groupBy("field", "action").agg(
        first.alias("r")).select("field", "action", "r.*")


def sink_schema_evolution_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema changes of the orders topic; a replica gains the new columns before the records are written to it.

    There is one row per new field or type change, so they are collected to build
    the statements; type changes are reported, not applied.
    """
    root = new_run_folder(spark, "sink_schema_evolution")
    topics = include_topics(_topics(spark, data_dir), [ORDERS.topic()])
    path = os.path.join(root, "versions")
    record_schemas(topics).write.parquet(path)
    versions = spark.read.parquet(path)
    evolution = sink_schema_evolution(versions)
    added = {r.field: r.sql_type for r in evolution.where("action = 'add_column'").collect()}
    spark.createDataFrame([(s,) for s in add_columns_sql("ORDSINK", list(added.items()))], "ddl string").write.text(
        os.path.join(root, "alter"))
    replicate_records(topics, versions, os.path.join(root, "replicas"), 0)
    return evolution.drop("sql_type")


def replicate_records(topics: DataFrame, schemas: DataFrame, root: str, batch_id: int) -> dict[str, FileReplica]:
    """Add a batch of records to one replica per topic, typed by the schemas that the records carry.

    ``schemas`` are the :func:`record_schemas` of the batch. A missing replica is
    created, and one that exists gains the new fields as nullable columns before
    the rows are written. A tombstone deletes the earlier rows of its record key.
    Records that cannot be read are written with the reason. Replicas have the
    record's ``kafka_partition``, ``kafka_offset`` and ``msg_key`` beside its fields.
    """
    replicas = {}
    for topic, columns in merged_columns(schemas).items():
        replica = replicas[topic] = FileReplica(topics.sparkSession, os.path.join(root, topic))
        if replica.applied(batch_id):
            continue
        known = {c: RecordColumn(c, t) for c, t in replica.columns().items()}
        columns = [known[c.name].merged(c) if c.name in known else c for c in columns]
        replica.create_if_missing(RECORD_PLACE)
        replica.add_columns({c.name: c.sql_type for c in columns})
        typed = distinct_positions(typed_records(topics.where(F.col("topic") == topic), columns, list(RECORD_PLACE)),
                                   ["kafka_partition", "kafka_offset"])
        path = replica.state.write("decoded", typed)
        decoded = topics.sparkSession.read.schema(typed.schema).parquet(path)
        usable = decoded.where("reason is null").drop("reason")
        replica.apply(batch_id, history_rows(usable, "msg_key").drop("tombstone"), last_tombstones(usable, "msg_key"), "msg_key")
        decoded.where("reason is not null").select(*RECORD_PLACE, "reason").write.parquet(
            os.path.join(root, "unreadable", f"topic={topic}", f"batch={batch_id}"))
        replica.state.release([path])
    return replicas


RECORD_PLACE = {"kafka_partition": "int", "kafka_offset": "bigint", "msg_key": "string"}


def replicate_by_record_schema_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every capture topic replicated into its own table, whose columns come from the schemas of its records."""
    topics = _topics(spark, data_dir)
    replicas = replicate_records(topics, record_schemas(topics), new_run_folder(spark, "record_replicas"), 0)
    tables = [r.read().select(F.lit(topic).alias("topic"), "kafka_partition", "kafka_offset",
                              row_json([c for c in r.columns() if c not in RECORD_PLACE]).alias("content"))
              for topic, r in replicas.items()]
    return reduce(DataFrame.union, tables) if tables else spark.createDataFrame(
        [], "topic string, kafka_partition int, kafka_offset long, content string")


SINK_AUTO_CREATE_SQL = """
WITH rec AS (SELECT DISTINCT kafka_partition, kafka_offset, msg_value FROM topic_messages
             WHERE topic = 'erp.APP.ORDERS' AND msg_value IS NOT NULL),
ok AS (SELECT * FROM rec WHERE (CASE WHEN json_valid(msg_value) THEN json_type(msg_value, '$.payload') END) = 'OBJECT'),
first AS (SELECT msg_value FROM ok ORDER BY kafka_partition, kafka_offset LIMIT 1),
f AS (
  SELECT unnest(from_json(json_extract(msg_value, '$.schema.fields'),
         '[{"type":"VARCHAR","optional":"BOOLEAN","field":"VARCHAR","name":"VARCHAR",
            "parameters":{"scale":"VARCHAR","connect.decimal.precision":"VARCHAR"}}]')) AS f,
         generate_subscripts(from_json(json_extract(msg_value, '$.schema.fields'), '["JSON"]'), 1) AS i
  FROM first
)
SELECT CAST(row_number() OVER (ORDER BY i) AS INTEGER) AS position, f.field AS column_name,
       CASE f.type WHEN 'int64' THEN 'BIGINT' WHEN 'int32' THEN 'INTEGER' WHEN 'string' THEN 'VARCHAR'
                   WHEN 'double' THEN 'DOUBLE'
                   WHEN 'bytes' THEN 'DECIMAL(' || f.parameters."connect.decimal.precision" || ',' ||
                                     f.parameters.scale || ')' END AS sql_type,
       f.optional AS nullable
FROM f WHERE f.field <> '__deleted'
"""


SINK_SCHEMA_EVOLUTION_SQL = """
WITH rec AS (SELECT DISTINCT kafka_partition, kafka_offset, msg_value FROM topic_messages
             WHERE topic = 'erp.APP.ORDERS' AND msg_value IS NOT NULL),
ok AS (SELECT * FROM rec WHERE (CASE WHEN json_valid(msg_value) THEN json_type(msg_value, '$.payload') END) = 'OBJECT'),
f AS (
  SELECT {'o': kafka_offset, 'p': kafka_partition} AS pos,
         unnest(from_json(json_extract(msg_value, '$.schema.fields'), '[{"type":"VARCHAR","field":"VARCHAR"}]')) AS f
  FROM ok
),
ft AS (SELECT f.field AS field, f.type AS type, min(pos) AS pos FROM f WHERE f.field <> '__deleted' GROUP BY ALL),
pf AS (SELECT field, min(pos) AS field_pos, arg_min(type, pos) AS first_type FROM ft GROUP BY field),
base AS (SELECT min({'o': kafka_offset, 'p': kafka_partition}) AS b FROM ok),
acts AS (
  SELECT ft.field, ft.type, ft.pos,
         CASE WHEN ft.type <> pf.first_type THEN 'type_change'
              WHEN pf.field_pos > (SELECT b FROM base) THEN 'add_column' END AS action
  FROM ft JOIN pf USING (field)
)
SELECT field, action, arg_min(pos.o, pos) AS first_offset, arg_min(type, pos) AS new_type
FROM acts WHERE action IS NOT NULL GROUP BY field, action
"""


# ---------------------------------------------------------------------------
# MQTT

def mqtt_messages(topics: DataFrame, routes: dict[str, str] | None = None) -> DataFrame:
    """Every decodable, non-tombstone capture record as a routed schemaless message."""
    routes = routes or mqtt.ROUTES
    parsed = parse_envelope(include_topics(topics, list(routes))).where(~F.col("is_tombstone") & F.col("is_decodable"))
    route_map = F.create_map(*[x for k, v in sorted(routes.items()) for x in (F.lit(k), F.lit(v))])
    messages = parsed.select(route_map[F.col("topic")].alias("target"), F.col("msg_key").alias("key"),
                             F.to_json(F.col(PAYLOAD)).alias("payload"), "kafka_partition", "kafka_offset")
    return distinct_positions(messages, ["target", "kafka_partition", "kafka_offset"])


def mqtt_publish_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every capture record to its route (QoS 1, per-key order) and read back what was sent."""
    sent = mqtt.publish(mqtt_messages(_topics(spark, data_dir)), os.path.join(new_run_folder(spark, "mqtt"), "receipts"))
    return sent.select("target", "kafka_partition", "kafka_offset", F.col("key").alias("msg_key"), "payload")


def mqtt_publish_aggregates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each enriched order row to orders/aggregates and read back what was sent."""
    view = orders_aggregated_view(_topics(spark, data_dir))
    messages = view.select(F.lit(mqtt.AGGREGATES_ROUTE).alias("target"),
                           F.to_json(F.struct("order_id", "item_id")).alias("key"),
                           row_json(ENRICHED_COLUMNS).alias("payload"),
                           F.lit(0).alias("kafka_partition"), F.lit(0).cast("bigint").alias("kafka_offset"))
    sent = mqtt.publish(messages, os.path.join(new_run_folder(spark, "mqtt_aggregates"), "receipts"))
    ids = F.from_json("payload", "order_id bigint, item_id bigint")
    return (sent.select("target", ids.alias("i"), F.col("payload").alias("message"))
                .select("target", "i.order_id", "i.item_id", "message"))


# ---------------------------------------------------------------------------
# Keyed topics and business events

def topic_sink_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest-orders table written as the keyed JSON topic ORDERS_TABLE."""
    table = keyed_table(flat_streams(_topics(spark, data_dir), distinct=False)["orders"], "orders")
    root = new_run_folder(spark, "topic_sink")
    value = row_json(["order_id", "customer_id", "order_date", "status"],
                     ["ORDER_ID", "CUSTOMER_ID", "ORDER_DATE", "STATUS"])
    path = write_json_topic(table, root, "ORDERS_TABLE", F.col("order_id").cast("string"), value)
    return spark.read.schema("msg_key string, msg_value string").parquet(path).select(F.lit("ORDERS_TABLE").alias("topic"),
                                           F.col("msg_key").cast("bigint").alias("key"),
                                           F.col("msg_value").alias("value"))


ITEM_STRUCT = "struct<item_id:bigint,sku:string,qty:int,unit_price:decimal(12,2)>"
CUSTOMER_STRUCT = "struct<customer_id:bigint,name:string,email:string>"


def newest_records(topics: DataFrame, spec: TableSpec) -> DataFrame:
    """Each key's newest usable record with its position, deletes included; copies change nothing."""
    records = decoded_records(topics, spec, distinct=True)
    keyed = records.withColumn(spec.key, F.coalesce(F.col("key"), F.col(spec.key)))
    return newest_rows(keyed, spec.key, list(spec.column_names))


def current_rows(topics: DataFrame, spec: TableSpec) -> DataFrame:
    """Whole payload of each key's newest usable record; deleted keys removed."""
    return newest_records(topics, spec).where(~F.col("gone")).drop("position", "gone")


def order_business_event(topics: DataFrame) -> DataFrame:
    """Each current order with its current customer and items in one nested row.

    Items are sorted by item id; an order without items has an empty list, and
    an unknown customer gives a NULL customer.
    """
    orders, customers, items = (current_rows(topics, spec) for spec in (ORDERS, CUSTOMERS, ORDER_ITEMS))
    per_order = (items.where(F.col("order_id").isNotNull())
                      .groupBy("order_id")
                      .agg(F.sort_array(F.collect_list(F.struct("item_id", "sku", "qty", "unit_price")))
                           .alias("items")))
    cust = customers.select(F.col("customer_id"), F.struct("customer_id", "name", "email").alias("customer"))
    return (orders.join(cust, "customer_id", "left")
                  .join(per_order, "order_id", "left")
                  .select("order_id", "status", "order_date", "total_amount", F.col("customer").cast(CUSTOMER_STRUCT).alias("customer"),
                          F.coalesce(F.col("items"), F.array().cast(f"array<{ITEM_STRUCT}>")).alias("items")))


def order_business_event_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current order folded with its customer and items into one nested row."""
    return order_business_event(_topics(spark, data_dir))


def customer_order_summary(topics: DataFrame) -> DataFrame:
    """Per customer id of a current order: order count, exact sum of stored totals, items.

    Items are counted per order first, so one number per order meets the orders.
    """
    items = current_rows(topics, ORDER_ITEMS).groupBy("order_id").agg(F.count("*").alias("n"))
    orders = current_rows(topics, ORDERS).where(F.col("customer_id").isNotNull())
    return orders.join(items, "order_id", "left").groupBy("customer_id").agg(
        F.count("*").alias("orders"), F.sum("total_amount").cast("decimal(22,2)").alias("total"),
        F.sum(F.coalesce("n", F.lit(0))).alias("items"))


def customer_order_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: current orders, sum of their stored totals, and their items."""
    return customer_order_summary(_topics(spark, data_dir))


# Reference SQL for the business events: each topic decoded in DuckDB, the
# newest usable record per key (tombstones and rewritten deletes remove it).
_CURRENT_ROWS_SQL = """
WITH rec AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key, msg_value FROM topic_messages),
t AS (
  SELECT *, msg_value IS NULL AS tombstone,
         COALESCE((CASE WHEN json_valid(msg_value) THEN json_type(msg_value, '$.payload') END) = 'OBJECT',
                  FALSE) AS decodable
  FROM rec
),
m AS (
  SELECT *,
         CASE WHEN decodable THEN json_type(msg_value, '$.payload.' ||
              CASE topic WHEN 'erp.APP.ORDERS' THEN 'TOTAL_AMOUNT' ELSE 'UNIT_PRICE' END) END AS mt,
         CASE WHEN decodable THEN json_extract_string(msg_value, '$.payload.' ||
              CASE topic WHEN 'erp.APP.ORDERS' THEN 'TOTAL_AMOUNT' ELSE 'UNIT_PRICE' END) END AS ms
  FROM t
),
b AS (SELECT *, CASE WHEN mt = 'VARCHAR' THEN try(from_base64(ms)) END AS mb FROM m),
r AS (
  SELECT topic, kafka_partition * 1000000000000 + kafka_offset AS pos, tombstone, msg_key, msg_value,
         CASE WHEN tombstone OR topic = 'erp.APP.CUSTOMERS' THEN NULL
              WHEN mt = 'VARCHAR' AND octet_length(mb) BETWEEN 1 AND 8 THEN
                CAST(CAST((('0x' || hex(mb))::HUGEINT - CASE WHEN substr(hex(mb), 1, 1) >= '8'
                      THEN (1::HUGEINT << (8 * octet_length(mb))) ELSE 0 END) AS DECIMAL(38,0)) / 100 AS DECIMAL(12,2))
              ELSE TRY_CAST(ms AS DECIMAL(12,2)) END AS money,
         CASE WHEN tombstone THEN TRUE
              ELSE COALESCE(json_extract_string(msg_value, '$.payload.__deleted') = 'true', FALSE) END AS gone
  FROM b
  WHERE tombstone OR (decodable AND (topic = 'erp.APP.CUSTOMERS' OR mt IS DISTINCT FROM 'VARCHAR'
                                     OR (mb IS NOT NULL AND octet_length(mb) BETWEEN 1 AND 8)))
),
newest AS (
  SELECT *, row_number() OVER (PARTITION BY topic, msg_key ORDER BY pos DESC) AS rn FROM r
),
live AS (SELECT * FROM newest WHERE rn = 1 AND NOT gone),
o AS (
  SELECT TRY_CAST(json_extract_string(msg_key, '$.ORDER_ID') AS BIGINT) AS order_id,
         TRY_CAST(json_extract_string(msg_value, '$.payload.CUSTOMER_ID') AS BIGINT) AS customer_id,
         json_extract_string(msg_value, '$.payload.STATUS') AS status,
         json_extract_string(msg_value, '$.payload.ORDER_DATE') AS order_date, money AS total_amount
  FROM live WHERE topic = 'erp.APP.ORDERS'
),
c AS (
  SELECT TRY_CAST(json_extract_string(msg_key, '$.CUSTOMER_ID') AS BIGINT) AS customer_id,
         json_extract_string(msg_value, '$.payload.NAME') AS name,
         json_extract_string(msg_value, '$.payload.EMAIL') AS email
  FROM live WHERE topic = 'erp.APP.CUSTOMERS'
),
i AS (
  SELECT TRY_CAST(json_extract_string(msg_key, '$.ITEM_ID') AS BIGINT) AS item_id,
         TRY_CAST(json_extract_string(msg_value, '$.payload.ORDER_ID') AS BIGINT) AS order_id,
         json_extract_string(msg_value, '$.payload.SKU') AS sku,
         TRY_CAST(json_extract_string(msg_value, '$.payload.QTY') AS INTEGER) AS qty, money AS unit_price
  FROM live WHERE topic = 'erp.APP.ORDER_ITEMS'
),
ev AS (
  SELECT o.order_id, o.customer_id, o.status, o.order_date, o.total_amount,
         CASE WHEN c.customer_id IS NULL THEN NULL
              ELSE {'customer_id': c.customer_id, 'name': c.name, 'email': c.email} END AS customer,
         coalesce((SELECT list({'item_id': i.item_id, 'sku': i.sku, 'qty': i.qty, 'unit_price': i.unit_price}
                               ORDER BY i.item_id)
                   FROM i WHERE i.order_id = o.order_id), []) AS items
  FROM o LEFT JOIN c ON c.customer_id = o.customer_id
)
"""

ORDER_BUSINESS_EVENT_SQL = _CURRENT_ROWS_SQL + """
SELECT order_id, status, order_date, total_amount, customer, items FROM ev
"""

CUSTOMER_ORDER_SUMMARY_SQL = _CURRENT_ROWS_SQL + """
SELECT customer_id, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total,
       CAST(sum(len(items)) AS BIGINT) AS items
FROM ev WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

# Here an order's stored total plays no part, so a broken one does not make its record unreadable.
CURRENT_ORDERS_VIEW_SQL = _CURRENT_ROWS_SQL.replace(
    "(decodable AND (topic = 'erp.APP.CUSTOMERS' OR", "(decodable AND (topic <> 'erp.APP.ORDER_ITEMS' OR") + """
SELECT o.order_id, o.customer_id, c.name AS customer_name, c.email AS customer_email, o.order_date, o.status,
       i.item_id, i.sku AS product, i.qty AS quantity, CAST(i.unit_price AS DOUBLE) AS price
FROM o LEFT JOIN c ON c.customer_id = o.customer_id LEFT JOIN i ON i.order_id = o.order_id
"""
