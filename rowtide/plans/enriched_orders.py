"""The enriched-orders pipeline: raw capture topics to an ``orders_aggregated`` topic.

Stages, each written as a topic folder so that the next stage reads a cut
lineage (a lost executor recomputes one stage, not the whole chain):

1. flat streams ``CUSTOMERS_STREAM``, ``ORDERS_STREAM``, ``ORDER_ITEMS_STREAM``:
   one typed row per decodable, non-tombstone record;
2. keyed tables ``CUSTOMERS_TABLE``, ``ORDERS_TABLE``, ``ORDER_ITEMS_TABLE``:
   latest non-NULL value per column and key by offset;
3. ``orders_aggregated``: orders left-joined to customers and to items, written
   as a keyed JSON topic.

Every function takes the landed ``topic_messages`` frame, so it runs unchanged
on any amount of data.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.model import CUSTOMERS, ORDER_ITEMS, ORDERS
from rowtide.operators.enrich import ENRICHED_COLUMNS, ENRICHED_SCHEMA, enrich_orders, join_order_customer, \
    join_order_items
from rowtide.operators.flatten import CUSTOMER_FIELDS, ORDER_FIELDS, ORDER_ITEM_FIELDS, POSITION, \
    flatten_customers, flatten_order_items, flatten_orders, flatten_topics
from rowtide.operators.state import latest_by_offset
from rowtide.sinks.topics import key_json, publish_topics, read_topic_folder, row_json, topic_path, write_json_topic, write_typed_topic
from rowtide.session import new_run_folder
from rowtide.sources.tables import table_path
from rowtide.sources.topics import distinct_positions, include_topics, read_topics

STREAM_TOPICS = {"customers": "CUSTOMERS_STREAM", "orders": "ORDERS_STREAM", "items": "ORDER_ITEMS_STREAM"}
TABLE_TOPICS = {"customers": "CUSTOMERS_TABLE", "orders": "ORDERS_TABLE", "items": "ORDER_ITEMS_TABLE"}
RESULT_TOPIC = "orders_aggregated"


@dataclass(frozen=True)
class Reducer:
    key: str
    columns: list[str]


REDUCERS = {
    "customers": Reducer("customer_id", ["name", "email"]),
    "orders": Reducer("order_id", ["customer_id", "order_date", "status"]),
    "items": Reducer("item_id", ["order_id", "product", "quantity", "price"]),
}


def stream_specs(prefix: str = "erp", schema: str = "APP") -> dict[str, tuple[str, list]]:
    """Capture topic -> (flat stream topic, declared fields)."""
    return {
        CUSTOMERS.topic(prefix, schema): (STREAM_TOPICS["customers"], CUSTOMER_FIELDS),
        ORDERS.topic(prefix, schema): (STREAM_TOPICS["orders"], ORDER_FIELDS),
        ORDER_ITEMS.topic(prefix, schema): (STREAM_TOPICS["items"], ORDER_ITEM_FIELDS),
    }


STREAM_COLUMNS = {
    "customers": ["customer_id", "name", "email"],
    "orders": ["order_id", "customer_id", "order_date", "status"],
    "items": ["item_id", "order_id", "product", "quantity", "price"],
}


def flat_streams(topics: DataFrame, prefix: str = "erp", schema: str = "APP", distinct: bool = True) -> dict[str, DataFrame]:
    """The three flat streams, each landed record once.

    Records are decoded where they are read, so only the narrow typed rows are
    shuffled to drop copies, never the raw JSON with its embedded schema.
    Reductions to the latest row can do without that step (``distinct=False``).
    """
    records = include_topics(topics, list(stream_specs(prefix, schema))).select(
        "topic", "kafka_partition", "kafka_offset", "msg_key", "msg_value")
    flats = {
        "customers": flatten_customers(records.where(F.col("topic") == CUSTOMERS.topic(prefix, schema))),
        "orders": flatten_orders(records.where(F.col("topic") == ORDERS.topic(prefix, schema))),
        "items": flatten_order_items(records.where(F.col("topic") == ORDER_ITEMS.topic(prefix, schema))),
    }
    return {n: distinct_positions(f, POSITION) if distinct else f for n, f in flats.items()}


def keyed_table(flat: DataFrame, name: str) -> DataFrame:
    r = REDUCERS[name]
    return latest_by_offset(flat, r.key, r.columns).select(r.key, *r.columns)


def keyed_tables(flats: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: keyed_table(df, name) for name, df in flats.items()}


def orders_aggregated_view(topics: DataFrame) -> DataFrame:
    """The enriched view computed in one plan, without intermediate topics."""
    tables = keyed_tables(flat_streams(topics, distinct=False))
    return enrich_orders(tables["orders"], tables["customers"], tables["items"])


def write_flat_streams(spark: SparkSession, topics: DataFrame, root: str) -> dict[str, DataFrame]:
    """Write the three flat streams in one job, one topic folder per stream.

    Records are parsed once, whatever their topic; the folders are partitions
    ``stream=<TOPIC>`` of one dataset, read back with partition pruning.
    """
    flat = distinct_positions(flatten_topics(topics, stream_specs()), ["stream", *POSITION])
    path = os.path.join(root, "streams")
    flat.write.mode("append").partitionBy("stream").parquet(path)
    written = spark.read.schema(flat.schema).parquet(path)     # an empty topic leaves no files to take it from
    return {n: written.where(F.col("stream") == F.lit(STREAM_TOPICS[n]))
                      .select(*POSITION, *STREAM_COLUMNS[n]) for n in STREAM_TOPICS}


def write_keyed_tables(spark: SparkSession, flats: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Reduce the three streams and write the keyed tables in one job, one folder per table."""
    parts = [keyed_table(df, n).withColumn("table", F.lit(TABLE_TOPICS[n])) for n, df in flats.items()]
    unioned = parts[0].unionByName(parts[1], allowMissingColumns=True) \
                      .unionByName(parts[2], allowMissingColumns=True)
    path = os.path.join(root, "tables")
    unioned.write.mode("append").partitionBy("table").parquet(path)
    written = spark.read.schema(unioned.schema).parquet(path)
    return {n: written.where(F.col("table") == F.lit(TABLE_TOPICS[n]))
                      .select(REDUCERS[n].key, *REDUCERS[n].columns) for n in TABLE_TOPICS}


def write_flat_stream(spark: SparkSession, flat: DataFrame, root: str, name: str) -> DataFrame:
    write_typed_topic(flat, root, STREAM_TOPICS[name], ["kafka_partition", "kafka_offset"])
    return read_topic_folder(spark, root, STREAM_TOPICS[name])


def write_keyed_table(spark: SparkSession, table: DataFrame, root: str, name: str) -> DataFrame:
    write_typed_topic(table, root, TABLE_TOPICS[name], [REDUCERS[name].key])
    return read_topic_folder(spark, root, TABLE_TOPICS[name])


def write_enriched(enriched: DataFrame, root: str) -> str:
    key = key_json([("ORDER_ID", F.col("order_id")), ("ITEM_ID", F.col("item_id"))])
    value = row_json(ENRICHED_COLUMNS)
    return write_json_topic(enriched, root, RESULT_TOPIC, key, value)


def read_enriched(spark: SparkSession, root: str) -> DataFrame:
    """The typed rows of the ``orders_aggregated`` topic folder."""
    raw = spark.read.schema("msg_key string, msg_value string").parquet(topic_path(root, RESULT_TOPIC))
    return raw.select(F.from_json("msg_value", ENRICHED_SCHEMA).alias("v")).select("v.*")


def run_pipeline(spark: SparkSession, topics: DataFrame, root: str) -> DataFrame:
    """Run every stage, writing each topic under ``root``; return the result topic typed.

    Three jobs: flat streams, keyed tables, enriched topic. Each reads the
    previous stage's written output, so a failure repeats one stage.
    """
    flats = write_flat_streams(spark, topics, root)
    tables = write_keyed_tables(spark, flats, root)
    write_enriched(enrich_orders(tables["orders"], tables["customers"], tables["items"]), root)
    return read_enriched(spark, root)


def publish_derived_topics(spark: SparkSession, topics: DataFrame, root: str, brokers: str | None = None) -> DataFrame:
    """All seven derived streams and tables as keyed records of their topics.

    The flat streams are written once and everything else is derived from them.
    A stream's records keep the key of their source record.
    """
    keep = [*POSITION, "msg_key"]
    flat = distinct_positions(flatten_topics(topics, stream_specs(), keep), ["stream", *POSITION])
    path = os.path.join(root, "streams")
    flat.write.mode("errorifexists").partitionBy("stream").parquet(path)
    written = spark.read.schema(flat.schema).parquet(path)
    flats = {n: written.where(F.col("stream") == t).select(*keep, *STREAM_COLUMNS[n]) for n, t in STREAM_TOPICS.items()}
    tables = keyed_tables(flats)
    enriched = enrich_orders(tables["orders"], tables["customers"], tables["items"])

    def records(rows: DataFrame, topic: str, key: Column, columns: list[str], position: tuple = (0, 0)) -> DataFrame:
        place = [p if isinstance(p, Column) else F.lit(p) for p in position]
        return rows.select(F.lit(topic).alias("topic"), key.alias("record_key"), row_json(columns).alias("value"),
                           place[0].cast("int").alias("kafka_partition"), place[1].cast("bigint").alias("kafka_offset"))

    parts = [records(flats[n], t, F.col("msg_key"), STREAM_COLUMNS[n], tuple(F.col(c) for c in POSITION))
             for n, t in STREAM_TOPICS.items()]
    parts += [records(tables[n], t, F.col(REDUCERS[n].key).cast("string"), [REDUCERS[n].key, *REDUCERS[n].columns])
              for n, t in TABLE_TOPICS.items()]
    parts.append(records(enriched, RESULT_TOPIC, row_json(["order_id", "item_id"]), ENRICHED_COLUMNS))
    everything = reduce(DataFrame.unionByName, parts)
    if brokers:
        publish_topics(everything, POSITION, brokers=brokers)
        return everything
    out = os.path.join(root, "topics")
    publish_topics(everything, POSITION, out)
    return spark.read.schema(everything.withColumn("partition", F.lit(0)).schema).parquet(out)


# ---------------------------------------------------------------------------
# Queries over a folder of landed tables. Each reads ``topic_messages`` and
# writes the topics of its stage under a fresh run folder.

def _topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topics(spark, table_path(data_dir, "topic_messages"))


def publish_derived_topics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enrichment job's seven derived topics, published record by record."""
    root = new_run_folder(spark, "derived_topics")
    return publish_derived_topics(spark, _topics(spark, data_dir), root).select("topic", "record_key", "value")


def _flat_query(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One flat stream written to its topic folder and read back."""
    root = new_run_folder(spark, STREAM_TOPICS[name].lower())
    return write_flat_stream(spark, flat_streams(_topics(spark, data_dir))[name], root, name)


def flatten_customers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers topic records as flat rows, written to CUSTOMERS_STREAM."""
    return _flat_query(spark, data_dir, "customers")


def flatten_orders_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders topic records as flat rows, written to ORDERS_STREAM."""
    return _flat_query(spark, data_dir, "orders")


def flatten_order_items_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order item topic records as flat rows, written to ORDER_ITEMS_STREAM."""
    return _flat_query(spark, data_dir, "items")


def _latest_query(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One keyed table written to its topic folder and read back."""
    root = new_run_folder(spark, TABLE_TOPICS[name].lower())
    flat = flat_streams(_topics(spark, data_dir), distinct=False)[name]
    return write_keyed_table(spark, keyed_table(flat, name), root, name)


def latest_customers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest name and email per customer, written to CUSTOMERS_TABLE."""
    return _latest_query(spark, data_dir, "customers")


def latest_orders_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest customer, date and status per order, written to ORDERS_TABLE."""
    return _latest_query(spark, data_dir, "orders")


def latest_order_items_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest order, product, quantity and price per item, written to ORDER_ITEMS_TABLE."""
    return _latest_query(spark, data_dir, "items")


def join_order_customer_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest orders left-joined to latest customers."""
    tables = keyed_tables(flat_streams(_topics(spark, data_dir), distinct=False))
    return join_order_customer(tables["orders"], tables["customers"])


def join_order_items_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest orders left-joined to their latest items."""
    tables = keyed_tables(flat_streams(_topics(spark, data_dir), distinct=False))
    return join_order_items(tables["orders"], tables["items"])


def orders_aggregated_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: the whole pipeline from raw topics to the ``orders_aggregated`` topic."""
    return run_pipeline(spark, _topics(spark, data_dir), new_run_folder(spark, "orders_aggregated"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the queries above, over views named after the
# landed tables. It decodes the records independently: JSON functions for the
# fields, and base64 bytes turned into a signed integer by hex arithmetic.

DECODED_RECORDS_SQL = """
WITH rec AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key, msg_value
  FROM topic_messages WHERE msg_value IS NOT NULL
),
ok AS (
  SELECT topic, kafka_partition AS p, kafka_offset AS o, msg_value AS v
  FROM rec
  WHERE (CASE WHEN json_valid(msg_value) THEN json_type(msg_value, '$.payload') END) = 'OBJECT'
),
cust AS (
  SELECT p, o, TRY_CAST(json_extract_string(v, '$.payload.CUSTOMER_ID') AS BIGINT) AS customer_id,
         json_extract_string(v, '$.payload.NAME') AS name,
         json_extract_string(v, '$.payload.EMAIL') AS email
  FROM ok WHERE topic = 'erp.APP.CUSTOMERS'
),
ords AS (
  SELECT p, o, TRY_CAST(json_extract_string(v, '$.payload.ORDER_ID') AS BIGINT) AS order_id,
         TRY_CAST(json_extract_string(v, '$.payload.CUSTOMER_ID') AS BIGINT) AS customer_id,
         json_extract_string(v, '$.payload.ORDER_DATE') AS order_date,
         json_extract_string(v, '$.payload.STATUS') AS status
  FROM ok WHERE topic = 'erp.APP.ORDERS'
),
items_raw AS (
  SELECT p, o, TRY_CAST(json_extract_string(v, '$.payload.ITEM_ID') AS BIGINT) AS item_id,
         TRY_CAST(json_extract_string(v, '$.payload.ORDER_ID') AS BIGINT) AS order_id,
         json_extract_string(v, '$.payload.SKU') AS product,
         TRY_CAST(json_extract_string(v, '$.payload.QTY') AS INTEGER) AS quantity,
         json_type(v, '$.payload.UNIT_PRICE') AS pt,
         json_extract_string(v, '$.payload.UNIT_PRICE') AS ps
  FROM ok WHERE topic = 'erp.APP.ORDER_ITEMS'
),
items_b AS (
  SELECT *, CASE WHEN pt = 'VARCHAR' THEN try(from_base64(ps)) END AS pb FROM items_raw
),
items AS (
  SELECT p, o, item_id, order_id, product, quantity,
         CASE WHEN pt = 'VARCHAR' THEN
              (('0x' || hex(pb))::HUGEINT
               - CASE WHEN substr(hex(pb), 1, 1) >= '8' THEN (1::HUGEINT << (8 * octet_length(pb))) ELSE 0 END
              ) / 100.0
              ELSE TRY_CAST(ps AS DOUBLE) END AS price
  FROM items_b
  WHERE pt IS DISTINCT FROM 'VARCHAR' OR (pb IS NOT NULL AND octet_length(pb) BETWEEN 1 AND 8)
),
lc AS (
  SELECT customer_id,
         arg_max(name, p * 1000000000000 + o) FILTER (WHERE name IS NOT NULL) AS name,
         arg_max(email, p * 1000000000000 + o) FILTER (WHERE email IS NOT NULL) AS email
  FROM cust WHERE customer_id IS NOT NULL GROUP BY customer_id
),
lo AS (
  SELECT order_id,
         arg_max(customer_id, p * 1000000000000 + o) FILTER (WHERE customer_id IS NOT NULL) AS customer_id,
         arg_max(order_date, p * 1000000000000 + o) FILTER (WHERE order_date IS NOT NULL) AS order_date,
         arg_max(status, p * 1000000000000 + o) FILTER (WHERE status IS NOT NULL) AS status
  FROM ords WHERE order_id IS NOT NULL GROUP BY order_id
),
li AS (
  SELECT item_id,
         arg_max(order_id, p * 1000000000000 + o) FILTER (WHERE order_id IS NOT NULL) AS order_id,
         arg_max(product, p * 1000000000000 + o) FILTER (WHERE product IS NOT NULL) AS product,
         arg_max(quantity, p * 1000000000000 + o) FILTER (WHERE quantity IS NOT NULL) AS quantity,
         arg_max(price, p * 1000000000000 + o) FILTER (WHERE price IS NOT NULL) AS price
  FROM items WHERE item_id IS NOT NULL GROUP BY item_id
)
"""

FLAT_CUSTOMERS_SQL = DECODED_RECORDS_SQL + """
SELECT p AS kafka_partition, o AS kafka_offset, customer_id, name, email FROM cust
"""

FLAT_ORDERS_SQL = DECODED_RECORDS_SQL + """
SELECT p AS kafka_partition, o AS kafka_offset, order_id, customer_id, order_date, status FROM ords
"""

FLAT_ORDER_ITEMS_SQL = DECODED_RECORDS_SQL + """
SELECT p AS kafka_partition, o AS kafka_offset, item_id, order_id, product, quantity, price FROM items
"""

LATEST_CUSTOMERS_SQL = DECODED_RECORDS_SQL + "SELECT customer_id, name, email FROM lc"

LATEST_ORDERS_SQL = DECODED_RECORDS_SQL + "SELECT order_id, customer_id, order_date, status FROM lo"

LATEST_ORDER_ITEMS_SQL = DECODED_RECORDS_SQL + "SELECT item_id, order_id, product, quantity, price FROM li"

ORDER_CUSTOMER_JOIN_SQL = DECODED_RECORDS_SQL + """
SELECT o.order_id, o.customer_id, c.name AS customer_name, c.email AS customer_email, o.order_date, o.status
FROM lo o LEFT JOIN lc c ON o.customer_id = c.customer_id
"""

ORDER_ITEMS_JOIN_SQL = DECODED_RECORDS_SQL + """
SELECT o.order_id, o.status, i.item_id, i.product, i.quantity, i.price
FROM lo o LEFT JOIN li i ON i.order_id = o.order_id
"""

ORDERS_AGGREGATED_SQL = DECODED_RECORDS_SQL + """
SELECT o.order_id, o.customer_id, c.name AS customer_name, c.email AS customer_email, o.order_date,
       o.status, i.item_id, i.product, i.quantity, i.price
FROM lo o LEFT JOIN lc c ON o.customer_id = c.customer_id
          LEFT JOIN li i ON i.order_id = o.order_id
"""
