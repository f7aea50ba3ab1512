"""Queries over the landed capture topics: scanning, decoding, repair and health.

Each ``*_query(spark, data_dir)`` reads ``topic_messages`` from ``data_dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.functions.decimals import base64_decimal_valid, base64_to_decimal
from rowtide.functions.envelope import DOC, FIELD_ARRAY, PAYLOAD, Field, deleted_flag, field_column, money_bad, \
    money_is_text, parse_envelope, wire_value
from rowtide.functions.text import sanitize_name
from rowtide.model import CUSTOMERS, ORDER_ITEMS, ORDERS
from rowtide.operators.sequence import max_before, previous_in_group
from rowtide.session import new_run_folder, staged
from rowtide.sources.dump import read_dump
from rowtide.sources.tables import table_path
from rowtide.sources.topics import RECORD_ID, distinct_positions, distinct_records, include_topics, read_topics, topic_records

CAPTURE_TOPICS = [t.topic() for t in (CUSTOMERS, ORDERS, ORDER_ITEMS)]
MONEY_WIRE = {ORDERS.topic(): "TOTAL_AMOUNT", ORDER_ITEMS.topic(): "UNIT_PRICE"}

ENVELOPE_ORDER_FIELDS = [
    Field("order_id", "ORDER_ID", "bigint"),
    Field("customer_id", "CUSTOMER_ID", "bigint"),
    Field("order_date", "ORDER_DATE", "string"),
    Field("status", "STATUS", "string"),
    Field("total_amount", "TOTAL_AMOUNT", "decimal(12,2)", kind="money"),
]


def _topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topics(spark, table_path(data_dir, "topic_messages"))


# ---------------------------------------------------------------------------
# Scans and filters

def topic_scan(topics: DataFrame) -> DataFrame:
    """Every landed record once, columns unchanged, tombstones kept."""
    return distinct_records(topics).select("topic", "kafka_partition", "kafka_offset", "msg_key",
                                           "msg_value", "msg_ts")


def topic_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed capture record once, unchanged."""
    return topic_scan(_topics(spark, data_dir))


TOPIC_SCAN_SQL = """
SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key, msg_value, msg_ts FROM topic_messages
"""

INCLUDED_TOPICS = ["erp.APP.ORDERS", "erp.APP.ORDER_ITEMS"]


def table_include_filter_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the ORDERS and ORDER_ITEMS topics only; copies stay copies."""
    return include_topics(_topics(spark, data_dir), INCLUDED_TOPICS)


TABLE_INCLUDE_FILTER_SQL = """
SELECT topic, kafka_partition, kafka_offset, msg_key, msg_value, msg_ts FROM topic_messages
WHERE topic IN ('erp.APP.ORDERS', 'erp.APP.ORDER_ITEMS')
"""


# ---------------------------------------------------------------------------
# Decoding with a reject output

def reject_reason(money_wire: list[str]) -> F.Column:
    """Why a non-tombstone record cannot be decoded, or NULL when it can."""
    bad_money = F.lit(False)
    for name in money_wire:
        bad_money = bad_money | money_bad(name)
    return (F.when(~F.col("is_decodable"), F.lit("not_json"))
             .when(bad_money, F.lit("bad_amount")))


def classify_records(records: DataFrame, fields: list[Field]) -> DataFrame:
    """Every record typed by the declared fields, with ``reason`` set for rejects.

    Tombstones are kept (flagged, fields NULL); a value that is not a JSON
    object with a payload object, or whose money field is an invalid encoding,
    gets a reason and NULL fields.
    """
    money = [f.wire for f in fields if f.kind == "money"]
    parsed = parse_envelope(records).withColumn(
        "reason", F.when(~F.col("is_tombstone"), reject_reason(money)))
    usable = ~F.col("is_tombstone") & F.col("reason").isNull()
    return parsed.select(
        "topic", "kafka_partition", "kafka_offset",
        *[F.when(usable, field_column(f)).alias(f.column) for f in fields],
        F.when(F.col("is_tombstone"), F.lit(False)).otherwise(deleted_flag()).alias("deleted"),
        F.col("is_tombstone").alias("tombstone"), "reason")


def decode_with_rejects(records: DataFrame, fields: list[Field]) -> tuple[DataFrame, DataFrame]:
    """Typed rows (tombstones included, flagged) and the rejected records with a reason."""
    classified = classify_records(records, fields)
    good = classified.where(F.col("reason").isNull()).select(
        "kafka_partition", "kafka_offset", *[f.column for f in fields], "deleted", "tombstone")
    rejected = classified.where(F.col("reason").isNotNull()).select(
        "topic", "kafka_partition", "kafka_offset", "reason")
    return good, rejected


def envelope_decode_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ORDERS topic typed by its declared envelope; rejects written with a reason.

    Records are decoded once: both outcomes are written by one job as
    ``outcome=decoded`` and ``outcome=rejected`` folders, and the decoded rows
    are read back from the written output.
    """
    records = topic_records(_topics(spark, data_dir), ORDERS.topic(), dedup=False)
    classified = distinct_positions(classify_records(records, ENVELOPE_ORDER_FIELDS), RECORD_ID).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("decoded")).otherwise(F.lit("rejected")))
    path = os.path.join(new_run_folder(spark, "envelope_decode"), "records")
    classified.write.mode("append").partitionBy("outcome").parquet(path)
    written = spark.read.schema(classified.schema).parquet(path)
    return written.where(F.col("outcome") == "decoded").select(
        "kafka_partition", "kafka_offset", *[f.column for f in ENVELOPE_ORDER_FIELDS], "deleted", "tombstone")


def decode_rejects(topics: DataFrame) -> DataFrame:
    """Undecodable records per (topic, reason): count and lowest offset."""
    parsed = parse_envelope(include_topics(topics, CAPTURE_TOPICS).where(F.col("msg_value").isNotNull()))
    bad_money = F.lit(False)
    for topic, wire in MONEY_WIRE.items():
        bad_money = bad_money | ((F.col("topic") == topic) & money_bad(wire))
    reason = F.when(~F.col("is_decodable"), F.lit("not_json")).when(bad_money, F.lit("bad_amount"))
    rejected = parsed.select(*RECORD_ID, reason.alias("reason")).where(F.col("reason").isNotNull())
    return (distinct_positions(rejected, RECORD_ID)
                  .groupBy("topic", "reason")
                  .agg(F.count("*").alias("records"), F.min("kafka_offset").alias("first_offset")))


def decode_rejects_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecodable capture records counted by topic and reason."""
    return decode_rejects(_topics(spark, data_dir))


# Reference SQL shared by the decoding checks: distinct records, a JSON object
# with a payload object, money fields as base64 text checked by DuckDB.
_RECORDS_SQL = """
WITH rec AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key, msg_value FROM topic_messages
),
typed AS (
  SELECT *,
         msg_value IS NULL AS tombstone,
         COALESCE((CASE WHEN json_valid(msg_value) THEN json_type(msg_value, '$.payload') END) = 'OBJECT',
                  FALSE) AS decodable
  FROM rec
),
money AS (
  SELECT *,
         CASE WHEN decodable THEN json_type(msg_value, '$.payload.' ||
              CASE topic WHEN 'erp.APP.ORDERS' THEN 'TOTAL_AMOUNT' ELSE 'UNIT_PRICE' END) END AS mt,
         CASE WHEN decodable THEN json_extract_string(msg_value, '$.payload.' ||
              CASE topic WHEN 'erp.APP.ORDERS' THEN 'TOTAL_AMOUNT' ELSE 'UNIT_PRICE' END) END AS ms
  FROM typed
),
bytes AS (
  SELECT *, CASE WHEN mt = 'VARCHAR' THEN try(from_base64(ms)) END AS mb FROM money
),
checked AS (
  SELECT *,
         topic IN ('erp.APP.ORDERS', 'erp.APP.ORDER_ITEMS') AND mt = 'VARCHAR'
           AND (mb IS NULL OR octet_length(mb) NOT BETWEEN 1 AND 8) AS bad_amount,
         CASE WHEN mt = 'VARCHAR' AND mb IS NOT NULL AND octet_length(mb) BETWEEN 1 AND 8 THEN
           CAST((('0x' || hex(mb))::HUGEINT
                 - CASE WHEN substr(hex(mb), 1, 1) >= '8' THEN (1::HUGEINT << (8 * octet_length(mb))) ELSE 0 END)
                AS DECIMAL(38,0)) / 100 END AS decoded
  FROM bytes
)
"""

DECODE_REJECTS_SQL = _RECORDS_SQL + """
SELECT topic, reason, count(*) AS records, min(kafka_offset) AS first_offset
FROM (SELECT topic, kafka_offset,
             CASE WHEN NOT decodable THEN 'not_json' WHEN bad_amount THEN 'bad_amount' END AS reason
      FROM checked
      WHERE NOT tombstone AND topic IN ('erp.APP.CUSTOMERS', 'erp.APP.ORDERS', 'erp.APP.ORDER_ITEMS'))
WHERE reason IS NOT NULL
GROUP BY topic, reason
"""

ENVELOPE_DECODE_SQL = _RECORDS_SQL + """
SELECT kafka_partition, kafka_offset,
       TRY_CAST(json_extract_string(msg_value, '$.payload.ORDER_ID') AS BIGINT) AS order_id,
       TRY_CAST(json_extract_string(msg_value, '$.payload.CUSTOMER_ID') AS BIGINT) AS customer_id,
       json_extract_string(msg_value, '$.payload.ORDER_DATE') AS order_date,
       json_extract_string(msg_value, '$.payload.STATUS') AS status,
       CASE WHEN mt = 'VARCHAR' THEN CAST(decoded AS DECIMAL(12,2)) ELSE TRY_CAST(ms AS DECIMAL(12,2)) END
         AS total_amount,
       CASE WHEN tombstone THEN FALSE
            ELSE COALESCE(json_extract_string(msg_value, '$.payload.__deleted') = 'true', FALSE) END AS deleted,
       tombstone
FROM checked
WHERE topic = 'erp.APP.ORDERS' AND (tombstone OR (decodable AND NOT bad_amount))
"""


def decimal_precise(topics: DataFrame) -> DataFrame:
    """Byte-encoded money of ORDERS and ORDER_ITEMS records decoded exactly, invalid text flagged."""
    parsed = parse_envelope(include_topics(topics, list(MONEY_WIRE))).where(F.col("is_decodable"))
    encoded = F.coalesce(*[F.when((F.col("topic") == topic) & money_is_text(name), wire_value(name, "string"))
                           for topic, name in MONEY_WIRE.items()])
    text = distinct_positions(parsed.select(*RECORD_ID, encoded.alias("encoded")).where("encoded is not null"), RECORD_ID)
    return text.select("topic", "kafka_partition", "kafka_offset", "encoded",
                       base64_to_decimal(F.col("encoded")).alias("amount"),
                       base64_decimal_valid(F.col("encoded")).alias("valid"))


def decimal_precise_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-encoded money fields decoded exactly, invalid encodings flagged."""
    return decimal_precise(_topics(spark, data_dir))


DECIMAL_PRECISE_SQL = _RECORDS_SQL + """
SELECT topic, kafka_partition, kafka_offset, ms AS encoded, CAST(decoded AS DECIMAL(12,2)) AS amount,
       decoded IS NOT NULL AS valid
FROM checked
WHERE topic IN ('erp.APP.ORDERS', 'erp.APP.ORDER_ITEMS') AND decodable AND mt = 'VARCHAR'
"""


# ---------------------------------------------------------------------------
# Schemas carried by the records

def embedded_fields(records: DataFrame) -> DataFrame:
    """One row per field of each distinct embedded schema: (schema_text, pos, field...)."""
    parsed = parse_envelope(records).where(F.col("is_decodable"))
    schemas = (parsed.select(F.to_json(F.try_variant_get(F.col(DOC), "$.schema", "variant")).alias("schema_text"))
                     .where(F.col("schema_text").isNotNull())
                     .distinct())
    fields = F.try_variant_get(F.try_parse_json(F.col("schema_text")), "$.fields", FIELD_ARRAY)
    return schemas.select("schema_text", F.posexplode(fields).alias("pos", "f")).select(
        "schema_text", "pos", "f.field", "f.type", "f.optional", "f.name", "f.parameters")


def embedded_schema_decode(topics: DataFrame, topic: str = ORDERS.topic()) -> DataFrame:
    """The union of a topic's schema versions: (field, type), optional flag, version count."""
    fields = embedded_fields(topic_records(topics, topic, dedup=False))
    return (fields.groupBy("field", "type")
                  .agg(F.bool_or("optional").alias("optional"),
                       F.count_distinct("schema_text").alias("versions")))


def embedded_schema_decode_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The union of the schema versions carried by the ORDERS records."""
    return embedded_schema_decode(_topics(spark, data_dir))


EMBEDDED_SCHEMA_DECODE_SQL = """
WITH rec AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_value FROM topic_messages
  WHERE topic = 'erp.APP.ORDERS' AND msg_value IS NOT NULL
),
ok AS (
  SELECT msg_value FROM rec
  WHERE (CASE WHEN json_valid(msg_value) THEN json_type(msg_value, '$.payload') END) = 'OBJECT'
),
schemas AS (
  SELECT DISTINCT json_extract(msg_value, '$.schema')::VARCHAR AS s FROM ok
),
fields AS (
  SELECT s, unnest(from_json(json_extract(s, '$.fields'),
                            '[{"type":"VARCHAR","optional":"BOOLEAN","field":"VARCHAR"}]')) AS f
  FROM schemas
)
SELECT f.field AS field, f.type AS type, bool_or(f.optional) AS optional, count(DISTINCT s) AS versions
FROM fields GROUP BY f.field, f.type
"""


def schemaless_json(topics: DataFrame, topic: str = CUSTOMERS.topic()) -> DataFrame:
    """Records as bare JSON payloads with string keys; tombstones keep a NULL value."""
    parsed = parse_envelope(topic_records(topics, topic, dedup=False))
    rows = parsed.where(F.col("is_tombstone") | F.col("is_decodable")).select(
        "kafka_partition", "kafka_offset", F.col("msg_key").alias("key"), F.to_json(F.col(PAYLOAD)).alias("value"))
    return distinct_positions(rows, ["kafka_partition", "kafka_offset"])


def schemaless_json_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers records as bare JSON payloads with string keys."""
    return schemaless_json(_topics(spark, data_dir))


def sanitize_field_names(topics: DataFrame) -> DataFrame:
    """Every payload field name per topic with its safe identifier.

    Fails before returning when two names of one topic sanitize to the same
    identifier; the check aggregates names only, never records.
    """
    parsed = parse_envelope(topics.where(F.col("msg_value").isNotNull())).where(F.col("is_decodable"))
    names = (parsed.select("topic", F.explode(F.json_object_keys(F.to_json(F.col(PAYLOAD)))).alias("original"))
                   .distinct()
                   .withColumn("sanitized", sanitize_name(F.col("original"))))
    names = staged(names, "field_names")        # a few names for each topic
    collisions = names.groupBy("topic", "sanitized").agg(F.count("*").alias("n")).where(F.col("n") > 1).collect()
    if collisions:
        listed = ", ".join(f"{r['topic']}:{r['sanitized']}" for r in collisions)
        raise ValueError(f"field names collide after sanitizing: {listed}")
    return names


def sanitize_field_names_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload field names per topic with their safe identifiers."""
    return sanitize_field_names(_topics(spark, data_dir))


SANITIZE_FIELD_NAMES_SQL = """
WITH rec AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_value FROM topic_messages
             WHERE msg_value IS NOT NULL),
ok AS (SELECT * FROM rec WHERE (CASE WHEN json_valid(msg_value) THEN json_type(msg_value, '$.payload') END) = 'OBJECT'),
names AS (SELECT DISTINCT topic, unnest(json_keys(json_extract(msg_value, '$.payload'))) AS original FROM ok)
SELECT topic, original,
       CASE WHEN regexp_matches(regexp_replace(original, '[^A-Za-z0-9_]', '_', 'g'), '^[0-9]')
            THEN '_' || regexp_replace(original, '[^A-Za-z0-9_]', '_', 'g')
            ELSE regexp_replace(original, '[^A-Za-z0-9_]', '_', 'g') END AS sanitized
FROM names
"""


# ---------------------------------------------------------------------------
# Saved dumps

def topic_dump_scan(spark: SparkSession, path: str) -> DataFrame:
    """Customers records from a dump of pretty-printed objects, numbered in file order."""
    dump = read_dump(spark, path)
    parsed = parse_envelope(dump, value="text")
    return parsed.select("ordinal", *[field_column(f) for f in [
        Field("customer_id", "CUSTOMER_ID", "bigint"), Field("name", "NAME", "string"),
        Field("email", "EMAIL", "string")]])


# ---------------------------------------------------------------------------
# Compaction, redelivery and partition health

def log_compaction(topics: DataFrame) -> DataFrame:
    """The last record of every (topic, key), tombstones of deleted keys kept."""
    pos = F.struct("kafka_partition", "kafka_offset")
    last = (include_topics(topics, CAPTURE_TOPICS)       # copies of a record cannot change which one is the last
            .groupBy("topic", "msg_key")
            .agg(F.max_by(F.struct("kafka_partition", "kafka_offset", "msg_value"), pos).alias("r")))
    return last.select("topic", "msg_key", "r.kafka_partition", "r.kafka_offset", "r.msg_value")


def log_compaction_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last record of every topic key, tombstones kept."""
    return log_compaction(_topics(spark, data_dir))


LOG_COMPACTION_SQL = """
SELECT topic, msg_key, arg_max(kafka_partition, kafka_partition * 1000000000000 + kafka_offset) AS kafka_partition,
       max(kafka_offset) AS kafka_offset,
       arg_max_null(msg_value, kafka_partition * 1000000000000 + kafka_offset) AS msg_value
FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key, msg_value FROM topic_messages
      WHERE topic IN ('erp.APP.CUSTOMERS', 'erp.APP.ORDERS', 'erp.APP.ORDER_ITEMS'))
GROUP BY topic, msg_key
"""


def dedup_deliveries(topics: DataFrame) -> DataFrame:
    """Drop repeated deliveries: a record equal to the key's previous record is a copy.

    Catches identical landings and runs re-sent after a restart. A later equal
    value after a different one is a new change and stays.
    """
    # Values are long: they are compared by digest, so that only short rows are ordered by key.
    digests = distinct_records(topics.withColumn("digest", F.unhex(F.sha2("msg_value", 256))), [*RECORD_ID, "msg_key", "digest"])
    with_prev = previous_in_group(digests, ["topic", "kafka_partition", "msg_key"], "kafka_offset", ["digest"])
    repeat = F.col("prev_kafka_offset").isNotNull() & F.col("prev_digest").eqNullSafe(F.col("digest"))
    return distinct_records(topics, [*RECORD_ID, "msg_key", "msg_value"]).join(
        with_prev.where(repeat).select(*RECORD_ID), RECORD_ID, "left_anti")


def dedup_deliveries_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture records without their repeated deliveries."""
    return dedup_deliveries(_topics(spark, data_dir))


DEDUP_DELIVERIES_SQL = """
WITH rec AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key, msg_value FROM topic_messages
),
lagged AS (
  SELECT *, lag(kafka_offset) OVER w AS prev_offset, lag(msg_value) OVER w AS prev_value
  FROM rec WINDOW w AS (PARTITION BY topic, kafka_partition, msg_key ORDER BY kafka_offset)
)
SELECT topic, kafka_partition, kafka_offset, msg_key, msg_value FROM lagged
WHERE prev_offset IS NULL OR prev_value IS DISTINCT FROM msg_value
"""


def partition_progress(topics: DataFrame) -> DataFrame:
    """Per topic partition: offset range, record count, gaps and latest append time."""
    return (distinct_records(topics, ["topic", "kafka_partition", "kafka_offset", "msg_ts"])
            .groupBy("topic", "kafka_partition")
            .agg(F.min("kafka_offset").alias("min_offset"), F.max("kafka_offset").alias("max_offset"),
                 F.count("*").alias("records"), F.max("msg_ts").alias("latest_ts"))
            .withColumn("gaps", F.col("max_offset") - F.col("min_offset") + 1 - F.col("records"))
            .select("topic", "kafka_partition", "min_offset", "max_offset", "records", "gaps", "latest_ts"))


def partition_progress_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset range, record count, gaps and latest append time per topic partition."""
    return partition_progress(_topics(spark, data_dir))


PARTITION_PROGRESS_SQL = """
SELECT topic, kafka_partition, min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset,
       count(*) AS records, max(kafka_offset) - min(kafka_offset) + 1 - count(*) AS gaps,
       max(msg_ts) AS latest_ts
FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_ts FROM topic_messages)
GROUP BY topic, kafka_partition
"""


def late_records(topics: DataFrame) -> DataFrame:
    """Records appended earlier than some lower offset of their partition, with the lateness."""
    records = distinct_records(topics, ["topic", "kafka_partition", "kafka_offset", "msg_ts"])
    with_max = max_before(records, ["topic", "kafka_partition"], "kafka_offset", "msg_ts", "prior_max")
    return (with_max.where(F.col("msg_ts") < F.col("prior_max"))
                    .select("topic", "kafka_partition", "kafka_offset",
                            (F.unix_micros("prior_max") - F.unix_micros("msg_ts")).alias("lateness_us")))


def late_records_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records appended earlier than a lower offset of their partition, with the lateness."""
    return late_records(_topics(spark, data_dir))


LATE_RECORDS_SQL = """
WITH rec AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_ts FROM topic_messages),
m AS (
  SELECT *, max(msg_ts) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM rec
)
SELECT topic, kafka_partition, kafka_offset, epoch_us(prior_max) - epoch_us(msg_ts) AS lateness_us
FROM m WHERE msg_ts < prior_max
"""


def top_changed_keys(topics: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keys with the most records per topic, ties broken by key.

    The rank filter lets Spark keep only the top rows per topic in each task
    before the shuffle (window group limit), so no topic is gathered whole.
    """
    counts = (distinct_records(topics, ["topic", "kafka_partition", "kafka_offset", "msg_key"])
              .groupBy("topic", "msg_key").agg(F.count("*").alias("records")))
    w = Window.partitionBy("topic").orderBy(F.col("records").desc(), F.col("msg_key").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
                  .where(F.col("rank") <= k)
                  .select("topic", "rank", "msg_key", "records"))


def top_changed_keys_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten keys with the most records per topic."""
    return top_changed_keys(_topics(spark, data_dir))


TOP_CHANGED_KEYS_SQL = """
SELECT topic, rank, msg_key, records FROM (
  SELECT topic, msg_key, count(*) AS records,
         CAST(row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, msg_key ASC) AS INTEGER) AS rank
  FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key FROM topic_messages)
  GROUP BY topic, msg_key
) WHERE rank <= 10
"""


def heavy_keys(topics: DataFrame, threshold: float = 0.0075) -> DataFrame:
    """Keys carrying at least ``threshold`` of their topic's records.

    Shares are exact: key counts are aggregated map-side, so a hot key costs
    one row per task, and the per-topic totals join back as a handful of rows.
    Exact shares meet any error bound, and the threshold sits between the
    must-report (1%) and must-not-report (0.5%) levels.
    """
    counts = (distinct_records(topics, ["topic", "kafka_partition", "kafka_offset", "msg_key"])
              .groupBy("topic", "msg_key").agg(F.count("*").alias("n")))
    totals = counts.groupBy("topic").agg(F.sum("n").alias("total"))
    return (counts.join(totals, "topic")
                  .select("topic", "msg_key", (F.col("n") / F.col("total")).alias("share"))
                  .where(F.col("share") >= F.lit(threshold)))


def approx_heavy_keys_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys carrying at least one percent of their topic's records."""
    return heavy_keys(_topics(spark, data_dir))


APPROX_HEAVY_KEYS_SQL = """
WITH c AS (
  SELECT topic, msg_key, count(*) AS n
  FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key FROM topic_messages)
  GROUP BY topic, msg_key
)
SELECT topic, msg_key, n / sum(n) OVER (PARTITION BY topic) AS share FROM c
QUALIFY n / sum(n) OVER (PARTITION BY topic) >= 0.0075
"""

