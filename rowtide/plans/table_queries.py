"""Queries over the snapshot tables and the statements issued against them.

Statement batches (inserts, updates, deletes) are applied set-based; the new
table and its change events are written under a fresh run folder. Each
``*_query(spark, data_dir)`` reads the tables it names from ``data_dir``.
"""

from __future__ import annotations

import os
import uuid
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.envelope import connect_schema, envelope_json
from rowtide.functions.text import CodePage, transcode
from rowtide.functions.times import utc_day
from rowtide.model import CUSTOMERS, LANDED, ORDER_ITEMS, ORDERS
from rowtide.operators import tables as tbl
from rowtide.operators.numbering import number_rows
from rowtide.session import new_run_folder
from rowtide.sinks.topics import row_json
from rowtide.sources.polling import list_tables, load_cursor, poll_incrementing, poll_modified, save_cursor
from rowtide.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ---------------------------------------------------------------------------
# Statements applied as set-based jobs

NEW_ORDER_COLUMNS = ["request_id", "order_id", "customer_id", "status", "total_amount"]


def inserted_orders(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tbl.insert_with_identity(_t(spark, data_dir, "order_snapshot"),
                                    _t(spark, data_dir, "new_orders"), ORDERS, "request_id",
                                    keep=NEW_ORDER_COLUMNS)


def insert_with_identity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested orders appended with the next identity ids; table and insert events written."""
    root = new_run_folder(spark, "insert_with_identity")
    snapshot = _t(spark, data_dir, "order_snapshot")
    inserted, events = inserted_orders(spark, data_dir)
    events.write.mode("append").parquet(os.path.join(root, "events"))
    written = spark.read.parquet(os.path.join(root, "events"))
    table = snapshot.unionByName(written.select("after.order_id", "after.customer_id", "after.status",
                                                "after.total_amount"))
    table.write.mode("append").parquet(os.path.join(root, "orders"))
    return written.select(F.col("seq").alias("request_id"), "after.order_id", "after.customer_id",
                          "after.status", "after.total_amount")


INSERT_WITH_IDENTITY_SQL = """
SELECT request_id, (SELECT max(order_id) FROM order_snapshot) + row_number() OVER (ORDER BY request_id) AS order_id,
       customer_id, status, total_amount
FROM new_orders
"""


def update_by_key_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status updates applied in statement order; one update event per matched statement."""
    root = new_run_folder(spark, "update_by_key")
    table, events = tbl.update_by_key(_t(spark, data_dir, "order_snapshot"), _t(spark, data_dir, "status_updates"),
                                      ORDERS, "status", "new_status")
    events.write.mode("append").parquet(os.path.join(root, "events"))
    return table.select("order_id", "customer_id", "status", "total_amount", "changed")


UPDATE_BY_KEY_SQL = """
WITH last AS (
  SELECT order_id, arg_max_null(new_status, stmt_id) AS s FROM status_updates GROUP BY order_id
)
SELECT o.order_id, o.customer_id, CASE WHEN l.order_id IS NULL THEN o.status ELSE l.s END AS status,
       o.total_amount, l.order_id IS NOT NULL AS changed
FROM order_snapshot o LEFT JOIN last l ON l.order_id = o.order_id
"""


def apply_quantity_updates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity updates applied in statement order; one update event per matched statement."""
    root = new_run_folder(spark, "apply_quantity_updates")
    table, events = tbl.update_by_key(_t(spark, data_dir, "order_item_snapshot"),
                                      _t(spark, data_dir, "quantity_updates"), ORDER_ITEMS, "qty", "new_qty")
    events.write.mode("append").parquet(os.path.join(root, "events"))
    return table.select("item_id", "order_id", "qty", "changed")


APPLY_QUANTITY_UPDATES_SQL = """
WITH last AS (
  SELECT item_id, arg_max_null(new_qty, stmt_id) AS q FROM quantity_updates GROUP BY item_id
)
SELECT i.item_id, i.order_id, CASE WHEN l.item_id IS NULL THEN i.qty ELSE l.q END AS qty,
       l.item_id IS NOT NULL AS changed
FROM order_item_snapshot i LEFT JOIN last l ON l.item_id = i.item_id
"""


def delete_by_key_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete events for items named by delete statements; the remaining table is written."""
    root = new_run_folder(spark, "delete_by_key")
    remaining, removed = tbl.delete_by_key(_t(spark, data_dir, "order_item_snapshot"),
                                           _t(spark, data_dir, "item_deletes"), ORDER_ITEMS)
    remaining.write.mode("append").parquet(os.path.join(root, "order_items"))
    return removed.select("item_id", "order_id", "sku", "qty", "unit_price")


DELETE_BY_KEY_SQL = """
SELECT item_id, order_id, sku, qty, unit_price FROM order_item_snapshot
WHERE item_id IN (SELECT item_id FROM item_deletes)
"""


def constraint_violations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """NOT NULL, length and key rules broken by the orders a batch would insert."""
    inserted, _ = inserted_orders(spark, data_dir)
    return tbl.constraint_violations(inserted, _t(spark, data_dir, "order_snapshot"), ORDERS, "request_id",
                                     ["customer_id", "status", "total_amount"])


CONSTRAINT_VIOLATIONS_SQL = """
WITH ins AS (
  SELECT request_id, (SELECT max(order_id) FROM order_snapshot) + row_number() OVER (ORDER BY request_id) AS order_id,
         customer_id, status, total_amount FROM new_orders
)
SELECT request_id, 'not_null:customer_id' AS rule FROM ins WHERE customer_id IS NULL
UNION ALL SELECT request_id, 'not_null:status' FROM ins WHERE status IS NULL
UNION ALL SELECT request_id, 'not_null:total_amount' FROM ins WHERE total_amount IS NULL
UNION ALL SELECT request_id, 'length:status' FROM ins WHERE length(status) > 20
UNION ALL SELECT request_id, 'primary_key' FROM ins WHERE order_id IN (SELECT order_id FROM order_snapshot)
"""


def foreign_key_violations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """New orders without a customer, and status updates or items without an order."""
    customers = _t(spark, data_dir, "customer_snapshot")
    orders = _t(spark, data_dir, "order_snapshot")
    a = tbl.foreign_key_violations(_t(spark, data_dir, "new_orders"), customers, "customer_id", "customer_id",
                                   "new_orders", "request_id")
    b = tbl.foreign_key_violations(_t(spark, data_dir, "status_updates"), orders, "order_id", "order_id",
                                   "status_updates", "stmt_id")
    c = tbl.foreign_key_violations(_t(spark, data_dir, "order_item_snapshot"), orders, "order_id", "order_id",
                                   "order_item_snapshot", "item_id")
    return a.unionByName(b).unionByName(c)


FOREIGN_KEY_VIOLATIONS_SQL = """
SELECT 'new_orders' AS child, request_id AS child_id, customer_id AS missing_key FROM new_orders
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_snapshot)
UNION ALL
SELECT 'status_updates', stmt_id, order_id FROM status_updates
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_snapshot)
UNION ALL
SELECT 'order_item_snapshot', item_id, order_id FROM order_item_snapshot
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_snapshot)
"""


# ---------------------------------------------------------------------------
# Snapshot reports

def order_total_mismatch(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose stored total differs from the exact sum of their items' qty * unit_price."""
    sums = items.groupBy("order_id").agg(F.sum(F.col("qty") * F.col("unit_price")).alias("__sum"))
    j = orders.join(sums, "order_id", "left")
    item_sum = F.coalesce(F.col("__sum"), F.lit(0)).cast("decimal(22,2)")
    return (j.withColumn("item_sum", item_sum)
             .where(F.col("total_amount") != F.col("item_sum"))
             .select("order_id", "total_amount", "item_sum",
                     (F.col("total_amount") - F.col("item_sum")).cast("decimal(23,2)").alias("difference")))


def order_total_mismatch_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose stored total differs from the exact sum of their items."""
    return order_total_mismatch(_t(spark, data_dir, "order_snapshot"), _t(spark, data_dir, "order_item_snapshot"))


ORDER_TOTAL_MISMATCH_SQL = """
WITH s AS (SELECT order_id, sum(qty * unit_price) AS item_sum FROM order_item_snapshot GROUP BY order_id)
SELECT o.order_id, o.total_amount, CAST(coalesce(s.item_sum, 0) AS DECIMAL(22,2)) AS item_sum,
       CAST(o.total_amount - coalesce(s.item_sum, 0) AS DECIMAL(23,2)) AS difference
FROM order_snapshot o LEFT JOIN s ON s.order_id = o.order_id
WHERE o.total_amount <> coalesce(s.item_sum, 0)
"""

# Leading and trailing white space, as Java regular expressions define it.
OUTER_SPACE = r"^\s+|\s+$"


def duplicate_customer_emails(customers: DataFrame) -> DataFrame:
    """Customers whose email, trimmed and lower-cased, is shared with another customer."""
    normal = customers.select("customer_id", F.lower(F.regexp_replace("email", OUTER_SPACE, "")).alias("normal_email"))
    sizes = normal.groupBy("normal_email").agg(F.count("*").alias("group_size")).where(F.col("group_size") > 1)
    return normal.join(sizes, "normal_email").select("customer_id", "normal_email", "group_size")


def duplicate_customer_emails_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers sharing an email once case and outer white space are ignored."""
    return duplicate_customer_emails(_t(spark, data_dir, "customer_snapshot"))


DUPLICATE_CUSTOMER_EMAILS_SQL = r"""
WITH n AS (SELECT customer_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS normal_email
           FROM customer_snapshot)
SELECT customer_id, normal_email, count(*) OVER (PARTITION BY normal_email) AS group_size FROM n
QUALIFY count(*) OVER (PARTITION BY normal_email) > 1
"""


def sku_sales(items: DataFrame) -> DataFrame:
    """Units, exact revenue and line count per SKU text (case and spaces count)."""
    return (items.groupBy("sku")
                 .agg(F.sum("qty").cast("bigint").alias("units"),
                      F.sum(F.col("qty") * F.col("unit_price")).cast("decimal(22,2)").alias("revenue"),
                      F.count("*").alias("lines")))


def sku_sales_current_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, revenue and lines per SKU text over the order items."""
    return sku_sales(_t(spark, data_dir, "order_item_snapshot"))


SKU_SALES_CURRENT_SQL = """
SELECT sku, CAST(sum(qty) AS BIGINT) AS units, CAST(sum(qty * unit_price) AS DECIMAL(22,2)) AS revenue,
       count(*) AS lines
FROM order_item_snapshot GROUP BY sku
"""


def order_value_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile of stored totals per status (rank error 1/accuracy)."""
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.25, 0.5, 0.75, 0.99], accuracy)
    return (orders.groupBy("status").agg(q.alias("q"))
                  .select("status", *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])]))


def approx_order_value_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of stored order totals by status."""
    return order_value_quantiles(_t(spark, data_dir, "order_snapshot"))


# ---------------------------------------------------------------------------
# Encoders and repairs of snapshot tables

def envelope_encode(customers: DataFrame, topic: str = CUSTOMERS.topic()) -> DataFrame:
    """Customers as schema-plus-payload JSON records keyed by customer id."""
    schema = connect_schema(CUSTOMERS, topic, ["customer_id", "name", "email"])
    payload = row_json(["customer_id", "name", "email"], ["CUSTOMER_ID", "NAME", "EMAIL"])
    return customers.select(F.col("customer_id").alias("key_id"), envelope_json(schema, payload).alias("value"))


def envelope_encode_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customers snapshot as schema-plus-payload JSON records."""
    return envelope_encode(_t(spark, data_dir, "customer_snapshot"))


def decimal_as_double(df: DataFrame) -> DataFrame:
    """Every decimal column of a table as the nearest double; other columns unchanged."""
    return df.select(*[F.col(f.name).cast("double").alias(f.name) if f.dataType.typeName() == "decimal"
                       else F.col(f.name) for f in df.schema.fields])


def decimal_as_double_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order items snapshot with every decimal column as a double."""
    return decimal_as_double(_t(spark, data_dir, "order_item_snapshot"))


DECIMAL_AS_DOUBLE_SQL = """
SELECT item_id, order_id, sku, qty, CAST(unit_price AS DOUBLE) AS unit_price FROM order_item_snapshot
"""


def ccsid_transcode_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer names repaired from Latin-1 mis-decoding of UTF-8 bytes."""
    customers = _t(spark, data_dir, "customer_snapshot")
    repaired = transcode(F.col("name"), "ISO-8859-1", "UTF-8")
    return customers.select("customer_id", "name", repaired.alias("repaired"),
                            (repaired != F.col("name")).alias("changed"))


def code_page_replica(table: DataFrame, key: str, columns: list[str], page: CodePage) -> DataFrame:
    """A table with its text ``columns`` as bytes of a code page, and how many characters of each were lost."""
    return table.select(key, *[page.encode(F.col(c)).alias(c) for c in columns], *[page.missing(F.col(c)).alias(f"{c}_lost") for c in columns])


# Text columns of the source tables that the remote replica keeps.
REPLICATED_TEXT = ((CUSTOMERS, ["name", "email"]), (ORDERS, ["status"]), (ORDER_ITEMS, ["sku"]))


def ccsid37_replica_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source tables' text stored in code page 37, and what reads back from it."""
    root, page, parts = new_run_folder(spark, "code_page_replica"), CodePage("cp037"), []
    for spec, columns in REPLICATED_TEXT:
        path = os.path.join(root, spec.name)
        code_page_replica(_t(spark, data_dir, LANDED[spec.name][0]), spec.key, columns, page).write.parquet(path)
        stored = spark.read.parquet(path)
        parts += [stored.select(F.lit(spec.name).alias("source_table"), F.col(spec.key).alias("key_id"), F.lit(c).alias("column_name"),
                                F.hex(c).alias("stored"), page.decode(F.col(c)).alias("read_back"), F.col(f"{c}_lost").alias("lost"))
                  for c in columns]
    return reduce(DataFrame.union, parts)


# ---------------------------------------------------------------------------
# Polling sources

def lower_median(df: DataFrame, column: str) -> int | None:
    """The lower middle value of a column, found by distributed numbering."""
    n = df.where(F.col(column).isNotNull()).count()
    if n == 0:
        return None
    k = (n + 1) // 2
    numbered = number_rows(df.where(F.col(column).isNotNull()).select(column), column, out="__k")
    return numbered.where(F.col("__k") == k).first()[0]


def incrementing_poll(spark: SparkSession, table: DataFrame, id_col: str, root: str,
                      start: int | None = None) -> DataFrame:
    """One poll: rows above the saved cursor (or ``start`` on the first run), then save the cursor.

    Each run writes its rows to a new folder under ``root`` and only then
    records the new cursor, the highest id written; a run that fails before
    that repeats rather than skips rows.
    """
    saved = load_cursor(spark, os.path.join(root, "cursor"))
    last = saved[id_col] if saved else start
    out = os.path.join(root, f"rows-{uuid.uuid4().hex[:12]}")
    poll_incrementing(table, id_col, last).write.mode("errorifexists").parquet(out)
    written = spark.read.parquet(out)
    top = written.agg(F.max(id_col)).first()[0]
    save_cursor(spark, os.path.join(root, "cursor"), {id_col: top if top is not None else last})
    return written


def incrementing_poll_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders above a cursor (the median id); the advanced cursor is saved after the write."""
    orders = _t(spark, data_dir, "order_snapshot")
    return incrementing_poll(spark, orders, "order_id", new_run_folder(spark, "incrementing_poll"),
                             lower_median(orders, "order_id"))


INCREMENTING_POLL_SQL = """
WITH m AS (SELECT order_id AS last FROM order_snapshot ORDER BY order_id
           LIMIT 1 OFFSET (SELECT (count(*) + 1) // 2 - 1 FROM order_snapshot))
SELECT order_id, customer_id, status, total_amount FROM order_snapshot WHERE order_id > (SELECT last FROM m)
"""

MODIFIED_SINCE = "2026-03-20T00:00:00Z"


def modified_rows_poll(spark: SparkSession, images: DataFrame, root: str, start: tuple[str, int] = (MODIFIED_SINCE, 0)) -> DataFrame:
    """One poll: rows modified after the saved (time, id) cursor, or ``start`` on the first run; then save the cursor.

    The cursor's time is a number of microseconds since 1970 in UTC, so it means the
    same in every time zone.
    """
    saved = load_cursor(spark, os.path.join(root, "cursor"))
    since = F.timestamp_micros(F.lit(saved["time_us"])) if saved else F.lit(start[0]).cast("timestamp")
    out = os.path.join(root, f"rows-{uuid.uuid4().hex[:12]}")
    poll_modified(images, "entry_ts", "order_id", (since, saved["id"] if saved else start[1]), "seq",
                  ["status", "total_amount"]).write.mode("errorifexists").parquet(out)
    written = spark.read.parquet(out)
    top = written.agg(F.max(F.struct(F.unix_micros("entry_ts").alias("time_us"), F.col("order_id").alias("id")))).first()[0]
    if top is not None:
        save_cursor(spark, os.path.join(root, "cursor"), top.asDict())
    return written


def modified_rows_poll_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order images modified after a (time, id) cursor; the new cursor is saved after the write."""
    changes = _t(spark, data_dir, "order_changes").dropDuplicates(["seq"])
    images = changes.where(F.col("op").isin("c", "u")).select(
        "seq", "entry_ts", F.col("after.order_id").alias("order_id"), "after.status", "after.total_amount")
    return modified_rows_poll(spark, images, new_run_folder(spark, "modified_rows_poll")).select(
        "order_id", "entry_ts", "status", "total_amount")


MODIFIED_ROWS_POLL_SQL = """
SELECT after.order_id AS order_id, entry_ts, arg_max(after.status, seq) AS status,
       arg_max(after.total_amount, seq) AS total_amount
FROM (SELECT DISTINCT * FROM order_changes)
WHERE op IN ('c', 'u') AND (entry_ts > TIMESTAMPTZ '2026-03-20 00:00:00+00'
      OR (entry_ts = TIMESTAMPTZ '2026-03-20 00:00:00+00' AND after.order_id > 0))
GROUP BY 1, 2
"""


def bulk_table_copy(spark: SparkSession, folder: str, out_root: str, prefix: str = "copy-",
                    suffix: str = "_snapshot") -> DataFrame:
    """Copy every table present in ``folder`` to its own topic folder, one record per row.

    Tables are listed on each run, so a table added later is copied next time
    and a dropped one stops.
    """
    copies = []
    for name in list_tables(spark, folder, suffix):
        df = read_table(spark, folder, name)
        first = df.columns[0]
        rec = df.select(F.lit(prefix + name).alias("topic"), F.col(first).cast("bigint").alias("key_id"),
                        row_json(df.columns).alias("value"))
        rec.write.mode("append").parquet(os.path.join(out_root, prefix + name))
        copies.append(spark.read.parquet(os.path.join(out_root, prefix + name)))
    if not copies:
        return spark.createDataFrame([], "topic string, key_id bigint, value string")
    out = copies[0]
    for c in copies[1:]:
        out = out.unionByName(c)
    return out


def bulk_table_copy_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot table present copied to its own topic folder."""
    return bulk_table_copy(spark, data_dir, new_run_folder(spark, "bulk_table_copy"))


def daily_polls(spark: SparkSession, log: DataFrame, root: str, until: date | None = None) -> DataFrame:
    """The polls that are due: each day's new or modified rows, once, up to the day ``until`` (default: the last).

    ``log`` stands in for the polled table: a row becomes visible at its position
    ``seq``, and a day's poll sees what is visible before the first row of a later
    day. So a change with an old modification time that becomes visible late is
    loaded by the next poll. The saved cursor holds the last day polled and the
    position seen; polls that were missed are made up for in one pass. Returns the
    rows written, with their ``poll_day``.
    """
    place = os.path.join(root, "cursor")
    saved = load_cursor(spark, place) or {"day": "", "position": None}
    new = log if saved["position"] is None else log.where(F.col("seq") >= saved["position"])
    days = new.groupBy(utc_day(F.col("entry_ts")).alias("day")).agg(F.min("seq").alias("first")).where("day is not null").collect()
    polls, later = [], None     # (day, first position it does not see), from the last day back
    for day, first in sorted(days, reverse=True):
        polls.append((day, later))
        later = first if later is None else min(first, later)
    due = [(d, p) for d, p in reversed(polls) if d.isoformat() > saved["day"] and (until is None or d <= until)]
    out = os.path.join(root, f"rows-{uuid.uuid4().hex[:12]}")
    seen_by = F.coalesce(*[F.when(F.lit(True) if p is None else F.col("seq") < p, F.lit(d)) for d, p in due], F.lit(None).cast("date"))
    newest = new.withColumn("poll_day", seen_by).where("poll_day is not null").groupBy("poll_day", "order_id").agg(
        F.max_by(F.struct("op", "entry_ts", "after"), "seq").alias("r"))
    newest.where("r.op in ('c', 'u')").select(
        "poll_day", "order_id", F.col("r.entry_ts").alias("modified_ts"), "r.after.customer_id", "r.after.status",
        "r.after.total_amount").write.mode("errorifexists").parquet(out)
    if due:
        day, position = due[-1]
        end = position if position is not None else new.agg(F.max("seq")).first()[0] + 1
        save_cursor(spark, place, {"day": day.isoformat(), "position": end})
    return spark.read.parquet(out)


def poll_orders_daily_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders table polled once a day; the second run goes on from the cursor that the first one saved."""
    log, root = _t(spark, data_dir, "order_changes"), new_run_folder(spark, "daily_polls")
    return daily_polls(spark, log, root, date(2026, 3, 15)).union(daily_polls(spark, log, root))


POLL_ORDERS_DAILY_SQL = """
WITH log AS (SELECT DISTINCT *, CAST(entry_ts AT TIME ZONE 'UTC' AS DATE) AS day FROM order_changes),
polls AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS poll_day FROM log),
seen AS (SELECT poll_day, (SELECT min(seq) FROM log WHERE day > poll_day) AS upto FROM polls),
first AS (SELECT log.*, (SELECT min(poll_day) FROM seen WHERE upto IS NULL OR log.seq < upto) AS poll_day FROM log)
SELECT poll_day, order_id, entry_ts AS modified_ts, after.customer_id AS customer_id, after.status AS status,
       after.total_amount AS total_amount
FROM first QUALIFY row_number() OVER (PARTITION BY poll_day, order_id ORDER BY seq DESC) = 1 AND op <> 'd'
"""
