"""Business documents booked from the journal: shipping invoices and the sales ledger.

Both start from the snapshot tables and take every later change at its journal
position, so a document shows the data as they stood at that moment.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.functions.times import utc_day
from rowtide.model import CUSTOMERS, ORDER_ITEMS, ORDERS, TableSpec
from rowtide.operators.capture import after_snapshot
from rowtide.operators.sequence import max_before, next_in_group, width_for
from rowtide.operators.state import dedup_log
from rowtide.plans.capture_queries import _log, _logs, _snap, _snaps, apply_changes, shared_position, snapshot_position
from rowtide.session import new_run_folder
from rowtide.sinks import mqtt
from rowtide.sinks.topics import row_json

INVOICE_ROUTE = "orders/invoices"
INVOICE_COLUMNS = ["order_id", "seq", "shipped_ts", "customer_id", "customer_name", "customer_email", "total_amount", "items"]


def row_versions(snapshot: DataFrame, changes: DataFrame, spec: TableSpec, position: int | None) -> DataFrame:
    """Snapshot rows and later images: key, columns, ``gone`` and the position ``since`` which they hold."""
    others = [(c, t) for c, t in spec.columns if c != spec.key]
    base = snapshot.select(spec.key, F.lit(-1).cast("bigint").alias("since"), F.lit(False).alias("gone"),
                           *[(F.col(c) if c in snapshot.columns else F.lit(None)).cast(t).alias(c) for c, t in others])
    log = dedup_log(after_snapshot(changes, position))
    return base.unionByName(log.select(spec.key, F.col("seq").alias("since"), (F.col("op") == "d").alias("gone"),
                                       *[F.col(f"after.{c}").alias(c) for c, _ in others]))


def shipping_invoices(snapshots: dict[str, DataFrame], logs: dict[str, DataFrame]) -> DataFrame:
    """One row per order that ships, with its customer and items as they stood then.

    The customer is the last version before the invoice, found in slices of the
    journal, so that a customer with many orders is spread over tasks. An order
    has one invoice, so its item versions meet one row each.
    """
    position, width = shared_position(logs), width_for(logs["ORDERS"], "seq")
    log = after_snapshot(logs["ORDERS"], position)
    ships = (F.col("after.status") == "SHIPPED") & ~F.coalesce(F.col("before.status") == "SHIPPED", F.lit(False))
    first = log.where(ships).groupBy("order_id").agg(F.min_by(F.struct(
        "seq", F.col("entry_ts").alias("shipped_ts"), "after.customer_id", "after.total_amount"), "seq").alias("r"))
    invoices = first.select("order_id", "r.*")

    customers = row_versions(snapshots["CUSTOMERS"], logs["CUSTOMERS"], CUSTOMERS, position).select(
        "customer_id", F.col("since").alias("seq"), F.struct("since", "gone", "name", "email").alias("version"))
    events = customers.unionByName(invoices, allowMissingColumns=True)
    known = max_before(events, ["customer_id"], "seq", "version", "customer", width).where("order_id is not null")
    present = ~F.col("customer.gone")

    items = next_in_group(row_versions(snapshots["ORDER_ITEMS"], logs["ORDER_ITEMS"], ORDER_ITEMS, position),
                          ["item_id"], "since", [], width)
    shipped = items.where(~F.col("gone")).join(invoices.select("order_id", "seq"), "order_id").where(
        (F.col("since") <= F.col("seq")) & (F.col("next_since").isNull() | (F.col("next_since") > F.col("seq"))))
    lists = shipped.groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct("item_id", "sku", "qty", "unit_price"))).alias("items"))
    return known.join(lists, "order_id", "left").select(
        "order_id", "seq", "shipped_ts", "customer_id", F.when(present, F.col("customer.name")).alias("customer_name"),
        F.when(present, F.col("customer.email")).alias("customer_email"), "total_amount",
        F.coalesce("items", F.array().cast(lists.schema["items"].dataType)).alias("items"))


def shipping_invoices_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One billing event per shipped order, written and then published to its MQTT route."""
    root = new_run_folder(spark, "shipping_invoices")
    path = os.path.join(root, "invoices")
    shipping_invoices(_snaps(spark, data_dir), _logs(spark, data_dir)).write.parquet(path)
    invoices = spark.read.parquet(path)
    mqtt.publish(invoices.select(F.lit(INVOICE_ROUTE).alias("target"), F.col("order_id").cast("string").alias("key"),
                                 row_json(INVOICE_COLUMNS).alias("payload"), F.lit(0).alias("kafka_partition"),
                                 F.col("seq").alias("kafka_offset")), os.path.join(root, "receipts"))
    return invoices


def invoice_corrections(invoices: DataFrame, snapshots: dict[str, DataFrame], logs: dict[str, DataFrame]) -> DataFrame:
    """What was billed and what stands now, for every item of an invoiced order where the two differ.

    An item that moved to another order is credited to the first one; an order that
    no longer exists has no items.
    """
    position = shared_position(logs)
    orders, items = (apply_changes(snapshots[s.name], logs[s.name], s, position) for s in (ORDERS, ORDER_ITEMS))
    line = F.struct("sku", "qty", "unit_price")
    key = ["order_id", "item_id"]
    billed = invoices.select("order_id", F.explode("items").alias("i")).select("order_id", "i.*").select(*key, line.alias("billed"))
    invoiced = invoices.select("order_id").join(orders.select("order_id"), "order_id", "left_semi")
    current = items.select(*key, line.alias("current")).join(invoiced, "order_id", "left_semi")

    def amount(side: str) -> Column:
        return F.coalesce(F.col(f"{side}.qty") * F.col(f"{side}.unit_price"), F.lit(0))

    both = billed.join(current, key, "full_outer").where(~F.col("billed").eqNullSafe(F.col("current")))
    return both.select(*key, "billed", "current", (amount("current") - amount("billed")).cast("decimal(23,2)").alias("difference"))


def invoice_corrections_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per invoiced order and item: what was billed, what stands now, and the amount to charge or credit."""
    snapshots, logs = _snaps(spark, data_dir), _logs(spark, data_dir)
    return invoice_corrections(shipping_invoices(snapshots, logs), snapshots, logs)


SHIPPING_INVOICES_SQL = """
WITH pos AS (SELECT min(seq) AS p FROM (
    SELECT seq, entry_ts FROM customer_changes UNION ALL SELECT seq, entry_ts FROM order_changes
    UNION ALL SELECT seq, entry_ts FROM order_item_changes) WHERE entry_ts > TIMESTAMPTZ '2026-03-02 00:00:00+00'),
c AS (SELECT DISTINCT * FROM customer_changes WHERE seq >= (SELECT p FROM pos)),
o AS (SELECT DISTINCT * FROM order_changes WHERE seq >= (SELECT p FROM pos)),
i AS (SELECT DISTINCT * FROM order_item_changes WHERE seq >= (SELECT p FROM pos)),
inv AS (SELECT * FROM o WHERE after.status = 'SHIPPED' AND before.status IS DISTINCT FROM 'SHIPPED'
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1),
cv AS (SELECT customer_id, -1 AS since, 'r' AS op, name, email FROM customer_snapshot
       UNION ALL SELECT customer_id, seq, op, after.name, after.email FROM c),
iv AS (SELECT *, lead(since) OVER (PARTITION BY item_id ORDER BY since) AS until FROM (
       SELECT item_id, -1 AS since, 'r' AS op, order_id, sku, qty, unit_price FROM order_item_snapshot
       UNION ALL SELECT item_id, seq, op, after.order_id, after.sku, after.qty, after.unit_price FROM i)),
named AS (SELECT inv.order_id, arg_max({'n': name, 'e': email, 'op': cv.op}, since) AS v
          FROM inv JOIN cv ON cv.customer_id = inv.after.customer_id AND since < inv.seq GROUP BY inv.order_id),
listed AS (SELECT inv.order_id, list({'item_id': item_id, 'sku': sku, 'qty': qty, 'unit_price': unit_price}
                                     ORDER BY item_id) AS items
           FROM inv JOIN iv ON iv.order_id = inv.order_id AND iv.op <> 'd' AND since <= inv.seq
                AND (until IS NULL OR until > inv.seq) GROUP BY inv.order_id)
SELECT inv.order_id, inv.seq, inv.entry_ts AS shipped_ts, inv.after.customer_id AS customer_id,
       CASE WHEN v.op <> 'd' THEN v.n END AS customer_name, CASE WHEN v.op <> 'd' THEN v.e END AS customer_email,
       inv.after.total_amount AS total_amount, coalesce(items, []) AS items
FROM inv LEFT JOIN named USING (order_id) LEFT JOIN listed USING (order_id)
"""

INVOICE_CORRECTIONS_SQL = f"""
WITH invoices AS ({SHIPPING_INVOICES_SQL}),
pos AS (SELECT min(seq) AS p FROM (
    SELECT seq, entry_ts FROM customer_changes UNION ALL SELECT seq, entry_ts FROM order_changes
    UNION ALL SELECT seq, entry_ts FROM order_item_changes) WHERE entry_ts > TIMESTAMPTZ '2026-03-02 00:00:00+00'),
o AS (SELECT order_id, arg_max(op, seq) AS op FROM (
      SELECT order_id, -1 AS seq, 'r' AS op FROM order_snapshot
      UNION ALL SELECT order_id, seq, op FROM order_changes WHERE seq >= (SELECT p FROM pos)) GROUP BY order_id),
i AS (SELECT item_id, arg_max({{'op': op, 'o': order_id, 'l': {{'sku': sku, 'qty': qty, 'unit_price': unit_price}}}}, seq) AS r FROM (
      SELECT item_id, -1 AS seq, 'r' AS op, order_id, sku, qty, unit_price FROM order_item_snapshot
      UNION ALL SELECT item_id, seq, op, after.order_id, after.sku, after.qty, after.unit_price
      FROM order_item_changes WHERE seq >= (SELECT p FROM pos)) GROUP BY item_id),
c AS (SELECT r.o AS order_id, item_id, r.l AS current FROM i WHERE r.op <> 'd' AND r.o IN (SELECT order_id FROM o WHERE op <> 'd')
      AND r.o IN (SELECT order_id FROM invoices)),
b AS (SELECT order_id, x.item_id AS item_id, {{'sku': x.sku, 'qty': x.qty, 'unit_price': x.unit_price}} AS billed
      FROM (SELECT order_id, unnest(items) AS x FROM invoices))
SELECT order_id, item_id, billed, current, CAST(coalesce(current.qty * current.unit_price, 0)
       - coalesce(billed.qty * billed.unit_price, 0) AS DECIMAL(23,2)) AS difference
FROM b FULL JOIN c USING (order_id, item_id) WHERE billed IS DISTINCT FROM current
"""


def sku_sales_ledger(snapshot: DataFrame, changes: DataFrame, position: int | None) -> DataFrame:
    """Ordered units and revenue per day and SKU, and the balance at the end of each day.

    Every change takes its old image off the books and puts its new one on, on
    the day of the change. Sums per day and SKU are made before any ordering, so
    the running balance sees one row per day.
    """
    booked = [F.struct(F.lit(sign).alias("sign"), F.col(f"{image}.sku").alias("sku"), F.col(f"{image}.qty").alias("qty"),
                       F.col(f"{image}.unit_price").alias("unit_price")) for sign, image in ((-1, "before"), (1, "after"))]
    log = dedup_log(after_snapshot(changes, position))
    images = log.select(utc_day(F.col("entry_ts")).alias("day"), F.explode(F.array(*booked)).alias("i")).select("day", "i.*")
    revenue = F.sum(F.col("sign") * F.col("qty") * F.col("unit_price")).cast("decimal(22,2)")
    units = F.sum(F.col("sign") * F.col("qty").cast("bigint"))
    daily = images.where("sku is not null and qty is not null and unit_price is not null").groupBy("day", "sku").agg(
        units.alias("units"), revenue.alias("revenue"))
    opening = snapshot.withColumn("sign", F.lit(1)).groupBy("sku").agg(units.alias("__units"), revenue.alias("__revenue"))
    so_far = Window.partitionBy("sku").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)

    def closing(column: str) -> Column:
        return F.sum(column).over(so_far) + F.coalesce(F.col(f"__{column}"), F.lit(0))

    return daily.join(opening, "sku", "left").select(
        "day", "sku", "units", "revenue", closing("units").alias("closing_units"),
        closing("revenue").cast("decimal(22,2)").alias("closing_revenue"))


def sku_sales_ledger_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily ledger of ordered units and revenue per SKU, corrections booked on their own day."""
    changes = _log(spark, data_dir, ORDER_ITEMS)
    return sku_sales_ledger(_snap(spark, data_dir, ORDER_ITEMS), changes, snapshot_position(changes))


SKU_SALES_LEDGER_SQL = """
WITH log AS (SELECT DISTINCT * FROM order_item_changes WHERE seq >= (
    SELECT min(seq) FROM order_item_changes WHERE entry_ts > TIMESTAMPTZ '2026-03-02 00:00:00+00')),
b AS (SELECT entry_ts, -1 AS s, before AS i FROM log UNION ALL SELECT entry_ts, 1, after FROM log),
d AS (SELECT CAST(entry_ts AT TIME ZONE 'UTC' AS DATE) AS day, i.sku AS sku, sum(s * i.qty) AS units,
             sum(s * i.qty * i.unit_price) AS revenue
      FROM b WHERE i.sku IS NOT NULL AND i.qty IS NOT NULL AND i.unit_price IS NOT NULL GROUP BY ALL),
o AS (SELECT sku, sum(qty) AS u, sum(qty * unit_price) AS r FROM order_item_snapshot GROUP BY sku)
SELECT day, sku, units, revenue, sum(units) OVER w + coalesce(u, 0) AS closing_units,
       sum(revenue) OVER w + coalesce(r, 0) AS closing_revenue
FROM d LEFT JOIN o USING (sku) WINDOW w AS (PARTITION BY sku ORDER BY day)
"""
