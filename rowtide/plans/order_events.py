"""The history of business events: every order with its customer and items, each time a transaction changes them."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.model import CUSTOMERS, ORDER_ITEMS, ORDERS, SOURCE_TABLES, TableSpec
from rowtide.operators.capture import after_snapshot
from rowtide.operators.sequence import DEFAULT_WIDTH, cut, large_groups, next_in_group, width_for
from rowtide.plans.capture_queries import _logs, _snaps, shared_position
from rowtide.plans.delivery_queries import CUSTOMER_STRUCT, ITEM_STRUCT
from rowtide.session import new_run_folder, staged
from rowtide.sinks import mqtt
from rowtide.sinks.topics import row_json

EVENT_COLUMNS = ["order_id", "seq", "tx_id", "deleted", "status", "order_date", "total_amount", "customer", "items"]


def changes_by_transaction(logs: dict[str, DataFrame]) -> DataFrame:
    """Row images of all logs side by side as ``entry``, each with the last position of its transaction as ``at``."""
    images = [logs[s.name].select("tx_id", "seq", F.lit(s.name).alias("source_table"), (F.col("op") == "d").alias("gone"), s.key,
                                  *[F.col(f"after.{c}").alias(c) for c in s.column_names if c != s.key]) for s in SOURCE_TABLES]
    entries = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), images)
    packed = entries.select("tx_id", F.struct(*entries.columns[1:]).alias("entry"))
    return packed.join(entries.groupBy("tx_id").agg(F.max("seq").alias("at")), "tx_id")


def versions_by_transaction(snapshot: DataFrame, journal: DataFrame, spec: TableSpec, width: int, rows: int) -> DataFrame:
    """Row versions as transactions leave them: each holds from the end of one (``at``) to that of another (``next_at``)."""
    others = [(c, t) for c, t in spec.columns if c != spec.key]
    base = snapshot.select(spec.key, *[F.lit(-1).cast("bigint").alias(c) for c in ("seq", "at")], F.lit(None).cast("bigint").alias("tx_id"),
                           F.lit(False).alias("gone"), *[(F.col(c) if c in snapshot.columns else F.lit(None)).cast(t).alias(c) for c, t in others])
    later = journal.where(F.col("entry.source_table") == spec.name).select("tx_id", "at", "entry.*")
    versions = base.unionByName(later.select(*base.columns))
    # A version replaced within its transaction, or by a copy of itself, holds for no time.
    linked = next_in_group(versions, [spec.key], "seq", ["at", "tx_id"], width, large=large_groups(later, [spec.key], rows))
    return staged(linked.where("next_at is null or next_at > at").drop("seq", "next_seq"), "versions")


def order_event_history(snapshots: dict[str, DataFrame], logs: dict[str, DataFrame], rows: int = DEFAULT_WIDTH) -> DataFrame:
    """One row per transaction and order whose event it changes, ``deleted`` if the order is gone after it.

    A transaction's entries stand together in the journal; its last position is the
    event's ``seq``. Every order gets a timeline of its row with its customer, and
    of its items. One pass over the timelines carries both along and drops moments
    that change nothing. Orders with more than ``rows`` changes are spread over tasks.
    """
    position = shared_position(logs)
    later = {n: after_snapshot(log, position) for n, log in logs.items()}
    width = width_for(reduce(DataFrame.union, [log.select("seq") for log in later.values()]), "seq", rows)
    journal = staged(changes_by_transaction(later), "journal")
    customers, orders, items = (versions_by_transaction(snapshots[s.name], journal, s, width, rows)
                                for s in (CUSTOMERS, ORDERS, ORDER_ITEMS))
    timelines = staged(_orders_with_customers(orders, customers).unionByName(_item_lists(items), allowMissingColumns=True), "timelines")
    return _changed_events(timelines, width, rows)


def _orders_with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order's row and customer (``head``) from every moment at which one of them changes."""
    # Before its first version a customer is unknown.
    first = customers.groupBy("customer_id").agg(F.min("at").alias("next_at")).where("next_at >= 0")
    known = customers.select("customer_id", F.col("at").alias("since"), F.col("next_at").alias("until"), F.col("tx_id").alias("by"),
                             F.when(~F.col("gone"), F.struct("customer_id", "name", "email")).cast(CUSTOMER_STRUCT).alias("customer"))
    known = known.unionByName(first.select("customer_id", F.lit(-1).cast("bigint").alias("since"), F.col("next_at").alias("until")),
                              allowMissingColumns=True).withColumnRenamed("customer_id", "known_id")
    meet = ((F.col("customer_id") == F.col("known_id")) & ~F.col("gone") & (F.col("next_at").isNull() | (F.col("since") < F.col("next_at")))
            & (F.col("until").isNull() | (F.col("until") > F.col("at"))))
    newer = F.col("since") > F.col("at")
    return orders.join(known, meet, "left").select(
        "order_id", F.when(newer, F.col("since")).otherwise(F.col("at")).alias("at"), F.when(newer, F.col("by")).otherwise(F.col("tx_id")).alias("tx_id"),
        F.struct("gone", "status", "order_date", "total_amount", "customer").alias("head"))


def _item_lists(items: DataFrame) -> DataFrame:
    """Each order's items (``list``) from every moment at which they change: when an item comes and when it leaves."""
    kept = items.where("not gone and order_id is not null")
    moments = kept.select("order_id", F.explode(F.array(F.struct("at", "tx_id"), F.struct(
        F.col("next_at").alias("at"), F.col("next_tx_id").alias("tx_id")))).alias("m")).select("order_id", "m.*").where("at is not null")
    held = kept.select(F.col("order_id").alias("of"), F.col("at").alias("since"), F.col("next_at").alias("until"),
                       F.struct("item_id", "sku", "qty", "unit_price").alias("item"))
    meet = (F.col("order_id") == F.col("of")) & (F.col("since") <= F.col("at")) & (F.col("until").isNull() | (F.col("until") > F.col("at")))
    return moments.repartition("order_id").distinct().join(held, meet, "left").groupBy("order_id", "at", "tx_id").agg(
        F.struct(F.sort_array(F.collect_list("item")).cast(f"array<{ITEM_STRUCT}>").alias("items")).alias("list"))


def _changed_events(timelines: DataFrame, width: int, rows: int) -> DataFrame:
    """The events that differ from the one before in their order's timeline."""
    parts = cut(timelines, ["order_id"], "at", width, large_groups(timelines, ["order_id"], rows), "part")
    # Each part of a large order starts with what the parts before it leave.
    left = parts.where("part is not null").groupBy("order_id", "part").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("at"))).alias(c) for c in ("head", "list")])
    before = Window.partitionBy("order_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = left.select("order_id", "part", (F.col("part") * width - 1).alias("at"), F.lit(True).alias("carried"),
                          *[F.last(c, ignorenulls=True).over(before).alias(c) for c in ("head", "list")])

    along = Window.partitionBy("order_id", "part").orderBy("at")
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = parts.unionByName(carried, allowMissingColumns=True).select(
        "order_id", "part", "at", "tx_id", "carried", F.lead("at").over(along).alias("next_at"),
        *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ("head", "list")]).where("next_at is null or next_at > at")
    event = F.when(~F.col("head.gone"), F.struct("head.status", "head.order_date", "head.total_amount", "head.customer", F.coalesce(
        "list.items", F.array().cast(f"array<{ITEM_STRUCT}>")).alias("items")))
    events = known.withColumn("event", event).withColumn("prev_event", F.lag("event").over(along))
    return events.where((F.col("at") >= 0) & F.col("carried").isNull() & ~F.col("event").eqNullSafe(F.col("prev_event"))).select(
        "order_id", F.col("at").alias("seq"), "tx_id", F.col("event").isNull().alias("deleted"), "event.*")


def order_event_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every business event of every order, written and then published to its MQTT route in journal order."""
    root = new_run_folder(spark, "order_events")
    path = os.path.join(root, "events")
    order_event_history(_snaps(spark, data_dir), _logs(spark, data_dir)).select(*EVENT_COLUMNS).write.parquet(path)
    events = spark.read.parquet(path)
    mqtt.publish(events.select(F.lit(mqtt.AGGREGATES_ROUTE).alias("target"), F.col("order_id").cast("string").alias("key"),
                               row_json(EVENT_COLUMNS).alias("payload"), F.lit(0).alias("kafka_partition"),
                               F.col("seq").alias("kafka_offset")), os.path.join(root, "receipts"))
    return events
