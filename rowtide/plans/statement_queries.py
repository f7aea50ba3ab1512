"""Statements and rules of the source database as set-based jobs.

``run_statements`` runs whole batches of statements as the database would, with
its rules enforced; ``taken_emails`` reports who takes an address that another
customer holds.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.model import CUSTOMERS, ORDER_ITEMS, ORDERS, TableSpec
from rowtide.operators import tables as tbl
from rowtide.operators.intervals import around
from rowtide.operators.sequence import next_in_group, previous_in_group, width_for
from rowtide.plans.billing_queries import row_versions
from rowtide.plans.capture_queries import _log, _snap, snapshot_position
from rowtide.plans.table_queries import OUTER_SPACE
from rowtide.session import new_run_folder
from rowtide.sources.tables import read_table

OUTCOME_SCHEMA = ("statement_table string, statement_id bigint, outcome string, rule string, key_id bigint, "
                  "before string, after string")


def broken_rule(spec: TableSpec, values: dict[str, Column], parents: dict[str, Column]) -> Column:
    """The first rule that storing these values would break, else null.

    ``parents`` tells for each foreign key column whether its parent row exists.
    """
    rules = [(v.isNull(), f"not_null:{c}") for c, v in values.items() if c in spec.not_null]
    rules += [(F.length(v) > spec.lengths[c], f"length:{c}") for c, v in values.items() if c in spec.lengths]
    rules += [(~exists, f"foreign_key:{c}") for c, exists in parents.items()]
    return F.coalesce(*[F.when(broken, F.lit(rule)) for broken, rule in rules])


def _image(column: str) -> Column:
    """A row image of a change event as JSON with upper-case names."""
    return F.when(F.col(column).isNotNull(), F.to_json(F.col(column), {"ignoreNullFields": "false"}))


def _outcomes(name: str, statements: DataFrame, events: DataFrame, statement_id: str, key: Column) -> DataFrame:
    """Every statement with what became of it; ``events`` holds the changes of those applied."""
    changes = events.select(F.col("seq").alias(statement_id), _upper(events, "before").alias("before"), _upper(events, "after").alias("after"))
    outcome = F.when(~F.col("found"), "no_row").when(F.col("rule").isNotNull(), "rejected").otherwise("applied")
    return statements.join(changes, statement_id, "left").select(
        F.lit(name).alias("statement_table"), F.col(statement_id).alias("statement_id"), outcome.alias("outcome"),
        F.when(F.col("found"), F.col("rule")).alias("rule"), key.alias("key_id"), _image("before").alias("before"), _image("after").alias("after"))


def _upper(events: DataFrame, image: str) -> Column:
    fields = events.schema[image].dataType.names
    return F.when(F.col(image).isNotNull(), F.struct(*[F.col(f"{image}.{c}").alias(c.upper()) for c in fields]))


def _updates(table: DataFrame, statements: DataFrame, spec: TableSpec, column: str, value: str, name: str) -> tuple[DataFrame, DataFrame]:
    """The table after its update statements, and their outcomes."""
    rows = table.select(spec.key, F.lit(True).alias("__exists"))
    checked = statements.join(rows, spec.key, "left").withColumn("found", F.col("__exists").isNotNull()).withColumn(
        "rule", broken_rule(spec, {column: F.col(value)}, {}))
    applied = checked.where("found and rule is null").select("stmt_id", spec.key, value)
    after, events = tbl.update_by_key(table, applied, spec, column, value)
    return after.drop("changed"), _outcomes(name, checked, events, "stmt_id", F.col(spec.key))


def run_statements(customers: DataFrame, orders: DataFrame, items: DataFrame, status_updates: DataFrame, quantity_updates: DataFrame,
                   item_deletes: DataFrame, new_orders: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The orders and items after all statements, and one outcome per statement.

    The statement tables run in the order of the arguments, each by its ids, and a
    statement sees what those before it have done. One that would break a rule of
    the table changes nothing and is reported with that rule.
    """
    orders, status = _updates(orders, status_updates, ORDERS, "status", "new_status", "status_updates")
    items, quantity = _updates(items, quantity_updates, ORDER_ITEMS, "qty", "new_qty", "quantity_updates")

    # The first delete of an item finds it; later ones do not.
    first = item_deletes.groupBy("item_id").agg(F.min("stmt_id").alias("__first"))
    remaining, removed = tbl.delete_by_key(items, item_deletes, ORDER_ITEMS)
    gone = removed.join(first, "item_id").select(F.col("__first").alias("seq"), F.struct(*items.columns).alias("before"))
    gone = gone.withColumn("after", F.when(F.lit(False), F.col("before")))
    deletes = item_deletes.join(gone.select(F.col("seq").alias("stmt_id"), F.lit(True).alias("__hit")), "stmt_id", "left").select(
        "stmt_id", "item_id", F.col("__hit").isNotNull().alias("found"), F.lit(None).cast("string").alias("rule"))
    deleted = _outcomes("item_deletes", deletes, gone, "stmt_id", F.col("item_id"))

    known = customers.select("customer_id", F.lit(True).alias("__known"))
    values = {c: F.col(c) for c in ("customer_id", "status", "total_amount")}
    wanted = new_orders.join(known, "customer_id", "left").withColumn("found", F.lit(True)).withColumn(
        "rule", broken_rule(ORDERS, values, {"customer_id": F.col("__known").isNotNull()}))
    inserted, events = tbl.insert_with_identity(orders, wanted.where("rule is null").select("request_id", *values), ORDERS, "request_id")
    added = _outcomes("new_orders", wanted, events, "request_id", F.get_json_object(_image("after"), "$.ORDER_ID").cast("bigint"))
    outcomes = reduce(DataFrame.unionByName, [status, quantity, deleted, added])
    return orders.unionByName(inserted.select(*orders.columns)), remaining, outcomes


def run_statements_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All requested statements run against the source tables; tables, change events and rejects are written."""
    names = ["customer_snapshot", "order_snapshot", "order_item_snapshot", "status_updates", "quantity_updates", "item_deletes", "new_orders"]
    orders, items, outcomes = run_statements(*[read_table(spark, data_dir, n) for n in names])
    root = new_run_folder(spark, "run_statements")
    path = os.path.join(root, "outcomes")       # applied statements are the change events, rejected ones name their rule
    outcomes.write.partitionBy("outcome").parquet(path)
    orders.write.parquet(os.path.join(root, "orders"))
    items.write.parquet(os.path.join(root, "order_items"))
    return spark.read.schema(OUTCOME_SCHEMA).parquet(path).select(
        "statement_table", "statement_id", "outcome", "key_id", "before", "after")


def taken_emails(snapshot: DataFrame, changes: DataFrame, position: int | None) -> DataFrame:
    """Changes that give a customer an email which other customers hold at that moment.

    Emails are equal without regard to case and outer white space. Each version of
    a customer holds its email over an interval of the journal, and the holders at
    a change are the intervals around it. Only emails that ever had two holders
    are looked at.
    """
    width = width_for(changes, "seq")
    versions = row_versions(snapshot, changes, CUSTOMERS, position).withColumn(
        "held", F.lower(F.regexp_replace("email", OUTER_SPACE, "")))
    versions = previous_in_group(versions, ["customer_id"], "since", ["held"], width)
    versions = next_in_group(versions, ["customer_id"], "since", [], width).where("held is not null")
    shared = versions.groupBy("held").agg(F.min("customer_id").alias("a"), F.max("customer_id").alias("b")).where("a < b").select("held")
    versions = versions.join(shared, "held", "left_semi")
    taken = versions.where((F.col("since") >= 0) & ~F.col("held").eqNullSafe(F.col("prev_held"))).select(
        "held", F.col("since").alias("at"), "customer_id", "email")
    # A customer holds an email from behind one change up to the next, which is the change that gives it up.
    intervals = versions.select("held", F.col("customer_id").alias("holder"), (F.col("since") + 1).alias("start"),
                                (F.col("next_since") + 1).alias("end"))
    return around(taken, intervals, "held", "holder").select(
        F.col("at").alias("seq"), "customer_id", "email", F.col("least").alias("holder_id"), F.col("n").alias("holders"))


def taken_emails_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """New customers and changed emails that take an address another customer holds at that moment."""
    changes = _log(spark, data_dir, CUSTOMERS)
    return taken_emails(_snap(spark, data_dir, CUSTOMERS), changes, snapshot_position(changes))


TAKEN_EMAILS_SQL = r"""
WITH log AS (SELECT DISTINCT * FROM customer_changes WHERE seq >= (
    SELECT min(seq) FROM customer_changes WHERE entry_ts > TIMESTAMPTZ '2026-03-02 00:00:00+00')),
v AS (SELECT *, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS e FROM (
    SELECT customer_id, email, -1 AS seq FROM customer_snapshot UNION ALL SELECT customer_id, after.email, seq FROM log)),
w AS (SELECT *, lag(e) OVER k AS before, lead(seq) OVER k AS until FROM v WINDOW k AS (PARTITION BY customer_id ORDER BY seq))
SELECT n.seq, n.customer_id, n.email, min(o.customer_id) AS holder_id, count(*) AS holders
FROM w n JOIN w o ON o.e = n.e AND o.customer_id <> n.customer_id AND o.seq < n.seq AND (o.until IS NULL OR o.until > n.seq)
WHERE n.seq >= 0 AND n.e IS DISTINCT FROM n.before GROUP BY ALL
"""
