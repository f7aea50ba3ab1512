"""Join keyed state into business views.

Joins are plain equi-joins; the planner chooses broadcast or sort-merge from
runtime sizes (adaptive execution), and splits a skewed key such as the walk-in
customer's orders across tasks. Nothing is broadcast by hint, because every
side here grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENRICHED_COLUMNS = ["order_id", "customer_id", "customer_name", "customer_email", "order_date",
                    "status", "item_id", "product", "quantity", "price"]

ENRICHED_SCHEMA = ("order_id bigint, customer_id bigint, customer_name string, customer_email string, "
                   "order_date string, status string, item_id bigint, product string, quantity int, "
                   "price double")


def join_order_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Many-to-one left join: every order once, with its customer's name and email or NULLs."""
    c = customers.select("customer_id", F.col("name").alias("customer_name"),
                         F.col("email").alias("customer_email"))
    return (orders.join(c, "customer_id", "left")
                  .select("order_id", "customer_id", "customer_name", "customer_email", "order_date",
                          "status"))


def join_order_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One-to-many left join: a row per item, or one NULL-padded row for an order without items."""
    i = items.select("item_id", "order_id", "product", "quantity", "price")
    return (orders.select("order_id", "status").join(i, "order_id", "left")
                  .select("order_id", "status", "item_id", "product", "quantity", "price"))


def enrich_orders(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Each order with its customer and items: one row per (order, item).

    Orders are joined to their items first, on the key the orders state is
    already partitioned by, and the wider result then meets the customers.
    Items of unknown orders do not appear; unknown customers give NULLs.
    """
    i = items.select("item_id", "order_id", "product", "quantity", "price")
    c = customers.select("customer_id", F.col("name").alias("customer_name"),
                         F.col("email").alias("customer_email"))
    orders = orders.select("order_id", "customer_id", "order_date", "status")
    with_items = orders.join(i, "order_id", "left")
    return with_items.join(c, "customer_id", "left").select(*ENRICHED_COLUMNS)
