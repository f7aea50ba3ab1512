"""The enriched-orders chain against its reference SQL, stage by stage."""

from __future__ import annotations

import pytest

from rowtide.plans import enriched_orders as eo
from support import assert_same_rows, duck_over

CASES = [
    (eo.flatten_customers_query, eo.FLAT_CUSTOMERS_SQL),
    (eo.flatten_orders_query, eo.FLAT_ORDERS_SQL),
    (eo.flatten_order_items_query, eo.FLAT_ORDER_ITEMS_SQL),
    (eo.latest_customers_query, eo.LATEST_CUSTOMERS_SQL),
    (eo.latest_orders_query, eo.LATEST_ORDERS_SQL),
    (eo.latest_order_items_query, eo.LATEST_ORDER_ITEMS_SQL),
    (eo.join_order_customer_query, eo.ORDER_CUSTOMER_JOIN_SQL),
    (eo.join_order_items_query, eo.ORDER_ITEMS_JOIN_SQL),
    (eo.orders_aggregated_query, eo.ORDERS_AGGREGATED_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_medium, query, sql):
    df = query(spark, sf_medium)
    assert_same_rows(df, duck_over(sf_medium), sql, df.columns)
