"""Capture-side, journal and statement queries against reference SQL."""

from __future__ import annotations

import pytest

from rowtide.plans import capture_queries as cq
from rowtide.plans import journal_queries as jq
from rowtide.plans import table_queries as tq
from support import assert_same_rows, duck_over

CASES = [
    (cq.snapshot_then_changes_query, cq.SNAPSHOT_THEN_CHANGES_SQL),
    (cq.as_of_state_query, cq.AS_OF_STATE_SQL),
    (cq.topic_route_query, cq.TOPIC_ROUTE_SQL),
    (cq.unwrap_new_state_query, cq.UNWRAP_NEW_STATE_SQL),
    (cq.delete_rewrite_query, cq.DELETE_REWRITE_SQL),
    (cq.tombstone_handling_query, cq.TOMBSTONE_HANDLING_SQL),
    (cq.current_state_query, cq.CURRENT_STATE_SQL),
    (cq.outbox_events_query, cq.OUTBOX_EVENTS_SQL),
    (cq.net_changes_query, cq.NET_CHANGES_SQL),
    (cq.customer_history_scd2_query, cq.CUSTOMER_HISTORY_SCD2_SQL),
    (cq.resync_diff_query, cq.RESYNC_DIFF_SQL),
    (cq.snapshot_log_consistency_query, cq.SNAPSHOT_LOG_CONSISTENCY_SQL),
    (jq.order_status_transitions_query, jq.ORDER_STATUS_TRANSITIONS_SQL),
    (jq.order_fulfilment_times_query, jq.ORDER_FULFILMENT_TIMES_SQL),
    (jq.change_rate_per_minute_query, jq.CHANGE_RATE_PER_MINUTE_SQL),
    (jq.update_storm_alerts_query, jq.UPDATE_STORM_ALERTS_SQL),
    (tq.insert_with_identity_query, tq.INSERT_WITH_IDENTITY_SQL),
    (tq.update_by_key_query, tq.UPDATE_BY_KEY_SQL),
    (tq.apply_quantity_updates_query, tq.APPLY_QUANTITY_UPDATES_SQL),
    (tq.delete_by_key_query, tq.DELETE_BY_KEY_SQL),
    (tq.constraint_violations_query, tq.CONSTRAINT_VIOLATIONS_SQL),
    (tq.foreign_key_violations_query, tq.FOREIGN_KEY_VIOLATIONS_SQL),
    (tq.order_total_mismatch_query, tq.ORDER_TOTAL_MISMATCH_SQL),
    (tq.duplicate_customer_emails_query, tq.DUPLICATE_CUSTOMER_EMAILS_SQL),
    (tq.sku_sales_current_query, tq.SKU_SALES_CURRENT_SQL),
    (tq.decimal_as_double_query, tq.DECIMAL_AS_DOUBLE_SQL),
    (tq.incrementing_poll_query, tq.INCREMENTING_POLL_SQL),
    (tq.modified_rows_poll_query, tq.MODIFIED_ROWS_POLL_SQL),
    (cq.order_item_moves_query, cq.ORDER_ITEM_MOVES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_medium, query, sql):
    df = query(spark, sf_medium)
    assert_same_rows(df, duck_over(sf_medium), sql, df.columns)


def test_results_do_not_depend_on_the_session_time_zone(spark, sf_medium):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for query, sql in [(cq.snapshot_then_changes_query, cq.SNAPSHOT_THEN_CHANGES_SQL),
                           (cq.net_changes_query, cq.NET_CHANGES_SQL),
                           (tq.modified_rows_poll_query, tq.MODIFIED_ROWS_POLL_SQL)]:
            df = query(spark, sf_medium)
            assert_same_rows(df, duck_over(sf_medium), sql, df.columns)
        days = {r.day for r in jq.approx_distinct_keys_changed_query(spark, sf_medium).collect()}
        want = {d for _, d, _ in duck_over(sf_medium).execute(jq.EXACT_DISTINCT_KEYS_SQL).fetchall()}
        assert days == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
