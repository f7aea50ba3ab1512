"""Topic scans, decoders and health reports against reference SQL."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from rowtide.plans import topic_queries as tq
from support import assert_same_rows, duck_over

CASES = [
    (tq.topic_scan_query, tq.TOPIC_SCAN_SQL),
    (tq.table_include_filter_query, tq.TABLE_INCLUDE_FILTER_SQL),
    (tq.envelope_decode_query, tq.ENVELOPE_DECODE_SQL),
    (tq.decode_rejects_query, tq.DECODE_REJECTS_SQL),
    (tq.decimal_precise_query, tq.DECIMAL_PRECISE_SQL),
    (tq.embedded_schema_decode_query, tq.EMBEDDED_SCHEMA_DECODE_SQL),
    (tq.log_compaction_query, tq.LOG_COMPACTION_SQL),
    (tq.dedup_deliveries_query, tq.DEDUP_DELIVERIES_SQL),
    (tq.partition_progress_query, tq.PARTITION_PROGRESS_SQL),
    (tq.late_records_query, tq.LATE_RECORDS_SQL),
    (tq.top_changed_keys_query, tq.TOP_CHANGED_KEYS_SQL),
    (tq.approx_heavy_keys_query, tq.APPROX_HEAVY_KEYS_SQL),
    (tq.sanitize_field_names_query, tq.SANITIZE_FIELD_NAMES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_medium, query, sql):
    df = query(spark, sf_medium)
    assert_same_rows(df, duck_over(sf_medium), sql, df.columns)


def test_schemaless_json_payloads(spark, sf_medium):
    df = tq.schemaless_json_query(spark, sf_medium)
    con = duck_over(sf_medium)
    want = {(p, o): (k, None if v is None else json.loads(v)) for p, o, k, v in con.execute("""
        SELECT DISTINCT kafka_partition, kafka_offset, msg_key,
               CASE WHEN msg_value IS NULL THEN NULL ELSE json_extract(msg_value, '$.payload')::VARCHAR END
        FROM topic_messages
        WHERE topic = 'erp.APP.CUSTOMERS' AND (msg_value IS NULL OR
              (CASE WHEN json_valid(msg_value) THEN json_type(msg_value, '$.payload') END) = 'OBJECT')
    """).fetchall()}
    got = {(r.kafka_partition, r.kafka_offset): (r.key, None if r.value is None else json.loads(r.value))
           for r in df.collect()}
    assert got == want


def test_sanitize_field_names_maps_safe_names_to_themselves(spark, sf_medium):
    rows = tq.sanitize_field_names_query(spark, sf_medium).collect()
    assert rows and all(r.original == r.sanitized for r in rows)
    assert {"__deleted", "ORDER_DATE"} <= {r.original for r in rows}


def test_sanitize_field_names_fails_on_collision(spark):
    # Made-up records whose payload names collide once sanitized.
    topics = spark.createDataFrame(
        [("t", 0, 0, "{}", '{"payload":{"A-B":1,"A_B":2}}', None)],
        "topic string, kafka_partition int, kafka_offset bigint, msg_key string, msg_value string, "
        "msg_ts timestamp")
    with pytest.raises(ValueError, match="collide"):
        tq.sanitize_field_names(topics)


def test_decimal_vectors(spark):
    from rowtide.functions.decimals import base64_to_decimal, base64_decimal_valid, decimal_to_base64

    vectors = {"LxI=": "120.50", "RmQ=": "180.20", "OO8=": "145.75", "dyQ=": "305.00", "0O4=": "-120.50",
               "AIA=": "1.28", "gA==": "-1.28", "AA==": "0.00", "/w==": "-0.01"}
    df = spark.createDataFrame([(k,) for k in [*vectors, "50.0", "", "AQIDBAUGBwgJ", "12,50"]], "t string")
    out = {r.t: (r.a, r.v, r.back) for r in df.select(
        "t", base64_to_decimal(F.col("t")).alias("a"), base64_decimal_valid(F.col("t")).alias("v"),
        decimal_to_base64(base64_to_decimal(F.col("t"))).alias("back")).collect()}
    for text, amount in vectors.items():
        assert str(out[text][0]) == amount and out[text][1] is True and out[text][2] == text
    for text in ["50.0", "", "AQIDBAUGBwgJ", "12,50"]:
        assert out[text][0] is None and out[text][1] is False


def test_repeated_deliveries_are_found_without_ordering_whole_values(spark, sf_small):
    """Values are long, so the rows that are ordered by key must not carry them."""
    plan = tq.dedup_deliveries_query(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and not any("msg_value" in line for line in windows)
