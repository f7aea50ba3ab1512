"""Properties: batch splits, duplicates and reordering, and resync round trips."""

from __future__ import annotations

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowtide.model import CUSTOMERS
from rowtide.operators.state import current_state, latest_by_offset
from rowtide.plans.capture_queries import resync_diff
from rowtide.plans.enriched_orders import orders_aggregated_view
from rowtide.streaming.pipelines import EnrichedOrdersView

SLOW = settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
FAST = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SLOW
@given(parts=st.integers(2, 4), salt=st.integers(0, 1000))
def test_any_micro_batch_split_gives_the_batch_answer(spark, sf_small, tmp_path_factory, parts, salt):
    topics = spark.read.parquet(os.path.join(sf_small, "topic_messages.parquet"))
    view = EnrichedOrdersView(spark, str(tmp_path_factory.mktemp("view")), compact_every=3)
    batch_of = F.pmod(F.xxhash64(F.col("kafka_offset"), F.lit(salt)), F.lit(parts))
    for i in range(parts):
        view(topics.where(batch_of == i), i)
    got = sorted(tuple(r) for r in view.view().collect())
    assert got == sorted(tuple(r) for r in orders_aggregated_view(topics).collect())


records = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 2), st.integers(0, 50),
                             st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))),
                   max_size=40).map(lambda rs: list({(p, o): (k, p, o, v) for k, p, o, v in rs}.values()))


@FAST
@given(rows=records, copies=st.integers(1, 3), seed=st.integers(0, 10))
def test_duplicates_and_reordering_do_not_change_latest_state(spark, rows, copies, seed):
    schema = "k int, kafka_partition int, kafka_offset bigint, v string"
    once = latest_by_offset(spark.createDataFrame(rows, schema), "k", ["v"])
    noisy = spark.createDataFrame(rows * copies, schema).orderBy(F.rand(seed))
    again = latest_by_offset(noisy, "k", ["v"])
    assert sorted(once.collect()) == sorted(again.collect())
    want = {}
    for k, p, o, v in sorted(rows, key=lambda r: (r[1], r[2])):
        want.setdefault(k, None)
        if v is not None:
            want[k] = v
    assert {r.k: r.v for r in once.collect()} == want


def test_applying_the_resync_diff_reproduces_the_snapshot(spark, sf_medium):
    log = spark.read.parquet(os.path.join(sf_medium, "customer_changes.parquet"))
    snapshot = spark.read.parquet(os.path.join(sf_medium, "customer_snapshot.parquet"))
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    rows = log.select("customer_id", "seq", (F.col("op") == "d").alias("__del"),
                      image["name"].alias("name"), image["email"].alias("email"))
    state = current_state(rows, "customer_id", CUSTOMERS.column_names, order="seq", deleted=F.col("__del"))
    diff = resync_diff(state, snapshot, CUSTOMERS)
    applied = (state.join(diff.select("customer_id"), "customer_id", "left_anti")
                    .unionByName(diff.where(F.col("op") != "d").drop("op")))
    assert applied.exceptAll(snapshot).count() == 0 and snapshot.exceptAll(applied).count() == 0
    assert diff.count() > 0
