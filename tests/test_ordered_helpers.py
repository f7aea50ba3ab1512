"""Bucketed look-back/ahead, running maxima and dense numbering against brute force."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rowtide.operators.numbering import number_rows
from rowtide.operators.sequence import large_groups, max_before, next_in_group, previous_in_group

# Rows (key, position, value); one key is made hot so it spans many buckets.
rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(0, 200),
              st.one_of(st.none(), st.integers(-5, 5))),
    min_size=0, max_size=60,
).map(lambda rows: list({(k, p): (k, p, v) for k, p, v in rows}.values()))

SCHEMA = "k string, p bigint, v int"
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def brute_neighbours(rows, forward):
    out = {}
    by_key = {}
    for k, p, v in rows:
        by_key.setdefault(k, []).append((p, v))
    for k, items in by_key.items():
        items.sort(reverse=forward)
        prev = None
        for p, v in items:
            out[(k, p)] = prev
            prev = (p, v)
    return out


@SETTINGS
@given(rows=rows_strategy, width=st.sampled_from([1, 3, 7, 1 << 16]))
def test_previous_and_next_match_brute_force(spark, rows, width):
    df = spark.createDataFrame(rows, SCHEMA)
    for forward, fn, prefix in [(False, previous_in_group, "prev_"), (True, next_in_group, "next_")]:
        got = {(r.k, r.p): (None if r[f"{prefix}p"] is None else (r[f"{prefix}p"], r[f"{prefix}v"]))
               for r in fn(df, ["k"], "p", ["v"], width=width).collect()}
        assert got == brute_neighbours(rows, forward)


@SETTINGS
@given(rows=rows_strategy, width=st.sampled_from([1, 4, 1 << 16]))
def test_max_before_matches_brute_force(spark, rows, width):
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.k, r.p): r.m for r in max_before(df, ["k"], "p", "v", "m", width=width).collect()}
    want = {}
    for k, p, _ in rows:
        earlier = [v for k2, p2, v in rows if k2 == k and p2 < p and v is not None]
        want[(k, p)] = max(earlier) if earlier else None
    assert got == want


@SETTINGS
@given(rows=rows_strategy, width=st.sampled_from([1, 2, 5]))
def test_number_rows_is_dense_rank_by_position(spark, rows, width):
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.k, r.p): r.n for r in number_rows(df, "p", group=["k"], out="n", width=width).collect()}
    want = {}
    for k in {k for k, _, _ in rows}:
        for i, p in enumerate(sorted(p for k2, p, _ in rows if k2 == k), start=1):
            want[(k, p)] = i
    assert got == want


def test_previous_row_where_only_large_groups_are_cut(spark):
    rows = [(g, o, f"{g}{o}") for g, n in (("a", 40), ("b", 3), (None, 3)) for o in range(0, n * 3, 3)]
    df = spark.createDataFrame(rows, "g string, o long, v string")
    large = large_groups(df, ["g"], rows=10)
    assert [r.g for r in large.collect()] == ["a"]
    found = previous_in_group(df, ["g"], "o", ["v"], width=8, large=large).collect()
    assert len(found) == len(rows) and all(r.prev_v == (f"{r.g}{r.o - 3}" if r.o else None) for r in found)
