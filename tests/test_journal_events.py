"""Jobs over the journal compared with a replay of its entries, also with missing images and repeated rows."""

from __future__ import annotations

import json
import os
from decimal import Decimal
from itertools import groupby

import pytest

import journal_replay as replay
from rowtide.plans import order_events
from rowtide.plans import stream_queries as sq
from rowtide.plans.capture_queries import _logs, _snaps
from rowtide.session import staged
from support import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def parsed(text: str | None):
    return None if text is None else json.loads(text, parse_float=Decimal)


def plain(row) -> dict:
    return row.asDict(recursive=True)


def order_events_by_replay(folder: str) -> dict:
    """(transaction, event) by order and position, wherever a transaction leaves an order's event different."""
    tables = replay.snapshots(folder)

    def event(order_id):
        order = tables["ORDERS"].get(order_id)
        if order is None:
            return None
        items = [{k: v for k, v in i.items() if k != "order_id"} for i in tables["ORDER_ITEMS"].values() if i["order_id"] == order_id]
        return {"status": order["status"], "order_date": order["order_date"], "total_amount": order["total_amount"],
                "customer": tables["CUSTOMERS"].get(order["customer_id"]), "items": sorted(items, key=lambda i: i["item_id"])}

    def touched(entry):
        """Orders that the entry's row belongs to now."""
        if entry["table"] == "ORDERS":
            return {entry["key"]}
        if entry["table"] == "ORDER_ITEMS":
            return {tables["ORDER_ITEMS"].get(entry["key"], {}).get("order_id")}
        return {o for o, r in tables["ORDERS"].items() if r["customer_id"] == entry["key"]}

    state, found = {o: event(o) for o in tables["ORDERS"]}, {}
    for tx, changes in groupby(replay.after_snapshot(replay.entries(folder)), key=lambda e: e["tx_id"]):
        orders = set()
        for entry in changes:
            orders |= touched(entry)
            replay.apply(tables, entry)
            orders |= touched(entry)
        for order in orders:
            now = event(order)
            if now != state.get(order):
                found[order, entry["seq"]] = (tx, now)
                state[order] = now
    return found


def test_order_event_history(spark, folder):
    got = {}
    for r in order_events.order_event_history_query(spark, folder).collect():
        row = plain(r)
        now = None if row["deleted"] else {c: row[c] for c in ("status", "order_date", "total_amount", "customer", "items")}
        got[row["order_id"], row["seq"]] = (row["tx_id"], now)
    want = order_events_by_replay(folder)
    assert got.keys() == want.keys()
    assert all(got[k] == want[k] for k in want)


def test_order_event_history_in_parts_and_few_passes(spark, sf_small, monkeypatch):
    """Orders cut into parts give the same events, and each row of the tables is written about three times at most."""
    written = []

    def counted(df, name):
        table = staged(df, name)
        written.append(table.count())
        return table

    monkeypatch.setattr(order_events, "staged", counted)
    copies, logs = _snaps(spark, sf_small), _logs(spark, sf_small)
    got = order_events.order_event_history(copies, logs, rows=10)
    want = order_events_by_replay(sf_small)
    rows = {(r["order_id"], r["seq"]): plain(r) for r in got.collect()}
    assert rows.keys() == want.keys()
    for key, (tx, now) in want.items():
        assert rows[key]["tx_id"] == tx and rows[key]["deleted"] == (now is None)
        assert now is None or now == {c: rows[key][c] for c in now}
    assert sum(written) <= 3 * sum(df.count() for df in [*copies.values(), *logs.values()])


def split_logs(spark, folder: str, out: str, parts: int, lag: dict[str, int]) -> str:
    """The logs as folders of ``parts`` files each, cut in journal order; a lagging log starts with some empty files."""
    for name, late in lag.items():
        log = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
        cuts = log.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.0)
        bounds = [0, *[int(c) for c in cuts], 1 << 62]
        path = os.path.join(out, f"{name}.parquet")
        for _ in range(late):
            log.limit(0).coalesce(1).write.mode("append").parquet(path)
        for low, high in zip(bounds, bounds[1:]):
            log.where(f"seq >= {low} and seq < {high}").coalesce(1).write.mode("append").parquet(path)
        if not late:        # the last entries delivered once more
            log.where(f"seq >= {bounds[-2]}").coalesce(1).write.mode("append").parquet(path)
    return out


@pytest.fixture
def split(spark, folder, scratch_dir):
    return split_logs(spark, folder, scratch_dir, 3, {"customer_changes": 0, "order_changes": 2, "order_item_changes": 1})


def test_live_source_tables(spark, folder, split, scratch_dir):
    """Several batches with one log behind the others, an interruption, and the same input again."""
    changes = sq.journal_stream(spark, split, max_files_per_trigger=1)
    root, copies = os.path.join(scratch_dir, "state"), sq._snaps(spark, folder)
    tables = sq.stream_source_tables(spark, copies, changes, root)
    assert not tables.load(copies)
    again = sq.stream_source_tables(spark, copies, changes, root)
    assert again.state.last()["batch"] == tables.state.last()["batch"] > 2
    want = replay.snapshots(folder)
    for entry in replay.after_snapshot(replay.entries(folder)):
        replay.apply(want, entry)
    got = {(r["source_table"], r["key_id"]): parsed(r["content"]) for r in again.read().collect()}
    assert got == {(t, k): {c.upper(): v for c, v in row.items()} for t, rows in want.items() for k, row in rows.items()}
    assert {plain(r)["order_id"] for r in again.table(sq.ORDERS).collect()} == want["ORDERS"].keys()


def test_transaction_events_leave_once_and_complete(spark, folder, split, scratch_dir):
    changes = sq.journal_stream(spark, split, max_files_per_trigger=1)
    events = sq.stream_transaction_events(spark, changes, os.path.join(scratch_dir, "state"))
    early = {r["tx_id"]: r["changes"] for r in events.read().collect()}
    events.finish()
    events.finish()
    rows = events.read().collect()
    want = {}
    for e in replay.entries(folder):
        image = e["before"] if e["op"] == "d" else e["after"]
        row = None if image is None else {c.upper(): image.get(c) for c in replay.TABLES[e["table"]][2]}
        want.setdefault(e["tx_id"], []).append({"seq": e["seq"], "source_table": e["table"], "op": e["op"], "key_id": e["key"], "row": row})
    assert len(rows) == len(want) and 0 < len(early) < len(want)
    for r in rows:
        assert parsed(r["changes"]) == want[r["tx_id"]]
        assert (r["first_seq"], r["last_seq"]) == (want[r["tx_id"]][0]["seq"], want[r["tx_id"]][-1]["seq"])
        assert early.get(r["tx_id"], r["changes"]) == r["changes"]
