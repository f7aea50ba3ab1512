"""The journal replayed entry by entry in plain Python, to compare set-based results with."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq

TABLES = {"CUSTOMERS": ("customer", "customer_id", ["customer_id", "name", "email"]),
          "ORDERS": ("order", "order_id", ["order_id", "customer_id", "status", "total_amount", "order_date"]),
          "ORDER_ITEMS": ("order_item", "item_id", ["item_id", "order_id", "sku", "qty", "unit_price"])}
SNAPSHOT = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def utc(time: dt.datetime) -> dt.datetime:
    return time.astimezone(dt.timezone.utc) if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)


def snapshots(folder: str) -> dict[str, dict[int, dict]]:
    """The rows of each source table by key, as the snapshots hold them."""
    return {t: {r[key]: {c: r.get(c) for c in columns} for r in pq.read_table(os.path.join(folder, f"{name}_snapshot.parquet")).to_pylist()}
            for t, (name, key, columns) in TABLES.items()}


def entries(folder: str) -> list[dict]:
    """All journal entries once, in order, with their table, key and new row (nulls beside the key if its image is missing)."""
    found = {}
    for table, (name, key, columns) in TABLES.items():
        for r in pq.read_table(os.path.join(folder, f"{name}_changes.parquet")).to_pylist():
            row = {c: (r["after"] or {key: r[key]}).get(c) for c in columns}
            found[r["seq"]] = r | {"table": table, "key": r[key], "row": row, "entry_ts": utc(r["entry_ts"])}
    return [found[s] for s in sorted(found)]


def after_snapshot(log: list[dict]) -> list[dict]:
    first = min((e["seq"] for e in log if e["entry_ts"] > SNAPSHOT), default=None)
    return [e for e in log if first is not None and e["seq"] >= first]


def apply(tables: dict[str, dict[int, dict]], entry: dict) -> None:
    if entry["op"] == "d":
        tables[entry["table"]].pop(entry["key"], None)
    else:
        tables[entry["table"]][entry["key"]] = entry["row"]
