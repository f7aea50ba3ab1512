"""The captured source tables and how their topics are named.

A ``TableSpec`` describes one source table: its columns and Spark types, its
identity key, money columns and the length limits the source database enforces.
Every operator is generic over a spec, so the order-entry tables below are data,
not code paths.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSpec:
    name: str                                # source table name, upper case
    key: str                                 # identity key column, lower case
    columns: tuple[tuple[str, str], ...]     # (column, Spark SQL type), source order
    lengths: dict[str, int] = field(default_factory=dict)   # VARCHAR limits
    not_null: tuple[str, ...] = ()           # columns the database declares NOT NULL
    parents: dict[str, str] = field(default_factory=dict)   # foreign key column -> parent table

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def money(self) -> list[str]:
        return [c for c, t in self.columns if t.startswith("decimal")]

    def type_of(self, column: str) -> str:
        return dict(self.columns)[column]

    def topic(self, prefix: str = "erp", schema: str = "APP") -> str:
        return f"{prefix}.{schema}.{self.name}"

    @property
    def struct_ddl(self) -> str:
        return ", ".join(f"{c} {t}" for c, t in self.columns)


MONEY = "decimal(12,2)"

CUSTOMERS = TableSpec(
    name="CUSTOMERS",
    key="customer_id",
    columns=(("customer_id", "bigint"), ("name", "string"), ("email", "string")),
    lengths={"name": 100, "email": 200},
    not_null=("customer_id", "name", "email"),
)

# order_date is a nullable column added to the source after capture began.
ORDERS = TableSpec(
    name="ORDERS",
    key="order_id",
    columns=(("order_id", "bigint"), ("customer_id", "bigint"), ("status", "string"),
             ("total_amount", MONEY), ("order_date", "string")),
    lengths={"status": 20},
    not_null=("order_id", "customer_id", "status", "total_amount"),
    parents={"customer_id": "CUSTOMERS"},
)

ORDER_ITEMS = TableSpec(
    name="ORDER_ITEMS",
    key="item_id",
    columns=(("item_id", "bigint"), ("order_id", "bigint"), ("sku", "string"), ("qty", "int"),
             ("unit_price", MONEY)),
    lengths={"sku": 50},
    not_null=("item_id", "order_id", "sku", "qty", "unit_price"),
    parents={"order_id": "ORDERS"},
)

SOURCE_TABLES = (CUSTOMERS, ORDERS, ORDER_ITEMS)
BY_NAME = {t.name: t for t in SOURCE_TABLES}

# Source table -> (snapshot table, change log table) as landed for batch jobs.
LANDED = {
    "CUSTOMERS": ("customer_snapshot", "customer_changes"),
    "ORDERS": ("order_snapshot", "order_changes"),
    "ORDER_ITEMS": ("order_item_snapshot", "order_item_changes"),
}

# Number of partitions per capture topic.
TOPIC_PARTITIONS = 3
