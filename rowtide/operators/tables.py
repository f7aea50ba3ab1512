"""Set-based table changes and constraint checks.

The source database applies one statement at a time; here a whole batch of
statements is one job. Each change returns the new table and the change events
it implies, so the result can be written and published like a journal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.model import TableSpec
from rowtide.operators.numbering import number_rows
from rowtide.operators.sequence import previous_in_group, width_for


def insert_with_identity(table: DataFrame, rows: DataFrame, spec: TableSpec, order: str,
                         keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Assign identity keys ``max(key) + 1, + 2, ...`` in ``order`` and append.

    Returns ``(inserted, events)``. Numbering is distributed (no global
    window), and the current maximum is one aggregate.
    """
    top = table.agg(F.max(spec.key)).first()[0] or 0
    numbered = number_rows(rows, order, out="__n", width=width_for(rows, order))
    inserted = numbered.withColumn(spec.key, F.col("__n") + F.lit(top)).drop("__n")
    cols = [c for c in spec.column_names if c in inserted.columns]
    events = inserted.select(F.col(order).alias("seq"), F.lit("c").alias("op"), F.col(spec.key),
                             F.lit(None).cast(f"struct<{_struct_ddl(spec, cols)}>").alias("before"),
                             F.struct(*cols).alias("after"))
    return inserted.select(*(keep or [order, *cols])), events


def _struct_ddl(spec: TableSpec, cols: list[str]) -> str:
    return ", ".join(f"{c}: {spec.type_of(c)}" for c in cols)


def update_by_key(table: DataFrame, statements: DataFrame, spec: TableSpec, column: str, value: str,
                  stmt: str = "stmt_id") -> tuple[DataFrame, DataFrame]:
    """Apply ``SET column = value WHERE key = ?`` statements in ``stmt`` order.

    Returns ``(table, events)``: every row of the table with ``changed`` true
    where at least one statement matched (even when the value is the same), and
    one update event per matched statement whose before image is the row as the
    previous statement left it. Statements on missing keys do nothing. The
    events chain each key's statements with a bucketed look-back, so a key hit
    by many statements is not gathered into one task.
    """
    key = spec.key
    matched = statements.join(table.select(key), key, "left_semi")
    last = matched.groupBy(key).agg(F.max_by(F.struct(F.col(value).alias("v")), F.col(stmt)).alias("__last"))
    updated = (table.join(last, key, "left")
                    .withColumn("changed", F.col("__last").isNotNull())
                    .withColumn(column, F.when(F.col("changed"), F.col("__last.v")).otherwise(F.col(column)))
                    .drop("__last"))

    chained = previous_in_group(matched.select(key, stmt, value), [key], stmt, [value])
    with_row = chained.join(table, key)
    cols = spec.column_names
    before_val = F.when(F.col(f"prev_{stmt}").isNull(), F.col(column)).otherwise(F.col(f"prev_{value}"))
    events = with_row.select(
        F.col(stmt).alias("seq"), F.lit("u").alias("op"), F.col(key),
        F.struct(*[(before_val if c == column else F.col(c)).alias(c) for c in cols if c in table.columns])
         .alias("before"),
        F.struct(*[(F.col(value) if c == column else F.col(c)).alias(c) for c in cols if c in table.columns])
         .alias("after"))
    return updated, events


def delete_by_key(table: DataFrame, keys: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Remove rows whose key appears in ``keys``; returns ``(remaining, removed rows)``."""
    k = keys.select(spec.key)
    return table.join(k, spec.key, "left_anti"), table.join(k, spec.key, "left_semi")


def constraint_violations(rows: DataFrame, existing: DataFrame, spec: TableSpec, row_id: str,
                          not_null: list[str]) -> DataFrame:
    """One row per (row, rule) broken: NOT NULL, VARCHAR length and primary key."""
    checks = [(F.col(c).isNull(), f"not_null:{c}") for c in not_null]
    checks += [(F.length(F.col(c)) > F.lit(n), f"length:{c}") for c, n in spec.lengths.items()
               if c in rows.columns]
    taken = existing.select(F.col(spec.key).alias("__taken")).distinct()
    flagged = rows.join(taken, rows[spec.key] == taken["__taken"], "left")
    checks.append((F.col("__taken").isNotNull(), "primary_key"))
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(rule)) for cond, rule in checks]))
    return flagged.select(row_id, F.explode(broken).alias("rule"))


def foreign_key_violations(child: DataFrame, parent: DataFrame, fk: str, parent_key: str, child_name: str,
                           child_id: str) -> DataFrame:
    """Child rows whose non-NULL foreign key has no parent row."""
    parents = parent.select(F.col(parent_key).alias(fk)).distinct()
    return (child.where(F.col(fk).isNotNull()).join(parents, fk, "left_anti")
                 .select(F.lit(child_name).alias("child"), F.col(child_id).alias("child_id"),
                         F.col(fk).alias("missing_key")))
