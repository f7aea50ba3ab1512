"""Replica tables fed from capture topics.

Two replica semantics:

* **history** (insert mode with deletes): every record appends a row; a
  tombstone removes every earlier row of its key. The table ends up holding,
  per key, the records after the key's last tombstone.
* **mirror** (upsert): one row per live key, the payload of its newest record;
  keys whose newest record is a tombstone or a rewritten delete are absent.

Both are computed set-based: the last tombstone per key is a grouped aggregate
(map-side partial, so hot keys are cheap) joined back on the key.

Targets: ``FileReplica`` keeps a Parquet table under one folder, adds to it batch by
batch and records applied batch ids, so replaying a batch is a no-op. ``JdbcReplica``
writes to a database through Spark's JDBC writer in batches of 300 rows and
runs deletes and merges as one transaction per batch; it needs a reachable
database and driver jar.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.streaming.state import BatchState

POSITION = ["kafka_partition", "kafka_offset"]


def _pos() -> Column:
    return F.struct(*[F.col(c) for c in POSITION])


def last_tombstones(records: DataFrame, key: str) -> DataFrame:
    """Position of the last tombstone of every key that has one."""
    return records.where(F.col("tombstone")).groupBy(key).agg(F.max(_pos()).alias("__last_tomb"))


def history_rows(records: DataFrame, key: str) -> DataFrame:
    """Records that survive in an insert-mode replica with deletes.

    ``records`` has ``key`` (from the record key), ``tombstone`` and position
    columns. Returns the non-tombstone records after their key's last tombstone.
    """
    rows = records.where(~F.col("tombstone")).join(last_tombstones(records, key), key, "left")
    return rows.where(F.col("__last_tomb").isNull() | (_pos() > F.col("__last_tomb"))).drop("__last_tomb")


def newest_rows(records: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Newest record per key with its ``position`` and whether it deletes the key (``gone``)."""
    gone = F.col("tombstone") | F.coalesce(F.col("deleted"), F.lit(False))
    others = [c for c in columns if c != key]
    newest = records.groupBy(key).agg(
        F.max_by(F.struct(*others, gone.alias("gone")), _pos()).alias("__r"), F.max(_pos()).alias("position"))
    return newest.select(key, *[F.col(f"__r.{c}").alias(c) for c in others], "position", F.col("__r.gone").alias("gone"))


def merge_newest(rows: DataFrame, key: str) -> DataFrame:
    """:func:`newest_rows` of several batches reduced to the newest row per key."""
    others = [c for c in rows.columns if c not in (key, "position")]
    newest = rows.groupBy(key).agg(F.max_by(F.struct(*others), "position").alias("__r"), F.max("position").alias("position"))
    return newest.select(key, *[F.col(f"__r.{c}").alias(c) for c in others], "position")


def mirror_rows(records: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Newest record per key; keys whose newest record deletes them are absent."""
    return newest_rows(records, key, columns).where(~F.col("gone")).drop("position", "gone")


# ---------------------------------------------------------------------------
# File-backed replica

PLACE = ["__file", "__row"]       # where a row stands in the replica's files


class FileReplica:
    """A replica table kept as Parquet files under ``root``.

    A batch writes no more than its own size: its rows as a new layer, and for
    every earlier row that it deletes the file and row number. The newest commit
    marker names the layers, the deleted places and the table's columns. Each layer
    also keeps the columns it was written with, so that old files are read as what
    they are and then cast to the columns of today. Every ``compact_every`` batches
    the layers become one.

    A batch id at or below the last committed one is skipped, so at-least-once
    delivery of batches leaves the table unchanged. No folder is overwritten.
    """

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 16):
        self.spark = spark
        self.root = root
        self.state = BatchState(spark, root)
        self.compact_every = compact_every

    def applied(self, batch_id: int) -> bool:
        return self.state.is_applied(batch_id)

    def _tables(self) -> dict:
        last = self.state.last()
        return last["tables"] if last else {"columns": {}, "layers": [], "deleted": []}

    def columns(self) -> dict[str, str]:
        """The table's columns with their types; empty before it is created."""
        return dict(self._tables()["columns"])

    def _rows(self) -> DataFrame:
        """The rows that are not deleted, each with its place."""
        tables = self._tables()
        written: dict[str, list[str]] = {}
        for layer in tables["layers"]:
            written.setdefault(_ddl(layer["columns"]), []).append(layer["path"])
        parts = [self.spark.read.schema(ddl).parquet(*paths).select(
            "*", F.col("_metadata.file_name").alias("__file"), F.col("_metadata.row_index").alias("__row"))
            for ddl, paths in written.items()]
        if not parts:
            parts = [self.spark.createDataFrame([], "__file string, __row long")]
        columns = tables["columns"].items()
        rows = reduce(DataFrame.union, [p.select(*[(_named(c) if c in p.columns else F.lit(None)).cast(t).alias(c) for c, t in columns],
                                                 *PLACE) for p in parts])
        if tables["deleted"]:
            rows = rows.join(self.spark.read.schema("__file string, __row long").parquet(*tables["deleted"]), PLACE, "left_anti")
        return rows

    def read(self) -> DataFrame | None:
        """The table as of the last batch, or None before it is created."""
        return None if self.state.last() is None else self._rows().drop(*PLACE)

    def create_if_missing(self, columns: dict[str, str]) -> None:
        """An empty table with these columns (name: type), unless it exists."""
        if self.state.last() is None:
            self.state.commit(-1, {"columns": columns, "layers": [], "deleted": []})

    def add_columns(self, columns: dict[str, str]) -> None:
        """Add columns, null in earlier rows, or give existing ones a wider type; no file is touched."""
        now = self.columns() | columns
        if now != self.columns():
            self.state.commit(self.state.last()["batch"], {"columns": now})

    def apply(self, batch_id: int, inserts: DataFrame | None = None, deletes: DataFrame | None = None, key: str | None = None,
              merge: bool = False) -> bool:
        """Apply one batch: deletes, then inserts. False if it was applied before.

        Earlier rows whose ``key`` is in ``deletes`` go; with ``merge`` also those that
        the inserts replace. If ``deletes`` comes from :func:`last_tombstones`, rows behind
        their key's tombstone stay. A missing table is created from the inserts.
        """
        if self.applied(batch_id):
            return False
        tables = self._tables()
        layers, deleted = list(tables["layers"]), list(tables["deleted"])
        if layers and (deletes is not None or merge):
            keys = [k for k in (deletes, inserts.select(key) if merge else None) if k is not None]
            places = [self._matching(k, key).select(*PLACE) for k in keys]
            deleted.append(self.state.write("deleted", reduce(DataFrame.union, places).distinct()))
        columns = dict(tables["columns"])
        if inserts is not None:
            own = {f.name: f.dataType.simpleString() for f in inserts.schema.fields}
            layers.append({"path": self.state.write("layer", inserts), "columns": own})
            columns = own | columns
        self.state.commit(batch_id, {"columns": columns, "layers": layers, "deleted": deleted})
        if len(layers) + len(deleted) >= self.compact_every:
            whole = self.state.write("layer", self.read())
            self.state.commit(batch_id, {"layers": [{"path": whole, "columns": columns}], "deleted": []})
            self.state.release([layer["path"] for layer in layers] + deleted)
        return True

    def _matching(self, keys: DataFrame, key: str) -> DataFrame:
        """The table's rows that ``keys`` names."""
        if "__last_tomb" not in keys.columns:
            return self._rows().join(keys.select(key), key, "left_semi")
        return self._rows().join(keys, key).where(_pos() <= F.col("__last_tomb"))


def _named(column: str) -> Column:
    return F.col("`" + column.replace("`", "``") + "`")


def _ddl(columns: dict[str, str]) -> str:
    return ", ".join("`" + c.replace("`", "``") + "` " + t for c, t in columns.items())


class MirrorReplica:
    """A file-backed replica with one row per live key, whatever the batches' order.

    Every batch adds its :func:`newest_rows` as a layer, so a batch writes no more
    than its own size; the table is each key's newest row over all layers. Keys
    that a record deletes stay as markers. So an older row in a later batch changes
    nothing, and a delete in a later batch removes its row. Every
    ``compact_every`` batches the layers are merged into one.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, compact_every: int = 16):
        self.spark = spark
        self.state = BatchState(spark, root)
        self.key = key
        self.compact_every = compact_every

    def apply(self, batch_id: int, newest: DataFrame) -> bool:
        """Add the :func:`newest_rows` of one batch. False if the batch was applied before."""
        if self.state.is_applied(batch_id):
            return False
        last = self.state.last()
        layers = [*(last["tables"]["layers"] if last else []), self.state.write("layer", newest)]
        if len(layers) >= self.compact_every:
            merged = self.state.write("layer", self._merged(layers))
            self.state.commit(batch_id, {"layers": [merged]})
            self.state.release(layers)
        else:
            self.state.commit(batch_id, {"layers": layers})
        return True

    def _merged(self, layers: list[str]) -> DataFrame:
        rows = self.spark.read.parquet(*layers)
        return merge_newest(rows, self.key)

    def read(self) -> DataFrame:
        return self._merged(self.state.last()["tables"]["layers"]).where("not gone").drop("position", "gone")


# ---------------------------------------------------------------------------
# JDBC replica (needs a reachable database)

class JdbcReplica:
    """Replica in a relational database through Spark's JDBC data source.

    Rows are staged in parallel by the executors (``batchsize`` rows per
    statement batch); deletes and merges then run as one transaction on the
    driver's connection, together with a row recording the batch id, so a
    replayed batch is detected and skipped.
    """

    def __init__(self, spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                 batch_size: int = 300, retries: int = 10, retry_wait_s: float = 3.0):
        self.spark = spark
        self.url = url
        self.table = table
        self.properties = dict(properties or {})
        self.batch_size = batch_size
        self.retries = retries
        self.retry_wait_s = retry_wait_s

    def _write(self, df: DataFrame, table: str, mode: str = "append", column_types: str | None = None) -> None:
        writer = df.write.format("jdbc").option("url", self.url).option("dbtable", table) \
            .option("batchsize", str(self.batch_size)).options(**self.properties).mode(mode)
        if column_types:
            writer = writer.option("createTableColumnTypes", column_types)
        for attempt in range(self.retries + 1):
            try:
                writer.save()
                return
            except Exception:
                if attempt == self.retries:
                    raise
                time.sleep(self.retry_wait_s)

    def create_if_missing(self, df: DataFrame, column_types: str | None = None) -> None:
        """Create the target from a frame's schema when it does not exist yet."""
        self._write(df.where(F.lit(False)), self.table, mode="append", column_types=column_types)

    def execute(self, statements: list[str]) -> None:
        """Run statements in one transaction on a driver-side connection."""
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            for s in statements:
                stmt.execute(s)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()

    def applied(self, batch_id: int) -> bool:
        """Whether the table of applied batches names this one; the table is created if it is missing."""
        batches = f"{self.table}_batches"
        self._write(self.spark.createDataFrame([], "batch_id long"), batches)
        reader = self.spark.read.format("jdbc").option("url", self.url).options(**self.properties)
        return not reader.option("dbtable", batches).load().where(F.col("batch_id") == batch_id).isEmpty()

    def apply(self, batch_id: int, inserts: DataFrame, delete_keys: DataFrame | None, key: str) -> bool:
        """Stage the batch, then delete and insert in one transaction recording ``batch_id``. False if applied before."""
        if self.applied(batch_id):
            return False
        stage = f"{self.table}_stage_{batch_id}"
        self._write(inserts, stage, mode="overwrite")
        statements = []
        if delete_keys is not None:
            kstage = f"{self.table}_keys_{batch_id}"
            self._write(delete_keys.select(key).distinct(), kstage, mode="overwrite")
            statements.append(f"DELETE FROM {self.table} WHERE {key} IN (SELECT {key} FROM {kstage})")
        statements.append(f"INSERT INTO {self.table} SELECT * FROM {stage}")
        statements.append(f"INSERT INTO {self.table}_batches VALUES ({int(batch_id)})")
        self.execute(statements)
        return True


def create_table_sql(table: str, columns: list[tuple[str, str, bool]]) -> str:
    """``CREATE TABLE`` text for (name, SQL type, nullable) columns."""
    cols = ", ".join(f"{n} {t}{'' if nullable else ' NOT NULL'}" for n, t, nullable in columns)
    return f"CREATE TABLE {table} ({cols})"


def add_columns_sql(table: str, columns: list[tuple[str, str]]) -> list[str]:
    return [f"ALTER TABLE {table} ADD COLUMN {n} {t}" for n, t in columns]
