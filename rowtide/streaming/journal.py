"""Streams over the journal logs: live copies of the source tables, and one event per transaction.

Both read the three logs as one stream of changes with their row as JSON, run in
``foreachBatch`` and commit their state with each batch, so a batch that is
delivered again changes nothing.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.model import LANDED, SOURCE_TABLES, TableSpec
from rowtide.sources.tables import read_table_stream
from rowtide.streaming.state import BatchState

CHANGE_SCHEMA = ("seq bigint, tx_id bigint, entry_ts timestamp, op string, source_table string, key_id bigint, row string")


def row_text(spec: TableSpec, value) -> Column:
    """A source row as a JSON object with upper-case names, nulls included; ``value`` gives each column."""
    return F.to_json(F.struct(*[value(c).cast(t).alias(c.upper()) for c, t in spec.columns]), {"ignoreNullFields": "false"})


def journal_changes(log: DataFrame, spec: TableSpec) -> DataFrame:
    """One log's changes in the shape all logs share.

    ``row`` is the new image of an insert or update and the old one of a delete;
    it is null if that image is missing.
    """
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    return log.select("seq", "tx_id", "entry_ts", "op", F.lit(spec.name).alias("source_table"), F.col(spec.key).alias("key_id"),
                      F.when(image.isNotNull(), row_text(spec, lambda c: image[c])).alias("row"))


def journal_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The three logs under ``folder`` as one stream of :func:`journal_changes`.

    A log is a file ``<name>.parquet`` or a folder of that name, to which files are added.
    """
    parts = [journal_changes(read_table_stream(spark, folder, LANDED[s.name][1], max_files_per_trigger=max_files_per_trigger), s)
             for s in SOURCE_TABLES]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------
# Live copies of the source tables

COPY_SCHEMA = "source_table string, key_id bigint, seq bigint, gone boolean, row string"
LOADED = -1         # position of rows that were loaded from a snapshot


class SourceTables:
    """The source tables as they stand now: their snapshots, followed by the journal.

    The snapshots are the first state; they are loaded once, also over restarts.
    A batch adds the newest change of each key it holds, so its writes are no
    larger than the batch. The journal position that the snapshots already include
    is the first one made after ``instant``. Which one that is may turn out only
    when a slower log arrives, so it is saved with each batch and applied when the
    tables are read. Hence neither the order of the batches nor copies matter.
    """

    def __init__(self, spark: SparkSession, root: str, instant: str, compact_every: int = 16):
        self.spark = spark
        self.state = BatchState(spark, root)
        self.instant = instant
        self.compact_every = compact_every

    def load(self, snapshots: dict[str, DataFrame]) -> bool:
        """Load the snapshots, by table name, as the first state. False if that was done before."""
        if self.state.last() is not None:
            return False
        rows = [snapshots[s.name].select(
            F.lit(s.name).alias("source_table"), F.col(s.key).alias("key_id"), F.lit(LOADED).cast("bigint").alias("seq"),
            F.lit(False).alias("gone"), row_text(s, lambda c, s=s: F.col(c) if c in snapshots[s.name].columns else F.lit(None)).alias("row"))
            for s in SOURCE_TABLES]
        self.state.commit(-1, {"layers": [self.state.write("layer", reduce(DataFrame.union, rows))], "position": None})
        return True

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.state.is_applied(batch_id):
            return
        beside_key = reduce(lambda found, s: found.when(F.col("source_table") == s.name, row_text(
            s, lambda c: F.col("key_id") if c == s.key else F.lit(None))), SOURCE_TABLES, F.when(F.lit(False), ""))
        newest = _newest(batch.select("source_table", "key_id", "seq", (F.col("op") == "d").alias("gone"),
                                      F.coalesce("row", beside_key).alias("row")))
        later = F.when(F.col("entry_ts") > F.lit(self.instant).cast("timestamp"), F.col("seq"))
        first = batch.agg(F.min(later)).first()[0]
        tables = self.state.last()["tables"]
        position = min((p for p in (tables["position"], first) if p is not None), default=None)
        layers = [*tables["layers"], self.state.write("layer", newest)]
        if len(layers) < self.compact_every:
            self.state.commit(batch_id, {"layers": layers, "position": position})
            return
        merged = self.state.write("layer", _newest(self.spark.read.schema(COPY_SCHEMA).parquet(*layers)))
        self.state.commit(batch_id, {"layers": [merged], "position": position})
        self.state.release(layers)

    def read(self) -> DataFrame:
        """``source_table``, ``key_id`` and the row as JSON (``content``) of every row present."""
        tables = self.state.last()["tables"]
        rows = self.spark.read.schema(COPY_SCHEMA).parquet(*tables["layers"])
        follows = F.lit(False) if tables["position"] is None else F.col("seq") >= tables["position"]
        now = rows.where((F.col("seq") == LOADED) | follows).groupBy("source_table", "key_id").agg(
            F.max_by(F.struct("gone", "row"), "seq").alias("r"))
        return now.where("not r.gone").select("source_table", "key_id", F.col("r.row").alias("content"))

    def table(self, spec: TableSpec) -> DataFrame:
        """One table with its columns and types."""
        schema = ", ".join(f"{c.upper()} {t}" for c, t in spec.columns)
        rows = self.read().where(F.col("source_table") == spec.name).select(F.from_json("content", schema).alias("r"))
        return rows.select(*[F.col(f"r.{c.upper()}").alias(c) for c in spec.column_names])


def _newest(rows: DataFrame) -> DataFrame:
    """The newest change of each key; a snapshot's row stays beside it, as the change may lie before the snapshot."""
    newest = rows.groupBy("source_table", "key_id", (F.col("seq") == LOADED).alias("loaded")).agg(
        F.max("seq").alias("seq"), F.max_by(F.struct("gone", "row"), "seq").alias("r"))
    return newest.select("source_table", "key_id", "seq", "r.gone", "r.row")


# ---------------------------------------------------------------------------
# One event per transaction

EVENT_SCHEMA = "tx_id bigint, first_seq bigint, last_seq bigint, changes string"


def transaction_events(changes: DataFrame) -> DataFrame:
    """Each transaction's changes in one row, as a JSON array in journal order."""
    entry = F.concat(F.lit('{"seq":'), F.col("seq"), F.lit(',"source_table":"'), F.col("source_table"), F.lit('","op":"'), F.col("op"),
                     F.lit('","key_id":'), F.coalesce(F.col("key_id").cast("string"), F.lit("null")), F.lit(',"row":'),
                     F.coalesce("row", F.lit("null")), F.lit("}"))
    whole = changes.groupBy("tx_id").agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                                         F.sort_array(F.collect_list(F.struct("seq", entry.alias("text")))).alias("all"))
    return whole.select("tx_id", "first_seq", "last_seq", F.concat(F.lit("["), F.array_join("all.text", ","), F.lit("]")).alias("changes"))


class TransactionEvents:
    """One complete event per source transaction, from logs that arrive at different speeds.

    The logs share one journal, in which a transaction's entries stand together.
    An event leaves once every log has delivered an entry behind the transaction's
    last one, for then no log can add to it. Until then its changes wait in the
    state. Each log delivers its entries in journal order over the batches, in any
    order within one; copies may come at any time and are dropped.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.state = BatchState(spark, root)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if not self.state.is_applied(2 * batch_id):       # odd numbers are those of ``finish``
            self._step(batch.select(*_names(CHANGE_SCHEMA)), 2 * batch_id)

    def _step(self, batch: DataFrame, number: int, ended: bool = False) -> None:
        last = self.state.last()
        tables = last["tables"] if last else {"waiting": [], "reached": {}, "sent": None}
        reached = dict(tables["reached"])
        for row in batch.groupBy("source_table").agg(F.max("seq").alias("seq")).collect():     # a row for each log
            reached[row["source_table"]] = max(row["seq"], reached.get(row["source_table"], row["seq"]))
        passed = min(reached.values()) if len(reached) == len(SOURCE_TABLES) else None
        new = batch if tables["sent"] is None else batch.where(F.col("seq") > tables["sent"])       # else a copy of what was sent
        waiting = self.spark.read.schema(CHANGE_SCHEMA).parquet(*tables["waiting"]) if tables["waiting"] else None
        changes = (new if waiting is None else new.union(waiting)).dropDuplicates(["seq"])
        end = F.max("seq").over(Window.partitionBy("tx_id"))
        complete = F.lit(True) if ended else F.lit(False) if passed is None else F.coalesce(F.col("end") < passed, F.lit(False))
        path = self.state.write_partitioned("changes", changes.withColumn("end", end).withColumn(
            "complete", F.when(complete, "yes").otherwise("no")), "complete")
        staged = self.spark.read.schema(f"{CHANGE_SCHEMA}, end bigint, complete string").parquet(path)
        events = self.state.write("events", transaction_events(staged.where("complete = 'yes'")))
        rest = self.state.write("waiting", staged.where("complete = 'no'").select(*_names(CHANGE_SCHEMA)))
        top = self.spark.read.schema(EVENT_SCHEMA).parquet(events).agg(F.max("last_seq")).first()[0]
        sent = max((p for p in (tables["sent"], top) if p is not None), default=None)
        self.state.commit(number, {"waiting": [rest], "reached": reached, "sent": sent}, output=events)
        self.state.release([path, *tables["waiting"]])

    def finish(self) -> None:
        """Send what still waits, once all logs are known to be read to their end."""
        last = self.state.last()
        if last and last["batch"] % 2 == 0:
            self._step(self.spark.createDataFrame([], CHANGE_SCHEMA), last["batch"] + 1, ended=True)

    def read(self) -> DataFrame:
        outputs = self.state.outputs()
        return self.spark.read.schema(EVENT_SCHEMA).parquet(*outputs) if outputs else self.spark.createDataFrame([], EVENT_SCHEMA)


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]
