"""Continuous forms of the capture pipelines (Structured Streaming).

* ``FlattenSink``: one flat row per record, append only.
* ``latest_stream``: per-column latest values per key as a streaming
  aggregation in update mode (state in the state store; use the RocksDB
  provider at scale); each batch emits only the keys it touched.
* ``EnrichedOrdersView``: the orders + customers + items view maintained in
  ``foreachBatch`` with set-based joins over the affected orders only,
  emitting upserts and tombstones. ``CurrentOrdersView`` also honours deletes.
* ``ReplicaStream``: the insert-mode replica fed batch by batch, replay-safe.
* ``change_rate_stream``: changes per minute with a ten-minute watermark.

All state and outputs are committed per batch id, so a restarted query
continues from its checkpoint without loss or double effect.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.model import CUSTOMERS, ORDER_ITEMS, ORDERS
from rowtide.operators.enrich import ENRICHED_COLUMNS, ENRICHED_SCHEMA, enrich_orders
from rowtide.operators.flatten import CUSTOMER_FIELDS, ORDER_FIELDS, ORDER_ITEM_FIELDS, POSITION, decoded_records, \
    flatten_order_items, flatten_orders, flatten_topics
from rowtide.sinks.replica import history_rows, merge_newest, newest_rows
from rowtide.sources.topics import distinct_positions, distinct_records
from rowtide.streaming.state import BatchState

POS_TYPE = "struct<kafka_partition:int,kafka_offset:bigint>"


def _pos() -> Column:
    return F.struct(F.col("kafka_partition"), F.col("kafka_offset"))


SEEN_SCHEMA = "kafka_partition int, chunk bigint, low bigint, high bigint"
CHUNK = 1 << 16         # offsets whose intervals are merged together


class FlattenSink:
    """``foreachBatch`` sink that writes one flat row per distinct record, however often a record is delivered.

    Which records were seen is kept as intervals of offsets in each partition. As
    offsets follow one another, a long stream leaves one interval for every
    ``CHUNK`` records, where single ids would leave one for each. Each batch adds
    its rows and commits them with the intervals.
    """

    def __init__(self, spark: SparkSession, root: str, topic: str, flatten):
        self.spark = spark
        self.state = BatchState(spark, root)
        self.topic = topic
        self.flatten = flatten

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.state.is_applied(batch_id):
            return
        records = batch.where(F.col("topic") == self.topic)
        seen, chunk = self.state.table("seen", SEEN_SCHEMA), F.expr(f"kafka_offset div {CHUNK}")
        rows = distinct_positions(self.flatten(records), ["kafka_partition", "kafka_offset"])
        known = (rows["kafka_partition"] == seen["kafka_partition"]) & (F.expr(f"kafka_offset div {CHUNK}") == seen["chunk"]) & \
            rows["kafka_offset"].between(seen["low"], seen["high"])
        out = self.state.write("rows", rows.join(seen, known, "left_anti"))
        offset = F.col("kafka_offset")
        delivered = records.select("kafka_partition", chunk.alias("chunk"), offset.alias("low"), offset.alias("high"))
        merged = self.state.write("seen", merge_intervals(seen.union(delivered), ["kafka_partition", "chunk"]))
        before = self.state.last()
        self.state.commit(batch_id, {"seen": merged}, output=out)
        self.state.release([before["tables"]["seen"]] if before else [])

    def read(self) -> DataFrame | None:
        """All rows written so far; None before the first batch."""
        outputs = self.state.outputs()
        return self.spark.read.parquet(*outputs) if outputs else None


def merge_intervals(intervals: DataFrame, group: list[str]) -> DataFrame:
    """The fewest intervals ``low`` to ``high`` (both included) that cover the same whole numbers in each group."""
    ordered = Window.partitionBy(*group).orderBy("low", "high")
    reached = F.max("high").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts = intervals.withColumn("starts", F.when(F.col("low") <= reached + 1, 0).otherwise(1))
    numbered = starts.withColumn("island", F.sum("starts").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*group, "island").agg(F.min("low").alias("low"), F.max("high").alias("high")).drop("island")


def run_to_folder(df: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                  processing_time: str | None = None):
    """Append a streaming frame to a Parquet folder (exactly once through the file sink log)."""
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint) \
        .outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


# ---------------------------------------------------------------------------
# Latest values per key

LATEST_ORDER_COLUMNS = ["customer_id", "order_date", "status"]


def latest_stream(stream: DataFrame) -> DataFrame:
    """Per order, the latest non-NULL customer, date and status by offset (update mode)."""
    flat = flatten_orders(stream.where(F.col("topic") == F.lit(ORDERS.topic())))
    pos = _pos()
    return (flat.where(F.col("order_id").isNotNull())
                .groupBy("order_id")
                .agg(*[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), pos)).alias(c) for c in LATEST_ORDER_COLUMNS]))


class KeyedTableSink:
    """``foreachBatch`` sink that upserts a batch's rows into a keyed table, once per batch id.

    Each batch appends its rows (the full new values of the keys it touched)
    as a delta; the table is the newest row per key across the base and the
    deltas. Writes are the size of the batch; every ``compact_every`` batches
    the layers are merged into a new base.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, schema: str, compact_every: int = 16):
        self.spark = spark
        self.state = BatchState(spark, root)
        self.key = key
        self.schema = schema
        self.compact_every = compact_every

    def _layer_schema(self) -> str:
        return self.schema + ", batch_id bigint"

    def _layers(self, extra: list[str] | None = None) -> DataFrame:
        last = self.state.last()
        tables = last["tables"] if last else {}
        paths = ([tables["base"]] if "base" in tables else []) + list(tables.get("deltas", [])) + (extra or [])
        if not paths:
            return self.spark.createDataFrame([], self._layer_schema())
        return self.spark.read.schema(self._layer_schema()).parquet(*paths)

    def _newest(self, layers: DataFrame) -> DataFrame:
        cols = [c.split()[0] for c in self.schema.split(", ")]
        others = [c for c in cols if c != self.key]
        newest = layers.groupBy(self.key).agg(F.max_by(F.struct(*others), F.col("batch_id")).alias("r"))
        return newest.select(self.key, *[F.col(f"r.{c}").alias(c) for c in others])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.state.is_applied(batch_id):
            return
        delta = self.state.write("changes", batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")))
        last = self.state.last()
        tables = last["tables"] if last else {}
        update = {"deltas": list(tables.get("deltas", [])) + [delta]}
        if len(update["deltas"]) >= self.compact_every:
            base = self._newest(self._layers([delta])).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            update = {"base": self.state.write("base", base), "deltas": []}
        self.state.commit(batch_id, update, output=delta)

    def read(self) -> DataFrame:
        return self._newest(self._layers())


# ---------------------------------------------------------------------------
# The enriched orders view

# Reduced state per table: key, each column's latest value and its position.
STATE_COLUMNS = {
    "customers": ("customer_id", ["name", "email"]),
    "orders": ("order_id", ["customer_id", "order_date", "status"]),
    "items": ("item_id", ["order_id", "product", "quantity", "price"]),
}
STATE_TYPES = {"customer_id": "bigint", "name": "string", "email": "string", "order_id": "bigint",
               "order_date": "string", "status": "string", "item_id": "bigint", "product": "string",
               "quantity": "int", "price": "double"}


def state_schema(name: str) -> str:
    key, cols = STATE_COLUMNS[name]
    return ", ".join([f"{key} bigint"] + [f"{c} {STATE_TYPES[c]}" for c in cols] +
                     [f"__pos_{c} {POS_TYPE}" for c in cols])


def reduce_batch(flat: DataFrame, name: str) -> DataFrame:
    """A batch's flat rows reduced per key: latest non-NULL value and its position per column."""
    key, cols = STATE_COLUMNS[name]
    pos = _pos()
    aggs = []
    for c in cols:
        p = F.when(F.col(c).isNotNull(), pos)
        aggs += [F.max_by(F.col(c), p).alias(c), F.max(p).alias(f"__pos_{c}")]
    return flat.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def merge_state(rows: DataFrame, name: str) -> DataFrame:
    """State rows of several batches merged column by column by position."""
    key, cols = STATE_COLUMNS[name]
    aggs = []
    for c in cols:
        aggs += [F.max_by(F.col(c), F.col(f"__pos_{c}")).alias(c), F.max(f"__pos_{c}").alias(f"__pos_{c}")]
    return rows.groupBy(key).agg(*aggs)


def state_view(state: DataFrame, name: str) -> DataFrame:
    key, cols = STATE_COLUMNS[name]
    return state.select(key, *cols)


VIEW_KEY = ["order_id", "item_id"]
CHANGE_SCHEMA = ENRICHED_SCHEMA + ", tombstone boolean, value string, batch_id bigint"


def view_changes(rows: DataFrame, earlier: DataFrame) -> DataFrame:
    """Upserts and tombstones that turn what ``earlier`` changes left of some orders into ``rows``.

    New rows and earlier changes meet in one grouping by key, so neither is computed twice.
    """
    content = F.struct(*[c for c in ENRICHED_COLUMNS if c not in VIEW_KEY], "tombstone")
    now = rows.withColumn("tombstone", F.lit(False)).select(*VIEW_KEY, content.alias("now"))
    both = now.unionByName(earlier.select(*VIEW_KEY, content.alias("before"), "batch_id"), allowMissingColumns=True)
    keys = both.groupBy(*VIEW_KEY).agg(F.max("now").alias("now"), F.max_by("before", "batch_id").alias("before"))
    gone = F.col("now").isNull()
    changed = keys.where(F.when(gone, ~F.col("before.tombstone")).otherwise(~F.col("now").eqNullSafe(F.col("before"))))
    found = changed.select(*[F.col(c) if c in VIEW_KEY else F.col(f"now.{c}").alias(c) for c in ENRICHED_COLUMNS], gone.alias("tombstone"))
    return found.withColumn("value", F.when(~F.col("tombstone"), F.to_json(F.struct(*ENRICHED_COLUMNS), {"ignoreNullFields": "false"})))


class EnrichedOrdersView:
    """Maintains ``orders_aggregated`` incrementally in ``foreachBatch``.

    State is layered. Each keyed state (customers, orders, items) is a
    compacted base plus one delta per batch holding only that batch's
    reduction; the merge by position is associative and idempotent, so the
    current value of any key is the merge of its rows across layers. The view
    itself is a base plus the changes emitted since, latest per (order, item).

    For each batch: stage the decoded records once; write the three deltas;
    find the affected orders (changed orders, every order a changed item was
    ever in, orders that ever named a changed customer); read the current
    state of only those keys through semi-joins; rejoin them; compare with
    their previous view rows; emit upserts and tombstones keyed by
    (order_id, item_id), compared null-safely; and commit. Writes are the size
    of the batch, and no batch shuffles the whole state. Every
    ``compact_every`` batches the layers are merged into new bases.
    """

    def __init__(self, spark: SparkSession, root: str, dedup: bool = True, compact_every: int = 16):
        self.spark = spark
        self.state = BatchState(spark, root)
        self.root = root
        self.dedup = dedup
        self.compact_every = compact_every
        self._scratch: list[str] = []

    # -- what a keyed state holds --------------------------------------------

    def _state_schema(self, name: str) -> str:
        return state_schema(name)

    def _reduced(self, flat: DataFrame, name: str) -> DataFrame:
        """A batch's rows reduced to one state row per key."""
        return reduce_batch(flat, name)

    def _merged(self, rows: DataFrame, name: str) -> DataFrame:
        """State rows of several layers reduced to one per key."""
        return merge_state(rows, name)

    def _live(self, state: DataFrame, name: str) -> DataFrame:
        """The table rows that a state stands for."""
        return state_view(state, name)

    # -- layers -------------------------------------------------------------

    def _paths(self, name: str) -> list[str]:
        last = self.state.last()
        if last is None:
            return []
        tables = last["tables"]
        base = [tables[f"base:{name}"]] if f"base:{name}" in tables else []
        return base + list(tables.get(f"delta:{name}", []))

    def _layers(self, name: str, schema: str, extra: list[str] | None = None) -> DataFrame:
        paths = self._paths(name) + (extra or [])
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _current(self, name: str, layers: DataFrame, keys: DataFrame | None = None) -> DataFrame:
        """Current state of ``keys`` (all keys when None), merged across layers."""
        key, _ = STATE_COLUMNS[name]
        rows = layers if keys is None else layers.join(keys.select(key).distinct(), key, "left_semi")
        return self._merged(rows, name)

    def _view_rows(self, changes: DataFrame) -> DataFrame:
        """View rows from the view layers: latest change per (order, item), tombstones dropped."""
        latest = changes.groupBy(*VIEW_KEY).agg(
            F.max_by(F.struct(*[c for c in ENRICHED_COLUMNS if c not in VIEW_KEY], "tombstone"),
                     F.col("batch_id")).alias("r"))
        return latest.where(~F.col("r.tombstone")).select(
            *[F.col(c) if c in VIEW_KEY else F.col(f"r.{c}").alias(c) for c in ENRICHED_COLUMNS])

    # -- one batch ----------------------------------------------------------

    def _stage(self, batch: DataFrame) -> dict[str, DataFrame]:
        """Decode the batch once into a staged folder; return each stream's flat rows."""
        specs = {CUSTOMERS.topic(): ("customers", CUSTOMER_FIELDS), ORDERS.topic(): ("orders", ORDER_FIELDS),
                 ORDER_ITEMS.topic(): ("items", ORDER_ITEM_FIELDS)}
        flat = flatten_topics(batch, specs)
        if self.dedup:
            flat = distinct_positions(flat, ["stream", *POSITION])
        path = self.state.write_partitioned("staged", flat, "stream")
        self._scratch.append(path)
        staged = self.spark.read.schema(flat.schema).parquet(path)     # a batch of tombstones alone leaves no files
        flat_cols = {"customers": ["customer_id", "name", "email"],
                     "orders": ["order_id", "customer_id", "order_date", "status"],
                     "items": ["item_id", "order_id", "product", "quantity", "price"]}
        return {n: staged.where(F.col("stream") == n).select("kafka_partition", "kafka_offset", *cols)
                for n, cols in flat_cols.items()}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.state.is_applied(batch_id):
            return
        flats = self._stage(batch)
        delta_paths = {n: self.state.write(f"delta-{n}", self._reduced(flats[n], n)) for n in STATE_COLUMNS}
        delta = {n: self.spark.read.schema(self._state_schema(n)).parquet(p) for n, p in delta_paths.items()}
        layers = {n: self._layers(n, self._state_schema(n), [delta_paths[n]]) for n in STATE_COLUMNS}

        changed_items = delta["items"].select("item_id")
        changed_customers = delta["customers"].select("customer_id")
        affected = (delta["orders"].select("order_id")
                    .unionByName(layers["items"].join(changed_items, "item_id", "left_semi").select("order_id"))
                    .unionByName(layers["orders"].join(changed_customers, "customer_id", "left_semi")
                                 .select("order_id"))
                    .where(F.col("order_id").isNotNull())
                    .distinct())
        affected_path = self.state.write("affected", affected)
        self._scratch.append(affected_path)
        affected = self.spark.read.parquet(affected_path)

        orders_now = self._current("orders", layers["orders"], affected)
        customers_now = self._current("customers", layers["customers"],
                                      orders_now.select("customer_id").where(F.col("customer_id").isNotNull()))
        candidates = layers["items"].join(affected, "order_id", "left_semi").select("item_id")
        items_now = self._current("items", layers["items"], candidates).join(affected, "order_id", "left_semi")
        rows = enrich_orders(self._live(orders_now, "orders"), self._live(customers_now, "customers"),
                             self._live(items_now, "items"))

        earlier = self._layers("view", CHANGE_SCHEMA).join(affected, "order_id", "left_semi")
        changes = view_changes(rows, earlier).withColumn("batch_id", F.lit(batch_id).cast("bigint")).select(
            *[c.split()[0] for c in CHANGE_SCHEMA.split(", ")])
        out_path = os.path.join(self.root, "orders_aggregated", f"batch={batch_id}", uuid.uuid4().hex[:12])
        changes.write.mode("errorifexists").parquet(out_path)

        last = self.state.last()
        tables = last["tables"] if last else {}
        update = {f"delta:{n}": list(tables.get(f"delta:{n}", [])) + [delta_paths[n]] for n in STATE_COLUMNS}
        update["delta:view"] = list(tables.get("delta:view", [])) + [out_path]
        superseded = []
        if len(update["delta:view"]) >= self.compact_every:
            superseded = [p for n in STATE_COLUMNS for p in update[f"delta:{n}"]] + \
                [tables[f"base:{n}"] for n in list(STATE_COLUMNS) + ["view"] if f"base:{n}" in tables]
            update.update(self._compact(layers, out_path))
        self.state.commit(batch_id, update, output=out_path)
        # Inputs staged for this batch and layers folded into new bases are no longer needed.
        # Emitted changes are the output topic and are kept.
        self.state.release(self._scratch + superseded)
        self._scratch = []

    def _compact(self, layers: dict[str, DataFrame], batch_output: str) -> dict:
        """Merge every layer, this batch's included, into new bases; the delta lists start empty."""
        update = {}
        for n in STATE_COLUMNS:
            update[f"base:{n}"] = self.state.write(f"base-{n}", self._current(n, layers[n]))
            update[f"delta:{n}"] = []
        view = self._view_rows(self._layers("view", CHANGE_SCHEMA, [batch_output]))
        base_view = view.withColumn("tombstone", F.lit(False)).withColumn("value", F.lit(None).cast("string")) \
                        .withColumn("batch_id", F.lit(-1).cast("bigint"))
        update["base:view"] = self.state.write("base-view", base_view.select(
            *[c.split()[0] for c in CHANGE_SCHEMA.split(", ")]))
        update["delta:view"] = []
        return update

    # -- reading ------------------------------------------------------------

    def view(self) -> DataFrame:
        """The current enriched view."""
        return self._view_rows(self._layers("view", CHANGE_SCHEMA))

    def emitted(self) -> DataFrame:
        """Every upsert and tombstone emitted by committed batches."""
        outputs = self.state.outputs()
        schema = "order_id bigint, item_id bigint, tombstone boolean, value string, batch_id bigint"
        if not outputs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(CHANGE_SCHEMA).parquet(*outputs).select(
            *[c.split()[0] for c in schema.split(", ")])


class CurrentOrdersView(EnrichedOrdersView):
    """The enriched view of what exists now: deletes are honoured.

    A key's state is the whole payload of its newest record, NULLs included. A
    tombstone or a rewritten delete takes the key out of the view, and stays in
    the state as a marker so that an older record cannot bring the key back.
    """

    FIELDS = {"customers": (CUSTOMERS, CUSTOMER_FIELDS), "orders": (ORDERS, ORDER_FIELDS),
              "items": (ORDER_ITEMS, ORDER_ITEM_FIELDS)}

    def _stage(self, batch: DataFrame) -> dict[str, DataFrame]:
        flats = {}
        for name, (spec, fields) in self.FIELDS.items():
            records = decoded_records(batch, spec, fields, distinct=True)   # copies cannot change the newest row
            flats[name] = records.withColumn(spec.key, F.col("key")).where(F.col("key").isNotNull())
        return flats

    def _state_schema(self, name: str) -> str:
        key, cols = STATE_COLUMNS[name]
        return ", ".join([f"{key} bigint"] + [f"{c} {STATE_TYPES[c]}" for c in cols] + [f"position {POS_TYPE}", "gone boolean"])

    def _reduced(self, flat: DataFrame, name: str) -> DataFrame:
        key, cols = STATE_COLUMNS[name]
        return newest_rows(flat, key, cols)

    def _merged(self, rows: DataFrame, name: str) -> DataFrame:
        return merge_newest(rows, STATE_COLUMNS[name][0])

    def _live(self, state: DataFrame, name: str) -> DataFrame:
        return state_view(state.where("not gone"), name)


def run_foreach_batch(stream: DataFrame, handler, checkpoint: str, available_now: bool = True,
                      processing_time: str | None = None, output_mode: str = "append"):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint) \
        .outputMode(output_mode)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


# ---------------------------------------------------------------------------
# Replica fed by a stream

REPLICA_COLUMNS = ["order_id", "customer_id", "status", "total_amount", "order_date"]
REPLICA_SCHEMA = ("kafka_partition int, kafka_offset bigint, key bigint, order_id bigint, customer_id bigint, "
                  "status string, total_amount decimal(12,2), order_date string")


class ReplicaStream:
    """Insert-mode replica with deletes, applied per batch and replay-safe.

    The replica is layered: per batch, an insert delta (the records that
    survive the batch's own tombstones and every earlier tombstone of their
    key, minus records already present) and a tombstone delta (last tombstone
    position per key). The table is every inserted row whose position is above
    its key's last tombstone. A record re-delivered later is neither added
    twice nor revived after its key's tombstone. Lookups are semi-joins on
    the batch's keys; every ``compact_every`` batches the layers are merged.
    """

    def __init__(self, spark: SparkSession, root: str, decode, compact_every: int = 16):
        self.spark = spark
        self.state = BatchState(spark, root)
        self.decode = decode
        self.compact_every = compact_every

    def _layers(self, kind: str, schema: str, extra: list[str] | None = None) -> DataFrame:
        last = self.state.last()
        tables = last["tables"] if last else {}
        paths = ([tables[f"base:{kind}"]] if f"base:{kind}" in tables else []) + \
            list(tables.get(f"delta:{kind}", [])) + (extra or [])
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    @staticmethod
    def _table(rows: DataFrame, tombs: DataFrame) -> DataFrame:
        last = tombs.groupBy("key").agg(F.max("last").alias("last"))
        return (rows.join(last, "key", "left")
                    .where(F.col("last").isNull() | (_pos() > F.col("last")))
                    .select(*REPLICA_SCHEMA_COLUMNS))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.state.is_applied(batch_id):
            return
        records = self.spark.read.parquet(self.state.write("staged", self.decode(distinct_records(batch))))
        tomb_schema = f"key bigint, last {POS_TYPE}"
        batch_tombs = records.where(F.col("tombstone")).groupBy("key").agg(F.max(_pos()).alias("last"))
        tomb_path = self.state.write("tombstones", batch_tombs)
        keys = records.select("key").distinct()
        earlier_tombs = self._layers("tombstones", tomb_schema).join(keys, "key", "left_semi")
        present = self._layers("rows", REPLICA_SCHEMA).join(keys, "key", "left_semi") \
            .select("kafka_partition", "kafka_offset")
        inserts = (self._table(history_rows(records, "key").select(*REPLICA_SCHEMA_COLUMNS), earlier_tombs)
                   .join(present, ["kafka_partition", "kafka_offset"], "left_anti"))
        rows_path = self.state.write("rows", inserts)
        last = self.state.last()
        tables = last["tables"] if last else {}
        update = {"delta:rows": list(tables.get("delta:rows", [])) + [rows_path],
                  "delta:tombstones": list(tables.get("delta:tombstones", [])) + [tomb_path]}
        if len(update["delta:rows"]) >= self.compact_every:
            table = self._table(self._layers("rows", REPLICA_SCHEMA, [rows_path]),
                                self._layers("tombstones", tomb_schema, [tomb_path]))
            merged = self._layers("tombstones", tomb_schema, [tomb_path]).groupBy("key") \
                         .agg(F.max("last").alias("last"))
            update = {"base:rows": self.state.write("rows-base", table), "delta:rows": [],
                      "base:tombstones": self.state.write("tombstones-base", merged), "delta:tombstones": []}
        self.state.commit(batch_id, update)

    def read(self) -> DataFrame:
        return self._table(self._layers("rows", REPLICA_SCHEMA),
                           self._layers("tombstones", f"key bigint, last {POS_TYPE}"))


REPLICA_SCHEMA_COLUMNS = [c.split()[0] for c in REPLICA_SCHEMA.split(", ")]


# ---------------------------------------------------------------------------
# Event-time metrics

def change_rate_stream(changes: DataFrame, delay: str = "10 minutes", add_watermark: bool = True) -> DataFrame:
    """Changes per one-minute window, table and op; windows close by a watermark on entry time.

    Pass ``add_watermark=False`` when the input already carries the watermark
    (for example from a de-duplication step).
    """
    timed = changes.withWatermark("entry_ts", delay) if add_watermark else changes
    return (timed.groupBy(F.window("entry_ts", "1 minute").alias("w"), "source_table", "op")
                 .agg(F.count("*").alias("changes"))
                 .select(F.col("w.start").alias("window_start"), "source_table", "op", "changes"))
