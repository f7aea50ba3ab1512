"""Capture-side queries: snapshots, journal change logs and the state they imply.

Each ``*_query(spark, data_dir)`` reads the landed snapshot and change-log
tables it names from ``data_dir``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.model import CUSTOMERS, LANDED, ORDER_ITEMS, ORDERS, SOURCE_TABLES, TOPIC_PARTITIONS, TableSpec
from rowtide.operators.capture import after_snapshot, image_json, keyed, rewrite_deletes, route, \
    snapshot_events, unwrap_new_state, with_tombstones
from rowtide.operators.numbering import number_rows
from rowtide.operators.sequence import next_in_group, width_for
from rowtide.operators.state import current_state, dedup_log, first_position_at_or_after
from rowtide.session import new_run_folder, staged
from rowtide.sources.tables import read_table
from rowtide.streaming.state import BatchState

SNAPSHOT_INSTANT = "2026-03-02T00:00:00Z"


def _snap(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return read_table(spark, data_dir, LANDED[spec.name][0])


def _log(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return read_table(spark, data_dir, LANDED[spec.name][1])


def _snaps(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {s.name: _snap(spark, data_dir, s) for s in SOURCE_TABLES}


def _logs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {s.name: _log(spark, data_dir, s) for s in SOURCE_TABLES}


def snapshot_position(changes: DataFrame, instant: str = SNAPSHOT_INSTANT) -> int | None:
    """The journal position of the snapshot: the first entry made after the instant.

    Entries at or before the instant are already in the snapshot. Clock skew
    can make a later entry look earlier, so the instant is mapped to a position
    once and every entry is then judged by position.
    """
    return first_position_at_or_after(changes, instant, strict=True)


# ---------------------------------------------------------------------------
# Snapshot and change events

def snapshot_scan(snapshots: dict[str, DataFrame]) -> DataFrame:
    """Every snapshot row of every table as an ``op='r'`` event with its row as JSON."""
    parts = []
    for spec in (CUSTOMERS, ORDERS, ORDER_ITEMS):
        ev = snapshot_events(snapshots[spec.name], spec)
        cols = [c for c in spec.column_names if c in snapshots[spec.name].columns]
        parts.append(ev.select("source_table", "key_id", "op",
                               F.to_json(F.struct(*[F.col(f"after.{c}").alias(c) for c in cols]),
                                         {"ignoreNullFields": "false"}).alias("after_json")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def snapshot_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the three snapshot tables as a read event with its row as JSON."""
    return snapshot_scan(_snaps(spark, data_dir))


def apply_changes(snapshot: DataFrame, changes: DataFrame, spec: TableSpec, from_position: int | None,
                  to_position: int | None = None) -> DataFrame:
    """The table after applying entries in ``[from_position, to_position)`` to a snapshot.

    Snapshot rows rank below every change; the newest image per key wins and
    keys whose newest entry is a delete are removed. An update to a key the
    snapshot lacks creates it.
    """
    log = after_snapshot(changes, from_position)
    if to_position is not None:
        log = log.where(F.col("seq") < F.lit(to_position))
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    events = log.select(F.col(spec.key), F.col("seq").alias("__pos"), (F.col("op") == "d").alias("__del"),
                        *[image[c].alias(c) for c in spec.column_names if c != spec.key])
    cols = [c for c in spec.column_names if c != spec.key]
    base = snapshot.select(F.col(spec.key), F.lit(None).cast("bigint").alias("__pos"),
                           F.lit(False).alias("__del"),
                           *[(F.col(c) if c in snapshot.columns else F.lit(None).cast(spec.type_of(c))).alias(c)
                             for c in cols])
    order = F.coalesce(F.col("__pos"), F.lit(-(1 << 62)))
    return current_state(base.unionByName(events).withColumn("__order", order), spec.key, spec.column_names,
                         order="__order", deleted=F.col("__del"))


def snapshot_then_changes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders now: the snapshot continued with every later journal change."""
    changes = _log(spark, data_dir, ORDERS)
    return apply_changes(_snap(spark, data_dir, ORDERS), changes, ORDERS, snapshot_position(changes))


AS_OF_INSTANT = "2026-03-16T00:00:00Z"


def as_of_state_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders as they stood at the first journal position at or after an instant."""
    changes = _log(spark, data_dir, ORDERS)
    upto = first_position_at_or_after(changes, AS_OF_INSTANT)
    return apply_changes(_snap(spark, data_dir, ORDERS), changes, ORDERS, snapshot_position(changes), upto)


_STATE_SQL = """
WITH log AS (SELECT DISTINCT * FROM order_changes),
pos AS (SELECT min(seq) AS p FROM log WHERE entry_ts > TIMESTAMPTZ '2026-03-02 00:00:00+00'),
upto AS (SELECT {upto} AS q FROM log WHERE entry_ts >= TIMESTAMPTZ '2026-03-16 00:00:00+00'),
ev AS (
  SELECT order_id, NULL::BIGINT AS seq, FALSE AS del, customer_id, status, total_amount, NULL::VARCHAR AS order_date
  FROM order_snapshot
  UNION ALL
  SELECT order_id, seq, op = 'd',
         CASE WHEN op = 'd' THEN before.customer_id ELSE after.customer_id END,
         CASE WHEN op = 'd' THEN before.status ELSE after.status END,
         CASE WHEN op = 'd' THEN before.total_amount ELSE after.total_amount END,
         CASE WHEN op = 'd' THEN before.order_date ELSE after.order_date END
  FROM log WHERE seq >= (SELECT p FROM pos) AND seq < (SELECT coalesce(max(q), 9223372036854775807) FROM upto)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY seq DESC NULLS LAST) AS rn FROM ev
)
SELECT order_id, customer_id, status, total_amount, order_date FROM ranked WHERE rn = 1 AND NOT del
"""

SNAPSHOT_THEN_CHANGES_SQL = _STATE_SQL.replace("{upto}", "NULL::BIGINT")
AS_OF_STATE_SQL = _STATE_SQL.replace("{upto}", "min(seq)")


def shared_position(logs: dict[str, DataFrame], instant: str = SNAPSHOT_INSTANT, strict: bool = True) -> int | None:
    """The first journal position after (or at) an instant over all logs, which share one journal."""
    times = [log.select("seq", "entry_ts") for log in logs.values()]
    return first_position_at_or_after(reduce(DataFrame.unionByName, times), instant, strict=strict)


def capture_records(snapshots: dict[str, DataFrame] | None, logs: dict[str, DataFrame], prefix: str = "erp.APP.",
                    partitions: int = TOPIC_PARTITIONS, after: int | None = None) -> DataFrame:
    """Snapshot rows then distinct changes past the snapshot as unwrapped topic records.

    A delete becomes its old row flagged deleted, followed by a tombstone. A later
    run passes no snapshots, and in ``after`` the last position already captured.
    """
    position = shared_position(logs) if after is None else after + 1
    parts = []
    for spec in (CUSTOMERS, ORDERS, ORDER_ITEMS):
        topic = F.lit(prefix + spec.name)
        cols = spec.column_names
        changes = dedup_log(after_snapshot(logs[spec.name], position))
        tomb = with_tombstones(changes, spec, keep=True)
        img = F.struct(*[F.col(c) for c in cols])
        parts.append(tomb.select(topic.alias("topic"), F.col("__key").alias("key_id"),
                                 F.shiftright(F.col("order_key"), 1).alias("seq"),
                                 F.col("__deleted").alias("deleted"), F.col("tombstone"),
                                 F.when(~F.col("tombstone"), image_json(img, spec)).alias("payload"),
                                 F.col("order_key").alias("__order")))
        if snapshots is None:
            continue
        snap = snapshots[spec.name]
        snap_img = F.struct(*[(F.col(c) if c in snap.columns else F.lit(None).cast(spec.type_of(c))).alias(c)
                              for c in cols])
        parts.append(snap.select(topic.alias("topic"), F.col(spec.key).alias("key_id"),
                                 F.lit(None).cast("bigint").alias("seq"), F.lit(False).alias("deleted"),
                                 F.lit(False).alias("tombstone"), image_json(snap_img, spec).alias("payload"),
                                 F.lit(None).cast("bigint").alias("__order")))
    out = reduce(DataFrame.unionByName, parts)
    rk = F.to_json(F.struct(F.col("key_id").alias("K")))
    return out.withColumn("partition", F.pmod(F.xxhash64(F.col("topic"), rk), F.lit(partitions)).cast("int"))


CAPTURE_SCHEMA = ("run int, key_id bigint, seq bigint, deleted boolean, tombstone boolean, payload string, "
                  "__order bigint, topic string, partition int")


def capture_run(spark: SparkSession, snapshots: dict[str, DataFrame], logs: dict[str, DataFrame], root: str) -> None:
    """One run of the capture job, appended to the topics under ``root``.

    The first run writes the snapshots and the changes after them; each later one
    continues behind the last journal position written. A run counts once its
    marker, which holds that position, is in place, so a run that was cut short
    is done again without doubles.
    """
    state = BatchState(spark, root)
    last = state.last()
    run, position = (last["batch"] + 1, last["tables"]["position"]) if last else (1, None)
    records = capture_records(None if last else snapshots, logs, after=position).withColumn("run", F.lit(run))
    # Ranges of the journal order go to one task each, so a key's records stand in order over all files.
    order = ["topic", "partition", F.col("__order").asc_nulls_first()]
    path = state.write_partitioned("topics", records.repartitionByRange(*order).sortWithinPartitions(*order),
                                   "topic", "partition")
    top = spark.read.schema(CAPTURE_SCHEMA).parquet(path).agg(F.max("seq")).first()[0]
    state.commit(run, {"position": position if top is None else top}, output=path)


def captured_topics(spark: SparkSession, root: str) -> DataFrame:
    """The records of all capture runs; ``run`` and ``__order`` give each key's order."""
    return spark.read.schema(CAPTURE_SCHEMA).option("basePath", f"{root}/topics").parquet(*BatchState(spark, root).outputs())


def capture_to_topics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole capture job: snapshot plus changes as records on one topic per table."""
    root = new_run_folder(spark, "capture")
    capture_run(spark, _snaps(spark, data_dir), _logs(spark, data_dir), root)
    return captured_topics(spark, root).select("topic", "key_id", "seq", "partition", "deleted", "tombstone", "payload")


# ---------------------------------------------------------------------------
# Event shaping

def topic_route_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change row of the three logs with its destination topic."""
    parts = [_log(spark, data_dir, s).select("seq", F.col(s.key).alias("key_id"),
                                              route(s.name, "erp", "APP").alias("topic"))
             for s in (CUSTOMERS, ORDERS, ORDER_ITEMS)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


TOPIC_ROUTE_SQL = """
SELECT seq, customer_id AS key_id, 'erp.APP.CUSTOMERS' AS topic FROM customer_changes
UNION ALL SELECT seq, order_id, 'erp.APP.ORDERS' FROM order_changes
UNION ALL SELECT seq, item_id, 'erp.APP.ORDER_ITEMS' FROM order_item_changes
"""


def key_partition_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct changes keyed by primary key, partitioned by key, numbered within a partition."""
    parts = []
    for s in (CUSTOMERS, ORDERS, ORDER_ITEMS):
        log = dedup_log(_log(spark, data_dir, s)).select("seq", F.col(s.key))
        parts.append(keyed(log, s, route(s.name), TOPIC_PARTITIONS)
                     .select("seq", "record_key", "partition", F.lit(s.name).alias("__table")))
    keyed_all = parts[0].unionByName(parts[1]).unionByName(parts[2])
    numbered = number_rows(keyed_all, "seq", group=["__table", "partition"], out="position", start=0,
                           width=width_for(_log(spark, data_dir, ORDERS), "seq"))
    return numbered.select("seq", "record_key", "partition", "position")


def unwrap_new_state_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order inserts and updates replaced by their new row image and position."""
    return unwrap_new_state(dedup_log(_log(spark, data_dir, ORDERS)), ORDERS)


UNWRAP_NEW_STATE_SQL = """
SELECT DISTINCT after.order_id AS order_id, after.customer_id AS customer_id, after.status AS status,
       after.total_amount AS total_amount, after.order_date AS order_date, seq AS __seq
FROM order_changes WHERE op IN ('c', 'u')
"""


def delete_rewrite_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order item changes as row images; deletes become the old row flagged deleted."""
    return rewrite_deletes(dedup_log(_log(spark, data_dir, ORDER_ITEMS)), ORDER_ITEMS)


DELETE_REWRITE_SQL = """
SELECT DISTINCT CASE WHEN op = 'd' THEN before.item_id ELSE after.item_id END AS item_id,
       CASE WHEN op = 'd' THEN before.order_id ELSE after.order_id END AS order_id,
       CASE WHEN op = 'd' THEN before.sku ELSE after.sku END AS sku,
       CASE WHEN op = 'd' THEN before.qty ELSE after.qty END AS qty,
       CASE WHEN op = 'd' THEN before.unit_price ELSE after.unit_price END AS unit_price,
       op = 'd' AS __deleted, seq AS __seq
FROM order_item_changes
"""


def tombstone_handling_query(spark: SparkSession, data_dir: str, keep_tombstones: bool = True) -> DataFrame:
    """Rewritten order item changes, each delete followed by a tombstone for its key."""
    return with_tombstones(dedup_log(_log(spark, data_dir, ORDER_ITEMS)), ORDER_ITEMS, keep=keep_tombstones) \
        .select("item_id", "order_id", "sku", "qty", "unit_price", "__deleted", "tombstone", "order_key")


TOMBSTONE_HANDLING_SQL = """
WITH log AS (SELECT DISTINCT * FROM order_item_changes)
SELECT CASE WHEN op = 'd' THEN before.item_id ELSE after.item_id END AS item_id,
       CASE WHEN op = 'd' THEN before.order_id ELSE after.order_id END AS order_id,
       CASE WHEN op = 'd' THEN before.sku ELSE after.sku END AS sku,
       CASE WHEN op = 'd' THEN before.qty ELSE after.qty END AS qty,
       CASE WHEN op = 'd' THEN before.unit_price ELSE after.unit_price END AS unit_price,
       op = 'd' AS __deleted, FALSE AS tombstone, 2 * seq AS order_key
FROM log
UNION ALL
SELECT before.item_id, NULL, NULL, NULL, NULL, NULL, TRUE, 2 * seq + 1 FROM log WHERE op = 'd'
"""


# ---------------------------------------------------------------------------
# State from the log

def current_state_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest whole row per order item from its change log; deleted items removed."""
    log = _log(spark, data_dir, ORDER_ITEMS)
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    rows = log.select("item_id", "seq", (F.col("op") == "d").alias("__del"),
                      *[image[c].alias(c) for c in ORDER_ITEMS.column_names if c != "item_id"])
    return current_state(rows, "item_id", ORDER_ITEMS.column_names, order="seq", deleted=F.col("__del"),
                         keep_position="__seq")


CURRENT_STATE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY seq DESC) AS rn FROM order_item_changes
)
SELECT item_id, after.order_id AS order_id, after.sku AS sku, after.qty AS qty,
       after.unit_price AS unit_price, seq AS __seq
FROM ranked WHERE rn = 1 AND op <> 'd'
"""


def all_changes(logs: dict[str, DataFrame]) -> DataFrame:
    """The three logs as one frame: ``seq, tx_id, op, entry_ts, source_table, key_id``."""
    parts = [logs[s.name].select("seq", "tx_id", "op", "entry_ts", F.lit(s.name).alias("source_table"),
                                 F.col(s.key).alias("key_id"))
             for s in (CUSTOMERS, ORDERS, ORDER_ITEMS)]
    return dedup_log(parts[0].unionByName(parts[1]).unionByName(parts[2]))


def outbox_events(logs: dict[str, DataFrame]) -> DataFrame:
    """One event per source transaction listing its changes across the three tables in order."""
    changes = all_changes(logs)
    return (changes.groupBy("tx_id")
                   .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                        F.count_distinct("source_table").cast("int").alias("tables"),
                        F.sort_array(F.collect_list(F.struct("seq", "source_table", "op", "key_id")))
                         .alias("changes")))


def outbox_events_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One event per source transaction listing its changes across the three logs."""
    return outbox_events(_logs(spark, data_dir))


_ALL_CHANGES_SQL = """
WITH ch AS (
  SELECT DISTINCT seq, tx_id, op, entry_ts, source_table, key_id FROM (
    SELECT seq, tx_id, op, entry_ts, 'CUSTOMERS' AS source_table, customer_id AS key_id FROM customer_changes
    UNION ALL SELECT seq, tx_id, op, entry_ts, 'ORDERS', order_id FROM order_changes
    UNION ALL SELECT seq, tx_id, op, entry_ts, 'ORDER_ITEMS', item_id FROM order_item_changes)
)
"""

OUTBOX_EVENTS_SQL = _ALL_CHANGES_SQL + """
SELECT tx_id, min(seq) AS first_seq, max(seq) AS last_seq, CAST(count(DISTINCT source_table) AS INTEGER) AS tables,
       list({'seq': seq, 'source_table': source_table, 'op': op, 'key_id': key_id} ORDER BY seq) AS changes
FROM ch GROUP BY tx_id
"""


NET_FROM = "2026-03-09T00:00:00Z"
NET_TO = "2026-03-16T00:00:00Z"


def net_changes(changes: DataFrame, spec: TableSpec, lo: int | None, hi: int | None,
                columns: list[str]) -> DataFrame:
    """Per key, the net effect of its changes in ``[lo, hi)``: one of c, u, d, or nothing."""
    log = dedup_log(changes)
    if lo is None:
        return log.where(F.lit(False)).select(F.col(spec.key), F.lit("u").alias("net_op"),
                                   *[F.col(f"after.{c}").alias(c) for c in columns],
                                   F.lit(0).cast("bigint").alias("changes"))
    log = log.where(F.col("seq") >= F.lit(lo))
    if hi is not None:
        log = log.where(F.col("seq") < F.lit(hi))
    per_key = log.groupBy(spec.key).agg(
        F.min_by(F.struct("op", "before"), F.col("seq")).alias("first"),
        F.max_by(F.struct("op", "after"), F.col("seq")).alias("last"),
        F.count("*").alias("changes"))
    same = F.lit(True)
    for c in spec.column_names:
        same = same & F.col(f"last.after.{c}").eqNullSafe(F.col(f"first.before.{c}"))
    first_c = F.col("first.op") == "c"
    last_d = F.col("last.op") == "d"
    net = (F.when(first_c & last_d, F.lit(None))
            .when(first_c, F.lit("c"))
            .when(last_d, F.lit("d"))
            .when(same, F.lit(None))
            .otherwise(F.lit("u")))
    return (per_key.withColumn("net_op", net).where(F.col("net_op").isNotNull())
                   .select(spec.key, "net_op",
                           *[F.when(~last_d, F.col(f"last.after.{c}")).alias(c) for c in columns],
                           "changes"))


def net_changes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net effect per order between the positions of two instants."""
    changes = _log(spark, data_dir, ORDERS)
    lo = first_position_at_or_after(changes, NET_FROM)
    hi = first_position_at_or_after(changes, NET_TO)
    return net_changes(changes, ORDERS, lo, hi, ["status", "total_amount"])


NET_CHANGES_SQL = """
WITH log AS (SELECT DISTINCT * FROM order_changes),
lo AS (SELECT min(seq) AS p FROM log WHERE entry_ts >= TIMESTAMPTZ '2026-03-09 00:00:00+00'),
hi AS (SELECT coalesce(min(seq), 9223372036854775807) AS p FROM log
       WHERE entry_ts >= TIMESTAMPTZ '2026-03-16 00:00:00+00'),
w AS (SELECT * FROM log WHERE seq >= (SELECT p FROM lo) AND seq < (SELECT p FROM hi)),
k AS (
  SELECT order_id, arg_min(op, seq) AS fop, arg_min(before, seq) AS fb,
         arg_max(op, seq) AS lop, arg_max(after, seq) AS la, count(*) AS changes
  FROM w GROUP BY order_id
)
SELECT order_id,
       CASE WHEN fop = 'c' THEN 'c' WHEN lop = 'd' THEN 'd' ELSE 'u' END AS net_op,
       CASE WHEN lop = 'd' THEN NULL ELSE la.status END AS status,
       CASE WHEN lop = 'd' THEN NULL ELSE la.total_amount END AS total_amount, changes
FROM k
WHERE NOT (fop = 'c' AND lop = 'd')
  AND NOT (fop <> 'c' AND lop <> 'd' AND la IS NOT DISTINCT FROM fb)
"""


def customer_history_scd2(snapshot: DataFrame, changes: DataFrame, position: int | None) -> DataFrame:
    """One validity interval per customer version, bounded by journal positions."""
    spec = CUSTOMERS
    log = dedup_log(after_snapshot(changes, position))
    base = snapshot.select("customer_id", "name", "email", F.lit(None).cast("bigint").alias("seq"),
                           F.lit("r").alias("op"))
    events = log.select("customer_id", F.col("after.name").alias("name"), F.col("after.email").alias("email"),
                        "seq", "op")
    unioned = base.unionByName(events).withColumn("__pos", F.coalesce(F.col("seq"), F.lit(-1).cast("bigint")))
    linked = next_in_group(unioned, [spec.key], "__pos", ["seq"], width_for(changes, "seq"))
    return (linked.where(F.col("op").isin("r", "c", "u"))
                  .select("customer_id", "name", "email", F.col("seq").alias("valid_from_seq"),
                          F.col("next_seq").alias("valid_to_seq"),
                          F.col("next___pos").isNull().alias("is_current")))


def customer_history_scd2_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer versions with validity intervals by journal position."""
    changes = _log(spark, data_dir, CUSTOMERS)
    return customer_history_scd2(_snap(spark, data_dir, CUSTOMERS), changes, snapshot_position(changes))


CUSTOMER_HISTORY_SCD2_SQL = """
WITH log AS (SELECT DISTINCT * FROM customer_changes),
pos AS (SELECT min(seq) AS p FROM log WHERE entry_ts > TIMESTAMPTZ '2026-03-02 00:00:00+00'),
ev AS (
  SELECT customer_id, name, email, NULL::BIGINT AS seq, 'r' AS op FROM customer_snapshot
  UNION ALL
  SELECT customer_id, after.name, after.email, seq, op FROM log WHERE seq >= (SELECT p FROM pos)
),
linked AS (
  SELECT *, lead(seq) OVER (PARTITION BY customer_id ORDER BY seq NULLS FIRST) AS nxt,
         count(*) OVER (PARTITION BY customer_id ORDER BY seq NULLS FIRST
                        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later
  FROM ev
)
SELECT customer_id, name, email, seq AS valid_from_seq, nxt AS valid_to_seq, later = 0 AS is_current
FROM linked WHERE op IN ('r', 'c', 'u')
"""


def range_checksums(table: DataFrame, spec: TableSpec, width: int) -> DataFrame:
    """One checksum for each range of ``width`` keys: equal for equal rows, in any order."""
    text = F.to_json(F.struct(*spec.column_names), {"ignoreNullFields": "false"})
    return table.groupBy(F.expr(f"`{spec.key}` div {int(width)}").alias("range")).agg(
        F.count("*").alias("n"), F.sum(F.xxhash64(text).cast("decimal(38,0)")).alias("sum"), F.bit_xor(F.xxhash64(F.lit(1), text)).alias("mix"))


def resync_diff(state: DataFrame, snapshot: DataFrame, spec: TableSpec, width: int = 1 << 10) -> DataFrame:
    """Changes that turn kept state into a fresh snapshot: c, u or d per differing key.

    Checksums over ranges of keys are compared first, and then only the rows of
    ranges that differ, so two nearly equal tables exchange few rows.
    """
    state, snapshot = (t.select(*[F.col(c) if c in t.columns else F.lit(None).cast(spec.type_of(c)).alias(c) for c in spec.column_names])
                       for t in (state, snapshot))
    old, new = (range_checksums(t, spec, width) for t in (state, snapshot))
    same_range = reduce(lambda a, b: a & b, [old[c].eqNullSafe(new[c]) for c in ("range", "n", "sum", "mix")])
    differing = staged(old.join(new, same_range, "left_anti").select("range").union(
        new.join(old, same_range, "left_anti").select("range")).distinct(), "differing_ranges")
    in_range = F.expr(f"`{spec.key}` div {int(width)}")
    state, snapshot = (t.withColumn("range", in_range).join(differing, "range", "left_semi").drop("range") for t in (state, snapshot))
    return row_diff(state, snapshot, spec)


def row_diff(state: DataFrame, snapshot: DataFrame, spec: TableSpec) -> DataFrame:
    """:func:`resync_diff` by comparing every row."""
    cols = [c for c in spec.column_names if c != spec.key]
    s = state.select(F.col(spec.key), *[F.col(c).alias(f"__s_{c}") for c in cols], F.lit(True).alias("__in_s"))
    n = snapshot.select(F.col(spec.key), *[F.col(c).alias(f"__n_{c}") for c in cols], F.lit(True).alias("__in_n"))
    j = s.join(n, spec.key, "full_outer")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"__s_{c}").eqNullSafe(F.col(f"__n_{c}"))
    op = (F.when(F.col("__in_s").isNull(), F.lit("c"))
           .when(F.col("__in_n").isNull(), F.lit("d"))
           .when(~same, F.lit("u")))
    return (j.withColumn("op", op).where(F.col("op").isNotNull())
             .select(spec.key, "op", *[F.when(F.col("op") != "d", F.col(f"__n_{c}")).alias(c) for c in cols]))


def resync_diff_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that turn the kept customer state into the fresh customer snapshot."""
    log = _log(spark, data_dir, CUSTOMERS)
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    rows = log.select("customer_id", "seq", (F.col("op") == "d").alias("__del"),
                      image["name"].alias("name"), image["email"].alias("email"))
    state = current_state(rows, "customer_id", CUSTOMERS.column_names, order="seq", deleted=F.col("__del"))
    return resync_diff(state, _snap(spark, data_dir, CUSTOMERS), CUSTOMERS)


RESYNC_DIFF_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC) AS rn FROM customer_changes
),
st AS (SELECT customer_id, after.name AS name, after.email AS email FROM ranked WHERE rn = 1 AND op <> 'd')
SELECT coalesce(n.customer_id, s.customer_id) AS customer_id,
       CASE WHEN s.customer_id IS NULL THEN 'c' WHEN n.customer_id IS NULL THEN 'd' ELSE 'u' END AS op,
       n.name AS name, n.email AS email
FROM st s FULL OUTER JOIN customer_snapshot n ON s.customer_id = n.customer_id
WHERE s.customer_id IS NULL OR n.customer_id IS NULL
   OR s.name IS DISTINCT FROM n.name OR s.email IS DISTINCT FROM n.email
"""


def snapshot_log_consistency(snapshot: DataFrame, changes: DataFrame, position: int | None) -> DataFrame:
    """Orders whose newest pre-snapshot journal entry disagrees with the snapshot."""
    log = changes if position is None else changes.where(F.col("seq") < F.lit(position))
    newest = log.groupBy("order_id").agg(F.max_by(F.struct("op", "after"), F.col("seq")).alias("e"))
    snap = snapshot.select("order_id", F.struct("customer_id", "status", "total_amount").alias("s"))
    j = newest.join(snap, "order_id", "left")
    upsert = F.col("e.op").isin("c", "u")
    differs = F.lit(False)
    for c in ("customer_id", "status", "total_amount"):
        differs = differs | ~F.col(f"e.after.{c}").eqNullSafe(F.col(f"s.{c}"))
    kind = (F.when(upsert & F.col("s").isNull(), F.lit("missing"))
             .when((F.col("e.op") == "d") & F.col("s").isNotNull(), F.lit("present"))
             .when(upsert & differs, F.lit("differs")))
    return j.withColumn("kind", kind).where(F.col("kind").isNotNull()).select("order_id", "kind")


def snapshot_log_consistency_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose newest pre-snapshot journal entry disagrees with the snapshot."""
    changes = _log(spark, data_dir, ORDERS)
    return snapshot_log_consistency(_snap(spark, data_dir, ORDERS), changes, snapshot_position(changes))


SNAPSHOT_LOG_CONSISTENCY_SQL = """
WITH log AS (SELECT DISTINCT * FROM order_changes),
pos AS (SELECT min(seq) AS p FROM log WHERE entry_ts > TIMESTAMPTZ '2026-03-02 00:00:00+00'),
newest AS (
  SELECT order_id, arg_max(op, seq) AS op, arg_max(after, seq) AS a
  FROM log WHERE seq < (SELECT coalesce(p, 9223372036854775807) FROM pos) GROUP BY order_id
)
SELECT e.order_id,
       CASE WHEN e.op IN ('c', 'u') AND s.order_id IS NULL THEN 'missing'
            WHEN e.op = 'd' AND s.order_id IS NOT NULL THEN 'present'
            ELSE 'differs' END AS kind
FROM newest e LEFT JOIN order_snapshot s ON s.order_id = e.order_id
WHERE (e.op IN ('c', 'u') AND s.order_id IS NULL)
   OR (e.op = 'd' AND s.order_id IS NOT NULL)
   OR (e.op IN ('c', 'u') AND s.order_id IS NOT NULL AND (
        e.a.customer_id IS DISTINCT FROM s.customer_id OR e.a.status IS DISTINCT FROM s.status
        OR e.a.total_amount IS DISTINCT FROM s.total_amount))
"""


def order_item_moves(changes: DataFrame) -> DataFrame:
    """Item updates that move an item to another order: old order, new order, position.

    These are the changes that make a maintained orders view retract a row
    from one order and add it to another.
    """
    log = dedup_log(changes)
    moved = (F.col("op") == "u") & F.col("before").isNotNull() & F.col("after").isNotNull() & \
        ~F.col("before.order_id").eqNullSafe(F.col("after.order_id"))
    return log.where(moved).select("item_id", F.col("before.order_id").alias("from_order_id"),
                                   F.col("after.order_id").alias("to_order_id"), "seq", "entry_ts")


def order_item_moves_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journal updates that move an order item to another order."""
    return order_item_moves(_log(spark, data_dir, ORDER_ITEMS))


ORDER_ITEM_MOVES_SQL = """
SELECT DISTINCT item_id, before.order_id AS from_order_id, after.order_id AS to_order_id, seq, entry_ts
FROM order_item_changes
WHERE op = 'u' AND before IS NOT NULL AND after IS NOT NULL
  AND before.order_id IS DISTINCT FROM after.order_id
"""
