"""Operational metrics over the journal change logs.

All aggregations are grouped (partial aggregation before the shuffle), so the
hot order that takes thousands of updates costs one row per task, not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.model import ORDERS
from rowtide.operators.sequence import max_before
from rowtide.operators.state import dedup_log
from rowtide.plans.capture_queries import _ALL_CHANGES_SQL, _log, _logs, all_changes


def order_status_transitions(changes: DataFrame) -> DataFrame:
    """Counts of (before status, after status) over updates with both images."""
    log = dedup_log(changes)
    return (log.where((F.col("op") == "u") & F.col("before").isNotNull() & F.col("after").isNotNull())
               .groupBy(F.col("before.status").alias("from_status"), F.col("after.status").alias("to_status"))
               .agg(F.count("*").alias("transitions")))


def order_status_transitions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of order status transitions from the journal."""
    return order_status_transitions(_log(spark, data_dir, ORDERS))


ORDER_STATUS_TRANSITIONS_SQL = """
SELECT before.status AS from_status, after.status AS to_status, count(*) AS transitions
FROM (SELECT DISTINCT * FROM order_changes)
WHERE op = 'u' AND before IS NOT NULL AND after IS NOT NULL
GROUP BY 1, 2
"""


def order_fulfilment_times(changes: DataFrame) -> DataFrame:
    """Creation, first shipment and first delivery times per created order, with the hours between."""
    log = dedup_log(changes)
    status = F.col("after.status")
    per_order = log.groupBy("order_id").agg(
        F.min_by("entry_ts", F.when(F.col("op") == "c", F.col("seq"))).alias("created_ts"),
        F.min_by("entry_ts", F.when(status == "SHIPPED", F.col("seq"))).alias("shipped_ts"),
        F.min_by("entry_ts", F.when(status == "DELIVERED", F.col("seq"))).alias("delivered_ts"),
        F.max(F.col("op") == "c").alias("__created"))

    def hours(later: str) -> F.Column:
        return (F.unix_micros(F.col(later)) - F.unix_micros(F.col("created_ts"))) / F.lit(3_600_000_000.0)

    return (per_order.where(F.col("__created"))
                     .select("order_id", "created_ts", "shipped_ts", "delivered_ts",
                             hours("shipped_ts").alias("hours_to_ship"),
                             hours("delivered_ts").alias("hours_to_deliver")))


def order_fulfilment_times_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation, shipment and delivery times per created order, with the hours between."""
    return order_fulfilment_times(_log(spark, data_dir, ORDERS))


ORDER_FULFILMENT_TIMES_SQL = """
WITH log AS (SELECT DISTINCT * FROM order_changes),
k AS (
  SELECT order_id,
         arg_min(entry_ts, seq) FILTER (WHERE op = 'c') AS created_ts,
         arg_min(entry_ts, seq) FILTER (WHERE after.status = 'SHIPPED') AS shipped_ts,
         arg_min(entry_ts, seq) FILTER (WHERE after.status = 'DELIVERED') AS delivered_ts,
         bool_or(op = 'c') AS created
  FROM log GROUP BY order_id
)
SELECT order_id, created_ts, shipped_ts, delivered_ts,
       (epoch_us(shipped_ts) - epoch_us(created_ts)) / 3600000000.0 AS hours_to_ship,
       (epoch_us(delivered_ts) - epoch_us(created_ts)) / 3600000000.0 AS hours_to_deliver
FROM k WHERE created
"""


WATERMARK_DELAY_US = 10 * 60 * 1_000_000


def change_rate_per_minute(logs: dict[str, DataFrame]) -> DataFrame:
    """Changes per one-minute event-time window, table and op, late rows dropped by watermark.

    Read in journal order, a row is late when its entry time is older than the
    highest entry time seen before it minus ten minutes; late rows are dropped,
    as a streaming watermark would. The running maximum is computed in bounded
    position buckets, so no single task sees the whole journal.
    """
    changes = all_changes(logs)
    seen = max_before(changes.withColumn("__all", F.lit(0)), ["__all"], "seq", "entry_ts", "__seen")
    on_time = seen.where(F.col("__seen").isNull() |
                         (F.unix_micros("entry_ts") >= F.unix_micros("__seen") - F.lit(WATERMARK_DELAY_US)))
    return (on_time.groupBy(F.window("entry_ts", "1 minute").start.alias("window_start"), "source_table", "op")
                   .agg(F.count("*").alias("changes")))


def change_rate_per_minute_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journal changes per minute, table and op, late entries dropped by watermark."""
    return change_rate_per_minute(_logs(spark, data_dir))


CHANGE_RATE_PER_MINUTE_SQL = _ALL_CHANGES_SQL + """
, seen AS (
  SELECT *, max(entry_ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM ch
)
SELECT time_bucket(INTERVAL 1 MINUTE, entry_ts) AS window_start, source_table, op, count(*) AS changes
FROM seen WHERE prior IS NULL OR epoch_us(entry_ts) >= epoch_us(prior) - 600000000
GROUP BY 1, 2, 3
"""


def update_storm_alerts(changes: DataFrame, key: str = "order_id", threshold: int = 20) -> DataFrame:
    """Keys with more than ``threshold`` updates in a ten-minute event-time window."""
    log = dedup_log(changes)
    return (log.where(F.col("op") == "u")
               .groupBy(F.window("entry_ts", "10 minutes").start.alias("window_start"), F.col(key))
               .agg(F.count("*").alias("updates"))
               .where(F.col("updates") > threshold))


def update_storm_alerts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders updated more than twenty times in a ten-minute window."""
    return update_storm_alerts(_log(spark, data_dir, ORDERS))


UPDATE_STORM_ALERTS_SQL = """
SELECT time_bucket(INTERVAL 10 MINUTE, entry_ts) AS window_start, order_id, count(*) AS updates
FROM (SELECT DISTINCT * FROM order_changes) WHERE op = 'u'
GROUP BY 1, 2 HAVING count(*) > 20
"""


def approx_distinct_keys_changed(logs: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Approximate distinct keys changed per table and UTC day (HyperLogLog++)."""
    changes = all_changes(logs)
    # The UTC day from epoch microseconds, whatever the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("entry_ts") / F.lit(86_400_000_000)).cast("int"))
    return (changes.groupBy("source_table", day.alias("day"))
                   .agg(F.approx_count_distinct("key_id", rsd).alias("keys")))


def approx_distinct_keys_changed_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct keys changed per table and UTC day."""
    return approx_distinct_keys_changed(_logs(spark, data_dir))


EXACT_DISTINCT_KEYS_SQL = _ALL_CHANGES_SQL + """
SELECT source_table, CAST(entry_ts AS DATE) AS day, count(DISTINCT key_id) AS keys FROM ch GROUP BY 1, 2
"""

