"""rowtide: change-data-capture analytics on Spark.

Turns table snapshots, journal change logs and landed capture topics into typed
DataFrames, reduces them to the current row per key, keeps joined views such as
orders with their customers and items up to date, and delivers results to topic
folders, message brokers and replica tables.

Every job is a composition of DataFrame operations so that Catalyst and
Tungsten plan it; Python runs only in small helpers at the edges (publishing,
replica transactions).
"""

__all__ = ["model", "session"]
