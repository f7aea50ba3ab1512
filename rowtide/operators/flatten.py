"""Flatten capture records into typed rows, one row out per record in.

The declared field lists are those of the enriched-orders pipeline: customers,
orders (with the later ``ORDER_DATE`` column) and order items, whose declared
names PRODUCT, QUANTITY and PRICE map to the source fields SKU, QTY and
UNIT_PRICE. These functions work on batch and streaming frames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.envelope import Field, deleted_flag, field_column, fields_valid, parse_envelope, record_key, \
    spec_fields
from rowtide.model import TableSpec
from rowtide.sources.topics import distinct_positions

CUSTOMER_FIELDS = [
    Field("customer_id", "CUSTOMER_ID", "bigint"),
    Field("name", "NAME", "string"),
    Field("email", "EMAIL", "string"),
]

ORDER_FIELDS = [
    Field("order_id", "ORDER_ID", "bigint"),
    Field("customer_id", "CUSTOMER_ID", "bigint"),
    Field("order_date", "ORDER_DATE", "string"),
    Field("status", "STATUS", "string"),
]

ORDER_ITEM_FIELDS = [
    Field("item_id", "ITEM_ID", "bigint"),
    Field("order_id", "ORDER_ID", "bigint"),
    Field("product", "SKU", "string"),
    Field("quantity", "QTY", "int"),
    Field("price", "UNIT_PRICE", "double", kind="money"),
]

POSITION = ["kafka_partition", "kafka_offset"]


def decoded_rows(parsed: DataFrame, usable: Column, columns: list[Column]) -> DataFrame:
    """The ``columns`` of each parsed record that is ``usable``; every record is parsed once.

    A filter on decoded fields would be moved below the parsing, and then parse
    each record again for every condition. So usable rows leave as a list of one.
    """
    return parsed.select(F.inline(F.when(usable, F.array(F.struct(*columns)))))


def flatten(records: DataFrame, fields: list[Field], keep: list[str] | None = None) -> DataFrame:
    """Lift declared payload fields out of each decodable, non-tombstone record.

    Missing fields give NULL; values are not trimmed or case folded. A record
    whose declared money field holds an invalid encoding gives no row.
    """
    keep = POSITION if keep is None else keep
    parsed = parse_envelope(records)
    return decoded_rows(parsed, F.col("is_decodable") & fields_valid(fields),
                        [*[F.col(c) for c in keep], *[field_column(f) for f in fields]])


def flatten_customers(records: DataFrame) -> DataFrame:
    return flatten(records, CUSTOMER_FIELDS)


def flatten_orders(records: DataFrame) -> DataFrame:
    return flatten(records, ORDER_FIELDS)


def flatten_order_items(records: DataFrame) -> DataFrame:
    return flatten(records, ORDER_ITEM_FIELDS)


def flatten_topics(records: DataFrame, streams: dict[str, tuple[str, list[Field]]],
                   keep: list[str] | None = None) -> DataFrame:
    """Flatten records of several topics in one projection.

    ``streams`` maps a topic to (stream name, declared fields). The result has
    ``stream``, the columns ``keep`` (default: the position) and the union of all declared columns;
    a column a stream does not declare is NULL in its rows. Each record is
    parsed once, whatever its topic, so several streams cost one pass.
    """
    topic = F.col("topic")
    parsed = parse_envelope(records.where(topic.isin(list(streams))))
    valid = F.lit(True)
    for t, (_, fields) in streams.items():
        if any(f.kind == "money" for f in fields):
            valid = valid & ((topic != F.lit(t)) | fields_valid(fields))
    name = None
    for t, (stream, _) in streams.items():
        name = (F.when(topic == F.lit(t), F.lit(stream)) if name is None
                else name.when(topic == F.lit(t), F.lit(stream)))
    columns: dict[str, F.Column] = {}
    for t, (_, fields) in streams.items():
        for f in fields:
            expr = field_column(f)
            prev = columns.get(f.column)
            columns[f.column] = (F.when(topic == F.lit(t), expr) if prev is None
                                 else prev.when(topic == F.lit(t), expr))
    return decoded_rows(parsed, F.col("is_decodable") & valid,
                        [name.alias("stream"), *[F.col(c) for c in keep or POSITION], *[c.alias(n) for n, c in columns.items()]])


def decoded_records(topics: DataFrame, spec: TableSpec, fields: list[Field] | None = None,
                    distinct: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct records of a table's topic, typed: tombstones and fully decodable values.

    ``key`` comes from the record key, as a replica matches deletes by record
    key. Values that are not JSON or hold an invalid money encoding are left out.
    ``distinct=True`` says ``topics`` is already de-duplicated, or that copies do
    no harm; its columns ``keep`` can then stay.
    """
    fields = fields or spec_fields(spec)
    parsed = parse_envelope(topics.where(F.col("topic") == F.lit(spec.topic())))
    usable = F.col("is_tombstone") | (F.col("is_decodable") & fields_valid(fields))
    rows = decoded_rows(parsed, usable, [
        *[F.col(c) for c in POSITION], record_key(spec.key.upper()).alias("key"),
        *[F.when(~F.col("is_tombstone"), field_column(f)).alias(f.column) for f in fields],
        F.when(~F.col("is_tombstone"), deleted_flag()).alias("deleted"),
        F.col("is_tombstone").alias("tombstone"), *[F.col(c) for c in keep]])
    return rows if distinct else distinct_positions(rows, POSITION)
