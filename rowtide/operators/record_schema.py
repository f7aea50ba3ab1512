"""Typing a topic by the schemas that its own records carry.

Records of one topic can carry several schema versions: fields appear later, and
a money field may be bytes in one version and a number in another. The versions
are merged into one column list, to which every record is then decoded. Only the
distinct schemas reach this process, a few for each topic.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.decimals import base64_decimal_valid, base64_to_decimal
from rowtide.functions.envelope import DOC, FIELD_ARRAY, parse_envelope, wire_type, wire_value

DECIMAL = "org.apache.kafka.connect.data.Decimal"
DELETED = "__deleted"       # tells that the record's row was deleted; not a column of the row
NUMBERS = {"int8": "int", "int16": "int", "int32": "int", "int64": "bigint", "float32": "double", "float": "double",
           "float64": "double", "double": "double"}
OTHERS = {"boolean": "boolean", "string": "string"}
WIDTH = {"int": 0, "bigint": 1, "decimal": 2, "double": 3}


@dataclass(frozen=True)
class RecordColumn:
    """A column that holds one declared field of all schema versions."""

    name: str
    sql_type: str
    scales: tuple[int, ...] = ()        # those that versions with decimal bytes declare

    def merged(self, other: RecordColumn) -> RecordColumn:
        """One column for both: the wider number, an exact decimal over a double, else text."""
        scales = tuple(sorted({*self.scales, *other.scales}))
        if self.sql_type == other.sql_type:
            return RecordColumn(self.name, self.sql_type, scales)
        kinds = [t.split("(")[0] for t in (self.sql_type, other.sql_type)]
        if not set(kinds) <= WIDTH.keys():
            return RecordColumn(self.name, "string", scales)
        if "decimal" not in kinds:
            return RecordColumn(self.name, max(self.sql_type, other.sql_type, key=WIDTH.get), scales)
        sizes = [[int(x) for x in t[8:-1].split(",")] for t in (self.sql_type, other.sql_type) if t.startswith("decimal")]
        scale = max(s for _, s in sizes)
        whole = max([p - s for p, s in sizes] + [19 for k in kinds if k in ("int", "bigint")])
        return RecordColumn(self.name, f"decimal({min(38, whole + scale)},{scale})", scales)


def column_of(field) -> RecordColumn:
    """The column for one entry of a schema's field list; a type without a rule is read as text."""
    if field["type"] == "bytes" and field["name"] == DECIMAL:
        size = field["parameters"] or {}
        scale = int(size.get("scale", 0))
        return RecordColumn(field["field"], f"decimal({max(int(size.get('connect.decimal.precision', 38)), scale)},{scale})", (scale,))
    return RecordColumn(field["field"], (NUMBERS | OTHERS).get(field["type"], "string"))


def _is_object(path: str) -> Column:
    """Whether a record's document has a JSON object there; the object's members are not looked at."""
    return F.try_variant_get(F.col(DOC), path, "struct<>").isNotNull()


def record_schemas(topics: DataFrame) -> DataFrame:
    """The distinct schemas of each topic's decodable records, with the first position (``pos``) of each.

    Records are grouped by the text of their schema, and only the few texts that
    differ are brought into one form. A record whose schema is no object counts as
    one without a schema (null).
    """
    text = F.when(_is_object("$.schema"), F.get_json_object("msg_value", "$.schema")).alias("text")
    first = F.min(F.when(_is_object("$.payload"), F.col("kafka_offset"))).alias("kafka_offset")      # null if none is decodable
    texts = parse_envelope(topics).groupBy("topic", "kafka_partition", text).agg(first).where("kafka_offset is not null")
    return texts.groupBy("topic", F.to_json(F.try_parse_json("text")).alias("schema")).agg(
        F.min(F.struct("kafka_offset", "kafka_partition")).alias("pos"))


def schema_fields(schemas: DataFrame) -> DataFrame:
    """The field list of each of the :func:`record_schemas`, null where there is none, by topic and position.

    A filter on the schema or its fields would be moved below the grouping and then
    work through the schema of every record, so there is none here.
    """
    fields = F.try_variant_get(F.try_parse_json("schema"), "$.fields", FIELD_ARRAY)
    return schemas.select("topic", "pos", fields.alias("fields")).orderBy("topic", "pos")


def merged_columns(schemas: DataFrame) -> dict[str, list[RecordColumn]]:
    """The columns of each topic from its :func:`record_schemas`, in the order in which their fields appear."""
    topics: dict[str, dict[str, RecordColumn]] = {}
    for row in schema_fields(schemas).collect():
        if row["fields"] is None:
            continue
        known = topics.setdefault(row["topic"], {})
        for column in map(column_of, row["fields"]):
            if column.name != DELETED:
                known[column.name] = known[column.name].merged(column) if column.name in known else column
    return {topic: list(known.values()) for topic, known in topics.items()}


def _declared(name: str) -> Column:
    """This record's own declaration of a field as decimal bytes, else null."""
    return F.get(F.filter("declared", lambda f: (f["field"] == name) & (f["type"] == "bytes") & (f["name"] == DECIMAL)), 0)


def typed_records(records: DataFrame, columns: Iterable[RecordColumn], keep: list[str]) -> DataFrame:
    """Records of one topic with ``keep``, ``tombstone``, ``reason`` and the ``columns``.

    A record is read by its own schema: bytes where it declares bytes, at its
    scale, and numbers where it declares numbers. ``reason`` tells why a record
    cannot be read (``not_json``, ``no_schema`` or ``bad_amount``); it is null for
    others and for tombstones. Fields that a record lacks are null.
    """
    parsed = parse_envelope(records).withColumn("declared", F.try_variant_get(F.col(DOC), "$.schema.fields", FIELD_ARRAY))
    bad, values = F.lit(False), []
    for c in columns:
        value = wire_value(c.name, c.sql_type)
        if c.scales:
            text, own = wire_value(c.name), _declared(c.name)
            token = F.coalesce(wire_type(c.name), F.lit("VOID"))
            sound = (token == "VOID") | ((token == "STRING") & base64_decimal_valid(text))
            bad = bad | (own.isNotNull() & ~sound)
            exact = F.coalesce(*[F.when(own["parameters"]["scale"] == str(s), base64_to_decimal(text, 38, s).try_cast(c.sql_type))
                                 for s in c.scales])
            value = F.when(own.isNotNull(), exact).otherwise(value)
        values.append(value.alias(c.name))
    reason = F.when(~_is_object("$.payload"), "not_json").when(~_is_object("$.schema"), "no_schema").when(bad, "bad_amount")
    return parsed.select(*keep, F.col("is_tombstone").alias("tombstone"), F.when(~F.col("is_tombstone"), reason).alias("reason"), *values)
