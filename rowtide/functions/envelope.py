"""Decoding and encoding of capture records: ``{"schema": {...}, "payload": {...}}``.

Values are parsed once into Spark's VARIANT type with ``try_parse_json``; typed
fields are then read with ``try_variant_get``. Field names match exactly, upper
case, as on the wire. Broken JSON gives a NULL document instead of failing the
job, so every decoder can route it to a reject output.

Money fields carry either base64 bytes (a JSON string) or a JSON number; the
variant keeps the token type, so the two are told apart without guessing.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.decimals import base64_decimal_valid, base64_to_decimal, decimal_to_base64
from rowtide.model import TableSpec

DOC = "__doc"
PAYLOAD = "__payload"

# The field list of a schema that a record carries.
FIELD_ARRAY = ("array<struct<type:string,optional:boolean,field:string,name:string,"
               "parameters:map<string,string>>>")


@dataclass(frozen=True)
class Field:
    """One declared payload field: output column, wire name and Spark type.

    ``kind`` is ``"plain"`` for ordinary values or ``"money"`` for a decimal that
    may arrive as base64 bytes or as a JSON number.
    """

    column: str
    wire: str
    sql_type: str
    kind: str = "plain"


def _path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def parse_envelope(df: DataFrame, value: str = "msg_value") -> DataFrame:
    """Add the parsed document, its payload and the decodable / tombstone flags."""
    doc = F.try_parse_json(F.col(value))
    return (df.withColumn(DOC, doc)
              .withColumn(PAYLOAD, F.try_variant_get(F.col(DOC), "$.payload", "variant"))
              .withColumn("is_tombstone", F.col(value).isNull())
              .withColumn("is_decodable",
                          F.coalesce(F.schema_of_variant(F.col(PAYLOAD)).startswith("OBJECT"),
                                     F.lit(False))))


def wire_value(name: str, sql_type: str = "string") -> Column:
    return F.try_variant_get(F.col(PAYLOAD), _path(name), sql_type)


def wire_type(name: str) -> Column:
    """Variant type of a payload member: STRING, DECIMAL(p,s), DOUBLE, BIGINT, VOID or NULL."""
    return F.schema_of_variant(F.try_variant_get(F.col(PAYLOAD), _path(name), "variant"))


def money_is_text(name: str) -> Column:
    return F.coalesce(wire_type(name) == F.lit("STRING"), F.lit(False))


def money_value(name: str, sql_type: str = "decimal(12,2)", precision: int = 12, scale: int = 2) -> Column:
    """A money member as ``sql_type``: base64 text decoded at ``scale``, or the number as is."""
    text = wire_value(name, "string")
    decoded = base64_to_decimal(text, precision, scale)
    return F.when(money_is_text(name), decoded.cast(sql_type)).otherwise(wire_value(name, sql_type))


def money_bad(name: str) -> Column:
    """True when a money member is text that is empty, not base64 or over eight bytes."""
    return money_is_text(name) & ~base64_decimal_valid(wire_value(name, "string"))


def deleted_flag() -> Column:
    """The rewritten-delete flag: true only for 'true' or JSON true; absent means false."""
    return F.coalesce(wire_value("__deleted", "string") == F.lit("true"), F.lit(False))


def field_column(f: Field) -> Column:
    if f.kind == "money":
        return money_value(f.wire, f.sql_type).alias(f.column)
    return wire_value(f.wire, f.sql_type).alias(f.column)


def fields_valid(fields: list[Field]) -> Column:
    ok = F.lit(True)
    for f in fields:
        if f.kind == "money":
            ok = ok & ~money_bad(f.wire)
    return ok


def record_key(key_wire: str, sql_type: str = "bigint", key: str = "msg_key") -> Column:
    """The key value out of a JSON record key such as ``{"ORDER_ID":42}``."""
    return F.try_variant_get(F.try_parse_json(F.col(key)), _path(key_wire), sql_type)


def spec_fields(spec: TableSpec) -> list[Field]:
    """Declared fields for every column of a source table, money included."""
    return [Field(c, c.upper(), t, "money" if t.startswith("decimal") else "plain")
            for c, t in spec.columns]


# ---------------------------------------------------------------------------
# Encoding

_CONNECT_TYPES = {"bigint": "int64", "int": "int32", "string": "string", "double": "double",
                  "boolean": "boolean"}


def connect_field(column: str, sql_type: str, optional: bool, decimals: str = "bytes") -> dict:
    """The schema entry of one field, as the capture connector writes it."""
    if sql_type.startswith("decimal"):
        precision, scale = sql_type[len("decimal("):-1].split(",")
        if decimals == "double":
            return {"type": "double", "optional": optional, "field": column.upper()}
        return {"type": "bytes", "optional": optional, "name": "org.apache.kafka.connect.data.Decimal",
                "version": 1, "parameters": {"scale": scale.strip(), "connect.decimal.precision": precision.strip()},
                "field": column.upper()}
    return {"type": _CONNECT_TYPES[sql_type], "optional": optional, "field": column.upper()}


def connect_schema(spec: TableSpec, topic: str, columns: list[str] | None = None,
                   decimals: str = "bytes", deleted_field: bool = False) -> dict:
    cols = columns or spec.column_names
    fields = [connect_field(c, spec.type_of(c), c not in spec.not_null, decimals) for c in cols]
    if deleted_field:
        fields.append({"type": "string", "optional": True, "field": "__deleted"})
    return {"type": "struct", "fields": fields, "optional": False, "name": f"{topic}.Value"}


def payload_json(df_columns: list[tuple[str, Column]]) -> Column:
    """A JSON object of the given (wire name, value) pairs, NULLs written as null."""
    return F.to_json(F.struct(*[v.alias(n) for n, v in df_columns]), {"ignoreNullFields": "false"})


def envelope_json(schema: dict, payload: Column) -> Column:
    """``{"schema": <constant>, "payload": <row>}`` with the schema text built once."""
    prefix = '{"schema":' + json.dumps(schema, separators=(",", ":")) + ',"payload":'
    return F.when(payload.isNotNull(), F.concat(F.lit(prefix), payload, F.lit("}")))


def encode_records(df: DataFrame, spec: TableSpec, topic: str, decimals: str = "bytes",
                   deleted: Column | None = None) -> Column:
    """A ``{schema, payload}`` value per row of a table, as the capture connector writes it.

    ``decimals="bytes"`` writes money as base64 of the unscaled two's-complement
    integer with a Decimal logical type in the schema; ``"double"`` writes a JSON
    number with a ``double`` schema type. ``deleted`` adds the ``__deleted``
    string flag of rewritten deletes.
    """
    cols = [c for c in spec.column_names if c in df.columns]
    schema = connect_schema(spec, topic, cols, decimals, deleted_field=deleted is not None)
    members = []
    for c in cols:
        value = F.col(c)
        if spec.type_of(c).startswith("decimal"):
            scale = int(spec.type_of(c)[:-1].split(",")[1])
            value = decimal_to_base64(value, scale) if decimals == "bytes" else value.cast("double")
        members.append((c.upper(), value))
    if deleted is not None:
        members.append(("__deleted", F.when(deleted, F.lit("true")).otherwise(F.lit("false"))))
    return envelope_json(schema, payload_json(members))
