"""Exact conversion between decimals and their byte encoding on capture topics.

A decimal travels as base64 text of the big-endian two's-complement unscaled
integer; its scale comes from the field schema. Everything here is built-in
column expressions, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_BYTES = 8  # the widest unscaled value a BIGINT-backed decimal can carry


def base64_bytes(text: Column) -> Column:
    """The decoded bytes, or NULL when the text is not valid base64."""
    return F.try_to_binary(text, F.lit("base64"))


def base64_decimal_valid(text: Column) -> Column:
    """True when the text is non-empty base64 of one to eight bytes."""
    raw = base64_bytes(text)
    return F.coalesce(raw.isNotNull() & F.octet_length(raw).between(1, MAX_BYTES), F.lit(False))


def base64_to_decimal(text: Column, precision: int = 12, scale: int = 2) -> Column:
    """Decode base64 unscaled two's-complement bytes to DECIMAL(precision, scale).

    Invalid, empty or over-long input gives NULL; use :func:`base64_decimal_valid`
    to tell the reason apart from a NULL field.
    """
    hexed = F.hex(base64_bytes(text))
    sign_fill = F.when(F.substring(hexed, 1, 1) >= F.lit("8"), F.lit("F")).otherwise(F.lit("0"))
    padded = F.lpad(hexed, 16, sign_fill)
    unscaled = F.conv(padded, 16, -10)
    value = F.try_divide(unscaled.try_cast("decimal(20,0)"), F.lit(10 ** scale))
    return F.when(base64_decimal_valid(text), value.try_cast(f"decimal({precision},{scale})"))


def decimal_to_base64(amount: Column, scale: int = 2) -> Column:
    """Encode a decimal as base64 of its minimal big-endian two's-complement bytes."""
    unscaled = (amount * F.lit(10 ** scale)).cast("decimal(20,0)").cast("bigint")
    hexed = F.lpad(F.hex(unscaled), 16, "0")
    minimal = F.regexp_replace(hexed, r"^(00)+(?=[0-7])|^(FF)+(?=[89A-F])", "")
    return F.when(amount.isNotNull(), F.base64(F.unhex(minimal)))
