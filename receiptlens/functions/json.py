"""Typed reads of JSON values held as Spark VARIANT columns.

Exports are parsed once into VARIANT fields (see ``receiptlens.sources.exports``).
These helpers read one value with the exact JSON type the contract of each field
asks for: a field declared as a string yields NULL for a number, a date yields
NULL unless it is wrapped as ``{"$date": n}``, and so on. All of them are
built-in expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest epoch-millisecond magnitude accepted as a timestamp; it is the range of
# a signed 64-bit nanosecond clock (about the years 1677 to 2262).
MAX_EPOCH_MILLIS = 9_223_372_036_854
NANOSECOND_CLOCK = (-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS)
# Epoch milliseconds of the years 1 to 9999, which Spark timestamps hold.
TIMESTAMP_YEARS = (-62_135_596_800_000, 253_402_300_799_999)

JSON_TYPES = ("object", "array", "string", "number", "boolean", "null")


def json_type(v: Column) -> Column:
    """JSON type name of a VARIANT value; NULL when the value is absent."""
    schema = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def _is_number(v: Column) -> Column:
    return json_type(v) == "number"


def _kind(v: Column, kind: Column | None) -> Column:
    return json_type(v) if kind is None else kind


# Each reader takes an optional ``kind``: the value's JSON type computed once in
# an earlier projection, so a wide parse does not re-derive it in every branch.

def variant_string(v: Column, kind: Column | None = None) -> Column:
    """A JSON string as text, byte for byte; NULL for any other JSON type."""
    return F.when(_kind(v, kind) == "string", F.variant_get(v, "$", "string"))


def variant_boolean(v: Column, kind: Column | None = None) -> Column:
    """A JSON boolean; NULL for any other JSON type."""
    return F.when(_kind(v, kind) == "boolean", F.variant_get(v, "$", "boolean"))


def variant_double(v: Column, kind: Column | None = None) -> Column:
    """A JSON number as double (2 and 2.0 are equal); NULL otherwise."""
    return F.when(_kind(v, kind) == "number", F.try_variant_get(v, "$", "double"))


def variant_integer(v: Column) -> Column:
    """A JSON integer literal that fits a bigint; NULL for fractions and other types."""
    schema = F.schema_of_variant(v)
    is_int = schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    return F.when(is_int, F.try_variant_get(v, "$", "bigint"))


def millis_to_timestamp(millis: Column, limits: tuple[int, int] = NANOSECOND_CLOCK) -> Column:
    """Epoch milliseconds (a number column) to a timestamp; values outside ``limits`` give NULL."""
    guarded = F.when(millis.between(*limits), millis)
    whole = F.floor(guarded)
    return F.timestamp_micros(whole.cast("long") * 1000 + ((guarded - whole) * 1000).cast("long"))


def wrapped_epoch_millis(v: Column, kind: Column | None = None, limits: tuple[int, int] = NANOSECOND_CLOCK) -> Column:
    """``{"$date": n}`` read as n milliseconds since the epoch, UTC.

    A bare number, a non-numeric ``$date`` or a value outside ``limits`` gives NULL.
    """
    inner = F.try_variant_get(v, "$['$date']", "variant")
    millis = F.when((_kind(v, kind) == "object") & _is_number(inner),
                    F.try_variant_get(inner, "$", "double"))
    return millis_to_timestamp(millis, limits)


def variant_epoch_millis(v: Column, kind: Column | None = None) -> Column:
    """Like ``wrapped_epoch_millis`` but a bare JSON number is accepted too."""
    bare = F.when(_kind(v, kind) == "number", F.try_variant_get(v, "$", "double"))
    return F.coalesce(wrapped_epoch_millis(v, kind), millis_to_timestamp(bare))


def variant_object_id(v: Column, object_text: Column | None = None, kind: Column | None = None) -> Column:
    """An object id: the string under ``$oid`` when an object holds one, else a scalar as text.

    ``object_text`` is the compact JSON of the same value; when given, an object
    or array without a string ``$oid`` is returned as that text, otherwise NULL.
    """
    kind = _kind(v, kind)
    oid = F.try_variant_get(v, "$['$oid']", "variant")
    expr = (
        F.when((kind == "object") & (json_type(oid) == "string"),
               F.variant_get(oid, "$", "string"))
        .when(kind == "string", F.variant_get(v, "$", "string"))
        .when(kind.isin("number", "boolean"), F.to_json(v))
    )
    if object_text is not None:
        expr = expr.when(kind.isin("object", "array"), object_text)
    return expr


def compact_json_at(doc: Column, field: str) -> Column:
    """Compact JSON text of a top-level field of ``doc``, in source key order.

    White space outside strings is dropped and key order is kept, so two
    documents that differ only in formatting give the same text.
    """
    return F.get_json_object(doc, f"$.{field}")
