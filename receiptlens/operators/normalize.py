"""Normalisation of exports read with ``spark.read.json`` (schema inferred or given).

When JSON Lines are read with Spark's JSON reader rather than parsed from text
with ``receiptlens.sources.exports``, a field arrives with whatever type the
schema gives it: ``{"$oid": s}`` as a struct, a date as ``struct<$date: bigint>``
or a bare number, and a field whose shape varies between lines as a string
holding the raw JSON. These operators branch on the column's type in
``df.schema`` and produce the same normalised columns in every case.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from receiptlens.functions.json import millis_to_timestamp
from receiptlens.sources.exports import RECEIPT_DATE_FIELDS

OID = "$oid"
DATE = "$date"


def _field(dtype: T.DataType, name: str) -> bool:
    return isinstance(dtype, T.StructType) and name in dtype.fieldNames()


def _text_number(c: Column) -> Column:
    return F.when(c.rlike(r"^\s*-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"), c.cast("double"))


def unwrap_object_id(c: Column, dtype: T.DataType) -> Column:
    """``{"$oid": x}`` gives ``x``; a scalar passes through as text; other objects become JSON text."""
    if _field(dtype, OID):
        return F.coalesce(c[OID].cast("string"), F.to_json(c))
    if isinstance(dtype, (T.StructType, T.MapType, T.ArrayType)):
        return F.to_json(c)
    if isinstance(dtype, T.StringType):
        return F.coalesce(F.get_json_object(c, f"$['{OID}']"), c)
    return c.cast("string")


def parse_wrapped_date(c: Column, dtype: T.DataType) -> Column:
    """Only ``{"$date": ms}`` counts; a bare number or anything else gives NULL."""
    if _field(dtype, DATE):
        return millis_to_timestamp(c[DATE].cast("double"))
    if isinstance(dtype, T.StringType):
        return millis_to_timestamp(_text_number(F.get_json_object(c, f"$['{DATE}']")))
    return F.lit(None).cast("timestamp")


def parse_epoch_date(c: Column, dtype: T.DataType) -> Column:
    """``{"$date": ms}`` or a bare epoch-millisecond number; a bad value gives NULL."""
    if isinstance(dtype, T.NumericType):
        return millis_to_timestamp(c.cast("double"))
    if isinstance(dtype, T.StringType):
        return F.coalesce(parse_wrapped_date(c, dtype), millis_to_timestamp(_text_number(c)))
    return parse_wrapped_date(c, dtype)


def flatten_date_fields(df: DataFrame, fields: Sequence[str] = RECEIPT_DATE_FIELDS) -> DataFrame:
    """Wrapped-only parsing of many date columns in one projection; absent columns are skipped."""
    present = {f: parse_wrapped_date(F.col(f"`{f}`"), df.schema[f].dataType) for f in fields if f in df.columns}
    return df.withColumns(present) if present else df


def serialize_arrays(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Arrays to comparable compact JSON text; raw JSON text is re-compacted; other values unchanged."""
    out = {}
    for f in fields:
        if f not in df.columns:
            continue
        dtype = df.schema[f].dataType
        c = F.col(f"`{f}`")
        if isinstance(dtype, T.ArrayType):
            out[f] = F.to_json(c)
        elif isinstance(dtype, T.StringType):
            whole = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1
            out[f] = F.when(whole, F.coalesce(F.get_json_object(c, "$"), c)).otherwise(c)
    return df.withColumns(out) if out else df


def serialize_objects(df: DataFrame) -> DataFrame:
    """Every remaining struct, map or array column to JSON text, so rows can be compared and hashed."""
    out = {
        f.name: F.to_json(F.col(f"`{f.name}`"))
        for f in df.schema.fields
        if isinstance(f.dataType, (T.StructType, T.MapType, T.ArrayType, T.VariantType))
    }
    return df.withColumns(out) if out else df


def normalize_users(
    df: DataFrame, id_field: str = "_id", created_field: str = "createdDate", login_field: str = "lastLogin"
) -> DataFrame:
    """Users read by ``spark.read.json``: flat id, created date (wrapped or bare), wrapped-only login date."""
    s = df.schema
    return df.withColumns({
        id_field: unwrap_object_id(F.col(id_field), s[id_field].dataType),
        created_field: parse_epoch_date(F.col(created_field), s[created_field].dataType),
        login_field: parse_wrapped_date(F.col(login_field), s[login_field].dataType),
    })


def normalize_receipts(df: DataFrame) -> DataFrame:
    """Receipts read by ``spark.read.json``: flat id, six wrapped-only dates, item list as JSON text."""
    out = df
    if "_id" in df.columns:
        out = out.withColumn("_id", unwrap_object_id(F.col("_id"), df.schema["_id"].dataType))
    out = flatten_date_fields(out, RECEIPT_DATE_FIELDS)
    return serialize_arrays(out, ["rewardsReceiptItemList"])
