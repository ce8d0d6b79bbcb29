"""Raw JSON exports of users and receipts: parsing, normalising and quarantine.

An export is a table of text lines ``(line_no bigint, ingested_at timestamp,
doc string)``, one JSON document per line in extended JSON (``{"$oid": ...}``
ids, ``{"$date": epoch_ms}`` dates). ``scan_jsonl`` builds such a table from
JSON Lines files.

Each line is parsed exactly once, with a declared schema, by ``from_json``.
The document is wrapped as ``{"~v": <doc>, "~end": 0}`` before parsing: Spark's
JSON reader stops after the first complete value, so a document with trailing
text or an extra closing brace would otherwise pass as valid. Inside the wrapper
such text breaks the object or hides the ``~end`` sentinel, which marks the line
malformed. Single quotes, bare names, ``NaN`` and truncated text are rejected by
the strict reader options.

Fields are parsed as VARIANT so that every value keeps its exact JSON type; the
typed columns are then read with the helpers in ``receiptlens.functions.json``.
Objects and arrays that must keep their source key order are re-read as compact
text with ``get_json_object``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from receiptlens.functions.json import (
    TIMESTAMP_YEARS,
    compact_json_at,
    json_type,
    variant_boolean,
    variant_double,
    variant_epoch_millis,
    variant_object_id,
    variant_string,
    wrapped_epoch_millis,
)

DOC_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("doc", T.StringType()),
    ]
)

# Normalised users table, in its column order.
USERS_FIELDS = ["_id", "active", "createdDate", "lastLogin", "role", "signUpSource", "state", "profile"]

# Normalised receipts table: the export's fields in alphabetical order.
RECEIPTS_FIELDS = [
    "_id",
    "bonusPointsEarned",
    "bonusPointsEarnedReason",
    "createDate",
    "dateScanned",
    "finishedDate",
    "modifyDate",
    "pointsAwardedDate",
    "pointsEarned",
    "purchaseDate",
    "purchasedItemCount",
    "rewardsReceiptItemList",
    "rewardsReceiptStatus",
    "totalSpent",
    "userId",
]

# Receipt date fields, each given as {"$date": epoch_ms}.
RECEIPT_DATE_FIELDS = ["createDate", "dateScanned", "finishedDate", "modifyDate", "pointsAwardedDate", "purchaseDate"]

# User date fields.
USER_DATE_FIELDS = ["createdDate", "lastLogin"]

_END = "~end"  # marks the element that is put after the document

# Strict JSON: no single quotes, bare names, comments, NaN or leading zeros.
_STRICT = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}


def _parse_raw(doc: Column, body_type: T.StructType | T.VariantType) -> Column:
    """The strict parse of an array that holds the document and an end mark; NULL if it is not valid JSON."""
    if isinstance(body_type, T.StructType):
        body_type = T.StructType([*body_type.fields, T.StructField(_END, T.IntegerType())])
    return F.from_json(F.concat(F.lit("["), doc, F.lit(f',{{"{_END}":0}}]')), T.ArrayType(body_type), _STRICT)


def _is_one_value(doc: Column) -> Column:
    """Whether the text holds a single JSON value."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), doc, F.lit("]"))) == 1, F.lit(False))


def _split(parsed: Column, doc: Column, body_type: T.StructType | T.VariantType) -> tuple[Column, Column]:
    """(body, is_one_object) of a strict parse.

    A document that is one value leaves the end mark in second place. Only one that spells the
    mark itself could feign that, so only such a document is parsed a second time.
    """
    body, last = F.get(parsed, F.lit(0)), F.get(parsed, F.lit(1))
    mark = last[_END] if isinstance(body_type, T.StructType) else F.try_variant_get(last, f"$['{_END}']", "int")
    ok = (F.size(parsed) == 2) & body.isNotNull() & mark.isNotNull() & (~doc.contains(_END) | _is_one_value(doc))
    return body, F.coalesce(ok, F.lit(False))


def _parse(doc: Column, body_type: T.StructType | T.VariantType) -> tuple[Column, Column]:
    """Parse ``doc`` strictly; return (body, is_one_object)."""
    return _split(_parse_raw(doc, body_type), doc, body_type)


def _accept_repeated_names(docs: DataFrame) -> None:
    """Set the session to read objects with repeated member names, which JSON allows; the last one counts."""
    docs.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _parse_rows(docs: DataFrame, body_type: T.StructType | T.VariantType) -> tuple[DataFrame, Column, Column]:
    """``docs`` with its parsed text, and the columns (body, is_one_object) over it.

    The parse is produced by a one-row generator: Catalyst does not push a later
    filter beneath a generator, so the text is parsed once, where the rows are,
    instead of once more inside a pushed-down filter.
    """
    _accept_repeated_names(docs)
    parsed = docs.select("*", F.inline(F.array(F.struct(_parse_raw(F.col("doc"), body_type).alias("_p")))))
    return parsed, *_split(F.col("_p"), F.col("doc"), body_type)


def _fields_type(fields: list[str]) -> T.StructType:
    return T.StructType([T.StructField(f, T.VariantType()) for f in fields])


def is_json_object(doc: Column, fields: list[str] | None = None) -> Column:
    """True when ``doc`` is exactly one JSON object (white space around it allowed).

    ``fields`` are the fields a loader reads; passing the loader's list makes
    this test agree with it line for line.
    """
    _, ok = _parse(doc, _fields_type(fields or ["_id"]))
    return ok


def parse_fields(docs: DataFrame, fields: list[str]) -> DataFrame:
    """Add ``_ok`` (the line is one JSON object) and ``_v`` (a struct of VARIANT
    fields, NULL unless ``_ok``), so every typed column read from ``_v`` is NULL
    for a malformed line without a guard of its own."""
    parsed, body, ok = _parse_rows(docs, _fields_type(fields))
    return parsed.select(*docs.columns, F.when(ok, body).alias("_v"), ok.alias("_ok"))


def parse_object(docs: DataFrame) -> DataFrame:
    """Add ``_ok`` and ``_obj``, the whole document as one VARIANT object."""
    parsed, body, ok = _parse_rows(docs, T.VariantType())
    obj = F.when(ok & (json_type(body) == "object"), body)
    return parsed.select(*docs.columns, obj.alias("_obj"), (ok & obj.isNotNull()).alias("_ok"))


def malformed_lines(docs: DataFrame, fields: list[str], source: str | None = None) -> DataFrame:
    """Lines whose text is not exactly one JSON object, with ``line_no`` and raw ``doc``.

    ``fields`` is the loader's field list, so quarantine and load partition the export.
    """
    _accept_repeated_names(docs)
    bad = docs.select("line_no", "doc").filter(~is_json_object(F.col("doc"), fields))
    cols = [F.col("line_no"), F.col("doc")]
    if source is not None:
        cols = [F.lit(source).alias("source"), *cols]
    return bad.select(*cols)


def _v(name: str) -> Column:
    return F.col("_v")[name]


def _t(name: str) -> Column:
    # The JSON type of one field, derived where it is used: a shared struct of
    # all field types would be evaluated whole for every column that reads it.
    return json_type(_v(name))


def users_columns() -> dict[str, Column]:
    """Typed users columns over a frame from ``parse_fields(docs, USERS_FIELDS)``.

    ``_id`` is the ``$oid`` string, a scalar as text, or an object's compact JSON.
    ``createdDate`` accepts ``{"$date": n}`` and a bare number; ``lastLogin`` only
    the wrapped form. Strings and booleans must have that JSON type, else NULL.
    ``profile`` keeps an object or array as compact JSON in source key order.
    """
    return {
        "_id": variant_object_id(_v("_id"), compact_json_at(F.col("doc"), "_id"), _t("_id")),
        "active": variant_boolean(_v("active"), _t("active")),
        "createdDate": variant_epoch_millis(_v("createdDate"), _t("createdDate")),
        "lastLogin": wrapped_epoch_millis(_v("lastLogin"), _t("lastLogin")),
        "role": variant_string(_v("role"), _t("role")),
        "signUpSource": variant_string(_v("signUpSource"), _t("signUpSource")),
        "state": variant_string(_v("state"), _t("state")),
        "profile": F.when(_t("profile").isin("object", "array"), compact_json_at(F.col("doc"), "profile")),
    }


def _any_json_text(field: str) -> Column:
    kind = _t(field)
    return (
        F.when(kind.isin("object", "array"), compact_json_at(F.col("doc"), field))
        .when(kind.isNotNull() & (kind != "null"), F.to_json(_v(field)))
    )


def receipts_columns() -> dict[str, Column]:
    """Typed receipts columns over a frame from ``parse_fields(docs, RECEIPTS_FIELDS)``.

    ``_id`` is the ``$oid`` string or a scalar as text. The six dates count only
    in the ``{"$date": n}`` form. The item list is any present value as compact
    JSON text. Counts and bonus points are JSON numbers as double; the other
    fields are JSON strings, else NULL.
    """
    cols = {
        "_id": variant_object_id(_v("_id"), kind=_t("_id")),
        "bonusPointsEarned": variant_double(_v("bonusPointsEarned"), _t("bonusPointsEarned")),
        "bonusPointsEarnedReason": variant_string(_v("bonusPointsEarnedReason"), _t("bonusPointsEarnedReason")),
        "pointsEarned": variant_string(_v("pointsEarned"), _t("pointsEarned")),
        "purchasedItemCount": variant_double(_v("purchasedItemCount"), _t("purchasedItemCount")),
        "rewardsReceiptItemList": _any_json_text("rewardsReceiptItemList"),
        "rewardsReceiptStatus": variant_string(_v("rewardsReceiptStatus"), _t("rewardsReceiptStatus")),
        "totalSpent": variant_string(_v("totalSpent"), _t("totalSpent")),
        "userId": variant_string(_v("userId"), _t("userId")),
    }
    for field in RECEIPT_DATE_FIELDS:
        cols[field] = wrapped_epoch_millis(_v(field), _t(field), TIMESTAMP_YEARS)
    return {f: cols[f] for f in RECEIPTS_FIELDS}


def parse_users(docs: DataFrame) -> DataFrame:
    """Typed users rows for every parsable line, with ``line_no`` and ``ingested_at``."""
    parsed = parse_fields(docs, USERS_FIELDS).filter(F.col("_ok"))
    return parsed.select("line_no", "ingested_at", *[c.alias(n) for n, c in users_columns().items()])


def users_export_load(docs: DataFrame) -> DataFrame:
    """The normalised users table: ``line_no`` and the eight user fields."""
    return parse_users(docs).select("line_no", *USERS_FIELDS)


def receipts_export_load(docs: DataFrame) -> DataFrame:
    """The normalised receipts table: ``line_no``, ``ingested_at`` and the 15 fields."""
    parsed = parse_fields(docs, RECEIPTS_FIELDS).filter(F.col("_ok"))
    return parsed.select("line_no", "ingested_at", *[c.alias(n) for n, c in receipts_columns().items()])


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export stored as Parquet ``(line_no, ingested_at, doc)``.

    The size of input splits follows ``spark.sql.files.maxPartitionBytes``.
    """
    return spark.read.schema(DOC_SCHEMA).parquet(path)


def scan_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines text files as an export table, without parsing them.

    ``line_no`` tells lines apart and rises within a file, but not from one file name
    to the next; ``ingested_at`` is the file's modification time. Parsing happens later, strictly, so a malformed line is
    quarantined instead of failing the load.
    """
    lines = spark.read.format("text").load(path).select(
        F.col("value").alias("doc"),
        F.col("_metadata.file_modification_time").alias("ingested_at"),
    )
    return lines.select(
        (F.monotonically_increasing_id() + F.lit(1)).alias("line_no"),
        "ingested_at",
        "doc",
    )
