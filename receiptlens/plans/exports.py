"""Jobs over the raw users and receipts exports: load, quarantine, audit, clean.

Loading parses every line once and writes the typed rows and the quarantined
lines in the same pass, as one table partitioned by ``status``
(``loaded``/``quarantined``). Audits then read that written table, so the
JSON is never parsed twice, and the audit's several aggregates run over compact
columnar data:

* one fused aggregate for the row count and every per-row check (missing values
  per field, date order, future dates, roles, item counts);
* one grouping on all columns for duplicate rows;
* one grouping on ``_id`` for duplicate keys;
* a count of the quarantine partition for malformed lines.

The per-check detail frames (``*_details``) are the same checks as row lists,
and the audit jobs write them beside the report.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from receiptlens.functions.dates import DEFAULT_AS_OF, as_of_literal, month_start, require_utc
from receiptlens.functions.json import json_type, variant_boolean, variant_integer, variant_string
from receiptlens.operators import quality as Q
from receiptlens.operators.merge import latest_per_key, merge_into_versions
from receiptlens.operators.ranking import join_null_safe
from receiptlens.session import run_dir
from receiptlens.sources import exports as X
from receiptlens.sources.tables import BRAND, RECEIPT_DOCS, USER_DOCS, USERS, read_table, table_path

AsOf = str | datetime | None

USERS_SOURCE = "users"
RECEIPTS_SOURCE = "receipts"
ALLOWED_ROLES = ("consumer",)
LATE_AFTER_DAYS = 7

# Metric rows of an audit report.
REPORT_SCHEMA = "check string, column_name string, value bigint"

_KINDS = {
    USERS_SOURCE: (X.USERS_FIELDS, X.users_columns),
    RECEIPTS_SOURCE: (X.RECEIPTS_FIELDS, X.receipts_columns),
}


# --- reading the exports ------------------------------------------------------------------

def user_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.read_export(spark, table_path(base_dir, USER_DOCS))


def receipt_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.read_export(spark, table_path(base_dir, RECEIPT_DOCS))


def users_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The normalised users table, parsed lazily from the export."""
    require_utc(spark)
    return X.users_export_load(user_docs(spark, base_dir))


def receipts_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The normalised receipts table, parsed lazily from the export."""
    require_utc(spark)
    return X.receipts_export_load(receipt_docs(spark, base_dir))


@dataclass(frozen=True)
class LoadedExport:
    """A loaded export: the typed table and the quarantined lines, both written."""

    path: str
    table: DataFrame
    quarantine: DataFrame


def loaded_rows(docs: DataFrame, kind: str) -> DataFrame:
    """Parse an export once into rows for the load table.

    ``status`` is ``loaded`` (typed columns set) or ``quarantined`` (raw ``doc``
    set); both keep ``line_no`` and ``ingested_at``.
    """
    fields, columns = _KINDS[kind]
    parsed = X.parse_fields(docs, fields)
    ok = F.col("_ok")
    typed = [c.alias(n) for n, c in columns().items()]  # NULL on malformed lines: ``_v`` is NULL there
    return parsed.select(
        "line_no", "ingested_at", *typed,
        F.when(~ok, F.col("doc")).alias("doc"),
        F.when(ok, F.lit("loaded")).otherwise(F.lit("quarantined")).alias("status"),
    )


def loaded_schema(kind: str) -> T.StructType:
    """Schema of the load table written by ``load_export``."""
    fields, columns = _KINDS[kind]
    types = {
        USERS_SOURCE: {"active": T.BooleanType(), "createdDate": T.TimestampType(), "lastLogin": T.TimestampType()},
        RECEIPTS_SOURCE: {
            **{f: T.TimestampType() for f in X.RECEIPT_DATE_FIELDS},
            "bonusPointsEarned": T.DoubleType(),
            "purchasedItemCount": T.DoubleType(),
        },
    }[kind]
    return T.StructType(
        [T.StructField("line_no", T.LongType()), T.StructField("ingested_at", T.TimestampType())]
        + [T.StructField(f, types.get(f, T.StringType())) for f in fields]
        + [T.StructField("doc", T.StringType()), T.StructField("status", T.StringType())]
    )


def read_loaded(spark: SparkSession, path: str, kind: str, extra: T.StructType | None = None) -> LoadedExport:
    """Open a load table: its typed rows and its quarantined lines."""
    fields, _ = _KINDS[kind]
    schema = loaded_schema(kind)
    for f in (extra.fields if extra else []):
        schema = schema.add(f)
    written = spark.read.schema(schema).parquet(path)
    table = written.filter(F.col("status") == "loaded").select("line_no", "ingested_at", *fields)
    quarantine = written.filter(F.col("status") == "quarantined").select("line_no", "ingested_at", "doc")
    return LoadedExport(path, table, quarantine)


def load_export(spark: SparkSession, docs: DataFrame, kind: str, path: str, mode: str = "errorifexists") -> LoadedExport:
    """Parse an export once and write typed rows and quarantined lines to ``path``.

    The output is one Parquet table partitioned by ``status``, so a single pass
    over the text produces both the typed table and the quarantine.
    """
    loaded_rows(docs, kind).write.mode(mode).partitionBy("status").parquet(path)
    return read_loaded(spark, path, kind)


def users_export_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the users export: write typed rows and quarantine, return the typed table."""
    require_utc(spark)
    loaded = load_export(spark, user_docs(spark, base_dir), USERS_SOURCE, run_dir(spark, "users_export_load"))
    return loaded.table.select("line_no", *X.USERS_FIELDS)


def receipts_export_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the receipts export: write typed rows and quarantine, return the typed table."""
    require_utc(spark)
    loaded = load_export(spark, receipt_docs(spark, base_dir), RECEIPTS_SOURCE, run_dir(spark, "receipts_export_load"))
    return loaded.table


def export_malformed_lines(users: DataFrame, receipts: DataFrame) -> DataFrame:
    """Every line of both exports that is not exactly one JSON object, tagged by source."""
    return X.malformed_lines(users, X.USERS_FIELDS, USERS_SOURCE).unionByName(
        X.malformed_lines(receipts, X.RECEIPTS_FIELDS, RECEIPTS_SOURCE)
    )


def export_malformed_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the quarantine table of both exports and return it."""
    path = run_dir(spark, "export_malformed_lines")
    export_malformed_lines(user_docs(spark, base_dir), receipt_docs(spark, base_dir)).write.parquet(path)
    return spark.read.parquet(path)


def _write_and_read(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    path = run_dir(spark, job)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


@dataclass(frozen=True)
class Repeats:
    """What repeats in a loaded table: whole rows with their surplus copies, and ``_id`` values with their row counts."""

    rows: DataFrame
    keys: DataFrame


def find_repeats(table: DataFrame, fields: list[str], path: str | None = None) -> Repeats:
    """Group a loaded table by whole row and by ``_id``, keeping groups of two rows or more.

    With ``path`` the groups are written there, so that a report and its details share them.
    """
    rows = table.groupBy(*fields).agg((F.count(F.lit(1)) - 1).alias("_surplus")).filter(F.col("_surplus") > 0)
    keys = Q.duplicate_keys(table, "_id")
    if path is None:
        return Repeats(rows, keys)
    rows.write.parquet(f"{path}/rows")
    keys.write.parquet(f"{path}/keys")
    read = table.sparkSession.read
    return Repeats(read.schema(rows.schema).parquet(f"{path}/rows"), read.schema(keys.schema).parquet(f"{path}/keys"))


def _repeat_details(repeats: Repeats) -> dict[str, DataFrame]:
    surplus = repeats.keys.select("_id", (F.col("occurrences") - 1).alias("_surplus"))
    return {
        "duplicate_rows": Q.replicate_rows(repeats.rows, "_surplus"),
        "duplicate_keys": repeats.keys,
        "duplicate_key_occurrences": Q.replicate_rows(surplus, "_surplus"),
    }


# --- users checks -----------------------------------------------------------------------------

def users_details(
    table: DataFrame, as_of: AsOf = DEFAULT_AS_OF, allowed=ALLOWED_ROLES, repeats: Repeats | None = None
) -> dict[str, DataFrame]:
    """Every users check as a row list, keyed by check name; ``repeats`` are groups found before."""
    rows = table.drop("line_no", "ingested_at")
    keep = ["line_no", "_id"]
    return {
        "dataset_info": Q.dataset_info(rows),
        "missing_summary": Q.missing_summary(rows),
        "missing_details": Q.missing_details(table, keep, X.USERS_FIELDS).select("line_no", "column_name", "_id"),
        **_repeat_details(repeats or find_repeats(table, X.USERS_FIELDS)),
        "all_keys": table.select(*keep),
        "date_order_violations": Q.date_order_violations(table, "createdDate", "lastLogin", keep),
        "future_dates": Q.future_date_rows(table, X.USER_DATE_FIELDS, keep, as_of),
        "future_dates_by_field": Q.future_dates_by_field(table, X.USER_DATE_FIELDS, keep, as_of),
        "invalid_roles": Q.invalid_values(table, "role", allowed, keep),
    }


def _metric(check: str, column: str | None, value: Column) -> Column:
    return F.struct(
        F.lit(check).alias("check"),
        F.lit(column).cast("string").alias("column_name"),
        value.cast("long").alias("value"),
    )


def _metric_rows(agg: DataFrame, metrics: list[Column]) -> DataFrame:
    return agg.select(F.inline(F.array(*metrics)))


def _duplicate_row_count(repeats: Repeats) -> DataFrame:
    return _metric_rows(
        repeats.rows.agg(F.coalesce(F.sum("_surplus"), F.lit(0)).alias("v")), [_metric("duplicate_rows", None, F.col("v"))]
    )


def _count_rows(df: DataFrame, check: str) -> DataFrame:
    return _metric_rows(df.agg(F.count(F.lit(1)).alias("v")), [_metric(check, None, F.col("v"))])


def users_report(
    table: DataFrame, quarantine: DataFrame, as_of: AsOf = DEFAULT_AS_OF, allowed=ALLOWED_ROLES, repeats: Repeats | None = None
) -> DataFrame:
    """The users audit as metric rows ``check, column_name, value``; zero counts included."""
    repeats = repeats or find_repeats(table, X.USERS_FIELDS)
    t = as_of_literal(as_of)
    created, login = F.col("createdDate"), F.col("lastLogin")
    row_aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(created.isNotNull() & login.isNotNull() & (login < created)).alias("order"),
        F.count_if(F.coalesce(created > t, F.lit(False)) | F.coalesce(login > t, F.lit(False))).alias("future"),
        F.count_if(~F.coalesce(F.col("role").isin(list(allowed)), F.lit(False))).alias("roles"),
        *[F.count_if(F.col(f).isNull()).alias(f"m_{f}") for f in X.USERS_FIELDS],
    ]
    per_row = _metric_rows(table.agg(*row_aggs), [
        _metric("row_count", None, F.col("rows")),
        _metric("column_count", None, F.lit(len(X.USERS_FIELDS))),
        *[_metric("missing", f, F.col(f"m_{f}")) for f in X.USERS_FIELDS],
        _metric("date_order_violations", None, F.col("order")),
        _metric("future_dates", None, F.col("future")),
        _metric("invalid_roles", None, F.col("roles")),
    ])
    return (
        per_row
        .unionByName(_count_rows(quarantine, "malformed_lines"))
        .unionByName(_duplicate_row_count(repeats))
        .unionByName(_count_rows(repeats.keys, "duplicate_keys"))
    )


# The audit reports under the names of the checks they run.
users_quality_report = users_report


def detail_findings(details: dict[str, DataFrame]) -> DataFrame:
    """All detail findings as one long table: ``check`` and the finding as JSON text.

    Written with ``partitionBy("check")``, each check lands in its own folder,
    and all of them are produced by one job.
    """
    parts = [
        df.select(F.lit(name).alias("check"), F.to_json(F.struct(*df.columns)).alias("finding"))
        for name, df in details.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _audit_job(spark: SparkSession, kind: str, docs: DataFrame, as_of: AsOf, write_details: bool) -> tuple[str, DataFrame]:
    require_utc(spark)
    out = run_dir(spark, f"{kind}_quality_audit")
    loaded = load_export(spark, docs, kind, f"{out}/export")
    repeats = find_repeats(loaded.table, _KINDS[kind][0], f"{out}/repeats")
    to_report, to_details = {
        USERS_SOURCE: (users_report, users_details), RECEIPTS_SOURCE: (receipts_report, receipts_details)}[kind]
    report = to_report(loaded.table, loaded.quarantine, as_of, repeats=repeats)
    details = to_details(loaded.table, as_of, repeats=repeats)
    report.write.parquet(f"{out}/report")
    if write_details:
        detail_findings(details).write.partitionBy("check").parquet(f"{out}/details")
    return out, spark.read.parquet(f"{out}/report")


def users_quality_audit_job(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF, write_details: bool = True) -> DataFrame:
    """Load and audit the users export; write the report and the detail findings."""
    return _audit_job(spark, USERS_SOURCE, user_docs(spark, base_dir), as_of, write_details)[1]


def users_clean_export(table: DataFrame) -> DataFrame:
    """The normalised users table without whole-row copies."""
    return Q.drop_duplicate_rows(table.select(*X.USERS_FIELDS))


def users_clean_export_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _write_and_read(spark, users_clean_export(users_table(spark, base_dir)), "users_clean_export")


def _users_detail(name: str):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return users_details(users_table(spark, base_dir))[name]
    job.__name__ = f"users_{name}_job"
    job.__doc__ = f"The users export's ``{name}`` check over the normalised table."
    return job


users_dataset_info_job = _users_detail("dataset_info")
users_missing_summary_job = _users_detail("missing_summary")
users_missing_details_job = _users_detail("missing_details")
users_duplicate_rows_job = _users_detail("duplicate_rows")
users_duplicate_keys_job = _users_detail("duplicate_keys")
users_duplicate_key_occurrences_job = _users_detail("duplicate_key_occurrences")
users_all_keys_job = _users_detail("all_keys")
users_date_order_violations_job = _users_detail("date_order_violations")
users_future_dates_job = _users_detail("future_dates")
users_future_dates_by_field_job = _users_detail("future_dates_by_field")
users_invalid_roles_job = _users_detail("invalid_roles")


# --- receipts checks --------------------------------------------------------------------------

def receipts_details(table: DataFrame, as_of: AsOf = DEFAULT_AS_OF, repeats: Repeats | None = None) -> dict[str, DataFrame]:
    """Every receipts check as a row list, keyed by check name; ``repeats`` are groups found before."""
    rows = table.select(*X.RECEIPTS_FIELDS)
    keep = ["line_no", "_id"]
    return {
        "dataset_info": Q.dataset_info(rows),
        "missing_summary": Q.missing_summary(rows),
        "missing_details": Q.missing_details(table, keep, X.RECEIPTS_FIELDS).select("line_no", "column_name", "_id"),
        **_repeat_details(repeats or find_repeats(table, X.RECEIPTS_FIELDS)),
        "future_date_rows": Q.future_date_rows(table, X.RECEIPT_DATE_FIELDS, keep, as_of),
        "future_dates_by_field": Q.future_dates_by_field(table, X.RECEIPT_DATE_FIELDS, keep, as_of),
        "item_count_mismatches": Q.item_count_mismatches(table, "rewardsReceiptItemList", "purchasedItemCount", keep),
        "preview": Q.preview_rows(table, [F.col("line_no")]).select(
            "line_no", "_id", "dateScanned", "purchasedItemCount", "rewardsReceiptItemList",
            "rewardsReceiptStatus", "userId",
        ),
    }


def receipts_report(
    table: DataFrame, quarantine: DataFrame, as_of: AsOf = DEFAULT_AS_OF, repeats: Repeats | None = None
) -> DataFrame:
    """The receipts audit as metric rows ``check, column_name, value``; zero counts included."""
    repeats = repeats or find_repeats(table, X.RECEIPTS_FIELDS)
    t = as_of_literal(as_of)
    length = Q.item_list_length(F.col("rewardsReceiptItemList"))
    matches = F.coalesce(length == F.col("purchasedItemCount"), F.lit(False))
    row_aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~matches).alias("items"),
        *[F.count_if(F.col(f).isNull()).alias(f"m_{f}") for f in X.RECEIPTS_FIELDS],
        *[F.count_if(F.coalesce(F.col(f) > t, F.lit(False))).alias(f"f_{f}") for f in X.RECEIPT_DATE_FIELDS],
    ]
    per_row = _metric_rows(table.agg(*row_aggs), [
        _metric("row_count", None, F.col("rows")),
        _metric("column_count", None, F.lit(len(X.RECEIPTS_FIELDS))),
        *[_metric("missing", f, F.col(f"m_{f}")) for f in X.RECEIPTS_FIELDS],
        *[_metric("future_dates", f, F.col(f"f_{f}")) for f in X.RECEIPT_DATE_FIELDS],
        _metric("item_count_mismatches", None, F.col("items")),
    ])
    surplus = repeats.keys.agg(
        F.coalesce(F.sum(F.col("occurrences") - 1), F.lit(0)).alias("v")
    )
    keys = _metric_rows(surplus, [
        _metric("duplicate_key_occurrences", None, F.col("v")),
        _metric("duplicates_exist", None, F.when(F.col("v") > 0, 1).otherwise(0)),
    ])
    return (
        per_row
        .unionByName(_count_rows(quarantine, "malformed_lines"))
        .unionByName(_duplicate_row_count(repeats))
        .unionByName(keys)
    )



receipts_quality_report = receipts_report

def receipts_quality_audit_job(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF, write_details: bool = True) -> DataFrame:
    """Load and audit the receipts export; write the report and the detail findings."""
    return _audit_job(spark, RECEIPTS_SOURCE, receipt_docs(spark, base_dir), as_of, write_details)[1]


def receipts_clean_export(table: DataFrame) -> DataFrame:
    """The normalised receipts table without whole-row copies (item lists compare as compact text)."""
    return Q.drop_duplicate_rows(table.select(*X.RECEIPTS_FIELDS))


def receipts_clean_export_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _write_and_read(spark, receipts_clean_export(receipts_table(spark, base_dir)), "receipts_clean_export")


def _receipts_detail(name: str):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return receipts_details(receipts_table(spark, base_dir))[name]
    job.__name__ = f"receipts_{name}_job"
    job.__doc__ = f"The receipts export's ``{name}`` check over the normalised table."
    return job


receipts_dataset_info_job = _receipts_detail("dataset_info")
receipts_missing_summary_job = _receipts_detail("missing_summary")
receipts_missing_details_job = _receipts_detail("missing_details")
receipts_duplicate_rows_job = _receipts_detail("duplicate_rows")
receipts_duplicate_keys_job = _receipts_detail("duplicate_keys")
receipts_duplicate_key_occurrences_job = _receipts_detail("duplicate_key_occurrences")
receipts_future_date_rows_job = _receipts_detail("future_date_rows")
receipts_future_dates_by_field_job = _receipts_detail("future_dates_by_field")
receipts_item_count_mismatches_job = _receipts_detail("item_count_mismatches")
receipts_preview_job = _receipts_detail("preview")


# --- both exports -------------------------------------------------------------------------------

def export_audit_run_job(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """One entry point running both audits with one fixed ``as_of``; writes the combined report."""
    fixed = as_of if as_of is not None else datetime.now()
    _, receipts = _audit_job(spark, RECEIPTS_SOURCE, receipt_docs(spark, base_dir), fixed, True)
    _, users = _audit_job(spark, USERS_SOURCE, user_docs(spark, base_dir), fixed, True)
    combined = receipts.select(F.lit(RECEIPTS_SOURCE).alias("dataset"), "*").unionByName(
        users.select(F.lit(USERS_SOURCE).alias("dataset"), "*")
    )
    return _write_and_read(spark, combined, "export_audit_run")


def export_field_profile(users: DataFrame, receipts: DataFrame) -> DataFrame:
    """Lines per (source, top-level field, JSON value type) over lines that are one JSON object."""
    def profile(docs: DataFrame, source: str) -> DataFrame:
        parsed = X.parse_object(docs.select("doc")).filter(F.col("_ok"))
        fields = parsed.select(F.explode(F.try_variant_get(F.col("_obj"), "$", "map<string,variant>")).alias("field", "value"))
        return fields.select(
            F.lit(source).alias("source"), "field",
            F.coalesce(json_type(F.col("value")), F.lit("null")).alias("json_type"),
        )
    both = profile(users, USERS_SOURCE).unionByName(profile(receipts, RECEIPTS_SOURCE))
    return both.groupBy("source", "field", "json_type").agg(F.count(F.lit(1)).alias("lines"))


def export_field_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return export_field_profile(user_docs(spark, base_dir), receipt_docs(spark, base_dir))


def export_vs_table_users(export_users: DataFrame, table_users: DataFrame) -> DataFrame:
    """Reconcile ids of the users export with the users table; counts rows on each side."""
    left = export_users.filter(F.col("_id").isNotNull()).groupBy(F.col("_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("export_rows"))
    right = table_users.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("table_rows"))
    both = left.join(right, "user_id", "full")
    return both.select(
        "user_id",
        F.col("export_rows").isNotNull().alias("in_export"),
        F.col("table_rows").isNotNull().alias("in_table"),
        F.coalesce("export_rows", F.lit(0)).alias("export_rows"),
        F.coalesce("table_rows", F.lit(0)).alias("table_rows"),
    )


def export_vs_table_users_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return export_vs_table_users(users_table(spark, base_dir), read_table(spark, base_dir, USERS))


def late_receipt_arrivals(table: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Receipt lines ingested more than ``days`` days after their scan, with the delay in hours."""
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("dateScanned")
    return table.filter(F.col("dateScanned").isNotNull() & (delay_us > F.lit(days * 86_400_000_000))).select(
        "line_no", "_id", "dateScanned", "ingested_at", (delay_us / F.lit(3_600_000_000.0)).alias("delay_hours")
    )


def late_receipt_arrivals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_receipt_arrivals(receipts_table(spark, base_dir))


def receipt_export_items(table: DataFrame) -> DataFrame:
    """One row per element of each receipt's item list (position from 1); non-arrays give nothing."""
    lists = table.filter(F.json_array_length("rewardsReceiptItemList").isNotNull())
    items = lists.select(
        "line_no", "_id",
        F.posexplode(F.from_json("rewardsReceiptItemList", T.ArrayType(T.VariantType()))).alias("pos", "item"),
    )
    is_obj = json_type(F.col("item")) == "object"

    def field(name: str) -> Column:
        return F.try_variant_get(F.col("item"), f"$.{name}", "variant")

    return items.select(
        "line_no",
        (F.col("pos") + 1).cast("int").alias("position"),
        "_id",
        *[F.when(is_obj, variant_string(field(n))).alias(n) for n in ("barcode", "description", "finalPrice", "itemPrice")],
        F.when(is_obj, variant_integer(field("quantityPurchased"))).alias("quantityPurchased"),
    )


def receipt_export_items_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return receipt_export_items(receipts_table(spark, base_dir))


def flagged_barcode_review(table: DataFrame, brand: DataFrame) -> DataFrame:
    """Item-list entries waiting for manual review, per scan month and brand match.

    Over each receipt id's latest restatement (rows without an id count once
    each), an entry counts when it carries a ``userFlaggedBarcode`` string or
    ``needsReview: true``. ``flagged_matches_brand`` says whether the flagged
    barcode is a barcode of the brand table (NULL when the entry flags no
    barcode); ``receipts`` counts the receipt rows holding such entries. The
    brand side is reduced to its distinct barcodes before the join.
    """
    current = current_receipts(table, ["line_no", "dateScanned", "rewardsReceiptItemList"])
    items = current.filter(F.json_array_length("rewardsReceiptItemList").isNotNull()).select(
        F.col("line_no").alias("_row"), month_start(F.col("dateScanned")).alias("scan_month"),
        F.explode(F.from_json("rewardsReceiptItemList", T.ArrayType(T.VariantType()))).alias("item"),
    )
    is_obj = json_type(F.col("item")) == "object"

    def field(name: str) -> Column:
        return F.try_variant_get(F.col("item"), f"$.{name}", "variant")

    flags = items.select(
        "_row", "scan_month",
        F.when(is_obj, variant_string(field("userFlaggedBarcode"))).alias("flagged"),
        F.coalesce(F.when(is_obj, variant_boolean(field("needsReview"))), F.lit(False)).alias("review"),
    ).filter(F.col("flagged").isNotNull() | F.col("review"))
    known = brand.select(F.col("barcode").alias("flagged")).distinct().withColumn("_known", F.lit(True))
    matched = flags.join(known, "flagged", "left").withColumn(
        "flagged_matches_brand", F.when(F.col("flagged").isNotNull(), F.coalesce(F.col("_known"), F.lit(False)))
    )
    return matched.groupBy("scan_month", "flagged_matches_brand").agg(
        F.count("flagged").alias("items_flagged"),
        F.count_if("review").alias("items_needing_review"),
        F.count_distinct("_row").alias("receipts"),
    )


def flagged_barcode_review_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return flagged_barcode_review(receipts_table(spark, base_dir), read_table(spark, base_dir, BRAND))


# --- current-state merges ----------------------------------------------------------------------

USERS_STATE_COLUMNS = ["_id", "line_no", "ingested_at", "active", "createdDate", "lastLogin", "role", "signUpSource", "state"]
USERS_ORDER = ["ingested_at", "line_no"]
RECEIPTS_STATE_COLUMNS = [
    "_id", "line_no", "ingested_at", "modifyDate", "dateScanned", "purchaseDate", "finishedDate",
    "purchasedItemCount", "rewardsReceiptItemList", "rewardsReceiptStatus", "totalSpent", "userId",
]
RECEIPTS_ORDER = ["modifyDate", "ingested_at", "line_no"]


def users_latest(parsed_users: DataFrame) -> DataFrame:
    """One row per user id: the last ingested line (ties to the greater line number)."""
    return latest_per_key(parsed_users, "_id", USERS_ORDER, USERS_STATE_COLUMNS)


def receipts_latest(table: DataFrame) -> DataFrame:
    """One row per receipt id: the latest restatement by modifyDate, then ingestion, then line."""
    return latest_per_key(table, "_id", RECEIPTS_ORDER, RECEIPTS_STATE_COLUMNS)


def current_receipts(table: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of each receipt id's latest restatement and of every row without an id, from one grouping."""
    alone = F.when(F.col("_id").isNull(), F.monotonically_increasing_id())
    winner = F.max_by(F.struct(*columns), F.struct(*RECEIPTS_ORDER))
    return table.withColumn("_alone", alone).groupBy("_id", "_alone").agg(winner.alias("_w")).select("_w.*")


def receipts_status_by_month(table: DataFrame) -> DataFrame:
    """Receipts per month of scanning and final ``rewardsReceiptStatus``, with the month's share.

    Each receipt id counts once, in its latest restatement (see
    ``receipts_latest``), so a receipt restated as FINISHED is not also counted
    under its earlier status; rows without an id count once each. Receipts
    without a scan date form the NULL month.
    """
    current = current_receipts(table, ["dateScanned", "rewardsReceiptStatus"])
    counts = current.groupBy(month_start(F.col("dateScanned")).alias("scan_month"), "rewardsReceiptStatus").agg(
        F.count(F.lit(1)).alias("receipts")
    )
    totals = counts.groupBy("scan_month").agg(F.sum("receipts").alias("month_receipts"))
    return join_null_safe(counts, totals, ["scan_month"]).withColumn(
        "share", F.col("receipts") / F.col("month_receipts")
    )


def receipts_status_by_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return receipts_status_by_month(receipts_table(spark, base_dir))


def points_by_status_and_month(table: DataFrame) -> DataFrame:
    """Points per month of scanning and final status, over each receipt id's latest restatement.

    ``pointsEarned`` arrives as text and is read as a number where it is one
    (other text counts as missing); ``bonusPointsEarned`` is a JSON number.
    Sums skip missing values and are NULL when all are missing; ``receipts``
    counts every receipt of the group. Rows without an id count once each.
    """
    cols = ["dateScanned", "rewardsReceiptStatus", "pointsEarned", "bonusPointsEarned"]
    current = current_receipts(table, cols)
    points = F.expr("try_cast(pointsEarned AS DOUBLE)")
    return current.groupBy(
        month_start(F.col("dateScanned")).alias("scan_month"), "rewardsReceiptStatus"
    ).agg(
        F.count(F.lit(1)).alias("receipts"),
        F.sum(points).alias("points_earned"),
        F.sum("bonusPointsEarned").alias("bonus_points"),
    )


def points_by_status_and_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return points_by_status_and_month(receipts_table(spark, base_dir))


# Percentile accuracy of the finish-latency quantiles: rank error at most n / 10000.
LATENCY_ACCURACY = 10_000


def receipt_finish_latency_by_month(table: DataFrame) -> DataFrame:
    """Hours from scan to finish per month of scanning, over each receipt id's latest restatement.

    ``finished`` counts receipts with both dates; ``negative_latency`` those
    finished before they were scanned, which stay in the statistics. The mean
    is exact; the median and 90th percentile are Greenwald-Khanna estimates
    (rank error at most ``finished / LATENCY_ACCURACY``), merged map-side.
    Rows without an id count once each; receipts without a scan date form the
    NULL month.
    """
    cols = ["dateScanned", "finishedDate"]
    current = current_receipts(table, cols)
    hours = (F.unix_micros("finishedDate") - F.unix_micros("dateScanned")) / F.lit(3_600_000_000)
    q = F.percentile_approx(hours, [0.5, 0.9], LATENCY_ACCURACY)
    per_month = current.groupBy(month_start(F.col("dateScanned")).alias("scan_month")).agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count(hours).alias("finished"),
        F.count_if(hours < 0).alias("negative_latency"),
        F.avg(hours).alias("avg_hours"),
        q.alias("_q"),
    )
    return per_month.select(
        "scan_month", "receipts", "finished", "negative_latency", "avg_hours",
        F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"),
    )


def receipt_finish_latency_by_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return receipt_finish_latency_by_month(receipts_table(spark, base_dir))


def users_upsert_latest_job(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge the users export into the current-state table at ``state_dir`` (default: a new one) and return it."""
    require_utc(spark)
    parsed = X.parse_users(user_docs(spark, base_dir))
    return merge_into_versions(spark, state_dir or run_dir(spark, "users_current"), parsed, "_id", USERS_ORDER, USERS_STATE_COLUMNS)


def receipts_upsert_latest_job(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge the receipts export into the current-state table at ``state_dir`` (default: a new one) and return it."""
    return merge_into_versions(
        spark, state_dir or run_dir(spark, "receipts_current"), receipts_table(spark, base_dir), "_id", RECEIPTS_ORDER,
        RECEIPTS_STATE_COLUMNS,
    )
