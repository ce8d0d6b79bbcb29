"""Referential and content checks on the receipts star.

These find the rows the brand rankings silently fold or drop: item lines whose
receipt does not exist, receipts without lines, barcodes no brand row matches,
barcodes listed under several brands, names that differ only in case or
padding, and receipts of unknown users. Each check aggregates before it joins,
so hot keys (one barcode carries a tenth of all lines, one account a twentieth
of all receipts) are combined map-side and the joins see one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.functions.dates import month_start, require_utc
from receiptlens.functions.text import fold_name, strip_space, zero_pad
from receiptlens.operators.graph import connected_components
from receiptlens.operators.quality import missing_summary
from receiptlens.session import run_dir
from receiptlens.sources.tables import BRAND, ITEMS, RECEIPTS, USERS, Star, load_star, read_table

# Width of a product barcode.
BARCODE_WIDTH = 12


def orphan_item_lines(star: Star) -> DataFrame:
    """Item lines (repeats kept) whose ``receipt_id`` is NULL or matches no receipt."""
    known = star.receipts.select("receipt_id").distinct()
    return star.items.join(known, "receipt_id", "left_anti").select(
        "receipt_id", "barcode", "transaction_amount", "quantity_purchased", "description"
    )


def receipts_without_items(star: Star) -> DataFrame:
    """Receipt ids with no item line at all, with their row count in the receipts table."""
    counted = star.receipts.groupBy("receipt_id").agg(F.count(F.lit(1)).alias("receipt_rows"))
    with_items = star.items.select("receipt_id").distinct()
    return counted.join(with_items, "receipt_id", "left_anti")


def unmatched_item_barcodes(star: Star) -> DataFrame:
    """Non-null item barcodes equal to no brand barcode, with line count and amount.

    ``trimmed_match`` tells whether the barcode would match after stripping white
    space and restoring leading zeros.
    """
    per_barcode = star.items.filter(F.col("barcode").isNotNull()).groupBy("barcode").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("transaction_amount").cast("decimal(28,2)").alias("amount"),
    )
    known = star.brand.select("barcode").distinct()
    unmatched = per_barcode.join(known, "barcode", "left_anti")
    repaired = known.select(F.col("barcode").alias("_repaired"), F.lit(True).alias("_hit"))
    fixed = unmatched.withColumn("_repaired", zero_pad(strip_space(F.col("barcode")), BARCODE_WIDTH))
    return fixed.join(repaired, "_repaired", "left").select(
        "barcode", "lines", "amount", F.coalesce(F.col("_hit"), F.lit(False)).alias("trimmed_match")
    )


def brand_barcode_conflicts(star: Star) -> DataFrame:
    """Barcodes listed on two or more brand rows, with their distinct names sorted."""
    return star.brand.groupBy("barcode").agg(
        F.count(F.lit(1)).alias("brand_rows"),
        F.count_distinct("name").alias("distinct_names"),
        F.sort_array(F.collect_set("name")).alias("names"),
    ).filter(F.col("brand_rows") >= 2)


def brand_name_variants(star: Star) -> DataFrame:
    """Folded names with two or more distinct stored spellings, and the barcodes under them."""
    named = star.brand.filter(F.col("name").isNotNull()).withColumn("folded_name", fold_name(F.col("name")))
    return named.groupBy("folded_name").agg(
        F.sort_array(F.collect_set("name")).alias("variants"),
        F.count_distinct("barcode").alias("barcodes"),
    ).filter(F.size("variants") >= 2)


def brand_identity_groups(star: Star) -> DataFrame:
    """Barcodes grouped by the transitive closure of shared folded brand names.

    ``group_id`` is the smallest barcode of the group, ``group_size`` its number
    of distinct barcodes. Barcodes whose names are all NULL form their own group.
    """
    edges = star.brand.filter(F.col("name").isNotNull()).select(
        "barcode", fold_name(F.col("name")).alias("folded")
    )
    labels = connected_components(edges, "barcode", "folded", nodes=star.brand.select("barcode"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        "barcode", F.col("label").alias("group_id"), "group_size"
    )


def receipts_unknown_users(star: Star) -> DataFrame:
    """Receipts per scan month with a NULL user or a user absent from the users table."""
    per_user = star.receipts.groupBy(
        month_start(F.col("dateScanned")).alias("month_start"), "user_id"
    ).agg(F.count(F.lit(1)).alias("_n"))
    known = star.users.select("user_id").distinct().withColumn("_known", F.lit(True))
    flagged = per_user.join(known, "user_id", "left")
    return flagged.groupBy("month_start").agg(
        F.sum("_n").alias("receipts"),
        F.coalesce(F.sum(F.when(F.col("user_id").isNull(), F.col("_n"))), F.lit(0)).alias("null_user"),
        F.coalesce(
            F.sum(F.when(F.col("user_id").isNotNull() & F.col("_known").isNull(), F.col("_n"))), F.lit(0)
        ).alias("unknown_user"),
    )


def user_monthly_activity(star: Star) -> DataFrame:
    """Per user and scan month: distinct receipts, joined item lines and spend (0.00 when none)."""
    per_receipt = star.items.groupBy("receipt_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("transaction_amount").alias("_spend")
    )
    receipts = star.receipts.filter(F.col("user_id").isNotNull() & F.col("dateScanned").isNotNull()).select(
        "user_id", "receipt_id", month_start(F.col("dateScanned")).alias("month_start")
    )
    joined = receipts.join(per_receipt, "receipt_id", "left")
    return joined.groupBy("user_id", "month_start").agg(
        F.count_distinct("receipt_id").alias("receipts"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.sum("_spend"), F.lit(0)).cast("decimal(28,2)").alias("spend"),
    )


# Key column of each star table for the duplicate-key check.
STAR_KEYS = {
    RECEIPTS: "receipt_id",
    ITEMS: "receipt_id",
    BRAND: "barcode",
    USERS: "user_id",
}


# Days after account creation within which a first scan counts as activation.
ACTIVATION_DAYS = 30


def first_signups(users: DataFrame) -> DataFrame:
    """One row per user id: the earliest known ``creation_date`` and the ``sign_up_source`` of that row.

    A user listed again with a later creation date keeps the first one; a user
    whose rows all lack a creation date keeps NULL.
    """
    first = F.min(F.struct(
        F.col("creation_date").isNull().alias("_missing"), "creation_date", "sign_up_source"
    ))
    return users.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(first.alias("_f")).select(
        "user_id", F.col("_f.creation_date").alias("creation_date"), F.col("_f.sign_up_source").alias("sign_up_source")
    )


def users_signup_funnel(star: Star, days: int = ACTIVATION_DAYS) -> DataFrame:
    """Users per signup month and sign-up source, and how many scanned a receipt within ``days``.

    A user is activated when some receipt of theirs was scanned between the
    account's creation and ``days`` days later, both ends included. Receipts are
    first reduced to the first and last scan per user and UTC day, so the heavy
    account's receipts collapse to one row per active day before the join;
    the day rows give the exact answer because the window spans more than a day.
    """
    users = first_signups(star.users)
    scans = (
        star.receipts.filter(F.col("user_id").isNotNull() & F.col("dateScanned").isNotNull())
        .groupBy("user_id", F.to_date("dateScanned").alias("_day"))
        .agg(F.min("dateScanned").alias("_first"), F.max("dateScanned").alias("_last"))
    )
    start, end = F.col("creation_date"), F.timestamp_add("DAY", F.lit(days), F.col("creation_date"))
    windows = users.filter(start.isNotNull()).select("user_id", start.alias("_start"), end.alias("_end"))
    hits = windows.join(scans, "user_id").filter(
        (F.col("_day") >= F.to_date("_start")) & (F.col("_day") <= F.to_date("_end"))
        & (F.col("_last") >= F.col("_start")) & (F.col("_first") <= F.col("_end"))
    )
    activated = hits.select("user_id").distinct().withColumn("_active", F.lit(True))
    flagged = users.join(activated, "user_id", "left")
    counts = flagged.groupBy(month_start(F.col("creation_date")).alias("signup_month"), "sign_up_source").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.coalesce(F.col("_active"), F.lit(False))).alias("activated_users"),
    )
    return counts.withColumn("activation_rate", F.col("activated_users") / F.col("users"))


# Calendar months after the signup month that the retention table follows.
RETENTION_MONTHS = 6


def _month_index(ts):
    return F.year(ts) * 12 + F.month(ts)


def user_retention_by_signup_month(star: Star, months: int = RETENTION_MONTHS) -> DataFrame:
    """Users of each signup month who scanned a receipt in each of the ``months`` calendar months after it.

    ``months_after`` 0 is the signup month itself. A user is counted once per
    month offset however many receipts they scanned; users are taken at their
    earliest creation date (``first_signups``). Receipts are first reduced to
    one row per user and scan month, so the heavy account's receipts become a
    handful of rows before the join. ``retention`` is ``active_users`` over the
    cohort's size; offsets where nobody scanned are absent.
    """
    users = first_signups(star.users).filter(F.col("creation_date").isNotNull()).select(
        "user_id", month_start(F.col("creation_date")).alias("signup_month")
    )
    cohorts = users.groupBy("signup_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    active = (
        star.receipts.filter(F.col("user_id").isNotNull() & F.col("dateScanned").isNotNull())
        .select("user_id", month_start(F.col("dateScanned")).alias("scan_month"))
        .distinct()
    )
    offsets = users.join(active, "user_id").select(
        "signup_month", (_month_index(F.col("scan_month")) - _month_index(F.col("signup_month"))).alias("months_after")
    ).filter((F.col("months_after") >= 0) & (F.col("months_after") <= months))
    counts = offsets.groupBy("signup_month", "months_after").agg(F.count(F.lit(1)).alias("active_users"))
    return counts.join(cohorts, "signup_month").select(
        "signup_month", "months_after", "active_users", "cohort_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )


def table_quality_metrics(table_name: str, df: DataFrame, key: str) -> DataFrame:
    """Row count, duplicate rows, duplicate keys and per-column NULL counts of one table.

    Three aggregates over the table: one fused pass for the row and missing
    counts, one grouping on all columns, one on the key.
    """
    missing = missing_summary(df, nan_is_missing=False).select(
        F.lit(table_name).alias("table_name"), F.lit("missing").alias("check"),
        "column_name", F.col("missing_count").cast("long").alias("value"),
    )
    rows = df.agg(F.count(F.lit(1)).alias("value")).select(
        F.lit(table_name).alias("table_name"), F.lit("row_count").alias("check"),
        F.lit(None).cast("string").alias("column_name"), F.col("value").cast("long"),
    )
    dup_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("value")
    ).select(
        F.lit(table_name).alias("table_name"), F.lit("duplicate_rows").alias("check"),
        F.lit(None).cast("string").alias("column_name"), F.col("value").cast("long"),
    )
    dup_keys = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.count_if(F.col("_n") > 1).alias("value")
    ).select(
        F.lit(table_name).alias("table_name"), F.lit("duplicate_keys").alias("check"),
        F.lit(None).cast("string").alias("column_name"), F.col("value").cast("long"),
    )
    return rows.unionByName(dup_rows).unionByName(dup_keys).unionByName(missing)


def star_tables_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit the four star tables and write the metric rows as a report table."""
    parts = [table_quality_metrics(name, read_table(spark, base_dir, name), key) for name, key in STAR_KEYS.items()]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    path = run_dir(spark, "star_tables_quality_report")
    report.repartition(1).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# --- jobs over a data folder -------------------------------------------------------------

def _star(spark: SparkSession, base_dir: str) -> Star:
    require_utc(spark)
    return load_star(spark, base_dir)


def orphan_item_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return orphan_item_lines(_star(spark, base_dir))


def receipts_without_items_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return receipts_without_items(_star(spark, base_dir))


def unmatched_item_barcodes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return unmatched_item_barcodes(_star(spark, base_dir))


def brand_barcode_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return brand_barcode_conflicts(_star(spark, base_dir))


def brand_name_variants_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return brand_name_variants(_star(spark, base_dir))


def brand_identity_groups_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return brand_identity_groups(_star(spark, base_dir))


def receipts_unknown_users_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return receipts_unknown_users(_star(spark, base_dir))


def user_monthly_activity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_monthly_activity(_star(spark, base_dir))


def star_tables_quality_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    require_utc(spark)
    return star_tables_quality_report(spark, base_dir)


def users_signup_funnel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return users_signup_funnel(_star(spark, base_dir))


def user_retention_by_signup_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_retention_by_signup_month(_star(spark, base_dir))
