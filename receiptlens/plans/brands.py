"""Brand analytics over the receipts star.

Each query has a DataFrame-level function taking a :class:`Star` (so callers can
pass catalog tables, filtered inputs or test frames) and a job of the same name
suffixed ``_job`` taking ``(spark, base_dir)`` that reads the Parquet tables.

"Number_of_Receipts" counts *joined item lines*, not distinct receipts: a
receipt with three lines of one brand counts three. ``brand_distinct_receipt_counts``
gives the distinct-receipt measure beside it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from receiptlens.functions.dates import DEFAULT_AS_OF, month_start, require_utc
from receiptlens.functions.text import strip_space, zero_pad
from receiptlens.operators import relational as R
from receiptlens.sources.tables import Star, load_star

AsOf = str | datetime | None
BARCODE_DIGITS = 12


def _star(spark: SparkSession, base_dir: str) -> Star:
    require_utc(spark)
    return load_star(spark, base_dir)


# --- building blocks -----------------------------------------------------------------

def receipt_brand_lines(star: Star) -> DataFrame:
    """Every receipt with its item lines and their brands (left joins, repeats multiply)."""
    return R.join_receipt_brands(star.receipts, star.items, star.brand)


def latest_scan_instant(star: Star) -> DataFrame:
    """The greatest non-null ``dateScanned`` and the number of rows scanned at exactly that instant."""
    r = star.receipts.select("dateScanned")
    latest = r.select(F.max("dateScanned")).scalar()
    return r.agg(
        F.max("dateScanned").alias("latest"),
        F.count_if(F.col("dateScanned") == latest).alias("receipts_at_latest"),
    )


def receipt_period_labels(star: Star, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Each receipt row labelled 'Most Recent Month', 'Previous Month' or NULL."""
    r = star.receipts
    return r.select("receipt_id", "dateScanned", R.period_label(F.col("dateScanned"), as_of).alias("period"))


def _top_brands(star: Star, receipts: DataFrame, k: int) -> DataFrame:
    counts = R.brand_line_counts(receipts, star.items, star.brand)
    return R.top_k_with_ties(counts, "Number_of_Receipts", k).select("BrandName", "ranking")


def top_brands_latest_scan(star: Star, k: int = 5) -> DataFrame:
    """Top-k brands by joined lines among receipts scanned at the single latest instant."""
    return _top_brands(star, R.filter_latest_instant(star.receipts), k)


def top_brands_latest_month(star: Star, k: int = 5) -> DataFrame:
    """Top-k brands by joined lines among receipts of the latest calendar month in the data."""
    return _top_brands(star, R.filter_from_latest_month(star.receipts), k)


def top_brands_previous_month(star: Star, as_of: AsOf = DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """Top-k brands by joined lines among receipts of the last complete month before ``as_of``."""
    return _top_brands(star, R.filter_calendar_months(star.receipts, "dateScanned", 1, as_of), k)


def brand_line_counts_all_time(star: Star) -> DataFrame:
    """Joined lines per brand over the whole history, dense-ranked."""
    counts = R.brand_line_counts(star.receipts, star.items, star.brand)
    return R.dense_rank_desc(counts, "Number_of_Receipts").select("BrandName", "Number_of_Receipts", "ranking")


def brand_distinct_receipt_counts(star: Star, start: AsOf = "2021-02-01", end: AsOf = "2021-03-01") -> DataFrame:
    """Distinct receipts and joined lines per brand in ``[start, end)``, dense-ranked by receipts."""
    receipts = R.filter_between(star.receipts, "dateScanned", start, end)
    lines = receipts.select("receipt_id").join(star.items.select("receipt_id", "barcode"), "receipt_id", "left")
    per_barcode = lines.groupBy("receipt_id", "barcode").agg(F.count(F.lit(1)).alias("_n"))
    named = per_barcode.join(R.brand_names(star.brand), "barcode", "left")
    counts = named.groupBy("BrandName").agg(
        F.count_distinct("receipt_id").alias("receipts"),
        F.sum("_n").alias("lines"),
    ).filter(F.col("lines") > 0)  # always true; it keeps both measures in the aggregate that ranking reads, so it is shared
    return R.dense_rank_desc(counts, "receipts").select("BrandName", "receipts", "lines", "ranking")


def _monthly_counts(star: Star) -> DataFrame:
    receipts = star.receipts.filter(F.col("dateScanned").isNotNull()).select(
        "receipt_id", month_start(F.col("dateScanned")).alias("month_start")
    )
    counts = R.brand_line_counts(receipts, star.items, star.brand, ["month_start"])
    return R.dense_rank_desc(counts, "Number_of_Receipts", ["month_start"])


def brand_monthly_line_counts(star: Star) -> DataFrame:
    """Joined lines per brand for every calendar month, dense-ranked within the month."""
    return _monthly_counts(star).select("month_start", "BrandName", "Number_of_Receipts", "ranking")


def brand_rank_change_every_month(star: Star, k: int = 5) -> DataFrame:
    """Each month's top-k brands beside their count and rank in the preceding month."""
    before = F.lag(F.struct("month_start", "Number_of_Receipts", "ranking")).over(
        Window.partitionBy("BrandName").orderBy("month_start"))
    monthly = _monthly_counts(star).withColumn("_before", before).filter(F.col("ranking") <= k)
    follows = F.col("BrandName").isNotNull() & (
        F.col("_before.month_start") == F.timestamp_add("MONTH", F.lit(-1), F.col("month_start")))
    joined = monthly.select(
        "month_start", "BrandName", "Number_of_Receipts", "ranking",
        F.when(follows, F.col("_before.Number_of_Receipts")).alias("prev_receipts"),
        F.when(follows, F.col("_before.ranking")).alias("prev_rank"),
    )
    return joined.withColumn("rank_change", F.col("prev_rank") - F.col("ranking"))


def brand_rank_month_over_month(star: Star, as_of: AsOf = DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """The last complete month's top-k brands beside their count and rank a month earlier.

    The earlier month is ranked among all its groups, not cut to k. Missing
    earlier values show the label 'No Data for Previous Month'; a NULL brand
    never matches its earlier self.
    """
    receipts = R.filter_calendar_months(star.receipts, "dateScanned", 2, as_of).select(
        "receipt_id", R.period_label(F.col("dateScanned"), as_of).alias("period")
    )
    counts = R.brand_line_counts(receipts, star.items, star.brand, ["period"])
    # Only the recent month's top k are reported, so only the earlier month needs every rank.
    recent = R.top_k_in_period(counts, "period", R.MOST_RECENT, "Number_of_Receipts", k)
    earlier = R.dense_rank_global(counts.filter(F.col("period") == R.PREVIOUS), "Number_of_Receipts")
    joined = R.join_periods(
        recent.unionByName(earlier), "BrandName", "period", R.MOST_RECENT, R.PREVIOUS, ["Number_of_Receipts", "ranking"]
    )
    return R.order_by_rank(joined.select(
        "BrandName",
        F.col("Number_of_Receipts").alias("RecentMonth_Receipts"),
        F.col("ranking").alias("RecentMonth_Rank"),
        R.fill_with_label(F.col("prev_Number_of_Receipts"), R.NO_PREVIOUS).alias("PreviousMonth_Receipts"),
        R.fill_with_label(F.col("prev_ranking"), R.NO_PREVIOUS).alias("PreviousMonth_Rank"),
    ), "RecentMonth_Rank")


def brand_ranks_after_cleaning(star: Star, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Lines and dense ranks of the last complete month's brands, from the tables as they are and after cleaning.

    Cleaning leaves one of rows that are equal in every column, mends barcodes that lost leading zeros or
    gained white space, and counts each receipt id once. A brand that has lines on one side only has 0 lines
    and no rank on the other.
    """
    receipts = R.filter_calendar_months(star.receipts, "dateScanned", 1, as_of).select("receipt_id")
    once = receipts.distinct()
    mended = zero_pad(strip_space(F.col("barcode")), BARCODE_DIGITS)
    items = star.items.join(once, "receipt_id", "left_semi").distinct().withColumn("barcode", mended)
    brand = star.brand.distinct().withColumn("barcode", mended)
    ranked = lambda side, *tables: R.dense_rank_desc(R.brand_line_counts(*tables), "Number_of_Receipts").select(
        "BrandName", *(F.col(c).alias(f"{side}_{name}") if side == of else F.lit(None).cast(kind).alias(f"{of}_{name}")
                       for of in ("raw", "clean") for c, name, kind in (("Number_of_Receipts", "lines", "bigint"), ("ranking", "rank", "int"))))
    both = ranked("raw", receipts, star.items, star.brand).unionByName(ranked("clean", once, items, brand))
    return both.groupBy("BrandName").agg(
        F.coalesce(F.max("raw_lines"), F.lit(0)).alias("raw_lines"), F.max("raw_rank").alias("raw_rank"),
        F.coalesce(F.max("clean_lines"), F.lit(0)).alias("clean_lines"), F.max("clean_rank").alias("clean_rank"),
    )


def brand_monthly_spend_ranks(star: Star) -> DataFrame:
    """Item spend per brand in every month of scanning, dense-ranked within the month (NULL spend last)."""
    receipts = star.receipts.filter(F.col("dateScanned").isNotNull()).select(
        "receipt_id", F.to_date(month_start(F.col("dateScanned"))).alias("month")
    )
    per_barcode = R.spend_per_barcode(R.receipt_multiplicity(receipts, ["month"]), star.items, ["month"])
    named = per_barcode.join(R.brand_names(star.brand), "barcode", "left")
    spend = named.groupBy("month", "BrandName").agg(F.sum("_spend").cast("decimal(28,2)").alias("spend"))
    return R.dense_rank_desc(spend, "spend", ["month"], "spend_rank").select("month", "BrandName", "spend", "spend_rank")


def brand_spend_share_by_month(star: Star) -> DataFrame:
    """Each brand's item spend per month of scanning beside the month's total and its share of it.

    Lines of barcodes no brand row matches form the NULL brand, so a month's
    shares add up to one; ``share`` is NULL when the month's total is zero or
    NULL. The month totals are an aggregate of the per-brand rows, joined back
    on the month (one row per month), not a window over a whole month.
    """
    receipts = star.receipts.filter(F.col("dateScanned").isNotNull()).select(
        "receipt_id", F.to_date(month_start(F.col("dateScanned"))).alias("month")
    )
    per_barcode = R.spend_per_barcode(R.receipt_multiplicity(receipts, ["month"]), star.items, ["month"])
    named = per_barcode.join(R.brand_names(star.brand), "barcode", "left")
    spend = named.groupBy("month", "BrandName").agg(F.sum("_spend").cast("decimal(28,2)").alias("spend"))
    totals = spend.groupBy("month").agg(F.sum("spend").cast("decimal(28,2)").alias("month_spend"))
    return spend.join(totals, "month").select(
        "month", "BrandName", "spend", "month_spend",
        F.try_divide(F.col("spend").cast("double"), F.col("month_spend").cast("double")).alias("share"),
    )


def brand_repeat_buyers(star: Star) -> DataFrame:
    """Per brand, buyers who bought it in two or more distinct scan months versus in one only.

    A buyer is a user of the users table with an item line of the brand on a scanned
    receipt (inner joins: lines of unknown barcodes and receipts without user
    or scan date do not count). Lines are reduced to distinct ``(barcode, user,
    month)`` before the brand join, so the hot barcode's lines collapse map-side
    to one row per buyer and month.
    """
    receipts = star.receipts.filter(F.col("user_id").isNotNull() & F.col("dateScanned").isNotNull()).select(
        "receipt_id", "user_id", month_start(F.col("dateScanned")).alias("month")
    ).join(star.users.select("user_id"), "user_id", "left_semi")
    bought = receipts.join(star.items.select("receipt_id", "barcode"), "receipt_id").select(
        "barcode", "user_id", "month"
    ).distinct()
    named = bought.join(R.brand_names(star.brand), "barcode").select("BrandName", "user_id", "month").distinct()
    per_buyer = named.groupBy("BrandName", "user_id").agg(F.count(F.lit(1)).alias("_months"))
    return per_buyer.groupBy("BrandName").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("_months") >= 2).alias("repeat_buyers"),
        F.count_if(F.col("_months") == 1).alias("one_month_buyers"),
    ).withColumn("repeat_share", F.col("repeat_buyers") / F.col("buyers"))


# --- recent-user spend -----------------------------------------------------------------

def recent_user_cohort(star: Star, as_of: AsOf = DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Users created at or after ``as_of`` minus ``months`` calendar months (no upper bound)."""
    users = star.users.select("user_id", "creation_date")
    return R.filter_trailing_months(users, "creation_date", months, as_of)


def cohort_brand_purchases(star: Star, as_of: AsOf = DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """The cohort's item purchases with brands: inner joins, every repeat multiplying."""
    cohort = recent_user_cohort(star, as_of, months)
    return R.join_cohort_purchases(cohort, star.receipts, star.items, star.brand)


def _cohort_spend(star: Star, as_of: AsOf, months: int) -> DataFrame:
    cohort = recent_user_cohort(star, as_of, months)
    users = cohort.groupBy("user_id").agg(F.count(F.lit(1)).alias("_u"))
    receipts = star.receipts.select("user_id", "receipt_id").join(users, "user_id")
    weighted = receipts.groupBy("receipt_id").agg(F.sum("_u").alias("_mult"))
    per_barcode = R.spend_per_barcode(weighted, star.items)
    named = per_barcode.join(R.brand_names(star.brand), "barcode")
    return named.groupBy("BrandName").agg(F.sum("_spend").cast("decimal(28,2)").alias("TotalSpend"))


def brand_spend_ranking(star: Star, as_of: AsOf = DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Every brand ranked by the recent-user cohort's total spend, gaps after ties, NULL totals last."""
    return R.rank_desc(_cohort_spend(star, as_of, months), "TotalSpend").select("BrandName", "TotalSpend", "ranking")


def top_brand_recent_user_spend(star: Star, as_of: AsOf = DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """The brand or brands with the highest all-time spend by recently created users; ties kept."""
    return R.top_one_with_ties(_cohort_spend(star, as_of, months), "TotalSpend").select("BrandName", "TotalSpend")



top_brand_by_recent_user_spend = top_brand_recent_user_spend

def brand_spend_by_signup_month(star: Star) -> DataFrame:
    """Item spend and joined lines per brand by the calendar month the buying users were created."""
    users = star.users.filter(F.col("creation_date").isNotNull()).groupBy(
        "user_id", month_start(F.col("creation_date")).alias("signup_month")
    ).agg(F.count(F.lit(1)).alias("_u"))
    receipts = star.receipts.select("user_id", "receipt_id").join(users, "user_id")
    weighted = receipts.groupBy("receipt_id", "signup_month").agg(F.sum("_u").alias("_mult"))
    per_barcode = R.spend_per_barcode(weighted, star.items, ["signup_month"])
    named = per_barcode.join(R.brand_names(star.brand), "barcode")
    return named.groupBy("signup_month", "BrandName").agg(
        F.sum("_spend").cast("decimal(28,2)").alias("spend"),
        F.sum("_lines").alias("lines"),
    )


# --- jobs over a data folder -------------------------------------------------------------

def receipt_brand_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return receipt_brand_lines(_star(spark, base_dir))


def latest_scan_instant_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_scan_instant(_star(spark, base_dir))


def receipt_period_labels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return receipt_period_labels(_star(spark, base_dir))


def top_brands_latest_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_brands_latest_scan(_star(spark, base_dir))


def top_brands_latest_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_brands_latest_month(_star(spark, base_dir))


def top_brands_previous_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_brands_previous_month(_star(spark, base_dir))


def brand_line_counts_all_time_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return brand_line_counts_all_time(_star(spark, base_dir))


def brand_distinct_receipt_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return brand_distinct_receipt_counts(_star(spark, base_dir))


def brand_monthly_line_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return brand_monthly_line_counts(_star(spark, base_dir))


def brand_rank_change_every_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return brand_rank_change_every_month(_star(spark, base_dir))


def brand_rank_month_over_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return brand_rank_month_over_month(_star(spark, base_dir))


def brand_ranks_after_cleaning_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return brand_ranks_after_cleaning(_star(spark, base_dir))


def brand_monthly_spend_ranks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return brand_monthly_spend_ranks(_star(spark, base_dir))


def recent_user_cohort_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return recent_user_cohort(_star(spark, base_dir))


def cohort_brand_purchases_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort_brand_purchases(_star(spark, base_dir))


def brand_spend_ranking_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return brand_spend_ranking(_star(spark, base_dir))


def top_brand_recent_user_spend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_brand_recent_user_spend(_star(spark, base_dir))


def brand_spend_by_signup_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return brand_spend_by_signup_month(_star(spark, base_dir))


def brand_spend_share_by_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return brand_spend_share_by_month(_star(spark, base_dir))


def brand_repeat_buyers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return brand_repeat_buyers(_star(spark, base_dir))
