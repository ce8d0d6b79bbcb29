"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

All of them are mergeable sketches that Spark combines map-side
(``approx_count_distinct`` is HyperLogLog++, ``percentile_approx`` a
Greenwald-Khanna summary), so a group holding a third of the rows costs one
small sketch per task, never a sorted or collected group.

Distinct users use a theta sketch, which is exact for small groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.functions.dates import month_start, require_utc
from receiptlens.operators import relational as R
from receiptlens.plans.exports import receipts_table
from receiptlens.sources.tables import Star, load_star

# Relative standard deviation asked of HyperLogLog++; 1% keeps a 3% bound at three sigma.
DISTINCT_RSD = 0.01
# Percentile accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000
# A theta sketch is exact up to 2^14 distinct values; beyond, its relative error is about 0.8%.
THETA_LOG_ENTRIES = 14


def approx_distinct_receipts_per_month(receipts: DataFrame) -> DataFrame:
    """Rows and estimated distinct receipt ids per UTC scan month (never above the row count)."""
    rows = receipts.filter(F.col("dateScanned").isNotNull() & F.col("_id").isNotNull())
    counted = rows.groupBy(month_start(F.col("dateScanned")).alias("month_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("_id", DISTINCT_RSD).alias("_est"),
    )
    return counted.select("month_start", "lines", F.least("_est", "lines").alias("distinct_ids"))


def approx_distinct_users_per_brand(star: Star) -> DataFrame:
    """Estimated distinct buyers per brand over all joined receipt lines, in one pass; exact for small brands."""
    lines = R.join_receipt_brands(star.receipts, star.items, star.brand).select("BrandName", "user_id")
    users = F.theta_sketch_estimate(F.theta_sketch_agg("user_id", THETA_LOG_ENTRIES))
    return lines.groupBy("BrandName").agg(F.coalesce(users, F.lit(0)).cast("long").alias("distinct_users"))


def approx_median_line_amount_per_brand(star: Star) -> DataFrame:
    """Approximate median item-line amount per brand name (inner join to brand)."""
    lines = star.items.select("barcode", "transaction_amount").join(R.brand_names(star.brand), "barcode")
    per_brand = lines.groupBy("BrandName").agg(
        F.count("transaction_amount").alias("lines"),
        F.percentile_approx("transaction_amount", 0.5, QUANTILE_ACCURACY).alias("median_amount"),
    )
    return per_brand.filter(F.col("lines") > 0).select(
        "BrandName", "lines", F.col("median_amount").cast("decimal(18,2)").alias("median_amount")
    )


def approx_heavy_hitter_barcodes(star: Star, share: float = 0.01) -> DataFrame:
    """Barcodes carrying at least ``share`` of all non-null-barcode item lines, with their counts.

    Counts per barcode are exact (a combined aggregate is as cheap as a sketch
    here); the threshold uses the total as a scalar subquery over the same
    aggregate.
    """
    per_barcode = star.items.filter(F.col("barcode").isNotNull()).groupBy("barcode").agg(
        F.count(F.lit(1)).alias("est_lines")
    )
    total = per_barcode.select(F.sum("est_lines")).scalar()
    return per_barcode.filter(F.col("est_lines") >= F.lit(share) * total)


def approx_monthly_amount_quantiles(star: Star) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of line amounts per UTC scan month."""
    receipts = star.receipts.filter(F.col("dateScanned").isNotNull()).select(
        "receipt_id", month_start(F.col("dateScanned")).alias("month_start")
    )
    lines = receipts.join(
        star.items.filter(F.col("transaction_amount").isNotNull()).select("receipt_id", "transaction_amount"),
        "receipt_id",
    )
    q = F.percentile_approx("transaction_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_month = lines.groupBy("month_start").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return per_month.select(
        "month_start", "lines",
        *[F.col("_q")[i].cast("decimal(18,2)").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def _star(spark: SparkSession, base_dir: str) -> Star:
    require_utc(spark)
    return load_star(spark, base_dir)


def approx_distinct_receipts_per_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_receipts_per_month(receipts_table(spark, base_dir))


def approx_distinct_users_per_brand_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_users_per_brand(_star(spark, base_dir))


def approx_median_line_amount_per_brand_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_median_line_amount_per_brand(_star(spark, base_dir))


def approx_heavy_hitter_barcodes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_heavy_hitter_barcodes(_star(spark, base_dir))


def approx_monthly_amount_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_monthly_amount_quantiles(_star(spark, base_dir))
