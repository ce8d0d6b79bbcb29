"""A stored summary of sales that answers any grouping without reading the tables again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.functions.dates import require_utc
from receiptlens.session import run_dir
from receiptlens.sources.tables import Star, load_star

DIMENSIONS = ["month", "state", "category", "sign_up_source"]
SKETCH_SIZE = 14  # buyers are exact up to 2**14, then within about 1%


def sales_summary(star: Star) -> DataFrame:
    """Lines, spend and a sketch of the buyers for each combination of ``DIMENSIONS`` that occurs.

    Known users' receipts with their known items, as in inner joins of the four tables.
    Repeated rows are folded into a weight first, so they multiply as joined rows would,
    without being joined.
    """
    users = star.users.groupBy("user_id", "state", "sign_up_source").agg(F.count(F.lit(1)).alias("user_rows"))
    month = F.to_date(F.date_trunc("month", "dateScanned")).alias("month")
    receipts = star.receipts.groupBy("receipt_id", "user_id", month).agg(F.count(F.lit(1)).alias("receipt_rows"))
    items = star.items.filter(F.col("barcode").isNotNull()).groupBy("receipt_id", "barcode").agg(
        F.count(F.lit(1)).alias("item_rows"), F.sum("transaction_amount").alias("amount"))
    products = star.brand.groupBy("barcode", "category").agg(F.count(F.lit(1)).alias("brand_rows"))
    sold = items.join(products, "barcode").join(receipts.join(users, "user_id"), "receipt_id")
    weight = F.col("user_rows") * F.col("receipt_rows") * F.col("brand_rows")
    return sold.groupBy(*DIMENSIONS).agg(
        F.theta_sketch_agg("user_id", SKETCH_SIZE).alias("buyers"),
        F.sum(F.col("item_rows") * weight).alias("lines"),
        F.sum(F.col("amount") * weight).cast("decimal(28,2)").alias("spend"),
    )


def buyers_and_spend(summary: DataFrame) -> DataFrame:
    """Buyers, lines and spend for each of the 16 sets of ``DIMENSIONS``; the others are NULL.

    ``grouped_by`` names a set's dimensions, so a NULL value is told from a dimension left out.
    """
    named = F.concat_ws(",", *[F.when(F.grouping(d) == 0, d) for d in DIMENSIONS]).alias("grouped_by")
    merged = summary.cube(*DIMENSIONS).agg(
        named, F.theta_sketch_estimate(F.theta_union_agg("buyers", SKETCH_SIZE)).cast("long").alias("buyers"),
        F.sum("lines").alias("lines"), F.sum("spend").cast("decimal(28,2)").alias("spend"))
    return merged.select("grouped_by", *DIMENSIONS, "buyers", "lines", "spend")


def buyers_and_spend_by_any_grouping_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the summary of all sales and answer every grouping from it."""
    require_utc(spark)
    path = run_dir(spark, "sales_summary")
    sales_summary(load_star(spark, base_dir)).write.parquet(path)
    return buyers_and_spend(spark.read.parquet(path))
