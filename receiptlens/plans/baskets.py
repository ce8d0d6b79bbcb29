"""What shoppers buy together, and purchases that were submitted more than once.

Both jobs look at a receipt's items as a set, so repeated item lines are folded
(with map-side combining) before receipts are joined, and no step gathers the
items of one receipt in a list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.functions.dates import require_utc
from receiptlens.operators import relational as R
from receiptlens.operators.graph import connected_components
from receiptlens.session import dealt, stored
from receiptlens.sources.tables import Star, load_star


def _set_digest(member: Column) -> list[Column]:
    """Aggregates that identify a set of distinct text members, in any order and in bounded state.

    The members' SHA-256 values are cut into four numbers of 60 bits and each is
    summed; with the count, equal results mean equal sets but for a chance far below
    that of a hardware fault.
    """
    digest = F.sha2(member, 256)
    parts = [F.conv(F.substring(digest, 1 + 15 * i, 15), 16, 10).cast("decimal(20,0)") for i in range(4)]
    return [F.count(F.lit(1)).alias("_n"), *[F.sum(p).alias(f"_s{i}") for i, p in enumerate(parts)]]


def duplicate_purchase_claims(star: Star) -> DataFrame:
    """Claims (receipt, user, purchase time) whose purchase was also claimed by another receipt or user.

    Two claims are one purchase when they have the same purchase time and the same set
    of (barcode, amount) pairs. Rows with a NULL in the claim and receipts without items
    take no part. ``purchase_id`` is the smallest receipt id of the purchase, ``claims``
    and ``users`` its numbers of claims and of distinct users.
    """
    lines = star.items.count()
    claims = dealt(star.receipts.select("receipt_id", "user_id", "purchaseDate").dropna(), lines, "receipt_id").distinct()
    items = dealt(star.items.select("receipt_id", "barcode", "transaction_amount"), lines, "receipt_id").distinct()
    pair = F.to_json(F.struct("barcode", "transaction_amount"))
    baskets = items.groupBy("receipt_id").agg(*_set_digest(pair))
    purchase = ["purchaseDate", *[c for c in baskets.columns if c != "receipt_id"]]
    claimed = stored(claims.join(baskets, "receipt_id"), "purchase_claims")
    claimed = dealt(claimed, claimed.count(), *purchase)
    repeated = claimed.groupBy(*purchase).agg(
        F.min("receipt_id").alias("purchase_id"),
        F.count(F.lit(1)).alias("claims"),
        F.count_distinct("user_id").alias("users"),
    ).filter(F.col("claims") > 1)
    return claimed.join(repeated, purchase).select(
        "receipt_id", "user_id", "purchaseDate", "purchase_id", "claims", "users"
    )


def brands_bought_together(star: Star) -> DataFrame:
    """Pairs of brands that share receipts, with how much more often than chance (``lift``).

    A receipt holds two brands together when different barcodes on it name one each; one
    item listed under two names is no pair. Each pair comes once, ``brand_a`` before
    ``brand_b`` in code point order. ``lift`` is 1 where two brands meet as often as
    independent ones would among the receipts that name any brand.
    """
    names = R.brand_names(star.brand).dropna().distinct()
    # Numbers in the order of the names stand for them, so no name is shuffled with every item.
    brands = stored(names.select("BrandName").distinct().orderBy("BrandName").withColumn("brand", F.monotonically_increasing_id()), "numbered_brands")
    listed = names.groupBy("barcode").agg(F.count(F.lit(1)).alias("names"))
    # Only a barcode with several names can be the one item behind two brands. Once stored, the size of this
    # table is known: while it is small, the item lines need no shuffle to meet it.
    known = stored(
        names.join(listed, "barcode").join(brands, "BrandName").select("barcode", "brand", F.when(F.col("names") > 1, F.col("barcode")).alias("shared")),
        "listed_barcodes",
    )
    scanned = star.receipts.select("receipt_id").distinct()
    bought = star.items.select("receipt_id", "barcode").dropna().join(known, "barcode")
    one_shared = F.every(F.col("shared").isNotNull()) & (F.min("shared") == F.max("shared"))
    held = stored(
        bought.groupBy("receipt_id", "brand").agg(F.when(one_shared, F.min("shared")).alias("only")).join(scanned, "receipt_id", "left_semi"),
        "brands_per_receipt",
    )
    a = held.select("receipt_id", F.col("brand").alias("a"), F.col("only").alias("only_a"))
    b = held.select("receipt_id", F.col("brand").alias("b"), F.col("only").alias("only_b"))
    two_items = F.coalesce(F.col("only_a") != F.col("only_b"), F.lit(True))
    together = a.join(b, "receipt_id").filter((F.col("a") < F.col("b")) & two_items).groupBy("a", "b").agg(F.count(F.lit(1)).alias("receipts_together"))
    sizes = stored(held.groupBy("brand").agg(F.count(F.lit(1)).alias("receipts")).join(brands, "brand"), "brand_sizes")
    receipts = held.select(F.count_distinct("receipt_id")).scalar()
    chance = F.col("receipts_a").cast("double") * F.col("receipts_b")
    return (
        together
        .join(sizes.select(F.col("brand").alias("a"), F.col("BrandName").alias("brand_a"), F.col("receipts").alias("receipts_a")), "a")
        .join(sizes.select(F.col("brand").alias("b"), F.col("BrandName").alias("brand_b"), F.col("receipts").alias("receipts_b")), "b")
        .select(
            "brand_a", "brand_b", "receipts_together", "receipts_a", "receipts_b",
            (F.col("receipts_together").cast("double") * receipts / chance).alias("lift"),
        )
    )


def linked_user_accounts(claims: DataFrame) -> DataFrame:
    """Users linked through purchases that several of them claimed, directly or through others.

    ``claims`` are rows of ``duplicate_purchase_claims``. ``group_id`` is the least user of the
    group, ``group_users`` its number of users and ``shared_purchases`` how many purchases a
    user claimed that another user claimed too.
    """
    shared = stored(claims.filter(F.col("users") > 1).select(
        "user_id", F.struct("purchase_id", "purchaseDate").alias("purchase")).distinct(), "shared_purchases")
    groups = stored(connected_components(shared, "user_id", "purchase").withColumnRenamed("label", "group_id"), "user_groups")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_users"))
    purchases = shared.groupBy("user_id").agg(F.count(F.lit(1)).alias("shared_purchases"))
    return groups.join(sizes, "group_id").join(purchases, "user_id").select("user_id", "group_id", "group_users", "shared_purchases")


def duplicate_purchase_claims_job(spark: SparkSession, base_dir: str) -> DataFrame:
    require_utc(spark)
    return duplicate_purchase_claims(load_star(spark, base_dir))


def brands_bought_together_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return brands_bought_together(load_star(spark, base_dir))


def linked_user_accounts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    require_utc(spark)
    return linked_user_accounts(duplicate_purchase_claims(load_star(spark, base_dir)))
