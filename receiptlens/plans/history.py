"""Current state and full history of the exports as relational tables.

``star_load_from_exports_job`` turns both raw exports into the users, receipts and
items tables that brand analytics need; ``receipts_version_history_job`` keeps every
version of a receipt with the time it was valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from receiptlens.functions.dates import require_utc
from receiptlens.operators.merge import latest_version, merge_into_versions, version_path
from receiptlens.operators.ranking import join_null_safe
from receiptlens.plans import exports as E
from receiptlens.session import run_dir
from receiptlens.sources.exports import RECEIPTS_FIELDS

# A price as the app writes it: plain decimal digits, nothing else.
PLAIN_DECIMAL = r"^-?[0-9]+([.][0-9]+)?\z"


def item_lines(receipts: DataFrame) -> DataFrame:
    """One row per element of each receipt's item list, with prices as amounts in cents precision."""
    price = F.when(F.col("finalPrice").rlike(PLAIN_DECIMAL), F.col("finalPrice"))
    return E.receipt_export_items(receipts).select(
        F.col("_id").alias("receipt_id"), "position", "barcode",
        price.try_cast("decimal(18,2)").alias("transaction_amount"),
        F.col("quantityPurchased").alias("quantity_purchased"),
    )


def joined_star(users: DataFrame, receipts: DataFrame, items: DataFrame) -> DataFrame:
    """Every receipt with its items and its user's creation date; receipts without either are kept."""
    created = users.select(F.col("_id").alias("user_id"), F.col("createdDate").alias("creation_date"))
    scanned = receipts.select(F.col("_id").alias("receipt_id"), F.col("userId").alias("user_id"), "dateScanned")
    return scanned.join(created, "user_id", "left").join(items, "receipt_id", "left").select(
        "receipt_id", "position", "user_id", "creation_date", "dateScanned", "barcode",
        "transaction_amount", "quantity_purchased",
    )


def star_load_from_exports_job(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Load both exports into users, receipts and items tables under ``state_dir`` and return them joined.

    Lines that are not one JSON object are quarantined beside the typed rows of the run.
    Users and receipts merge into the tables that are there, so loading an export again
    changes nothing; items are derived from the current receipts and carry the number of
    the receipts version they belong to. Without ``state_dir`` a new folder is used.
    """
    require_utc(spark)
    root = state_dir or run_dir(spark, "star")
    loads = run_dir(spark, "star_load")
    new_users = E.load_export(spark, E.user_docs(spark, base_dir), E.USERS_SOURCE, f"{loads}/users").table
    new_receipts = E.load_export(spark, E.receipt_docs(spark, base_dir), E.RECEIPTS_SOURCE, f"{loads}/receipts").table
    users = merge_into_versions(spark, f"{root}/users", new_users, "_id", E.USERS_ORDER, E.USERS_STATE_COLUMNS)
    receipts = merge_into_versions(
        spark, f"{root}/receipts", new_receipts, "_id", E.RECEIPTS_ORDER, E.RECEIPTS_STATE_COLUMNS
    )
    items_path = version_path(f"{root}/items", latest_version(spark, f"{root}/receipts"))
    item_lines(receipts).write.mode("overwrite").parquet(items_path)
    return joined_star(users, receipts, spark.read.parquet(items_path))


def receipts_version_history(table: DataFrame) -> DataFrame:
    """Every version of every receipt id, with its period of validity and its number of rows.

    Rows of an id are ordered by ``modifyDate`` (NULL first), ingestion and line; equal
    neighbours are one version. Equal rows are counted first, which folds re-sent copies
    before the shuffle. Only where different rows of one ``modifyDate`` arrived in turns
    does a group stand for several versions; those rows are read again and split.
    """
    table = table.filter(F.col("_id").isNotNull())
    state = ["_id", "modifyDate"]
    arrival = F.struct("ingested_at", "line_no")
    run = [F.count(F.lit(1)).alias("copies"), F.min(arrival).alias("_first"), F.max(arrival).alias("_last")]
    groups = table.groupBy(*RECEIPTS_FIELDS).agg(*run)
    earlier = Window.partitionBy(*state).orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    overlaps = F.coalesce(F.col("_first") < F.max("_last").over(earlier), F.lit(False))
    marked = groups.withColumn("_overlaps", overlaps).withColumn(
        "_in_turns", F.max("_overlaps").over(Window.partitionBy(*state))
    )

    in_arrival = Window.partitionBy(*state).orderBy("ingested_at", "line_no")
    values = F.struct(*RECEIPTS_FIELDS)
    mixed = join_null_safe(table, marked.filter("_in_turns").select(*state).distinct(), state)
    starts = mixed.withColumn("_starts", F.when(values.eqNullSafe(F.lag(values).over(in_arrival)), 0).otherwise(1))
    split = starts.withColumn("_run", F.sum("_starts").over(in_arrival)).groupBy(*RECEIPTS_FIELDS, "_run").agg(*run)

    columns = [*RECEIPTS_FIELDS, "copies", "_first"]
    versions = marked.filter("NOT _in_turns").select(*columns).unionByName(split.select(*columns))
    in_order = Window.partitionBy("_id").orderBy(F.col("modifyDate").asc_nulls_first(), "_first")
    return versions.select(
        "_id",
        F.row_number().over(in_order).alias("version"),
        F.col("modifyDate").alias("valid_from"),
        F.lead("modifyDate").over(in_order).alias("valid_to"),
        F.lead(F.lit(True)).over(in_order).isNull().alias("is_current"),
        "copies", "rewardsReceiptStatus", "purchasedItemCount", "totalSpent", "userId",
    )


def receipts_version_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the history of the receipts export and return it."""
    require_utc(spark)
    loaded = E.load_export(
        spark, E.receipt_docs(spark, base_dir), E.RECEIPTS_SOURCE, run_dir(spark, "receipts_version_load")
    )
    path = run_dir(spark, "receipts_version_history")
    receipts_version_history(loaded.table).write.parquet(path)
    return spark.read.parquet(path)
