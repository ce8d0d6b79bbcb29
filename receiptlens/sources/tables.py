"""Relational tables of the receipts star schema.

``users --user_id--< rewards_receipts --receipt_id--< rewards_items_receipt >--barcode-- brand``

Tables are read lazily from Parquet; callers select the columns they need so the
scan prunes the rest and receives pushed filters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RECEIPTS = "rewards_receipts"
ITEMS = "rewards_items_receipt"
BRAND = "brand"
USERS = "reward_users"
USER_DOCS = "user_docs"
RECEIPT_DOCS = "receipt_docs"


def table_path(base_dir: str, name: str) -> str:
    """Location of a table stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(base_dir, name))


def scan_table(spark: SparkSession, name_or_path: str) -> DataFrame:
    """Read a catalog table by name, or a Parquet file or folder by path."""
    if "/" in name_or_path or name_or_path.endswith(".parquet"):
        return spark.read.parquet(name_or_path)
    return spark.table(name_or_path)


@dataclass(frozen=True)
class Star:
    """The four relational tables the brand analytics run on."""

    receipts: DataFrame
    items: DataFrame
    brand: DataFrame
    users: DataFrame


def load_star(spark: SparkSession, base_dir: str) -> Star:
    """Lazily open the receipts star stored under ``base_dir``."""
    return Star(
        receipts=read_table(spark, base_dir, RECEIPTS),
        items=read_table(spark, base_dir, ITEMS),
        brand=read_table(spark, base_dir, BRAND),
        users=read_table(spark, base_dir, USERS),
    )
