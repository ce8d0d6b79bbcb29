"""What was true when: users at the time of a scan, receipts under review together, shopping sessions, points.

All jobs work on the current receipts (each id in its latest restatement) or on the star's
receipts, and keep a heavy account's rows spread over time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.functions.dates import require_utc
from receiptlens.operators.merge import latest_per_key
from receiptlens.operators.running import running_sums
from receiptlens.operators.temporal import join_version_in_force, overlapping_periods, sessions
from receiptlens.plans import exports as E
from receiptlens.plans.history import PLAIN_DECIMAL
from receiptlens.session import run_dir
from receiptlens.sources.tables import RECEIPTS, read_table

SESSION_GAP_HOURS = 12


def _receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The receipts export, parsed once into a written table."""
    require_utc(spark)
    return E.load_export(spark, E.receipt_docs(spark, base_dir), E.RECEIPTS_SOURCE, run_dir(spark, "timelines_receipts")).table


def user_state_at_scan(receipts: DataFrame, users: DataFrame) -> DataFrame:
    """Each current receipt with the version of its user in force when it was scanned.

    ``receipts`` and ``users`` are parsed exports. A version holds from its ``createdDate``
    until the user's next one, so later changes to a user leave past receipts as they were.
    """
    scans = E.receipts_latest(receipts).select("_id", "userId", "dateScanned")
    versions = users.select(
        F.col("_id").alias("userId"), "ingested_at", F.col("line_no").alias("user_line_no"),
        F.col("createdDate").alias("valid_from"), "role", "signUpSource", "state")
    return join_version_in_force(
        scans, versions, "userId", "dateScanned", "valid_from", ["ingested_at", "user_line_no"],
        ["user_line_no", "valid_from", "role", "signUpSource", "state"])


def user_state_at_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    receipts = _receipts(spark, base_dir)
    users = E.load_export(spark, E.user_docs(spark, base_dir), E.USERS_SOURCE, run_dir(spark, "timelines_users"))
    return user_state_at_scan(receipts, users.table)


def overlapping_receipt_reviews(receipts: DataFrame) -> DataFrame:
    """Pairs of one user's current receipts that were under review, from scan to finish, at the same time."""
    current = E.receipts_latest(receipts).select("userId", "_id", "dateScanned", "finishedDate")
    return overlapping_periods(current, "userId", "_id", "dateScanned", "finishedDate").withColumnsRenamed(
        {"first": "receipt_a", "second": "receipt_b"})


def overlapping_receipt_reviews_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return overlapping_receipt_reviews(_receipts(spark, base_dir))


def shopping_sessions(receipts: DataFrame, gap_hours: int = SESSION_GAP_HOURS) -> DataFrame:
    """Each user's scans grouped into sessions that last as long as scans come less than ``gap_hours`` apart."""
    return sessions(receipts, "user_id", "dateScanned", gap_hours * 3600, "receipt_id").withColumnRenamed("n", "receipts")


def shopping_sessions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    require_utc(spark)
    return shopping_sessions(read_table(spark, base_dir, RECEIPTS))


def user_points_statement(receipts: DataFrame) -> DataFrame:
    """Every award of points in order of time within its user, with the balance after it.

    An award is a current receipt with a user, an award date and points written as a plain
    decimal number; points are rounded half away from zero to two places.
    """
    current = latest_per_key(receipts, "_id", E.RECEIPTS_ORDER, ["userId", "pointsAwardedDate", "pointsEarned"])
    number = F.when(F.col("pointsEarned").rlike(PLAIN_DECIMAL), F.col("pointsEarned"))
    awards = current.select(
        "userId", "_id", F.col("pointsAwardedDate").alias("awarded_at"), number.try_cast("decimal(18,2)").alias("points"),
        F.date_trunc("month", "pointsAwardedDate").alias("month"),
    ).dropna()
    statement = running_sums(awards, ["userId"], "month", ["awarded_at", "_id"],
                             {"entry": F.lit(1).cast("long"), "balance": F.col("points")})
    return statement.select("userId", "entry", "_id", "awarded_at", "points", F.col("balance").cast("decimal(28,2)").alias("balance"))


def user_points_statement_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_points_statement(_receipts(spark, base_dir))
