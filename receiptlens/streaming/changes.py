"""Streams whose results follow every change: brand counts, receipts stuck in review, shopping sessions.

Each keeps its state in bucketed tables (``receiptlens.operators.buckets``). A batch reads
and writes only the buckets its keys fall into, and a replayed batch starts again from the
state before it, so stops and restarts neither lose nor repeat anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from receiptlens.functions.dates import month_start, require_utc
from receiptlens.operators import relational as R
from receiptlens.operators.buckets import BucketedTable
from receiptlens.operators.merge import latest_per_key
from receiptlens.plans import exports as P
from receiptlens.plans.history import item_lines
from receiptlens.plans.timelines import shopping_sessions
from receiptlens.session import run_dir
from receiptlens.sources.tables import BRAND, RECEIPT_DOCS, RECEIPTS, read_table
from receiptlens.streaming.sources import export_stream, run_available

REVIEW_DAYS = 14
SETTLED = ("FINISHED", "REJECTED")

CURRENT = T.StructType([
    T.StructField("_id", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()), T.StructField("modifyDate", T.TimestampType()),
    T.StructField("dateScanned", T.TimestampType()), T.StructField("rewardsReceiptItemList", T.StringType()),
])
COUNTS = T.StructType([
    T.StructField("month_start", T.TimestampType()), T.StructField("BrandName", T.StringType()),
    T.StructField("item_lines", T.LongType()), T.StructField("spend", T.DecimalType(28, 2)),
])
EVENTS = T.StructType([
    T.StructField("_id", T.StringType()), T.StructField("ingested_at", T.TimestampType()), T.StructField("line_no", T.LongType()),
    T.StructField("rewardsReceiptStatus", T.StringType()), T.StructField("userId", T.StringType()),
])
REPORTED = T.StructType([
    T.StructField("_id", T.StringType()), T.StructField("first_seen", T.TimestampType()), T.StructField("due_at", T.TimestampType()),
    T.StructField("rewardsReceiptStatus", T.StringType()), T.StructField("userId", T.StringType()),
])
SCANS = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("dateScanned", T.TimestampType()), T.StructField("receipt_id", T.LongType()),
])
SESSIONS = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()), T.StructField("receipts", T.LongType()),
])


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# --- brand counts ------------------------------------------------------------------------------

def brand_counts(receipts: DataFrame, brand: DataFrame, sign: int = 1) -> DataFrame:
    """Item lines and spend per scan month and brand of current receipts, times ``sign``.

    Lines are added up per barcode before the brand join; repeated brand rows multiply.
    """
    months = receipts.filter(F.col("dateScanned").isNotNull()).select(
        F.col("_id").alias("receipt_id"), month_start(F.col("dateScanned")).alias("month_start"))
    lines = item_lines(receipts).join(months, "receipt_id").groupBy("month_start", "barcode").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("transaction_amount", F.lit(0))).alias("amount"))
    return _counts(lines.join(R.brand_names(brand), "barcode", "left").select(
        "month_start", "BrandName", (F.col("n") * sign).alias("item_lines"), (F.col("amount") * sign).alias("spend")))


def _counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("month_start", "BrandName").agg(
        F.sum("item_lines").alias("item_lines"), F.sum("spend").cast("decimal(28,2)").alias("spend"))


def stream_brand_counts(spark: SparkSession, stream: DataFrame, brand: DataFrame, root: str) -> DataFrame:
    """Monthly brand counts of the current receipts, right after every batch of the export.

    Where a batch changes which restatement of a receipt is current, the old one's lines are
    taken back and the new one's added. Copies and older restatements change nothing.
    """
    current = BucketedTable(spark, f"{root}/current", ["_id"], CURRENT)
    counts = BucketedTable(spark, f"{root}/counts", ["month_start", "BrandName"], COUNTS)

    def latest(rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, "_id", P.RECEIPTS_ORDER, CURRENT.names)

    def follow(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        loaded = P.load_export(spark, batch, P.RECEIPTS_SOURCE, f"{root}/loaded/batch_id={batch_id}", "overwrite").table
        arrived = _written(latest(loaded), f"{root}/arrived/batch_id={batch_id}")
        only = current.update(version, arrived, lambda old, new: latest(old.unionByName(new)))
        row = ["_id", "line_no"]
        before, after = (current.read(only, v).join(arrived.select("_id"), "_id", "left_semi") for v in (version, version + 1))
        taken_back = before.join(after.select(*row), row, "left_anti")
        added = after.join(before.select(*row), row, "left_anti")
        moved = brand_counts(taken_back, brand, -1).unionByName(brand_counts(added, brand))
        counts.update(version, _written(_counts(moved), f"{root}/moved/batch_id={batch_id}"), lambda old, new: _counts(old.unionByName(new)).filter("item_lines != 0"))

    run_available(stream.writeStream.foreachBatch(follow), f"{root}/checkpoint")
    return counts.read()


def brand_counts_from_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    require_utc(spark)
    stream = export_stream(spark, f"{base_dir}/{RECEIPT_DOCS}[.]parquet")
    return stream_brand_counts(spark, stream, read_table(spark, base_dir, BRAND), run_dir(spark, "brand_counts_from_changes"))


# --- receipts stuck in review --------------------------------------------------------------------

def stream_stuck_receipts(spark: SparkSession, stream: DataFrame, root: str, days: int = REVIEW_DAYS) -> DataFrame:
    """Receipts neither finished nor rejected ``days`` after their first line arrived, each reported once.

    Time is the arrival of lines, which must not fall from one batch to the next. A receipt
    is decided when a line arrives after its due time: it is reported unless it had been
    settled by then. Only ids that are not decided yet are read in every batch; the others
    are kept in buckets, to tell their later restatements from new receipts.
    """
    decided = BucketedTable(spark, f"{root}/decided", ["_id"], T.StructType([EVENTS["_id"]]))
    clock = T.StructType([T.StructField("latest", T.TimestampType()), T.StructField("batch_id", T.LongType())])

    def report(batch: DataFrame, batch_id: int) -> None:
        rows = _written(P.loaded_rows(batch, P.RECEIPTS_SOURCE).select(*EVENTS.names), f"{root}/arrived/batch_id={batch_id}")
        rows.select(F.max("ingested_at").alias("latest")).write.mode("overwrite").parquet(f"{root}/clock/batch_id={batch_id}")
        now = spark.read.schema(clock).parquet(f"{root}/clock").filter(F.col("batch_id") <= batch_id).select(F.max("latest")).scalar()
        new = rows.filter(F.col("_id").isNotNull())
        new = new.join(decided.read(decided.touched(new), batch_id + 1), "_id", "left_anti")
        if batch_id:
            new = new.unionByName(spark.read.schema(EVENTS).parquet(f"{root}/open/batch_id={batch_id - 1}"))
        first = new.groupBy("_id").agg(F.min("ingested_at").alias("first_seen")).withColumn(
            "due_at", F.timestamp_add("HOUR", F.lit(24 * days), F.col("first_seen")))
        seen = _written(new.join(first, "_id").withColumn("is_due", F.col("due_at") < now), f"{root}/seen/batch_id={batch_id}")
        seen.filter("NOT is_due").select(*EVENTS.names).write.mode("overwrite").parquet(f"{root}/open/batch_id={batch_id}")
        in_time = seen.filter("is_due AND ingested_at <= due_at")
        last = F.max_by(F.struct("rewardsReceiptStatus", "userId"), F.struct("ingested_at", "line_no"))
        settled = F.coalesce(F.max(F.col("rewardsReceiptStatus").isin(*SETTLED)), F.lit(False))
        due = in_time.groupBy("_id", "first_seen", "due_at").agg(last.alias("last"), settled.alias("settled"))
        due.filter("NOT settled").select("_id", "first_seen", "due_at", "last.*").write.mode("overwrite").parquet(
            f"{root}/reported/batch_id={batch_id}")
        decided.update(batch_id + 1, seen.filter("is_due").select("_id").distinct(), lambda old, more: old.unionByName(more).distinct())

    run_available(stream.writeStream.foreachBatch(report), f"{root}/checkpoint")
    return spark.read.schema(REPORTED).parquet(f"{root}/reported").select(*REPORTED.names)


def receipts_stuck_in_review_job(spark: SparkSession, base_dir: str) -> DataFrame:
    require_utc(spark)
    return stream_stuck_receipts(
        spark, export_stream(spark, f"{base_dir}/{RECEIPT_DOCS}[.]parquet"), run_dir(spark, "receipts_stuck_in_review"))


# --- shopping sessions ---------------------------------------------------------------------------

def stream_shopping_sessions(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """The sessions of ``shopping_sessions`` over all scans read so far, in batches of any size and order.

    Sessions are made again for the users in the buckets that a batch touches, so a late scan
    can join two sessions into one.
    """
    scans = BucketedTable(spark, f"{root}/scans", ["user_id"], SCANS)
    sessions = BucketedTable(spark, f"{root}/sessions", ["user_id"], SESSIONS)

    def follow(batch: DataFrame, batch_id: int) -> None:
        new = batch.select(*SCANS.names).filter(F.col("user_id").isNotNull() & F.col("dateScanned").isNotNull()).distinct()
        new = _written(new, f"{root}/arrived/batch_id={batch_id}")
        only = scans.update(batch_id + 1, new, lambda old, more: old.unionByName(more).distinct())
        sessions.update(batch_id + 1, new.select("user_id"), lambda _, __: shopping_sessions(scans.read(only, batch_id + 2)))

    run_available(stream.writeStream.foreachBatch(follow), f"{root}/checkpoint")
    return sessions.read()


def shopping_sessions_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    require_utc(spark)
    schema = read_table(spark, base_dir, RECEIPTS).schema
    stream = spark.readStream.schema(schema).parquet(f"{base_dir}/{RECEIPTS}[.]parquet")
    return stream_shopping_sessions(spark, stream, run_dir(spark, "shopping_sessions_stream"))
