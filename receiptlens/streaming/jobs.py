"""Structured Streaming jobs over the users and receipts exports.

Every job reads export files as a stream, commits its progress to a checkpoint
after each micro-batch and writes to an exactly-once sink: a file sink, or a
``foreachBatch`` sink that overwrites its own ``batch_id=N`` folder so a
replayed batch rewrites the same rows. Stopping a job at any point and starting
it again with the same checkpoint resumes after the last committed batch.

* ingest: parse each batch once, writing typed rows and quarantined lines in
  one pass (the batch form of ``load_export``);
* dedup: the first arrival per id, in a table of which each batch rewrites the buckets it touches;
* monthly scans and audit counts: streaming aggregates in complete mode, with
  exact distinct counts from streaming de-duplication (its state is the set of
  distinct keys, spread over tasks by key);
* upsert: each batch is merged into a current-state table by id, rewriting only the buckets it touches;
* watermarked brand counts: a streaming aggregate per (month, brand) that emits its
  total when the event-time watermark passes the end of the month and drops later rows.

The ``*_job`` functions take ``(spark, base_dir)``, stream the export stored in
that folder, run until everything available is consumed and return the result.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from receiptlens.functions.dates import DEFAULT_AS_OF, as_of_literal, month_start, require_utc
from receiptlens.functions.json import json_type, variant_string
from receiptlens.operators import quality as Q
from receiptlens.operators import relational as R
from receiptlens.operators.buckets import BucketedTable
from receiptlens.operators.merge import latest_per_key
from receiptlens.plans import exports as P
from receiptlens.session import run_dir
from receiptlens.sources import exports as X
from receiptlens.sources.tables import BRAND, RECEIPT_DOCS, USER_DOCS, read_table
from receiptlens.streaming.sources import export_stream, run_available, versioned_batches

AsOf = str | datetime | None

RECEIPTS_INGEST_COLUMNS = [
    "line_no", "ingested_at", "_id", "dateScanned", "modifyDate", "purchasedItemCount",
    "rewardsReceiptItemList", "rewardsReceiptStatus", "userId",
]
USERS_INGEST_COLUMNS = ["line_no", *X.USERS_FIELDS]
DEDUP_COLUMNS = ["_id", "line_no", "ingested_at", "dateScanned", "modifyDate", "rewardsReceiptStatus", "userId"]
LATE_AFTER_DAYS = 7
WATERMARK_DELAY = "34 days"

_BATCH = T.StructType([T.StructField("batch_id", T.LongType())])


def _typed_stream(stream: DataFrame, kind: str) -> DataFrame:
    """Parsable lines of an export stream as typed rows (with ``line_no`` and ``ingested_at``)."""
    rows = P.loaded_rows(stream, kind)
    fields, _ = P._KINDS[kind]
    return rows.filter(F.col("status") == "loaded").select("line_no", "ingested_at", *fields)


def _latest_batch(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of the newest ``batch_id`` folder of a complete-mode sink."""
    df = spark.read.schema(T.StructType(schema.fields + _BATCH.fields)).parquet(path)
    newest = df.select(F.max("batch_id")).scalar()
    return df.filter(F.col("batch_id") == newest).drop("batch_id")


# --- ingest -------------------------------------------------------------------------------------

def ingest_export(spark: SparkSession, stream: DataFrame, kind: str, root: str) -> P.LoadedExport:
    """Stream an export into a load table at ``root/table`` (typed rows and quarantine)."""
    table = f"{root}/table"

    def write(batch: DataFrame, batch_id: int) -> None:
        P.loaded_rows(batch, kind).write.mode("overwrite").partitionBy("status").parquet(f"{table}/batch_id={batch_id}")

    run_available(stream.writeStream.foreachBatch(write), f"{root}/checkpoint")
    return P.read_loaded(spark, table, kind, _BATCH)


def _export_folder_stream(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    # A pattern, as a stream reads a folder of part files and a single file alike through one.
    return export_stream(spark, f"{base_dir}/{table}[.]parquet")


def receipts_stream_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    require_utc(spark)
    root = run_dir(spark, "receipts_stream_ingest")
    loaded = ingest_export(spark, _export_folder_stream(spark, base_dir, RECEIPT_DOCS), P.RECEIPTS_SOURCE, root)
    return loaded.table.select(*RECEIPTS_INGEST_COLUMNS)


def users_stream_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    require_utc(spark)
    root = run_dir(spark, "users_stream_ingest")
    loaded = ingest_export(spark, _export_folder_stream(spark, base_dir, USER_DOCS), P.USERS_SOURCE, root)
    return loaded.table.select(*USERS_INGEST_COLUMNS)


# --- first arrival per id -----------------------------------------------------------------------

def _dedup_schema() -> T.StructType:
    types = {"line_no": T.LongType(), "ingested_at": T.TimestampType(), "dateScanned": T.TimestampType(),
             "modifyDate": T.TimestampType()}
    return T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in DEDUP_COLUMNS])


def first_arrivals(rows: DataFrame) -> DataFrame:
    """The earliest row of each non-null id: the least ``ingested_at``, then the least ``line_no``."""
    order = [(-F.unix_micros("ingested_at")).alias("_t"), (-F.col("line_no")).alias("_l")]
    return latest_per_key(rows.select(*DEDUP_COLUMNS, *order), "_id", ["_t", "_l"], DEDUP_COLUMNS)


def stream_first_arrivals(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Keep each non-null receipt id once, with its first arrival, as lines stream in.

    A later batch replaces a row only with an earlier arrival, so batches may come in any
    order; a replayed batch changes nothing.
    """
    table = BucketedTable(spark, f"{root}/table", ["_id"], _dedup_schema())

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{root}/arrivals/batch_id={batch_id}"
        first_arrivals(_typed_stream(batch, P.RECEIPTS_SOURCE)).write.mode("overwrite").parquet(path)
        arrivals = spark.read.schema(_dedup_schema()).parquet(path)
        table.update(batch_id + 1, arrivals, lambda old, new: first_arrivals(old.unionByName(new)))

    run_available(stream.writeStream.foreachBatch(write), f"{root}/checkpoint")
    return table.read()


def receipts_stream_dedup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    require_utc(spark)
    root = run_dir(spark, "receipts_stream_dedup")
    return stream_first_arrivals(spark, _export_folder_stream(spark, base_dir, RECEIPT_DOCS), root)


# --- monthly scan counts ------------------------------------------------------------------------

def stream_monthly_scans(spark: SparkSession, stream: DataFrame, root: str, late_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Receipt lines, distinct ids and late lines per scan month, kept up to date as lines arrive.

    Two streaming aggregates in complete mode: line and late counts per month,
    and distinct ids per month after streaming de-duplication of (month, id).
    Late arrivals count in their own month; nothing is dropped.
    """
    rows = _typed_stream(stream, P.RECEIPTS_SOURCE).filter(F.col("dateScanned").isNotNull()).select(
        month_start(F.col("dateScanned")).alias("month_start"), "_id", "dateScanned", "ingested_at"
    )
    late = (F.unix_micros("ingested_at") - F.unix_micros("dateScanned")) > F.lit(late_days * 86_400_000_000)
    lines = rows.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("receipt_lines"), F.count_if(late).alias("late_lines")
    )
    ids = (
        rows.filter(F.col("_id").isNotNull()).select("month_start", "_id")
        .dropDuplicates(["month_start", "_id"])
        .groupBy("month_start").agg(F.count(F.lit(1)).alias("distinct_ids"))
    )
    run_available(lines.writeStream.outputMode("complete").foreachBatch(versioned_batches(f"{root}/lines")),
                  f"{root}/checkpoint/lines")
    run_available(ids.writeStream.outputMode("complete").foreachBatch(versioned_batches(f"{root}/ids")),
                  f"{root}/checkpoint/ids")
    line_counts = _latest_batch(spark, f"{root}/lines", T.StructType([
        T.StructField("month_start", T.TimestampType()), T.StructField("receipt_lines", T.LongType()),
        T.StructField("late_lines", T.LongType())]))
    id_counts = _latest_batch(spark, f"{root}/ids", T.StructType([
        T.StructField("month_start", T.TimestampType()), T.StructField("distinct_ids", T.LongType())]))
    return line_counts.join(id_counts, "month_start", "left").select(
        "month_start", "receipt_lines", F.coalesce("distinct_ids", F.lit(0)).alias("distinct_ids"), "late_lines"
    )


def receipts_stream_monthly_scans_job(spark: SparkSession, base_dir: str) -> DataFrame:
    require_utc(spark)
    root = run_dir(spark, "receipts_stream_monthly_scans")
    result = stream_monthly_scans(spark, _export_folder_stream(spark, base_dir, RECEIPT_DOCS), root)
    result.write.parquet(f"{root}/result")
    return spark.read.parquet(f"{root}/result")


# --- receipts audit counts ----------------------------------------------------------------------

def stream_receipts_audit(spark: SparkSession, stream: DataFrame, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """The receipts audit metric rows, maintained while the export streams in.

    Per-row counts come from one global streaming aggregate; the duplicate-row
    and duplicate-key counts from streaming de-duplication of a row digest and
    of ``_id``, so they see copies that arrive in different batches.
    """
    t = as_of_literal(as_of)
    rows = P.loaded_rows(stream, P.RECEIPTS_SOURCE)
    ok = F.col("status") == "loaded"
    length = Q.item_list_length(F.col("rewardsReceiptItemList"))
    mismatch = ok & ~F.coalesce(length == F.col("purchasedItemCount"), F.lit(False))
    per_row = rows.agg(
        F.count_if(ok).alias("rows"),
        F.count_if(~ok).alias("malformed"),
        F.count_if(mismatch).alias("items"),
        *[F.count_if(ok & F.col(f).isNull()).alias(f"m_{f}") for f in X.RECEIPTS_FIELDS],
        *[F.count_if(F.coalesce(F.col(f) > t, F.lit(False))).alias(f"f_{f}") for f in X.RECEIPT_DATE_FIELDS],
    )
    typed = rows.filter(ok)
    digest = F.sha2(F.to_json(F.struct(*X.RECEIPTS_FIELDS), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}), 256)
    distinct_rows = typed.select(digest.alias("_row")).dropDuplicates(["_row"]).agg(F.count(F.lit(1)).alias("n"))
    distinct_ids = typed.select("_id").dropDuplicates(["_id"]).agg(F.count(F.lit(1)).alias("n"))
    for name, agg in (("rows", per_row), ("distinct_rows", distinct_rows), ("distinct_ids", distinct_ids)):
        run_available(agg.writeStream.outputMode("complete").foreachBatch(versioned_batches(f"{root}/{name}")),
                      f"{root}/checkpoint/{name}")
    counts = _latest_batch(spark, f"{root}/rows", per_row.schema)
    n_rows = _latest_batch(spark, f"{root}/distinct_rows", distinct_rows.schema).select(F.col("n").alias("dr"))
    n_ids = _latest_batch(spark, f"{root}/distinct_ids", distinct_ids.schema).select(F.col("n").alias("di"))
    both = counts.crossJoin(n_rows).crossJoin(n_ids)
    surplus_ids = F.col("rows") - F.coalesce(F.col("di"), F.lit(0))
    metrics = [
        P._metric("row_count", None, F.col("rows")),
        P._metric("column_count", None, F.lit(len(X.RECEIPTS_FIELDS))),
        P._metric("malformed_lines", None, F.col("malformed")),
        *[P._metric("missing", f, F.col(f"m_{f}")) for f in X.RECEIPTS_FIELDS],
        P._metric("duplicate_rows", None, F.col("rows") - F.coalesce(F.col("dr"), F.lit(0))),
        P._metric("duplicate_key_occurrences", None, surplus_ids),
        P._metric("duplicates_exist", None, F.when(surplus_ids > 0, 1).otherwise(0)),
        *[P._metric("future_dates", f, F.col(f"f_{f}")) for f in X.RECEIPT_DATE_FIELDS],
        P._metric("item_count_mismatches", None, F.col("items")),
    ]
    return P._metric_rows(both, metrics)


def receipts_stream_quality_counts_job(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    require_utc(spark)
    root = run_dir(spark, "receipts_stream_quality_counts")
    report = stream_receipts_audit(spark, _export_folder_stream(spark, base_dir, RECEIPT_DOCS), root, as_of)
    report.write.parquet(f"{root}/report")
    return spark.read.parquet(f"{root}/report")


# --- current state by id ------------------------------------------------------------------------

def stream_upsert(
    spark: SparkSession, stream: DataFrame, kind: str, root: str, order: list[str], columns: list[str]
) -> DataFrame:
    """Keep the winning row per ``_id`` (greatest ``order``) as lines stream in.

    Each batch is parsed once into ``root/loaded`` (typed rows and quarantined lines) and
    merged into the table ``root/current``, of which only the buckets with ids of the batch
    are written again. A repeated batch writes the same rows, so restarts neither lose nor
    repeat any.
    """
    types = {f.name: f for f in P.loaded_schema(kind).fields}
    current = BucketedTable(spark, f"{root}/current", ["_id"], T.StructType([types[c] for c in columns]))

    def merge(batch: DataFrame, batch_id: int) -> None:
        loaded = P.load_export(batch.sparkSession, batch, kind, f"{root}/loaded/batch_id={batch_id}", "overwrite")
        changes = loaded.table.select(*columns).filter(F.col("_id").isNotNull())
        current.update(batch_id + 1, changes, lambda old, new: latest_per_key(old.unionByName(new), "_id", order, columns))

    run_available(stream.writeStream.foreachBatch(merge), f"{root}/checkpoint")
    return current.read()


def receipts_stream_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    require_utc(spark)
    root = run_dir(spark, "receipts_stream_upsert")
    return stream_upsert(spark, _export_folder_stream(spark, base_dir, RECEIPT_DOCS), P.RECEIPTS_SOURCE, root,
                         P.RECEIPTS_ORDER, P.RECEIPTS_STATE_COLUMNS)


def users_stream_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    require_utc(spark)
    root = run_dir(spark, "users_stream_upsert")
    return stream_upsert(spark, _export_folder_stream(spark, base_dir, USER_DOCS), P.USERS_SOURCE, root,
                         P.USERS_ORDER, P.USERS_STATE_COLUMNS)


# --- watermarked monthly brand counts -----------------------------------------------------------

MONTH_COUNT_SCHEMA = T.StructType([
    T.StructField("month_start", T.TimestampType()),
    T.StructField("BrandName", T.StringType()),
    T.StructField("lines", T.LongType()),
])


def stream_brand_counts_watermarked(
    spark: SparkSession, stream: DataFrame, brand: DataFrame, root: str, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Item lines per (scan month, brand), emitted once the watermark closes the month.

    Item lists of the receipts export are flattened, joined to the static brand
    table (left join; unknown barcodes count under a NULL brand) and counted. Event
    time is the end of a line's scan month: with a ``delay`` of 34 days a month
    closes when a scan from two months later has arrived. Late lines count up to
    the next batch, which emits the month; later lines for a closed month are dropped. Receipts scanned after their own
    ingestion have an impossible date: they would close months too early, so they
    are left out here and listed by the audit's future-date checks.
    """
    receipts = _typed_stream(stream, P.RECEIPTS_SOURCE).filter(F.col("dateScanned") <= F.col("ingested_at"))
    exploded = receipts.filter(F.json_array_length("rewardsReceiptItemList") > 0).select(
        "dateScanned",
        F.explode(F.from_json("rewardsReceiptItemList", T.ArrayType(T.VariantType()))).alias("_item"),
    ).select(
        "dateScanned",
        F.when(
            json_type(F.col("_item")) == "object",
            variant_string(F.try_variant_get(F.col("_item"), "$.barcode", "variant")),
        ).alias("barcode"),
    )
    named = exploded.join(R.brand_names(brand), "barcode", "left")
    month_end = F.timestamp_add("MONTH", F.lit(1), month_start(F.col("dateScanned")))
    counts = (
        named.select(month_end.alias("month_end"), "BrandName").withWatermark("month_end", delay)
        .groupBy("month_end", "BrandName").agg(F.count(F.lit(1)).alias("lines"))
        .select(F.timestamp_add("MONTH", F.lit(-1), F.col("month_end")).alias("month_start"), "BrandName", "lines")
    )
    run_available(counts.writeStream.format("parquet").outputMode("append").option("path", f"{root}/table"),
                  f"{root}/checkpoint")
    return spark.read.schema(MONTH_COUNT_SCHEMA).parquet(f"{root}/table")


def stream_brand_counts_watermarked_job(spark: SparkSession, base_dir: str) -> DataFrame:
    require_utc(spark)
    root = run_dir(spark, "stream_brand_counts_watermarked")
    return stream_brand_counts_watermarked(
        spark, _export_folder_stream(spark, base_dir, RECEIPT_DOCS), read_table(spark, base_dir, BRAND), root
    )
