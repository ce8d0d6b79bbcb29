"""Streaming jobs: stopped part way and restarted, they end with the batch answers."""

from __future__ import annotations

import json
import os
import shutil
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from receiptlens.plans import exports as P
from receiptlens.sources import exports as X
from receiptlens.streaming import jobs as J
from receiptlens.streaming.sources import export_stream


@pytest.fixture(scope="module")
def landing_files(spark, sf001, tmp_path_factory):
    """The receipts export of sf0.01 split into eight files in arrival order."""
    out = tmp_path_factory.mktemp("split")
    docs = X.read_export(spark, f"{sf001}/receipt_docs.parquet")
    docs.repartitionByRange(8, "line_no").sortWithinPartitions("line_no").write.parquet(str(out / "all"))
    return sorted((out / "all").glob("part-*.parquet"))


def _land(files, folder: Path, start: int, stop: int):
    folder.mkdir(parents=True, exist_ok=True)
    for i, f in enumerate(files[start:stop], start=start):
        target = folder / f"export-{i:03d}.parquet"
        shutil.copy(f, target)
        os.utime(target, (1_600_000_000 + i * 60, 1_600_000_000 + i * 60))


def _run_twice(spark, files, tmp_path, fn):
    """Land the first three files, run, land the rest, run again on the same checkpoint."""
    landing = tmp_path / "landing"
    root = str(tmp_path / "out")
    _land(files, landing, 0, 3)
    fn(export_stream(spark, str(landing), max_files_per_trigger=1), root)
    _land(files, landing, 3, len(files))
    return fn(export_stream(spark, str(landing), max_files_per_trigger=1), root)


def _set(df):
    return {tuple(r) for r in df.collect()}


def test_ingest_restart(spark, sf001, landing_files, tmp_path):
    loaded = _run_twice(spark, landing_files, tmp_path, lambda s, r: J.ingest_export(spark, s, P.RECEIPTS_SOURCE, r))
    batch = P.receipts_table(spark, sf001)
    assert loaded.table.count() == batch.count()
    assert _set(loaded.table) == _set(batch)
    bad = X.malformed_lines(X.read_export(spark, f"{sf001}/receipt_docs.parquet"), X.RECEIPTS_FIELDS)
    assert _set(loaded.quarantine.select("line_no", "doc")) == _set(bad)


def test_dedup_restart(spark, sf001, landing_files, tmp_path):
    got = _run_twice(spark, landing_files, tmp_path, lambda s, r: J.stream_first_arrivals(spark, s, r))
    table = P.receipts_table(spark, sf001).filter(F.col("_id").isNotNull())
    want = J.first_arrivals(table)
    assert got.count() == want.count() == table.select("_id").distinct().count()
    assert _set(got) == _set(want)


def test_monthly_scans_restart(spark, sf001, landing_files, tmp_path):
    got = _run_twice(spark, landing_files, tmp_path, lambda s, r: J.stream_monthly_scans(spark, s, r))
    t = P.receipts_table(spark, sf001).filter(F.col("dateScanned").isNotNull())
    late = (F.unix_micros("ingested_at") - F.unix_micros("dateScanned")) > F.lit(7 * 86_400_000_000)
    want = t.groupBy(F.date_trunc("month", "dateScanned").alias("month_start")).agg(
        F.count(F.lit(1)), F.count_distinct("_id"), F.count_if(late))
    assert _set(got) == _set(want)


def test_quality_counts_restart(spark, sf001, landing_files, tmp_path):
    got = _run_twice(spark, landing_files, tmp_path, lambda s, r: J.stream_receipts_audit(spark, s, r))
    docs = X.read_export(spark, f"{sf001}/receipt_docs.parquet")
    table = P.receipts_table(spark, sf001)
    quarantine = docs.join(table.select("line_no"), "line_no", "left_anti")
    assert _set(got) == _set(P.receipts_report(table, quarantine))


def test_upsert_restart(spark, sf001, landing_files, tmp_path):
    got = _run_twice(
        spark, landing_files, tmp_path,
        lambda s, r: J.stream_upsert(spark, s, P.RECEIPTS_SOURCE, r, P.RECEIPTS_ORDER, P.RECEIPTS_STATE_COLUMNS),
    )
    assert _set(got) == _set(P.receipts_latest(P.receipts_table(spark, sf001)))


def _receipt(line_no: int, scanned: str, ingested: str, barcodes: list[str]) -> tuple:
    """A made-up export line with one item per barcode."""
    millis = int(datetime.fromisoformat(scanned).replace(tzinfo=UTC).timestamp() * 1000)
    items = [{"barcode": b} for b in barcodes]
    doc = {"_id": {"$oid": f"r{line_no}"}, "dateScanned": {"$date": millis}, "rewardsReceiptItemList": items}
    return line_no, datetime.fromisoformat(ingested), json.dumps(doc)


def test_watermarked_brand_counts_close_months(spark, tmp_path):
    batches = [
        [_receipt(1, "2021-01-05", "2021-01-06", ["a", "a", "x"]), _receipt(2, "2026-01-01", "2021-01-07", ["a"])],
        [_receipt(3, "2021-02-03", "2021-02-04", ["b"])],
        [_receipt(4, "2021-01-31", "2021-02-20", ["a"])],  # late, January still open
        [_receipt(5, "2021-03-02", "2021-03-03", ["b"])],  # closes January
        [_receipt(6, "2021-04-02", "2021-04-03", ["b"])],  # closes February
        [_receipt(7, "2021-01-30", "2021-04-04", ["a"])],  # after closing
    ]
    landing = tmp_path / "landing"
    landing.mkdir()
    brand = spark.createDataFrame([("a", "A"), ("b", "B")], "barcode string, name string")
    for i, rows in enumerate(batches):
        made = tmp_path / f"made-{i}"
        spark.createDataFrame(rows, X.DOC_SCHEMA).coalesce(1).write.parquet(str(made))
        shutil.copy(next(made.glob("part-*.parquet")), landing / f"export-{i}.parquet")
        os.utime(landing / f"export-{i}.parquet", (1_600_000_000 + i * 60, 1_600_000_000 + i * 60))
    stream = export_stream(spark, str(landing), max_files_per_trigger=1)
    got = J.stream_brand_counts_watermarked(spark, stream, brand, str(tmp_path / "out")).collect()
    assert sorted((r.month_start.month, r.BrandName or "", r.lines) for r in got) == [(1, "", 1), (1, "A", 3), (2, "B", 1)]


@pytest.mark.parametrize("job", [
    J.receipts_stream_ingest_job, J.users_stream_ingest_job, J.receipts_stream_dedup_job, J.receipts_stream_monthly_scans_job,
    J.receipts_stream_quality_counts_job, J.receipts_stream_upsert_job, J.users_stream_upsert_job,
    J.stream_brand_counts_watermarked_job,
])
def test_same_rows_from_one_file_and_from_a_folder(spark, data_dir, tmp_path, job):
    source = f"{data_dir}/sf0.001"
    for name in ("receipt_docs", "user_docs"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    spark.read.parquet(f"{source}/brand.parquet").write.parquet(f"{tmp_path}/brand.parquet")
    got, want = job(spark, str(tmp_path)).collect(), job(spark, source).collect()
    assert want
    assert sorted(map(str, got)) == sorted(map(str, want))
