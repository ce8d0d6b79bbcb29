"""Streams that follow changes end with what plain Python finds over all lines, after every batch."""

from __future__ import annotations

import json
import os
import random
import shutil
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from receiptlens.operators.buckets import BucketedTable
from receiptlens.plans.timelines import shopping_sessions
from receiptlens.sources import exports as X
from receiptlens.streaming import changes as C
from receiptlens.streaming.sources import export_stream

START = datetime(2021, 1, 1)
BRANDS = [("a", "A"), ("b", "B"), ("b", "B again"), ("c", None)]


def _land(spark, folder, tmp_path, number, rows, schema):
    """Write ``rows`` as one more file of the folder that a stream reads."""
    folder.mkdir(exist_ok=True)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / f"made-{number}"))
    target = folder / f"export-{number}.parquet"
    shutil.copy(next((tmp_path / f"made-{number}").glob("part-*.parquet")), target)
    os.utime(target, (1_600_000_000 + number * 60, 1_600_000_000 + number * 60))


def _made_up_lines(seed, count):
    """Made-up export lines of a few receipts that are restated, re-sent and settled over two months."""
    draw, lines = random.Random(seed), []
    for n in range(count):
        arrived = START + timedelta(hours=4 * n)
        number = draw.randrange(40)
        day = lambda d: {"$date": int((START + timedelta(days=d)).replace(tzinfo=UTC).timestamp() * 1000)}
        doc = {"_id": {"$oid": f"r{number}"}, "userId": f"u{number % 3}", "rewardsReceiptStatus": draw.choice(["FINISHED", "SUBMITTED", "FLAGGED", "PENDING"])}
        if draw.random() < 0.9:
            doc |= {"dateScanned": day(number * 2), "modifyDate": day(draw.randrange(60))}
        doc["rewardsReceiptItemList"] = [{"barcode": draw.choice(["a", "b", "c", "x"]), "finalPrice": draw.choice(["1.50", "2", "free"])} for _ in range(draw.randrange(3))]
        lines.append((n, arrived, "{broken" if n % 17 == 0 else json.dumps(doc)))
    return lines + [(count, arrived + timedelta(hours=1), lines[-2][2])]


def _winners(lines):
    best = {}
    for n, arrived, text in lines:
        if text != "{broken":
            doc = json.loads(text)
            order = (doc.get("modifyDate", {"$date": -1})["$date"], arrived, n)
            if doc["_id"]["$oid"] not in best or order > best[doc["_id"]["$oid"]][0]:
                best[doc["_id"]["$oid"]] = (order, doc)
    return [doc for _, doc in best.values()]


def _recount(lines):
    counts = defaultdict(lambda: [0, Decimal(0)])
    for doc in _winners(lines):
        if "dateScanned" in doc:
            month = datetime.fromtimestamp(doc["dateScanned"]["$date"] / 1000, UTC).replace(day=1, tzinfo=None)
            for item in doc["rewardsReceiptItemList"]:
                for name in [n for b, n in BRANDS if b == item["barcode"]] or [None]:
                    counts[month, name][0] += 1
                    counts[month, name][1] += 0 if item["finalPrice"] == "free" else Decimal(item["finalPrice"])
    return sorted(((*k, *v) for k, v in counts.items()), key=str)


def test_brand_counts_follow_restatements(spark, tmp_path):
    lines, landing = _made_up_lines(1, 240), tmp_path / "landing"
    brand = spark.createDataFrame(BRANDS, "barcode string, name string")
    for number, (start, stop) in enumerate([(0, 100), (100, 190), (190, 241)]):  # a restart before each batch
        _land(spark, landing, tmp_path, number, lines[start:stop], X.DOC_SCHEMA)
        got = C.stream_brand_counts(spark, export_stream(spark, str(landing)), brand, str(tmp_path / "out"))
        rows = sorted(((r.month_start, r.BrandName, r.item_lines, r.spend) for r in got.collect()), key=str)
        assert [(*r[:3], float(r[3])) for r in rows] == [(*r[:3], float(r[3])) for r in _recount(lines[:stop])]


def _stuck(lines, days=14):
    seen = defaultdict(list)
    for n, arrived, text in lines:
        if text != "{broken":
            doc = json.loads(text)
            seen[doc["_id"]["$oid"]].append((arrived, n, doc["rewardsReceiptStatus"], doc["userId"]))
    out = []
    for name, rows in seen.items():
        due = rows[0][0] + timedelta(days=days)
        in_time = [r for r in rows if r[0] <= due]
        if lines[-1][1] > due and not any(r[2] in ("FINISHED", "REJECTED") for r in in_time):
            out.append((name, rows[0][0], due, *max(in_time)[2:]))
    return sorted(out)


def test_stuck_receipts_are_reported_once(spark, tmp_path):
    lines, landing = _made_up_lines(2, 240), tmp_path / "landing"
    for number, (start, stop) in enumerate([(0, 60), (60, 150), (150, 241)]):
        _land(spark, landing, tmp_path, number, lines[start:stop], X.DOC_SCHEMA)
        got = C.stream_stuck_receipts(spark, export_stream(spark, str(landing)), str(tmp_path / "out"))
        assert sorted(map(tuple, got.collect())) == _stuck(lines[:stop])
    assert len(_stuck(lines)) > 3


def test_sessions_are_joined_by_late_scans(spark, tmp_path):
    draw, landing = random.Random(3), tmp_path / "landing"
    rows = [(draw.choice(["u", "v", None]), START + timedelta(hours=draw.randrange(600)), draw.randrange(50)) for _ in range(150)]
    for number in range(3):
        _land(spark, landing, tmp_path, number, rows[number::3], C.SCANS)
    stream = spark.readStream.schema(C.SCANS).option("maxFilesPerTrigger", 1).parquet(str(landing))
    got = C.stream_shopping_sessions(spark, stream, str(tmp_path / "out"))
    want = shopping_sessions(spark.createDataFrame(rows, C.SCANS))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_a_batch_rewrites_only_its_buckets(spark, tmp_path):
    schema = "k long, v string"
    table = BucketedTable(spark, str(tmp_path / "table"), ["k"], spark.createDataFrame([], schema).schema, buckets=8)
    merge = lambda old, new: old.join(new, "k", "left_anti").unionByName(new)
    table.update(1, spark.createDataFrame([(i, "old") for i in range(100)], schema), merge)
    change = spark.createDataFrame([(7, "new")], schema)
    for _ in range(2):  # a replayed batch gives the same rows
        assert len(table.update(2, change, merge)) == 1
        assert len(list((tmp_path / "table" / "version=2").glob("_bucket=*"))) == 1
        assert {r.k: r.v for r in table.read().collect()} == {i: "new" if i == 7 else "old" for i in range(100)}
