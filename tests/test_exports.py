"""The export parser against a plain-Python reading of the same rules, plus edge cases."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from receiptlens.sources import exports as X
from tests import json_reference as ref

DOC_SCHEMA = "line_no bigint, ingested_at timestamp, doc string"


def _docs(spark, lines):
    rows = [(i + 1, None, d) for i, d in enumerate(lines)]
    return spark.createDataFrame(rows, DOC_SCHEMA)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[0])


# Made-up malformed and well-formed documents for the test.
MALFORMED = [
    "", "   ", "[1,2]", '"text"', "null", "42",
    '{"a":1', '{"a":1} trailing', '{"a":1}}', "{'a':1}", '{a:1}', '{"a":NaN}', '{"a":01}', '{"a":1,}',
    '{"a":1}\n{"b":2}', '{"a":1},"~end":0,"x":{',
]
WELL_FORMED = ['{"a":1}', '  {"a":1}  ', "{}", '{"a":{"b":[1,{"c":null}]}}', '{"a":"\\u00e9"}']


def test_malformed_lines_are_exactly_the_non_objects(spark):
    docs = _docs(spark, MALFORMED + WELL_FORMED)
    bad = {r.line_no for r in X.malformed_lines(docs, X.USERS_FIELDS).collect()}
    expected = {i + 1 for i, d in enumerate(MALFORMED + WELL_FORMED) if ref.parse_object(d) is None}
    assert bad == expected
    assert len(bad) >= len(MALFORMED) - 1


def test_quarantine_and_load_partition_each_export(spark, sf001):
    for table, fields, load in (
        ("user_docs", X.USERS_FIELDS, X.users_export_load),
        ("receipt_docs", X.RECEIPTS_FIELDS, X.receipts_export_load),
    ):
        docs = X.read_export(spark, f"{sf001}/{table}.parquet")
        bad = {r.line_no for r in X.malformed_lines(docs, fields).collect()}
        good = {r.line_no for r in load(docs).select("line_no").collect()}
        assert not bad & good
        assert len(bad) + len(good) == docs.count()


def _reference_rows(path, row_fn):
    table = pq.read_table(path, columns=["line_no", "doc"]).to_pylist()
    out = [row_fn(r["line_no"], r["doc"]) for r in table]
    return sorted((r for r in out if r is not None), key=lambda r: r[0])


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_users_load_matches_reference(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = _rows(X.users_export_load(X.read_export(spark, f"{base}/user_docs.parquet")))
    want = _reference_rows(f"{base}/user_docs.parquet", ref.user_row)
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_receipts_load_matches_reference(spark, request, folder):
    base = request.getfixturevalue(folder)
    loaded = X.receipts_export_load(X.read_export(spark, f"{base}/receipt_docs.parquet")).drop("ingested_at")
    got = _rows(loaded)
    want = _reference_rows(f"{base}/receipt_docs.parquet", ref.receipt_row)
    assert got == want


def test_user_field_shapes(spark):
    # Made-up user documents covering wrapped, bare and odd values.
    lines = [
        {"_id": {"$oid": "u1"}, "createdDate": {"$date": 1609459200000}, "lastLogin": {"$date": 1612137600000}, "role": "consumer"},
        {"_id": "u1", "createdDate": 1609459200000, "lastLogin": 1612137600000, "role": "Consumer"},
        {"_id": {"x": 1}, "createdDate": {"$date": 99999999999999}, "role": 5, "active": "true", "profile": {"b": 1, "a": [1, 2]}},
        {"_id": 7, "createdDate": "1609459200000", "active": False, "profile": "text"},
    ]
    docs = _docs(spark, [json.dumps(x) for x in lines])
    rows = _rows(X.users_export_load(docs))
    assert [r[1] for r in rows] == ["u1", "u1", '{"x":1}', "7"]
    assert rows[1][4] is None and rows[0][4] is not None
    assert rows[2][3] is None and rows[3][3] is None
    assert rows[2][5] is None and rows[2][2] is None and rows[3][2] is False
    assert rows[2][8] == '{"b":1,"a":[1,2]}' and rows[3][8] is None


def test_item_list_is_compact_text_in_source_order(spark):
    # Made-up receipt documents: same list with different spacing, then another key order.
    lines = [
        '{"_id":"r1","rewardsReceiptItemList":[ {"barcode": "b1", "qty": 1}, {"barcode": "b2"} ],"purchasedItemCount":2}',
        '{"_id":"r2","rewardsReceiptItemList":[{"qty":1,"barcode":"b1"}],"purchasedItemCount":2.0}',
        '{"_id":"r3","rewardsReceiptItemList":{"barcode":"b1"},"dateScanned":1612137600000}',
        '{"_id":"r4","rewardsReceiptItemList":"x","dateScanned":{"$date":1612137600000}}',
    ]
    rows = X.receipts_export_load(_docs(spark, lines)).orderBy("line_no").collect()
    assert rows[0].rewardsReceiptItemList == '[{"barcode":"b1","qty":1},{"barcode":"b2"}]'
    assert rows[1].rewardsReceiptItemList == '[{"qty":1,"barcode":"b1"}]'
    assert rows[1].purchasedItemCount == 2.0
    assert rows[2].rewardsReceiptItemList == '{"barcode":"b1"}' and rows[2].dateScanned is None
    assert rows[3].rewardsReceiptItemList == '"x"' and rows[3].dateScanned is not None


def test_scan_jsonl_reads_text_lines(spark, tmp_path):
    path = tmp_path / "export.json"
    path.write_text('{"_id":"a"}\nnot json\n{"_id":"b"}\n')
    docs = X.scan_jsonl(spark, str(path))
    assert docs.count() == 3
    assert X.malformed_lines(docs, X.USERS_FIELDS).count() == 1
    assert sorted(r._id for r in X.users_export_load(docs).collect()) == ["a", "b"]
    assert docs.select(F.col("ingested_at").isNotNull().alias("t")).first().t


def test_normalize_spark_read_json(spark, tmp_path):
    from receiptlens.operators import normalize as N

    # Made-up JSON Lines: wrapped and bare shapes mixed across lines.
    path = tmp_path / "users.json"
    path.write_text(
        '{"_id":{"$oid":"u1"},"createdDate":{"$date":1609459200000},"lastLogin":{"$date":1612137600000}}\n'
        '{"_id":"u2","createdDate":1609459200000,"lastLogin":1612137600000}\n'
    )
    df = spark.read.json(str(path))
    rows = N.normalize_users(df).orderBy("_id").collect()
    assert [r._id for r in rows] == ["u1", "u2"]
    assert rows[0].createdDate == rows[1].createdDate is not None
    assert rows[0].lastLogin is not None and rows[1].lastLogin is None
    receipts = tmp_path / "receipts.json"
    receipts.write_text(
        '{"_id":{"$oid":"r1"},"dateScanned":{"$date":1609459200000},"rewardsReceiptItemList":[{"barcode":"b1"}]}\n'
        '{"_id":{"$oid":"r2"},"dateScanned":{"$date":1612137600000}}\n'
    )
    r = N.normalize_receipts(spark.read.json(str(receipts))).orderBy("_id").collect()
    assert r[0].rewardsReceiptItemList == '[{"barcode":"b1"}]' and r[1].rewardsReceiptItemList is None
    assert r[0].dateScanned is not None
    flat = N.serialize_objects(spark.read.json(str(receipts)))
    assert flat.dropDuplicates().count() == 2


def _current_receipts(base):
    """Plain reading of the receipts export: each id's latest restatement, plus rows without an id."""
    table = pq.read_table(f"{base}/receipt_docs.parquet", columns=["line_no", "ingested_at", "doc"]).to_pylist()
    names = ["line_no", *sorted(["_id", "bonusPointsEarned", "bonusPointsEarnedReason", "pointsEarned",
                                  "purchasedItemCount", "rewardsReceiptItemList", "rewardsReceiptStatus",
                                  "totalSpent", "userId", *ref.RECEIPT_DATES])]
    latest, loose = {}, []
    for r in table:
        row = ref.receipt_row(r["line_no"], r["doc"])
        if row is None:
            continue
        rec = dict(zip(names, row))
        ingested = r["ingested_at"].replace(tzinfo=None) if r["ingested_at"] else None
        order = tuple((v is not None, v) for v in (rec["modifyDate"], ingested, rec["line_no"]))
        if rec["_id"] is None:
            loose.append(rec)
        elif rec["_id"] not in latest or order > latest[rec["_id"]][0]:
            latest[rec["_id"]] = (order, rec)
    return [v[1] for v in latest.values()] + loose


def _month(ts):
    return ts.replace(day=1, hour=0, minute=0, second=0, microsecond=0) if ts else None


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_receipts_status_by_month_matches_plain_reading(spark, request, folder):
    from collections import Counter

    from receiptlens.plans import exports as E

    base = request.getfixturevalue(folder)
    counts = Counter((_month(rec["dateScanned"]), rec["rewardsReceiptStatus"]) for rec in _current_receipts(base))
    totals = Counter()
    for (month, _), n in counts.items():
        totals[month] += n
    want = sorted(((m, s, n, totals[m]) for (m, s), n in counts.items()), key=repr)
    got = E.receipts_status_by_month(E.receipts_table(spark, base)).collect()
    got_rows = sorted(((r.scan_month, r.rewardsReceiptStatus, r.receipts, r.month_receipts) for r in got), key=repr)
    assert got_rows == want
    assert all(abs(r.share - r.receipts / r.month_receipts) < 1e-12 for r in got)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_finish_latency_matches_plain_reading(spark, request, folder):
    from receiptlens.plans import exports as E

    base = request.getfixturevalue(folder)
    by_month = {}
    for rec in _current_receipts(base):
        m = by_month.setdefault(_month(rec["dateScanned"]), {"receipts": 0, "hours": []})
        m["receipts"] += 1
        if rec["dateScanned"] and rec["finishedDate"]:
            m["hours"].append((rec["finishedDate"] - rec["dateScanned"]).total_seconds() / 3600)
    got = E.receipt_finish_latency_by_month(E.receipts_table(spark, base)).collect()
    assert {r.scan_month for r in got} == set(by_month)
    for r in got:
        want = by_month[r.scan_month]
        hours = sorted(want["hours"])
        assert (r.receipts, r.finished, r.negative_latency) == (want["receipts"], len(hours), sum(h < 0 for h in hours))
        if not hours:
            assert r.avg_hours is None and r.p50_hours is None
            continue
        assert abs(r.avg_hours - sum(hours) / len(hours)) < 1e-6
        for q, est in ((0.5, r.p50_hours), (0.9, r.p90_hours)):
            ranks = [i + 1 for i, h in enumerate(hours) if abs(h - est) < 1e-9]
            assert ranks and min(abs(k - q * len(hours)) for k in ranks) <= max(len(hours) / 10_000, 1)


def _number(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_points_by_status_matches_plain_reading(spark, request, folder):
    from receiptlens.plans import exports as E

    base = request.getfixturevalue(folder)
    groups = {}
    for rec in _current_receipts(base):
        g = groups.setdefault((_month(rec["dateScanned"]), rec["rewardsReceiptStatus"]), [0, [], []])
        g[0] += 1
        if _number(rec["pointsEarned"]) is not None:
            g[1].append(_number(rec["pointsEarned"]))
        if rec["bonusPointsEarned"] is not None:
            g[2].append(rec["bonusPointsEarned"])
    got = E.points_by_status_and_month(E.receipts_table(spark, base)).collect()
    assert {(r.scan_month, r.rewardsReceiptStatus) for r in got} == set(groups)
    for r in got:
        n, points, bonus = groups[(r.scan_month, r.rewardsReceiptStatus)]
        assert r.receipts == n
        for value, parts in ((r.points_earned, points), (r.bonus_points, bonus)):
            assert (value is None) == (not parts)
            if parts:
                assert abs(value - sum(parts)) < 1e-6 * max(1.0, abs(sum(parts)))


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_flagged_barcode_review_matches_plain_reading(spark, request, folder):
    from receiptlens.plans import exports as E

    base = request.getfixturevalue(folder)
    known = {b for b in pq.read_table(f"{base}/brand.parquet", columns=["barcode"]).column("barcode").to_pylist()}
    groups = {}
    for rec in _current_receipts(base):
        items = json.loads(rec["rewardsReceiptItemList"]) if rec["rewardsReceiptItemList"] else None
        if not isinstance(items, list):
            continue
        for item in items:
            if not isinstance(item, dict):
                continue
            flagged = item.get("userFlaggedBarcode") if isinstance(item.get("userFlaggedBarcode"), str) else None
            review = item.get("needsReview") is True
            if flagged is None and not review:
                continue
            key = (_month(rec["dateScanned"]), None if flagged is None else flagged in known)
            g = groups.setdefault(key, [0, 0, set()])
            g[0] += flagged is not None
            g[1] += review
            g[2].add(rec["line_no"])
    want = {k: (a, b, len(c)) for k, (a, b, c) in groups.items()}
    got = {(r.scan_month, r.flagged_matches_brand): (r.items_flagged, r.items_needing_review, r.receipts)
           for r in E.flagged_barcode_review(E.receipts_table(spark, base), spark.read.parquet(f"{base}/brand.parquet")).collect()}
    assert got == want
    assert folder != "sf001" or got
