"""Approximate aggregates stay within their stated bounds of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from receiptlens.operators import relational as R
from receiptlens.plans import approx as A
from receiptlens.plans import exports as P
from receiptlens.sources.tables import load_star


def test_distinct_users_per_brand(spark, sf001):
    star = load_star(spark, sf001)
    lines = R.join_receipt_brands(star.receipts, star.items, star.brand)
    exact = {r.BrandName: r.n for r in lines.groupBy("BrandName").agg(F.count_distinct("user_id").alias("n")).collect()}
    est = {r.BrandName: r.distinct_users for r in A.approx_distinct_users_per_brand(star).collect()}
    assert est.keys() == exact.keys()
    for brand, n in exact.items():
        if n < 100:
            assert est[brand] == n
        else:
            assert abs(est[brand] - n) <= round(0.05 * n)


def test_distinct_receipts_per_month(spark, sf001):
    table = P.receipts_table(spark, sf001).filter("dateScanned is not null and _id is not null")
    exact = {r.m: r.n for r in table.groupBy(F.date_trunc("month", "dateScanned").alias("m")).agg(
        F.count_distinct("_id").alias("n")).collect()}
    for r in A.approx_distinct_receipts_per_month(P.receipts_table(spark, sf001)).collect():
        assert abs(r.distinct_ids - exact[r.month_start]) <= 0.03 * exact[r.month_start]
        assert r.distinct_ids <= r.lines


def _rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return bool(ranks) and any(abs(rk - q * n) <= max(0.01 * n, 1) for rk in ranks)


def test_quantiles_are_within_rank_error(spark, sf001):
    star = load_star(spark, sf001)
    lines = star.receipts.filter("dateScanned is not null").join(star.items, "receipt_id").filter(
        "transaction_amount is not null").select(F.date_trunc("month", "dateScanned").alias("m"), "transaction_amount")
    by_month = {}
    for r in lines.collect():
        by_month.setdefault(r.m, []).append(r.transaction_amount)
    for r in A.approx_monthly_amount_quantiles(star).collect():
        vals = by_month[r.month_start]
        assert r.lines == len(vals)
        assert r.p50 <= r.p90 <= r.p99
        for v, q in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            assert _rank_ok(vals, v, q)


def test_median_per_brand(spark, sf001):
    star = load_star(spark, sf001)
    lines = star.items.join(R.brand_names(star.brand), "barcode").filter("transaction_amount is not null")
    by_brand = {}
    for r in lines.select("BrandName", "transaction_amount").collect():
        by_brand.setdefault(r.BrandName, []).append(r.transaction_amount)
    out = A.approx_median_line_amount_per_brand(star).collect()
    assert {r.BrandName for r in out} == set(by_brand)
    for r in out:
        assert r.lines == len(by_brand[r.BrandName])
        assert _rank_ok(by_brand[r.BrandName], r.median_amount, 0.5)


def test_heavy_hitters(spark, sf001):
    star = load_star(spark, sf001)
    counts = {r.barcode: r["count"] for r in star.items.filter("barcode is not null").groupBy("barcode").count().collect()}
    n = sum(counts.values())
    got = {r.barcode: r.est_lines for r in A.approx_heavy_hitter_barcodes(star).collect()}
    assert {b for b, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[b] >= 0.009 * n and abs(got[b] - counts[b]) <= 0.001 * n for b in got)
