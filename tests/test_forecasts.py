"""Forecasts of brand lines: rows, what they may depend on, and their error against repeating the last count."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from receiptlens.plans import brands, forecasts
from receiptlens.sources.tables import Star, load_star


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_forecasts_err_less_than_the_last_count(spark, request, folder):
    star = load_star(spark, request.getfixturevalue(folder))
    counts = {(r.month_start, r.BrandName): r.Number_of_Receipts for r in brands.brand_monthly_line_counts(star).collect()}
    rows = forecasts.brand_line_forecast(star).collect()
    january, february, march = (datetime(2021, m, 1) for m in (1, 2, 3))
    for month in (february, march):
        assert sorted((r.BrandName for r in rows if r.month_start == month), key=str) == sorted({b for m, b in counts if m < month}, key=str)
    assert all(r.forecast_lines >= 0 for r in rows) and all(r.actual_lines is None for r in rows if r.month_start == march)
    last = [r for r in rows if r.month_start == february]
    assert all(r.actual_lines == counts.get((february, r.BrandName), 0) for r in last)
    repeated = sum(abs(counts.get((january, r.BrandName), 0) - r.actual_lines) for r in last)
    assert sum(abs(r.forecast_lines - r.actual_lines) for r in last) <= repeated


def test_later_receipts_do_not_change_a_forecast(spark, sf001):
    star = load_star(spark, sf001)
    earlier = replace(star, receipts=star.receipts.filter(F.col("dateScanned") < "2021-02-01"))
    february = lambda s: {r.BrandName: round(r.forecast_lines, 6) for r in forecasts.brand_line_forecast(s).collect() if r.month_start == datetime(2021, 2, 1)}
    assert february(star) == february(earlier)


def test_steady_brands_and_short_histories(spark):
    days = lambda month, n: [(month * 100 + i, datetime(2020 + month // 12, month % 12 + 1, 1 + i)) for i in range(n)]
    receipts = spark.createDataFrame([r for month in range(6, 14) for r in days(month, 10)], "receipt_id long, dateScanned timestamp")
    items = receipts.select("receipt_id", F.lit("b1").alias("barcode"))
    star = Star(receipts=receipts, items=items, brand=spark.createDataFrame([("b1", "A")], "barcode string, name string"), users=None)
    assert {(r.month_start.month, r.BrandName, r.forecast_lines, r.actual_lines) for r in forecasts.brand_line_forecast(star).collect()} == {
        (2, "A", 10.0, 10), (3, "A", 10.0, None)}
    one_month = replace(star, receipts=receipts.filter(F.col("dateScanned") >= "2021-02-01"))
    assert [(r.month_start.month, r.forecast_lines) for r in forecasts.brand_line_forecast(one_month).collect()] == [(3, 10.0)]
    assert forecasts.brand_line_forecast(replace(star, receipts=receipts.limit(0))).count() == 0
