"""Brand analytics on a small hand-built star with known answers.

The star below is made up for the test. ``as_of`` is 2021-03-15 12:00 UTC, so
the last complete month is February 2021 and the one before it January.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from receiptlens.operators import relational as R
from receiptlens.plans import brands as B
from receiptlens.sources.tables import Star

AS_OF = "2021-03-15 12:00:00"
NO = R.NO_PREVIOUS


@pytest.fixture(scope="module")
def edge_star(spark):
    receipts = spark.createDataFrame(
        [
            (1, "u1", datetime(2021, 1, 1)),
            (2, "u2", datetime(2021, 1, 31, 23, 59, 59)),
            (3, "u1", datetime(2021, 2, 1)),
            (4, "u2", datetime(2021, 2, 20, 10)),
            (5, "u3", datetime(2021, 2, 28, 23, 59, 59)),
            (6, "u3", datetime(2021, 3, 1)),
            (7, "u1", datetime(2021, 3, 10, 8)),
            (8, "u3", datetime(2020, 12, 31, 23, 59, 59)),
        ],
        "receipt_id bigint, user_id string, dateScanned timestamp",
    )
    items = spark.createDataFrame(
        [
            (1, "b2", "10"), (1, "b2", "10"), (2, "b1", "5"), (2, "zz", "1"), (3, "b1", "10"), (3, "b1", "10"),
            (3, "b4", "5"), (4, "b2", "5"), (4, "b3", "2"), (4, None, "1"), (6, "b3", "100"), (6, "b3", "100"),
            (7, "b2", "5"), (8, "b3", "50"),
        ],
        "receipt_id bigint, barcode string, amount string",
    ).select("receipt_id", "barcode", F.col("amount").cast("decimal(18,2)").alias("transaction_amount"))
    brand = spark.createDataFrame([("b1", "A"), ("b2", "B"), ("b3", "C"), ("b4", "A")], "barcode string, name string")
    users = spark.createDataFrame(
        [("u1", datetime(2020, 9, 15, 12)), ("u2", datetime(2021, 1, 1)), ("u3", datetime(2020, 9, 15, 11, 59, 59))],
        "user_id string, creation_date timestamp",
    )
    return Star(receipts=receipts, items=items, brand=brand, users=users)


def _set(df):
    return {tuple(r) for r in df.collect()}


def test_latest_scan(edge_star):
    assert _set(B.top_brands_latest_scan(edge_star)) == {("B", 1)}


def test_latest_month(edge_star):
    assert _set(B.top_brands_latest_month(edge_star)) == {("C", 1), ("B", 2)}


def test_previous_month_counts_lines_and_ranks_null_brand(edge_star):
    assert _set(B.top_brands_previous_month(edge_star, AS_OF)) == {("A", 1), (None, 2), ("B", 3), ("C", 3)}


def test_month_over_month(edge_star):
    rows = [tuple(r) for r in B.brand_rank_month_over_month(edge_star, AS_OF).collect()]
    assert rows[0] == ("A", 3, 1, "1", "2")
    assert set(rows) == {("A", 3, 1, "1", "2"), (None, 2, 2, NO, NO), ("B", 1, 3, "2", "1"), ("C", 1, 3, NO, NO)}
    assert [r[2] for r in rows] == sorted(r[2] for r in rows)


def test_recent_user_spend_keeps_ties_and_cutoff_second(edge_star):
    assert _set(B.top_brand_recent_user_spend(edge_star, AS_OF)) == {("A", Decimal("30.00")), ("B", Decimal("30.00"))}
    ranking = _set(B.brand_spend_ranking(edge_star, AS_OF))
    assert ranking == {("A", Decimal("30.00"), 1), ("B", Decimal("30.00"), 1), ("C", Decimal("2.00"), 3)}


def test_cohort_purchases_multiply(edge_star):
    rows = B.cohort_brand_purchases(edge_star, AS_OF).collect()
    assert {r.user_id for r in rows} == {"u1", "u2"}
    # u1: receipts 1, 3 and 7 give 2 + 3 + 1 lines; u2: receipts 2 and 4 give 1 + 2 known barcodes.
    assert len(rows) == 9


def test_latest_scan_instant(edge_star):
    row = B.latest_scan_instant(edge_star).first()
    assert row.latest == datetime(2021, 3, 10, 8) and row.receipts_at_latest == 1


def test_latest_scan_instant_all_null(spark, edge_star):
    empty = Star(
        receipts=edge_star.receipts.withColumn("dateScanned", F.lit(None).cast("timestamp")),
        items=edge_star.items, brand=edge_star.brand, users=edge_star.users,
    )
    row = B.latest_scan_instant(empty).first()
    assert row.latest is None and row.receipts_at_latest == 0


def test_distinct_receipts_versus_lines(edge_star):
    rows = {r.BrandName: (r.receipts, r.lines) for r in B.brand_distinct_receipt_counts(edge_star).collect()}
    assert rows["A"] == (1, 3)


def test_rank_change_every_month(edge_star):
    rows = {(r.month_start, r.BrandName): r for r in B.brand_rank_change_every_month(edge_star).collect()}
    feb_a = rows[(datetime(2021, 2, 1), "A")]
    assert (feb_a.prev_receipts, feb_a.prev_rank, feb_a.rank_change) == (1, 2, 1)
    assert rows[(datetime(2021, 2, 1), None)].prev_rank is None


def test_repartitioning_changes_nothing(edge_star):
    shuffled = Star(
        receipts=edge_star.receipts.repartition(5), items=edge_star.items.repartition(3),
        brand=edge_star.brand, users=edge_star.users,
    )
    assert _set(B.brand_monthly_spend_ranks(shuffled)) == _set(B.brand_monthly_spend_ranks(edge_star))
