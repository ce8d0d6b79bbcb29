"""Baskets, duplicate claims, receipt versions and the star load, on small made-up rows."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from receiptlens import session
from receiptlens.plans import baskets, history
from receiptlens.plans import exports as E
from receiptlens.sources.tables import Star

T1, T2, T3 = datetime(2021, 1, 1), datetime(2021, 1, 2), datetime(2021, 1, 3)


def _star(spark, receipts, items, brand=()):
    return Star(
        receipts=spark.createDataFrame(receipts, "receipt_id bigint, user_id string, purchaseDate timestamp"),
        items=spark.createDataFrame(items, "receipt_id bigint, barcode string, transaction_amount decimal(18,2)"),
        brand=spark.createDataFrame(list(brand), "barcode string, name string"),
        users=None,
    )


def test_duplicate_claims_need_the_same_time_and_the_whole_basket(spark):
    one, two = Decimal("1.00"), Decimal("2.00")
    star = _star(
        spark,
        [(1, "u", T1), (1, "u", T1), (2, "v", T1), (3, "u", T1), (4, "u", T2), (5, None, T1), (6, "w", T3), (6, "x", T3), (7, "u", T1)],
        # 2 has the lines of 1 in another order and repeated; 3 has one line less; 4 another time; 7 no lines.
        [(1, "a", one), (1, None, None), (2, None, None), (2, "a", one), (2, "a", one), (3, "a", one),
         (4, "a", one), (4, None, None), (5, "a", one), (5, None, None), (6, "", two)],
    )
    rows = {tuple(r) for r in baskets.duplicate_purchase_claims(star).collect()}
    assert rows == {(1, "u", T1, 1, 2, 2), (2, "v", T1, 1, 2, 2), (6, "w", T3, 6, 2, 2), (6, "x", T3, 6, 2, 2)}


def test_tasks_for_claims_grow_with_the_item_lines(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 4)
    rows = [(i, f"u{i % 7}", T1 if i % 2 else T2) for i in range(40)]
    star = _star(spark, rows, [(i, str(i // 4), None) for i in range(40)])
    claims = baskets.duplicate_purchase_claims(star)
    assert "hashpartitioning(purchaseDate" in (plan := claims._jdf.queryExecution().toString()) and ", 10), REPARTITION_BY_NUM" in plan
    assert {(r.receipt_id, r.purchase_id, r.claims) for r in claims.collect()} == {(i, i // 4 * 4 + i % 2, 2) for i in range(40)}


def test_brand_pairs_come_from_different_items(spark):
    star = _star(
        spark,
        [(1, "u", T1), (2, "u", T1), (3, "u", T1), (3, "u", T1), (4, "u", T1)],
        # Barcode "x" is listed under two names: alone it is no pair.
        [(1, "x", None), (2, "x", None), (2, "b", None), (3, "b", None), (3, "c", None), (3, "c", None), (4, "z", None), (9, "b", None), (9, "c", None)],
        [("x", "A"), ("x", "B"), ("b", "B"), ("c", "C"), ("d", None)],
    )
    rows = {(r.brand_a, r.brand_b): tuple(r)[2:] for r in baskets.brands_bought_together(star).collect()}
    assert rows == {("A", "B"): (1, 2, 3, pytest.approx(0.5)), ("B", "C"): (1, 3, 1, pytest.approx(1.0))}


def test_brand_pairs_shuffle_numbers_instead_of_names(spark, monkeypatch):
    tables, stored = {}, baskets.stored
    monkeypatch.setattr(baskets, "stored", lambda df, job: tables.setdefault(job, stored(df, job)))
    # "x" has two names, "é" sorts after "z", and rows without a barcode or name and repeated lines change nothing.
    star = _star(
        spark, [(1, "u", T1), (1, "u", T1), (2, None, None)],
        [(1, "x", None), (1, "x", None), (1, "e", None), (1, None, None), (2, "x", None), (2, "z", None), (2, "n", None)],
        [("x", "z"), ("x", "z"), ("x", "a"), ("e", "é"), ("z", "z"), ("n", None)],
    )
    rows = {(r.brand_a, r.brand_b): tuple(r)[2:5] for r in baskets.brands_bought_together(star).collect()}
    assert rows == {("a", "é"): (1, 2, 1), ("z", "é"): (1, 2, 1), ("a", "z"): (1, 2, 2)}
    held = tables["brands_per_receipt"]
    assert dict(held.dtypes)["brand"] == "bigint" and {r.only for r in held.collect()} == {"x", None}


def _versions(spark, rows):
    """Loaded receipts from ``(line_no, ingested_at, _id, modifyDate, status)``; other fields are NULL."""
    schema = E.loaded_schema(E.RECEIPTS_SOURCE)
    full = [{"line_no": n, "ingested_at": t, "_id": i, "modifyDate": m, "rewardsReceiptStatus": s} for n, t, i, m, s in rows]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.names) for r in full], schema).drop("doc", "status")


def test_versions_of_a_receipt(spark):
    table = _versions(spark, [
        (1, T1, "r", T1, "PENDING"), (2, T2, "r", T2, "FINISHED"), (3, T3, "r", T1, "PENDING"),  # a late copy
        (4, T1, "s", None, "A"), (5, T1, "s", None, "B"), (6, T2, "s", None, "A"), (7, T3, "s", None, "A"),  # in turns
        (8, T1, "t", T1, "A"), (9, T2, "t", T1, "A"), (10, T1, None, T1, "A"),
    ])
    got = sorted((r._id, r.version, r.valid_from, r.valid_to, r.is_current, r.copies, r.rewardsReceiptStatus)
                 for r in history.receipts_version_history(table).collect())
    assert got == [
        ("r", 1, T1, T2, False, 2, "PENDING"), ("r", 2, T2, None, True, 1, "FINISHED"),
        ("s", 1, None, None, False, 1, "A"), ("s", 2, None, None, False, 1, "B"), ("s", 3, None, None, True, 2, "A"),
        ("t", 1, T1, None, True, 2, "A"),
    ]


def test_version_history_agrees_with_the_current_receipts(spark, sf001):
    rows = history.receipts_version_history_job(spark, sf001)
    table = E.receipts_table(spark, sf001).filter("_id IS NOT NULL")
    assert rows.selectExpr("sum(copies)").first()[0] == table.count()
    columns = ["_id", "rewardsReceiptStatus", "purchasedItemCount", "totalSpent", "userId"]
    now, latest = rows.filter("is_current").select(*columns), E.receipts_latest(table).select(*columns)
    assert now.exceptAll(latest).isEmpty() and latest.exceptAll(now).isEmpty()


def test_prices_become_amounts(spark):
    # Made-up prices: only plain decimal text counts, rounded half away from zero.
    prices = ['"1.005"', '"-1.005"', '"7"', '"1e2"', '" 1"', '".5"', '"1.00\\n"', "1.5"]
    text = "[" + ",".join('{"finalPrice":%s,"barcode":"0 ","quantityPurchased":2}' % p for p in prices) + ',"odd"]'
    receipts = spark.createDataFrame([(1, "r", text), (2, "s", '{"barcode":"1"}')], "line_no bigint, _id string, rewardsReceiptItemList string")
    rows = sorted(history.item_lines(receipts).collect(), key=lambda r: r.position)
    assert [r.transaction_amount for r in rows] == [Decimal("1.01"), Decimal("-1.01"), Decimal("7.00"), *[None] * 6]
    assert rows[0].barcode == "0 " and rows[0].quantity_purchased == 2 and rows[8].barcode is None


def test_loading_the_star_again_changes_nothing(spark, odd_dir, tmp_path):
    root = str(tmp_path / "star")
    once = sorted(map(repr, history.star_load_from_exports_job(spark, odd_dir, root).collect()))
    again = sorted(map(repr, history.star_load_from_exports_job(spark, odd_dir, root).collect()))
    assert once == again and once
    current = E.receipts_latest(E.receipts_table(spark, odd_dir))
    assert len({r.split("position")[0] for r in once}) == current.count()


def test_linked_accounts_reach_over_other_users(spark):
    claims = [(1, "d", 10), (2, "b", 10), (3, "b", 20), (4, "a", 20), (5, "a", 20), (6, "x", 30), (7, "x", 30), (8, "y", 40), (9, "z", 40)]
    users = {10: 2, 20: 2, 30: 1, 40: 2}
    rows = [(r, u, datetime(2021, 1, 1), p, 2, users[p]) for r, u, p in claims]
    df = spark.createDataFrame(rows, "receipt_id long, user_id string, purchaseDate timestamp, purchase_id long, claims long, users long")
    got = sorted(map(tuple, baskets.linked_user_accounts(df).collect()))
    assert got == [("a", "a", 3, 1), ("b", "a", 3, 2), ("d", "a", 3, 1), ("y", "y", 2, 1), ("z", "y", 2, 1)]


def test_linked_accounts_are_whole_when_claims_are_dealt_into_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 3)
    # User i shares one purchase with user i + 1, so that all ten are one group.
    rows = [(10 * i + j, f"u{i + j}", datetime(2021, 1, 1 + i)) for i in range(9) for j in (0, 1)]
    claims = baskets.duplicate_purchase_claims(_star(spark, rows, [(r[0], "a", None) for r in rows]))
    assert ", 6), REPARTITION_BY_NUM" in claims._jdf.queryExecution().toString()
    got = sorted(map(tuple, baskets.linked_user_accounts(claims).collect()))
    assert got == [(f"u{i}", "u0", 10, 1 if i in (0, 9) else 2) for i in range(10)]
