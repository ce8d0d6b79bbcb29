"""Quality checks: small made-up tables with known answers, and laws that must hold on real exports."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from receiptlens.functions.dates import shift_months
from receiptlens.operators import quality as Q
from receiptlens.operators import relational as R
from receiptlens.plans import exports as P

AS_OF = "2021-03-15 12:00:00"


@pytest.fixture(scope="module")
def users(spark):
    # Made-up normalised users rows (the u1 row repeats, u2 repeats its key).
    return spark.createDataFrame(
        [
            (1, "u1", datetime(2021, 1, 1), datetime(2021, 2, 1), "consumer"),
            (2, "u1", datetime(2021, 1, 1), datetime(2021, 2, 1), "consumer"),
            (3, "u1", datetime(2021, 1, 1), datetime(2021, 2, 1), "consumer"),
            (4, "u2", datetime(2021, 2, 1), datetime(2021, 1, 1), "staff"),
            (5, "u2", datetime(2021, 2, 1), None, "consumer"),
            (6, "u3", datetime(2021, 1, 1), None, "Consumer"),
            (7, "u4", datetime(2022, 1, 1), None, None),
            (8, "u5", None, datetime(2021, 3, 15, 12), "consumer"),
            (9, None, None, None, "consumer"),
            (10, None, None, None, "consumer"),
        ],
        "line_no bigint, _id string, createdDate timestamp, lastLogin timestamp, role string",
    )


def test_dataset_info(users):
    rows = Q.dataset_info(users.drop("line_no")).collect()
    assert [(r.position, r.column_name, r.row_count) for r in rows] == [
        (1, "_id", 10), (2, "createdDate", 10), (3, "lastLogin", 10), (4, "role", 10)]


def test_missing_summary_adds_up(users):
    rows = {r.column_name: (r.missing_count, r.non_missing_count) for r in Q.missing_summary(users).collect()}
    assert rows["lastLogin"] == (5, 5) and rows["_id"] == (2, 8) and rows["role"] == (1, 9)
    assert all(m + n == 10 for m, n in rows.values())


def test_missing_details(users):
    rows = Q.missing_details(users, ["line_no", "_id"], ["_id", "createdDate", "lastLogin", "role"]).collect()
    assert {(r.line_no, r.column_name) for r in rows if r.line_no == 7} == {(7, "lastLogin"), (7, "role")}
    assert len(rows) == 2 + 3 + 5 + 1


def test_duplicate_rows_and_count(users):
    rows = users.drop("line_no")
    dups = Q.duplicate_rows(rows).collect()
    assert len(dups) == 3  # two surplus u1 copies and one surplus all-NULL row
    assert Q.duplicate_count(rows).first().duplicate_count == 3
    assert Q.duplicate_rows(rows).count() + Q.drop_duplicate_rows(rows).count() == rows.count()


def test_duplicate_keys_and_occurrences(users):
    keys = {(r._id, r.occurrences) for r in Q.duplicate_keys(users, "_id").collect()}
    assert keys == {("u1", 3), ("u2", 2), (None, 2)}
    occ = [r._id for r in Q.duplicate_key_occurrences(users, "_id").collect()]
    assert sorted(occ, key=str) == sorted(["u1", "u1", "u2", None], key=str)


def test_replicate_rows_spreads_large_counts(spark):
    big = spark.createDataFrame([("k", 10_000), ("j", 1), ("z", 0)], "k string, n long")
    out = Q.replicate_rows(big, "n")
    assert out.count() == 10_001
    assert out.filter(F.col("k") == "j").count() == 1


def test_date_checks(users):
    order = {r.line_no for r in Q.date_order_violations(users, "createdDate", "lastLogin", ["line_no", "_id"]).collect()}
    assert order == {4}
    future = {r.line_no for r in Q.future_date_rows(users, ["createdDate", "lastLogin"], ["line_no", "_id"], AS_OF).collect()}
    assert future == {7}
    by_field = Q.future_dates_by_field(users, ["createdDate", "lastLogin", "absent"], ["line_no", "_id"], AS_OF).collect()
    assert [(r.field, r.line_no) for r in by_field] == [("createdDate", 7)]


def test_invalid_roles(users):
    bad = {(r.line_no, r.role) for r in Q.invalid_values(users, "role", ["consumer"], ["line_no", "_id"]).collect()}
    assert bad == {(4, "staff"), (6, "Consumer"), (7, None)}


def test_item_count_mismatches(spark):
    # Made-up item lists and declared counts.
    df = spark.createDataFrame(
        [(1, "[1,2]", 2.0), (2, "[1]", 3.0), (3, None, 0.0), (4, "[]", 0.0), (5, '{"a":1}', 1.0), (6, "[1]", None)],
        "line_no bigint, items string, n double",
    )
    rows = {r.line_no: r.item_list_length for r in Q.item_count_mismatches(df, "items", "n", ["line_no"]).collect()}
    assert rows == {2: 1, 3: None, 5: None, 6: 1}


def test_empty_input_gives_zero_counts(spark, users):
    empty = users.limit(0)
    assert {r.missing_count for r in Q.missing_summary(empty).collect()} == {0}
    assert Q.duplicate_count(empty.drop("line_no")).first().duplicate_count == 0


def test_export_audit_laws(spark, sf001):
    table = P.receipts_table(spark, sf001)
    details = P.receipts_details(table)
    keys = details["duplicate_keys"].collect()
    occ = details["duplicate_key_occurrences"].collect()
    assert {r._id for r in occ} == {r._id for r in keys}
    assert len(occ) == sum(r.occurrences for r in keys) - len(keys)
    future_rows = {r.line_no for r in details["future_date_rows"].collect()}
    assert future_rows == {r.line_no for r in details["future_dates_by_field"].collect()}
    clean = P.receipts_clean_export(table)
    assert clean.count() + details["duplicate_rows"].count() == table.count()
    assert P.receipts_clean_export(clean).count() == clean.count()


def test_reports_equal_detail_counts(spark, sf001):
    users = P.users_table(spark, sf001)
    docs = P.user_docs(spark, sf001)
    quarantine = docs.join(users.select("line_no"), "line_no", "left_anti")
    report = {(r.check, r.column_name): r.value for r in P.users_report(users, quarantine).collect()}
    details = P.users_details(users)
    assert report[("row_count", None)] == users.count()
    assert report[("duplicate_rows", None)] == details["duplicate_rows"].count()
    assert report[("duplicate_keys", None)] == details["duplicate_keys"].count()
    assert report[("date_order_violations", None)] == details["date_order_violations"].count()
    assert report[("future_dates", None)] == details["future_dates"].count()
    assert report[("invalid_roles", None)] == details["invalid_roles"].count()
    assert report[("malformed_lines", None)] == quarantine.count()
    missing = {r.column_name: r.missing_count for r in details["missing_summary"].collect()}
    assert all(report[("missing", c)] == n for c, n in missing.items())


def test_missing_keys_are_reported_by_default(spark):
    df = spark.createDataFrame([("a", 1), (None, 2), ("b", None), (None, None)], "_id string, n int")
    got = sorted(map(tuple, Q.missing_details(df, "_id").collect()), key=str)
    assert got == [("b", "n"), (None, "_id"), (None, "_id"), (None, "n")]


def test_preview_follows_its_order(spark):
    df = spark.createDataFrame([(i, -i) for i in range(20)], "a int, b int")
    assert [r.a for r in Q.preview_rows(df, [F.col("b")], 3).collect()] == [19, 18, 17]
    assert [r.a for r in Q.preview_rows(df, [F.col("a")]).collect()] == [0, 1, 2, 3, 4]


def test_shifted_months_end_with_the_month(spark):
    days = ["2020-03-31 23:59:59", "2020-02-29 12:00:00", "2021-01-30 00:00:01"]
    df = spark.createDataFrame([(d,) for d in days], "t string").select(F.to_timestamp("t").alias("t"))
    got = [[str(v) for v in r] for r in df.select(shift_months(F.col("t"), -1), shift_months(F.col("t"), 12), shift_months(F.col("t"), 1)).collect()]
    assert got == [
        ["2020-02-29 23:59:59", "2021-03-31 23:59:59", "2020-04-30 23:59:59"],
        ["2020-01-29 12:00:00", "2021-02-28 12:00:00", "2020-03-29 12:00:00"],
        ["2020-12-30 00:00:01", "2022-01-30 00:00:01", "2021-02-28 00:00:01"],
    ]


def test_projection_renames(spark):
    df = R.project_columns(spark.createDataFrame([(1, "x", 2.0)], "a int, b string, c double"), {"name": "b", "id": "a"})
    assert df.columns == ["name", "id"] and [tuple(r) for r in df.collect()] == [("x", 1)]
