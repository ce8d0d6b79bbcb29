"""Star checks, identity grouping and merges on small made-up tables."""

from __future__ import annotations

from datetime import datetime

from receiptlens.operators.graph import connected_components
from receiptlens.operators.merge import latest_per_key, merge_into_versions, read_current
from receiptlens.plans import star as S
from receiptlens.sources.tables import Star


def test_connected_components_long_chain(spark):
    # A chain b0 - n0 - b1 - n1 - ... needs many rounds of propagation.
    edges = [(f"b{i:02d}", f"n{i}") for i in range(12)] + [(f"b{i + 1:02d}", f"n{i}") for i in range(12)]
    df = spark.createDataFrame(edges + [("z", "other")], "node string, via string")
    lone = spark.createDataFrame([("solo",)], "node string")
    labels = {r.node: r.label for r in connected_components(df, "node", "via", lone).collect()}
    assert {labels[f"b{i:02d}"] for i in range(13)} == {"b00"}
    assert labels["z"] == "z" and labels["solo"] == "solo"


def test_brand_identity_and_variants(spark):
    # Made-up brand rows: case and padding variants link barcodes; NULL names link nothing.
    brand = spark.createDataFrame(
        [("1", "Acme"), ("2", "ACME "), ("3", "Other"), ("3", "acme"), ("4", None), ("5", "Ñandú"), ("6", "ñandú")],
        "barcode string, name string",
    )
    star = Star(receipts=None, items=None, brand=brand, users=None)
    groups = {r.barcode: (r.group_id, r.group_size) for r in S.brand_identity_groups(star).collect()}
    assert groups == {"1": ("1", 3), "2": ("1", 3), "3": ("1", 3), "4": ("4", 1), "5": ("5", 2), "6": ("5", 2)}
    variants = {r.folded_name: (r.variants, r.barcodes) for r in S.brand_name_variants(star).collect()}
    assert variants["acme"] == (["ACME ", "Acme", "acme"], 3)
    assert variants["ñandú"] == (["Ñandú", "ñandú"], 2)
    conflicts = {r.barcode: (r.brand_rows, r.distinct_names, r.names) for r in S.brand_barcode_conflicts(star).collect()}
    assert conflicts == {"3": (2, 2, ["Other", "acme"])}


def test_unmatched_barcodes_trimmed_match(spark):
    brand = spark.createDataFrame([("012345678901", "A"), ("123", "B")], "barcode string, name string")
    # Made-up item lines: a barcode that lost its leading zero, one with a trailing space, one unknown.
    items = spark.createDataFrame(
        [(1, "12345678901", "1.00"), (1, "012345678901 ", None), (2, "999", "2.00"), (2, "999", "3.00"), (3, None, "1.00")],
        "receipt_id bigint, barcode string, a string",
    ).selectExpr("receipt_id", "barcode", "cast(a as decimal(18,2)) as transaction_amount")
    star = Star(receipts=None, items=items, brand=brand, users=None)
    rows = {r.barcode: (r.lines, r.amount, r.trimmed_match) for r in S.unmatched_item_barcodes(star).collect()}
    assert rows["12345678901"][2] is True and rows["012345678901 "][1] is None
    assert rows["999"][:2] == (2, 5) and rows["999"][2] is False
    assert len(rows) == 3


def test_latest_per_key_is_batch_independent(spark):
    rows = [
        ("r1", 1, datetime(2021, 1, 1), None), ("r1", 2, datetime(2021, 1, 2), datetime(2021, 1, 5)),
        ("r1", 3, datetime(2021, 1, 3), datetime(2021, 1, 4)), ("r2", 4, datetime(2021, 1, 1), None),
        (None, 5, datetime(2021, 1, 1), None),
    ]
    schema = "_id string, line_no bigint, ingested_at timestamp, modifyDate timestamp"
    order = ["modifyDate", "ingested_at", "line_no"]
    whole = {tuple(r) for r in latest_per_key(spark.createDataFrame(rows, schema), "_id", order).collect()}
    assert {(r[0], r[1]) for r in whole} == {("r1", 2), ("r2", 4)}


def test_versioned_merge_is_idempotent(spark, tmp_path):
    schema = "_id string, line_no bigint, ingested_at timestamp"
    order = ["ingested_at", "line_no"]
    cols = ["_id", "line_no", "ingested_at"]
    root = str(tmp_path / "state")
    a = spark.createDataFrame([("u1", 2, datetime(2021, 1, 2)), ("u2", 1, datetime(2021, 1, 1))], schema)
    b = spark.createDataFrame([("u1", 3, datetime(2021, 1, 1)), ("u3", 4, datetime(2021, 1, 4))], schema)
    merge_into_versions(spark, root, b, "_id", order, cols)
    merge_into_versions(spark, root, a, "_id", order, cols)
    once = {tuple(r) for r in read_current(spark, root).collect()}
    merge_into_versions(spark, root, a, "_id", order, cols)
    assert {tuple(r) for r in read_current(spark, root).collect()} == once
    assert {(r[0], r[1]) for r in once} == {("u1", 2), ("u2", 1), ("u3", 4)}
