"""Inputs that arrive as folders of part files, trailing text in export lines, and merges without Spark's marker."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest

from receiptlens.operators.graph import connected_components
from receiptlens.operators.merge import merge_into_versions
from receiptlens.operators.normalize import serialize_arrays
from receiptlens.plans.exports import current_receipts, receipts_upsert_latest_job
from receiptlens.sources import exports
from receiptlens.sources.exports import is_json_object
from receiptlens.streaming import jobs


@pytest.mark.parametrize("files", [1, 3])
def test_stream_reads_a_folder_of_part_files(spark, files):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    at = datetime(2021, 1, 1)
    rows = [(i, at, f'{{"_id":{{"$oid":"u{i}"}},"role":"consumer"}}') for i in range(30)]  # made up for the test
    df = spark.createDataFrame(rows, "line_no long, ingested_at timestamp, doc string")
    df.repartition(files).write.parquet(f"{base}/user_docs.parquet")
    assert sorted(r["_id"] for r in jobs.users_stream_ingest_job(spark, base).collect()) == sorted(f"u{i}" for i in range(30))


def test_lines_with_more_than_one_value_are_not_objects(spark):
    # Deliberately broken lines beside good ones.
    lines = {'{"_id":"a"}': True, ' {"_id":"a"} ': True, '{"_id":"a"},"x":1': False, '{"_id":"a"} {"_id":"b"}': False, "{'_id':1}": False,
             '{"_id":"a"}}': False, "": False, "[1]": False, "null": False, '{"_id":"a"},null': False, '{"_id":"a"}],[{"_id":"b"}': False,
             '{"_id":"a"},{"~end":0}] [': False, '{"_id":"a"},{"~end":0}': False, '{"_id":"~end","x":[{"~end":0}]}': True}
    df = spark.createDataFrame([(k,) for k in lines], "doc string")
    assert {r.doc: r.ok for r in df.select("doc", is_json_object(df.doc).alias("ok")).collect()} == lines


def test_load_quarantine_and_profile_agree_on_repeated_names(spark):
    # Made-up lines: repeated names are valid JSON, trailing members are not.
    docs = ['{"_id":"a","_id":"b"}', '{"_id":{"$oid":"x","$oid":"y"}}', '{"_id":"a"},"x":1']
    df = spark.createDataFrame([(i, datetime(2021, 1, 1), d) for i, d in enumerate(docs)], exports.DOC_SCHEMA)
    assert [tuple(r) for r in exports.receipts_export_load(df).select("line_no", "_id").sort("line_no").collect()] == [(0, "b"), (1, "y")]
    assert [r.line_no for r in exports.malformed_lines(df, exports.RECEIPTS_FIELDS).collect()] == [2]
    assert sorted(r.line_no for r in exports.parse_object(df).filter("_ok").collect()) == [0, 1]


def test_receipt_dates_reach_the_year_9999(spark):
    docs = [f'{{"_id":"a","createDate":{{"$date":{n}}}}}' for n in (32_503_680_000_001, 253_402_300_800_000, -1)]
    df = spark.createDataFrame([(i, datetime(2021, 1, 1), d) for i, d in enumerate(docs)], exports.DOC_SCHEMA)
    got = [r.createDate for r in exports.receipts_export_load(df).sort("line_no").collect()]
    assert [d and d.isoformat() for d in got] == ["3000-01-01T00:00:00.001000", None, "1969-12-31T23:59:59.999000"]


def test_current_receipts_keep_every_row_without_an_id(spark):
    at = datetime(2021, 1, 1)
    rows = [("a", at, at, 1, "old"), ("a", datetime(2021, 1, 2), at, 2, "new"), (None, at, at, 3, "x"), (None, at, at, 3, "x")]
    df = spark.createDataFrame(rows, "_id string, modifyDate timestamp, ingested_at timestamp, line_no long, s string")
    assert sorted(r.s for r in current_receipts(df, ["s"]).collect()) == ["new", "x", "x"]


def test_merging_an_export_again_changes_nothing(spark, data_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first, second = (sorted(map(str, receipts_upsert_latest_job(spark, f"{data_dir}/sf0.001", root).collect())) for _ in range(2))
    assert first and first == second


def test_only_whole_json_text_is_compacted(spark):
    df = spark.createDataFrame([("12 pack",), ("[1, 2]",), (None,)], "a string")
    assert [r.a for r in serialize_arrays(df, ["a"]).collect()] == ["12 pack", "[1,2]", None]


def test_merge_keeps_the_state_without_success_files(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    name = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set(name, "false")
    try:
        for rows in ([("a", 1)], [("b", 1)], [("a", 2)]):
            df = spark.createDataFrame(rows, "k string, t int")
            state = merge_into_versions(spark, root, df, "k", ["t"], ["k", "t"])
        assert sorted(map(tuple, state.collect())) == [("a", 2), ("b", 1)]
    finally:
        conf.unset(name)


def test_a_long_chain_settles_in_few_rounds(spark):
    edges = spark.range(1000).selectExpr("stack(2, id, id, id + 1, id) as (node, via)")
    labels = connected_components(edges, "node", "via", max_rounds=25)
    assert labels.count() == 1001 and labels.filter("label <> 0").count() == 0
