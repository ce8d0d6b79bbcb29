"""Distributed ranks equal Spark's single-window rank and dense_rank, ties and NULLs included."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from receiptlens.operators import ranking


def _rows(seed: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(3000):
        part = rnd.choice(["a", "b", None])
        if i % 3 == 0:
            amount = Decimal("7.00")  # one value held by a third of the rows
        elif rnd.random() < 0.05:
            amount = None
        else:
            amount = Decimal(rnd.randint(-50_000, 5_000_000)) / 100
        rows.append((i, part, amount, rnd.choice([0, 1, 1, 2, 3, 10, 10**6, None])))
    return rows


@pytest.fixture(scope="module")
def frame(spark):
    schema = "id long, part string, amount decimal(18,2), n long"
    return spark.createDataFrame(_rows(7), schema)


def _expected(df, measure, partition, fn):
    w = Window.partitionBy(*partition) if partition else Window
    return df.withColumn("r", fn().over(w.orderBy(F.col(measure).desc_nulls_last())))


@pytest.mark.parametrize("measure", ["amount", "n"])
@pytest.mark.parametrize("partition", [[], ["part"]])
@pytest.mark.parametrize("kind", ["dense", "gaps"])
def test_ranks_match_single_window(frame, measure, partition, kind):
    ours = ranking.dense_rank_desc if kind == "dense" else ranking.rank_desc
    builtin = F.dense_rank if kind == "dense" else F.rank
    got = sorted(ours(frame, measure, partition, "r").select("id", "r").collect())
    want = sorted(_expected(frame, measure, partition, builtin).select("id", "r").collect())
    assert got == want


@pytest.mark.parametrize("sub_buckets", [1, 4, 4096])
def test_bucket_width_does_not_change_ranks(frame, sub_buckets):
    got = ranking.value_ranks(frame, "amount", ["part"], sub_buckets)
    got = sorted(((r.part, r.amount, r._dense, r._rank) for r in got.collect()), key=repr)
    want = ranking.value_ranks(frame, "amount", ["part"], ranking.SUB_BUCKETS)
    want = sorted(((r.part, r.amount, r._dense, r._rank) for r in want.collect()), key=repr)
    assert got == want


def test_bucket_is_monotone(spark):
    values = [-(10**9), -1000, -1, 0, 1, 2, 3, 255, 256, 257, 10**6, 10**12]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    buckets = [r.b for r in df.select("v", ranking.order_bucket(F.col("v")).alias("b")).orderBy("v").collect()]
    assert buckets == sorted(buckets)


@pytest.mark.parametrize("k", [1, 3])
@pytest.mark.parametrize("partition", [[], ["part"]])
def test_top_k_keeps_ties(frame, k, partition):
    got = sorted(ranking.top_k_with_ties(frame, "n", k, partition, "r").select("id", "r").collect())
    want = sorted(_expected(frame, "n", partition, F.dense_rank).filter(F.col("r") <= k).select("id", "r").collect())
    assert got == want


def test_top_one_keeps_ties_and_puts_nulls_last(spark, frame):
    got = sorted(r.id for r in ranking.top_one_with_ties(frame, "n").collect())
    want = sorted(r.id for r in frame.filter(F.col("n") == 10**6).collect())
    assert got == want and got
    unknown = spark.createDataFrame([(1, None), (2, None)], "id long, n long")
    assert sorted(r.id for r in ranking.top_one_with_ties(unknown, "n").collect()) == [1, 2]  # equal, so tied
    assert ranking.top_one_with_ties(unknown.limit(0), "n").count() == 0


def test_top_k_in_period_ranks_only_that_period(frame):
    got = sorted(ranking.top_k_in_period(frame, "part", "a", "n", 2, "r").select("id", "r").collect())
    only_a = frame.filter(F.col("part") == "a")
    want = sorted(_expected(only_a, "n", [], F.dense_rank).filter(F.col("r") <= 2).select("id", "r").collect())
    assert got == want and got


def test_named_ranks_are_the_general_ones(frame):
    pairs = [
        (ranking.dense_rank_global(frame, "amount", "r"), ranking.dense_rank_desc(frame, "amount", (), "r")),
        (ranking.dense_rank_by_period(frame, "part", "amount", "r"), ranking.dense_rank_desc(frame, "amount", ["part"], "r")),
        (ranking.rank_global(frame, "n", "r"), ranking.rank_desc(frame, "n", (), "r")),
    ]
    for named, general in pairs:
        assert sorted(named.select("id", "r").collect()) == sorted(general.select("id", "r").collect())


def test_group_period_counts_and_primary_keys(frame):
    from receiptlens.operators import quality as Q
    from receiptlens.operators import relational as R

    counts = {(r.part, r.n): r.c for r in R.count_by_group_period(frame, ["part"], "n", "amount", "c").collect()}
    rows = frame.collect()
    for (part, n), c in counts.items():
        assert c == sum(1 for r in rows if r.part == part and r.n == n and r.amount is not None)
    assert Q.primary_keys(frame, "id").count() == len(rows)
