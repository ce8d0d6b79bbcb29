"""Versions in force, overlapping reviews, sessions and points statements against plain Python on made-up rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from receiptlens.operators.temporal import join_version_in_force, overlapping_periods, sessions
from receiptlens.plans import exports as E
from receiptlens.plans import timelines as T

START = datetime(2020, 1, 1)


def _times(draw, n, days=200):
    """Made-up instants, many of them equal or a round number of hours apart."""
    return [START + timedelta(hours=draw.randrange(days * 4) * 6) for _ in range(n)]


def test_version_in_force(spark):
    draw = random.Random(1)
    keys = ["heavy"] * 6 + ["a", "b", "c", None]
    events = [(i, draw.choice([*keys, "unknown"]), draw.choice([t, t, t, None])) for i, t in enumerate(_times(draw, 500))]
    versions = [(draw.choice(keys), draw.choice([t, t, t, None]), draw.randrange(3), i) for i, t in enumerate(_times(draw, 120))]
    got = join_version_in_force(
        spark.createDataFrame(events, "id int, k string, t timestamp"),
        spark.createDataFrame(versions, "k string, since timestamp, tie int, line int"), "k", "t", "since", ["tie", "line"], ["line", "since"])
    want = []
    for i, k, t in events:
        fits = [(s, tie, line) for vk, s, tie, line in versions if k and t and vk == k and s and s <= t]
        best = max(fits, default=(None, None, None))
        want.append((i, k, t, best[2], best[0]))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_overlapping_periods(spark):
    draw = random.Random(2)
    far = datetime(9990, 1, 1)
    rows = [(draw.choice(["heavy", "heavy", "a", None]), f"r{i:03}", t, draw.choice([t + timedelta(hours=h), far, t, None]) if h % 5 == 0 else t + timedelta(hours=h))
            for i, t in enumerate(_times(draw, 200)) for h in [draw.choice([1, 5, 6, 12, 300, 5000])]]
    got = overlapping_periods(spark.createDataFrame(rows, "u string, id string, s timestamp, e timestamp"), "u", "id", "s", "e")
    want = [(a[0], a[1], b[1], max(a[2], b[2]), min(a[3], b[3])) for a, b in combinations(rows, 2)
            if a[0] and a[0] == b[0] and a[3] and b[3] and a[2] < a[3] and b[2] < b[3] and max(a[2], b[2]) < min(a[3], b[3])]
    assert want and sorted(map(tuple, got.collect())) == sorted(want)


def _sessions(rows, gap):
    out = []
    for user in sorted({r[0] for r in rows if r[0]}):
        scans = sorted((t, r) for u, t, r in rows if u == user and t)
        for i, (t, receipt) in enumerate(scans):
            if i == 0 or t - scans[i - 1][0] >= gap:
                out.append([user, t, t, set()])
            out[-1][2] = t
            out[-1][3].add(receipt)
    return [(u, a, b, len(r)) for u, a, b, r in out]


def test_sessions(spark):
    draw = random.Random(3)
    rows = [(draw.choice(["heavy", "heavy", "a", "b", None]), draw.choice([t, t, t, None]), draw.randrange(150)) for t in _times(draw, 600)]
    rows += rows[:50]
    got = sessions(spark.createDataFrame(rows, "u string, t timestamp, r long"), "u", "t", 12 * 3600, "r")
    assert sorted(map(tuple, got.collect())) == _sessions(rows, timedelta(hours=12))


def test_points_statement(spark, sf001):
    table = E.receipts_table(spark, sf001)
    balance, want = {}, []
    current = table.filter("_id IS NOT NULL").collect()
    latest = {}
    for r in current:
        order = (r.modifyDate is not None, r.modifyDate or START, r.ingested_at, r.line_no)
        if r._id not in latest or order > latest[r._id][0]:
            latest[r._id] = (order, r)
    awards = [(r.userId, r.pointsAwardedDate, r._id, Decimal(r.pointsEarned).quantize(Decimal("0.01"), ROUND_HALF_UP))
              for _, r in latest.values() if r.userId and r.pointsAwardedDate and (r.pointsEarned or "x").replace(".", "").isdigit()]
    for user, at, name, points in sorted(awards):
        entry, total = balance.get(user, (0, Decimal(0)))
        balance[user] = (entry + 1, total + points)
        want.append((user, entry + 1, name, at, points, total + points))
    got = sorted(map(tuple, T.user_points_statement(table).collect()))
    assert len(want) > 100 and got == want


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_jobs_keep_their_promises(spark, request, folder):
    base = request.getfixturevalue(folder)
    states = T.user_state_at_scan_job(spark, base)
    assert states.count() == E.receipts_latest(E.receipts_table(spark, base)).count() == states.select("_id").distinct().count()
    assert states.filter("valid_from > dateScanned").count() == 0 < states.filter("valid_from IS NOT NULL").count()
    reviews = T.overlapping_receipt_reviews_job(spark, base)
    assert reviews.count() == reviews.select("receipt_a", "receipt_b").distinct().count()
    assert reviews.filter(~((F.col("overlap_start") < F.col("overlap_end")) & (F.col("receipt_a") < F.col("receipt_b")))).count() == 0
    rows = [tuple(r) for r in spark.read.parquet(f"{base}/rewards_receipts.parquet").select("user_id", "dateScanned", "receipt_id").collect()]
    assert sorted(map(tuple, T.shopping_sessions_job(spark, base).collect())) == _sessions(rows, timedelta(hours=12))
