"""Brand sets, brand sequences and likely products against plain versions on small made-up rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import combinations, permutations, product

import pytest

from receiptlens import session
from receiptlens.operators import patterns
from receiptlens.operators.similarity import most_similar_sets
from receiptlens.plans import habits
from receiptlens.sources.tables import Star

START = datetime(2021, 1, 1)


def _star(spark, receipts, items, brand):
    return Star(
        receipts=spark.createDataFrame(receipts, "receipt_id bigint, user_id string, dateScanned timestamp"),
        items=spark.createDataFrame(items, "receipt_id bigint, barcode string"),
        brand=spark.createDataFrame(brand, "barcode string, name string"),
        users=None,
    )


def _made_up(seed):
    """Receipts, items and brands with repeats, NULLs, unknown barcodes and items under several names."""
    rng = random.Random(seed)
    brand = [("a", "A"), ("a", "A"), ("b", "B"), ("c", "C"), ("d", "D"), ("ab", "A"), ("ab", "B"), ("x", "B"), ("x", "C"), ("x", "É"),
             ("y", "É"), ("y", "C"), ("n", None), (None, "N")]
    codes = ["a", "b", "c", "d", "ab", "x", "y", "n", None, "unknown"]
    receipts = [(r, rng.choice(["u", "v", "w", None]), rng.choice([None, *[START + timedelta(days=d) for d in range(40)]])) for r in range(30)]
    items = [(rng.randrange(32), rng.choice(codes)) for _ in range(130)]
    return [*receipts, receipts[0]], [*items, *items[:10]], brand


def _names(brand):
    names = {}
    for code, name in brand:
        if code and name:
            names.setdefault(code, set()).add(name)
    return names


@pytest.mark.parametrize("seed", [1, 2])
def test_brand_sets_equal_trying_every_set(spark, seed):
    receipts, items, brand = _made_up(seed)
    names = _names(brand)
    baskets = {}
    for r, code in items:
        if code in names and r in {x[0] for x in receipts}:
            baskets.setdefault(r, set()).add(code)
    want = {}
    for size in range(3, 6):
        for chosen in combinations(sorted({n for v in names.values() for n in v}), size):
            n = sum(any(all(b in names[c] for b, c in zip(chosen, codes, strict=True)) for codes in permutations(held, size))
                    for held in baskets.values())
            if n and n >= 0.1 * len(baskets):
                want[chosen] = (n, pytest.approx(n / len(baskets)))
    rows = habits.brand_sets_bought_together(_star(spark, receipts, items, brand), 0.1).collect()
    assert want and {tuple(r.brands): (r.receipts_together, r.share) for r in rows} == want and len(rows) == len(want)


@pytest.mark.parametrize("seed", [3, 4])
def test_brand_sequences_equal_trying_every_sequence(spark, seed):
    receipts, items, brand = _made_up(seed)
    names, gap = _names(brand), timedelta(days=3)
    events = {(u, b, t) for r, u, t in receipts if u and t for i, code in items if i == r for b in names.get(code, ())}
    users = {e[0] for e in events}
    want, level = {}, {(b,): {(u, t) for u, c, t in events if b == c} for b in {e[1] for e in events}}
    while level:
        grown = {}
        for (done, ends), b in product(level.items(), sorted({e[1] for e in events})):
            reached = {(u, t) for u, c, t in events if c == b and any(v == u and s < t <= s + gap for v, s in ends)}
            if len({u for u, _ in reached}) >= 0.6 * len(users):
                grown[(*done, b)] = reached
        want |= {s: len({u for u, _ in e}) for s, e in grown.items()}
        level = grown
    rows = habits.brand_purchase_sequences(_star(spark, receipts, items, brand), 3, 0.6).collect()
    assert want and {tuple(r.brands): r.users for r in rows} == want and len(rows) == len(want)


def test_sequences_need_a_later_scan_within_the_gap(spark):
    day = timedelta(days=1)
    times = {1: START, 2: START + 7 * day, 3: START + 14 * day + timedelta(microseconds=1), 4: START}
    star = _star(spark, [(r, "u", t) for r, t in times.items()], [(1, "a"), (2, "b"), (3, "c"), (4, "d")], [(c, c.upper()) for c in "abcd"])
    assert sorted(r.brands for r in habits.brand_purchase_sequences(star).collect()) == [["A", "B"], ["D", "B"]]


def _growth_plans(spark, monkeypatch, events, gap, least):
    """The physical plan of each step in which sequences grow, and the sequences found."""
    plans, stored = [], patterns.stored
    monkeypatch.setattr(patterns, "stored", lambda df, job: (job == "grown_sequences" and plans.append(df._jdf.queryExecution().executedPlan().toString()), stored(df, job))[1])
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # shared shuffles show in a plan before it runs
    try:
        table = session.stored(spark.createDataFrame(events, "holder bigint, item bigint, at bigint"), "events")
        return plans, sorted(tuple(r["items"]) for r in patterns.frequent_sequences(table, gap, least).collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_sequences_read_events_and_ends_once_per_step(spark, monkeypatch):
    plans, found = _growth_plans(spark, monkeypatch, [(1, 7, 0), (1, 7, 1), (1, 7, 2), (None, 7, 0), (None, 7, 1)], 5, 1)
    assert found == [(7, 7), (7, 7, 7)]
    assert all(sum("FileScan" in line and "at#" in line for line in plan.splitlines()) == 1 for plan in plans)
    assert all(sum("FileScan" in line and "first#" in line for line in plan.splitlines()) == 1 for plan in plans[1:])


def test_sequences_grow_only_where_two_overlap(spark, monkeypatch):
    plans, found = _growth_plans(spark, monkeypatch, [(1, 1, 0), (1, 2, 1), (1, 3, 50), (1, 4, 51)], 5, 1)
    assert found == [(1, 2), (3, 4)] and len(plans) == 1


@pytest.mark.parametrize(("job", "operator"), [("brand_purchase_sequences", "frequent_sequences"), ("brand_sets_bought_together", "frequent_sets")])
def test_patterns_grow_from_numbers_instead_of_names(spark, monkeypatch, job, operator):
    given, plain = [], getattr(habits, operator)
    monkeypatch.setattr(habits, operator, lambda rows, *a, **k: given.append(rows) or plain(rows, *a, **k))
    getattr(habits, job)(_star(spark, *_made_up(1)))
    types = dict(given[0].dtypes)
    assert (types["holder"], types["item"]) == ("bigint", "bigint")


def test_only_sets_that_can_grow_are_kept_between_steps(spark, monkeypatch):
    rng, kept, stored = random.Random(6), [], patterns.stored
    baskets = [set(rng.sample(range(9), rng.randrange(1, 6))) for _ in range(60)]
    want = {s: n for size in range(1, 6) for s in combinations(range(9), size) if (n := sum(b >= set(s) for b in baskets)) >= 6}
    monkeypatch.setattr(patterns, "stored", lambda df, job: (table := stored(df, job), job == "grown_sets" and kept.append(table))[0])
    rows = spark.createDataFrame([(h, i, None) for h, b in enumerate(baskets) for i in b], "holder bigint, item bigint, choices array<string>")
    assert {tuple(r["items"]): r.holders for r in patterns.frequent_sets(rows, 6).collect()} == want and max(map(len, want)) > 2
    grown = [r for table in kept for r in table.collect()]
    assert grown and all(tuple(r["items"]) in want and (*r["items"][1:], x["item"]) in want for r in grown for x in r["rest"])


def test_sets_are_the_same_in_many_tasks(spark, monkeypatch):
    star = _star(spark, *_made_up(2))
    once = sorted(map(str, habits.brand_sets_bought_together(star, 0.1).collect()))
    dealt, tasks = patterns.dealt, []
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(patterns, "dealt", lambda df, rows, *keys: tasks.append(rows) or dealt(df, rows, *keys))
    assert sorted(map(str, habits.brand_sets_bought_together(star, 0.1).collect())) == once and max(tasks) > 10


def test_no_rows_give_no_patterns(spark):
    star = _star(spark, [], [], [])
    assert habits.brand_sets_bought_together(star).collect() == habits.brand_purchase_sequences(star).collect() == []


@pytest.mark.parametrize("at_least", [0.3, 0.5, 0.8, 1.0])
def test_most_similar_sets_equal_comparing_all(spark, at_least):
    rng = random.Random(5)
    draw = lambda n: sorted({tuple(sorted({w for w in (rng.choice("aaabbcdefghij") for _ in range(rng.randrange(1, 8)))})) for _ in range(n)})
    queries, known = draw(60), draw(40)
    want = set()
    for q in queries:
        scores = {k: len(set(q) & set(k)) / len(set(q) | set(k)) for k in known}
        want |= {(q, k, s) for k, s in scores.items() if s == max(scores.values()) and s >= at_least}
    frame = lambda sets: spark.createDataFrame([(list(s),) for s in sets], "words array<string>")
    rows = most_similar_sets(frame(queries), frame(known), at_least).collect()
    assert {(tuple(r["query"]), tuple(r["match"]), r.similarity) for r in rows} == want and len(rows) == len(want)


def test_wordings_ignore_case_order_and_punctuation(spark):
    items = spark.createDataFrame(
        [("new", "Crème, MILD!"), ("new", "mild crème crème"), ("new", "other"), ("new", None), ("old", "mild-crème"), ("far", "mild x y z"), ("mute", "?!")],
        "barcode string, description string")
    brand = spark.createDataFrame([("old", "A"), ("old", "B"), ("far", None)], "barcode string, name string")
    assert [tuple(r) for r in habits.likely_products_of_unknown_barcodes(items, brand).collect()] == [("new", "old", 1.0, 4)]
