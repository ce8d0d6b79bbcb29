"""Near duplicates, repeated passages, fingerprints, languages and the source mix on made-up documents."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from receiptlens.llm import fingerprints, language, mixing, passages, simhash

COLUMNS = "doc_id long, text string, lang string, source string, fp string"


def words(draw: random.Random, n: int, pool: int = 5000) -> list[str]:
    return [f"w{draw.randrange(pool)}" for _ in range(n)]


def naive_fingerprint(text: str) -> int:
    parts = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    for blank in "\t\n\x0b\x0c\r":
        parts = parts.replace(blank, " ")
    parts = [p for p in parts.split(" ") if p]
    shingles = [" ".join(parts[i:i + 3]) for i in range(max(1, len(parts) - 2))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_equals_its_definition():
    draw = random.Random(3)
    for text in ["", " \n", "One", "one two", "A b\tÄ c\x0bd a b Ä", " ".join(words(draw, 300))]:
        assert simhash.fingerprint(text) == naive_fingerprint(text)


@pytest.mark.parametrize("paired", [64, 3])
def test_links_connect_exactly_the_close_fingerprints(spark, paired):
    draw = random.Random(4)
    values = {draw.getrandbits(64) for _ in range(30)}
    while len(values) < 900:
        near = draw.choice(sorted(values)[:300])
        for _ in range(draw.randint(1, 3)):
            near ^= 1 << draw.randrange(64)
        values.add(near)
    order = np.array(sorted(values), "uint64")
    root = list(range(len(order)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, value in enumerate(order):
        for j in np.flatnonzero(np.bitwise_count(order ^ value) <= 2):
            root[find(i)] = find(int(j))
    signed = order.view("int64").tolist()
    links = simhash.close_links(spark.createDataFrame([(v,) for v in signed], "fp long"), paired)
    labels = {r.node: r.label for r in simhash.component_labels(links).collect()}
    groups = defaultdict(set)
    for i, value in enumerate(signed):
        groups[find(i)].add(value)
    for members in groups.values():
        assert {labels.get(v, v) for v in members} == {min(members)}


def test_near_duplicates_of_odd_rows(spark):
    text = " ".join(words(random.Random(5), 400))
    rows = [(5, text), (3, text), (3, text), (9, text + " end"), (7, None), (8, ""), (None, ""), (1, "Alone here now")]
    df = spark.createDataFrame([(i, t, None, None, "x") for i, t in rows], COLUMNS)
    got = [(r.doc_id, r.component_id) for r in simhash.near_duplicates(df).collect()]
    assert sorted(got, key=str) == sorted([(5, 3), (3, 3), (3, 3), (9, 3), (7, 7), (8, 7), (None, 7), (1, 1)], key=str)
    kept = simhash.one_of_each(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 7]
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_repeated_passages_are_found_and_cut(spark):
    draw = random.Random(6)
    shared = words(draw, 70)
    edited = shared[:35] + ["changed"] + shared[36:]
    short = words(draw, 40)
    docs = {
        1: words(draw, 200) + shared + words(draw, 100), 2: words(draw, 80) + shared + words(draw, 90),
        3: edited + words(draw, 300), 4: words(draw, 100) + short + words(draw, 100), 5: words(draw, 60) + short + words(draw, 100),
        6: shared, 7: [], 8: words(draw, 100) * 2,
    }
    rows = [(i, " ".join(w), None, None, "x") for i, w in docs.items()] + [(9, " ".join(docs[1]), None, None, "x"), (10, None, None, None, None)]
    df = spark.createDataFrame(rows, COLUMNS)
    found = {r.doc_id: r for r in passages.repeated_passages(df).collect()}
    assert set(found) == {2, 3, 6, 9}
    assert (found[2].start_word, found[2].end_word, found[2].kept_doc_id) == (80, 150, 1)
    assert found[3].start_word == 0 and 65 <= found[3].end_word <= 72
    assert found[9].whole and not found[6].whole
    cut = {r.doc_id: r.text for r in passages.without_repeats(df).collect()}
    assert cut[2] == " ".join(docs[2][:80] + docs[2][150:]) and cut[4] == " ".join(docs[4])
    assert set(cut) == {1, 2, 3, 4, 5, 7, 8, 10}
    assert passages.repeated_passages(df.limit(0)).count() == 0


def test_passages_are_cut_once_from_each_text(spark):
    df = spark.createDataFrame([(1, "Made-up words.")], "doc_id long, text string")
    plan = passages.without_repeats(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("EvalPython [cut_text(") == 1


@pytest.mark.parametrize("part", [4096, 3])
def test_passages_are_found_behind_partial_copies(spark, monkeypatch, part):
    monkeypatch.setattr(passages, "BLOCK", 4)
    monkeypatch.setattr(passages, "PART", part)
    draw, rows, expected = random.Random(9), [], {}
    for group in range(0, 600, 10):
        passage = words(draw, 50, 10**6)
        parts = [passage[:40]] * 3 + [passage[10:]] * 3 + [passage] * 2
        rows += [(group + i, " ".join(words(draw, 60, 10**6) + part + words(draw, 60, 10**6)), None, None, None) for i, part in enumerate(parts)]
        expected[group + 7] = (60, 110, group + 6)
    found = passages.repeated_passages(spark.createDataFrame(rows, COLUMNS)).collect()
    assert {r.doc_id: (r.start_word, r.end_word, r.kept_doc_id) for r in found} == expected


def test_blocks_of_windows_are_matched_a_few_rows_at_a_time():
    draw, rows = np.random.default_rng(11), []
    for pair in range(30):
        around = draw.integers(1, 1 << 16, passages.AROUND).astype("<u2").tobytes()
        rows += [(pair // 4, pair % 4, 0, first, 0, 0, around, False) for first in (1, 2)]
        rows += [(pair // 4, pair % 4, 0, 100 + pair, 500, 500, around, True)]
    frame = pd.DataFrame(rows, columns=["key", "i", "j", "first", "place", "last", "around", "unsettled"])
    for size in (1, 2, 7, len(frame)):
        parts = list(passages._matched_blocks(frame.iloc[at:at + size] for at in range(0, len(frame), size)))
        assert max(map(len, parts)) <= size
        found = pd.concat(parts)
        assert found["doc_id"].tolist() == list(range(100, 130))
        assert set(found["kept_doc_id"]) == {1}


def test_keys_stand_for_the_least_hashes_of_every_stretch():
    draw = random.Random(10)
    hashes = np.array([draw.randrange(1, 60) << 24 for _ in range(300)], "uint64")
    places, starts = passages.compact_windows(hashes, 46)
    for start in range(300 - 46 + 1):
        assert places[np.searchsorted(starts, start, "right") - 1] == start + int(hashes[start:start + 46].argmin())


def test_recall_of_edited_passages_against_all_pairs(spark):
    draw, texts = random.Random(11), {}
    for i in range(0, 800, 2):
        passage = words(draw, draw.randint(50, 90), 10**6)
        edited = list(passage)
        if i % 4:
            edited[draw.randrange(len(edited))] = "edited"
        for doc_id, part in ((i, passage), (i + 1, edited)):
            texts[doc_id] = words(draw, 40, 10**6) + part + words(draw, 40, 10**6)
    shingles = {i: [tuple(t[at:at + 5]) for at in range(len(t) - 4)] for i, t in texts.items()}
    stretches = {i: [frozenset(s[at:at + 46]) for at in range(len(s) - 45)] for i, s in shingles.items()}
    owners = defaultdict(set)
    for i, s in shingles.items():
        for shingle in s:
            owners[shingle].add(i)
    pairs = {(a, b) for found in owners.values() for a in found for b in found if a < b}
    similar = {b for a, b in pairs if any(100 * len(x & y) >= 80 * len(x | y) for x in stretches[a] for y in stretches[b])}
    rows = [(i, " ".join(t), None, None, None) for i, t in texts.items()]
    found = {r.doc_id for r in passages.repeated_passages(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert found <= similar and len(found) >= 0.95 * len(similar)
    assert {i for i in similar if i % 4 == 1} <= found  # the exact ones


def test_multiset_fingerprints(spark):
    rows = [("One.\nTwo.\nThree.", "Three.\nOne.\nTwo.", "Far away."), ("One.\nTwo.", "One.", None), (None, "", "x"), ("A. " * 40, "A. " * 40, "")]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, edited_text string, next_text string")
    got = {r.doc_id: r for r in fingerprints.version_fingerprints(df).collect()}
    assert got[0].fingerprint == got[0].edited_fingerprint and got[0].near_edited == 1 and got[0].near_next < 0.5
    assert got[1].fingerprint != got[1].edited_fingerprint and 0.3 < got[1].near_edited < 1
    assert got[2].near_edited == 1 and got[2].n_chars == 0
    a, b, both = (fingerprints.fingerprint(fingerprints.paragraphs(F.lit(t))) for t in ("One.\nTwo.", "Three.", "Two.\nThree.\nOne."))
    row = spark.range(1).select((fingerprints.combined(a, b) == both).alias("added"), (fingerprints.combined(both, b, removed=True) == a).alias("taken")).first()
    assert row.added and row.taken


def test_language_of_mixed_and_odd_texts(spark):
    # Made-up languages with different letters and one with a script of its own.
    draw = random.Random(7)
    letters = {"aa": "abcde", "bb": "uvwxyz", "cc": "абвгд"}
    text = lambda lang, n: " ".join("".join(draw.choices(letters[lang], k=5)) for _ in range(n))
    rows = [(i, text(lang, 60), lang, None, None) for i in range(90) for lang in [sorted(letters)[i % 3]]]
    odd = [(100, None, "aa", None, None), (101, "123 !? ½ ② Ⅷ", None, None, None), (102, text("aa", 80) + " " + text("bb", 40), None, None, None), (102, "", "bb", None, None)]
    df = spark.createDataFrame(rows + odd, COLUMNS)
    got = language.identified(df).collect()
    known = {i: lang for i, _, lang, _, _ in rows}
    assert all(r.lang_pred == known[r.doc_id] for r in got if r.doc_id < 100)
    rest = [(r.doc_id, r.lang_pred, r.spans) for r in got if r.doc_id >= 100]
    assert sorted(rest) == [(100, "und", 0), (101, "und", 0), (102, "aa", 2), (102, "und", 0)]
    assert language.with_known_language(df).count() == 91
    assert language.identified(df.limit(0)).count() == 0


def test_copies_of_a_text_count_once_in_the_language_model(spark):
    rows = [("abc abd", "aa"), ("uvw uvx", "bb")]
    once, often = (language.fit(spark.createDataFrame(rows + rows[:1] * n, "text string, lang string")) for n in (0, 50))
    assert once.groups == often.groups and np.array_equal(once.evidence, often.evidence)


def test_one_switch_between_two_languages_that_are_not_the_best_overall():
    model = language.LanguageModel(["aa", "bb", "cc"], {}, {})
    assert model.label(np.array([[0.0, 11.0, -20.0], [0.0, -20.0, 11.0]])).tolist() == [1, 2]


def naive_targets(sizes: dict, weights=(5, 2, 1), passes=3) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), float(sum(sizes.values()))
    while open_:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = {s for s in open_ if share[s] > passes * sizes[s]}
        if not above:
            return target | share
        for s in above:
            target[s] = passes * sizes[s]
            left -= target[s]
        open_ -= above
    return target


def test_mix_meets_its_targets(spark):
    draw = random.Random(8)
    sources = {"b": 5, "a": 40, "ä": 60, "c": 30, None: 20, "none": 0}
    rows = [(i, " ".join(words(draw, draw.randint(1, 50))), None, s, None) for i, s in enumerate(s for s, n in sources.items() for _ in range(n))]
    rows += [rows[50], rows[50], (900, None, None, "none", None), (901, " \n", None, "none", None)]
    df = spark.createDataFrame(rows, COLUMNS)
    sizes = defaultdict(int)
    for _, text, _, source, _ in rows:
        sizes[source] += len((text or "").split())
    targets = naive_targets(sizes)
    source_of = {r[0]: r[3] for r in rows}
    got, taken = mixing.mixed(df).collect(), defaultdict(int)
    assert len(got) == len(rows)
    for r in got:
        assert r.target == pytest.approx(targets[source_of[r.doc_id]]) and r.taken <= 3 * r.size
        taken[source_of[r.doc_id]] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 1 for s in targets)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mixed(df.repartition(5)).collect()))
    copies = mixing.training_documents(df)
    assert copies.columns == df.columns
    assert sum(len(r.text.split()) for r in copies.collect()) == sum(taken.values())
    assert mixing.mixed(df.limit(0)).count() == 0
