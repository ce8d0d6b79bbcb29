"""Alike documents, ranked lexical search and the conversation trie against plain Python on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from receiptlens.llm import lexical_search, ngram_join, ngrams, prefix_trie


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def _shingles(text, size=5):
    words = re.findall("[^\x20\x09-\x0D]+", _lower(text))
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def _made_up_documents():
    """Texts that are copies of a few others with some words changed, and odd rows."""
    draw = random.Random(3)
    bases = [" ".join(f"w{draw.randrange(60)}" for _ in range(draw.choice([3, 8, 30, 120]))) for _ in range(40)]
    rows = []
    for i in range(500):
        words = draw.choice(bases).split()
        for _ in range(draw.choice([0, 0, 1, 1, 2, 3, 6])):
            words[draw.randrange(len(words))] = f"e{draw.randrange(200)}"
        rows.append((1000 - i, draw.choice([" ", "\n", "  "]).join(words)))
    odd = [(-1, None), (-2, ""), (-3, " \t"), (None, rows[5][1]), (7, "a b"), (8, "A  b"), (9, "É b c d e"), (9, "É b c d e"), (10, "é b c d e")]
    return rows + odd


def test_alike_documents(spark):
    rows = _made_up_documents()
    sets, root = [_shingles(text) for _, text in rows], list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (name, _) in enumerate(rows):
        if name is not None:
            least[find(i)] = min(name, least.get(find(i), name))
    want = [(name, len(sets[i]), least.get(find(i))) for i, (name, _) in enumerate(rows)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, digest string")
    assert sorted(map(tuple, ngram_join.alike_documents(df).collect()), key=str) == sorted(want, key=str)
    assert ngram_join.alike_documents(df.limit(0)).count() == 0


def test_hashed_ngrams_tell_word_sequences_apart():
    draw = random.Random(5)
    texts = [" ".join(draw.choice(["a", "b", "ab", "\x00a", "é"]) for _ in range(draw.randrange(12))) for _ in range(400)]
    found = defaultdict(set)
    for text in texts:
        words, grams = ngrams.hashes(text, 3)
        assert len(words) == len(text.split())
        for gram, value in zip([tuple(text.split()[i:i + 3]) for i in range(len(grams))], grams.tolist(), strict=True):
            found[value].add(gram)
    assert len(found) > 50 and all(len(grams) == 1 for grams in found.values())


def test_ranked_documents(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK", 7)
    draw = random.Random(6)
    text = lambda n: draw.choice([" ", "-", ". "]).join(draw.choice(["The", "x9", "naïve", "日本", "q"]) + str(int(draw.paretovariate(0.6)) % 90) for _ in range(n))
    documents = [(i, text(draw.randrange(60))) for i in range(400)] + [(-1, None), (-2, "..."), (None, "The1 q1 q1"), (5, "q1"), (5, "q1")]
    queries = [(i, text(draw.randrange(1, 12))) for i in range(18)] + [(3, "The1"), (None, "q1 Q1"), (40, None), (41, "unheard")]
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", _lower(t))
    counts = [Counter(terms(t)) for _, t in documents]
    n, length, held = sum(map(bool, counts)), sum(c.total() for c in counts), Counter(w for c in counts for w in c)
    want = []
    for item, query in queries:
        scores = []
        for (name, _), c in zip(documents, counts, strict=True):
            m = 50 + 50 * c.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m))
                        for w in set(terms(query)) if w in c)
            if score > 0:
                scores.append((-score, name is None, name))
        want += [(item, rank, name, -score) for rank, (score, _, name) in enumerate(sorted(scores)[:50], 1)]
    got = lexical_search.ranked_documents(
        spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(queries, "item_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert lexical_search.ranked_documents(empty, spark.createDataFrame(queries, "item_id long, text string")).count() == 0


@pytest.mark.parametrize("longest", [5, 300])
def test_conversation_trie(spark, monkeypatch, longest):
    monkeypatch.setattr(prefix_trie, "PART_TURNS", 50)
    draw = random.Random(7)
    said = {i: [("user", "x" * draw.choice([1, 1, 1, 1, 1, 1, 2])) for _ in range(draw.choice([0, 3, longest]))] for i in range(20)}
    said |= {i + 20: turns[:draw.randrange(len(turns) + 1)] for i, turns in said.items()}  # made-up conversations cut short
    members, children = defaultdict(list), Counter()
    for name, turns in said.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(name)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = Counter(), Counter()
    for node, names in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(names) - 1) * len(node[-1][1]) if node else 0
    want = [(min(names), len(node), min(members[node[:-1]]) if node else None, len(names), children[node], leaves[node], saved[node],
             hashlib.sha256(",".join(str(n) for n in sorted(names) if len(said[n]) == len(node)).encode()).hexdigest())
            for node, names in members.items()]
    rows = [(name, 3 * i, *turn) for name, turns in said.items() for i, turn in enumerate(turns)] + [(None, 1, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = prefix_trie.conversation_trie(turns, spark.createDataFrame([(n,) for n in said], "conv_id long"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert prefix_trie.conversation_trie(turns.limit(0)).count() == 0
