"""Byte-level BPE against the tiktoken library, and token counts after edits against full encoding."""

from __future__ import annotations

import base64
import gc
import hashlib
import os
import random
import tracemalloc
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F

from receiptlens.llm import bpe, token_counts

# Made-up pieces that meet the split pattern's special cases.
PIECES = ["a", "e", "th", "ß", "é", "日本", "한", "\U0001f600", " ", "  ", "\n", "\t", "'s", "'", "re", "1", "23", "!!", "й", "‍",
          "\x00", "\x1c", "\x85", " ", "　", "word", " the", "aaa"]


@pytest.fixture(scope="module")
def rank_file() -> bytes:
    return (Path(os.environ["TOKENIZER_DIR"]) / bpe.MULTILINGUAL_RANKS).read_bytes()


@pytest.fixture(scope="module")
def library(rank_file):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_tokenised_rows_keep_their_other_columns(spark, library):
    rows = [(1, None, "b", [1]), (1, "Two  words", None, None), (None, "ß日", "a", [])]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, marks array<int>").withColumn("one", F.lit(1))
    got = bpe.tokenised(df, bpe.load_ranks(spark))
    assert "Arrow" not in got._jdf.queryExecution().executedPlan().toString()  # many long texts at a time fill the memory
    assert got.columns == ["doc_id", "lang", "marks", "one", "token_ids", "decodes", "n_tokens"]
    ids = [library.encode_ordinary(r[1] or "") for r in rows]
    assert [tuple(r) for r in got.collect()] == [(a, c, d, 1, i, True, len(i)) for (a, _, c, d), i in zip(rows, ids, strict=True)]


def random_text(draw: random.Random, most: int) -> str:
    return "".join(draw.choice(PIECES) for _ in range(draw.randint(0, most)))


def test_encoding_equals_the_library_and_decodes(rank_file, library):
    coder, draw = bpe.Transducer(rank_file, max_states=500, max_pieces=300), random.Random(1)
    for text in ["", "a" * 5000, " " * 3000 + "x", *(random_text(draw, 40) for _ in range(4000))]:
        ids = coder.encode(text)
        assert ids == library.encode_ordinary(text)
        assert "".join(coder.decode_text(ids)) == text


def test_memory_of_the_encoder_is_small_after_many_different_words(rank_file):
    # Made-up words, nearly all of them different, as names and misspellings are in a large corpus.
    tokens = [base64.b64decode(line.split()[0]) for line in rank_file.splitlines()]
    parts, draw = [t.decode() for t in tokens if t.isalpha() and len(t) > 2], random.Random(3)
    text = " ".join("".join(draw.choices(parts, k=3)) for _ in range(20_000))
    coder = bpe.Transducer(rank_file, max_pieces=1000)
    tracemalloc.start()
    coder.encode(text)
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 60e6


def test_processes_keep_no_encoder_for_later_steps(spark):
    def encoders(batches):
        for batch in batches:
            yield pd.DataFrame({"n": [sum(type(o).__name__ == "Transducer" for o in gc.get_objects())] * len(batch)})

    df, ranks = spark.range(8).repartition(4).selectExpr("id doc_id", "'Made-up words.' text"), bpe.load_ranks(spark)
    bpe.tokenised(df, ranks).collect()
    assert {r.n for r in df.mapInPandas(encoders, "n long").collect()} == {0}


def test_utf8_stream_holds_back_open_characters():
    stream, data = bpe.Utf8Stream(), "aß日\U0001f600z".encode()
    assert "".join(stream.feed(data[i:i + 1]) for i in range(len(data))) + stream.end() == "aß日\U0001f600z"


def test_round_trip_rows(spark, library):
    texts = ["Two words", "", None, "Two words", "ß" * 3000]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")  # a clashing column name
    ranks = bpe.load_ranks(spark)
    got = {r.doc_id: r for r in bpe.byte_bpe_round_trip(df, ranks).collect()}
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert bpe.byte_bpe_round_trip(df.limit(0), ranks).count() == 0
    again = df.select("doc_id", bpe.decoded_text(bpe.token_ids(F.col("text"), ranks), ranks).alias("t")).collect()
    assert {r.doc_id: r.t for r in again} == {i: t or "" for i, t in enumerate(texts)}
    assert all(r.decodes for r in bpe.tokenised(df, ranks).collect())


def test_counts_follow_random_edits(rank_file, monkeypatch):
    monkeypatch.setattr(token_counts, "LEAF_CHARS", 12)
    coder, draw = bpe.Transducer(rank_file), random.Random(2)
    counter = token_counts.TokenCounter(coder, max_words=200)
    for _ in range(3000):
        text = random_text(draw, 100)
        tree = token_counts.CountTree.of(text, counter)
        for _ in range(3):
            edit = (draw.randint(-2, len(text) + 3), draw.randint(0, 30), random_text(draw, 8))
            text, _ = token_counts.apply_edit(text, tree, edit, counter)
            assert (tree.tokens[1], tree.chars[1]) == (len(coder.encode(text)), len(text))


def test_edited_counts_rows(spark, library):
    long = "Plain words in a row. " * 400
    rows = [(1, long, [(10, 5, " new")]), (2, None, None), (3, "word", []), (3, "word", [(0, 4, "")])]
    df = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:long,removed:long,inserted:string>>")
    ranks = bpe.load_ranks(spark)
    got = token_counts.edit_aware_token_counts(df, ranks).collect()
    stored = df.withColumn("kept", token_counts.count_trees(F.col("text"), ranks))
    assert sorted(token_counts.edit_aware_token_counts(stored, ranks, "kept").collect()) == sorted(got)
    first = next(r for r in got if r.doc_id == 1)
    assert first.edited_n_tokens == len(library.encode_ordinary(long[:10] + " new" + long[15:]))
    assert first.reencoded_chars < 1000
    assert sorted((r.doc_id, r.n_tokens, r.edited_n_tokens) for r in got if r.doc_id > 1) == [(2, 0, 0), (3, 1, 0), (3, 1, 1)]
