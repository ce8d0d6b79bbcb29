"""WARC archives, main text of pages and top-k search on made-up rows."""

from __future__ import annotations

import io
import random

import numpy as np
import pytest
import zstandard

from receiptlens.llm import html_text, top_k, warc
from receiptlens.session import run_dir


def test_archives_give_pages_back(spark):
    draw = random.Random(1)
    rows = [(i, f"http://example.org/{i} x", "<p>" + " ".join(f"w{draw.randrange(300)}" for _ in range(200))) for i in range(300)]
    rows += [(400, None, rows[0][2]), (401, "http://e.org/\r\nX: y", None), (402, "u", ""), (402, "u", ""), (None, "u", "alone"), (500, "u", "é" * 70_000)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, revisit string")
    got = warc.archived_pages(df, run_dir(spark, "test_archives")).collect()
    assert len(got) == len(rows) and all(r.problem is None for r in got)
    by_id = {r.page_id: r for r in got}
    assert (by_id[0].record_type, by_id[0].refers_to, by_id[0].payload_bytes) == ("revisit", 400, len(rows[0][2]))
    assert by_id[400].record_type == "response" and by_id[401].refers_to == 402
    assert by_id[500].payload_bytes == 140_000 and by_id[None].record_type == "response"
    assert warc.archived_pages(df.limit(0), run_dir(spark, "test_archives")).count() == 0


def test_broken_archives_are_reported(spark):
    record = warc.record_bytes(1, "http://e.org", "text", None, False)
    good = b"".join(warc.frames(iter([record] * 20)))
    wrong = zstandard.compress(record.replace(b"text", b"tent"))
    longer = zstandard.compress(record + b"x")
    files = [("good", good), ("cut", good[:-3]), ("none", b""), ("other", b"plain text"), ("digest", wrong), ("length", longer)]
    problems = {}
    for r in warc.read_archives(spark.createDataFrame(files, "path string, content binary")).collect():
        problems.setdefault(r.path, []).append(r.problem)
    assert problems["good"] == [None] * 20 and "none" not in problems
    assert problems["cut"][:-1] == [None] * 19 and "cut off" in problems["cut"][-1]
    assert "no frame" in problems["other"][0] and "digest" in problems["digest"][0] and "length" in problems["length"][0]
    plain = b"".join(warc.frames(iter([record])))  # too few records for a dictionary: any Zstandard reader can read it
    assert zstandard.ZstdDecompressor().stream_reader(io.BytesIO(plain), read_across_frames=True).read() == record


PAGE = """<html><head><title>no</title></head><body><nav><ul><li><a href=/>Home</a></ul></nav><div class="ad">Buy &amp; save</div>
<article><h1>A  title</h1><p><b>Bo</b>ld &eacute;<br>line<p>Second<script>var t="</p>";</script> one<form>no <input></form>
<section class="comments"><p>Reader says no</p></section></article><footer>&copy; us</footer></body></html>"""


def _words(html):
    """All text of a page's blocks, in order."""
    nodes = html_text.parsed(html)
    read = lambda n: " ".join(i if isinstance(i, str) else read(i) for i in nodes[n].items)
    return " ".join(read(0).split())


@pytest.mark.parametrize("html, text", [
    ("<p>One.</p><script>if (i <n) { } // don't\n</script><p>Two.</p>", "One. Two."),
    ("<p>One.</p><style>a:before { content: '<b' }</style><p>Two.</p>", "One. Two."),
    ('<p class="a"">Mid.</p><p>End.</p>', "Mid. End."),
    ("<p title=don't>Mid.</p><p>It's.</p>", "Mid. It's."),
    ("<p title = 'a > b' hidden>Mid.</p>", "Mid."),
    ("<p title=>Mid.</p><p =x>End.</p>", "Mid. End."),
    ("<p>a < b and c<5 > d</p>", "a < b and c<5 > d"),
    ("<SCRIPT>'</SCRIPT >x<script>\"</script-x></script>y", "x y"),
])
def test_odd_markup_neither_leaks_nor_loses_text(html, text):
    assert _words(html) == text


def test_scripts_full_of_quotes_and_brackets():
    draw = random.Random(4)
    for _ in range(300):
        parts, words = [], []
        for i in range(draw.randrange(1, 8)):
            noise = "".join(draw.choice(["<", "'", '"', ">", "<p", "</", "=", " ", "n", "<!--", "&"]) for _ in range(draw.randrange(12)))
            tag = draw.choice(["script", "style"])
            parts.append(f"<{tag}>{noise}</{tag}><p>w{i}</p>")
            words.append(f"w{i}")
        assert _words("".join(parts)) == " ".join(words)


def test_main_text(spark):
    rows = [(i, "u", PAGE.replace("Second", f"Second {i}")) for i in range(40)]
    odd = [(100, None, None), (101, "u", ""), (102, "u", "<article><p>Cut off here <b"), (103, "u", "<article>" + "<div>" * 20 + "deep")]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], "page_id long, url string, html string, text string")
    got = {r.page_id: r for r in html_text.page_texts(df).collect()}
    for i in range(40):
        assert got[i].text == f"A title Bold é line Second {i} one" and got[i].n_chars == len(got[i].text)
    assert got[100].text == got[101].text == "" and got[102].text == "Cut off here" and got[103].text == "deep"
    assert html_text.page_texts(df.limit(0)).count() == 0


def test_copies_of_a_page_count_once_in_the_content_model(spark):
    pages = [(PAGE,), (PAGE.replace("Second", "Other"),)]
    once, often = (html_text.fit(spark.createDataFrame(pages + pages[:1] * n, "html string")) for n in (0, 50))
    assert once.usual == often.usual and once.speaks == often.speaks


@pytest.mark.parametrize("html, text", [
    ("<div><form><div>no</div> no</div><p>Rest", "Rest"),
    ("<form>no<form>no</form><p>Rest", "Rest"),
    ("<form><div>no</form><p>Rest", "Rest"),
    ("<head><title>no</title><meta name=a><p>Rest", "Rest"),
    ("<head><title>no</title> Rest", "Rest"),
    ("<head><link href=a></head><body><svg><g><svg></svg>no</g></svg>Rest", "Rest"),
    ("<ul><li><button>no<li>no</ul>Rest", "Rest"),
])
def test_elements_left_out_end_where_browsers_end_them(html, text):
    parts = [item for node in html_text.parsed(html) for item in node.items if isinstance(item, str)]
    assert "".join(parts).strip() == text


@pytest.mark.parametrize("block", [4096, 16])
def test_top_k_equals_comparing_all(spark, monkeypatch, block):
    monkeypatch.setattr(top_k, "VECTOR_BLOCK", block)
    monkeypatch.setattr(top_k, "QUERY_BLOCK", max(2, block // 8))
    draw = random.Random(2)
    vectors = {i: [round(draw.gauss(0, 1), 1) for _ in range(6)] for i in range(0, 400, 2)}
    vectors |= {i: vectors[0] for i in (401, 403, 405)}
    rows = list(vectors.items()) + [(0, vectors[0]), (500, None), (501, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (502, [float("nan")] * 6), (503, [float("inf")] * 6), (None, [1.0] * 6), (550, [1.0] * 7)]
    got = top_k.exact_top_k(spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, score int"))
    whole = {i: [int(256 * x // 1) for x in v] for i, v in vectors.items()}
    expected = []
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


@pytest.mark.parametrize("size", [10, 10**5, 10**8])
def test_best_in_block_is_exact_for_whole_numbers_of_any_size(size):
    draw = np.random.default_rng(3)
    vectors = draw.integers(-size, size, (300, 6))
    vectors[40:90] = vectors[40]  # many equal scores
    ids = np.arange(300) * 2
    found = [np.concatenate(c) for c in zip(*top_k.best_in_block(ids[::3], vectors[::3].astype("float64"), ids, vectors.astype("float64"), 5), strict=True)]
    scores = vectors @ vectors.T
    expected = [(ids[q], ids[i], scores[q, i]) for q in range(0, 300, 3) for i in sorted(set(range(300)) - {q}, key=lambda i: (-scores[q, i], i))[:5]]
    assert sorted(zip(*found, strict=True)) == sorted(expected)


def test_top_k_search_runs_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(top_k, "VECTOR_BLOCK", 16)
    vectors = spark.range(400).selectExpr("id AS vec_id", "array(id / 400, 1 - id / 400) AS embedding")
    found = top_k.exact_top_k(vectors)
    # Adaptive execution joins partitions by their bytes, unless their number is given.
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().toString()
    assert found.count() == 8 * 5
