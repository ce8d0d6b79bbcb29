"""Main text of web pages by a tree-structured graphical model.

The elements of a page form a tree, and each is either content or not. An element's own
tag and names (its class, id and role) tell how it follows its parent: content mostly holds
content, an article starts some, a menu ends it. How much text it holds, and how much of that is
links, speaks for one of the two whatever stands above. Sum-product messages
passed from the leaves up and from the root down give every element's probability of being
content given the whole page, and the text under elements above one half is the main text.

The model is a table of counts from labelled pages. Labels come from pages that mark their
article with HTML's own elements; a small set of counts for well-known tags and class words
stands in for pages that the sample lacks. Elements that never hold readable text (scripts,
styles, forms and the like) are left out while parsing.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from receiptlens.llm.storage import table

SAMPLE_PAGES = 2000  # at most about so many labelled pages are counted

# A quote opens an attribute's value only directly after the equals sign; elsewhere it is a character like any other.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>"'][^\s>]*+)?+)*+"""
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    rf"|<(/?)([A-Za-z][^\s/>]*)({ATTRIBUTES})(?:>|\Z)", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_WORDS = re.compile(r"[A-Za-z][a-z]*").findall

RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp", "noembed", "noframes"}
DROPPED = RAW | {"form", "button", "select", "option", "svg", "canvas", "object", "audio", "video", "head", "datalist"}
UNNESTED = {"form", "button", "select", "option"}  # never inside another of their kind
IN_HEAD = {"html", "head", "title", "style", "script", "noscript", "template", "noframes", "base", "basefont", "bgsound", "link", "meta"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
    "label", "mark", "nobr", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
    "tt", "u", "var", "wbr", "img",
}
BLOCK_ENDS_P = {
    "address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figcaption", "figure", "footer", "h1",
    "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul",
}
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = {"ul", "ol", "dl", "table", "article", "section", "div", "main", "body"}

# Elements and names that mark a page's own article, and those that mark what stands around it.
ARTICLE = {"article", "main"}
AROUND = {"nav", "header", "footer", "aside", "menu", "dialog"}
ARTICLE_WORDS = {"article", "content", "post", "entry", "story", "body", "text", "main"}
AROUND_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "byline", "comment", "comments", "consent",
    "cookie", "cookies", "copyright", "disqus", "footer", "header", "login", "masthead", "menu", "nav", "navbar", "navigation",
    "newsletter", "notice", "pager", "pagination", "popup", "promo", "recommended", "related", "reply", "replies", "respond",
    "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "tags", "toolbar", "widget",
}
PRIOR = 200.0  # elements' worth of counts behind each well-known tag and word
PAGE_ELEMENTS = 100
PLAIN = -14.0  # log chance that a plain wrapper differs from its parent
SMOOTHING = 20.0  # and behind the assumption that a feature says nothing

TEXT = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])


@dataclass
class Node:
    """An element, with its text and children in page order."""

    tag: str
    words: frozenset[str]
    parent: int
    items: list[str | int] = field(default_factory=list)
    letters: int = 0
    linked: int = 0


def parsed(html: str) -> list[Node]:
    """The block elements of a page as a tree in page order; inline markup is folded into their text.

    End tags may be missing or stray; ``pre`` and unknown elements count as blocks. An element that is left
    out ends with the one around it at the latest, and the head at the first text or element that cannot stand in it.
    """
    nodes = [Node("body", frozenset(), -1)]
    stack, links, at, skip = [0], 0, 0, ""
    inside: list[str] = []  # open elements in the one left out

    def add(text: str) -> None:
        if text:
            node = nodes[stack[-1]]
            text = unescape(text) if "&" in text else text
            node.items.append(text)
            n = len(text) - text.count(" ")
            node.letters += n
            node.linked += n if links else 0

    while match := TOKEN.search(html, at):
        if skip == "head" and html[at:match.start()].strip():
            skip = ""
        if not skip:
            add(html[at:match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            if match.group().startswith("<![CDATA[") and not skip:
                add(match.group()[9:].removesuffix("]]>"))
            continue
        closing = bool(match[1])
        if skip == "head" and not closing and tag not in IN_HEAD:
            skip = ""
        if not closing and tag in RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*(?:>|\Z)", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if skip:
            if not closing:
                if tag not in INLINE and tag not in VOID and not (tag == skip and tag in UNNESTED) and not match[3].endswith("/"):
                    inside.append(tag)
                continue
            if tag in inside and not (tag == skip and tag in UNNESTED):
                del inside[len(inside) - 1 - inside[::-1].index(tag):]
                continue
            around = tag in ("body", "html") or any(nodes[i].tag == tag for i in stack[1:])
            if tag != skip and (not around or (tag == "p" and skip in ("form", "button"))):  # these do not end a paragraph's scope
                continue
            skip = ""
            if tag in DROPPED:
                continue
        if tag in DROPPED:
            if not closing and not (tag == "svg" and match[3].endswith("/")):
                skip, inside = tag, []
            continue
        if tag == "br" or tag == "hr" or tag == "input":
            nodes[stack[-1]].items.append(" ")
        elif tag in INLINE or tag in VOID:
            links = max(0, links + (-1 if closing else 1)) if tag == "a" else links
        elif closing:
            for depth_at in range(len(stack) - 1, 0, -1):
                if nodes[stack[depth_at]].tag == tag:
                    del stack[depth_at:]
                    links = 0
                    break
        elif tag not in ("html", "body"):
            ends = ({"p"} if tag in BLOCK_ENDS_P else set()) | CLOSES.get(tag, set())
            for depth_at in range(len(stack) - 1, 0, -1):
                over = nodes[stack[depth_at]].tag
                if over in ends:
                    del stack[depth_at:]
                    break
                if over in SCOPES:
                    break
            names = " ".join(a or b or c for a, b, c in NAMES.findall(match[3])) if match[3] else ""
            words = frozenset(map(str.lower, NAME_WORDS(names)))
            nodes.append(Node(tag, words, stack[-1]))
            nodes[stack[-1]].items.append(len(nodes) - 1)
            stack.append(len(nodes) - 1)
    if not skip or (skip == "head" and html[at:].strip()):
        add(html[at:])
    return nodes


def names(node: Node) -> list[str]:
    """What tells how an element follows its parent."""
    return [f"tag {node.tag}", *(f"name {word}" for word in node.words)]


def amount(node: Node) -> str:
    """How long an element's own text is, and how much of it is links."""
    return f"text {min(4, len(str(node.letters)))} {round(3 * node.linked / node.letters)}" if node.letters else "text none"


def marked(nodes: list[Node]) -> list[bool] | None:
    """Labels from a page's own marks: inside an article and not in what stands around it; None without an article."""
    if not any(node.tag in ARTICLE for node in nodes):
        return None
    labels: list[bool] = []
    for node in nodes:
        around = node.tag in AROUND or bool(node.words & AROUND_WORDS)
        inside = node.tag in ARTICLE or (node.parent >= 0 and labels[node.parent])
        labels.append(inside and not around)
    return labels


def page_counts(nodes: list[Node], labels: list[bool]) -> Counter:
    """Counts of (feature, parent's label, label) of one labelled page; the root counts as under non-content.

    A page with very many elements weighs no more than one with ``PAGE_ELEMENTS``.
    """
    counts: Counter = Counter()
    for node, label in zip(nodes, labels, strict=True):
        above = node.parent >= 0 and labels[node.parent]
        counts["", above, label] += 1
        counts[amount(node), False, label] += 1
        counts.update((name, above, label) for name in names(node))
    share = min(1.0, PAGE_ELEMENTS / len(nodes))
    return Counter({key: n * share for key, n in counts.items()})


def _log_sum(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


class ContentModel:
    """Potentials of parent-child pairs given the child's features, and the content marginals of a page."""

    def __init__(self, counts: dict[tuple[str, bool, bool], float]) -> None:
        counts = Counter(counts)
        for known, kind, above, label in (
            (ARTICLE, "tag", False, True), (ARTICLE_WORDS, "name", False, True), (AROUND, "tag", True, False),
            (AROUND_WORDS, "name", True, False), (AROUND, "tag", False, False), (AROUND_WORDS, "name", False, False),
        ):
            for name in known:
                counts[f"{kind} {name}", above, label] += PRIOR
        usual = [(counts["", above, True] + start) / (counts["", above, True] + counts["", above, False] + 20.0)
                 for above, start in ((False, 2.0), (True, 18.0))]
        self.usual = [math.log(chance / (1 - chance)) for chance in usual]
        self.follows = {name: tuple(
            math.log((counts[name, above, True] + SMOOTHING * usual[above])
                     / (counts[name, above, False] + SMOOTHING * (1 - usual[above]))) - self.usual[above]
            for above in (False, True)) for name, _, _ in list(counts) if name[:4] in ("tag ", "name")}
        every = [sum(n for (name, _, label), n in counts.items() if not name and label == kind) + 1 for kind in (False, True)]
        self.speaks = {name: math.log((counts[name, False, True] / every[1] + 0.05) / (counts[name, False, False] / every[0] + 0.05))
                       for name, _, _ in list(counts) if name.startswith("text")}

    def _turns(self, node: Node) -> tuple[float, float, float, float]:
        """Log chances of (non-content, content) under a parent that is not content, and under one that is."""
        if node.tag == "div" and not node.words and node.parent >= 0:  # a plain wrapper is what its parent is
            return 0.0, PLAIN, PLAIN, 0.0
        known = [self.follows.get(name, (0.0, 0.0)) for name in names(node)]
        odds = [usual + sum(weight[above] for weight in known) for above, usual in enumerate(self.usual)]
        return tuple(-_log_sum(0.0, side * value) for value in odds for side in (1, -1))

    def content(self, nodes: list[Node]) -> list[float]:
        """Probability that each element is content: messages up the tree, then down."""
        turns = list(map(self._turns, nodes))
        below = [[0.0, self.speaks.get(amount(node), 0.0)] for node in nodes]
        sent = [(0.0, 0.0)] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            (out_out, out_in, in_out, in_in), (sum0, sum1) = turns[i], below[i]
            sent[i] = _log_sum(out_out + sum0, out_in + sum1), _log_sum(in_out + sum0, in_in + sum1)
            over = below[nodes[i].parent]
            over[0] += sent[i][0]
            over[1] += sent[i][1]
        whole = [(turns[0][0] + below[0][0], turns[0][1] + below[0][1])]
        for i in range(1, len(nodes)):
            (out_out, out_in, in_out, in_in), above = turns[i], whole[nodes[i].parent]
            rest0, rest1 = above[0] - sent[i][0], above[1] - sent[i][1]
            whole.append((below[i][0] + _log_sum(out_out + rest0, in_out + rest1), below[i][1] + _log_sum(out_in + rest0, in_in + rest1)))
        return [1 / (1 + math.exp(min(500.0, a - b))) for a, b in whole]

    def main_text(self, html: str | None) -> str:
        nodes = parsed(html or "")
        chances = self.content(nodes)
        parts: list[str] = []
        todo: list[str | int] = [0]
        while todo:
            item = todo.pop()
            if isinstance(item, str):
                parts.append(item)
                continue
            wanted = chances[item] > 0.5
            parts.append(" ")
            todo.append(" ")
            todo.extend(part for part in reversed(nodes[item].items) if wanted or isinstance(part, int))
        return " ".join("".join(parts).split())


def fit(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> ContentModel:
    """Learn the potentials from about ``sample_pages`` different pages, drawn by a hash, that mark their article."""
    total = pages.select(F.approx_count_distinct("html")).first()[0]
    drawn = pages.filter(F.pmod(F.xxhash64("html"), F.lit(1 << 20)) < (1 << 20) * min(1.0, sample_pages / max(1, total))).select("html").distinct()

    def counted(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: Counter = Counter()
            for html in batch["html"]:
                nodes = parsed(html or "")
                labels = marked(nodes)
                if labels:
                    counts.update(page_counts(nodes, labels))
            yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["name", "above", "label", "n"])

    rows = drawn.mapInPandas(counted, "name string, above boolean, label boolean, n double")
    sums = rows.groupBy("name", "above", "label").agg(F.sum("n").alias("n")).filter(F.col("n") > 1)
    return ContentModel({(r.name, r.above, r.label): r.n for r in sums.collect()})


def main_text(html: Column, model: Broadcast) -> Column:
    """Main text and its length in code points."""
    @F.pandas_udf(TEXT)
    def extract(pages: pd.Series) -> pd.DataFrame:
        texts = [model.value.main_text(page) for page in pages]
        return pd.DataFrame({"text": pd.Series(texts, dtype=object), "n_chars": list(map(len, texts))})

    return extract(html)


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and ``n_chars`` of every page.

    A NULL or empty html gives an empty text. Repeated rows are kept; other columns are ignored.
    """
    model = pages.sparkSession.sparkContext.broadcast(fit(pages))
    return pages.select("page_id", "url", main_text(F.col("html"), model).alias("_t")).select("page_id", "url", "_t.*")


def page_texts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of all web pages."""
    return page_texts(table(spark, base_dir, "pages", "page_id", "url", "html"))
