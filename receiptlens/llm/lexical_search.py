"""Ranked lexical search: the best documents for each of a set of query texts.

Documents are taken in ranges, and each range's term-document grid is stored as a K2-treap:
a quadtree over terms and documents that keeps only cells with entries, each with the
greatest impact of any entry in it. A query follows the rows of its terms from the whole
grid down to single documents, all at once. The weighted sum of its cells' maxima bounds
the score of every document below, so the most promising ranges of documents are opened
first and those that cannot reach the query's best documents so far are never opened.

Queries come in blocks of bounded size, sent to every task. The corpus is read twice for
each block: for its statistics, then to build the grids and search them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from receiptlens.llm.storage import table
from receiptlens.session import stored

BEST = 50
QUERY_BLOCK = 1_000
RANGE_DOCUMENTS = 4_096
RANGE_ENTRIES = 1_000_000
OPENED = 128  # cells opened in one step
DOCUMENTS, LENGTH = -1, -2  # statistics beside those of terms

_LETTERS = bytes(c if chr(c).isalnum() else 32 for c in range(128)).lower() + bytes(range(128, 256))
_ONES = np.array([bin(mask).count("1") for mask in range(16)])


def terms(text: str) -> list[bytes]:
    """The terms of a text in order: runs of ASCII letters, digits and all other characters above ASCII."""
    return text.encode().translate(_LETTERS).split()


class Queries:
    """A block of query texts as lists of term numbers, from 1; a term counts once in each query."""

    def __init__(self, rows: list) -> None:
        self.ids = [row[0] for row in rows]
        distinct = [dict.fromkeys(terms(row[1] or "")) for row in rows]
        self.number = {term: i for i, term in enumerate(dict.fromkeys(t for d in distinct for t in d), 1)}
        self.terms = [np.array([self.number[t] for t in d], "int64") for d in distinct]

    def entries(self, text: str | None) -> tuple[int, np.ndarray, np.ndarray]:
        """Length of a text in terms, the queries' terms in it and how often each occurs."""
        found = terms(text or "")
        return len(found), *np.unique(list(filter(None, map(self.number.get, found))), return_counts=True)


def _spread(values: np.ndarray) -> np.ndarray:
    """Put a zero bit above each of the lower 32 bits."""
    values = values.astype("uint64")
    for shift in (16, 8, 4, 2, 1):
        ones = np.uint64(((1 << 64) - 1) // ((1 << shift) + 1))
        values = (values | values << np.uint64(shift)) & ones
    return values


class Treap:
    """Quadtree over the entries of a grid. Cell 0 is the empty cell, cell 1 the whole grid."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> None:
        self.depth = max(int(max(rows.max(), columns.max())).bit_length(), 1)
        place = _spread(rows) << np.uint64(1) | _spread(columns)
        order = np.argsort(place)
        place, best = place[order], values[order]
        masks, maxima = [np.zeros(len(place), "uint8")], [best]
        for _ in range(self.depth):
            parent = place >> np.uint64(2)
            first = np.flatnonzero(np.append(True, parent[1:] != parent[:-1]))
            masks.append(np.bitwise_or.reduceat(np.left_shift(1, (place & np.uint64(3)).astype("int64")), first).astype("uint8"))
            best = np.maximum.reduceat(best, first)
            maxima.append(best)
            place = parent[first]
        self.masks = np.concatenate([np.zeros(1, "uint8"), *masks[::-1]])
        self.maxima = np.concatenate([np.zeros(1, "int64"), *maxima[::-1]])
        # Cells lie level by level, so children follow each other in the order of their parents.
        children = _ONES[self.masks]
        self.first_child = 2 + np.cumsum(children) - children

    def opened(self, cells: np.ndarray, quarter: np.ndarray) -> np.ndarray:
        """The given quarter (0 to 3) of each cell."""
        masks = self.masks[cells]
        before = _ONES[masks & (1 << quarter) - 1]
        return np.where(masks >> quarter & 1, self.first_child[cells] + before, 0)

    def best(self, rows: np.ndarray, weights: np.ndarray, floor: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns and scores that may be among the ``count`` best; none of those at ``floor`` or above is left out."""
        cells, column, level = np.ones((1, len(rows)), "int64"), np.zeros(1, "int64"), np.zeros(1, "int64")
        bound = self.maxima[cells] @ weights
        columns, scores = [np.zeros(0, "int64")], np.zeros(0, "int64")
        while len(bound):
            take = np.argpartition(-bound, OPENED)[:OPENED] if len(bound) > OPENED else np.arange(len(bound))
            left = np.ones(len(bound), "bool")
            left[take] = False
            below = self.depth - 1 - level[take]
            half = (rows >> below[:, None] & 1) * 2
            inner = np.concatenate([self.opened(cells[take], half), self.opened(cells[take], half + 1)])
            place = np.concatenate([column[take] * 2, column[take] * 2 + 1])
            depth = np.tile(level[take] + 1, 2)
            reach = self.maxima[inner] @ weights
            done = (depth == self.depth) & (reach >= floor)
            columns.append(place[done])
            scores = np.append(scores, reach[done])
            if len(scores) >= count:
                floor = max(floor, int(np.partition(scores, -count)[-count]))
            more, left = (depth < self.depth) & (reach >= floor), left & (bound >= floor)
            cells, column = np.concatenate([cells[left], inner[more]]), np.append(column[left], place[more])
            level, bound = np.append(level[left], depth[more]), np.append(bound[left], reach[more])
        columns = np.concatenate(columns)
        return columns[scores >= floor], scores[scores >= floor]


def _ranges(batches: Iterator[pd.DataFrame], queries: Queries, documents: int, length: int) -> Iterator[tuple]:
    """Document ids and treap of each range of documents."""
    ids, parts, size = [], [], 0

    def built() -> tuple:
        lengths, found, times = zip(*parts, strict=True)
        columns = np.repeat(np.arange(len(parts)), [len(f) for f in found])
        share = 50 + 50 * np.array(lengths, "int64") * documents // length
        times = np.concatenate(times).astype("int64")
        impact = 1_000_000_000 * times // (1_000 * times + 20 * share[columns])
        return ids, Treap(np.concatenate(found).astype("int64"), columns, impact)

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            entry = queries.entries(text)
            if len(entry[1]):
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                parts.append(entry)
                size += len(entry[1])
            if len(ids) >= RANGE_DOCUMENTS or size >= RANGE_ENTRIES:
                yield built()
                ids, parts, size = [], [], 0
    if ids:
        yield built()


def _statistics(texts: DataFrame, sent: Broadcast) -> dict[int, int]:
    """Documents that hold each term of the queries, documents with any term, and the terms of all documents."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holding, documents, length = np.zeros(len(sent.value.number) + 1, "int64"), 0, 0
        for batch in batches:
            for text in batch["text"].dropna():
                n, found, _ = sent.value.entries(text)
                holding[found.astype("int64")] += 1
                documents, length = documents + (n > 0), length + n
        held = np.flatnonzero(holding)
        yield pd.DataFrame({"term": [DOCUMENTS, LENGTH, *held], "n": [documents, length, *holding[held]]})

    rows = texts.select("text").mapInPandas(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return dict(rows.collect())


def _found(texts: DataFrame, queries: Queries, block: int, count: int) -> DataFrame:
    """The best documents of each task for each query: ``query`` (a number), ``doc_id``, ``score``."""
    sent = texts.sparkSession.sparkContext.broadcast(queries)
    known = _statistics(texts, sent)
    documents, length = known.get(DOCUMENTS, 0), known.get(LENGTH, 0)
    held = np.array([known.get(term, 0) for term in range(len(queries.number) + 1)])
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * held + 1))).astype("int64")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [[] for _ in sent.value.ids]
        for ids, treap in _ranges(batches, sent.value, documents, length):
            for found, rows in zip(best, sent.value.terms, strict=True):
                floor = found[-1][0] if len(found) == count else 1
                columns, scores = treap.best(rows, weights[rows], floor, count)
                found += [(score, ids[column]) for score, column in zip(scores.tolist(), columns.tolist(), strict=True)]
                found.sort(key=lambda f: (-f[0], f[1] is None, f[1]))
                del found[count:]
        rows = [(i, doc_id, score) for i, found in enumerate(best, block) for score, doc_id in found]
        yield pd.DataFrame(rows, columns=["query", "doc_id", "score"]).astype({"doc_id": "Int64"})

    return texts.mapInPandas(search, "query long, doc_id long, score long")


def _blocks(queries: DataFrame) -> Iterator[list]:
    rows = []
    for row in queries.toLocalIterator():
        rows.append(row)
        if len(rows) == QUERY_BLOCK:
            yield rows
            rows = []
    if rows:
        yield rows


def ranked_documents(documents: DataFrame, queries: DataFrame, count: int = BEST) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``count`` best documents for each row of ``queries``.

    ``queries`` has ``item_id`` and ``text``. A document scores for each different term that
    it shares with the query: more for rare terms, for repeated ones and in short documents.
    Equal scores rank by ``doc_id``, NULL last. Only scores above 0 count, so texts that are
    NULL or hold no term neither find nor are found. Each row of ``queries`` is ranked by
    itself, also where ids repeat, as is each repeated document. Other columns are ignored.
    """
    texts, results = documents.select("doc_id", "text"), []
    for block, rows in enumerate(_blocks(queries.select("item_id", "text"))):
        first = block * QUERY_BLOCK
        ids = texts.sparkSession.createDataFrame([(first + i, row[0]) for i, row in enumerate(rows)], "query long, item_id long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = _found(texts, Queries(rows), first, count).withColumn("rank", F.row_number().over(order))
        results.append(stored(ranked.filter(F.col("rank") <= count).join(ids, "query").select(
            "item_id", "rank", "doc_id", "score"), "ranked_documents"))
    if not results:
        return texts.select(F.col("doc_id").alias("item_id"), F.lit(0).alias("rank"), "doc_id", F.lit(0).cast("long").alias("score")).limit(0)
    return reduce(DataFrame.unionByName, results)


def ranked_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fifty best documents for each benchmark text."""
    return ranked_documents(table(spark, base_dir, "documents", "doc_id", "text"),
                            table(spark, base_dir, "benchmark", "item_id", "text"))
