"""Exact top-k search by inner product with multi-resolution segment statistics.

Vectors become whole numbers and are gathered into blocks. For a pair of vectors, the
means and deviations of their segments bound the distance from below, and with the known
norms that bounds the inner product from above. Each block of queries meets each block of
vectors: bounds from few, long segments rule out most pairs, finer segments rule out more,
and the survivors' inner products are computed exactly. Whatever a bound drops is below the
k-th best score already found for that query, so the result equals that of comparing all.

The queries are a stated part of the rows. Their blocks meet the blocks of vectors by numbers dealt
out beforehand, a pair of blocks at a time, so memory is bounded by two blocks and all cores take part.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from receiptlens.llm.storage import table
from receiptlens.session import stored

SCALE = 256
QUERY_STEP = 50
TOP = 5
QUERY_BLOCK = 16384
VECTOR_BLOCK = 8192
AT_ONCE = 256  # queries compared with a block in one go
MOST_TASKS = 2000
RESOLUTIONS = (4, 16)
FOUND = "query_id long, vec_id long, score long"


def whole_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector``: each component x of ``embedding`` as floor(scale * x).

    Vectors that are NULL, empty or hold a NULL or non-finite component, and rows without
    ``vec_id``, are left out. Rows that repeat an id with the same vector count once.
    """
    value = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = embeddings.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    return usable.select("vec_id", F.transform(value, lambda x: F.floor(x * scale)).alias("vector")).distinct()


def _dealt(vectors: DataFrame, size: int, name: str) -> DataFrame:
    """Vectors with their ``width`` and the number of their block of about ``size`` rows of that width, as ``name``."""
    counts = vectors.groupBy(F.size("vector").alias("width")).agg(F.ceil(F.count(F.lit(1)) / size).alias("parts"))
    dealt = vectors.withColumn("width", F.size("vector")).join(F.broadcast(counts), "width")
    return dealt.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.col("parts")))


def _features(rows: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of the segments, scaled so that two rows' products bound their inner product."""
    parts = np.array_split(rows, min(segments, rows.shape[1]), axis=1)
    mean = np.stack([p.mean(axis=1) * np.sqrt(p.shape[1]) for p in parts], axis=1)
    deviation = np.stack([p.std(axis=1) * np.sqrt(p.shape[1]) for p in parts], axis=1)
    return np.concatenate([mean, deviation], axis=1)


def _number_type(queries: np.ndarray, vectors: np.ndarray) -> type:
    """The fastest type that holds inner products of these whole numbers, and their partial sums, without rounding."""
    largest = np.linalg.norm(queries, axis=1).max(initial=0) * np.linalg.norm(vectors, axis=1).max(initial=0)
    return np.float32 if largest < 2**23 else np.float64 if largest < 2**52 else np.int64


def best_in_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, top: int = TOP
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each query's ``top`` best vectors of a block, ties to smaller ids, never its own.

    ``ids`` ascend. Returns query ids, ids and scores in parts. Queries are bounded and compared many at a time.
    """
    number = _number_type(queries, vectors)
    real, error = (np.float32, 1e-5) if number is np.float32 else (np.float64, 1e-9)
    none = np.iinfo(number).min if number is np.int64 else -np.inf
    coarse, fine = ((_features(queries, n).astype(real), _features(vectors, n).astype(real).T) for n in RESOLUTIONS)
    slack = 1 + error * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    asked, given = queries.astype(number), vectors.astype(number)
    first, found = min(4 * top, len(ids)), []
    for part in (slice(i, i + AT_ONCE) for i in range(0, len(queries), AT_ONCE)):
        own = np.nonzero(query_ids[part, None] == ids)
        bound = coarse[0][part] @ coarse[1]
        bound[own] = -np.inf
        row = np.arange(len(bound))
        # The exact scores of the most promising vectors are what all others must reach.
        promising = np.argpartition(bound, len(ids) - first, axis=1)[:, -first:]
        sure = np.einsum("qd,qpd->qp", asked[part], given[promising]).astype("float64")
        sure[np.take_along_axis(bound, promising, axis=1) == -np.inf] = -np.inf
        least = np.partition(sure, -top, axis=1)[:, -top] if first >= top else np.full(len(bound), -np.inf)
        least = (least - slack[part]).astype(real)[:, None]
        some = np.flatnonzero((bound >= least).any(axis=0))
        some = some[(fine[0][part] @ fine[1][:, some] >= least).any(axis=0)]
        scores = asked[part] @ given[some].T
        place = np.full(len(ids), -1)
        place[some] = np.arange(len(some))
        mine = place[own[1]] >= 0
        scores[own[0][mine], place[own[1][mine]]] = none
        for _ in range(min(top, len(some))):
            best = scores.argmax(axis=1)  # the first of equal ones, so that with the smallest id
            score = scores[row, best]
            there = score > none
            found.append((query_ids[part][there], ids[some[best[there]]], score[there].astype("int64")))
            scores[row, best] = none
    return found


def _matrix(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    rows = rows.sort_values("vec_id")
    return rows["vec_id"].to_numpy("int64"), np.stack(rows["vector"].to_numpy()).astype("float64")


def exact_top_k(embeddings: DataFrame, query_step: int = QUERY_STEP, top: int = TOP) -> DataFrame:
    """The ``top`` highest inner products of every query with all other vectors.

    Queries are the rows whose ``vec_id`` is divisible by ``query_step``. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``, fewer rows where there are fewer vectors; ties go
    to the smaller ``vec_id``. ``whole_vectors`` says which rows take part; vectors are compared
    with those of their own length. Other columns are ignored.
    """
    vectors = stored(whole_vectors(embeddings), "top_k_vectors")
    blocks = _dealt(vectors, VECTOR_BLOCK, "part")
    queries = _dealt(vectors.filter(F.col("vec_id") % query_step == 0), QUERY_BLOCK, "query_part")
    # Every block of queries meets every block of vectors of its width.
    meetings = stored(
        blocks.select("width", "part").distinct().join(queries.select("width", "query_part").distinct(), "width"), "top_k_meetings")
    key = ["width", "part", "query_part"]
    # Little data means much work here, so the number of tasks follows the meetings.
    tasks = max(1, min(MOST_TASKS, 4 * meetings.count()))

    def met(rows: DataFrame, at: str) -> DataFrame:
        columns = [F.col(c).alias(c) for c in (*key, "vec_id", "vector")]  # both sides come from one table
        return rows.join(F.broadcast(meetings), ["width", at]).select(columns).repartition(tasks, *key)

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = best_in_block(*_matrix(asked), *_matrix(rows), top) if len(asked) and len(rows) else []
        columns = ("query_id", "vec_id", "score")
        return pd.DataFrame({c: np.concatenate([np.array([], "int64"), *(f[i] for f in found)]) for i, c in enumerate(columns)})

    found = met(queries, "query_part").groupBy(*key).cogroup(met(blocks, "part").groupBy(*key)).applyInPandas(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def exact_top_k_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all embeddings."""
    return exact_top_k(table(spark, base_dir, "embeddings", "vec_id", "embedding"))
