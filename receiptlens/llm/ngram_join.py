"""Documents whose sets of word n-grams are alike, by a prefix-filtered Jaccard join.

N-grams are ordered from rare to frequent over the whole corpus. Two sets with a Jaccard
similarity of at least ``threshold`` per cent share an n-gram among the first few of each
(the prefix), so only these are joined. Candidates must pass three filters first: sizes
close enough (length), enough n-grams left after the shared one (positional), and similar
numbers of n-grams between 256 fixed pivots, whose differences bound the n-grams that only
one set has (suffix). Then the whole sets are compared, once for each pair.

What counts is which documents are connected. Equal sets are folded before the join. Each
prefix n-gram first compares its sets with one leader, the set with the most copies.
Connected sets form components, and only sets of different components are compared after
that, each set outside an n-gram's largest component with all others of the n-gram. So a
large group of copies costs one comparison a copy, and no link between components is lost.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from receiptlens.llm.ngrams import ngram_rarity, ranked
from receiptlens.llm.storage import table
from receiptlens.operators.graph import component_labels
from receiptlens.session import stored

NGRAM_WORDS = 5
THRESHOLD = 80
PIVOTS = 256
SUMMARY = "n_shingles long, digest binary, prefix array<long>, spread binary"


def _summaries(text: Column, size: int, threshold: int, rarity: np.ndarray) -> Column:
    """Size, digest, prefix and numbers between pivots of each text's set of n-grams."""
    @F.pandas_udf(SUMMARY)
    def summary(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            grams = ranked(t or "", size, rarity)
            n = len(grams)
            spread = np.minimum(np.bincount(grams & PIVOTS - 1, minlength=PIVOTS), 255).astype("uint8").tobytes()
            prefix = grams[:n - -(-threshold * n // 100) + 1] if n else grams
            rows.append((n, hashlib.blake2b(grams.tobytes(), digest_size=16).digest(), prefix, spread))
        return pd.DataFrame(rows, columns=["n_shingles", "digest", "prefix", "spread"])

    return summary(text)


def _whole_sets(text: Column, size: int, rarity: np.ndarray) -> Column:
    @F.pandas_udf("array<long>")
    def grams(texts: pd.Series) -> pd.Series:
        return pd.Series([ranked(t or "", size, rarity) for t in texts], dtype=object)

    return grams(text)


def _side(rows: DataFrame, name: str) -> DataFrame:
    return rows.select("gram", F.struct(*[c for c in rows.columns if c != "gram"]).alias(name))


def _may_be_alike(threshold: int) -> Column:
    """Length and positional filter for two sets ``a`` and ``b`` that share a prefix n-gram.

    It takes the n-gram for the first that both have. Alike sets pass at that one, whatever the later ones give.
    """
    size_a, size_b, at_a, at_b = F.col("a.n"), F.col("b.n"), F.col("a.at"), F.col("b.at")
    shared_at_most = F.least(size_a - at_a, size_b - at_b)
    return (
        (F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * threshold)
        & (shared_at_most * (100 + threshold) >= (size_a + size_b) * threshold)
    )


def _pairs(joined: DataFrame, threshold: int) -> DataFrame:
    """Distinct pairs ``x < y`` of the joined sides ``a`` and ``b`` that pass the first filters."""
    x, y = F.least("a.id", "b.id"), F.greatest("a.id", "b.id")
    return joined.filter((F.col("a.id") != F.col("b.id")) & _may_be_alike(threshold)).select(
        x.alias("x"), y.alias("y")).distinct()


@F.pandas_udf(T.LongType())
def _apart(x: pd.Series, y: pd.Series) -> pd.Series:
    """Least number of n-grams that only one of two sets has, from their numbers between pivots."""
    left, right = (np.frombuffer(b"".join(side), "uint8").reshape(-1, PIVOTS).astype("int16") for side in (x, y))
    return pd.Series(np.abs(left - right).sum(axis=1, dtype="int64"))


def _both(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """``pairs`` with the columns of ``rows`` for each side."""
    for side in ("x", "y"):
        pairs = pairs.join(rows.select(*[F.col(c).alias(side if c == "id" else f"{c}_{side}") for c in rows.columns]), side)
    return pairs


def _links(pairs: DataFrame, sets: DataFrame, texts: DataFrame, size: int, threshold: int, rarity: np.ndarray) -> DataFrame:
    """The pairs whose whole sets are alike. Only sets that pass the suffix filter are made again from their texts."""
    apart = _apart("spread_x", "spread_y")
    sizes = F.col("n_x") + F.col("n_y")
    near = stored(_both(pairs, sets.select("id", "n", "spread")).filter(
        apart * (100 + threshold) <= sizes * (100 - threshold)).select("x", "y", sizes.alias("sizes")), "ngram_near_pairs")
    ids = near.select(F.explode(F.array("x", "y")).alias("id")).distinct()
    wanted = sets.select("id", "text_hash").join(ids, "id")
    found = texts.select("text", F.xxhash64("text").alias("text_hash")).join(wanted, "text_hash").dropDuplicates(["id"])
    grams = stored(found.select("id", _whole_sets(F.col("text"), size, rarity).alias("grams")), "ngram_whole_sets")
    shared = F.size(F.array_intersect("grams_x", "grams_y"))
    alike = _both(near, grams).filter(shared * (100 + threshold) >= F.col("sizes") * threshold)
    return stored(alike.select("x", "y"), "ngram_links")


def _components(links: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with ``component``, the least set connected to their set ``id``."""
    labels = component_labels(links).withColumnRenamed("node", "id")
    return rows.join(labels, "id", "left").withColumn("component", F.coalesce("label", "id")).drop("label")


def alike_documents(documents: DataFrame, size: int = NGRAM_WORDS, threshold: int = THRESHOLD) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``n_shingles`` is the number of distinct ``size``-grams; a text with fewer words is one
    n-gram. ``component_id`` is the least ``doc_id`` reachable over links, itself included;
    two documents link when their sets have a Jaccard similarity of at least ``threshold``
    per cent. NULL texts and texts without words link with nothing. Repeated rows are kept;
    a NULL ``doc_id`` is a component's id only where the component has no other. Other
    columns are ignored.
    """
    texts = documents.select("doc_id", "text")
    rarity = ngram_rarity(texts, size)
    summary = _summaries(F.col("text"), size, threshold, rarity)
    made = texts.select("doc_id", F.xxhash64("text").alias("text_hash"), summary.alias("s"))
    rows = stored(made.select(F.monotonically_increasing_id().alias("id"), "doc_id", "text_hash", "s.*"), "ngram_rows")
    copies = rows.filter("n_shingles > 0").groupBy("digest").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("least"))
    copies = stored(copies, "ngram_sets")

    # Copies are left out after unshared n-grams, when little is left to join.
    keys = rows.select("id", F.posexplode("prefix").alias("at", "gram"))
    shared = keys.groupBy("gram").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("gram")
    keys = stored(keys.join(shared, "gram").join(copies.select("id"), "id"), "ngram_keys")
    sets = rows.select("id", "text_hash", F.col("n_shingles").alias("n"), "spread").join(copies.select("id", "copies"), "id")
    sets = stored(sets.join(keys.select("id").distinct(), "id"), "ngram_joined_sets")
    keys = keys.join(sets.select("id", "n", "copies"), "id")

    def links_of(pairs: DataFrame) -> DataFrame:
        return _links(pairs, sets, texts, size, threshold, rarity)

    leader = F.max_by(F.struct("id", "n", "at"), F.struct("copies", F.xxhash64("id")))
    leaders = keys.groupBy("gram").agg(leader.alias("b"))
    tried = stored(_pairs(_side(keys, "a").join(leaders, "gram"), threshold), "ngram_pairs")
    links = links_of(tried)

    keys = stored(_components(links, keys.drop("copies")), "ngram_components")
    largest = keys.groupBy("gram", "component").agg(F.count(F.lit(1)).alias("_n")).groupBy("gram").agg(
        F.max_by("component", F.struct("_n", "component")).alias("largest"), F.count(F.lit(1)).alias("_components"))
    outside = keys.join(largest.filter("_components > 1"), "gram").filter("component != largest").select(*keys.columns)
    across = _side(outside, "a").join(_side(keys, "b"), "gram").filter("a.component != b.component")
    rest = _pairs(across, threshold).join(tried, ["x", "y"], "left_anti")
    links = links.unionByName(links_of(stored(rest, "ngram_pairs")))

    named = stored(_components(links, copies.select("id", "digest", "least")), "ngram_components")
    ids = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return rows.join(named.join(ids, "component").select("digest", "component_id"), "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def alike_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents that share four fifths of their five-word n-grams."""
    return alike_documents(table(spark, base_dir, "documents", "doc_id", "text"))
