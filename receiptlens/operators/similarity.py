"""The most similar sets of words, found through their rarest words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receiptlens.session import stored


def _by_rarity(sets: DataFrame, frequency: DataFrame, name: str) -> DataFrame:
    """The words of each set from the rarest to the most frequent."""
    words = sets.select(F.col("words").alias(name), F.explode("words").alias("word")).join(frequency, "word")
    return words.groupBy(name).agg(F.array_sort(F.collect_list(F.struct("n", "word"))).getField("word").alias(f"{name}_rare"))


def most_similar_sets(queries: DataFrame, known: DataFrame, at_least: float) -> DataFrame:
    """For each set of words in ``queries`` the sets in ``known`` most similar to it, ties included.

    Both have a column ``words``: different arrays of distinct, non-NULL words. Similarity is the number of words in
    both over the number in either. Returns ``query``, ``match`` and ``similarity`` where it is ``at_least`` so much.

    Sets this similar share one of their rarest words, so only those are joined. A pair meets once, at its rarest
    common word, and only if the words after it can still make the sets similar enough.
    """
    frequency = queries.unionByName(known).select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    frequency = stored(frequency, "word_frequencies")

    def prefixes(sets: DataFrame, name: str) -> DataFrame:
        ranked, size = _by_rarity(sets, frequency, name), F.size(name)
        prefix = F.slice(f"{name}_rare", 1, size - F.ceil(size * at_least - 1e-9).cast("int") + 1)
        return ranked.select(name, prefix.alias(f"{name}_prefix"), F.posexplode(prefix).alias(f"{name}_at", "word"))

    def rest(name: str) -> Column:
        return F.size(name) - F.col(f"{name}_at")

    rarest = F.get(F.array_intersect("query_prefix", "match_prefix"), F.lit(0)) == F.col("word")
    possible = F.least(rest("query"), rest("match"))
    enough = possible >= at_least * (F.size("query") + F.size("match") - possible) - 1e-9
    met = prefixes(queries, "query").join(prefixes(known, "match"), "word").filter(enough & rarest)
    both = F.size(F.array_intersect("query", "match"))
    compared = met.select("query", "match", (both / (F.size("query") + F.size("match") - both)).alias("similarity"))
    similar = stored(compared.filter(F.col("similarity") >= at_least), "similar_sets")
    return similar.join(similar.groupBy("query").agg(F.max("similarity").alias("similarity")), ["query", "similarity"])
