"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A document's 64-bit fingerprint holds, per bit, whether more than half of its word
shingles' hashes have it set. Documents link when their fingerprints differ in at most
two bits, and linked documents form a component.

Candidates come from the perfect (23, 12) Golay code, in which every 23-bit word lies
within three bits of exactly one codeword. Take all codewords within four bits of a
word (one, or six for the words three bits off): two words that differ in at most two
bits then share one, because the codeword nearest to the word between them is within
four bits of both. A fingerprint is cut into three segments. Two differences leave at
least one segment untouched, so its exact bits with a shared codeword index of the
next segment make a common key. Pairs sharing a key are verified by counting bits.

Equal fingerprints are collapsed first, so copies never multiply. Where a key is shared
by very many different fingerprints, pairs are not listed: two fingerprints differ in at
most two bits exactly when flipping one bit or none in each can give the same value, so
all of them are grouped by those 65 values, and no value has over 65 members.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from receiptlens.llm.storage import ROW, numbered, table
from receiptlens.operators.graph import component_labels
from receiptlens.session import stored

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 2
PAIRED_MEMBERS = 64
SEGMENTS = ((0, 21), (21, 21), (42, 22))  # first bit and width
GOLAY = 0b101011100011  # generator polynomial of the (23, 12) code


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a text, A-Z lower-cased; 0 without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), "int64", len(words)) + 1
    ends = np.cumsum(lengths) - 1
    starts = (ends - lengths + 1).tolist()
    last = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts, last, strict=False)), "<u8", len(last))
    counts = np.zeros(64, "int64")
    for part in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[part:part + 65_536].view("uint8").reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype="int64")
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of each text as a signed 64-bit integer; NULL counts as empty."""
    @F.pandas_udf(T.LongType())
    def simhash(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint(t or "", shingle_words) for t in texts], "uint64")
        return pd.Series(values.view("int64"))

    return simhash(text)


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit polynomials by the generator: zero for codewords, one value per coset."""
    left = words.copy()
    for bit in range(22, 10, -1):
        left = np.where(left >> bit & 1, left ^ (GOLAY << bit - 11), left)
    return left


@cache
def _corrections() -> np.ndarray:
    """Per remainder, the changes of up to four bits that lead to a codeword; -1 fills up to six."""
    light = np.array([sum(1 << bit for bit in bits) for n in range(5) for bits in combinations(range(23), n)])
    remainders = _remainder(light)
    order = np.argsort(remainders, kind="stable")
    sorted_by = remainders[order]
    place = np.arange(len(order)) - np.searchsorted(sorted_by, sorted_by)
    table = np.full((1 << 11, place.max() + 1), -1, "int64")
    table[sorted_by, place] = light[order]
    return table


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """Indices (12 bits) of the codewords within four bits of each 23-bit word, one column each; -1 for none."""
    changes = _corrections()[_remainder(words)]
    return np.where(changes < 0, -1, (words[:, None] ^ changes) >> 11)


def key_lists(values: np.ndarray) -> list[np.ndarray]:
    """The distinct bucket keys of each fingerprint."""
    parts = [(values >> np.uint64(at)).astype("int64") & (1 << width) - 1 for at, width in SEGMENTS]
    keys = []
    for i, exact in enumerate(parts):
        near = codeword_indices(parts[(i + 1) % 3])
        keys.append(np.where(near < 0, -1, (i << 34) | (exact[:, None] << 12) | near))
    return [row[row >= 0] for row in np.concatenate(keys, axis=1)]


@F.pandas_udf(T.ArrayType(T.LongType()))
def golay_keys(values: pd.Series) -> pd.Series:
    return pd.Series(key_lists(values.to_numpy("int64").view("uint64")), dtype=object)


def _star(members: Column) -> Column:
    """Links of every other member of a sorted list to its first."""
    return F.transform(F.slice(members, 2, F.size(members)), lambda m: F.struct(m.alias("a"), members[0].alias("b")))


def close_links(values: DataFrame, paired_members: int = PAIRED_MEMBERS) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints (column ``fp``) at most two bits apart."""
    keyed = stored(values.select("fp", F.explode(golay_keys("fp")).alias("key")), "simhash_keys")
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("members")).filter(F.col("members") > 1)
    shared = stored(keyed.join(sizes, "key"), "simhash_shared")
    few = shared.filter(F.col("members") <= paired_members).groupBy("key").agg(F.sort_array(F.collect_list("fp")).alias("m"))
    pairs = few.select(F.inline(F.flatten(F.transform(
        "m", lambda a: F.transform(
            F.filter("m", lambda b: (b < a) & (F.bit_count(a.bitwiseXOR(b)) <= MAX_BITS)),
            lambda b: F.struct(a.alias("a"), b.alias("b")),
        )
    ))))
    many = shared.filter(F.col("members") > paired_members).select("fp").distinct()
    flipped = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.col("fp").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), i)))
    near = many.select("fp", F.explode(F.concat(F.array("fp"), flipped)).alias("value"))
    groups = near.groupBy("value").agg(F.sort_array(F.collect_list("fp")).alias("m")).filter(F.size("m") > 1)
    return pairs.unionByName(groups.select(F.inline(_star(F.col("m")))))


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    ``fingerprint`` has 16 lower-case hex digits; ``component_id`` is the least ``doc_id``
    reachable over links, itself included. NULL and empty texts have fingerprint zero and
    link like any other. Repeated rows are kept; a NULL ``doc_id`` is never a component's
    id unless all of them are NULL. Other columns are ignored.
    """
    rows = stored(documents.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("fp")), "simhash_rows")
    return rows.join(components(rows), "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def components(rows: DataFrame) -> DataFrame:
    """``component_id`` of every fingerprint ``fp``: the least ``doc_id`` of all rows reachable over links."""
    first = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("least")), "simhash_values")
    labels = component_labels(close_links(first)).withColumnRenamed("node", "fp")
    labelled = first.join(labels, "fp", "left").select("fp", "least", F.coalesce("label", "fp").alias("label"))
    ids = labelled.groupBy("label").agg(F.min("least").alias("component_id"))
    return stored(labelled.join(ids, "label").select("fp", "component_id"), "simhash_components")


def one_of_each(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row of each near-duplicate component of ``documents``, with all its columns.

    The row with the least ``doc_id`` stays; of rows that repeat it, or where all ids are NULL, one does.
    """
    rows = numbered(documents)
    place = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    prints = stored(rows.select(place.alias("doc_id"), fingerprints(F.col("text"), shingle_words).alias("fp")), "simhash_rows")
    kept = components(prints).select(F.col(f"component_id.{ROW}").alias(ROW)).distinct()
    return rows.join(kept, ROW, "left_semi").drop(ROW)


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints and near-duplicate components of all documents."""
    return near_duplicates(table(spark, base_dir, "documents", "doc_id", "text"))
