"""Hashed word n-grams of texts, ranked from rare to frequent.

Words are runs of anything but ASCII white space, with A-Z in lower case. An n-gram's rank
puts its own frequency first, then that of its rarest word and its hash, so that sorting ranks
sorts n-grams from rare to frequent, and equal ranks mean equal n-grams but for a chance
of about 2**-49 for a pair. So the n-grams of a passage that many texts share come last, even where
all its words are ordinary ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
CELL_BITS = 20
SLICES = 64
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_POWERS = np.ones((2, 1), "uint64")


def _powers(size: int) -> np.ndarray:
    """Powers of ``FACTOR`` and of its inverse modulo 2**64, at least ``size`` of each."""
    global _POWERS
    if _POWERS.shape[1] < size:
        steps = np.ones((2, 2 * size), "uint64")
        steps[:, 1:] = [[FACTOR], [pow(FACTOR, -1, 1 << 64)]]
        _POWERS = np.cumprod(steps, axis=1, dtype="uint64")
    return _POWERS


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(FACTOR)
    return values ^ values >> np.uint64(29)


def hashes(text: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of ``text`` and of its ``size``-grams, in order; fewer words make one n-gram."""
    data = np.frombuffer(text.encode().lower(), "uint8")
    inside = np.zeros(len(data) + 2, "bool")
    inside[1:-1] = ~WHITE_SPACE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, "uint64"), np.zeros(0, "uint64")
    # A word's hash is the difference of two running sums, moved to power zero.
    power, inverse = _powers(len(data))
    sums = np.zeros(len(data) + 1, "uint64")
    values = data.astype("uint64")
    values += np.uint64(1)
    values *= power[:len(data)]
    np.cumsum(values, out=sums[1:])
    words = _mixed((sums[ends] - sums[starts]) * inverse[starts])
    last = min(size, len(words)) - 1
    grams = words[:len(words) - last].copy()
    for next_word in range(1, last + 1):
        grams *= np.uint64(FACTOR)
        grams += words[next_word:len(words) - last + next_word]
    return words, _mixed(grams)


def _cells(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - CELL_BITS)).astype("int64")


def ranked(text: str, size: int, rarity: np.ndarray) -> np.ndarray:
    """Distinct ``size``-grams of ``text`` as ranks, rare ones first; ``rarity`` comes from ``ngram_rarity``."""
    words, grams = hashes(text, size)
    if not len(words):
        return np.zeros(0, "int64")
    levels = rarity[0][_cells(words)]
    rarest = levels[:len(grams)]
    for next_word in range(1, len(words) - len(grams) + 1):
        rarest = np.minimum(rarest, levels[next_word:next_word + len(grams)])
    octaves = rarity[1][_cells(grams)] >> 2
    ranks = np.sort(octaves.astype("int64") << 57 | rarest.astype("int64") << 49 | (grams >> np.uint64(15)).astype("int64"))
    return ranks[np.append(True, ranks[1:] != ranks[:-1])]


def _counted(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Occurrences of all words and ``size``-grams of a task's texts by cell, as ``SLICES`` rows."""
    counts = np.zeros((2, 1 << CELL_BITS), "int64")
    for batch in batches:
        for text in batch["text"].dropna():
            for row, found in zip(counts, hashes(text, size), strict=True):
                np.add.at(row, _cells(found), 1)
    yield pd.DataFrame({"slice": range(SLICES), "counts": [part.tobytes() for part in counts.reshape(SLICES, -1)]})


def _summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each slice of a task: the logarithm of its cells' counts, in quarters of an octave."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch["slice"], batch["counts"], strict=True):
            totals[part] = totals.get(part, 0) + np.frombuffer(counts, "int64")
    levels = [np.minimum(4 * np.log2(np.maximum(t, 1)), 255).astype("uint8").tobytes() for t in totals.values()]
    yield pd.DataFrame({"slice": list(totals), "counts": levels})


def ngram_rarity(texts: DataFrame, size: int) -> np.ndarray:
    """How frequent words and ``size``-grams are in all rows of the column ``text``: a level for each of 2**``CELL_BITS`` cells.

    Both fall into cells by hash, so the result has two megabytes whatever the corpus.
    Frequent ones stand out in it at any size; rare ones share a low level.
    """
    schema = "slice int, counts binary"
    counted = texts.select("text").mapInPandas(partial(_counted, size=size), schema)
    levels = np.zeros((SLICES, (2 << CELL_BITS) // SLICES), "uint8")
    for row in counted.repartition(SLICES, "slice").mapInPandas(_summed, schema).filter(F.col("slice").isNotNull()).collect():
        levels[row.slice] = np.frombuffer(row.counts, "uint8")
    return levels.reshape(2, -1)
