"""Language identification of whole texts, also where they mix languages.

A word is scored per language by its letter groups (one to three letters with word ends),
whose frequencies are learned from labelled documents. The script of a word's first letter
narrows the languages to those seen in that script. A Viterbi pass over the words finds the
best labelling in which every change of language costs a fixed penalty, which cuts the text
into spans; the language with most letters is the text's.

Most texts have one language. If no run of words gains more than half the penalty by another
language (one switch can join two such runs), the best labelling has a single span, and running sums tell so without the pass.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from receiptlens.llm.storage import table

UNDETERMINED = "und"
SAMPLE = 1500  # labelled documents per language that the model is fitted on
SAMPLE_CHARS = 4000  # and at most so much of each: the bound on the model's training text
LONGEST = 3
SWITCH = 12.0
MIN_COUNT = 2
KNOWN_WORDS = 400_000  # words whose scores a Python process keeps at hand
WORDS = regex.compile(r"\p{L}+").findall

# First code points of script ranges, and their scripts.
SCRIPTS = (
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Indic"), (0x0E00, "Thai"), (0x0E80, "Asian"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "African"), (0x1E00, "Latin"), (0x1F00, "Greek"),
    (0x2000, "Latin"), (0x2E80, "Han"), (0x3040, "Kana"), (0x3100, "Han"), (0x3130, "Hangul"), (0x3190, "Han"),
    (0xA000, "Asian"), (0xAC00, "Hangul"), (0xF900, "Han"), (0xFB00, "Latin"), (0xFB1D, "Hebrew"), (0xFB50, "Arabic"),
    (0xFF21, "Latin"), (0xFF66, "Kana"), (0xFFA0, "Hangul"), (0x10000, "Other"), (0x20000, "Han"),
)
_STARTS = [start for start, _ in SCRIPTS]

GUESS = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                      T.StructField("spans", T.LongType())])


def script(letter: str) -> str:
    return SCRIPTS[bisect_right(_STARTS, ord(letter)) - 1][1]


def letter_groups(word: str) -> list[str]:
    """Groups of up to ``LONGEST`` characters of a word with its ends marked."""
    marked = f"<{word}>"
    return [marked[i:i + n] for n in range(1, LONGEST + 1) for i in range(len(marked) - n + 1)]


class LanguageModel:
    """Per-word language scores from letter-group counts, and the labelling of texts."""

    def __init__(self, languages: list[str], counts: dict[str, list[int]], scripts: dict[str, set[str]]) -> None:
        self.languages = languages
        table = np.array(list(counts.values()), "float64").reshape(len(counts), len(languages)) + 0.5
        logs = np.log(table / table.sum(axis=0, keepdims=True))
        # Each letter is covered by several groups; dividing by their length keeps a word's evidence that of its letters.
        evidence = (logs - logs.mean(axis=1, keepdims=True)) / LONGEST
        self.evidence = np.concatenate([np.zeros((1, len(languages))), evidence])
        self.groups = {group: row for row, group in enumerate(counts, 1)}
        self.allowed = {name: np.array([0.0 if lang in known else -50.0 for lang in languages])
                        for name, known in scripts.items()}
        self.neutral = np.zeros(len(languages))
        self.rows: dict[str, int] = {}
        self.known = np.zeros((KNOWN_WORDS, len(languages)), "float32")

    def _learn(self, words: list[str]) -> None:
        """Store the scores of words not met before."""
        grouped = [letter_groups(word) for word in words]
        starts = np.cumsum([0, *map(len, grouped[:-1])])
        rows = [self.groups.get(group, 0) for groups in grouped for group in groups]
        scores = np.add.reduceat(self.evidence[rows], starts, axis=0)
        scores += [self.allowed.get(script(word[0]), self.neutral) for word in words]
        first = len(self.rows)
        self.rows.update(zip(words, range(first, first + len(words)), strict=True))
        self.known[first:first + len(words)] = scores

    def text_scores(self, words: list[str]) -> np.ndarray:
        """Evidence for each language in each word: zero for all where nothing is known of it."""
        parts = []
        for start in range(0, len(words), KNOWN_WORDS // 4):
            some = words[start:start + KNOWN_WORDS // 4]
            if len(self.rows) + len(some) > KNOWN_WORDS:
                self.rows.clear()
            new = list(dict.fromkeys(word for word in some if word not in self.rows))
            if new:
                self._learn(new)
            parts.append(self.known[list(map(self.rows.__getitem__, some))])
        return np.concatenate(parts)

    def label(self, scores: np.ndarray) -> np.ndarray:
        """Best language number of each word when every switch costs ``SWITCH``."""
        best = int(scores.sum(axis=0).argmax())
        gains = np.cumsum(scores - scores[:, [best]], axis=0)
        lowest = np.minimum(np.minimum.accumulate(gains, axis=0), 0)
        if (gains - lowest).max() <= SWITCH / 2:
            return np.full(len(scores), best)
        came, value = [], [0.0] * len(self.languages)
        for row in scores.tolist():
            top = max(value)
            switched = top - SWITCH
            source = value.index(top)
            came.append([source if v < switched else i for i, v in enumerate(value)])
            value = [(switched if v < switched else v) + gain for v, gain in zip(value, row, strict=True)]
        labels = np.empty(len(scores), "int64")
        at = value.index(max(value))
        for i in range(len(scores) - 1, -1, -1):
            labels[i] = at
            at = came[i][at]
        return labels

    def predict(self, text: str | None) -> tuple[str, float, int]:
        """Language, its share of the letters weighted by how sure its words are, and the number of spans."""
        words = WORDS((text or "").lower())
        if not words or not self.languages:
            return UNDETERMINED, 0.0, 0
        scores = self.text_scores(words)
        labels = self.label(scores)
        letters = np.fromiter(map(len, words), "int64", len(words))
        share = np.bincount(labels, letters, len(self.languages)) / letters.sum()
        best = int(share.argmax())
        sums = scores[labels == best].sum(axis=0)
        sure = 1 / np.exp(np.minimum(sums - sums[best], 0)).sum()
        return self.languages[best], float(share[best] * sure), 1 + int((np.diff(labels) != 0).sum())


def fit(labelled: DataFrame, sample: int = SAMPLE, sample_chars: int = SAMPLE_CHARS) -> LanguageModel:
    """Learn a model from rows with ``text`` and non-NULL ``lang``.

    A repeatable random sample of about ``sample`` different texts per language, and of at most
    ``sample_chars`` code points of each, bounds the fitting; its letter groups are counted by Spark.
    """
    rows = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    draw = F.xxhash64("text")
    # The least hashes of each language are found from hashes alone, in two steps: per slice, then overall.
    slices = Window.partitionBy("lang", "slice").orderBy("draw")
    keys = rows.select("lang", draw.alias("draw"), F.pmod(F.xxhash64(draw), F.lit(64)).alias("slice")).distinct()
    chosen = keys.withColumn("n", F.row_number().over(slices)).filter(F.col("n") <= math.ceil(sample / 64)).select("lang", "draw")
    texts = rows.withColumn("draw", draw).join(F.broadcast(chosen), ["lang", "draw"], "left_semi").select(
        "lang", "draw", F.substring("text", 1, sample_chars).alias("text")).dropDuplicates(["lang", "draw"])

    def groups(batches):
        for batch in batches:
            counts: dict[tuple[str, str], int] = defaultdict(int)
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                for word in WORDS(text[:sample_chars].lower()):
                    counts[lang, f"#{script(word[0])}"] += 1
                    for group in letter_groups(word):
                        counts[lang, group] += 1
            yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["lang", "part", "n"])

    counted = texts.select("lang", "text").mapInPandas(groups, "lang string, part string, n long")
    totals = counted.groupBy("part", "lang").agg(F.sum("n").alias("n")).filter(F.col("n") >= MIN_COUNT)
    found = sorted((r.part, r.lang, r.n) for r in totals.collect())
    languages = sorted({lang for _, lang, _ in found})
    counts, scripts = defaultdict(lambda: [0] * len(languages)), defaultdict(set)
    words = {(part[1:], lang): n for part, lang, n in found if part[0] == "#"}
    for part, lang, n in found:
        if part[0] != "#":
            counts[part][languages.index(lang)] = n
        elif n >= 0.01 * sum(m for (_, other), m in words.items() if other == lang):
            scripts[part[1:]].add(lang)
    return LanguageModel(languages, dict(counts), dict(scripts))


def guess(text: Column, model: Broadcast) -> Column:
    """Language, score and number of spans of each text."""
    @F.pandas_udf(GUESS)
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.value.predict(t) for t in texts], columns=GUESS.names)

    return predict(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of them, by a checksum of the id; never a NULL id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identified(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred``, ``score`` and ``spans`` of every whole text.

    The model is learned from the documents that are not held out. ``lang_pred`` is ``und`` with
    score 0 if the text is NULL or has no letter. Repeated rows are kept; other columns are ignored.
    """
    out = held_out(F.col("doc_id"))
    model = documents.sparkSession.sparkContext.broadcast(fit(documents.filter(~out)))
    return documents.select("doc_id", out.alias("held_out"), guess(F.col("text"), model).alias("_g")).select("doc_id", "held_out", "_g.*")


def with_known_language(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose text has a language, with all their columns; only texts without a letter go."""
    model = documents.sparkSession.sparkContext.broadcast(fit(documents.filter(~held_out(F.col("doc_id")))))
    language = guess(F.col("text"), model)["lang_pred"]
    return documents.withColumn("_language", language).filter(F.col("_language") != UNDETERMINED).drop("_language")


def identified_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of all documents."""
    return identified(table(spark, base_dir, "documents", "doc_id", "text", "lang"))
