"""From raw documents to token ids: the stages of a training-data pipeline.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps, with their
columns; the last gives token ids in place of texts. A stage's result must be written before the
next stage is called, as each begins by deleting the intermediate tables of the stage before it.
``run`` writes results to the shared folder named by ``spark.checkpoint.dir`` and reads them back.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from receiptlens.llm import bpe, language, mixing, passages, simhash
from receiptlens.session import delete_recorded, recorded_tables, run_dir

_INTERMEDIATE: list[str] = []  # tables of the stage that ran last


@contextmanager
def _stage(spark: SparkSession) -> Iterator[None]:
    """Delete the tables of the stage before and record those of this one."""
    delete_recorded(spark, _INTERMEDIATE)
    with recorded_tables(_INTERMEDIATE):
        yield


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told."""
    with _stage(spark):
        return language.with_known_language(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    with _stage(spark):
        return simhash.one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too."""
    with _stage(spark):
        return passages.without_repeats(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources meet their target weights, in training order."""
    with _stage(spark):
        return mixing.training_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode texts to byte-level BPE token ids."""
    with _stage(spark):
        return bpe.tokenised(docs, bpe.load_ranks(spark))


STAGES = [
    ("language identification", known_language),
    ("near-duplicate documents", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents stored as ``<sf_dir>/documents.parquet``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = run_dir(spark, name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
