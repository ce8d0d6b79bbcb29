"""Reading the corpus tables and telling their rows apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.session import stored

ROW = "_row_number"


def table(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    """Columns of the table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet").select(*columns)


def numbered(documents: DataFrame) -> DataFrame:
    """A written copy of ``documents`` whose column ``ROW`` tells apart rows that repeat or lack a ``doc_id``."""
    return stored(documents.withColumn(ROW, F.monotonically_increasing_id()), "numbered_rows")


def with_text(documents: DataFrame, text: str) -> DataFrame:
    """Put the column ``text`` in place of the text, with ``n_chars`` to match where there is one."""
    changed = documents.withColumn("text", documents[text]).drop(text)
    if "n_chars" in documents.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(documents.schema["n_chars"].dataType))
    return changed
