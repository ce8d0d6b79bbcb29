"""Latest-row-wins merges into a current-state table.

The winner for a key is the row with the greatest *order* (a tuple of columns,
compared left to right, NULL below every value). ``max_by`` over a struct is an
associative, commutative and idempotent aggregate, so merging in one pass or in
batches of any size and order gives the same table, and re-merging a batch
changes nothing. It aggregates with map-side combining: a key repeated on a third
of the rows still moves one partial winner per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per non-null ``key``: the values of the row with the greatest ``order``."""
    columns = [c for c in (columns or df.columns) if c != key]
    rank = F.struct(*[F.col(c) for c in order])
    winner = F.max_by(F.struct(*[F.col(c) for c in columns]), rank)
    merged = df.filter(F.col(key).isNotNull()).groupBy(key).agg(winner.alias("_w"))
    return merged.select(key, *[F.col("_w")[c].alias(c) for c in columns])


def merge_latest(current: DataFrame, updates: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Merge ``updates`` into ``current``: a row replaces the stored one only if it wins on ``order``."""
    return latest_per_key(current.unionByName(updates.select(*current.columns)), key, order, current.columns)


# --- a versioned current-state table -------------------------------------------------------
#
# The table lives under a root folder as complete versions ``v=000001``,
# ``v=000002``, ...; a merge reads the newest complete version, merges the batch
# and writes the next one. A failed write leaves no ``_MERGED`` marker and is
# ignored, so a retried merge is safe, and re-merging a batch writes an
# identical version.

_VERSION = "v="
_MARKER = "_MERGED"


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """Number of the newest complete version under ``root`` (below ``before``, if given); None when there is none."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return None
    done = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if name.startswith(_VERSION) and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), _MARKER)):
            done.append(int(name[len(_VERSION):]))
    return max((v for v in done if before is None or v < before), default=None)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_VERSION}{version:06d}"


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete version of a current-state table, or None."""
    v = latest_version(spark, root)
    return None if v is None else spark.read.parquet(version_path(root, v))


def merge_into_versions(
    spark: SparkSession, root: str, updates: DataFrame, key: str, order: Sequence[str], columns: Sequence[str],
    version: int | None = None,
) -> DataFrame:
    """Merge ``updates`` into the current-state table at ``root``; write and return the new version.

    ``version`` numbers the new version, so that a repeated batch writes its own
    version again from the one before it; the default is the next free number.
    """
    batch = latest_per_key(updates, key, order, columns)
    v = latest_version(spark, root, version)
    merged = batch if v is None else merge_latest(spark.read.parquet(version_path(root, v)), batch, key, order)
    path = version_path(root, version or (v or 0) + 1)
    merged.write.mode("overwrite").parquet(path)
    fs, marker = _fs(spark, f"{path}/{_MARKER}")
    fs.create(marker).close()
    return spark.read.parquet(path)
