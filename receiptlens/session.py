"""Session settings and the shared work folder.

Jobs that must write a table (quarantine, cleaned tables, reports, streaming
sinks and their progress) write under the folder named by the session's
``spark.checkpoint.dir``: on a cluster that is shared storage every executor can
reach, and ``DataFrame.checkpoint()`` uses the same place. Each run writes into
a new sub-folder, and only folders made by the same process are ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ROWS_PER_TASK = 250_000
_OWNERS: list[list[str]] = []  # lists that take the paths of stored tables, the innermost last


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises when it is unset."""
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        jsc = spark.sparkContext._jsc
        opt = jsc.sc().getCheckpointDir()
        path = opt.get() if opt.isDefined() else None
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a shared folder for written tables and checkpoints"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register ``spark.checkpoint.dir`` with the context so ``DataFrame.checkpoint()`` uses it."""
    path = work_dir(spark)
    jsc = spark.sparkContext._jsc
    if not jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    return f"{work_dir(spark)}/receiptlens/{job}/{uuid.uuid4().hex}"


@contextmanager
def _shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query in this block when it ends, not when the driver next frees memory."""
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return the written table.

    Rows that several steps read are computed once, the plan stays short, and a
    lost executor costs only the tasks it was running. Nothing reads the shuffle
    files of the write again, so they go at once.
    """
    path = run_dir(df.sparkSession, job)
    with _shuffles_deleted(df.sparkSession):
        df.write.parquet(path)
    if _OWNERS:
        _OWNERS[-1].append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` into as many tasks as keep about ``ROWS_PER_TASK`` of ``rows`` each.

    Adaptive execution sizes tasks by compressed bytes, so one task may get many millions of short
    rows. A stated number keeps the memory of a task the same however large the tables are, and
    groupings and joins by exactly these keys need no further shuffle.
    """
    return df.repartition(max(1, -(-rows // ROWS_PER_TASK)), *keys)


@contextmanager
def recorded_tables(owner: list[str]) -> Iterator[None]:
    """Add the paths of all tables that ``stored`` writes in this block to ``owner``."""
    _OWNERS.append(owner)
    try:
        yield
    finally:
        _OWNERS.pop()


def delete_recorded(spark: SparkSession, owner: list[str]) -> None:
    """Delete the tables recorded in ``owner`` and empty it.

    Call it when every result that reads them has itself been written. A table
    that is already gone is passed over.
    """
    while owner:
        path = spark._jvm.org.apache.hadoop.fs.Path(owner.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
