"""Written tables: what they leave on disk, and the settings they leave alone."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from receiptlens import session


def shuffle_files(spark) -> int:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return sum(files.apply(i).getName().startswith("shuffle_") for i in range(files.size()))


def test_a_stored_table_leaves_no_shuffle_files(spark):
    setting, before = spark.conf.get(session.SHUFFLE_CLEANUP_CONF), shuffle_files(spark)
    table = session.stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "made_up")
    until = time.monotonic() + 10
    while shuffle_files(spark) > before and time.monotonic() < until:
        time.sleep(0.1)
    assert shuffle_files(spark) <= before
    assert spark.conf.get(session.SHUFFLE_CLEANUP_CONF) == setting
    assert table.count() == 7
