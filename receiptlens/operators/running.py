"""Running sums and running maxima within keys of any size.

Both take a column ``part`` that never falls as the order rises, such as the month of a
timestamp. The rows of one part are put in order by one task; what came before them is
taken from one summary row for each earlier part. So a key that holds a large share of all
rows spreads over as many tasks as it has parts. Keys and ``part`` must not be NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _earlier(keys: Sequence[str], part: str):
    return Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)


def running_sums(
    df: DataFrame, keys: Sequence[str], part: str, order: Sequence[str | Column], sums: dict[str, Column]
) -> DataFrame:
    """Add to each row the sums of its key's rows up to and including itself.

    ``order`` should tell the rows of a key apart.
    """
    totals = df.groupBy(*keys, part).agg(*[F.sum(c).alias(f"_{name}") for name, c in sums.items()])
    before = totals.select(*keys, part, *[F.sum(f"_{name}").over(_earlier(keys, part)).alias(f"_{name}") for name in sums])
    inside = Window.partitionBy(*keys, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = df.select("*", *[F.sum(c).over(inside).alias(name) for name, c in sums.items()])
    total = lambda name: F.coalesce(F.col(name) + F.col(f"_{name}"), F.col(name), F.col(f"_{name}"))
    return within.join(before, [*keys, part]).select(*df.columns, *[total(name).alias(name) for name in sums])


def running_max(
    df: DataFrame, keys: Sequence[str], part: str, order: Sequence[str | Column], value: Column, name: str,
    before_row: bool = False,
) -> DataFrame:
    """Add to each row the greatest ``value`` of its key's rows up to itself; ``before_row`` leaves itself out.

    NULL values are passed over.
    """
    totals = df.groupBy(*keys, part).agg(F.max(value).alias("_max"))
    before = totals.select(*keys, part, F.max("_max").over(_earlier(keys, part)).alias("_before"))
    inside = Window.partitionBy(*keys, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if before_row else 0)
    within = df.select("*", F.max(value).over(inside).alias("_inside"))
    greatest = F.when(F.col("_inside") >= F.col("_before"), F.col("_inside")).otherwise(F.coalesce("_before", "_inside"))
    return within.join(before, [*keys, part]).select(*df.columns, greatest.alias(name))
