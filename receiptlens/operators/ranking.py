"""Exact rankings that never funnel a whole table through one task.

A plain ``rank() OVER (ORDER BY m)`` without a partition moves every row into a
single task, and a ranked partition (one month, say) is also one task however
large it grows. The operators here give the same answers as ``rank`` and
``dense_rank`` (highest first, NULLs last) but spread the work:

1. Tied rows are collapsed first: one tally row per distinct ``(partition,
   measure)`` with its row count, aggregated map-side, so a value held by a
   third of all rows becomes one row.
2. Each distinct value gets an order-preserving bucket, ``sign(x) *
   floor(log2(1 + |x|) * SUB_BUCKETS)`` of the value in its smallest unit
   (cents for money, one for counts). The bucket is a fixed function of the
   value, so ties share a bucket and no sampling pass is needed. A bucket
   holding values near ``v`` spans about ``v * ln 2 / SUB_BUCKETS`` units,
   and at most ``N / v`` groups can reach ``v`` when the values sum to ``N``;
   so no bucket holds more than about ``sqrt(N * ln 2 / SUB_BUCKETS)``
   distinct values (about 1.5 million for a total of 5e14 cents).
3. Rows and distinct values per bucket give each bucket's offset with a
   running sum over the bucket table, whose size depends only on the value
   range (a few thousand rows per partition), never on the data.
4. Within a bucket the distinct values are ranked by an ordinary window
   partitioned by ``(partition, bucket)``, the offset is added, and the ranks
   are joined back to the input on ``(partition, measure)``. A hot value is
   one key on the small side of that join; adaptive execution splits the
   skewed side or broadcasts the small one when its measured size allows.

Top-k with ties ranks the distinct values only, where Spark cuts each task to
k values before the shuffle, and joins the at most k winners per partition
back. The greatest value alone is a scalar subquery, a partial aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType

SUB_BUCKETS = 256
NULL_BUCKET = -(2**62)
NAN_BUCKET = 2**62


def _order(measure: str) -> Column:
    return F.col(measure).desc_nulls_last()


def _units(dtype: DataType) -> float:
    """Multiplier that turns a value into its smallest unit before bucketing."""
    if isinstance(dtype, DecimalType):
        return float(10**dtype.scale)
    if isinstance(dtype, (FloatType, DoubleType)):
        return 1e6
    return 1.0


def order_bucket(c: Column, units: float = 1.0, sub_buckets: int = SUB_BUCKETS) -> Column:
    """Order-preserving bucket of a numeric value: larger values never get a smaller bucket.

    NULL gets the lowest bucket (ranked last), NaN the highest (Spark orders NaN
    above every number).
    """
    x = c.cast("double") * F.lit(units)
    key = (F.signum(x) * F.floor(F.log2(F.abs(x) + F.lit(1.0)) * F.lit(sub_buckets))).cast("long")
    return F.when(c.isNull(), F.lit(NULL_BUCKET)).when(F.isnan(x), F.lit(NAN_BUCKET)).otherwise(key)


def _window(keys: Sequence[str]):
    return Window.partitionBy(*keys) if keys else Window


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL matching NULL; output is ``left``'s columns then ``right``'s others."""
    lt, rt = left.alias("_l"), right.alias("_r")
    cond = [F.col(f"_l.`{k}`").eqNullSafe(F.col(f"_r.`{k}`")) for k in keys]
    extra = [c for c in right.columns if c not in keys]
    return lt.join(rt, cond, how).select(
        *[F.col(f"_l.`{c}`") for c in left.columns], *[F.col(f"_r.`{c}`") for c in extra]
    )


def value_ranks(df: DataFrame, measure: str, partition: Sequence[str] = (), sub_buckets: int = SUB_BUCKETS) -> DataFrame:
    """One row per distinct ``(partition, measure)`` with ``_dense`` and ``_rank`` (highest first, NULLs last)."""
    part = list(partition)
    units = _units(df.schema[measure].dataType)
    tallies = df.groupBy(*part, measure).agg(F.count(F.lit(1)).alias("_c")).withColumn(
        "_b", order_bucket(F.col(measure), units, sub_buckets)
    )
    before = _window(part).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tallies.groupBy(*part, "_b")
        .agg(F.sum("_c").alias("_rows"), F.count(measure).alias("_vals"))
        .select(
            *part, "_b",
            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
            F.coalesce(F.sum("_vals").over(before), F.lit(0)).alias("_vals_before"),
        )
    )
    within = Window.partitionBy(*part, "_b").orderBy(_order(measure))
    local = tallies.select(
        *part, measure, "_b",
        F.row_number().over(within).alias("_local_dense"),
        F.coalesce(F.sum("_c").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_local_before"),
    )
    ranked = join_null_safe(local, offsets, [*part, "_b"])
    return ranked.select(
        *part, measure,
        (F.col("_vals_before") + F.col("_local_dense")).cast("int").alias("_dense"),
        (F.col("_rows_before") + F.col("_local_before") + F.lit(1)).cast("int").alias("_rank"),
    )


def _attach(df: DataFrame, measure: str, partition: Sequence[str], name: str, which: str) -> DataFrame:
    ranks = value_ranks(df, measure, partition).select(*partition, measure, F.col(which).alias(name))
    return join_null_safe(df, ranks, [*partition, measure], "inner")


def dense_rank_desc(df: DataFrame, measure: str, partition: Sequence[str] = (), name: str = "ranking") -> DataFrame:
    """``dense_rank`` of ``measure``, highest first, NULLs last, optionally within ``partition``."""
    return _attach(df, measure, list(partition), name, "_dense")


def rank_desc(df: DataFrame, measure: str, partition: Sequence[str] = (), name: str = "ranking") -> DataFrame:
    """``rank`` with gaps after ties (1, 1, 3), highest first, NULLs last."""
    return _attach(df, measure, list(partition), name, "_rank")


def top_k_with_ties(df: DataFrame, measure: str, k: int, partition: Sequence[str] = (), name: str = "ranking") -> DataFrame:
    """Rows whose dense rank is at most ``k``; ties are kept, so more than ``k`` rows may return."""
    part = list(partition)
    values = df.select(*part, measure).distinct()
    top = values.withColumn(name, F.dense_rank().over(_window(part).orderBy(_order(measure)))).filter(F.col(name) <= k)
    if not part:
        top = F.broadcast(top)  # at most k rows
    return join_null_safe(df, top, [*part, measure], "inner")


def top_one_with_ties(df: DataFrame, measure: str) -> DataFrame:
    """Every row tied for the greatest ``measure``; all rows when every measure is NULL."""
    return df.filter(F.col(measure).eqNullSafe(df.select(F.max(measure)).scalar()))


def dense_rank_global(df: DataFrame, measure: str, name: str = "ranking") -> DataFrame:
    """Dense rank over the whole table, highest first."""
    return dense_rank_desc(df, measure, (), name)


def dense_rank_by_period(df: DataFrame, period: str, measure: str, name: str = "ranking") -> DataFrame:
    """Dense rank within each value of ``period``, highest first."""
    return dense_rank_desc(df, measure, [period], name)


def rank_global(df: DataFrame, measure: str, name: str = "ranking") -> DataFrame:
    """Rank with gaps over the whole table, highest first, NULLs last."""
    return rank_desc(df, measure, (), name)


def top_k_in_period(df: DataFrame, period: str, label: str, measure: str, k: int = 5, name: str = "ranking") -> DataFrame:
    """Top-k rows with ties inside the one period ``label``; the filter runs before the ranking."""
    return top_k_with_ties(df.filter(F.col(period) == label), measure, k, (), name)
