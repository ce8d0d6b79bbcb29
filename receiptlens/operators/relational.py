"""Period filters, star joins, brand aggregates and rankings.

Design notes for scale:

* Period bounds are computed once on the driver as literals, so Parquet receives
  them as pushed filters and row groups outside the period are skipped.
* Brand counts and sums are pre-aggregated per barcode *before* the join to the
  brand table. One barcode carries about a tenth of all item lines; the partial
  aggregate collapses it to one row per task, so the brand join sees one row
  per barcode instead of a hot key.
* Receipt multiplicities (a receipt row repeated, a user listed twice) are
  carried as counts and multiplied in, which keeps join results equal to the
  row-by-row joins while moving far fewer rows.
* Rankings run over the aggregated groups (one row per brand, or per brand and
  month), never over raw lines, and never in one task: ties are collapsed and
  values bucketed by an order-preserving key before any window
  (``receiptlens.operators.ranking``).
* No broadcast is forced: the brand dimension and small cohorts are broadcast by
  adaptive execution only when their measured size is under
  ``spark.sql.autoBroadcastJoinThreshold``; otherwise the sort-merge join with
  skew splitting is kept.
"""

from __future__ import annotations

import calendar
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receiptlens.functions.dates import to_utc_instant
from receiptlens.operators.ranking import (
    dense_rank_by_period,
    dense_rank_desc,
    dense_rank_global,
    rank_desc,
    rank_global,
    top_k_in_period,
    top_k_with_ties,
    top_one_with_ties,
)

MOST_RECENT = "Most Recent Month"
PREVIOUS = "Previous Month"
NO_PREVIOUS = "No Data for Previous Month"


# --- calendar bounds on the driver -------------------------------------------------

def month_floor(instant: str | datetime | None, offset: int = 0) -> datetime:
    """First instant of the UTC month of ``instant``, shifted by ``offset`` months."""
    t = to_utc_instant(instant)
    index = t.year * 12 + (t.month - 1) + offset
    return t.replace(year=index // 12, month=index % 12 + 1, day=1, hour=0, minute=0, second=0, microsecond=0)


def add_calendar_months(instant: str | datetime | None, months: int) -> datetime:
    """Shift by calendar months keeping the time of day; the day clamps to the month's end."""
    t = to_utc_instant(instant)
    index = t.year * 12 + (t.month - 1) + months
    year, month = index // 12, index % 12 + 1
    day = min(t.day, calendar.monthrange(year, month)[1])
    return t.replace(year=year, month=month, day=day)


def _lit_ts(t: datetime) -> Column:
    return F.lit(t).cast("timestamp")


# --- filters and labels ---------------------------------------------------------------

def filter_latest_instant(df: DataFrame, ts: str = "dateScanned") -> DataFrame:
    """Rows whose ``ts`` equals the table's greatest non-null ``ts`` (a scalar subquery)."""
    latest = df.select(F.max(ts)).scalar()
    return df.filter(F.col(ts) == latest)


def filter_from_latest_month(df: DataFrame, ts: str = "dateScanned") -> DataFrame:
    """Rows at or after the start of the calendar month holding the greatest ``ts``."""
    latest = df.select(F.date_trunc("month", F.max(ts))).scalar()
    return df.filter(F.col(ts) >= latest)


def filter_calendar_months(df: DataFrame, ts: str, n: int, as_of: str | datetime | None) -> DataFrame:
    """The last ``n`` complete calendar months before ``as_of``, half-open."""
    lo, hi = month_floor(as_of, -n), month_floor(as_of, 0)
    return df.filter((F.col(ts) >= _lit_ts(lo)) & (F.col(ts) < _lit_ts(hi)))


def filter_between(df: DataFrame, ts: str, start: str | datetime, end: str | datetime) -> DataFrame:
    """Rows with ``start <= ts < end``."""
    return df.filter((F.col(ts) >= _lit_ts(to_utc_instant(start))) & (F.col(ts) < _lit_ts(to_utc_instant(end))))


def filter_trailing_months(df: DataFrame, ts: str, months: int, as_of: str | datetime | None) -> DataFrame:
    """Rows with ``ts`` at or after ``as_of`` minus ``months`` calendar months; no upper bound."""
    cutoff = add_calendar_months(as_of, -months)
    return df.filter(F.col(ts) >= _lit_ts(cutoff))


def period_label(ts: Column, as_of: str | datetime | None) -> Column:
    """'Most Recent Month' for the last complete month, 'Previous Month' for the one before, else NULL."""
    m0, m1, m2 = (_lit_ts(month_floor(as_of, k)) for k in (0, -1, -2))
    return (
        F.when((ts >= m1) & (ts < m0), F.lit(MOST_RECENT))
        .when((ts >= m2) & (ts < m1), F.lit(PREVIOUS))
    )


def label_periods(df: DataFrame, ts: str, as_of: str | datetime | None, name: str = "period") -> DataFrame:
    """Add the period label of ``ts`` (see ``period_label``)."""
    return df.withColumn(name, period_label(F.col(ts), as_of))


def project_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select and rename: ``{output_name: input_column}``."""
    return df.select(*[F.col(src).alias(dst) for dst, src in mapping.items()])


# --- joins ------------------------------------------------------------------------------

def brand_names(brand: DataFrame) -> DataFrame:
    """``barcode, BrandName`` from the brand table, every row kept."""
    return brand.select("barcode", F.col("name").alias("BrandName"))


def join_receipt_brands(receipts: DataFrame, items: DataFrame, brand: DataFrame) -> DataFrame:
    """Receipts left-joined to their item lines and each line to its brand.

    Receipts without lines and lines with unknown barcodes survive with NULL
    brand; repeated rows on any side multiply.
    """
    lines = receipts.select("receipt_id", "user_id", "dateScanned").join(
        items.select("receipt_id", "barcode", "transaction_amount"), "receipt_id", "left"
    )
    return lines.join(brand_names(brand), "barcode", "left").select(
        "receipt_id", "user_id", "dateScanned", "barcode", "transaction_amount", "BrandName"
    )


def join_cohort_purchases(cohort: DataFrame, receipts: DataFrame, items: DataFrame, brand: DataFrame) -> DataFrame:
    """Inner chain cohort -> receipts -> item lines -> brand; repeats multiply."""
    return (
        cohort.select("user_id")
        .join(receipts.select("user_id", "receipt_id"), "user_id")
        .join(items.select("receipt_id", "barcode", "transaction_amount"), "receipt_id")
        .join(brand_names(brand), "barcode")
        .select("user_id", "receipt_id", "barcode", "transaction_amount", "BrandName")
    )


def join_periods(ranked: DataFrame, key: str, period: str, current: str, previous: str,
                 measures: Sequence[str]) -> DataFrame:
    """Rows of the ``current`` period left-joined to the same ``key`` in the ``previous`` period.

    The previous period's ``measures`` come back as ``prev_<measure>``; a NULL
    key never matches, as with plain SQL equality.
    """
    cur = ranked.filter(F.col(period) == current).drop(period)
    prev = ranked.filter(F.col(period) == previous).select(
        key, *[F.col(m).alias(f"prev_{m}") for m in measures]
    )
    return cur.join(prev, key, "left")


# --- aggregates ----------------------------------------------------------------------------

def count_by_group(df: DataFrame, keys: Sequence[str], col: str, name: str = "n") -> DataFrame:
    """Non-NULL values of ``col`` per group (not distinct); a NULL key is a group."""
    return df.groupBy(*keys).agg(F.count(col).alias(name))


def count_by_group_period(df: DataFrame, keys: Sequence[str], period: str, col: str, name: str = "n") -> DataFrame:
    """Non-NULL values of ``col`` per group and period (not distinct)."""
    return count_by_group(df, [*keys, period], col, name)


def sum_by_group(df: DataFrame, keys: Sequence[str], amount: str, name: str = "total") -> DataFrame:
    """Sum of ``amount`` per group; a group whose amounts are all NULL sums to NULL."""
    return df.groupBy(*keys).agg(F.sum(amount).alias(name))


def latest_timestamp(df: DataFrame, ts: str) -> DataFrame:
    """One row: the greatest non-null ``ts``."""
    return df.agg(F.max(ts).alias("latest"))


# --- brand aggregates ------------------------------------------------------------------

def brand_line_counts(
    receipts: DataFrame, items: DataFrame, brand: DataFrame, group_cols: Sequence[str] = (),
    count_name: str = "Number_of_Receipts",
) -> DataFrame:
    """Joined receipt lines per brand (left joins, NULL brand a group) and ``group_cols``.

    Equal to counting the rows of ``join_receipt_brands`` per ``BrandName``, but
    lines are first counted per barcode, so the brand join sees one row per
    barcode and group.
    """
    group_cols = list(group_cols)
    lines = receipts.select("receipt_id", *group_cols).join(
        items.select("receipt_id", "barcode"), "receipt_id", "left"
    )
    per_barcode = lines.groupBy(*group_cols, "barcode").agg(F.count(F.lit(1)).alias("_n"))
    named = per_barcode.join(brand_names(brand), "barcode", "left")
    return named.groupBy(*group_cols, "BrandName").agg(F.sum("_n").alias(count_name))


def receipt_multiplicity(receipts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Rows per ``receipt_id`` (and groups) as ``_mult``; hash-partitioned on the key for the item join."""
    return receipts.groupBy("receipt_id", *group_cols).agg(F.count(F.lit(1)).alias("_mult"))


def spend_per_barcode(
    weighted_receipts: DataFrame, items: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Item spend and joined-line count per barcode, weighting each line by its receipt's ``_mult``.

    ``_spend`` is NULL when every amount of the group is NULL.
    """
    group_cols = list(group_cols)
    lines = items.select("receipt_id", "barcode", "transaction_amount").join(
        weighted_receipts, "receipt_id"
    )
    return lines.groupBy(*group_cols, "barcode").agg(
        F.sum(F.col("transaction_amount") * F.col("_mult")).alias("_spend"),
        F.sum("_mult").alias("_lines"),
    )


# --- ranking -----------------------------------------------------------------------------
# Exact ranks spread over tasks; see ``receiptlens.operators.ranking``.

def order_by_rank(df: DataFrame, rank: str = "ranking") -> DataFrame:
    """Final ascending sort on a rank column (ties in input order of the sort's stability)."""
    return df.orderBy(rank)


def fill_with_label(c: Column, label: str) -> Column:
    """A value as decimal text, or ``label`` when it is missing."""
    return F.coalesce(c.cast("string"), F.lit(label))
