"""Data-quality checks on any DataFrame.

Every check returns a DataFrame with a stable schema, empty when nothing is
found. Counting checks are aggregates with map-side combining, so a key or row
repeated on a third of the input still costs one partial count per task rather
than a hot partition. Checks that list *surplus copies* expand the counted groups
back into rows with ``replicate_rows``, which splits a huge count into bounded
chunks across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from receiptlens.functions.dates import as_of_literal

# Rows generated from one counted group per chunk; bounds the arrays built by
# ``replicate_rows`` to this many elements whatever the count.
_CHUNK = 4096


def _require(df: DataFrame, columns: Iterable[str]) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required column(s): {missing}")


def _is_missing(df: DataFrame, name: str, nan_is_missing: bool) -> Column:
    c = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if nan_is_missing and isinstance(dtype, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def replicate_rows(df: DataFrame, count: str) -> DataFrame:
    """Emit each row ``count`` times (rows with ``count <= 0`` vanish); drops ``count``.

    The expansion runs in two levels of at most ``_CHUNK`` elements, with a
    shuffle between them, so a single row with a count in the billions is spread
    over many tasks instead of one array in one task.
    """
    cols = [c for c in df.columns if c != count]
    n = F.col(count)
    chunks = df.filter(n > 0).select(
        *cols, n.alias("_n"),
        F.explode(F.sequence(F.lit(0), F.floor((n - 1) / _CHUNK).cast("long"))).alias("_chunk"),
    )
    # Spread the chunks of one hot row over tasks before the second expansion.
    # Only chunk descriptors move (one row per 4096 output rows), and AQE
    # coalesces the partitions when there are few of them.
    chunks = chunks.repartition("_chunk", *cols)
    size = F.least(F.lit(_CHUNK).cast("long"), F.col("_n") - F.col("_chunk") * _CHUNK)
    return chunks.select(
        *cols, F.explode(F.sequence(F.lit(1).cast("long"), size)).alias("_rep")
    ).drop("_rep")


def dataset_info(df: DataFrame) -> DataFrame:
    """Column list with 1-based positions and the row count: ``position, column_name, row_count``."""
    names = F.array(*[F.lit(c) for c in df.columns]) if df.columns else F.array().cast("array<string>")
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(
        F.posexplode(names).alias("position", "column_name"), "row_count"
    ).select((F.col("position") + 1).cast("int").alias("position"), "column_name", "row_count")


def missing_summary(df: DataFrame, columns: Sequence[str] | None = None, nan_is_missing: bool = True) -> DataFrame:
    """Missing and present counts for every column: ``column_name, missing_count, non_missing_count``.

    All counts come from one aggregate over one scan. An empty string or an
    empty list is present; NULL (and NaN on float columns) is missing.
    """
    columns = list(columns or df.columns)
    _require(df, columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(_is_missing(df, c, nan_is_missing)).alias(f"_m{i}") for i, c in enumerate(columns)]
    counted = df.agg(*aggs)
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing_count"))
        for i, c in enumerate(columns)
    ])
    return counted.select(F.inline(pairs), "_rows").select(
        "column_name",
        "missing_count",
        (F.col("_rows") - F.col("missing_count")).alias("non_missing_count"),
    )


def missing_details(
    df: DataFrame, key: str | Sequence[str], columns: Sequence[str] | None = None, nan_is_missing: bool = True
) -> DataFrame:
    """One row per missing cell, missing keys included: the row's key column(s) and ``column_name``. No shuffle."""
    keys = [key] if isinstance(key, str) else list(key)
    columns = list(columns or df.columns)
    _require(df, [*keys, *columns])
    names = F.array_compact(F.array(*[
        F.when(_is_missing(df, c, nan_is_missing), F.lit(c)) for c in columns
    ]))
    return df.select(*keys, F.explode(names).alias("column_name"))


def duplicate_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each copy after the first of an identical row; NULL equals NULL."""
    columns = list(columns or df.columns)
    counted = df.groupBy(*columns).agg((F.count(F.lit(1)) - 1).alias("_surplus"))
    return replicate_rows(counted.filter(F.col("_surplus") > 0), "_surplus")


def duplicate_count(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows minus distinct rows, one row ``duplicate_count``."""
    columns = list(columns or df.columns)
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    return counted.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_count"))


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value, NULL a value of its own: ``key, occurrences``."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))


def primary_keys(df: DataFrame, key: str = "_id") -> DataFrame:
    """Every row's key value, repeats included."""
    return df.select(key)


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Each key value found on two or more rows, once, with ``occurrences``."""
    _require(df, [key])
    return key_counts(df, key).filter(F.col("occurrences") > 1)


def duplicate_key_occurrences(df: DataFrame, key: str) -> DataFrame:
    """A key found on n rows, n - 1 times; empty exactly when no key repeats."""
    _require(df, [key])
    surplus = key_counts(df, key).select(key, (F.col("occurrences") - 1).alias("_surplus"))
    return replicate_rows(surplus.filter(F.col("_surplus") > 0), "_surplus")


def date_order_violations(df: DataFrame, earlier: str, later: str, keep: Sequence[str]) -> DataFrame:
    """Rows where both dates are present and ``later < earlier``; equal dates pass."""
    _require(df, [earlier, later, *keep])
    cond = F.col(earlier).isNotNull() & F.col(later).isNotNull() & (F.col(later) < F.col(earlier))
    return df.filter(cond).select(*keep, earlier, later)


def future_date_rows(df: DataFrame, fields: Sequence[str], keep: Sequence[str], as_of: str | datetime | None) -> DataFrame:
    """Rows where any of ``fields`` is strictly after ``as_of``, each row once."""
    present = [f for f in fields if f in df.columns]
    _require(df, keep)
    t = as_of_literal(as_of)
    cond = F.lit(False)
    for f in present:
        cond = cond | F.coalesce(F.col(f) > t, F.lit(False))
    return df.filter(cond).select(*keep, *present)


def future_dates_by_field(df: DataFrame, fields: Sequence[str], keep: Sequence[str], as_of: str | datetime | None) -> DataFrame:
    """One row per (row, field) whose value is strictly after ``as_of``: ``field, *keep, value``.

    Absent fields are skipped. The fields are unpivoted in place, without a shuffle.
    """
    present = [f for f in fields if f in df.columns]
    _require(df, keep)
    t = as_of_literal(as_of)
    if not present:
        empty = df.limit(0).select(F.lit(None).cast("string").alias("field"), *keep,
                                   F.lit(None).cast("timestamp").alias("value"))
        return empty
    cells = F.array(*[
        F.when(F.col(f) > t, F.struct(F.lit(f).alias("field"), F.col(f).alias("value"))) for f in present
    ])
    exploded = df.select(*keep, F.explode(F.array_compact(cells)).alias("_c"))
    return exploded.select(F.col("_c.field").alias("field"), *keep, F.col("_c.value").alias("value"))


def invalid_values(df: DataFrame, field: str, allowed: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Rows whose ``field`` is missing or not exactly one of ``allowed`` (case-sensitive)."""
    _require(df, [field, *keep])
    ok = F.coalesce(F.col(field).cast("string").isin(list(allowed)), F.lit(False))
    return df.filter(~ok).select(*keep, field)


def item_list_length(list_text: Column) -> Column:
    """Element count of a JSON array held as text; NULL when the text is not an array."""
    return F.json_array_length(list_text)


def item_count_mismatches(df: DataFrame, list_field: str, count_field: str, keep: Sequence[str]) -> DataFrame:
    """Rows whose list is absent, not a JSON array, or whose length differs from the count.

    A NULL count always fails; only the number of elements is compared.
    """
    _require(df, [list_field, count_field, *keep])
    length = item_list_length(F.col(list_field)).alias("item_list_length")
    ok = F.coalesce(F.col("item_list_length") == F.col(count_field), F.lit(False))
    return df.select(*keep, count_field, length).filter(~ok)


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one of each identical row."""
    return df.dropDuplicates()


def preview_rows(df: DataFrame, order_by: Sequence[str | Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows under an ordering; a top-n sort, not a full sort."""
    return df.orderBy(*order_by).limit(n)
