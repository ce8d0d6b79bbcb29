"""Joins on time: the version in force at an instant, periods that overlap, and sessions.

Each works within a key (a user, say) and none gathers a key's rows in one task: time is cut
into months or into bins, and only rows of one month or bin meet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receiptlens.operators.running import running_max

# Widths of time bins in hours, each eight times the one before; the last holds all timestamps.
BIN_HOURS = [8**level for level in range(10)]


def join_version_in_force(
    events: DataFrame, versions: DataFrame, key: str, at: str, valid_from: str, ties: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Each event with ``columns`` of the version of its ``key`` in force at the time ``at``.

    That is the version with the greatest ``valid_from`` at or before the event, ties going to
    the greatest ``ties``. Events without a version, key or time keep NULLs. Versions without
    key or ``valid_from`` are never in force. The columns must not be columns of ``events``.
    """
    dated = F.col(key).isNotNull() & F.col("_at").isNotNull()
    version = F.struct(F.col(valid_from).alias("_from"), *[F.col(c).alias(f"_tie{i}") for i, c in enumerate(ties)], *columns)
    changes = versions.select(F.col(key), F.col(valid_from).alias("_at"), version.alias("_version")).filter(dated)
    happened = events.select(key, F.col(at).alias("_at"), F.struct("*").alias("_event"))
    rows = changes.unionByName(happened.filter(dated), allowMissingColumns=True).withColumn("_month", F.date_trunc("month", "_at"))
    order = ["_at", F.col("_event").isNotNull()]  # a version holds from its own instant on
    joined = running_max(rows, [key], "_month", order, F.col("_version"), "_in_force").filter(F.col("_event").isNotNull())
    undated = happened.filter(~dated).withColumn("_in_force", F.lit(None).cast(joined.schema["_in_force"].dataType))
    every = joined.select("_event", "_in_force").unionByName(undated.select("_event", "_in_force"))
    return every.select("_event.*", *[F.col(f"_in_force.{c}").alias(c) for c in columns])


def overlapping_periods(df: DataFrame, key: str, name: str, start: str, end: str) -> DataFrame:
    """Pairs of rows of one ``key`` whose periods from ``start`` up to, not including, ``end`` share an instant.

    Returns ``key, first, second, overlap_start, overlap_end``; ``first`` is the lesser
    ``name`` and each pair comes once. ``name`` must tell rows apart. Rows with a NULL in these
    columns and empty periods take no part.

    Two periods overlap when one holds the start of the other. A period is entered in the one
    or two bins it touches of the least width that is not shorter than it; a start looks into
    its bin of every width. So long periods take no more rows than short ones.
    """
    rows = df.select(key, name, start, end).dropna().filter(F.col(start) < F.col(end))
    seconds = F.unix_seconds(end) - F.unix_seconds(start)
    level = F.lit(len(BIN_HOURS) - 1)
    for i in reversed(range(len(BIN_HOURS) - 1)):
        level = F.when(seconds <= BIN_HOURS[i] * 3600, i).otherwise(level)

    def bin_at(instant: str, width: Column) -> Column:
        return F.floor(F.unix_seconds(instant) / (width.cast("long") * 3600))

    width = F.element_at(F.array(*[F.lit(h) for h in BIN_HOURS]), F.col("level") + 1)
    holders = rows.withColumn("level", level).select(
        key, "level", F.explode(F.array_distinct(F.array(bin_at(start, width), bin_at(end, width)))).alias("bin"),
        F.struct(F.col(start).alias("start"), F.col(name).alias("name"), F.col(end).alias("end")).alias("a"))
    bins = F.array(*[F.struct(F.lit(i).alias("level"), bin_at(start, F.lit(h)).alias("bin")) for i, h in enumerate(BIN_HOURS)])
    starts = rows.select(key, F.inline(bins), F.struct(F.col(start).alias("start"), F.col(name).alias("name"), F.col(end).alias("end")).alias("b"))
    later = (F.col("a.start") < F.col("b.start")) | ((F.col("a.start") == F.col("b.start")) & (F.col("a.name") < F.col("b.name")))
    pairs = holders.join(starts, [key, "level", "bin"]).filter(later & (F.col("b.start") < F.col("a.end")))
    return pairs.select(
        key, F.least("a.name", "b.name").alias("first"), F.greatest("a.name", "b.name").alias("second"),
        F.col("b.start").alias("overlap_start"), F.least("a.end", "b.end").alias("overlap_end"))


def sessions(df: DataFrame, key: str, at: str, gap_seconds: int, counted: str) -> DataFrame:
    """Sessions of each ``key``: events that each come less than ``gap_seconds`` after the one before.

    Returns ``key, session_start, session_end, n``, with ``n`` the number of distinct
    ``counted`` values. Rows without key or time are left out; repeated rows change nothing.
    """
    events = df.select(key, F.col(at).alias("_at"), counted).filter(F.col(key).isNotNull() & F.col("_at").isNotNull()).distinct()
    events = events.withColumn("_month", F.date_trunc("month", "_at"))
    times = events.select(key, "_month", "_at").distinct()
    after = running_max(times, [key], "_month", ["_at"], F.col("_at"), "_last", before_row=True)
    apart = F.unix_micros("_at") - F.unix_micros("_last") >= gap_seconds * 1_000_000
    opening = F.when(F.col("_last").isNull() | apart, F.col("_at"))
    placed = running_max(after, [key], "_month", ["_at"], opening, "session_start").select(key, "_at", "session_start")
    return events.join(placed, [key, "_at"]).groupBy(key, "session_start").agg(
        F.max("_at").alias("session_end"), F.count_distinct(counted).alias("n"))
