"""Calendar arithmetic on UTC instants.

All calendar logic (month starts, month shifts) is evaluated in the session time
zone, which must be UTC; ``require_utc`` guards the entry points that rely on it.
The evaluation time ``as_of`` is always fixed once per call and passed as a
literal, so Catalyst folds the period bounds into constants and pushes them into
the Parquet scan.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2021-03-15 12:00:00"


def to_utc_instant(value: str | datetime | None) -> datetime:
    """Turn a ``YYYY-MM-DD[ HH:MM:SS]`` string or a datetime into an aware UTC datetime.

    ``None`` means now, read once.
    """
    if value is None:
        return datetime.now(timezone.utc).replace(microsecond=0)
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    text = value.strip().replace("T", " ")
    fmt = "%Y-%m-%d %H:%M:%S" if " " in text else "%Y-%m-%d"
    return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)


def as_of_literal(value: str | datetime | None) -> Column:
    """The evaluation time as a timestamp literal."""
    return F.lit(to_utc_instant(value)).cast("timestamp")


def month_start(ts: Column, offset: int = 0) -> Column:
    """First instant of the UTC calendar month of ``ts``, shifted by ``offset`` months."""
    start = F.date_trunc("month", ts)
    if offset:
        start = F.timestamp_add("MONTH", F.lit(offset), start)
    return start


def shift_months(ts: Column, months: int) -> Column:
    """Add calendar months, keeping the time of day and clamping to the month's end.

    Unlike ``add_months`` this keeps the timestamp type, so a cut-off such as
    "six months before 12:00 on the 15th" stays at 12:00.
    """
    return F.timestamp_add("MONTH", F.lit(months), ts)


def require_utc(spark: SparkSession) -> None:
    """Fail fast when the session would evaluate calendar months outside UTC."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    if tz not in ("UTC", "Etc/UTC", "GMT", "Z", "+00:00"):
        raise ValueError(
            "receiptlens evaluates calendar months in UTC; set "
            f"spark.sql.session.timeZone=UTC (found {tz!r})"
        )
