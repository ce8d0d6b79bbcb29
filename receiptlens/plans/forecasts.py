"""How many item lines each brand can expect this month.

A brand's lines are its share of all lines times the lines of the month before, per day. The share is
smoothed over the months before, as the counts of small brands vary by chance. How fast old months fade is
chosen by how well each way would have forecast earlier months; repeating the last count is one of the ways.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.functions.dates import DEFAULT_AS_OF, as_of_literal, month_start, require_utc
from receiptlens.operators import relational as R
from receiptlens.session import stored
from receiptlens.sources.tables import Star, load_star

FADING = (0.0, 0.5, 0.7, 0.85, 1.0)  # weights of a month relative to the month after it
TRIED_MONTHS = 6  # earlier months on which the ways to forecast are compared


def _days(month: Column) -> Column:
    return F.dayofmonth(F.last_day(month))


def _every_way(counts: DataFrame, months: list) -> DataFrame:
    """For each of ``months`` and brand known before it: the real lines and the forecast of each way, from earlier months only."""
    target = F.explode(F.array(*map(as_of_literal, months)))
    age = F.timestamp_diff("MONTH", F.col("month_start"), F.col("target"))
    spread = lambda df: df.withColumn("target", target).withColumn("age", age).filter("age >= 0")
    faded = [F.sum(F.when(F.col("age") > 0, F.pow(F.lit(w), F.col("age") - 1) * F.col("lines"))) for w in FADING]
    at = lambda months_ago: F.coalesce(F.sum(F.when(F.col("age") == months_ago, F.col("lines"))), F.lit(0))
    totals = spread(counts.groupBy("month_start").agg(F.sum("lines").alias("lines"))).groupBy("target").agg(
        (at(1) * _days(F.col("target")) / _days(F.timestamp_add("MONTH", F.lit(-1), F.col("target")))).alias("expected"),
        F.array(*faded).alias("all"))
    brands = spread(counts).groupBy("target", "BrandName").agg(
        at(0).alias("actual"), at(1).cast("double").alias("repeated"), F.array(*faded).alias("own"), F.max("age").alias("known"))
    share = lambda i: F.coalesce(F.try_divide(F.col("own")[i], F.col("all")[i]), F.lit(0.0))
    ways = F.array("repeated", *(share(i) * F.col("expected") for i in range(len(FADING))))
    return brands.filter("known > 0").join(totals, "target").select("target", "BrandName", "actual", ways.alias("ways"))


def brand_line_forecast(star: Star, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Expected joined lines per brand for the month of ``as_of`` and the one before, whose real lines stand beside them.

    A brand has a row for a month if it had lines in any earlier one; the lines of unlisted barcodes form the NULL
    brand. Nothing scanned in or after a month enters its forecast.
    """
    months = [R.month_floor(as_of, -i) for i in range(TRIED_MONTHS + 1, -1, -1)]
    last, current = months[-2:]
    receipts = star.receipts.filter(F.col("dateScanned") < as_of_literal(current)).select(
        "receipt_id", month_start(F.col("dateScanned")).alias("month_start"))
    counts = stored(R.brand_line_counts(receipts, star.items, star.brand, ["month_start"], "lines"), "monthly_brand_lines")
    tried = stored(_every_way(counts, months), "brand_forecasts")

    def best(month) -> Column:
        """The way with the least error over the months before ``month``; of equal ones the first."""
        error = lambda i: F.round(F.sum(F.when(F.col("target") < as_of_literal(month), F.abs(F.col("ways")[i] - F.col("actual")))), 6)
        errors = F.array(*(F.coalesce(error(i), F.lit(0.0)) for i in range(len(FADING) + 1)))
        return F.array_position(errors, F.array_min(errors)).cast("int")

    of_last, of_current = tried.select(best(last), best(current)).first()
    is_last = F.col("target") == as_of_literal(last)
    return tried.filter(F.col("target") >= as_of_literal(last)).select(
        F.col("target").alias("month_start"), "BrandName",
        F.element_at("ways", F.when(is_last, of_last).otherwise(of_current)).alias("forecast_lines"),
        F.when(is_last, F.col("actual")).alias("actual_lines"),
    )


def brand_line_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    require_utc(spark)
    return brand_line_forecast(load_star(spark, base_dir))
