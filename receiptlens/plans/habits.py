"""What shoppers buy in one go and one after another, and what unknown barcodes are likely to be."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.functions.dates import require_utc
from receiptlens.operators import relational as R
from receiptlens.operators.patterns import frequent_sequences, frequent_sets
from receiptlens.operators.similarity import most_similar_sets
from receiptlens.session import dealt, stored
from receiptlens.sources.tables import Star, load_star

SET_SHARE = 0.002
SEQUENCE_SHARE = 0.04
SEQUENCE_DAYS = 7
SIMILARITY = 0.5
WORD = r"[\p{L}\p{Nd}]+"


def _least(share: float, total: int) -> int:
    """The smallest whole number, from 1, that is at least ``share`` of ``total``."""
    return max(1, math.ceil(Decimal(str(share)) * total))


def _numbered(values: DataFrame, number: str) -> DataFrame:
    """The distinct rows of ``values`` with a ``number`` each, to shuffle in place of long texts."""
    return stored(values.distinct().withColumn(number, F.monotonically_increasing_id()), "numbered_values")


def _with_names(found: DataFrame, brands: DataFrame, in_order: bool) -> DataFrame:
    """``found`` with the names of its ``items`` as ``brands``: as they follow each other, or in code point order."""
    place = F.col("at") if in_order else F.lit(0)
    named = found.select("items", "holders", F.posexplode("items").alias("at", "item")).join(brands, "item")
    names = F.array_sort(F.collect_list(F.struct(place.alias("place"), "BrandName"))).getField("BrandName")
    return named.groupBy("items", "holders").agg(names.alias("brands"))


def brand_sets_bought_together(star: Star, min_share: float = SET_SHARE) -> DataFrame:
    """Sets of three or more brands that at least ``min_share`` of the receipts naming any brand hold together.

    Each brand of a set needs an item of its own on the receipt, so one item listed under two names
    never stands for both. ``brands`` is in code point order.
    """
    names = R.brand_names(star.brand).dropna().distinct()
    listed = names.groupBy("barcode").agg(F.count(F.lit(1)).alias("names"))
    brands = _numbered(names.select("BrandName"), "item")
    # Only a brand whose items on the receipt all have other names too competes for them.
    known = names.join(listed, "barcode").join(brands, "BrandName").select("barcode", "item", F.when(F.col("names") > 1, F.col("barcode")).alias("choice"))
    known = stored(known, "listed_barcodes")  # Its size is known then: while it is small, item lines need no shuffle to meet it.
    bought = star.items.select("receipt_id", "barcode").dropna().join(known, "barcode").select("receipt_id", "item", "choice")
    lines = star.items.count()
    scanned = dealt(star.receipts.select("receipt_id"), lines, "receipt_id")
    held = stored(
        dealt(bought, lines, "receipt_id").join(scanned, "receipt_id", "left_semi").groupBy(F.col("receipt_id").alias("holder"), "item").agg(
            F.every(F.col("choice").isNotNull()).alias("competes"), F.array_sort(F.collect_set("choice")).alias("choices")
        ).select("holder", "item", F.when(F.col("competes"), F.col("choices")).alias("choices")),
        "brands_of_receipts",
    )
    receipts = held.select(F.count_distinct("holder")).first()[0]
    sets = frequent_sets(held, _least(min_share, receipts), smallest=3)
    sets = _with_names(sets, brands, in_order=False)
    return sets.select("brands", F.col("holders").alias("receipts_together"), (F.col("holders") / F.lit(receipts)).alias("share"))


def brand_sets_bought_together_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return brand_sets_bought_together(load_star(spark, base_dir))


def brand_purchase_sequences(star: Star, gap_days: int = SEQUENCE_DAYS, min_share: float = SEQUENCE_SHARE) -> DataFrame:
    """Sequences of brands that at least ``min_share`` of the buyers buy in turn, each within ``gap_days`` of the one before.

    Purchases count at the time of their scan. Those of the same instant do not follow each other,
    other purchases may lie between, and a brand may recur.
    """
    names = R.brand_names(star.brand).dropna().distinct()
    brands = _numbered(names.select("BrandName"), "item")
    known = names.join(brands, "BrandName").select("barcode", "item")
    named = star.items.select("receipt_id", "barcode").dropna().join(known, "barcode").select("receipt_id", "item").distinct()
    scans = star.receipts.select("receipt_id", "user_id", "dateScanned").dropna()
    users = _numbered(scans.select("user_id"), "holder")
    scans = scans.join(users, "user_id").select("receipt_id", "holder", F.unix_micros("dateScanned").alias("at"))
    events = stored(scans.join(named, "receipt_id").select("holder", "item", "at").distinct(), "brand_purchases")
    buyers = events.select(F.count_distinct("holder")).first()[0]
    found = _with_names(frequent_sequences(events, gap_days * 86_400_000_000, _least(min_share, buyers)), brands, in_order=True)
    return found.select("brands", F.col("holders").alias("users"), (F.col("holders") / F.lit(buyers)).alias("share"))


def brand_purchase_sequences_job(spark: SparkSession, base_dir: str) -> DataFrame:
    require_utc(spark)
    return brand_purchase_sequences(load_star(spark, base_dir))


def likely_products_of_unknown_barcodes(items: DataFrame, brand: DataFrame, at_least: float = SIMILARITY) -> DataFrame:
    """Known barcodes whose item texts are most like those of each barcode that no brand lists.

    A barcode goes by its most frequent wording: the set of words in a description, whatever their case and order.
    ``lines`` counts the item lines of the unknown barcode. Barcodes without any words take no part.
    """
    texts = items.filter(F.col("barcode").isNotNull()).groupBy("barcode", "description").agg(F.count(F.lit(1)).alias("n"))
    words = F.transform(F.regexp_extract_all("description", F.lit(WORD), F.lit(0)), F.lower)
    wording = F.coalesce(F.array_join(F.array_sort(F.array_distinct(words)), " "), F.lit(""))
    worded = texts.groupBy("barcode", wording.alias("wording")).agg(F.sum("n").alias("n"))
    usual = F.min(F.when(F.col("wording") != "", F.struct((-F.col("n")).alias("n"), "wording")))
    barcodes = worded.groupBy("barcode").agg(usual.getField("wording").alias("wording"), F.sum("n").alias("lines")).dropna()
    barcodes = stored(barcodes.select("barcode", F.split("wording", " ").alias("words"), "lines"), "barcode_wordings")
    listed = brand.select("barcode").dropna().distinct()
    unknown, known = barcodes.join(listed, "barcode", "left_anti"), barcodes.join(listed, "barcode", "left_semi")
    matches = most_similar_sets(unknown.select("words").distinct(), known.select("words").distinct(), at_least)
    return (
        unknown.withColumnRenamed("words", "query").join(matches, "query")
        .join(known.select(F.col("barcode").alias("known_barcode"), F.col("words").alias("match")), "match")
        .select("barcode", "known_barcode", "similarity", "lines")
    )


def likely_products_of_unknown_barcodes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    star = load_star(spark, base_dir)
    return likely_products_of_unknown_barcodes(star.items, star.brand)
