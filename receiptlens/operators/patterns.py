"""Frequent sets and frequent sequences, grown one item at a time.

Both start from single items and extend only what is still frequent, as no extension of a
rarer pattern can be frequent. A level is one join or explode and one grouping, so no task
holds all rows of an item or of a holder, and rows that would grow alike are folded first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from receiptlens.session import dealt, stored


def _with_choice(taken: Column, choices: Column) -> Column:
    """All ways to give one more item a choice that is not taken yet; ``choices`` NULL needs none."""
    free = lambda t: F.filter(choices, lambda c: ~F.array_contains(t, c))
    more = F.transform(taken, lambda t: F.transform(free(t), lambda c: F.array_sort(F.array_append(t, c))))
    return F.when(choices.isNull(), taken).otherwise(F.array_distinct(F.flatten(more)))


def _with_one_more(level: DataFrame) -> DataFrame:
    """Each set of ``level`` with every item still to come in its basket, in turn."""
    picked = level.select("items", "taken", "rest", "n", F.posexplode("rest").alias("at", "next"))
    return picked.select(
        F.array_append("items", F.col("next.item")).alias("items"), _with_choice(F.col("taken"), F.col("next.choices")).alias("taken"),
        F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"), "n",
    ).filter(F.size("taken") > 0)


def frequent_sets(holdings: DataFrame, least: int, smallest: int = 1) -> DataFrame:
    """Sets of ``smallest`` or more items that at least ``least`` holders have together: ``items, holders``.

    ``holdings`` has one row per ``holder`` and ``item``, all non-NULL. Its ``choices`` are NULL for an item
    that the holder has without conditions. Otherwise the item needs one of these texts for itself, and
    a set is only held if all its items can have one.
    """
    holdings = holdings.filter(F.col("choices").isNull() | (F.size("choices") > 0))
    common = stored(holdings.groupBy("item").agg(F.count(F.lit(1)).alias("holders")).filter(F.col("holders") >= least), "set_items")
    baskets = stored(
        dealt(holdings.join(common, "item", "left_semi"), holdings.count(), "holder").groupBy("holder").agg(
            F.array_sort(F.collect_list(F.struct("item", "choices"))).alias("rest")).select("rest"), "baskets")
    none = F.array().cast(ArrayType(holdings.schema["item"].dataType))
    untaken = F.array(F.array().cast("array<string>"))
    level = _with_one_more(baskets.select(none.alias("items"), untaken.alias("taken"), "rest", F.lit(1).cast("long").alias("n")))
    found, size = [common.select(F.array("item").alias("items"), "holders")], 1
    while True:
        grown = _with_one_more(level)
        counts = stored(grown.groupBy("items").agg(F.sum("n").alias("holders")).filter(F.col("holders") >= least), "frequent_sets")
        found.append(counts)
        size += 1
        if counts.isEmpty():
            return reduce(DataFrame.unionByName, found[smallest - 1:] or [counts])
        # A frequent set is frequent without its first item too. So only items that follow all but the first
        # of a set in another frequent one are still to come, and baskets that differ in others only are folded.
        followers = counts.groupBy(F.slice("items", 1, size - 1).alias("end")).agg(F.collect_list(F.element_at("items", -1)).alias("followers"))
        growing = stored(counts.select("items", F.slice("items", 2, size - 1).alias("end")).join(followers, "end").select("items", "followers"), "growing_sets")
        to_come = F.filter("rest", lambda r: F.array_contains("followers", r["item"]))
        # A left join never broadcasts the grown sets, which are far larger than the table they come from.
        level = stored(
            grown.join(growing, "items", "left").select("items", "taken", to_come.alias("rest"), "n").filter(F.size("rest") > 0)
            .groupBy("items", "taken", "rest").agg(F.sum("n").alias("n")), "grown_sets")


def frequent_sequences(events: DataFrame, gap: int, least: int) -> DataFrame:
    """Sequences of two or more items that at least ``least`` holders follow: ``items, holders``.

    ``events`` has non-NULL columns ``holder``, ``item`` and ``at``, a whole number. A holder follows a sequence with
    one event for each item, each later than the one before by at most ``gap``.

    Time is cut into slots as long as the gap. An event continues a sequence that ended earlier in
    its slot, or in the slot before and within the gap. So the first and last end in each slot tell
    all, and a holder with very many events spreads over the slots.
    """
    at, slot = F.col("at"), ((F.col("at") - F.pmod("at", F.lit(gap))) / gap).cast("long")
    common = stored(events.groupBy("item").agg(F.count_distinct("holder").alias("n")).filter(F.col("n") >= least), "sequence_items")
    # The join below keeps no NULL in its keys; said here too, both uses of the first shuffle read the same rows and share it.
    events = events.select("holder", "item", "at", slot.alias("slot")).filter(F.col("holder").isNotNull() & F.col("slot").isNotNull())
    following = events.join(common, "item", "left_semi").repartition("holder", "slot")
    ends = following.groupBy("holder", "slot", F.array("item").alias("items")).agg(F.min(at).alias("first"), F.max(at).alias("last"))
    never = F.lit(None).cast("long")
    same_slot = F.struct("slot", F.col("first").alias("after"), never.alias("until"))
    next_slot = F.struct((F.col("slot") + 1).alias("slot"), never.alias("after"), (F.col("last") + gap).alias("until"))
    follows = (at > F.col("after")) | (at <= F.col("until"))
    found = []
    while True:
        open_ends = ends.select("holder", "items", F.inline(F.array(same_slot, next_slot)))
        grown = stored(
            open_ends.join(following, ["holder", "slot"]).filter(follows)
            .groupBy("holder", "slot", F.array_append("items", F.col("item")).alias("items"))
            .agg(F.min(at).alias("first"), F.max(at).alias("last")), "grown_sequences")
        followers = grown.groupBy("items").agg(F.count_distinct("holder").alias("holders"))
        counts = stored(followers.filter(F.col("holders") >= least), "frequent_sequences")
        found.append(counts)
        # A frequent sequence is frequent without its first and without its last item too. So a sequence
        # only grows if another one starts with all but its first item, and only by the last item of such a one.
        size = len(found)
        growing = counts.select("items", F.slice("items", 2, size).alias("shared"))
        starts = counts.select(F.slice("items", 1, size).alias("shared"), F.element_at("items", -1).alias("item"))
        extended = growing.join(starts, "shared", "left_semi")
        if extended.isEmpty():
            return reduce(DataFrame.unionByName, found)
        ends = grown.join(extended, "items", "left_semi")
        following = events.join(starts.join(growing, "shared", "left_semi"), "item", "left_semi")
