"""Mixing sources to target weights along a training curriculum.

Each source's share of the mix follows its weight, but no source is read more than a few
times: what a capped source cannot supply goes to the others by weight. A source's weight
also varies over the training run by a schedule. Its documents stand in a random but
repeatable order, pass after pass, until its target is met; the running count of words says
how much of the source's demand is served when a document starts, and inverting the
integrated schedule turns that into the document's training position in [0, 1]. Documents
are then sorted by position over range partitions.

Running counts of a source are taken in slices of about a thousand documents plus a table
of slice totals, so one source may hold any share of all documents.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from receiptlens.llm.passages import cut_text
from receiptlens.llm.storage import ROW, numbered, table, with_text
from receiptlens.session import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SCHEDULES = ((1.0, 1.0, 1.0), (0.5, 1.0, 1.5), (1.5, 1.0, 0.5))  # steady, rising and falling weight, at equal steps
MAX_PASSES = 3
SLICE = 1000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """Targets of ``sizes`` (``source``, ``source_size``, ``docs``): weights go round the sources by name, NULL last.

    All sources share the total size by weight, up to ``max_passes`` times their own size;
    the excess of capped sources is shared again by weight until none is above its cap.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    numbered = sizes.withColumn("number", F.row_number().over(by_name) - 1).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("number") % len(weights) + 1)
    ).withColumn("cap", F.col("source_size") * max_passes)
    # Sources reach their caps in the order of cap / weight; the level is the common target per unit of weight.
    fill = Window.orderBy(F.col("cap") / F.col("weight"), "number")
    before = F.coalesce(F.sum("cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    levels = numbered.withColumn("level", (total - before) / open_weight)
    fits = F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.col("level"))
    level = F.first(fits, ignorenulls=True).over(fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.select("source", "source_size", "docs", "number",
                         F.least(F.col("cap").cast("double"), F.coalesce(level, F.lit(0.0)) * F.col("weight")).alias("target"))


def _position(served: Column, schedule: tuple[float, ...]) -> Column:
    """Time at which a share ``served`` of the demand is met: the inverse of the integrated schedule."""
    step = 1 / (len(schedule) - 1)
    areas = [(a + b) / 2 * step for a, b in zip(schedule, schedule[1:], strict=False)]
    starts = [0.0, *accumulate(areas)]
    due = served * starts[-1]
    time = F.lit(0.0)
    for i, (a, b) in enumerate(zip(schedule, schedule[1:], strict=False)):
        rest = due - starts[i]
        root = F.sqrt(F.greatest(F.lit(0.0), a * a + 2 * (b - a) / step * rest))
        time = F.when(rest >= 0, i * step + F.coalesce(F.try_divide(2 * rest, a + root), F.lit(0.0))).otherwise(time)
    return F.least(F.lit(1.0), time)


def mixed(
    documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, schedules: tuple[tuple[float, ...], ...] = SCHEDULES,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """What the mix takes of each row of ``documents`` (``doc_id``, ``source``, ``text``), in training order.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words the mix wants of the
    source), ``taken`` (words it takes of the document, repeats counted), ``copies`` (per pass its
    ``words`` and training ``position``) and the first ``position``. A source's takings add up to its
    target, rounded down; the document at which the target is met is taken in part. Documents without
    words, a NULL text among them, are never taken and come last. Repeated rows count on their own;
    equal rows are interchangeable. Results repeat from run to run.
    """
    order = F.xxhash64("doc_id", "text")
    rows = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), order.alias("draw")), "mix_rows")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    targets = stored(source_targets(sizes, weights, max_passes), "mix_targets").withColumnRenamed("source", "_source")
    # The upper bits of the draw number the slice, so slices follow the order within a source.
    share = F.call_function("shiftrightunsigned", F.col("draw"), F.lit(11)) / F.lit(float(1 << 53))
    sliced = rows.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "draw", "source_size", "target", "number",
        F.floor(share * F.ceil(F.col("docs") / SLICE)).alias("slice"),
    )
    totals = sliced.groupBy("number", "slice").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("number").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("number", "slice", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("number", "slice").orderBy(share, "draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sliced.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0))).join(offsets, ["number", "slice"])
    start, wanted = F.col("offset") + F.col("inside"), F.floor("target")
    copies = []
    for turn in range(max_passes):
        begin = start + turn * F.col("source_size")
        served = F.try_divide(begin, wanted)
        time = F.element_at(F.array(*[_position(served, s) for s in schedules]), (F.col("number") % len(schedules) + 1).cast("int"))
        copies.append(F.struct(F.greatest(F.lit(0), F.least(F.col("size"), wanted - begin)).alias("words"), time.alias("position")))
    taken = placed.select(
        "doc_id", "size", "source_size", "target", "draw", F.filter(F.array(*copies), lambda c: c["words"] > 0).alias("copies")
    ).select(
        "doc_id", "size", "source_size", "target",
        F.aggregate("copies", F.lit(0).cast("bigint"), lambda total, c: total + c["words"]).alias("taken"),
        F.coalesce(F.get("copies", F.lit(0))["position"], F.lit(2.0)).alias("place"), "copies", "draw",
    )
    ranked = stored(taken, "mix_plan").repartitionByRange("place", "draw").sortWithinPartitions("place", "draw")
    return ranked.select("doc_id", "size", "source_size", "target", "taken", "copies",
                         F.get("copies", F.lit(0))["position"].alias("position"))


def training_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: ``documents`` in training order, repeated and left out as the mix demands.

    All columns stay. The copy at which a source's target is met has only the words still wanted.
    """
    rows = numbered(documents)
    plan = mixed(rows.select(F.col(ROW).alias("doc_id"), "source", "text")).select(F.col("doc_id").alias(ROW), F.col("size").alias("_size"), F.inline("copies"))
    copies = rows.join(plan.withColumnsRenamed({"words": "_words", "position": "_position"}), ROW)
    whole = F.col("_words") == F.col("_size")
    ends = [F.when(~whole, F.array(column)) for column in ("_words", "_size")]
    cut = copies.withColumn("_part", cut_text("text", *ends))
    return with_text(cut, "_part").repartitionByRange("_position", ROW).sortWithinPartitions("_position", ROW).select(*documents.columns)


def mixed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training mix of all documents."""
    return mixed(table(spark, base_dir, "documents", "doc_id", "source", "text"))
