"""Prefix trie of conversations: what would be saved by storing shared beginnings once.

Conversations that begin with the same turns share the trie's nodes for them. A node is
known by a digest of all turns down to it, made from running sums of hashes that include
each turn's position, so no conversation is ever gathered in one value.

Totals over subtrees are rolled up in bands of ``BAND`` depths. A node adds its values to
its ancestors within its band only, at most ``BAND`` of them. The roots of the bands then
form a smaller trie, whose totals are found in the same way and given to the ancestors in
the band above. So a trie takes about ``log(depth) / log(BAND)`` rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from receiptlens.operators.running import running_sums
from receiptlens.session import stored

BAND = 16
PART_TURNS = 4_096  # turn numbers that one task puts in order
TOTALS = ["n_leaves", "saved_tokens"]
NO_IDS = hashlib.sha256().hexdigest()


def _beginnings(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, ``node`` and ``size`` (of the last text) for each conversation and depth from 1."""
    text = F.coalesce("text", F.lit(""))
    said = turns.select(
        "conv_id", "turn", F.coalesce(F.expr(f"turn div {PART_TURNS}"), F.lit(-(1 << 62))).alias("part"),
        F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), F.char_length(text).cast("long").alias("size"),
    )
    placed = running_sums(said, ["conv_id"], "part", ["turn", "role", "text"], {"depth": F.lit(1).cast("long")})
    hashed = placed.select("conv_id", "part", "depth", "size", *[
        F.xxhash64(F.lit(seed), "depth", "role", "text").cast("decimal(20,0)").alias(f"hash{seed}") for seed in (1, 2)])
    path = running_sums(hashed, ["conv_id"], "part", ["depth"], {"sum1": F.col("hash1"), "sum2": F.col("hash2")})
    return path.select("conv_id", "depth", F.unhex(F.md5(F.concat_ws(" ", "sum1", "sum2"))).alias("node"), "size")


def _nodes(rows: DataFrame) -> DataFrame:
    """One row for each node, with its parent and ``above``: its ancestors in its band and itself."""
    band = Window.partitionBy("conv_id", F.expr(f"depth div {BAND}")).orderBy("depth")
    above = F.collect_list("node").over(band.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    parents = rows.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    linked = rows.withColumn("above", above).join(parents, ["conv_id", "depth"], "left")
    return stored(linked.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        *[F.first(c).alias(c) for c in ("depth", "size", "parent", "above")],
    ), "trie_nodes")


def _added(rows: DataFrame, node: str) -> DataFrame:
    return rows.groupBy(F.col(node).alias("node")).agg(*[F.sum(c).alias(c) for c in TOTALS])


def _subtree_totals(rows: DataFrame, nodes: DataFrame, values: DataFrame, deepest: int) -> DataFrame:
    """``TOTALS`` of ``values`` added up over the subtree of each node."""
    def to_ancestors(values: DataFrame) -> DataFrame:
        return _added(nodes.select("node", "above").join(values, "node").select(F.explode("above").alias("at"), *TOTALS), "at")

    inside = stored(to_ancestors(values), "trie_totals")
    if deepest < BAND:
        return inside
    is_root = F.col("depth") % BAND == 0
    roots = rows.filter(is_root).withColumn("depth", F.expr(f"depth div {BAND}"))
    totals = _subtree_totals(roots, _nodes(roots), inside, deepest // BAND)
    hanging = nodes.filter(is_root & F.col("parent").isNotNull()).select("node", "parent").join(totals, "node")
    return stored(_added(inside.unionByName(to_ancestors(_added(hanging, "parent"))), "node"), "trie_totals")


def _joined_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join the ids of each node in a batch; they come in order."""
    for batch in batches:
        groups = batch.assign(ids=batch["conv_id"].astype(str)).groupby("node", sort=False)
        yield groups.agg(first=("conv_id", "min"), ids=("ids", ",".join)).reset_index()


def _id_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's ids, whose parts come in order."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for at, ids in zip(batch["node"], batch["ids"], strict=True):
            if at == node:
                digest.update(b",")
            else:
                done.append((node, digest.hexdigest()))
                node, digest = at, hashlib.sha256()
            digest.update(ids.encode())
        yield pd.DataFrame([d for d in done if d[0] is not None], columns=["node", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])


def _ends(rows: DataFrame) -> DataFrame:
    """``ends_sha256`` of each node where conversations end. Many tasks sort and join a node's ids; one digests them."""
    last = rows.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    parts = last.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInPandas(
        _joined_ids, "node binary, first long, ids string")
    return parts.repartition("node").sortWithinPartitions("node", "first").mapInPandas(
        _id_digests, "node binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a conversation's turns go by
    ``turn`` (NULL first), then ``role`` and ``text``. NULL roles and texts count as empty.
    ``conversations`` may name further ``conv_id``s, which have no turns. Rows without a
    ``conv_id`` belong to no conversation and are left out; a repeated row is a turn of its
    own; without conversations there is no node. Other columns are ignored.

    A node is named by ``conv_id``, its least member, and ``depth``. ``n_convs`` counts its
    members, ``n_children`` its children and ``n_leaves`` the childless nodes of its subtree,
    itself included. ``saved_tokens`` is what storing each node of the subtree once saves, in
    characters of the nodes' last texts. ``ends_sha256`` digests the sorted ids of the
    conversations that end at the node, joined by commas.
    """
    turns = turns.select("conv_id", "turn", "role", "text").filter(F.col("conv_id").isNotNull())
    everyone = turns.select("conv_id")
    if conversations is not None:
        everyone = everyone.unionByName(conversations.select("conv_id").dropna())
    zero = F.lit(0).cast("long")
    starts = everyone.distinct().select("conv_id", zero.alias("depth"), F.unhex(F.md5(F.lit(""))).alias("node"), zero.alias("size"))
    rows = stored(starts.unionByName(_beginnings(turns)), "trie_rows")
    nodes = _nodes(rows)

    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    counted = nodes.join(children, "node", "left").select("*", F.coalesce("n_children", zero).alias("children"))
    values = counted.select("node", (F.col("children") == 0).cast("long").alias("n_leaves"),
                            ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"))
    deepest = rows.agg(F.max("depth")).first()[0] or 0
    totals = _subtree_totals(rows, nodes, values, deepest)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    named = counted.join(totals, "node").join(parents, "parent", "left").join(_ends(rows), "node", "left")
    return named.select("conv_id", "depth", "parent_conv_id", "n_convs", F.col("children").alias("n_children"),
                        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"))
