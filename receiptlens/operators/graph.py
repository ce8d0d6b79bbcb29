"""Connected components by alternating star contractions.

Links are kept as ``(node, parent)`` rows with ``parent < node``. One round hangs the
children of every node below that node's least parent, then hangs all parents of a node
below the least of them. Long chains shrink by about half per round, and every round
leaves at most as many links as before, so a component of any size or shape takes a few
joins over a table no larger than the first. The rounds end when one changes nothing.
Each round's links are written to the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptlens.session import stored


def _state(links: DataFrame) -> tuple[int, int]:
    """Row count and content digest of a set of links."""
    row = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "parent"))).first()
    return row[0], row[1]


def component_labels(links: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Label each linked node with the least node reachable from it, itself included.

    ``links`` holds two columns of one orderable type, a link per row, in any direction;
    repeated links, links of a node to itself and links with NULL are harmless. Returns
    ``node, label`` for every node that is not the least of its component (those label
    themselves). Raises ``RuntimeError`` if ``max_rounds`` do not suffice.
    """
    a, b = (F.col(c) for c in links.columns)
    table = stored(
        links.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).distinct(),
        "component_links",
    )
    state, rounds = _state(table), 0
    while state[0]:
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise RuntimeError(f"components not settled after {max_rounds} rounds")
        least = table.groupBy("node").agg(F.min("parent").alias("least"))
        above = least.select(F.col("node").alias("parent"), F.col("least").alias("above"))
        raised = table.join(above, "parent", "left").select("node", F.coalesce("above", "parent").alias("parent"))
        raised = stored(raised.distinct(), "component_links")
        least = raised.groupBy("node").agg(F.min("parent").alias("least"))
        joined = raised.join(least, "node")
        pairs = F.array(F.struct(F.col("node"), F.col("least").alias("parent")),
                        F.struct(F.col("parent").alias("node"), F.col("least").alias("parent")))
        table = stored(
            joined.select(F.inline(pairs)).filter(F.col("node") != F.col("parent")).distinct(), "component_links"
        )
        before, state = state, _state(table)
        if state == before:
            break
    return table.select("node", F.col("parent").alias("label"))


def connected_components(
    edges: DataFrame, node: str, via: str, nodes: DataFrame | None = None, max_rounds: int | None = None
) -> DataFrame:
    """Label every ``node`` with the smallest ``node`` reachable through shared ``via`` values.

    ``edges`` holds ``(node, via)`` pairs; ``nodes`` (one column ``node``) adds
    nodes without edges, which form groups of their own. Returns ``node, label``.
    """
    pairs = stored(edges.select(node, via).filter(F.col(node).isNotNull()).distinct(), "component_edges")
    least = pairs.groupBy(via).agg(F.min(node).alias("_least"))
    labels = component_labels(pairs.join(least, via).select(node, "_least"), max_rounds)
    every = pairs.select(node) if nodes is None else pairs.select(node).unionByName(nodes.select(node))
    return every.distinct().join(labels.withColumnRenamed("node", node), node, "left").select(
        node, F.coalesce("label", node).alias("label")
    )
