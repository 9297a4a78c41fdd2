"""Walking parent links, level by level.

Each step joins the current frontier (one row per walk still going) with the
parent table on the current node, so the work per step is proportional to the walks
still alive, and the number of steps is the depth of the deepest walk. A walk keeps
its path to stop before revisiting a node, so cycles end. The frontier is
checkpointed every step into the cluster's checkpoint folder, which keeps the plan
small and lets a lost executor recompute only from the last step.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Walk:
    """``ancestors``: ``(node, ancestor, depth)``, depth 1 for the parent.
    ``broken``: ``(node, problem, at_node)`` for walks ending at a missing node
    ('dangling') or stopped by a node already on the path ('cycle')."""

    ancestors: DataFrame
    broken: DataFrame


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def walk_parents(edges: DataFrame) -> Walk:
    """Walk every node's parent chain in ``edges`` (``node``, ``parent``; one row per
    node, ``parent`` NULL for a root).

    A walk stops at a node without parent; at a parent that is not a node, which is
    still listed as the last ancestor ('dangling'); or before a node already on its
    path, the start included ('cycle').
    """
    nodes = edges.select(
        F.col("node").alias("current"), F.col("parent").alias("_next"), F.lit(True).alias("_known")
    )
    frontier = edges.where(F.col("parent").isNotNull()).select(
        F.col("node"), F.col("parent").alias("current"), F.lit(1).alias("depth"),
        F.array(F.col("node")).alias("path"),
    ).checkpoint()
    ancestors, broken = [], []
    while True:
        on_path = F.array_contains(F.col("path"), F.col("current"))
        broken.append(frontier.where(on_path).select(
            "node", F.lit("cycle").alias("problem"), F.col("current").alias("at_node")))
        live = frontier.where(~on_path)
        ancestors.append(live.select("node", F.col("current").alias("ancestor"), "depth"))
        stepped = live.join(nodes, "current", "left")
        broken.append(stepped.where(F.col("_known").isNull()).select(
            "node", F.lit("dangling").alias("problem"), F.col("current").alias("at_node")))
        frontier = stepped.where(F.col("_known") & F.col("_next").isNotNull()).select(
            "node", F.col("_next").alias("current"), (F.col("depth") + 1).alias("depth"),
            F.concat(F.col("path"), F.array(F.col("current"))).alias("path"),
        ).checkpoint()
        if frontier.isEmpty():
            break
    return Walk(_union(ancestors), _union(broken))
