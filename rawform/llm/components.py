"""Connected components of a large graph by alternating star contraction.

Every vertex is hung below the smallest neighbour it can see, first among its larger
neighbours and then among its smaller ones, until nothing moves: all vertices of a
component then point at its smallest vertex. Edges never leave Spark, and each round
is written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawform.llm.common import saved


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(
        F.count("*").alias("n"), F.expr("bit_xor(xxhash64(a, b))").alias("digest")
    ).first()
    return row["n"], row["digest"]


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked vertex.

    ``links``: columns ``a`` and ``b`` (bigint), in any direction, repeats and loops
    allowed; rows with a null end are ignored. Returns ``vertex`` and ``root``, the
    smallest vertex of its component, for every vertex that has a link to another one;
    an empty graph gives no rows.
    """
    edges = saved(links.select("a", "b").where("a <> b").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        large = (
            both.join(_least_neighbour(both), "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .where("a <> b")
            .distinct()
        )
        small = (
            large.join(_least_neighbour(large), "a")
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .where("a <> b")
            .distinct()
        )
        edges = saved(small, "links")
        after = _fingerprint(edges)
        if after == before:
            return edges.select(F.col("a").alias("vertex"), F.col("b").alias("root"))
        before = after
