"""Joins that leave wide rows where they are while the other side is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``most_rows`` rows, else unchanged.

    For narrow rows (keys, ids, URLs), so that ``most_rows`` of them fit every executor;
    a larger ``df`` is joined by a shuffle.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df
