"""Keyed loads: last-write-wins upserts and first-write-wins inserts.

Merges are pure functions returning the new state (or the rows to add); writing is a
separate step. Every merge takes an explicit total order, because Spark has no
arrival order: ``max_by``/``min_by`` over a struct of the order columns picks the
winner per key, and both aggregate partially before the shuffle, so a key with many
records costs one partial row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def latest_per_key(
    records: DataFrame, key: str, order: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """One row per ``key``: the ``keep`` columns of the record last in ``order``."""
    winner = F.max_by(F.struct(*[F.col(c) for c in keep]), _order_struct(order))
    return records.groupBy(key).agg(winner.alias("_w")).select(key, "_w.*")


def first_per_key(
    records: DataFrame, keys: Sequence[str], order: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """One row per ``keys``: the ``keep`` columns of the record first in ``order``."""
    winner = F.min_by(F.struct(*[F.col(c) for c in keep]), _order_struct(order))
    return records.groupBy(*keys).agg(winner.alias("_w")).select(*keys, "_w.*")


def upsert_latest(
    target: DataFrame,
    latest: DataFrame,
    key: str,
    payload: str,
    load_ts: Column,
    time_col: str = "datetime_load",
    buckets: int | None = None,
) -> DataFrame:
    """Merge one winning payload per key into a keyed document table.

    New keys are inserted with ``load_ts``; known keys take the new payload but keep
    their first load time; keys without a new payload are left as they are. Nothing
    is deleted, and merging the same batch again gives the same state.

    If ``target`` is stored in ``buckets`` buckets of ``key``, the batch is dealt out like it,
    and no stored document is shuffled.
    """
    old = target.select(
        F.col(key), F.col(time_col).alias("_old_ts"), F.col(payload).alias("_old")
    )
    new = latest.select(F.col(key), F.col(payload).alias("_new"))
    if buckets:
        new = new.repartition(buckets, key)
    return old.join(new, on=key, how="full_outer").select(
        F.coalesce(F.col("_old_ts"), load_ts.cast("timestamp_ntz")).alias(time_col),
        F.col(key),
        F.coalesce(F.col("_new"), F.col("_old")).alias(payload),
    )


def insert_if_absent(
    present_keys: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Rows to add: for each key of ``batch`` not among ``present_keys``, the batch's
    first row in ``order``. A value going A, B, A adds at most two keys."""
    keep = [c for c in batch.columns if c not in keys]
    firsts = first_per_key(batch, keys, order, keep)
    return firsts.join(present_keys.select(*keys).distinct(), on=list(keys), how="left_anti")
