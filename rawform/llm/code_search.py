"""Exact nearest neighbours of binary codes by multi-index hashing.

Codes are cut into segments, each with an index of its own. Two codes within distance
``s * (r + 1) - 1`` differ in at most ``r`` bits in one of the ``s`` segments, so after all
segments are searched up to radius ``r`` every neighbour that near is known. The radius
grows only for queries whose kth neighbour is not yet covered by that bound.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rawform.llm.common import saved

BITS = 64


def sign_codes(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``code``: one bit for each of the first 64 components, set if positive.

    Rows without an id or a vector have no code and are left out.
    """
    bits = F.transform(
        F.slice(vector, 1, BITS),
        lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("bigint"), i)).otherwise(F.lit(0)),
    )
    code = F.aggregate(bits, F.lit(0).cast("bigint"), lambda total, bit: total.bitwiseOR(bit))
    return vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).select(
        F.col(key).cast("bigint").alias("id"), code.alias("code")
    )


def segments_for(codes: int) -> list[list[int]]:
    """Bits of each segment, as wide as the number of codes can fill."""
    count = max(2, min(8, round(BITS / max(math.log2(max(codes, 2)), 1))))
    return [part.tolist() for part in np.array_split(np.arange(BITS), count)]


def _probes(queries: DataFrame, segments: list[list[int]], radius: int) -> DataFrame:
    """Every value at exactly ``radius`` bits from a query's, for each segment."""
    flips = [
        np.array([sum(1 << b for b in c) for c in itertools.combinations(bits, radius)], np.uint64)
        for bits in segments
    ]

    def spell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, codes = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            for segment, (bits, flip) in enumerate(zip(segments, flips)):
                own = codes.view(np.uint64) & np.uint64(sum(1 << b for b in bits))
                step = max(1, 200_000 // max(len(flip), 1))
                for at in range(0, len(ids) if len(flip) else 0, step):
                    keys = (own[at : at + step, None] ^ flip).ravel()
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.repeat(ids[at : at + step], len(flip))),
                            pa.array(np.repeat(codes[at : at + step], len(flip))),
                            pa.array(np.full(len(keys), segment, np.int32)),
                            pa.array(keys.view(np.int64)),
                        ],
                        ["query_id", "query_code", "segment", "key"],
                    )

    return queries.select("id", "code").mapInArrow(
        spell, "query_id bigint, query_code bigint, segment int, key bigint"
    )


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest codes of every query by Hamming distance, exactly.

    Both tables have ``id`` and ``code`` (bigint). A row with a query's own id is not its
    neighbour; of equal distances the smaller id comes first. Repeated rows count once.
    With fewer codes than ``k``, all are returned; empty tables give no rows.

    Returns ``query_id``, ``rank`` (from 1), ``neighbour_id`` and ``distance``.
    """
    codes = saved(codes.distinct(), "codes")
    # Copies of a code are interchangeable: its first k + 1 ids are enough for any query.
    first = Window.partitionBy("code").orderBy("id")
    members = saved(
        codes.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= k + 1), "members"
    )
    segments = segments_for(codes.select("code").distinct().count())
    others = codes.select("id").distinct().count() - 1
    masks = F.array(*(F.lit(int(np.uint64(sum(1 << b for b in s)).view(np.int64))) for s in segments))
    index = saved(
        members.select("code").distinct()
        .select("code", F.posexplode(F.transform(masks, lambda m: F.col("code").bitwiseAND(m))).alias("segment", "key")),
        "code-index",
    )
    open_queries = saved(queries.distinct(), "queries")
    near = done = None
    best = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    for radius in range(max(map(len, segments)) + 1):
        hits = (
            _probes(open_queries, segments, radius)
            # Both tables grow with the codes: a merge join never broadcasts them.
            .join(index.hint("merge"), ["segment", "key"])
            .select("query_id", "query_code", "code")
            .distinct()
            .join(members.hint("merge"), "code")
            .where(F.col("id") != F.col("query_id"))
            .select(
                "query_id", F.col("id").alias("neighbour_id"),
                F.bit_count(F.col("query_code").bitwiseXOR(F.col("code"))).alias("distance"),
            )
        )
        found = hits if near is None else hits.union(near)
        near = saved(
            found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).drop("rank"),
            "near",
        )
        covered = len(segments) * (radius + 1) - 1
        settled = near.groupBy("query_id").agg(
            F.count("*").alias("n"), F.max("distance").alias("furthest")
        ).where((F.col("n") >= min(k, others)) & (F.col("furthest") <= covered))
        finished = near.join(settled.select("query_id"), "query_id", "left_semi")
        done = finished if done is None else done.union(finished)
        near = near.join(settled.select("query_id"), "query_id", "left_anti")
        open_queries = saved(
            open_queries.join(settled, F.col("id") == F.col("query_id"), "left_anti"), "queries"
        )
        if open_queries.isEmpty():
            break
    else:
        done = done.union(near)
    return done.select(
        "query_id", F.row_number().over(best).alias("rank"), "neighbour_id", "distance"
    )
