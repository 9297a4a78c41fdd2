"""Exact ranked lexical search of many query items over all documents by two trees.

Both the items and each task's documents hang in small trees. A node of the document tree
holds, for each term, the largest weight that any of its documents has there; a node of
the item tree holds the terms of its items. The sum of those weights over those terms is
a bound on every score between the two nodes, so a pair whose bound is below the weakest
kth score found so far for the node's items is left out whole, without losing a result.

All scores are integers and sums of them are exact, so ties are real and break by id.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rawform.llm.common import saved, shuffle_partitions, utf8

# Letters A-Z in lower case, digits and all bytes of non-ASCII characters belong to terms.
TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)
VECTORS = "doc_id bigint, n bigint, terms array<int>, counts array<int>"
FOUND = "item int, item_id bigint, doc_id bigint, score bigint"
NO_ID = np.iinfo(np.int64).max
DOCS_PER_LEAF, LEAVES_PER_NODE, ITEMS_PER_LEAF = 16, 8, 8
MATRIX_CELLS = 4_000_000


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


@dataclass
class ItemNode:
    """Some items and the terms they have; a leaf also has one row of 0 and 1 per item."""

    items: np.ndarray
    terms: np.ndarray
    children: list[ItemNode]
    has: np.ndarray | None = None


def item_tree(items: list[list[int]], documents_with: np.ndarray, dtype: type) -> ItemNode:
    """A tree over ``items`` (their term numbers), items with the same common terms side by side."""
    common = [sorted(terms, key=lambda t: (-documents_with[t], t))[:4] for terms in items]
    order = sorted(range(len(items)), key=common.__getitem__)
    level = []
    for at in range(0, len(order), ITEMS_PER_LEAF):
        members = order[at : at + ITEMS_PER_LEAF]
        terms = np.unique(np.concatenate([np.array(items[i], dtype=np.int64) for i in members]))
        has = np.array([np.isin(terms, items[i]) for i in members]).astype(dtype)
        level.append(ItemNode(np.array(members), terms, [], has))
    while len(level) > 1:
        level = [
            ItemNode(
                np.concatenate([n.items for n in group]),
                np.unique(np.concatenate([n.terms for n in group])),
                group,
            )
            for group in (level[at : at + 4] for at in range(0, len(level), 4))
        ]
    return level[0]


class Best:
    """The ``k`` best documents of each item so far."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.scores = [np.zeros(0, np.int64)] * items
        self.doc_ids = [np.zeros(0, np.int64)] * items
        self.least = np.ones(items, np.int64)  # a result's score is above 0

    def add(self, item: int, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        scores = np.concatenate([self.scores[item], scores])
        doc_ids = np.concatenate([self.doc_ids[item], doc_ids])
        first = np.lexsort((doc_ids, -scores))[: self.k]
        self.scores[item], self.doc_ids[item] = scores[first], doc_ids[first]
        if len(first) == self.k:
            self.least[item] = scores[first[-1]]


def _maxima(rows: np.ndarray, size: int) -> np.ndarray:
    return np.maximum.reduceat(rows, np.arange(0, len(rows), size))


def search_block(root: ItemNode, weights: np.ndarray, doc_ids: np.ndarray, best: Best) -> None:
    """Add the documents of one block (a row of ``weights`` each) to ``best``.

    Documents tie by id, so a node is left out only if its bound is below the kth score.
    """
    leaves = _maxima(weights, DOCS_PER_LEAF)
    nodes = _maxima(leaves, LEAVES_PER_NODE)
    top = nodes.max(axis=0)
    waiting = [root]
    while waiting:
        node = waiting.pop()
        if top[node.terms].sum() < best.least[node.items].min():
            continue
        if node.children:
            waiting.extend(node.children)
            continue
        alive, least = np.arange(len(nodes)), best.least[node.items]
        for rows, size, below in (
            (nodes, LEAVES_PER_NODE, len(leaves)),
            (leaves, DOCS_PER_LEAF, len(weights)),
        ):
            bounds = rows[alive[:, None], node.terms] @ node.has.T
            alive = alive[(bounds >= least).any(axis=1)]
            alive = (alive[:, None] * size + np.arange(size)).ravel()
            alive = alive[alive < below]
        scores = weights[alive[:, None], node.terms] @ node.has.T
        for column, item in enumerate(node.items):
            good = scores[:, column] >= least[column]
            if good.any():
                best.add(item, scores[good, column].astype(np.int64), doc_ids[alive[good]])


def _vectors(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """Length of every document with terms, and its counts of the terms in ``number``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                terms = terms_of(text)
                if terms:
                    known = [(number[t], c) for t, c in Counter(terms).items() if t in number]
                    known.sort()
                    rows.append((doc_id, len(terms), [t for t, _ in known], [c for _, c in known]))
            types = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 4, types)],
                ["doc_id", "n", "terms", "counts"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), utf8("text")).mapInArrow(count, VECTORS)


def _item_blocks(items: DataFrame, most_terms: int) -> Iterator[list[tuple[int | None, list[bytes]]]]:
    """Items with their distinct terms, in blocks of about ``most_terms`` distinct terms."""
    block, seen = [], set()
    rows = items.select(F.col("item_id").cast("bigint"), utf8("text").alias("text")).distinct()
    for item_id, text in rows.toLocalIterator():
        terms = sorted(set(terms_of(bytes(text))))
        if not terms:
            continue
        if block and len(seen.union(terms)) > most_terms:
            yield block
            block, seen = [], set()
        block.append((item_id, terms))
        seen.update(terms)
    if block:
        yield block


def _search(docs: DataFrame, block: list[tuple[int | None, list[bytes]]], k: int) -> DataFrame:
    """The ``k`` best documents that each task finds for each item of ``block``."""
    number = {t: i for i, t in enumerate(sorted(set().union(*(terms for _, terms in block))))}
    vectors = saved(_vectors(docs, number), "term-counts")
    documents, length = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    documents_with = np.zeros(len(number), np.int64)
    in_documents = vectors.select(F.explode("terms").alias("term")).groupBy("term").count()
    for term, count in in_documents.collect():  # a row per term of the block
        documents_with[term] = count
    rarity = np.array(
        [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(d) + 1))) for d in documents_with]
    )
    # Doubles add integers exactly up to 2**53, which only very long items can exceed.
    most = max(len(terms) for _, terms in block) * int(rarity.max()) * 1_000_000
    dtype = np.float64 if most < 2**53 else np.int64
    item_ids = [item_id for item_id, _ in block]
    root = item_tree([[number[t] for t in terms] for _, terms in block], documents_with, dtype)
    at_once = max(1, MATRIX_CELLS // len(number))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(item_ids), k)
        for batch in batches:
            for start in range(0, len(batch), at_once):
                part = batch.slice(start, at_once)
                doc_ids = part.column("doc_id").fill_null(NO_ID).to_numpy()
                terms, counts = part.column("terms"), part.column("counts")
                sizes = np.diff(terms.offsets.to_numpy())
                term, tf = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
                long = [10 + 90 * n * documents // length for n in part.column("n").to_pylist()]
                # Documents with the same most frequent term, often of one language, share a leaf.
                row = np.repeat(np.arange(len(part)), sizes)
                lead = np.zeros(len(part), np.int64)
                by_count = np.argsort(tf, kind="stable")
                lead[row[by_count]] = term[by_count]
                order = np.argsort(lead, kind="stable")
                weights = np.zeros((len(part), len(number)), dtype)
                norm = 8 * np.repeat(np.array(long, np.int64), sizes)
                weights[np.argsort(order)[row], term] = rarity[term] * (
                    1_000_000_000 * tf // (1000 * tf + norm)
                )
                search_block(root, weights, doc_ids[order], best)
        items = np.repeat(np.arange(len(item_ids)), [len(s) for s in best.scores])
        found = np.concatenate(best.doc_ids)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(items, pa.int32()),
                pa.array([item_ids[i] for i in items], pa.int64()),
                pa.array(found, pa.int64(), mask=found == NO_ID),
                pa.array(np.concatenate(best.scores), pa.int64()),
            ],
            ["item", "item_id", "doc_id", "score"],
        )

    return vectors.where(F.size("terms") > 0).mapInArrow(search, FOUND)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_terms: int = 16_000) -> DataFrame:
    """The ``k`` documents that match each item's terms best.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other
    columns are ignored. Terms are runs of letters, digits and non-ASCII characters, with
    A-Z in lower case. A term's weight falls with the number of documents that have it and
    saturates with its count in a document, relative to the document's length.

    Items are searched in blocks of about ``block_terms`` distinct terms, each over all
    documents, so any number of items works. A null text has no terms; items and documents
    without terms, and empty tables, give no rows. A repeated item row counts once; items
    that share an id but not a text are ranked each on its own. A repeated document row
    is ranked as often as it occurs. Documents without an id come last among equal scores.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; only scores above 0.
    """
    spark = docs.sparkSession
    answers = spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    slices = F.pmod(F.xxhash64("doc_id"), F.lit(shuffle_partitions(spark)))
    best_first = [F.desc("score"), F.asc_nulls_last("doc_id")]
    for block in _item_blocks(items, block_terms):
        found = saved(_search(docs, block, k), "ranked").withColumn("slice", slices)
        # Each task has its own best; merging them slice by slice keeps every group small.
        for keys in (["item", "slice"], ["item"]):
            rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*best_first))
            found = found.withColumn("rank", rank).where(F.col("rank") <= k)
        answers = answers.union(found.select("item_id", "rank", "doc_id", "score"))
    return answers
