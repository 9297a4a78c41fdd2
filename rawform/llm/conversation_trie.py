"""The prefix tree of conversations: which ones begin with the same turns.

Every turn becomes a 128-bit number, and a conversation a row of such numbers. Rows are
divided into shards by their order, so the conversations below a tree node stand side by
side. Each shard lays its rows out as a padded matrix and sorts it: where a column, or one
before it, changes from one row to the next, a node starts, and sums over the rows up to
the next start describe the node. Only nodes on the way to a shard's first or last row can
go on in another shard; those few are put together at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawform.llm.common import if_small, saved, shuffle_partitions, utf8

NODES = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
    "n_leaves bigint, saved_tokens bigint, ends_sha256 string"
)
NODE_COLUMNS = [field.split()[0] for field in NODES.split(", ")]
# A node that may go on in another shard has a name; ``parent`` is set if the parent has one.
PARTS = f"{NODES}, last_bytes bigint, node string, parent string"
NO_ENDS = hashlib.sha256(b"").hexdigest()
COLUMNS_AT_ONCE = 16
TURNS_PER_SHARD = 2_000_000
IDS_PER_ROW = 65_536


class Rows:
    """Distinct conversations of one shard, sorted by their turns."""

    def __init__(self, shard: pd.DataFrame):
        self.lengths = shard["bytes"].map(len).to_numpy(np.int64)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        none = np.zeros(2, np.int64)
        self.turns = np.concatenate([*shard["turns"], none]).astype(np.int64).reshape(-1, 2)
        self.bytes = np.concatenate([*shard["bytes"], none]).astype(np.int64)
        order = self._order()
        self.lengths, self.offsets = self.lengths[order], self.offsets[order]
        self.conv_ids = shard["conv_id"].to_numpy(np.int64)[order]
        self.n_convs = shard["n_convs"].to_numpy(np.int64)[order]
        self.ends = shard["ends_sha256"].to_numpy(object)[order]

    def matrix(self, rows: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray]:
        """Some columns of the padded matrix from ``first`` on, and which cells hold turns.

        Few columns at a time, over rows that still have turns there: one long conversation
        does not widen the matrix for all others.
        """
        wide = min(COLUMNS_AT_ONCE, int(self.lengths[rows].max()) - first)
        columns = first + np.arange(wide)
        inside = columns < self.lengths[rows][:, None]
        at = np.where(inside, self.offsets[rows][:, None] + columns, 0)
        return np.where(inside[:, :, None], self.turns[at], 0), inside

    def _order(self) -> np.ndarray:
        """Rows by their turns, a row before its continuations: last columns first, as stable
        sorts keep what later columns decided."""
        order = np.arange(len(self.lengths))
        blocks = -(-int(self.lengths.max()) // COLUMNS_AT_ONCE)
        for first in range((blocks - 1) * COLUMNS_AT_ONCE, -1, -COLUMNS_AT_ONCE):
            on = self.lengths[order] > first
            rows = order[on]
            cells, inside = self.matrix(rows, first)
            keys = np.concatenate([inside[:, :, None], cells], axis=2).reshape(len(rows), -1)
            order = np.concatenate([order[~on], rows[np.lexsort(keys.T[::-1])]])
        return order

    def levels(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each depth from 0: the rows that reach it, and which of them start a node."""
        rows = np.arange(len(self.lengths))
        yield rows, rows == 0
        on, node, first = self.lengths > 0, np.zeros(len(rows), np.int64), 0
        while on.any():
            rows, node = rows[on], node[on]
            cells, inside = self.matrix(rows, first)
            changes = np.ones(inside.shape, bool)
            changes[1:] = (cells[1:] != cells[:-1]).any(axis=2) | (inside[1:] != inside[:-1])
            changes[1:, 0] |= node[1:] != node[:-1]
            starts = np.logical_or.accumulate(changes, axis=1)
            for column in range(inside.shape[1]):
                reach = inside[:, column]
                yield rows[reach], starts[reach, column]
            first += inside.shape[1]
            on, node = self.lengths[rows] > first, np.cumsum(starts[:, -1])

    def path_names(self, row: int) -> list[str]:
        """A name for every prefix of ``row``, the same in every shard."""
        digest = hashlib.blake2b(digest_size=16)
        names = [digest.hexdigest()]
        for turn in self.turns[self.offsets[row] :][: self.lengths[row]]:
            digest.update(turn.tobytes())
            names.append(digest.hexdigest())
        return names


def shard_nodes(shard: pd.DataFrame) -> pd.DataFrame:
    """The tree nodes of one shard, from the deepest up.

    ``shard`` has distinct rows: ``turns`` (two numbers each), ``bytes`` of each turn,
    ``n_convs``, the smallest ``conv_id`` and ``ends_sha256``. The sums of a named node leave
    out its named descendants.
    """
    rows = Rows(shard)
    first_names, last_names = rows.path_names(0), rows.path_names(len(shard) - 1)
    found, below_top = [], None
    children, leaves, saved_bytes = np.zeros((3, len(shard)), np.int64)
    node_of = np.zeros(len(shard), np.int64)
    levels = list(rows.levels())
    for depth in range(len(levels) - 1, -1, -1):
        reach, starts = levels.pop()
        at = np.flatnonzero(starts)
        top = reach[at]
        n_convs = np.add.reduceat(rows.n_convs[reach], at)
        least = np.minimum.reduceat(rows.conv_ids[reach], at)
        name = np.full(len(top), None, object)
        # The shard's first row is in the first node of its level, the last row in the last.
        if depth < len(first_names):
            name[0] = first_names[depth]
        if depth < len(last_names):
            name[-1] = last_names[depth]
        if found:
            node_of[reach] = np.cumsum(starts) - 1
            found[-1]["parent_conv_id"] = least[node_of[below_top]]
            found[-1]["parent"] = name[node_of[below_top]]
        own = rows.bytes[rows.offsets[top] + depth - 1] if depth else np.zeros(1, np.int64)
        whole = np.array([n is None for n in name])
        n_children = np.add.reduceat(children[reach], at)
        n_leaves = np.add.reduceat(leaves[reach], at) + (whole & (n_children == 0))
        total = np.add.reduceat(saved_bytes[reach], at) + np.where(whole, (n_convs - 1) * own, 0)
        ended = rows.lengths[top] == depth
        unknown = np.full(len(top), None, object)
        found.append(
            {
                "conv_id": least,
                "depth": np.full(len(top), depth),
                "parent_conv_id": unknown,
                "n_convs": n_convs,
                "n_children": n_children,
                "n_leaves": n_leaves,
                "saved_tokens": total,
                "ends_sha256": np.where(ended, rows.ends[top], np.where(whole, NO_ENDS, None)),
                "last_bytes": own,
                "node": name,
                "parent": unknown,
            }
        )
        children, leaves, saved_bytes = np.zeros((3, len(shard)), np.int64)
        children[top], leaves[top], saved_bytes[top] = whole, n_leaves * whole, total * whole
        below_top = top
    return pd.DataFrame({c: np.concatenate([level[c] for level in found]) for c in found[0]})


def join_shards(parts: pd.DataFrame) -> pd.DataFrame:
    """The named nodes of all shards, each put together from its parts."""
    nodes = parts.groupby("node", sort=False).agg(
        {
            "conv_id": "min", "depth": "first", "n_convs": "sum", "n_children": "sum",
            "n_leaves": "sum", "saved_tokens": "sum", "ends_sha256": "first",
            "last_bytes": "first", "parent": "first",
        }
    )
    above = nodes.index.get_indexer(nodes["parent"])
    depth = nodes["depth"].to_numpy()
    children, leaves, total = (
        nodes[c].to_numpy(np.int64, copy=True) for c in ("n_children", "n_leaves", "saved_tokens")
    )
    total += (nodes["n_convs"].to_numpy() - 1) * nodes["last_bytes"].to_numpy()
    by_depth = np.argsort(-depth, kind="stable")
    for at in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1):
        leaves[at] += children[at] == 0
        if depth[at[0]]:
            np.add.at(children, above[at], 1)
            np.add.at(leaves, above[at], leaves[at])
            np.add.at(total, above[at], total[at])
    nodes["n_children"], nodes["n_leaves"], nodes["saved_tokens"] = children, leaves, total
    nodes["ends_sha256"] = nodes["ends_sha256"].fillna(NO_ENDS)
    conv_ids = nodes["conv_id"].to_numpy()[above]
    nodes["parent_conv_id"] = pd.array(conv_ids, "Int64")
    nodes.loc[depth == 0, "parent_conv_id"] = pd.NA
    return nodes.reset_index()[[*NODE_COLUMNS, "last_bytes", "node", "parent"]]


def _hash_ids(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each group's ids, joined by commas; a group's rows follow one another."""
    key, digest = None, None
    for frame in frames:
        done = []
        for a, b, ids in zip(frame["a"], frame["b"], frame["ids"]):
            if key == (a, b):
                digest.update(b"," + ids.encode())
            else:
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = (a, b), hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
    if key:
        yield pd.DataFrame([(*key, digest.hexdigest())], columns=["a", "b", "ends_sha256"])


def _distinct_rows(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every distinct conversation once, with its turns as numbers and who has it."""
    text = utf8("text")
    said = [F.coalesce(F.col("role").cast("string"), F.lit("")), text]
    turn = F.struct(
        F.col("turn"),
        F.xxhash64(*said).alias("a"),
        F.xxhash64(F.lit("second"), *said).alias("b"),
        F.length(text).cast("bigint").alias("bytes"),
    )
    listed = turns.select(F.col("conv_id").cast("bigint"), turn.alias("turn"))
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("bigint"))
        listed = listed.unionByName(silent, allowMissingColumns=True)
    in_order = F.sort_array(F.collect_list("turn"))
    numbers = F.flatten(F.transform(in_order, lambda t: F.array(t.a, t.b)))
    rows = saved(
        listed.where("conv_id is not null")
        .groupBy("conv_id")
        .agg(numbers.alias("turns"), F.transform(in_order, lambda t: t.bytes).alias("bytes"))
        .withColumns({"a": F.xxhash64("turns"), "b": F.xxhash64(F.lit("second"), "turns")}),
        "conversations",
    )
    distinct = rows.groupBy("a", "b").agg(
        F.first("turns").alias("turns"),
        F.first("bytes").alias("bytes"),
        F.count("*").alias("n_convs"),
        F.min("conv_id").alias("conv_id"),
    )
    # Many conversations can be the same one: their ids travel in rows of bounded size.
    ids = (
        rows.groupBy("a", "b", F.floor(F.col("conv_id") / IDS_PER_ROW).alias("part"))
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
        .repartition("a", "b")
        .sortWithinPartitions("a", "b", "part")
        .mapInPandas(_hash_ids, "a bigint, b bigint, ends_sha256 string")
    )
    return distinct.join(ids, ["a", "b"]).drop("a", "b")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations, from no turns to all.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are
    ordered by ``turn``, null first, and turns with the same place by what they say; a null
    role or text is empty. ``conversations`` (``conv_id``) may add ones without turns. Rows
    without a ``conv_id`` belong to no conversation; repeated rows are repeated turns. No
    conversations give no nodes. A conversation's turns must fit one task as numbers (24
    bytes a turn); texts never gather.

    Returns per node: ``conv_id``, the smallest of its conversations; ``depth`` in turns; the
    parent's ``parent_conv_id``; ``n_convs``; ``n_children``; ``n_leaves`` of its subtree;
    ``saved_tokens``, the UTF-8 bytes of texts in its subtree that need not be stored again;
    ``ends_sha256``, the digest of the ids of conversations that end here.
    """
    rows = saved(_distinct_rows(turns, conversations), "distinct-conversations")
    n_turns = rows.agg(F.sum(F.size("bytes"))).first()[0] or 0
    shards = max(shuffle_partitions(turns.sparkSession), n_turns // TURNS_PER_SHARD)

    def nodes(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filled = [frame for frame in frames if len(frame)]
        if filled:
            yield shard_nodes(pd.concat(filled, ignore_index=True))

    parts = saved(rows.repartitionByRange(shards, "turns").mapInPandas(nodes, PARTS), "tree-nodes")
    # Their number grows with the shards and the longest conversation, not with the rows.
    named = saved(
        parts.where("node is not null").groupBy().applyInPandas(join_shards, PARTS), "shared-nodes"
    )
    parents = named.select(F.col("node").alias("parent"), F.col("conv_id").alias("named_parent"))
    inner = parts.where("node is null").join(if_small(parents), "parent", "left")
    inner = inner.withColumn("parent_conv_id", F.coalesce("named_parent", "parent_conv_id"))
    return named.select(NODE_COLUMNS).union(inner.select(NODE_COLUMNS))
