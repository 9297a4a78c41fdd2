"""Near-duplicate documents by SimHash fingerprints and a generalised pigeonhole search.

Two fingerprints that differ in at most ``t`` bits must, in any split of the bits into
parts with thresholds ``t_i`` where the sum of ``t_i + 1`` is ``t + 1``, differ in at
most ``t_i`` bits in one part. Correlated bits are put into the same part, and the
thresholds follow from estimated costs, so that few candidates have to be verified.
The search works on distinct fingerprints: copies never meet each other.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawform.llm.common import saved, utf8, words_of
from rawform.llm.components import connected_components

BITS = 64
SHINGLE_SEED = 42


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles, as an unsigned 64-bit number.

    A bit is set if it is set in more than half of the shingles' hashes. A text of
    fewer words is one shingle; a text without words has fingerprint zero.
    """
    import xxhash

    words = words_of(text)
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SHINGLE_SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    total = len(words) - shingle_words + 1
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(s, SHINGLE_SEED) for s in shingles), np.uint64, total
    )
    counts = np.zeros(BITS, np.int64)
    for at in range(0, total, 1 << 16):
        octets = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int, *keep: str) -> DataFrame:
    """Columns ``keep`` of ``docs`` and ``fp``, the fingerprint as a signed bigint."""
    kept = docs.select(*keep)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array(
                [fingerprint(t, shingle_words) for t in batch.column(len(keep)).to_pylist()],
                np.uint64,
            )
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], pa.array(fps.view(np.int64))], [*keep, "fp"]
            )

    return docs.select(*keep, utf8("text")).mapInArrow(add, f"{schema}, fp bigint")


def _bits(fps: np.ndarray) -> np.ndarray:
    return np.unpackbits(fps.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def bit_statistics(fps: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have bits i and j set (64 x 64)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, total = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy(zero_copy_only=False)).astype(np.float32)
            both += bits.T @ bits
            total += len(bits)
        cells = [total, *both.astype(np.int64).ravel()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(cells)), pa.int32()), pa.array(cells, pa.int64())], ["cell", "n"]
        )

    rows = fps.select("fp").mapInArrow(count, "cell int, n bigint").groupBy("cell").sum("n")
    cells = np.zeros(BITS * BITS + 1)
    for cell, n in rows.collect():
        cells[cell] = n
    return int(cells[0]), cells[1:].reshape(BITS, BITS)


def group_bits(both: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` groups of nearly equal size, correlated bits together."""
    share = np.diag(both) / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(both / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    free, groups = set(range(BITS)), []
    for part in range(parts):
        size = math.ceil(len(free) / (parts - part))
        group = [max(free, key=lambda b: (related[b, list(free)].sum(), -b))]
        free.remove(group[0])
        while len(group) < size:
            best = max(free, key=lambda b: (related[b, group].sum(), -b))
            group.append(best)
            free.remove(best)
        groups.append(sorted(group))
    return groups


def plan_parts(both: np.ndarray, total: int, distance: int) -> list[tuple[list[int], int]]:
    """Bit groups with their thresholds, at the least estimated cost.

    Cost counts the keys probed and the candidate pairs expected from how often each bit
    is set. For every number of groups, dynamic programming shares the threshold out.
    """
    share = np.diag(both) / max(total, 1)
    differ = 2 * share * (1 - share)
    best: tuple[float, list] = (math.inf, [])
    for parts in range(1, distance + 2):
        groups = group_bits(both, total, parts)
        plans: dict[int, tuple[float, list]] = {0: (0.0, [])}
        for group in groups:
            chance = np.array([1.0])
            for bit in group:
                chance = np.convolve(chance, [1 - differ[bit], differ[bit]])
            cost = [0.0]  # of giving the group no keys, keys at distance 0, 1, ...
            for t in range(distance + 1):
                keys = sum(math.comb(len(group), d) for d in range(t + 1))
                cost.append(total * keys + total**2 * chance[: t + 1].sum())
            plans = {
                spent: min(
                    (
                        (plans[s][0] + cost[spent - s], [*plans[s][1], (group, spent - s - 1)])
                        for s in plans
                        if s <= spent
                    ),
                    key=lambda p: p[0],
                )
                for spent in range(distance + 2)
            }
        best = min(best, plans[distance + 1], key=lambda p: p[0])
    return [(group, t) for group, t in best[1] if t >= 0]


def _flips(group: list[int], threshold: int) -> np.ndarray:
    """Every way to change up to ``threshold`` bits of ``group``, as masks."""
    return np.array(
        [
            sum(1 << bit for bit in chosen)
            for size in range(threshold + 1)
            for chosen in itertools.combinations(group, size)
        ],
        np.uint64,
    )


def _keys(fps: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """The lookup keys of every fingerprint: its own value in each part (``probe`` false),
    and all values within the part's threshold (``probe`` true)."""

    def spell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for part, (group, threshold) in enumerate(plan):
                own = fps & np.uint64(sum(1 << bit for bit in group))
                flips = _flips(group, threshold)
                step = max(1, 200_000 // len(flips))
                for at in range(0, len(fps), step):
                    some = fps[at : at + step]
                    near = own[at : at + step, None] ^ flips
                    key = np.concatenate([own[at : at + step], near.ravel()])
                    fp = np.concatenate([some, np.repeat(some, len(flips))])
                    probe = np.arange(len(key)) >= len(some)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(key), part, np.int8)),
                            pa.array(key.view(np.int64)),
                            pa.array(probe),
                            pa.array(fp.view(np.int64)),
                        ],
                        ["part", "key", "probe", "fp"],
                    )

    return fps.select("fp").mapInArrow(
        spell, "part tinyint, key bigint, probe boolean, fp bigint"
    )


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest links that connect what the links (a, b) connect: each end with its root."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], low)
        np.minimum.at(new, root[y], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _verified(distance: int, most_pairs: int = 2_000_000):
    """Links within each run of rows with the same part and key, sorted by them.

    All pairs of a looked-up and a probing fingerprint are compared, a bounded number
    at a time; only links that connect something new are passed on, so a large cluster
    yields no more links than members.
    """

    def check(own: np.ndarray, near: np.ndarray, n_own: np.ndarray, n_near: np.ndarray):
        """Pairs of the runs' members: own and near hold them run after run."""
        pairs = np.repeat(n_near, n_own)  # how many partners each looked-up row has
        first = np.repeat(np.cumsum(n_near) - n_near, n_own)
        ends = np.cumsum(pairs)
        at = 0
        while at < len(own):
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + most_pairs, "right")))
            count = pairs[at:to]
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            a = np.repeat(own[at:to], count)
            b = near[np.repeat(first[at:to], count) + nth]
            close = (a != b) & (np.bitwise_count(a ^ b) <= distance)
            if close.any():
                yield spanning_links(a[close], b[close])
            at = to

    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[np.ndarray] = []
        ended = False
        batches = iter(batches)
        while not ended:
            batch = next(batches, None)
            ended = batch is None
            if not ended:
                rest.append(
                    np.stack([c.cast(pa.int64()).to_numpy(zero_copy_only=False) for c in batch.columns])
                )
                if sum(r.shape[1] for r in rest) < max(200_000, 2 * rest[0].shape[1]):
                    continue
            if not rest:
                break
            part, key, probe, fp = np.concatenate(rest, axis=1)
            starts = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]) | (key[1:] != key[:-1])])
            if not ended:  # the last run may go on in the next batch
                cut = starts[-1]
                rest = [np.stack([part[cut:], key[cut:], probe[cut:], fp[cut:]])]
                part, key, probe, fp, starts = part[:cut], key[:cut], probe[:cut], fp[:cut], starts[:-1]
            if not len(starts):
                continue
            n_near = np.add.reduceat(probe, starts)
            n_own = np.diff(np.r_[starts, len(fp)]) - n_near
            useful = np.repeat((n_own > 0) & (n_near > 0), n_own + n_near)
            fps, probing = fp[useful].view(np.uint64), probe[useful].astype(bool)
            both = (n_own > 0) & (n_near > 0)
            found = list(check(fps[~probing], fps[probing], n_own[both], n_near[both]))
            if found:
                a, b = spanning_links(*(np.concatenate(x) for x in zip(*found)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"]
                )

    return links


def linked_fingerprints(fps: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints ``fp`` of ``fps`` within
    ``distance`` bits of each other; links that others already imply may be left out."""
    total, both = bit_statistics(fps)
    keys = _keys(fps, plan_parts(both, total, distance))
    return (
        keys.repartition("part", "key")
        .sortWithinPartitions("part", "key")
        .mapInArrow(_verified(distance), "a bigint, b bigint")
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, distance: int = 4, row_key: str | None = None
) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Two documents are
    linked if their fingerprints differ in at most ``distance`` bits; a component holds
    everything reachable over links. Null and empty texts have fingerprint zero and are
    linked like any other. Repeated rows are returned as often as they occur; a component
    whose documents all lack an id has a null id.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    ``doc_id`` of the component. If a column ``row_key`` of ``docs`` is named, it is returned
    too, with ``root``: a fingerprint that tells components apart whatever ids they hold.
    """
    keep = ["doc_id", *([row_key] if row_key else [])]
    marked = saved(with_fingerprints(docs, shingle_words, *keep), "fingerprints")
    fps = saved(marked.groupBy("fp").agg(F.min("doc_id").alias("first_doc")), "distinct")
    roots = connected_components(linked_fingerprints(fps, distance))
    rooted = fps.join(roots, fps["fp"] == roots["vertex"], "left").select(
        "fp", "first_doc", F.coalesce("root", "fp").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    of_fp = rooted.join(groups, "root").select("fp", "component_id", "root")
    return marked.join(of_fp, "fp").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id",
        *([row_key, "root"] if row_key else []),
    )
