"""Passages that repeat across documents, removed wherever a smaller document has them.

Every window of ``length`` bytes has an anchor, the smallest hash of the short strings
in it, and equal windows have equal anchors. Anchors seen in more than one document are
found first. Only the text around those is then gathered by anchor and searched with an
enhanced suffix array: a scan over its common prefixes gives the tree of repeated
strings, and those whose occurrences have different bytes to their left are maximal.
Text travels in compressed blocks of many documents, so a passage that thousands of
documents share is sent once for each block, not for each document.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawform.llm.common import saved, utf8

BLOCK_BYTES = 1 << 20
BUCKET_BYTES = 16 << 20  # text whose anchors meet in one group
ANCHOR = 20  # bytes hashed for an anchor
MOST_WINDOWS = 64  # windows of one passage
BLOCKS = "block bigint, doc_ids array<bigint>, sizes array<bigint>, text binary"


def _packed(data: bytes, level: int = 3) -> bytes:
    return pa.Codec("zstd", compression_level=level).compress(data, asbytes=True)


def _unpacked(data: bytes, size: int) -> bytes:
    return pa.decompress(data, size, codec="zstd", asbytes=True) if size else b""


def _blocks(docs: DataFrame) -> DataFrame:
    """Documents packed into compressed blocks; a longer document is a block of its own."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        ids: list = []
        texts: list[bytes] = []

        def block() -> pa.RecordBatch:
            text = _packed(b"".join(texts), level=5)  # written once, sent twice
            sizes = [len(t) for t in texts]
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([number], pa.int64()), pa.array([ids], pa.list_(pa.int64())),
                    pa.array([sizes], pa.list_(pa.int64())), pa.array([text], pa.binary()),
                ],
                ["block", "doc_ids", "sizes", "text"],
            )

        held = 0
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                if ids and held + len(text) > BLOCK_BYTES:
                    yield block()
                    number, ids, texts, held = number + 1, [], [], 0
                ids.append(doc_id)
                texts.append(text)
                held += len(text)
        if ids:
            yield block()

    return docs.select(F.col("doc_id").cast("bigint"), utf8("text")).mapInArrow(pack, BLOCKS)


class _Block:
    """The documents of one block and the runs of windows that share an anchor."""

    def __init__(self, row: pa.Table, length: int, buckets: int):
        self.number = row["block"][0].as_py()
        self.doc_ids = row["doc_ids"][0].as_py()
        sizes = np.array(row["sizes"][0].as_py(), np.int64)
        self.ends = np.cumsum(sizes)
        size = int(sizes.sum())
        self.text = _unpacked(row["text"][0].as_py(), size)
        anchors = window_anchors(np.frombuffer(self.text, np.uint8), length)
        inside = np.zeros(len(anchors) + 1, np.int64)  # windows within one document
        known = np.array([i is not None for i in self.doc_ids], bool)
        some = (sizes >= length) & known
        np.add.at(inside, (self.ends - sizes)[some], 1)
        np.add.at(inside, (self.ends - length + 1)[some], -1)
        at = np.flatnonzero(np.cumsum(inside[:-1]))
        anchor = anchors[at]
        new = np.r_[True, (at[1:] != at[:-1] + 1) | (anchor[1:] != anchor[:-1])][: len(at)]
        # A repeating pattern can keep one anchor for long: such runs are cut, so that
        # their equal parts become equal passages.
        run = np.cumsum(new) - 1
        new |= (at - at[np.flatnonzero(new)][run]) % MOST_WINDOWS == 0
        first = np.flatnonzero(new)
        last = np.r_[first[1:], len(at)][: len(first)] - 1
        self.starts, self.stops = at[first], at[last] + length
        self.docs = np.searchsorted(self.ends, self.starts, "right")
        # Anchors by group and by their number in it.
        mixed = anchor[first]
        self.keys = ((mixed >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32)) | (
            mixed & np.uint64(0xFFFFFFFF)
        )


def window_anchors(text: np.ndarray, length: int) -> np.ndarray:
    """The smallest hash of the strings of ``ANCHOR`` bytes in every window of the text."""
    if len(text) < length:
        return np.zeros(0, np.uint64)
    factor, hashes, by_size = 0x9E3779B97F4A7C15, text.astype(np.uint64) + np.uint64(1), {}
    size = 1
    while size * 2 <= ANCHOR:
        by_size[size] = hashes
        step = np.uint64(pow(factor, size, 1 << 64))
        hashes = hashes[:-size] * step + hashes[size:]
        size *= 2
    while size < ANCHOR:  # 16 + 4
        more = max(s for s in by_size if size + s <= ANCHOR)
        tail = by_size[more][size:]
        hashes = hashes[: len(tail)] * np.uint64(pow(factor, more, 1 << 64)) + tail
        size += more
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(29)
    width, least = 1, hashes
    wanted = length - ANCHOR + 1
    while width * 2 <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wanted:
        least = np.minimum(least[: len(least) - (wanted - width)], least[wanted - width :])
    return least


def maximal_repeats(strings: list[bytes], length: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """All maximal repeats of at least ``length`` bytes in ``strings``.

    Yields each repeat's length and all its occurrences as (string, start). A repeat is
    maximal if its occurrences continue differently on both sides; the ends of a string
    are different from everything.
    """
    places = [(i, at) for i, s in enumerate(strings) for at in range(len(s) - length + 1)]
    suffixes = [strings[i][at:] for i, at in places]
    order = sorted(range(len(places)), key=suffixes.__getitem__)

    def common(a: bytes, b: bytes) -> int:
        low, high = length, min(len(a), len(b))
        if a[:length] != b[:length]:
            return 0
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
        return low

    # Open intervals of the suffix array: common prefix and first row.
    stack: list[tuple[int, int]] = []
    for row in range(1, len(order) + 1):
        prefix = common(suffixes[order[row - 1]], suffixes[order[row]]) if row < len(order) else 0
        first = row - 1
        while stack and stack[-1][0] > prefix:
            size, first = stack.pop()
            found = [places[order[r]] for r in range(first, row)]
            left = {strings[i][at - 1] if at else -1 - i for i, at in found}
            if len(left) > 1:
                yield size, found
        if prefix and (not stack or stack[-1][0] < prefix):
            stack.append((prefix, first))


def _binary(values: np.ndarray) -> bytes:
    return values.tobytes()


def _anchors_of(length: int, buckets: int):
    def list_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = _Block(pa.Table.from_batches([batch.slice(row, 1)]), length, buckets)
                order = np.lexsort((block.docs, block.keys))
                keys, docs = block.keys[order], block.docs[order]
                single = np.r_[True, (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1])][: len(keys)]
                keys, times = np.unique(keys[single], return_counts=True)
                bucket = (keys >> np.uint64(32)).astype(np.int64)
                groups, first = np.unique(bucket, return_index=True)
                parts = np.split(np.arange(len(keys)), first[1:]) if len(keys) else []
                low = keys.astype(np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(groups), pa.array(np.full(len(groups), block.number)),
                        pa.array([_binary(low[p]) for p in parts], pa.binary()),
                        pa.array([_binary(low[p][times[p] > 1]) for p in parts], pa.binary()),
                    ],
                    ["bucket", "block", "anchors", "several"],
                )

    return list_anchors


def _shared(group: pa.Table) -> pa.Table:
    """Of each block's anchors in one group, those that another document has too."""
    lists = [np.frombuffer(x, np.uint32) for x in group["anchors"].to_pylist()]
    several = [np.frombuffer(x, np.uint32) for x in group["several"].to_pylist()]
    every = np.concatenate(lists)
    anchors, times = np.unique(every, return_counts=True)
    shared = np.union1d(anchors[times > 1], np.concatenate(several))
    ends = np.cumsum([len(x) for x in lists])[:-1]
    kept = [
        _binary(x[known]) for x, known in zip(lists, np.split(np.isin(every, shared), ends))
    ]
    return pa.table(
        {"block": group["block"], "bucket": group["bucket"], "anchors": pa.array(kept, pa.binary())}
    )


def _passages_of(length: int, buckets: int):
    schema = pa.schema(
        [
            ("bucket", pa.int64()), ("block", pa.int64()), ("text", pa.binary()),
            ("text_size", pa.int64()), ("details", pa.binary()), ("passages", pa.int64()),
        ]
    )

    def gather(block_row: pa.Table, shared: pa.Table) -> pa.Table:
        """Each distinct passage around a shared anchor, with its smallest and largest
        document in the block."""
        if not block_row.num_rows or not shared.num_rows:
            return schema.empty_table()
        block = _Block(block_row, length, buckets)
        wanted = np.concatenate(
            [
                np.frombuffer(a, np.uint32).astype(np.uint64) | np.uint64(b << 32)
                for b, a in zip(shared["bucket"].to_pylist(), shared["anchors"].to_pylist())
            ]
        )
        runs = np.flatnonzero(np.isin(block.keys, wanted))
        passages: dict[bytes, list] = {}
        for run, start, stop, doc in zip(
            runs.tolist(), block.starts[runs].tolist(), block.stops[runs].tolist(), block.docs[runs].tolist()
        ):
            doc_id = block.doc_ids[doc]
            held = passages.setdefault(block.text[start:stop], [run, doc_id, doc_id])
            held[1], held[2] = min(held[1], doc_id), max(held[2], doc_id)
        by_bucket = defaultdict(list)
        for passage, (run, least, most) in passages.items():
            key = int(block.keys[run])
            by_bucket[key >> 32].append((key & 0xFFFFFFFF, run, least, most, passage))
        rows = []
        for bucket, found in by_bucket.items():
            keys, runs_, least, most, texts = zip(*found)
            text, sizes = b"".join(texts), list(map(len, texts))
            rows.append(
                {
                    "bucket": bucket, "block": block.number,
                    "text": _packed(text), "text_size": len(text),
                    "details": _packed(_binary(np.array([keys, runs_, sizes, least, most], np.int64))),
                    "passages": len(texts),
                }
            )
        return pa.Table.from_pylist(rows, schema)

    return gather, (
        "bucket bigint, block bigint, text binary, text_size bigint, details binary, "
        "passages bigint"
    )


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of overlapping or touching spans, in order."""
    union: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if union and start <= union[-1][1]:
            union[-1] = (union[-1][0], max(stop, union[-1][1]))
        else:
            union.append((start, stop))
    return union


def _repeats_of(length: int):
    schema = pa.schema([("block", pa.int64()), ("marks", pa.binary())])

    def search(group: pa.Table) -> pa.Table:
        """What smaller documents have of each passage: marks (run, start, stop, document)."""
        by_anchor: dict[int, dict[bytes, list]] = defaultdict(dict)
        for row in group.to_pylist():
            text = _unpacked(row["text"], row["text_size"])
            details = np.frombuffer(_unpacked(row["details"], 40 * row["passages"]), np.int64)
            at = 0
            for anchor, run, size, least, most in zip(*details.reshape(5, -1).tolist()):
                held = by_anchor[anchor].setdefault(text[at : at + size], [least, []])
                held[0] = min(held[0], least)
                held[1].append((row["block"], run, least, most))
                at += size
        marks: dict[int, list] = defaultdict(list)
        for passages in by_anchor.values():
            texts, held = list(passages), list(passages.values())
            found: dict[int, list] = defaultdict(list)
            for size, places in maximal_repeats(texts, length) if len(texts) > 1 else ():
                least = min(held[i][0] for i, _ in places)
                for i, at in places:
                    if least < held[i][0]:
                        found[i].append((at, at + size))
            for i, (first_doc, seen) in enumerate(held):
                # All documents but the first with the passage lose it as a whole; the first
                # loses what even smaller documents have of it.
                parts = [(a, b, first_doc - 1) for a, b in merged(found[i])] if i in found else []
                for block, run, least, most in seen:
                    if most > first_doc:
                        marks[block].append((run, 0, len(texts[i]), first_doc))
                    if least == first_doc:
                        marks[block] += [(run, *part) for part in parts]
        return pa.table(
            {
                "block": pa.array(marks.keys(), pa.int64()),
                "marks": pa.array([_binary(np.array(m, np.int64)) for m in marks.values()], pa.binary()),
            },
            schema,
        )

    return search


def _kept_of(length: int, buckets: int):
    schema = pa.schema(
        [
            ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
            ("starts", pa.list_(pa.int64())), ("stops", pa.list_(pa.int64())), ("kept", pa.binary()),
        ]
    )

    def remove(block_row: pa.Table, marked: pa.Table, keep_text: bool) -> pa.Table:
        if not block_row.num_rows:
            return schema.empty_table()
        block = _Block(block_row, length, buckets)
        change = np.zeros(len(block.text) + 1, np.int64)
        by_passage = defaultdict(list)
        for blob in marked["marks"].to_pylist():
            for run, start, stop, doc in np.frombuffer(blob, np.int64).reshape(-1, 4).tolist():
                by_passage[block.text[block.starts[run] : block.stops[run]]].append((start, stop, doc, run))
        anchors = block.keys[[m[3] for marks in by_passage.values() for m in marks]]
        runs = np.flatnonzero(np.isin(block.keys, anchors))
        for at, end, doc in zip(
            block.starts[runs].tolist(), block.stops[runs].tolist(), block.docs[runs].tolist()
        ):
            for start, stop, smaller, _ in by_passage.get(block.text[at:end], ()):
                if smaller < block.doc_ids[doc]:
                    change[at + start] += 1
                    change[at + stop] -= 1
        covered = np.cumsum(change[:-1]) > 0
        text, rows, first = np.frombuffer(block.text, np.uint8), [], 0
        for doc_id, end in zip(block.doc_ids, block.ends.tolist()):
            gone = covered[first:end]
            edges = np.flatnonzero(np.diff(np.r_[0, gone, 0])) if gone.any() else np.zeros(0, int)
            kept = text[first:end][~gone].tobytes()
            rows.append(
                {
                    "doc_id": doc_id, "n_bytes": end - first, "n_removed": int(gone.sum()),
                    "starts": edges[::2].tolist(), "stops": edges[1::2].tolist(),
                    "kept": kept if keep_text else hashlib.sha256(kept).digest(),
                }
            )
            first = end
        return pa.Table.from_pylist(rows, schema)

    return remove


def remove_repeats(docs: DataFrame, length: int = 50, keep_text: bool = True) -> DataFrame:
    """Remove what a document repeats from one with a smaller id.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Each byte covered by
    a string of ``length`` bytes that also starts in a document with a smaller ``doc_id`` is
    removed, whatever else is removed there. Null texts are empty. Rows that share an id
    do not count as smaller than each other, and a document without an id is kept whole
    and takes nothing from others.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the removed runs as ``starts`` and
    ``stops`` (bytes), and ``kept``: the bytes left, or their SHA-256 without ``keep_text``.
    """
    blocks = saved(_blocks(docs), "text-blocks")
    total = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b))).first()[0]
    buckets = max(1, -(-(total or 0) // BUCKET_BYTES))
    anchors = blocks.mapInArrow(
        _anchors_of(length, buckets), "bucket bigint, block bigint, anchors binary, several binary"
    )
    shared = anchors.groupBy("bucket").applyInArrow(
        _shared, "block bigint, bucket bigint, anchors binary"
    )
    gather, passages = _passages_of(length, buckets)
    marks = saved(
        blocks.groupBy("block")
        .cogroup(shared.groupBy("block"))
        .applyInArrow(gather, passages)
        .groupBy("bucket")
        .applyInArrow(_repeats_of(length), "block bigint, marks binary"),
        "repeat-marks",
    )
    remove = _kept_of(length, buckets)
    return (
        blocks.groupBy("block")
        .cogroup(marks.groupBy("block"))
        .applyInArrow(
            lambda block, marked: remove(block, marked, keep_text),
            "doc_id bigint, n_bytes bigint, n_removed bigint, starts array<bigint>, "
            "stops array<bigint>, kept binary",
        )
    )
