"""Packing tokenised documents into fixed-length training sequences.

Best-fit decreasing is planned over the histogram of piece lengths, which has at most
``capacity`` rows however many documents there are. Each document piece then takes the
planned slot that belongs to its rank among the pieces of its length.
"""

from __future__ import annotations

import bisect
import os
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rawform.llm.common import saved, shuffle_partitions, utf8

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
SLOTS = (
    "length bigint, first_rank bigint, next_rank bigint, per_sequence bigint, "
    "first_sequence bigint, first_offset bigint"
)
# Latin letters whose lower case is one letter, then marks that neither make a contraction
# nor belong to a special token.
PLAIN_WORD = re.compile(r"([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([!-&(-/:;=?@\[-`{}~]*)")


class WordTokenizer:
    """Token ids of texts as little-endian 32-bit bytes, remembering words.

    The tokenizer treats text between ASCII white space independently, so a text's ids
    are its words' ids one after the other and a repeated word is looked up. Most new words
    are known letters in another case or with other punctuation behind them: where the
    tokenizer treats those parts independently too, their ids are put together as well.
    At most about ``remembered`` words and parts are kept, some 150 MB.
    """

    def __init__(self, path: str, remembered: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        # For parts that are already in lower case and split off.
        self.of_parts = Tokenizer.from_file(path)
        self.of_parts.normalizer = normalizers.Sequence([])
        self.of_parts.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        self.remembered = remembered
        self.known: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}
        whole, letters, marks = (
            self._encoded(t, [w])[0]
            for t, w in ((self.tokenizer, "\u00c9Lan,;"), (self.of_parts, "\u00e9lan"), (self.of_parts, ",;"))
        )
        self.splits = whole == letters + marks

    @staticmethod
    def _encoded(tokenizer, words: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [array("I", item.ids).tobytes() for item in found]

    def _learn(self, words: list[bytes]) -> None:
        whole, split = [], []
        for word in words:
            text = word.decode()
            plain = PLAIN_WORD.fullmatch(text) if self.splits else None
            if plain:
                split.append((word, plain[1].lower(), plain[2]))
            else:
                whole.append((word, text))
        parts = [p for p in {part for _, *both in split for part in both} if p not in self.parts]
        self.parts.update(zip(parts, self._encoded(self.of_parts, parts)))
        for word, letters, marks in split:
            self.known[word] = self.parts[letters] + self.parts[marks]
        ids = self._encoded(self.tokenizer, [text for _, text in whole])
        self.known.update((word, found) for (word, _), found in zip(whole, ids))

    def ids(self, texts: list[bytes]) -> Iterator[bytes]:
        for words in (self.known, self.parts):
            if len(words) > self.remembered:
                words.clear()
        self._learn(list({w for text in texts for w in text.split() if w not in self.known}))
        for text in texts:
            yield b"".join(map(self.known.__getitem__, text.split()))


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Token counts and checksums of every document, cut where it exceeds ``capacity``."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_path)
        end, step = end_id.to_bytes(4, "little"), 4 * capacity
        for batch in batches:
            rows = []
            doc_ids, texts = (c.to_pylist() for c in batch.columns)
            for doc_id, ids in zip(doc_ids, tokenizer.ids(texts)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), utf8("text")).mapInArrow(cut, PIECES)


def plan_slots(histogram: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Best-fit decreasing over ``{length: count}``.

    Sequences in the same state are kept together as (first sequence, how many), by the
    room they have left. Each returned row says: pieces of ``length`` with ranks from
    ``first_rank`` up to ``next_rank`` go to the sequences from ``first_sequence`` on,
    ``per_sequence`` to each, starting at ``first_offset``.
    """
    by_room: dict[int, list[tuple[int, int]]] = defaultdict(list)
    rooms: list[int] = []
    slots, sequences = [], 0

    def put_back(room: int, first: int, count: int) -> None:
        if room and count:
            if not by_room[room]:
                bisect.insort(rooms, room)
            by_room[room].append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect.bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, count = by_room[room].pop()
                if not by_room[room]:
                    rooms.pop(at)
            else:
                room = capacity
                first, count = sequences, -(-left // (capacity // length))
                sequences += count
            each = room // length
            full = min(count, left // each)
            if full:
                slots.append((length, rank, rank + full * each, each, first, capacity - room))
                put_back(room - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if left and full < count:
                slots.append((length, rank, rank + left, left, first + full, capacity - room))
                put_back(room - left * length, first + full, 1)
                full, left = full + 1, 0
            put_back(room, first + full, count - full)
    return slots


def _ranked(pieces: DataFrame) -> DataFrame:
    """Rank of each piece among those of its length.

    A length can be shared by a large part of all pieces, so each length is numbered in
    slices, and every slice starts where the ones before it end.
    """
    spread = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shuffle_partitions(pieces.sparkSession)))
    sliced = pieces.withColumn("slice", spread)
    starts = (
        sliced.groupBy("length", "slice")
        .agg(F.count("*").alias("n"))
        .withColumn(
            "before",
            F.sum("n").over(Window.partitionBy("length").orderBy("slice")) - F.col("n"),
        )
        .drop("n")
    )
    within = Window.partitionBy("length", "slice").orderBy("doc_id", "piece", "ids_crc32")
    return (
        sliced.withColumn("rank", F.row_number().over(within) - 1)
        .join(starts, ["length", "slice"])
        .withColumn("rank", F.col("rank") + F.col("before"))
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1
) -> DataFrame:
    """Pack every document of ``docs`` into sequences of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null text is
    empty and becomes its end token alone. Only documents longer than a sequence are cut.
    Repeated rows are packed as often as they occur, and no documents give no rows.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``, its place in
    the sequence.
    """
    spark = docs.sparkSession
    pieces = saved(tokenized_pieces(docs, tokenizer_path, capacity, end_id), "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = spark.createDataFrame(plan_slots(histogram, capacity), SLOTS)
    nth = F.col("rank") - F.col("first_rank")
    return (
        # The plan's size is bounded by the capacity, not by the number of documents.
        _ranked(pieces)
        .join(F.broadcast(slots), "length")
        .where("rank >= first_rank and rank < next_rank")
        .select(
            "doc_id", "piece", "start", "length", "ids_crc32",
            (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
            (F.col("first_offset") + nth % F.col("per_sequence") * F.col("length")).alias("offset"),
        )
    )
