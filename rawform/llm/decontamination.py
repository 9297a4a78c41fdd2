"""Documents that contain passages of evaluation benchmarks, by spaced seeds.

A seed reads a few words at fixed places and ignores those between, so that a changed
word does not hide a copied passage. Shared seeds tell where a document and a benchmark
item may line up; their words are then compared one by one around that place. Everything
here is DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rawform.llm.common import if_small, saved

# Words at a 1 are compared, words at a 0 are ignored.
MASKS = ("1101011", "1110101")
SPAN = len(MASKS[0])
# Shorter items than this are too common to tell.
LEAST_WORDS = 4
# One seed can be chance. A copy of an item this long practically always shares two.
SURE_WORDS = 16


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[\x20\t-\r]+"), lambda w: w != "")


def _seeds(words: Column, masks: list[str], span: int) -> Column:
    """Hashes of every mask at every place, mask after mask; none for fewer words than ``span``.

    A mask that reaches beyond the last word reads the words there are.
    """
    places = F.sequence(F.lit(0), F.size(words) - span)

    def of(mask: str) -> Column:
        compared = [at for at, bit in enumerate(mask) if bit == "1"]
        return F.transform(
            places, lambda i: F.xxhash64(F.lit(mask), *(F.get(words, i + at) for at in compared))
        )

    none = F.array().cast("array<bigint>")
    return F.when(F.size(words) >= span, F.concat(*map(of, masks))).otherwise(none)


def _placed_seeds(table: DataFrame, key: str, masks: list[str]) -> DataFrame:
    """``key``, number of words, and place, length of the mask and hash of every seed."""
    span = min(map(len, masks))
    split = table.select(F.col(key), _words(F.col("text")).alias("split"))
    seeds = split.select(
        key, F.size("split").alias("words"), _seeds(F.col("split"), masks, span).alias("seeds")
    )
    places = F.col("words") - (span - 1)
    lengths = F.array(*(F.lit(len(mask)) for mask in masks))
    # The outer form keeps Spark from filtering on the seeds first, which would compute
    # them twice; a row without seeds has a null one and joins nothing.
    return seeds.select(key, "words", F.posexplode_outer("seeds").alias("nth", "seed")).select(
        key, "words", (F.col("nth") % places).alias("at"),
        F.get(lengths, F.floor(F.col("nth") / places).cast("int")).alias("mask"), "seed",
    )


def _places(docs: DataFrame, items: DataFrame, row_key: str) -> DataFrame:
    """Where documents and items may line up: ``key``, ``item_id``, ``words`` of the item, ``shift``."""
    size = F.size(_words(F.col("text")))
    short = items.select(size.alias("n")).where(F.col("n").between(LEAST_WORDS, SPAN - 1)).distinct()
    # Items too short for the masks are looked up whole.
    masks = [*MASKS, *("1" * n for n in sorted(row.n for row in short.collect()))]
    wanted = _placed_seeds(items, "item_id", masks).where(
        F.when(F.col("words") < SPAN, F.col("mask") == F.col("words")).otherwise(F.col("mask") == SPAN)
    )
    wanted = wanted.select("item_id", "words", F.col("at").alias("item_at"), "seed").distinct()
    return (
        _placed_seeds(docs, row_key, masks)
        .select(F.col(row_key).alias("key"), "at", "seed")
        .join(if_small(wanted), "seed")
        .groupBy("key", "item_id", "words", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(F.count("*").alias("seeds"))
        .where((F.col("seeds") > 1) | (F.col("words") < SURE_WORDS))
        .drop("seeds")
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    row_key: str = "doc_id",
    similarity: float = 0.8,
    window: int = 20,
) -> DataFrame:
    """Passages of ``benchmark`` in ``docs``.

    ``docs`` needs ``text`` and the column ``row_key``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored. A passage counts if, of some ``window`` words of the
    item in a row (of all words, if it has fewer), at least the share ``similarity`` stands in
    the same places in the document. Items of 4 to 6 words count only unchanged, shorter ones
    not at all. Null and empty texts have no passages. Rows that share a key count as one.

    Returns ``row_key``, ``item_id``, ``start_word`` (the passage's place in the document),
    ``equal_words`` and ``similarity`` (their share from the first to the last of them), once
    for each place.
    """
    items = benchmark.where("item_id is not null").select("item_id", "text")
    places = saved(_places(docs, items, row_key), "leak-places")
    of_document = places.groupBy("key").agg(
        F.collect_list(F.struct("item_id", "words", "shift")).alias("places")
    )
    if places.limit(1_000_001).count() <= 1_000_000:
        of_document = F.broadcast(of_document)
    texts = docs.select(F.col(row_key).alias("row_key"), _words(F.col("text")).alias("split"))
    found = texts.join(of_document, F.col("row_key").eqNullSafe(F.col("key"))).select(
        "row_key", "split", F.explode("places").alias("place")
    )
    before = F.least(F.col("place.shift"), F.lit(0))  # words of the item before the document
    passages = found.select(
        "row_key", "place.item_id", "place.shift", before.alias("before"),
        F.slice(
            "split", F.greatest(F.col("place.shift"), F.lit(0)) + 1, F.col("place.words") + before
        ).alias("passage"),
    )
    item_words = items.select("item_id", _words(F.col("text")).alias("item")).distinct()
    same = F.transform(
        "item", lambda word, i: F.when(F.get("passage", i + F.col("before")) == word, i)
    )
    compared = passages.join(item_words, "item_id").select(
        "row_key", "item_id", "shift", F.size("item").alias("words"),
        F.filter(same, lambda i: i.isNotNull()).alias("equal"),
    )
    length = F.least(F.col("words"), F.lit(window))
    share = F.when(F.col("words") < SPAN, 1.0).otherwise(similarity)
    least = F.ceil(share * length - 1e-9).cast("int")
    # Enough equal words within one window: the last of them is less than its length away.
    ends = F.transform(
        "equal", lambda i, nth: F.struct(i.alias("first"), F.get("equal", nth + least - 1).alias("last"))
    )
    dense = compared.withColumn(
        "dense", F.filter(ends, lambda e: e["last"] - e["first"] < length)
    ).where(F.size("dense") > 0)
    bounds = dense.select(
        "row_key", "item_id", "shift", "equal", F.array_min("dense.first").alias("first"),
        F.array_max("dense.last").alias("last"),
    )
    equal_words = F.size(F.filter("equal", lambda i: i.between(F.col("first"), F.col("last"))))
    return bounds.select(
        F.col("row_key").alias(row_key), "item_id",
        (F.col("shift") + F.col("first")).alias("start_word"), equal_words.alias("equal_words"),
        (equal_words / (F.col("last") - F.col("first") + 1)).alias("similarity"),
    ).distinct()
