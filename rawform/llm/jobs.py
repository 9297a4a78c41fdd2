"""Each text operator run with production settings over one folder of landed tables.

Every function takes a ``SparkSession`` and a folder holding ``documents``, ``labels``,
``pages``, ``benchmark`` and ``embeddings`` as ``{name}.parquet``, works on all rows of
its tables and returns the operator's full result. Intermediate tables go to the
cluster's checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawform import session
from rawform.llm import (
    code_search,
    decontamination,
    language_model,
    lexical_search,
    packing,
    page_text,
    private_data,
    quality,
    repeats,
    simhash,
    toxicity,
    web_archive,
)
from rawform.llm.common import remainder

PACK_TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    session.prepare(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into training sequences of at most 4096 tokens."""
    docs = table(spark, folder, "documents")
    return packing.pack_documents(docs, tokenizer_path(PACK_TOKENIZER), capacity=4096, end_id=1)


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by SimHash: 4-word shingles, fingerprints within 4 bits."""
    docs = table(spark, folder, "documents")
    return simhash.near_duplicates(docs, shingle_words=4, distance=4)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out of training."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = remainder("doc_id", 4) == 2
    training = labels.where(~held_out).select("doc_id", F.col("quality").alias("label"))
    return quality.score_quality(docs, training).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def toxic_labels(labels: DataFrame) -> DataFrame:
    """The labels toxicity is learnt from; a third is held out."""
    return labels.where(remainder("doc_id", 3) != 1).select("doc_id", F.col("toxic").alias("label"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out of training."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    return toxicity.score_toxicity(docs.select("doc_id", "text"), toxic_labels(labels)).select(
        "doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score", "predicted"
    )


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_pages(table(spark, folder, "pages"))


def find_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data, and terms that disclose it, in every document."""
    found = private_data.find_private_data(table(spark, folder, "documents"))
    counts = [
        private_data.count_of(F.col("base"), kind).alias(f"n_{kind}")
        for kind in private_data.KINDS
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(private_data.spelled(F.col("base")), 256).alias("base_sha256"),
        private_data.spelled(F.col("spans")).alias("spans"),
    )


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of the benchmark items in the documents."""
    docs, items = table(spark, folder, "documents"), table(spark, folder, "benchmark")
    return decontamination.find_leaks(docs, items)


def search_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest vectors, by sign code, of every vector whose id is divisible by 50."""
    codes = code_search.sign_codes(table(spark, folder, "embeddings"), "vec_id", "embedding")
    return code_search.nearest_codes(codes, codes.where("id % 50 = 0"), k=10)


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Model probability of every document; a seventh of them is held out of training."""
    docs = table(spark, folder, "documents")
    held_out = remainder("doc_id", 7) == 2
    marked = docs.select("doc_id", "text", (~held_out).alias("trains"), F.lit(True).alias("wanted"))
    scored = language_model.score_marked(marked)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 50-byte strings of earlier documents."""
    left = repeats.remove_repeats(table(spark, folder, "documents"), length=50, keep_text=False)
    return left.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("starts").cast("bigint").alias("n_spans"),
        F.lower(F.hex("kept")).alias("kept_sha256"),
    )


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item's terms best."""
    docs, items = table(spark, folder, "documents"), table(spark, folder, "benchmark")
    return lexical_search.rank_documents(docs, items, k=10)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page written to a content-addressed archive and read back from it."""
    path = session.new_work_dir(spark, "web-archive")
    web_archive.archive_pages(table(spark, folder, "pages"), path)
    return web_archive.read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
