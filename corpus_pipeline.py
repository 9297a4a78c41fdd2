"""From raw documents to packed training sequences, one operator after the other.

``STAGES`` lists the steps. Each takes the session, the documents that the step before
it kept and the folder of landed tables, and returns the documents it keeps, with the
columns of ``documents``; the last returns the packed pieces. ``run`` writes each step's
result to the cluster's checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawform.llm import decontamination, jobs, packing, private_data, simhash, toxicity
from rawform.llm.common import if_small, saved


def _folded(docs: DataFrame) -> DataFrame:
    """``docs`` as ``doc_id``, ``text`` and ``row``, which holds the columns besides the text.

    The operators add columns of their own, which then cannot meet those of ``docs``.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    return docs.select("doc_id", "text", row.alias("row"))


def _unfolded(folded: DataFrame, columns: list[str]) -> DataFrame:
    return folded.select(
        *(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in columns)
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier accepts.

    Null and empty texts are scored like any other; repeated rows are kept or dropped alike.
    """
    labels = jobs.toxic_labels(jobs.table(spark, folder, "labels"))
    scored = toxicity.score_toxicity(_folded(docs), labels)
    return _unfolded(scored.where("predicted = 0"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, if any has one.

    Texts without words form one group. Of rows that share id and text, one stays.
    """
    # Rows with the same id and text are the same document, so this tells the others apart.
    copy = F.concat_ws(":", F.md5(F.coalesce("text", F.lit("")).cast("binary")), "doc_id")
    marked = _folded(docs).withColumn("copy", copy)
    grouped = simhash.near_duplicates(marked, shingle_words=4, distance=4, row_key="copy")
    copies = saved(
        grouped.groupBy("root", "copy").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")),
        "copies",
    )
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "copy")
    first = copies.groupBy("root").agg(F.min(order)["copy"].alias("first"))
    # Most documents are the only ones of their group and need no second look.
    others = saved(
        copies.join(first, "root")
        .select("copy", (F.col("copy") == F.col("first")).alias("stays"), "n")
        .where("not stays or n > 1"),
        "others",
    )
    alone = marked.join(if_small(others.select("copy")), "copy", "left_anti")
    repeated = marked.join(if_small(others.where("stays").select("copy")), "copy", "left_semi")
    kept = alone.unionByName(repeated.dropDuplicates(["copy"]))
    return _unfolded(kept, docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the evaluation benchmark.

    Documents with the same text stay or go together; null and empty texts stay.
    """
    same_text = F.md5(F.coalesce("text", F.lit("")).cast("binary"))
    marked = _folded(docs).withColumn("same_text", same_text)
    items = jobs.table(spark, folder, "benchmark")
    leaks = decontamination.find_leaks(marked, items, row_key="same_text")
    found = saved(leaks.select("same_text").distinct(), "leaks")
    return _unfolded(marked.join(if_small(found), "same_text", "left_anti"), docs.columns)


def hide_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data and the terms that disclose it generalised.

    ``n_chars``, if there is one, follows the text. Null and empty texts and repeated rows stay.
    """
    hidden = private_data.hide_private_data(docs)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        hidden = hidden.withColumn("n_chars", F.coalesce(length, "n_chars"))
    return hidden


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The remaining documents as sequences of at most 4096 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_path(jobs.PACK_TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("private_data", hide_private_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the ``documents`` of ``folder``."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
