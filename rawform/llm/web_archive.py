"""A content-addressed archive of web records.

An archive folder holds two Parquet tables. ``payloads`` has the bytes of each distinct
payload once, under their SHA-256 digest; ``records`` has one row per record with its exact
WARC and HTTP headers and the digest of its payload. Reading joins the two and checks every
payload against its digest, so a damaged archive fails instead of returning other bytes.

A record whose payload another record already answers is a *revisit* and points to that
*response*. ``write_warc_files`` writes the records as ordinary WARC files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rawform.llm.common import if_small, saved, utf8

LINE = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(*parts: Column) -> Column:
    """A UUID URN made from what identifies the record, so a rerun gives the same one."""
    digest = F.sha2(F.to_json(F.struct(*parts)), 256)
    groups = [F.substring(digest, at, size) for at, size in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))]
    return F.format_string("<urn:uuid:%s-%s-8%s-8%s-%s>", *groups)


def _fields(*named: tuple[str, Column]) -> Column:
    """Header lines of the fields that are not null; line breaks cannot leave a value."""
    return F.concat_ws(
        "", *(F.concat(F.lit(f"{n}: "), F.regexp_replace(v, r"[\r\n]", "%0A"), F.lit(LINE)) for n, v in named)
    )


def page_records(pages: DataFrame, fetched_at: str, least_bytes: int = 1000) -> DataFrame:
    """One WARC record per row of ``pages``, without its payload.

    ``pages`` needs ``page_id``, ``url`` and ``html``; ``fetched_at`` is the WARC date of all
    records. Returns ``page_id``, ``record_type``, ``refers_to``, ``sha256`` of the payload and
    the exact ``warc_header`` and ``http_header``.
    """
    payload = utf8("html")
    described = saved(
        pages.select(
            F.col("page_id").cast("bigint"),
            F.col("url").cast("string"),
            F.unhex(F.sha2(payload, 256)).alias("sha256"),
            F.sha1(payload).alias("sha1"),
            F.length(payload).cast("bigint").alias("n_bytes"),
        ),
        "payload-digests",
    )
    # Only payloads that occur again need to know their response.
    responses = if_small(
        described.where(F.col("n_bytes") >= least_bytes)
        .groupBy("sha256")
        .agg(F.max(F.struct("page_id", "url")).alias("first"), F.count("*").alias("copies"))
        .where("copies > 1 and first.page_id is not null")
        .select("sha256", "first")
    )
    record_id = lambda page_id, url: _record_id(page_id, url, F.hex("sha256"))
    revisits = F.coalesce(~F.col("page_id").eqNullSafe(F.col("first.page_id")), F.lit(False))
    revisits = revisits & F.col("first").isNotNull()
    http_header = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
        F.col("n_bytes"),
        F.lit(LINE * 2),
    )
    block_bytes = F.length("http_header") + F.when(F.col("revisit"), 0).otherwise(F.col("n_bytes"))
    warc_header = F.concat(
        F.lit(f"WARC/1.1{LINE}"),
        _fields(
            ("WARC-Type", F.col("record_type")),
            ("WARC-Record-ID", record_id(F.col("page_id"), F.col("url"))),
            ("WARC-Date", F.lit(fetched_at)),
            ("WARC-Target-URI", F.col("url")),
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
            ("WARC-Profile", F.when(F.col("revisit"), REVISIT_PROFILE)),
            ("WARC-Refers-To", F.when(F.col("revisit"), record_id(F.col("first.page_id"), F.col("first.url")))),
            ("Content-Type", F.lit("application/http; msgtype=response")),
            ("Content-Length", block_bytes.cast("string")),
        ),
        F.lit(LINE),
    )
    return (
        described.join(responses, "sha256", "left")
        .withColumn("revisit", revisits)
        .withColumn("record_type", F.when(F.col("revisit"), "revisit").otherwise("response"))
        .withColumn("http_header", http_header)
        .select(
            "page_id",
            "record_type",
            F.when(F.col("revisit"), F.col("first.page_id")).alias("refers_to"),
            "sha256",
            warc_header.alias("warc_header"),
            "http_header",
        )
    )


def archive_pages(
    pages: DataFrame, path: str, fetched_at: str = "1970-01-01T00:00:00Z", least_bytes: int = 1000
) -> None:
    """Write one record per row of ``pages`` to a new archive at ``path``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. A null html is
    an empty payload; a null url leaves the record without a target. Of the records with the
    same payload of at least ``least_bytes`` bytes, the one with the largest ``page_id`` is the
    response and the others revisit it; shorter payloads are always responses. A repeated
    row repeats its record, response or revisit; if no such record has an id, all are
    responses. No pages give an archive without records.
    """
    page_records(pages, fetched_at, least_bytes).write.parquet(f"{path}/records")
    payload = utf8("html")
    hashed = pages.select(F.unhex(F.sha2(payload, 256)).alias("sha256"), payload.alias("payload"))
    records = pages.sparkSession.read.parquet(f"{path}/records")
    repeated = if_small(records.groupBy("sha256").count().where("count > 1").select("sha256"))
    # Payloads that occur once are written where they are read; only copies meet in a shuffle.
    once = hashed.join(repeated, "sha256", "left_anti")
    copies = hashed.join(repeated, "sha256", "left_semi")
    once.union(copies.dropDuplicates(["sha256"])).write.parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archive at ``path`` with its whole payload.

    Returns the columns of ``records`` and ``payload``, ``payload_bytes``, ``payload_digest``
    (hex SHA-1) and ``record``, the bytes of the original record; a revisit's record has
    headers only. Fails if a payload is missing or its bytes do not have their digest.
    """
    intact = F.col("sha256") == F.unhex(F.sha2("payload", 256))
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.hex("sha256")))
    lost = F.raise_error(F.concat(F.lit("missing payload "), F.hex("sha256")))
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "sha256",
        "payload",
        F.when(intact, F.length("payload")).otherwise(damaged).cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    block = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return (
        spark.read.parquet(f"{path}/records")
        .join(payloads, "sha256", "left")
        .withColumn("payload_bytes", F.coalesce("payload_bytes", lost.cast("bigint")))
        .withColumn(
            "record",
            F.concat(F.col("warc_header").cast("binary"), F.col("http_header").cast("binary"), block),
        )
    )


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write the records of ``read_archive`` as gzipped WARC 1.1 files to a new folder.

    Payloads must be UTF-8, as those of ``archive_pages`` are.
    """
    text = records.select(F.col("record").cast("string"))
    # A WARC record ends with two line breaks, which the text writer puts behind each row.
    text.write.option("lineSep", LINE * 2).option("compression", "gzip").text(path)
