"""Streaming versions of the landing jobs.

Sources are folders of landed Parquet files read with the file stream source; each
micro-batch runs the batch job's logic through ``foreachBatch``. Exactly-once results
come from two rules: the stream's checkpoint records which files each micro-batch
read, and every micro-batch write is idempotent, so a micro-batch replayed after a
failure changes nothing:

* snapshot and ads appends skip fetch_ids and keys already landed;
* updated counters and winning records come from the stream's own state and are written to
  a folder named by the micro-batch id, replacing whatever an earlier attempt of the same
  micro-batch wrote.

Streams run with ``trigger(availableNow=True)``: they process what has landed, then
stop, which suits the daily landing cadence; the same code runs continuously with a
processing-time trigger.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rawform.plans.catalog import DEFAULT_LAYOUT, CatalogLayout
from rawform.plans.catalog_jobs import AdsTable, SnapshotStore, add_ads, inserted_ads, land_snapshots
from rawform.plans.okr_api import RECORD_ORDER, batch_records, okr_ingest_state
from rawform.sources.responses import accepted_pages
from rawform.sources.tables import SCHEMAS


def landed_stream(spark: SparkSession, folder: str, schema: str, pattern: str = "*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the Parquet files landing in ``folder`` whose names match ``pattern``,
    oldest first. ``folder`` may be a pattern itself."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_until_drained(stream: DataFrame, process: Callable[[DataFrame, int], None],
                      checkpoint: str, output_mode: str = "append") -> None:
    """Run ``process`` on every micro-batch of what has landed, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _batch_run_id(batch_id: int) -> str:
    return f"b{batch_id:012d}"


def stream_page_snapshots(spark: SparkSession, folder: str, root: str, pattern: str = "*.parquet",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Land accepted pages of every newly landed fetch file into the snapshot table
    below ``root`` (the rest to quarantine). Returns the whole snapshot table."""
    store = SnapshotStore(f"{root}/snapshots", f"{root}/quarantine")

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        land_snapshots(batch.sparkSession, batch, store, _batch_run_id(batch_id))
        batch.unpersist()

    stream = landed_stream(spark, folder, SCHEMAS["page_fetches"], pattern, max_files_per_trigger)
    run_until_drained(stream, process, f"{root}/checkpoints/snapshots")
    return store.read(spark).select("fetch_id", "load_date", "url", "html")


def stream_ads_inserts(spark: SparkSession, folder: str, ad_records_paths: list[str], root: str,
                       run_date: _dt.date, pattern: str = "*.parquet",
                       max_files_per_trigger: int | None = None,
                       layout: CatalogLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Parse the accepted pages of every newly landed fetch file and insert new
    (id_num, price) keys into the ads table below ``root``. An earlier observation
    landing in a later micro-batch takes over its key. Returns the inserted rows, one
    per key."""
    ads = AdsTable(tuple(ad_records_paths), f"{root}/ads", f"{root}/ads_rejects")

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        add_ads(batch.sparkSession, accepted_pages(batch), ads, run_date,
                _batch_run_id(batch_id), layout)
        batch.unpersist()

    stream = landed_stream(spark, folder, SCHEMAS["page_fetches"], pattern, max_files_per_trigger)
    run_until_drained(stream, process, f"{root}/checkpoints/ads")
    return inserted_ads(spark, ads)


UPDATES_SCHEMA = ("load_date date, status int, url string, fetches bigint, null_html bigint, "
                  "batch_id bigint")


def stream_fetch_status_counts(spark: SparkSession, folder: str, root: str,
                               pattern: str = "*.parquet",
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Crawl health per landing day and status, kept as a running aggregate.

    The stream keeps one counter per (load_date, status, url) in its checkpointed
    state store; each micro-batch writes the counters it changed into a folder named
    by its id. The result takes each counter's latest value and sums per (load_date,
    status), so distinct URLs are exact. No watermark: a late row still counts under
    its own landing day.
    """
    stream = landed_stream(spark, folder, SCHEMAS["page_fetches"], pattern, max_files_per_trigger)
    counters = stream.groupBy("load_date", "status", "url").agg(
        F.count("*").alias("fetches"), F.count_if(F.col("html").isNull()).alias("null_html")
    )
    updates = f"{root}/updates"

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates}/batch_id={batch_id}")

    run_until_drained(counters, process, f"{root}/checkpoints/status_counts", "update")
    return fetch_status_counts_result(spark, updates)


def fetch_status_counts_result(spark: SparkSession, updates: str) -> DataFrame:
    rows = spark.read.schema(UPDATES_SCHEMA).parquet(updates)
    latest = rows.groupBy("load_date", "status", "url").agg(
        F.max_by(F.struct("fetches", "null_html"), "batch_id").alias("_c"))
    return latest.groupBy("load_date", "status").agg(
        F.sum("_c.fetches").alias("fetches"),
        F.count("*").alias("distinct_urls"),
        F.sum("_c.null_html").alias("null_html"),
    )


WINNER_SCHEMA = ("table_name string, key bigint, requested_at timestamp, response_id bigint, "
                 "p1 int, p2 int, record string")


def key_winners(records: DataFrame) -> DataFrame:
    """Per table and valid key, the record last in request order (:data:`WINNER_SCHEMA`)."""
    row = F.struct(*RECORD_ORDER, "record")
    return (
        records.where(F.col("key").isNotNull())
        .groupBy("table_name", "key")
        .agg(F.max_by(row, F.struct(*RECORD_ORDER)).alias("winner"))
        .select("table_name", "key", "winner.*")
    )


def stream_okr_ingest(spark: SparkSession, folder: str, raw: dict[str, DataFrame], root: str,
                      load_ts: Column, pattern: str = "*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge every newly landed API response file into the four raw tables, starting
    from ``raw``. Returns the final state as ``(table_name, key, datetime_load,
    payload)``.

    The stream's state store keeps the winning record of each key that the API has sent.
    A micro-batch writes only the keys it touched, so its cost follows what it brings and
    not what is stored; an older record that arrives late finds the newer one in the state.
    """
    changes = f"{root}/changes"

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")

    stream = landed_stream(spark, folder, SCHEMAS["api_responses"], pattern, max_files_per_trigger)
    run_until_drained(key_winners(batch_records(stream)), process, f"{root}/checkpoints/okr_ingest",
                      "update")
    return okr_ingest_state(raw, spark.read.schema(WINNER_SCHEMA).parquet(changes), load_ts)
