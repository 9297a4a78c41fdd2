"""Catalog jobs that write: landing page snapshots, adding ads rows, the daily run.

Each job appends under a ``run_id`` partition and returns exactly the rows its run
appended, read back from storage (not recomputed, which after the write would see its
own output). Reruns are no-ops: a snapshot whose fetch_id is landed, or an ads key
already present, is skipped.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawform.operators.loads import first_per_key
from rawform.operators.sequence import stamp_ids
from rawform.plans.catalog import (
    DEFAULT_LAYOUT,
    ORDER_LANDED,
    CatalogLayout,
    discover_product_links,
    parse_ads,
)
from rawform.sources.http import fetch_pages
from rawform.sources.responses import accepted_pages, gate_page_fetches
from rawform.sources.tables import SCHEMAS, append_run, read_run
from rawform.sources.versions import new_version_id

SNAPSHOT_SCHEMA = "fetch_id bigint, url string, html string, load_date date, run_id string"
QUARANTINE_SCHEMA = ("fetch_id bigint, url string, status int, reason string, "
                     "load_date date, run_id string")
ADS_SCHEMA = SCHEMAS["ad_records"]
ADS_APPEND_SCHEMA = ADS_SCHEMA + ", load_date_seen date, fetched_at timestamp, fetch_id bigint, run_id string"
AD_REJECT_SCHEMA = "fetch_id bigint, url string, reason string, run_id string"


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise


@dataclass(frozen=True)
class SnapshotStore:
    """The page snapshot table (partitioned by load_date) and its quarantine."""

    snapshots: str
    quarantine: str

    def read(self, spark: SparkSession) -> DataFrame:
        return _read_or_empty(spark, self.snapshots, SNAPSHOT_SCHEMA).drop("run_id")


def land_snapshots(spark: SparkSession, fetches: DataFrame, store: SnapshotStore,
                   run_id: str) -> DataFrame:
    """Append the accepted pages of ``fetches`` not yet landed; quarantine the rest.
    Returns the rows this run appended: ``fetch_id, load_date, url, html``."""
    accepted = accepted_pages(fetches).select("fetch_id", "load_date", "url", "html")
    ids = accepted.select("load_date", "fetch_id")
    days = [day for day, in ids.select("load_date").distinct().collect()]
    landed = _read_or_empty(spark, store.snapshots, SNAPSHOT_SCHEMA).where(
        F.col("load_date").isin(days)).select("load_date", "fetch_id")
    # Only a rerun has ids that are landed: otherwise no page body takes part in a join.
    again = ids.join(landed, ["load_date", "fetch_id"], "left_semi").checkpoint()
    new = accepted
    if not again.isEmpty():
        new = accepted.join(again, ["load_date", "fetch_id"], "left_anti")
    append_run(new.select("fetch_id", "url", "html", "load_date"), store.snapshots, run_id,
               ["load_date"])
    rejected = gate_page_fetches(fetches)
    quarantined = _read_or_empty(spark, store.quarantine, QUARANTINE_SCHEMA).select("fetch_id")
    append_run(rejected.join(quarantined, "fetch_id", "left_anti")
               .select("fetch_id", "url", "status", "reason", "load_date"),
               store.quarantine, run_id, ["load_date"])
    appended = _read_or_empty(spark, store.snapshots, SNAPSHOT_SCHEMA)
    return appended.where(F.col("run_id") == run_id).select("fetch_id", "load_date", "url", "html")


def catalog_snapshot_job(spark: SparkSession, fetches: DataFrame, root: str,
                         run_id: str | None = None) -> DataFrame:
    """Land crawled pages below ``root``: accepted pages to ``snapshots``, the rest to
    ``quarantine``; returns the snapshots this run appended."""
    store = SnapshotStore(f"{root}/snapshots", f"{root}/quarantine")
    return land_snapshots(spark, fetches, store, run_id or new_version_id())


@dataclass(frozen=True)
class AdsTable:
    """The distinct-observation table: read-only landed parts (``base``, such as the
    ads rows of earlier systems) plus the folder this library appends to."""

    base: tuple[str, ...]
    appended: str
    rejects: str

    def appended_rows(self, spark: SparkSession) -> DataFrame:
        return _read_or_empty(spark, self.appended, ADS_APPEND_SCHEMA)

    def read(self, spark: SparkSession) -> DataFrame:
        parts = [spark.read.schema(ADS_SCHEMA).parquet(p) for p in self.base]
        parts.append(inserted_ads(spark, self).select(*[c.split()[0] for c in ADS_SCHEMA.split(", ")]))
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def largest_id(self, spark: SparkSession) -> int:
        """The largest id given so far, 0 for none."""
        ids = self.appended_rows(spark).select("id")
        for path in self.base:
            ids = ids.unionByName(spark.read.schema(ADS_SCHEMA).parquet(path).select("id"))
        return int(ids.agg(F.max("id")).first()[0] or 0)


ADS_OUT = ["id", "datetime", "url", "id_num", "price", "date", "screen", "color"]


def add_ads(spark: SparkSession, pages: DataFrame, ads: AdsTable, run_date: _dt.date,
            run_id: str, layout: CatalogLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Parse ``pages`` and append, for every (id_num, price) key not yet in the ads
    table, its first observation in landing order. Unparsable pages go to the
    rejects table. Returns the inserted rows.

    A key already appended by this library from a *later* observation (pages can land
    out of order) gets a new row from the earlier one, which replaces it in
    :meth:`AdsTable.read`.
    """
    parsed = parse_ads(pages, layout).checkpoint()  # one parse for rejects and observations
    rejected = parsed.where(F.col("reason").isNotNull()).select("fetch_id", "url", "reason")
    known_rejects = _read_or_empty(spark, ads.rejects, AD_REJECT_SCHEMA).select("fetch_id")
    append_run(rejected.join(known_rejects, "fetch_id", "left_anti"), ads.rejects, run_id)

    obs = parsed.where(F.col("reason").isNull()).drop("reason")
    keys = ["id_num", "price"]
    firsts = first_per_key(obs, keys, ORDER_LANDED,
                           ["load_date", "fetched_at", "fetch_id", "url", "date", "screen", "color"])
    base_keys = None
    for path in ads.base:
        part = spark.read.schema(ADS_SCHEMA).parquet(path).select(*keys)
        base_keys = part if base_keys is None else base_keys.unionByName(part)
    if base_keys is not None:
        firsts = firsts.join(base_keys.distinct(), keys, "left_anti")
    earlier = ads.appended_rows(spark).groupBy(*keys).agg(
        F.min(F.struct(F.col("load_date_seen"), F.col("fetched_at"), F.col("fetch_id"))).alias("_seen"))
    candidates = firsts.join(earlier, keys, "left").where(
        F.col("_seen").isNull()
        | (F.struct("load_date", "fetched_at", "fetch_id") < F.col("_seen"))
    ).drop("_seen")
    stamped = stamp_ids(candidates, ORDER_LANDED, start_id=ads.largest_id(spark), name="id")
    rows = stamped.select(
        "id", F.lit(run_date).cast("date").alias("datetime"), "url", "id_num", "price", "date",
        "screen", "color", F.col("load_date").alias("load_date_seen"), "fetched_at", "fetch_id",
    )
    append_run(rows, ads.appended, run_id)
    out = ads.appended_rows(spark).where(F.col("run_id") == run_id)
    return out.select(*ADS_OUT)


def inserted_ads(spark: SparkSession, ads: AdsTable) -> DataFrame:
    """All rows this library inserted, one per key: the earliest observation's row."""
    rows = ads.appended_rows(spark)
    win = F.min_by(F.struct(*ADS_OUT), F.struct("load_date_seen", "fetched_at", "fetch_id"))
    return rows.groupBy("id_num", "price").agg(win.alias("_w")).select(
        *[F.col("_w")[c].alias(c) for c in ADS_OUT])


def catalog_extract_job(spark: SparkSession, fetches: DataFrame, ad_records_paths: list[str],
                        root: str, run_date: _dt.date, run_id: str | None = None,
                        layout: CatalogLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Parse every landed page (status 200 with a body) and insert each new
    (product code, whole-dollar price) into the ads table; the first observation in
    landing order wins. Returns the inserted rows."""
    ads = AdsTable(tuple(ad_records_paths), f"{root}/ads", f"{root}/ads_rejects")
    pages = accepted_pages(fetches)
    return add_ads(spark, pages, ads, run_date, run_id or new_version_id(), layout)


def catalog_daily_run(spark: SparkSession, listings: DataFrame, transport,
                      ad_records_paths: list[str], root: str, run_date: _dt.date,
                      num_partitions: int | None = None,
                      layout: CatalogLayout = DEFAULT_LAYOUT) -> DataFrame:
    """The whole daily run: grid links from the listing pages, one request per link,
    the responses landed as page fetches, accepted pages appended to the snapshots and
    parsed into new ads rows. Returns the ads rows inserted."""
    run_id = new_version_id()
    links = discover_product_links(listings, layout)
    fetched = fetch_pages(links, transport, num_partitions)
    responses_path = f"{root}/page_fetches"
    # Land the responses first: branching on them must not re-send requests.
    responses_schema = SCHEMAS["page_fetches"] + ", run_id string"
    landed_before = _read_or_empty(spark, responses_path, responses_schema)
    max_fetch = landed_before.agg(F.max("fetch_id")).first()[0] or 0
    stamped = stamp_ids(fetched, ["url"], start_id=int(max_fetch), name="fetch_id")
    responses = stamped.select(
        "fetch_id", F.lit(run_date).cast("date").alias("load_date"), "fetched_at", "url",
        "status", F.col("body").alias("html"))
    append_run(responses, responses_path, run_id)
    today = read_run(spark, responses_path, run_id, responses_schema)
    store = SnapshotStore(f"{root}/snapshots", f"{root}/quarantine")
    land_snapshots(spark, today, store, run_id)
    ads = AdsTable(tuple(ad_records_paths), f"{root}/ads", f"{root}/ads_rejects")
    return add_ads(spark, today, ads, run_date, run_id, layout)
