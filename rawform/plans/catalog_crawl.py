"""The whole daily crawl of the shop: listing pages, then the products they link to.

A run requests each listing page, follows the links in their grids, lands the successful
product pages under its run date and reports every request. A run with a failed request
has failed as a whole, though its successful pages stay landed; repeating it lands no
page twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawform.operators.joins import broadcast_if_small
from rawform.plans.catalog import DEFAULT_LAYOUT, CatalogLayout, discover_product_links, listing_links, normalise_link
from rawform.plans.catalog_jobs import SnapshotStore, land_snapshots
from rawform.sources.crawl import crawl
from rawform.sources.responses import page_accepted
from rawform.sources.tables import append_run, read_run
from rawform.sources.versions import new_version_id

REPORT = (
    "run_date date, kind string, url string, answer_id bigint, status int, succeeded boolean, "
    "run_succeeded boolean"
)


class FailedRun(Exception):
    """A crawl in which at least one request failed."""


def _best_answer(answers: DataFrame, keep: list[str]) -> DataFrame:
    """Per run and url, the latest successful answer, else the latest one."""
    order = F.struct("succeeded", "fetched_at", "answer_id")
    best = F.max_by(F.struct("answer_id", "status", "succeeded", *keep), order)
    return answers.groupBy("run_date", "url").agg(best.alias("best")).select("run_date", "url", "best.*")


def crawl_requests(listings: DataFrame, pages: DataFrame, layout: CatalogLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Every request of each day's run with its answer: listing pages and their products.

    ``listings`` and ``pages`` are fetch tables; the UTC day of ``fetched_at`` is the run. A
    listing answer succeeds if it has the product grid, a page with status 200 and a body.
    Returns ``(run_date, kind, url, answer_id, status, succeeded)``; a request that nothing
    answered has failed and has no ``answer_id``.
    """
    run_date = F.to_date("fetched_at").alias("run_date")
    read = listing_links(listings, layout, ("listing_id", "fetched_at", "url", "status"))
    answers = read.select(
        run_date, "url", "fetched_at", F.col("listing_id").alias("answer_id"), "status", "hrefs",
        F.col("hrefs").isNotNull().alias("succeeded"),
    )
    listed = _best_answer(answers, ["hrefs"]).checkpoint()
    wanted = (
        listed.select("run_date", F.explode("hrefs").alias("href"))
        .select("run_date", normalise_link(F.col("href"), layout).alias("url"))
        .where("url is not null")
        .distinct()
    )
    accepted = F.coalesce(page_accepted(F.col("status"), F.col("html")), F.lit(False))
    fetched = pages.select(
        run_date, "url", "fetched_at", F.col("fetch_id").alias("answer_id"), "status",
        accepted.alias("succeeded"),
    )
    found = wanted.join(_best_answer(fetched, []), ["run_date", "url"], "left")
    columns = ["run_date", "kind", "url", "answer_id", "status", "succeeded"]
    return (
        listed.withColumn("kind", F.lit("listing")).select(columns)
        .unionByName(found.withColumn("kind", F.lit("product")).select(columns))
        .withColumn("succeeded", F.coalesce("succeeded", F.lit(False)))
    )


def catalog_crawl_job(spark: SparkSession, listings: DataFrame, pages: DataFrame, root: str,
                      layout: CatalogLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Land the successful product pages of each recorded run below ``root`` and report
    every request, with ``run_succeeded`` for its run as a whole."""
    run_id = new_version_id()
    requests = crawl_requests(listings, pages, layout).checkpoint()
    runs = requests.groupBy("run_date").agg(F.min("succeeded").alias("run_succeeded"))
    append_run(requests.join(F.broadcast(runs), "run_date"), f"{root}/crawl_requests", run_id)
    # A day's run is one row of ``runs``; answers are rows of two short columns.
    answers = requests.where("kind = 'product' and succeeded").select(
        F.col("answer_id").alias("fetch_id"), F.col("run_date").alias("load_date"))
    successful = pages.drop("load_date").join(broadcast_if_small(answers), "fetch_id")
    land_snapshots(spark, successful, SnapshotStore(f"{root}/snapshots", f"{root}/quarantine"), run_id)
    return read_run(spark, f"{root}/crawl_requests", run_id, REPORT + ", run_id string")


def crawl_shop(spark: SparkSession, transport, listing_urls: DataFrame, root: str, run_date: dt.date,
               num_partitions: int | None = None, layout: CatalogLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Today's run against the shop itself: request ``listing_urls`` and what they link to.

    Raises :class:`FailedRun` if a request failed, after landing what succeeded. Calling again
    for the same ``run_date`` asks only for what failed and lands only what is new.
    """
    def as_listings(answers: DataFrame) -> DataFrame:
        return answers.select(
            F.col("response_id").alias("listing_id"), F.lit(run_date).alias("load_date"),
            F.lit(run_date).cast("timestamp").alias("fetched_at"), "url", "status",
            F.col("body").alias("html"))

    def products(answers: DataFrame) -> DataFrame:
        listings = answers.join(broadcast_if_small(listing_urls), "url", "left_semi")
        return discover_product_links(as_listings(listings), layout)

    answers = crawl(spark, transport, listing_urls, f"{root}/answers", f"{run_date:%Y-%m-%d}", products,
                    num_partitions=num_partitions)
    fetched = as_listings(answers)
    first = broadcast_if_small(listing_urls.select("url").distinct())
    report = catalog_crawl_job(
        spark, fetched.join(first, "url", "left_semi"),
        fetched.join(first, "url", "left_anti").withColumnRenamed("listing_id", "fetch_id"), root, layout)
    failed = report.where("not succeeded").count()
    if failed:
        raise FailedRun(f"{failed} requests failed on {run_date}")
    return report
