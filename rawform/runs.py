"""Each job run over one folder of landed tables.

Every function here takes a ``SparkSession`` and a folder holding the landed tables
as ``{name}.parquet`` (page_fetches, listing_fetches, ad_records, api_responses and
the four keyed raw tables) and returns the job's result as a DataFrame. Jobs that
write (landing, publishing, streaming) put their tables in a fresh folder below the
cluster's checkpoint folder (``spark.checkpoint.dir``).

The landed tables describe the daily run of 2026-11-01: that is the run date of new
ads rows, the load time of newly landed keys, and the "as of" time for overdue
metrics.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawform import session
from rawform.plans import catalog, catalog_crawl, catalog_jobs, okr_api, okr_jobs, okr_tables, offers
from rawform.plans import okr_quarantine
from rawform.plans.goal_history import goal_history as build_goal_history
from rawform.sources import responses
from rawform.sources.http import ArchiveTransport, fetch_pages
from rawform.sources.tables import RAW_TABLES, landed
from rawform.operators.sequence import stamp_ids
from rawform.streaming import incremental

RUN_DATE = _dt.date(2026, 11, 1)
LOAD_TS = "2026-11-01 00:00:00"


def _load_ts():
    return F.lit(LOAD_TS).cast("timestamp_ntz")


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    session.prepare(spark)
    return landed(spark, folder, name)


def _raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {t: _read(spark, folder, t) for t in RAW_TABLES}


def _files(folder: str, name: str) -> str:
    """Path of a landed table for a stream, be it one file or a folder of files.

    A stream takes a plain path for a folder, so the path is written as a pattern.
    """
    return f"{folder}/{{{name}}}.parquet"


def _pages(spark, folder):
    return _read(spark, folder, "page_fetches")


def _api(spark, folder):
    return _read(spark, folder, "api_responses")


# ---------------------------------------------------------------- catalog


def gate_page_fetches(spark: SparkSession, folder: str) -> DataFrame:
    return responses.gate_page_fetches(_pages(spark, folder))


def late_landed_fetches(spark, folder):
    return catalog.late_landed_fetches(_pages(spark, folder))


def fetch_status_summary(spark, folder):
    return catalog.fetch_status_summary(_pages(spark, folder))


def duplicate_page_fetches(spark, folder):
    return catalog.duplicate_page_fetches(_pages(spark, folder))


def price_changes(spark, folder):
    return catalog.price_changes(_pages(spark, folder))


def crawl_coverage(spark, folder):
    return catalog.crawl_coverage(_read(spark, folder, "listing_fetches"), _pages(spark, folder))


def changed_page_snapshots(spark, folder):
    return catalog.changed_page_snapshots(_pages(spark, folder))


def classify_color(spark, folder):
    return catalog.classify_color(_pages(spark, folder))


def extract_product_id(spark, folder):
    return catalog.extract_product_id(_pages(spark, folder))


def select_html_elements(spark, folder):
    return catalog.select_html_elements(_pages(spark, folder))


def extract_price(spark, folder):
    return catalog.extract_price(_pages(spark, folder))


def extract_release_text(spark, folder):
    return catalog.extract_release_text(_pages(spark, folder))


def extract_screen_text(spark, folder):
    return catalog.extract_screen_text(_pages(spark, folder))


def extract_specs(spark, folder):
    return catalog.extract_specs(_pages(spark, folder))


def spec_value_inventory(spark, folder):
    return catalog.spec_value_inventory(_pages(spark, folder))


def build_ads(spark, folder):
    return catalog.build_ads(_pages(spark, folder))


def ads_rejects(spark, folder):
    return catalog.ads_rejects(_pages(spark, folder))


def ads_load_report(spark, folder):
    return catalog.ads_load_report(_pages(spark, folder), _read(spark, folder, "ad_records"))


def latest_price_per_url(spark, folder):
    return catalog.latest_price_per_url(_pages(spark, folder))


def product_price_history(spark, folder):
    return catalog.product_price_history(_pages(spark, folder))


def approx_distinct_urls_per_day(spark, folder):
    return catalog.approx_distinct_urls_per_day(_pages(spark, folder))


def approx_price_percentiles(spark, folder):
    return catalog.approx_price_percentiles(_pages(spark, folder))


def stamp_snapshot_ids(spark, folder):
    """Snapshot ids for the accepted pages, increasing in landing order from 0."""
    accepted = responses.accepted_pages(_pages(spark, folder)).select(
        "fetch_id", "load_date", "fetched_at")
    stamped = stamp_ids(accepted, catalog.ORDER_LANDED, start_id=0, name="snapshot_id")
    return stamped.select("fetch_id", "load_date", "snapshot_id")


def discover_product_links(spark, folder):
    return catalog.discover_product_links(_read(spark, folder, "listing_fetches"))


def new_product_urls(spark, folder):
    return catalog.new_product_urls(_read(spark, folder, "listing_fetches"), _pages(spark, folder))


def listing_link_counts(spark, folder):
    return catalog.listing_link_counts(_read(spark, folder, "listing_fetches"))


def daily_offers(spark, folder):
    return offers.daily_offers(_read(spark, folder, "listing_fetches"), _pages(spark, folder))


def product_listing_periods(spark, folder):
    return offers.product_listing_periods(_read(spark, folder, "listing_fetches"))


def record_low_prices(spark, folder):
    return offers.record_low_prices(_pages(spark, folder), _read(spark, folder, "ad_records"))


def _page_archive(spark, folder) -> ArchiveTransport:
    """The crawl's landed responses, replayed as a transport."""
    pages = _pages(spark, folder).withColumnRenamed("html", "body")
    return ArchiveTransport(pages, ["fetched_at", "fetch_id"], "fetched_at")


def fetch_product_pages(spark, folder):
    """One request per discovered product link, answered from the landed crawl."""
    links = catalog.discover_product_links(_read(spark, folder, "listing_fetches"))
    return fetch_pages(links, _page_archive(spark, folder)).select("url", "status", "body")


def catalog_crawl_job(spark, folder):
    """Every recorded daily crawl: listing pages, the products they link to, what failed."""
    listings = _read(spark, folder, "listing_fetches")
    root = session.new_work_dir(spark, "catalog-crawl")
    return catalog_crawl.catalog_crawl_job(spark, listings, _pages(spark, folder), root)


def catalog_snapshot_job(spark, folder):
    root = session.new_work_dir(spark, "catalog-snapshots")
    return catalog_jobs.catalog_snapshot_job(spark, _pages(spark, folder), root)


def catalog_extract_job(spark, folder):
    root = session.new_work_dir(spark, "catalog-ads")
    return catalog_jobs.catalog_extract_job(
        spark, _pages(spark, folder), [f"{folder}/ad_records.parquet"], root, RUN_DATE)


def catalog_daily_run(spark, folder):
    root = session.new_work_dir(spark, "catalog-daily")
    return catalog_jobs.catalog_daily_run(
        spark, _read(spark, folder, "listing_fetches"), _page_archive(spark, folder),
        [f"{folder}/ad_records.parquet"], root, RUN_DATE)


def stream_page_snapshots(spark, folder):
    session.prepare(spark)
    root = session.new_work_dir(spark, "stream-snapshots")
    return incremental.stream_page_snapshots(spark, _files(folder, "page_fetches"), root, "*")


def stream_ads_inserts(spark, folder):
    session.prepare(spark)
    root = session.new_work_dir(spark, "stream-ads")
    return incremental.stream_ads_inserts(
        spark, _files(folder, "page_fetches"), [f"{folder}/ad_records.parquet"], root, RUN_DATE, "*")


def stream_fetch_status_counts(spark, folder):
    session.prepare(spark)
    root = session.new_work_dir(spark, "stream-status")
    return incremental.stream_fetch_status_counts(spark, _files(folder, "page_fetches"), root, "*")


# ---------------------------------------------------------------- OKR API


def gate_api_responses(spark, folder):
    return okr_api.gate_api_responses(_api(spark, folder))


def unwrap_user_records(spark, folder):
    return okr_api.unwrap_user_records(_api(spark, folder))


def unwrap_team_records(spark, folder):
    return okr_api.unwrap_team_records(_api(spark, folder))


def unwrap_team_details(spark, folder):
    return okr_api.unwrap_team_details(_api(spark, folder))


def unwrap_goal_records(spark, folder):
    return okr_api.unwrap_goal_records(_api(spark, folder))


def keyed_record_rejects(spark, folder):
    return okr_api.keyed_record_rejects(_api(spark, folder))


def goals_per_person(spark, folder):
    return okr_api.goals_per_person(_api(spark, folder))


def latest_goal_versions(spark, folder):
    return okr_api.latest_goal_versions(_api(spark, folder))


def _upsert(spark, folder, table):
    records = okr_api.batch_records(_api(spark, folder))
    return okr_api.upsert_raw(_read(spark, folder, table), records, table, _load_ts())


def upsert_users_raw(spark, folder):
    return _upsert(spark, folder, "users_raw")


def upsert_teams_raw(spark, folder):
    return _upsert(spark, folder, "teams_raw")


def upsert_team_members_raw(spark, folder):
    return _upsert(spark, folder, "team_members_raw")


def upsert_goals_raw(spark, folder):
    return _upsert(spark, folder, "goals_raw")


def ingest_load_report(spark, folder):
    return okr_api.ingest_load_report(_raw(spark, folder),
                                      okr_api.batch_records(_api(spark, folder)))


def keys_missing_from_batch(spark, folder):
    return okr_api.keys_missing_from_batch(_raw(spark, folder),
                                           okr_api.batch_records(_api(spark, folder)))


def goal_change_set(spark, folder):
    return okr_api.goal_change_set(_read(spark, folder, "goals_raw"), _api(spark, folder))


def goal_status_transitions(spark, folder):
    return okr_api.goal_status_transitions(_read(spark, folder, "goals_raw"), _api(spark, folder))


def skipped_team_details(spark, folder):
    return okr_api.skipped_team_details(_api(spark, folder),
                                        _read(spark, folder, "team_members_raw"))


def plan_team_detail_requests(spark, folder):
    return okr_api.plan_team_detail_requests(_read(spark, folder, "teams_raw"), _api(spark, folder))


def fetch_team_details(spark, folder):
    """Detail requests for every landed or listed team, answered from the landed pull."""
    api = _api(spark, folder)
    archive = ArchiveTransport(api, ["requested_at", "response_id"], "requested_at", missing=404)
    return okr_jobs.fetch_team_details(_read(spark, folder, "teams_raw"), api, archive)


def okr_ingest_job(spark, folder):
    root = session.new_work_dir(spark, "okr-raw")
    return okr_jobs.okr_ingest_job(spark, _api(spark, folder), _raw(spark, folder), root,
                                   _load_ts())


def stream_okr_ingest(spark, folder):
    session.prepare(spark)
    root = session.new_work_dir(spark, "stream-okr")
    return incremental.stream_okr_ingest(spark, _files(folder, "api_responses"),
                                         _raw(spark, folder), root, _load_ts(), "*")


def raw_table_row_counts(spark, folder):
    return okr_tables.raw_table_row_counts(_raw(spark, folder))


# ---------------------------------------------------------------- OKR typed tables


def build_users(spark, folder):
    return okr_tables.build_users(_read(spark, folder, "users_raw"))


def build_teams(spark, folder):
    return okr_tables.build_teams(_read(spark, folder, "teams_raw"))


def build_team_members(spark, folder):
    return okr_tables.build_team_members(_read(spark, folder, "team_members_raw"))


def build_goals(spark, folder):
    return okr_tables.build_goals(_read(spark, folder, "goals_raw"))


def build_metrics(spark, folder):
    return okr_tables.build_metrics(_read(spark, folder, "goals_raw"))


def primary_key_violations(spark, folder):
    return okr_tables.primary_key_report(okr_tables.typed_tables(_raw(spark, folder)))


def foreign_key_violations(spark, folder):
    raw = _raw(spark, folder)
    return okr_tables.foreign_key_report({**okr_tables.typed_tables(raw), **raw})


def cast_failure_report(spark, folder):
    return okr_tables.cast_failure_report(_raw(spark, folder))


def payload_shape_report(spark, folder):
    return okr_tables.payload_shape_report(_raw(spark, folder))


def okr_refresh_job(spark, folder):
    root = session.new_work_dir(spark, "okr-typed")
    return okr_jobs.okr_refresh_job(spark, _raw(spark, folder), root)


def okr_refresh_quarantine(spark, folder):
    root = session.new_work_dir(spark, "okr-sound")
    return okr_quarantine.okr_refresh_quarantine(spark, _raw(spark, folder), root)


def okr_ingest_then_refresh(spark, folder):
    root = session.new_work_dir(spark, "okr-daily")
    return okr_jobs.okr_ingest_then_refresh(spark, _api(spark, folder),
                                            _read(spark, folder, "goals_raw"), root, _load_ts())


def goals_enriched(spark, folder):
    return okr_tables.goals_enriched(_raw(spark, folder))


def goal_metrics_summary(spark, folder):
    return okr_tables.goal_metrics_summary(_read(spark, folder, "goals_raw"))


def goals_per_owner(spark, folder):
    return okr_tables.goals_per_owner(_read(spark, folder, "goals_raw"),
                                      _read(spark, folder, "users_raw"))


def user_team_memberships(spark, folder):
    return okr_tables.user_team_memberships(_read(spark, folder, "team_members_raw"),
                                            _read(spark, folder, "users_raw"))


def team_member_counts(spark, folder):
    return okr_tables.team_member_counts(_read(spark, folder, "team_members_raw"))


def overdue_metrics(spark, folder):
    as_of = F.lit(LOAD_TS).cast("timestamp")
    return okr_tables.overdue_metrics(_read(spark, folder, "goals_raw"), as_of)


def member_email_mismatches(spark, folder):
    return okr_tables.member_email_mismatches(_read(spark, folder, "team_members_raw"),
                                              _read(spark, folder, "users_raw"))


def team_ancestry(spark, folder):
    return okr_tables.team_ancestry(_read(spark, folder, "teams_raw"))


def broken_team_parents(spark, folder):
    return okr_tables.broken_team_parents(_read(spark, folder, "teams_raw"))


def team_goal_rollup(spark, folder):
    return okr_tables.team_goal_rollup(_read(spark, folder, "teams_raw"),
                                       _read(spark, folder, "goals_raw"))


def goal_progress_by_team(spark, folder):
    return okr_api.goal_progress_by_team(_api(spark, folder))


def goal_history(spark, folder):
    return build_goal_history(_read(spark, folder, "goals_raw"), _api(spark, folder))


def okr_daily_pull(spark, folder):
    """Every recorded daily pull, landed day by day into the raw tables."""
    raw = _raw(spark, folder)
    return okr_jobs.land_pulls(spark, _api(spark, folder), raw, session.new_work_dir(spark, "pull"))
