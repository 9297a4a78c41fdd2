"""Jobs that write: reruns are no-ops, and a failed refresh publishes nothing."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from rawform.plans import catalog, catalog_jobs
from rawform.sources.responses import accepted_pages
from rawform.sources.tables import landed

RUN_DATE = dt.date(2026, 11, 1)


def load_ts():
    return F.lit("2026-11-01 00:00:00").cast("timestamp_ntz")


def test_snapshot_job_appends_once(spark, work_dir):
    fetches = landed(spark, data_dir("sf0.01"), "page_fetches")
    first = catalog_jobs.catalog_snapshot_job(spark, fetches, work_dir)
    want = accepted_pages(fetches).select("fetch_id", "load_date", "url", "html")
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, want.collect()))
    assert catalog_jobs.catalog_snapshot_job(spark, fetches, work_dir).count() == 0
    quarantined = spark.read.parquet(f"{work_dir}/quarantine").count()
    assert quarantined + want.count() == fetches.count()


def test_extract_job_inserts_new_keys_once(spark, work_dir):
    folder = data_dir("sf0.01")
    fetches = landed(spark, folder, "page_fetches")
    ads = landed(spark, folder, "ad_records")
    base = [f"{folder}/ad_records.parquet"]
    inserted = catalog_jobs.catalog_extract_job(spark, fetches, base, work_dir, RUN_DATE).collect()
    keys = {(r.id_num, r.price) for r in inserted}
    parsed = {(r.id_num, r.price) for r in catalog.build_ads(fetches).collect()}
    present = {(r.id_num, r.price) for r in ads.collect()}
    assert keys == parsed - present
    max_id = ads.agg(F.max("id")).first()[0]
    assert all(r.id > max_id for r in inserted) and len({r.id for r in inserted}) == len(inserted)
    assert all(r.datetime == RUN_DATE for r in inserted)
    rerun = catalog_jobs.catalog_extract_job(spark, fetches, base, work_dir, RUN_DATE)
    assert rerun.count() == 0


def _raw_with(spark, goals):
    empty = {
        "users_raw": "datetime_load timestamp_ntz, user_id bigint, user_data string",
        "teams_raw": "datetime_load timestamp_ntz, team_id bigint, team_data string",
        "team_members_raw": "datetime_load timestamp_ntz, team_id bigint, team_member_data string",
    }
    raw = {name: spark.createDataFrame([], schema) for name, schema in empty.items()}
    raw["goals_raw"] = spark.createDataFrame(
        [(dt.datetime(2026, 1, 1), k, json.dumps(doc)) for k, doc in goals],
        "datetime_load timestamp_ntz, goal_id bigint, goal_data string")
    return raw
