"""Offers, listing periods, price alerts and goal versions against brute-force versions."""

import collections
import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from rawform.plans import catalog, okr_api
from rawform.plans.goal_history import goal_history
from rawform.sources.tables import landed


def product_codes(hrefs):
    found = (re.search("/shop/product/([^/?#]+)", href) for href in hrefs)
    return {m.group(1).lower() for m in found if m}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def shop(spark, request):
    folder = data_dir(request.param)
    tables = {t: landed(spark, folder, t) for t in ("listing_fetches", "page_fetches", "ad_records")}
    links = catalog.listing_links(
        tables["listing_fetches"], keep=("url", "fetched_at", "listing_id")).collect()
    ads = catalog.build_ads(tables["page_fetches"]).collect()
    return tables, links, sorted(ads, key=lambda r: (r.fetched_at, r.fetch_id))


def test_goal_history_over_made_up_pulls(spark):
    """Documents made up for the test: a value returns, a day repeats, a key is text."""
    def pull(response, day, hour, *goals):
        body = {"data": {"goal": [{"user_email": "a@example.com", "people_goals": list(goals)}]}}
        return (response, dt.datetime(2026, 10, day, hour),
                "https://okr.example.org/api/goal?goal_status=1&page=1", 200, json.dumps(body))

    def goal(key, name, status=1, owner=None):
        return {"goal_id": key, "goal_name": name, "goal_status": status, "goal_owner": owner}

    api = spark.createDataFrame(
        [
            pull(1, 29, 1, goal(1, "a"), goal("2", "x")),
            pull(2, 29, 9, goal(1, "b")),  # the day's last record counts
            pull(3, 30, 1, goal(1, "b", "1"), goal(" 2 ", "x", owner=5)),
            pull(3, 30, 1, goal(1, "b", "1"), goal(" 2 ", "x", owner=5)),  # a replay
            pull(4, 31, 1, goal(1, "a"), goal("n/a", "no key")),
        ],
        "response_id bigint, requested_at timestamp, url string, status int, body string",
    )
    goals_raw = spark.createDataFrame(
        [(dt.datetime(2026, 1, 1), 1, json.dumps(goal(1, "a"))),
         (dt.datetime(2026, 1, 1), 3, json.dumps(goal(3, None, None)))],
        "datetime_load timestamp_ntz, goal_id bigint, goal_data string",
    )
    day = lambda d: dt.date(2026, 10, d)
    got = sorted(map(tuple, goal_history(goals_raw, api).collect()), key=lambda r: r[:2])
    assert got == [
        (1, 1, None, day(29), "a", None, None, 1),
        (1, 2, day(29), day(31), "b", None, None, 1),
        (1, 3, day(31), None, "a", None, None, 1),
        (2, 1, day(29), day(30), "x", None, None, 1),
        (2, 2, day(30), None, "x", 5, None, 1),
        (3, 1, None, None, None, None, None, None),
    ]


def test_goal_history_ends_with_the_latest_versions(spark):
    folder = data_dir("sf0.01")
    api, goals_raw = landed(spark, folder, "api_responses"), landed(spark, folder, "goals_raw")
    history = goal_history(goals_raw, api)
    last = {r.goal_id: r.goal_name for r in history.where(F.col("valid_to").isNull()).collect()
            if r.valid_from is not None or r.version == 1}
    for r in okr_api.latest_goal_versions(api).collect():
        assert last[r.goal_id] == json.loads(r.goal_data).get("goal_name")
    assert set(last) >= {r.goal_id for r in goals_raw.select("goal_id").collect()}
