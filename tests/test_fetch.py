"""Fetching through transports, with no network: an in-process fake and a replay."""

import datetime as dt
import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

from conftest import data_dir
from rawform.plans import okr_api, okr_jobs
from rawform.sources.http import ArchiveTransport, fetch_pages, with_retries
from rawform.sources.tables import RAW_TABLES, landed


class FakeTransport:
    """Answers from a dict kept in the task; URLs it does not know get 404."""

    def __init__(self, pages):
        self.pages = pages

    def open(self):
        pages = self.pages

        def get(url):
            return (200, pages[url]) if url in pages else (404, None)

        return get


class TaskTransport:
    """Answers every URL with the number of the task that asked."""

    def open(self):
        from pyspark import TaskContext

        task = str(TaskContext.get().partitionId())
        return lambda url: (200, task)


# The fake transports travel to the Python workers with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_fetch_pages_one_request_per_row(spark):
    urls = spark.createDataFrame([("https://a/1",), ("https://a/2",), ("https://a/1",)], "url string")
    got = fetch_pages(urls, FakeTransport({"https://a/1": "<p>one</p>"}), num_partitions=2).collect()
    assert sorted((r.url, r.status, r.body) for r in got) == [
        ("https://a/1", 200, "<p>one</p>"), ("https://a/1", 200, "<p>one</p>"), ("https://a/2", 404, None)]
    assert all(isinstance(r.fetched_at, dt.datetime) for r in got)


def test_a_host_gets_few_requests_at_once_on_any_cluster(spark):
    rows = [(f"https://{host}/{i}",) for host in ("a.example", "A.example", "b.example") for i in range(200)]
    urls = spark.createDataFrame([*rows, ("no url",), (None,)], "url string")
    got = fetch_pages(urls, TaskTransport(), num_partitions=64, most_per_host=3).collect()
    assert len(got) == len(rows) + 2
    for host in ("a.example", "b.example"):
        tasks = {r.body for r in got if r.url and host in r.url.lower()}
        assert 1 < len(tasks) <= 3


def test_archive_transport_answers_with_the_latest_landed_response(spark):
    landed_pages = spark.createDataFrame(
        [("https://a/1", 500, None, dt.datetime(2026, 1, 1), 1),
         ("https://a/1", 200, "new", dt.datetime(2026, 1, 2), 2)],
        "url string, status int, body string, fetched_at timestamp, fetch_id bigint")
    urls = spark.createDataFrame([("https://a/1",), ("https://a/9",)], "url string")
    got = {r.url: (r.status, r.body) for r in
           fetch_pages(urls, ArchiveTransport(landed_pages, ["fetched_at", "fetch_id"])).collect()}
    assert got == {"https://a/1": (200, "new"), "https://a/9": (None, None)}


def test_daily_pull_lands_teams_before_planning_details(spark, work_dir):
    folder = data_dir("sf0.01")
    api = landed(spark, folder, "api_responses")
    raw = {t: landed(spark, folder, t) for t in RAW_TABLES}
    # Replay the recorded pull: the latest recorded answer to each URL.
    last_day = api.where(F.to_date("requested_at") == F.lit("2026-10-31"))
    transport = ArchiveTransport(last_day, ["requested_at", "response_id"], "requested_at", missing=404)
    base = "https://okr.example.org/api"
    paths = tuple(r.url[len(base):] for r in last_day.select("url").distinct().collect()
                  if "/team/" not in r.url)
    ts = F.lit("2026-11-01 00:00:00").cast("timestamp_ntz")
    state = okr_jobs.okr_daily_pull(spark, transport, raw, work_dir, ts, base, paths)
    requested = spark.read.parquet(f"{work_dir}/api_responses").where(F.col("url").contains("/team/"))
    planned = okr_api.plan_team_detail_requests(raw["teams_raw"], last_day, base)
    assert sorted(r.url for r in requested.collect()) == sorted(r.url for r in planned.collect())
    teams = state.where(F.col("table_name") == "team_members_raw").count()
    assert teams >= raw["team_members_raw"].count()


def test_retries_until_a_final_answer():
    answers = iter([(503, None), (None, "reset"), (200, "ok")])
    waits = []
    get = with_retries(lambda url: next(answers), retries=5, delay=1.0, sleep=waits.append)
    assert get("https://a/1") == (200, "ok") and waits == [1.0, 2.0]
    gone = with_retries(lambda url: (404, None), retries=5, delay=1.0, sleep=waits.append)
    assert gone("https://a/2") == (404, None) and waits == [1.0, 2.0]


def test_fetch_by_key_and_gate(spark):
    from rawform.sources.http import fetch_by_key
    from rawform.sources.responses import RejectedResponses, gate_responses

    keys = spark.createDataFrame([(1,), (2,), (1,)], "team_id bigint")
    fetched = fetch_by_key(keys, "team_id", "https://a/team/%s",
                           FakeTransport({"https://a/team/1": "{}"}))
    ok, rejected = gate_responses(fetched)
    assert [r.team_id for r in ok.collect()] == [1]
    assert [(r.team_id, r.reason) for r in rejected.collect()] == [(2, "status")]
    try:
        gate_responses(fetched, on_error="fail")
        raise AssertionError("a rejected response must fail the gate")
    except RejectedResponses:
        pass


class CountingTransport:
    """Answers everything and notes each request in a shared folder."""

    def __init__(self, folder):
        self.folder = folder

    def open(self):
        import os
        import uuid

        folder = self.folder

        def get(url):
            open(os.path.join(folder, uuid.uuid4().hex), "w").write(f"{os.getpid()} {url}")
            return 200, url

        return get


def test_each_url_is_requested_once_however_often_responses_are_read(spark, work_dir):
    import os

    urls = spark.createDataFrame([(f"https://shop.example/{i}",) for i in range(40)], "url string")
    pages = fetch_pages(urls, CountingTransport(work_dir))
    assert pages.orderBy("url").count() == pages.distinct().count() == 40
    assert len(os.listdir(work_dir)) == 40


def test_a_malformed_url_is_a_failed_response(spark):
    from rawform.sources.http import HttpTransport

    urls = spark.createDataFrame([("http://local host/a b",), ("no scheme",)], "url string")
    rows = fetch_pages(urls, HttpTransport(retries=0)).collect()
    assert [r["status"] for r in rows] == [None, None]
