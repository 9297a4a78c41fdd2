"""Crawls against an in-process API and shop, both made up for the tests."""

import json
import os
import sys
import uuid
from collections import Counter
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql import functions as F

from rawform.plans import okr_jobs
from rawform.sources.crawl import crawl
from rawform.sources.tables import RAW_TABLES, SCHEMAS

BASE = "https://okr.example.org/api"


class Server:
    """Answers from a dict of bodies and notes each request in a folder; a url in ``down`` fails."""

    def __init__(self, bodies, folder, down=(), behind=(404, None)):
        self.bodies, self.folder, self.down, self.behind = bodies, str(folder), set(down), behind

    def open(self):
        def get(url):
            Path(self.folder, uuid.uuid4().hex).write_text(url)
            if url in self.down:
                return 503, None
            return (200, self.bodies[url]) if url in self.bodies else self.behind

        return get

    def requests(self):
        """What was asked since the last call."""
        files = [Path(self.folder, name) for name in os.listdir(self.folder)]
        asked = Counter(f.read_text() for f in files)
        for file in files:
            file.unlink()
        return asked


# The server travels to the Python workers with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def api(pages=3, per_page=2):
    """Three pages a list; every team has a detail document."""
    bodies = {}
    for page in range(1, pages + 1):
        ids = range(page * 10, page * 10 + per_page)
        end = "" if page == 1 else f"&page={page}"
        bodies[f"{BASE}/user?include=org_members{end}"] = json.dumps(
            {"data": {"user": [{"user_id": i} for i in ids]}})
        bodies[f"{BASE}/team?include=org_teams{end}"] = json.dumps(
            {"data": {"team": [{"team_id": i} for i in ids]}})
        for status in (1, 2):
            goals = [{"goal_id": 100 * status + i} for i in ids]
            bodies[f"{BASE}/goal?goal_status={status}{end}"] = json.dumps(
                {"data": {"goal": [{"user_id": page, "people_goals": goals}]}})
        for i in ids:
            bodies[f"{BASE}/team/{i}"] = json.dumps({"data": {"team": {"team_id": i}}})
    return bodies


def pull(spark, server, root, run_id="day-1"):
    raw = {t: spark.createDataFrame([], SCHEMAS[t]) for t in RAW_TABLES}
    ts = F.lit("2026-11-01 00:00:00").cast("timestamp_ntz")
    state = okr_jobs.okr_daily_pull(spark, server, raw, str(root), ts, run_id=run_id)
    return Counter(r.table_name for r in state.collect())


def test_every_page_of_each_list_lands(spark, tmp_path):
    (tmp_path / "asked").mkdir()
    server = Server(api(), tmp_path / "asked")
    assert pull(spark, server, tmp_path / "raw") == {
        "users_raw": 6, "teams_raw": 6, "team_members_raw": 6, "goals_raw": 12}
    assert set(server.requests().values()) == {1}


def test_an_api_without_pages_is_asked_for_one_more_and_ends(spark, tmp_path):
    (tmp_path / "asked").mkdir()
    bodies = api(pages=1)
    bodies |= {f"{url}&page=2": body for url, body in bodies.items() if "?" in url}
    server = Server(bodies, tmp_path / "asked")
    assert pull(spark, server, tmp_path / "raw")["users_raw"] == 2
    assert sum(server.requests().values()) == 4 + 4 + 2


def test_a_stopped_pull_asks_only_for_what_is_missing(spark, tmp_path):
    (tmp_path / "asked").mkdir()
    down = f"{BASE}/user?include=org_members&page=2"
    server = Server(api(), tmp_path / "asked", down=[down])
    first = pull(spark, server, tmp_path / "raw")
    assert first == {"teams_raw": 6, "team_members_raw": 6, "goals_raw": 12}
    server.requests()
    server.down = set()
    assert pull(spark, server, tmp_path / "raw")["users_raw"] == 6
    again = server.requests()
    assert down in again and f"{BASE}/user?include=org_members" not in again
    assert not any("/team/" in url for url in again)


def test_crawl_follows_links_once_and_survives_loops(spark, tmp_path):
    (tmp_path / "asked").mkdir()
    links = {"a": "b c", "b": "a c", "c": "d d", "d": ""}
    server = Server(links, tmp_path / "asked")
    seeds = spark.createDataFrame([("a",), ("a",), (None,), ("gone",)], "url string")
    follow = lambda pages: pages.select(F.explode(F.split("body", " ")).alias("url")).where("url <> ''")
    found = crawl(spark, server, seeds, str(tmp_path / "pages"), "run", follow).collect()
    assert {r.url: r.status for r in found} == dict.fromkeys("abcd", 200) | {"gone": 404}
    assert len({r.response_id for r in found}) == 5
    assert server.requests() == Counter(["a", "b", "c", "d", "gone"])
    assert crawl(spark, server, seeds.limit(0), str(tmp_path / "pages"), "none").count() == 0
