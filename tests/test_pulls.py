"""Daily pulls and goal progress against plain Python over the recorded responses."""

import collections
import datetime as dt
import json
import re
from urllib.parse import parse_qs, urlsplit

import pytest

import support
from conftest import data_dir
from rawform import runs
from rawform.plans import okr_jobs
from rawform.sources.tables import RAW_TABLES


def integer(value):
    if isinstance(value, int) and not isinstance(value, bool):
        return value
    if isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+", value.strip()):
        return int(value)
    return None


def parsed(body):
    try:
        data = json.loads(body).get("data")
        return data if isinstance(data, dict) else {}
    except (TypeError, ValueError, AttributeError):
        return {}


def responses(folder):
    """Distinct responses in request order, with day, endpoint and parsed data."""
    rows = support.duck_connection(folder).execute(
        "SELECT DISTINCT requested_at, response_id, url, status, body FROM api_responses"
    ).fetchall()
    for at, response_id, url, status, body in sorted(rows, key=lambda r: r[:2]):
        path, query = urlsplit(url).path, parse_qs(urlsplit(url).query)
        name = path.rsplit("/", 1)[-1]
        kind = "detail" if "/team/" in path else name + "".join(query.get("goal_status", []))
        yield at, response_id, url, kind, name, parsed(body) if status == 200 else {}


def pulled(folder):
    """The raw tables after every recorded day, one day after the other."""
    con = support.duck_connection(folder)
    state = {
        (table, key): (loaded, payload)
        for table in RAW_TABLES
        for key, loaded, payload in con.execute(
            f"SELECT {RAW_TABLES[table][0]}, datetime_load, {RAW_TABLES[table][1]} FROM {table}"
        ).fetchall()
    }
    days = collections.defaultdict(list)
    for row in responses(folder):
        days[row[0].date()].append(row)

    for day in sorted(days):
        def land(table, records, start=dt.datetime.combine(day, dt.time())):
            for record in records:
                key = integer(record.get(RAW_TABLES[table][0])) if isinstance(record, dict) else None
                if key is not None:
                    loaded = state.get((table, key), (start,))[0]
                    state[table, key] = (loaded, json.dumps(record))

        complete = {}
        for kind, field in (("user", "user"), ("team", "team"), ("goal1", "goal"), ("goal2", "goal")):
            pages = collections.defaultdict(bool)
            for _, _, url, of, _, data in days[day]:
                if of == kind:
                    pages[url] |= isinstance(data.get(field), list)
            complete[kind] = bool(pages) and all(pages.values())
        for _, _, _, kind, _, data in days[day]:
            if kind in ("user", "team") and complete[kind]:
                land(f"{kind}s_raw", data.get(kind) or [])
            elif kind in ("goal1", "goal2") and complete[kind]:
                for person in data.get("goal") or []:
                    land("goals_raw", person.get("people_goals") or [])
        for _, _, _, kind, name, data in days[day]:
            if kind == "detail" and complete["team"] and ("teams_raw", integer(name)) in state:
                land("team_members_raw", [data.get("team")])
    return [(table, key, *rest) for (table, key), rest in state.items()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_pulls(spark, folder):
    path = data_dir(folder)
    got = support.spark_rows(runs.okr_daily_pull(spark, path).select(
        "table_name", "key", "datetime_load", "payload"))
    assert support.diff(got, pulled(path), [3]) == ([], [])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_goal_progress(spark, folder):
    path = data_dir(folder)
    last = {}
    for at, _, _, kind, _, data in responses(path):
        for person in (data.get("goal") or []) if kind.startswith("goal") else []:
            for goal in person.get("people_goals") or []:
                if integer(goal.get("goal_id")) is not None:
                    last[at.date(), integer(goal["goal_id"])] = goal
    teams = collections.defaultdict(list)
    for (day, _), goal in last.items():
        team, progress = integer(goal.get("goal_team_id")), goal.get("goal_progress")
        if integer(goal.get("goal_status")) == 1 and team is not None:
            text = "" if progress is None or isinstance(progress, bool) else str(progress).strip()
            number = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
            teams[team, day].append(float(text) if number else None)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in runs.goal_progress_by_team(spark, path).collect()}
    assert got.keys() == teams.keys()
    for key, progress in teams.items():
        numbers = [p for p in progress if p is not None]
        mean = pytest.approx(sum(numbers) / len(numbers)) if numbers else None
        assert got[key] == (len(progress), len(numbers), mean)


def test_a_list_with_a_failed_page_lands_nothing(spark, work_dir):
    # Made up for the test.
    at = dt.datetime(2026, 1, 1)
    api = spark.createDataFrame(
        [
            (1, at, "https://a/user?page=1", 200, '{"data":{"user":[{"user_id":1}]}}'),
            (2, at, "https://a/user?page=2", 500, None),
            (3, at, "https://a/team", 200, '{"data":{"team":[{"team_id":5}]}}'),
            (4, at, "https://a/team/5", 200, '{"data":{"team":{"team_id":5}}}'),
            (5, at, "https://a/team/6", 200, '{"data":{"team":{"team_id":6}}}'),
        ],
        "response_id bigint, requested_at timestamp, url string, status int, body string",
    )
    raw = {
        table: spark.createDataFrame([], f"datetime_load timestamp_ntz, {key} bigint, {payload} string")
        for table, (key, payload) in RAW_TABLES.items()
    }
    state = okr_jobs.land_pulls(spark, api, raw, work_dir)
    got = sorted((r.table_name, r.key, r.datetime_load) for r in state.collect())
    assert got == [("team_members_raw", 5, at), ("teams_raw", 5, at)]
