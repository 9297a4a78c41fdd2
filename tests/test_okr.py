"""OKR unwrapping, key rules, merges and typed tables on documents made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from rawform.plans import okr_api, okr_tables


def load_ts():
    return F.lit("2026-11-01 00:00:00").cast("timestamp_ntz")


API_COLUMNS = "response_id bigint, requested_at timestamp, url string, status int, body string"
GOAL_URL = "https://okr.example.org/api/goal?goal_status={}&page=1"

# A goal list response made up for the test: a person whose goals repeat a key with a
# quoted number, a record with a bad key, and a person with no goals.
GOAL_BODY = {"data": {"goal": [
    {"user_email": "a@example.com", "people_goals": [
        {"goal_id": "10", "goal_name": "old", "goal_metrics": []},
        {"goal_id": "x"}]},
    {"user_email": "b@example.com", "people_goals": [
        {"goal_id": 10, "goal_name": "new", "goal_owner": "1", "goal_type": {"name": "Team"},
         "goal_progress": 42.5, "goal_create_at": "1569456000",
         "goal_metrics": [
             {"metric_id": "100", "metric_unit": {"name": "%"}, "metric_target": "99.5", "metric_create_at": 0},
             {"metric_id": 101, "metric_unit": "plain", "extra": True}]}]},
    {"user_email": "c@example.com", "people_goals": []},
    {"user_email": "d@example.com"}]}}


def api_frame(spark, rows):
    return spark.createDataFrame(
        [(rid, dt.datetime(2026, 10, 29, 0, 0, rid), url, status, body) for rid, url, status, body in rows],
        "response_id bigint, requested_at timestamp, url string, status int, body string")


@pytest.fixture()
def goal_api(spark):
    return api_frame(spark, [(1, GOAL_URL.format(1), 200, json.dumps(GOAL_BODY))])


def test_goals_per_person_and_rejects(goal_api):
    counts = sorted((r.person_position, r.user_email, r.goal_count)
                    for r in okr_api.goals_per_person(goal_api).collect())
    assert counts == [(0, "a@example.com", 2), (1, "b@example.com", 1), (2, "c@example.com", 0),
                      (3, "d@example.com", None)]
    records = okr_api.unwrap_goal_records(goal_api).collect()
    assert len(records) == 3
    rejects = sorted((r.kind, r.person_position, r.position, r.reason)
                     for r in okr_api.keyed_record_rejects(goal_api).collect())
    assert rejects == [("goal", 0, 1, "bad_key"), ("person", 3, None, "no_people_goals")]


def test_upsert_keeps_one_row_with_the_last_record(spark, goal_api):
    empty = spark.createDataFrame([], "datetime_load timestamp_ntz, goal_id bigint, goal_data string")
    state = okr_api.upsert_raw(empty, okr_api.batch_records(goal_api), "goals_raw", load_ts()).collect()
    assert len(state) == 1 and state[0].goal_id == 10
    assert json.loads(state[0].goal_data)["goal_name"] == "new"
    assert state[0].datetime_load == dt.datetime(2026, 11, 1)


def test_typed_goal_and_metrics(spark, goal_api):
    empty = spark.createDataFrame([], "datetime_load timestamp_ntz, goal_id bigint, goal_data string")
    state = okr_api.upsert_raw(empty, okr_api.batch_records(goal_api), "goals_raw", load_ts())
    goal = okr_tables.build_goals(state).first()
    assert (goal.goal_owner, goal.goal_type_name, goal.goal_progress) == (1, "Team", "42.5")
    assert goal.goal_create_at == dt.datetime(2019, 9, 26)
    assert goal.goal_status is None and goal.goal_narrative is None
    metrics = sorted(okr_tables.build_metrics(state).collect(), key=lambda r: r.metric_id)
    assert [(m.goal_id, m.metric_id, m.metric_unit) for m in metrics] == [(10, 100, "%"), (10, 101, None)]
    assert float(metrics[0].metric_target) == 99.5
    assert metrics[0].metric_create_at == dt.datetime(1970, 1, 1)


def test_merge_day_by_day(spark):
    # Day 1: 1->a, 2->b. Day 2: 1->c, 3->d.
    def batch(day, pairs):
        body = json.dumps({"data": {"user": [{"user_id": k, "v": v} for k, v in pairs]}})
        return api_frame(spark, [(day, "https://okr.example.org/api/user?include=org_members", 200, body)])

    empty = spark.createDataFrame([], "datetime_load timestamp_ntz, user_id bigint, user_data string")
    state1 = okr_api.upsert_raw(empty, okr_api.batch_records(batch(1, [(1, "a"), (2, "b")])), "users_raw",
                                F.lit("2026-10-01 00:00:00").cast("timestamp_ntz"))
    state1 = spark.createDataFrame(state1.collect(), state1.schema)
    records2 = okr_api.batch_records(batch(2, [(1, "c"), (3, "d")]))
    state2 = okr_api.upsert_raw(state1, records2, "users_raw", F.lit("2026-10-02 00:00:00").cast("timestamp_ntz"))
    got = sorted((r.datetime_load.day, r.user_id, json.loads(r.user_data)["v"]) for r in state2.collect())
    assert got == [(1, 1, "c"), (1, 2, "b"), (2, 3, "d")]
    # Merging the same batch again changes nothing.
    again = okr_api.upsert_raw(spark.createDataFrame(state2.collect(), state2.schema), records2, "users_raw",
                               F.lit("2026-10-03 00:00:00").cast("timestamp_ntz"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, state2.collect()))


def test_later_pull_wins(spark):
    def body(status):
        return json.dumps({"data": {"goal": [{"user_email": "a", "people_goals": [
            {"goal_id": 7, "goal_status": status}]}]}})
    api = api_frame(spark, [(1, GOAL_URL.format(1), 200, body(1)), (2, GOAL_URL.format(2), 200, body(2))])
    latest = okr_api.latest_goal_versions(api).first()
    assert latest.goal_status_param == 2 and json.loads(latest.goal_data)["goal_status"] == 2


def test_gate_reasons(spark):
    api = api_frame(spark, [
        (1, "https://okr.example.org/api/user?p=1", 503, None),
        (2, "https://okr.example.org/api/user?p=1", 200, None),
        (3, "https://okr.example.org/api/user?p=1", 200, '{"data": {"user": [{"user_id": 1}'),
        (4, "https://okr.example.org/api/team/7", 200, '{"error": "gone"}'),
        (5, "https://okr.example.org/api/team/7", 200, '{"data": {"team": {"team_id": " 8 ", "team_members": []}}}'),
        (5, "https://okr.example.org/api/team/7", 200, '{"data": {"team": {"team_id": " 8 ", "team_members": []}}}'),
    ])
    reasons = {r.response_id: r.reason for r in okr_api.gate_api_responses(api).collect()}
    assert reasons == {1: "status", 2: "empty_body", 3: "bad_json", 4: "no_envelope"}
    details = okr_api.unwrap_team_details(api).collect()
    assert [(d.requested_team_id, d.team_id) for d in details] == [(7, 8)]


@pytest.mark.parametrize("value", ['12', '"12"', '" 12 "'])
def test_integer_rule_accepts(spark, value):
    raw = spark.createDataFrame([(dt.datetime(2026, 1, 1), 1, '{"org_id": %s}' % value)],
                                "datetime_load timestamp_ntz, user_id bigint, user_data string")
    assert okr_tables.build_users(raw).first().org_id == 12


@pytest.mark.parametrize("value", ['""', '1.5', 'true', '2147483648', '"n/a"'])
def test_integer_rule_fails_the_job(spark, value):
    raw = spark.createDataFrame([(dt.datetime(2026, 1, 1), 1, '{"org_id": %s}' % value)],
                                "datetime_load timestamp_ntz, user_id bigint, user_data string")
    with pytest.raises(Exception):
        okr_tables.build_users(raw).collect()
    report = okr_tables.cast_failure_report(
        {"users_raw": raw, "teams_raw": raw.limit(0).selectExpr("datetime_load", "user_id as team_id", "user_data as team_data"),
         "team_members_raw": raw.limit(0).selectExpr("datetime_load", "user_id as team_id", "user_data as team_member_data"),
         "goals_raw": raw.limit(0).selectExpr("datetime_load", "user_id as goal_id", "user_data as goal_data")}).collect()
    assert [(r.table_name, r.source_key, r.field) for r in report] == [("users", 1, "org_id")]
    assert json.loads(report[0].value) == json.loads(value)


def test_member_arrays(spark):
    docs = [(1, '{"team_members": [{"id": "5", "email": "a"}, {"id": 5, "email": "a"}]}'),
            (2, '{"team_members": []}'), (3, '{}'), (4, '{"team_members": [{}]}')]
    raw = spark.createDataFrame([(dt.datetime(2026, 1, 1), k, d) for k, d in docs],
                                "datetime_load timestamp_ntz, team_id bigint, team_member_data string")
    rows = sorted((r.team_id, r.id) for r in okr_tables.build_team_members(raw).collect())
    assert rows == [(1, 5), (1, 5), (4, None)]
    counts = {r.team_id: (r.member_rows, r.distinct_members, r.missing_email)
              for r in okr_tables.team_member_counts(raw).collect()}
    assert counts == {1: (2, 1, 0), 2: (0, 0, 0), 3: (0, 0, 0), 4: (1, 0, 1)}


@pytest.mark.parametrize("array", ["null", '{"id": 1}', "[1]", "[null]"])
def test_member_array_of_wrong_shape_fails(spark, array):
    raw = spark.createDataFrame([(dt.datetime(2026, 1, 1), 1, '{"team_members": %s}' % array)],
                                "datetime_load timestamp_ntz, team_id bigint, team_member_data string")
    with pytest.raises(Exception):
        okr_tables.build_team_members(raw).collect()


def test_hierarchy_walk(spark):
    # 1 is the root; 2 and 3 form a cycle; 4 points at a missing team; 5 at itself.
    teams = [(1, None), (2, 3), (3, 2), (4, 99), (5, 5), (6, 4), (7, "''")]
    docs = [(k, json.dumps({"parent_team_id": p}) if p != "''" else '{"parent_team_id": ""}') for k, p in teams]
    raw = spark.createDataFrame([(dt.datetime(2026, 1, 1), k, d) for k, d in docs],
                                "datetime_load timestamp_ntz, team_id bigint, team_data string")
    anc = sorted(tuple(r) for r in okr_tables.team_ancestry(raw).collect())
    assert anc == [(2, 3, 1), (3, 2, 1), (4, 99, 1), (6, 4, 1), (6, 99, 2)]
    broken = sorted(tuple(r) for r in okr_tables.broken_team_parents(raw).collect())
    assert broken == [(2, "cycle", 2), (3, "cycle", 3), (4, "dangling", 99), (5, "cycle", 5),
                      (6, "dangling", 99)]


def test_epochs_after_2038_are_read(spark):
    from rawform.functions import json as js

    table = spark.createDataFrame([("4102444800",), ("99999999999999",)], "t string")
    good = table.limit(1).select(js.read_epoch(F.col("t"), "t").cast("string").alias("at"))
    assert good.first()["at"].startswith("2100-01-01")
    assert [r[0] for r in table.select(js.epoch_ok(F.col("t"))).collect()] == [True, False]


def test_numbers_keep_their_text_from_the_body_to_the_typed_tables(spark):
    # Made up for the test.
    goal = (
        '{"goal_id":7,"goal_progress":10000000.0,"goal_name":"a \\"1\\" [2, 3]","goal_metrics":'
        '[{"metric_id":1,"metric_target":12345678901234567.125,"metric_update_interval_day":42.50}]}'
    )
    body = '{"data":{"goal":[{"user_email":"a@b.example","people_goals":[%s]}]}}' % goal
    api = spark.createDataFrame(
        [(1, dt.datetime(2026, 1, 1), "https://a/goal?goal_status=1", 200, body)], API_COLUMNS
    )
    record = okr_api.unwrap_goal_records(api).first()["record"]
    assert record == goal
    raw = spark.createDataFrame([(7, record)], "goal_id bigint, goal_data string")
    assert okr_tables.build_goals(raw).first()["goal_progress"] == "10000000.0"
    metric = okr_tables.build_metrics(raw).first()
    assert str(metric["metric_target"]) == "12345678901234567.1250000000"
    assert metric["metric_update_interval_day"] == "42.50"
    assert [tuple(r) for r in okr_api.goal_change_set(raw, api).collect()] == [(7, "same")]


def test_text_behind_a_body_makes_it_invalid(spark):
    whole = '{"data":{"user":[{"user_id":1}]}}'
    bodies = [whole, whole + " <html>cut", whole + "] x", whole + "," + whole, "", "{'a':1}", "[1]", "5"]
    api = spark.createDataFrame(
        [(i, dt.datetime(2026, 1, 1), "https://a/user", 200, b) for i, b in enumerate(bodies)],
        API_COLUMNS,
    )
    reasons = {r.response_id: r.reason for r in okr_api.gate_api_responses(api).collect()}
    assert reasons == {i: "bad_json" for i in range(1, 6)} | {6: "no_envelope", 7: "no_envelope"}
    assert [r.response_id for r in okr_api.unwrap_user_records(api).collect()] == [0]
