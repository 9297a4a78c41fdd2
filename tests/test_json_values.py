"""JSON documents compared by value, and failed values reported as they are written."""

import pytest

from rawform.functions.json import canonical_json
from rawform.plans import okr_api, okr_tables
from rawform.sources.tables import RAW_TABLES, SCHEMAS

EQUAL = [
    ('{"a":10000000}', '{"a": 1.0E7}'), ('{"a":1}', '{"a":1e0}'), ('{"a":1}', '{"a":1.0}'),
    ('{"a":-0.50,"b":[2]}', '{"b": [2.0], "a": -5e-1}'), ('{"a":0}', '{"a":-0.0e9}'),
    ('{"a":"x 1.0"}', '{"a" : "x 1.0"}'), ('{"a":1200}', '{"a":12E+2}'), ("[]", " [ ] "),
    ('{"a":100000000000000000000000000000000000000001}', '{"a":100000000000000000000000000000000000000001.0}'),
]
DIFFERENT = [
    ('{"a":1}', '{"a":"1"}'), ('{"a":1}', '{"a":-1}'), ('{"a":10}', '{"a":1}'), ('{"a":0.1}', '{"a":0.01}'),
    ('{"a":"1.0"}', '{"a":"1"}'), ('{"a":null}', "{}"), ('{"a":true}', '{"a":"true"}'),
    ('{"a":100000000000000000000000000000000000000001}', '{"a":100000000000000000000000000000000000000002}'),
]


def test_documents_are_equal_by_value(spark):
    rows = [(*pair, True) for pair in EQUAL] + [(*pair, False) for pair in DIFFERENT]
    table = spark.createDataFrame(rows, "x string, y string, same boolean")
    table = table.withColumns({"cx": canonical_json(table.x), "cy": canonical_json(table.y)})
    assert [r for r in table.collect() if r.cx is None or (r.cx == r.cy) != r.same] == []


def test_invalid_documents_have_no_canonical_form(spark):
    table = spark.createDataFrame([("{",), ('{"a":01}',), (None,), ('{"a":1',)], "x string")
    assert [r[0] for r in table.select(canonical_json(table.x)).collect()] == [None] * 4


def test_a_number_written_differently_is_no_change(spark):
    stored = spark.createDataFrame([(None, 5, '{"goal_id":5,"goal_target":1.0E7}')], SCHEMAS["goals_raw"])
    body = '{"data":{"goal":[{"user_id":1,"people_goals":[{"goal_id":5,"goal_target":10000000}]}]}}'
    api = spark.sql("SELECT 1L response_id, timestamp'2026-10-31' requested_at, 'https://a/goal?goal_status=1' url, 200 status").selectExpr("*", f"'{body}' body")
    assert [tuple(r) for r in okr_api.goal_change_set(stored, api).collect()] == [(5, "same")]


@pytest.mark.parametrize("value", ["1.50", "1e2", "12345678901234567890123456789012345678901", '"n/a"', "true"])
def test_failed_values_are_reported_as_written(spark, value):
    raw = {t: spark.createDataFrame([], SCHEMAS[t]) for t in RAW_TABLES}
    document = f'{{"team_id": 7, "team_owner": {value}}}'
    raw["teams_raw"] = spark.createDataFrame([(None, 7, document)], SCHEMAS["teams_raw"])
    found = okr_tables.cast_failure_report(raw).collect()
    assert [tuple(r) for r in found] == [("teams", 7, "team_owner", value)]
