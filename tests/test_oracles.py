"""Spark jobs against the DuckDB reference SQL, on the landed test tables."""

import pytest

import support
from conftest import data_dir
from rawform import runs
from rawform.plans import catalog_sql, okr_sql


def _cases():
    for mod in (catalog_sql, okr_sql):
        for const in sorted(dir(mod)):
            if const.endswith("_SQL") and not const.startswith("_"):
                yield const[:-4].lower(), getattr(mod, const)


CASES = list(_cases())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql):
    path = data_dir(folder)
    got = support.spark_rows(getattr(runs, name)(spark, path))
    want = support.duck_rows(support.duck_connection(path), sql)
    only_spark, only_duck = support.diff(got, want, okr_sql.JSON_COLUMNS.get(name, ()))
    assert not only_spark and not only_duck, (only_spark[:3], only_duck[:3])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_goal_change_set_by_brute_force(spark, folder):
    path = data_dir(folder)
    con = support.duck_connection(path)
    new = {k: support.canonical_json_text(doc) for k, *_, doc in
           con.execute(okr_sql.LATEST_GOAL_VERSIONS_SQL).fetchall()}
    old = {k: support.canonical_json_text(doc) for k, doc in
           con.execute("SELECT goal_id, goal_data FROM goals_raw").fetchall()}
    want = {}
    for key in set(new) | set(old):
        if key not in old:
            want[key] = "insert"
        elif key not in new:
            want[key] = "absent"
        else:
            want[key] = "same" if new[key] == old[key] else "update"
    got = {r.goal_id: r.change for r in runs.goal_change_set(spark, path).collect()}
    assert got == want
