"""Physical plans: Python only where HTML is read, pruned scans, pushed filters and no
single-partition steps."""

import pytest

from conftest import data_dir
from rawform import runs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "build_users", "build_teams", "build_team_members", "build_goals", "build_metrics",
    "unwrap_user_records", "unwrap_goal_records", "upsert_goals_raw", "goals_enriched",
    "payload_shape_report", "fetch_status_summary", "changed_page_snapshots",
])
def test_no_python_outside_html(spark, name):
    plan = plan_text(getattr(runs, name)(spark, data_dir("sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", ["build_ads", "extract_specs", "discover_product_links"])
def test_one_python_pass_for_html(spark, name):
    plan = plan_text(getattr(runs, name)(spark, data_dir("sf0.01")))
    assert plan.count("ArrowEvalPython") == 1


def test_scans_read_only_needed_columns_and_push_filters(spark):
    plan = plan_text(runs.build_users(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<user_id:bigint,user_data:string>" in plan
    pages = plan_text(runs.extract_price(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,200), IsNotNull(html)]" in pages
    assert "url" not in pages.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("name", ["stamp_snapshot_ids", "product_price_history",
                                  "changed_page_snapshots", "upsert_users_raw"])
def test_no_single_partition_exchange(spark, name):
    plan = plan_text(getattr(runs, name)(spark, data_dir("sf0.01")))
    assert "SinglePartition" not in plan
