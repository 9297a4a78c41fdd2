"""OKR jobs that write: the ingest into the keyed raw tables and the refresh of the
typed tables, both staged and then published as one version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rawform.plans.okr_api import (
    LISTS,
    batch_records,
    complete_pulls,
    gate_api_responses,
    ingest_load_report,
    keyed_record_rejects,
    list_calls,
    merge_pulls,
    next_list_pages,
    plan_team_detail_requests,
    upsert_raw,
    without_list_ends,
)
from rawform.plans.okr_tables import key_check_summary, typed_tables
from rawform.operators.checks import primary_key_violations
from rawform.operators.checks import foreign_key_violations
from rawform.sources.crawl import crawl, landed_answers
from rawform.sources.http import fetch_by_key
from rawform.sources.tables import RAW_TABLES
from rawform.sources.versions import TableSet, new_version_id

# Teams land before the team details, whose requests are planned from the teams.
INGEST_ORDER = ["users_raw", "teams_raw", "team_members_raw", "goals_raw"]


def stored_raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The raw tables that the last ingest below ``root`` published, as the next one needs
    them: merging into these shuffles only the new records."""
    tables = TableSet(spark, root)
    return {table: tables.read(table) for table in RAW_TABLES}


def okr_ingest_job(spark: SparkSession, api: DataFrame, raw: dict[str, DataFrame], root: str,
                   load_ts: Column, version: str | None = None) -> DataFrame:
    """Merge one batch of API responses into the four raw tables and publish them as
    a new version under ``root``. Rejected responses, records without a valid key and
    a per-table load report are written beside the tables. Returns the four new
    states as ``(table_name, key, datetime_load, payload)``.

    The tables are stored in buckets of their keys, as many as last time, at first as many
    as there are shuffle partitions. See :func:`stored_raw_tables` for the next run.
    """
    version = version or new_version_id()
    tables = TableSet(spark, root)
    stored = tables.buckets() if tables.current_version() else {}
    at_first = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tables.stage("rejected_responses", gate_api_responses(api), version)
    # The batch is unwrapped once; every merge and report reads the landed records.
    records = tables.stage("records", batch_records(api), version)
    tables.stage("rejected_records", keyed_record_rejects(api, records), version)
    tables.stage("load_report", ingest_load_report(raw, records), version)
    states = {}
    for table in INGEST_ORDER:
        key = RAW_TABLES[table][0]
        buckets = stored[table][1] if table in stored else at_first
        merged = upsert_raw(raw[table], records, table, load_ts, buckets)
        states[table] = tables.stage_keyed(table, merged, version, key, buckets)
    tables.publish(version)
    out = None
    for table in INGEST_ORDER:
        key, payload = RAW_TABLES[table]
        part = states[table].select(F.lit(table).alias("table_name"), F.col(key).alias("key"),
                                    "datetime_load", F.col(payload).alias("payload"))
        out = part if out is None else out.unionByName(part)
    return out


def okr_refresh_job(spark: SparkSession, raw: dict[str, DataFrame], root: str,
                    version: str | None = None) -> DataFrame:
    """Rebuild users, teams, team_members, goals and metrics in staging, run the
    eleven key checks on the staged tables, and publish all five only when every
    check finds nothing. A value that cannot be cast fails the job while staging,
    before anything is published; on any failure the previous version stays current.
    Returns ``(check_name, violations)``.
    """
    version = version or new_version_id()
    tables = TableSet(spark, root)
    staged = {name: tables.stage(name, df, version) for name, df in typed_tables(raw).items()}
    checks = tables.stage("key_checks", key_check_summary({**staged, **raw}), version)
    failing = checks.where(F.col("violations") > 0).count()
    if failing == 0:
        tables.publish(version)
    return checks


def okr_ingest_then_refresh(spark: SparkSession, api: DataFrame, goals_raw: DataFrame,
                            root: str, load_ts: Column, version: str | None = None) -> DataFrame:
    """Merge the batch's goals into goals_raw, rebuild the typed goals from the new
    state, check the goal keys, and publish both only when the checks pass. Returns
    the rebuilt goals' main columns."""
    from rawform.plans.okr_tables import build_goals

    version = version or new_version_id()
    tables = TableSet(spark, root)
    records = batch_records(api).where(F.col("table_name") == "goals_raw")
    state = tables.stage("goals_raw", upsert_raw(goals_raw, records, "goals_raw", load_ts), version)
    goals = tables.stage("goals", build_goals(state), version)
    duplicates = primary_key_violations(goals.select("goal_id"), "goal_id").count()
    orphans = foreign_key_violations(goals.select("goal_id"), "goal_id",
                                     state.select("goal_id"), "goal_id").count()
    if duplicates == 0 and orphans == 0:
        tables.publish(version)
    return goals.select("goal_id", "goal_name", "goal_status", "goal_owner", "goal_team_id",
                        "goal_modified_at")


def land_pulls(spark: SparkSession, api: DataFrame, raw: dict[str, DataFrame],
               root: str) -> DataFrame:
    """Land the recorded responses of one or more daily pulls, in the order of their days.

    A list with a page that was never answered lands nothing that day and is reported in
    ``list_calls``; without a complete team list, no team details land either. The new
    raw tables are published together. If all four lists of the last day are complete,
    the typed tables are rebuilt from them. Returns the four states as ``(table_name, key,
    datetime_load, payload)``.
    """
    version = new_version_id()
    tables = TableSet(spark, root)
    calls = tables.stage("list_calls", list_calls(api), version)
    records = tables.stage(
        "records", batch_records(complete_pulls(api, calls, raw["teams_raw"])), version)
    state = tables.stage("raw_tables", merge_pulls(raw, records), version)
    tables.publish(version)
    last = calls.where(F.col("pull_date") == calls.agg(F.max("pull_date")).first()[0])
    if last.where("pages = answered").count() == len(LISTS):
        landed = {
            table: state.where(F.col("table_name") == table).select(
                "datetime_load", F.col("key").alias(key), F.col("payload").alias(payload))
            for table, (key, payload) in RAW_TABLES.items()
        }
        okr_refresh_job(spark, landed, f"{root}/typed")
    return state


def okr_daily_pull(spark: SparkSession, transport, raw: dict[str, DataFrame], root: str,
                   load_ts: Column, base_url: str = "https://okr.example.org/api",
                   list_paths: tuple[str, ...] = ("/user?include=org_members",
                                                  "/team?include=org_teams",
                                                  "/goal?goal_status=1", "/goal?goal_status=2"),
                   num_partitions: int | None = None, run_id: str | None = None) -> DataFrame:
    """A whole pull from the API: request every page of each list, then one detail for each
    landed or listed team, and merge everything into the raw tables (published as one
    version under ``root``). Returns the four new states.

    The number of pages is not known ahead: each page is followed by the next until one has
    nothing new. A list with a failed page lands nothing. All answers are landed in
    ``{root}/api_responses`` before anything is read from them; calling again with the
    ``run_id`` of a pull that stopped or had failures sends only the unanswered requests.
    """
    version = new_version_id()
    run_id = run_id or version
    path = f"{root}/api_responses"

    def following(pages: DataFrame) -> DataFrame:
        return next_list_pages(pages, landed_answers(spark, path, run_id))

    seeds = spark.createDataFrame([(base_url + p,) for p in list_paths], "url string")
    answers = crawl(spark, transport, seeds, path, run_id, following, num_partitions=num_partitions)
    answers = without_list_ends(answers)
    # A list with a failed call lands nothing.
    calls = TableSet(spark, root).stage("list_calls", list_calls(answers), version)
    listed = complete_pulls(answers, calls, raw["teams_raw"])
    requests = plan_team_detail_requests(raw["teams_raw"], listed, base_url).select("url")
    details = crawl(spark, transport, requests, path, run_id, num_partitions=num_partitions)
    return okr_ingest_job(spark, listed.unionByName(details), raw, root, load_ts, version)


def fetch_team_details(teams_raw: DataFrame, api: DataFrame, transport,
                       base_url: str = "https://okr.example.org/api",
                       num_partitions: int | None = None) -> DataFrame:
    """Request the detail document of every landed or listed team; ``(team_id, url,
    status, body, fetched_at)``. Failures are kept; the ingest skips them."""
    keys = plan_team_detail_requests(teams_raw, api, base_url).select("team_id")
    return fetch_by_key(keys, "team_id", base_url + "/team/%s", transport, num_partitions)
