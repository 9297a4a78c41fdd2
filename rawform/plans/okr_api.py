"""OKR API responses to keyed records, and keyed records into the raw tables.

A pull lands one row per HTTP request (``api_responses``). Counted responses are
those answered 200 whose body is valid JSON, one per response_id (replays are
copies). Records are the elements of ``data.user`` and ``data.team`` on list pages,
the object ``data.team`` of a team detail, and every ``people_goals`` element of
every person in ``data.goal``. A record's key must be a JSON integer or a string
holding one; other records are quarantined. Per table and key the last record wins
in request order, and the merge keeps each key's first load time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rawform.functions.json import (
    canonical_json,
    exact,
    is_valid_json,
    parse_json,
    parse_whole,
    try_integer,
)
from rawform.functions.text import ustrip
from rawform.operators.loads import latest_per_key, upsert_latest
from rawform.sources.responses import answered_responses, one_row_per_response
from rawform.sources.tables import RAW_TABLES

# One parse of a response body: the records stay JSON text for later, typed reading.
ENVELOPE_SCHEMA = (
    "data: struct<user: array<string>, team: string, "
    "goal: array<struct<user_email: string, people_goals: array<string>>>>"
)

# Record kind -> (raw table, key field).
RECORD_KINDS = {
    "user": ("users_raw", "user_id"),
    "team": ("teams_raw", "team_id"),
    "team_detail": ("team_members_raw", "team_id"),
    "goal": ("goals_raw", "goal_id"),
}


def endpoint_kind(url: Column) -> Column:
    """'user', 'team', 'team_detail' or 'goal' from the URL path; NULL otherwise."""
    path = F.try_parse_url(url, F.lit("PATH"))
    return (
        F.when(path.endswith("/user"), "user")
        .when(path.rlike("/team/[^/]+$"), "team_detail")
        .when(path.endswith("/team"), "team")
        .when(path.endswith("/goal"), "goal")
    )


def requested_team_id(url: Column) -> Column:
    path = F.try_parse_url(url, F.lit("PATH"))
    return F.regexp_extract(path, "/team/([^/]+)$", 1).try_cast("bigint")


def goal_status_param(url: Column) -> Column:
    return F.try_parse_url(url, F.lit("QUERY"), F.lit("goal_status")).try_cast("int")


def envelopes(api: DataFrame, kind: str) -> DataFrame:
    """Answered responses of one endpoint with the parsed envelope ``env``, which is NULL
    for a body that is not valid JSON; a replayed response appears once per copy. Texts
    in ``env`` are read through :func:`exact`."""
    return answered_responses(api).where(endpoint_kind(F.col("url")) == kind).select(
        "response_id",
        "requested_at",
        "url",
        parse_whole(F.col("body"), ENVELOPE_SCHEMA).alias("env"),
    )


def gate_api_responses(api: DataFrame) -> DataFrame:
    """Responses that contribute no records, with the first reason: 'status',
    'empty_body', 'bad_json' or 'no_envelope' (the endpoint's path is missing)."""
    kind = endpoint_kind(F.col("url"))
    whole = parse_whole(F.col("body"), ENVELOPE_SCHEMA)
    env = whole["data"]
    expected = (
        F.when(kind == "user", env["user"].isNotNull())
        .when(kind.isin("team", "team_detail"), env["team"].isNotNull())
        .when(kind == "goal", env["goal"].isNotNull())
        .otherwise(F.lit(False))
    )
    reason = (
        F.when(F.col("status") != 200, "status")
        .when(F.col("body").isNull(), "empty_body")
        # A valid body that is no object has no envelope either.
        .when(whole.isNull() & ~is_valid_json(F.col("body")), "bad_json")
        .when(~F.coalesce(expected, F.lit(False)), "no_envelope")
    )
    rejected = api.select("response_id", "url", "status", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
    return one_row_per_response(rejected)


# ---------------------------------------------------------------- unwrapping


def _user_rows(api: DataFrame) -> DataFrame:
    return envelopes(api, "user").select(
        "response_id", "requested_at", F.posexplode("env.data.user").alias("position", "record")
    ).withColumn("record", exact(F.col("record")))


def _team_rows(api: DataFrame) -> DataFrame:
    return envelopes(api, "team").select(
        "response_id",
        "requested_at",
        F.posexplode(F.from_json("env.data.team", "array<string>")).alias("position", "record"),
    ).withColumn("record", exact(F.col("record")))


def _detail_rows(api: DataFrame) -> DataFrame:
    env = envelopes(api, "team_detail").where(F.col("env.data.team").isNotNull())
    record = exact(F.col("env.data.team"))
    return env.select(
        "response_id",
        "requested_at",
        requested_team_id(F.col("url")).alias("requested_team_id"),
        try_integer(F.from_json(record, "team_id string")["team_id"]).alias("team_id"),
        record.alias("record"),
    )


def goal_persons(api: DataFrame) -> DataFrame:
    """One row per person of each goal list response (once per copy of a replay)."""
    return envelopes(api, "goal").select(
        "response_id",
        "requested_at",
        goal_status_param(F.col("url")).alias("goal_status_param"),
        F.posexplode("env.data.goal").alias("person_position", "person"),
    )


def _goal_rows(api: DataFrame) -> DataFrame:
    return goal_persons(api).select(
        "response_id",
        "requested_at",
        "goal_status_param",
        "person_position",
        F.col("person.user_email").alias("user_email"),
        F.posexplode("person.people_goals").alias("goal_position", "record"),
    ).select(
        "response_id", "requested_at", "goal_status_param", "person_position", "goal_position",
        exact(F.col("user_email")).alias("user_email"), exact(F.col("record")).alias("record"),
    )


def unwrap_user_records(api: DataFrame) -> DataFrame:
    """One row per element of ``data.user`` in the user list responses."""
    return one_row_per_response(_user_rows(api), ("response_id", "position"))


def unwrap_team_records(api: DataFrame) -> DataFrame:
    """One row per element of ``data.team`` in the team list responses."""
    return one_row_per_response(_team_rows(api), ("response_id", "position"))


def unwrap_team_details(api: DataFrame) -> DataFrame:
    """One row per team detail response, keyed by the team id its body names."""
    return one_row_per_response(_detail_rows(api))


def unwrap_goal_records(api: DataFrame) -> DataFrame:
    """One row per goal record of each person of the goal list responses."""
    return one_row_per_response(
        _goal_rows(api), ("response_id", "person_position", "goal_position"))


def goals_per_person(api: DataFrame) -> DataFrame:
    """Per goal list response and person: the email and how many goals are listed."""
    rows = goal_persons(api).select(
        "response_id",
        "person_position",
        exact(F.col("person.user_email")).alias("user_email"),
        F.size("person.people_goals").alias("goal_count"),
    ).select(
        "response_id",
        "person_position",
        "user_email",
        F.when(F.col("goal_count") >= 0, F.col("goal_count")).alias("goal_count"),
    )
    return one_row_per_response(rows, ("response_id", "person_position"))


# ---------------------------------------------------------------- keys


def _key_text(record: Column, field: str) -> Column:
    return F.from_json(record, f"{field} string")[field]


def keyed(records: DataFrame, field: str) -> DataFrame:
    """Add ``key`` (the record's integer key or NULL) and ``key_problem``
    ('missing_key' when absent or null, 'bad_key' for any other non-integer)."""
    text = _key_text(F.col("record"), field)
    with_text = records.withColumn("_key_text", text)
    return with_text.withColumn("key", try_integer(F.col("_key_text"))).withColumn(
        "key_problem",
        F.when(F.col("_key_text").isNull(), "missing_key").when(F.col("key").isNull(), "bad_key"),
    ).drop("_key_text")


def keyed_goals(api: DataFrame) -> DataFrame:
    """The goal records with a valid ``key``, once per copy of a replay."""
    return keyed(_goal_rows(api), "goal_id").where(F.col("key").isNotNull())


def batch_records(api: DataFrame) -> DataFrame:
    """Every record of the batch in one table: ``(table_name, key, key_problem,
    requested_at, response_id, p1, p2, record)``, where (requested_at, response_id,
    p1, p2) is the record's position in request order. ``key`` is NULL for records
    whose key fails the key rule. Jobs land this table once and derive every merge
    and report from it, so the response bodies are parsed once per batch. A replayed
    response contributes its records once per copy; winners are unaffected, and
    counts use distinct positions."""
    users = keyed(_user_rows(api), "user_id").select(
        F.lit("users_raw").alias("table_name"), "key", "key_problem", "requested_at",
        "response_id", F.col("position").alias("p1"), F.lit(0).alias("p2"), "record",
    )
    teams = keyed(_team_rows(api), "team_id").select(
        F.lit("teams_raw").alias("table_name"), "key", "key_problem", "requested_at",
        "response_id", F.col("position").alias("p1"), F.lit(0).alias("p2"), "record",
    )
    details = _detail_rows(api).select(
        F.lit("team_members_raw").alias("table_name"),
        F.col("team_id").alias("key"),
        F.when(F.col("team_id").isNull(),
               F.when(_key_text(F.col("record"), "team_id").isNull(), "missing_key")
               .otherwise("bad_key")).alias("key_problem"),
        "requested_at", "response_id", F.lit(0).alias("p1"), F.lit(0).alias("p2"), "record",
    )
    goals = keyed(_goal_rows(api), "goal_id").select(
        F.lit("goals_raw").alias("table_name"), "key", "key_problem", "requested_at",
        "response_id", F.col("person_position").alias("p1"), F.col("goal_position").alias("p2"),
        "record",
    )
    return users.unionByName(teams).unionByName(details).unionByName(goals)


RECORD_ORDER = ["requested_at", "response_id", "p1", "p2"]


def latest_records(records: DataFrame, table: str) -> DataFrame:
    """Per key of ``table``, the last valid record in request order: ``(key,
    requested_at, response_id, p1, p2, record)``."""
    valid = records.where((F.col("table_name") == table) & F.col("key").isNotNull())
    return latest_per_key(valid, "key", RECORD_ORDER, ["requested_at", "response_id", "p1", "p2", "record"])


KIND_OF_TABLE = {"users_raw": "user", "teams_raw": "team", "team_members_raw": "team_detail",
                 "goals_raw": "goal"}


def keyed_record_rejects(api: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Records skipped for a missing or non-integer key, and goal persons without a
    goal list: ``(response_id, kind, person_position, position, reason)``."""
    records = batch_records(api) if records is None else records
    kind = F.col("table_name")
    for table, name in KIND_OF_TABLE.items():
        kind = F.when(F.col("table_name") == table, name).otherwise(kind)
    is_goal = F.col("table_name") == "goals_raw"
    bad = records.where(F.col("key").isNull()).select(
        "response_id",
        kind.alias("kind"),
        F.when(is_goal, F.col("p1")).cast("int").alias("person_position"),
        F.when(is_goal, F.col("p2")).otherwise(F.col("p1")).cast("int").alias("position"),
        F.col("key_problem").alias("reason"),
    )
    no_list = goal_persons(api).where(F.col("person.people_goals").isNull()).select(
        "response_id", F.lit("person").alias("kind"), F.col("person_position").cast("int"),
        F.lit(None).cast("int").alias("position"), F.lit("no_people_goals").alias("reason"),
    )
    return one_row_per_response(
        bad.unionByName(no_list), ("response_id", "kind", "person_position", "position"))


def latest_goal_versions(api: DataFrame) -> DataFrame:
    """From the batch alone, the winning record of each goal across all goal pulls."""
    goals = keyed_goals(api)
    win = latest_per_key(
        goals, "key", ["requested_at", "response_id", "person_position", "goal_position"],
        ["requested_at", "response_id", "goal_status_param", "record"],
    )
    return win.select(
        F.col("key").alias("goal_id"), "requested_at", "response_id", "goal_status_param",
        F.col("record").alias("goal_data"),
    )


def goal_progress_by_team(api: DataFrame) -> DataFrame:
    """Per team and day of pull, how many open goals the team has, for how many of them
    progress is a number, and the average of those. A goal counts once a day, as its last
    record of the day has it."""
    doc = parse_json(F.col("record"), "goal_status string, goal_team_id string, goal_progress string")
    progress = ustrip(exact(F.col("_doc.goal_progress")))
    number = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
    goals = keyed_goals(api)
    last = (
        goals.withColumn("_doc", doc)
        .select(
            F.to_date("requested_at").alias("pull_date"),
            "key",
            F.struct("requested_at", "response_id", "person_position", "goal_position").alias("_at"),
            F.struct(
                try_integer(exact(F.col("_doc.goal_status"))).alias("status"),
                try_integer(exact(F.col("_doc.goal_team_id"))).alias("team_id"),
                F.when(progress.rlike(number), progress.try_cast("double")).alias("progress"),
            ).alias("goal"),
        )
        .groupBy("pull_date", "key")
        .agg(F.max_by("goal", "_at").alias("goal"))
    )
    return (
        last.where((F.col("goal.status") == 1) & F.col("goal.team_id").isNotNull())
        .groupBy(F.col("goal.team_id").alias("team_id"), "pull_date")
        .agg(
            F.count("*").alias("open_goals"),
            F.count("goal.progress").alias("numeric_goals"),
            F.avg("goal.progress").alias("avg_progress"),
        )
    )


# ---------------------------------------------------------------- daily pulls

LISTS = ("user", "team", "goal 1", "goal 2")


def with_pull_list(api: DataFrame) -> DataFrame:
    """Responses with their UTC ``pull_date`` and the list of :data:`LISTS` they are a page
    of, NULL for team details and other requests."""
    kind = endpoint_kind(F.col("url"))
    goals = F.concat_ws(" ", kind, goal_status_param(F.col("url")).cast("string"))
    name = F.when(kind == "goal", goals).otherwise(kind)
    return api.withColumn("pull_date", F.to_date("requested_at")).withColumn(
        "pull_list", F.when(name.isin(*LISTS), name)
    )


def list_calls(api: DataFrame) -> DataFrame:
    """``(pull_date, pull_list, pages, answered)`` per day and list: its pages, and how
    many of them were answered with the list's array. A list is complete if all were."""
    data = parse_whole(F.col("body"), ENVELOPE_SCHEMA)["data"]
    found = (
        F.when(F.col("pull_list") == "user", data["user"].isNotNull())
        .when(F.col("pull_list") == "team", F.startswith(data["team"], F.lit("[")))
        .otherwise(data["goal"].isNotNull())
    )
    answered = (F.col("status") == 200) & F.coalesce(found, F.lit(False))
    pages = (
        with_pull_list(api).where(F.col("pull_list").isNotNull())
        .groupBy("pull_date", "pull_list", "url")
        .agg(F.max(F.coalesce(answered, F.lit(False))).alias("answered"))
    )
    return pages.groupBy("pull_date", "pull_list").agg(
        F.count("*").alias("pages"), F.count_if("answered").alias("answered")
    )


_PAGE = r"(?<=[?&]page=)[0-9]+"


def _page(url: Column) -> Column:
    """The page number in ``url``; a list's first page may go without."""
    return F.coalesce(F.regexp_extract(url, _PAGE, 0).try_cast("int"), F.lit(1))


def next_list_pages(pages: DataFrame, answers: DataFrame) -> DataFrame:
    """The ``url`` of the page after each of ``pages`` that lists something new.

    A list ends with a page that has no records, and also where a page begins with the same
    record as an earlier one in ``answers``: then the API gives the whole list at once.
    """
    first = F.coalesce(
        *(F.get_json_object("body", f"$.data.{name}[0]") for name in ("user", "team", "goal"))
    )

    def listed(df: DataFrame) -> DataFrame:
        return df.select(
            "url", _page(F.col("url")).alias("page"), F.md5(first).alias("first"),
            F.regexp_replace("url", r"[?&]page=[0-9]+", "").alias("list"),
        ).where("first is not null")

    earlier = listed(answers).groupBy("list", "first").agg(F.min("page").alias("begins"))
    following = F.when(
        F.col("url").rlike(_PAGE), F.regexp_replace("url", F.lit(_PAGE), (F.col("page") + 1).cast("string"))
    ).otherwise(F.concat("url", F.when(F.contains("url", F.lit("?")), "&").otherwise("?"), F.lit("page=2")))
    return (
        listed(pages).join(earlier, ["list", "first"]).where("page = begins")
        .select(following.alias("url"))
    )


def without_list_ends(answers: DataFrame) -> DataFrame:
    """``answers`` without the "not found" that some APIs give behind a list's last page."""
    behind = (F.col("status") == 404) & (_page(F.col("url")) > 1)
    return answers.where(~F.coalesce(behind, F.lit(False)))


def complete_pulls(api: DataFrame, calls: DataFrame, teams_raw: DataFrame) -> DataFrame:
    """The responses of ``api`` that may land: pages of complete lists and, on days with a
    complete team list, the details of the teams landed by then."""
    complete = calls.where("pages = answered").select("pull_date", "pull_list")
    dated = with_pull_list(api)
    pages = dated.join(complete, ["pull_date", "pull_list"], "left_semi")
    listed = keyed(_team_rows(pages.where("pull_list = 'team'")), "team_id")
    known = (
        listed.where(F.col("key").isNotNull())
        .select(F.col("key").alias("team_id"), F.to_date("requested_at").alias("since"))
        .unionByName(teams_raw.select("team_id", F.lit("0001-01-01").cast("date").alias("since")))
        .groupBy("team_id")
        .agg(F.min("since").alias("since"))
    )
    details = (
        dated.where(endpoint_kind(F.col("url")) == "team_detail")
        .join(complete.where("pull_list = 'team'").select("pull_date"), "pull_date", "left_semi")
        .withColumn("team_id", requested_team_id(F.col("url")))
        .join(known, "team_id")
        .where(F.col("since") <= F.col("pull_date"))
    )
    return pages.select(*api.columns).unionByName(details.select(*api.columns))


def merge_pulls(raw: dict[str, DataFrame], records: DataFrame) -> DataFrame:
    """All raw tables, as ``(table_name, key, datetime_load, payload)``, after merging the
    ``records`` of one or more daily pulls. A new key is loaded at the start of the first
    day that has it."""
    old = None
    for table, (key, payload) in RAW_TABLES.items():
        part = raw[table].select(
            F.lit(table).alias("table_name"), F.col(key).alias("key"), "datetime_load",
            F.col(payload).alias("payload"),
        )
        old = part if old is None else old.unionByName(part)
    new = records.where(F.col("key").isNotNull()).groupBy("table_name", "key").agg(
        F.max_by("record", F.struct(*RECORD_ORDER)).alias("_new"),
        F.min(F.to_date("requested_at")).cast("timestamp_ntz").alias("_first"),
    )
    return old.join(new, ["table_name", "key"], "full_outer").select(
        "table_name", "key",
        F.coalesce("datetime_load", "_first").alias("datetime_load"),
        F.coalesce("_new", "payload").alias("payload"),
    )


# ---------------------------------------------------------------- merges


def upsert_raw(target: DataFrame, records: DataFrame, table: str, load_ts: Column,
               buckets: int | None = None) -> DataFrame:
    """The new state of raw table ``table`` after merging the batch's ``records``
    (as :func:`batch_records` gives them). ``buckets``: see :func:`upsert_latest`."""
    key, payload = RAW_TABLES[table]
    latest = latest_records(records, table).select(
        F.col("key").alias(key), F.col("record").alias(payload)
    )
    return upsert_latest(target, latest, key, payload, load_ts, buckets=buckets)


def okr_ingest_state(
    raw: dict[str, DataFrame], records: DataFrame, load_ts: Column
) -> DataFrame:
    """All four new raw states as ``(table_name, key, datetime_load, payload)``."""
    out = None
    for table, (key, payload) in RAW_TABLES.items():
        state = upsert_raw(raw[table], records, table, load_ts).select(
            F.lit(table).alias("table_name"), F.col(key).alias("key"), "datetime_load",
            F.col(payload).alias("payload"),
        )
        out = state if out is None else out.unionByName(state)
    return out


def ingest_load_report(raw: dict[str, DataFrame], records: DataFrame) -> DataFrame:
    """Per raw table: records received, rejected, distinct keys, inserted, updated.

    Records are counted per key (rejected ones under a NULL key) and meet the landed keys
    of all tables in one shuffle.
    """
    brought = records.select("table_name", "key", "response_id", "p1", "p2").distinct().select(
        "table_name", "key", F.lit(1).alias("_rows"), F.lit(False).alias("_landed"))
    rows = brought
    for table, (key, _) in RAW_TABLES.items():
        rows = rows.unionByName(
            raw[table].where(F.col(key).isNotNull()).select(
                F.lit(table).alias("table_name"), F.col(key).alias("key"), F.lit(0).alias("_rows"),
                F.lit(True).alias("_landed"))
        )
    per_key = rows.groupBy("table_name", "key").agg(
        F.sum("_rows").alias("_rows"), F.bool_or("_landed").alias("_landed")).where("_rows > 0")
    valid = F.col("key").isNotNull()
    counts = per_key.groupBy("table_name").agg(
        F.sum("_rows").alias("records"),
        F.sum(F.when(~valid, F.col("_rows"))).alias("rejected"),
        F.count_if(valid).alias("distinct_keys"),
        F.count_if(valid & ~F.col("_landed")).alias("inserted"),
        F.count_if(valid & F.col("_landed")).alias("updated"),
    )
    # A table that the batch brings nothing for has a row of zeros.
    tables = records.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, RAW_TABLES))).alias("table_name"))
    return tables.join(counts, "table_name", "left").select(
        "table_name", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts.columns[1:]))


def keys_missing_from_batch(raw: dict[str, DataFrame], records: DataFrame) -> DataFrame:
    """Landed keys the batch no longer returns (they stay as landed)."""
    out = None
    for table, (key, _) in RAW_TABLES.items():
        brought = records.where((F.col("table_name") == table) & F.col("key").isNotNull()).select(
            "key").distinct()
        landed = raw[table].select(F.col(key).alias("key"), "datetime_load")
        missing = landed.join(brought, "key", "left_anti").select(
            F.lit(table).alias("table_name"), "key", "datetime_load"
        )
        out = missing if out is None else out.unionByName(missing)
    return out


def goal_change_set(goals_raw: DataFrame, api: DataFrame) -> DataFrame:
    """Every goal key classified as 'insert', 'update', 'same' or 'absent' for the
    merge of the batch into goals_raw; documents compare as JSON values."""
    new = latest_goal_versions(api).select(
        "goal_id", canonical_json(F.col("goal_data")).alias("_new")
    )
    old = goals_raw.select("goal_id", canonical_json(F.col("goal_data")).alias("_old"))
    both = old.join(new, "goal_id", "full_outer")
    change = (
        F.when(F.col("_old").isNull(), "insert")
        .when(F.col("_new").isNull(), "absent")
        .when(F.col("_old") == F.col("_new"), "same")
        .otherwise("update")
    )
    return both.select("goal_id", change.alias("change"))


def goal_status_transitions(goals_raw: DataFrame, api: DataFrame) -> DataFrame:
    """Goals whose status in the batch's winning record differs from the landed one."""
    def status(doc: Column) -> Column:
        return try_integer(F.from_json(doc, "goal_status string")["goal_status"], "int")

    new = latest_goal_versions(api).select("goal_id", status(F.col("goal_data")).alias("new_status"))
    old = goals_raw.select("goal_id", status(F.col("goal_data")).alias("old_status"))
    return old.join(new, "goal_id").where(
        ~F.col("old_status").eqNullSafe(F.col("new_status"))
    ).select("goal_id", "old_status", "new_status")


def skipped_team_details(api: DataFrame, team_members_raw: DataFrame) -> DataFrame:
    """Failed team detail requests (skipped by the ingest), whether the team's member
    document stays as previously landed, and whether a later request recovered it."""
    one = api.withColumn("_kind", endpoint_kind(F.col("url")))
    failed = one.where((F.col("_kind") == "team_detail") & (F.col("status") != 200))
    recovered = (
        one.where((F.col("_kind") == "team_detail") & (F.col("status") == 200)
                  & F.col("body").isNotNull() & is_valid_json(F.col("body")))
        .select("url").distinct().withColumn("recovered", F.lit(True))
    )
    landed = team_members_raw.select(F.col("team_id").alias("_tid")).distinct().withColumn(
        "landed", F.lit(True)
    )
    out = one_row_per_response(failed.select(
        "response_id", requested_team_id(F.col("url")).alias("requested_team_id"), "status", "url"
    ))
    out = out.join(recovered, "url", "left").join(
        landed, out["requested_team_id"] == landed["_tid"], "left"
    )
    return out.select(
        "response_id", "requested_team_id", "status",
        F.coalesce(F.col("landed"), F.lit(False)).alias("landed"),
        F.coalesce(F.col("recovered"), F.lit(False)).alias("recovered"),
    )


def plan_team_detail_requests(
    teams_raw: DataFrame, api: DataFrame, base_url: str = "https://okr.example.org/api"
) -> DataFrame:
    """One detail request per team key landed or listed in this batch. The access
    token is added by the transport, never stored in the URL."""
    listed = keyed(_team_rows(api), "team_id").where(F.col("key").isNotNull())
    keys = teams_raw.select("team_id").unionByName(listed.select(F.col("key").alias("team_id")))
    return keys.distinct().select(
        "team_id", F.concat(F.lit(base_url + "/team/"), F.col("team_id").cast("string")).alias("url")
    )
