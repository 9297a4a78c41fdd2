"""OKR raw tables to the five typed tables, their key checks and reports.

Each typed table is one scan of its raw table, one JSON parse with string leaves
and native casts; there is no shuffle. Value rules are those of
:mod:`rawform.functions.json`: text leaves are kept as given, integers and epochs
must be integers (or integer text) and decimals numbers (or numeric text); a present
value that breaks its rule fails the query, as the refresh must not publish a table
with silently lost values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rawform.functions.json import (
    decimal_ok,
    epoch_ok,
    exact,
    field_present,
    integer_ok,
    json_kind,
    json_text_at,
    parse_json,
    read_decimal,
    read_epoch,
    read_integer,
    try_integer,
)
from rawform.functions.text import ustrip
from rawform.operators.checks import duplicate_keys, orphan_keys, row_counts
from rawform.operators.hierarchy import walk_parents
from rawform.sources.tables import RAW_TABLES


@dataclass(frozen=True)
class Field:
    """One typed column read from a JSON field.

    ``rule`` is 'text', 'int', 'bigint', 'epoch', 'decimal' or 'name' (the ``name``
    field of an object; NULL when the value is not an object).
    """

    column: str
    rule: str
    source: str | None = None

    @property
    def field(self) -> str:
        return self.source or self.column

    def leaf(self) -> str:
        kind = "struct<name: string>" if self.rule == "name" else "string"
        return f"`{self.field}` {kind}"

    def value(self, parsed: Column) -> Column:
        """The field's text, numbers as the document has them."""
        value = parsed[self.field]
        return exact(value["name"] if self.rule == "name" else value)

    def read(self, parsed: Column, where: str) -> Column:
        value = self.value(parsed)
        label = f"{where}.{self.field}"
        if self.rule in ("text", "name"):
            return value.alias(self.column)
        if self.rule in ("int", "bigint"):
            return read_integer(value, label, self.rule).alias(self.column)
        if self.rule == "epoch":
            return read_epoch(value, label).alias(self.column)
        if self.rule == "decimal":
            return read_decimal(value, label).alias(self.column)
        raise ValueError(f"unknown rule {self.rule}")

    def ok(self, value: Column) -> Column:
        if self.rule in ("int", "bigint"):
            return integer_ok(value, self.rule)
        if self.rule == "epoch":
            return epoch_ok(value)
        if self.rule == "decimal":
            return decimal_ok(value)
        return F.lit(True)

    @property
    def checked(self) -> bool:
        return self.rule in ("int", "bigint", "epoch", "decimal")


def _schema(fields: list[Field]) -> str:
    return ", ".join(f.leaf() for f in fields)


USER_FIELDS = [
    Field("email", "text"),
    Field("org_id", "int"),
    Field("status", "text"),
    Field("create_at", "epoch"),
    Field("external_id", "text"),
    Field("created_from", "text"),
    Field("last_visited_at", "epoch"),
]

TEAM_FIELDS = [
    Field("team_name", "text"),
    Field("team_type", "text"),
    Field("created_at", "epoch"),
    Field("team_owner", "bigint"),
    Field("updated_at", "epoch"),
    Field("external_id", "text"),
    Field("created_from", "text"),
    Field("parent_team_id", "text"),
]

MEMBER_FIELDS = [
    Field("id", "bigint"),
    Field("email", "text"),
    Field("last_name", "text"),
    Field("team_role", "text"),
    Field("first_name", "text"),
]

GOAL_FIELDS = [
    Field("goal_id", "bigint"),
    Field("goal_name", "text"),
    Field("goal_type_name", "name", "goal_type"),
    Field("goal_owner", "bigint"),
    Field("goal_status", "int"),
    Field("goal_team_id", "bigint"),
    Field("goal_progress", "text"),
    Field("goal_create_at", "epoch"),
    Field("goal_narrative", "text"),
    Field("goal_team_name", "text"),
    Field("goal_created_by", "bigint"),
    Field("goal_permission", "text"),
    Field("goal_start_date", "epoch"),
    Field("goal_updated_by", "bigint"),
    Field("goal_modified_at", "epoch"),
    Field("goal_target_date", "epoch"),
    Field("goal_owner_full_name", "text"),
]

METRIC_FIELDS = [
    Field("metric_id", "bigint"),
    Field("metric_name", "text"),
    Field("metric_unit", "name"),
    Field("metric_owner", "bigint"),
    Field("metric_target", "decimal"),
    Field("metric_create_at", "epoch"),
    Field("metric_created_by", "bigint"),
    Field("metric_updated_by", "bigint"),
    Field("metric_last_update", "epoch"),
    Field("metric_next_update", "epoch"),
    Field("metric_source_from", "text"),
    Field("metric_initial_data", "decimal"),
    Field("metric_progress_type", "name"),
    Field("metric_achieve_target", "decimal"),
    Field("metric_update_interval", "name"),
    Field("metric_update_interval_day", "text"),
]


def _project(raw: DataFrame, payload: str, fields: list[Field], keep: list[Column],
             where: str) -> DataFrame:
    parsed = parse_json(F.col(payload), _schema(fields))
    staged = raw.select(*keep, parsed.alias("_doc"))
    kept = [c for c in staged.columns if c != "_doc"]
    return staged.select(*kept, *[f.read(F.col("_doc"), where) for f in fields])


def build_users(users_raw: DataFrame) -> DataFrame:
    """Typed users; ``user_id`` is the raw key column."""
    return _project(users_raw, "user_data", USER_FIELDS, [F.col("user_id")], "users")


def build_teams(teams_raw: DataFrame) -> DataFrame:
    """Typed teams; ``parent_team_id`` stays text as given."""
    return _project(teams_raw, "team_data", TEAM_FIELDS, [F.col("team_id")], "teams")


def build_goals(goals_raw: DataFrame) -> DataFrame:
    """Typed goals; ``goal_id`` comes from the document, not the key column."""
    parsed = parse_json(F.col("goal_data"), _schema(GOAL_FIELDS))
    return goals_raw.select(parsed.alias("_doc")).select(
        *[f.read(F.col("_doc"), "goals") for f in GOAL_FIELDS]
    )


def _element_array(raw: DataFrame, key: str, payload: str, array_field: str,
                   fields: list[Field]) -> DataFrame:
    """``(key, _elems)``: the parsed elements of ``array_field``. An absent array or
    ``[]`` gives no elements; JSON null, a non-array or a non-object element fails."""
    text = parse_json(F.col(payload), f"`{array_field}` string")[array_field]
    staged = raw.select(F.col(key), F.col(payload), text.alias("_text"))
    elems = F.from_json(F.col("_text"), f"array<struct<{_schema(fields).replace('` ', '`: ')}>>")
    bad_shape = (
        (F.col("_text").isNull() & field_present(F.col(payload), array_field))
        | (F.col("_text").isNotNull() & (elems.isNull() | ~F.startswith(F.col("_text"), F.lit("["))))
        | F.exists(F.coalesce(elems, F.array()), lambda e: e.isNull())
    )
    checked = F.when(
        bad_shape,
        F.raise_error(F.concat(F.lit(f"{array_field} is not an array of objects for key "),
                               F.col(key).cast("string"))),
    ).otherwise(elems)
    return staged.select(F.col(key), checked.alias("_elems"))


def build_team_members(team_members_raw: DataFrame) -> DataFrame:
    """One typed row per element of each team's member list; repeats are kept."""
    arrays = _element_array(team_members_raw, "team_id", "team_member_data", "team_members",
                            MEMBER_FIELDS)
    rows = arrays.select("team_id", F.explode("_elems").alias("_doc"))
    return rows.select("team_id", *[f.read(F.col("_doc"), "team_members") for f in MEMBER_FIELDS])


def build_metrics(goals_raw: DataFrame) -> DataFrame:
    """One typed row per element of each goal's metric list; ``goal_id`` is the key
    column."""
    arrays = _element_array(goals_raw, "goal_id", "goal_data", "goal_metrics", METRIC_FIELDS)
    rows = arrays.select("goal_id", F.explode("_elems").alias("_doc"))
    return rows.select("goal_id", *[f.read(F.col("_doc"), "metrics") for f in METRIC_FIELDS])


def typed_tables(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "users": build_users(raw["users_raw"]),
        "teams": build_teams(raw["teams_raw"]),
        "team_members": build_team_members(raw["team_members_raw"]),
        "goals": build_goals(raw["goals_raw"]),
        "metrics": build_metrics(raw["goals_raw"]),
    }


# ---------------------------------------------------------------- key checks

PRIMARY_KEYS = [
    ("pk_users", "users", "user_id"),
    ("pk_teams", "teams", "team_id"),
    ("pk_goals", "goals", "goal_id"),
    ("pk_metrics", "metrics", "metric_id"),
]

# (name, child table, child column, parent table, parent column)
FOREIGN_KEYS = [
    ("fk_users_raw", "users", "user_id", "users_raw", "user_id"),
    ("fk_teams_raw", "teams", "team_id", "teams_raw", "team_id"),
    ("fk_goals_raw", "goals", "goal_id", "goals_raw", "goal_id"),
    ("fk_metrics_raw", "metrics", "goal_id", "goals_raw", "goal_id"),
    ("fk_metrics_goals", "metrics", "goal_id", "goals", "goal_id"),
    ("fk_goals_owner", "goals", "goal_owner", "users", "user_id"),
    ("fk_goals_team", "goals", "goal_team_id", "teams", "team_id"),
]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def primary_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, key_value, occurrences)`` for duplicated or NULL keys."""
    return duplicate_keys(tables, {table: key for _, table, key in PRIMARY_KEYS})


def foreign_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """``(fk_name, child_value, child_rows)`` for child values without a parent."""
    return orphan_keys(tables, FOREIGN_KEYS)


def key_check_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per check: ``(check_name, violations)``, violations being distinct
    offending key values (NULL counting as one); all eleven checks always appear."""
    names = {table: name for name, table, _ in PRIMARY_KEYS}
    check_of = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    pk = primary_key_report(tables).select(check_of[F.col("table_name")].alias("check_name"))
    fk = foreign_key_report(tables).select(F.col("fk_name").alias("check_name"))
    counts = pk.unionByName(fk).groupBy("check_name").agg(F.count("*").alias("violations"))
    all_checks = F.array(*[F.lit(n) for n in [*names.values(), *(name for name, *_ in FOREIGN_KEYS)]])
    base = counts.sparkSession.range(1).select(F.explode(all_checks).alias("check_name"))
    return base.join(counts, "check_name", "left").select(
        "check_name", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations")
    )


# ---------------------------------------------------------------- reports


def raw_table_row_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Row count of each raw table (0 for an empty one), the probe run before loads."""
    return row_counts({t: raw[t] for t in RAW_TABLES})


def _failures(df: DataFrame, table: str, key: str, payload: str, fields: list[Field],
              prefix: Column | None = None) -> DataFrame:
    """Rows ``(table_name, source_key, field, path)`` for values failing their rule."""
    checked = [f for f in fields if f.checked]
    flags = F.array(*[
        F.when(~f.ok(f.value(F.col("_doc"))), F.lit(f.field)) for f in checked
    ])
    extra = [prefix.alias("_prefix")] if prefix is not None else []
    out = df.select(F.col(key).alias("source_key"), F.col(payload), *extra,
                    F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("_field"))
    path = F.col("_field") if prefix is None else F.concat(F.col("_prefix"), F.lit("."), F.col("_field"))
    return out.select(F.lit(table).alias("table_name"), "source_key", path.alias("field"), payload)


def cast_failure_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Every landed value the typed tables would fail to cast: ``(table_name,
    source_key, field, value)`` with the field's JSON path and the value's JSON text.
    Empty output means the refresh can cast everything."""
    parts = []
    top = [("users", "users_raw", USER_FIELDS), ("teams", "teams_raw", TEAM_FIELDS),
           ("goals", "goals_raw", GOAL_FIELDS)]
    for table, raw_name, fields in top:
        key, payload = RAW_TABLES[raw_name]
        parsed = raw[raw_name].select(
            key, payload, parse_json(F.col(payload), _schema(fields)).alias("_doc"))
        parts.append(_failures(parsed, table, key, payload, fields))
    nested = [("team_members", "team_members_raw", "team_members", MEMBER_FIELDS),
              ("metrics", "goals_raw", "goal_metrics", METRIC_FIELDS)]
    for table, raw_name, array_field, fields in nested:
        key, payload = RAW_TABLES[raw_name]
        text = parse_json(F.col(payload), f"`{array_field}` string")[array_field]
        elems = F.from_json(text, f"array<struct<{_schema(fields).replace('` ', '`: ')}>>")
        exploded = raw[raw_name].select(key, payload, F.posexplode(elems).alias("_pos", "_doc"))
        prefix = F.concat(F.lit(array_field + "["), F.col("_pos").cast("string"), F.lit("]"))
        parts.append(_failures(exploded.where(F.col("_doc").isNotNull()), table, key, payload,
                               fields, prefix))
    fails = _union([
        p.select("table_name", "source_key", "field", F.col(p.columns[-1]).alias("_payload"))
        for p in parts
    ])
    value = json_text_at(F.col("_payload"), F.concat(F.lit("$."), F.col("field")))
    return fails.select("table_name", "source_key", "field", value.alias("value"))


def payload_shape_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw table and top-level field: documents carrying it, documents where it is
    JSON null, and the sorted distinct JSON kinds of its non-null values."""
    parts = []
    for table, (_, payload) in RAW_TABLES.items():
        docs = raw[table].select(F.try_parse_json(F.col(payload)).alias("_v"))
        fields = docs.lateralJoin(
            docs.sparkSession.tvf.variant_explode(F.col("_v").outer())
        ).select("key", json_kind(F.col("value")).alias("_kind"))
        parts.append(
            fields.groupBy(F.col("key").alias("field")).agg(
                F.count("*").alias("documents"),
                F.count_if(F.col("_kind") == "null").alias("null_values"),
                F.sort_array(F.collect_set(F.when(F.col("_kind") != "null", F.col("_kind")))).alias("kinds"),
            ).select(F.lit(table).alias("table_name"), "field", "documents", "null_values", "kinds")
        )
    return _union(parts)


def goals_enriched(raw: dict[str, DataFrame]) -> DataFrame:
    """Goals with their owner's email and their team's name; orphans kept. Users and
    teams are unique per key, so the left joins never repeat a goal; a hot owner or
    team is split by AQE's skew-join handling."""
    goals = build_goals(raw["goals_raw"]).select(
        "goal_id", "goal_name", "goal_status", "goal_owner", "goal_team_id")
    users = build_users(raw["users_raw"]).select(
        F.col("user_id").alias("goal_owner"), F.col("email").alias("owner_email"))
    teams = build_teams(raw["teams_raw"]).select(
        F.col("team_id").alias("goal_team_id"), "team_name")
    return goals.join(users, "goal_owner", "left").join(teams, "goal_team_id", "left").select(
        "goal_id", "goal_name", "goal_status", "goal_owner", "owner_email", "goal_team_id",
        "team_name")


def goal_metrics_summary(goals_raw: DataFrame) -> DataFrame:
    """Per landed goal: metric count, earliest next update and distinct unit names."""
    arrays = _element_array(goals_raw, "goal_id", "goal_data", "goal_metrics", METRIC_FIELDS)
    elems = F.coalesce(F.col("_elems"), F.array())
    next_field = next(f for f in METRIC_FIELDS if f.column == "metric_next_update")
    return arrays.select(
        "goal_id",
        F.size(elems).cast("int").alias("metric_count"),
        F.array_min(F.transform(elems, lambda e: next_field.read(e, "metrics"))).alias("next_update"),
        F.size(F.array_distinct(F.filter(F.transform(elems, lambda e: exact(e["metric_unit"]["name"])),
                                         lambda u: u.isNotNull()))).cast("int").alias("distinct_units"),
    )


def goals_per_owner(goals_raw: DataFrame, users_raw: DataFrame) -> DataFrame:
    """Per goal owner (NULL owners as one row): open, closed and other goals, and
    whether the owner is a known user. Goals are aggregated per owner before the
    lookup, so an owner of a large share of goals is one row in the join."""
    goals = build_goals(goals_raw).select("goal_owner", "goal_status")
    per_owner = goals.groupBy("goal_owner").agg(
        F.count_if(F.col("goal_status") == 1).alias("open_goals"),
        F.count_if(F.col("goal_status") == 2).alias("closed_goals"),
        F.count_if(~F.coalesce(F.col("goal_status").isin(1, 2), F.lit(False))).alias("other_goals"),
    )
    users = users_raw.select(F.col("user_id").alias("goal_owner")).distinct().withColumn(
        "known_owner", F.lit(True))
    return per_owner.join(users, "goal_owner", "left").select(
        "goal_owner", "open_goals", "closed_goals", "other_goals",
        F.coalesce(F.col("known_owner"), F.lit(False)).alias("known_owner"))


def user_team_memberships(team_members_raw: DataFrame, users_raw: DataFrame) -> DataFrame:
    """Per (user, team): sorted distinct roles, member entries, and whether the user
    is in the user directory."""
    members = build_team_members(team_members_raw).where(F.col("id").isNotNull())
    per_pair = members.groupBy(F.col("id").alias("user_id"), "team_id").agg(
        F.sort_array(F.collect_set("team_role")).alias("roles"), F.count("*").alias("entries"))
    users = users_raw.select("user_id").distinct().withColumn("known_user", F.lit(True))
    return per_pair.join(users, "user_id", "left").select(
        "user_id", "team_id", "roles", "entries",
        F.coalesce(F.col("known_user"), F.lit(False)).alias("known_user"))


def team_member_counts(team_members_raw: DataFrame) -> DataFrame:
    """Per landed team: member entries, distinct member ids, entries without email."""
    arrays = _element_array(team_members_raw, "team_id", "team_member_data", "team_members",
                            MEMBER_FIELDS)
    elems = F.coalesce(F.col("_elems"), F.array())
    id_field = MEMBER_FIELDS[0]
    ids = F.filter(F.transform(elems, lambda e: id_field.read(e, "team_members")),
                   lambda i: i.isNotNull())
    return arrays.select(
        "team_id",
        F.size(elems).cast("int").alias("member_rows"),
        F.size(F.array_distinct(ids)).cast("int").alias("distinct_members"),
        F.size(F.filter(elems, lambda e: e["email"].isNull())).cast("int").alias("missing_email"),
    )


def overdue_metrics(goals_raw: DataFrame, as_of: Column) -> DataFrame:
    """Metrics of open goals whose next update is before ``as_of``, with whole days
    overdue (rounded down)."""
    metrics = build_metrics(goals_raw).select(
        "goal_id", "metric_id", "metric_name", "metric_next_update")
    open_goals = build_goals(goals_raw).where(F.col("goal_status") == 1).select("goal_id").distinct()
    due = metrics.where(F.col("metric_next_update") < as_of).join(open_goals, "goal_id", "left_semi")
    seconds = F.unix_seconds(as_of) - F.unix_seconds(F.col("metric_next_update"))
    return due.select("goal_id", "metric_id", "metric_name", "metric_next_update",
                      F.floor(seconds / 86400).cast("int").alias("days_overdue"))


def member_email_mismatches(team_members_raw: DataFrame, users_raw: DataFrame) -> DataFrame:
    """Member entries whose email differs from the directory's beyond case and padding."""
    members = build_team_members(team_members_raw).where(
        F.col("id").isNotNull() & F.col("email").isNotNull()
    ).select("team_id", F.col("id").alias("user_id"), F.col("email").alias("member_email"))
    users = build_users(users_raw).where(F.col("email").isNotNull()).select(
        "user_id", F.col("email").alias("user_email"))
    both = members.join(users, "user_id")
    differs = F.lower(ustrip(F.col("member_email"))) != F.lower(ustrip(F.col("user_email")))
    return both.where(differs).select(
        "team_id", "user_id", "member_email", "user_email").distinct()


# ---------------------------------------------------------------- team hierarchy


def team_edges(teams_raw: DataFrame) -> DataFrame:
    """``(node, parent)`` per landed team: the parent is parent_team_id read as an
    integer after stripping white space; '', null, absent or other text is no parent."""
    parent = F.from_json(F.col("team_data"), "parent_team_id string")["parent_team_id"]
    return teams_raw.select(F.col("team_id").alias("node"), try_integer(parent).alias("parent"))


def team_ancestry(teams_raw: DataFrame) -> DataFrame:
    """Every ancestor reached by walking each team's parent links, with its depth."""
    walk = walk_parents(team_edges(teams_raw))
    return walk.ancestors.select(
        F.col("node").alias("team_id"), F.col("ancestor").alias("ancestor_id"),
        F.col("depth").cast("int"))


def broken_team_parents(teams_raw: DataFrame) -> DataFrame:
    """Teams whose parent chain ends at a missing team or loops, and where."""
    walk = walk_parents(team_edges(teams_raw))
    return walk.broken.select(
        F.col("node").alias("team_id"), "problem", F.col("at_node").alias("at_team"))


def team_goal_rollup(teams_raw: DataFrame, goals_raw: DataFrame) -> DataFrame:
    """Per landed team: its own goals and those of its whole subtree. Goals are
    counted per team first, so the ancestry pairs only meet one row per team."""
    teams = teams_raw.select("team_id").distinct()
    direct = build_goals(goals_raw).where(F.col("goal_team_id").isNotNull()).groupBy(
        F.col("goal_team_id").alias("team_id")).agg(F.count("*").alias("direct_goals"))
    direct = direct.join(teams, "team_id", "left_semi")
    below = team_ancestry(teams_raw).join(direct, "team_id").groupBy(
        F.col("ancestor_id").alias("team_id")).agg(F.sum("direct_goals").alias("_below"))
    out = teams.join(direct, "team_id", "left").join(below, "team_id", "left")
    own = F.coalesce(F.col("direct_goals"), F.lit(0))
    return out.select(
        "team_id", own.cast("bigint").alias("direct_goals"),
        (own + F.coalesce(F.col("_below"), F.lit(0))).cast("bigint").alias("subtree_goals"))
