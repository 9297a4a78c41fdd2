"""Reference SQL (DuckDB dialect) for OKR queries, over the landed tables registered
as views under their own names; the tests compare the Spark jobs with them.

The JSON value rules are spelled out by the helpers below: an integer is a JSON
integer or a string holding one after trimming; text is the string's value or the
JSON text of any other value.
"""


def _int(doc: str, path: str, kind: str = "BIGINT") -> str:
    v = f"json_extract_string({doc}, '{path}')"
    t = f"json_type({doc}, '{path}')"
    return (f"(CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN CAST({v} AS {kind}) "
            f"WHEN {t} = 'VARCHAR' AND regexp_full_match(trim({v}), '[+-]?[0-9]+') "
            f"THEN CAST(trim({v}) AS {kind}) END)")


def _epoch(doc: str, path: str) -> str:
    return f"to_timestamp({_int(doc, path, 'BIGINT')})"


def _text(doc: str, path: str) -> str:
    return f"json_extract_string({doc}, '{path}')"


def _name(doc: str, path: str) -> str:
    return (f"(CASE WHEN json_type({doc}, '{path}') = 'OBJECT' "
            f"THEN json_extract_string({doc}, '{path}.name') END)")


def _decimal(doc: str, path: str) -> str:
    return f"CAST({_text(doc, path)} AS DECIMAL(38,10))"


RAW_TABLE_ROW_COUNTS_SQL = """
SELECT 'users_raw' AS table_name, COUNT(*) AS row_count FROM users_raw
UNION ALL SELECT 'teams_raw', COUNT(*) FROM teams_raw
UNION ALL SELECT 'team_members_raw', COUNT(*) FROM team_members_raw
UNION ALL SELECT 'goals_raw', COUNT(*) FROM goals_raw
"""

BUILD_USERS_SQL = f"""
SELECT user_id, {_text('user_data', '$.email')} AS email,
       {_int('user_data', '$.org_id', 'INTEGER')} AS org_id,
       {_text('user_data', '$.status')} AS status,
       {_epoch('user_data', '$.create_at')} AS create_at,
       {_text('user_data', '$.external_id')} AS external_id,
       {_text('user_data', '$.created_from')} AS created_from,
       {_epoch('user_data', '$.last_visited_at')} AS last_visited_at
FROM users_raw
"""

BUILD_TEAMS_SQL = f"""
SELECT team_id, {_text('team_data', '$.team_name')} AS team_name,
       {_text('team_data', '$.team_type')} AS team_type,
       {_epoch('team_data', '$.created_at')} AS created_at,
       {_int('team_data', '$.team_owner')} AS team_owner,
       {_epoch('team_data', '$.updated_at')} AS updated_at,
       {_text('team_data', '$.external_id')} AS external_id,
       {_text('team_data', '$.created_from')} AS created_from,
       {_text('team_data', '$.parent_team_id')} AS parent_team_id
FROM teams_raw
"""

BUILD_TEAM_MEMBERS_SQL = f"""
WITH elems AS (
  SELECT team_id, unnest(json_extract(team_member_data, '$.team_members[*]')) AS m
  FROM team_members_raw
)
SELECT team_id, {_int('m', '$.id')} AS id, {_text('m', '$.email')} AS email,
       {_text('m', '$.last_name')} AS last_name, {_text('m', '$.team_role')} AS team_role,
       {_text('m', '$.first_name')} AS first_name
FROM elems
"""

_GOAL_COLUMNS = f"""
       {_int('goal_data', '$.goal_id')} AS goal_id,
       {_text('goal_data', '$.goal_name')} AS goal_name,
       {_name('goal_data', '$.goal_type')} AS goal_type_name,
       {_int('goal_data', '$.goal_owner')} AS goal_owner,
       {_int('goal_data', '$.goal_status', 'INTEGER')} AS goal_status,
       {_int('goal_data', '$.goal_team_id')} AS goal_team_id,
       {_text('goal_data', '$.goal_progress')} AS goal_progress,
       {_epoch('goal_data', '$.goal_create_at')} AS goal_create_at,
       {_text('goal_data', '$.goal_narrative')} AS goal_narrative,
       {_text('goal_data', '$.goal_team_name')} AS goal_team_name,
       {_int('goal_data', '$.goal_created_by')} AS goal_created_by,
       {_text('goal_data', '$.goal_permission')} AS goal_permission,
       {_epoch('goal_data', '$.goal_start_date')} AS goal_start_date,
       {_int('goal_data', '$.goal_updated_by')} AS goal_updated_by,
       {_epoch('goal_data', '$.goal_modified_at')} AS goal_modified_at,
       {_epoch('goal_data', '$.goal_target_date')} AS goal_target_date,
       {_text('goal_data', '$.goal_owner_full_name')} AS goal_owner_full_name"""

BUILD_GOALS_SQL = f"SELECT {_GOAL_COLUMNS}\nFROM goals_raw\n"

BUILD_METRICS_SQL = f"""
WITH elems AS (
  SELECT goal_id, unnest(json_extract(goal_data, '$.goal_metrics[*]')) AS m FROM goals_raw
)
SELECT goal_id, {_int('m', '$.metric_id')} AS metric_id,
       {_text('m', '$.metric_name')} AS metric_name,
       {_name('m', '$.metric_unit')} AS metric_unit,
       {_int('m', '$.metric_owner')} AS metric_owner,
       {_decimal('m', '$.metric_target')} AS metric_target,
       {_epoch('m', '$.metric_create_at')} AS metric_create_at,
       {_int('m', '$.metric_created_by')} AS metric_created_by,
       {_int('m', '$.metric_updated_by')} AS metric_updated_by,
       {_epoch('m', '$.metric_last_update')} AS metric_last_update,
       {_epoch('m', '$.metric_next_update')} AS metric_next_update,
       {_text('m', '$.metric_source_from')} AS metric_source_from,
       {_decimal('m', '$.metric_initial_data')} AS metric_initial_data,
       {_name('m', '$.metric_progress_type')} AS metric_progress_type,
       {_decimal('m', '$.metric_achieve_target')} AS metric_achieve_target,
       {_name('m', '$.metric_update_interval')} AS metric_update_interval,
       {_text('m', '$.metric_update_interval_day')} AS metric_update_interval_day
FROM elems
"""

_TYPED = f"""
users AS ({BUILD_USERS_SQL}),
teams AS ({BUILD_TEAMS_SQL}),
goals AS ({BUILD_GOALS_SQL}),
metrics AS ({BUILD_METRICS_SQL})"""

PRIMARY_KEY_VIOLATIONS_SQL = f"""
WITH {_TYPED}
SELECT 'users' AS table_name, user_id AS key_value, COUNT(*) AS occurrences FROM users
  GROUP BY user_id HAVING COUNT(*) > 1 OR user_id IS NULL
UNION ALL SELECT 'teams', team_id, COUNT(*) FROM teams
  GROUP BY team_id HAVING COUNT(*) > 1 OR team_id IS NULL
UNION ALL SELECT 'goals', goal_id, COUNT(*) FROM goals
  GROUP BY goal_id HAVING COUNT(*) > 1 OR goal_id IS NULL
UNION ALL SELECT 'metrics', metric_id, COUNT(*) FROM metrics
  GROUP BY metric_id HAVING COUNT(*) > 1 OR metric_id IS NULL
"""


def _fk(name: str, child: str, ccol: str, parent: str, pcol: str) -> str:
    return (f"SELECT '{name}' AS fk_name, {ccol} AS child_value, COUNT(*) AS child_rows "
            f"FROM {child} WHERE {ccol} IS NOT NULL AND {ccol} NOT IN "
            f"(SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL) GROUP BY {ccol}")


_FKS = [
    ("fk_users_raw", "users", "user_id", "users_raw", "user_id"),
    ("fk_teams_raw", "teams", "team_id", "teams_raw", "team_id"),
    ("fk_goals_raw", "goals", "goal_id", "goals_raw", "goal_id"),
    ("fk_metrics_raw", "metrics", "goal_id", "goals_raw", "goal_id"),
    ("fk_metrics_goals", "metrics", "goal_id", "goals", "goal_id"),
    ("fk_goals_owner", "goals", "goal_owner", "users", "user_id"),
    ("fk_goals_team", "goals", "goal_team_id", "teams", "team_id"),
]

FOREIGN_KEY_VIOLATIONS_SQL = f"WITH {_TYPED}\n" + "\nUNION ALL ".join(_fk(*fk) for fk in _FKS)

_PKS = [("pk_users", "users", "user_id"), ("pk_teams", "teams", "team_id"),
        ("pk_goals", "goals", "goal_id"), ("pk_metrics", "metrics", "metric_id")]

OKR_REFRESH_JOB_SQL = f"""
WITH {_TYPED},
fk AS ({" UNION ALL ".join(_fk(*fk) for fk in _FKS)}),
pk AS ({" UNION ALL ".join(
    f"SELECT '{n}' AS check_name, {k} FROM {t} GROUP BY {k} HAVING COUNT(*) > 1 OR {k} IS NULL"
    for n, t, k in _PKS)}),
checks AS (SELECT unnest([{", ".join(repr(n) for n, _, _ in _PKS)},
                          {", ".join(repr(f[0]) for f in _FKS)}]) AS check_name)
SELECT c.check_name,
       (SELECT COUNT(*) FROM pk WHERE pk.check_name = c.check_name)
       + (SELECT COUNT(*) FROM fk WHERE fk.fk_name = c.check_name) AS violations
FROM checks c
"""

GOALS_ENRICHED_SQL = f"""
WITH {_TYPED}
SELECT g.goal_id, g.goal_name, g.goal_status, g.goal_owner, u.email AS owner_email,
       g.goal_team_id, t.team_name
FROM goals g
LEFT JOIN users u ON u.user_id = g.goal_owner
LEFT JOIN teams t ON t.team_id = g.goal_team_id
"""

GOALS_PER_OWNER_SQL = f"""
WITH {_TYPED}
SELECT goal_owner,
       COUNT(*) FILTER (WHERE goal_status = 1) AS open_goals,
       COUNT(*) FILTER (WHERE goal_status = 2) AS closed_goals,
       COUNT(*) FILTER (WHERE goal_status IS NULL OR goal_status NOT IN (1, 2)) AS other_goals,
       COALESCE(goal_owner IN (SELECT user_id FROM users_raw), false) AS known_owner
FROM goals
GROUP BY goal_owner
"""

USER_TEAM_MEMBERSHIPS_SQL = f"""
WITH members AS ({BUILD_TEAM_MEMBERS_SQL})
SELECT id AS user_id, team_id,
       list_sort(list(DISTINCT team_role) FILTER (WHERE team_role IS NOT NULL)) AS roles,
       COUNT(*) AS entries,
       id IN (SELECT user_id FROM users_raw) AS known_user
FROM members
WHERE id IS NOT NULL
GROUP BY id, team_id
"""

TEAM_MEMBER_COUNTS_SQL = f"""
WITH elems AS (
  SELECT team_id, unnest(json_extract(team_member_data, '$.team_members[*]')) AS m
  FROM team_members_raw
),
per_team AS (
  SELECT team_id, COUNT(*) AS member_rows, COUNT(DISTINCT {_int('m', '$.id')}) AS distinct_members,
         COUNT(*) FILTER (WHERE json_type(m, '$.email') IS NULL
                             OR json_type(m, '$.email') = 'NULL') AS missing_email
  FROM elems GROUP BY team_id
)
SELECT r.team_id, CAST(COALESCE(p.member_rows, 0) AS INTEGER) AS member_rows,
       CAST(COALESCE(p.distinct_members, 0) AS INTEGER) AS distinct_members,
       CAST(COALESCE(p.missing_email, 0) AS INTEGER) AS missing_email
FROM team_members_raw r LEFT JOIN per_team p ON p.team_id = r.team_id
"""

GOAL_METRICS_SUMMARY_SQL = f"""
WITH elems AS (
  SELECT goal_id, unnest(json_extract(goal_data, '$.goal_metrics[*]')) AS m FROM goals_raw
),
per_goal AS (
  SELECT goal_id, COUNT(*) AS metric_count, MIN({_epoch('m', '$.metric_next_update')}) AS next_update,
         COUNT(DISTINCT {_name('m', '$.metric_unit')}) AS distinct_units
  FROM elems GROUP BY goal_id
)
SELECT r.goal_id, CAST(COALESCE(p.metric_count, 0) AS INTEGER) AS metric_count, p.next_update,
       CAST(COALESCE(p.distinct_units, 0) AS INTEGER) AS distinct_units
FROM goals_raw r LEFT JOIN per_goal p ON p.goal_id = r.goal_id
"""

OVERDUE_METRICS_SQL = f"""
WITH {_TYPED}
SELECT m.goal_id, m.metric_id, m.metric_name, m.metric_next_update,
       CAST(floor((epoch(TIMESTAMPTZ '2026-11-01 00:00:00+00') - epoch(m.metric_next_update))
                  / 86400) AS INTEGER) AS days_overdue
FROM metrics m
WHERE m.metric_next_update < TIMESTAMPTZ '2026-11-01 00:00:00+00'
  AND m.goal_id IN (SELECT goal_id FROM goals WHERE goal_status = 1)
"""

TEAM_ANCESTRY_SQL = f"""
WITH RECURSIVE edges AS (
  SELECT team_id AS node, {_int('team_data', '$.parent_team_id')} AS parent FROM teams_raw
),
walk(team_id, ancestor_id, depth, path, known) AS (
  SELECT e.node, e.parent, 1, [e.node], e.parent IN (SELECT node FROM edges)
  FROM edges e WHERE e.parent IS NOT NULL AND e.parent <> e.node
  UNION ALL
  SELECT w.team_id, e.parent, w.depth + 1, list_append(w.path, w.ancestor_id),
         e.parent IN (SELECT node FROM edges)
  FROM walk w JOIN edges e ON e.node = w.ancestor_id
  WHERE w.known AND e.parent IS NOT NULL
    AND NOT list_contains(list_append(w.path, w.ancestor_id), e.parent)
)
SELECT team_id, ancestor_id, CAST(depth AS INTEGER) AS depth FROM walk
"""

TEAM_GOAL_ROLLUP_SQL = f"""
WITH ancestry AS ({TEAM_ANCESTRY_SQL}),
goals AS ({BUILD_GOALS_SQL}),
direct AS (SELECT goal_team_id AS team_id, COUNT(*) AS n FROM goals
           WHERE goal_team_id IN (SELECT team_id FROM teams_raw) GROUP BY goal_team_id)
SELECT t.team_id, COALESCE(d.n, 0) AS direct_goals,
       COALESCE(d.n, 0) + COALESCE((SELECT SUM(d2.n) FROM ancestry a JOIN direct d2
                                     ON d2.team_id = a.team_id
                                     WHERE a.ancestor_id = t.team_id), 0) AS subtree_goals
FROM (SELECT DISTINCT team_id FROM teams_raw) t LEFT JOIN direct d ON d.team_id = t.team_id
"""

_COUNTED = """
counted AS (
  SELECT DISTINCT ON (response_id) response_id, requested_at, url, body
  FROM api_responses
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
)"""

GATE_API_RESPONSES_SQL = """
WITH one AS (SELECT DISTINCT ON (response_id) * FROM api_responses),
kinds AS (
  SELECT *, CASE WHEN regexp_matches(url, '/user(\\?|$)') THEN '$.data.user'
                 WHEN regexp_matches(url, '/team(/[^/?]+)?(\\?|$)') THEN '$.data.team'
                 WHEN regexp_matches(url, '/goal(\\?|$)') THEN '$.data.goal' END AS path
  FROM one
)
SELECT response_id, url, status,
       CASE WHEN status <> 200 THEN 'status'
            WHEN body IS NULL THEN 'empty_body'
            WHEN NOT json_valid(body) THEN 'bad_json'
            ELSE 'no_envelope' END AS reason
FROM kinds
WHERE status <> 200 OR body IS NULL OR NOT json_valid(body)
   OR path IS NULL OR json_type(body, path) IS NULL OR json_type(body, path) = 'NULL'
"""

GOALS_PER_PERSON_SQL = f"""
WITH {_COUNTED},
persons AS (
  SELECT response_id, unnest(json_extract(body, '$.data.goal[*]')) AS p,
         generate_subscripts(json_extract(body, '$.data.goal[*]'), 1) - 1 AS person_position
  FROM counted WHERE regexp_matches(url, '/goal(\\?|$)')
)
SELECT response_id, CAST(person_position AS INTEGER) AS person_position,
       json_extract_string(p, '$.user_email') AS user_email,
       CAST(CASE WHEN json_type(p, '$.people_goals') = 'ARRAY'
                 THEN json_array_length(p, '$.people_goals') END AS INTEGER) AS goal_count
FROM persons
"""

PLAN_TEAM_DETAIL_REQUESTS_SQL = f"""
WITH {_COUNTED},
listed AS (
  SELECT unnest(json_extract(body, '$.data.team[*]')) AS t
  FROM counted WHERE regexp_matches(url, '/team(\\?|$)')
),
keys AS (
  SELECT team_id FROM teams_raw
  UNION SELECT {_int('t', '$.team_id')} FROM listed WHERE {_int('t', '$.team_id')} IS NOT NULL
)
SELECT team_id, 'https://okr.example.org/api/team/' || CAST(team_id AS VARCHAR) AS url FROM keys
"""

SKIPPED_TEAM_DETAILS_SQL = """
WITH one AS (SELECT DISTINCT ON (response_id) * FROM api_responses)
SELECT response_id,
       CAST(regexp_extract(url, '/team/([^/?]+)', 1) AS BIGINT) AS requested_team_id,
       status,
       CAST(regexp_extract(url, '/team/([^/?]+)', 1) AS BIGINT)
         IN (SELECT team_id FROM team_members_raw) AS landed,
       url IN (SELECT url FROM one WHERE status = 200 AND body IS NOT NULL AND json_valid(body))
         AS recovered
FROM one
WHERE regexp_matches(url, '/team/[^/?]+(\\?|$)') AND status <> 200
"""


# ---------------------------------------------------------------- batch records

_GOAL_PARAM = "TRY_CAST(regexp_extract(url, '[?&]goal_status=([^&#]*)', 1) AS INTEGER)"

_RECORDS = f"""
{_COUNTED.strip()},
user_lists AS (
  SELECT response_id, requested_at, json_extract(body, '$.data.user[*]') AS arr
  FROM counted WHERE regexp_matches(url, '/user(\\?|$)')
),
team_lists AS (
  SELECT response_id, requested_at, json_extract(body, '$.data.team[*]') AS arr
  FROM counted WHERE regexp_matches(url, '/team(\\?|$)')
),
user_records AS (
  SELECT response_id, requested_at, generate_subscripts(arr, 1) - 1 AS position,
         unnest(arr) AS record FROM user_lists
),
team_records AS (
  SELECT response_id, requested_at, generate_subscripts(arr, 1) - 1 AS position,
         unnest(arr) AS record FROM team_lists
),
detail_records AS (
  SELECT response_id, requested_at,
         TRY_CAST(regexp_extract(url, '/team/([^/?#]+)', 1) AS BIGINT) AS requested_team_id,
         json_extract(body, '$.data.team') AS record
  FROM counted
  WHERE regexp_matches(url, '/team/[^/?#]+(\\?|#|$)')
    AND json_type(body, '$.data.team') IS NOT NULL AND json_type(body, '$.data.team') <> 'NULL'
),
persons AS (
  SELECT response_id, requested_at, {_GOAL_PARAM} AS goal_status_param,
         generate_subscripts(json_extract(body, '$.data.goal[*]'), 1) - 1 AS person_position,
         unnest(json_extract(body, '$.data.goal[*]')) AS person
  FROM counted WHERE regexp_matches(url, '/goal(\\?|$)')
),
goal_records AS (
  SELECT response_id, requested_at, goal_status_param, person_position,
         json_extract_string(person, '$.user_email') AS user_email,
         generate_subscripts(json_extract(person, '$.people_goals[*]'), 1) - 1 AS goal_position,
         unnest(json_extract(person, '$.people_goals[*]')) AS record
  FROM persons
  WHERE json_type(person, '$.people_goals') = 'ARRAY'
),
records AS (
  SELECT 'users_raw' AS table_name, {_int('record', '$.user_id')} AS key,
         json_type(record, '$.user_id') AS key_type, requested_at, response_id,
         position AS p1, 0 AS p2, record FROM user_records
  UNION ALL
  SELECT 'teams_raw', {_int('record', '$.team_id')}, json_type(record, '$.team_id'),
         requested_at, response_id, position, 0, record FROM team_records
  UNION ALL
  SELECT 'team_members_raw', {_int('record', '$.team_id')}, json_type(record, '$.team_id'),
         requested_at, response_id, 0, 0, record FROM detail_records
  UNION ALL
  SELECT 'goals_raw', {_int('record', '$.goal_id')}, json_type(record, '$.goal_id'),
         requested_at, response_id, person_position, goal_position, record FROM goal_records
),
latest AS (
  SELECT table_name, key, arg_max(record, (requested_at, response_id, p1, p2)) AS record
  FROM records WHERE key IS NOT NULL GROUP BY table_name, key
)"""

UNWRAP_USER_RECORDS_SQL = f"""
WITH {_RECORDS}
SELECT response_id, requested_at, CAST(position AS INTEGER) AS position, record FROM user_records
"""

UNWRAP_TEAM_RECORDS_SQL = f"""
WITH {_RECORDS}
SELECT response_id, requested_at, CAST(position AS INTEGER) AS position, record FROM team_records
"""

UNWRAP_TEAM_DETAILS_SQL = f"""
WITH {_RECORDS}
SELECT response_id, requested_at, requested_team_id, {_int('record', '$.team_id')} AS team_id,
       record
FROM detail_records
"""

UNWRAP_GOAL_RECORDS_SQL = f"""
WITH {_RECORDS}
SELECT response_id, requested_at, goal_status_param, CAST(person_position AS INTEGER) AS person_position,
       CAST(goal_position AS INTEGER) AS goal_position, user_email, record
FROM goal_records
"""

LATEST_GOAL_VERSIONS_SQL = f"""
WITH {_RECORDS}
SELECT key AS goal_id,
       arg_max(requested_at, (requested_at, response_id, person_position, goal_position)) AS requested_at,
       arg_max(response_id, (requested_at, response_id, person_position, goal_position)) AS response_id,
       arg_max(goal_status_param, (requested_at, response_id, person_position, goal_position))
         AS goal_status_param,
       arg_max(record, (requested_at, response_id, person_position, goal_position)) AS goal_data
FROM (SELECT *, {_int('record', '$.goal_id')} AS key FROM goal_records)
WHERE key IS NOT NULL
GROUP BY key
"""


def _upsert(table: str, key: str, payload: str) -> str:
    return f"""
SELECT COALESCE(t.datetime_load, TIMESTAMP '2026-11-01 00:00:00') AS datetime_load,
       COALESCE(t.{key}, l.key) AS {key}, COALESCE(l.record, t.{payload}) AS {payload}
FROM {table} t FULL OUTER JOIN (SELECT key, record FROM latest WHERE table_name = '{table}') l
  ON t.{key} = l.key"""


UPSERT_USERS_RAW_SQL = f"WITH {_RECORDS}" + _upsert("users_raw", "user_id", "user_data")
UPSERT_TEAMS_RAW_SQL = f"WITH {_RECORDS}" + _upsert("teams_raw", "team_id", "team_data")
UPSERT_TEAM_MEMBERS_RAW_SQL = f"WITH {_RECORDS}" + _upsert(
    "team_members_raw", "team_id", "team_member_data")
UPSERT_GOALS_RAW_SQL = f"WITH {_RECORDS}" + _upsert("goals_raw", "goal_id", "goal_data")

_RAW = [("users_raw", "user_id", "user_data"), ("teams_raw", "team_id", "team_data"),
        ("team_members_raw", "team_id", "team_member_data"), ("goals_raw", "goal_id", "goal_data")]

OKR_INGEST_JOB_SQL = f"WITH {_RECORDS}\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {k} AS key, datetime_load, {p} AS payload FROM ({_upsert(t, k, p)})"
    for t, k, p in _RAW)

KEYED_RECORD_REJECTS_SQL = f"""
WITH {_RECORDS}
SELECT response_id,
       CASE table_name WHEN 'users_raw' THEN 'user' WHEN 'teams_raw' THEN 'team'
            WHEN 'team_members_raw' THEN 'team_detail' ELSE 'goal' END AS kind,
       CAST(CASE WHEN table_name = 'goals_raw' THEN p1 END AS INTEGER) AS person_position,
       CAST(CASE WHEN table_name = 'goals_raw' THEN p2 ELSE p1 END AS INTEGER) AS position,
       CASE WHEN key_type IS NULL OR key_type = 'NULL' THEN 'missing_key' ELSE 'bad_key' END AS reason
FROM records WHERE key IS NULL
UNION ALL
SELECT response_id, 'person', CAST(person_position AS INTEGER), NULL, 'no_people_goals'
FROM persons
WHERE json_type(person, '$.people_goals') IS NULL OR json_type(person, '$.people_goals') = 'NULL'
"""

INGEST_LOAD_REPORT_SQL = f"WITH {_RECORDS}\n" + "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, COUNT(*) AS records,
       COUNT(*) FILTER (WHERE key IS NULL) AS rejected,
       COUNT(DISTINCT key) AS distinct_keys,
       COUNT(DISTINCT key) FILTER (WHERE key NOT IN (SELECT {k} FROM {t})) AS inserted,
       COUNT(DISTINCT key) FILTER (WHERE key IN (SELECT {k} FROM {t})) AS updated
FROM records WHERE table_name = '{t}'""" for t, k, _ in _RAW)

KEYS_MISSING_FROM_BATCH_SQL = f"WITH {_RECORDS}\n" + "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, {k} AS key, datetime_load FROM {t}
WHERE {k} NOT IN (SELECT key FROM records WHERE table_name = '{t}' AND key IS NOT NULL)"""
                                                                       for t, k, _ in _RAW)

GOAL_STATUS_TRANSITIONS_SQL = f"""
WITH {_RECORDS},
new AS (SELECT key AS goal_id, {_int('record', '$.goal_status', 'INTEGER')} AS new_status
        FROM latest WHERE table_name = 'goals_raw'),
old AS (SELECT goal_id, {_int('goal_data', '$.goal_status', 'INTEGER')} AS old_status FROM goals_raw)
SELECT old.goal_id, old_status, new_status FROM old JOIN new ON old.goal_id = new.goal_id
WHERE old_status IS DISTINCT FROM new_status
"""

PAYLOAD_SHAPE_REPORT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, field, COUNT(*) AS documents,
       COUNT(*) FILTER (WHERE kind = 'null') AS null_values,
       COALESCE(list_sort(list(DISTINCT kind) FILTER (WHERE kind <> 'null')), []) AS kinds
FROM (
  SELECT DISTINCT {k} AS k, field,
         CASE json_type({p}, '$."' || field || '"')
              WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
              WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind
  FROM (SELECT {k}, {p}, unnest(json_keys({p})) AS field FROM {t})
)
GROUP BY field""" for t, k, p in _RAW)

MEMBER_EMAIL_MISMATCHES_SQL = f"""
WITH members AS ({BUILD_TEAM_MEMBERS_SQL}),
users AS ({BUILD_USERS_SQL})
SELECT DISTINCT m.team_id, m.id AS user_id, m.email AS member_email, u.email AS user_email
FROM members m JOIN users u ON u.user_id = m.id
WHERE m.id IS NOT NULL AND m.email IS NOT NULL AND u.email IS NOT NULL
  AND lower(regexp_replace(m.email, '^\\s+|\\s+$', '', 'g'))
      <> lower(regexp_replace(u.email, '^\\s+|\\s+$', '', 'g'))
"""

# Queries above whose output holds JSON documents: compare those columns as JSON values.
JSON_COLUMNS = {
    "unwrap_user_records": (3,),
    "unwrap_team_records": (3,),
    "unwrap_team_details": (4,),
    "unwrap_goal_records": (6,),
    "latest_goal_versions": (4,),
    "upsert_users_raw": (2,),
    "upsert_teams_raw": (2,),
    "upsert_team_members_raw": (2,),
    "upsert_goals_raw": (2,),
    "okr_ingest_job": (3,),
}
