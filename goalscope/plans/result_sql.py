"""SQL stating what each job in ``jobs.py`` returns, in the DuckDB dialect.

Each constant states, in plain SQL over the same tables (registered as
views under their table names), what one job returns.  The tests run both
and compare the rows.  The SQL favours being obviously right over being
fast; it is not used by the jobs themselves.
"""

from __future__ import annotations

from goalscope.functions.text import UNICODE_WHITESPACE

_WS = "||".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE)


def _trim(x: str) -> str:
    return f"trim({x}, {_WS})"


def _missing(x: str) -> str:
    return f"({x} IS NULL OR {_trim(x)} IN ('', 'null'))"


def _loose_missing(x: str) -> str:
    return f"({x} IS NULL OR lower({_trim(x)}) IN ('', 'null', 'none', 'nan', 'na', 'n/a'))"


def _metric(x: str, missing=_missing) -> str:
    return f"(NOT {missing(x)} AND {_trim(x)} <> 'NONE')"


def _pct(a: str, b: str) -> str:
    return f"CASE WHEN {b} = 0 THEN NULL ELSE round(100.0 * {a} / {b}, 1)::DOUBLE END"


def _flags(missing=_missing) -> str:
    return f"""
    NOT {missing('target_date')} AS has_target_date,
    NOT {missing('teams')} AS has_teams,
    NOT {missing('parent_goal')} AS has_parent_goal,
    NOT {missing('owner')} AS has_owner_set,
    {_metric('progress_type', missing)} AS has_metric,
    NOT {missing('lineage')} AS has_lineage"""


_COUNT = ("(CAST(NOT has_target_date AS BIGINT) + CAST(NOT has_teams AS BIGINT) + "
          "CAST(NOT has_parent_goal AS BIGINT) + CAST(NOT has_owner_set AS BIGINT) + "
          "CAST(NOT has_metric AS BIGINT) + CAST(NOT has_lineage AS BIGINT))")

LATEST = f"""
latest AS (
  SELECT * FROM goal_snapshots
  WHERE created_at = (SELECT max(created_at) FROM goal_snapshots) AND NOT {_missing('goal_key')}
)"""

TEAM = f"""
team AS (
  SELECT l.*, r.team AS team_name, r.role AS team_role
  FROM latest l JOIN roster r ON lower({_trim('l.owner')}) = lower({_trim('r.name')})
  WHERE r.team IS NOT NULL
),
flagged AS (SELECT *, {_flags()} FROM team),
audited AS (SELECT *, {_COUNT} AS missing_count, {_COUNT} = 0 AS is_healthy FROM flagged)"""

WITH_LATEST = "WITH " + LATEST
WITH_TEAM = "WITH " + LATEST + "," + TEAM

LATEST_SNAPSHOT_SQL = WITH_LATEST + """
SELECT created_at, owner, goal_key, name, parent_goal, progress_type, entity_id FROM latest"""

DROP_INVALID_KEYS_SQL = f"""
SELECT created_at, goal_key, owner, name FROM goal_snapshots WHERE NOT {_missing('goal_key')}"""

DEDUPE_LATEST_GOALS_SQL = WITH_LATEST + f""",
ranked AS (
  SELECT *, {_trim('goal_key')} AS k,
    row_number() OVER (PARTITION BY {_trim('goal_key')} ORDER BY parent_goal NULLS LAST, name NULLS LAST, owner NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY {_trim('goal_key')}) AS copies
  FROM latest
)
SELECT k AS goal_key, CASE WHEN {_missing('parent_goal')} THEN NULL ELSE {_trim('parent_goal')} END AS parent_goal,
  {_trim('name')} AS name, {_trim('owner')} AS owner, copies
FROM ranked WHERE rn = 1"""

PRESENCE_FLAGS_SQL = WITH_LATEST + f"""
SELECT created_at, {_trim('goal_key')} AS goal_key, NOT {_missing('target_date')} AS has_target_date,
  NOT {_missing('lineage')} AS has_lineage, NOT {_missing('entity_id')} AS has_entity_id,
  {_metric('progress_type')} AS has_metric
FROM latest"""

_STRICT = f"""CASE WHEN NOT {_missing('name')} AND NOT {_missing('target_date')} AND NOT {_missing('owner')}
  AND NOT {_missing('lineage')} AND NOT {_missing('teams')} AND {_trim('progress_type')} = 'ATTACHED_METRIC'
  THEN 'healthy' ELSE 'needs_attention' END"""

STRICT_HEALTH_STATUS_SQL = WITH_LATEST + f"""
SELECT {_trim('goal_key')} AS goal_key, {_STRICT} AS health_status FROM latest"""

STATUS_COUNTS_SQL = WITH_LATEST + f""",
s AS (SELECT {_STRICT} AS health_status FROM latest)
SELECT health_status, count(*) AS goals FROM s GROUP BY health_status
UNION ALL SELECT NULL, count(*) FROM s"""

SNAPSHOT_HISTORY_SQL = f"""
SELECT created_at, count(*) AS okr_count, strptime(created_at, '%Y%m%d%H%M') AS scraped_at
FROM goal_snapshots WHERE NOT {_missing('goal_key')}
GROUP BY created_at ORDER BY created_at DESC LIMIT 10"""

GOAL_LIFESPANS_SQL = f"""
SELECT {_trim('goal_key')} AS goal_key, min(created_at) AS first_run, max(created_at) AS last_run,
  count(DISTINCT created_at) AS runs,
  max(created_at) = (SELECT max(created_at) FROM goal_snapshots) AS in_latest
FROM goal_snapshots WHERE NOT {_missing('goal_key')} GROUP BY 1"""

_BAD_DAY = "(NOT {m} AND try_strptime({t}, '%Y-%m-%d') IS NULL)"

SNAPSHOT_QUALITY_CHECKS_SQL = f"""
WITH base AS (
  SELECT created_at, count(*) AS rows,
    count(*) FILTER (WHERE {_missing('goal_key')}) AS invalid_keys,
    count(*) FILTER (WHERE {_BAD_DAY.format(m=_missing('target_date'), t=_trim('target_date'))}
                        OR {_BAD_DAY.format(m=_missing('start_date'), t=_trim('start_date'))}) AS bad_dates,
    count(DISTINCT source_file) AS files
  FROM goal_snapshots GROUP BY created_at
),
d AS (SELECT created_at, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM goal_snapshots) GROUP BY created_at),
k AS (
  SELECT created_at, count(*) AS duplicate_keys FROM (
    SELECT created_at, {_trim('goal_key')} AS key FROM goal_snapshots WHERE NOT {_missing('goal_key')}
    GROUP BY 1, 2 HAVING count(*) > 1) GROUP BY created_at
)
SELECT b.created_at, rows, invalid_keys, rows - distinct_rows AS repeated_rows,
  coalesce(duplicate_keys, 0) AS duplicate_keys, bad_dates, files
FROM base b JOIN d USING (created_at) LEFT JOIN k USING (created_at)"""

AUDIT_GOALS_SQL = WITH_TEAM + f"""
SELECT {_trim('goal_key')} AS goal_key, team_name, has_target_date, has_teams, has_parent_goal, has_owner_set,
  has_metric, has_lineage, missing_count, is_healthy
FROM audited"""

_LABELS = """list_filter([
    CASE WHEN NOT has_target_date THEN 'Target Date' END,
    CASE WHEN NOT has_teams THEN 'Teams' END,
    CASE WHEN NOT has_parent_goal THEN 'Parent Goal' END,
    CASE WHEN NOT has_owner_set THEN 'Owner' END,
    CASE WHEN NOT has_metric THEN 'Progress Type (Metric)' END,
    CASE WHEN NOT has_lineage THEN 'Lineage' END], lambda x: x IS NOT NULL)"""

MISSING_FIELDS_SQL = WITH_LATEST + f""",
f AS (SELECT *, {_flags(_loose_missing)} FROM latest)
SELECT {_trim('goal_key')} AS goal_key, {_LABELS} AS missing_fields, len({_LABELS}) = 0 AS is_sane FROM f"""

FIRST_MISSING_FIELD_SQL = WITH_TEAM + f"""
SELECT {_trim('goal_key')} AS goal_key, {_trim('owner')} AS owner, {_trim('name')} AS goal_name, missing_count,
  {_LABELS}[1] AS first_missing
FROM audited WHERE NOT is_healthy"""

MALFORMED_GOALS_SQL = WITH_TEAM + f"""
SELECT {_trim('goal_key')} AS goal_key, {_trim('owner')} AS owner, team_name, missing_count
FROM audited WHERE NOT is_healthy"""

_CHECK = "CASE WHEN {f} THEN '✅' ELSE '❌' END"

MALFORMED_DETAILS_SQL = WITH_TEAM + f"""
SELECT {_trim('goal_key')} AS goal_key, {_trim('owner')} AS owner,
  CASE WHEN length({_trim('name')}) > 40 THEN substr({_trim('name')}, 1, 40) || '...' ELSE {_trim('name')} END AS okr_name,
  {_CHECK.format(f='has_target_date')} AS target_date_check, {_CHECK.format(f='has_teams')} AS teams_check,
  {_CHECK.format(f='has_parent_goal')} AS parent_goal_check, {_CHECK.format(f='has_owner_set')} AS owner_check,
  {_CHECK.format(f='has_metric')} AS has_metric_check, {_CHECK.format(f='has_lineage')} AS has_lineage_check
FROM audited WHERE NOT is_healthy"""

TEAM_GOALS_SQL = WITH_TEAM + f"""
SELECT {_trim('goal_key')} AS goal_key, {_trim('owner')} AS owner, team_name, team_role FROM team"""

MEMBER_GOALS_SQL = WITH_LATEST + f"""
SELECT {_trim('goal_key')} AS goal_key, {_trim('owner')} AS owner, name FROM latest l
WHERE {_trim('owner')} IN (SELECT {_trim('name')} FROM roster WHERE name IS NOT NULL)"""

_MISSING_PEOPLE = f"""
owners AS (SELECT DISTINCT lower({_trim('owner')}) AS p FROM latest WHERE owner IS NOT NULL),
missing_people AS (
  SELECT DISTINCT team, {_trim('name')} AS name FROM roster
  WHERE team IS NOT NULL AND lower({_trim('name')}) NOT IN (SELECT p FROM owners)
)"""

PEOPLE_WITHOUT_GOALS_SQL = WITH_LATEST + "," + _MISSING_PEOPLE + """
SELECT team, name FROM missing_people"""

PEOPLE_WITHOUT_GOALS_BY_TEAM_SQL = WITH_LATEST + "," + _MISSING_PEOPLE + """
SELECT team AS team_name, string_agg(name, ', ' ORDER BY name) AS people_without_okrs, count(*) AS count_without_okrs
FROM missing_people GROUP BY team"""

COHORT_MEMBERS_SQL = f"""
SELECT DISTINCT {_trim('name')} AS name FROM roster
WHERE name IS NOT NULL AND team IN (SELECT team FROM cohort_teams)"""

EXCLUDE_OWNERS_SQL = WITH_LATEST + f"""
SELECT {_trim('goal_key')} AS goal_key, {_trim('owner')} AS owner FROM latest l
WHERE NOT {_missing('owner')}
  AND NOT EXISTS (SELECT 1 FROM owner_exclusions e WHERE length(e.fragment) > 0 AND contains(lower(l.owner), e.fragment))"""

HEALTH_SUMMARY_SQL = WITH_TEAM + f"""
SELECT count(*) AS total_okrs, count(*) FILTER (WHERE is_healthy) AS healthy_okrs,
  count(*) FILTER (WHERE NOT is_healthy) AS malformed_okrs,
  {_pct('count(*) FILTER (WHERE is_healthy)', 'count(*)')} AS health_percentage
FROM audited"""

_PCT_TEXT = "CASE WHEN {b} = 0 THEN NULL ELSE printf('%.1f', round(100.0 * {a} / {b}, 1)) || '%' END"

TEAM_HEALTH_SQL = WITH_TEAM + f""",
per AS (SELECT team_name, count(*) AS total_okrs, count(*) FILTER (WHERE is_healthy) AS healthy FROM audited GROUP BY 1),
rows AS (
  SELECT team_name, total_okrs, healthy FROM per
  UNION ALL SELECT 'TOTAL', coalesce(sum(total_okrs), 0), coalesce(sum(healthy), 0) FROM per
)
SELECT team_name, total_okrs::BIGINT AS total_okrs, healthy::BIGINT AS healthy, (total_okrs - healthy)::BIGINT AS malformed,
  {_PCT_TEXT.format(a='healthy', b='total_okrs')} AS health_percentage
FROM rows"""

PROGRESS_DISTRIBUTION_SQL = WITH_TEAM + f""",
c AS (
  SELECT CASE WHEN is_healthy THEN 'HEALTHY OKRS' ELSE 'MALFORMED OKRS' END AS category,
    CASE WHEN {_missing('progress_type')} THEN 'Not Set/Empty' ELSE {_trim('progress_type')} END AS progress_type,
    count(*) AS count
  FROM audited GROUP BY 1, 2
)
SELECT category, progress_type, count,
  {_PCT_TEXT.format(a='count', b='sum(count) OVER (PARTITION BY category)')} AS percentage
FROM c"""

_CHILDREN = f"""
children AS (
  SELECT {_trim('parent_goal')} AS goal_key, count(*) AS children,
    count(*) FILTER (WHERE {_metric('progress_type')}) AS children_with_metric
  FROM latest WHERE NOT {_missing('parent_goal')} GROUP BY 1
)"""

CHILD_METRIC_COUNTS_SQL = WITH_LATEST + "," + _CHILDREN + f"""
SELECT k.goal_key, coalesce(c.children, 0) AS children, coalesce(c.children_with_metric, 0) AS children_with_metric
FROM (SELECT DISTINCT {_trim('goal_key')} AS goal_key FROM latest) k LEFT JOIN children c USING (goal_key)"""

ROLLUP_CANDIDATES_SQL = WITH_LATEST + f""",
owned AS (
  SELECT l.* FROM latest l JOIN roster r ON lower({_trim('l.owner')}) = lower({_trim('r.name')})
),
wm AS (
  SELECT {_trim('parent_goal')} AS goal_key, count(*) AS n FROM latest
  WHERE NOT {_missing('parent_goal')} AND {_trim('progress_type')} = 'ATTACHED_METRIC' GROUP BY 1
)
SELECT {_trim('o.goal_key')} AS goal_key, {_trim('o.owner')} AS owner,
  CASE WHEN length({_trim('o.name')}) > 50 THEN substr({_trim('o.name')}, 1, 50) || '...' ELSE {_trim('o.name')} END AS parent_goal_name,
  len(string_split(o.sub_goals, ';'))::BIGINT AS sub_goals,
  coalesce(wm.n, 0) AS sub_goals_w_metrics,
  CASE WHEN coalesce(wm.n, 0) > 0 THEN '✅' ELSE '❌' END AS can_aggregate
FROM owned o LEFT JOIN wm ON wm.goal_key = {_trim('o.goal_key')}
WHERE NOT {_missing('o.sub_goals')} AND {_trim('o.progress_type')} IS DISTINCT FROM 'ATTACHED_METRIC'"""

_OBSERVED = f""",
members AS (
  SELECT * FROM latest WHERE {_trim('owner')} IN (SELECT {_trim('name')} FROM roster WHERE name IS NOT NULL)
),
{_CHILDREN.strip()},
observed AS (
  SELECT {_trim('m.goal_key')} AS goal_key, {_trim('m.owner')} AS owner, {_trim('m.name')} AS goal_name,
    c.children, c.children_with_metric
  FROM members m JOIN children c ON c.goal_key = {_trim('m.goal_key')}
  WHERE NOT {_metric('m.progress_type')} AND c.children > 0
)"""

ROLLUP_CANDIDATES_OBSERVED_SQL = WITH_LATEST + _OBSERVED + """
SELECT * FROM observed"""

ROLLUP_READY_COUNT_SQL = WITH_LATEST + _OBSERVED + """
SELECT count(*) AS candidates, count(*) FILTER (WHERE children_with_metric > 0) AS ready FROM observed"""

DECLARED_CHILDREN_ABSENT_SQL = WITH_LATEST + f""",
d AS (
  SELECT {_trim('goal_key')} AS goal_key, {_trim('unnest(string_split(sub_goals, \';\'))')} AS child_key
  FROM latest WHERE NOT {_missing('sub_goals')}
)
SELECT DISTINCT goal_key, child_key FROM d
WHERE length(child_key) > 0 AND child_key NOT IN (SELECT {_trim('goal_key')} FROM latest)"""

FRESHNESS_SQL = WITH_TEAM + f"""
SELECT strptime((SELECT max(created_at) FROM goal_snapshots), '%Y%m%d%H%M') AS latest_scrape,
  count(*) AS total_okrs, count(DISTINCT {_trim('owner')}) AS unique_owners
FROM audited"""

_HISTORY = f"""
WITH valid AS (SELECT * FROM goal_snapshots WHERE NOT {_missing('goal_key')}),
team AS (
  SELECT v.*, r.team AS team_name FROM valid v JOIN roster r ON lower({_trim('v.owner')}) = lower({_trim('r.name')})
  WHERE r.team IS NOT NULL
),
flagged AS (SELECT *, {_flags()} FROM team),
audited AS (SELECT *, {_COUNT} = 0 AS is_healthy FROM flagged)"""

HEALTH_TREND_SQL = _HISTORY + f"""
SELECT created_at, strptime(created_at, '%Y%m%d%H%M') AS scraped_at, count(*) AS total_okrs,
  count(*) FILTER (WHERE is_healthy) AS healthy_okrs,
  {_pct('count(*) FILTER (WHERE is_healthy)', 'count(*)')} AS health_percentage
FROM audited GROUP BY created_at ORDER BY created_at DESC LIMIT 10"""

TEAM_HEALTH_TREND_SQL = _HISTORY + f"""
SELECT created_at, team_name, count(*) AS total_okrs, count(*) FILTER (WHERE is_healthy) AS healthy_okrs,
  {_pct('count(*) FILTER (WHERE is_healthy)', 'count(*)')} AS health_percentage
FROM audited GROUP BY created_at, team_name"""

MANAGEMENT_SUMMARY_SQL = WITH_TEAM + f""",
g AS (SELECT count(*) AS t, count(*) FILTER (WHERE is_healthy) AS h, count(DISTINCT {_trim('owner')}) AS p FROM audited),
m AS (SELECT count(DISTINCT {_trim('name')}) AS m FROM roster WHERE team IS NOT NULL)
SELECT t AS total_okrs, h AS healthy_okrs, t - h AS malformed_okrs, {_pct('h', 't')} AS health_percentage,
  p AS people_with_okrs, m AS total_team_members, m - p AS people_without_okrs,
  {_pct('p', 'm')} AS penetration_percentage
FROM g, m"""

ENTITY_ID_COUNT_SQL = WITH_LATEST + f"""
SELECT count(*) FILTER (WHERE NOT {_missing('entity_id')}) AS okrs_with_entity_id FROM latest"""

GOALS_WITH_ENTITY_ID_SQL = WITH_LATEST + f"""
SELECT DISTINCT {_trim('goal_key')} AS goal_key, {_trim('entity_id')} AS entity_id FROM latest
WHERE NOT {_missing('entity_id')} ORDER BY 1, 2 LIMIT 5"""

_LOOSE_FLAGS = f"""
members AS (SELECT * FROM latest WHERE {_trim('owner')} IN (SELECT {_trim('name')} FROM roster WHERE name IS NOT NULL)),
mf AS (SELECT *, {_flags(_loose_missing)} FROM members),
ma AS (SELECT *, {_COUNT} = 0 AS is_healthy FROM mf)"""

LOAD_COUNTS_SQL = WITH_LATEST + "," + _LOOSE_FLAGS + f"""
SELECT (SELECT count(DISTINCT {_trim('name')}) FROM roster) AS members,
  (SELECT count(DISTINCT team) FROM roster) AS teams,
  (SELECT count(*) FROM latest) AS goals_loaded,
  (SELECT count(*) FROM ma) AS member_goals,
  (SELECT count(*) FROM ma WHERE NOT is_healthy) AS malformed,
  (SELECT count(DISTINCT {_trim('owner')}) FROM ma WHERE NOT is_healthy) AS malformed_owners"""

OWNER_HEALTH_RANKING_SQL = WITH_TEAM + f""",
o AS (SELECT {_trim('owner')} AS owner, count(*) AS total_okrs, count(*) FILTER (WHERE NOT is_healthy) AS malformed_okrs
      FROM audited GROUP BY 1)
SELECT owner, total_okrs, malformed_okrs, dense_rank() OVER (ORDER BY malformed_okrs DESC) AS rank FROM o"""

NUMBER_OWNER_MESSAGES_SQL = WITH_TEAM + f""",
o AS (SELECT {_trim('owner')} AS owner, count(*) AS goals FROM audited WHERE NOT is_healthy GROUP BY 1)
SELECT owner, row_number() OVER (ORDER BY owner) AS number, goals FROM o"""

GOALS_FIXED_SINCE_PREVIOUS_RUN_SQL = f"""
WITH runs AS (SELECT DISTINCT created_at FROM goal_snapshots ORDER BY created_at DESC LIMIT 2),
newest AS (SELECT max(created_at) AS c FROM runs), previous AS (SELECT min(created_at) AS c FROM runs),
valid AS (SELECT * FROM goal_snapshots WHERE NOT {_missing('goal_key')} AND created_at IN (SELECT created_at FROM runs)),
team AS (
  SELECT v.* FROM valid v JOIN roster r ON lower({_trim('v.owner')}) = lower({_trim('r.name')}) WHERE r.team IS NOT NULL
),
flagged AS (SELECT *, {_flags()} FROM team),
audited AS (SELECT *, {_COUNT} AS missing_count FROM flagged),
per AS (SELECT created_at, {_trim('goal_key')} AS goal_key, bool_and(missing_count = 0) AS healthy,
        max(missing_count) AS worst FROM audited GROUP BY 1, 2)
SELECT p.goal_key, p.worst AS previous_missing FROM per p
WHERE p.created_at = (SELECT c FROM previous) AND NOT p.healthy
  AND EXISTS (SELECT 1 FROM per n WHERE n.created_at = (SELECT c FROM newest) AND n.goal_key = p.goal_key AND n.healthy)"""

# --- hierarchy: goals are the newest run, one row per trimmed key ------------

GOALS = LATEST + f""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {_trim('goal_key')}
    ORDER BY parent_goal NULLS LAST, name NULLS LAST, owner NULLS LAST) AS rn
  FROM latest
),
goals AS (
  SELECT {_trim('goal_key')} AS goal_key,
    CASE WHEN {_missing('parent_goal')} THEN NULL ELSE {_trim('parent_goal')} END AS parent_key,
    {_trim('name')} AS goal_name, owner
  FROM ranked WHERE rn = 1
)"""

WITH_GOALS = "WITH RECURSIVE " + GOALS

GOAL_EDGES_SQL = WITH_GOALS + """
SELECT goal_key, parent_key, parent_key IS NULL AS is_root,
  parent_key IS NOT NULL AND parent_key NOT IN (SELECT goal_key FROM goals) AS is_orphan
FROM goals"""

_COHORT = f"""
cohort AS (SELECT DISTINCT {_trim('name')} AS name FROM roster WHERE name IS NOT NULL AND team IN (SELECT team FROM cohort_teams)),
owned AS (SELECT goal_key, coalesce({_trim('owner')} IN (SELECT name FROM cohort), false) AS cohort_owned FROM goals),
up(goal_key, path) AS (
  SELECT goal_key, [goal_key] FROM owned WHERE cohort_owned
  UNION ALL
  SELECT g.parent_key, list_append(u.path, g.parent_key) FROM up u JOIN goals g ON g.goal_key = u.goal_key
  WHERE g.parent_key IN (SELECT goal_key FROM goals) AND NOT list_contains(u.path, g.parent_key)
),
related AS (SELECT DISTINCT goal_key FROM up)"""

COHORT_RELATED_GOALS_SQL = WITH_GOALS + "," + _COHORT + """
SELECT r.goal_key, o.cohort_owned FROM related r JOIN owned o USING (goal_key)"""

_FOREST = _COHORT + """,
rel AS (SELECT * FROM goals WHERE goal_key IN (SELECT goal_key FROM related)),
tree(goal_key, root_key, level, parent_key, path) AS (
  SELECT goal_key, goal_key, 0::BIGINT, NULL::VARCHAR, [goal_key] FROM rel WHERE parent_key IS NULL
  UNION ALL
  SELECT c.goal_key, t.root_key, t.level + 1, t.goal_key, list_append(t.path, c.goal_key)
  FROM tree t JOIN rel c ON c.parent_key = t.goal_key
  WHERE c.goal_key <> c.parent_key AND NOT list_contains(t.path, c.goal_key)
)"""

COHORT_FOREST_SQL = WITH_GOALS + "," + _FOREST + """
SELECT goal_key, root_key, level, parent_key FROM tree"""

FOREST_SIZES_SQL = WITH_GOALS + "," + _FOREST + """
SELECT root_key, count(*) AS tree_goals FROM tree GROUP BY root_key
UNION ALL SELECT NULL, count(*) FROM tree"""

COHORT_GOAL_FOREST_REPORT_SQL = WITH_GOALS + "," + _FOREST + """
SELECT root_key, count(*) AS tree_goals FROM tree GROUP BY root_key"""

SIBLING_ORDER_SQL = WITH_GOALS + "," + _FOREST + """
SELECT t.goal_key, t.parent_key,
  row_number() OVER (PARTITION BY t.parent_key ORDER BY g.goal_name ASC NULLS LAST, t.goal_key) AS position,
  position = count(*) OVER (PARTITION BY t.parent_key) AS is_last
FROM tree t JOIN goals g USING (goal_key)"""

_SUBTREE_WALK = """
starts AS (SELECT DISTINCT a.objective, g.goal_key FROM anchors a JOIN goals g ON g.goal_name = a.main_goal),
walk(objective, goal_key, depth, path) AS (
  SELECT objective, goal_key, 0::BIGINT, [goal_key] FROM starts
  UNION ALL
  SELECT w.objective, c.goal_key, w.depth + 1, list_append(w.path, c.goal_key)
  FROM walk w JOIN goals c ON c.parent_key = w.goal_key
  WHERE c.goal_key <> c.parent_key AND NOT list_contains(w.path, c.goal_key)
)"""

SUBTREE_GOALS_SQL = WITH_GOALS + "," + _SUBTREE_WALK + """
SELECT objective, goal_key, min(depth) AS depth FROM walk GROUP BY objective, goal_key"""

CONTRIBUTING_EXAMPLES_SQL = WITH_GOALS + "," + _SUBTREE_WALK + f""",
cohort AS (SELECT DISTINCT {_trim('name')} AS name FROM roster WHERE name IS NOT NULL AND team IN (SELECT team FROM cohort_teams)),
owned AS (
  SELECT DISTINCT w.objective, g.goal_key, g.goal_name, g.owner FROM walk w JOIN goals g USING (goal_key)
  WHERE {_trim('g.owner')} IN (SELECT name FROM cohort)
),
examples AS (
  SELECT objective, row_number() OVER (PARTITION BY objective ORDER BY goal_key) AS rank, goal_key,
    CASE WHEN length(goal_name) > 60 THEN substr(goal_name, 1, 60) || '...' ELSE goal_name END AS goal_name,
    {_trim('owner')} AS owner
  FROM owned
)
SELECT * FROM examples WHERE rank <= 10"""

# --- files, retention and landed responses -------------------------------------

NEWEST_EXPORT_FILE_SQL = """
WITH newest AS (
  SELECT source_file, landed_at FROM goal_snapshots ORDER BY landed_at DESC, source_file DESC LIMIT 1
)
SELECT g.source_file, max(g.landed_at) AS landed_at, min(g.created_at) AS created_at, count(*) AS rows
FROM goal_snapshots g WHERE g.source_file = (SELECT source_file FROM newest) GROUP BY g.source_file"""

NEWEST_EXPORT_AUDIT_SQL = f"""
WITH newest AS (SELECT source_file FROM goal_snapshots ORDER BY landed_at DESC, source_file DESC LIMIT 1),
rows AS (
  SELECT * FROM goal_snapshots WHERE source_file = (SELECT source_file FROM newest)
    AND {_trim('owner')} IN (SELECT {_trim('name')} FROM roster WHERE name IS NOT NULL)
),
f AS (SELECT *, {_flags(_loose_missing)} FROM rows)
SELECT {_trim('goal_key')} AS goal_key, {_trim('owner')} AS owner, name AS goal_name,
  {_LABELS} AS missing_fields, len({_LABELS}) = 0 AS is_sane
FROM f"""

RETAIN_SNAPSHOTS_SQL = """
WITH bounds AS (SELECT strptime(max(created_at), '%Y%m%d%H%M') AS as_of FROM goal_snapshots)
SELECT created_at, owner, goal_key, name, source_file, landed_at FROM goal_snapshots, bounds
WHERE try_strptime(created_at, '%Y%m%d%H%M') BETWEEN as_of - INTERVAL 90 DAY AND as_of"""

RESOLVE_ENTITY_IDS_SQL = WITH_LATEST + f""",
ids AS (
  SELECT {_trim('goal_key')} AS goal_key,
    min(CASE WHEN NOT {_missing('entity_id')} THEN {_trim('entity_id')} END) AS id
  FROM latest GROUP BY 1
)
SELECT goal_key, id AS resolved_id, CASE WHEN id IS NOT NULL THEN 'entity_id' ELSE 'default' END AS source
FROM ids"""

_RESPONSES = """
responses AS (
  SELECT * FROM goal_responses WHERE data.goal IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC) = 1
)"""

ACTIVE_GOAL_RESPONSES_SQL = "WITH " + _RESPONSES + """
SELECT request_key, data.goal.key AS goal_key, fetched_at FROM responses
WHERE NOT coalesce(data.goal.archived, false)"""

SEED_KEYS_SQL = """
WITH nodes AS (
  SELECT page_id, unnest(response.data.goalTqlFullHierarchy.edges) AS edge FROM directory_pages
)
SELECT edge.node.key AS goal_key, count(DISTINCT page_id) AS pages FROM nodes
WHERE edge.node.key IS NOT NULL AND edge.node.key <> '' GROUP BY 1"""

CRAWL_SNAPSHOT_PARITY_SQL = "WITH " + _RESPONSES + "," + LATEST + f""",
crawl AS (
  SELECT DISTINCT data.goal.key AS goal_key FROM responses
  WHERE NOT coalesce(data.goal.archived, false) AND data.goal.key IS NOT NULL
),
export AS (SELECT DISTINCT {_trim('goal_key')} AS goal_key FROM latest)
SELECT coalesce(c.goal_key, e.goal_key) AS goal_key, c.goal_key IS NOT NULL AS in_crawl,
  e.goal_key IS NOT NULL AS in_export
FROM crawl c FULL OUTER JOIN export e ON c.goal_key = e.goal_key"""

# --- changes between runs ----------------------------------------------------------

_RUNS2 = "(SELECT DISTINCT created_at FROM goal_snapshots ORDER BY created_at DESC LIMIT 2)"

_TRACKED = ("owner", "name", "parent_goal", "target_date", "progress_type", "teams", "lineage")


# Rows equal on (parent_goal, name, owner) are told apart by the remaining
# columns in table order, NULLs first, as the job's struct minimum does.
_TIES = ", ".join(f"{c} NULLS FIRST" for c in (
    "created_at", "owner", "target_date", "name", "parent_goal", "sub_goals", "tags", "progress_type",
    "teams", "start_date", "creation_date", "lineage", "entity_id", "source_file", "landed_at",
))


def _run_goals(which: str) -> str:
    pick = "max" if which == "newer" else "min"
    fields = ", ".join(f"CASE WHEN {_missing(c)} THEN NULL ELSE {_trim(c)} END AS {c}" for c in _TRACKED)
    return f"""
{which} AS (
  SELECT {_trim('goal_key')} AS goal_key, {fields},
    row_number() OVER (PARTITION BY {_trim('goal_key')}
      ORDER BY parent_goal NULLS LAST, name NULLS LAST, owner NULLS LAST, {_TIES}) AS rn
  FROM goal_snapshots
  WHERE created_at = (SELECT {pick}(created_at) FROM {_RUNS2}) AND NOT {_missing('goal_key')}
)"""


_DIFFS = ", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in _TRACKED)

GOAL_CHANGES_BETWEEN_RUNS_SQL = "WITH " + _run_goals("newer") + "," + _run_goals("older") + f""",
n AS (SELECT * FROM newer WHERE rn = 1),
o AS (SELECT * FROM older WHERE rn = 1),
j AS (
  SELECT coalesce(n.goal_key, o.goal_key) AS goal_key,
    CASE WHEN o.goal_key IS NULL THEN 'added' WHEN n.goal_key IS NULL THEN 'removed' ELSE 'changed' END AS change,
    list_filter([{_DIFFS}], lambda x: x IS NOT NULL) AS diffs
  FROM n FULL OUTER JOIN o ON n.goal_key = o.goal_key
)
SELECT goal_key, change, CASE WHEN change = 'changed' THEN diffs ELSE []::VARCHAR[] END AS changed_fields
FROM j WHERE change <> 'changed' OR len(diffs) > 0"""

OWNER_HEALTH_TREND_SQL = _HISTORY + f"""
SELECT created_at, {_trim('owner')} AS owner, count(*) AS total_okrs,
  count(*) FILTER (WHERE is_healthy) AS healthy_okrs,
  {_pct('count(*) FILTER (WHERE is_healthy)', 'count(*)')} AS health_percentage
FROM audited GROUP BY 1, 2"""

LATE_EXPORT_FILES_SQL = """
WITH files AS (
  SELECT source_file, min(created_at) AS created_at, max(landed_at) AS landed_at FROM goal_snapshots GROUP BY 1
)
SELECT source_file, created_at, landed_at,
  (epoch_us(landed_at) - epoch_us(strptime(created_at, '%Y%m%d%H%M'))) / 3600000000.0 AS delay_hours
FROM files
WHERE (epoch_us(landed_at) - epoch_us(strptime(created_at, '%Y%m%d%H%M'))) / 3600000000.0 > 24"""

# --- hygiene -----------------------------------------------------------------------

OVERDUE_GOALS_SQL = WITH_LATEST + f""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {_trim('goal_key')}
    ORDER BY parent_goal NULLS LAST, name NULLS LAST, owner NULLS LAST, {_TIES}) AS rn
  FROM latest
),
g AS (
  SELECT {_trim('goal_key')} AS goal_key, {_trim('owner')} AS owner,
    CASE WHEN {_missing('target_date')} THEN NULL
      ELSE try_strptime({_trim('target_date')}, '%Y-%m-%d')::DATE END AS target_date,
    strptime(created_at, '%Y%m%d%H%M')::DATE AS run_day
  FROM ranked WHERE rn = 1
)
SELECT goal_key, owner, target_date, date_diff('day', target_date, run_day) AS days_overdue
FROM g WHERE date_diff('day', target_date, run_day) > 0"""

UNKNOWN_GOAL_TEAMS_SQL = WITH_LATEST + f""",
listed AS (
  SELECT {_trim('goal_key')} AS goal_key, {_trim('t')} AS team_name
  FROM (SELECT goal_key, unnest(string_split(teams, ';')) AS t FROM latest WHERE NOT {_missing('teams')})
)
SELECT team_name, count(DISTINCT goal_key) AS goals FROM listed
WHERE length(team_name) > 0
  AND team_name NOT IN (SELECT {_trim('team')} FROM roster WHERE team IS NOT NULL)
GROUP BY 1"""

# --- the spreadsheet ("frame") profile ------------------------------------------------

AUDIT_GOALS_FRAME_SQL = WITH_LATEST + f""",
team AS (
  SELECT l.*, r.team AS team_name FROM latest l JOIN roster r ON lower({_trim('l.owner')}) = lower({_trim('r.name')})
  WHERE r.team IS NOT NULL
),
flagged AS (SELECT *, {_flags(_loose_missing)} FROM team),
audited AS (SELECT *, {_COUNT} AS missing_count, {_COUNT} = 0 AS is_healthy FROM flagged)
SELECT {_trim('goal_key')} AS goal_key, team_name, has_target_date, has_teams, has_parent_goal, has_owner_set,
  has_metric, has_lineage, missing_count, is_healthy
FROM audited"""

PEOPLE_WITHOUT_GOALS_FRAME_SQL = WITH_LATEST + f""",
owners AS (SELECT DISTINCT {_trim('owner')} AS p FROM latest WHERE owner IS NOT NULL)
SELECT DISTINCT team, {_trim('name')} AS name FROM roster
WHERE team IS NOT NULL AND {_trim('name')} NOT IN (SELECT p FROM owners)"""

CHILD_METRIC_COUNTS_FRAME_SQL = WITH_LATEST + f""",
children AS (
  SELECT {_trim('parent_goal')} AS goal_key, count(*) AS children,
    count(*) FILTER (WHERE {_metric('progress_type', _loose_missing)}) AS children_with_metric
  FROM latest WHERE NOT {_missing('parent_goal')} GROUP BY 1
)
SELECT k.goal_key, coalesce(c.children, 0) AS children, coalesce(c.children_with_metric, 0) AS children_with_metric
FROM (SELECT DISTINCT {_trim('goal_key')} AS goal_key FROM latest) k LEFT JOIN children c USING (goal_key)"""

MISSING_FIELDS_STRICT_SQL = WITH_LATEST + f""",
f AS (SELECT *, {_flags()} FROM latest)
SELECT {_trim('goal_key')} AS goal_key, {_LABELS} AS missing_fields, len({_LABELS}) = 0 AS is_sane FROM f"""

# --- typed history ------------------------------------------------------------------

def _day(x: str) -> str:
    return f"CASE WHEN {_missing(x)} THEN NULL ELSE try_strptime({_trim(x)}, '%Y-%m-%d')::DATE END"


def _split(x: str) -> str:
    return f"CASE WHEN {_missing(x)} THEN []::VARCHAR[] ELSE string_split({x}, ';') END"


def _kept(x: str) -> str:
    return f"CASE WHEN {_missing(x)} THEN NULL ELSE {x} END"


_CREATION = (f"CASE WHEN {_missing('creation_date')} THEN NULL ELSE TRY_CAST(regexp_replace({_trim('creation_date')}, "
             f"'(\\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', '') AS TIMESTAMP) END")

_TYPED = f"""
typed AS (
  SELECT created_at, try_strptime(created_at, '%Y%m%d%H%M') AS scraped_at, {_trim('owner')} AS owner,
    {_trim('goal_key')} AS goal_key, {_day('target_date')} AS target_date, {_trim('name')} AS goal_name,
    {_kept('parent_goal')} AS parent_goal, {_split('sub_goals')} AS sub_goals_array, {_split('tags')} AS tags_array,
    {_trim('progress_type')} AS progress_type, {_split('teams')} AS teams_array, {_day('start_date')} AS start_date,
    {_CREATION} AS creation_date, {_kept('lineage')} AS lineage, {_kept('entity_id')} AS entity_id,
    NOT {_missing('target_date')} AS has_target_date, NOT {_missing('lineage')} AS has_lineage,
    NOT {_missing('entity_id')} AS has_entity_id, {_metric('progress_type')} AS has_metric,
    CASE WHEN NOT {_missing('name')} AND NOT {_missing('target_date')} AND NOT {_missing('owner')}
      AND NOT {_missing('lineage')} AND NOT {_missing('teams')} AND {_trim('progress_type')} = 'ATTACHED_METRIC'
      THEN 'healthy' ELSE 'needs_attention' END AS health_status,
    (NOT {_missing('target_date')} AND {_day('target_date')} IS NULL)
      OR (NOT {_missing('start_date')} AND {_day('start_date')} IS NULL)
      OR (NOT {_missing('creation_date')} AND {_CREATION} IS NULL)
      OR try_strptime(created_at, '%Y%m%d%H%M') IS NULL AS quarantined
  FROM goal_snapshots WHERE NOT {_missing('goal_key')}
)"""

LOAD_SNAPSHOT_HISTORY_SQL = "WITH " + _TYPED + """
SELECT * EXCLUDE (quarantined) FROM typed"""

MATERIALIZE_HISTORY_SQL = "WITH " + _TYPED + """
SELECT created_at, count(*) AS rows, count(*) FILTER (WHERE quarantined) AS quarantined FROM typed GROUP BY 1"""

GOAL_REPARENTING_SQL = f"""
WITH per_run AS (
  SELECT {_trim('goal_key')} AS goal_key, created_at, min(parent_goal) AS parent_goal FROM goal_snapshots
  WHERE NOT {_missing('goal_key')} GROUP BY 1, 2
),
clean AS (
  SELECT goal_key, created_at,
    CASE WHEN {_missing('parent_goal')} THEN NULL ELSE {_trim('parent_goal')} END AS new_parent
  FROM per_run
),
w AS (
  SELECT *, lag(created_at) OVER (PARTITION BY goal_key ORDER BY created_at) AS previous_run,
    lag(new_parent) OVER (PARTITION BY goal_key ORDER BY created_at) AS old_parent
  FROM clean
)
SELECT goal_key, previous_run, created_at, old_parent, new_parent FROM w
WHERE previous_run IS NOT NULL AND old_parent IS DISTINCT FROM new_parent"""

TEAM_COVERAGE_OF_OBJECTIVES_SQL = WITH_GOALS + "," + _SUBTREE_WALK + f""",
sub AS (SELECT DISTINCT objective, goal_key FROM walk),
sizes AS (SELECT objective, count(*) AS subtree_goals FROM sub GROUP BY 1),
owned AS (
  SELECT s.objective, r.team AS team_name, count(DISTINCT s.goal_key) AS team_goals
  FROM sub s JOIN goals g USING (goal_key)
  JOIN roster r ON lower({_trim('g.owner')}) = lower({_trim('r.name')})
  WHERE r.team IS NOT NULL GROUP BY 1, 2
)
SELECT o.objective, o.team_name, o.team_goals, z.subtree_goals,
  round(100.0 * o.team_goals / z.subtree_goals, 1)::DOUBLE AS share_percentage
FROM owned o JOIN sizes z USING (objective)"""

OBJECTIVE_COVERAGE_TREND_SQL = f"""
WITH RECURSIVE ranked AS (
  SELECT *, row_number() OVER (PARTITION BY created_at, {_trim('goal_key')}
    ORDER BY parent_goal NULLS LAST, name NULLS LAST, owner NULLS LAST) AS rn
  FROM goal_snapshots WHERE NOT {_missing('goal_key')}
),
g AS (
  SELECT created_at, {_trim('goal_key')} AS goal_key,
    CASE WHEN {_missing('parent_goal')} THEN NULL ELSE {_trim('parent_goal')} END AS parent_key,
    {_trim('name')} AS goal_name, owner
  FROM ranked WHERE rn = 1
),
starts AS (SELECT DISTINCT a.objective, g.created_at, g.goal_key FROM anchors a JOIN g ON g.goal_name = a.main_goal),
walk(objective, created_at, goal_key, path) AS (
  SELECT objective, created_at, goal_key, [goal_key] FROM starts
  UNION ALL
  SELECT w.objective, w.created_at, c.goal_key, list_append(w.path, c.goal_key)
  FROM walk w JOIN g c ON c.created_at = w.created_at AND c.parent_key = w.goal_key
  WHERE c.goal_key <> c.parent_key AND NOT list_contains(w.path, c.goal_key)
),
sub AS (SELECT DISTINCT objective, created_at, goal_key FROM walk),
cohort AS (SELECT DISTINCT {_trim('name')} AS name FROM roster WHERE name IS NOT NULL AND team IN (SELECT team FROM cohort_teams)),
m AS (
  SELECT s.objective, s.created_at, coalesce({_trim('g.owner')} IN (SELECT name FROM cohort), false) AS owned
  FROM sub s JOIN g USING (created_at, goal_key)
)
SELECT objective, created_at, count(owned) AS total_okrs, count(*) FILTER (WHERE owned) AS cohort_okrs,
  coalesce(round(100.0 * count(*) FILTER (WHERE owned) / nullif(count(owned), 0), 1), 0)::DOUBLE AS coverage_percentage
FROM (SELECT DISTINCT a.objective, g.created_at FROM anchors a, g WHERE a.objective IS NOT NULL)
LEFT JOIN m USING (objective, created_at) GROUP BY 1, 2"""

TEAM_HEALTH_CHANGE_SQL = _HISTORY + f""",
runs AS (SELECT DISTINCT created_at FROM goal_snapshots ORDER BY created_at DESC LIMIT 2),
per AS (
  SELECT created_at, team_name,
    {_pct('count(*) FILTER (WHERE is_healthy)', 'count(*)')} AS pct
  FROM audited WHERE created_at IN (SELECT created_at FROM runs) GROUP BY 1, 2
),
piv AS (
  SELECT team_name,
    max(pct) FILTER (WHERE created_at = (SELECT min(created_at) FROM runs)) AS previous_percentage,
    max(pct) FILTER (WHERE created_at = (SELECT max(created_at) FROM runs)) AS newest_percentage
  FROM per GROUP BY 1
)
SELECT team_name, previous_percentage, newest_percentage,
  round(newest_percentage - previous_percentage, 1) AS change
FROM piv"""

OWNER_FOLLOW_UP_EFFECT_SQL = _HISTORY + f""",
runs AS (SELECT DISTINCT created_at FROM goal_snapshots ORDER BY created_at DESC LIMIT 2),
per AS (
  SELECT created_at, {_trim('goal_key')} AS goal_key, bool_and(is_healthy) AS healthy FROM audited
  WHERE created_at IN (SELECT created_at FROM runs) GROUP BY 1, 2
),
before AS (SELECT goal_key FROM per WHERE created_at = (SELECT min(created_at) FROM runs) AND NOT healthy),
owners AS (
  SELECT DISTINCT {_trim('owner')} AS owner, {_trim('goal_key')} AS goal_key FROM audited
  WHERE created_at = (SELECT min(created_at) FROM runs)
),
after AS (SELECT goal_key, healthy FROM per WHERE created_at = (SELECT max(created_at) FROM runs)),
rows AS (
  SELECT o.owner, a.healthy FROM owners o JOIN before b USING (goal_key) LEFT JOIN after a USING (goal_key)
)
SELECT owner, count(*) AS malformed_before, count(*) FILTER (WHERE healthy) AS fixed,
  count(*) FILTER (WHERE NOT healthy) AS still_malformed, count(*) FILTER (WHERE healthy IS NULL) AS gone
FROM rows GROUP BY 1"""
