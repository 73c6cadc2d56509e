"""Jobs without a SQL statement of their result, checked against plain Python.

Each test reads the same tables through DuckDB, rebuilds the result with a
straightforward loop (a parent-pointer walk, a breadth-first search over
landed responses, difflib for text similarity) and compares it with the
Spark job row for row.
"""

from __future__ import annotations

from collections import deque
from decimal import ROUND_HALF_UP, Decimal
from difflib import SequenceMatcher

import pytest

from goalscope.functions.text import UNICODE_WHITESPACE
from goalscope.plans import jobs
from goalscope.plans import result_sql as ref

from conftest import data_dir, duck

FOLDERS = ["sf0.001", "odd"]


def _strip(v):
    return None if v is None else v.strip(UNICODE_WHITESPACE)


def _missing(v):
    return v is None or _strip(v) in ("", "null")


def _goals(con):
    rows = con.execute(ref.WITH_GOALS + " SELECT goal_key, parent_key, goal_name, owner FROM goals").fetchall()
    return {k: {"parent": p, "name": n, "owner": o} for k, p, n, o in rows}


def _cohort(con):
    rows = con.execute(
        "SELECT DISTINCT name FROM roster WHERE name IS NOT NULL AND team IN (SELECT team FROM cohort_teams)"
    ).fetchall()
    return {_strip(r[0]) for r in rows}


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


# --- hierarchy ---------------------------------------------------------------


def _anomaly(goals, key):
    parent = goals[key]["parent"]
    if parent is None:
        return None
    if parent == key:
        return "self_loop"
    if parent not in goals:
        return "orphan"
    seen = [key]
    node = parent
    while True:
        if node == key:
            return "cycle"
        if node in seen:
            return "under_cycle"
        seen.append(node)
        up = goals[node]["parent"]
        if up is None:
            return None
        if up not in goals:
            return "under_orphan"
        node = up


@pytest.mark.parametrize("folder", FOLDERS)
def test_hierarchy_anomalies(spark, folder):
    path = data_dir(folder)
    goals = _goals(duck(path))
    want = sorted((k, kind) for k in goals if (kind := _anomaly(goals, k)) is not None)
    assert _rows(jobs.hierarchy_anomalies(spark, path)) == want


def _forest(goals, cohort):
    related = set()
    for key, g in goals.items():
        if _strip(g["owner"]) not in cohort:
            continue
        node = key
        while node in goals and node not in related:
            related.add(node)
            node = goals[node]["parent"]
    children = {}
    for key in related:
        parent = goals[key]["parent"]
        if parent is not None and parent != key:
            children.setdefault(parent, []).append(key)

    def order(keys):
        return sorted(keys, key=lambda k: (goals[k]["name"] is None, goals[k]["name"] or "", k))

    roots = order([k for k in related if goals[k]["parent"] is None])
    lines = []

    def visit(key, prefix, is_last, depth, root):
        g = goals[key]
        owner = "" if _missing(g["owner"]) else f" ({_strip(g['owner'])})"
        name = g["name"] or ""
        if depth == 0:
            text = f"{name}{owner}"
        else:
            text = prefix + ("└── " if is_last else "├── ") + f"{name}{owner}"
        lines.append((key, root, depth, text))
        kids = order(children.get(key, []))
        below = "" if depth == 0 else prefix + ("    " if is_last else "│   ")
        for i, kid in enumerate(kids):
            visit(kid, below, i == len(kids) - 1, depth + 1, root)

    for root in roots:
        visit(root, "", True, 0, root)
    return lines


@pytest.mark.parametrize("folder", FOLDERS)
def test_cohort_forest_levels(spark, folder):
    path = data_dir(folder)
    con = duck(path)
    goals = _goals(con)
    lines = _forest(goals, _cohort(con))
    want = sorted(
        (key, root, depth, None if depth == 0 else goals[key]["parent"]) for key, root, depth, _ in lines
    )
    assert _rows(jobs.cohort_forest(spark, path)) == want


# --- objectives and coverage ---------------------------------------------------


def _subtrees(con, goals):
    anchors = con.execute("SELECT objective, main_goal FROM anchors").fetchall()
    children = {}
    for key, g in goals.items():
        if g["parent"] is not None and g["parent"] != key:
            children.setdefault(g["parent"], []).append(key)
    out = {}
    for objective, main in anchors:
        depth = out.setdefault(objective, {})
        starts = [k for k, g in goals.items() if g["name"] == main]
        queue = deque((k, 0) for k in starts)
        while queue:
            key, d = queue.popleft()
            if key in depth and depth[key] <= d:
                continue
            depth[key] = d
            queue.extend((c, d + 1) for c in children.get(key, []))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_subtree_goals(spark, folder):
    path = data_dir(folder)
    con = duck(path)
    subtrees = _subtrees(con, _goals(con))
    want = sorted((o, k, d) for o, members in subtrees.items() for k, d in members.items())
    assert _rows(jobs.subtree_goals(spark, path)) == want


def _round1(x):
    return float(Decimal(repr(x)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))


@pytest.mark.parametrize("folder", FOLDERS)
def test_coverage_reports(spark, folder):
    path = data_dir(folder)
    con = duck(path)
    goals = _goals(con)
    cohort = _cohort(con)
    subtrees = _subtrees(con, goals)
    fragments = [r[0] for r in con.execute("SELECT fragment FROM owner_exclusions").fetchall()]
    objectives = [r[0] for r in con.execute("SELECT objective FROM objectives").fetchall()]
    anchors = con.execute("SELECT objective, min(main_goal) FROM anchors GROUP BY 1").fetchall()
    main = dict(anchors)

    def owned(k):
        return _strip(goals[k]["owner"]) in cohort

    def in_region(k):
        owner = goals[k]["owner"]
        return not _missing(owner) and not any(f in owner.lower() for f in fragments)

    overall, regional, unimpacted = [], [], []
    for o in objectives:
        members = subtrees.get(o, {})
        total = len(members)
        mine = sum(1 for k in members if owned(k))
        overall.append((o, main.get(o), total, mine, _round1(100 * mine / total) if total else 0.0))
        region = [k for k in members if in_region(k)]
        missed = sorted(k for k in region if not owned(k))
        unimpacted += [(o, k) for k in missed]
        share = 100 * mine / len(region) if region else 0.0
        tier = "critical" if share < 25 else "moderate" if share < 50 else "good"
        status = "analysed" if members else "no_match"
        regional.append((o, status, len(region), mine, len(missed), _round1(share) if region else 0.0, tier))

    assert _rows(jobs.objective_coverage_report(spark, path)) == sorted(overall)
    assert _rows(jobs.regional_coverage_report(spark, path)) == sorted(regional)
    got_unimpacted = sorted((r["objective"], r["goal_key"]) for r in jobs.unimpacted_goals(spark, path).collect())
    assert got_unimpacted == sorted(unimpacted)

    analysed = [r for r in regional if r[1] == "analysed"]
    plan = jobs.action_plan(spark, path).first()
    assert (plan["objectives_analysed"], plan["total_unimpacted"], plan["critical_areas"]) == (
        len(analysed), sum(r[4] for r in analysed), sum(1 for r in analysed if r[6] == "critical")
    )
    shares = [100 * r[3] / r[2] if r[2] else 0.0 for r in overall]
    mean = sum(shares) / len(shares) if shares else 0.0
    verdict = jobs.alignment_verdict(spark, path).first()
    assert verdict["mean_coverage"] == pytest.approx(mean)
    assert verdict["verdict"] == ("good" if mean > 70 else "partial" if mean > 40 else "low")

    examples = {}
    for o, k in sorted(unimpacted):
        examples.setdefault(o, []).append(k)
    want = sorted((o, i, k) for o, ks in examples.items() for i, k in enumerate(ks[:10], start=1))
    assert _rows(jobs.unimpacted_examples(spark, path)) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_match_objectives(spark, folder):
    path = data_dir(folder)
    con = duck(path)
    names = [r[0] for r in con.execute(ref.WITH_LATEST + f" SELECT DISTINCT {ref._trim('name')} FROM latest").fetchall()]
    names = [n for n in names if n is not None]
    want = []
    for objective, description, terms in con.execute("SELECT objective, description, terms FROM objectives").fetchall():
        for name in names:
            lowered = name.lower()
            term_score = sum(1 for t in terms if t in lowered)
            sim = SequenceMatcher(None, description.lower(), name.lower()).ratio()
            combined = 0.7 * term_score + 0.3 * sim
            if combined > 0.3:
                want.append((objective, name, term_score, sim, combined))
    got = _rows(jobs.match_objectives(spark, path))
    assert [g[:3] for g in got] == [w[:3] for w in sorted(want)]
    for g, w in zip(got, sorted(want)):
        assert g[3] == pytest.approx(w[3]) and g[4] == pytest.approx(w[4])

    top = {}
    for w in sorted(want, key=lambda w: (w[0], -w[4], w[1])):
        top.setdefault(w[0], []).append(w)
    want_top = sorted((o, i, w[1]) for o, ws in top.items() for i, w in enumerate(ws[:3], start=1))
    assert sorted((r["objective"], r["rank"], r["goal_name"]) for r in jobs.top_matches(spark, path).collect()) == want_top


# --- landed crawl responses ------------------------------------------------------


def _responses(con):
    rows = con.execute(
        "SELECT request_key, data FROM goal_responses WHERE data.goal IS NOT NULL "
        "QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC) = 1"
    ).fetchall()
    return {k: d["goal"] for k, d in rows}


def _seeds(con):
    rows = con.execute("SELECT response FROM directory_pages").fetchall()
    seeds = set()
    for (resp,) in rows:
        edges = (((resp or {}).get("data") or {}).get("goalTqlFullHierarchy") or {}).get("edges") or []
        for e in edges:
            key = ((e or {}).get("node") or {}).get("key")
            if key:
                seeds.add(key)
    return seeds


def _sub_goals(goal, skip_archived):
    edges = ((goal.get("subGoals") or {}).get("edges")) or []
    out = []
    for e in edges:
        node = (e or {}).get("node") or {}
        if node.get("key") and not (skip_archived and node.get("archived") is True):
            out.append(node["key"])
    return out


def _bfs(con, skip_archived):
    responses = _responses(con)
    depth = {s: 0 for s in _seeds(con)}
    queue = deque(depth)
    while queue:
        key = queue.popleft()
        goal = responses.get(key)
        if goal is None:
            continue
        for child in _sub_goals(goal, skip_archived):
            if child not in depth:
                depth[child] = depth[key] + 1
                queue.append(child)
    return depth, responses


@pytest.mark.parametrize("folder", FOLDERS)
def test_reachable_goals(spark, folder):
    path = data_dir(folder)
    depth, responses = _bfs(duck(path), skip_archived=False)
    want = sorted(
        (k, d, k in responses, bool(k in responses and responses[k].get("archived") is True))
        for k, d in depth.items()
    )
    assert _rows(jobs.reachable_goals(spark, path)) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_crawl_active_goal_tree(spark, folder):
    path = data_dir(folder)
    depth, _ = _bfs(duck(path), skip_archived=True)
    assert _rows(jobs.crawl_active_goal_tree(spark, path)) == sorted(depth.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_crawl_goal_tree_to_snapshot_keys(spark, folder):
    path = data_dir(folder)
    depth, responses = _bfs(duck(path), skip_archived=False)
    want = sorted(k for k in depth if k in responses and responses[k].get("archived") is not True)
    got = sorted(r["goal_key"] for r in jobs.crawl_goal_tree_to_snapshot(spark, path, "202501010000").collect())
    assert got == want


def _first_value(goal):
    for field in ((goal.get("customFields") or {}).get("edges")) or []:
        values = ((((field or {}).get("node") or {}).get("values") or {}).get("edges")) or []
        if values:
            value = ((values[0] or {}).get("node") or {}).get("value")
            if value:
                return value
    return None


@pytest.mark.parametrize("folder", FOLDERS)
def test_extract_lineage_and_seeds(spark, folder):
    path = data_dir(folder)
    con = duck(path)
    responses = _responses(con)
    want = sorted((k, _first_value(g)) for k, g in responses.items())
    assert sorted(tuple(r) for r in jobs.extract_lineage(spark, path).collect()) == want
    with_key = sorted((k, _first_value(g) or g.get("key")) for k, g in responses.items())
    got = sorted(tuple(r) for r in jobs.extract_lineage(spark, path, default_to_key=True).collect())
    assert got == with_key
    assert sorted(r["goal_key"] for r in jobs.seed_keys(spark, path).collect()) == sorted(_seeds(con))


# --- roster and message helpers ---------------------------------------------------


@pytest.mark.parametrize("folder", FOLDERS)
def test_roster_name_conflicts(spark, folder):
    import unicodedata

    path = data_dir(folder)
    rows = duck(path).execute("SELECT team, name FROM roster WHERE name IS NOT NULL").fetchall()
    people = {}
    for team, name in rows:
        person = _strip(unicodedata.normalize("NFC", name)).lower()
        names, teams = people.setdefault(person, (set(), set()))
        names.add(name)
        if team is not None:
            teams.add(team)
    want = sorted(
        (p, sorted(n), sorted(t)) for p, (n, t) in people.items() if len(n) > 1 or len(t) > 1
    )
    got = sorted((r["person"], list(r["variants"]), list(r["teams"])) for r in jobs.roster_name_conflicts(spark, path).collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_entity_ids_and_urls(spark, folder):
    path = data_dir(folder)
    rows = duck(path).execute(ref.WITH_LATEST + " SELECT goal_key, entity_id FROM latest").fetchall()
    ids = {}
    for key, entity in rows:
        best = ids.setdefault(_strip(key), None)
        if not _missing(entity):
            ids[_strip(key)] = min(best, _strip(entity)) if best is not None else _strip(entity)

    def resolved(prefix, fallback):
        out = []
        for k, e in ids.items():
            if e is not None:
                out.append((k, e, "entity_id"))
            elif prefix is not None:
                out.append((k, prefix + k, "prefix"))
            else:
                out.append((k, fallback, "default"))
        return sorted(out, key=repr)

    for prefix, fallback in ((None, None), ("goal:", None), (None, "unknown")):
        got = sorted((tuple(r) for r in jobs.resolve_entity_ids(spark, path, prefix, fallback).collect()), key=repr)
        assert got == resolved(prefix, fallback)

    urls = sorted(tuple(r) for r in jobs.goal_urls(spark, path, "https://goals.example.org//", "acme", "eu").collect())
    assert urls == sorted((k, f"https://goals.example.org/o/acme/s/eu/goal/{k}") for k in ids)
    blank = jobs.goal_urls(spark, path, "https://goals.example.org", "", "eu", placeholder="n/a").collect()
    assert {r["url"] for r in blank} <= {"n/a"} and len(blank) == len(ids)


# --- flattening and encoding landed responses ---------------------------------------


def _edge_values(block, field):
    out = []
    for e in ((block or {}).get("edges")) or []:
        value = ((e or {}).get("node") or {}).get(field)
        if value:
            out.append(value)
    return out


def _flat(goal):
    return {
        "goal_key": goal.get("key"),
        "entity_id": goal.get("id"),
        "name": goal.get("name"),
        "owner": ((goal.get("owner") or {}).get("pii") or {}).get("name"),
        "archived": goal.get("archived") is True,
        "target_date": goal.get("targetDate"),
        "start_date": goal.get("startDate"),
        "creation_date": goal.get("creationDate"),
        "progress_type": (goal.get("progress") or {}).get("type"),
        "parent_goal": (goal.get("parentGoal") or {}).get("key"),
        "sub_goals": _edge_values(goal.get("subGoals"), "key"),
        "tags": _edge_values(goal.get("tags"), "name"),
        "teams": _edge_values(goal.get("teamsV2"), "name"),
        "lineage": _first_value(goal),
    }


@pytest.mark.parametrize("folder", FOLDERS)
def test_flatten_goals(spark, folder):
    path = data_dir(folder)
    responses = _responses(duck(path))
    df = jobs.flatten_goals(spark, path)
    cols = [c for c in df.columns if c != "request_key"]
    want = sorted(((k, *[_flat(g)[c] for c in cols]) for k, g in responses.items()), key=repr)
    got = sorted(((r["request_key"], *[r[c] for c in cols]) for r in df.collect()), key=repr)
    assert got == want


def _text(v):
    return v if v else "null"


def _export_row(goal, stamp, key, owner):
    flat = _flat(goal)
    name = flat["name"].replace(",", ";") if flat["name"] is not None else None
    return (
        stamp, owner, key, _text(flat["target_date"]), _text(name), _text(flat["parent_goal"]),
        _text(";".join(flat["sub_goals"])), _text(";".join(flat["tags"])), _text(flat["progress_type"]),
        _text(";".join(flat["teams"])), _text(flat["start_date"]), _text(flat["creation_date"]),
        _text(flat["lineage"]), _text(flat["entity_id"]),
    )


@pytest.mark.parametrize("folder", FOLDERS)
def test_encode_export_rows_and_crawl_rows(spark, folder):
    path = data_dir(folder)
    depth, responses = _bfs(duck(path), skip_archived=False)
    stamp = "202501010000"
    live = {k: g for k, g in responses.items() if g.get("archived") is not True}

    def owner_of(goal):
        return ((goal.get("owner") or {}).get("pii") or {}).get("name")

    want = sorted(
        ((k, *_export_row(g, stamp, _text(g.get("key")), _text(owner_of(g) and owner_of(g).replace(",", ";"))))
         for k, g in live.items()),
        key=repr,
    )
    got = sorted((tuple(r) for r in jobs.encode_export_rows(spark, path, stamp).collect()), key=repr)
    assert got == want

    def crawl_owner(goal):
        owner = owner_of(goal)
        return None if owner is None else _strip(owner).replace(",", ";")

    want_crawl = sorted(
        (_export_row(g, stamp, k, crawl_owner(g)) for k, g in live.items() if k in depth), key=repr
    )
    got_crawl = sorted((tuple(r) for r in jobs.crawl_goal_tree_to_snapshot(spark, path, stamp).collect()), key=repr)
    assert got_crawl == want_crawl


@pytest.mark.parametrize("folder", FOLDERS)
def test_retain_snapshots_with_a_given_time(spark, folder):
    import datetime

    path = data_dir(folder)
    stamps = [r[0] for r in duck(path).execute("SELECT created_at FROM goal_snapshots").fetchall()]
    as_of = datetime.datetime(2025, 6, 1)
    low = as_of - datetime.timedelta(days=14)

    def kept(stamp):
        try:
            t = datetime.datetime.strptime(stamp, "%Y%m%d%H%M")
        except (TypeError, ValueError):
            return False
        return low <= t <= as_of

    want = sorted(s for s in stamps if kept(s))
    got = sorted(r["created_at"] for r in jobs.retain_snapshots(spark, path, "2025-06-01 00:00:00", 14).collect())
    assert got == want
