"""Reports on progress, lost goals, repairs, near names and the tree index, each against a plain Python loop."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from datetime import date, datetime
from difflib import SequenceMatcher
from functools import lru_cache
from statistics import mean, median

import pytest
from goalscope.plans import jobs

from conftest import data_dir, duck
from test_bruteforce import FOLDERS, _missing, _strip, _subtrees, _goals

FIELDS = ("created_at", "goal_key", "owner", "name", "parent_goal", "start_date", "target_date", "teams", "progress_type", "lineage")


@lru_cache
def history(path):
    """Rows with a usable key by run and trimmed key, and all run stamps."""
    runs, stamps = defaultdict(lambda: defaultdict(list)), set()
    for row in duck(path).execute(f"SELECT {', '.join(FIELDS)} FROM goal_snapshots").fetchall():
        row = dict(zip(FIELDS, row))
        stamps.add(row["created_at"])
        if not _missing(row["goal_key"]):
            runs[row["created_at"]][_strip(row["goal_key"])].append(row)
    return runs, sorted(stamps)


def least(rows, field):
    return min((_strip(r[field]) for r in rows if not _missing(r[field])), default=None)


def parents_of(goals):
    found = {key: least(rows, "parent_goal") for key, rows in goals.items()}
    return {key: parent if parent in found else None for key, parent in found.items()}


def on_cycle(key, parents):
    seen, at = set(), parents[key]
    while at is not None and at != key and at not in seen:
        seen.add(at)
        at = parents[at]
    return at == key


def same(found, expected):
    found, expected = sorted(map(tuple, found), key=str), sorted(expected, key=str)
    assert len(found) == len(expected)
    for a, b in zip(found, expected):
        assert tuple(round(x, 6) if isinstance(x, float) else x for x in a) == tuple(round(x, 6) if isinstance(x, float) else x for x in b)


def plain_index(parents):
    below = defaultdict(list)
    roots = []
    for key in sorted(parents):
        cycle, at = [key], parents[key]
        while at is not None and at not in cycle:
            cycle.append(at)
            at = parents[at]
        if parents[key] is None or at == key and key == min(cycle):
            roots.append(key)
        else:
            below[parents[key]].append(key)
    rows = []

    def visit(key, depth, root):
        place = len(rows)
        rows.append(None)
        for child in below[key]:
            visit(child, depth + 1, root)
        rows[place] = (key, place + 1, len(rows), depth, root)

    for root in roots:
        visit(root, 0, root)
    return rows


@pytest.mark.parametrize("name", FOLDERS)
def test_tree_index(spark, name):
    runs, stamps = history(data_dir(name))
    same(jobs.goal_tree_index(spark, data_dir(name)).collect(), plain_index(parents_of(runs[stamps[-1]])))


def plain_branches(goals):
    parents = parents_of(goals)
    complete = ("target_date", "teams", "parent_goal", "owner", "progress_type", "lineage")
    healthy = {key: all(not _missing(r[f]) for r in rows for f in complete) and all(_strip(r["progress_type"]) != "NONE" for r in rows) for key, rows in goals.items()}
    below = defaultdict(set)
    for key in parents:
        at = parents[key]
        while at is not None and key not in below[at]:
            below[at].add(key)
            at = parents[at]
    below = {key: keys - {key} for key, keys in below.items()}
    counts = [(key, len(keys), sum(healthy[k] for k in keys)) for key, keys in below.items() if keys]
    # Halves go up.
    return [(key, n, well, int(well * 1000 / n + 0.5) / 10) for key, n, well in counts]


@pytest.mark.parametrize("name", FOLDERS)
def test_branch_health(spark, name):
    runs, stamps = history(data_dir(name))
    same(jobs.branch_health(spark, data_dir(name)).collect(), plain_branches(runs[stamps[-1]]))


def readings(path):
    found = {}
    for run, key, value in duck_with_progress(path).execute("SELECT created_at, goal_key, percentage FROM goal_progress WHERE percentage IS NOT NULL").fetchall():
        found[run, _strip(key)] = max(value, found.get((run, _strip(key)), value))
    return found


def duck_with_progress(path):
    con = duck(path)
    con.execute(f"CREATE VIEW goal_progress AS SELECT * FROM read_parquet('{path}/goal_progress.parquet')")
    return con


def plain_progress(goals, own):
    parents, below = parents_of(goals), defaultdict(list)
    for key, parent in parents.items():
        below[parent].append(key)

    def progress(key):
        if key in own or on_cycle(key, parents):
            return own.get(key)
        known = [p for p in map(progress, below[key]) if p is not None]
        return mean(known) if known else None

    return {key: progress(key) for key in goals}


@pytest.mark.parametrize("name", FOLDERS)
def test_progress_rolled_up_and_by_objective(spark, name):
    path = data_dir(name)
    (runs, stamps), read = history(path), readings(path)
    by_run = {run: plain_progress(runs[run], {key: v for (r, key), v in read.items() if r == run}) for run in stamps}
    newest = stamps[-1]
    expected = [(key, read.get((newest, key)), None if p is None else float(p)) for key, p in by_run[newest].items()]
    same(jobs.rolled_up_progress(spark, path).collect(), expected)

    con, trend = duck(path), []
    for (objective,) in con.execute("SELECT objective FROM objectives").fetchall():
        names, before = {r[0] for r in con.execute("SELECT main_goal FROM anchors WHERE objective = ?", [objective]).fetchall()}, None
        for run in stamps:
            anchored = [key for key, rows in runs[run].items() if any(_strip(r["name"]) in names for r in rows)]
            known = [by_run[run][key] for key in anchored if by_run[run][key] is not None]
            now = float(mean(known)) if known else None
            trend.append((objective, run, len(anchored), len(known), now, None if None in (now, before) else now - before))
            before = now
    same(jobs.objective_progress_trend(spark, path).collect(), trend)


def day(text):
    try:
        return date(*map(int, _strip(text).split("-"))) if re.fullmatch(r"\d{4}-\d{1,2}-\d{1,2}", _strip(text or "")) else None
    except ValueError:
        return None


@pytest.mark.parametrize("name", FOLDERS)
def test_goals_at_risk(spark, name):
    path = data_dir(name)
    (runs, stamps), read = history(path), readings(path)
    newest, expected = stamps[-1], []
    for key, rows in runs[newest].items():
        start, target = (min((d for r in rows if (d := day(r[c]))), default=None) for c in ("start_date", "target_date"))
        now = read.get((newest, key))
        if None in (start, target, now) or start >= target:
            continue
        due = min(100.0, max(0.0, 100 * (datetime.strptime(newest[:8], "%Y%m%d").date() - start).days / (target - start).days))
        if now < due:
            since = newest
            for run in sorted({r for r, k in read if k == key}, reverse=True):
                if read[run, key] != now:
                    break
                since = run
            expected.append((key, least(rows, "owner"), now, due, since))
    same(jobs.goals_at_risk(spark, path).collect(), expected)


def plain_losses(runs, stamps):
    for i, (before, run) in enumerate(zip(stamps, stamps[1:])):
        lost = runs[before].keys() - runs[run].keys()
        returned = sum(any(key in runs[later] for later in stamps[i + 2:]) for key in lost)
        yield run, len(runs[run]), len(lost), returned, sum(least(runs[before][key], "parent_goal") not in lost for key in lost), len(lost) / (len(runs[before]) or 1)


@pytest.mark.parametrize("name", FOLDERS)
def test_incomplete_export_runs(spark, name):
    rows = list(plain_losses(*history(data_dir(name))))
    middle = median(r[-1] for r in rows)
    spread = median(abs(r[-1] - middle) for r in rows)
    same(jobs.incomplete_export_runs(spark, data_dir(name)).collect(), [(*r, r[-1] - middle > 5 * spread) for r in rows])


def test_health_shifts_are_found_where_they_are(spark):
    # Made-up teams: one falls from the fifth run on, one stays level and one has too few runs.
    rows = [(f"2025010{run + 1}0800", team, 10, healthy) for run in range(9) for team, healthy in (("Falls", 9 if run < 4 else 3), ("Level", 5), ("New", 5)) if team != "New" or run > 3]
    trend = spark.createDataFrame(rows, "created_at string, team_name string, total_okrs bigint, healthy_okrs bigint")
    found = {r["team_name"]: r for r in jobs.changes.health_shifts(trend).collect()}
    assert found["Falls"]["shifted_at"] == "202501050800" and found["Falls"]["lead_before"] > found["Falls"]["lead_after"]
    assert "New" not in found
    flat = trend.where("team_name = 'Level'")
    assert jobs.changes.health_shifts(flat).count() == 0


@pytest.mark.parametrize("name", FOLDERS)
def test_health_shifts(spark, name):
    trend, totals, expected = defaultdict(list), defaultdict(lambda: [0, 0]), []
    for r in jobs.team_health_trend(spark, data_dir(name)).collect():
        trend[r["team_name"]].append((r["created_at"], r["healthy_okrs"], r["total_okrs"]))
        totals[r["created_at"]] = [a + b for a, b in zip(totals[r["created_at"]], (r["healthy_okrs"], r["total_okrs"]))]
    apart = lambda leads: sum((x - mean(leads)) ** 2 for x in leads)
    for team, rows in trend.items():
        rows.sort()
        leads = [100 * h / n - 100 * totals[run][0] / totals[run][1] for run, h, n in rows]
        if len(rows) >= 6 and apart(leads) >= 1e-9:
            rest = {i: apart(leads[:i]) + apart(leads[i:]) for i in range(3, len(rows) - 2)}
            at = min(i for i, value in rest.items() if value - min(rest.values()) < 1e-9)
            if 1 - rest[at] / apart(leads) >= 0.5:
                expected.append((team, rows[at][0], mean(leads[:at]), mean(leads[at:]), 1 - rest[at] / apart(leads)))
    same(jobs.team_health_shifts(spark, data_dir(name)).collect(), expected)


def bare(name):
    return "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M") and not c.isspace()).lower()


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def plain_typos(goals, roster):
    names = {_strip(name) for team, name in roster if team is not None}
    owned = defaultdict(set)
    for key, rows in goals.items():
        for row in rows:
            if not _missing(row["owner"]):
                owned[_strip(row["owner"])].add(key)
    known = {bare(name) for name in names}
    return [(o, n, d, len(keys)) for o, keys in owned.items() if bare(o) not in known for n in names if (d := edits(bare(o), bare(n))) in (1, 2)]


@pytest.mark.parametrize("name", FOLDERS)
def test_owner_typos(spark, name):
    runs, stamps = history(data_dir(name))
    roster = duck(data_dir(name)).execute("SELECT team, name FROM roster").fetchall()
    same(jobs.owner_typos(spark, data_dir(name)).collect(), plain_typos(runs[stamps[-1]], roster))


def plain_titles(goals, threshold):
    carried = defaultdict(set)
    for key, rows in goals.items():
        for row in rows:
            if not _missing(row["name"]):
                carried[unicodedata.normalize("NFC", _strip(row["name"])).lower()].add(key)
    kept = lambda c: unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd"
    words = {title: set("".join(c if kept(c) else " " for c in title).split()) for title in carried}
    titles = sorted(title for title in carried if words[title])
    for i, a in enumerate(titles):
        if len(carried[a]) > 1:
            yield a, a, 1.0, len(carried[a]), len(carried[a])
        for b in titles[i + 1:]:
            alike = len(words[a] & words[b]) / len(words[a] | words[b])
            if alike >= threshold:
                yield a, b, alike, len(carried[a]), len(carried[b])


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_goals_tracked_twice(spark, threshold):
    runs, stamps = history(data_dir("odd"))
    same(jobs.goals_tracked_twice(spark, data_dir("odd"), threshold).collect(), list(plain_titles(runs[stamps[-1]], threshold)))


def plain_scores(names, objectives):
    for name in names:
        for objective, description, terms in objectives:
            hits = sum(term in name.lower() for term in terms)
            similar = SequenceMatcher(None, description.lower(), name.lower()).ratio()
            yield objective, name, hits, similar, 0.7 * hits + 0.3 * similar


@pytest.mark.parametrize("name", FOLDERS)
def test_objective_suggestions(spark, name):
    con = duck(data_dir(name))
    runs, stamps = history(data_dir(name))
    aligned = {key for members in _subtrees(con, _goals(con)).values() for key in members}
    carried = defaultdict(set)
    for key, rows in runs[stamps[-1]].items():
        for row in rows:
            if key not in aligned and not _missing(row["name"]):
                carried[_strip(row["name"])].add(key)
    best = {}
    for objective, title, hits, _, score in plain_scores(carried, con.execute("SELECT objective, description, terms FROM objectives").fetchall()):
        best[title] = min(best.get(title, (1, "", 0)), (-score, objective, hits))
    same(jobs.objective_suggestions(spark, data_dir(name)).collect(), [(title, o, hits, -score, len(carried[title])) for title, (score, o, hits) in best.items()])


def test_landing_times_stay_as_they_are(spark):
    for job in (jobs.retain_snapshots, jobs.newest_export_file, jobs.late_export_files):
        assert dict(job(spark, data_dir("sf0.001")).dtypes)["landed_at"] == "timestamp_ntz"
    assert dict(jobs.active_goal_responses(spark, data_dir("sf0.001")).dtypes)["fetched_at"] == "timestamp_ntz"


def test_a_goals_own_url_comes_first(spark):
    rows = spark.createDataFrame([("A-1", " https://own.example/1 "), ("A-2", "null")], "goal_key string, url string")
    found = {r["goal_key"]: r["url"] for r in jobs.messages.goal_urls(rows, "https://b.example/", "o", "s").collect()}
    assert found == {"A-1": "https://own.example/1", "A-2": "https://b.example/o/o/s/s/goal/A-2"}
