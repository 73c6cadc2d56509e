"""Messages, comment requests and written reports: layout, membership and exact round trips."""

from __future__ import annotations

import json
import tempfile

import pytest
from goalscope.plans import jobs
from goalscope.plans import result_sql as ref

from conftest import data_dir, duck

FOLDERS = ["sf0.001", "odd"]

# Per malformed team goal key: the distinct missing-field texts of its rows.
_MISSING_TEXT_SQL = ref.WITH_TEAM + f"""
SELECT {ref._trim('goal_key')} AS goal_key, owner, entity_id,
  array_to_string(list_transform({ref._LABELS}, lambda x: CASE WHEN x = 'Progress Type (Metric)'
    THEN 'Progress Metric' ELSE x END), ', ') AS missing_fields, missing_count
FROM audited WHERE NOT is_healthy"""

# Malformed goals by owner: different goals can share a key.
_OWNED_GOALS_SQL = ref.WITH_TEAM + f"""
SELECT DISTINCT {ref._trim('owner')}, {ref._trim('goal_key')}, {ref._trim('name')}, array_to_string({ref._LABELS}, ', ')
FROM audited WHERE NOT is_healthy"""


def _malformed(path):
    rows = duck(path).execute(_MISSING_TEXT_SQL).fetchall()
    out = {}
    for key, owner, entity, text, count in rows:
        out.setdefault(key, []).append((owner, entity, text, count))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_goal_comments_name_every_missing_field(spark, folder):
    path = data_dir(folder)
    want = _malformed(path)
    got = {r["goal_key"]: r for r in jobs.goal_comments(spark, path).collect()}
    assert set(got) == set(want)
    for key, row in got.items():
        worst = max(c for *_, c in want[key])
        assert row["missing_fields"] in {t for _, _, t, c in want[key] if c == worst}
        lines = row["comment"].split("\n")
        assert len(lines) == 3 and lines[1] == f"Missing: {row['missing_fields']}"


@pytest.mark.parametrize("folder", FOLDERS)
def test_comment_outbox_keeps_approved_goals_with_ids(spark, folder):
    path = data_dir(folder)
    con = duck(path)
    approved = {r[0] for r in con.execute(f"SELECT {ref._trim('goal_key')} FROM approvals").fetchall()}
    want = {}
    for key, rows in _malformed(path).items():
        ids = [ref_id.strip(" \t") for _, ref_id, _, _ in rows if ref_id is not None and ref_id.strip() not in ("", "null")]
        if key in approved and ids:
            want[key] = min(ids)
    got = jobs.goal_comment_outbox(spark, path).collect()
    assert sorted(r["goal_key"] for r in got) == sorted(want)
    for r in got:
        payload = json.loads(r["payload"])
        assert payload["entityId"] == r["entity_id"]
        body = json.loads(payload["body"])
        texts = [part["text"] for para in body["content"] for part in para["content"]]
        assert f"Missing: {r['missing_fields']}" in texts


def test_default_report_bundle_holds_three_reports(spark):
    path = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="goalscope-bundle-")
    bundle = jobs.default_report_bundle(spark, path, "json", f"{out}/bundle").collect()
    parts = {}
    for r in bundle:
        parts.setdefault(r["report"], []).append(r)
    assert set(parts) == {"health_summary", "team_health", "people_without_goals_by_team"}
    assert len(parts["team_health"]) == jobs.team_health(spark, path).count()
    assert len(parts["people_without_goals_by_team"]) == jobs.people_without_goals_by_team(spark, path).count()
    summary = json.loads(parts["health_summary"][0]["record"])
    assert summary == jobs.health_summary(spark, path).first().asDict()


@pytest.mark.parametrize("folder", FOLDERS)
def test_preview_is_the_least_team_goals(spark, folder):
    path = data_dir(folder)
    sql = ref.WITH_TEAM + f"""
    SELECT {ref._trim('goal_key')} AS goal_key, {ref._trim('owner')} AS owner, team_name FROM team
    ORDER BY 1, 3, 2 LIMIT 10"""
    want = sorted(duck(path).execute(sql).fetchall())
    got = sorted((r["goal_key"], r["owner"], r["team_name"]) for r in jobs.preview_team_goals(spark, path).collect())
    assert got == want
