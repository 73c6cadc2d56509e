"""Plan properties: newest-run filters reach the Parquet scan, columns are pruned, and Python stays out."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from goalscope.plans import jobs

from conftest import data_dir

# Jobs over the newest run whose whole work is native Spark.
LATEST_RUN_JOBS = [
    jobs.audit_goals, jobs.health_summary, jobs.team_health, jobs.progress_distribution,
    jobs.malformed_details, jobs.dedupe_latest_goals, jobs.presence_flags, jobs.goal_edges,
    jobs.child_metric_counts, jobs.people_without_goals, jobs.overdue_goals,
]

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", LATEST_RUN_JOBS, ids=[j.__name__ for j in LATEST_RUN_JOBS])
def test_newest_run_is_a_pushed_filter_and_python_is_absent(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "EqualTo(created_at," in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_the_columns_a_report_needs(spark):
    plan = _plan(jobs.health_summary(spark, data_dir("sf0.001")))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema:") and "goal_key" in line]
    assert schemas
    for line in schemas:
        assert "entity_id" not in line and "source_file" not in line and "sub_goals" not in line


def test_similarity_is_the_only_python_in_matching(spark):
    plan = _plan(jobs.match_objectives(spark, data_dir("sf0.001")))
    python_nodes = set(re.findall(r"ArrowEvalPython \((\d+)\)", plan))
    assert len(python_nodes) == 1 and "BatchEvalPython" not in plan


def test_name_normalisation_runs_once(spark):
    plan = _plan(jobs.roster_name_conflicts(spark, data_dir("sf0.001")))
    assert len(set(re.findall(r"ArrowEvalPython \((\d+)\)", plan))) == 1


@pytest.mark.parametrize("job, pushed", [(jobs.health_trend, "In(created_at,"), (jobs.retain_snapshots, "GreaterThanOrEqual(created_at,")])
def test_history_jobs_read_only_the_runs_they_need(spark, job, pushed):
    assert pushed in _plan(job(spark, data_dir("sf0.001")))
