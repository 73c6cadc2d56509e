"""Each job against the plain SQL that states its result, on small and odd data."""

from __future__ import annotations

import pytest

from functools import partial, update_wrapper

from goalscope.plans import jobs, result_sql as ref

from conftest import assert_same_rows, data_dir, duck

CASES = [
    (jobs.latest_snapshot, ref.LATEST_SNAPSHOT_SQL),
    (jobs.drop_invalid_keys, ref.DROP_INVALID_KEYS_SQL),
    (jobs.dedupe_latest_goals, ref.DEDUPE_LATEST_GOALS_SQL),
    (jobs.presence_flags, ref.PRESENCE_FLAGS_SQL),
    (jobs.strict_health_status, ref.STRICT_HEALTH_STATUS_SQL),
    (jobs.status_counts, ref.STATUS_COUNTS_SQL),
    (jobs.snapshot_history, ref.SNAPSHOT_HISTORY_SQL),
    (jobs.goal_lifespans, ref.GOAL_LIFESPANS_SQL),
    (jobs.snapshot_quality_checks, ref.SNAPSHOT_QUALITY_CHECKS_SQL),
    (jobs.audit_goals, ref.AUDIT_GOALS_SQL),
    (jobs.missing_fields, ref.MISSING_FIELDS_SQL),
    (jobs.first_missing_field, ref.FIRST_MISSING_FIELD_SQL),
    (jobs.malformed_goals, ref.MALFORMED_GOALS_SQL),
    (jobs.malformed_details, ref.MALFORMED_DETAILS_SQL),
    (jobs.team_goals, ref.TEAM_GOALS_SQL),
    (jobs.member_goals, ref.MEMBER_GOALS_SQL),
    (jobs.people_without_goals, ref.PEOPLE_WITHOUT_GOALS_SQL),
    (jobs.people_without_goals_by_team, ref.PEOPLE_WITHOUT_GOALS_BY_TEAM_SQL),
    (jobs.cohort_members, ref.COHORT_MEMBERS_SQL),
    (jobs.exclude_owners, ref.EXCLUDE_OWNERS_SQL),
    (jobs.health_summary, ref.HEALTH_SUMMARY_SQL),
    (jobs.team_health, ref.TEAM_HEALTH_SQL),
    (jobs.progress_distribution, ref.PROGRESS_DISTRIBUTION_SQL),
    (jobs.child_metric_counts, ref.CHILD_METRIC_COUNTS_SQL),
    (jobs.rollup_candidates, ref.ROLLUP_CANDIDATES_SQL),
    (jobs.rollup_candidates_observed, ref.ROLLUP_CANDIDATES_OBSERVED_SQL),
    (jobs.rollup_ready_count, ref.ROLLUP_READY_COUNT_SQL),
    (jobs.declared_children_absent, ref.DECLARED_CHILDREN_ABSENT_SQL),
    (jobs.freshness, ref.FRESHNESS_SQL),
    (jobs.health_trend, ref.HEALTH_TREND_SQL),
    (jobs.team_health_trend, ref.TEAM_HEALTH_TREND_SQL),
    (jobs.management_summary, ref.MANAGEMENT_SUMMARY_SQL),
    (jobs.entity_id_count, ref.ENTITY_ID_COUNT_SQL),
    (jobs.goals_with_entity_id, ref.GOALS_WITH_ENTITY_ID_SQL),
    (jobs.load_counts, ref.LOAD_COUNTS_SQL),
    (jobs.owner_health_ranking, ref.OWNER_HEALTH_RANKING_SQL),
    (jobs.number_owner_messages, ref.NUMBER_OWNER_MESSAGES_SQL),
    (jobs.goals_fixed_since_previous_run, ref.GOALS_FIXED_SINCE_PREVIOUS_RUN_SQL),
    (jobs.goal_edges, ref.GOAL_EDGES_SQL),
    (jobs.cohort_related_goals, ref.COHORT_RELATED_GOALS_SQL),
    (jobs.cohort_forest, ref.COHORT_FOREST_SQL),
    (jobs.forest_sizes, ref.FOREST_SIZES_SQL),
    (jobs.cohort_goal_forest_report, ref.COHORT_GOAL_FOREST_REPORT_SQL),
    (jobs.sibling_order, ref.SIBLING_ORDER_SQL),
    (jobs.subtree_goals, ref.SUBTREE_GOALS_SQL),
    (jobs.contributing_examples, ref.CONTRIBUTING_EXAMPLES_SQL),
    (jobs.newest_export_file, ref.NEWEST_EXPORT_FILE_SQL),
    (jobs.newest_export_audit, ref.NEWEST_EXPORT_AUDIT_SQL),
    (jobs.retain_snapshots, ref.RETAIN_SNAPSHOTS_SQL),
    (jobs.resolve_entity_ids, ref.RESOLVE_ENTITY_IDS_SQL),
    (jobs.active_goal_responses, ref.ACTIVE_GOAL_RESPONSES_SQL),
    (jobs.seed_keys, ref.SEED_KEYS_SQL),
    (jobs.crawl_snapshot_parity, ref.CRAWL_SNAPSHOT_PARITY_SQL),
    (jobs.goal_changes_between_runs, ref.GOAL_CHANGES_BETWEEN_RUNS_SQL),
    (jobs.owner_health_trend, ref.OWNER_HEALTH_TREND_SQL),
    (jobs.goal_reparenting, ref.GOAL_REPARENTING_SQL),
    (jobs.team_coverage_of_objectives, ref.TEAM_COVERAGE_OF_OBJECTIVES_SQL),
    (jobs.objective_coverage_trend, ref.OBJECTIVE_COVERAGE_TREND_SQL),
    (jobs.team_health_change, ref.TEAM_HEALTH_CHANGE_SQL),
    (jobs.owner_follow_up_effect, ref.OWNER_FOLLOW_UP_EFFECT_SQL),
    (jobs.late_export_files, ref.LATE_EXPORT_FILES_SQL),
    (jobs.overdue_goals, ref.OVERDUE_GOALS_SQL),
    (jobs.unknown_goal_teams, ref.UNKNOWN_GOAL_TEAMS_SQL),
    (jobs.load_snapshot_history, ref.LOAD_SNAPSHOT_HISTORY_SQL),
    (jobs.materialize_history, ref.MATERIALIZE_HISTORY_SQL),
]


def _with_profile(job, profile):
    fn = update_wrapper(partial(job, profile=profile), job)
    fn.__name__ = f"{job.__name__}_{profile}"
    return fn


CASES += [
    (_with_profile(jobs.audit_goals, "frame"), ref.AUDIT_GOALS_FRAME_SQL),
    (_with_profile(jobs.people_without_goals, "frame"), ref.PEOPLE_WITHOUT_GOALS_FRAME_SQL),
    (_with_profile(jobs.child_metric_counts, "frame"), ref.CHILD_METRIC_COUNTS_FRAME_SQL),
    (_with_profile(jobs.missing_fields, "sql"), ref.MISSING_FIELDS_STRICT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_result_sql(spark, folder, job, sql):
    path = data_dir(folder)
    assert_same_rows(job(spark, path), duck(path), sql)
