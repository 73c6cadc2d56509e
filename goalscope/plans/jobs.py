"""Runnable jobs: each reads the tables of a data folder and returns one result DataFrame.

Every function takes ``(spark, data_dir)`` where ``data_dir`` holds the
Parquet tables named in ``goalscope.sources.tables``.  Parameters keep the
defaults of the operator they wrap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalscope.functions.text import parse_stamp, utrim
from goalscope.operators import (
    audit, changes, coverage, crawl, hierarchy, hygiene, messages, nearness, progress, reports, roster as roster_ops, snapshots, tree_index,
)
from goalscope.plans.inputs import GoalInputs
from goalscope.session import materialize, shared_output_dir
from goalscope.sources import exports, history, landed, tables


def _inputs(spark: SparkSession, data_dir: str) -> GoalInputs:
    return GoalInputs(spark, data_dir)


# --- snapshots and cleaning -------------------------------------------------


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the newest export run overall with usable keys, unchanged."""
    g = _inputs(spark, data_dir)
    return g.latest.select("created_at", "owner", "goal_key", "name", "parent_goal", "progress_type", "entity_id")


def drop_invalid_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """All export rows with a usable goal key, unchanged."""
    g = _inputs(spark, data_dir)
    return snapshots.drop_invalid_keys(g.raw).select("created_at", "goal_key", "owner", "name")


def dedupe_latest_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per goal key of the newest run, chosen by a fixed order, with its copy count."""
    return snapshots.dedupe_latest_goals(_inputs(spark, data_dir).latest)


def presence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per latest goal row: whether target date, lineage, entity id and a metric are present."""
    return snapshots.presence_flags(_inputs(spark, data_dir).latest)


def strict_health_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per latest goal row: 'healthy' under the strict status rule (metric attached, parent not checked)."""
    return snapshots.strict_health_status(_inputs(spark, data_dir).latest)


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest goal rows per strict health status, plus a NULL-status row counting them all."""
    return snapshots.status_counts(_inputs(spark, data_dir).latest)


def snapshot_history(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Rows with a usable key per export run, for the ``n`` newest runs."""
    return snapshots.snapshot_history(_inputs(spark, data_dir).raw, n)


def goal_lifespans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per goal key: first and last run, number of runs, and whether it is in the newest run."""
    return snapshots.goal_lifespans(_inputs(spark, data_dir).raw)


def snapshot_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export run: rows, invalid keys, exact repeats, duplicate keys, bad dates and files."""
    return snapshots.snapshot_quality_checks(_inputs(spark, data_dir).raw)


def retain_snapshots(spark: SparkSession, data_dir: str, as_of=None, days: int = 90) -> DataFrame:
    """Rows of runs within ``days`` before ``as_of`` (default: the newest run's time)."""
    g = _inputs(spark, data_dir)
    if as_of is None:
        # Kept as a column: the newest run's wall-clock time never passes
        # through the driver's local time zone.
        as_of = parse_stamp(F.lit(g.stamp))
    kept = snapshots.retain_snapshots(g.raw, as_of, days)
    return kept.select("created_at", "owner", "goal_key", "name", "source_file", "landed_at")


# --- completeness audit -----------------------------------------------------


def audit_goals(spark: SparkSession, data_dir: str, profile: str = "sql") -> DataFrame:
    """Per team goal, the six rule flags and how many fail, under the given missing-value profile."""
    return reports.audit_table(_inputs(spark, data_dir).team_audited(loose=audit.is_loose(profile)))


def missing_fields(spark: SparkSession, data_dir: str, profile: str = "frame") -> DataFrame:
    """Failed labels per latest goal; the spreadsheet profile's loose missing test by default."""
    latest = _inputs(spark, data_dir).latest
    return audit.with_missing_fields(latest, loose=audit.is_loose(profile)).select(
        utrim("goal_key").alias("goal_key"), "missing_fields", "is_sane"
    )


def first_missing_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed team goals with their failure count and the first failed rule's label."""
    return reports.first_missing_field(_inputs(spark, data_dir).team_audited())


def malformed_goals(spark: SparkSession, data_dir: str, profile: str = "sql") -> DataFrame:
    """Team goals that fail at least one completeness rule, with the failure count.

    The ``frame`` profile takes the goals of roster members, matched exactly and
    whatever their team, so ``team_name`` is NULL there.
    """
    g = _inputs(spark, data_dir)
    if not audit.is_loose(profile):
        return reports.malformed_goals(g.team_audited())
    members = g.member_rows().withColumn("team_name", F.lit(None).cast("string"))
    return reports.malformed_goals(audit.with_rule_flags(members, loose=True))


def malformed_goal_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster members' malformed goals of the newest run as export rows with their missing fields."""
    g = _inputs(spark, data_dir)
    rows = roster_ops.member_goals(g.raw.where(F.col("created_at") == F.lit(g.stamp)), g.roster)
    return audit.with_missing_fields(rows, loose=True).where(~F.col("is_sane")).select(*tables.EXPORT_COLUMNS, "missing_fields")


def malformed_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 4: malformed team goals with a check mark per rule, sorted by owner."""
    return reports.malformed_details(_inputs(spark, data_dir).team_audited())


# --- roster joins -----------------------------------------------------------


def team_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest goals with team and role of each roster entry matching the owner, ignoring case."""
    rows = _inputs(spark, data_dir).team_rows()
    return rows.select(utrim("goal_key").alias("goal_key"), utrim("owner").alias("owner"), "team_name", "team_role")


def member_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest goals whose trimmed owner is a roster name, matched exactly, never duplicated."""
    rows = _inputs(spark, data_dir).member_rows()
    return rows.select(utrim("goal_key").alias("goal_key"), utrim("owner").alias("owner"), "name")


def people_without_goals(spark: SparkSession, data_dir: str, profile: str = "sql") -> DataFrame:
    """Roster entries whose person owns no latest goal; ``frame`` matches names case-sensitively."""
    g = _inputs(spark, data_dir)
    return roster_ops.people_without_goals(g.roster, g.latest, case_sensitive=audit.is_loose(profile))


def people_without_goals_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 6: per team, the members who own no latest goal, listed and counted."""
    g = _inputs(spark, data_dir)
    return reports.people_without_goals_by_team(roster_ops.people_without_goals(g.roster, g.latest))


def cohort_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trimmed names of roster entries in the cohort teams."""
    g = _inputs(spark, data_dir)
    return roster_ops.cohort_members(g.roster, g.table(tables.COHORT_TEAMS))


def exclude_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest goals without a blank owner or one matching an exclusion fragment."""
    g = _inputs(spark, data_dir)
    kept = roster_ops.exclude_owners(g.latest, g.table(tables.OWNER_EXCLUSIONS))
    return kept.select(utrim("goal_key").alias("goal_key"), utrim("owner").alias("owner"))


# --- reports ----------------------------------------------------------------


def health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 1: team goals, healthy, malformed and the healthy percentage."""
    return reports.health_summary(_inputs(spark, data_dir).team_audited())


def team_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 2 as a table: per team and a TOTAL row, in report order."""
    return reports.team_health(_inputs(spark, data_dir).team_audited()).drop("is_total")


def team_health_report(spark: SparkSession, data_dir: str, fmt: str = "csv", path: str | None = None) -> DataFrame:
    """Report 2 written as CSV or JSON in report order; returns the report."""
    return export_report(spark, data_dir, "team_health", fmt, path)


def progress_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 3: team goals by health category and progress type, with the share in the category."""
    return reports.progress_distribution(_inputs(spark, data_dir).team_audited())


def rollup_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 5: member goals with declared sub-goals and no attached metric, with metric children counted."""
    g = _inputs(spark, data_dir)
    owned_roster = g.roster.select(
        F.lower(utrim("name")).alias("_person")
    )
    owned = g.latest.withColumn("_person", F.lower(utrim("owner"))).join(owned_roster, "_person", "inner")
    return reports.rollup_candidates(owned.drop("_person"), g.latest)


def rollup_candidates_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member goals without a metric that have observed children, with children and metric children."""
    g = _inputs(spark, data_dir)
    return reports.rollup_candidates_observed(g.member_rows(), g.latest)


def rollup_ready_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many observed roll-up candidates have at least one child with a metric."""
    g = _inputs(spark, data_dir)
    return reports.rollup_ready_count(reports.rollup_candidates_observed(g.member_rows(), g.latest))


def child_metric_counts(spark: SparkSession, data_dir: str, profile: str = "sql") -> DataFrame:
    """Per latest goal, its children and those with a metric, under the given missing-value profile."""
    return reports.child_metric_counts(_inputs(spark, data_dir).latest, loose=audit.is_loose(profile))


def declared_children_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared sub-goal keys of latest goals that no latest goal has, such as archived children."""
    return reports.declared_children_absent(_inputs(spark, data_dir).latest)


def freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 7a: newest run time, team goals in it and distinct owners."""
    g = _inputs(spark, data_dir)
    return reports.freshness(g.stamp, g.team_audited())


def health_trend(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Report 8: health of the ``n`` newest runs having team goals, against today's roster."""
    g = _inputs(spark, data_dir)
    # The runs are found from three columns; all others are read for those runs only.
    owned = roster_ops.team_goals(snapshots.drop_invalid_keys(g.raw.where("created_at is not null")), g.roster)
    return reports.health_trend(g.history_team_audited(snapshots.newest_stamps(owned, n)), n)


def team_health_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and team: team goals and healthy share over all history, against the current roster."""
    return reports.team_health_trend(_inputs(spark, data_dir).history_team_audited())


def management_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 9: report 1's health counts plus how many roster members own team goals."""
    g = _inputs(spark, data_dir)
    return reports.management_summary(g.team_audited(), g.roster)


def entity_id_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct latest goals that carry an entity id."""
    return reports.entity_id_count(_inputs(spark, data_dir).latest)


def goals_with_entity_id(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` latest goals by key that carry an entity id."""
    return reports.goals_with_entity_id(_inputs(spark, data_dir).latest, n)


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load summary: members, teams, goals loaded, member goals, malformed ones and their owners."""
    g = _inputs(spark, data_dir)
    return reports.load_counts(g.roster, g.latest, g.member_rows())


def preview_team_goals(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` team goal rows by key, team and owner."""
    return reports.preview_team_goals(_inputs(spark, data_dir).team_rows(), n)


def owner_health_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owners of team goals with their goal and malformed counts, densely ranked by malformed."""
    return reports.owner_health_ranking(_inputs(spark, data_dir).team_audited())


def number_owner_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owners with malformed team goals, numbered from 1 in name order, with their goal counts."""
    return reports.number_owner_messages(_inputs(spark, data_dir).team_audited())


def _two_newest_runs(g: GoalInputs) -> list[str]:
    """The newest and the previous run's stamps; an empty stamp, which no row has, for a run that is missing."""
    return (snapshots.newest_stamps(g.raw, 2) + ["", ""])[:2]


def goals_fixed_since_previous_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team goals malformed in the previous run and healthy in the newest one."""
    g = _inputs(spark, data_dir)
    runs = _two_newest_runs(g)
    audited = g.history_team_audited(runs)
    return reports.goals_fixed_since_previous_run(audited, runs[0], runs[1])


def goal_changes_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals added, removed or edited between the two newest runs, with the edited fields."""
    g = _inputs(spark, data_dir)
    runs = _two_newest_runs(g)
    return changes.goal_changes(g.raw, runs[0], runs[1])


def goal_reparenting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals whose parent changed between consecutive runs they appear in, with old and new parent."""
    return changes.goal_reparenting(_inputs(spark, data_dir).raw)


def team_health_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team: healthy share in the previous and the newest run and the change, against today's roster."""
    g = _inputs(spark, data_dir)
    runs = _two_newest_runs(g)
    return reports.team_health_change(g.history_team_audited(runs), runs[0], runs[1])


def owner_follow_up_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner with malformed team goals in the previous run: how many were fixed by the newest run."""
    g = _inputs(spark, data_dir)
    runs = _two_newest_runs(g)
    return reports.owner_follow_up_effect(g.history_team_audited(runs), runs[0], runs[1])


def owner_health_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and trimmed owner: team goals and healthy share over all history, current roster."""
    audited = _inputs(spark, data_dir).history_team_audited().withColumn("owner", utrim("owner"))
    return reports.run_health(audited, ["created_at", "owner"]).select(
        "created_at", "owner", "total_okrs", "healthy_okrs", "health_percentage"
    )


def late_export_files(spark: SparkSession, data_dir: str, max_delay_hours: float = 24.0) -> DataFrame:
    """Export files that landed more than a day (by default) after their run stamp."""
    late = changes.late_export_files(_inputs(spark, data_dir).raw, max_delay_hours)
    return late.select("source_file", "created_at", "landed_at", "delay_hours")


def overdue_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals of the newest run whose target date has passed, by how many days."""
    return hygiene.overdue_goals(_inputs(spark, data_dir).latest)


def unknown_goal_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team names written on the newest run's goals that match no roster team."""
    g = _inputs(spark, data_dir)
    return hygiene.unknown_goal_teams(g.latest, g.roster)


def owners_outside_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owners whom team reports leave out, as no roster name matches, with likely roster names."""
    g = _inputs(spark, data_dir)
    return hygiene.owners_outside_roster(g.latest, g.roster)


def unaligned_goals_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team, how many of its goals lie under no company objective."""
    g = _inputs(spark, data_dir)
    return hygiene.unaligned_goals_by_team(g.latest, g.roster, hierarchy.subtree_goals(g.goals, g.table(tables.ANCHORS)))


def compact_goal_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Stores each version of a goal once, with the runs it was valid for, and reads the table back."""
    path = path or shared_output_dir(spark, "goal-versions")
    changes.goal_versions(_inputs(spark, data_dir).raw).write.parquet(path)
    return spark.read.parquet(path)


def repair_time_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team, how many malformed goals were repaired over all history, and how long that took."""
    g = _inputs(spark, data_dir)
    return changes.repair_time_by_team(g.raw, g.roster)


def repair_curve_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team, the share of malformed goals still unrepaired after so many days, open ones included."""
    g = _inputs(spark, data_dir)
    return changes.repair_curve(g.raw, g.roster)


def incomplete_export_runs(spark: SparkSession, data_dir: str, k: float = 5.0) -> DataFrame:
    """Per export run, how many goals it lost since the run before, and whether that is suspect."""
    return changes.incomplete_runs(_inputs(spark, data_dir).raw, k)


def team_health_shifts(spark: SparkSession, data_dir: str, explained: float = 0.5) -> DataFrame:
    """Teams whose health moved to another level against the whole company, and since which run."""
    return changes.health_shifts(team_health_trend(spark, data_dir), explained)


def owner_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owners unknown to the roster, with the roster names that are one or two typing errors away."""
    g = _inputs(spark, data_dir)
    return nearness.owner_typos(g.latest, g.roster)


def goals_tracked_twice(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Titles of latest goals that are equal or nearly so, with how many goals carry each."""
    return nearness.titles_tracked_twice(_inputs(spark, data_dir).latest, threshold)


# --- goal hierarchy -----------------------------------------------------------


def branch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per goal with others below it, the size and health of its whole branch."""
    return tree_index.branch_health(_inputs(spark, data_dir).latest)


def goal_tree_index(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Stores every latest goal's place in the goal tree, where each branch is one range of positions."""
    path = path or shared_output_dir(spark, "goal-tree-index")
    tree_index.tree_index(tree_index.goal_tree(_inputs(spark, data_dir).latest)).write.parquet(path)
    return spark.read.parquet(path)


def _cohort(g: GoalInputs) -> DataFrame:
    return roster_ops.cohort_members(g.roster, g.table(tables.COHORT_TEAMS))


def goal_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per latest goal: its parent key and whether it is a root or an orphan."""
    return hierarchy.goal_edges(snapshots.dedupe_goals(_inputs(spark, data_dir).latest))


def hierarchy_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest goals whose parent chain is broken: self-loops, cycles, orphans and goals below them."""
    return hierarchy.hierarchy_anomalies(_inputs(spark, data_dir).goals)


def cohort_related_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals owned by the cohort or having a cohort-owned descendant."""
    g = _inputs(spark, data_dir)
    return hierarchy.cohort_related_goals(g.goals, _cohort(g))


def _forest(g: GoalInputs) -> DataFrame:
    return hierarchy.cohort_forest(g.goals, _cohort(g))


def cohort_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trees of cohort-related goals from their roots, with root, level and parent per goal."""
    return _forest(_inputs(spark, data_dir)).select("goal_key", "root_key", "level", "parent_key")


def sibling_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort-forest goal's position among its siblings by name, and whether it is the last."""
    ordered = hierarchy.sibling_order(_forest(_inputs(spark, data_dir)))
    return ordered.select("goal_key", "parent_key", "position", "is_last")


def forest_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort forest as printable outline lines in pre-order, numbered from 1."""
    return hierarchy.forest_outline(_forest(_inputs(spark, data_dir)))


def forest_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals per cohort tree, plus a NULL-root row with the total."""
    return hierarchy.forest_sizes(_forest(_inputs(spark, data_dir)))


def _one_line(column: str) -> Column:
    """Printed text without the line breaks that some goal names hold."""
    return F.regexp_replace(column, r"[\r\n]+", " ").alias(column)


def cohort_goal_forest_report(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The cohort tree job: outline lines and totals are written, tree sizes returned.

    The outline (one line per goal) and the totals (trees and goals) are
    written as text and JSON under the shared output folder; the returned
    table has one row per tree.
    """
    g = _inputs(spark, data_dir)
    forest = materialize(_forest(g))
    out = path or shared_output_dir(spark, "cohort_goal_forest")
    outline = hierarchy.forest_outline(forest)
    outline.orderBy("line_no").select(_one_line("line")).write.mode("overwrite").text(f"{out}/outline")
    hierarchy.forest_totals(forest).write.mode("overwrite").json(f"{out}/totals")
    return hierarchy.forest_sizes(forest).where(F.col("root_key").isNotNull())


def subtree_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per objective: goals named like an anchor and all their descendants, with the fewest steps."""
    g = _inputs(spark, data_dir)
    return hierarchy.subtree_goals(g.goals, g.table(tables.ANCHORS))


def roster_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster names that collide after folding case, padding and Unicode form, or span teams."""
    return roster_ops.roster_name_conflicts(_inputs(spark, data_dir).roster)


# --- progress ------------------------------------------------------------------


def rolled_up_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Progress of every latest goal, taken from the goals below it where it has none of its own."""
    g = _inputs(spark, data_dir)
    return progress.rolled_up_progress(g.latest, g.table(tables.PROGRESS).where(F.col("created_at") == F.lit(g.stamp))).drop("created_at")


def objective_progress_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per objective and export run, how far the goals named like its anchors have come."""
    g = _inputs(spark, data_dir)
    rolled = progress.rolled_up_progress(g.raw, g.table(tables.PROGRESS))
    return progress.objective_progress_trend(g.raw, rolled, g.table(tables.OBJECTIVES), g.table(tables.ANCHORS))


def goals_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest goals that lag behind the time elapsed, and since when they haven't moved."""
    g = _inputs(spark, data_dir)
    return progress.goals_at_risk(g.latest, g.table(tables.PROGRESS), g.stamp)


# --- objectives and cohort coverage -------------------------------------------


def match_objectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objective and goal-name pairs scored by search terms and text similarity, above the threshold."""
    g = _inputs(spark, data_dir)
    return coverage.match_objectives(g.latest, g.table(tables.OBJECTIVES))


def objective_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each name of the goals under no objective, the objective that fits it best."""
    g = _inputs(spark, data_dir)
    aligned = hierarchy.subtree_goals(g.goals, g.table(tables.ANCHORS))
    return coverage.objective_suggestions(g.latest, aligned, g.table(tables.OBJECTIVES))


def top_matches(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` best-scoring goal names per objective."""
    g = _inputs(spark, data_dir)
    return coverage.top_matches(coverage.match_objectives(g.latest, g.table(tables.OBJECTIVES)), k)


def _members(g: GoalInputs, regional: bool) -> DataFrame:
    """Per objective, its subtree goals with cohort ownership (and the in-region flag)."""
    goals = g.goals
    subtrees = hierarchy.subtree_goals(goals, g.table(tables.ANCHORS))
    exclusions = g.table(tables.OWNER_EXCLUSIONS) if regional else None
    return coverage.subtree_members(subtrees, goals, _cohort(g), exclusions)


def unimpacted_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per objective: in-region goals of its subtree that the cohort does not own."""
    return coverage.unimpacted_goals(_members(_inputs(spark, data_dir), regional=True))


def unimpacted_examples(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Up to ``k`` unimpacted goals per objective, least keys first."""
    return coverage.unimpacted_examples(_members(_inputs(spark, data_dir), regional=True), k)


def contributing_examples(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Up to ``k`` cohort-owned goals per objective subtree, least keys first, names cut."""
    return coverage.contributing_examples(_members(_inputs(spark, data_dir), regional=False), k)


def _objective_coverage(g: GoalInputs) -> DataFrame:
    return coverage.objective_coverage(
        g.table(tables.OBJECTIVES), g.table(tables.ANCHORS), _members(g, regional=False)
    )


def _regional_coverage(g: GoalInputs) -> DataFrame:
    return coverage.regional_coverage(g.table(tables.OBJECTIVES), _members(g, regional=True))


def team_coverage_of_objectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per objective and team: how many goals of the objective's subtree the team's members own."""
    g = _inputs(spark, data_dir)
    subtrees = hierarchy.subtree_goals(g.goals, g.table(tables.ANCHORS))
    return coverage.team_coverage(subtrees, g.goals, g.roster)


def objective_coverage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per objective and export run: the anchored subtree and the cohort's share of it, over all history."""
    g = _inputs(spark, data_dir)
    valid = snapshots.drop_invalid_keys(g.raw)
    return coverage.objective_coverage_trend(valid, g.table(tables.ANCHORS), _cohort(g))


def alignment_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean coverage over all objectives and a good / partial / low verdict."""
    return coverage.alignment_verdict(_objective_coverage(_inputs(spark, data_dir)))


def action_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals over analysed objectives: unimpacted goals and the number of critical areas."""
    return coverage.action_plan(_regional_coverage(_inputs(spark, data_dir)))


def objective_coverage_report(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Coverage per objective; the alignment verdict and action plan are written beside it.

    The subtree members (with ownership and in-region flags) are
    materialised once; the coverage table and both summaries are derived
    from them, so the subtree walk runs a single time.
    """
    g = _inputs(spark, data_dir)
    members = materialize(_members(g, regional=True))
    objectives = g.table(tables.OBJECTIVES)
    table = materialize(coverage.objective_coverage(objectives, g.table(tables.ANCHORS), members))
    out = path or shared_output_dir(spark, "objective_coverage")
    coverage.alignment_verdict(table).write.mode("overwrite").json(f"{out}/alignment_verdict")
    regional = coverage.regional_coverage(objectives, members)
    coverage.action_plan(regional).write.mode("overwrite").json(f"{out}/action_plan")
    return table.drop("_coverage_unrounded")


def regional_coverage_report(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Regional coverage per objective; the same rows with tier advice are written beside it."""
    g = _inputs(spark, data_dir)
    table = materialize(_regional_coverage(g))
    out = path or shared_output_dir(spark, "regional_coverage")
    coverage.with_tier_advice(table).write.mode("overwrite").json(f"{out}/with_advice")
    return table


# --- follow-up messages --------------------------------------------------------

# Example link parameters; deployments pass their own.
LINK_BASE = "https://goals.example.org/"
LINK_ORG = "example-org"
LINK_SITE = "main"


def goal_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One comment per malformed team goal naming all its missing fields."""
    return messages.goal_comments(_inputs(spark, data_dir).team_audited())


def missing_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per malformed team goal row: the failed labels and one symbol per label."""
    return messages.missing_symbols(_inputs(spark, data_dir).team_audited())


def resolve_entity_ids(spark: SparkSession, data_dir: str, prefix: str | None = None, fallback: str | None = None) -> DataFrame:
    """Per latest goal: the entity id to comment on, else ``prefix`` + key, else ``fallback``."""
    return messages.resolve_entity_ids(_inputs(spark, data_dir).latest, prefix, fallback)


def goal_urls(
    spark: SparkSession,
    data_dir: str,
    base: str | None = LINK_BASE,
    org: str | None = LINK_ORG,
    site: str | None = LINK_SITE,
    placeholder: str | None = None,
) -> DataFrame:
    """A link per latest goal from base address, organisation and site, else ``placeholder``."""
    return messages.goal_urls(_inputs(spark, data_dir).latest, base, org, site, placeholder)


def goal_comment_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request bodies for approved malformed goals with an id; nothing is sent."""
    g = _inputs(spark, data_dir)
    return messages.comment_outbox(g.team_audited(), g.table(tables.APPROVALS))


def owner_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each owner's message as numbered lines: greeting, header, one row per goal, legend."""
    return messages.owner_message_lines(_inputs(spark, data_dir).team_audited())


def owner_fix_messages(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Numbered per-owner messages, also written in order as one text digest."""
    g = _inputs(spark, data_dir)
    audited = g.team_audited()
    numbers = reports.number_owner_messages(audited)
    digest = materialize(messages.numbered_digest(messages.owner_message_lines(audited), numbers))
    out = path or shared_output_dir(spark, "owner_fix_messages")
    digest.orderBy("number", "line_no").select(_one_line("line")).write.mode("overwrite").text(f"{out}/digest")
    return digest


# --- landed crawl responses ----------------------------------------------------


def _responses(g: GoalInputs) -> DataFrame:
    return crawl.latest_responses(g.table(tables.RESPONSES))


def crawl_stamp(g: GoalInputs) -> str:
    """Run stamp of the crawl: its latest fetch time as yyyyMMddHHmm."""
    newest = g.table(tables.RESPONSES).agg(F.date_format(F.max("fetched_at"), "yyyyMMddHHmm").alias("s"))
    return newest.first()["s"]


def seed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct seed goal keys listed on the directory pages, with how many pages list each."""
    return crawl.seed_keys(_inputs(spark, data_dir).table(tables.DIRECTORY))


def flatten_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat goal records from the latest landed response per request."""
    return crawl.flatten_goals(_responses(_inputs(spark, data_dir)))


def extract_lineage(spark: SparkSession, data_dir: str, default_to_key: bool = False) -> DataFrame:
    """Lineage of each landed goal: the first non-empty custom-field value (or the key)."""
    return crawl.extract_lineage(_responses(_inputs(spark, data_dir)), default_to_key)


def active_goal_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest landed responses whose goal is not archived."""
    live = crawl.active_goal_responses(_responses(_inputs(spark, data_dir)))
    return live.select("request_key", "goal_key", "fetched_at")


def reachable_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals reachable from the seeds through declared sub-goals, walking through archived ones."""
    g = _inputs(spark, data_dir)
    return crawl.reachable_goals(g.table(tables.DIRECTORY), _responses(g))


def crawl_active_goal_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals reachable from the seeds without entering an archived child; archived seeds stay."""
    g = _inputs(spark, data_dir)
    return crawl.crawl_active_goal_tree(g.table(tables.DIRECTORY), _responses(g))


def encode_export_rows(
    spark: SparkSession, data_dir: str, stamp: str | None = None, path: str | None = None
) -> DataFrame:
    """Live responses as export rows, also written as one stamped CSV export."""
    g = _inputs(spark, data_dir)
    stamp = stamp or crawl_stamp(g)
    rows = materialize(crawl.encode_export_rows(_responses(g), stamp))
    exports.write_snapshot(rows, path or shared_output_dir(spark, "encoded_exports"), stamp)
    return rows


def crawl_goal_tree_to_snapshot(
    spark: SparkSession, data_dir: str, stamp: str | None = None, path: str | None = None
) -> DataFrame:
    """Walk the landed tree from the seeds and write one live export row per reachable goal."""
    g = _inputs(spark, data_dir)
    stamp = stamp or crawl_stamp(g)
    rows = materialize(crawl.crawl_goal_tree_to_snapshot(g.table(tables.DIRECTORY), _responses(g), stamp))
    exports.write_snapshot(rows, path or shared_output_dir(spark, "crawl_exports"), stamp)
    return rows


def crawl_snapshot_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal keys of the latest crawl against those of the newest export run."""
    g = _inputs(spark, data_dir)
    export_keys = g.latest.select(utrim("goal_key").alias("goal_key"))
    return crawl.crawl_snapshot_parity(_responses(g), export_keys)


# --- loading, files and report output --------------------------------------


def load_snapshot_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Validate and type every export row, replace the stored history, and read it back.

    Rows whose date or time does not parse keep NULL there and are also
    written to a quarantine table beside the history.
    """
    g = _inputs(spark, data_dir)
    target = path or shared_output_dir(spark, "goal_history")
    history.publish_history(g.raw, f"{target}/history")
    bad = history.read_published(spark, f"{target}/history", include_flag=True).where(history.QUARANTINE_FLAG)
    bad.drop(history.QUARANTINE_FLAG).write.mode("overwrite").parquet(f"{target}/quarantine")
    return history.read_published(spark, f"{target}/history")


def materialize_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Replace the stored history with all exports; returns rows and quarantined rows per run."""
    g = _inputs(spark, data_dir)
    target = path or shared_output_dir(spark, "goal_history")
    history.publish_history(g.raw, target)
    stored = history.read_published(spark, target, include_flag=True)
    return stored.groupBy("created_at").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(history.QUARANTINE_FLAG).alias("quarantined")
    )


def publish_goal_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the views for ad-hoc SQL; returns the newest run's typed goals with their teams."""
    g = _inputs(spark, data_dir)
    landed.register_views(g.raw, g.roster)
    return spark.table("goals_with_teams")


def export_stored_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The typed history as export rows again, also written as export files."""
    typed = snapshots.type_goals(_inputs(spark, data_dir).raw).drop("_bad_parse")
    rows = crawl.typed_export_columns(typed)
    exports.write_history(rows, path or shared_output_dir(spark, "exported-history"))
    return rows


def goal_churn_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and run: goals that appeared and disappeared since the run before."""
    g = _inputs(spark, data_dir)
    return changes.goal_churn(g.raw, roster_ops.team_roster(g.roster).select("_person", "team_name"))


def newest_export_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export file that landed last, its run stamp and row count."""
    newest = snapshots.newest_export_file(_inputs(spark, data_dir).raw)
    return newest.select("source_file", "landed_at", "created_at", "rows")


def newest_export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loose completeness audit of the newest landed file's goals owned by roster members."""
    g = _inputs(spark, data_dir)
    newest = snapshots.newest_file_rows(g.raw)
    members = roster_ops.member_goals(newest, g.roster)
    audited = audit.with_missing_fields(members, loose=True)
    return audited.select(
        utrim("goal_key").alias("goal_key"), utrim("owner").alias("owner"),
        F.col("name").alias("goal_name"), "missing_fields", "is_sane",
    )


def _report_tables(spark: SparkSession, data_dir: str) -> dict:
    """Numbered reports by name, each with the (column, descending) pairs giving its row order."""

    def flagged_team_health(spark: SparkSession, data_dir: str) -> DataFrame:
        # A real team may be called TOTAL, so only the flag tells the total apart.
        return reports.team_health(_inputs(spark, data_dir).team_audited())

    return {
        "health_summary": (health_summary, []),
        "team_health": (flagged_team_health, [(F.col("is_total"), False), (F.col("total_okrs"), True), (F.col("team_name"), False)]),
        "progress_distribution": (
            progress_distribution, [(F.col("category"), False), (F.col("count"), True), (F.col("progress_type"), False)]
        ),
        "malformed_details": (malformed_details, [(F.col("owner"), False), (F.col("goal_key"), False)]),
        "rollup_candidates": (
            rollup_candidates, [(F.col("sub_goals_w_metrics"), True), (F.col("owner"), False), (F.col("goal_key"), False)]
        ),
        "people_without_goals_by_team": (
            people_without_goals_by_team, [(F.col("count_without_okrs"), True), (F.col("team_name"), False)]
        ),
        "freshness": (freshness, []),
        "snapshot_history": (snapshot_history, [(F.col("created_at"), True)]),
        "health_trend": (health_trend, [(F.col("created_at"), True)]),
        "management_summary": (management_summary, []),
    }


REPORT_NUMBERS = {
    "1": "health_summary", "2": "team_health", "3": "progress_distribution", "4": "malformed_details",
    "5": "rollup_candidates", "6": "people_without_goals_by_team", "7a": "freshness",
    "7b": "snapshot_history", "8": "health_trend", "9": "management_summary",
}


def export_report(
    spark: SparkSession, data_dir: str, report: str = "team_health", fmt: str = "json", path: str | None = None
) -> DataFrame:
    """Run one report, by name or number, and write it as JSON or CSV in its row order."""
    name = REPORT_NUMBERS.get(report, report)
    table_fns = _report_tables(spark, data_dir)
    if name not in table_fns:
        raise ValueError(f"unknown report {report!r}; choose one of {sorted(table_fns)}")
    fn, order = table_fns[name]
    table = materialize(fn(spark, data_dir))
    out = table.orderBy(*[c.desc() if down else c.asc() for c, down in order]) if order else table
    exports.write_report(out.drop("is_total"), path or shared_output_dir(spark, f"report-{name}"), fmt)
    return table.drop("is_total")


BUNDLE_REPORTS = ("health_summary", "team_health", "people_without_goals_by_team")


def default_report_bundle(spark: SparkSession, data_dir: str, fmt: str = "json", path: str | None = None) -> DataFrame:
    """Reports 1, 2 and 6 as one output: one row per report row, the row itself as JSON text.

    Columns: report, row_no (the row's place in its report's order), record.
    """
    table_fns = _report_tables(spark, data_dir)
    parts = []
    for position, name in enumerate(BUNDLE_REPORTS, start=1):
        fn, order = table_fns[name]
        table = fn(spark, data_dir)
        numbered = reports.number_in_order(table, order)
        parts.append(
            numbered.select(
                F.lit(name).alias("report"), F.lit(position).alias("_report_no"), "row_no",
                F.to_json(F.struct(*[c for c in table.columns if c != "is_total"])).alias("record"),
            )
        )
    bundle = parts[0]
    for other in parts[1:]:
        bundle = bundle.unionByName(other)
    bundle = materialize(bundle)
    out = bundle.orderBy("_report_no", "row_no").drop("_report_no")
    exports.write_report(out, path or shared_output_dir(spark, "report-bundle"), fmt)
    return bundle.drop("_report_no")
