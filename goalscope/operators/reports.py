"""Health reports over team goals.

"Team goals" are the rows of the newest run joined to the roster (one row
per matching roster entry), carrying the six rule flags from
``audit.with_rule_flags``.  Every report is a partial-plus-final aggregate;
totals are derived from the small per-group result instead of a second pass
over the goals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalscope.functions.text import (
    cut,
    has_metric,
    is_missing,
    parse_stamp,
    percentage,
    percentage_text,
    present,
    utrim,
)
from goalscope.operators.audit import check_columns, failed_labels, with_rule_flags
from goalscope.operators.ordering import dense_rank_desc, number_rows

TOTAL_LABEL = "TOTAL"


def single_row_join(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row global aggregates side by side."""
    out = frames[0].withColumn("_one", F.lit(1))
    for other in frames[1:]:
        out = out.join(F.broadcast(other.withColumn("_one", F.lit(1))), "_one")
    return out.drop("_one")


def _health_counts():
    return [
        F.count(F.lit(1)).alias("total_okrs"),
        F.count_if("is_healthy").alias("healthy_okrs"),
    ]


def health_summary(audited: DataFrame) -> DataFrame:
    """One row: team goals, healthy, malformed and the healthy percentage."""
    return audited.agg(*_health_counts()).select(
        "total_okrs",
        "healthy_okrs",
        (F.col("total_okrs") - F.col("healthy_okrs")).alias("malformed_okrs"),
        percentage("healthy_okrs", "total_okrs").alias("health_percentage"),
    )


def team_health(audited: DataFrame) -> DataFrame:
    """Per team plus a final TOTAL row that is present even on empty input.

    ``is_total`` marks the summary row, so a real team that happens to be
    called TOTAL stays distinguishable and sorts among the teams.
    """
    # One pass: rollup gives the per-team rows and the grand total together.
    # A zero total row is added so TOTAL exists on empty input; the final
    # aggregation only sees one row per team plus two.
    grouped = audited.rollup("team_name").agg(*_health_counts(), F.grouping("team_name").alias("_rolled"))
    zero = audited.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("team_name"),
        F.lit(0).cast("bigint").alias("total_okrs"),
        F.lit(0).cast("bigint").alias("healthy_okrs"),
        F.lit(1).cast(grouped.schema["_rolled"].dataType).alias("_rolled"),
    )
    merged = grouped.unionByName(zero).groupBy("team_name", "_rolled").agg(
        F.sum("total_okrs").cast("bigint").alias("total_okrs"),
        F.sum("healthy_okrs").cast("bigint").alias("healthy_okrs"),
    )
    is_total = F.col("_rolled") == 1
    rows = merged.select(
        F.when(is_total, F.lit(TOTAL_LABEL)).otherwise(F.col("team_name")).alias("team_name"),
        "total_okrs", "healthy_okrs", is_total.alias("is_total"),
    )
    return rows.select(
        "team_name",
        "total_okrs",
        F.col("healthy_okrs").alias("healthy"),
        (F.col("total_okrs") - F.col("healthy_okrs")).alias("malformed"),
        percentage_text(percentage("healthy_okrs", "total_okrs")).alias("health_percentage"),
        "is_total",
    ).orderBy("is_total", F.desc("total_okrs"), "team_name")


def progress_distribution(audited: DataFrame) -> DataFrame:
    """Team goals by health category and progress type, with the share in the category."""
    category = F.when(F.col("is_healthy"), F.lit("HEALTHY OKRS")).otherwise(F.lit("MALFORMED OKRS"))
    ptype = F.when(is_missing("progress_type"), F.lit("Not Set/Empty")).otherwise(utrim("progress_type"))
    counts = audited.groupBy(category.alias("category"), ptype.alias("progress_type")).agg(
        F.count(F.lit(1)).alias("count")
    )
    # The window runs over the aggregated rows: at most two categories times
    # the number of distinct progress types.
    in_category = F.sum("count").over(Window.partitionBy("category"))
    return counts.withColumn("percentage", percentage_text(percentage("count", in_category))).orderBy(
        "category", F.desc("count"), "progress_type"
    )


def malformed_goals(audited: DataFrame) -> DataFrame:
    return audited.where(~F.col("is_healthy")).select(
        utrim("goal_key").alias("goal_key"), utrim("owner").alias("owner"), "team_name", "missing_count"
    )


def malformed_details(audited: DataFrame) -> DataFrame:
    """Malformed team goals with a check mark per rule, sorted by owner."""
    return (
        audited.where(~F.col("is_healthy"))
        .select(
            utrim("goal_key").alias("goal_key"),
            utrim("owner").alias("owner"),
            cut(utrim("name"), 40).alias("okr_name"),
            *check_columns(),
        )
        .orderBy("owner", "goal_key")
    )


def first_missing_field(audited: DataFrame) -> DataFrame:
    return (
        audited.where(~F.col("is_healthy"))
        .select(
            utrim("goal_key").alias("goal_key"),
            utrim("owner").alias("owner"),
            utrim("name").alias("goal_name"),
            "missing_count",
            F.get(failed_labels(), 0).alias("first_missing"),
        )
        .orderBy("owner", "goal_name", "goal_key")
    )


def audit_table(audited: DataFrame) -> DataFrame:
    return audited.select(
        utrim("goal_key").alias("goal_key"),
        "team_name",
        "has_target_date", "has_teams", "has_parent_goal", "has_owner_set", "has_metric", "has_lineage",
        "missing_count",
        "is_healthy",
    )


def freshness(stamp: str | None, audited: DataFrame) -> DataFrame:
    """Newest run time, team goals in it and distinct trimmed owners."""
    return audited.agg(
        F.count(F.lit(1)).alias("total_okrs"),
        F.count_distinct(utrim("owner")).alias("unique_owners"),
    ).select(
        parse_stamp(F.lit(stamp)).alias("latest_scrape"), "total_okrs", "unique_owners"
    )


def run_health(audited_history: DataFrame, by: list[str]) -> DataFrame:
    counts = audited_history.groupBy(*by).agg(*_health_counts())
    return counts.withColumn("health_percentage", percentage("healthy_okrs", "total_okrs"))


def health_trend(audited_history: DataFrame, n: int = 10) -> DataFrame:
    """Team-goal health for the ``n`` newest runs that have team goals."""
    per_run = run_health(audited_history, ["created_at"])
    return (
        per_run.select(
            "created_at",
            parse_stamp("created_at").alias("scraped_at"),
            "total_okrs",
            "healthy_okrs",
            "health_percentage",
        )
        .orderBy(F.desc("created_at"))
        .limit(n)
    )


def team_health_trend(audited_history: DataFrame) -> DataFrame:
    return run_health(audited_history, ["created_at", "team_name"]).select(
        "created_at", "team_name", "total_okrs", "healthy_okrs", "health_percentage"
    )


def management_summary(audited: DataFrame, roster: DataFrame) -> DataFrame:
    """Report-1 counts plus how many roster members with a team own team goals."""
    goals = audited.agg(
        *_health_counts(), F.count_distinct(utrim("owner")).alias("people_with_okrs")
    )
    members = roster.where(F.col("team").isNotNull()).agg(
        F.count_distinct(utrim("name")).alias("total_team_members")
    )
    return single_row_join(goals, members).select(
        "total_okrs",
        "healthy_okrs",
        (F.col("total_okrs") - F.col("healthy_okrs")).alias("malformed_okrs"),
        percentage("healthy_okrs", "total_okrs").alias("health_percentage"),
        "people_with_okrs",
        "total_team_members",
        (F.col("total_team_members") - F.col("people_with_okrs")).alias("people_without_okrs"),
        percentage("people_with_okrs", "total_team_members").alias("penetration_percentage"),
    )


def entity_id_count(latest: DataFrame) -> DataFrame:
    return latest.agg(F.count_if(present("entity_id")).alias("okrs_with_entity_id"))


def goals_with_entity_id(latest: DataFrame, n: int = 5) -> DataFrame:
    return (
        latest.where(present("entity_id"))
        .select(utrim("goal_key").alias("goal_key"), utrim("entity_id").alias("entity_id"))
        .distinct()
        .orderBy("goal_key", "entity_id")
        .limit(n)
    )


def preview_team_goals(team_rows: DataFrame, n: int = 10) -> DataFrame:
    return (
        team_rows.select(
            utrim("goal_key").alias("goal_key"), utrim("owner").alias("owner"), "team_name", "team_role"
        )
        .orderBy("goal_key", "team_name", "owner")
        .limit(n)
    )


def owner_health_ranking(audited: DataFrame) -> DataFrame:
    """Owners ranked by malformed team goals (dense rank, 1 = most)."""
    per_owner = audited.groupBy(utrim("owner").alias("owner")).agg(
        F.count(F.lit(1)).alias("total_okrs"),
        F.count_if(~F.col("is_healthy")).alias("malformed_okrs"),
    )
    return dense_rank_desc(per_owner, "malformed_okrs", "rank").select(
        "owner", "total_okrs", "malformed_okrs", "rank"
    )


def number_owner_messages(audited: DataFrame) -> DataFrame:
    """Owners with malformed team goals, numbered from 1 in code-point order."""
    owners = (
        audited.where(~F.col("is_healthy"))
        .groupBy(utrim("owner").alias("owner"))
        .agg(F.count(F.lit(1)).alias("goals"))
    )
    return number_rows(owners, [F.col("owner")], "number").select("owner", "number", "goals")


def children_counts(latest: DataFrame, metric=None) -> DataFrame:
    """Per trimmed parent key: child rows pointing to it and those with a metric."""
    metric = has_metric("progress_type") if metric is None else metric
    return (
        latest.where(present("parent_goal"))
        .groupBy(utrim("parent_goal").alias("goal_key"))
        .agg(F.count(F.lit(1)).alias("children"), F.count_if(metric).alias("children_with_metric"))
    )


def child_metric_counts(latest: DataFrame, loose: bool = False) -> DataFrame:
    """Per distinct trimmed key: child rows pointing to it and those with a metric (0 when none)."""
    keys = latest.select(utrim("goal_key").alias("goal_key")).distinct()
    counts = children_counts(latest, has_metric("progress_type", loose=loose))
    return keys.join(counts, "goal_key", "left").select(
        "goal_key",
        F.coalesce("children", F.lit(0)).cast("bigint").alias("children"),
        F.coalesce("children_with_metric", F.lit(0)).cast("bigint").alias("children_with_metric"),
    )


def rollup_candidates(owned: DataFrame, latest: DataFrame) -> DataFrame:
    """Owned goals with declared sub-goals and no attached metric (declared-children form)."""
    attached = utrim("progress_type") == F.lit("ATTACHED_METRIC")
    candidates = owned.where(present("sub_goals") & ~F.coalesce(attached, F.lit(False)))
    with_metric = (
        latest.where(present("parent_goal") & attached)
        .groupBy(utrim("parent_goal").alias("goal_key"))
        .agg(F.count(F.lit(1)).alias("sub_goals_w_metrics"))
    )
    rows = candidates.withColumn("goal_key", utrim("goal_key")).join(with_metric, "goal_key", "left")
    n_metric = F.coalesce("sub_goals_w_metrics", F.lit(0)).cast("bigint")
    return rows.select(
        "goal_key",
        utrim("owner").alias("owner"),
        cut(utrim("name"), 50).alias("parent_goal_name"),
        F.size(F.split("sub_goals", ";")).cast("bigint").alias("sub_goals"),
        n_metric.alias("sub_goals_w_metrics"),
        F.when(n_metric > 0, F.lit("✅")).otherwise(F.lit("❌")).alias("can_aggregate"),
    ).orderBy(F.desc("sub_goals_w_metrics"), "owner", "goal_key")


def rollup_candidates_observed(members: DataFrame, latest: DataFrame) -> DataFrame:
    """Member goals without any metric that at least one latest goal points to."""
    candidates = members.where(~has_metric("progress_type")).withColumn("goal_key", utrim("goal_key"))
    rows = candidates.join(children_counts(latest), "goal_key", "inner").where(F.col("children") > 0)
    return rows.select(
        "goal_key",
        utrim("owner").alias("owner"),
        utrim("name").alias("goal_name"),
        "children",
        "children_with_metric",
    ).orderBy(F.desc("children_with_metric"), "goal_key")


def rollup_ready_count(observed: DataFrame) -> DataFrame:
    return observed.agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_if(F.col("children_with_metric") > 0).alias("ready"),
    )


def people_without_goals_by_team(missing_people: DataFrame) -> DataFrame:
    """Per team, the sorted names of members owning no goal, and their count.

    One row per team holds the team's names, so its size is bounded by the
    team's head count, not by the number of goals.
    """
    return (
        missing_people.groupBy(F.col("team").alias("team_name"))
        .agg(
            F.array_join(F.array_sort(F.collect_list("name")), ", ").alias("people_without_okrs"),
            F.count(F.lit(1)).alias("count_without_okrs"),
        )
        .orderBy(F.desc("count_without_okrs"), "team_name")
    )


def load_counts(roster: DataFrame, latest: DataFrame, member_rows: DataFrame) -> DataFrame:
    """Roster members and teams, goals loaded, member goals, malformed ones and their owners.

    Uses the loose missing-value test of the spreadsheet audit.
    """
    people = roster.agg(
        F.count_distinct(utrim("name")).alias("members"),
        F.count_distinct("team").alias("teams"),
    )
    loaded = latest.agg(F.count(F.lit(1)).alias("goals_loaded"))
    audited = with_rule_flags(member_rows, loose=True)
    owned = audited.agg(
        F.count(F.lit(1)).alias("member_goals"),
        F.count_if(~F.col("is_healthy")).alias("malformed"),
        F.count_distinct(F.when(~F.col("is_healthy"), utrim("owner"))).alias("malformed_owners"),
    )
    return single_row_join(people, loaded, owned).select(
        "members", "teams", "goals_loaded", "member_goals", "malformed", "malformed_owners"
    )


def goals_fixed_since_previous_run(audited_two_runs: DataFrame, newest: str, previous: str) -> DataFrame:
    """Keys malformed in the previous run and healthy (all rows pass) in the newest."""
    per_key = audited_two_runs.groupBy("created_at", utrim("goal_key").alias("goal_key")).agg(
        F.bool_and("is_healthy").alias("healthy"), F.max("missing_count").alias("worst")
    )
    before = per_key.where((F.col("created_at") == previous) & ~F.col("healthy")).select(
        "goal_key", F.col("worst").alias("previous_missing")
    )
    after = per_key.where((F.col("created_at") == newest) & F.col("healthy")).select("goal_key")
    return before.join(after, "goal_key", "left_semi")


def declared_children_absent(latest: DataFrame) -> DataFrame:
    """Declared sub-goal keys of latest goals that no latest goal has."""
    declared = latest.where(present("sub_goals")).select(
        utrim("goal_key").alias("goal_key"),
        F.explode(F.split("sub_goals", ";")).alias("_child"),
    ).select("goal_key", utrim("_child").alias("child_key")).where(F.length("child_key") > 0)
    keys = latest.select(utrim("goal_key").alias("child_key")).distinct()
    return declared.join(keys, "child_key", "left_anti").select("goal_key", "child_key").distinct()





def number_in_order(table: DataFrame, order: list[tuple]) -> DataFrame:
    """Add ``row_no``, the 1-based place of each row by (column, descending) pairs."""
    order = list(order) or [(F.lit(0), False)]
    return number_rows(table, [c for c, _ in order], "row_no", descending=[d for _, d in order])


def team_health_change(audited_history: DataFrame, newest: str, previous: str) -> DataFrame:
    """Per team in either run: healthy share in the previous and newest run, and the change.

    Both runs come from one aggregation by (run, team); the two shares are
    then pivoted with conditional aggregates over at most two rows per team.
    """
    per_run = run_health(audited_history.where(F.col("created_at").isin(newest, previous)), ["created_at", "team_name"])
    pivoted = per_run.groupBy("team_name").agg(
        F.max(F.when(F.col("created_at") == F.lit(previous), F.col("health_percentage"))).alias("previous_percentage"),
        F.max(F.when(F.col("created_at") == F.lit(newest), F.col("health_percentage"))).alias("newest_percentage"),
    )
    change = F.round(F.col("newest_percentage") - F.col("previous_percentage"), 1)
    return pivoted.select("team_name", "previous_percentage", "newest_percentage", change.alias("change"))


def owner_follow_up_effect(audited_two_runs: DataFrame, newest: str, previous: str) -> DataFrame:
    """Per owner of goals malformed in the previous run: how many are fixed, still malformed or gone.

    A key is healthy in a run when every team row of it passes; owners are
    the trimmed owners of the previous run's rows of that key.  Status in
    the newest run: fixed (healthy), still malformed, or gone (no team row).
    """
    keyed = audited_two_runs.withColumn("goal_key", utrim("goal_key"))
    per_key = keyed.groupBy("created_at", "goal_key").agg(F.bool_and("is_healthy").alias("healthy"))
    before = per_key.where((F.col("created_at") == previous) & ~F.col("healthy")).select("goal_key")
    owners = keyed.where(F.col("created_at") == previous).select(utrim("owner").alias("owner"), "goal_key").distinct()
    after = per_key.where(F.col("created_at") == newest).select("goal_key", F.col("healthy").alias("now_healthy"))
    rows = owners.join(before, "goal_key", "left_semi").join(after, "goal_key", "left")
    return rows.groupBy("owner").agg(
        F.count(F.lit(1)).alias("malformed_before"),
        F.count_if(F.col("now_healthy")).alias("fixed"),
        F.count_if(~F.col("now_healthy")).alias("still_malformed"),
        F.count_if(F.col("now_healthy").isNull()).alias("gone"),
    )
