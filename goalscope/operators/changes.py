"""What changed between export runs: goals added, removed or edited, and files that landed late.

Two runs are compared by trimmed goal key after reducing each run to one
row per key (``snapshots.dedupe_goals``), so a key repeated inside a run is
compared once.  Both runs come from one scan filtered on the two stamps,
and the comparison is a single full outer join on the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalscope.functions.text import clean_or_null, norm_key, parse_stamp, utrim
from goalscope.operators.audit import with_rule_flags
from goalscope.operators.reports import single_row_join
from goalscope.operators.roster import team_roster
from goalscope.operators.snapshots import dedupe_goals, drop_invalid_keys
from goalscope.session import materialize
from goalscope.sources.tables import EXPORT_COLUMNS

# Fields compared between runs, in the order their names are listed.
TRACKED_FIELDS = ("owner", "name", "parent_goal", "target_date", "progress_type", "teams", "lineage")


def _tracked(run: DataFrame) -> DataFrame:
    goals = dedupe_goals(run)
    return goals.select("goal_key", *[clean_or_null(c).alias(c) for c in TRACKED_FIELDS])


def goal_changes(raw: DataFrame, newer: str, older: str) -> DataFrame:
    """Per trimmed key of either run: 'added', 'removed' or 'changed' with the changed fields.

    Keys whose tracked fields are equal in both runs (missing values compare
    equal) are left out.  ``changed_fields`` is empty for added and removed
    goals.
    """
    valid = drop_invalid_keys(raw)
    new = _tracked(valid.where(F.col("created_at") == F.lit(newer))).alias("n")
    old = _tracked(valid.where(F.col("created_at") == F.lit(older))).alias("o")
    both = new.join(old, F.col("n.goal_key") == F.col("o.goal_key"), "full_outer")
    diffs = [
        F.when(~F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")), F.lit(c)) for c in TRACKED_FIELDS
    ]
    changed = F.filter(F.array(*diffs), lambda x: x.isNotNull())
    kind = (
        F.when(F.col("o.goal_key").isNull(), F.lit("added"))
        .when(F.col("n.goal_key").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    out = both.select(
        F.coalesce(F.col("n.goal_key"), F.col("o.goal_key")).alias("goal_key"),
        kind.alias("change"),
        F.when(kind == "changed", changed).otherwise(F.array().cast("array<string>")).alias("changed_fields"),
    )
    return out.where((F.col("change") != "changed") | (F.size("changed_fields") > 0))


def goal_churn(raw: DataFrame, members: DataFrame) -> DataFrame:
    """Per run and team, its goals that the run before lacks and those that are gone since.

    ``members`` has ``_person`` (folded name) and ``team_name``.  The first run
    has no rows.  A goal counts once for a team however many rows or people match.
    """
    runs = raw.select("created_at").distinct()
    # One row for each export run.
    in_order = Window.orderBy("created_at")
    steps = runs.select("created_at", F.lag("created_at").over(in_order).alias("before"), F.lead("created_at").over(in_order).alias("after"))
    goals = drop_invalid_keys(raw).select("created_at", utrim("goal_key").alias("goal_key"), norm_key("owner").alias("_person"))
    present_in = goals.select("created_at", "goal_key").distinct()
    owned = goals.join(members, "_person").select("created_at", "goal_key", "team_name").distinct().join(steps, "created_at")
    earlier = present_in.select(F.col("created_at").alias("before"), "goal_key", F.lit(True).alias("_was"))
    later = present_in.select(F.col("created_at").alias("after"), "goal_key", F.lit(True).alias("_stays"))
    marked = owned.join(earlier, ["before", "goal_key"], "left").join(later, ["after", "goal_key"], "left")
    new = marked.where("before is not null").select("created_at", "team_name", F.col("_was").isNull().cast("bigint").alias("appeared"), F.lit(0).alias("disappeared"))
    gone = marked.where("after is not null").select(F.col("after").alias("created_at"), "team_name", F.lit(0).alias("appeared"), F.col("_stays").isNull().cast("bigint").alias("disappeared"))
    return new.unionByName(gone).groupBy("created_at", "team_name").agg(F.sum("appeared").alias("appeared"), F.sum("disappeared").alias("disappeared"))


def late_export_files(raw: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Export files that landed more than ``max_delay_hours`` after their run stamp."""
    files = raw.groupBy("source_file").agg(
        F.min("created_at").alias("created_at"), F.max("landed_at").alias("landed_at")
    )
    delay = (F.unix_micros(F.col("landed_at").cast("timestamp"))
             - F.unix_micros(parse_stamp("created_at").cast("timestamp"))) / F.lit(3_600_000_000.0)
    return files.select("source_file", "created_at", "landed_at", delay.alias("delay_hours")).where(
        F.col("delay_hours") > F.lit(max_delay_hours)
    )


def goal_reparenting(raw: DataFrame) -> DataFrame:
    """Goals whose parent changed between consecutive runs they appear in, over all history.

    Each run is reduced to one row per trimmed key first, keeping the parent
    of the least row by (parent_goal, name, owner) as the hierarchy does;
    that row always holds the least parent value, so a grouped ``min`` gives
    it.  The previous appearance comes from a window partitioned by key and
    ordered by run, so a partition holds one goal's runs only.  A missing
    parent compares equal to another missing parent.
    """
    valid = drop_invalid_keys(raw)
    per_run = (
        valid.groupBy("created_at", utrim("goal_key").alias("goal_key"))
        .agg(F.min("parent_goal").alias("parent_goal"))
        .select("goal_key", "created_at", clean_or_null("parent_goal").alias("new_parent"))
    )
    order = Window.partitionBy("goal_key").orderBy("created_at")
    with_prev = per_run.withColumn("previous_run", F.lag("created_at").over(order)).withColumn(
        "old_parent", F.lag("new_parent").over(order)
    )
    changed = F.col("previous_run").isNotNull() & ~F.col("old_parent").eqNullSafe(F.col("new_parent"))
    return with_prev.where(changed).select("goal_key", "previous_run", "created_at", "old_parent", "new_parent")


def goal_versions(raw: DataFrame) -> DataFrame:
    """Every distinct goal content with the unbroken sequences of runs that hold it.

    Returns the 13 content columns, trimmed and with missing values as NULL, and
    ``valid_from``, ``valid_to`` and ``runs``.  A run's goals are the rows whose
    range includes it.  Contents are combined before the shuffle, so a goal that
    never changes costs one row, however many runs there are.
    """
    content = [c for c in EXPORT_COLUMNS if c != "created_at"]
    # One row for each export run.
    runs = raw.select("created_at").distinct().withColumn("_no", F.row_number().over(Window.orderBy("created_at")))
    rows = drop_invalid_keys(raw).select("created_at", *[clean_or_null(c).alias(c) for c in content]).join(F.broadcast(runs), "created_at")
    held = rows.groupBy(*content).agg(F.array_sort(F.collect_set(F.struct("_no", "created_at"))).alias("_held"))
    each = held.select(*content, F.posexplode("_held").alias("_at", "_run"))
    # Numbers without a gap keep their distance to the position.
    spans = each.groupBy(*content, (F.col("_run._no") - F.col("_at")).alias("_span")).agg(
        F.min("_run.created_at").alias("valid_from"), F.max("_run.created_at").alias("valid_to"), F.count(F.lit(1)).alias("runs")
    )
    return spans.drop("_span")


def repair_time_by_team(raw: DataFrame, roster: DataFrame) -> DataFrame:
    """Per team: malformed spells of its goals that ended, those that did not, and the median days to the repair."""
    return team_spells(raw, roster).groupBy("team_name").agg(
        F.count("repaired").alias("fixed"), F.count_if(F.col("repaired").isNull()).alias("unfixed"), F.median(_days("first", "repaired")).alias("median_days")
    )


def _days(first: str, last: str) -> Column:
    """Days between two run stamps, with fractions."""
    start, end = parse_stamp(first), parse_stamp(last)
    minutes = lambda t: F.hour(t) * 60 + F.minute(t)
    return F.date_diff(end.cast("date"), start.cast("date")) + (minutes(end) - minutes(start)) / F.lit(1440.0)


def repair_curve(raw: DataFrame, roster: DataFrame) -> DataFrame:
    """Per team, the share of malformed spells still open after so many whole days, by the Kaplan-Meier estimate.

    A spell without a repair counts as open up to its last run.  There is a
    row for day 0 and one for each length at which a spell ended.
    """
    spells = team_spells(raw, roster).withColumn("last", F.coalesce("repaired", "last"))
    lengths = spells.groupBy("team_name", F.floor(_days("first", "last")).alias("days")).agg(F.count("repaired").alias("fixed"), F.count(F.lit(1)).alias("_ended"))
    day_0 = lengths.select("team_name", F.lit(0).cast("bigint").alias("days"), F.lit(0).cast("bigint").alias("fixed"), F.lit(0).cast("bigint").alias("_ended")).distinct()
    lengths = lengths.unionByName(day_0).groupBy("team_name", "days").agg(F.sum("fixed").alias("fixed"), F.sum("_ended").alias("_ended"))
    by_length = Window.partitionBy("team_name").orderBy("days")
    at_risk = lengths.withColumn("at_risk", F.sum("_ended").over(by_length.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    kept = at_risk.where("days = 0 or fixed > 0").withColumn("_open", 1 - F.col("fixed") / F.col("at_risk"))
    return kept.select("team_name", "days", "at_risk", "fixed", F.product("_open").over(by_length).alias("open_share"))


def incomplete_runs(raw: DataFrame, k: float = 5.0) -> DataFrame:
    """Per run but the first: how many goals of the run before it lacks, and whether that is out of the ordinary.

    ``returned`` counts lost goals that a later run has again, and
    ``lost_branches`` those whose parent isn't lost as well.  A run is suspect
    if its share of lost goals lies more than ``k`` times the median distance
    above the median of all runs.
    """
    # One row for each export run.
    steps = raw.select("created_at").distinct()
    steps = steps.select("created_at", F.lead("created_at").over(Window.orderBy("created_at")).alias("_after"))
    goals = drop_invalid_keys(raw).groupBy("created_at", utrim("goal_key").alias("goal_key")).agg(F.min(clean_or_null("parent_goal")).alias("_parent"))
    again = F.lead("created_at").over(Window.partitionBy("goal_key").orderBy("created_at"))
    goals = materialize(goals.withColumn("_again", again).join(steps, "created_at"))
    lost = goals.where("_after is not null and not (_again <=> _after)")
    parents = lost.select("_after", F.col("goal_key").alias("_parent"), F.lit(True).alias("_with_parent"))
    # Goals without a parent stay out of the join, where they would all meet in one partition.
    marked = lost.where("_parent is not null").join(parents, ["_after", "_parent"], "left").select("_after", "_again", "_with_parent")
    marked = marked.unionByName(lost.where("_parent is null").select("_after", "_again", F.lit(None).cast("boolean").alias("_with_parent")))
    losses = marked.groupBy(F.col("_after").alias("created_at")).agg(
        F.count(F.lit(1)).alias("lost"), F.count("_again").alias("returned"), F.count_if(F.col("_with_parent").isNull()).alias("lost_branches")
    )
    sizes = steps.join(goals.groupBy("created_at").agg(F.count(F.lit(1)).alias("goals")), "created_at", "left").na.fill(0, ["goals"])
    before = sizes.where("_after is not null").select(F.col("_after").alias("created_at"), F.col("goals").alias("_before"))
    runs = sizes.join(before, "created_at").join(losses, "created_at", "left").na.fill(0, ["lost", "returned", "lost_branches"])
    runs = materialize(runs.withColumn("lost_share", F.coalesce(F.try_divide("lost", "_before"), F.lit(0.0))).drop("_after", "_before"))
    centred = single_row_join(runs, runs.agg(F.median("lost_share").alias("_median"))).withColumn("_above", F.col("lost_share") - F.col("_median"))
    spread = centred.agg(F.median(F.abs("_above")).alias("_spread"))
    return single_row_join(centred, spread).withColumn("suspect", F.col("_above") > k * F.col("_spread")).drop("_median", "_above", "_spread")


def health_shifts(trend: DataFrame, explained: float = 0.5, least_runs: int = 3) -> DataFrame:
    """Teams whose lead over the whole company moved to another level, and the first run of the new level.

    ``trend`` has ``total_okrs`` and ``healthy_okrs`` per run and team.  Each
    team's runs are split in two, at least ``least_runs`` each, where the means
    of both parts leave the least squared distances.  Teams are listed if the
    split explains at least the share ``explained`` of all squared distances.
    """
    share = lambda healthy, total: 100.0 * healthy / total
    company = trend.groupBy("created_at").agg(share(F.sum("healthy_okrs"), F.sum("total_okrs")).alias("_all"))
    leads = trend.join(company, "created_at").withColumn("_lead", share(F.col("healthy_okrs"), F.col("total_okrs")) - F.col("_all"))
    # A team has one row for each export run.
    team = Window.partitionBy("team_name")
    so_far = team.orderBy("created_at")
    centred = leads.withColumn("_mean", F.avg("_lead").over(team)).withColumn("_off", F.col("_lead") - F.col("_mean"))
    sums = centred.select(
        "team_name", F.lead("created_at").over(so_far).alias("shifted_at"), "_mean", F.row_number().over(so_far).alias("_n"), F.count(F.lit(1)).over(team).alias("_runs"),
        F.sum("_off").over(so_far).alias("_sum"), F.sum(F.col("_off") * F.col("_off")).over(team).alias("_total"),
    ).where((F.col("_n") >= least_runs) & (F.col("_runs") - F.col("_n") >= least_runs) & (F.col("_total") >= 1e-9))
    left = F.col("_runs") - F.col("_n")
    # Distances from the team's mean add up to 0, so the earlier part's sum gives both means.
    split = sums.withColumn("_rest", F.col("_total") - F.col("_sum") * F.col("_sum") * (1 / F.col("_n") + 1 / left))
    best = split.withColumn("_least", F.min("_rest").over(team)).where("_rest - _least < 1e-9").groupBy("team_name").agg(
        F.min(F.struct("shifted_at", (F.col("_mean") + F.col("_sum") / F.col("_n")).alias("lead_before"), (F.col("_mean") - F.col("_sum") / left).alias("lead_after"), (1 - F.col("_rest") / F.col("_total")).alias("explained"))).alias("_best")
    )
    return best.select("team_name", "_best.*").where(F.col("explained") >= explained)


def team_spells(raw: DataFrame, roster: DataFrame) -> DataFrame:
    """Malformed spells by team: ``team_name``, ``first`` and ``last`` run, and the run in which it was ``repaired``.

    A spell is an unbroken sequence of runs in which a goal fails a rule; runs
    without the goal are skipped.  It ends with the next run in which the goal is
    healthy, and belongs to the teams of the goal's owners in that run, or in the
    spell's last run if it never ended.
    """
    rows = with_rule_flags(drop_invalid_keys(raw).withColumn("goal_key", utrim("goal_key")))
    states = rows.groupBy("goal_key", "created_at").agg(F.bool_and("is_healthy").alias("healthy"))
    later = Window.partitionBy("goal_key").orderBy("created_at").rowsBetween(1, Window.unboundedFollowing)
    repaired = states.withColumn("repaired", F.min(F.when(F.col("healthy"), F.col("created_at"))).over(later))
    spells = repaired.where(~F.col("healthy")).groupBy("goal_key", "repaired").agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"))
    spells = spells.withColumn("created_at", F.coalesce("repaired", "last"))
    owners = rows.select("goal_key", "created_at", norm_key("owner").alias("_person")).join(team_roster(roster), "_person")
    return spells.join(owners.select("goal_key", "created_at", "team_name").distinct(), ["goal_key", "created_at"]).select("team_name", "first", "last", "repaired")
