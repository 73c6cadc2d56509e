"""Goal hygiene beyond the six completeness rules: overdue and unaligned goals, unknown teams and owners.

All read the newest run only.  Overdue goals compare each goal's target
date with the run's own date, so re-running an old run gives the same
answer.  Team names written on goals are matched against the roster's
teams with an equi-join after exploding each goal's team list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalscope.functions.text import norm_key, parse_day, parse_stamp, percentage, present, split_list, utrim
from goalscope.functions.unicode import bare_letters
from goalscope.operators.roster import team_roster
from goalscope.operators.snapshots import dedupe_goals


def overdue_goals(latest: DataFrame) -> DataFrame:
    """One row per trimmed key whose target date lies before the run's date, with the days overdue."""
    goals = dedupe_goals(latest)
    run_day = F.to_date(parse_stamp("created_at"))
    target = parse_day("target_date")
    return goals.select(
        "goal_key",
        utrim("owner").alias("owner"),
        target.alias("target_date"),
        F.date_diff(run_day, target).cast("bigint").alias("days_overdue"),
    ).where(F.col("days_overdue") > 0)


def unknown_goal_teams(latest: DataFrame, roster: DataFrame) -> DataFrame:
    """Team names listed on goals of the run that no roster row uses, with how many goals list each."""
    listed = latest.select(
        utrim("goal_key").alias("goal_key"), F.explode(split_list("teams")).alias("team_name")
    ).select("goal_key", utrim("team_name").alias("team_name")).where(F.length("team_name") > 0)
    known = roster.where(F.col("team").isNotNull()).select(utrim("team").alias("team_name")).distinct()
    return (
        listed.join(known, "team_name", "left_anti")
        .groupBy("team_name")
        .agg(F.count_distinct("goal_key").alias("goals"))
    )


def owners_outside_roster(latest: DataFrame, roster: DataFrame) -> DataFrame:
    """Owners whose name matches no roster entry with a team, their goals and the roster names they may mean.

    Likely names differ from the owner only in accents, their encoding, letter
    case or white space.
    """
    people = roster.where(F.col("team").isNotNull())
    owners = latest.where(present("owner")).groupBy(utrim("owner").alias("owner")).agg(F.count_distinct(utrim("goal_key")).alias("goals"))
    outside = owners.withColumn("_person", F.lower("owner")).join(people.select(norm_key("name").alias("_person")), "_person", "left_anti")
    names = people.select(utrim("name").alias("name")).where("name is not null").distinct().select("name", bare_letters("name").alias("_bare"))
    likely = outside.select("owner", "goals", bare_letters("owner").alias("_bare")).join(names, "_bare", "left")
    return likely.groupBy("owner", "goals").agg(F.array_sort(F.collect_set("name")).alias("likely_names"))


def unaligned_goals_by_team(latest: DataFrame, roster: DataFrame, aligned: DataFrame) -> DataFrame:
    """Per team its goals and those not among ``aligned`` (``goal_key``, repeats allowed)."""
    goals = latest.select(utrim("goal_key").alias("goal_key"), norm_key("owner").alias("_person"))
    owned = goals.join(team_roster(roster), "_person").select("team_name", "goal_key").distinct()
    known = aligned.select("goal_key").distinct().withColumn("_aligned", F.lit(True))
    counts = owned.join(known, "goal_key", "left").groupBy("team_name").agg(
        F.count(F.lit(1)).alias("goals"), F.count_if(F.col("_aligned").isNull()).alias("unaligned")
    )
    return counts.withColumn("unaligned_percentage", percentage("unaligned", "goals"))
