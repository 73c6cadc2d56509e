"""Joining goals to people.

Owners and roster entries share no id, only display names.  The team view
matches names ignoring case and padding and keeps one row per matching
roster entry (a person in two teams counts in both).  The member view
matches the trimmed name exactly and never duplicates a goal.  The roster
side of each join is reduced to its join key first; Spark broadcasts it
when its measured size is under the broadcast threshold and falls back to a
sort-merge join (with adaptive skew splitting for a hot owner) otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalscope.functions.text import is_missing, norm_key, utrim
from goalscope.operators.textmatch import substring_hits


def team_roster(roster: DataFrame) -> DataFrame:
    """Roster rows with a team, keyed by the case-blind trimmed name."""
    return roster.where(F.col("team").isNotNull()).select(
        norm_key("name").alias("_person"),
        F.col("team").alias("team_name"),
        F.col("role").alias("team_role"),
    )


def team_goals(goals: DataFrame, roster: DataFrame) -> DataFrame:
    """Goals with ``team_name`` and ``team_role`` of every matching roster entry."""
    keyed = goals.withColumn("_person", norm_key("owner"))
    return keyed.join(team_roster(roster), "_person", "inner").drop("_person")


def member_names(roster: DataFrame) -> DataFrame:
    """Distinct trimmed roster names (any team, NULL team included)."""
    return roster.select(utrim("name").alias("_member")).where(F.col("_member").isNotNull()).distinct()


def member_goals(goals: DataFrame, roster: DataFrame) -> DataFrame:
    """Goals whose trimmed owner equals a trimmed roster name, case-sensitively; never duplicated."""
    keyed = goals.withColumn("_member", utrim("owner"))
    return keyed.join(member_names(roster), "_member", "left_semi").drop("_member")


def cohort_members(roster: DataFrame, cohort_teams: DataFrame) -> DataFrame:
    """Distinct trimmed names of roster entries whose team is listed exactly."""
    teams = cohort_teams.select(F.col("team").alias("_team")).distinct()
    return (
        roster.join(teams, roster["team"] == teams["_team"], "left_semi")
        .select(utrim("name").alias("name"))
        .where(F.col("name").isNotNull())
        .distinct()
    )


def cohort_owned(goals: DataFrame, cohort: DataFrame, flag: str = "cohort_owned") -> DataFrame:
    """Add a flag telling whether the trimmed owner is a cohort member (case-sensitive)."""
    members = cohort.select(F.col("name").alias("_cohort_name"), F.lit(True).alias(flag))
    keyed = goals.withColumn("_cohort_name", utrim("owner"))
    return (
        keyed.join(members, "_cohort_name", "left")
        .withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
        .drop("_cohort_name")
    )


def excluded_owners(goals: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Distinct raw owners whose lower-cased text contains an excluded fragment literally."""
    owners = goals.select(F.col("owner").alias("_owner_raw"), F.lower("owner").alias("_owner_lower"))
    fragments = exclusions.select(F.col("fragment").alias("_fragment")).distinct()
    hits = substring_hits(owners.select("_owner_lower"), "_owner_lower", fragments, "_fragment")
    hit_texts = hits.select("_owner_lower").distinct()
    return owners.distinct().join(hit_texts, "_owner_lower", "left_semi").select("_owner_raw")


def in_region(goals: DataFrame, exclusions: DataFrame, flag: str = "in_region") -> DataFrame:
    """Flag goals with a usable owner whose lower-cased name contains no excluded fragment."""
    excluded = excluded_owners(goals, exclusions).withColumn("_excluded", F.lit(True))
    joined = goals.join(excluded, goals["owner"].eqNullSafe(excluded["_owner_raw"]), "left")
    return joined.withColumn(
        flag, ~is_missing("owner") & F.col("_excluded").isNull()
    ).drop("_owner_raw", "_excluded")


def exclude_owners(goals: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Goals kept after dropping blank owners and owners matching an exclusion fragment."""
    return in_region(goals, exclusions, "_keep").where("_keep").drop("_keep")


def people_without_goals(roster: DataFrame, latest: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """Distinct (team, trimmed name) of roster entries with a team whose person owns no goal.

    Names match ignoring case by default (the warehouse report); with
    ``case_sensitive`` the trimmed names must be equal (the spreadsheet audit).
    """
    key = utrim if case_sensitive else norm_key
    owners = latest.select(key("owner").alias("_person")).distinct()
    people = roster.where(F.col("team").isNotNull()).select(
        "team", utrim("name").alias("name"), key("name").alias("_person")
    )
    return people.join(owners, "_person", "left_anti").select("team", "name").distinct()


def roster_name_conflicts(roster: DataFrame) -> DataFrame:
    """People whose name has several raw spellings, or who sit in several teams.

    A person is the NFC-normalised, trimmed, lower-cased name.  The Python
    normalisation runs once per distinct raw name; spellings and teams are
    then gathered in one aggregation as sets, so each group is bounded by
    one person's variants and teams, not by their rows.
    """
    from goalscope.functions.unicode import nfc

    rows = roster.where(F.col("name").isNotNull()).select("name", "team").distinct()
    people = rows.select("name").distinct().select("name", F.lower(utrim(nfc("name"))).alias("person"))
    grouped = rows.join(people, "name", "inner").groupBy("person").agg(
        F.array_sort(F.collect_set("name")).alias("variants"),
        F.array_sort(F.collect_set("team")).alias("teams"),
    )
    return grouped.where((F.size("variants") > 1) | (F.size("teams") > 1))
