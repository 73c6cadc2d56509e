"""Landed API responses: flatten goal documents and walk the crawl tree.

A crawl lands one JSON response per requested goal (retries land the same
request again) plus directory pages that list the seed keys.  Instead of
calling the API goal by goal, the walk from the seeds through each goal's
declared sub-goal list is a level-by-level join over the landed responses.
Every branch of a response may be NULL; each accessor below is null-safe
(field access on a NULL struct and higher-order functions over a NULL array
both give NULL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalscope.functions.text import present, utrim
from goalscope.operators.frontier import walk

NULL_TEXT = "null"


def latest_responses(responses: DataFrame) -> DataFrame:
    """One response per request key: the latest fetch among those that returned a goal.

    A grouped ``max_by`` combines retries map-side; retried responses with
    equal fetch times are equal, so either may be kept.
    """
    landed = responses.where(F.col("data.goal").isNotNull())
    return landed.groupBy("request_key").agg(
        F.max("fetched_at").alias("fetched_at"),
        F.max_by("data", "fetched_at").alias("data"),
    )


def _non_empty(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def edge_values(edges: Column, field: str) -> Column:
    """``edges[].node.<field>`` in order with NULL and empty items dropped; [] when absent."""
    values = F.transform(edges, lambda e: e["node"][field])
    return F.coalesce(F.filter(values, _non_empty), F.array().cast("array<string>"))


def first_custom_value(goal: Column) -> Column:
    """The first non-empty among each custom field's first value, in field order."""
    firsts = F.transform(
        goal["customFields"]["edges"], lambda e: F.get(e["node"]["values"]["edges"], 0)["node"]["value"]
    )
    return F.get(F.filter(firsts, _non_empty), 0)


def flatten_goals(latest: DataFrame, missing_owner: str | None = None) -> DataFrame:
    """Flat goal records, one per response."""
    goal = F.col("data.goal")
    owner = goal["owner"]["pii"]["name"]
    if missing_owner is not None:
        owner = F.coalesce(owner, F.lit(missing_owner))
    return latest.select(
        "request_key",
        goal["key"].alias("goal_key"),
        goal["id"].alias("entity_id"),
        goal["name"].alias("name"),
        owner.alias("owner"),
        F.coalesce(goal["archived"], F.lit(False)).alias("archived"),
        goal["targetDate"].alias("target_date"),
        goal["startDate"].alias("start_date"),
        goal["creationDate"].alias("creation_date"),
        goal["progress"]["type"].alias("progress_type"),
        goal["parentGoal"]["key"].alias("parent_goal"),
        edge_values(goal["subGoals"]["edges"], "key").alias("sub_goals"),
        edge_values(goal["tags"]["edges"], "name").alias("tags"),
        edge_values(goal["teamsV2"]["edges"], "name").alias("teams"),
        first_custom_value(goal).alias("lineage"),
    )


def extract_lineage(latest: DataFrame, default_to_key: bool = False) -> DataFrame:
    goal = F.col("data.goal")
    lineage = first_custom_value(goal)
    if default_to_key:
        lineage = F.coalesce(lineage, goal["key"])
    return latest.select("request_key", lineage.alias("lineage"))


def live(latest: DataFrame) -> DataFrame:
    """Responses whose goal is not archived (a NULL flag means live)."""
    return latest.where(~F.coalesce(F.col("data.goal.archived"), F.lit(False)))


def active_goal_responses(latest: DataFrame) -> DataFrame:
    return live(latest).select("request_key", F.col("data.goal.key").alias("goal_key"), "fetched_at")


def seed_keys(pages: DataFrame) -> DataFrame:
    """Distinct non-empty seed keys over all directory pages, with how many pages list each."""
    nodes = pages.select(
        "page_id", F.explode("response.data.goalTqlFullHierarchy.edges").alias("edge")
    ).select("page_id", F.col("edge.node.key").alias("goal_key"))
    return (
        nodes.where(_non_empty(F.col("goal_key")))
        .groupBy("goal_key")
        .agg(F.count_distinct("page_id").alias("pages"))
    )


def sub_goal_edges(latest: DataFrame, skip_archived: bool = False) -> DataFrame:
    """(src, dst) from each response's request key to its declared sub-goal keys."""
    edges = latest.select(
        F.col("request_key").alias("src"), F.explode("data.goal.subGoals.edges").alias("edge")
    ).select("src", F.col("edge.node.key").alias("dst"), F.col("edge.node.archived").alias("dst_archived"))
    edges = edges.where(_non_empty(F.col("dst")))
    if skip_archived:
        edges = edges.where(~F.coalesce(F.col("dst_archived"), F.lit(False)))
    return edges.select("src", "dst")


def reachable_goals(pages: DataFrame, latest: DataFrame) -> DataFrame:
    """Keys reachable from the seeds through declared sub-goals, archived goals walked through."""
    starts = seed_keys(pages).select(F.col("goal_key").alias("node"))
    reached = walk(starts, sub_goal_edges(latest))
    info = latest.select(
        F.col("request_key").alias("node"),
        F.lit(True).alias("has_response"),
        F.coalesce(F.col("data.goal.archived"), F.lit(False)).alias("archived"),
    )
    return reached.join(info, "node", "left").select(
        F.col("node").alias("goal_key"),
        "depth",
        F.coalesce("has_response", F.lit(False)).alias("has_response"),
        F.coalesce("archived", F.lit(False)).alias("archived"),
    )


def crawl_active_goal_tree(pages: DataFrame, latest: DataFrame) -> DataFrame:
    """Keys reachable without entering an archived child; archived seeds stay."""
    starts = seed_keys(pages).select(F.col("goal_key").alias("node"))
    reached = walk(starts, sub_goal_edges(latest, skip_archived=True))
    return reached.select(F.col("node").alias("goal_key"), "depth")


def _text_or_null(c: Column) -> Column:
    return F.when(_non_empty(c), c).otherwise(F.lit(NULL_TEXT))


def _joined_or_null(values: Column) -> Column:
    return F.when(F.size(values) > 0, F.array_join(values, ";")).otherwise(F.lit(NULL_TEXT))


def export_columns(goal: Column, stamp: str, goal_key: Column, owner: Column) -> list[Column]:
    """The fourteen export fields of one goal document, every missing value as 'null'.

    Commas in owner and name become semicolons, as in every export file.
    """
    name = F.translate(goal["name"], ",", ";")
    return [
        F.lit(stamp).alias("created_at"),
        owner.alias("owner"),
        goal_key.alias("goal_key"),
        _text_or_null(goal["targetDate"]).alias("target_date"),
        _text_or_null(name).alias("name"),
        _text_or_null(goal["parentGoal"]["key"]).alias("parent_goal"),
        _joined_or_null(edge_values(goal["subGoals"]["edges"], "key")).alias("sub_goals"),
        _joined_or_null(edge_values(goal["tags"]["edges"], "name")).alias("tags"),
        _text_or_null(goal["progress"]["type"]).alias("progress_type"),
        _joined_or_null(edge_values(goal["teamsV2"]["edges"], "name")).alias("teams"),
        _text_or_null(goal["startDate"]).alias("start_date"),
        _text_or_null(goal["creationDate"]).alias("creation_date"),
        _text_or_null(first_custom_value(goal)).alias("lineage"),
        _text_or_null(goal["id"]).alias("entity_id"),
    ]


def typed_export_columns(typed: DataFrame) -> DataFrame:
    """Typed history rows as the fourteen export fields, every missing value as 'null'.

    Creation times end in a ``Z``, but for those with a fraction, which is kept
    on loading only where no zone follows.  So loading the rows again gives the
    same dates and flags.
    """
    day = lambda c: F.coalesce(F.date_format(c, "yyyy-MM-dd"), F.lit(NULL_TEXT)).alias(c)
    text = lambda c, name=None: F.when(present(c), utrim(c)).otherwise(F.lit(NULL_TEXT)).alias(name or c)
    items = lambda c, name: F.when(F.size(c) > 0, F.array_join(c, ";")).otherwise(F.lit(NULL_TEXT)).alias(name)
    time = F.translate(F.col("creation_date").cast("string"), " ", "T")
    created = F.concat(time, F.when(F.contains(time, F.lit(".")), F.lit("")).otherwise(F.lit("Z")))
    return typed.select(
        "created_at", text("owner"), text("goal_key"), day("target_date"), text("goal_name", "name"), text("parent_goal"),
        items("sub_goals_array", "sub_goals"), items("tags_array", "tags"), text("progress_type"), items("teams_array", "teams"),
        day("start_date"), F.coalesce(created, F.lit(NULL_TEXT)).alias("creation_date"), text("lineage"), text("entity_id"),
    )


def encode_export_rows(latest: DataFrame, stamp: str) -> DataFrame:
    """Live responses as export rows with the given run stamp."""
    goal = F.col("data.goal")
    owner = _text_or_null(F.translate(goal["owner"]["pii"]["name"], ",", ";"))
    return live(latest).select("request_key", *export_columns(goal, stamp, _text_or_null(goal["key"]), owner))


def crawl_goal_tree_to_snapshot(pages: DataFrame, latest: DataFrame, stamp: str) -> DataFrame:
    """One live export row per goal reachable from the seeds (each goal once)."""
    reached = walk(seed_keys(pages).select(F.col("goal_key").alias("node")), sub_goal_edges(latest))
    rows = live(latest).join(reached.select(F.col("node").alias("request_key")), "request_key", "left_semi")
    goal = F.col("data.goal")
    owner = F.translate(utrim(goal["owner"]["pii"]["name"]), ",", ";")
    return rows.select(*export_columns(goal, stamp, F.col("request_key"), owner))


def crawl_snapshot_parity(latest: DataFrame, export_keys: DataFrame) -> DataFrame:
    """Keys seen by the latest crawl against keys of the newest export run."""
    crawl = (
        live(latest)
        .select(F.col("data.goal.key").alias("goal_key"))
        .where(F.col("goal_key").isNotNull())
        .distinct()
        .withColumn("in_crawl", F.lit(True))
    )
    export = export_keys.select("goal_key").distinct().withColumn("in_export", F.lit(True))
    both = crawl.join(export, "goal_key", "full_outer")
    return both.select(
        "goal_key",
        F.coalesce("in_crawl", F.lit(False)).alias("in_crawl"),
        F.coalesce("in_export", F.lit(False)).alias("in_export"),
    )
