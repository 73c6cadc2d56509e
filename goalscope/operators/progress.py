"""How far goals have come: progress rolled up the tree, per objective over time, and goals that lag behind.

Progress readings come per goal and run.  A goal without a reading takes the
mean of the goals right below it that have any.  That mean of means is a
weighted sum over the readings below, which ``tree_index.gather_up`` collects
in a few rounds for all runs at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalscope.functions.text import clean_or_null, parse_day, parse_stamp, utrim
from goalscope.operators.hierarchy import cycle_members
from goalscope.operators.reports import single_row_join
from goalscope.operators.snapshots import drop_invalid_keys
from goalscope.operators.tree_index import gather_up
from goalscope.session import materialize


def own_progress(readings: DataFrame) -> DataFrame:
    """The greatest reading per run and trimmed key; missing readings are left out."""
    return readings.where(F.col("percentage").isNotNull()).groupBy("created_at", utrim("goal_key").alias("goal_key")).agg(
        F.max("percentage").alias("own_progress")
    )


def rolled_up_progress(rows: DataFrame, readings: DataFrame) -> DataFrame:
    """Progress of every goal of every run in ``rows``: ``created_at``, ``goal_key``, ``own_progress``, ``progress``.

    A goal's own reading counts.  Without one it is the plain mean over its
    children that have progress, themselves rolled up.  Goals on a cycle of
    parents have only their own.
    """
    goals = drop_invalid_keys(rows).groupBy("created_at", utrim("goal_key").alias("goal_key")).agg(F.min(clean_or_null("parent_goal")).alias("_parent"))
    # Numbers stand for run and key, which keeps the rows of all later joins short.
    goals = materialize(goals.join(own_progress(readings), ["created_at", "goal_key"], "left").withColumn("node", F.monotonically_increasing_id()))
    parents = goals.select("created_at", F.col("goal_key").alias("_parent"), F.col("node").alias("parent"))
    tree = materialize(goals.join(parents, ["created_at", "_parent"], "left").select("node", "parent", "own_progress"))
    links = tree.where(F.col("parent").isNotNull()).select(F.col("node").alias("goal_key"), F.col("parent").alias("parent_key"))
    # Progress is passed up to parents that lack their own and aren't on a cycle.
    takers = tree.where(F.col("own_progress").isNull()).select(F.col("node").alias("parent"))
    takers = takers.join(cycle_members(links).select(F.col("goal_key").alias("parent")), "parent", "left_anti")
    passing = materialize(tree.where(F.col("parent").isNotNull()).join(takers, "parent", "left_semi").select("node", "parent"))
    tree = materialize(tree.drop("parent").join(passing, "node", "left").withColumn("_has", F.col("own_progress").isNotNull().cast("bigint")))

    filled = gather_up(tree, ["_has"]).where("_has > 0").select("node")
    shares = passing.join(filled, "node", "left_semi").groupBy("parent").agg((F.lit(1.0) / F.count(F.lit(1))).alias("weight"))
    weighted = tree.where(F.col("parent").isNotNull()).join(shares, "parent").select("node", "parent", "weight")
    weighted = tree.drop("parent").join(weighted, "node", "left").withColumn("progress", F.coalesce("own_progress", F.lit(0)).cast("double"))
    summed = gather_up(weighted, ["progress"]).join(filled, "node", "left_semi")
    return goals.join(summed, "node", "left").select("created_at", "goal_key", "own_progress", "progress")


def objective_progress_trend(rows: DataFrame, progress: DataFrame, objectives: DataFrame, anchors: DataFrame) -> DataFrame:
    """Per objective and run, the mean progress of the goals named like its anchors, and the change since the run before."""
    named = drop_invalid_keys(rows).select("created_at", utrim("goal_key").alias("goal_key"), utrim("name").alias("main_goal"))
    anchored = named.join(anchors.select("objective", "main_goal"), "main_goal").select("objective", "created_at", "goal_key").distinct()
    means = anchored.join(progress, ["created_at", "goal_key"]).groupBy("objective", "created_at").agg(
        F.count(F.lit(1)).alias("anchor_goals"), F.count("progress").alias("with_progress"), F.avg("progress").alias("progress")
    )
    # Objectives are few, so each run carries the list of them.
    every = single_row_join(rows.select("created_at").distinct(), objectives.agg(F.collect_set("objective").alias("_all")))
    every = every.select(F.explode("_all").alias("objective"), "created_at")
    before = F.lag("progress").over(Window.partitionBy("objective").orderBy("created_at"))
    return every.join(means, ["objective", "created_at"], "left").na.fill(0, ["anchor_goals", "with_progress"]).withColumn("change", F.col("progress") - before)


def goals_at_risk(latest: DataFrame, readings: DataFrame, stamp: str | None) -> DataFrame:
    """Goals of the run ``stamp`` with less progress than the time elapsed between start and target, and since when it hasn't moved."""
    goals = latest.groupBy(utrim("goal_key").alias("goal_key")).agg(
        F.min(clean_or_null("owner")).alias("owner"), F.min(parse_day("start_date")).alias("_start"), F.min(parse_day("target_date")).alias("_target")
    )
    own = own_progress(readings.where(F.col("created_at") <= F.lit(stamp)))
    now = own.where(F.col("created_at") == F.lit(stamp)).select("goal_key", F.col("own_progress").alias("progress"))
    elapsed = F.date_diff(F.to_date(parse_stamp(F.lit(stamp))), "_start")
    expected = F.greatest(F.lit(0.0), F.least(F.lit(100.0), F.lit(100.0) * elapsed / F.date_diff("_target", "_start")))
    late = goals.where("_start < _target").join(now, "goal_key").withColumn("expected", expected).where("progress < expected")
    # Runs since the last different reading hold today's.
    known = own.join(late.select("goal_key", "progress"), "goal_key")
    differs = F.max(F.when(F.col("own_progress") != F.col("progress"), F.col("created_at")))
    moved = known.groupBy("goal_key").agg(differs.alias("_moved"))
    since = known.join(moved, "goal_key").where(F.col("_moved").isNull() | (F.col("created_at") > F.col("_moved"))).groupBy("goal_key").agg(F.min("created_at").alias("unmoved_since"))
    return late.join(since, "goal_key").select("goal_key", "owner", "progress", "expected", "unmoved_since")
