"""Questions about whole branches of goal trees, answered in few rounds however deep the trees are.

Every round doubles how far a goal sees up its line of parents: its parent,
then the goal 2, 4, 8 steps up.  So sums over branches and over lines of
parents take as many joins as the depth has binary digits, where a walk takes
one for each level.  No round pairs a goal with all the goals above it.

A tree is a table of ``node`` and ``parent``; a node can be of any type that
joins, such as a struct of run and key, which puts the trees of all runs into
one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalscope.functions.text import clean_or_null, percentage, utrim
from goalscope.operators.audit import with_rule_flags
from goalscope.operators.hierarchy import cycle_members
from goalscope.operators.ordering import running_total
from goalscope.session import materialize


def known_parents(tree: DataFrame) -> DataFrame:
    """The tree with NULL for parents that are no node; other columns stay."""
    linked = tree.where(F.col("parent").isNotNull())
    known = linked.join(tree.select(F.col("node").alias("parent")), "parent", "left_semi").select("node", F.col("parent").alias("_known"))
    return tree.join(known, "node", "left").withColumn("parent", F.col("_known")).drop("_known")


def gather_up(tree: DataFrame, values: list[str]) -> DataFrame:
    """Sums each value over a node and all nodes below it.

    ``tree`` has ``node``, ``parent``, the value columns and optionally
    ``weight``: a value is multiplied by the weights of all links it is passed
    up.  Parents must be nodes, without cycles.  Returns ``node`` and the sums.
    """
    if "weight" not in tree.columns:
        tree = tree.withColumn("weight", F.lit(1))
    step = materialize(tree.select("node", F.col("parent").alias("to"), "weight", *values))
    while not (linked := step.where(F.col("to").isNotNull())).isEmpty():
        sent = linked.groupBy(F.col("to").alias("node")).agg(*[F.sum(F.col("weight") * F.col(v)).alias(f"_{v}") for v in values])
        further = linked.select("node", "to", "weight").join(
            linked.select(F.col("node").alias("to"), F.col("to").alias("_to"), F.col("weight").alias("_weight")), "to"
        ).select("node", F.col("_to").alias("to"), (F.col("weight") * F.col("_weight")).alias("weight"))
        sums = [(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values]
        step = materialize(step.drop("to", "weight").join(sent, "node", "left").select("node", *sums).join(further, "node", "left"))
    return step.select("node", *values)


def add_down(tree: DataFrame, values: list[str]) -> DataFrame:
    """Sums each value over a node and all nodes above it, and gives each node its ``root``.

    Takes what ``gather_up`` takes, without weights.
    """
    step = materialize(tree.select("node", F.col("parent").alias("to"), F.col("node").alias("root"), *values))
    while not (linked := step.where(F.col("to").isNotNull())).isEmpty():
        above = step.select(F.col("node").alias("to"), F.col("to").alias("_to"), F.col("root").alias("_root"), *[F.col(v).alias(f"_{v}") for v in values])
        # Nodes that have reached their root stay out of the join, where they would all meet in one partition.
        further = linked.join(above, "to").select(
            "node", F.col("_to").alias("to"), F.col("_root").alias("root"), *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values]
        )
        step = materialize(step.where(F.col("to").isNull()).unionByName(further))
    return step.select("node", "root", *values)


def cycle_heads(tree: DataFrame) -> DataFrame:
    """Nodes on a cycle of parents, a node that is its own parent included, with the least node of their cycle as ``head``."""
    members = cycle_members(tree.where(F.col("parent").isNotNull()).select(F.col("node").alias("goal_key"), F.col("parent").alias("parent_key")))
    members = members.select(F.col("goal_key").alias("node"))
    step = materialize(tree.join(members, "node", "left_semi").select("node", F.col("parent").alias("to"), F.col("node").alias("head"), F.lit(True).alias("_fell")))
    while not step.where("_fell").isEmpty():
        ahead = step.select(F.col("node").alias("to"), F.col("to").alias("_to"), F.col("head").alias("_head"))
        step = materialize(step.join(ahead, "to").select("node", F.col("_to").alias("to"), F.least("head", "_head").alias("head"), (F.col("_head") < F.col("head")).alias("_fell")))
    return step.select("node", "head")


def cut_cycles(tree: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Makes the least node of each cycle of parents a root, so that only trees are left."""
    heads = (cycle_heads(tree) if heads is None else heads).where("node = head").select("node", F.lit(True).alias("_head"))
    return tree.join(heads, "node", "left").withColumn("parent", F.when(F.col("_head").isNull(), F.col("parent"))).drop("_head")


def sum_branches(tree: DataFrame, values: list[str]) -> DataFrame:
    """As ``gather_up``, for parents that may form cycles: there, each node is below all the others."""
    heads = cycle_heads(tree)
    sums = gather_up(cut_cycles(tree, heads), values)
    # All nodes of a cycle have the same branch, which its head has gathered.
    shared = heads.join(sums.withColumnRenamed("node", "head"), "head").select("node", *values)
    return sums.join(heads, "node", "left_anti").unionByName(shared)


def branch_health(latest: DataFrame) -> DataFrame:
    """Per goal with others below it: how many are in its whole branch and how many are healthy.

    A goal is healthy when all its rows pass every completeness rule.  A missing
    parent ends a branch.  On a cycle each goal is below all the others.
    """
    rows = with_rule_flags(latest.withColumn("goal_key", utrim("goal_key")))
    goals = rows.groupBy(F.col("goal_key").alias("node")).agg(
        F.min(clean_or_null("parent_goal")).alias("parent"), F.bool_and("is_healthy").cast("bigint").alias("healthy")
    )
    tree = materialize(known_parents(materialize(goals.withColumn("goals", F.lit(1).cast("bigint")))))
    own = tree.select("node", F.col("healthy").alias("_own"))
    below = sum_branches(tree, ["goals", "healthy"]).where("goals > 1").join(own, "node").select(
        F.col("node").alias("goal_key"), (F.col("goals") - 1).alias("goals_below"), (F.col("healthy") - F.col("_own")).alias("healthy_below")
    )
    return below.withColumn("health_percentage", percentage("healthy_below", "goals_below"))


def goal_tree(latest: DataFrame) -> DataFrame:
    """One run's goals as ``node`` and ``parent``: the least parent named in a goal's rows, if it is a goal of the run."""
    goals = latest.groupBy(utrim("goal_key").alias("node")).agg(F.min(clean_or_null("parent_goal")).alias("parent"))
    return known_parents(materialize(goals))


def tree_index(tree: DataFrame) -> DataFrame:
    """Numbers all nodes in pre-order, so that every branch is one range of numbers.

    Returns ``goal_key``, ``position`` (from 1), ``last_position`` (the
    greatest in the node's branch), ``depth`` (0 for roots) and ``root_key``.
    Trees go by their root, siblings by their key.
    """
    tree = materialize(cut_cycles(tree))
    sized = tree.join(gather_up(tree.withColumn("size", F.lit(1).cast("bigint")), ["size"]), "node")
    # The nodes before a sibling's branch, by one running total over all groups of siblings.
    totals = materialize(running_total(sized, [F.col("parent"), F.col("node")], "size", "_before"))
    first = totals.where(F.col("parent").isNotNull()).groupBy("parent").agg(F.min("_before").alias("_first"))
    roots = totals.where(F.col("parent").isNull()).withColumn("_first", F.lit(0).cast("bigint"))
    placed = roots.unionByName(totals.join(first, "parent")).select("node", "parent", "size", (F.col("_before") - F.col("_first") + 1).alias("position"), F.lit(1).cast("bigint").alias("depth"))
    placed = materialize(placed)
    summed = add_down(placed, ["position", "depth"])
    return summed.join(placed.select("node", "size"), "node").select(
        F.col("node").alias("goal_key"), "position", (F.col("position") + F.col("size") - 1).alias("last_position"),
        (F.col("depth") - 1).alias("depth"), F.col("root").alias("root_key"),
    )
