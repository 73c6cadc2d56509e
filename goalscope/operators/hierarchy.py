"""Goal trees built from parent pointers of the newest run.

All operators start from ``snapshots.dedupe_goals`` (one row per trimmed
key, so every goal has at most one parent).  A goal with no parent is a
root; a goal whose parent key names no goal is an orphan and not a root.
Walks use ``frontier.walk``.  The cohort forest and its outline come from a
single downward walk that carries each goal's ancestor path.  Sibling
positions and outline line numbers use the distributed numbering in
``ordering``, so a parent with a huge number of children or a very large
forest never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalscope.functions.text import clean_or_null, present, utrim
from goalscope.operators.frontier import descend, walk
from goalscope.operators.ordering import number_rows
from goalscope.operators.roster import cohort_owned
from goalscope.session import checkpoint_root, materialize


def goal_nodes(goals: DataFrame) -> DataFrame:
    """(goal_key, parent_key, goal_name, owner) with trimmed parent key and name."""
    return goals.select(
        "goal_key",
        clean_or_null("parent_goal").alias("parent_key"),
        utrim("name").alias("goal_name"),
        F.col("owner"),
    )


def child_edges(nodes: DataFrame) -> DataFrame:
    """Parent-to-child edges whose parent is a goal (self-loops included)."""
    parents = nodes.select(F.col("goal_key").alias("src"))
    return nodes.where(F.col("parent_key").isNotNull()).select(
        F.col("parent_key").alias("src"), F.col("goal_key").alias("dst")
    ).join(parents, "src", "left_semi")


def goal_edges(goals: DataFrame) -> DataFrame:
    """One row per goal with its parent key and root / orphan flags."""
    nodes = goal_nodes(goals)
    keys = nodes.select(F.col("goal_key").alias("parent_key"), F.lit(True).alias("_parent_exists"))
    # Roots stay out of the join, where their missing parents would all meet in one partition.
    roots = nodes.where(F.col("parent_key").isNull()).select(
        "goal_key", "parent_key", F.lit(True).alias("is_root"), F.lit(False).alias("is_orphan")
    )
    others = nodes.where(F.col("parent_key").isNotNull()).join(keys, "parent_key", "left").select(
        "goal_key", "parent_key", F.lit(False).alias("is_root"), F.col("_parent_exists").isNull().alias("is_orphan")
    )
    return roots.unionByName(others)


def hierarchy_anomalies(goals: DataFrame) -> DataFrame:
    """Goals whose parent chain is broken: self_loop, cycle, orphan, under_cycle, under_orphan.

    Goals below a root are fine.  Orphans and the goals below them are found
    by one downward walk from the roots and orphans together.  Every other
    goal lies on or below a cycle, and so does its parent; ``cycle_members``
    finds the goals on the cycles, and the rest hang below them.
    """
    edges = goal_edges(goals)
    down = child_edges(goal_nodes(goals)).where(F.col("src") != F.col("dst"))
    roots = edges.where("is_root").select(F.col("goal_key").alias("node"), F.lit("fine").alias("kind"))
    orphans = edges.where("is_orphan").select(F.col("goal_key").alias("node"), F.lit("orphan").alias("kind"))
    starts = roots.unionByName(orphans)
    kind_below = F.when(F.col("f.kind") == "orphan", F.lit("under_orphan")).otherwise(F.col("f.kind"))
    reached = walk(starts, down, carry={"kind": lambda f, e: kind_below}, meets_once=True)
    labelled = reached.select(F.col("node").alias("goal_key"), "kind")

    rest = materialize(edges.join(labelled, "goal_key", "left_anti").select("goal_key", "parent_key"))
    members = cycle_members(rest).withColumn("_on_cycle", F.lit(True))
    kind = (
        F.when(F.col("_on_cycle").isNull(), F.lit("under_cycle"))
        .when(F.col("parent_key") == F.col("goal_key"), F.lit("self_loop"))
        .otherwise(F.lit("cycle"))
    )
    on_or_under = rest.join(members, "goal_key", "left").select("goal_key", kind.alias("kind"))
    broken = labelled.where(F.col("kind") != "fine")
    return broken.unionByName(on_or_under)


def cycle_members(pointers: DataFrame) -> DataFrame:
    """Keys on a cycle, given (goal_key, parent_key) where every parent is itself a key.

    Keys that no key leads to are on no cycle, so each round drops them, the
    most by far in the first, and then doubles the steps of the others by one
    self-join.  Once every key left is led to, they all are on cycles.  The
    rounds grow with the logarithm of the longest chain.  Returns one column,
    ``goal_key``.
    """
    jump = materialize(pointers.select(F.col("goal_key").alias("node"), F.col("parent_key").alias("to")))
    while True:
        size = jump.count()
        jump = materialize(jump.join(jump.select(F.col("to").alias("node")).distinct(), "node", "left_semi"))
        if jump.count() == size:
            return jump.select(F.col("node").alias("goal_key"))
        a, b = jump.alias("a"), jump.alias("b")
        jump = materialize(
            a.join(b, F.col("a.to") == F.col("b.node"), "inner").select(F.col("a.node").alias("node"), F.col("b.to").alias("to"))
        )


def cohort_related_goals(goals: DataFrame, cohort: DataFrame) -> DataFrame:
    """Goals owned by the cohort, plus every ancestor of one, flagged by own ownership."""
    nodes = cohort_owned(goal_nodes(goals), cohort)
    up = nodes.where(F.col("parent_key").isNotNull()).select(
        F.col("goal_key").alias("src"), F.col("parent_key").alias("dst")
    ).join(nodes.select(F.col("goal_key").alias("dst")), "dst", "left_semi")
    starts = nodes.where("cohort_owned").select(F.col("goal_key").alias("node"))
    related = walk(starts, up).select(F.col("node").alias("goal_key"))
    return related.join(nodes.select("goal_key", "cohort_owned"), "goal_key", "inner")


def rooted_forest(goals: DataFrame) -> DataFrame:
    """Every goal reachable from a root, with its root, level, parent and ancestor path.

    One downward walk from all roots at once; ``path`` lists the keys from
    the root to the goal itself.  Goals under an orphan or only on a cycle
    are not reached.
    """
    nodes = goal_nodes(goals)
    down = child_edges(nodes).where(F.col("src") != F.col("dst"))
    starts = nodes.where(F.col("parent_key").isNull()).select(
        F.col("goal_key").alias("node"),
        F.col("goal_key").alias("root_key"),
        F.lit(None).cast("string").alias("parent_key"),
        F.array(F.col("goal_key")).alias("path"),
    )
    carry = {
        "root_key": lambda f, e: F.col("f.root_key"),
        "parent_key": lambda f, e: F.col("f.node"),
        "path": lambda f, e: F.concat(F.col("f.path"), F.array(F.col("e.dst"))),
    }
    tree = walk(starts, down, carry=carry, meets_once=True)
    return tree.select(
        F.col("node").alias("goal_key"), "root_key", F.col("depth").alias("level"), "parent_key", "path"
    )


def cohort_forest(goals: DataFrame, cohort: DataFrame) -> DataFrame:
    """Trees of cohort-related goals from their roots.

    Returns goal_key, root_key, level (0 at the root), parent_key and the
    ancestor path, plus the trimmed goal name and owner for the outline.
    A goal is related when it or a descendant is owned by the cohort; every
    ancestor of a related goal is related too, so the related part of the
    rooted forest is exactly the union of the paths of cohort-owned goals.
    That needs one downward walk and no upward one.  Orphans and goals that
    sit only on cycles are never reached from a root.
    """
    nodes = cohort_owned(goal_nodes(goals), cohort)
    forest = materialize(rooted_forest(goals))
    owned = forest.join(nodes.where("cohort_owned").select("goal_key"), "goal_key", "left_semi")
    related = owned.select(F.explode("path").alias("goal_key")).distinct()
    return forest.join(related, "goal_key", "left_semi").join(
        nodes.select("goal_key", "goal_name", "owner"), "goal_key", "inner"
    )


def sibling_order(forest: DataFrame) -> DataFrame:
    """Position among siblings by (trimmed name, key) and whether the goal is the last one.

    Roots are siblings of each other; goals without a name sort after the
    named ones.  Positions come from one global
    numbering by (parent, name, key): within a sibling group they are
    consecutive, so a goal's position is its number minus the group's first.
    """
    numbered = number_rows(
        forest,
        [
            F.coalesce("parent_key", F.lit("")), F.col("parent_key").isNull(),
            F.col("goal_name").isNull(), F.col("goal_name"), F.col("goal_key"),
        ],
        "_g",
    )
    groups = numbered.groupBy("parent_key").agg(F.min("_g").alias("_first"), F.max("_g").alias("_last"))
    joined = numbered.join(groups, numbered["parent_key"].eqNullSafe(groups["parent_key"]), "inner").drop(
        groups["parent_key"]
    )
    return joined.withColumn("position", (F.col("_g") - F.col("_first") + 1).cast("bigint")).withColumn(
        "is_last", F.col("_g") == F.col("_last")
    ).drop("_g", "_first", "_last")


VERTICAL = "│   "
BLANK = "    "
TEE = "├── "
ELBOW = "└── "


def forest_outline(forest: DataFrame) -> DataFrame:
    """Printable outline: one line per goal in pre-order, siblings by (name, key).

    Each goal's line is built from its ancestor path, with no further walk.
    The path is exploded, joined to the sibling flags and gathered back per
    goal (at most the tree depth rows each), in path order.  The prefix is a
    bar for every ancestor below the root that has later siblings and blank
    space for the others.  The pre-order sort key is the path of
    (name, key) steps, and line numbers come from a global numbering by it.
    """
    checkpoint_root(forest.sparkSession)
    # A goal without a name counts as one with an empty name, in the order and in its line.
    ordered = materialize(sibling_order(forest.withColumn("goal_name", F.coalesce("goal_name", F.lit("")))))
    steps = ordered.select(
        F.col("goal_key").alias("_anc"),
        F.struct(F.col("goal_name").alias("n"), F.col("goal_key").alias("k")).alias("_step"),
        F.when(F.col("is_last"), F.lit(BLANK)).otherwise(F.lit(VERTICAL)).alias("_mark"),
    )
    exploded = ordered.select("goal_key", "level", F.posexplode("path").alias("_pos", "_anc"))
    gathered = exploded.join(steps, "_anc", "inner").groupBy("goal_key").agg(
        F.sort_array(F.collect_list(F.struct("_pos", "_step", "_mark", "level"))).alias("_items")
    )
    sort_path = F.transform("_items", lambda x: x["_step"])
    marks = F.transform(
        F.filter("_items", lambda x: (x["_pos"] >= 1) & (x["_pos"] < x["level"])), lambda x: x["_mark"]
    )
    prefixes = gathered.select("goal_key", sort_path.alias("sort_path"), F.array_join(marks, "").alias("line_prefix"))
    lines = prefixes.join(ordered.select("goal_key", "goal_name", "owner", "is_last", "parent_key"), "goal_key")
    owner = utrim("owner")
    suffix = F.when(present("owner"), F.concat(F.lit(" ("), owner, F.lit(")"))).otherwise(F.lit(""))
    connector = F.when(F.col("is_last"), F.lit(ELBOW)).otherwise(F.lit(TEE))
    name = F.col("goal_name")
    text = F.when(
        F.col("parent_key").isNull(), F.concat(name, suffix)
    ).otherwise(F.concat(F.col("line_prefix"), connector, name, suffix))
    numbered = number_rows(lines.select("goal_key", "sort_path", text.alias("line")), [F.col("sort_path")], "line_no")
    return numbered.select("line_no", "goal_key", "line")


def forest_sizes(forest: DataFrame) -> DataFrame:
    """Goals per tree plus a summary row with a NULL root_key holding the total."""
    per_tree = forest.groupBy("root_key").agg(F.count(F.lit(1)).alias("tree_goals"))
    total = per_tree.agg(F.coalesce(F.sum("tree_goals"), F.lit(0)).cast("bigint").alias("tree_goals")).select(
        F.lit(None).cast("string").alias("root_key"), "tree_goals"
    )
    return per_tree.unionByName(total)


def forest_totals(forest: DataFrame) -> DataFrame:
    return forest.agg(
        F.count_distinct("root_key").alias("trees"), F.count(F.lit(1)).alias("goals")
    )


def subtree_goals(goals: DataFrame, anchors: DataFrame) -> DataFrame:
    """Per objective: every goal named like one of its anchors, plus all descendants.

    ``depth`` is the fewest steps from a start goal.  Anchor names are
    matched exactly against trimmed goal names with an equi-join.
    """
    nodes = goal_nodes(goals)
    anchor_names = anchors.select("objective", F.col("main_goal").alias("goal_name")).distinct()
    starts = nodes.join(anchor_names, "goal_name", "inner").select("objective", F.col("goal_key").alias("node"))
    reached = descend(starts, nodes.select(F.col("goal_key").alias("node"), F.col("parent_key").alias("parent")), group=["objective"])
    return reached.select("objective", F.col("node").alias("goal_key"), "depth")


def with_goal_details(keyed: DataFrame, goals: DataFrame) -> DataFrame:
    """Attach trimmed name, raw owner and trimmed parent to (..., goal_key) rows."""
    return keyed.join(goal_nodes(goals), "goal_key", "inner")
