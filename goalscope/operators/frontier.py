"""Breadth-first walks over edge tables, one join per level.

Goal trees are stored as parent pointers (and, in landed responses, as
declared child lists), so "all descendants" or "all ancestors" is a
recursive query.  The edge table is materialised once per walk, so its
source is scanned once however deep the walk goes.  The walk keeps a frontier of newly reached nodes, joins it
to the edge table, drops nodes already reached, and stops when nothing new
appears.  Every level is checkpointed to the shared checkpoint folder, which
cuts the lineage (the plan stays one level deep) and lets a lost executor
recompute only the current level.  All start nodes walk together, so the
number of jobs grows with the depth of the forest, never with the number of
trees, and no all-pairs closure is built.  Cycles end because a node is
entered once per group.

Where each node has one parent, ``descend`` gives the same nodes and depths in
far fewer rounds, since each round doubles how far a node sees upwards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalscope.session import checkpoint_root, materialize


class DepthExceeded(RuntimeError):
    """Raised instead of silently cutting a walk that is deeper than allowed."""


def walk(
    starts: DataFrame,
    edges: DataFrame,
    group: list[str] | None = None,
    carry: dict | None = None,
    max_depth: int | None = None,
    meets_once: bool = False,
) -> DataFrame:
    """Nodes reachable from ``starts`` with the fewest steps as ``depth``.

    ``starts`` has the group columns plus ``node`` (and any carried
    columns); ``edges`` has ``src`` and ``dst`` plus optional extra columns.
    ``carry`` maps a carried column name to a function
    ``(frontier_row_columns, edge_columns) -> Column`` computing the child's
    value from its parent's; use it for paths, prefixes or parent keys.
    The result has the group columns, ``node``, ``depth`` and carried
    columns; each (group, node) appears once.  When a node is reached at
    the same depth through several parents, the carried values of one of
    them are kept.  When ``edges`` also has some of the group columns (say
    a run stamp), a walk only follows edges of its own group, so many
    separate graphs are walked at once.  A walk ends by itself; ``max_depth``
    makes one that goes deeper fail.  Set ``meets_once`` where no node can be
    reached twice: every node has one incoming edge at most and the starts have
    none.  Nodes reached earlier are then never compared with new ones.
    """
    spark = starts.sparkSession
    checkpoint_root(spark)
    group = list(group or [])
    carry = carry or {}
    keys = group + ["node"]
    carried = list(carry)

    scoped = [g for g in group if g in edges.columns]
    edges = materialize(edges)
    level = starts.select(*keys, *carried).dropDuplicates(keys).withColumn("depth", F.lit(0).cast("bigint"))
    level = materialize(level)
    levels = [level]
    depth = 0
    while True:
        depth += 1
        if max_depth is not None and depth > max_depth:
            raise DepthExceeded(f"walk deeper than {max_depth} levels")
        e = edges.alias("e")
        f = level.alias("f")
        on = F.col("f.node") == F.col("e.src")
        for g in scoped:
            on = on & (F.col(f"f.{g}") == F.col(f"e.{g}"))
        stepped = f.join(e, on, "inner")
        values = [F.col(f"f.{g}").alias(g) for g in group] + [F.col("e.dst").alias("node")]
        values += [fn(f, e).alias(name) for name, fn in carry.items()]
        reached = stepped.select(*values)
        if not meets_once:
            seen = reduce(DataFrame.unionByName, [lv.select(*keys) for lv in levels])
            reached = reached.dropDuplicates(keys).join(seen, keys, "left_anti")
        fresh = materialize(reached.withColumn("depth", F.lit(depth).cast("bigint")))
        if fresh.isEmpty():
            break
        levels.append(fresh)
        level = fresh
    return reduce(DataFrame.unionByName, levels)


def descend(starts: DataFrame, parents: DataFrame, group: list[str] | None = None) -> DataFrame:
    """As ``walk`` from parents to children, in as many rounds as the depth has binary digits.

    ``parents`` has ``node`` and ``parent``, one row for each node; a node can
    be of any type that joins, such as a struct of run and key.  Nodes without
    a parent, or that are their own, are roots.  After each round a node knows
    the starts among twice as many of the nodes above it, the nearest counting.
    """
    group = list(group or [])
    keys = group + ["node"]
    linked = parents.where(F.col("parent").isNotNull() & (F.col("parent") != F.col("node")))
    jump = materialize(linked.select("node", F.col("parent").alias("to")))
    reached = materialize(starts.select(*keys).distinct().withColumn("depth", F.lit(0).cast("bigint")))
    steps, before, left = 1, None, jump.count()
    # Nodes with that many others above them get fewer each round, until only those on or below cycles are left.
    # Nothing above these is further away than their number.
    while left and not (left == before and steps >= left):
        further = jump.join(reached.withColumnRenamed("node", "to"), "to").select(*keys, (F.col("depth") + steps).alias("depth"))
        reached = materialize(reached.unionByName(further).groupBy(*keys).agg(F.min("depth").alias("depth")))
        jump = materialize(jump.join(jump.select(F.col("node").alias("to"), F.col("to").alias("_to")), "to").select("node", F.col("_to").alias("to")))
        steps, before, left = 2 * steps, left, jump.count()
    return reached
