"""Walks and hierarchy checks on random graphs, against a plain Python search.

Graphs are drawn by hypothesis: parent pointers over a few keys, so cycles,
self-loops, orphans and long chains all occur.  The examples are few
because each one runs several small Spark jobs.
"""

from __future__ import annotations

from collections import deque

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from goalscope.operators import frontier, hierarchy

KEYS = [f"G-{i}" for i in range(12)]

parents = st.dictionaries(
    st.sampled_from(KEYS), st.one_of(st.none(), st.sampled_from(KEYS + ["GONE-1", "GONE-2"])), min_size=1
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _goals(spark, graph):
    rows = [(k, p, f"name {k}", "owner") for k, p in graph.items()]
    return spark.createDataFrame(rows, "goal_key string, parent_goal string, name string, owner string")


@SETTINGS
@given(graph=parents, data=st.data())
def test_walk_matches_breadth_first_search(spark, graph, data):
    edges = [(p, k) for k, p in graph.items() if p is not None]
    starts = data.draw(st.lists(st.sampled_from(KEYS), min_size=1, max_size=3, unique=True))
    depth = {s: 0 for s in starts}
    queue = deque(starts)
    while queue:
        node = queue.popleft()
        for src, dst in edges:
            if src == node and dst not in depth:
                depth[dst] = depth[node] + 1
                queue.append(dst)
    edge_df = spark.createDataFrame(edges or [("x", "y")], "src string, dst string")
    if not edges:
        edge_df = edge_df.limit(0)
    start_df = spark.createDataFrame([(s,) for s in starts], "node string")
    got = sorted(tuple(r) for r in frontier.walk(start_df, edge_df).collect())
    assert got == sorted(depth.items())


@SETTINGS
@given(graph=parents, data=st.data())
def test_descend_finds_the_nearest_start_above(spark, graph, data):
    starts = data.draw(st.lists(st.tuples(st.sampled_from("ab"), st.sampled_from(sorted(graph))), min_size=1, max_size=4, unique=True))
    want = []
    for group in "ab":
        for key in graph:
            node, depth, seen = key, 0, set()
            while node in graph and node not in seen and (group, node) not in starts:
                seen.add(node)
                node, depth = graph[node], depth + 1
            if (group, node) in starts:
                want.append((group, key, depth))
    start_df = spark.createDataFrame(starts, "name string, node string")
    tree = spark.createDataFrame(list(graph.items()), "node string, parent string")
    assert sorted(tuple(r) for r in frontier.descend(start_df, tree, group=["name"]).collect()) == sorted(want)


def test_descend_takes_few_jobs_on_deep_trees(spark):
    jobs = {}
    for depth in (10, 320):
        tree = spark.createDataFrame([(i, i - 1 if i else None) for i in range(depth)], "node long, parent long")
        spark.sparkContext.setJobGroup(f"depth {depth}", "descend")
        reached = frontier.descend(tree.where("node = 0").select("node"), tree)
        assert sorted(tuple(r) for r in reached.collect()) == [(i, i) for i in range(depth)]
        jobs[depth] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"depth {depth}"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[320] < 4 * jobs[10]


def _kind(graph, key):
    parent = graph[key]
    if parent is None:
        return None
    if parent == key:
        return "self_loop"
    if parent not in graph:
        return "orphan"
    seen, node = [key], parent
    while True:
        if node == key:
            return "cycle"
        if node in seen:
            return "under_cycle"
        seen.append(node)
        up = graph[node]
        if up is None:
            return None
        if up not in graph:
            return "under_orphan"
        node = up


@SETTINGS
@given(graph=parents)
def test_hierarchy_anomalies_match_parent_walk(spark, graph):
    want = sorted((k, kind) for k in graph if (kind := _kind(graph, k)) is not None)
    got = sorted(tuple(r) for r in hierarchy.hierarchy_anomalies(_goals(spark, graph)).collect())
    assert got == want


@SETTINGS
@given(graph=parents)
def test_rooted_forest_levels_and_roots(spark, graph):
    want = []
    for key in graph:
        node, level, seen = key, 0, set()
        while graph.get(node) is not None and node not in seen:
            seen.add(node)
            node, level = graph[node], level + 1
        if node in graph and graph[node] is None and node not in seen:
            want.append((key, node, level))
    got = sorted(
        (r["goal_key"], r["root_key"], r["level"]) for r in hierarchy.rooted_forest(_goals(spark, graph)).collect()
    )
    assert got == sorted(want)
