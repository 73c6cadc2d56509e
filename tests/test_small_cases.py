"""Hand-built inputs for the edge cases of single operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from goalscope.operators import audit, frontier, ordering, reports


def test_team_health_total_row_on_empty_input(spark):
    empty = spark.createDataFrame(
        [], "team_name string, owner string, goal_key string, target_date string, teams string, "
        "parent_goal string, progress_type string, lineage string"
    )
    rows = reports.team_health(audit.with_rule_flags(empty)).collect()
    assert [(r["team_name"], r["total_okrs"], r["healthy"], r["malformed"], r["health_percentage"]) for r in rows] == [
        ("TOTAL", 0, 0, 0, None)
    ]


def test_team_health_keeps_a_team_named_total_apart(spark):
    # Made-up team goals; one real team is literally called TOTAL.
    rows = spark.createDataFrame(
        [("TOTAL", "a", "K-1", "2025-1-1", "t", "P-1", "ATTACHED_METRIC", "x"),
         ("Core", "b", "K-2", None, "t", "P-1", "MANUAL", "x")],
        "team_name string, owner string, goal_key string, target_date string, teams string, "
        "parent_goal string, progress_type string, lineage string",
    )
    out = reports.team_health(audit.with_rule_flags(rows)).collect()
    assert [(r["team_name"], r["is_total"], r["total_okrs"], r["healthy"]) for r in out] == [
        ("Core", False, 1, 0), ("TOTAL", False, 1, 1), ("TOTAL", True, 2, 1)
    ]


def test_walk_stops_on_cycles_and_keeps_fewest_steps(spark):
    edges = spark.createDataFrame(
        [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("c", "d"), ("d", "d")], "src string, dst string"
    )
    starts = spark.createDataFrame([("a",)], "node string")
    got = sorted(tuple(r) for r in frontier.walk(starts, edges).collect())
    assert got == [("a", 0), ("b", 1), ("c", 1), ("d", 2)]


def test_walk_refuses_to_cut_a_deep_walk(spark):
    edges = spark.createDataFrame([(str(i), str(i + 1)) for i in range(5)], "src string, dst string")
    starts = spark.createDataFrame([("0",)], "node string")
    with pytest.raises(frontier.DepthExceeded):
        frontier.walk(starts, edges, max_depth=3)


def test_number_rows_is_a_global_order_even_with_one_hot_key(spark):
    rows = [("hot", i) for i in range(300)] + [(f"k{i:03d}", i) for i in range(50)]
    df = spark.createDataFrame(rows, "owner string, n int")
    numbered = ordering.number_rows(df, [F.col("owner"), F.col("n")], "pos").collect()
    got = sorted((r["pos"], r["owner"], r["n"]) for r in numbered)
    want = [(i + 1, o, n) for i, (o, n) in enumerate(sorted(rows))]
    assert got == want


def test_typing_nulls_or_fails_on_a_bad_date(spark):
    from goalscope.operators import snapshots
    from goalscope.sources.tables import EXPORT_COLUMNS

    # Made-up export rows; the second has an impossible day.
    base = ["202501010800", "Ana", "K-1", "2025-7-1", "n", "P", "null", "null", "MANUAL", "T", "2025-01-01",
            "2024-01-01T10:00:00.5+02:00", "org", "e1"]
    bad = list(base)
    bad[2], bad[3] = "K-2", "2025-02-30"
    raw = spark.createDataFrame([base, bad], ", ".join(f"{c} string" for c in EXPORT_COLUMNS))
    typed = {r["goal_key"]: r for r in snapshots.type_goals(raw).collect()}
    assert str(typed["K-1"]["target_date"]) == "2025-07-01" and not typed["K-1"]["_bad_parse"]
    assert str(typed["K-1"]["creation_date"]) == "2024-01-01 10:00:00"
    assert typed["K-2"]["target_date"] is None and typed["K-2"]["_bad_parse"]
    with pytest.raises(Exception, match="unparsable date"):
        snapshots.type_goals(raw, on_error="fail").collect()


def test_callers_can_add_rules_after_the_six(spark):
    # Made-up goal rows; the extra rule asks for tags.
    rows = spark.createDataFrame(
        [("K-1", "2025-1-1", "T", "P", "Ana", "ATTACHED_METRIC", "org", "a;b"),
         ("K-2", "2025-1-1", "T", "P", "Ana", "ATTACHED_METRIC", "org", None)],
        "goal_key string, target_date string, teams string, parent_goal string, owner string, "
        "progress_type string, lineage string, tags string",
    )
    extra = [("Tags", F.col("tags").isNotNull())]
    out = {r["goal_key"]: r for r in audit.with_missing_fields(rows, extra_rules=extra).collect()}
    assert out["K-1"]["is_sane"] and out["K-1"]["missing_count"] == 0
    assert list(out["K-2"]["missing_fields"]) == ["Tags"] and out["K-2"]["missing_count"] == 1


def test_text_helpers_on_the_traps(spark):
    from goalscope.functions import text

    row = spark.range(1).select(
        text.pad_right(F.lit("abcdef"), 3).alias("long"),
        text.pad_right(F.lit("ab"), 5).alias("short"),
        text.split_list(F.lit("")).alias("empty"),
        text.split_list(F.lit(" null ")).alias("null_word"),
        text.split_list(F.lit("a;b;")).alias("trailing"),
        text.utrim(F.lit("\t x y　 ")).alias("trimmed"),
        text.parse_day(F.lit("2025-7-1")).alias("short_month"),
        text.parse_day(F.lit("2025-02-30")).alias("bad_day"),
        text.percentage(F.lit(1), F.lit(16)).alias("half"),
        text.percentage_text(text.percentage(F.lit(1), F.lit(16))).alias("half_text"),
        text.percentage(F.lit(1), F.lit(0)).alias("zero"),
        text.parse_creation_time(F.lit("2024-01-01T10:00:00.123")).alias("no_zone"),
        text.parse_creation_time(F.lit("2024-01-01T10:00:00.123+02:00")).alias("zoned"),
        text.parse_stamp(F.lit("202501310815")).alias("stamp"),
        text.parse_stamp(F.lit("2025013108")).alias("short_stamp"),
    ).first()
    assert row["long"] == "abcdef" and row["short"] == "ab   "
    assert list(row["empty"]) == [] and list(row["null_word"]) == [] and list(row["trailing"]) == ["a", "b", ""]
    assert row["trimmed"] == "x y"
    assert str(row["short_month"]) == "2025-07-01" and row["bad_day"] is None
    assert row["half"] == 6.3 and row["half_text"] == "6.3%" and row["zero"] is None
    assert str(row["no_zone"]) == "2024-01-01 10:00:00.123000" and str(row["zoned"]) == "2024-01-01 10:00:00"
    assert str(row["stamp"]) == "2025-01-31 08:15:00" and row["short_stamp"] is None
