"""The six completeness rules and everything derived from them.

A goal is complete when it has a target date, teams, a parent goal, an
owner, a progress metric (any type but NONE) and a lineage.  The rules are
one ordered list, so flags, counts, label lists and check marks can never
disagree.  Two tests of "missing" exist, chosen by profile: ``sql``, the
strict one of the warehouse reports (only NULL, empty and 'null'), and
``frame``, the loose one of the spreadsheet audit (also 'none', 'nan',
'na' and 'n/a' in any case).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalscope.functions.text import checkmark, has_metric, is_missing, is_missing_loose

# Rule labels in report order, each with the flag column that says it passes.
RULES = (
    ("Target Date", "has_target_date", "target_date"),
    ("Teams", "has_teams", "teams"),
    ("Parent Goal", "has_parent_goal", "parent_goal"),
    ("Owner", "has_owner_set", "owner"),
    ("Progress Type (Metric)", "has_metric", "progress_type"),
    ("Lineage", "has_lineage", "lineage"),
)
FLAG_COLUMNS = tuple(flag for _, flag, _ in RULES)
METRIC_LABEL = "Progress Type (Metric)"

# Profiles: the warehouse reports' strict missing test, or the spreadsheet audit's loose one.
PROFILES = ("sql", "frame")


def is_loose(profile: str) -> bool:
    """Whether a profile uses the loose missing-value test."""
    if profile not in PROFILES:
        raise ValueError(f"profile must be one of {PROFILES}, not {profile!r}")
    return profile == "frame"


def rule_passes(field: str, loose: bool = False) -> Column:
    if field == "progress_type":
        return has_metric(field, loose=loose)
    return ~(is_missing_loose(field) if loose else is_missing(field))


def extra_flag(label: str) -> str:
    """Flag column name for a caller's extra rule, derived from its label."""
    slug = "".join(ch if ch.isalnum() else "_" for ch in label.lower()).strip("_")
    return f"has_extra_{slug}"


def with_rule_flags(
    goals: DataFrame, loose: bool = False, extra_rules: Sequence[tuple[str, Column]] = ()
) -> DataFrame:
    """Add one boolean per rule, ``missing_count`` (0 to 6 plus extras) and ``is_healthy``.

    ``extra_rules`` are (label, passes) pairs a caller adds after the six
    rules; ``passes`` is a boolean column, and a NULL counts as failing.
    """
    flags = {flag: rule_passes(field, loose) for _, flag, field in RULES}
    flags.update({extra_flag(label): F.coalesce(passes, F.lit(False)) for label, passes in extra_rules})
    out = goals.withColumns(flags)
    failures = sum((~F.col(flag)).cast("bigint") for flag in flags)
    return out.withColumns({"missing_count": failures}).withColumn(
        "is_healthy", F.col("missing_count") == 0
    )


def failed_labels(rename: dict[str, str] | None = None, extra_rules: Sequence[tuple[str, Column]] = ()) -> Column:
    """Array of the failed rule labels in rule order, extras last (needs the flag columns)."""
    rename = rename or {}
    named = [(label, flag) for label, flag, _ in RULES] + [(label, extra_flag(label)) for label, _ in extra_rules]
    items = [F.when(~F.col(flag), F.lit(rename.get(label, label))) for label, flag in named]
    return F.array_compact(F.array(*items))


def with_missing_fields(
    goals: DataFrame, loose: bool = False, extra_rules: Sequence[tuple[str, Column]] = ()
) -> DataFrame:
    """Rule flags plus ``missing_fields`` (failed labels in order) and ``is_sane`` (none failed)."""
    flagged = with_rule_flags(goals, loose, extra_rules)
    return flagged.withColumn("missing_fields", failed_labels(extra_rules=extra_rules)).withColumn(
        "is_sane", F.size("missing_fields") == 0
    )


def check_columns() -> list[Column]:
    """One check mark per rule, named like the malformed-goal report."""
    names = {
        "has_target_date": "target_date_check",
        "has_teams": "teams_check",
        "has_parent_goal": "parent_goal_check",
        "has_owner_set": "owner_check",
        "has_metric": "has_metric_check",
        "has_lineage": "has_lineage_check",
    }
    return [checkmark(flag).alias(names[flag]) for flag in FLAG_COLUMNS]
