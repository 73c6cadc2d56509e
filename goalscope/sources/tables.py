"""Named Parquet tables of one data folder.

A data folder holds one Parquet table per name: ``goal_snapshots`` (raw,
all-string export rows), ``goal_responses`` and ``directory_pages`` (landed
API responses), ``roster``, ``approvals``, ``goal_progress`` (percent complete
per goal and run) and the small parameter tables
``objectives``, ``anchors``, ``cohort_teams`` and ``owner_exclusions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SNAPSHOTS = "goal_snapshots"
RESPONSES = "goal_responses"
DIRECTORY = "directory_pages"
ROSTER = "roster"
APPROVALS = "approvals"
PROGRESS = "goal_progress"
OBJECTIVES = "objectives"
ANCHORS = "anchors"
COHORT_TEAMS = "cohort_teams"
OWNER_EXCLUSIONS = "owner_exclusions"

# The fourteen export columns, in file order.
EXPORT_COLUMNS = (
    "created_at", "owner", "goal_key", "target_date", "name", "parent_goal", "sub_goals",
    "tags", "progress_type", "teams", "start_date", "creation_date", "lineage", "entity_id",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
