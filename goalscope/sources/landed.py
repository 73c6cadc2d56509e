"""Landed files as they arrive from the export and crawl steps.

Exports land as CSV files in a folder, the roster as a CSV file, and the
crawl as JSON lines: one line per goal request (``request_key``,
``fetched_at`` and the ``data`` document) and one per directory page.
Every reader declares its schema, so no pass over the data is spent on
inference and a malformed document gives NULL branches instead of a shifted
schema.  ``register_views`` publishes the raw, typed, latest and roster
tables under fixed names for ad-hoc SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalscope.operators import snapshots
from goalscope.operators.roster import team_goals
from goalscope.sources.exports import CSV_READ_OPTIONS, scan_export

ROSTER_SCHEMA = "team string, name string, role string"

_EDGES_OF = "struct<edges: array<struct<node: struct<{}>>>>"

GOAL_SCHEMA = (
    "struct<id: string, key: string, name: string, archived: boolean, targetDate: string, "
    "startDate: string, creationDate: string, owner: struct<pii: struct<name: string>>, "
    "progress: struct<type: string>, parentGoal: struct<key: string>, "
    f"subGoals: {_EDGES_OF.format('key: string, archived: boolean')}, "
    f"tags: {_EDGES_OF.format('name: string')}, "
    f"teamsV2: {_EDGES_OF.format('name: string')}, "
    f"customFields: {_EDGES_OF.format('values: ' + _EDGES_OF.format('value: string'))}>"
)

RESPONSE_SCHEMA = f"request_key string, fetched_at timestamp_ntz, data struct<goal: {GOAL_SCHEMA}>"

DIRECTORY_SCHEMA = (
    "page_id bigint, fetched_at timestamp_ntz, "
    f"response struct<data: struct<goalTqlFullHierarchy: {_EDGES_OF.format('key: string')}>>"
)

VIEW_NAMES = ("goal_snapshots", "goals_typed", "goals_latest", "goals_with_teams", "team_roster")

# Fetch times in landed JSON carry microseconds and no zone; writers use the
# same options so a round trip keeps every digit.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
JSON_WRITE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def newest_landed_file(spark: SparkSession, folder: str, pattern: str = "export-*.csv") -> str:
    """Path of the most recently modified file matching ``pattern`` under ``folder``.

    Only the file listing is read (the ``binaryFile`` source skips file
    contents when they are not selected); ties on modification time go to
    the greatest path.  No matching file is an error.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "modificationTime")
    )
    best = listing.agg(F.max(F.struct("modificationTime", "path")).alias("b")).first()["b"]
    if best is None:
        raise FileNotFoundError(f"no file matching {pattern!r} under {folder}")
    return best["path"]


def scan_newest_export(spark: SparkSession, folder: str, pattern: str = "export-*.csv") -> DataFrame:
    """The rows of the newest landed export, read by header name."""
    path = newest_landed_file(spark, folder, pattern)
    return scan_export(spark, path).withColumn("source_file", F.lit(path))


def scan_roster(spark: SparkSession, path: str) -> DataFrame:
    """The team roster CSV as (team, name, role) strings, padding kept (names match as text)."""
    return spark.read.schema(ROSTER_SCHEMA).options(**CSV_READ_OPTIONS).csv(path)


def scan_goal_responses(spark: SparkSession, path: str) -> DataFrame:
    """Landed goal responses (JSON lines) with the declared document schema."""
    return spark.read.schema(RESPONSE_SCHEMA).options(**JSON_OPTIONS).json(path)


def scan_directory_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed directory pages (JSON lines) listing the crawl's seed keys."""
    return spark.read.schema(DIRECTORY_SCHEMA).options(**JSON_OPTIONS).json(path)


def register_views(raw: DataFrame, roster: DataFrame) -> tuple[str, ...]:
    """Publish temporary views: raw rows, typed rows, the typed newest run, that run with teams, and the roster."""
    stamp = snapshots.newest_stamp(raw)
    raw.createOrReplaceTempView("goal_snapshots")
    snapshots.type_goals(raw).drop("_bad_parse").createOrReplaceTempView("goals_typed")
    latest = snapshots.type_goals(snapshots.latest_snapshot(raw, stamp)).drop("_bad_parse")
    latest.createOrReplaceTempView("goals_latest")
    team_goals(latest, roster).createOrReplaceTempView("goals_with_teams")
    roster.createOrReplaceTempView("team_roster")
    return VIEW_NAMES
