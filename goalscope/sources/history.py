"""The stored, typed goal history: one Parquet table partitioned by run.

The loader validates and types every export row with a usable key
(``snapshots.type_goals``), keeps rows whose date or time did not parse in
the table with NULLs there and marks them for review.  A load publishes a
whole new version, so a rerun gives the same table and a failed load changes
nothing.  Partitioning by ``created_at`` lets every "newest run" query prune
to one folder.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goalscope.operators.snapshots import TYPED_COLUMNS, drop_invalid_keys, type_goals
from goalscope.session import materialize
from goalscope.sources.tables import EXPORT_COLUMNS

QUARANTINE_FLAG = "quarantined"

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("created_at", T.StringType()),
        T.StructField("scraped_at", T.TimestampNTZType()),
        T.StructField("owner", T.StringType()),
        T.StructField("goal_key", T.StringType()),
        T.StructField("target_date", T.DateType()),
        T.StructField("goal_name", T.StringType()),
        T.StructField("parent_goal", T.StringType()),
        T.StructField("sub_goals_array", T.ArrayType(T.StringType())),
        T.StructField("tags_array", T.ArrayType(T.StringType())),
        T.StructField("progress_type", T.StringType()),
        T.StructField("teams_array", T.ArrayType(T.StringType())),
        T.StructField("start_date", T.DateType()),
        T.StructField("creation_date", T.TimestampNTZType()),
        T.StructField("lineage", T.StringType()),
        T.StructField("entity_id", T.StringType()),
        T.StructField("has_target_date", T.BooleanType()),
        T.StructField("has_lineage", T.BooleanType()),
        T.StructField("has_entity_id", T.BooleanType()),
        T.StructField("has_metric", T.BooleanType()),
        T.StructField("health_status", T.StringType()),
        T.StructField(QUARANTINE_FLAG, T.BooleanType()),
    ]
)


def typed_rows(raw: DataFrame, on_error: str = "null") -> DataFrame:
    """Typed history rows plus the quarantine flag, in table order."""
    typed = type_goals(raw, on_error).withColumnRenamed("_bad_parse", QUARANTINE_FLAG)
    return typed.select(*TYPED_COLUMNS, QUARANTINE_FLAG)


PUBLISHED_SCHEMA = "version bigint, created_at string, load string, fingerprint string"


def _newest_version(spark: SparkSession, path: str) -> DataFrame:
    """The newest version's runs and one row without a run, which an empty version has too."""
    try:
        versions = spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{path}/published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], PUBLISHED_SCHEMA)
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == F.lit(newest))


def published_runs(spark: SparkSession, path: str) -> DataFrame:
    """The newest version's runs, each with the load that wrote it; empty before the first load."""
    return _newest_version(spark, path).where("created_at is not null")


def _fingerprints(raw: DataFrame) -> DataFrame:
    """One value per run that changes with any of its rows, whatever their order."""
    code = F.xxhash64(*EXPORT_COLUMNS)
    # Halves can be added up for billions of rows.
    parts = F.count(F.lit(1)), F.sum(F.shiftright(code, 32)), F.sum(code.bitwiseAND(F.lit(0xFFFFFFFF)))
    return drop_invalid_keys(raw).groupBy("created_at").agg(F.concat_ws("/", *parts).alias("fingerprint"))


def publish_history(raw: DataFrame, path: str, on_error: str = "null") -> str:
    """Make the typed rows of ``raw`` the newest version of the history at ``path``.

    Only runs whose rows changed are written.  The version counts once its list
    of runs has been published as one small file, so readers see the version
    before until then, also if the load fails.  Earlier versions' files stay.
    One load runs at a time.

    ``on_error="fail"`` makes an unparsable date or time fail the load
    instead of quarantining the row.
    """
    spark, load = raw.sparkSession, f"load-{uuid.uuid4().hex}"
    before = _newest_version(spark, path)
    version = (before.agg(F.max("version")).first()[0] or 0) + 1
    known = before.select("created_at", "fingerprint", "load")
    runs = materialize(_fingerprints(raw).join(known, ["created_at", "fingerprint"], "left"))
    # One value for each export run.
    changed = [r["created_at"] for r in runs.where("load is null").select("created_at").collect()]
    # Rebalancing on the run lets adaptive execution cut each run into
    # partitions near the advisory size (splitting large runs, merging small
    # ones) before the partitioned write, so a run gets a few right-sized
    # files instead of one small file from every input task.
    rows = typed_rows(raw.where(F.col("created_at").isin(changed)).hint("rebalance", "created_at"), on_error)
    rows.withColumn("load", F.lit(load)).write.mode("append").partitionBy("load", "created_at").parquet(f"{path}/loads")
    listed = runs.select(F.lit(version).cast("bigint").alias("version"), "created_at", F.coalesce("load", F.lit(load)).alias("load"), "fingerprint")
    mark = spark.createDataFrame([(version, None, None, None)], PUBLISHED_SCHEMA)
    listed.unionByName(mark).coalesce(1).write.mode("append").parquet(f"{path}/published")
    return path


def read_published(spark: SparkSession, path: str, include_flag: bool = False) -> DataFrame:
    """The newest version of a published history."""
    # One row for each export run, which prunes the folders that are read.
    loads = published_runs(spark, path).groupBy("load").agg(F.collect_list("created_at").alias("runs")).collect()
    listed = reduce(Column.__or__, [(F.col("load") == r["load"]) & F.col("created_at").isin(r["runs"]) for r in loads], F.lit(False))
    stored = spark.read.schema(T.StructType([*HISTORY_SCHEMA.fields, T.StructField("load", T.StringType())])).parquet(f"{path}/loads")
    return _history_columns(stored.where(listed), include_flag)


def read_history(spark: SparkSession, path: str, include_flag: bool = False) -> DataFrame:
    """Typed rows that a stream appended to ``path``, with their declared schema (the run stamp stays text)."""
    return _history_columns(spark.read.schema(HISTORY_SCHEMA).parquet(path), include_flag)


def _history_columns(stored: DataFrame, include_flag: bool) -> DataFrame:
    return stored.select(*TYPED_COLUMNS, *([QUARANTINE_FLAG] if include_flag else []))
