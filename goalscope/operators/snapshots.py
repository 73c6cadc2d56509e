"""Snapshot history: choosing runs, validating keys and typing raw rows.

Every export run writes one snapshot; all of its rows carry the run's
``created_at`` stamp.  "Latest" means the rows of the newest run overall,
never the newest row per goal: a goal missing from the newest run is gone.
The newest stamp is found with one aggregate over the stamp column only and
then applied as a literal filter, so it reaches the Parquet scan as a pushed
filter (and prunes partitions when the history is partitioned by run).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalscope.functions.text import (
    METRIC_NONE,
    STRICT_SENTINELS,
    clean_or_null,
    has_metric,
    is_missing,
    parse_day,
    parse_stamp,
    present,
    read_creation_time,
    read_day,
    utrim,
)
from goalscope.sources.tables import EXPORT_COLUMNS


def newest_stamp(raw: DataFrame) -> str | None:
    """The greatest run stamp over all rows (compared as text, invalid keys included)."""
    return raw.agg(F.max("created_at").alias("m")).first()["m"]


def newest_stamps(raw: DataFrame, n: int) -> list[str]:
    """The ``n`` greatest distinct run stamps; a run is one value, so this stays small."""
    rows = raw.select("created_at").distinct().orderBy(F.desc("created_at")).limit(n).collect()
    return [r["created_at"] for r in rows]


def drop_invalid_keys(raw: DataFrame) -> DataFrame:
    """Rows whose goal key is usable; values unchanged, repeats kept."""
    return raw.where(present("goal_key"))


def latest_snapshot(raw: DataFrame, stamp: str | None = None) -> DataFrame:
    """Rows of the newest run with a usable key, unchanged and with repeats."""
    stamp = newest_stamp(raw) if stamp is None else stamp
    return drop_invalid_keys(raw.where(F.col("created_at") == F.lit(stamp)))


def with_clean_key(df: DataFrame) -> DataFrame:
    """Replace the goal key by its trimmed form."""
    return df.withColumn("goal_key", utrim("goal_key"))


def dedupe_goals(latest: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per trimmed key: the least by (parent_goal, name, owner), NULLs last.

    Adds ``copies``, the number of rows that shared the key.  Hierarchy
    operators need one row per key; reports keep the repeats.  Written as a
    grouped ``min`` over a struct whose leading fields are the sort keys, so
    a key repeated across many rows is combined map-side before the shuffle.
    ``by`` adds grouping columns, such as the run stamp for one row per key
    and run.
    """
    keyed = with_clean_key(latest)
    rest = [c for c in keyed.columns if c != "goal_key" and c not in by]
    order, sorts = [], ("parent_goal", "name", "owner")
    for c in sorts:
        order += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(f"_sort_{c}")]
    best = F.min(F.struct(*order, *[F.col(c) for c in rest if c not in sorts])).alias("_best")
    grouped = keyed.groupBy(*by, "goal_key").agg(best, F.count(F.lit(1)).alias("copies"))
    return grouped.select(*by, "goal_key", *[F.col(f"_best._sort_{c}" if c in sorts else f"_best.{c}").alias(c) for c in rest], "copies")


def dedupe_latest_goals(latest: DataFrame) -> DataFrame:
    return dedupe_goals(latest).select(
        "goal_key",
        clean_or_null("parent_goal").alias("parent_goal"),
        utrim("name").alias("name"),
        utrim("owner").alias("owner"),
        "copies",
    )


def presence_flags(latest: DataFrame) -> DataFrame:
    return latest.select(
        "created_at",
        utrim("goal_key").alias("goal_key"),
        present("target_date").alias("has_target_date"),
        present("lineage").alias("has_lineage"),
        present("entity_id").alias("has_entity_id"),
        has_metric("progress_type").alias("has_metric"),
    )


def strict_health(df: DataFrame, name_col: str = "name") -> DataFrame:
    """Add ``health_status``: needs name, target date, owner, lineage, teams and ATTACHED_METRIC."""
    healthy = (
        present(name_col)
        & present("target_date")
        & present("owner")
        & present("lineage")
        & present("teams")
        & (utrim("progress_type") == F.lit("ATTACHED_METRIC"))
    )
    return df.withColumn(
        "health_status", F.when(healthy, F.lit("healthy")).otherwise(F.lit("needs_attention"))
    )


def strict_health_status(latest: DataFrame) -> DataFrame:
    return strict_health(latest).select(utrim("goal_key").alias("goal_key"), "health_status")


def status_counts(latest: DataFrame) -> DataFrame:
    """Goals per strict status plus a total row with a NULL status, also when there are no goals."""
    counts = strict_health(latest).rollup("health_status").agg(F.count(F.lit(1)).alias("goals"))
    zero = latest.sparkSession.range(1).select(F.lit(None).cast("string").alias("health_status"), F.lit(0).cast("bigint").alias("goals"))
    return counts.unionByName(zero).groupBy("health_status").agg(F.sum("goals").alias("goals"))


TYPED_COLUMNS = (
    "created_at", "scraped_at", "owner", "goal_key", "target_date", "goal_name", "parent_goal",
    "sub_goals_array", "tags_array", "progress_type", "teams_array", "start_date",
    "creation_date", "lineage", "entity_id", "has_target_date", "has_lineage", "has_entity_id",
    "has_metric", "health_status",
)


def type_goals(raw: DataFrame, on_error: str = "null") -> DataFrame:
    """The typed projection of raw export rows with a usable key.

    Adds ``_bad_parse``: true when a present date, time or stamp did not
    parse.  With ``on_error="null"`` such rows carry NULL there (the loader
    quarantines them); with ``on_error="fail"`` the first such row fails
    the query, as a strict warehouse load would.
    """
    if on_error not in ("null", "fail"):
        raise ValueError(f"on_error must be 'null' or 'fail', not {on_error!r}")
    # Several columns need the same field trimmed, tested or parsed, so each of these steps is a projection of its own.
    text, has = lambda c: F.col(f"_text_{c}"), lambda c: F.col(f"_has_{c}")
    fields = [c for c in EXPORT_COLUMNS if c != "created_at"]
    trimmed = drop_invalid_keys(raw).select("created_at", *fields, *[utrim(c).alias(f"_text_{c}") for c in fields])
    tested = trimmed.withColumns({f"_has_{c}": text(c).isNotNull() & ~text(c).isin(*STRICT_SENTINELS) for c in fields})
    parsed = tested.withColumns({
        "_scraped_at": parse_stamp("created_at"),
        "_target_date": F.when(has("target_date"), read_day(text("target_date"))),
        "_start_date": F.when(has("start_date"), read_day(text("start_date"))),
        "_creation_date": F.when(has("creation_date"), read_creation_time(text("creation_date"))),
    })
    healthy = (
        has("name") & has("target_date") & has("owner") & has("lineage") & has("teams")
        & (text("progress_type") == F.lit("ATTACHED_METRIC"))
    )
    unread = [has(c) & F.col(f"_{c}").isNull() for c in ("target_date", "start_date", "creation_date")]
    kept_or_null = lambda c: F.when(has(c), F.col(c)).alias(c)
    items = lambda c: F.when(has(c), F.split(c, ";")).otherwise(F.array().cast("array<string>"))
    typed = parsed.select(
        "created_at",
        F.col("_scraped_at").alias("scraped_at"),
        text("owner").alias("owner"),
        text("goal_key").alias("goal_key"),
        F.col("_target_date").alias("target_date"),
        text("name").alias("goal_name"),
        kept_or_null("parent_goal"),
        items("sub_goals").alias("sub_goals_array"),
        items("tags").alias("tags_array"),
        text("progress_type").alias("progress_type"),
        items("teams").alias("teams_array"),
        F.col("_start_date").alias("start_date"),
        F.col("_creation_date").alias("creation_date"),
        kept_or_null("lineage"),
        kept_or_null("entity_id"),
        has("target_date").alias("has_target_date"),
        has("lineage").alias("has_lineage"),
        has("entity_id").alias("has_entity_id"),
        (has("progress_type") & (text("progress_type") != F.lit(METRIC_NONE))).alias("has_metric"),
        F.when(healthy, F.lit("healthy")).otherwise(F.lit("needs_attention")).alias("health_status"),
        reduce(Column.__or__, unread, F.col("_scraped_at").isNull()).alias("_bad_parse"),
    )
    if on_error == "fail":
        failure = F.raise_error(F.concat(F.lit("unparsable date or time in goal "), F.col("goal_key")))
        typed = typed.withColumn("_bad_parse", F.when(F.col("_bad_parse"), failure).otherwise(F.lit(False)))
    return typed


def retain_snapshots(raw: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Rows whose run lies in [as_of - days, as_of]; nothing is deleted.

    ``as_of`` is a zone-less wall-clock time: a Column, or text such as
    '2025-06-26 08:00:00'.
    """
    ts = parse_stamp("created_at")
    start = F.lit(as_of).cast("timestamp_ntz") - F.make_interval(days=F.lit(days))
    end = F.lit(as_of).cast("timestamp_ntz")
    # Stamps begin with their date, so a range of dates, a day wider at both ends, can be tested on the stored text.
    day = lambda t, off: F.date_format(F.date_add(t.cast("date"), off), "yyyyMMdd")
    near = (F.col("created_at") >= day(start, -1)) & (F.col("created_at") < day(end, 2))
    return raw.where(near & (ts >= start) & (ts <= end))


def snapshot_history(raw: DataFrame, n: int = 10) -> DataFrame:
    """Goal rows with a usable key per run, for the ``n`` newest runs."""
    per_run = drop_invalid_keys(raw).groupBy("created_at").agg(F.count(F.lit(1)).alias("okr_count"))
    return (
        per_run.withColumn("scraped_at", parse_stamp("created_at"))
        .orderBy(F.desc("created_at"))
        .limit(n)
    )


def goal_lifespans(raw: DataFrame) -> DataFrame:
    """First and last run per trimmed key, the number of runs, and presence in the newest run."""
    newest = newest_stamp(raw)
    spans = (
        with_clean_key(drop_invalid_keys(raw))
        .groupBy("goal_key")
        .agg(
            F.min("created_at").alias("first_run"),
            F.max("created_at").alias("last_run"),
            F.count_distinct("created_at").alias("runs"),
        )
    )
    return spans.withColumn("in_latest", F.col("last_run") == F.lit(newest))


def _bad_day(c: str):
    return present(c) & parse_day(c).isNull()


def snapshot_quality_checks(raw: DataFrame) -> DataFrame:
    """Per run: rows, invalid keys, repeated rows, duplicate keys, bad dates and files.

    Exact repeats are looked for among rows whose hash repeats within a run, so
    only those few are shuffled with all their columns.
    """
    base = raw.groupBy("created_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_missing("goal_key")).alias("invalid_keys"),
        F.count_if(_bad_day("target_date") | _bad_day("start_date")).alias("bad_dates"),
        F.count_distinct("source_file").alias("files"),
    )
    hashed = raw.withColumn("_hash", F.xxhash64(*raw.columns))
    again = hashed.groupBy("created_at", "_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    repeats = (
        hashed.join(again, ["created_at", "_hash"], "left_semi")
        .groupBy(*raw.columns)
        .agg((F.count(F.lit(1)) - 1).alias("more"))
        .groupBy("created_at")
        .agg(F.sum("more").alias("repeated_rows"))
    )
    dup_keys = (
        with_clean_key(drop_invalid_keys(raw))
        .groupBy("created_at", "goal_key")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .groupBy("created_at")
        .agg(F.count(F.lit(1)).alias("duplicate_keys"))
    )
    return (
        base.join(repeats, "created_at", "left")
        .join(dup_keys, "created_at", "left")
        .select(
            "created_at", "rows", "invalid_keys",
            F.coalesce("repeated_rows", F.lit(0)).cast("bigint").alias("repeated_rows"),
            F.coalesce("duplicate_keys", F.lit(0)).cast("bigint").alias("duplicate_keys"),
            "bad_dates", "files",
        )
    )


def newest_file(raw: DataFrame) -> tuple[str, object]:
    """(source_file, landed_at) of the file that landed last; ties go to the greatest name."""
    best = raw.agg(F.max(F.struct("landed_at", "source_file")).alias("b")).first()["b"]
    if best is None:
        raise ValueError("no export file has landed")
    return best["source_file"], best["landed_at"]


def newest_file_rows(raw: DataFrame) -> DataFrame:
    name, _ = newest_file(raw)
    return raw.where(F.col("source_file") == F.lit(name))


def newest_export_file(raw: DataFrame) -> DataFrame:
    """One row: the newest file, when it landed, its least run stamp and its row count."""
    name, _ = newest_file(raw)
    return (
        raw.where(F.col("source_file") == F.lit(name))
        .groupBy("source_file")
        .agg(
            F.max("landed_at").alias("landed_at"),
            F.min("created_at").alias("created_at"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
