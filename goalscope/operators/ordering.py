"""Global positions without a one-partition window.

``row_number()`` over an un-partitioned window moves every row into one
task.  Here rows are range-partitioned on the sort key and sorted inside
each partition; a per-partition count (one row per partition) gives each
partition its offset, and a row's position is that offset plus its place
inside the partition.  The partitioned rows are checkpointed first, so the
ids that encode "place inside the partition" are read back identically by
both uses and survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalscope.session import checkpoint_root, materialize


def number_rows(
    df: DataFrame, order: list[Column], out: str = "number", descending: list[bool] | None = None
) -> DataFrame:
    """Add a 1-based position by the ``order`` expressions (ascending unless ``descending``).

    Ties get distinct consecutive positions in an arbitrary but stable order,
    so callers pass a key that is unique (or do not care about tie order).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumns({f"_ord{i}": c for i, c in enumerate(order)})
    descending = descending or [False] * len(order)
    ord_cols = [
        F.col(f"_ord{i}").desc() if down else F.col(f"_ord{i}").asc()
        for i, down in enumerate(descending)
    ]
    placed = (
        keyed.repartitionByRange(parts, *ord_cols)
        .sortWithinPartitions(*ord_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = placed.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0)))
    # One row per partition: bounded by the partition count, safe to broadcast.
    numbered = placed.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
    position = F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1
    return numbered.withColumn(out, position.cast("bigint")).drop(
        "_pid", "_mid", "_offset", "_first", *[f"_ord{i}" for i in range(len(order))]
    )


def dense_rank_desc(df: DataFrame, value: str, out: str = "rank") -> DataFrame:
    """Dense rank by ``value`` descending (1 = greatest), computed on distinct values.

    The distinct values of a count are far fewer than the rows, so only they
    are numbered; the ranks are joined back on the value.
    """
    values = df.select(value).distinct()
    ranked = number_rows(values, [F.col(value)], out, descending=[True])
    return df.join(ranked, value, "inner")


def running_total(df: DataFrame, order: list[Column], value: str, out: str) -> DataFrame:
    """Add the sum of ``value`` over all rows before each row, in the ``order`` of unique expressions.

    As in ``number_rows`` each range of the order is summed by itself, and the
    ranges before it give its start.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = materialize(df.repartitionByRange(parts, *order).withColumn("_pid", F.spark_partition_id()))
    before = lambda window: F.coalesce(F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per partition: bounded by the partition count, safe to broadcast.
    sums = placed.groupBy("_pid").agg(F.sum(value).alias(value)).select("_pid", before(Window.orderBy("_pid")).alias("_start"))
    inside = placed.withColumn(out, before(Window.partitionBy("_pid").orderBy(*order)))
    return inside.join(F.broadcast(sums), "_pid").withColumn(out, F.col(out) + F.col("_start")).drop("_pid", "_start")
