"""Session settings and shared storage locations.

Operators never pick a machine-local folder on a cluster: iterative jobs cut
their lineage with reliable checkpoints in the folder the cluster names in
``spark.checkpoint.dir``, and jobs that write tables put them under a fresh
sub-folder of that shared location unless the caller passes a path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the operators are written for: adaptive execution re-plans joins
# from measured sizes (broadcasting only sides under the threshold) and
# splits skewed partitions; ANSI mode stays on so bad casts fail loudly
# unless an operator uses a try_* form on purpose.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "goalscope") -> SparkSession:
    """A session for local runs and tests; clusters pass their own settings."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; set a private one only on a local master."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="goalscope-ckpt-"))
    return sc.getCheckpointDir()


def shared_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint location."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/goalscope-out/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    The result's lineage starts at the checkpoint, so plans stay short in
    iterative jobs and a lost executor re-reads files instead of
    recomputing earlier steps.  (Persisting before the checkpoint was
    measured to be slower for the small per-level frames of tree walks.)
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
