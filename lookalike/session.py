"""Session settings and the shared work folder.

Jobs in this package cut long lineage by writing tables (``materialize``) and
keep intermediate tables (document collections, streaming progress) under the
folder that the cluster names in ``spark.checkpoint.dir``.  On a cluster that folder
must be shared storage (HDFS, S3, GCS, ...).  Only in local mode, where every
task runs on this machine, do we create a fresh temporary folder when the
setting is missing.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job of this package expects; callers may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Create (or get) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName("lookalike")
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if master.startswith("local"):
        # In local mode every task runs inside the driver; Spark's 1g default spills early.
        settings["spark.driver.memory"] = "8g"
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one up only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "checkpoints and job tables survive the loss of an executor"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lookalike-checkpoints-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex}")


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and read it back.

    Its shuffle files go once the table stands; otherwise they stay on the
    executors' disks until the Java garbage collector finds them unused.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(folder)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and read it back.

    Used for tables that feed several branches of one job (an edge table feeds
    both thresholds, the popularity join and the scoring) and for the state of
    iterative jobs.  Writing a table computes its input once (an RDD checkpoint
    would compute it twice unless cached), cuts the lineage, and survives the
    loss of any executor.
    """
    return write_table(df, work_folder(df.sparkSession, "table"))
