"""Session settings and shared working folders.

Jobs pin the session time zone to UTC, because wire timestamps carry no zone
and window bounds must not move with the machine's clock settings.  Folders
that a job writes (alert tables, stream checkpoints, staged copies) live under
the cluster's shared checkpoint folder, read from ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings every job relies on; a running session takes each of them.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.json.enablePartialResults": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# Settings that save time but can only be given when a session is first built.
BUILD_SETTINGS = {
    # Noting where in the source each column expression is made takes longer than making it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "ledgerwatch", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", conf.pop("spark.driver.memory", "6g")))
    for key, value in {**RUNTIME_SETTINGS, **BUILD_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings to a session that may have been built elsewhere."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output, from ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage; a job refuses to fall
    back to a machine-local folder there.  In local mode (a developer machine
    or a test) an unset setting is filled with a fresh temporary folder,
    recorded in the session so later calls agree.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = current.get() if current.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="ledgerwatch-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this call, under the shared root."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialized(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back.

    What made it runs once, a lost executor costs a reread, and the planner
    knows its size: a join broadcasts it only under the broadcast limit.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def estimated_size_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a plan, used to gate broadcasts."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))
