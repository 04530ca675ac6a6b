"""Spark session settings for the library's jobs.

On a cluster the session normally comes from the platform; ``configure``
only fills in settings the jobs rely on when they are unset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are planned for. Adaptive execution re-plans joins and
# coalesces partitions at run time and splits skewed join partitions, which
# matters because one product and its seller hold a large share of item lines.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "shoplens", master: str | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``master`` is only needed outside a cluster launcher, for example
    ``local[8]`` in tests. The web UI is switched off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **RECOMMENDED_CONF, **(extra or {})}
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` of the session. Where that is unset, a
    folder under ``spark.sql.warehouse.dir`` serves, which all executors share.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_stages"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured


# Folders of intermediate tables that this process has named and not yet removed.
_made: list[str] = []


def scratch_path(spark: SparkSession, name: str) -> str:
    """The path of a new sub-folder of the checkpoint folder for a job's own tables.

    Nothing is created here; whoever writes to the path does that through Spark.
    """
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    _made.append(path)
    return path


def drop_stages(spark: SparkSession) -> int:
    """Delete the intermediate tables that this process has made; returns how many folders went.

    Call it once the results derived from them are written or collected:
    DataFrames built on the deleted tables can no longer be read.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    dropped = 0
    while _made:
        path = jvm.org.apache.hadoop.fs.Path(_made.pop())
        dropped += bool(path.getFileSystem(conf).delete(path, True))
    return dropped
