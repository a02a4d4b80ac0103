"""Spark session settings and the shared working folder."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "tardy",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured for the analysis jobs.

    Adaptive query execution is on, so Spark coalesces small shuffle
    partitions, splits skewed join partitions (one seller holds a large
    share of all order lines) and switches a join to broadcast only after
    it has measured the smaller side at run time.  The session time zone
    is UTC so that timestamp parsing never shifts wall-clock values.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    Jobs that write intermediate tables, streaming checkpoints or stage
    outputs without an explicit path put them below this folder.  The
    setting is read from the session; it is an error when it is unset,
    because a machine-local folder would not survive a lost executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder that all executors share"
        )
    return path.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared folder for one job's outputs."""
    return os.path.join(shared_dir(spark), "tardy", *parts)
