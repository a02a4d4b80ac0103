"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from tardy.session import job_dir


def saved(df: DataFrame) -> DataFrame:
    """Write a table to a new folder below `spark.checkpoint.dir` and return it as read from there.

    This cuts the lineage: a lost executor costs the tasks it was running, not the steps before them.
    """
    path = job_dir(df.sparkSession, "llm", uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
