"""Session helpers: the shared work location and Spark settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def work_location(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint directory the cluster names in ``spark.checkpoint.dir``.

    Jobs that stage or publish tables write there, so every executor sees the same files. The
    setting is read from the session; a job fails clearly when neither the setting nor a
    checkpoint directory on the context is present.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; it must name a folder shared by the cluster")
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])
