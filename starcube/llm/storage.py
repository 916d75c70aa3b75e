"""Reading the extract tables and cutting lineage through tables in the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.session import work_location


#: Bytes of rows that Python workers get at a time. Texts are long, so a count of rows doesn't bound them.
BATCH_BYTES = 8 << 20
#: Bytes of compressed files up to which a table is broadcast.
SMALL_BYTES = 32 << 20


def bound_batches(spark: SparkSession) -> None:
    """Keeps the session's Arrow batches small, so that a worker's memory doesn't depend on the texts' length."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def apart(frame: DataFrame, text: str = "text") -> DataFrame:
    """``row``, a struct of the other columns, whatever their names, and ``text``."""
    return frame.select(F.struct(*(frame[c] for c in frame.columns if c != text)).alias("row"), frame[text].alias("text"))


def together(frame: DataFrame, columns: list[str], text: str = "text") -> DataFrame:
    """The columns that ``apart`` has taken apart, in their order."""
    return frame.select(*(F.col("text").alias(c) if c == text else F.col("row")[c].alias(c) for c in columns))


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def staged(frame: DataFrame, name: str) -> DataFrame:
    """The same rows, written once to the shared work folder and read back.

    A later read survives the loss of any executor, rows are never computed twice, and Spark knows
    the true size of what it joins. Every call writes to a folder of its own.
    """
    spark = frame.sparkSession
    bound_batches(spark)
    path = work_location(spark, "llm", name, uuid.uuid4().hex)
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def bucketed(frame: DataFrame, name: str, key: str) -> DataFrame:
    """Like ``staged``, but dealt out by ``key`` as shuffles are: grouping by it doesn't move the rows again."""
    spark = frame.sparkSession
    bound_batches(spark)
    own = f"{name}_{uuid.uuid4().hex}"
    path = work_location(spark, "llm", name, own)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    frame.write.option("compression", "zstd").option("path", path).bucketBy(buckets, key).saveAsTable(own)
    rows = spark.table(own)
    spark.sql(f"DROP TABLE {own}")  # the catalog's entry alone: files at a path of their own stay
    return rows


def small(frame: DataFrame, size: int = SMALL_BYTES) -> DataFrame:
    """Marks a table that ``staged`` returned for broadcast if its files are small; Spark shuffles larger ones."""
    files = frame.select("_metadata.file_path", "_metadata.file_size").distinct()
    return F.broadcast(frame) if (files.agg(F.sum("file_size")).first()[0] or 0) <= size else frame
