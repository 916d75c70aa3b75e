"""Staging of the order extracts: current orders and distinct lines.

* **Current orders**: ``order_header`` keeps, per ``order_id``, the row with the highest
  ``revision`` and then the latest ``modified_ts``; exact copies count once.
* **Distinct lines**: ``order_detail`` keeps one row per ``line_id`` (rows sharing a ``line_id`` are
  identical copies).

Both are aggregations keyed by the order, so the later line-to-order join finds both sides hash
partitioned on ``order_id`` and does not shuffle again. Every other extract is staged unchanged.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starcube.sources.reader import Sources
from starcube.sources.schemas import SOURCE_TABLES


#: The columns of the order extracts that the warehouse's tables are built from.
NEEDED_COLUMNS = {
    "order_header": ("order_id", "order_date", "status", "online", "seller_id", "rate_id", "total_due"),
    "order_detail": ("order_id", "line_id", "product_id", "quantity", "unit_price", "discount"),
}


#: Rows of both order extracts that share a partition. A task sorts and groups its partition in memory.
ROWS_PER_PARTITION = 250_000


def partitions_for(*frames: DataFrame) -> int | None:
    """How many partitions keep a task's share of the frames small, however many rows they have.

    None if all rows fit into one partition; shuffles then take the session's own number.
    """
    rows = sum(frame.count() for frame in frames)
    if rows <= ROWS_PER_PARTITION:
        return None
    return max(math.ceil(rows / ROWS_PER_PARTITION), frames[0].sparkSession.sparkContext.defaultParallelism)


@contextmanager
def shuffles_of(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """What runs inside shuffles into ``partitions`` at least, which stay as small as they are; None changes nothing.

    For groups by several keys, whose rows are combined before the shuffle and so can't be dealt out ahead.
    """
    number, merging = "spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled"
    before = {name: spark.conf.get(name) for name in (number, merging)}
    try:
        if partitions:
            spark.conf.set(number, max(partitions, int(before[number])))
            spark.conf.set(merging, "false")
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def write_buckets(frame: DataFrame, folder: str, key: str, buckets: int | None = None) -> str:
    """Write a table in buckets by ``key``, by default as many as shuffles have partitions; returns its path, which ends in their number."""
    buckets = buckets or int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    path = f"{folder}/{uuid.uuid4().hex}-{buckets}"
    name = f"staged_{uuid.uuid4().hex}"
    frame.repartition(buckets, key).write.bucketBy(buckets, key).option("path", path).saveAsTable(name)
    frame.sparkSession.sql(f"DROP TABLE {name}")  # the catalog's entry alone: the files at the path stay
    return path


def read_buckets(spark: SparkSession, path: str, schema: StructType, key: str) -> DataFrame:
    """A table that ``write_buckets`` has written; joins and groups by ``key`` don't shuffle it."""
    name, buckets = f"staged_{uuid.uuid4().hex}", path.rsplit("-", 1)[1]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{path}'")
    rows = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return rows


def current_orders(order_header: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per order_id: the highest revision, then the latest modification.

    Expressed as ``row_number() = 1`` over the order's rows, which Catalyst plans with a map-side
    window group limit (so repeated rows are cut before the shuffle) and through which it prunes
    columns: a question that needs two header columns reads only those and the ordering columns.
    The output stays hash partitioned on ``order_id``, over ``partitions`` if given.
    """
    if partitions:
        order_header = order_header.repartition(partitions, "order_id")
    w = Window.partitionBy("order_id").orderBy(F.col("revision").desc(), F.col("modified_ts").desc())
    return (
        order_header.withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") == 1)
        .drop("_pick")
    )


def distinct_lines(order_detail: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per line_id.

    Copies of a line share every column, the order id included, so the lines are first hash
    partitioned by ``order_id`` and de-duplicated within that partitioning on
    ``(order_id, line_id)``; the join to current orders then reuses the partitioning, if both have
    the same number of ``partitions``.
    """
    by_order = order_detail.repartition(*([partitions] if partitions else []), "order_id")
    return by_order.dropDuplicates(["order_id", "line_id"])


def staged_frames(sources: Sources | Mapping[str, DataFrame], partitions: int | None = None) -> dict[str, DataFrame]:
    """All twelve staged tables: the two order extracts staged, the other ten unchanged.

    ``partitions`` is what ``partitions_for`` gives for the order extracts, if the caller has asked for it already.
    """
    frames = {t: sources[t] for t in SOURCE_TABLES}
    partitions = partitions or partitions_for(frames["order_header"], frames["order_detail"])
    frames["order_header"] = current_orders(frames["order_header"], partitions)
    frames["order_detail"] = distinct_lines(frames["order_detail"], partitions)
    return frames
