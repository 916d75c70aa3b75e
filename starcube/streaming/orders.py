"""Keeping the orders fact and the order dimension current as order header rows arrive.

Both maintainers rest on one rule: per order, the row with the highest revision, then the latest
modification, wins; older revisions and exact copies change nothing. That rule is a maximum, so
applying rows in any grouping, or twice, gives the same state as one full build from current
orders.

* :func:`start_fact_orders_stream`: Structured Streaming. A stateful aggregation keyed by
  ``order_id`` (``max_by`` over the revision ordering) keeps one row per order in the checkpointed
  state store; there is no watermark, so rows arriving late, for any date, are never dropped. Each
  micro-batch's updated orders are written by ``foreachBatch`` into a directory named by the batch
  id, overwritten on replay, so a restart from the checkpoint neither loses nor duplicates rows.
* :func:`merge_order_batches`: batch-incremental. Header rows are cut into batches by the day of
  ``modified_ts``; new and changed batches are merged into the stored tables in day order and each
  merge records what it applied, so a rerun applies every remaining batch exactly once.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from starcube.plans import dimensions as D
from starcube.plans import facts as FA
from starcube.plans import members as M
from starcube.plans.conform import conform
from starcube.sources.reader import source_files
from starcube.sources.schemas import SOURCE_SCHEMAS

# Header columns the orders fact and the order dimension are built from.
ORDER_STATE_COLUMNS = ("order_id", "revision", "modified_ts", "seller_id", "order_date", "status",
                       "online", "total_due")


def _join(*parts: str) -> str:
    return "/".join([parts[0].rstrip("/"), *[p.strip("/") for p in parts[1:]]])


def latest_per_order(rows: DataFrame) -> DataFrame:
    """Per order_id the winning row (highest revision, then latest modified_ts), as a batch."""
    w = Window.partitionBy("order_id").orderBy(F.col("revision").desc(), F.col("modified_ts").desc())
    return rows.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")


# ---- continuous ------------------------------------------------------------------------------


def order_updates(stream: DataFrame) -> DataFrame:
    """Streaming aggregation: the current row of every order seen so far (emitted when it changes)."""
    others = [c for c in ORDER_STATE_COLUMNS if c != "order_id"]
    best = F.max_by(F.struct(*others), F.struct("revision", "modified_ts")).alias("_row")
    return stream.select(*ORDER_STATE_COLUMNS).groupBy("order_id").agg(best).select("order_id", "_row.*")


def start_fact_orders_stream(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start maintaining current orders from header files arriving at ``input_path``.

    The path may be a pattern of files or folders. Files are read oldest first. With
    ``available_now`` the query processes what is there and stops; otherwise it keeps running.
    Progress and state live under ``checkpoint_path``.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS["order_header"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(input_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            _join(output_path, f"batch={batch_id}"))

    writer = (
        order_updates(stream).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def land_files(spark: SparkSession, path: str, landing: str) -> str:
    """Copy the files at ``path`` that are new or have changed to folders of their own; returns a pattern of these.

    A file stream reads each path once, so it would miss what is written to a file that it knows.
    """
    log = read_if_there(spark, _join(landing, "_landed"))
    known = {tuple(r) for r in log.collect()} if log is not None else set()
    fresh = [file for file in source_files(spark, path) if file not in known]
    if fresh:
        rows = spark.read.schema(SOURCE_SCHEMAS["order_header"]).parquet(*(name for name, *_ in fresh))
        rows.write.parquet(_join(landing, "files", uuid.uuid4().hex))
        spark.createDataFrame(fresh, "path string, length long, modified string").coalesce(1).write.mode("append").parquet(_join(landing, "_landed"))
    return _join(landing, "files", "*")


def streamed_current_orders(spark: SparkSession, output_path: str) -> DataFrame:
    """Current orders as maintained by the stream: the latest update of each order."""
    updates = spark.read.parquet(output_path)
    w = Window.partitionBy("order_id").orderBy(F.col("_batch").desc())
    return updates.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick", "_batch", "batch")


def fact_orders_with_placeholders(orders: DataFrame, placeholders: DataFrame) -> DataFrame:
    """fact_orders rows of ``orders`` plus the placeholder orders' fact rows."""
    return FA.fact_orders(orders).unionByName(M.placeholder_fact_rows(placeholders))


def dim_order_with_placeholders(orders: DataFrame, placeholders: DataFrame) -> DataFrame:
    return conform(D.dim_order(orders), "dim_order").unionByName(M.placeholder_dim_rows(placeholders))


# ---- batch-incremental -----------------------------------------------------------------------


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def merge_order_batches(
    spark: SparkSession,
    order_header: DataFrame,
    location: str,
    days_per_merge: int | None = None,
) -> str:
    """Merge changed daily batches of ``order_header`` into the stored tables; return their folder.

    The folder holds ``orders`` (the merge state), ``dim_order`` and ``fact_orders``, both with the
    placeholder orders. A batch is the header rows modified on one day; rows without a modification
    time form a batch of their own. The merge log keeps each applied day's number of rows and a hash of
    their versions, and a day is merged again when either differs, so rows that arrive later for an
    applied day count. Merging rows twice changes nothing.

    Batches are merged in day order, ``days_per_merge`` days per merge (all at once when None). Each
    merge writes a new folder and then appends one log row; a merge cut off before that is redone.
    """
    log_path = _join(location, "_merges")
    log = read_if_there(spark, log_path)
    applied: dict = {}
    folder = None
    if log is not None:
        for r in log.orderBy("merged_ns").collect():
            applied.update({d["day"]: (d["rows"], d["versions"]) for d in r["days"]})
            folder = r["folder"]
    day = F.coalesce(F.to_date("modified_ts"), F.lit("0001-01-01").cast("date"))
    rows = order_header.select(*ORDER_STATE_COLUMNS).withColumn("_day", day)
    version = F.xxhash64(*ORDER_STATE_COLUMNS).cast("decimal(38,0)")
    found = rows.groupBy("_day").agg(F.count(F.lit(1)).alias("rows"), F.sum(version).cast("string").alias("versions"))
    days = {r["_day"]: (r["rows"], r["versions"]) for r in found.collect()}
    pending = sorted(d for d, seen in days.items() if applied.get(d) != seen)
    step = days_per_merge or max(len(pending), 1)
    placeholders = M.placeholder_orders(spark)
    for i in range(0, len(pending), step) if pending or folder else [0]:
        chunk = pending[i:i + step]
        batch = rows.where(F.col("_day").isin(chunk)).drop("_day")
        state = spark.read.parquet(_join(folder, "orders")) if folder else None
        merged = latest_per_order(batch if state is None else state.unionByName(batch))
        folder = _join(location, "merged", uuid.uuid4().hex)
        merged.write.parquet(_join(folder, "orders"))
        orders = spark.read.parquet(_join(folder, "orders"))
        dim_order_with_placeholders(orders, placeholders).write.parquet(_join(folder, "dim_order"))
        fact_orders_with_placeholders(orders, placeholders).write.parquet(_join(folder, "fact_orders"))
        spark.createDataFrame(
            [(time.time_ns(), folder, [(d, *days[d]) for d in chunk])],
            "merged_ns long, folder string, days array<struct<day: date, rows: long, versions: string>>",
        ).coalesce(1).write.mode("append").parquet(log_path)
    return folder
