"""The streamed and the incrementally merged orders equal a full build, across restarts and replays."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starcube import jobs
from starcube.plans import members as M
from starcube.plans.warehouse import Warehouse
from starcube.sources.reader import read_source
from starcube.streaming import orders as S
from tests.compare import assert_same_rows


def test_stream_restart_without_loss_or_duplication(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    header = read_source(spark, source, "order_header")
    inbox = os.path.join(scratch, "inbox")
    cut = F.to_date("modified_ts") < F.lit("2013-01-01")
    header.where(cut).write.parquet(os.path.join(inbox, "part1"))
    kwargs = dict(output_path=os.path.join(scratch, "out"), checkpoint_path=os.path.join(scratch, "ckpt"))
    S.start_fact_orders_stream(spark, os.path.join(inbox, "*"), **kwargs).awaitTermination()
    header.where(~cut).write.parquet(os.path.join(inbox, "part2"))
    S.start_fact_orders_stream(spark, os.path.join(inbox, "*"), **kwargs).awaitTermination()
    S.start_fact_orders_stream(spark, os.path.join(inbox, "*"), **kwargs).awaitTermination()
    streamed = S.fact_orders_with_placeholders(
        S.streamed_current_orders(spark, kwargs["output_path"]), M.placeholder_orders(spark))
    expected = Warehouse.from_sources(spark, source).table("fact_orders")
    assert_same_rows([tuple(r) for r in streamed.collect()], [tuple(r) for r in expected.collect()])


def test_stream_job_reads_files_and_folders_and_resumes(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    header = read_source(spark, source, "order_header")
    folder = os.path.join(scratch, "extract")
    late = F.to_date("modified_ts") >= F.lit("2013-01-01")
    header.where(~late).write.parquet(os.path.join(folder, "order_header.parquet"))
    assert jobs.stream_fact_orders(spark, folder).count() < jobs.stream_fact_orders(spark, source).count()
    header.where(late).write.mode("append").parquet(os.path.join(folder, "order_header.parquet"))
    expected = [tuple(r) for r in Warehouse.from_sources(spark, source).table("fact_orders").collect()]
    assert_same_rows([tuple(r) for r in jobs.stream_fact_orders(spark, folder).collect()], expected)
    assert_same_rows([tuple(r) for r in jobs.stream_fact_orders(spark, source).collect()], expected)


def test_incremental_merge_equals_full_build(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    header = read_source(spark, source, "order_header")
    location = os.path.join(scratch, "merge")
    S.merge_order_batches(spark, header.where("modified_ts < '2012-06-01'"), location)
    folder = S.merge_order_batches(spark, header, location, days_per_merge=600)
    assert S.merge_order_batches(spark, header, location) == folder  # a replay merges nothing
    warehouse = Warehouse.from_sources(spark, source)
    for table in ("dim_order", "fact_orders"):
        stored = spark.read.parquet(os.path.join(folder, table))
        assert_same_rows([tuple(r) for r in stored.collect()], [tuple(r) for r in warehouse.table(table).collect()])


def test_a_later_revision_of_an_applied_day_wins(spark, data_dir, scratch):
    header = read_source(spark, os.path.join(data_dir, "sf0.001"), "order_header")
    first = header.where("status = 1 and modified_ts is not null").orderBy('order_id').limit(1)
    again = first.withColumn("revision", (F.col("revision") + 1).cast("short")).withColumn("status", F.lit(5))
    S.merge_order_batches(spark, first, scratch)
    folder = S.merge_order_batches(spark, first.unionByName(again), scratch)
    assert [r.status for r in spark.read.parquet(os.path.join(folder, "orders")).collect()] == [5]


def test_stream_reads_a_file_again_after_it_was_rewritten(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    rows = pq.read_table(os.path.join(source, "order_header.parquet"))
    path = os.path.join(scratch, "order_header.parquet")
    pq.write_table(rows.slice(0, 100), path)
    pq.write_table(rows, f"{path}.old")  # not the extract
    assert jobs.stream_fact_orders(spark, scratch).where("order_id >= 0").count() == len(set(rows["order_id"][:100].to_pylist()))
    pq.write_table(rows, path)
    expected = Warehouse.from_sources(spark, source).table("fact_orders")
    assert_same_rows([tuple(r) for r in jobs.stream_fact_orders(spark, scratch).collect()], [tuple(r) for r in expected.collect()])
