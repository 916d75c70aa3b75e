"""Partitions of staged orders and lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from starcube.plans.facts import order_lines
from starcube.sources import staging
from tests.builders import dec, sources, ts


def test_more_orders_make_more_partitions_rather_than_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(staging, "ROWS_PER_PARTITION", 50)
    for orders in (100, 400):
        headers = [dict(order_id=i, revision=r, order_date=ts(2012, 1, 1), seller_id=5, modified_ts=ts(2012, 1, r))
                   for i in range(orders) for r in (1, 2)]
        lines = [dict(order_id=i % orders, line_id=i, product_id=1, quantity=1, unit_price=dec(1), discount=dec(0))
                 for i in range(orders * 3)]
        staged = staging.staged_frames(sources(spark, order_header=headers, order_detail=lines + lines[:10]))
        joined = order_lines(staged["order_detail"], staged["order_header"])
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == orders * 3
        assert max(sizes) <= 2 * staging.ROWS_PER_PARTITION
