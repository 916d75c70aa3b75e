"""The facts kept night by night equal full builds from the rows known so far."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starcube.plans.model import FACTS
from starcube.plans.warehouse import Warehouse
from starcube.sources.reader import Sources
from starcube.sources.staging import current_orders, distinct_lines
from starcube.streaming.nightly import Lookups, NightlyFacts
from tests.builders import dec, sources, ts
from tests.compare import assert_same_rows


def _full(spark, given, night=None):
    """The three facts built from the header and line rows up to a night."""
    staged = dict(given)
    for name, stage in (("order_header", current_orders), ("order_detail", distinct_lines)):
        rows = staged[name] if night is None else staged[name].where(F.to_date("modified_ts") <= F.lit(night))
        staged[name] = stage(rows)
    return Warehouse(spark, staged, with_members=False)


def _assert_as_built(facts, warehouse, night=None):
    for name in FACTS:
        assert_same_rows([tuple(r) for r in facts.fact(name, night).collect()], [tuple(r) for r in warehouse.table(name).collect()])


def _lookups(given):
    return Lookups(given["product"], given["price_history"], given["currency_rate"])


def test_every_night_equals_a_full_build(spark, data_dir, scratch):
    """Over extracts with later revisions, copies and lines without an order; in slices of few orders, with a stop between."""
    read = Sources(spark, os.path.join(data_dir, "sf0.001"))
    given = {name: read[name] for name in ("order_header", "order_detail", "product", "price_history", "currency_rate")}
    facts = NightlyFacts(spark, scratch, slice_orders=100)
    rows = given["order_header"], given["order_detail"], _lookups(given)
    assert facts.apply(*rows, nights_per_run=700, runs=1) == 1  # stops after the first pass
    assert NightlyFacts(spark, scratch, slice_orders=100).apply(*rows) == 1
    totals = {r.load_date: r for r in facts.totals().collect()}
    dates = given["order_header"].select(F.to_date("modified_ts")).union(given["order_detail"].select(F.to_date("modified_ts"))).distinct()
    assert set(totals) == {r[0] for r in dates.collect()}
    for night in (dt.date(2012, 3, 1), dt.date(2013, 12, 31), None):
        built = _full(spark, given, night)
        _assert_as_built(facts, built, night)
        last = totals[max(d for d in totals if night is None or d <= night)]
        sums = [built.table(t).agg(F.count(F.lit(1)), F.coalesce(F.sum(c), F.lit(0))).first() for t, c in (
            ("fact_orders", "order_total"), ("fact_currency_sales", "amount"), ("fact_price_gap", "total_gap"))]
        assert list(last)[1:] == [value for row in sums for value in row]
    assert facts.apply(*rows) == 0  # a replay applies nothing


@pytest.fixture()
def small(spark):
    # Orders and prices are made up for the test.
    return sources(
        spark,
        product=[dict(product_id=1, list_price=dec(100))],
        currency_rate=[dict(rate_id=7, to_currency="EUR", average_rate=dec("0.5"))],
        order_header=[
            dict(order_id=1, revision=1, order_date=ts(2012, 1, 1), seller_id=5, total_due=dec(90), modified_ts=ts(2012, 1, 1)),
            dict(order_id=1, revision=2, order_date=ts(2012, 1, 1), seller_id=5, rate_id=7, total_due=dec(95), modified_ts=ts(2012, 1, 5)),
            dict(order_id=2, revision=1, order_date=ts(2012, 1, 1), seller_id=5, total_due=dec(10), modified_ts=ts(2012, 1, 3)),
        ],
        order_detail=[
            dict(order_id=1, line_id=1, product_id=1, quantity=1, unit_price=dec(90), discount=dec(0), modified_ts=ts(2012, 1, 1)),
            dict(order_id=2, line_id=2, product_id=1, quantity=2, unit_price=dec(80), discount=dec(0), modified_ts=ts(2012, 1, 2)),
            dict(order_id=1, line_id=3, product_id=1, quantity=1, unit_price=dec(70), discount=dec(0), modified_ts=ts(2012, 1, 6)),
        ],
    )


def test_late_lines_later_revisions_and_lines_that_wait(spark, small, scratch):
    facts = NightlyFacts(spark, scratch)
    assert facts.apply(small["order_header"], small["order_detail"], _lookups(small), nights_per_run=1) == 5
    rows = [(r.load_date.day, r.order_rows, r.order_value, r.sale_lines, r.sales_amount, r.gap_lines, r.total_gap) for r in facts.totals().collect()]
    assert sorted(rows) == [
        (1, 1, 90, 1, 90, 1, 10),
        (2, 1, 90, 1, 90, 1, 10),  # the line of order 2 waits
        (3, 2, 100, 2, 250, 2, 50),
        (5, 2, 105, 2, 205, 2, 50),  # order 1 is in euros now
        (6, 2, 105, 3, 240, 3, 80),
    ]
    _assert_as_built(facts, _full(spark, small))


def test_rows_supplied_later_for_an_applied_night(spark, small, scratch):
    facts, late = NightlyFacts(spark, scratch), F.col("modified_ts") == F.lit(ts(2012, 1, 5))
    facts.apply(small["order_header"].where(~late & (F.col("order_id") == 1)), small["order_detail"].where("line_id != 2"), _lookups(small))
    before = {table: facts._stored(table).inputFiles() for table in FACTS}
    assert facts.apply(small["order_header"], small["order_detail"], _lookups(small)) == 1
    assert all(set(files).isdisjoint(facts._stored(table).inputFiles()) for table, files in before.items())
    for night in (dt.date(2012, 1, 3), dt.date(2012, 1, 5), None):
        _assert_as_built(facts, _full(spark, small, night), night)


def test_slices_without_changes_keep_their_files(spark, small, scratch):
    facts, second = NightlyFacts(spark, scratch, slice_orders=2), F.col("order_id") == 2
    facts.apply(small["order_header"].where(~second), small["order_detail"].where(~second), _lookups(small))
    files = set(facts._stored("fact_orders").inputFiles())
    facts.apply(small["order_header"], small["order_detail"], _lookups(small))
    assert files < set(facts._stored("fact_orders").inputFiles())
    _assert_as_built(facts, _full(spark, small))
