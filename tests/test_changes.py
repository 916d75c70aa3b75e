"""Summaries by year, changes between loads, status history and the causes of the quarantine, against plain loops."""

from __future__ import annotations

import calendar
import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starcube import jobs
from starcube.functions.labels import STATUS_LABELS
from starcube.plans import lifecycle as L
from starcube.plans.changes import row_changes, with_causes
from starcube.plans.model import FACTS
from starcube.plans.stored import stored_warehouse
from starcube.plans.summaries import Summaries, leaf_summaries
from starcube.plans.warehouse import Warehouse
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def stored(spark, small, tmp_path_factory):
    return stored_warehouse(spark, L.build_tables(spark, small, str(tmp_path_factory.mktemp("stored"))))


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_only_changed_years_are_rewritten(spark, stored, scratch):
    facts = {name: stored.table(name) for name in FACTS}
    summaries = Summaries(spark, scratch)
    assert summaries.refresh(facts) == [2011, 2012, 2013, 2014, 2015]
    assert summaries.refresh(facts) == [] and not any(r.changed for r in summaries.changes().collect())
    files = {year: set(summaries.answer(["date_id"], [year]).inputFiles()) for year in range(2011, 2016)}
    dearer = F.when((F.col("order_id") > 0) & F.col("date_id").between(20130101, 20130531), F.col("order_total") + 1).otherwise(F.col("order_total"))
    changed = facts | {"fact_orders": facts["fact_orders"].where("date_id < 20150000").withColumn("order_total", dearer)}
    assert summaries.refresh(changed) == [2013, 2015]
    assert {(r.fact_name, r.year) for r in summaries.changes().collect() if r.changed} == {("orders", 2013)}
    assert [set(summaries.answer(["date_id"], [y]).inputFiles()) == files[y] for y in range(2011, 2015)] == [True, True, False, True]
    by_year = leaf_summaries(changed).groupBy("fact_name", F.floor(F.col("date_id") / 10000)).agg(F.sum("rows"), F.sum("quantity"), F.sum("amount"))
    assert_same_rows(_rows(summaries.answer(["year"]).select("fact_name", "year", "rows", "quantity", "amount")), _rows(by_year))


def test_a_question_reads_the_smallest_summary_that_can_answer_it(spark, stored, scratch):
    summaries = Summaries(spark, scratch)
    summaries.refresh({name: stored.table(name) for name in FACTS})
    for by, grain in ((["year"], "year"), (["month_id"], "month"), (["year", "seller_id"], "month_seller"), (["date_id"], "day_seller")):
        assert summaries.grain_for(by) == grain
        files = summaries.answer(by).inputFiles()
        assert files and all(f"/{grain}/year=" in f for f in files)
    sellers = leaf_summaries(stored.tables()).groupBy("fact_name", "seller_id").agg(*(F.sum(c) for c in ("rows", "quantity", "amount")))
    assert_same_rows(_rows(summaries.answer(["seller_id"])), _rows(sellers))
    with pytest.raises(ValueError, match="color"):
        summaries.answer(["color"])


def test_incremental_refresh_equals_a_full_one(spark, small):
    found = {(r.fact_name, r.year): r for r in jobs.cube_incremental_refresh(spark, small).collect()}
    full = jobs.cube_refresh(spark, small).groupBy("fact_name", F.floor(F.col("date_id") / 10000)).agg(F.sum("rows"), F.sum("amount"))
    assert_same_rows([(*k, r.rows, r.amount) for k, r in found.items()], _rows(full))
    assert not found["orders", 2011].changed and found["orders", 2014].changed


def test_row_changes_count_equal_rows(spark):
    layout = "a string, b double"
    before = spark.createDataFrame([("x", 1.0), ("x", 1.0), ("y", None), (None, None), ("z ", 1.0)], layout)
    after = spark.createDataFrame([("x", 1.0), ("y", None), ("y", None), (None, None), ("z", 1.0)], layout)
    assert sorted(_rows(row_changes(before, after))) == [("x", 1.0, "removed", 1), ("y", None, "added", 1), ("z", 1.0, "added", 1), ("z ", 1.0, "removed", 1)]
    assert row_changes(before, before).count() == 0


def test_reload_changes(spark, small, stored):
    for r in jobs.reload_changes(spark, small).collect():
        assert r.rows_before + r.rows_added - r.rows_removed == r.rows_after == stored.table(r.table_name).count()


def test_status_history(spark, small):
    orders = defaultdict(set)
    for r in spark.read.parquet(f"{small}/order_header.parquet").collect():
        orders[r.order_id].add((r.revision, r.modified_ts, r.status, r.total_due))
    months = {(t.year, t.month) for rows in orders.values() for _, t, *_ in rows}
    expected = []
    for year, month in months:
        end = dt.date(year, month, calendar.monthrange(year, month)[1])
        counts, values = Counter(), defaultdict(list)
        for rows in orders.values():
            known = [r for r in rows if r[1].date() <= end]
            if known:
                _, _, status, total = max(known)
                label = STATUS_LABELS.get(status, "unknown")
                counts[label] += 1
                values[label] += [round(total, 2)] if total < 10**8 else []
        expected += [(end, s, n, sum(values[s]) if values[s] else None, n / counts.total()) for s, n in counts.items()]
    found = [(r.month_end, r.status if r.status in STATUS_LABELS.values() else "unknown", *r[2:]) for r in jobs.order_status_history(spark, small).collect()]
    assert len(found) == len(expected)
    expected = {row[:2]: row[2:] for row in expected}
    for end, status, n, value, share in found:
        assert expected[end, status][0] == n and share == pytest.approx(expected[end, status][2])
        assert value is None and expected[end, status][1] is None or abs(value - expected[end, status][1]) < 1


def test_rows_with_causes_are_those_that_the_quarantine_withholds(spark, small, stored, scratch):
    L.reload_with_quarantine(spark, small, scratch)
    for name, rows in with_causes(stored.tables(), FACTS).items():
        clean = rows.where(F.size("causes") == 0).drop("causes")
        assert rows.count() == stored.table(name).count() > clean.count()
        assert row_changes(L.read_table(spark, scratch, name), clean).count() == 0


def test_causes_come_through_every_reference(spark, stored):
    """A country whose name is missing is to blame for the orders of sellers who live there."""
    tables = stored.tables()
    lived_in = tables["dim_seller"].join(tables["dim_city"], "city_id").join(tables["dim_state"], "state_id").where("seller_id > 0")
    country = lived_in.join(tables["fact_orders"], "seller_id").select("country_id").first().country_id
    nameless = F.when(F.col("country_id") != country, F.col("name"))
    found = with_causes(tables | {"dim_country": tables["dim_country"].withColumn("name", nameless)}, ("fact_orders",))["fact_orders"]
    blamed = found.where(F.array_contains(F.transform("causes", lambda c: F.concat_ws(" ", c["defect_table"], c["rule"])), "dim_country not_null"))
    sellers = {r.seller_id for r in lived_in.where(F.col("country_id") == country).collect()}
    assert {r.seller_id for r in blamed.collect()} <= sellers and blamed.count() > 0
