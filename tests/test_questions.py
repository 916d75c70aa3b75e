"""Questions to the cube: the same from raw extracts and stored tables, with calculated measures, levels and roles."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starcube.plans import lifecycle as L
from starcube.plans.cube import SalesCube
from starcube.plans.questions import query
from starcube.plans.stored import StoredCube, stored_warehouse
from starcube.plans.warehouse import Warehouse
from tests.compare import assert_same_rows

REPORT = ["real_orders", "order_share", "total_gap", "avg_gap", "sales_amount", "avg_rate"]


@pytest.fixture(scope="module")
def cubes(spark, data_dir, tmp_path_factory):
    source = os.path.join(data_dir, "sf0.001")
    paths = L.build_tables(spark, source, str(tmp_path_factory.mktemp("stored")))
    return SalesCube(Warehouse.from_sources(spark, source)), StoredCube(stored_warehouse(spark, paths))


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("question", [
    "price_gap_by_year_quarter", "currency_sales_by_group", "status_share_by_year_channel", "slice_dice", "drill_across",
    "star_join", "referenced_dimension", "cube_attributes", "rollup_territory",
])
def test_stored_tables_give_the_same_answers(cubes, question):
    raw, stored = (getattr(cube, question)() for cube in cubes)
    assert_same_rows(_rows(stored), _rows(raw))
    plan = stored._jdf.queryExecution().optimizedPlan().toString()
    assert "start_date" not in plan and "revision" not in plan


def test_report_equals_loops_over_the_facts(cubes):
    raw, stored = cubes
    found = _rows(query(stored, REPORT, ["status"], hierarchy="sales_territory"))
    assert_same_rows(found, _rows(query(raw, REPORT, ["status"], hierarchy="sales_territory")))
    sellers = {r.seller_id: (r.group_name, r.territory_country, r.territory_id) for r in raw.flat_seller.collect()}
    status = {r.order_id: r.status for r in raw.wh.table("dim_order").collect()}
    cells: dict = defaultdict(lambda: defaultdict(list))
    for fact, column in (("fact_orders", "order_id"), ("fact_price_gap", "total_gap"), ("fact_currency_sales", "amount"), ("fact_currency_sales", "rate")):
        for r in raw.wh.table(fact).collect():
            path = (*sellers.get(r.seller_id, (None, None, None)), r.seller_id)
            for level in range(5):
                cells[level, *path[: 4 - level], *[None] * level, status[r.order_id]][column].append(r[column])
    totals: dict = defaultdict(int)
    for key, values in cells.items():
        totals[key[:-1]] += sum(i >= 0 for i in values["order_id"])
    expected = []
    for key, v in cells.items():
        real = sum(i >= 0 for i in v["order_id"]) if v["order_id"] else None
        share = real / totals[key[:-1]] if real is not None and totals[key[:-1]] else None
        gap = (sum(v["total_gap"]), float(sum(v["total_gap"])) / len(v["total_gap"])) if v["total_gap"] else (None, None)
        sales = (sum(v["amount"]), float(sum(v["rate"])) / len(v["rate"])) if v["amount"] else (None, None)
        expected.append((*key, real, share, *gap, *sales))
    assert_same_rows(found, expected)


def test_shares_ignore_a_filter_on_their_own_attribute(cubes):
    raw, _ = cubes
    whole = {(r.year, r.status): r.order_share for r in query(raw, ["order_share"], ["year", "status"]).collect()}
    some = query(raw, ["order_share"], ["year", "status"], {"status": ["Enviado"], "year": [2012, 2013]}).collect()
    assert {(r.year, r.status): r.order_share for r in some} == {k: v for k, v in whole.items() if k[1] == "Enviado" and k[0] in (2012, 2013)}
    per_year = {r.year: r.order_share for r in query(raw, ["order_share"], ["year"], {"status": ["Enviado"]}).collect()}
    assert per_year and per_year == {k[0]: v for k, v in whole.items() if k[1] == "Enviado"}


def test_sellers_of_one_name_stay_apart(spark, cubes):
    raw, _ = cubes
    renamed = Warehouse(spark, raw.wh.staged)
    renamed._tables = {"dim_seller": raw.wh.table("dim_seller").withColumn("full_name", F.lit("Ana Ruiz"))}
    rows = query(SalesCube(renamed), ["order_value"], ["full_name"]).collect()
    known = raw.flat_seller.join(raw.wh.table("fact_orders"), "seller_id").select("seller_id").distinct().count()
    assert [r.full_name for r in rows].count("Ana Ruiz") == known > 1


def test_roles_reached_through_the_order(cubes):
    for cube in cubes:
        direct = query(cube, ["order_value", "order_rows"], ["full_name"]).collect()
        through = {r.order_seller_full_name: r for r in query(cube, ["order_value", "order_rows"], ["order_seller_full_name"]).collect()}
        assert set(through) == {None, "Venta en línea"} and through["Venta en línea"].order_rows == 6  # placeholders
        assert sum(r.order_rows for r in direct) == sum(r.order_rows for r in through.values())
        years = _rows(query(cube, ["total_gap"], ["year"]))
        assert_same_rows(_rows(query(cube, ["total_gap"], ["order_date_year"])), years)


def test_unknown_names_are_refused(cubes):
    with pytest.raises(ValueError, match="order_seller_year"):
        query(cubes[0], ["order_value"], ["order_seller_year"])
