"""Laws the jobs must keep on the extracts: totals reconcile, subtotals sum, shares sum to 1."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starcube import jobs

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def src(request, data_dir):
    return os.path.join(data_dir, request.param)


def _total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_fact_orders_one_row_per_order(spark, src):
    fact = jobs.fact_orders(spark, src)
    header = spark.read.parquet(f"{src}/order_header.parquet")
    assert fact.count() == header.select("order_id").distinct().count()
    assert fact.select("order_id").distinct().count() == fact.count()


def test_price_gap_measures_reconcile(spark, src):
    fact = jobs.fact_price_gap(spark, src)
    m = jobs.measures_price_gap(spark, src)
    assert _total(m, "total_gap") == _total(fact, "total_gap")
    assert _total(m, "gap_lines") == fact.count()
    q = jobs.price_gap_by_year_quarter(spark, src)
    assert _total(q, "total_gap") == _total(fact, "total_gap")
    star = jobs.star_join(spark, src)
    assert star.count() == fact.count() and _total(star, "total_gap") == _total(fact, "total_gap")


def test_order_measures_count_placeholders(spark, src):
    m = jobs.measures_orders(spark, src).collect()
    assert sum(r.order_rows for r in m) - sum(r.real_orders for r in m) == 6
    statuses = {r.status for r in m}
    assert {"En proceso", "Aprobado", "En espera", "Rechazado", "Enviado", "Cancelado"} <= statuses
    flags = jobs.placeholder_flags(spark, src)
    assert _total(flags, "is_real") == jobs.fact_orders(spark, src).count()


def test_currency_split_sums(spark, src):
    m = jobs.measures_currency_sales(spark, src).collect()
    for r in m:
        assert r.local_amount + r.foreign_amount == r.sales_amount
        assert r.local_amount == 0 or r.foreign_amount == 0
    lf = jobs.local_foreign_sales(spark, src).collect()
    for r in lf:
        assert r.local_sales + r.foreign_sales == r.sales_amount
    per_year = {}
    for r in lf:
        if not r.is_total:
            per_year[r.year] = per_year.get(r.year, Decimal(0)) + r.sales_amount
    for r in lf:
        if r.is_total:
            assert per_year[r.year] == r.sales_amount
    split = jobs.currency_split_columns(spark, src)
    assert split.where(F.col("local_amount").isNull() == F.col("foreign_amount").isNull()).count() == 0


def test_rollups_sum_to_parents(spark, src):
    cal = jobs.rollup_calendar(spark, src).collect()
    fact = jobs.fact_orders(spark, src)
    top = [r for r in cal if r.level == 4]
    assert len(top) == 1 and top[0].order_rows == fact.count() + 6
    for level in range(4):
        assert sum(r.order_rows for r in cal if r.level == level) == top[0].order_rows
    geo = jobs.rollup_geography(spark, src).collect()
    gap_total = _total(jobs.fact_price_gap(spark, src), "total_gap")
    for level in range(4):
        assert sum(r.total_gap for r in geo if r.level == level) == gap_total
    ter = jobs.rollup_territory(spark, src).collect()
    for level in range(4):
        assert sum(r.real_orders for r in ter if r.level == level) == fact.count()


def test_cubes_every_set_sums_to_total(spark, src):
    cube = jobs.cube_attributes(spark, src).collect()
    sets = {}
    for r in cube:
        key = (r.all_currency, r.all_year, r.all_channel)
        sets[key] = sets.get(key, 0) + r.sale_lines
    assert len(sets) == 8 and len(set(sets.values())) == 1
    ty = jobs.price_gap_by_territory_year(spark, src).collect()
    sums = {}
    for r in ty:
        sums[(r.all_territory, r.all_year)] = sums.get((r.all_territory, r.all_year), 0) + r.total_gap
    assert len(sums) == 4 and len(set(sums.values())) == 1


def test_shares_sum_to_one(spark, src):
    for job, keys, col in [
        (jobs.order_share_by_status, ("year",), "order_share"),
        (jobs.value_share_by_status, ("year",), "value_share"),
        (jobs.status_share_by_year_channel, ("year", "channel"), "order_share"),
        (jobs.status_share_by_home_country, ("country_name",), "order_share"),
    ]:
        groups = {}
        for r in job(spark, src).collect():
            groups.setdefault(tuple(r[k] for k in keys), []).append(r[col])
        for values in groups.values():
            if all(v is not None for v in values):
                assert sum(values) == pytest.approx(1.0)


def test_drill_across_and_roles_reconcile(spark, src):
    d = jobs.drill_across(spark, src)
    assert _total(d, "gap_lines") == jobs.fact_price_gap(spark, src).count()
    assert _total(d, "sale_lines") == jobs.fact_currency_sales(spark, src).count()
    ref = jobs.referenced_dimension(spark, src).collect()
    by_role = {}
    for r in ref:
        by_role[r.role] = by_role.get(r.role, 0) + r.order_rows
    assert by_role["direct"] == by_role["via_order"]
    unknown = jobs.unknown_member(spark, src)
    assert _total(unknown, "order_rows") == jobs.fact_orders(spark, src).count() + 6


def test_flat_seller_one_row_per_seller(spark, src):
    flat = jobs.flatten_seller(spark, src)
    assert flat.count() == flat.select("seller_id").distinct().count()
    online = flat.where("seller_id = -1").first()
    assert online.territory_name == "Sin territorio asignado" and online.city_name == "Sin ciudad asignada"
