"""Reports, captions and cube questions whose results are stated by hand."""

from __future__ import annotations

import pytest

from starcube import jobs
from starcube.plans import reports
from starcube.plans.cube import SalesCube
from starcube.plans.questions import query
from starcube.plans.warehouse import Warehouse
from tests.builders import sources, table


def test_catalog_captions(spark):
    # Made-up products and captions: two products share a number, one entry comes twice.
    tables = sources(
        spark,
        product=[
            {"product_id": 2, "name": "Late name", "product_number": "N-1"},
            {"product_id": 1, "name": "Red Cap ", "product_number": "N-1"},
            {"product_id": 3, "name": "No entry", "product_number": "N-2"},
        ],
        currencies=[{"currency_code": "EUR", "name": "Euro"}, {"currency_code": "XYZ", "name": "Other"}],
    )
    dictionary = table(spark, "caption_dictionary", [
        {"entry_id": 9, "entity": "product", "source_text": "red cap", "caption": "Otra"},
        {"entry_id": 4, "entity": "product", "source_text": "RED CAP", "caption": "Gorra roja"},
        {"entry_id": 5, "entity": "currency", "source_text": "EURO ", "caption": "Euro (es)"},
        {"entry_id": 6, "entity": "country", "source_text": "Other", "caption": "wrong entity"},
    ])
    rows = reports.cube_member_catalog(SalesCube(Warehouse(spark, tables)), dictionary).collect()
    captions = {(r.table_name, r.attribute, r.member_key): r.caption for r in rows}
    assert len(captions) == len(rows)
    assert captions["dim_product", "product_number", "N-1"] == "Gorra roja"
    assert captions["dim_product", "product_number", "N-2"] == "Producto desconocido"
    assert captions["dim_product", "name", "Red Cap "] == "Red Cap "
    assert captions["dim_currency", "name", "Euro"] == "Euro (es)"
    assert captions["dim_currency", "name", "Other"] == "Other"
    assert captions["dim_currency", "currency_id", "EUR"] == "EUR"
    assert captions["dim_date", "year", "2012"] == "2012"
    assert captions["dim_seller", "commission_pct", "0.00"] == "0.00"


def test_localized_captions_hit_and_miss(spark, data_dir):
    rows = jobs.localize_captions(spark, f"{data_dir}/sf0.001").collect()
    assert {r.entity for r in rows} == {"country", "state", "currency", "product"}
    for entity in ("country", "state", "currency", "product"):
        own = [r for r in rows if r.entity == entity]
        missed = {"state": lambda r: r.caption is None, "product": lambda r: r.caption == "Producto desconocido"}
        miss = missed.get(entity, lambda r: r.caption == r.name)
        assert {bool(miss(r)) for r in own} == {True, False}


def test_query_restricts_related_facts_only(spark, data_dir):
    cube = SalesCube(Warehouse.from_sources(spark, f"{data_dir}/sf0.001"))
    total = query(cube, ["real_orders", "gap_lines"]).first()
    assert total.real_orders == cube.wh["order_header"].count()
    assert total.gap_lines == cube.wh.table("fact_price_gap").count()
    black = query(cube, ["real_orders", "gap_lines"], ["color"], {"color": ["Negro"]}).collect()
    assert [r.color for r in black] == ["Negro"]
    assert black[0].real_orders == total.real_orders and 0 < black[0].gap_lines < total.gap_lines
    undated = query(cube, ["real_orders"], ["year"], {"year": [None, 2013]}).collect()
    assert {r.year for r in undated} <= {None, 2013}
    with pytest.raises(ValueError, match="colour"):
        query(cube, ["units"], ["colour"])


def test_published_answers_add_up(spark, data_dir):
    rows = jobs.published_business_answers(spark, f"{data_dir}/sf0.001").collect()
    assert {r.question for r in rows} == {"price_gap", "currency_sales", "order_status"}
    assert all(r.year is not None for r in rows)
    assert len({(r.question, r.year, r.member) for r in rows}) == len(rows)
    for year in {r.year for r in rows}:
        shares = [r.ratio for r in rows if r.question == "order_status" and r.year == year and r.ratio is not None]
        assert not shares or abs(sum(shares) - 1) < 1e-9
