"""A hand-computed warehouse: three products, three orders, five lines.

Product 1 lists at 100 with history 80 from 2011-01-01 and 90 from 2012-01-01; product 2 lists at
50 with history 60 from 2013-01-01; product 3 lists at 0. Rate 7 is EUR at 0.8. Order 10 (2011,
seller 1), order 11 (2012-01-01, seller 1, rate 7) and order 12 (2012, no seller, cancelled).
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starcube.plans.cube import SalesCube
from starcube.plans.warehouse import Warehouse
from starcube.sources.staging import current_orders, distinct_lines
from tests.builders import dec, sources, ts


@pytest.fixture(scope="module")
def cube(spark):
    s = sources(
        spark,
        product=[
            dict(product_id=1, name="P1", product_number="P-1", make_flag=True, color="Black", list_price=dec(100)),
            dict(product_id=2, name="P2", product_number="P-2", make_flag=False, color="blue ", list_price=dec(50)),
            dict(product_id=3, name="P3", product_number="P-3", make_flag=False, list_price=dec(0)),
        ],
        price_history=[
            dict(product_id=1, start_date=ts(2011, 1, 1), list_price=dec(80)),
            dict(product_id=1, start_date=ts(2012, 1, 1), list_price=dec(90)),
            dict(product_id=2, start_date=ts(2013, 1, 1), list_price=dec(60)),
        ],
        currency_rate=[dict(rate_id=7, rate_date=ts(2012, 1, 1), from_currency="USD", to_currency="EUR",
                            average_rate=dec("0.8"), end_of_day_rate=dec("0.8"))],
        order_header=[
            dict(order_id=10, revision=1, order_date=ts(2011, 6, 15), status=5, online=False, seller_id=1,
                 total_due=dec(300), modified_ts=ts(2011, 6, 15)),
            dict(order_id=11, revision=1, order_date=ts(2012, 1, 1), status=5, online=False, seller_id=1,
                 rate_id=7, total_due=dec(100), modified_ts=ts(2012, 1, 1)),
            dict(order_id=12, revision=1, order_date=ts(2012, 3, 10), status=6, online=True,
                 total_due=dec(100), modified_ts=ts(2012, 3, 10)),
        ],
        order_detail=[
            dict(order_id=10, line_id=1, product_id=1, quantity=2, unit_price=dec(70), discount=dec(0)),
            dict(order_id=10, line_id=2, product_id=2, quantity=1, unit_price=dec(55), discount=dec(0)),
            dict(order_id=10, line_id=3, product_id=3, quantity=1, unit_price=dec(5), discount=dec(0)),
            dict(order_id=11, line_id=4, product_id=1, quantity=3, unit_price=dec(80), discount=dec("0.1")),
            dict(order_id=12, line_id=5, product_id=1, quantity=1, unit_price=dec(90), discount=dec(0)),
        ],
    )
    s["order_header"] = current_orders(s["order_header"])
    s["order_detail"] = distinct_lines(s["order_detail"])
    return SalesCube(Warehouse(spark, s))


def test_price_gap_lines(cube):
    rows = {(r.order_id, r.product_id): r for r in cube.wh.table("fact_price_gap").collect()}
    assert set(rows) == {(10, 1), (10, 2), (11, 1)}
    assert rows[(10, 1)].list_price == Decimal("80.00") and rows[(10, 1)].total_gap == Decimal("20.00")
    assert rows[(10, 2)].list_price == Decimal("50.00") and rows[(10, 2)].total_gap == Decimal("-5.00")
    assert rows[(11, 1)].list_price == Decimal("90.00") and rows[(11, 1)].unit_price == Decimal("72.00")
    assert rows[(11, 1)].total_gap == Decimal("54.00")


def test_question_one_total_and_average(cube):
    q = cube.wh.table("fact_price_gap").agg(F.sum("total_gap").alias("t"), F.count("*").alias("n")).first()
    assert q.t == Decimal("69.00") and q.n == 3
    by_seller = cube.avg_price_gap().first()
    assert by_seller.avg_gap == pytest.approx(23.0)


def test_currency_sales(cube):
    rows = cube.wh.table("fact_currency_sales").collect()
    assert len(rows) == 4
    local = sum(r.amount for r in rows if r.currency_id == "USD")
    foreign = sum(r.amount for r in rows if r.currency_id != "USD")
    assert local == Decimal("200") and foreign == Decimal("172.8")
    g = cube.currency_sales_by_group().collect()
    rate_sum = sum(r.avg_rate * r.sale_lines for r in g)
    assert rate_sum / sum(r.sale_lines for r in g) == pytest.approx(0.95)


def test_orders_and_shares(cube):
    facts = cube.wh.table("fact_orders").collect()
    assert len(facts) == 9 and sum(1 for r in facts if r.order_id >= 0) == 3
    shares = {(r.year, r.status): r.order_share for r in cube.order_share_by_status().collect()}
    assert shares[(2012, "Enviado")] == pytest.approx(0.5)
    assert shares[(2012, "Cancelado")] == pytest.approx(0.5)
    assert shares[(2012, "Aprobado")] == 0.0
    assert shares[(2013, "En espera")] is None
    seller = {r.order_id: r.seller_id for r in facts}
    assert seller[12] == -1


def test_value_share_over_all_years(cube):
    cells = cube.status_share_by_year_channel().collect()
    by_year_2012 = {(r.channel, r.status): r for r in cells if r.year == 2012}
    assert by_year_2012[("Presencial", "Enviado")].value_share == pytest.approx(1.0)
    assert by_year_2012[("Internet", "Cancelado")].order_share == pytest.approx(1.0)


def test_formatting(cube):
    shown = {(r.measure, r.cell): r.shown for r in cube.format_measures().collect()}
    assert shown[("avg_gap", "1")] == "$23.00"
    assert shown[("order_share", "2012|Enviado")] == "50.00%"
    assert shown[("order_share", "2013|En espera")] is None


def test_net_price_rounds_twice(spark):
    from starcube.functions.money import net_unit_price

    df = spark.createDataFrame([(dec("2.0099"), dec("0.5"))], "p decimal(19,4), d decimal(19,4)")
    assert df.select(net_unit_price("p", "d").alias("n")).first().n == Decimal("1.01")
