"""Orders by the seller's name: a known seller keeps a missing name, an unknown one is called so."""

from __future__ import annotations

from types import SimpleNamespace

from starcube.plans.cube import SalesCube


def test_only_sellers_that_are_not_found_are_unknown(spark):
    cells = spark.createDataFrame(
        [(1, 1, 10), (2, 2, 20), (3, None, 40)], "seller_id long, order_seller_id long, order_total long"
    )
    sellers = spark.createDataFrame([(1, "Ana Diaz"), (2, None)], "seller_id long, full_name string")
    cube = SimpleNamespace(orders=cells, seller_attributes=lambda *names: sellers)
    rows = {(r.role, r.seller_name): r.order_value for r in SalesCube.referenced_dimension(cube).collect()}
    assert rows == {
        ("direct", "Ana Diaz"): 10, ("direct", None): 20, ("direct", "Unknown"): 40,
        ("via_order", "Ana Diaz"): 10, ("via_order", None): 20, ("via_order", "Unknown"): 40,
    }
