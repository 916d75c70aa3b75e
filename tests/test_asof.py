"""The as-of list price against a brute-force search over small rows built here (ties, nulls, same-day starts)."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from starcube.operators import joins
from starcube.plans.facts import list_price_in_force
from tests.builders import dec, table, ts


def test_asof_matches_brute_force(spark):
    history = [
        (1, ts(2011, 1, 1), dec(10)), (1, ts(2012, 1, 1), dec(12)), (1, ts(2012, 1, 1), dec(15)),
        (1, ts(2013, 6, 1), None), (2, ts(2012, 5, 5), None), (2, ts(2012, 5, 5), dec(7)),
        (3, ts(2014, 1, 1), dec(9)), (9, ts(2011, 1, 1), dec(99)),
    ]
    products = {1: dec(100), 2: dec(50), 3: dec(30), 4: dec(0)}
    orders = [(1, ts(2010, 12, 31)), (1, ts(2011, 1, 1)), (1, ts(2012, 1, 1)), (1, ts(2013, 6, 1)),
              (2, ts(2012, 5, 5)), (2, ts(2012, 5, 4)), (3, ts(2015, 2, 1)), (4, ts(2012, 1, 1)),
              (5, ts(2012, 1, 1))]
    ph = table(spark, "price_history", [dict(product_id=p, start_date=s, list_price=v) for p, s, v in history])
    prod = table(spark, "product", [dict(product_id=p, list_price=v) for p, v in products.items()])
    lines = spark.createDataFrame(
        [(i, p, d) for i, (p, d) in enumerate(orders)], "line_id long, product_id long, order_date timestamp_ntz"
    )
    got = {r.line_id: (r.list_price_used, r.from_history)
           for r in list_price_in_force(lines, prod, ph).collect()}

    expected = {}
    for i, (p, d) in enumerate(orders):
        if p not in products:
            continue
        cands = [(s, v) for q, s, v in history if q == p and s.date() <= d.date()]
        chosen = None
        if cands:
            latest = max(s for s, _ in cands)
            prices = [v for s, v in cands if s == latest]
            non_null = [v for v in prices if v is not None]
            chosen = max(non_null) if non_null else None
        expected[i] = (chosen, True) if chosen is not None else (products[p], False)
    assert got == expected


def test_sorted_pass_equals_brute_force(spark, monkeypatch):
    """With nothing broadcast, and a third of all lines on one product with a long history."""
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", -1)
    choose = random.Random(1)
    day = lambda: dt.date(2011, 1, 1) + dt.timedelta(choose.randrange(1500))
    history = {(choose.choice([1, 1, 1, 2, 3]), day()): dec(choose.randint(1, 99)) for _ in range(300)}
    rows = [(i, choose.choice([1, 2, 3, 4, None]) if i % 3 else 1, day() if i % 50 else None) for i in range(2000)]
    rows += [(2000 + i, 1, dt.date(2020, 1, 1) + dt.timedelta(i * 40)) for i in range(50)]
    lines = spark.createDataFrame(rows, "line_id long, product_id long, sold date")
    prices = spark.createDataFrame([(p, d, v) for (p, d), v in history.items()], "product_id long, since date, price decimal(19,4)")
    intervals = joins.validity_intervals(prices, "product_id", "since", "price")
    found = joins.asof_join(lines, intervals, "product_id", F.col("sold"), "since", ["price"], "found")
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    expected = []
    for i, product, sold in rows:
        since = max((d for p, d in history if p == product and sold and d <= sold), default=None)
        expected.append((i, product, sold, history.get((product, since)), since is not None))
    assert sorted(map(tuple, found.collect())) == expected
