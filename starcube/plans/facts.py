"""Builders of the three fact tables and the line-level lookups they rest on.

The line facts start from distinct lines joined to current orders. Both inputs come out of staging
hash partitioned on ``order_id``, so this join, the largest of the load, shuffles nothing more.
Product, price-history intervals and currency rates are small keyed tables joined behind a size
check (:func:`starcube.operators.joins.bounded_broadcast`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcube.functions import dates, labels, money
from starcube.operators.joins import asof_join, bounded_broadcast, lookup, validity_intervals
from starcube.plans.conform import conform

HOME_CURRENCY = "USD"

LINE_COLUMNS = ["order_id", "line_id", "product_id", "quantity", "unit_price", "discount"]


def order_lines(
    lines: DataFrame, orders: DataFrame, assisted_only: bool = False, order_attributes: bool = False
) -> DataFrame:
    """Distinct lines with their current order's seller, date and rate id; lines without an order drop.

    With ``order_attributes`` the order's status code and online flag come along too: they are the
    order dimension's attributes of the same order, so questions slicing line facts by status or
    channel need no second join between two order-sized tables.
    """
    extra = ["status", "online"] if order_attributes else []
    o = orders.select("order_id", "seller_id", "order_date", "rate_id", *extra)
    if assisted_only:
        o = o.where(F.col("seller_id").isNotNull())
    return lines.select(*LINE_COLUMNS).join(o, "order_id")


def list_price_in_force(
    lines: DataFrame, product: DataFrame, price_history: DataFrame, bounds: dict[str, int] | None = None,
    all_lines: bool = False,
) -> DataFrame:
    """Add ``list_price_used`` and ``from_history`` to lines that have a product row.

    The price in force is the product's history row with the latest start on or before the order
    date (the same day counts; end dates are ignored); ties on a start take the highest price,
    nulls lowest. With no such row, or a null price in it, the product's current list price is
    used. Lines whose product is unknown drop out; with ``all_lines`` they stay, and a column
    ``product_known`` tells them apart. ``bounds`` may give proven row bounds of ``product`` and
    ``price_history``.
    """
    bounds = bounds or {}
    known = [F.lit(True).alias("product_known")] if all_lines else []
    current = bounded_broadcast(
        product.select("product_id", F.col("list_price").alias("_current_price"), *known),
        known_rows=bounds.get("product"),
    )
    history = price_history.select(
        "product_id", F.to_date("start_date").alias("start_day"), "list_price"
    )
    intervals = validity_intervals(history, "product_id", "start_day", "list_price")
    with_product = lines.join(current, "product_id", "left" if all_lines else "inner")
    priced = asof_join(
        with_product, intervals, "product_id", F.to_date("order_date"), "start_day",
        ["list_price"], matched_col="_matched", known_rows=bounds.get("price_history"),
    )
    from_history = F.col("_matched") & F.col("list_price").isNotNull()
    return priced.select(
        *[c for c in with_product.columns if c != "_current_price"],
        F.when(from_history, F.col("list_price")).otherwise(F.col("_current_price")).alias("list_price_used"),
        from_history.alias("from_history"),
    )


def order_rates(orders: DataFrame, currency_rate: DataFrame, bounds: dict[str, int] | None = None) -> DataFrame:
    """Each order's target currency and average rate, looked up by rate id only (never by date).

    A null or unknown rate id gives US dollars at rate 1 and ``rate_found`` false.
    """
    rates = currency_rate.select("rate_id", F.col("to_currency").alias("currency_id"),
                                 F.col("average_rate").alias("rate"))
    keyed = orders.withColumn("_rate_key", F.col("rate_id"))
    out = lookup(
        keyed,
        rates.withColumnRenamed("rate_id", "_rate_key"),
        "_rate_key",
        defaults={"currency_id": F.lit(HOME_CURRENCY), "rate": F.lit(1).cast("decimal(19,4)")},
        found_col="rate_found",
        known_rows=(bounds or {}).get("currency_rate"),
    )
    return out.drop("_rate_key")


def price_gap_rows(
    lines: DataFrame, orders: DataFrame, product: DataFrame, price_history: DataFrame,
    order_attributes: bool = False,
    bounds: dict[str, int] | None = None,
) -> DataFrame:
    """Seller-assisted, priced lines with rounded list and net prices, before the table's casts.

    With ``order_attributes`` the order's ``status`` and ``channel`` captions are added.
    """
    assisted = order_lines(lines, orders, assisted_only=True, order_attributes=order_attributes)
    extra = [labels.status_label("status").alias("status"), labels.channel_label("online").alias("channel")]
    return gaps_of_lines(assisted, product, price_history, bounds, extra if order_attributes else [])


def gaps_of_lines(
    assisted: DataFrame, product: DataFrame, price_history: DataFrame, bounds: dict[str, int] | None = None,
    extra: Sequence[str | Column] = (),
) -> DataFrame:
    """Price gap rows of lines that have their order's columns already; ``extra`` columns come first."""
    priced = list_price_in_force(assisted, product, price_history, bounds)
    return priced.where(F.col("list_price_used") > 0).select(
        *extra,
        "product_id",
        "seller_id",
        "order_id",
        dates.date_key("order_date").alias("date_id"),
        F.round("list_price_used", 2).alias("list_price"),
        F.round(money.net_price_4("unit_price", "discount"), 2).alias("unit_price"),
        F.col("quantity").cast("int").alias("quantity"),
    )


def fact_price_gap(lines: DataFrame, orders: DataFrame, product: DataFrame, price_history: DataFrame) -> DataFrame:
    """The price gap fact: list price in force against net price charged, per seller-assisted line."""
    return conform(price_gap_rows(lines, orders, product, price_history), "fact_price_gap")


def currency_sales_rows(
    lines: DataFrame, orders: DataFrame, currency_rate: DataFrame, order_attributes: bool = False,
    bounds: dict[str, int] | None = None,
) -> DataFrame:
    """Seller-assisted lines with the order's currency and rounded rate, before the table's casts.

    With ``order_attributes`` the order's ``status`` and ``channel`` captions are added.
    """
    assisted = order_lines(lines, orders, assisted_only=True, order_attributes=order_attributes)
    extra = [labels.status_label("status").alias("status"), labels.channel_label("online").alias("channel")]
    return sales_of_lines(assisted, currency_rate, bounds, extra if order_attributes else [])


def sales_of_lines(
    assisted: DataFrame, currency_rate: DataFrame, bounds: dict[str, int] | None = None, extra: Sequence[str | Column] = ()
) -> DataFrame:
    """Currency sales rows of lines that have their order's columns already; ``extra`` columns come first."""
    return order_rates(assisted, currency_rate, bounds).select(
        *extra,
        "order_id",
        "currency_id",
        "seller_id",
        dates.date_key("order_date").alias("date_id"),
        F.col("quantity").cast("int").alias("quantity"),
        F.round(money.net_price_4("unit_price", "discount"), 2).alias("unit_price"),
        F.round("rate", 4).alias("rate"),
    )


def fact_currency_sales(lines: DataFrame, orders: DataFrame, currency_rate: DataFrame) -> DataFrame:
    """The currency sales fact: amount in the order's target currency per seller-assisted line.

    Amounts are in the target currency, so a sum across currencies mixes units.
    """
    return conform(currency_sales_rows(lines, orders, currency_rate), "fact_currency_sales")


def currency_amount_undiscounted(lines: DataFrame, orders: DataFrame, currency_rate: DataFrame) -> DataFrame:
    """Per seller-assisted line: the discounted amount as stored and the amount at the undiscounted price."""
    assisted = order_lines(lines, orders, assisted_only=True)
    rated = order_rates(assisted, currency_rate)
    rate = money.fit_decimal("rate", 10, 4)
    net = money.fit_decimal(money.net_price_4("unit_price", "discount"), 10, 2)
    return rated.select(
        "line_id",
        "currency_id",
        rate.alias("rate"),
        money.currency_amount("quantity", net, rate).cast("decimal(32,6)").alias("amount"),
        (F.col("quantity").cast("decimal(5,0)") * F.col("unit_price") * rate)
        .cast("decimal(38,8)").alias("list_amount"),
    )


def fact_orders_rows(orders: DataFrame, extra: Sequence[str | Column] = ()) -> DataFrame:
    """Every current order with its seller (-1 when none), date key and rounded total; ``extra`` columns come first."""
    return orders.select(
        *extra,
        "order_id",
        F.coalesce(F.col("seller_id"), F.lit(-1).cast("bigint")).alias("seller_id"),
        dates.date_key("order_date").alias("date_id"),
        F.round("total_due", 2).alias("order_total"),
    )


def fact_orders(orders: DataFrame) -> DataFrame:
    return conform(fact_orders_rows(orders), "fact_orders")


def order_cells(orders: DataFrame, placeholders: DataFrame) -> DataFrame:
    """The orders fact with placeholders, each row carrying its order dimension attributes.

    Columns: order_id, seller_id (the fact's, -1 when none), order_seller_id (the order
    dimension's: null for real orders, -1 for placeholders), date_id, order_total, status, channel
    and is_real (1 for order ids >= 0). The fact and the dimension are both one row per current
    order built from the same staged row, so their join on order_id is this single projection.
    """
    real = orders.select(
        "order_id",
        F.coalesce(F.col("seller_id"), F.lit(-1).cast("bigint")).alias("seller_id"),
        F.lit(None).cast("bigint").alias("order_seller_id"),
        dates.date_key("order_date").alias("date_id"),
        money.fit_decimal("total_due", 10, 2).alias("order_total"),
        labels.status_label("status").alias("status"),
        labels.channel_label("online").alias("channel"),
    )
    ph = placeholders.select(
        "order_id",
        "seller_id",
        F.col("seller_id").alias("order_seller_id"),
        "date_id",
        F.col("total").alias("order_total"),
        "status",
        "channel",
    )
    cells = real.unionByName(ph)
    return cells.withColumn("is_real", (F.col("order_id") >= 0).cast("int"))
