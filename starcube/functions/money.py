"""Exact decimal arithmetic for prices, gaps and amounts.

Everything stays in decimals: Spark's ``round`` on a decimal rounds half up, and products are kept
narrow enough that Spark never has to cut their scale (a ``decimal(19,4)`` times another
``decimal(19,4)`` would be cut to six decimals, which breaks a later rounding to four).
Values that do not fit their warehouse column become null through ``try_cast`` instead of failing
the job; ``check_column_fit`` reports them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def fit_decimal(col: Column | str, precision: int, scale: int) -> Column:
    """Round half up to ``scale`` decimals and cast to decimal(precision, scale); null when it does not fit."""
    return F.round(_c(col), scale).try_cast(f"decimal({precision},{scale})")


def overflows(col: Column | str, precision: int, scale: int) -> Column:
    """True when the value, rounded half up to ``scale``, needs more integer digits than the type allows."""
    c = _c(col)
    return c.isNotNull() & fit_decimal(c, precision, scale).isNull()


def net_price_4(unit_price: Column | str, discount: Column | str) -> Column:
    """unit_price x (1 - discount), exact, rounded half up to 4 decimals.

    The discount is a fraction between 0 and 1, so it is narrowed to decimal(10,4) first; the
    product is then decimal(31,8) and exact.
    """
    d = _c(discount).cast("decimal(10,4)")
    return F.round(_c(unit_price) * (F.lit(1).cast("decimal(1,0)") - d), 4)


def net_unit_price(unit_price: Column | str, discount: Column | str) -> Column:
    """The net unit price as stored: rounded half up to 4 decimals, then to 2, as decimal(10,2)."""
    return fit_decimal(net_price_4(unit_price, discount), 10, 2)


def currency_amount(quantity: Column | str, price: Column | str, rate: Column | str) -> Column:
    """quantity x price x rate, exact: int x decimal(10,2) x decimal(10,4) is decimal(32,6)."""
    return _c(quantity).cast("int") * _c(price) * _c(rate)
