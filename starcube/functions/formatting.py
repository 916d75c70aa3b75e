"""Display strings for calculated measures, rounded half up on the exact value.

A ratio of two decimals is rounded exactly with integer arithmetic: both parts are scaled to whole
numbers and ``round_half_up(n / d) = sign * ((2|n| + |d|) div (2|d|))``, so no intermediate
decimal rounding can move a value across a half.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_rounded_ratio(df: DataFrame, out: str, num: Column, den: Column, scale: int) -> DataFrame:
    """Add ``out`` = num / den rounded half up (away from zero) to ``scale`` decimals, as a decimal.

    ``num`` and ``den`` may carry up to 4 decimals; null when ``den`` is 0 or either is null.
    """
    factor = 10 ** 4
    n = (num * F.lit(factor) * F.lit(10 ** scale)).cast("decimal(38,0)")
    d = (den * F.lit(factor)).cast("decimal(38,0)")
    tmp = df.withColumn("_fmt_n", n).withColumn("_fmt_d", d)
    q = F.expr("(2 * abs(_fmt_n) + abs(_fmt_d)) div (2 * abs(_fmt_d))")
    sign = F.signum("_fmt_n") * F.signum("_fmt_d")
    value = F.when(F.col("_fmt_d") == 0, F.lit(None)).otherwise(
        (q * sign).cast("decimal(38,0)") / F.lit(10 ** scale)
    ).cast(f"decimal(38,{scale})")
    return tmp.withColumn(out, value).drop("_fmt_n", "_fmt_d")


def percent_text(rounded_percent: Column) -> Column:
    """'66.67%' from a percent already rounded to 2 decimals."""
    return F.concat(rounded_percent.cast("string"), F.lit("%"))


def fixed_text(rounded: Column) -> Column:
    """A decimal already rounded to its scale, shown with exactly that many decimals."""
    return rounded.cast("string")


def currency_text(rounded_cents: Column) -> Column:
    """'$1,234.50' or '-$5.00' from an amount already rounded to 2 decimals."""
    body = F.concat(F.lit("$"), F.format_number(F.abs(rounded_cents), 2))
    return F.when(rounded_cents < 0, F.concat(F.lit("-"), body)).otherwise(body)
