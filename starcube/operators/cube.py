"""Cube operators over DataFrames: hierarchy rollups, attribute cubes, shares of total, ratios and
drill-across.

All of them aggregate with Spark's partial/final hash aggregation. Where a question joins a large
fact to a dimension, callers first aggregate the fact to the finest grain the question needs; the
operators here then work on those cells, so rollups expand cells rather than fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rollup_levels(df: DataFrame, hierarchy: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Aggregate ``df`` at every level of ``hierarchy`` (top attribute first) down to All.

    ``level`` counts the attributes rolled up: 0 is the finest level, ``len(hierarchy)`` the All
    row. At level k the k lowest attributes are null; ``grouping`` tells a rolled-up attribute from
    a null member.
    """
    level = sum((F.grouping(c).cast("int") for c in hierarchy), F.lit(0))
    return df.rollup(*hierarchy).agg(*aggs, level.alias("level"))


def cube_with_flags(
    df: DataFrame, attributes: Sequence[str], aggs: Sequence[Column], flag_prefix: str = "all_"
) -> DataFrame:
    """Aggregate over every combination of ``attributes``, each also at its All total.

    ``<flag_prefix><attribute>`` is true where the attribute is rolled up (its value then null);
    a false flag with a null value is the Unknown member.
    """
    flags = [(F.grouping(a) == 1).alias(f"{flag_prefix}{a}") for a in attributes]
    return df.cube(*attributes).agg(*aggs, *flags)


def grouping_sets_with_flags(
    df: DataFrame,
    sets: Sequence[Sequence[str]],
    columns: Sequence[str],
    aggs: Sequence[Column],
    flags: dict[str, str],
) -> DataFrame:
    """Aggregate over the given grouping sets of ``columns``.

    ``flags`` maps an output flag name to a column; the flag is true where that column is rolled up.
    """
    flag_cols = [(F.grouping(c) == 1).alias(name) for name, c in flags.items()]
    return df.groupingSets([[F.col(c) for c in s] for s in sets], *columns).agg(*aggs, *flag_cols)


def share_of_total(value: str | Column, within: Sequence[str | Column]) -> Column:
    """``value`` over the sum of ``value`` across the rows sharing ``within`` (the reset attribute
    is simply left out of ``within``); null when that sum is 0 or null.

    Used on aggregated cells, whose count per group is bounded by the reset attribute's members.
    """
    v = F.col(value) if isinstance(value, str) else value
    total = F.sum(v).over(Window.partitionBy(*within)) if within else F.sum(v).over(Window.partitionBy())
    return F.try_divide(v.cast("double"), total.cast("double"))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as double; null when the denominator is 0 or null."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(n.cast("double"), d.cast("double"))


def drill_across(keys: Sequence[str], *aggregated: DataFrame) -> DataFrame:
    """Put measures of several facts side by side on shared keys.

    Each input is one fact already aggregated by ``keys`` with its own measure columns. They are
    stacked with null measures for the other facts and regrouped by the keys, so rows of one fact
    are never joined to rows of another, null keys match null keys, and a fact with no rows in a
    cell leaves its measures null there.
    """
    measures: dict[str, str] = {}
    for df in aggregated:
        for name, dtype in df.dtypes:
            if name not in keys:
                measures[name] = dtype
    stacked = None
    for df in aggregated:
        own = set(df.columns)
        padded = df.select(
            *keys,
            *[F.col(m) if m in own else F.lit(None).cast(t).alias(m) for m, t in measures.items()],
        )
        stacked = padded if stacked is None else stacked.unionByName(padded)
    return stacked.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
