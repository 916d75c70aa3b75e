"""Conforming built rows to their warehouse table: column order, types and computed columns.

Builders round decimal values to their column's scale; here they are cast with ``try_cast`` so a
value with too many integer digits becomes null rather than failing the load (the column-fit check
counts such values). Computed columns (the price gaps and the currency amount) are derived from the
stored, rounded values, as persisted computed columns are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcube.functions.money import currency_amount
from starcube.plans.model import TABLES, TableSpec

COMPUTED: dict[str, dict[str, Callable[[], Column]]] = {
    "fact_price_gap": {
        "unit_gap": lambda: F.col("list_price") - F.col("unit_price"),
        "total_gap": lambda: F.col("unit_gap") * F.col("quantity"),
    },
    "fact_currency_sales": {
        "amount": lambda: currency_amount("quantity", "unit_price", "rate"),
    },
}


def conform(df: DataFrame, table: str | TableSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast ``df`` to the table's columns and types and add its computed columns, in table order.

    Columns named in ``keep`` are carried along after the table's columns.
    """
    spec = TABLES[table] if isinstance(table, str) else table
    computed = COMPUTED.get(spec.name, {})
    fields = {f.name: f.dataType for f in spec.schema.fields}
    stored = [c for c in spec.column_names if c not in computed]
    out = df.select(*[F.col(c).try_cast(fields[c]).alias(c) for c in stored], *keep)
    for name, expr in computed.items():
        out = out.withColumn(name, expr().cast(fields[name]))
    return out.select(*spec.column_names, *keep)
