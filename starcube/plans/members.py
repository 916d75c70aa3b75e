"""Special members: the '-1' default rows of five dimensions and the six placeholder orders.

Default members give facts a row to point at when a reference is absent (an online order has no
seller, a seller may have no territory). Placeholder orders, one per status with total 0, make
every status appear as a cell in the orders cube even in years without such orders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.functions import labels
from starcube.plans.model import TABLES

# The default member of each dimension, in table column order.
DEFAULT_MEMBERS: dict[str, tuple] = {
    "dim_territory": (-1, "Sin territorio asignado", "No definido", "No definido", "No definido"),
    "dim_country": ("-1", "Sin país asignado"),
    "dim_state": (-1, "XXX", "Sin estado asignado", "-1"),
    "dim_city": (-1, "Sin ciudad asignada", "00000", -1),
    "dim_seller": (-1, "Venta en línea", -1, -1, "No aplica", "No Asalariado", "0.00", "IN", None),
}
# The column holding each default member's caption.
CAPTION_COLUMN = {
    "dim_territory": "name",
    "dim_country": "name",
    "dim_state": "name",
    "dim_city": "name",
    "dim_seller": "full_name",
}

# Order year of each placeholder order, for statuses 1 to 6.
PLACEHOLDER_YEARS = (2011, 2012, 2013, 2014, 2011, 2012)


def default_member(spark: SparkSession, table: str) -> DataFrame:
    """The one-row default member of ``table``, typed as the table."""
    spec = TABLES[table]
    row = DEFAULT_MEMBERS[table]
    exprs = []
    for (name, dtype), value in zip(spec.columns, row):
        lit = F.lit(value).cast(dtype) if value is not None else F.lit(None).cast(dtype)
        exprs.append(lit.alias(name))
    return spark.range(1).select(*exprs)


def with_default_member(dim: DataFrame, table: str) -> DataFrame:
    """The dimension's rows plus its default member."""
    return dim.unionByName(default_member(dim.sparkSession, table))


def placeholder_orders(spark: SparkSession, years: Sequence[int] = PLACEHOLDER_YEARS) -> DataFrame:
    """Orders -1 to -6, one per status 1 to 6, dated 1 January of the given years, worth 0.

    Columns: order_id, status, date_id, channel, seller_id, total.
    """
    rows = [
        (-code, labels.STATUS_LABELS[code], year * 10000 + 101)
        for code, year in zip(sorted(labels.STATUS_LABELS), years, strict=True)
    ]
    return spark.createDataFrame(rows, "order_id bigint, status string, date_id int").select(
        "order_id",
        "status",
        "date_id",
        F.lit(labels.CHANNEL_ONLINE).alias("channel"),
        F.lit(-1).cast("bigint").alias("seller_id"),
        F.lit(0).cast("decimal(10,2)").alias("total"),
    )


def placeholder_dim_rows(placeholders: DataFrame) -> DataFrame:
    """Placeholder orders as dim_order rows."""
    return placeholders.select(
        "order_id", "seller_id", "date_id", "status", "channel", F.col("total").alias("total_paid")
    )


def placeholder_fact_rows(placeholders: DataFrame) -> DataFrame:
    """Placeholder orders as fact_orders rows."""
    return placeholders.select("order_id", "seller_id", "date_id", F.col("total").alias("order_total"))
