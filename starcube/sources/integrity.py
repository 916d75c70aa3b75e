"""Source integrity report: raw rows the load would silently drop or mislabel, one count per rule.

Runs over current orders and distinct lines before any table is built, and never stops the load.
Every rule is a count over a keyed join or a filter; all eight come out in one union of small
aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.functions import dates, labels
from starcube.operators.joins import bounded_broadcast

RULES = (
    "line_without_order",
    "line_without_product",
    "repeated_product",
    "unknown_rate",
    "outside_calendar",
    "unknown_status",
    "seller_not_sales_person",
    "channel_mismatch",
)


def source_integrity_report(
    orders: DataFrame,
    lines: DataFrame,
    product: DataFrame,
    currency_rate: DataFrame,
    sales_person: DataFrame,
    calendar_start: dt.date = dates.CALENDAR_START,
    calendar_end: dt.date = dates.CALENDAR_END,
) -> DataFrame:
    """One row per rule (zeros included): rule, rows."""
    spark = orders.sparkSession
    order_keys = orders.select("order_id")
    line_without_order = lines.join(order_keys, "order_id", "left_anti").select(F.lit("line_without_order").alias("rule"))
    products = bounded_broadcast(product.select("product_id"))
    line_without_product = lines.join(products, "product_id", "left_anti").select(F.lit("line_without_product").alias("rule"))
    # Lines beyond the first for the same order and product: count per pair minus one.
    per_pair = lines.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    repeated = per_pair.where("n > 1").agg(F.sum(F.col("n") - 1).alias("rows")).select(
        F.lit("repeated_product").alias("rule"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
    rates = bounded_broadcast(currency_rate.select("rate_id"))
    unknown_rate = orders.where(F.col("rate_id").isNotNull()).join(rates, "rate_id", "left_anti").select(
        F.lit("unknown_rate").alias("rule"))
    day = F.to_date("order_date")
    outside = orders.where((day < F.lit(calendar_start)) | (day > F.lit(calendar_end))).select(
        F.lit("outside_calendar").alias("rule"))
    status = orders.where(~F.coalesce(F.col("status").isin(list(labels.STATUS_LABELS)), F.lit(False))).select(
        F.lit("unknown_status").alias("rule"))
    sp = bounded_broadcast(sales_person.select(F.col("entity_id").alias("seller_id")))
    not_sp = orders.where(F.col("seller_id").isNotNull()).join(sp, "seller_id", "left_anti").select(
        F.lit("seller_not_sales_person").alias("rule"))
    mismatch = orders.where(
        (F.col("online") & F.col("seller_id").isNotNull()) | (~F.col("online") & F.col("seller_id").isNull())
    ).select(F.lit("channel_mismatch").alias("rule"))
    counted = (
        line_without_order.unionByName(line_without_product).unionByName(unknown_rate)
        .unionByName(outside).unionByName(status).unionByName(not_sp).unionByName(mismatch)
        .groupBy("rule").agg(F.count(F.lit(1)).alias("rows"))
        .unionByName(repeated)
    )
    all_rules = spark.createDataFrame([(r, i) for i, r in enumerate(RULES)], "rule string, _pos int")
    return all_rules.join(counted, "rule", "left").select(
        "rule", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )
