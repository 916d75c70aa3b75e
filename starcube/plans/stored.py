"""The sales cube over stored warehouse tables: every question without reading the sources again."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.plans.cube import SalesCube
from starcube.plans.model import TABLES
from starcube.plans.warehouse import Warehouse

ORDER_ATTRIBUTES = {"status", "channel", "order_seller_id", "order_date_id"}


def stored_warehouse(spark: SparkSession, paths: Mapping[str, str]) -> Warehouse:
    """A warehouse whose tables are the given folders, special members included."""
    return Warehouse(spark, {}, with_members=False, tables={t: spark.read.schema(TABLES[t].schema).parquet(p) for t, p in paths.items()})


class StoredCube(SalesCube):
    """Facts as stored; a question that needs their orders' attributes joins the order dimension."""

    def _with_orders(self, fact: DataFrame) -> DataFrame:
        orders = self.wh.table("dim_order").select(
            "order_id", "status", "channel", F.col("seller_id").alias("order_seller_id"), F.col("date_id").alias("order_date_id"))
        return fact.join(orders, "order_id", "left")

    @property
    def price_gap(self) -> DataFrame:
        return self._with_orders(self.wh.table("fact_price_gap"))

    @property
    def currency_sales(self) -> DataFrame:
        return self._with_orders(self.wh.table("fact_currency_sales"))

    @property
    def orders(self) -> DataFrame:
        return self._with_orders(self._real_orders())

    def _real_orders(self) -> DataFrame:
        return self.wh.table("fact_orders").withColumn("is_real", (F.col("order_id") >= 0).cast("int"))

    def fact_rows(self, fact: str, columns: Collection[str | None] = ()) -> DataFrame:
        if ORDER_ATTRIBUTES & set(columns):
            return getattr(self, fact)
        return self._real_orders() if fact == "orders" else self.wh.table(f"fact_{fact}")

    def chosen_price_gap(self, year: int, channel: Column | str, products: DataFrame) -> DataFrame:
        days = self.calendar.where(F.col("year") == year).select("date_id")
        chosen = self.price_gap.where(F.col("channel") == channel)
        return chosen.join(days, "date_id", "left_semi").join(products, "product_id", "left_semi")
