"""The sales cube: measure groups, dimensions and the questions asked of them.

Three measure groups sit on the three facts (price gap, currency sales, orders); the dimensions are
the calendar, products, orders, currencies and the flattened seller. Every question is one lazy
DataFrame over the warehouse tables.

Scale notes, applied throughout:

* The calendar is bounded by its date range and is joined behind the broadcast size check.
* The flattened seller dimension grows with the sales force, and seller -1 (every online order) is
  a hot key. Facts are therefore aggregated by seller first (partial aggregation folds the hot key
  map-side) and only the per-seller cells meet the seller dimension.
* Order attributes (status, channel) of a line or order fact come from the same staged order row
  the fact was built from (see :func:`starcube.plans.facts.order_cells`), never from a join between
  two order-sized tables.
* Rollups and cubes run over pre-aggregated cells, so the grouping-set expansion multiplies cells,
  not fact rows.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcube.functions import dates, labels
from starcube.functions import formatting as FMT
from starcube.operators import cube as C
from starcube.operators.joins import bounded_broadcast
from starcube.plans import facts as FA
from starcube.plans.conform import conform
from starcube.plans.facts import HOME_CURRENCY
from starcube.plans.warehouse import Warehouse

PRICE_GAP_MEASURES = ("list_price_sum", "unit_price_sum", "units", "unit_gap_sum", "total_gap", "gap_lines")


def _count() -> F.Column:
    return F.count(F.lit(1))


class SalesCube:
    """Questions over one warehouse (see :class:`starcube.plans.warehouse.Warehouse`)."""

    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse

    # ---- dimensions -------------------------------------------------------------------------

    @cached_property
    def calendar(self) -> DataFrame:
        return bounded_broadcast(self.wh.table("dim_date"), known_rows=self.wh.bound("dim_date"))

    def with_calendar(self, df: DataFrame, *attributes: str) -> DataFrame:
        """Left join calendar attributes by date_id; dates outside the calendar get nulls."""
        cal = self.calendar.select("date_id", *attributes)
        return df.join(cal, "date_id", "left")

    @cached_property
    def seller_rows(self) -> DataFrame:
        """Every dim_seller row (default member included) with territory, city, state and country.

        A city id repeated in dim_city takes its first row by name, then postal code. A reference
        with no parent row leaves that parent's attributes, and those above it, null.
        """
        wh = self.wh
        territory = wh.table("dim_territory").select(
            "territory_id",
            F.col("name").alias("territory_name"),
            "group_name",
            F.col("country").alias("territory_country"),
        )
        cities = (
            wh.table("dim_city")
            .groupBy("city_id")
            .agg(F.min(F.struct("name", "postal_code", "state_id")).alias("_c"))
            .select("city_id", F.col("_c.name").alias("city_name"), F.col("_c.state_id").alias("state_id"))
        )
        states = wh.table("dim_state").select("state_id", F.col("name").alias("state_name"), "country_id")
        countries = wh.table("dim_country").select("country_id", F.col("name").alias("country_name"))
        rows = (
            wh.table("dim_seller").select("seller_id", "full_name", "territory_id", "city_id")
            .join(bounded_broadcast(territory, known_rows=wh.bound("dim_territory")), "territory_id", "left")
            .join(bounded_broadcast(cities, known_rows=wh.bound("dim_city")), "city_id", "left")
            .join(bounded_broadcast(states, known_rows=wh.bound("dim_state")), "state_id", "left")
            .join(bounded_broadcast(countries, known_rows=wh.bound("dim_country")), "country_id", "left")
        )
        return rows.select(
            "seller_id", "full_name", "territory_id", "territory_name", "group_name",
            "territory_country", "city_id", "city_name", "state_id", "state_name",
            "country_id", "country_name",
        )

    @cached_property
    def flat_seller(self) -> DataFrame:
        """One row per seller: a seller with several addresses keeps the one with the smallest city id."""
        w = Window.partitionBy("seller_id").orderBy("city_id")
        rows = self.seller_rows
        return rows.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").select(*rows.columns)

    def seller_attributes(self, *attributes: str) -> DataFrame:
        return bounded_broadcast(self.flat_seller.select("seller_id", *attributes),
                                 known_rows=self.wh.bound("dim_seller"))

    # ---- facts ------------------------------------------------------------------------------

    @cached_property
    def price_gap(self) -> DataFrame:
        """fact_price_gap rows carrying their order's status and channel."""
        s = self.wh.staged
        rows = FA.price_gap_rows(
            s["order_detail"], s["order_header"], s["product"], s["price_history"], order_attributes=True,
            bounds=self.wh.source_rows,
        )
        return conform(rows, "fact_price_gap", keep=("status", "channel"))

    @cached_property
    def currency_sales(self) -> DataFrame:
        """fact_currency_sales rows carrying their order's status and channel."""
        s = self.wh.staged
        rows = FA.currency_sales_rows(s["order_detail"], s["order_header"], s["currency_rate"],
                                      order_attributes=True, bounds=self.wh.source_rows)
        return conform(rows, "fact_currency_sales", keep=("status", "channel"))

    @cached_property
    def orders(self) -> DataFrame:
        """fact_orders with placeholders, carrying dim_order's status, channel and seller."""
        return FA.order_cells(self.wh["order_header"], self.wh.placeholders)

    def fact_rows(self, fact: str, columns: Collection[str | None] = ()) -> DataFrame:
        """A fact's rows with at least those of ``columns`` that it relates to, roles through the order included.

        The order dimension's seller is empty for real orders, and its date is the fact's.
        """
        rows = getattr(self, fact)
        if "order_seller_id" not in rows.columns:
            rows = rows.withColumn("order_seller_id", F.lit(None).cast("bigint"))
        return rows.withColumn("order_date_id", F.col("date_id"))

    def chosen_price_gap(self, year: int, channel: str, products: DataFrame) -> DataFrame:
        """price_gap rows of one year, channel and some products, chosen before lines meet orders and prices."""
        s = self.wh.staged
        days = [year * 10_000 + 101, year * 10_000 + 1231]
        orders = s["order_header"].where(
            (labels.channel_label("online") == channel) & dates.date_key("order_date").between(*days))
        in_calendar = self.calendar.where(F.col("year") == year).select("date_id")
        rows = FA.price_gap_rows(
            s["order_detail"].join(products, "product_id", "left_semi"), orders, s["product"], s["price_history"], bounds=self.wh.source_rows)
        return conform(rows, "fact_price_gap").join(in_calendar, "date_id", "left_semi")

    # ---- measure groups ---------------------------------------------------------------------

    @staticmethod
    def price_gap_measures() -> list[F.Column]:
        return [
            F.sum("list_price").alias("list_price_sum"),
            F.sum("unit_price").alias("unit_price_sum"),
            F.sum("quantity").alias("units"),
            F.sum("unit_gap").alias("unit_gap_sum"),
            F.sum("total_gap").alias("total_gap"),
            _count().alias("gap_lines"),
        ]

    @staticmethod
    def order_measures() -> list[F.Column]:
        return [
            F.sum("order_total").alias("order_value"),
            _count().alias("order_rows"),
            F.sum("is_real").cast("bigint").alias("real_orders"),
        ]

    @staticmethod
    def currency_measures() -> list[F.Column]:
        usd = F.col("currency_id") == F.lit(HOME_CURRENCY)
        zero = F.lit(0).cast("decimal(32,6)")
        return [
            F.sum("quantity").alias("units_sold"),
            F.sum("unit_price").alias("sale_price_sum"),
            F.sum("amount").alias("sales_amount"),
            _count().alias("sale_lines"),
            F.sum("rate").alias("rate_sum"),
            F.sum(F.when(usd, F.col("amount")).otherwise(zero)).alias("local_amount"),
            F.sum(F.when(usd, zero).otherwise(F.col("amount"))).alias("foreign_amount"),
        ]

    def measures_price_gap(self) -> DataFrame:
        df = self.with_calendar(self.wh.table("fact_price_gap"), "year")
        return df.groupBy("product_id", "year").agg(*self.price_gap_measures()).select(
            "product_id", "year",
            F.col("list_price_sum").cast("decimal(20,2)"), F.col("unit_price_sum").cast("decimal(20,2)"),
            F.col("units").cast("bigint"), F.col("unit_gap_sum").cast("decimal(21,2)"),
            F.col("total_gap").cast("decimal(32,2)"), "gap_lines",
        )

    def measures_orders(self) -> DataFrame:
        df = self.with_calendar(self.orders, "year")
        return df.groupBy("status", "year").agg(*self.order_measures()).select(
            "status", "year", F.col("order_value").cast("decimal(20,2)"), "order_rows", "real_orders"
        )

    def measures_currency_sales(self) -> DataFrame:
        df = self.with_calendar(self.wh.table("fact_currency_sales"), "year")
        return df.groupBy("currency_id", "year").agg(*self.currency_measures()).select(
            "currency_id", "year", F.col("units_sold").cast("bigint"),
            F.col("sale_price_sum").cast("decimal(20,2)"), F.col("sales_amount").cast("decimal(38,6)"),
            "sale_lines", F.col("rate_sum").cast("decimal(20,4)"),
            F.col("local_amount").cast("decimal(38,6)"), F.col("foreign_amount").cast("decimal(38,6)"),
        )

    # ---- calculated measures ----------------------------------------------------------------

    def order_share_by_status(self) -> DataFrame:
        cells = self.measures_orders()
        return cells.select(
            "year", "status", "real_orders",
            C.share_of_total("real_orders", ["year"]).alias("order_share"),
        )

    def value_share_by_status(self) -> DataFrame:
        cells = self.measures_orders()
        return cells.select(
            "year", "status", "order_value",
            C.share_of_total("order_value", ["year"]).alias("value_share"),
        )

    def avg_exchange_rate(self) -> DataFrame:
        df = self.with_calendar(self.wh.table("fact_currency_sales"), "year", "month")
        agg = df.groupBy("currency_id", "year", "month").agg(
            _count().alias("sale_lines"), F.sum("rate").cast("decimal(20,4)").alias("rate_sum")
        )
        return agg.withColumn("avg_rate", C.ratio("rate_sum", "sale_lines"))

    def avg_price_gap(self) -> DataFrame:
        agg = self.wh.table("fact_price_gap").groupBy("seller_id").agg(
            _count().alias("gap_lines"), F.sum("total_gap").cast("decimal(32,2)").alias("total_gap")
        )
        return agg.withColumn("avg_gap", C.ratio("total_gap", "gap_lines"))

    def local_foreign_sales(self) -> DataFrame:
        df = self.with_calendar(self.wh.table("fact_currency_sales"), "year")
        usd = F.col("currency_id") == F.lit(HOME_CURRENCY)
        zero = F.lit(0).cast("decimal(32,6)")
        agg = df.groupingSets([[F.col("year"), F.col("currency_id")], [F.col("year")]], "year", "currency_id").agg(
            F.sum("amount").cast("decimal(38,6)").alias("sales_amount"),
            F.sum(F.when(usd, F.col("amount")).otherwise(zero)).cast("decimal(38,6)").alias("local_sales"),
            F.sum(F.when(usd, zero).otherwise(F.col("amount"))).cast("decimal(38,6)").alias("foreign_sales"),
            (F.grouping("currency_id") == 1).alias("is_total"),
        )
        return agg.select("year", "currency_id", "is_total", "sales_amount", "local_sales", "foreign_sales")

    def currency_split_columns(self) -> DataFrame:
        usd = F.col("currency_id") == F.lit(HOME_CURRENCY)
        return self.wh.table("fact_currency_sales").select(
            "order_id", "currency_id", "amount",
            F.when(usd, F.col("amount")).alias("local_amount"),
            F.when(~usd, F.col("amount")).alias("foreign_amount"),
        )

    def placeholder_flags(self) -> DataFrame:
        oid = F.col("order_id")
        return self.wh.table("fact_orders").select(
            "order_id",
            F.when(oid >= 0, 1).otherwise(0).alias("is_real"),
            F.when(oid < 0, oid).alias("placeholder_id"),
        )

    # ---- joins across dimensions ------------------------------------------------------------

    def star_join(self) -> DataFrame:
        fact = self.price_gap
        product = bounded_broadcast(self.wh.table("dim_product").select("product_id", "color", "production_type"),
                                    known_rows=self.wh.bound("dim_product"))
        out = (
            fact.join(product, "product_id", "left")
            .join(self.calendar.select("date_id", "year", "quarter_name"), "date_id", "left")
            .join(self.seller_attributes("territory_name"), "seller_id", "left")
        )
        return out.select(
            "order_id", "product_id", "seller_id", "total_gap", "color", "production_type",
            "year", "quarter_name", "status", "channel", "territory_name",
        )

    def referenced_dimension(self) -> DataFrame:
        cells = self.orders
        measures = [F.sum("order_total").alias("order_value"), _count().alias("order_rows")]
        direct = cells.groupBy(F.col("seller_id").alias("role_seller")).agg(*measures).withColumn("role", F.lit("direct"))
        via = cells.groupBy(F.col("order_seller_id").alias("role_seller")).agg(*measures).withColumn("role", F.lit("via_order"))
        names = self.seller_attributes("full_name").select(
            F.col("seller_id").alias("role_seller"), "full_name", F.lit(True).alias("found"))
        per_seller = direct.unionByName(via).join(names, "role_seller", "left")
        name = F.when(F.col("found").isNull(), F.lit("Unknown")).otherwise(F.col("full_name"))
        return per_seller.groupBy("role", name.alias("seller_name")).agg(
            F.sum("order_value").cast("decimal(20,2)").alias("order_value"),
            F.sum("order_rows").cast("bigint").alias("order_rows"),
        )

    def unknown_member(self) -> DataFrame:
        df = self.with_calendar(self.wh.table("fact_orders"), "year")
        caption = F.coalesce(F.col("year").cast("string"), F.lit("Unknown"))
        return df.groupBy(caption.alias("year_caption")).agg(
            _count().alias("order_rows"), F.sum("order_total").cast("decimal(20,2)").alias("order_value")
        )

    # ---- hierarchies and cubes --------------------------------------------------------------

    def rollup_calendar(self) -> DataFrame:
        per_day = self.orders.groupBy("date_id").agg(*self.order_measures())
        cells = self.with_calendar(per_day, "year", "semester_name", "quarter", "month")
        out = C.rollup_levels(
            cells, ["year", "semester_name", "quarter", "month"],
            [F.sum("order_value").alias("order_value"), F.sum("order_rows").alias("order_rows"),
             F.sum("real_orders").alias("real_orders")],
        )
        return out.select(
            "level", "year", "semester_name", "quarter", "month",
            F.col("order_value").cast("decimal(20,2)"), F.col("order_rows").cast("bigint"),
            F.col("real_orders").cast("bigint"),
        )

    def rollup_territory(self) -> DataFrame:
        per_seller = self.orders.groupBy("seller_id").agg(
            F.sum("order_total").alias("order_value"), F.sum("is_real").alias("real_orders")
        )
        cells = per_seller.join(self.seller_attributes("group_name", "territory_country", "territory_id"),
                                "seller_id", "left")
        out = C.rollup_levels(
            cells, ["group_name", "territory_country", "territory_id"],
            [F.sum("order_value").alias("order_value"), F.sum("real_orders").alias("real_orders")],
        )
        return out.select(
            "level", "group_name", "territory_country", "territory_id",
            F.col("order_value").cast("decimal(20,2)"), F.col("real_orders").cast("bigint"),
        )

    def rollup_geography(self) -> DataFrame:
        per_seller = self.wh.table("fact_price_gap").groupBy("seller_id").agg(
            F.sum("total_gap").alias("total_gap"), F.sum("quantity").alias("units"), _count().alias("gap_lines")
        )
        cells = per_seller.join(self.seller_attributes("country_id", "state_id", "city_id"), "seller_id", "left")
        out = C.rollup_levels(
            cells, ["country_id", "state_id", "city_id"],
            [F.sum("total_gap").alias("total_gap"), F.sum("units").alias("units"),
             F.sum("gap_lines").alias("gap_lines")],
        )
        return out.select(
            "level", "country_id", "state_id", "city_id", F.col("total_gap").cast("decimal(32,2)"),
            F.col("units").cast("bigint"), F.col("gap_lines").cast("bigint"),
        )

    def cube_attributes(self) -> DataFrame:
        per_day = self.currency_sales.groupBy("currency_id", "date_id", "channel").agg(
            F.sum("amount").alias("sales_amount"), _count().alias("sale_lines")
        )
        cells = self.with_calendar(per_day, "year")
        out = C.cube_with_flags(
            cells, ["currency_id", "year", "channel"],
            [F.sum("sales_amount").alias("sales_amount"), F.sum("sale_lines").alias("sale_lines")],
        )
        return out.select(
            "currency_id", "year", "channel", "all_currency_id", "all_year", "all_channel",
            F.col("sales_amount").cast("decimal(38,6)"), F.col("sale_lines").cast("bigint"),
        ).withColumnRenamed("all_currency_id", "all_currency")

    def slice_dice(self, year: int = 2013, color: str = "Negro", channel: str = "Presencial") -> DataFrame:
        chosen = bounded_broadcast(
            self.wh.table("dim_product").where(F.col("color") == color).select("product_id"),
            known_rows=self.wh.bound("dim_product"),
        )
        sliced = self.chosen_price_gap(year, channel, chosen)
        per_seller = sliced.groupBy("seller_id").agg(F.sum("total_gap").alias("total_gap"), _count().alias("gap_lines"))
        cells = per_seller.join(self.seller_attributes("territory_name"), "seller_id", "left")
        agg = cells.groupBy("territory_name").agg(
            F.sum("total_gap").cast("decimal(32,2)").alias("total_gap"),
            F.sum("gap_lines").cast("bigint").alias("gap_lines"),
        )
        return agg.withColumn("avg_gap", C.ratio("total_gap", "gap_lines"))

    def drill_across(self) -> DataFrame:
        gap = self.with_calendar(self.wh.table("fact_price_gap"), "year").groupBy("seller_id", "year").agg(
            _count().alias("gap_lines"), F.sum("total_gap").alias("total_gap"))
        sales = self.with_calendar(self.wh.table("fact_currency_sales"), "year").groupBy("seller_id", "year").agg(
            _count().alias("sale_lines"), F.sum("amount").alias("sales_amount"))
        orders = self.with_calendar(self.orders, "year").groupBy("seller_id", "year").agg(
            F.sum("order_total").alias("order_value"), F.sum("is_real").alias("real_orders"))
        out = C.drill_across(["seller_id", "year"], gap, sales, orders)
        return out.select(
            "seller_id", "year", F.col("gap_lines").cast("bigint"), F.col("total_gap").cast("decimal(32,2)"),
            F.col("sale_lines").cast("bigint"), F.col("sales_amount").cast("decimal(38,6)"),
            F.col("order_value").cast("decimal(20,2)"), F.col("real_orders").cast("bigint"),
        )

    def attribute_members(self) -> DataFrame:
        return self.flat_seller.groupBy("city_name").agg(F.count_distinct("seller_id").alias("sellers"))

    def member_order(self) -> DataFrame:
        months = self.wh.table("dim_date").groupBy("month_name").agg(F.min("month").alias("month"))
        return months.withColumn("position", F.row_number().over(Window.orderBy("month")))

    # ---- business questions -----------------------------------------------------------------

    def price_gap_by_year_quarter(self) -> DataFrame:
        df = self.with_calendar(self.wh.table("fact_price_gap"), "year", "quarter")
        agg = df.groupBy("year", "quarter").agg(
            _count().alias("gap_lines"), F.sum("quantity").cast("bigint").alias("units"),
            F.sum("total_gap").cast("decimal(32,2)").alias("total_gap"),
        )
        return agg.withColumn("avg_gap", C.ratio("total_gap", "gap_lines"))

    def currency_sales_by_group(self) -> DataFrame:
        per_seller = self.wh.table("fact_currency_sales").groupBy("seller_id", "currency_id").agg(
            _count().alias("sale_lines"), F.sum("amount").alias("sales_amount"), F.sum("rate").alias("rate_sum")
        )
        cells = per_seller.join(self.seller_attributes("group_name"), "seller_id", "left")
        agg = cells.groupBy("group_name", "currency_id").agg(
            F.sum("sale_lines").cast("bigint").alias("sale_lines"),
            F.sum("sales_amount").cast("decimal(38,6)").alias("sales_amount"),
            F.sum("rate_sum").alias("rate_sum"),
        )
        usd = F.col("currency_id") == F.lit(HOME_CURRENCY)
        zero = F.lit(0).cast("decimal(38,6)")
        return agg.select(
            "group_name", "currency_id", "sale_lines", "sales_amount",
            F.when(usd, F.col("sales_amount")).otherwise(zero).alias("local_sales"),
            F.when(usd, zero).otherwise(F.col("sales_amount")).alias("foreign_sales"),
            C.ratio("rate_sum", "sale_lines").alias("avg_rate"),
        )

    def status_share_by_year_channel(self) -> DataFrame:
        df = self.with_calendar(self.orders, "year")
        agg = df.groupBy("year", "channel", "status").agg(
            F.sum("is_real").cast("bigint").alias("real_orders"),
            F.sum("order_total").cast("decimal(20,2)").alias("order_value"),
        )
        return agg.select(
            "year", "channel", "status", "real_orders", "order_value",
            C.share_of_total("real_orders", ["year", "channel"]).alias("order_share"),
            C.share_of_total("order_value", ["year", "channel"]).alias("value_share"),
        )

    def price_gap_by_color_size(self) -> DataFrame:
        product = bounded_broadcast(self.wh.table("dim_product").select("product_id", "color", "size"),
                                    known_rows=self.wh.bound("dim_product"))
        df = self.wh.table("fact_price_gap").join(product, "product_id", "left")
        agg = df.groupBy("color", "size").agg(
            _count().alias("gap_lines"), F.sum("quantity").cast("bigint").alias("units"),
            F.sum("total_gap").cast("decimal(32,2)").alias("total_gap"),
            F.sum("list_price").cast("decimal(20,2)").alias("list_price_sum"),
        )
        return agg.withColumn("avg_gap", C.ratio("total_gap", "gap_lines"))

    def status_share_by_home_country(self) -> DataFrame:
        per_seller = self.orders.groupBy("seller_id", "status").agg(F.sum("is_real").alias("real_orders"))
        cells = per_seller.join(self.seller_attributes("country_name"), "seller_id", "left")
        agg = cells.groupBy("country_name", "status").agg(F.sum("real_orders").cast("bigint").alias("real_orders"))
        return agg.withColumn("order_share", C.share_of_total("real_orders", ["country_name"]))

    def price_gap_by_territory_year(self) -> DataFrame:
        per_seller_day = self.wh.table("fact_price_gap").groupBy("seller_id", "date_id").agg(
            _count().alias("gap_lines"), F.sum("total_gap").alias("total_gap")
        )
        cells = self.with_calendar(
            per_seller_day.join(self.seller_attributes("territory_id", "territory_name"), "seller_id", "left"),
            "year",
        )
        out = C.grouping_sets_with_flags(
            cells,
            [["territory_id", "territory_name", "year"], ["territory_id", "territory_name"], ["year"], []],
            ["territory_id", "territory_name", "year"],
            [F.sum("gap_lines").cast("bigint").alias("gap_lines"),
             F.sum("total_gap").cast("decimal(32,2)").alias("total_gap")],
            {"all_territory": "territory_id", "all_year": "year"},
        )
        return out.select(
            "territory_id", "territory_name", "year", "all_territory", "all_year", "gap_lines", "total_gap",
            C.ratio("total_gap", "gap_lines").alias("avg_gap"),
        )

    # ---- display ----------------------------------------------------------------------------

    def format_measures(self) -> DataFrame:
        """Display strings for the four calculated measures, one row per measure and cell.

        The cell names its keys joined by '|'. Shares show as percent with 2 decimals, the average
        rate with 4 decimals, the average gap as currency; rounding is half up on the exact ratio.
        """
        def cell(*keys: str) -> F.Column:
            return F.concat_ws("|", *[F.col(k).cast("string") for k in keys])

        orders = self.measures_orders()
        year_total = F.sum("real_orders").over(Window.partitionBy("year"))
        value_total = F.sum("order_value").over(Window.partitionBy("year"))
        shares = orders.select("year", "status", "real_orders", "order_value",
                               year_total.alias("_orders_total"), value_total.alias("_value_total"))
        order_share = FMT.with_rounded_ratio(
            shares, "_pct", F.col("real_orders") * 100, F.col("_orders_total"), 2
        ).select(F.lit("order_share").alias("measure"), cell("year", "status").alias("cell"),
                 FMT.percent_text(F.col("_pct")).alias("shown"))
        value_share = FMT.with_rounded_ratio(
            shares, "_pct", F.col("order_value") * 100, F.col("_value_total"), 2
        ).select(F.lit("value_share").alias("measure"), cell("year", "status").alias("cell"),
                 FMT.percent_text(F.col("_pct")).alias("shown"))
        rates = FMT.with_rounded_ratio(
            self.avg_exchange_rate(), "_avg", F.col("rate_sum"), F.col("sale_lines"), 4
        ).select(F.lit("avg_rate").alias("measure"), cell("currency_id", "year", "month").alias("cell"),
                 FMT.fixed_text(F.col("_avg")).alias("shown"))
        gaps = FMT.with_rounded_ratio(
            self.avg_price_gap(), "_avg", F.col("total_gap"), F.col("gap_lines"), 2
        ).select(F.lit("avg_gap").alias("measure"), cell("seller_id").alias("cell"),
                 FMT.currency_text(F.col("_avg")).alias("shown"))
        return order_share.unionByName(value_share).unionByName(rates).unionByName(gaps)
