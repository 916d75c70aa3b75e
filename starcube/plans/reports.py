"""Reports over the warehouse that explain, compare and follow its sales.

Each report first adds up the facts by the keys it needs, so that dimensions, price changes and captions
only ever meet those sums.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcube.functions import captions, dates, labels, money
from starcube.operators.cube import ratio, share_of_total
from starcube.plans import facts as FA
from starcube.plans.cube import SalesCube
from starcube.plans.warehouse import Warehouse
from starcube.streaming.nightly import order_versions

LATE_DAYS = 60
EFFECT_DAYS = 90


def _rows() -> Column:
    return F.count(F.lit(1))


def _net_sales() -> Column:
    return F.col("quantity").cast("int") * money.net_unit_price("unit_price", "discount")


def _numbered_products(warehouse: Warehouse) -> DataFrame:
    """Each product number with the name of its lowest product id."""
    return warehouse.table("dim_product").groupBy("product_number").agg(F.min_by("name", "product_id").alias("name"))


def price_gap_by_product_number(warehouse: Warehouse, caption_dictionary: DataFrame) -> DataFrame:
    """The price gap by product number, with the product's Spanish caption.

    Products that share a number are one row; numbers that share a caption stay apart.
    """
    per_product = warehouse.table("fact_price_gap").groupBy("product_id").agg(
        _rows().alias("gap_lines"), F.sum("quantity").alias("units"), F.sum("total_gap").alias("total_gap")
    )
    numbers = warehouse.table("dim_product").select("product_id", "product_number")
    per_number = per_product.join(numbers, "product_id").groupBy("product_number").agg(
        F.sum("gap_lines").alias("gap_lines"), F.sum("units").alias("units"),
        F.sum("total_gap").cast("decimal(32,2)").alias("total_gap"),
    )
    products = captions.entries(caption_dictionary).where("entity = 'product'")
    captioned = captions.localize(
        per_number.join(_numbered_products(warehouse), "product_number"), "name", products, "caption", captions.UNKNOWN_PRODUCT
    )
    return captioned.select(
        "product_number", "caption", "gap_lines", "units", "total_gap", ratio("total_gap", "gap_lines").alias("avg_gap")
    )


def seller_quota_attainment(warehouse: Warehouse) -> DataFrame:
    """Each seller's orders and sales by year against the seller's quota and bonus.

    Every sales person has a row for every calendar year. Sellers who are no sales people, and orders
    dated outside the calendar, have rows where there are such orders.
    """
    orders = FA.fact_orders(warehouse["order_header"].where("seller_id is not null"))
    per_day = orders.groupBy("seller_id", "date_id").agg(_rows().alias("orders"), F.sum("order_total").alias("sales"))
    sold = per_day.join(warehouse.table("dim_date").select("date_id", "year"), "date_id", "left")
    people = warehouse["sales_person"].select(F.col("entity_id").alias("seller_id"), "sales_quota", "bonus")
    years = F.sequence(F.lit(warehouse.calendar_start.year), F.lit(warehouse.calendar_end.year))
    expected = people.select(
        "seller_id", F.explode(years).alias("year"), F.lit(0).cast("long").alias("orders"), F.lit(0).cast("decimal(20,2)").alias("sales")
    )
    per_year = sold.select(*expected.columns).unionByName(expected).groupBy("seller_id", "year").agg(
        F.sum("orders").alias("orders"), F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(20,2)").alias("sales")
    )
    return per_year.join(people, "seller_id", "left").select(
        "seller_id", "year", "orders", "sales", "sales_quota", "bonus",
        ratio("sales", "sales_quota").alias("attainment"), ratio("bonus", "sales").alias("bonus_share"),
    )


def late_order_report(warehouse: Warehouse, days: int = LATE_DAYS) -> DataFrame:
    """Orders modified at least ``days`` days after their date, or dated after the calendar, by month of modification."""
    late = F.col("modified_ts") >= F.col("order_date") + F.make_dt_interval(F.lit(days))
    after = F.to_date("order_date") > F.lit(warehouse.calendar_end)
    orders = warehouse["order_header"].select("modified_ts", "order_date", "total_due", late.alias("late"), after.alias("after"))
    return orders.where("late or after").groupBy(F.trunc("modified_ts", "month").alias("modified_month")).agg(
        _rows().alias("late_orders"),
        F.count_if("late").alias("modified_late"),
        F.count_if("after").alias("after_calendar"),
        F.sum(money.fit_decimal("total_due", 10, 2)).cast("decimal(20,2)").alias("order_value"),
        F.min(F.to_date("order_date")).alias("earliest_order_date"),
    )


def fact_coverage(warehouse: Warehouse) -> DataFrame:
    """How many order lines reach the sales facts, and why the others don't, by year of the order.

    A line has the first outcome that applies: no_order, no_seller, no_product, no_list_price, in_price_gap.
    """
    orders = warehouse["order_header"].select("order_id", "seller_id", "order_date", F.lit(True).alias("ordered"))
    lines = warehouse["order_detail"].select(*FA.LINE_COLUMNS).join(orders, "order_id", "left")
    priced = FA.list_price_in_force(
        lines, warehouse["product"], warehouse["price_history"], warehouse.source_rows, all_lines=True
    )
    outcome = (
        F.when(F.col("ordered").isNull(), "no_order")
        .when(F.col("seller_id").isNull(), "no_seller")
        .when(F.col("product_known").isNull(), "no_product")
        .when(F.col("list_price_used") > 0, "in_price_gap")
        .otherwise("no_list_price")
    )
    per_order = priced.groupBy("order_id", dates.date_key("order_date").alias("date_id"), outcome.alias("outcome")).agg(
        _rows().alias("lines"), F.sum(_net_sales()).alias("net_sales")
    )
    return per_order.join(warehouse.table("dim_date").select("date_id", "year"), "date_id", "left").groupBy("year", "outcome").agg(
        F.sum("lines").alias("lines"), _rows().alias("orders"), F.sum("net_sales").cast("decimal(32,2)").alias("net_sales")
    )


def sales_revaluation(warehouse: Warehouse) -> DataFrame:
    """Currency sales by year at the year's last rate, beside their dollar value and their amount at the orders' rates."""
    per_day = warehouse.table("fact_currency_sales").groupBy("date_id", "currency_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("dollar_sales"), F.sum("amount").alias("sales_amount")
    )
    per_year = per_day.join(warehouse.table("dim_date").select("date_id", "year"), "date_id", "left").groupBy("year", "currency_id").agg(
        F.sum("dollar_sales").cast("decimal(32,2)").alias("dollar_sales"), F.sum("sales_amount").cast("decimal(38,6)").alias("sales_amount")
    )
    closing = warehouse["currency_rate"].groupBy(F.year("rate_date").alias("year"), F.col("to_currency").alias("currency_id")).agg(
        F.max_by("end_of_day_rate", F.struct("rate_date", "rate_id")).alias("last_rate")
    )
    home = F.col("currency_id") == FA.HOME_CURRENCY
    rated = per_year.join(closing, ["year", "currency_id"], "left").withColumn(
        "closing_rate", F.when(home, F.lit(1)).otherwise(F.col("last_rate")).cast("decimal(19,4)")
    )
    revalued = (F.col("dollar_sales") * F.col("closing_rate")).cast("decimal(38,6)")
    return rated.select(
        "year", "currency_id", "dollar_sales", "sales_amount", "closing_rate", revalued.alias("revalued_amount"),
        (revalued - F.col("sales_amount")).cast("decimal(38,6)").alias("exchange_effect"),
    )


def price_change_effect(warehouse: Warehouse, days: int = EFFECT_DAYS) -> DataFrame:
    """A product's units and sales in the ``days`` days before and after each change of its list price.

    Sales are added up by product and day first, so a change meets at most twice ``days`` rows.
    """
    prices = warehouse["price_history"].groupBy("product_id", F.to_date("start_date").alias("change_date")).agg(
        F.max("list_price").alias("new_price")
    )
    before = F.lag("new_price").over(Window.partitionBy("product_id").orderBy("change_date"))
    changes = prices.withColumn("old_price", before).where("old_price != new_price")
    daily = FA.order_lines(warehouse["order_detail"], warehouse["order_header"]).groupBy(
        F.col("product_id").alias("sold_id"), F.to_date("order_date").alias("day")
    ).agg(F.sum("quantity").alias("units"), F.sum(_net_sales()).alias("sales"))
    near = (
        (F.col("product_id") == F.col("sold_id"))
        & (F.col("day") >= F.date_sub("change_date", days))
        & (F.col("day") < F.date_add("change_date", days))
    )
    earlier = F.col("day") < F.col("change_date")

    def total(when: Column, value: str, kind: str) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col(value))), F.lit(0)).cast(kind)

    return changes.join(daily, near, "left").groupBy("product_id", "change_date", "old_price", "new_price").agg(
        total(earlier, "units", "long").alias("units_before"),
        total(~earlier, "units", "long").alias("units_after"),
        total(earlier, "sales", "decimal(32,2)").alias("sales_before"),
        total(~earlier, "sales", "decimal(32,2)").alias("sales_after"),
    )


def order_value_trend(warehouse: Warehouse) -> DataFrame:
    """Order value by month and channel, with the year to date and the change from a year earlier.

    Every month of the calendar has a row for both channels; orders dated outside it are left out.
    """
    channel = labels.channel_label("online").alias("channel")
    per_day = warehouse["order_header"].groupBy(dates.date_key("order_date").alias("date_id"), channel).agg(
        _rows().alias("orders"), F.sum(money.fit_decimal("total_due", 10, 2)).alias("order_value")
    )
    days = warehouse.table("dim_date").select("date_id", "year", "month")
    channels = F.explode(F.array(F.lit(labels.CHANNEL_ONLINE), F.lit(labels.CHANNEL_IN_PERSON)))
    months = days.select("year", "month").distinct().select("year", "month", channels.alias("channel"))
    empty = months.withColumn("orders", F.lit(0).cast("long")).withColumn("order_value", F.lit(0).cast("decimal(20,2)"))
    monthly = per_day.join(days, "date_id").select(*empty.columns).unionByName(empty).groupBy("year", "month", "channel").agg(
        F.sum("orders").alias("orders"), F.sum("order_value").cast("decimal(20,2)").alias("order_value")
    )
    in_year = Window.partitionBy("channel", "year").orderBy("month")
    same_month = Window.partitionBy("channel", "month").orderBy("year")
    trend = monthly.withColumn("year_to_date", F.sum("order_value").over(in_year).cast("decimal(20,2)")).withColumn(
        "prior_year_value", F.lag("order_value").over(same_month)
    )
    return trend.select("*", ratio(F.col("order_value") - F.col("prior_year_value"), F.col("prior_year_value")).alias("growth"))


def business_answers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The three business questions by year, from the tables of a published warehouse alone.

    Price gap: its average for each line. Currency sales: by currency, with the average rate. Order status:
    the share of the year's real orders; placeholders give a status without orders its row.
    """
    days = tables["dim_date"].select("date_id", "year")
    amount = lambda value: F.sum(value).cast("decimal(38,6)").alias("amount")
    gap = tables["fact_price_gap"].join(days, "date_id", "left").groupBy(
        F.lit("price_gap").alias("question"), "year", F.lit(None).cast("string").alias("member")
    ).agg(_rows().alias("rows"), amount("total_gap")).withColumn("ratio", ratio("amount", "rows"))
    sales = tables["fact_currency_sales"].join(days, "date_id", "left").groupBy(
        F.lit("currency_sales").alias("question"), "year", F.col("currency_id").alias("member")
    ).agg(_rows().alias("rows"), amount("amount"), ratio(F.sum("rate"), _rows()).alias("ratio"))
    orders = tables["fact_orders"].join(tables["dim_order"].select("order_id", "status"), "order_id", "left")
    status = orders.join(days, "date_id", "left").groupBy(
        F.lit("order_status").alias("question"), "year", F.col("status").alias("member")
    ).agg(F.count_if(F.col("order_id") >= 0).alias("rows"), amount("order_total")).withColumn("ratio", share_of_total("rows", ["year"]))
    return gap.unionByName(sales).unionByName(status)


# The attributes that users choose members of, by table.
CATALOG = {
    "dim_product": ("name", "product_number", "production_type", "color", "size"),
    "dim_currency": ("currency_id", "name"),
    "dim_date": ("year", "month_name", "quarter_name", "semester_name"),
    "dim_order": ("status", "channel"),
    "dim_seller": ("full_name", "job_title", "contract_type", "commission_pct", "gender"),
    "flatten_seller": ("territory_name", "group_name", "territory_country", "city_name", "state_name", "country_name"),
}
# Attributes with captions in the dictionary, and the entity that they have there.
TRANSLATED = {
    ("flatten_seller", "state_name"): "state",
    ("flatten_seller", "country_name"): "country",
    ("dim_currency", "name"): "currency",
    ("dim_product", "product_number"): "product",
}


def cube_member_catalog(cube: SalesCube, caption_dictionary: DataFrame) -> DataFrame:
    """Every member of the labelled attributes, with its key and Spanish caption.

    A null is a member too, without a caption. A product number has the caption of its first product.
    """
    members = None
    for table, attributes in CATALOG.items():
        rows = cube.flat_seller if table == "flatten_seller" else cube.wh.table(table)
        pairs = [F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("member_key")) for a in attributes]
        part = rows.select(F.lit(table).alias("table_name"), F.inline(F.array(*pairs))).distinct()
        members = part if members is None else members.unionByName(part)

    entity = F.lit(None).cast("string")
    for (table, attribute), name in TRANSLATED.items():
        entity = F.when((F.col("table_name") == table) & (F.col("attribute") == attribute), name).otherwise(entity)
    numbers = _numbered_products(cube.wh).select(
        F.lit("product").alias("entity"), F.col("product_number").alias("member_key"), F.col("name").alias("product_name")
    )
    named = members.withColumn("entity", entity).join(numbers, ["entity", "member_key"], "left")
    text = F.when(F.col("entity") == "product", F.col("product_name")).otherwise(F.col("member_key"))
    found = named.withColumn("source", labels.collation_key(text)).join(captions.entries(caption_dictionary), ["entity", "source"], "left")
    missing = F.when(F.col("entity") == "product", captions.UNKNOWN_PRODUCT).when(F.col("entity") == "state", None).otherwise(F.col("member_key"))
    caption = F.when(F.col("member_key").isNotNull(), F.coalesce("caption", missing))
    return found.select("table_name", "attribute", "member_key", caption.alias("caption"))


def order_status_history(order_header: DataFrame) -> DataFrame:
    """How orders and their value were spread over the statuses at each month end, as known then.

    Each state that an order was ever in counts from the month it became known in until the month it was replaced in,
    so the rows are read once, however many months there are.
    """
    versions = order_versions(order_header.withColumn("night", F.to_date("modified_ts")).dropDuplicates(["order_id", "revision", "modified_ts"]))
    state = versions.select("valid_from", "valid_until", labels.status_label("status").alias("status"), money.fit_decimal("total_due", 10, 2).alias("value"))
    changes = []
    for day, sign in (("valid_from", 1), ("valid_until", -1)):
        per_month = state.where(F.col(day).isNotNull()).groupBy(F.last_day(day).alias("month_end"), "status")
        changes.append(per_month.agg(
            (_rows() * sign).alias("orders"), (F.count("value") * sign).alias("valued"), (F.sum("value") * sign).cast("decimal(20,2)").alias("value")))
    months = order_header.select(F.last_day("modified_ts").alias("month_end")).distinct()
    changed = changes[0].unionByName(changes[1]).groupBy("month_end", "status").agg(*(F.sum(c).alias(c) for c in ("orders", "valued", "value")))
    # a row for each month and status
    cells = months.crossJoin(changed.select("status").distinct()).join(changed, ["month_end", "status"], "left")
    so_far = Window.partitionBy("status").orderBy("month_end")
    known = cells.select("month_end", "status", *(F.sum(c).over(so_far).alias(c) for c in ("orders", "valued", "value"))).where("orders > 0")
    return known.select(
        "month_end", "status", "orders", F.when(F.col("valued") > 0, F.col("value")).cast("decimal(20,2)").alias("order_value"),
        share_of_total("orders", ["month_end"]).alias("order_share"),
    )
