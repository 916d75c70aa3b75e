"""Builders of the nine dimension tables.

Each builder takes the staged source DataFrames and returns the dimension's rows with the columns
of its table spec. Decimal columns hold values already rounded to their scale but not yet cast;
:func:`starcube.plans.conform.conform` casts them (a value too large for its type becomes null,
and the column-fit check reports it).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.functions import dates, labels


def dim_country(country_region: DataFrame) -> DataFrame:
    """One row per country: code and name exactly as read."""
    return country_region.select(F.col("country_code").alias("country_id"), "name")


def dim_state(state_province: DataFrame) -> DataFrame:
    """One row per state: the source pads the code to three characters, so trailing spaces go."""
    return state_province.select(
        "state_id",
        F.rtrim("state_code").alias("state_code"),
        "name",
        F.col("country_code").alias("country_id"),
    )


def dim_city(entity_address: DataFrame, employee: DataFrame) -> DataFrame:
    """One row per address of an employee, repeats kept (the table is keyed by address id).

    ``employee`` is keyed by ``entity_id``, so a semi join keeps exactly the employee addresses
    without multiplying rows.
    """
    emp = employee.select("entity_id")
    return entity_address.join(emp, "entity_id", "left_semi").select(
        F.col("address_id").alias("city_id"),
        F.col("city").alias("name"),
        "postal_code",
        "state_id",
    )


def dim_territory(sales_territory: DataFrame) -> DataFrame:
    """Territories with Spanish name, group and country captions; region is the raw country code."""
    return sales_territory.select(
        "territory_id",
        labels.decode("name", labels.TERRITORY_NAME_LABELS).alias("name"),
        labels.decode("group_name", labels.TERRITORY_GROUP_LABELS).alias("group_name"),
        labels.decode("country_code", labels.TERRITORY_COUNTRY_LABELS).alias("country"),
        F.col("country_code").alias("region"),
    )


def dim_currency(currencies: DataFrame) -> DataFrame:
    """One row per currency code, whether or not anything uses it."""
    return currencies.select(F.col("currency_code").alias("currency_id"), "name")


def dim_product(product: DataFrame) -> DataFrame:
    """Products with production type, colour caption and a defaulted size; raw colour is not kept."""
    return product.select(
        "product_id",
        "name",
        "product_number",
        labels.flag_label("make_flag", labels.MADE, labels.BOUGHT).alias("production_type"),
        labels.decode("color", labels.COLOR_LABELS, labels.NO_COLOR).alias("color"),
        labels.blank_default("size", labels.NO_SIZE).alias("size"),
    )


def dim_date(
    spark: SparkSession, start: dt.date = dates.CALENDAR_START, end: dt.date = dates.CALENDAR_END
) -> DataFrame:
    """The calendar, one row per day of the range (2011-01-01 to 2014-12-31 by default)."""
    return dates.calendar(spark, start, end)


def dim_seller(sales_person: DataFrame, employee: DataFrame, entity_address: DataFrame) -> DataFrame:
    """Sales people with employee data, one row per address; sellers without an address drop out."""
    sp = sales_person.select("entity_id", "territory_id", "commission_pct")
    emp = employee.select("entity_id", "first_name", "last_name", "job_title", "salaried", "person_type", "gender")
    addr = entity_address.select("entity_id", "address_id")
    commission = F.col("commission_pct")
    return (
        sp.join(emp, "entity_id").join(addr, "entity_id")
        .select(
            F.col("entity_id").alias("seller_id"),
            labels.full_name("first_name", "last_name").alias("full_name"),
            F.col("address_id").alias("city_id"),
            F.coalesce(F.col("territory_id"), F.lit(-1).cast("bigint")).alias("territory_id"),
            labels.decode("job_title", labels.JOB_TITLE_LABELS, labels.NO_JOB_TITLE).alias("job_title"),
            labels.flag_label("salaried", labels.SALARIED, labels.NOT_SALARIED).alias("contract_type"),
            F.when(commission.isNull(), F.lit(0).cast("decimal(5,2)"))
            .otherwise(F.round(commission, 2)).alias("commission_pct"),
            "person_type",
            labels.decode("gender", labels.GENDER_LABELS, labels.NO_GENDER).alias("gender"),
        )
    )


def dim_order(orders: DataFrame) -> DataFrame:
    """One row per current order: status and channel captions, date key and total paid.

    The seller stays empty in this dimension; the orders fact carries it.
    """
    return orders.select(
        "order_id",
        F.lit(None).cast("bigint").alias("seller_id"),
        dates.date_key("order_date").alias("date_id"),
        labels.status_label("status").alias("status"),
        labels.channel_label("online").alias("channel"),
        F.round("total_due", 2).alias("total_paid"),
    )
