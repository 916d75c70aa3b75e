"""Declared schemas of the twelve raw extracts the warehouse load reads.

Each extract is read against its declared schema: a missing column or a column of another type
fails the read (see :func:`starcube.sources.reader.read_source`). Money is ``decimal(19,4)``,
timestamps carry no time zone, keys are ``long``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "country_region": _schema(
        ("country_code", T.StringType()),
        ("name", T.StringType()),
        ("modified_ts", TS),
    ),
    "state_province": _schema(
        ("state_id", T.LongType()),
        ("state_code", T.StringType()),
        ("name", T.StringType()),
        ("country_code", T.StringType()),
        ("territory_id", T.LongType()),
        ("modified_ts", TS),
    ),
    "sales_territory": _schema(
        ("territory_id", T.LongType()),
        ("name", T.StringType()),
        ("group_name", T.StringType()),
        ("country_code", T.StringType()),
        ("sales_ytd", MONEY),
        ("modified_ts", TS),
    ),
    "currencies": _schema(
        ("currency_code", T.StringType()),
        ("name", T.StringType()),
        ("modified_ts", TS),
    ),
    "currency_rate": _schema(
        ("rate_id", T.LongType()),
        ("rate_date", TS),
        ("from_currency", T.StringType()),
        ("to_currency", T.StringType()),
        ("average_rate", MONEY),
        ("end_of_day_rate", MONEY),
        ("modified_ts", TS),
    ),
    "product": _schema(
        ("product_id", T.LongType()),
        ("name", T.StringType()),
        ("product_number", T.StringType()),
        ("make_flag", T.BooleanType()),
        ("color", T.StringType()),
        ("size", T.StringType()),
        ("list_price", MONEY),
        ("standard_cost", MONEY),
        ("sell_start_ts", TS),
        ("sell_end_ts", TS),
        ("modified_ts", TS),
    ),
    "price_history": _schema(
        ("product_id", T.LongType()),
        ("start_date", TS),
        ("end_date", TS),
        ("list_price", MONEY),
        ("modified_ts", TS),
    ),
    "employee": _schema(
        ("entity_id", T.LongType()),
        ("person_type", T.StringType()),
        ("first_name", T.StringType()),
        ("middle_name", T.StringType()),
        ("last_name", T.StringType()),
        ("job_title", T.StringType()),
        ("gender", T.StringType()),
        ("salaried", T.BooleanType()),
        ("birth_date", TS),
        ("hire_date", TS),
        ("login", T.StringType()),
        ("modified_ts", TS),
    ),
    "sales_person": _schema(
        ("entity_id", T.LongType()),
        ("territory_id", T.LongType()),
        ("sales_quota", MONEY),
        ("bonus", MONEY),
        ("commission_pct", MONEY),
        ("sales_ytd", MONEY),
        ("modified_ts", TS),
    ),
    "entity_address": _schema(
        ("entity_id", T.LongType()),
        ("address_id", T.LongType()),
        ("address_type", T.StringType()),
        ("address_line1", T.StringType()),
        ("city", T.StringType()),
        ("postal_code", T.StringType()),
        ("state_id", T.LongType()),
        ("modified_ts", TS),
    ),
    "order_header": _schema(
        ("order_id", T.LongType()),
        ("revision", T.ShortType()),
        ("order_date", TS),
        ("due_date", TS),
        ("ship_date", TS),
        ("status", T.IntegerType()),
        ("online", T.BooleanType()),
        ("purchase_order", T.StringType()),
        ("account_number", T.StringType()),
        ("customer_id", T.LongType()),
        ("seller_id", T.LongType()),
        ("territory_id", T.LongType()),
        ("rate_id", T.LongType()),
        ("subtotal", MONEY),
        ("tax_amount", MONEY),
        ("freight", MONEY),
        ("total_due", MONEY),
        ("comment", T.StringType()),
        ("modified_ts", TS),
    ),
    "order_detail": _schema(
        ("order_id", T.LongType()),
        ("line_id", T.LongType()),
        ("carrier_tracking", T.StringType()),
        ("quantity", T.ShortType()),
        ("product_id", T.LongType()),
        ("special_offer_id", T.IntegerType()),
        ("unit_price", MONEY),
        ("discount", MONEY),
        ("modified_ts", TS),
    ),
}

# The extracts that the warehouse is loaded from.
SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

# Spanish captions of names in the extracts; only reports read them.
SOURCE_SCHEMAS["caption_dictionary"] = _schema(
    ("entry_id", T.LongType()),
    ("entity", T.StringType()),
    ("source_text", T.StringType()),
    ("caption", T.StringType()),
    ("modified_ts", TS),
)
