"""The warehouse model: twelve tables with their columns, keys, required columns, text widths and
references.

This one description drives table creation, conforming built rows to their types, and the four
load checks (keys, references, required columns, column fit).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


_SIMPLE_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
}


def _type(name: str) -> T.DataType:
    """The Spark type of a column type name used in the model (a simple name or decimal(p,s))."""
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    # (child column, parent table, parent column)
    references: tuple[tuple[str, str, str], ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, _type(t), True) for c, t in self.columns])

    def decimal_columns(self) -> dict[str, tuple[int, int]]:
        out = {}
        for c, t in self.columns:
            dt = _type(t)
            if isinstance(dt, T.DecimalType):
                out[c] = (dt.precision, dt.scale)
        return out


TABLES: dict[str, TableSpec] = {}


def _add(spec: TableSpec) -> None:
    TABLES[spec.name] = spec


_add(TableSpec(
    "dim_country",
    (("country_id", "string"), ("name", "string")),
    key=("country_id",), required=("name",), widths={"country_id": 3, "name": 50},
))
_add(TableSpec(
    "dim_state",
    (("state_id", "bigint"), ("state_code", "string"), ("name", "string"), ("country_id", "string")),
    key=("state_id",), required=("state_code", "name"), widths={"state_code": 3, "name": 50},
    references=(("country_id", "dim_country", "country_id"),),
))
_add(TableSpec(
    "dim_city",
    (("city_id", "bigint"), ("name", "string"), ("postal_code", "string"), ("state_id", "bigint")),
    key=("city_id",), required=("name", "postal_code"), widths={"name": 30, "postal_code": 15},
    references=(("state_id", "dim_state", "state_id"),),
))
_add(TableSpec(
    "dim_product",
    (("product_id", "bigint"), ("name", "string"), ("product_number", "string"),
     ("production_type", "string"), ("color", "string"), ("size", "string")),
    key=("product_id",),
    widths={"name": 100, "product_number": 50, "production_type": 20, "color": 50, "size": 50},
))
_add(TableSpec(
    "dim_currency",
    (("currency_id", "string"), ("name", "string")),
    key=("currency_id",), widths={"currency_id": 3, "name": 50},
))
_add(TableSpec(
    "dim_territory",
    (("territory_id", "bigint"), ("name", "string"), ("group_name", "string"),
     ("country", "string"), ("region", "string")),
    key=("territory_id",), required=("name",),
    widths={"name": 100, "group_name": 50, "country": 50, "region": 50},
))
_add(TableSpec(
    "dim_date",
    (("date_id", "int"), ("full_date", "date"), ("year", "int"), ("month_name", "string"),
     ("month", "int"), ("quarter", "int"), ("quarter_name", "string"), ("semester_name", "string"),
     ("day", "int"), ("day_name", "string")),
    key=("date_id",), required=("full_date", "year", "month_name", "month", "quarter", "day"),
))
_add(TableSpec(
    "dim_seller",
    (("seller_id", "bigint"), ("full_name", "string"), ("city_id", "bigint"),
     ("territory_id", "bigint"), ("job_title", "string"), ("contract_type", "string"),
     ("commission_pct", "decimal(5,2)"), ("person_type", "string"), ("gender", "string")),
    key=("seller_id",),
    widths={"full_name": 101, "job_title": 101, "contract_type": 20, "person_type": 2, "gender": 20},
    references=(("city_id", "dim_city", "city_id"), ("territory_id", "dim_territory", "territory_id")),
))
_add(TableSpec(
    "dim_order",
    (("order_id", "bigint"), ("seller_id", "bigint"), ("date_id", "int"), ("status", "string"),
     ("channel", "string"), ("total_paid", "decimal(10,2)")),
    key=("order_id",), widths={"status": 15, "channel": 20},
    references=(("seller_id", "dim_seller", "seller_id"), ("date_id", "dim_date", "date_id")),
))
_add(TableSpec(
    "fact_price_gap",
    (("product_id", "bigint"), ("seller_id", "bigint"), ("order_id", "bigint"), ("date_id", "int"),
     ("list_price", "decimal(10,2)"), ("unit_price", "decimal(10,2)"), ("quantity", "int"),
     ("unit_gap", "decimal(11,2)"), ("total_gap", "decimal(22,2)")),
    key=("product_id", "seller_id", "order_id"),
    references=(("product_id", "dim_product", "product_id"), ("seller_id", "dim_seller", "seller_id"),
                ("order_id", "dim_order", "order_id"), ("date_id", "dim_date", "date_id")),
))
_add(TableSpec(
    "fact_currency_sales",
    (("order_id", "bigint"), ("currency_id", "string"), ("seller_id", "bigint"), ("date_id", "int"),
     ("quantity", "int"), ("unit_price", "decimal(10,2)"), ("rate", "decimal(10,4)"),
     ("amount", "decimal(32,6)")),
    references=(("order_id", "dim_order", "order_id"), ("currency_id", "dim_currency", "currency_id"),
                ("seller_id", "dim_seller", "seller_id"), ("date_id", "dim_date", "date_id")),
))
_add(TableSpec(
    "fact_orders",
    (("order_id", "bigint"), ("seller_id", "bigint"), ("date_id", "int"),
     ("order_total", "decimal(10,2)")),
    key=("order_id",),
    references=(("seller_id", "dim_seller", "seller_id"), ("date_id", "dim_date", "date_id"),
                ("order_id", "dim_order", "order_id")),
))

TABLE_ORDER: tuple[str, ...] = tuple(TABLES)
DIMENSIONS = TABLE_ORDER[:9]
FACTS = TABLE_ORDER[9:]
