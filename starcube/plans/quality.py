"""The warehouse's load checks, over the tables a full reload builds.

* keys: null or repeated primary keys of the eleven keyed tables;
* references: orphans over the seventeen relations (a null reference is legal);
* required columns: nulls in the twelve required columns;
* column fit: text longer than its column and numbers too large for their decimal type;
* attribute relationships: attribute keys mapping to more than one dependent value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.operators import checks as K
from starcube.plans.model import TABLE_ORDER, TABLES
from starcube.plans.warehouse import Warehouse

# Decimal columns whose value is rounded from a source value and may not fit; computed columns
# are derived from them and are not checked separately.
FIT_CHECKED_DECIMALS = {
    "dim_seller": ("commission_pct",),
    "dim_order": ("total_paid",),
    "fact_price_gap": ("list_price", "unit_price"),
    "fact_currency_sales": ("unit_price", "rate"),
    "fact_orders": ("order_total",),
}


def check_primary_key(wh: Warehouse) -> DataFrame:
    frames = [
        K.duplicate_keys(wh.table(name), name, TABLES[name].key)
        for name in TABLE_ORDER
        if TABLES[name].key
    ]
    return K.union_all(frames)


def check_foreign_key(wh: Warehouse) -> DataFrame:
    checks = _reload_checks(references_only=True)
    found = K.violations(K.tally(wh.tables(), checks), checks)
    return found.where("rule = 'foreign_key'").select(
        F.col("table_name").alias("child_table"), F.col("column_name").alias("child_column"), "value", "rows")


def check_not_null(wh: Warehouse) -> DataFrame:
    frames = [
        K.null_counts(wh.table(name), name, TABLES[name].required)
        for name in TABLE_ORDER
        if TABLES[name].required
    ]
    return K.union_all(frames)


def check_column_fit(wh: Warehouse) -> DataFrame:
    """Text widths and numbers, both as built: numbers are rounded but not cast yet."""
    frames = []
    for name in TABLE_ORDER:
        spec = TABLES[name]
        decimals = {c: spec.decimal_columns()[c] for c in FIT_CHECKED_DECIMALS.get(name, ())}
        if spec.widths or decimals:
            frames.append(K.fit_violations(wh.rows(name), name, spec.widths, decimals))
    return K.union_all(frames)


def _reload_checks(references_only: bool = False) -> dict[str, K.TableChecks]:
    """What a reload is checked for; ``references_only`` leaves out all but references and the keys they need.

    In a written table a number that did not fit is the null left by the cast: the fit-checked columns
    are rounded from source values that are never null (a null commission becomes 0.00), so they are
    null only on overflow.
    """
    checks = {}
    referenced = {parent for spec in TABLES.values() for _, parent, _ in spec.references}
    for name, spec in TABLES.items():
        broken = {}
        if not references_only:
            broken |= {("not_null", c): F.col(c).isNull() for c in spec.required}
            broken |= {("column_fit", c): F.length(c) > width for c, width in spec.widths.items()}
            broken |= {("column_fit", c): F.col(c).isNull() for c in FIT_CHECKED_DECIMALS.get(name, ())}
        key = spec.key if name in referenced or not references_only else ()
        checks[name] = K.TableChecks(key, tuple((column, parent) for column, parent, _ in spec.references), broken)
    return checks


def load_violations(wh: Warehouse) -> DataFrame:
    """All violations of written tables, each read once: table_name, rule, column_name, value, rows."""
    checks = _reload_checks()
    return K.violations(K.tally(wh.tables(), checks), checks)


def rows_and_violations(wh: Warehouse) -> DataFrame:
    """Rows and violations of each written table that has any, from the same single pass."""
    checks = _reload_checks()
    tallied = K.tally(wh.tables(), checks)
    return K.violations(tallied, checks, with_rows=True).groupBy("table_name").agg(
        F.sum(F.when(F.col("rule") == "rows", F.col("rows")).otherwise(0)).alias("rows_built"),
        F.sum(F.when(F.col("rule") != "rows", F.col("rows")).otherwise(0)).alias("violations"),
    )


# Attribute dependencies declared by the cube: (table, key, dependent).
ATTRIBUTE_DEPENDENCIES = (
    ("dim_date", "date_id", "year"),
    ("dim_date", "month_name", "month"),
    ("dim_date", "quarter_name", "quarter"),
    ("seller", "seller_id", "full_name"),
    ("seller", "seller_id", "city_id"),
    ("seller", "city_id", "city_name"),
    ("seller", "city_id", "state_id"),
    ("seller", "state_id", "country_id"),
    ("seller", "territory_id", "territory_name"),
    ("seller", "territory_id", "group_name"),
)


def check_attribute_relationship(wh: Warehouse, seller_rows: DataFrame) -> DataFrame:
    """Dependencies over dim_date and the flattened seller rows (one per dim_seller row)."""
    frames = {"dim_date": wh.table("dim_date"), "seller": seller_rows}
    return K.union_all([
        K.dependency_violations(frames[table], table, key, dep)
        for table, key, dep in ATTRIBUTE_DEPENDENCIES
    ])
