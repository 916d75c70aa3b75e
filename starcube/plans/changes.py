"""What a load has changed in the warehouse since the one before, and which defects keep fact rows out of it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcube.operators.checks import union_all
from starcube.plans.model import FACTS, TABLE_ORDER, TABLES
from starcube.plans.quality import FIT_CHECKED_DECIMALS
from starcube.plans.warehouse import Warehouse

# The measure by which a fact's withheld rows are valued.
AMOUNTS = {"fact_price_gap": "total_gap", "fact_currency_sales": "amount", "fact_orders": "order_total"}


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows that were added or removed, with ``change`` and the number of ``copies``.

    Whole rows are compared: nulls are equal, and equal rows count by their number. Both tables are added up in one
    pass, so rows that a table repeats very often are one row in the shuffle.
    """
    columns = after.columns
    sides = before.select(*columns, F.lit(-1).alias("_n")).unionByName(after.select(*columns, F.lit(1).alias("_n")))
    balance = sides.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n != 0")
    change = F.when(F.col("_n") > 0, "added").otherwise("removed")
    return balance.select(*columns, change.alias("change"), F.abs("_n").alias("copies"))


def load_changes(before: Warehouse, after: Warehouse, location: str) -> DataFrame:
    """Write every table's changed rows to ``<location>/<table>``; returns their numbers by table."""
    counts = []
    for name in TABLE_ORDER:
        path = f"{location.rstrip('/')}/{name}"
        row_changes(before.table(name), after.table(name)).write.parquet(path)
        changed = after.spark.read.parquet(path)
        copies = [F.coalesce(F.sum(F.when(F.col("change") == c, F.col("copies"))), F.lit(0)).alias(f"rows_{c}") for c in ("added", "removed")]
        rows = after.table(name).agg(F.count(F.lit(1)).alias("rows_after"))
        counts.append(rows.crossJoin(changed.agg(*copies)).withColumn("table_name", F.lit(name)))  # one row each
    before_rows = F.col("rows_after") - F.col("rows_added") + F.col("rows_removed")
    return union_all(counts).select("table_name", before_rows.alias("rows_before"), "rows_after", "rows_added", "rows_removed")


def _cause(table: str, rule: str, applies: Column) -> Column:
    return F.when(applies, F.struct(F.lit(table).alias("defect_table"), F.lit(rule).alias("rule")))


def with_causes(tables: Mapping[str, DataFrame], names: tuple[str, ...]) -> dict[str, DataFrame]:
    """The rows of the named tables with ``causes``: their own defects and those of all rows that they refer to.

    Every table adds up its causes by key once, and passes them on to the tables that refer to it. Keys without a defect
    are passed on too, since a reference to a key that isn't there is a defect itself.
    """
    found: dict[str, DataFrame] = {}
    by_key: dict[str, DataFrame] = {}

    def causes_of(name: str) -> DataFrame:
        if name in found:
            return found[name]
        spec, rows = TABLES[name], tables[name]
        causes = []
        if spec.key:
            repeated = rows.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").withColumn("_repeated", F.lit(True)).drop("_n")
            rows = rows.join(repeated, list(spec.key), "left")
            causes.append(_cause(name, "primary_key", F.col("_repeated").isNotNull() | _any_null(spec.key)))
        if spec.required:
            causes.append(_cause(name, "not_null", _any_null(spec.required)))
        too_long = [F.length(c) > n for c, n in spec.widths.items()] + [F.col(c).isNull() for c in FIT_CHECKED_DECIMALS.get(name, ())]
        causes.append(_cause(name, "column_fit", F.coalesce(F.array_contains(F.array(F.lit(False), *too_long), True), F.lit(False))))
        lacking, inherited = F.lit(False), []
        for i, (column, parent, key) in enumerate(spec.references):
            if parent not in by_key:
                own = causes_of(parent).select(key, F.explode_outer("causes").alias("cause"))
                by_key[parent] = own.groupBy(key).agg(F.collect_set("cause").alias("causes"))
            theirs = by_key[parent].select(F.col(key).alias(f"_key{i}"), F.col("causes").alias(f"_causes{i}"))
            rows = rows.join(theirs, F.col(column) == F.col(f"_key{i}"), "left")
            lacking = lacking | (F.col(column).isNotNull() & F.col(f"_key{i}").isNull())
            inherited.append(F.coalesce(f"_causes{i}", F.array().cast("array<struct<defect_table: string, rule: string>>")))
        if spec.references:
            causes.append(_cause(name, "foreign_key", lacking))
        all_causes = F.array_distinct(F.concat(F.array_compact(F.array(*causes)), *inherited))
        found[name] = rows.select(*tables[name].columns, all_causes.alias("causes"))
        return found[name]

    return {name: causes_of(name) for name in names}


def _any_null(columns: tuple[str, ...]) -> Column:
    return F.greatest(*(F.col(c).isNull() for c in columns)) if len(columns) > 1 else F.col(columns[0]).isNull()


def quarantine_causes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Fact rows that the quarantine withholds, and their value, by the defects at the root."""
    parts = []
    for name, rows in with_causes(tables, FACTS).items():
        blamed = rows.select(F.col(AMOUNTS[name]).alias("amount"), F.explode("causes").alias("cause"))
        sums = blamed.groupBy("cause").agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").cast("decimal(38,6)").alias("amount"))
        parts.append(sums.select(F.lit(name).alias("table_name"), "cause.defect_table", "cause.rule", "rows", "amount"))
    return union_all(parts)
