"""Integrity checks that return their violations as DataFrames (an empty result means sound).

Each check is one aggregation keyed by what it checks, so it runs distributed with partial
aggregation and never gathers a table on one task. :func:`tally` serves many checks of many tables
at once: every table is read a single time, and the partial counts of its partitions are merged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcube.functions.money import overflows


def duplicate_keys(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Key values that are null or occur more than once: table_name, key_value, rows.

    ``key_value`` joins the key columns as text with '|'; it is null when any part is null, and all
    such rows form one group.
    """
    counted = df.groupBy(key_text(key).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
    return counted.where(F.col("key_value").isNull() | (F.col("rows") > 1)).select(
        F.lit(table).alias("table_name"), "key_value", "rows"
    )


def key_text(key: Sequence[str]) -> Column:
    """The key's columns as text, joined with '|'; null when any of them is."""
    parts: list[Column] = []
    for c in key:
        parts += [F.lit("|"), F.col(c).cast("string")]
    return F.concat(*parts[1:]) if len(parts) > 2 else parts[1]


@dataclass(frozen=True)
class TableChecks:
    """What to check of a table: its key, its references (column, parent table) and conditions to count.

    ``faults`` maps (rule, column) to a condition that is true for each row breaking the rule.
    """

    key: tuple[str, ...] = ()
    references: tuple[tuple[str, str], ...] = ()
    faults: Mapping[tuple[str, str], Column] = field(default_factory=dict)


def _places(checks: Mapping[str, TableChecks]) -> dict[str, list[tuple[str, str]]]:
    """The (child table, column) pairs that refer to each table; their order numbers their counts."""
    places: dict[str, list[tuple[str, str]]] = {}
    for table, wanted in checks.items():
        for column, parent in wanted.references:
            places.setdefault(parent, []).append((table, column))
    return places


def tally(frames: Mapping[str, DataFrame], checks: Mapping[str, TableChecks]) -> DataFrame:
    """Counts for all checks of all tables from one pass over each: rule, table_name, value, rows, references.

    Every row tells that it exists (rule ``rows``), its key and what it refers to (rule ``key``, under
    the table that owns the key) and which faults it has (the column's name is the value). ``rows``
    counts a key's own rows, and ``references`` those of each referring column. Keys and references
    of equal value meet in one group, so orphans need no join, and a value that most rows share is
    counted before the shuffle.
    """
    places = _places(checks)
    width = max([len(p) for p in places.values()], default=0)

    def entry(rule: str, table: str, value: Column, place: int = -1) -> Column:
        return F.struct(
            F.lit(rule).alias("rule"), F.lit(table).alias("table_name"), value.cast("string").alias("value"), F.lit(place).alias("place"))

    parts = []
    for table, wanted in checks.items():
        entries = [entry("rows", table, F.lit(None))]
        if wanted.key:
            entries.append(entry("key", table, key_text(wanted.key)))
        for column, parent in wanted.references:
            place = places[parent].index((table, column))
            entries.append(F.when(F.col(column).isNotNull(), entry("key", parent, F.col(column), place)))
        for (rule, column), broken in wanted.faults.items():
            entries.append(F.when(broken, entry(rule, table, F.lit(column))))
        parts.append(frames[table].select(F.explode(F.array_compact(F.array(*entries))).alias("e")).select("e.*"))
    counts = [F.count_if(F.col("place") == i).alias(f"_{i}") for i in range(width)]
    counted = union_all(parts).groupBy("rule", "table_name", "value").agg(F.count_if(F.col("place") < 0).alias("rows"), *counts)
    references = F.array(*[f"_{i}" for i in range(width)]).cast("array<bigint>")
    return counted.select("rule", "table_name", "value", "rows", references.alias("references"))


def violations(tallied: DataFrame, checks: Mapping[str, TableChecks], with_rows: bool = False) -> DataFrame:
    """What a tally shows to be wrong: table_name, rule, column_name, value, rows.

    * ``primary_key``: a key that is null or repeated, with the rows that have it
    * ``foreign_key``: a value that the referenced table lacks, with the rows that refer to it
    * any other rule: a column and the rows that break the rule there; the value is null
    * ``rows``, if ``with_rows``: no fault, but the rows of each table
    """
    def finding(table: Column, rule: Column, column: Column, value: Column, rows: Column) -> Column:
        return F.struct(
            table.alias("table_name"), rule.alias("rule"), column.alias("column_name"), value.alias("value"), rows.alias("rows"))

    table, rule, value, rows = (F.col(c) for c in ("table_name", "rule", "value", "rows"))
    keyed, nothing = rule == "key", F.lit(None).cast("string")
    names = F.create_map(*[F.lit(x) for name, c in checks.items() for x in (name, "|".join(c.key))])
    itself = F.when(
        keyed & (rows > 0) & (value.isNull() | (rows > 1)), finding(table, F.lit("primary_key"), names[table], value, rows)
    ).when(~keyed & (F.lit(with_rows) | (rule != "rows")), finding(table, rule, value, nothing, rows))
    found = F.array(itself)
    if places := _places(checks):
        referring = F.create_map(*[
            x for parent, children in places.items()
            for x in (F.lit(parent), F.array(*[F.struct(F.lit(t).alias("table"), F.lit(c).alias("column")) for t, c in children]))
        ])

        def orphan(count: Column, place: Column) -> Column:
            child = F.get(referring[table], place)
            return F.when(keyed & (rows == 0) & (count > 0), finding(child["table"], F.lit("foreign_key"), child["column"], value, count))

        found = F.concat(found, F.transform("references", orphan))
    return tallied.select(F.inline(F.array_compact(found)))


def _stack_counts(df: DataFrame, table: str, counts: Mapping[str, Column]) -> DataFrame:
    """One pass computing a count per column, unpivoted to (table_name, column_name, rows) with rows > 0."""
    if not counts:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, rows bigint")
    agg = df.agg(*[c.cast("bigint").alias(name) for name, c in counts.items()])
    long = agg.unpivot([], list(counts), "column_name", "rows")
    return long.where(F.col("rows") > 0).select(F.lit(table).alias("table_name"), "column_name", "rows")


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Null count of each required column holding at least one null: table_name, column_name, rows."""
    return _stack_counts(df, table, {c: F.count_if(F.col(c).isNull()) for c in columns})


def fit_violations(
    df: DataFrame,
    table: str,
    widths: Mapping[str, int],
    decimals: Mapping[str, tuple[int, int]],
) -> DataFrame:
    """Values too long or too large for their column: table_name, column_name, rows.

    ``widths`` gives text columns their width in characters (spaces included); ``decimals`` gives
    number columns their (precision, scale), and a value counts when its form rounded to the
    scale needs more integer digits than the precision allows.
    """
    counts = {c: F.count_if(F.length(c) > n) for c, n in widths.items()}
    for c, (p, s) in decimals.items():
        counts[c] = F.count_if(overflows(c, p, s))
    return _stack_counts(df, table, counts)


def dependency_violations(df: DataFrame, table: str, key: str, dependent: str) -> DataFrame:
    """Key values mapping to more than one dependent value, null counted as a value.

    Returns table_name, key_column, dependent_column, key_value, values.
    """
    per_key = df.groupBy(key).agg(F.count_distinct(F.struct(F.col(dependent))).alias("values"))
    return per_key.where(F.col("values") > 1).select(
        F.lit(table).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.lit(dependent).alias("dependent_column"),
        F.col(key).cast("string").alias("key_value"),
        "values",
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
