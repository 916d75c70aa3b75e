"""Keeping all three facts current from each night's changed order headers and lines.

A night's batch holds the header and line rows modified on that day. It changes only the orders it touches, so
only these are built anew; a line without an order waits in the store until the order comes. Every stored fact
row says from which night on it held, and until which, so the facts after any night can be read, and several
nights that are due are applied in one pass.

Storage under a location:

* ``runs/<id>/<table>/slice=<n>/``: the rows of one run. A slice holds the orders of a range of ids. Orders
  that change are mostly young, so a night rewrites few slices and leaves the others' files alone.
* ``_applied``: a log with one row for each finished run: the nights it applied and the slices it wrote. What a run
  has written counts from then on; a run that stops before is done again.

Rows may come in any order and more than once. For each night the log keeps the number of its rows and a
checksum: a night whose rows have changed since is applied again, the others are not.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcube.operators.checks import union_all
from starcube.plans import facts as FA
from starcube.plans.conform import conform
from starcube.plans.model import FACTS, TABLES
from starcube.streaming.orders import read_if_there

#: Orders in a slice: ids from a multiple of this on.
SLICE_ORDERS = 1_000_000

HEADER_COLUMNS = ("order_id", "revision", "modified_ts", "seller_id", "order_date", "rate_id", "total_due")
LINE_COLUMNS = (*FA.LINE_COLUMNS, "modified_ts")

_LOG = "applied_ns long, folder string, slices array<long>, nights array<struct<night: date, rows: long, versions: string>>"


@dataclass
class Lookups:
    """The tables that the facts look up, complete from the start."""

    product: DataFrame
    price_history: DataFrame
    currency_rate: DataFrame


def _night() -> Column:
    return F.to_date("modified_ts").alias("night")


def order_versions(headers: DataFrame) -> DataFrame:
    """Each row of an order that was once its current one, with the nights from which and until which it was.

    Current is the highest revision, then the latest modification, of the rows known so far.
    """
    of_order = Window.partitionBy("order_id").orderBy("night")
    rank = F.struct("revision", "modified_ts")
    best = F.max(rank).over(of_order.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    current = headers.withColumn("_best", best).where(rank == F.col("_best")).drop("_best")
    return current.withColumn("valid_until", F.lead("night").over(of_order)).withColumnRenamed("night", "valid_from")


def fact_versions(headers: DataFrame, lines: DataFrame, lookups: Lookups) -> dict[str, DataFrame]:
    """The rows of the three facts with ``valid_from``, ``valid_until`` (null: still valid) and ``slice``."""
    kept = ("slice", "valid_from", "valid_until")
    orders = order_versions(headers)
    assisted = orders.where("seller_id is not null").select("order_id", "seller_id", "order_date", "rate_id", "valid_from", "valid_until")
    # a line is part of every version of its order that still held when the line came
    known = lines.select(*FA.LINE_COLUMNS, "slice", "night").join(assisted, "order_id").where("valid_until is null or night < valid_until")
    known = known.withColumn("valid_from", F.greatest("valid_from", "night"))
    rows = {
        "fact_orders": FA.fact_orders_rows(orders, kept),
        "fact_price_gap": FA.gaps_of_lines(known, lookups.product, lookups.price_history, extra=kept),
        "fact_currency_sales": FA.sales_of_lines(known, lookups.currency_rate, extra=kept),
    }
    return {name: conform(built, name, keep=kept) for name, built in rows.items()}


class NightlyFacts:
    """The facts stored at a location."""

    def __init__(self, spark: SparkSession, location: str, slice_orders: int = SLICE_ORDERS):
        self.spark, self.location, self.slice_orders = spark, location.rstrip("/"), slice_orders
        self.schemas = {name: f"{_ddl(name)}, valid_from date, valid_until date" for name in FACTS}
        self._runs: list | None = None

    def _log(self) -> list:
        """The finished runs, oldest first: a row for each."""
        if self._runs is None:
            log = read_if_there(self.spark, f"{self.location}/_applied")
            self._runs = [] if log is None else log.orderBy("applied_ns").collect()
        return self._runs

    def nights(self) -> dict[dt.date, tuple[int, str]]:
        """The applied nights, with the number and the checksum of their rows."""
        return {n.night: (n.rows, n.versions) for run in self._log() for n in run.nights}

    def _folders(self) -> dict[int, str]:
        """The folder that holds each slice's latest rows."""
        return {slice_: run.folder for run in self._log() for slice_ in run.slices}

    def _stored(self, table: str, slices: set[int] | None = None) -> DataFrame | None:
        """The latest rows of a table, of the given slices alone."""
        parts: dict[str, list[int]] = {}
        for slice_, folder in self._folders().items():
            if slices is None or slice_ in slices:
                parts.setdefault(folder, []).append(slice_)
        frames = [self.spark.read.parquet(f"{folder}/{table}").where(F.col("slice").isin(own)) for folder, own in parts.items()]
        return union_all(frames) if frames else None

    def fact(self, name: str, night: dt.date | None = None) -> DataFrame:
        """A fact as it was after ``night``, or as it is now."""
        rows = self.versions(name)
        held = F.col("valid_until").isNull() if night is None else (
            (F.col("valid_from") <= F.lit(night)) & (F.col("valid_until").isNull() | (F.lit(night) < F.col("valid_until"))))
        return rows.where(held).select(*TABLES[name].column_names)

    def versions(self, name: str) -> DataFrame:
        rows = self._stored(name)
        return self.spark.createDataFrame([], self.schemas[name]) if rows is None else rows.drop("slice")

    def apply(self, header: DataFrame, detail: DataFrame, lookups: Lookups, nights_per_run: int | None = None, runs: int | None = None) -> int:
        """Apply the nights that are due, oldest first; returns in how many runs.

        ``nights_per_run`` limits how many nights one pass applies; ``runs`` stops after so many passes.
        """
        slice_ = F.floor(F.col("order_id") / self.slice_orders).cast("long").alias("slice")
        headers = header.select(*HEADER_COLUMNS, _night(), slice_)
        lines = detail.select(*LINE_COLUMNS, _night(), slice_)
        seen = [
            rows.select("night", F.xxhash64(*columns).cast("decimal(38,0)").alias("version"))
            for rows, columns in ((headers, HEADER_COLUMNS), (lines, LINE_COLUMNS))
        ]
        found = union_all(seen).groupBy("night").agg(F.count(F.lit(1)).alias("rows"), F.sum("version").cast("string").alias("versions"))
        batches = {r.night: (r.rows, r.versions) for r in found.collect()}  # a row for each night
        applied = self.nights()
        due = sorted(night for night, batch in batches.items() if applied.get(night) != batch)
        step = nights_per_run or max(1, len(due))
        chunks = [due[i : i + step] for i in range(0, len(due), step)][:runs]
        for nights in chunks:
            self._apply(headers.where(_between(nights)), lines.where(_between(nights)), lookups, [(n, *batches[n]) for n in nights])
        return len(chunks)

    def _apply(self, headers: DataFrame, lines: DataFrame, lookups: Lookups, nights: list[tuple]) -> None:
        folder = f"{self.location}/runs/{uuid.uuid4().hex}"
        changed = headers.select("order_id", "slice").unionByName(lines.select("order_id", "slice")).distinct()
        changed.write.parquet(f"{folder}/changed")
        changed = self.spark.read.parquet(f"{folder}/changed")
        slices = {r.slice for r in changed.select("slice").distinct().collect()}
        ids = changed.select("order_id")

        def write(table: str, rows: DataFrame) -> DataFrame:
            rows.write.partitionBy("slice").parquet(f"{folder}/{table}")
            return self.spark.read.schema(rows.schema).parquet(f"{folder}/{table}")

        def merged(table: str, new: DataFrame, key: list[str]) -> DataFrame:
            old = self._stored(table, slices)
            return write(table, (new if old is None else old.unionByName(new)).dropDuplicates(key))

        own_headers = merged("headers", headers, ["order_id", "revision", "modified_ts"]).join(ids, "order_id", "left_semi")
        own_lines = merged("lines", lines, ["order_id", "line_id"]).join(ids, "order_id", "left_semi")
        for name, rows in fact_versions(own_headers, own_lines, lookups).items():
            old = self._stored(name, slices)
            write(name, rows if old is None else old.join(ids, "order_id", "left_anti").unionByName(rows))
        row = [(time.time_ns(), folder, sorted(slices), nights)]
        self.spark.createDataFrame(row, _LOG).coalesce(1).write.mode("append").parquet(f"{self.location}/_applied")
        self._runs = None

    def totals(self) -> DataFrame:
        """Rows and sums of the whole facts after every night that had a batch."""
        measures = {
            "fact_orders": ("order_total", "order_rows", "order_value", "decimal(20,2)"),
            "fact_currency_sales": ("amount", "sale_lines", "sales_amount", "decimal(38,6)"),
            "fact_price_gap": ("total_gap", "gap_lines", "total_gap", "decimal(32,2)"),
        }
        nights = self.spark.createDataFrame([(n,) for n in self.nights()], "night date")
        changes = [nights]
        for name, (column, rows, total, _) in measures.items():
            kept = self.versions(name)
            for night, sign in (("valid_from", 1), ("valid_until", -1)):
                per_night = kept.where(F.col(night).isNotNull()).groupBy(F.col(night).alias("night"))
                changes.append(per_night.agg((F.count(F.lit(1)) * sign).alias(f"{rows}_n"), (F.sum(column) * sign).cast("decimal(38,6)").alias(f"{total}_s")))
        stacked = changes[0]
        for change in changes[1:]:
            stacked = stacked.unionByName(change, allowMissingColumns=True)
        names = [(f"{rows}_n", f"{total}_s", rows, total, kind) for _, rows, total, kind in measures.values()]
        per_night = stacked.groupBy("night").agg(*(F.sum(c).alias(c) for n, s, *_ in names for c in (n, s)))
        so_far = Window.orderBy("night")  # one row for each night
        return per_night.select(
            F.col("night").alias("load_date"),
            *(c for n, s, rows, total, kind in names for c in (
                F.coalesce(F.sum(n).over(so_far), F.lit(0)).cast("bigint").alias(rows),
                F.coalesce(F.sum(s).over(so_far), F.lit(0)).cast(kind).alias(total))),
        )


def _between(nights: list[dt.date]) -> Column:
    """Whether a row is of one of the nights; their range lets whole row groups be skipped."""
    return (F.col("night") >= F.lit(nights[0])) & (F.col("night") <= F.lit(nights[-1])) & F.col("night").isin(nights)


def _ddl(table: str) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in TABLES[table].columns)
