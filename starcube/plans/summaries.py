"""Stored summaries of the facts, from which questions by date and seller are answered without the facts.

There is a summary for each of several grains, from single days and sellers to whole years. A question reads the
one with the fewest rows among those that have its attributes. Summaries are stored by year; a refresh
rewrites only the years in which a row has changed.

Storage under a location: ``runs/<id>/<grain>/year=<y>/``, and ``_refreshed``, a log with a row for each refresh, which
names the folder of every year and counts the rows of every grain. What isn't in the log isn't read.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.operators.checks import union_all
from starcube.streaming.orders import read_if_there

# The facts' names in the summaries, what is summed up as quantity and amount.
FACTS = {
    "price_gap": ("fact_price_gap", "quantity", "total_gap"),
    "currency_sales": ("fact_currency_sales", "quantity", "amount"),
    "orders": ("fact_orders", None, "order_total"),
}
#: Attributes of each grain beside the year, finest first. ``month_id`` is the year and month as a number.
GRAINS = {
    "day_seller": ("month_id", "date_id", "seller_id"),
    "month_seller": ("month_id", "seller_id"),
    "month": ("month_id",),
    "year": (),
}
MEASURES = ("rows", "quantity", "amount")

_LOG = (
    "refreshed_ns long, folders array<struct<year: int, folder: string>>, sizes array<struct<year: int, grain: string, rows: long>>, "
    "parts array<struct<fact_name: string, year: int, rows: long, versions: string, changed: boolean>>"
)


def leaf_summaries(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, quantity and amount of each fact by day and seller."""
    def leaf(name: str, table: str, quantity: str | None, amount: str) -> DataFrame:
        units = F.sum(quantity).cast("bigint") if quantity else F.lit(None).cast("bigint")
        sums = facts[table].groupBy("date_id", "seller_id").agg(
            F.count(F.lit(1)).alias("rows"), units.alias("quantity"), F.sum(amount).cast("decimal(38,6)").alias("amount"))
        return sums.select(F.lit(name).alias("fact_name"), "date_id", "seller_id", *MEASURES)

    return union_all([leaf(name, *fact) for name, fact in FACTS.items()])


def _added_up(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    sums = (F.sum("rows").alias("rows"), F.sum("quantity").alias("quantity"), F.sum("amount").cast("decimal(38,6)").alias("amount"))
    return rows.groupBy("fact_name", *by).agg(*sums)


class Summaries:
    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location.rstrip("/")

    def _last(self):
        log = read_if_there(self.spark, f"{self.location}/_refreshed")
        return None if log is None else log.orderBy(F.col("refreshed_ns").desc()).first()

    def refresh(self, facts: Mapping[str, DataFrame]) -> list[int]:
        """Bring the summaries up to date with the facts; returns the years that were rewritten."""
        folder = f"{self.location}/runs/{uuid.uuid4().hex}"
        leaf = leaf_summaries(facts).withColumns({"month_id": F.floor(F.col("date_id") / 100).cast("int"), "year": F.floor(F.col("date_id") / 10_000).cast("int")})
        leaf = leaf.persist()
        version = F.sum(F.xxhash64("date_id", "seller_id", *MEASURES).cast("decimal(38,0)")).cast("string")
        found = leaf.groupBy("fact_name", "year").agg(F.count(F.lit(1)).alias("rows"), version.alias("versions")).collect()  # a row for each fact and year
        last = self._last()
        before = {(p.fact_name, p.year): (p.rows, p.versions) for p in last.parts} if last else {}
        now = {(p.fact_name, p.year): (p.rows, p.versions) for p in found}
        changed = {part for part in before.keys() | now.keys() if before.get(part) != now.get(part)}
        years = sorted({year for _, year in changed})
        sizes = {(s.year, s.grain): s.rows for s in last.sizes} if last else {}
        folders = {f.year: f.folder for f in last.folders} if last else {}
        if years:
            kept = {year for _, year in now}
            rewritten = leaf.where(F.col("year").isin(years))
            for grain, attributes in GRAINS.items():
                rows = _added_up(rewritten, ["year", *attributes])
                rows.write.partitionBy("year").parquet(f"{folder}/{grain}")
                counted = self.spark.read.schema(rows.schema).parquet(f"{folder}/{grain}").groupBy("year").count().collect()
                sizes |= {(r.year, grain): r["count"] for r in counted}
            folders = {year: path for year, path in (folders | dict.fromkeys(years, folder)).items() if year in kept}
        leaf.unpersist()
        parts = [(*part, *now[part], part in changed) for part in sorted(now)]
        row = (time.time_ns(), sorted(folders.items()), [(*key, n) for key, n in sorted(sizes.items()) if key[0] in folders], parts)
        self.spark.createDataFrame([row], _LOG).coalesce(1).write.mode("append").parquet(f"{self.location}/_refreshed")
        return years

    def grain_for(self, attributes: Sequence[str]) -> str:
        """The smallest summary that has the attributes."""
        able = [grain for grain, own in GRAINS.items() if set(attributes) <= {"year", *own}]
        if not able:
            raise ValueError(f"no summary has {sorted(set(attributes))}")
        sizes = self._last().sizes
        return min(reversed(able), key=lambda grain: sum(s.rows for s in sizes if s.grain == grain))

    def answer(self, by: Sequence[str], years: Sequence[int] | None = None) -> DataFrame:
        """Rows, quantity and amount of each fact by the attributes, of all or some years; reads summaries alone."""
        grain = self.grain_for(by)
        stored: dict[str, list[int]] = {}
        for year, folder in self._last().folders:
            if years is None or year in years:
                stored.setdefault(folder, []).append(year)
        parts = [self.spark.read.parquet(f"{folder}/{grain}").where(F.col("year").isin(own)) for folder, own in stored.items()]
        if not parts:
            raise ValueError("no summaries of these years are stored")
        return _added_up(union_all(parts), by)

    def changes(self) -> DataFrame:
        """Whether the last refresh found other rows than the one before, by fact and year."""
        parts = [(p.fact_name, p.year, p.changed) for p in self._last().parts]
        return self.spark.createDataFrame(parts, "fact_name string, year int, changed boolean")
