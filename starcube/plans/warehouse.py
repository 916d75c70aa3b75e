"""The sales warehouse built from the extracts: all twelve tables, lazily.

:class:`Warehouse` builds each table on first use from staged sources. Tables come in two forms:

* ``rows(name)``: the builder's output before the casts, with decimal values rounded but not yet
  narrowed (the column-fit check reads these);
* ``table(name)``: the conformed table as loaded, default members and placeholder orders included
  unless the warehouse was created with ``with_members=False``.

Nothing is computed until an action runs; Catalyst plans each question over just the tables and
columns it touches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.functions import dates
from starcube.plans import dimensions as D
from starcube.plans import facts as FA
from starcube.plans import members as M
from starcube.plans.conform import conform
from starcube.plans.model import TABLE_ORDER
from starcube.sources.reader import Sources
from starcube.sources.staging import staged_frames


class Warehouse:
    def __init__(
        self,
        spark: SparkSession,
        staged: Mapping[str, DataFrame],
        with_members: bool = True,
        calendar_start: dt.date = dates.CALENDAR_START,
        calendar_end: dt.date = dates.CALENDAR_END,
        placeholder_years: tuple[int, ...] = M.PLACEHOLDER_YEARS,
        tables: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.staged = dict(staged)
        self.with_members = with_members
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end
        self.placeholder_years = placeholder_years
        self._rows: dict[str, DataFrame] = {}
        self._tables: dict[str, DataFrame] = dict(tables or {})  # those that are stored already

    @classmethod
    def from_sources(cls, spark: SparkSession, source_dir: str, **kwargs) -> Warehouse:
        """A warehouse over the extracts in ``source_dir`` (schema-checked, staged lazily)."""
        return cls(spark, staged_frames(Sources(spark, source_dir)), **kwargs)

    def __getitem__(self, name: str) -> DataFrame:
        return self.staged[name]

    def rows(self, name: str) -> DataFrame:
        """Builder output of a table, before the casts and without added members."""
        if name not in self._rows:
            s = self.staged
            builders = {
                "dim_country": lambda: D.dim_country(s["country_region"]),
                "dim_state": lambda: D.dim_state(s["state_province"]),
                "dim_city": lambda: D.dim_city(s["entity_address"], s["employee"]),
                "dim_product": lambda: D.dim_product(s["product"]),
                "dim_currency": lambda: D.dim_currency(s["currencies"]),
                "dim_territory": lambda: D.dim_territory(s["sales_territory"]),
                "dim_date": lambda: D.dim_date(self.spark, self.calendar_start, self.calendar_end),
                "dim_seller": lambda: D.dim_seller(s["sales_person"], s["employee"], s["entity_address"]),
                "dim_order": lambda: D.dim_order(s["order_header"]),
                "fact_price_gap": lambda: FA.price_gap_rows(
                    s["order_detail"], s["order_header"], s["product"], s["price_history"],
                    bounds=self.source_rows),
                "fact_currency_sales": lambda: FA.currency_sales_rows(
                    s["order_detail"], s["order_header"], s["currency_rate"], bounds=self.source_rows),
                "fact_orders": lambda: FA.fact_orders_rows(s["order_header"]),
            }
            self._rows[name] = builders[name]()
        return self._rows[name]

    def built(self, name: str) -> DataFrame:
        """The conformed table without default members or placeholders."""
        return conform(self.rows(name), name)

    def table(self, name: str) -> DataFrame:
        """The table as loaded: conformed, with default members and placeholders when enabled."""
        if name not in self._tables:
            df = self.built(name)
            if self.with_members:
                if name in M.DEFAULT_MEMBERS:
                    df = M.with_default_member(df, name)
                elif name == "dim_order":
                    df = df.unionByName(M.placeholder_dim_rows(self.placeholders))
                elif name == "fact_orders":
                    df = df.unionByName(M.placeholder_fact_rows(self.placeholders))
            self._tables[name] = df
        return self._tables[name]

    @cached_property
    def source_rows(self) -> dict[str, int]:
        """Row counts of the reference-data extracts (everything but the two order extracts).

        One job counts them all; the counts bound every table derived from them, which lets the
        size-checked broadcasts decide without a counting job of their own.
        """
        names = [t for t in self.staged if t not in ("order_header", "order_detail")]
        if not names:
            return {}
        counted = None
        for t in names:
            part = self.staged[t].agg(F.count(F.lit(1)).alias("n")).select(F.lit(t).alias("t"), "n")
            counted = part if counted is None else counted.unionByName(part)
        return {r["t"]: r["n"] for r in counted.collect()}

    def bound(self, name: str) -> int | None:
        """A proven upper bound on the rows of a dimension as loaded (members included), or None.

        Each dimension is a projection of one extract, or a join of unique-keyed extracts onto
        the address bridge, so its extract's row count (plus the default member) bounds it.
        """
        source = {
            "dim_country": "country_region", "dim_state": "state_province", "dim_city": "entity_address",
            "dim_product": "product", "dim_currency": "currencies", "dim_territory": "sales_territory",
            "dim_seller": "entity_address",
        }
        if name == "dim_date":
            return (self.calendar_end - self.calendar_start).days + 1
        if name in source and source[name] in self.source_rows:
            return self.source_rows[source[name]] + 1
        return None

    @cached_property
    def placeholders(self) -> DataFrame:
        return M.placeholder_orders(self.spark, self.placeholder_years)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLE_ORDER}
