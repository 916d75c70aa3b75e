"""Any question to the sales cube: measures of several facts, by chosen attributes, for chosen members.

Each fact is added up by its own keys first; only these sums meet the dimensions. An attribute that a fact
doesn't relate to neither splits nor restricts it: its measures repeat beside every member. Calculated measures
are worked out from the sums of each cell, at every level of a hierarchy anew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcube.operators.cube import drill_across, ratio
from starcube.plans.cube import SalesCube
from starcube.plans.facts import HOME_CURRENCY

# Measure: its fact, what is summed (None counts rows), and its type.
MEASURES = {
    "list_price_sum": ("price_gap", "list_price", "decimal(20,2)"),
    "unit_price_sum": ("price_gap", "unit_price", "decimal(20,2)"),
    "units": ("price_gap", "quantity", "bigint"),
    "unit_gap_sum": ("price_gap", "unit_gap", "decimal(21,2)"),
    "total_gap": ("price_gap", "total_gap", "decimal(32,2)"),
    "gap_lines": ("price_gap", None, "bigint"),
    "units_sold": ("currency_sales", "quantity", "bigint"),
    "sale_price_sum": ("currency_sales", "unit_price", "decimal(20,2)"),
    "sales_amount": ("currency_sales", "amount", "decimal(38,6)"),
    "sale_lines": ("currency_sales", None, "bigint"),
    "rate_sum": ("currency_sales", "rate", "decimal(20,4)"),
    "local_sales": ("currency_sales", f"if(currency_id = '{HOME_CURRENCY}', amount, 0)", "decimal(38,6)"),
    "foreign_sales": ("currency_sales", f"if(currency_id = '{HOME_CURRENCY}', 0, amount)", "decimal(38,6)"),
    "order_value": ("orders", "order_total", "decimal(20,2)"),
    "order_rows": ("orders", None, "bigint"),
    "real_orders": ("orders", "is_real", "bigint"),
}


@dataclass(frozen=True)
class Ratio:
    """One measure over another."""

    over: str
    under: str


@dataclass(frozen=True)
class Share:
    """A measure's part in the same cell with the attribute ``reset`` at All; no filter on it counts there."""

    of: str
    reset: str


CALCULATED = {
    "avg_gap": Ratio("total_gap", "gap_lines"),
    "avg_rate": Ratio("rate_sum", "sale_lines"),
    "order_share": Share("real_orders", "status"),
    "value_share": Share("order_value", "status"),
}

# Attribute: its dimension.
ATTRIBUTES = {
    "year": "dim_date", "semester_name": "dim_date", "quarter": "dim_date", "month": "dim_date",
    "product_number": "dim_product", "production_type": "dim_product", "color": "dim_product", "size": "dim_product",
    "product_id": "dim_product", "currency_id": "dim_currency", "seller_id": "dim_seller",
    "status": "dim_order", "channel": "dim_order",
    "full_name": "flat_seller", "territory_id": "flat_seller", "territory_name": "flat_seller", "group_name": "flat_seller",
    "territory_country": "flat_seller", "city_id": "flat_seller", "city_name": "flat_seller", "state_id": "flat_seller",
    "state_name": "flat_seller", "country_id": "flat_seller", "country_name": "flat_seller",
}
KEYS = {"dim_date": "date_id", "dim_product": "product_id", "flat_seller": "seller_id"}
# Captions that several members may share, and the keys that keep those apart.
CAPTION_KEYS = {"full_name": "seller_id", "territory_name": "territory_id", "state_name": "state_id", "country_name": "country_id"}
# Second roles of dimensions, reached through the order: the beginning of their attributes' names, and the key.
ROLES = {"order_seller": ("flat_seller", "order_seller_id"), "order_date": ("dim_date", "order_date_id")}

HIERARCHIES = {
    "calendar": ("year", "semester_name", "quarter", "month"),
    "sales_territory": ("group_name", "territory_country", "territory_id", "seller_id"),
    "home_geography": ("country_id", "state_id", "city_id", "seller_id"),
}


@dataclass(frozen=True)
class _Attribute:
    """Where an attribute comes from: a dimension's column, and the fact's key for it (None: no fact has one)."""

    name: str
    dimension: str
    key: str | None
    column: str

    @classmethod
    def of(cls, name: str) -> _Attribute:
        base, key_of = name.removesuffix("#key"), name.endswith("#key")
        for role, (dimension, key) in ROLES.items():
            own = base.removeprefix(f"{role}_")
            if own != base and ATTRIBUTES.get(own) == dimension:
                return cls(name, dimension, key, CAPTION_KEYS[own] if key_of else own)
        dimension = ATTRIBUTES[base]
        return cls(name, dimension, KEYS.get(dimension), CAPTION_KEYS[base] if key_of else base)

    @property
    def place(self) -> tuple[str, str]:
        return self.dimension, self.key or ""


def _known(name: str) -> bool:
    try:
        return bool(_Attribute.of(name))
    except KeyError:
        return False


def _with_keys(names: Sequence[str]) -> list[str]:
    """The attributes, and behind captions their keys."""
    return [n for name in names for n in ((name, f"{name}#key") if _Attribute.of(name).column in CAPTION_KEYS else (name,))]


def _dimension(cube: SalesCube, name: str) -> DataFrame:
    return cube.flat_seller if name == "flat_seller" else cube.wh.table(name)


def _allowed(where: Mapping[str, Sequence], attributes: Sequence[str]) -> Column:
    """Whether a row has allowed members of the attributes; None allows a missing member."""
    passes = F.lit(True)
    for name in attributes:
        members = where.get(name)
        if members is not None:
            known = F.coalesce(F.col(name).isin([m for m in members if m is not None]), F.lit(False))
            passes = passes & (known | F.col(name).isNull() if None in members else known)
    return passes


def _cells(cube: SalesCube, fact: str, measures: Sequence[str], by: Sequence[str], where: Mapping[str, Sequence]) -> DataFrame:
    """One fact's measures by all of ``by``."""
    wanted = [_Attribute.of(a) for a in dict.fromkeys([*by, *where])]
    rows = cube.fact_rows(fact, {a.name for a in wanted} | {a.key for a in wanted})
    own = [a.name for a in wanted if a.name in rows.columns]  # carried by the fact itself
    far = [a for a in wanted if a.name not in own and a.key in rows.columns]
    far.sort(key=lambda a: a.place)
    sums = [F.sum(F.expr(c)).alias(m) if (c := MEASURES[m][1]) else F.count(F.lit(1)).alias(m) for m in measures]
    # a fact's key may also be an attribute that is asked for, so joins have keys of their own
    keys = {key: f"#{key}" for key in dict.fromkeys(a.key for a in far)}
    cells = rows.where(_allowed(where, own)).groupBy(*own, *(F.col(k).alias(n) for k, n in keys.items())).agg(*sums)
    for (name, key), attributes in groupby(far, key=lambda a: a.place):
        columns = [F.col(a.column).alias(a.name) for a in attributes]
        cells = cells.join(_dimension(cube, name).select(F.col(KEYS[name]).alias(keys[key]), *columns), keys[key], "left")
    related = [a for a in by if a in own or a in {f.name for f in far}]
    cells = cells.where(_allowed(where, [a.name for a in far])).groupBy(*(f"`{a}`" for a in related)).agg(*(F.sum(m).alias(m) for m in measures))
    if not related:
        cells = cells.where(F.coalesce(*measures).isNotNull())
    unrelated = sorted((a for a in wanted if a.name in by and a.name not in related), key=lambda a: a.place)
    for (name, _), attributes in groupby(unrelated, key=lambda a: a.place):
        own_attributes = list(attributes)
        members = _dimension(cube, name).select(*(F.col(a.column).alias(a.name) for a in own_attributes))
        # every one of these rows is in the result
        cells = cells.crossJoin(members.where(_allowed(where, [a.name for a in own_attributes])).distinct())
    return cells.select(*(f"`{a}`" for a in by), *measures)


def _levels(cells: DataFrame, by: Sequence[str], hierarchy: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """The cells added up at every level of the hierarchy; ``level`` counts the attributes that are at All."""
    sets = [[F.col(f"`{a}`") for a in [*by, *hierarchy[:depth]]] for depth in range(len(hierarchy), -1, -1)]
    level = sum((F.grouping(a).cast("int") for a in hierarchy), F.lit(0)).alias("level")
    return cells.groupingSets(sets, *(F.col(f"`{a}`") for a in [*by, *hierarchy])).agg(*(F.sum(m).alias(m) for m in measures), level)


def query(
    cube: SalesCube, measures: Sequence[str], by: Sequence[str] = (), where: Mapping[str, Sequence] | None = None, hierarchy: str | None = None
) -> DataFrame:
    """``measures`` by the attributes ``by``, over the rows with the members that ``where`` allows.

    With a ``hierarchy`` there is a row for every level: the columns ``level`` (0 for the lowest) and its attributes, null
    where they are at All, come first. Members compare exactly and are told apart by their keys, not their
    captions. A null attribute stands for rows without such a member. Sums skip nulls; a measure without values is null.
    """
    where, path = dict(where or {}), HIERARCHIES[hierarchy] if hierarchy else ()
    unknown = [m for m in measures if m not in MEASURES and m not in CALCULATED] + [a for a in [*by, *where] if not _known(a)]
    if unknown or not measures:
        raise ValueError(f"unknown measures or attributes: {unknown}" if unknown else "no measures")
    calculated = [CALCULATED[m] for m in measures if m in CALCULATED]
    parts = [p for c in calculated for p in ((c.over, c.under) if isinstance(c, Ratio) else (c.of,))]
    stored = list(dict.fromkeys([*(m for m in measures if m in MEASURES), *parts]))
    facts = dict.fromkeys(MEASURES[m][0] for m in stored)
    if path and any(ATTRIBUTES[a] == "dim_product" for a in path) and set(facts) != {"price_gap"}:
        raise ValueError(f"the hierarchy {hierarchy} relates to the price gap alone")

    shares = list(dict.fromkeys(c for c in calculated if isinstance(c, Share)))
    resets = {s.reset: where.pop(s.reset, None) for s in shares}
    shown = _with_keys([a for a in by if a not in path])
    split = [*shown, *(r for r in resets if r not in by)]
    grouping = [*split, *path]
    cells = drill_across(grouping, *(_cells(cube, f, [m for m in stored if MEASURES[m][0] == f], grouping, where) for f in facts))
    if path:
        cells = _levels(cells, split, path, stored)
    level = ["level", *path] if path else []
    for share in shares:
        rest = [f"`{a}`" for a in [*level, *split] if a != share.reset]
        cells = cells.withColumn(f"#{share.of}", F.sum(share.of).over(Window.partitionBy(*rest)))
    totals = [f"#{s.of}" for s in shares]
    if resets:
        cells = cells.where(_allowed({r: m for r, m in resets.items() if m is not None}, list(resets)))
    if len(split) > len(shown):
        sums = [*(F.sum(m).alias(m) for m in stored), *(F.max(t).alias(t) for t in totals)]
        cells = cells.groupBy(*(f"`{a}`" for a in [*level, *shown])).agg(*sums)

    def value(name: str) -> Column:
        if name in MEASURES:
            return F.col(name).cast(MEASURES[name][2]).alias(name)
        c = CALCULATED[name]
        return (ratio(c.over, c.under) if isinstance(c, Ratio) else ratio(c.of, f"#{c.of}")).alias(name)

    return cells.select(*level, *(a for a in by if a not in path), *map(value, measures))
