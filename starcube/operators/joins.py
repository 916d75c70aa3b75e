"""Join operators: size-checked broadcast, keyed lookups with defaults and the as-of join.

Broadcasting is only ever applied behind :func:`bounded_broadcast`, which proves the side's size by
counting at most ``max_rows + 1`` rows. Beyond the bound the join stays a shuffle join, and adaptive
query execution splits skewed partitions of the large side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest side, in rows, that is ever broadcast. Dimensions, the calendar, rates and price
# histories sit far below it; facts and order-keyed dimensions never qualify.
BROADCAST_MAX_ROWS = 2_000_000

# Days in one range of the sorted as-of join, and how many ranges share the days after the last change.
RANGE_DAYS = 60
TAIL_RANGES = 16


def bounded_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, known_rows: int | None = None
) -> DataFrame:
    """``broadcast(df)`` when it provably holds at most ``max_rows`` rows, else ``df`` unchanged.

    ``known_rows`` is an upper bound already proven by the caller (for example the row count of
    the source table a dimension is a projection of); without it the check counts
    ``df.limit(max_rows + 1)``, so it never reads more than the bound needs.
    """
    n = known_rows if known_rows is not None else df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    defaults: dict[str, Column] | None = None,
    found_col: str | None = None,
    known_rows: int | None = None,
) -> DataFrame:
    """Left join ``df`` to a keyed lookup ``table``; a miss takes ``defaults`` for the looked-up columns.

    ``found_col``, when given, names a boolean column that is true for a hit.
    """
    keys = [on] if isinstance(on, str) else list(on)
    marker = "__found"
    t = bounded_broadcast(table.withColumn(marker, F.lit(True)), known_rows=known_rows)
    out = df.join(t, keys, "left")
    for name, value in (defaults or {}).items():
        out = out.withColumn(name, F.when(F.col(marker).isNull(), value).otherwise(F.col(name)))
    if found_col:
        out = out.withColumn(found_col, F.col(marker).isNotNull())
    return out.drop(marker)


def validity_intervals(
    history: DataFrame, by: str, start: str, value: str, tie_break: Column | None = None
) -> DataFrame:
    """Turn a history of (by, start, value) rows into non-overlapping [start, next_start) intervals.

    Rows sharing ``by`` and ``start`` are ties; ``tie_break`` chooses among them (default: the
    highest value, nulls lowest). The window runs over the history only, one key at a time.
    """
    chosen = tie_break if tie_break is not None else F.max(value)
    per_start = history.groupBy(by, start).agg(chosen.alias(value))
    w = Window.partitionBy(by).orderBy(start)
    return per_start.withColumn("_next_start", F.lead(start).over(w))


def asof_join(
    left: DataFrame,
    intervals: DataFrame,
    by: str,
    left_on: Column,
    start: str,
    carry: Sequence[str],
    matched_col: str = "_asof_matched",
    known_rows: int | None = None,
) -> DataFrame:
    """Backward as-of join: attach, to each left row, the interval of its key in force at ``left_on``.

    The interval in force is the one with the latest ``start`` on or before ``left_on`` (the bound
    is inclusive). Left rows with no such interval keep nulls and ``matched_col`` false. Few intervals
    are broadcast: an equi-join on ``by`` with a range condition. For many, where each left row would be
    compared with its key's whole history, left rows and intervals are sorted together; ``left_on`` and
    ``start`` are dates then.
    """
    n = known_rows if known_rows is not None else intervals.limit(BROADCAST_MAX_ROWS + 1).count()
    if n > BROADCAST_MAX_ROWS:
        return _asof_in_order(left, intervals, by, left_on, start, carry, matched_col)
    iv = intervals.select(
        F.col(by).alias("_iv_by"),
        F.col(start).alias("_iv_start"),
        F.col("_next_start").alias("_iv_next"),
        *[F.col(c).alias(f"_iv_{c}") for c in carry],
        F.lit(True).alias(matched_col),
    )
    iv = F.broadcast(iv)
    cond = (
        (F.col(by) == F.col("_iv_by"))
        & (F.col("_iv_start") <= left_on)
        & (F.col("_iv_next").isNull() | (left_on < F.col("_iv_next")))
    )
    out = left.join(iv, cond, "left")
    return out.select(
        *left.columns,
        *[F.col(f"_iv_{c}").alias(c) for c in carry],
        F.coalesce(F.col(matched_col), F.lit(False)).alias(matched_col),
    )


def _asof_in_order(
    left: DataFrame, intervals: DataFrame, by: str, left_on: Column, start: str, carry: Sequence[str], matched_col: str
) -> DataFrame:
    """The as-of join as one sorted pass, in which each left row takes the last interval before it.

    A key's rows are cut into ranges of days, so that one that very many left rows have is no single task's.
    An interval takes part in every range that it reaches into. After the last start of all, where nothing
    changes any more, the ranges are dealt out over ``TAIL_RANGES``, so open intervals have an end.
    """
    def range_of(day: Column) -> Column:
        return F.floor(F.unix_date(day) / RANGE_DAYS).cast("int")

    dated = intervals.where(F.col(by).isNotNull() & F.col(start).isNotNull())
    last = dated.agg(F.max(range_of(F.col(start)))).first()[0] or 0
    own = range_of(left_on)
    own = F.when(own <= last, own).otherwise(last + 1 + (own - last - 1) % TAIL_RANGES)
    # rows without a key or a day match nothing and are spread anyhow
    spread = F.pmod(F.xxhash64(*left.columns), F.lit(1_000)).cast("int")
    own = F.when(F.col(by).isNull() | own.isNull(), -1_000_000 - spread).otherwise(own)
    ends = F.coalesce(range_of(F.date_sub("_next_start", 1)), F.lit(last + TAIL_RANGES))
    value = F.struct(*carry).alias("_value")
    prices = dated.select(F.col(by).alias("_by"), F.col(start).alias("_day"), F.explode(F.sequence(range_of(F.col(start)), ends)).alias("_range"), value)
    rows = left.select(F.col(by).alias("_by"), left_on.alias("_day"), own.alias("_range"), F.struct(*left.columns).alias("_row"))
    so_far = Window.partitionBy("_by", "_range").orderBy("_day", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.unionByName(prices, allowMissingColumns=True).withColumn("_value", F.last("_value", ignorenulls=True).over(so_far))
    return found.where("_row is not null").select(
        *(F.col("_row")[c].alias(c) for c in left.columns), *(F.col("_value")[c].alias(c) for c in carry), F.col("_value").isNotNull().alias(matched_col)
    )
