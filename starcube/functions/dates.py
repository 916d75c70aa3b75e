"""Calendar functions: integer date keys, Spanish calendar captions and the calendar generator."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spanish month names, January to December.
MONTH_NAMES = [
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
]
# Spanish weekday names, Monday to Sunday.
DAY_NAMES = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]
# Quarter captions, first to fourth.
QUARTER_NAMES = ["1er Trimestre", "2do Trimestre", "3er Trimestre", "4to Trimestre"]
# Semester captions: months 1-6, then months 7-12.
SEMESTER_NAMES = ["1er Semestre", "2do Semestre"]

CALENDAR_START = dt.date(2011, 1, 1)
CALENDAR_END = dt.date(2014, 12, 31)


def date_key(col: Column | str) -> Column:
    """A date or timestamp as the integer yyyymmdd."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def date_from_key(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c.cast("string"), "yyyyMMdd")


def _pick(names: list[str], one_based_index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), one_based_index)


def month_name(col: Column) -> Column:
    return _pick(MONTH_NAMES, F.month(col))


def day_name(col: Column) -> Column:
    return _pick(DAY_NAMES, F.weekday(col) + 1)


def quarter_name(col: Column) -> Column:
    return _pick(QUARTER_NAMES, F.quarter(col))


def semester_name(col: Column) -> Column:
    return F.when(F.month(col) <= 6, F.lit(SEMESTER_NAMES[0])).otherwise(F.lit(SEMESTER_NAMES[1]))


def calendar(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with the ten calendar columns.

    The days are generated by ``spark.range`` over the day offsets, so the calendar is built in
    parallel and its size depends only on the range.
    """
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (
        spark.range(0, days, numPartitions=1)
        .select(d.alias("full_date"))
        .select(
            date_key("full_date").alias("date_id"),
            "full_date",
            F.year("full_date").alias("year"),
            month_name(F.col("full_date")).alias("month_name"),
            F.month("full_date").alias("month"),
            F.quarter("full_date").alias("quarter"),
            quarter_name(F.col("full_date")).alias("quarter_name"),
            semester_name(F.col("full_date")).alias("semester_name"),
            F.dayofmonth("full_date").alias("day"),
            day_name(F.col("full_date")).alias("day_name"),
        )
    )
