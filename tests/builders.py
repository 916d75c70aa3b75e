"""Small typed source tables built in the test, with every column of the declared schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from starcube.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A source table from dicts; columns left out are null."""
    schema = SOURCE_SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def sources(spark: SparkSession, **tables: list[dict]) -> dict[str, DataFrame]:
    """All twelve source tables: the given ones filled, the others empty."""
    return {name: table(spark, name, tables.get(name, [])) for name in SOURCE_TABLES}


def ts(y: int, m: int, d: int) -> dt.datetime:
    return dt.datetime(y, m, d)


def dec(x) -> Decimal:
    return Decimal(str(x))
