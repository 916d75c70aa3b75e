"""Extracts are read against their declared schema."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starcube.sources.reader import SourceSchemaError, read_source
from tests.builders import table


def test_an_extract_with_another_schema_is_refused(spark, scratch):
    rows = table(spark, "currencies", [dict(currency_code="EUR", name="Euro")])
    cases = {
        "more": rows.withColumn("extra", F.lit(1)),
        "fewer": rows.drop("name"),
        "other": rows.withColumn("name", F.lit(1)),
    }
    for name, frame in cases.items():
        frame.write.parquet(os.path.join(scratch, name, "currencies.parquet"))
    assert read_source(spark, os.path.join(scratch, "more"), "currencies").columns == rows.columns
    with pytest.raises(SourceSchemaError, match="missing column name"):
        read_source(spark, os.path.join(scratch, "fewer"), "currencies")
    with pytest.raises(SourceSchemaError, match="name is int, declared string"):
        read_source(spark, os.path.join(scratch, "other"), "currencies")
