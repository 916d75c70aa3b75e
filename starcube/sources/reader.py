"""Schema-checked reads of the raw extracts.

Extracts are Parquet files named ``<table>.parquet`` under one source directory. Each read is checked
against the declared schema in :mod:`starcube.sources.schemas`; only the declared columns are
selected, so Spark prunes everything else at the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starcube.sources.schemas import SOURCE_SCHEMAS


class SourceSchemaError(ValueError):
    """Raised when an extract lacks a declared column or holds it with another type."""


def source_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def check_schema(table: str, actual: T.StructType, declared: T.StructType) -> None:
    """Fail unless every declared column is present with its declared type (extra columns are fine)."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif found[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {found[f.name].simpleString()}, declared {f.dataType.simpleString()}"
            )
    if problems:
        raise SourceSchemaError(f"{table}: " + "; ".join(problems))


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one extract, check it against its declared schema and keep only the declared columns."""
    declared = SOURCE_SCHEMAS[table]
    df = spark.read.parquet(source_path(source_dir, table))
    check_schema(table, df.schema, declared)
    return df.select([f.name for f in declared.fields])


def source_files(spark: SparkSession, *paths: str) -> list[tuple[str, int, str]]:
    """Path, size and modification time of every file at the paths, from their listing alone."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    files = listed.select("path", "length", listed["modificationTime"].cast("string")).collect()  # doesn't open the files
    return sorted(tuple(f) for f in files if not f.path.rsplit("/", 1)[-1].startswith(("_", ".")))


@dataclass
class Sources:
    """The extracts under one directory, read on first use (reads are lazy DataFrames)."""

    spark: SparkSession
    source_dir: str
    _frames: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            self._frames[table] = read_source(self.spark, self.source_dir, table)
        return self._frames[table]

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_") or table not in SOURCE_SCHEMAS:
            raise AttributeError(table)
        return self[table]
