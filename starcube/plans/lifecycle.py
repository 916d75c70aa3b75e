"""The warehouse lifecycle: create, bulk load, full reload with restart, quarantine, cube refresh.

Storage layout under a warehouse location (any Hadoop-compatible path the cluster shares):

* ``runs/<fingerprint>/<run>/<table>/<attempt>/``: one Parquet directory per table write. A table's
  write is recorded in ``runs/<fingerprint>/<run>/_finished`` only after Spark has committed it, so a
  write cut off midway is never listed and never read; a restart writes that table again under a
  fresh attempt. ``runs/<fingerprint>/_ended`` lists the runs whose outcome is known; the next reload
  builds everything anew.
* ``_published``: an append-only Parquet log; each row maps all twelve table names to the table
  directories of one complete warehouse. Readers take the latest row. Publishing is the append of
  that one row, so readers see the previous warehouse or the complete new one, never a mix.

``<fingerprint>`` identifies the sources (their files, sizes and modification times), so finished
tables are reused only to go on with a stopped run over unchanged sources. Nothing here deletes files:
superseded directories stay until an operator removes them.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starcube.operators.joins import bounded_broadcast
from starcube.plans import quality as Q
from starcube.plans.model import TABLE_ORDER, TABLES
from starcube.plans.stored import stored_warehouse
from starcube.plans.summaries import leaf_summaries
from starcube.plans.warehouse import Warehouse
from starcube.sources.reader import Sources, source_files, source_path
from starcube.sources.schemas import SOURCE_TABLES
from starcube.sources.staging import NEEDED_COLUMNS, partitions_for, read_buckets, shuffles_of, staged_frames, write_buckets

RESULT_SCHEMA = "table_name string, rows_built bigint, violations bigint"


class ReloadFailed(RuntimeError):
    """A reload found violations; the previous warehouse stays published. ``rows`` holds the result."""

    def __init__(self, rows: DataFrame):
        super().__init__("the rebuilt warehouse has violations; the previous warehouse stays published")
        self.rows = rows


def _join(*parts: str) -> str:
    return "/".join([parts[0].rstrip("/"), *[p.strip("/") for p in parts[1:]]])


def _read_log(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def source_fingerprint(spark: SparkSession, source_dir: str) -> str:
    """Identify the sources by their files' paths, sizes and modification times."""
    files = source_files(spark, *(source_path(source_dir, t) for t in SOURCE_TABLES))
    return hashlib.sha256(repr(files).encode()).hexdigest()[:20]


# ---- publishing ------------------------------------------------------------------------------


def publish(spark: SparkSession, location: str, table_paths: Mapping[str, str]) -> None:
    """Make one complete set of table directories the current warehouse, in one committed append."""
    row = [(time.time_ns(), dict(table_paths))]
    spark.createDataFrame(row, "published_ns long, tables map<string,string>").coalesce(1).write.mode(
        "append").parquet(_join(location, "_published"))


def published_paths(spark: SparkSession, location: str) -> dict[str, str] | None:
    """The table directories of the current warehouse, or None before the first publish."""
    log = _read_log(spark, _join(location, "_published"))
    if log is None:
        return None
    latest = log.orderBy(F.col("published_ns").desc()).select("tables").limit(1).collect()
    return dict(latest[0]["tables"]) if latest else None


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read one table of the current warehouse."""
    paths = published_paths(spark, location)
    if not paths:
        raise ValueError(f"no warehouse is published at {location}")
    return spark.read.schema(TABLES[table].schema).parquet(paths[table])


# ---- create and bulk load --------------------------------------------------------------------


def create_warehouse(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Drop the catalog database ``name`` if present and create twelve empty typed tables.

    The tables are external tables over a new, empty table directory each, published as the
    current warehouse; rows loaded before are no longer visible. Dropping the database removes
    only catalog entries.
    """
    attempt = uuid.uuid4().hex
    spark.sql(f"DROP DATABASE IF EXISTS `{name}` CASCADE")
    spark.sql(f"CREATE DATABASE `{name}` LOCATION '{_join(location, 'catalog', attempt)}'")
    paths = {}
    for table in TABLE_ORDER:
        path = _join(location, "empty", attempt, table)
        spark.createDataFrame([], TABLES[table].schema).write.parquet(path)
        cols = ", ".join(f"`{c}` {t}" for c, t in TABLES[table].columns)
        spark.sql(f"CREATE TABLE `{name}`.`{table}` ({cols}) USING parquet LOCATION '{path}'")
        paths[table] = path
    publish(spark, location, paths)
    counts = [
        (t, len(TABLES[t].columns), spark.table(f"`{name}`.`{t}`").count()) for t in TABLE_ORDER
    ]
    return spark.createDataFrame(counts, "table_name string, column_count int, row_count bigint")


def bulk_load(df: DataFrame, path: str, table: str, mapping: Mapping[str, str]) -> None:
    """Append ``df`` to the table at ``path`` through ``mapping`` (input column -> table column).

    Input columns the mapping leaves out are dropped. The mapping and types are checked before
    anything is written. The rows go to a folder of their own, which one log row then makes part of
    the table: :func:`loaded_table` never sees part of a load, and a load that fails changes nothing.
    """
    spec = TABLES[table]
    targets = set(mapping.values())
    missing = [c for c in spec.column_names if c not in targets]
    unknown = [c for c in targets if c not in spec.column_names]
    if missing or unknown:
        raise ValueError(f"mapping for {table}: missing {missing}, unknown {unknown}")
    inverse = {dst: src for src, dst in mapping.items()}
    fields = {f.name: f.dataType for f in spec.schema.fields}
    rows = df.select(*[F.col(inverse[c]).cast(fields[c]).alias(c) for c in spec.column_names])
    folder = _join(path, "loads", uuid.uuid4().hex)
    rows.write.parquet(folder)
    log = df.sparkSession.createDataFrame([(folder,)], "folder string")
    log.coalesce(1).write.mode("append").parquet(_join(path, "_loads"))


def loaded_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The rows of all finished loads of the table at ``path``."""
    log = _read_log(spark, _join(path, "_loads"))
    folders = [r["folder"] for r in log.collect()] if log is not None else []
    schema = TABLES[table].schema
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


# ---- full reload -----------------------------------------------------------------------------


@dataclass
class ReloadOutcome:
    rows: DataFrame
    published: bool
    table_paths: dict[str, str]


def _run_dir(spark: SparkSession, source_dir: str, location: str) -> str:
    """The folder of the run that is under way over these sources, or of a new one."""
    runs = _join(location, "runs", source_fingerprint(spark, source_dir))
    ended = _read_log(spark, _join(runs, "_ended"))
    return _join(runs, str(0 if ended is None else ended.count()))


def _end_run(spark: SparkSession, source_dir: str, location: str) -> None:
    run_dir = _run_dir(spark, source_dir, location)
    spark.createDataFrame([(run_dir,)], "run string").coalesce(1).write.mode("append").parquet(_join(run_dir.rsplit("/", 1)[0], "_ended"))


def _finished(spark: SparkSession, run_dir: str) -> dict[str, str]:
    log = _read_log(spark, _join(run_dir, "_finished"))
    if log is None:
        return {}
    return {r["table_name"]: r["path"] for r in log.select("table_name", "path").collect()}


def _record_finished(spark: SparkSession, run_dir: str, table: str, path: str) -> None:
    spark.createDataFrame([(table, path)], "table_name string, path string").coalesce(1).write.mode(
        "append").parquet(_join(run_dir, "_finished"))


def build_tables(
    spark: SparkSession,
    source_dir: str,
    location: str,
    stop_after: int | None = None,
) -> dict[str, str]:
    """Write the twelve tables of a full reload, reusing those that a stopped run over these sources has finished.

    Staged current orders and distinct lines are written once per run and the tables are built
    from them, which cuts lineage and lets each table reread its inputs after a lost executor. They are stored
    in buckets by order and without the columns that no table needs, so both line facts join them where they lie.
    ``stop_after`` stops after that many newly written tables (to exercise restarts).
    """
    run_dir = _run_dir(spark, source_dir, location)
    done = _finished(spark, run_dir)
    sources = Sources(spark, source_dir)
    buckets = partitions_for(*(sources[name] for name in NEEDED_COLUMNS))
    staged = staged_frames(sources, buckets)
    for name, columns in NEEDED_COLUMNS.items():
        key, rows = f"staged_{name}", staged[name].select(*columns)
        if key not in done:
            done[key] = write_buckets(rows, _join(run_dir, key), "order_id", buckets)
            _record_finished(spark, run_dir, key, done[key])
        staged[name] = read_buckets(spark, done[key], rows.schema, "order_id")
    wh = Warehouse(spark, staged)
    written = 0
    for table in TABLE_ORDER:
        if table in done:
            continue
        if stop_after is not None and written >= stop_after:
            break
        path = _join(run_dir, table, uuid.uuid4().hex)
        wh.table(table).write.parquet(path)
        _record_finished(spark, run_dir, table, path)
        done[table] = path
        written += 1
    return {t: done[t] for t in TABLE_ORDER if t in done}


def _by_order(rows: DataFrame) -> DataFrame:
    """Rows of a written table; those of a large one are dealt out by order, so that no task has many to group at once."""
    partitions = partitions_for(rows) if "order_id" in rows.columns else None
    return rows.repartition(partitions, "order_id") if partitions else rows


def check_written(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """rows_built and violations per table for written tables, each read once."""
    stored = stored_warehouse(spark, paths).tables()
    written = Warehouse(spark, {}, with_members=False, tables={name: _by_order(rows) for name, rows in stored.items()})
    with shuffles_of(spark, partitions_for(*stored.values())):  # the keys of all tables meet in one shuffle
        found = {r["table_name"]: r for r in Q.rows_and_violations(written).collect()}
    rows = [(t, found[t]["rows_built"], found[t]["violations"]) if t in found else (t, 0, 0) for t in TABLE_ORDER]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def full_reload(
    spark: SparkSession,
    source_dir: str,
    location: str,
    strict: bool = True,
    stop_after: int | None = None,
) -> ReloadOutcome:
    """Rebuild all twelve tables, check them and publish them as a whole only without violations.

    A run that was stopped goes on with the tables it lacks; any other builds all of them. With violations nothing is published: ``strict`` raises :class:`ReloadFailed` carrying
    the rows; otherwise the outcome reports ``published=False``.
    """
    paths = build_tables(spark, source_dir, location, stop_after=stop_after)
    if len(paths) < len(TABLE_ORDER):
        raise RuntimeError(f"reload stopped after {len(paths)} of {len(TABLE_ORDER)} tables")
    rows = check_written(spark, paths).cache()
    clean = rows.where(F.col("violations") > 0).limit(1).count() == 0
    if clean:
        publish(spark, location, paths)
    _end_run(spark, source_dir, location)
    if clean:
        return ReloadOutcome(rows, clean, dict(paths))
    if strict:
        raise ReloadFailed(rows)
    return ReloadOutcome(rows, clean, dict(paths))


# ---- reload with quarantine ------------------------------------------------------------------

# Tables in an order where every referenced table comes first.
PARENT_FIRST = (
    "dim_country", "dim_state", "dim_city", "dim_territory", "dim_date", "dim_product",
    "dim_currency", "dim_seller", "dim_order", "fact_orders", "fact_price_gap", "fact_currency_sales",
)


def _flags(df: DataFrame, table: str, clean_parents: Mapping[str, DataFrame]) -> DataFrame:
    spec = TABLES[table]
    out = df
    if spec.key:
        key_null = F.lit(False)
        for k in spec.key:
            key_null = key_null | F.col(k).isNull()
        repeated = df.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(
            *spec.key, F.lit(True).alias("_repeated"))
        out = out.join(bounded_broadcast(repeated), list(spec.key), "left")
        out = out.withColumn("_pk", key_null | F.coalesce(F.col("_repeated"), F.lit(False))).drop("_repeated")
    else:
        out = out.withColumn("_pk", F.lit(False))
    nn = F.lit(False)
    for c in spec.required:
        nn = nn | F.col(c).isNull()
    fit = F.lit(False)
    for c, n in spec.widths.items():
        fit = fit | F.coalesce(F.length(c) > n, F.lit(False))
    for c in Q.FIT_CHECKED_DECIMALS.get(table, ()):
        fit = fit | F.col(c).isNull()
    out = out.withColumn("_nn", nn).withColumn("_fit", fit)
    fk = F.lit(False)
    for i, (column, parent, parent_column) in enumerate(spec.references):
        keys = clean_parents[parent].select(F.col(parent_column).alias(f"_pk{i}")).distinct()
        keys = bounded_broadcast(keys.withColumn(f"_hit{i}", F.lit(True)))
        out = out.withColumn(f"_pk{i}", F.col(column)).join(keys, f"_pk{i}", "left").drop(f"_pk{i}")
        fk = fk | (F.col(column).isNotNull() & F.col(f"_hit{i}").isNull())
    out = out.withColumn("_fk", fk)
    return out.drop(*[f"_hit{i}" for i in range(len(spec.references))])


def reload_with_quarantine(spark: SparkSession, source_dir: str, location: str) -> DataFrame:
    """Full reload that sets rows breaking a check aside, with the reason, and publishes the rest.

    Tables are cleaned parents first, each against its already cleaned parents, so a row whose
    parent row was set aside is an orphan and is set aside too. Cleaned tables are written as they
    are finished; the quarantine table holds table_name, rule and the row's values as JSON text.
    Returns table_name, rule, rows.
    """
    paths = build_tables(spark, source_dir, location)
    attempt = _join(location, "quarantine_runs", uuid.uuid4().hex)
    clean: dict[str, DataFrame] = {}
    clean_paths: dict[str, str] = {}
    quarantine_path = _join(attempt, "quarantine")
    rules = {"_pk": "primary_key", "_fk": "foreign_key", "_nn": "not_null", "_fit": "column_fit"}
    for table in PARENT_FIRST:
        spec = TABLES[table]
        built = _by_order(spark.read.schema(spec.schema).parquet(paths[table]))
        flagged = _flags(built, table, clean).cache()
        bad = F.col("_pk") | F.col("_fk") | F.col("_nn") | F.col("_fit")
        values = F.to_json(F.struct(*spec.column_names), {"ignoreNullFields": "false"})
        for flag, rule in rules.items():
            flagged.where(F.col(flag)).select(
                F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), values.alias("row_values")
            ).write.mode("append").parquet(quarantine_path)
        path = _join(attempt, "tables", table)
        flagged.where(~bad).select(*spec.column_names).write.parquet(path)
        flagged.unpersist()
        clean[table] = spark.read.schema(spec.schema).parquet(path)
        clean_paths[table] = path
    publish(spark, location, clean_paths)
    _end_run(spark, source_dir, location)
    return spark.read.parquet(quarantine_path).groupBy("table_name", "rule").agg(
        F.count(F.lit(1)).alias("rows"))


# ---- cube summaries --------------------------------------------------------------------------


def cube_refresh(wh: Warehouse, location: str) -> DataFrame:
    """Rebuild the stored leaf summaries in full, partitioned by year of date_id, and publish them.

    Each refresh writes a new summary directory and then appends it to the summary log, so the
    previous summaries are replaced as a whole. Returns the summaries as stored.
    """
    path = _join(location, "summaries", uuid.uuid4().hex)
    summaries = leaf_summaries(wh.tables()).withColumn("year", (F.col("date_id") / 10000).cast("int"))
    summaries.write.partitionBy("year").parquet(path)
    spark = wh.spark
    spark.createDataFrame([(time.time_ns(), path)], "published_ns long, path string").coalesce(1).write.mode(
        "append").parquet(_join(location, "_summaries"))
    return current_summaries(spark, location)


def current_summaries(spark: SparkSession, location: str) -> DataFrame:
    log = spark.read.parquet(_join(location, "_summaries"))
    path = log.orderBy(F.col("published_ns").desc()).limit(1).collect()[0]["path"]
    return spark.read.parquet(path).select("fact_name", "date_id", "seller_id", "rows", "quantity", "amount")
