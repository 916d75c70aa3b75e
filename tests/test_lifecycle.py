"""Create, bulk load, reload (publish as a whole, rerun, restart), quarantine and cube refresh."""

from __future__ import annotations

import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from starcube.operators import checks
from starcube.plans import lifecycle as L
from starcube.plans.facts import order_lines
from starcube.plans.model import TABLE_ORDER, TABLES
from starcube.plans.quality import load_violations
from starcube.plans.stored import stored_warehouse
from starcube.plans.warehouse import Warehouse
from starcube.sources import staging
from starcube.sources.reader import Sources
from starcube.sources.staging import NEEDED_COLUMNS, read_buckets, staged_frames, write_buckets
from tests.builders import dec, sources, ts


def _write_sources(spark, folder, frames):
    for name, df in frames.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture()
def clean_sources(spark, scratch):
    """A small warehouse source with no violations."""
    # People, places and amounts below are made up for the test.
    frames = sources(
        spark,
        country_region=[dict(country_code="US", name="United States", modified_ts=ts(2010, 1, 1))],
        state_province=[dict(state_id=1, state_code="WA ", name="Washington", country_code="US")],
        sales_territory=[dict(territory_id=1, name="Northwest", group_name="North America", country_code="US")],
        currencies=[dict(currency_code="USD", name="US Dollar"), dict(currency_code="EUR", name="Euro")],
        currency_rate=[dict(rate_id=7, to_currency="EUR", average_rate=dec("0.8"))],
        employee=[dict(entity_id=5, first_name="Ana", last_name="Ruiz", job_title="Sales Representative",
                       salaried=True, person_type="SP", gender="F")],
        sales_person=[dict(entity_id=5, territory_id=1, commission_pct=dec("0.0175"))],
        entity_address=[dict(entity_id=5, address_id=100, city="Seattle", postal_code="98101", state_id=1)],
        product=[dict(product_id=1, name="P1", product_number="P-1", make_flag=True, color="Red", list_price=dec(100)),
                 dict(product_id=2, name="P2", product_number="P-2", make_flag=False, list_price=dec(40))],
        price_history=[dict(product_id=1, start_date=ts(2011, 1, 1), list_price=dec(90))],
        order_header=[
            dict(order_id=10, revision=1, order_date=ts(2012, 2, 3), status=5, online=False, seller_id=5,
                 rate_id=7, total_due=dec(250), modified_ts=ts(2012, 2, 3)),
            dict(order_id=10, revision=2, order_date=ts(2012, 2, 3), status=6, online=False, seller_id=5,
                 rate_id=7, total_due=dec(260), modified_ts=ts(2012, 3, 1)),
            dict(order_id=11, revision=1, order_date=ts(2013, 5, 6), status=1, online=True,
                 total_due=dec(40), modified_ts=ts(2013, 5, 6)),
        ],
        order_detail=[
            dict(order_id=10, line_id=1, product_id=1, quantity=2, unit_price=dec(85), discount=dec(0)),
            dict(order_id=10, line_id=2, product_id=2, quantity=1, unit_price=dec(40), discount=dec("0.1")),
            dict(order_id=10, line_id=2, product_id=2, quantity=1, unit_price=dec(40), discount=dec("0.1")),
            dict(order_id=11, line_id=3, product_id=2, quantity=1, unit_price=dec(40), discount=dec(0)),
        ],
    )
    return _write_sources(spark, os.path.join(scratch, "src"), frames)


def _snapshot(spark, location):
    return {t: sorted(tuple(r) for r in L.read_table(spark, location, t).collect()) for t in TABLE_ORDER}


def test_clean_reload_publishes_and_reruns_identically(spark, clean_sources, scratch):
    location = os.path.join(scratch, "wh")
    first = L.full_reload(spark, clean_sources, location)
    assert first.published
    rows = {r.table_name: (r.rows_built, r.violations) for r in first.rows.collect()}
    assert rows["fact_orders"] == (2 + 6, 0) and rows["dim_seller"] == (2, 0)
    snap = _snapshot(spark, location)
    second = L.full_reload(spark, clean_sources, location)
    assert sorted(map(tuple, second.rows.collect())) == sorted(map(tuple, first.rows.collect()))
    assert _snapshot(spark, location) == snap


def test_a_reload_after_a_finished_one_builds_all_tables_again(spark, clean_sources, scratch):
    first, second = (L.full_reload(spark, clean_sources, scratch) for _ in range(2))
    assert set(first.table_paths.values()).isdisjoint(second.table_paths.values())


def test_staged_orders_and_lines_join_without_a_shuffle(spark, clean_sources, scratch):
    """Stored in buckets by order; only the columns that the tables need are stored."""
    staged = staged_frames(Sources(spark, clean_sources))
    frames = {}
    for name, columns in NEEDED_COLUMNS.items():
        rows = staged[name].select(*columns)
        frames[name] = read_buckets(spark, write_buckets(rows, os.path.join(scratch, name), "order_id"), rows.schema, "order_id")
        assert sorted(map(tuple, frames[name].collect())) == sorted(map(tuple, rows.collect()))
    joined = order_lines(frames["order_detail"].hint("merge"), frames["order_header"])
    assert joined.count() == 3 and "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()


def test_a_reload_is_checked_in_one_pass_over_each_table(spark, clean_sources, scratch):
    found = load_violations(stored_warehouse(spark, L.build_tables(spark, clean_sources, scratch)))
    assert found.count() == 0
    assert {f.split("/")[-3] for f in found.inputFiles()} == set(TABLE_ORDER)
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan") == len(TABLE_ORDER)


def test_more_keys_to_check_make_more_partitions_rather_than_larger_ones(spark, clean_sources, scratch, monkeypatch):
    paths = L.build_tables(spark, clean_sources, os.path.join(scratch, "wh"))
    violations, sizes = checks.violations, []

    def measured(tallied, *args, **kwargs):
        sizes.extend(r["count"] for r in tallied.groupBy(F.spark_partition_id()).count().collect())
        return violations(tallied, *args, **kwargs)

    monkeypatch.setattr(checks, "violations", measured)
    monkeypatch.setattr(staging, "ROWS_PER_PARTITION", 50)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    rows = {r["table_name"]: r for r in L.check_written(spark, paths).collect()}
    assert rows["dim_date"]["rows_built"] >= 1_000 and not any(r["violations"] for r in rows.values())
    assert sum(sizes) > 1_000 and max(sizes) <= 2 * staging.ROWS_PER_PARTITION
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_restart_equals_one_clean_run(spark, clean_sources, scratch):
    clean = os.path.join(scratch, "clean")
    L.full_reload(spark, clean_sources, clean)
    restarted = os.path.join(scratch, "restarted")
    L.build_tables(spark, clean_sources, restarted, stop_after=3)
    assert L.published_paths(spark, restarted) is None
    with pytest.raises(RuntimeError):
        L.full_reload(spark, clean_sources, restarted, stop_after=2)
    L.build_tables(spark, clean_sources, restarted, stop_after=1)
    L.full_reload(spark, clean_sources, restarted)
    assert _snapshot(spark, restarted) == _snapshot(spark, clean)


def test_violations_keep_previous_warehouse(spark, clean_sources, data_dir, scratch):
    location = os.path.join(scratch, "wh")
    L.full_reload(spark, clean_sources, location)
    before = L.published_paths(spark, location)
    with pytest.raises(L.ReloadFailed) as failed:
        L.full_reload(spark, os.path.join(data_dir, "sf0.001"), location)
    rows = {r.table_name: r.violations for r in failed.value.rows.collect()}
    assert rows["fact_price_gap"] > 0 or rows["dim_city"] > 0 or rows["dim_order"] > 0
    assert L.published_paths(spark, location) == before


def test_quarantine_publishes_only_passing_rows(spark, data_dir, scratch):
    location = os.path.join(scratch, "wh")
    source = os.path.join(data_dir, "sf0.001")
    counts = L.reload_with_quarantine(spark, source, location).collect()
    assert counts and all(r.rows > 0 for r in counts)
    published = {t: L.read_table(spark, location, t) for t in TABLE_ORDER}
    wh = Warehouse(spark, {}, with_members=False)
    wh._tables.update(published)
    result = L.check_written(spark, L.published_paths(spark, location)).collect()
    assert all(r.violations == 0 for r in result)


def test_create_warehouse_twice(spark, scratch):
    location = os.path.join(scratch, "wh")
    for _ in range(2):
        out = {r.table_name: (r.column_count, r.row_count)
               for r in L.create_warehouse(spark, f"w_{uuid.uuid4().hex[:8]}", location).collect()}
        assert [out[t][0] for t in TABLE_ORDER] == [2, 4, 4, 6, 2, 5, 10, 9, 6, 9, 8, 4]
        assert all(n == 0 for _, n in out.values())


def test_bulk_load_maps_appends_and_fails_cleanly(spark, scratch):
    path = os.path.join(scratch, "dim_order")
    assert L.loaded_table(spark, path, "dim_order").count() == 0
    rows = spark.createDataFrame(
        [(1, None, 20120101, "Enviado", "Internet", dec("1.50"), "x")],
        "k long, s long, d int, st string, ch string, tot decimal(10,2), note string",
    )
    mapping = {"k": "order_id", "s": "seller_id", "d": "date_id", "st": "status", "ch": "channel", "tot": "total_paid"}
    L.bulk_load(rows, path, "dim_order", mapping)
    back = L.loaded_table(spark, path, "dim_order")
    assert back.columns == TABLES["dim_order"].column_names and back.count() == 1
    L.bulk_load(rows, path, "dim_order", mapping)
    assert L.loaded_table(spark, path, "dim_order").count() == 2
    with pytest.raises(ValueError):
        L.bulk_load(rows, path, "dim_order", {"k": "order_id"})
    broken = rows.withColumn("k", F.raise_error(F.lit("made up for the test")).cast("long"))
    with pytest.raises(Exception, match="made up"):
        L.bulk_load(broken, path, "dim_order", mapping)
    assert L.loaded_table(spark, path, "dim_order").count() == 2


def test_cube_refresh_replaces_summaries(spark, clean_sources, scratch):
    location = os.path.join(scratch, "cube")
    wh = Warehouse.from_sources(spark, clean_sources)
    L.cube_refresh(wh, location)
    out = L.cube_refresh(wh, location)
    totals = {r.fact_name: r.n for r in out.groupBy("fact_name").agg(F.sum("rows").alias("n")).collect()}
    assert totals == {"price_gap": wh.table("fact_price_gap").count(),
                      "currency_sales": wh.table("fact_currency_sales").count(),
                      "orders": wh.table("fact_orders").count()}


def test_quarantined_row_shows_its_null_columns(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    L.reload_with_quarantine(spark, source, scratch)
    found = spark.read.parquet(os.path.join(scratch, "quarantine_runs", "*", "quarantine")).collect()
    assert found and all(list(json.loads(r.row_values)) == TABLES[r.table_name].column_names for r in found)
