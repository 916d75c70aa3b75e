"""Runnable jobs: one function per warehouse job or cube question, each taking (spark, source_dir).

``source_dir`` holds the twelve extracts as ``<table>.parquet``. Jobs that write (staging,
reloads, summaries, streams) write under the shared folder named by ``spark.checkpoint.dir`` (see
:func:`starcube.session.work_location`), in a sub-folder keyed by the sources' fingerprint, so runs
over different sources never mix and reruns over the same sources resume.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.functions import captions as CAP
from starcube.plans import facts as FA
from starcube.plans import lifecycle as L
from starcube.plans import members as M
from starcube.plans import quality as Q
from starcube.plans import reports as R
from starcube.plans.changes import load_changes
from starcube.plans.changes import quarantine_causes as causes_of_quarantine
from starcube.plans.cube import SalesCube
from starcube.plans.model import FACTS, TABLES
from starcube.plans.questions import query
from starcube.plans.stored import StoredCube, stored_warehouse
from starcube.plans.summaries import Summaries
from starcube.plans.warehouse import Warehouse
from starcube.session import work_location
from starcube.sources import integrity
from starcube.sources.reader import Sources, source_path
from starcube.sources.schemas import SOURCE_TABLES
from starcube.sources.staging import staged_frames
from starcube.streaming import orders as S
from starcube.streaming.nightly import Lookups, NightlyFacts

WAREHOUSE_NAME = "sales_warehouse"


def _wh(spark: SparkSession, source_dir: str, **kwargs) -> Warehouse:
    return Warehouse.from_sources(spark, source_dir, **kwargs)


def _cube(spark: SparkSession, source_dir: str) -> SalesCube:
    return SalesCube(_wh(spark, source_dir))


def _place(spark: SparkSession, source_dir: str, job: str) -> str:
    return work_location(spark, "starcube", job, L.source_fingerprint(spark, source_dir))


def _lasting_place(spark: SparkSession, source_dir: str, job: str) -> str:
    """A folder for jobs that go on where they stopped, whatever has changed in the sources."""
    return work_location(spark, "starcube", job, hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:20])


# ---- staging and source checks ---------------------------------------------------------------


def ingest_order_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the twelve extracts with declared schemas, stage them and count rows read and staged."""
    sources = Sources(spark, source_dir)
    staged = staged_frames(sources)
    place = _place(spark, source_dir, "staging")
    counts = []
    for table in SOURCE_TABLES:
        path = f"{place}/{table}/{uuid.uuid4().hex}"
        staged[table].write.parquet(path)
        counts.append((table, sources[table].count(), spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "table_name string, rows_read bigint, rows_staged bigint")


def source_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    s = staged_frames(Sources(spark, source_dir))
    return integrity.source_integrity_report(
        s["order_header"], s["order_detail"], s["product"], s["currency_rate"], s["sales_person"]
    )


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_primary_key(_wh(spark, source_dir))


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_foreign_key(_wh(spark, source_dir))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_not_null(_wh(spark, source_dir))


def check_column_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_column_fit(_wh(spark, source_dir))


def check_attribute_relationship(spark: SparkSession, source_dir: str) -> DataFrame:
    cube = _cube(spark, source_dir)
    return Q.check_attribute_relationship(cube.wh, cube.seller_rows)


# ---- table builders --------------------------------------------------------------------------


def _built(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return _wh(spark, source_dir).built(table)


def dim_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built(spark, source_dir, "dim_country")


def dim_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built(spark, source_dir, "dim_state")


def dim_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built(spark, source_dir, "dim_city")


def dim_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built(spark, source_dir, "dim_territory")


def dim_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built(spark, source_dir, "dim_currency")


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built(spark, source_dir, "dim_product")


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built(spark, source_dir, "dim_date")


def dim_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built(spark, source_dir, "dim_seller")


def dim_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built(spark, source_dir, "dim_order")


def fact_price_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built(spark, source_dir, "fact_price_gap")


def fact_currency_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built(spark, source_dir, "fact_currency_sales")


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built(spark, source_dir, "fact_orders")


def default_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add each default member to its dimension and list the '-1' rows as loaded."""
    wh = _wh(spark, source_dir)
    frames = []
    for table in M.DEFAULT_MEMBERS:
        key = TABLES[table].key[0]
        dim = wh.table(table)
        frames.append(dim.where(F.col(key).cast("string") == "-1").select(
            F.lit(table).alias("table_name"),
            F.col(key).cast("string").alias("member_key"),
            F.col(M.CAPTION_COLUMN[table]).alias("caption"),
        ))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def placeholder_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the placeholder orders to dim_order and fact_orders and list them as loaded."""
    wh = _wh(spark, source_dir)
    dim = wh.table("dim_order").where(F.col("order_id") < 0)
    fact = wh.table("fact_orders").where(F.col("order_id") < 0).select("order_id", F.col("seller_id").alias("fact_seller"))
    return dim.join(fact, "order_id").select(
        "order_id", "status", "date_id", "channel", F.col("fact_seller").alias("seller_id"),
        F.col("total_paid").alias("total"),
    )


def list_price_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _wh(spark, source_dir).staged
    lines = FA.order_lines(s["order_detail"], s["order_header"])
    priced = FA.list_price_in_force(lines, s["product"], s["price_history"])
    return priced.select(
        "line_id", "order_id", "product_id", F.to_date("order_date").alias("order_date"),
        "list_price_used", "from_history",
    )


def currency_amount_undiscounted(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _wh(spark, source_dir).staged
    return FA.currency_amount_undiscounted(s["order_detail"], s["order_header"], s["currency_rate"])


def order_currency_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _wh(spark, source_dir).staged
    return FA.order_rates(s["order_header"].select("order_id", "rate_id"), s["currency_rate"]).select(
        "order_id", "rate_id", "currency_id", "rate", "rate_found"
    )


# ---- lifecycle -------------------------------------------------------------------------------


def create_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    location = _place(spark, source_dir, "create_warehouse")
    return L.create_warehouse(spark, WAREHOUSE_NAME, location)


def bulk_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load dim_order's rows, under other column names and with an extra column, into an empty dim_order."""
    rows = _built(spark, source_dir, "dim_order")
    renamed = rows.select(
        F.col("order_id").alias("order_key"), F.col("seller_id").alias("seller"),
        F.col("date_id").alias("date_key"), F.col("status").alias("state_label"),
        F.col("channel").alias("channel_label"), F.col("total_paid").alias("total"),
        F.lit("not loaded").alias("note"),
    )
    mapping = {"order_key": "order_id", "seller": "seller_id", "date_key": "date_id",
               "state_label": "status", "channel_label": "channel", "total": "total_paid"}
    path = f"{_place(spark, source_dir, 'bulk_load')}/{uuid.uuid4().hex}"
    L.bulk_load(renamed, path, "dim_order", mapping)
    return L.loaded_table(spark, path, "dim_order")


def full_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild, check and (only without violations) publish; returns rows built and violations."""
    location = _place(spark, source_dir, "warehouse")
    return L.full_reload(spark, source_dir, location, strict=False).rows


def reload_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """A reload stopped after four tables, then resumed; ends as one uninterrupted run."""
    location = _place(spark, source_dir, "warehouse_restart")
    L.build_tables(spark, source_dir, location, stop_after=4)
    return L.full_reload(spark, source_dir, location, strict=False).rows


def reload_with_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    location = _place(spark, source_dir, "warehouse_quarantine")
    return L.reload_with_quarantine(spark, source_dir, location)


def cube_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    location = _place(spark, source_dir, "cube")
    return L.cube_refresh(_wh(spark, source_dir), location)


def incremental_order_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge header changes by modification day; returns the stored dim_order after the last batch."""
    location = _lasting_place(spark, source_dir, "order_merge")
    header = Sources(spark, source_dir)["order_header"]
    return spark.read.parquet(f"{S.merge_order_batches(spark, header, location)}/dim_order")


def stream_fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the orders stream over the header extract until caught up; returns the maintained fact.

    The extract may be one file or a folder of files, which may gain files or be rewritten between two runs.
    """
    place = _lasting_place(spark, source_dir, "stream_fact_orders")
    header = S.land_files(spark, source_path(source_dir, "order_header"), f"{place}/landing")
    S.start_fact_orders_stream(spark, header, f"{place}/output", f"{place}/checkpoint").awaitTermination()
    current = S.streamed_current_orders(spark, f"{place}/output")
    return S.fact_orders_with_placeholders(current, M.placeholder_orders(spark))


def nightly_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the nights that are due to the stored facts; returns the facts' totals after every night."""
    sources = Sources(spark, source_dir)
    facts = NightlyFacts(spark, _lasting_place(spark, source_dir, "nightly_facts"))
    lookups = Lookups(sources["product"], sources["price_history"], sources["currency_rate"])
    facts.apply(sources["order_header"], sources["order_detail"], lookups)
    return facts.totals()


def cube_incremental_refresh(spark: SparkSession, source_dir: str, first_load: str = "2014-07-01") -> DataFrame:
    """Refresh the cube's summaries after two loads and answer yearly totals from them.

    The first load sees the order rows modified before a date. ``changed`` tells which facts and years the second one changed.
    """
    place = f"{_place(spark, source_dir, 'summaries')}/{uuid.uuid4().hex}"
    sources = Sources(spark, source_dir)
    orders, lines = sources["order_header"], sources["order_detail"]
    facts, summaries = NightlyFacts(spark, f"{place}/facts"), Summaries(spark, f"{place}/cube")
    lookups = Lookups(sources["product"], sources["price_history"], sources["currency_rate"])
    early = F.col("modified_ts") < F.lit(first_load).cast("timestamp_ntz")
    placeholders = M.placeholder_fact_rows(M.placeholder_orders(spark))
    for seen in ((orders.where(early), lines.where(early)), (orders, lines)):
        facts.apply(*seen, lookups)
        current = {name: facts.fact(name) for name in FACTS}
        summaries.refresh(current | {"fact_orders": current["fact_orders"].unionByName(placeholders)})
    totals = summaries.answer(["year"]).select("fact_name", "year", "rows", "amount")
    return totals.join(F.broadcast(summaries.changes()), ["fact_name", "year"])


def reload_changes(spark: SparkSession, source_dir: str, first_load: str = "2014-07-01") -> DataFrame:
    """What loading all rows changes in each table of a warehouse that was loaded with those modified before a date."""
    sources = Sources(spark, source_dir)
    early = {name: sources[name].where(F.col("modified_ts") < F.lit(first_load).cast("timestamp_ntz")) for name in SOURCE_TABLES}
    place = f"{_place(spark, source_dir, 'reload_changes')}/{uuid.uuid4().hex}"
    return load_changes(Warehouse(spark, staged_frames(early)), Warehouse(spark, staged_frames(sources)), place)


def quarantine_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The defects for which fact rows are withheld from the published warehouse, over the stored tables."""
    paths = L.build_tables(spark, source_dir, _place(spark, source_dir, "warehouse"))
    return causes_of_quarantine(stored_warehouse(spark, paths).tables())


# ---- cube questions --------------------------------------------------------------------------


def measures_price_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cube(spark, source_dir).measures_price_gap()


def measures_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cube(spark, source_dir).measures_orders()


def measures_currency_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cube(spark, source_dir).measures_currency_sales()


def order_share_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cube(spark, source_dir).order_share_by_status()


def value_share_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cube(spark, source_dir).value_share_by_status()


def avg_exchange_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cube(spark, source_dir).avg_exchange_rate()


def avg_price_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cube(spark, source_dir).avg_price_gap()


def local_foreign_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cube(spark, source_dir).local_foreign_sales()


def format_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cube(spark, source_dir).format_measures()


def currency_split_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cube(spark, source_dir).currency_split_columns()


def placeholder_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cube(spark, source_dir).placeholder_flags()


def flatten_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cube(spark, source_dir).flat_seller


def star_join(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cube(spark, source_dir).star_join()


def referenced_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cube(spark, source_dir).referenced_dimension()


def unknown_member(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cube(spark, source_dir).unknown_member()


def rollup_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cube(spark, source_dir).rollup_calendar()


def rollup_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cube(spark, source_dir).rollup_territory()


def rollup_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cube(spark, source_dir).rollup_geography()


def cube_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cube(spark, source_dir).cube_attributes()


def slice_dice(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cube(spark, source_dir).slice_dice()


def drill_across(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cube(spark, source_dir).drill_across()


def attribute_members(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cube(spark, source_dir).attribute_members()


def member_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cube(spark, source_dir).member_order()


def price_gap_by_year_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cube(spark, source_dir).price_gap_by_year_quarter()


def currency_sales_by_group(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cube(spark, source_dir).currency_sales_by_group()


def status_share_by_year_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cube(spark, source_dir).status_share_by_year_channel()


def price_gap_by_color_size(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cube(spark, source_dir).price_gap_by_color_size()


def status_share_by_home_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cube(spark, source_dir).status_share_by_home_country()


def price_gap_by_territory_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cube(spark, source_dir).price_gap_by_territory_year()


def localize_captions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country, state, currency and product names with their captions from the caption dictionary.

    Without an entry a state has no caption, a product is 'Producto desconocido', and countries and
    currencies keep their name.
    """
    sources = Sources(spark, source_dir)
    entries = CAP.entries(sources["caption_dictionary"])
    out = None
    for entity, table, key, on_miss in (
        ("country", "country_region", "country_code", CAP.KEEP),
        ("state", "state_province", "state_id", None),
        ("currency", "currencies", "currency_code", CAP.KEEP),
        ("product", "product", "product_id", CAP.UNKNOWN_PRODUCT),
    ):
        names = sources[table].select(F.lit(entity).alias("entity"), F.col(key).cast("string").alias("key"), "name")
        part = CAP.localize(names, "name", entries.where(F.col("entity") == entity), "caption", on_miss)
        out = part if out is None else out.unionByName(part)
    return out


def cube_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures of all three facts by year and colour, for in-person sales of North America's sellers."""
    return query(
        _cube(spark, source_dir), ["total_gap", "sales_amount", "order_value"], ["year", "color"],
        {"channel": ["Presencial"], "group_name": ["América del Norte"]},
    )


def cube_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored and calculated measures of all facts by status, down the sales territories, from the stored warehouse."""
    location = _place(spark, source_dir, "warehouse")
    cube = StoredCube(stored_warehouse(spark, L.build_tables(spark, source_dir, location)))
    measures = ["real_orders", "order_share", "total_gap", "avg_gap", "sales_amount", "avg_rate"]
    return query(cube, measures, ["status"], hierarchy="sales_territory")


def published_business_answers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the warehouse without its faulty rows and answer the business questions from its tables."""
    location = _place(spark, source_dir, "published_answers")
    L.reload_with_quarantine(spark, source_dir, location)
    return R.business_answers({name: L.read_table(spark, location, name) for name in TABLES})


def order_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.order_status_history(Sources(spark, source_dir)["order_header"])


# ---- reports ---------------------------------------------------------------------------------


def price_gap_by_product_number(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.price_gap_by_product_number(_wh(spark, source_dir), Sources(spark, source_dir)["caption_dictionary"])


def seller_quota_attainment(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.seller_quota_attainment(_wh(spark, source_dir))


def late_order_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.late_order_report(_wh(spark, source_dir))


def fact_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.fact_coverage(_wh(spark, source_dir))


def sales_revaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.sales_revaluation(_wh(spark, source_dir))


def price_change_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.price_change_effect(_wh(spark, source_dir))


def order_value_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.order_value_trend(_wh(spark, source_dir))


def cube_member_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.cube_member_catalog(_cube(spark, source_dir), Sources(spark, source_dir)["caption_dictionary"])
