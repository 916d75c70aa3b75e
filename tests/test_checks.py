"""Each check finds violations planted in small tables built here; clean tables give nothing."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from starcube.operators import checks as K
from starcube.plans.quality import check_attribute_relationship
from starcube.plans.warehouse import Warehouse
from tests.builders import sources


def test_duplicate_and_null_keys(spark):
    df = spark.createDataFrame([(1, 2), (1, 2), (1, None), (3, 4)], "a long, b long")
    got = {(r.key_value, r.rows) for r in K.duplicate_keys(df, "t", ["a", "b"]).collect()}
    assert got == {("1|2", 2), (None, 1)}
    clean = spark.createDataFrame([(1, 2), (1, 3)], "a long, b long")
    assert K.duplicate_keys(clean, "t", ["a", "b"]).count() == 0


def test_orphans_ignore_nulls(spark):
    child = spark.createDataFrame([(1,), (2,), (2,), (None,)], "p long")
    parent = spark.createDataFrame([(1,)], "id long")
    checks = {"c": K.TableChecks(references=(("p", "t"),)), "t": K.TableChecks(key=("id",))}
    got = [tuple(r) for r in K.violations(K.tally({"c": child, "t": parent}, checks), checks).collect()]
    assert got == [("c", "foreign_key", "p", "2", 2)]


def test_one_pass_finds_planted_faults_of_every_rule(spark):
    parent = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (None, "long name")], "id long, name string")
    first = spark.createDataFrame([(1, 1, 5), (1, 1, 5), (1, 7, 8), (1, None, 9)], "a int, p int, q long")
    second = spark.createDataFrame([(7,)] * 3 + [(2,)], "p long")
    checks = {
        "parent": K.TableChecks(("id",), faults={("not_null", "name"): F.col("name").isNull(), ("column_fit", "name"): F.length("name") > 4}),
        "first": K.TableChecks(("a", "p"), (("p", "parent"), ("q", "parent"))),
        "second": K.TableChecks(references=(("p", "parent"),)),
    }
    frames = {"parent": parent, "first": first, "second": second}
    tallied = K.tally(frames, checks)
    assert {tuple(r) for r in K.violations(tallied, checks).collect()} == {
        ("parent", "primary_key", "id", "1", 2), ("parent", "primary_key", "id", None, 1),
        ("parent", "not_null", "name", None, 1), ("parent", "column_fit", "name", None, 1),
        ("first", "primary_key", "a|p", "1|1", 2), ("first", "primary_key", "a|p", None, 1),
        ("first", "foreign_key", "p", "7", 1), ("second", "foreign_key", "p", "7", 3),
        ("first", "foreign_key", "q", "5", 2), ("first", "foreign_key", "q", "8", 1), ("first", "foreign_key", "q", "9", 1),
    }
    rows = K.violations(tallied, checks, with_rows=True).where("rule = 'rows'")
    assert {r.table_name: r.rows for r in rows.collect()} == {"parent": 4, "first": 4, "second": 4}
    empty = {name: frame.limit(0) for name, frame in frames.items()}
    assert K.violations(K.tally(empty, checks), checks, with_rows=True).count() == 0


def test_nulls_and_fit(spark):
    df = spark.createDataFrame(
        [("abcd", Decimal("123456789.005")), (None, Decimal("1.00")), ("ab ", None)],
        "name string, total decimal(19,4)",
    )
    nulls = {(r.column_name, r.rows) for r in K.null_counts(df, "t", ["name", "total"]).collect()}
    assert nulls == {("name", 1), ("total", 1)}
    fit = {(r.column_name, r.rows) for r in K.fit_violations(df, "t", {"name": 3}, {"total": (10, 2)}).collect()}
    assert fit == {("name", 1), ("total", 1)}


def test_attribute_dependency_counts_null_as_value(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (2, "b"), (2, "b")], "k long, v string")
    got = [(r.key_value, r.values) for r in K.dependency_violations(df, "t", "k", "v").collect()]
    assert got == [("1", 2)]


def test_seller_with_two_addresses_is_reported(spark):
    # The seller, name and addresses are made up for the test.
    s = sources(
        spark,
        sales_person=[dict(entity_id=5, territory_id=1)],
        employee=[dict(entity_id=5, first_name="Ana", last_name="Ruiz", job_title="x", salaried=True,
                       person_type="SP")],
        entity_address=[dict(entity_id=5, address_id=100, city="A", postal_code="1", state_id=1),
                        dict(entity_id=5, address_id=101, city="B", postal_code="2", state_id=1)],
    )
    from starcube.plans.cube import SalesCube

    cube = SalesCube(Warehouse(spark, s))
    rows = check_attribute_relationship(cube.wh, cube.seller_rows).collect()
    assert ("seller", "seller_id", "city_id", "5", 2) in {tuple(r) for r in rows}
    assert cube.flat_seller.where("seller_id = 5").first().city_id == 100
