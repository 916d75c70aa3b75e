"""Physical plans stay JVM-side and never pair rows: no Python UDFs, no Cartesian or nested-loop joins;
scans read only the columns a job needs."""

from __future__ import annotations

import os

import pytest

from starcube import jobs

JOBS = ["fact_price_gap", "fact_currency_sales", "list_price_asof", "star_join", "drill_across",
        "price_gap_by_territory_year", "currency_sales_by_group", "rollup_geography", "slice_dice",
        "check_foreign_key", "source_integrity_report"]
FORBIDDEN = ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _nested_loop_joins_pair_only_single_rows(plan: str) -> bool:
    """A nested-loop join is accepted only where one side is a one-row literal (a default member
    row checked for existence); its subtree then holds a one-row range."""
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "BroadcastNestedLoopJoin" not in line:
            continue
        depth = len(line) - len(line.lstrip(" :+-"))
        subtree = []
        for nxt in lines[i + 1:]:
            if len(nxt) - len(nxt.lstrip(" :+-")) <= depth:
                break
            subtree.append(nxt)
        if not any("Range (0, 1," in s for s in subtree):
            return False
    return True


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_pairing_or_python(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.01")))
    for word in FORBIDDEN:
        assert word not in plan, (name, word)
    assert _nested_loop_joins_pair_only_single_rows(plan), name


def test_header_scan_is_pruned(spark, data_dir):
    plan = _plan(jobs.fact_price_gap(spark, os.path.join(data_dir, "sf0.01")))
    header_scans = [line for line in plan.splitlines() if "order_header.parquet" in line]
    assert header_scans and all("comment" not in line and "purchase_order" not in line for line in header_scans)
