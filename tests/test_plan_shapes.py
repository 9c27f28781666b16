"""Tests for the physical plan properties that determine query scalability."""

import re

import pytest

from outlay.operators.kpis import dashboard_cube
from outlay.queries import (
    audits,
    estimates,
    kpis,
    payment_controls,
    profiling,
    suppliers,
    timing,
)
from tests.builders import get_final_plan, rows
from tests.metrics import logged_tasks


@pytest.mark.parametrize(
    "query",
    [
        profiling.null_profile,
        profiling.column_value_profile,
        audits.amount_sanity,
        audits.split_payment_detail,
        kpis.headline_kpis,
        kpis.dashboard_cube,
        timing.year_over_year,
        payment_controls.big_ticket_payments,
        suppliers.supplier_scorecard,
        suppliers.supplier_turnover,
        suppliers.joint_buying,
        estimates.approx_column_cardinality,
        estimates.approx_supplier_reach,
    ],
)
def test_plan_has_single_scan_and_no_python_udfs_or_cross_joins(
    spark, sample_dir, query
):
    plan = get_final_plan(query(spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "query, key",
    [
        (kpis.spend_mix, "supplier_type"),
        (timing.spend_spikes, "payment_month"),
        (payment_controls.transaction_size_bands, "_groupingexpression"),
        (profiling.publication_lag, "_groupingexpression"),
    ],
)
def test_grand_total_reuses_shuffle_exchange(spark, sample_dir, query, key):
    result = query(spark, sample_dir)
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"ReusedExchange .*hashpartitioning\({key}#\d+, 8\)", plan)


@pytest.mark.parametrize(
    "query, columns",
    [
        (profiling.rows_per_file, ["filename"]),
        (profiling.missing_monthly_files, ["filename"]),
        (profiling.uncastable_amounts, ["amount"]),
        (audits.split_payments, ["date_of_payment", "transaction_number", "amount"]),
        (
            estimates.approx_frequent_suppliers,
            ["date_of_payment", "supplier", "amount"],
        ),
    ],
)
def test_scan_prunes_unused_columns(spark, sample_dir, query, columns):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", get_final_plan(query(spark, sample_dir))
    )
    assert re.findall(r"(\w+):", read_schema) == columns


def test_top_suppliers_parses_amount_once_and_avoids_global_sort(spark, sample_dir):
    plan = get_final_plan(kpis.top_suppliers(spark, sample_dir))
    assert plan.count("as decimal(18,2)") == 1
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_cube_avoids_per_task_row_explosion(spark):
    clean_df = spark.range(5000, numPartitions=2).selectExpr(
        "id % 4 AS payment_month",
        "id % 3 AS supplier_type",
        "id % 5 AS expense_type",
        "string(id) AS supplier",
        "1.00 AS amount",
    )
    with logged_tasks(spark) as tasks:
        cells = rows(dashboard_cube(clean_df))
    assert (
        max(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        <= 5000
    )
    assert (
        len(cells) == 5 * 4 * 6
        and ("total", None, None, None, 5000, 5000, 5000) in cells
    )
