"""Tests that approximate queries match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from outlay.operators import sketches
from outlay.queries import estimates, stages
from tests.builders import rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(exact_count: int):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def test_column_cardinality(spark, data_dir):
    raw_table = stages.raw(spark, data_dir).drop("filename").toArrow()
    non_null_values = {
        name: raw_table[name].drop_null() for name in raw_table.column_names
    }
    assert rows(estimates.approx_column_cardinality(spark, data_dir)) == [
        (name, len(column), approx_count(len(column.unique())))
        for name, column in non_null_values.items()
    ]


def test_cardinality_merges_across_partitions_and_counts_empty_strings(spark):
    df = spark.range(600_000, numPartitions=300).selectExpr(
        "string(id % 400000) AS `ref. no`", "'' AS blank", "string(NULL) AS void"
    )
    expected = [
        ("ref. no", 600_000, approx_count(400_000)),
        ("blank", 600_000, 1),
        ("void", 0, 0),
    ]
    assert rows(sketches.approx_column_cardinality(df)) == expected


def test_amount_quantiles(spark, data_dir):
    amounts_by_type = defaultdict(list)
    sorted_df = (
        stages.clean(spark, data_dir).filter("amount IS NOT NULL").sort("amount")
    )
    for expense_type, amount in rows(sorted_df, "expense_type", "amount"):
        amounts_by_type[expense_type].append(float(amount))
    for expense_type, n, *quantiles in rows(
        estimates.approx_amount_quantiles(spark, data_dir)
    ):
        sorted_amounts = amounts_by_type.pop(expense_type)
        assert n == len(sorted_amounts)
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(sorted_amounts, estimate) + 1
            max_rank = bisect_right(sorted_amounts, estimate)
            ranks = range(min_rank, max_rank + 1)
            assert min(abs(rank - q * n) for rank in ranks) <= 0.001 * n + 1
    assert not amounts_by_type


def test_large_group_quantiles_merge_across_partitions(spark):
    n = 1_000_003
    amounts_df = spark.range(n, numPartitions=100).selectExpr(
        f"id * 7919 % {n} + 1 amount", "1 kind"
    )
    ((_, txns, *quantiles),) = rows(
        sketches.approx_amount_quantiles(amounts_df, by="kind")
    )
    assert txns == n
    assert quantiles == pytest.approx([0.5 * n, 0.9 * n, 0.99 * n], abs=0.001 * n)


def assert_frequent_estimates(result, source_df):
    exact_counts = Counter(
        source_df.select("supplier").toArrow()["supplier"].drop_null().to_pylist()
    )
    estimated_counts = dict(rows(result))
    total = exact_counts.total()
    assert {
        supplier for supplier, n in exact_counts.items() if n > 0.005 * total
    } <= estimated_counts.keys()
    for supplier, estimate in estimated_counts.items():
        assert exact_counts[supplier] >= 0.004 * total
        assert abs(estimate - exact_counts[supplier]) <= 0.001 * total


def test_frequent_suppliers(spark, data_dir):
    result = estimates.approx_frequent_suppliers(spark, data_dir)
    assert_frequent_estimates(result, stages.standardized(spark, data_dir))


def test_frequent_suppliers_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(1_000_000, numPartitions=5).selectExpr("""CASE
            WHEN id % 10000 < 51 THEN 'just over'
            WHEN id % 10000 < 90 THEN 'well under'
            WHEN id % 3 = 0 THEN ''
            ELSE string(id)
        END AS supplier""")
    assert_frequent_estimates(sketches.approx_frequent_suppliers(df), df)


def test_supplier_reach(spark, data_dir):
    suppliers_by_area_month = defaultdict(set)
    clean_df = stages.clean(spark, data_dir).dropna(
        subset=["payment_month", "supplier"]
    )
    for area, month, supplier in rows(
        clean_df, "expense_area", "payment_month", "supplier"
    ):
        suppliers_by_area_month[area, month.year * 12 + month.month].add(supplier)
    result = rows(estimates.approx_supplier_reach(spark, data_dir))
    assert len(result) == len(suppliers_by_area_month)
    for area, month, monthly_count, trailing_count in result:
        supplier_sets = [
            suppliers_by_area_month[area, month.year * 12 + month.month - lag]
            for lag in range(12)
        ]
        assert (monthly_count, trailing_count) == (
            approx_count(len(supplier_sets[0])),
            approx_count(len(set().union(*supplier_sets))),
        )
