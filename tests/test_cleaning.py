"""Tests for cleaning, profiling and duplicate audits, using hand-computed synthetic cases."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from outlay.operators import duplicates, profiling, reconciliation
from outlay.operators.cleaning import (
    conform_to_raw_schema,
    clean_lines,
    standardize,
    find_invalid_lines,
)
from outlay.operators.column_types import apply_column_types, infer_column_types
from outlay.operators.completeness import missing_monthly_files, period_completeness
from outlay.queries import stages
from outlay.schema import CLEAN_SCHEMA, USED_COLUMNS
from tests.builders import collect_multiset, make_raw_ledger, rows, table


def test_clean_lines_casts_and_normalizes_columns(spark):
    line = dict.fromkeys(USED_COLUMNS, " a b\xa0")
    line |= {"date_of_payment": "3/4/2024", "amount": "£1,000"}
    clean_df = clean_lines(make_raw_ledger(spark, [line, dict.fromkeys(USED_COLUMNS)]))
    assert clean_df.schema.simpleString() == CLEAN_SCHEMA.simpleString()
    expected_dates = date(2024, 4, 3), date(2024, 4, 1)
    assert set(rows(clean_df)) == {
        (
            *expected_dates,
            "A B",
            "a b",
            "a b",
            "a b",
            "a b",
            Decimal(1000),
            " a b\xa0",
            " a b\xa0",
        ),
        (None, None, None, None, None, "Unknown", None, None, None, None),
    }


@pytest.mark.parametrize(
    "difference, lines",
    [
        ({}, 1),
        ({"filename": "north_2024-02.csv", "invoice_number": "9"}, 1),
        (
            {
                "supplier": " ACME ltd",
                "amount": "£1e2",
                "date_of_payment": "2024-01-15",
            },
            1,
        ),
        ({"supplier_type": " "}, 1),
        ({"amount": "200"}, 2),
        ({"supplier": "Acme  Ltd"}, 2),
        ({"transaction_number": "001 "}, 2),
        ({"supplier_post_code": " "}, 2),
    ],
)
def test_only_full_duplicates_are_removed(spark, difference, lines):
    assert clean_lines(make_raw_ledger(spark, [{}, difference])).count() == lines


def test_clean_ledger_is_invariant_to_duplicates_and_partitioning(spark, awkward_dir):
    raw_df = stages.raw(spark, awkward_dir)
    assert collect_multiset(
        clean_lines(raw_df.union(raw_df).repartition(7))
    ) == collect_multiset(clean_lines(raw_df))


def test_every_line_is_either_standardized_or_quarantined(spark):
    lines = [{}, {"amount": None}, {"amount": " "}, {"date_of_payment": "soon"}]
    raw_df = make_raw_ledger(spark, [*lines, {"amount": "n/a", "date_of_payment": ""}])
    assert standardize(raw_df).count() == 2
    assert rows(find_invalid_lines(raw_df), "reason") == [
        ("amount",),
        ("date",),
        ("both",),
    ]
    assert find_invalid_lines(raw_df).columns == [*raw_df.columns, "reason"]


def test_strict_mode_raises_even_when_amount_column_is_pruned(spark):
    assert (
        standardize(make_raw_ledger(spark, [{}, {"amount": None}]), strict=True).count()
        == 2
    )
    with pytest.raises(Exception, match="amount 'n/a'"):
        standardize(
            make_raw_ledger(spark, [{}, {"amount": "n/a"}]), strict=True
        ).count()


def test_conform_to_raw_schema_maps_names_types_and_date_formats(spark):
    source_df = make_raw_ledger(spark, [{}]).drop("amount", "date_of_payment")
    source_df = source_df.selectExpr(
        "*", "12345678.9D AS `Net. Value`", "'03-Apr-24' AS paid"
    )
    raw_df = conform_to_raw_schema(
        source_df, {"amount": "Net. Value", "date_of_payment": "paid"}, ["dd-MMM-yy"]
    )
    expected = date(2024, 4, 3), Decimal("12345678.90")
    assert rows(clean_lines(raw_df), "payment_date", "amount") == [expected]


def test_split_payments_compares_amounts_numerically_unless_raw(spark):
    amount_variants = [{"amount": "1,000"}, {"amount": "1000"}, {"amount": None}]
    null_txn_lines = [
        {"transaction_number": None, "amount": amount} for amount in ("1", "2")
    ]
    raw_df = make_raw_ledger(spark, amount_variants + null_txn_lines)
    assert rows(duplicates.split_payments(standardize(raw_df))) == [(1,)]
    assert rows(duplicates.split_payments_raw(raw_df)) == [(2,)]


def test_duplicate_summary_ignores_post_code(spark):
    def summarize(lines):
        return rows(
            duplicates.duplicate_summary(standardize(make_raw_ledger(spark, lines)))
        )

    assert summarize([{}, {"supplier_post_code": "XA1 1AA"}]) == [(1, 2, 1)]
    assert summarize([{}, {"description": "other"}]) == [(0, None, None)]


def test_each_removed_duplicate_has_exactly_one_cause(spark):
    duplicate_lines = (
        [{}] * 5
        + [{"filename": name} for name in "abc"]
        + [{"nac_code": n} for n in "12"]
    )
    raw_df = make_raw_ledger(
        spark,
        [*duplicate_lines, {"supplier": "ACME LTD"}, {"amount": "?"}, {"amount": "?"}],
    )
    assert rows(reconciliation.duplicate_causes(raw_df)) == [
        ("same_file", 4, 400),
        ("other_file", 3, 300),
        ("dropped_column", 2, 200),
        ("formatting", 1, 100),
    ]
    assert rows(reconciliation.reconcile(raw_df)) == [(13, 2, 1, 10, 1000, 2, 1)]


def test_profiling_handles_arbitrary_column_names_and_types(spark):
    data = [(None if n < 1 else " ", None if n < 3 else n % 2, None) for n in range(16)]
    df = table(spark, "`ref. no` string, `a``b` int, value string", data)
    assert rows(profiling.describe_schema(df))[1] == (2, "a`b", "int")
    expected_nulls = [("ref. no", 1, 6.2), ("a`b", 3, 18.8), ("value", 16, 100)]
    assert rows(profiling.null_profile(df)) == expected_nulls
    assert sorted(rows(profiling.column_value_profile(df))) == [
        ("a`b", 2, 0, 0, 1, "1", 7),
        ("ref. no", 1, 15, 0, 1, " ", 15),
        ("value", 0, 0, 0, None, None, 0),
    ]


def test_sparse_column_threshold_is_inclusive(spark):
    data = [(None, 1 if n < 3 else None, 1 if n < 4 else None) for n in range(20)]
    sparse_df = table(spark, "void int, at_limit int, under int", data)
    assert profiling.drop_sparse_columns(sparse_df).columns == ["under"]
    decisions = profiling.sparse_column_decisions(sparse_df, keep=["void"])
    assert profiling.drop_sparse_columns(sparse_df, decisions).columns == [
        "void",
        "under",
    ]


def test_uncastable_amounts_limit_returns_most_frequent_values(spark):
    raw_df = make_raw_ledger(
        spark, [{"amount": a} for a in ["n/a", None, "(5)", None, "n/a", None, "-5"]]
    )
    assert rows(profiling.uncastable_amounts(raw_df, limit=2)) == [
        (None, 3),
        ("n/a", 2),
    ]


def test_type_inference_widens_on_single_incompatible_value(spark):
    cases = {
        "whole": (" +7 ", "-9223372036854775808", "bigint"),
        "too_long": ("7", "9223372036854775808", "double"),
        "real": ("7", ".5e3", "double"),
        "day": ("3/4/2024", "2024-04-03 ", "date"),
        "mixed": ("7", "2024-04-03", "string"),
        "blank": ("7", " ", "string"),
        "grouped": ("7", "1,000", "string"),
        "suffixed": ("7", "7d", "string"),
        "void": (None, None, "string"),
        "transaction_number": ("007", "008", "string"),
    }
    *data, expected_types = zip(*cases.values())
    df = table(spark, ", ".join(f"{name} string" for name in cases), data)
    inferred_df = infer_column_types(df)
    assert dict(rows(inferred_df, "column_name", "column_type")) == dict(
        zip(cases, expected_types)
    )
    typed_df = apply_column_types(df)
    assert typed_df.dtypes == list(zip(cases, expected_types))
    assert rows(typed_df)[0] == (
        7,
        7.0,
        7.0,
        date(2024, 4, 3),
        "7",
        "7",
        "7",
        "7",
        None,
        "007",
    )


def test_period_completeness_compares_monthly_counts_to_median(spark):
    monthly_counts = {1: 1, 2: 2, 4: 4, 5: 6, 6: 7}
    raw_df = make_raw_ledger(
        spark,
        [
            {"date_of_payment": f"9/{m}/2024"}
            for m in Counter(monthly_counts).elements()
        ],
    )
    months_df = period_completeness(
        raw_df, expected=[date(2023, 12, 31), date(2024, 2, 1)]
    ).sort("month")
    statuses = [status for (status,) in rows(months_df, "status")]
    assert statuses == ["missing", "low", "ok", "missing", "ok", "ok", "high"]


def test_flags_missing_and_short_months_within_publisher_date_range(spark):
    rows_per_file = {
        "a_2023-12.csv": 3,
        "a_2023-12 +extra.csv": 3,
        "a_2024-02.csv": 2,
        "a_2024-03.csv": 5,
    }
    raw_df = make_raw_ledger(
        spark, [{"filename": name} for name in Counter(rows_per_file).elements()]
    )
    assert sorted(rows(missing_monthly_files(raw_df))) == [
        ("a", date(2024, 1, 1), 0, 5, "missing"),
        ("a", date(2024, 2, 1), 2, 5, "short"),
    ]
