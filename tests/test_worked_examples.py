"""Test the built-in queries against hand-calculated results on small synthetic ledgers."""

from collections import Counter
from datetime import date, datetime

import pytest

from outlay.queries import (
    audits,
    categories,
    concentration,
    kpis,
    payment_controls,
    profiling,
    reissues,
    suppliers,
)
from outlay.schema import SOURCE_COLUMNS
from tests.builders import DEFAULT_RAW_LINE, collect_multiset, rows
from tests.made_up_data import write_data_dir

JANUARY = date(2024, 1, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on raw tuples of the named columns, with unique default transaction numbers."""

    def run_query(query, columns, lines, defaults=DEFAULT_RAW_LINE, **tables):
        overrides = [dict(zip(columns.split(), line, strict=True)) for line in lines]
        ledger = [
            defaults | {"transaction_number": str(n)} | line
            for n, line in enumerate(overrides)
        ]
        return query(spark, write_data_dir(tmp_path, payment_lines=ledger, **tables))

    return run_query


PROFILING_INPUT = (
    "filename date_of_payment supplier amount transaction_number invoice_number",
    [
        ("a", "2/1/2024", "Acme", "1,000", "1", "7"),
        ("a", "2/1/2024", "Acme", "1,000", "1", " "),
        ("a", "2023-12-31", "acme", "1000", "1", None),
        ("b", "10/1/2024", "Acme ", "n/a", None, None),
        ("b", "31/2/2025", None, None, None, None),
        ("b", None, "", "5", "2", None),
    ],
)
EXPECTED_DATE_RANGE = date(2023, 12, 31), date(2024, 1, 10)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (profiling.row_count, (6,)),
        (profiling.date_coverage, (6, *EXPECTED_DATE_RANGE)),
        (profiling.null_counts, (6, 4, 6, 6)),
        (profiling.distinct_count, (4,)),
        (
            profiling.profile_raw_ledger,
            (6, 2, *EXPECTED_DATE_RANGE, 1, 4, 6, 6, 2, 4, 1, 1),
        ),
    ],
)
def test_profiling_counts_duplicates_and_treats_blanks_as_non_null(
    run, query, expected
):
    assert rows(run(query, *PROFILING_INPUT)) == [expected]


def test_null_fingerprints_compare_counts_and_null_patterns_compare_lines(run):
    non_null_line = dict.fromkeys(SOURCE_COLUMNS, "x")
    lines = [("a", None, "", None), ("b", None, "", None), ("a", "", None, None)]
    lines += [("a", "", None, ""), ("a", "", "", "")]
    ledger = "filename supplier amount nac_code", lines, non_null_line
    assert rows(run(profiling.null_fingerprints, *ledger)) == [
        (2, 2, "amount,supplier")
    ]
    assert sorted(rows(run(profiling.null_patterns, *ledger))) == [
        ("", 1, 1, 20),
        ("amount", 1, 1, 20),
        ("amount,nac_code", 1, 1, 20),
        ("nac_code,supplier", 2, 2, 40),
    ]


def test_publication_lag_and_publisher_quality(run):
    ledger = "filename date_of_payment amount transaction_number", [
        ("north_2024-01.csv", "31/12/2023", "10", "1"),
        ("north_2024-02.csv", "2023-12-31", "10.00", "1"),
        ("north_2024-01.csv", "1/2/2024", "n/a", "2"),
        ("south_2024-13.csv", "1/1/2024", "3", "3"),
        ("south_2024-01.csv", None, "4", "4"),
    ]
    assert set(rows(run(profiling.publication_lag, *ledger))) == {
        (1, 1, 10, 20),
        (2, 1, 10, 20),
        (-1, 1, None, 20),
        (None, 2, 7, 40),
    }
    quality_df = run(profiling.publisher_quality, *ledger)
    assert sorted(rows(quality_df)) == [
        ("north", 2, 3, 1, 1, 0, 2),
        ("south", 2, 2, 0, 0, 1, 0),
    ]


def test_split_payment_amount_at_risk_excludes_largest_line(run):
    lines = [("1", "A", "10"), ("1", "B", "10"), ("1", None, "4"), ("1", "A", None)]
    lines += [
        ("01", "A", "5"),
        ("01", "B", "5.00"),
        (None, "A", "-2"),
        (None, "A", "3"),
    ]
    result_df = run(
        audits.split_payment_detail, "transaction_number supplier amount", lines
    )
    assert set(rows(result_df)) == {("1", 4, 2, 2, 24, 14), (None, 2, 2, 1, 1, -2)}


def test_transfers_are_flagged_once_and_ranked_separately(run):
    rules = [
        ("expense_type", " Grants "),
        ("expense_type", "Grants"),
        ("supplier_type", "Grant"),
    ]
    rules += [
        ("expense_type", None),
        ("expense_type", " "),
        ("supplier", "B"),
        (None, "Rent"),
    ]
    lines = [("Grants", "Grant", "Z", "30"), (None, "Grant", None, "30")]
    lines += [("grants", None, "B", "4"), ("", None, "A", "4")]
    lines += [(None, None, f"C{n}", "1") for n in range(12)]
    ledger = "expense_type supplier_type supplier amount", lines
    flagged_df = run(categories.flag_transfers, *ledger, transfer_rules=rules)
    assert collect_multiset(flagged_df, "spend_class", "amount") == {
        ("transfer", 30): 2,
        ("operational", 4): 2,
        ("operational", 1): 12,
    }
    ranked_df = run(
        concentration.operational_concentration, *ledger, transfer_rules=rules
    )
    assert sorted(rows(ranked_df)) == [
        ("operational", 14, 14, 20, 25, "A", 80, 100),
        ("transfer", 2, 1, 60, 75, "Z", 100, 100),
    ]


def test_public_body_with_multiple_types_uses_first_alphabetically(run):
    bodies = [
        ("moor ", "Council"),
        ("MOOR", " Agency"),
        ("Moor", ""),
        ("Fen", None),
        (None, "X"),
    ]
    lines = [
        ("Moor", "30"),
        ("moor", "20"),
        ("Fen", None),
        ("Acme", "25"),
        (None, "25"),
    ]
    result_df = run(
        categories.public_body_share, "supplier amount", lines, public_bodies=bodies
    )
    assert set(rows(result_df)) == {
        ("Agency", 1, 2, 50, 50, 1),
        ("Unspecified", 1, 1, None, None, 1),
        ("Not listed", 1, 2, 50, 50, 2),
    }


def test_vendor_dependence_nets_credits_and_breaks_ties_by_name(run):
    lines = [
        ("Rent", "B", "50"),
        ("Rent", "A", "70"),
        ("Rent", "A", "-20"),
        ("Rent", "C", "-5"),
    ]
    lines += [("Rent", " ", "900"), (None, "C", "8"), ("Fees", "C", "0")]
    lines = [("Vendor", *line) for line in lines] + [("Grant", "Rent", "D", "900")]
    columns = "supplier_type expense_type supplier amount"
    result_df = run(concentration.vendor_dependence, columns, lines)
    assert set(rows(result_df)) == {
        ("Rent", 2, 100, "A", 50, 5000),
        (None, 1, 8, "C", 100, 10_000),
    }


def test_big_ticket_payments_sum_split_payment_lines(run):
    lines = [
        ("9/1/2024", "A", "1", "15"),
        ("9/1/2024", "A", "1", "16"),
        (None, "A", "5", "999"),
    ]
    lines += [("9/1/2024", None, "2", "20"), ("9/1/2024", "B", "3", "20")]
    lines += [("1/1/2024", "D", "6", "5"), ("1/1/2024", "D", "7", "4")]
    lines += [("8/1/2024", "C", "4", "20")]
    columns = "date_of_payment supplier transaction_number amount"
    result_df = run(payment_controls.big_ticket_payments, columns, lines)
    ranked = sorted(rows(result_df, "position", "supplier", "txns", "month_share_pct"))
    assert [row[:2] for row in ranked] == list(enumerate(["A", "C", "B", None, "D"], 1))
    assert [row[2:] for row in ranked] == [(2, 31), (1, 20), (1, 20), (1, 20), (1, 5)]


def test_scorecard_skips_blanks_and_breaks_ties_alphabetically(run):
    lines = [
        ("A", "1/1/2024", "Rent", "5", "N1"),
        ("A", "9/2/2024", "Fees", "5", "W2"),
        ("A", "9/2/2024", " ", "90", "S3"),
        ("A", "20/2/2024", None, None, " "),
        (" ", None, "Rent", None, "E4"),
        (None, "1/1/2024", "Rent", "5", "N1"),
    ]
    columns = "supplier date_of_payment expense_type amount supplier_post_code"
    assert sorted(rows(run(suppliers.supplier_scorecard, columns, lines))) == [
        ("", 1, None, None, None, None, 0, None, None),
        ("A", 4, 100, 90, JANUARY, date(2024, 2, 20), 2, "Fees", "S3"),
    ]


def test_spellings_merge_case_insensitively_and_entities_within_one_edit(run):
    lines = [
        ("Acme Ltd", "10"),
        ("Acme Ltd", "?"),
        ("ACME LTD\xa0", "10"),
        ("Acne Limited", "30"),
    ]
    lines += [("Bolt", "50"), ("Bolt\t", None), ("Unpaid", None), (None, "999")]
    assert sorted(
        rows(run(suppliers.supplier_spellings, "supplier amount", lines))
    ) == [
        ("ACME LTD\xa0", "ACME LTD", 1, 2),
        ("Acme Ltd", "ACME LTD", 2, 2),
    ]
    assert sorted(
        rows(run(suppliers.top_supplier_entities, "supplier amount", lines))
    ) == [
        ("ACME LTD", 1, 2, 3, 50, 30, 50),
        ("BOLT", 2, 2, 2, 50, 0, 50),
    ]


def test_restatements_ignore_moved_lines_and_as_of_cutoff_is_exclusive(run):
    march_line = DEFAULT_RAW_LINE | {"date_of_payment": "5/3/2023"}
    original_lines = [("a", "1", "10"), ("a", "2", "20"), ("b", "3", "5")]
    ledger = "filename transaction_number amount", original_lines
    reissued_lines = [(1, "1", "£11.00"), (2, "2", "20.0"), (2, "3", "5")]
    tables = {
        "deliveries": [
            (1, "a", datetime(2023, 6, 30, 23, 59, 59)),
            (2, "b", datetime(2023, 7, 1)),
        ],
        "delivery_lines": [
            march_line
            | {
                "delivery_id": delivery_id,
                "transaction_number": txn_number,
                "amount": amount,
            }
            for delivery_id, txn_number, amount in reissued_lines
        ],
    }
    changes_df = run(reissues.restatement_changes, *ledger, march_line, **tables)
    assert sorted(rows(changes_df, "amount", "change")) == [
        (10, "removed"),
        (11, "added"),
    ]
    trend_df = run(reissues.monthly_trend_as_of, *ledger, march_line, **tables)
    assert rows(trend_df) == [(date(2023, 3, 1), 2, 16, 3, 36)]


def test_published_kpis_are_consistent_across_reports(run):
    lines = [
        ("Acme", "Rent", "15/1/2024", "100,000,000"),
        (None, None, None, "25,000,000"),
    ]
    result_df = run(
        kpis.publish_spend_kpis, "supplier expense_type date_of_payment amount", lines
    )
    assert collect_multiset(result_df, "item", "metric", "value", "tier") == Counter(
        [
            (None, "transactions", 2, None),
            (None, "suppliers", 1, None),
            (None, "total_spend_bn", 0.13, None),
            (None, "avg_transaction", 62_500_000, None),
            (None, "top10_pct", 100, None),
            (None, "top50_pct", 100, None),
            *((item, "spend_m", 100, None) for item in ("ACME", "2024-01-01")),
            *((item, "txns", 1, None) for item in ("ACME", "2024-01-01", None, None)),
            *((None, "spend_m", 25, tier) for tier in (None, None, "Medium")),
            ("Rent", "spend_m", 100, "High"),
        ]
    )


def test_recurring_payment_streak_spans_year_boundary(run):
    days = [
        "1/11/2023",
        "1/12/2023",
        "1/1/2024",
        "9/1/2024",
        "1/3/2024",
        "1/9/2024",
        None,
    ]
    lines = [(supplier, "7", day) for day in days for supplier in ("Acme", " ")]
    lines += [("Acme", amount, day) for amount in ("-7", "0") for day in days]
    lines += [("Acme", "7.01", day) for day in days[1:4]]
    result_df = run(
        payment_controls.recurring_payments, "supplier amount date_of_payment", lines
    )
    assert rows(result_df) == [
        ("ACME", 7, 6, 42, 5, date(2023, 11, 1), date(2024, 9, 1), 1.5, 3)
    ]


def test_spend_change_causes_reconcile_across_empty_year(run):
    lines = [(name, "1/6/2020", "10") for name in ("Grows", "Shrinks", "Stops", None)]
    lines += [
        ("Grows", "1/6/2021", "14"),
        ("Shrinks", "1/6/2021", "-1"),
        (None, "1/1/2021", "10"),
    ]
    lines += [
        ("Starts", "31/12/2021", "5"),
        ("Stops", "1/6/2021", None),
        ("Stops", None, "99"),
    ]
    lines += [("Grows", "1/1/2023", "2")]
    result_df = run(
        suppliers.spend_change_causes, "supplier date_of_payment amount", lines
    )
    assert rows(result_df.sort("year")) == [
        (None, 2021, 40, 5, -10, 4, -11, 28),
        (None, 2022, 28, 0, -28, 0, 0, 0),
        (None, 2023, 0, 2, 0, 0, 0, 2),
    ]


def test_joint_buying_requires_three_non_blank_expense_areas_paying_a_vendor(run):
    payments = [
        ("B", "4"),
        ("A", "3"),
        ("A", "1"),
        ("C", "2"),
        ("A", "-3"),
        (" ", "9"),
        (None, "9"),
    ]
    lines = [("vendor", "Rent", area, amount) for area, amount in payments]
    lines += [("Grant", "Aid", area, amount) for area, amount in payments]
    lines += [("Vendor", "Fuel", area, amount) for area, amount in payments[1:]]
    result_df = run(
        suppliers.joint_buying, "supplier_type expense_type expense_area amount", lines
    )
    assert rows(result_df) == [("ACME LTD", "Rent", 3, 4, 10, "A", 40)]


def test_post_code_changes_ignore_formatting_and_require_one_year_of_history(run):
    lines = [("AB1 2CD", "1/1/2023"), ("ab12cd", "1/6/2024"), ("EF3 4GH", "31/12/2023")]
    lines += [("JK5 6LM", "1/1/2024"), ("jk5  6lm", "2/1/2024"), ("JK5 6LM", None)]
    lines += [(None, "1/1/2020"), (" - ", "1/6/2024")]
    result_df = run(
        suppliers.post_code_changes, "supplier_post_code date_of_payment", lines
    )
    assert rows(result_df) == [
        ("ACME LTD", "JK56LM", date(2023, 1, 1), JANUARY, 2, 200)
    ]
