"""Tests for every exact query against its reference SQL on realistic, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from outlay.cli import query_catalog
from outlay.queries import (
    audits,
    categories,
    cleaning,
    concentration,
    kpis,
    payment_controls,
    profiling,
    reissues,
    source_files,
    suppliers,
    timing,
)
from outlay.schema import CLEAN_COLUMNS
from outlay.session import temporary_settings
from tests.builders import CLUSTER_LIKE_SETTINGS
from tests.comparison import assert_matches_sql

REFERENCE_SQL = {
    source_files.audit_source_files: source_files.SOURCE_FILE_AUDIT_SQL,
    source_files.header_layouts: source_files.HEADER_LAYOUTS_SQL,
    source_files.infer_column_types: source_files.COLUMN_TYPES_SQL,
    profiling.profile_raw_ledger: profiling.RAW_LEDGER_PROFILE_SQL,
    profiling.row_count: profiling.ROW_COUNT_SQL,
    profiling.date_coverage: profiling.DATE_COVERAGE_SQL,
    profiling.null_counts: profiling.NULL_COUNTS_SQL,
    profiling.distinct_count: profiling.DISTINCT_SUPPLIERS_SQL,
    profiling.rows_per_file: profiling.ROWS_PER_FILE_SQL,
    profiling.null_profile: profiling.NULL_PROFILE_SQL,
    profiling.null_fingerprints: profiling.NULL_FINGERPRINTS_SQL,
    profiling.null_patterns: profiling.NULL_PATTERNS_SQL,
    profiling.drop_sparse_columns: profiling.SPARSE_COLUMN_DECISIONS_SQL,
    profiling.uncastable_amounts: profiling.UNCASTABLE_AMOUNTS_SQL,
    profiling.column_value_profile: profiling.COLUMN_VALUE_PROFILE_SQL,
    profiling.period_completeness: profiling.PERIOD_COMPLETENESS_SQL,
    profiling.missing_monthly_files: profiling.MISSING_MONTHLY_FILES_SQL,
    profiling.publication_lag: profiling.PUBLICATION_LAG_SQL,
    profiling.publisher_quality: profiling.PUBLISHER_QUALITY_SQL,
    cleaning.standardize_ledger: cleaning.STANDARDIZED_LINES_SQL,
    cleaning.clean_ledger: cleaning.CLEAN_LINES_SQL,
    cleaning.quarantine_bad_lines: cleaning.UNREADABLE_LINES_SQL,
    cleaning.replay_quarantine: cleaning.REPLAY_OUTCOMES_SQL,
    cleaning.strict_clean_gate: cleaning.FILE_VERDICTS_SQL,
    cleaning.export_clean_csv: cleaning.EXTRACT_LINES_SQL,
    cleaning.register_sql_stages: cleaning.STAGE_COUNTS_SQL,
    audits.duplicate_candidates: audits.DUPLICATE_CANDIDATES_SQL,
    audits.duplicate_candidates_raw: audits.RAW_DUPLICATE_CANDIDATES_SQL,
    audits.duplicate_summary: audits.DUPLICATE_SUMMARY_SQL,
    audits.split_payments: audits.SPLIT_PAYMENT_COUNT_SQL,
    audits.split_payments_raw: audits.RAW_SPLIT_PAYMENT_COUNT_SQL,
    audits.split_payment_detail: audits.SPLIT_PAYMENT_DETAIL_SQL,
    audits.amount_sanity: audits.AMOUNT_SANITY_SQL,
    audits.reconcile: audits.RECONCILIATION_SQL,
    audits.duplicate_causes: audits.DUPLICATE_CAUSES_SQL,
    kpis.headline_kpis: kpis.HEADLINE_KPIS_SQL,
    kpis.top_suppliers: kpis.TOP_SUPPLIERS_SQL,
    kpis.supplier_concentration: kpis.SUPPLIER_CONCENTRATION_SQL,
    kpis.monthly_trend: kpis.MONTHLY_TREND_SQL,
    kpis.expense_tiers: kpis.EXPENSE_TIERS_SQL,
    kpis.publish_spend_kpis: kpis.PUBLISHED_FIGURES_SQL,
    kpis.spend_mix: kpis.SPEND_MIX_SQL,
    kpis.dashboard_cube: kpis.DASHBOARD_CUBE_SQL,
    categories.map_labels: categories.LABELLED_LINES_SQL,
    categories.flag_transfers: categories.FLAGGED_LINES_SQL,
    categories.public_body_share: categories.PUBLIC_BODY_SHARE_SQL,
    concentration.segment_concentration: concentration.SEGMENT_CONCENTRATION_SQL,
    concentration.operational_concentration: concentration.OPERATIONAL_CONCENTRATION_SQL,
    concentration.vendor_dependence: concentration.VENDOR_DEPENDENCE_SQL,
    concentration.supplier_pareto: concentration.SUPPLIER_PARETO_SQL,
    timing.spend_spikes: timing.SPEND_SPIKES_SQL,
    timing.spike_contributors: timing.SPIKE_CONTRIBUTORS_SQL,
    timing.year_end_surge: timing.YEAR_END_SURGE_SQL,
    timing.year_over_year: timing.YEAR_OVER_YEAR_SQL,
    payment_controls.big_ticket_payments: payment_controls.BIG_TICKET_PAYMENTS_SQL,
    payment_controls.transaction_size_bands: payment_controls.TRANSACTION_SIZE_BANDS_SQL,
    payment_controls.threshold_splitting: payment_controls.THRESHOLD_SPLITTING_SQL,
    payment_controls.amount_outliers: payment_controls.AMOUNT_OUTLIERS_SQL,
    payment_controls.repeat_payments: payment_controls.REPEAT_PAYMENTS_SQL,
    payment_controls.recurring_payments: payment_controls.RECURRING_PAYMENTS_SQL,
    payment_controls.match_credits: payment_controls.CREDIT_MATCHES_SQL,
    suppliers.supplier_scorecard: suppliers.SUPPLIER_SCORECARD_SQL,
    suppliers.supplier_turnover: suppliers.SUPPLIER_TURNOVER_SQL,
    suppliers.spend_change_causes: suppliers.SPEND_CHANGE_CAUSES_SQL,
    suppliers.joint_buying: suppliers.JOINT_BUYING_SQL,
    suppliers.post_code_changes: suppliers.POST_CODE_CHANGES_SQL,
    suppliers.supplier_spellings: suppliers.SUPPLIER_SPELLINGS_SQL,
    suppliers.supplier_name_variants: suppliers.NAME_VARIANTS_SQL,
    suppliers.supplier_entities: suppliers.SUPPLIER_ENTITIES_SQL,
    suppliers.top_supplier_entities: suppliers.TOP_SUPPLIER_ENTITIES_SQL,
    reissues.merge_delivered_lines: reissues.MERGED_LINES_SQL,
    reissues.replace_reissued_files: reissues.CURRENT_LINES_SQL,
    reissues.refresh_supplier_months: reissues.SUPPLIER_MONTHS_SQL,
    reissues.restatement_changes: reissues.RESTATEMENT_CHANGES_SQL,
    reissues.monthly_trend_as_of: reissues.MONTHLY_TREND_AS_OF_SQL,
}

ORDERED_QUERIES = {
    profiling.rows_per_file,
    profiling.uncastable_amounts,
    audits.duplicate_candidates,
    audits.duplicate_candidates_raw,
    kpis.top_suppliers,
    kpis.monthly_trend,
    kpis.expense_tiers,
}

# Spark session settings to use for each dataset fixture.
SETTINGS_BY_DATASET = {
    "sample_dir": {},
    "awkward_dir": CLUSTER_LIKE_SETTINGS
    | {"spark.sql.session.timeZone": "Pacific/Kiritimati"},
    "empty_dir": {},
}


@pytest.fixture(scope="module", params=SETTINGS_BY_DATASET)
def comparisons(request, spark):
    """Run the selected SQL comparisons concurrently on one dataset, yielding futures by query."""
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    selected_queries = [
        case["query"] for case in cases if case["comparisons"] == request.param
    ]

    def assert_matches_reference(query):
        assert_matches_sql(
            query(spark, data_dir),
            REFERENCE_SQL[query],
            data_dir,
            query in ORDERED_QUERIES,
        )

    with temporary_settings(
        spark, SETTINGS_BY_DATASET[request.param]
    ), ThreadPoolExecutor(6) as pool:
        yield {
            query: pool.submit(assert_matches_reference, query)
            for query in selected_queries
        }


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()


def test_only_estimates_models_and_surrogate_keys_lack_reference_sql():
    queries_without_sql = (
        set(query_catalog().values())
        - REFERENCE_SQL.keys()
        - {reissues.build_spend_mart}
    )
    modules = {query.__module__ for query in queries_without_sql}
    assert modules == {"outlay.queries.estimates", "outlay.queries.learning"}


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
def test_spend_mart_reconstructs_merged_ledger(spark, request, data):
    data_dir = request.getfixturevalue(data)
    reconstructed_df = reissues.build_spend_mart(spark, data_dir).select(*CLEAN_COLUMNS)
    assert_matches_sql(reconstructed_df, reissues.MERGED_LINES_SQL, data_dir)
