"""Tests for the ML models: holdout accuracy, data leakage and invariance to irrelevant inputs."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from outlay.learning.anomalies import score_unusual_payments
from outlay.learning.coding import predict_expense_types, predict_supplier_types
from outlay.learning.forecast import forecast_monthly_spend
from outlay.learning.name_matcher import NameMatcher
from outlay.learning.segments import cluster_suppliers
from outlay.queries import learning, stages
from outlay.schema import CLEAN_COLUMNS
from outlay.sources.tables import read_table
from tests.builders import (
    collect_multiset,
    make_clean_ledger,
    make_long_lines,
    make_raw_ledger,
    rows,
    table,
)
from tests.comparison import assert_same_rows
from tests.metrics import logged_tasks, shuffled_bytes

SPLIT_DATE = learning.HOLDOUT_START_DATE
CLASSIFIER_CASES = [
    (learning.learn_expense_type, "expense_type", (None, "")),
    (learning.learn_supplier_type, "supplier_type", ("Unknown",)),
]


def run_and_check_classifier(spark, data_dir, query, label, unlabelled_values):
    """Return training label counts and scored rows, asserting all non-training rows are preserved."""
    label_counts, expected_rows = Counter(), Counter()
    for line in stages.clean(spark, data_dir).collect():
        if (
            line[label] not in unlabelled_values
            and line.payment_date
            and line.payment_date < SPLIT_DATE
        ):
            label_counts[line[label]] += 1
        else:
            expected_rows[tuple(line)] += 1
    scored = query(spark, data_dir).collect()
    assert Counter(line[:-1] for line in scored) == expected_rows
    assert {line.predicted_type for line in scored} <= label_counts.keys()
    return label_counts, scored


@pytest.mark.parametrize("query, label, uncoded", CLASSIFIER_CASES)
def test_classifier_error_is_at_most_quarter_of_majority_baseline(
    spark, sample_dir, query, label, uncoded
):
    label_counts, scored = run_and_check_classifier(
        spark, sample_dir, query, label, uncoded
    )
    labelled = [line for line in scored if line[label] not in uncoded]
    majority_label = max(label_counts, key=label_counts.get)
    errors = sum(line[label] != line.predicted_type for line in labelled)
    assert errors <= sum(line[label] != majority_label for line in labelled) / 4


@pytest.mark.parametrize("query, label, uncoded", CLASSIFIER_CASES)
def test_classifier_scores_edge_case_rows(
    spark, awkward_dir, like_a_cluster, query, label, uncoded
):
    run_and_check_classifier(spark, awkward_dir, query, label, uncoded)


@pytest.mark.parametrize(
    "predict, label",
    [
        (predict_expense_types, "expense_type"),
        (predict_supplier_types, "supplier_type"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, awkward_dir, predict, label
):
    clean_df = stages.clean(spark, awkward_dir)
    masked_label = when(col("payment_date") >= SPLIT_DATE, "hidden").otherwise(
        col(label)
    )
    masked_df = clean_df.withColumn(label, masked_label).repartition(5)
    assert collect_multiset(
        predict(masked_df, SPLIT_DATE).drop(label)
    ) == collect_multiset(predict(clean_df, SPLIT_DATE).drop(label))


def test_predictions_are_null_without_training_data(spark):
    clean_df = make_clean_ledger(
        spark, "payment_date expense_type", [(SPLIT_DATE, "Rent"), ("2020-01-01", "")]
    )
    assert rows(predict_expense_types(clean_df, SPLIT_DATE), "predicted_type") == [
        (None,),
        (None,),
    ]


def test_name_matcher_error_is_at_most_quarter_of_majority_baseline(spark, sample_dir):
    reviews_df = read_table(spark, sample_dir, "name_reviews")
    labels = dict(rows(reviews_df, "review_id", "same_supplier"))
    train_labels = {
        review_id: label
        for review_id, label in labels.items()
        if label is not None and review_id % 5
    }
    scored = rows(learning.learn_name_matcher(spark, sample_dir))
    assert sorted(review_id for review_id, *_ in scored) == sorted(
        labels.keys() - train_labels.keys()
    )
    assert all(0 <= score <= 1 and pred == (score >= 0.5) for _, score, pred in scored)
    ((majority_label, _),) = Counter(train_labels.values()).most_common(1)
    labelled = [
        (labels[review_id], pred)
        for review_id, _, pred in scored
        if labels[review_id] is not None
    ]
    assert (
        sum(label != pred for label, pred in labelled)
        <= sum(label != majority_label for label, _ in labelled) / 4
    )


def test_name_matcher_ignores_pair_order_case_and_padding(
    spark, sample_dir, awkward_dir
):
    matcher = NameMatcher.fit(read_table(spark, sample_dir, "name_reviews"))
    pairs_df = read_table(spark, awkward_dir, "name_reviews")
    swapped_df = pairs_df.selectExpr(
        "review_id",
        "concat(' ', lower(name_b)) AS name_a",
        "coalesce(name_a, '') AS name_b",
    )
    scores = [
        collect_multiset(matcher.score(df), "review_id", "match_score")
        for df in (pairs_df, swapped_df)
    ]
    assert scores[0] == scores[1]


@pytest.mark.parametrize("verdict", [True, False, None])
def test_name_matcher_predicts_constant_for_single_class_labels(spark, verdict):
    schema = "name_a string, name_b string, same_supplier boolean"
    reviews_df = table(spark, schema, [("A", None, verdict)])
    assert rows(NameMatcher.fit(reviews_df).score(reviews_df), "predicted_same") == [
        (bool(verdict),)
    ]


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    spend = defaultdict(float)
    clean_df = stages.clean(spark, sample_dir).dropna(subset=["payment_date", "amount"])
    for supplier_type, month, total in rows(
        clean_df.groupBy("supplier_type", "payment_month").sum("amount")
    ):
        spend[supplier_type, month] = float(total)
    supplier_types = {
        supplier_type for supplier_type, month in spend if month < SPLIT_DATE
    }
    result = rows(learning.forecast_monthly_spend(spark, sample_dir))
    months = [SPLIT_DATE.replace(month=number) for number in range(1, 13)]
    assert sorted(
        (supplier_type, month, actual) for supplier_type, month, _, actual in result
    ) == sorted(
        (supplier_type, month, spend[supplier_type, month])
        for supplier_type in supplier_types
        for month in months
    )
    baseline_error = sum(
        abs(spend[t, m.replace(year=m.year - 1)] - actual) for t, m, _, actual in result
    )
    assert (
        sum(abs(forecast - actual) for *_, forecast, actual in result) < baseline_error
    )


def test_forecast_preserves_seasonality_and_ignores_missing_month(spark):
    dates = [
        date(year, month, 9) for year in (2021, 2022, 2023) for month in range(1, 13)
    ]
    lines = [
        (day, 300 if day.month == 3 else 100)
        for day in dates
        if day != date(2023, 8, 9)
    ]
    result = forecast_monthly_spend(
        make_clean_ledger(spark, "payment_date amount", lines), SPLIT_DATE
    )
    forecasts = [
        forecast for (forecast,) in rows(result.sort("payment_month"), "forecast_spend")
    ]
    assert forecasts == pytest.approx([100, 100, 300] + [100] * 9, rel=0.01)


def monthly_forecasts(spark, lines) -> list[float]:
    result = forecast_monthly_spend(
        make_clean_ledger(spark, "payment_date amount", lines), SPLIT_DATE
    )
    return [
        forecast for (forecast,) in rows(result.sort("payment_month"), "forecast_spend")
    ]


def make_september_spike_lines(years) -> list[tuple]:
    dates = [date(year, month, 9) for year in years for month in range(1, 13)]
    monthly_payments = [
        [(day, 10_000)] * 4 if day.month == 9 else [(day, 100)] * 10 for day in dates
    ]
    return [line for payments in monthly_payments for line in payments]


@pytest.mark.parametrize(
    "years", [range(2021, 2024), range(2014, 2019)], ids=["recent", "old"]
)
def test_forecast_captures_low_volume_high_spend_month(spark, years):
    expected = [1000] * 8 + [40_000] + [1000] * 3
    assert monthly_forecasts(spark, make_september_spike_lines(years)) == pytest.approx(
        expected
    )


def test_forecast_downweights_incomplete_month_and_uses_old_history(spark):
    lines = [
        line
        for line in make_september_spike_lines(range(2021, 2024))
        if line[0] != date(2023, 6, 9)
    ]
    forecasts = monthly_forecasts(spark, [*lines, (date(2023, 6, 9), 100)])
    assert forecasts[5] == pytest.approx(1000, rel=0.06)
    old_lines = [
        (date(2010, month, 9), 900 if month == 3 else 100) for month in range(1, 13)
    ] * 10
    assert monthly_forecasts(spark, lines + old_lines)[2] > 2 * forecasts[2]


def test_forecast_extrapolates_constant_growth_rate(spark):
    spend = {2021: 10_000, 2022: 10_500, 2023: 11_025}
    lines = [
        (date(year, month, 9), spend[year]) for year in spend for month in range(1, 13)
    ]
    result = forecast_monthly_spend(
        make_clean_ledger(spark, "payment_date amount", lines), SPLIT_DATE
    )
    assert rows(result, "forecast_spend") == [(pytest.approx(11_576.25),)] * 12


def test_holdout_rows_do_not_leak_into_forecast(spark, awkward_dir):
    clean_df = stages.clean(spark, awkward_dir)
    ledgers = clean_df, clean_df.where(col("payment_date") < SPLIT_DATE)
    results = [forecast_monthly_spend(df, SPLIT_DATE) for df in ledgers]
    forecasts = [rows(result.drop("actual_spend")) for result in results]
    assert_same_rows(*forecasts)
    assert np.isfinite([forecast for *_, forecast in forecasts[0]]).all()


def test_clusters_are_compact_and_match_nearest_centroid(spark, sample_dir):
    result = (
        learning.cluster_suppliers(spark, sample_dir).toPandas().set_index("supplier")
    )
    payments_pdf = (
        stages.clean(spark, sample_dir)
        .where("amount > 0")
        .toPandas()
        .astype({"amount": float})
    )
    expected_stats = payments_pdf.groupby("supplier").agg(
        {"amount": ["size", "mean"], "payment_month": "nunique"}
    )
    assert np.allclose(
        result.sort_index()[["txns", "avg_amount", "active_months"]], expected_stats
    )

    features = np.c_[
        np.log(result.txns), np.log(result.avg_amount), result.active_months
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == result.segment).mean() >= 0.95
    assert ((features - centroids[result.segment]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()


@pytest.mark.parametrize(
    "amounts, segments", [([7], [0]), ([7, 7], [0, 0]), ([9, 7, 9], [1, 0, 1])]
)
def test_clustering_handles_fewer_distinct_points_than_clusters(
    spark, amounts, segments
):
    lines = [*zip("ABC", amounts), (None, 5), ("D", -5), ("E", None)]
    result = cluster_suppliers(make_clean_ledger(spark, "supplier amount", lines)).sort(
        "supplier"
    )
    assert rows(result, "segment") == [(segment,) for segment in segments]


def test_injected_anomalies_rank_first_with_correct_reason(spark):
    rng = random.Random(6)
    weekdays = [
        day
        for n in range(365)
        if (day := date(2023, 1, 1) + timedelta(n)).weekday() < 5
    ]
    supplier_profiles = {
        "A": ("Rent", 1_000),
        "B": ("Rent", 80_000),
        "C": ("Fees", 5_000),
    }
    lines = [
        (
            supplier,
            expense_type,
            rng.choice(weekdays),
            round(base_amount * rng.uniform(0.8, 1.2)),
            None,
        )
        for supplier, (expense_type, base_amount) in supplier_profiles.items()
        for _ in range(400)
    ]
    lines += [
        ("A", "Rent", date(2023, 5, 3), 80_000, "amount"),
        ("B", "Rent", date(2023, 5, 7), 80_000, "timing"),
        ("C", "Rent", date(2023, 5, 3), 5_000, "coding"),
    ]
    clean_df = make_clean_ledger(
        spark, "supplier expense_type payment_date amount description", lines
    )
    top_anomalies_df = score_unusual_payments(clean_df).where("position <= 3")
    expected = [(reason, reason) for reason in ("amount", "timing", "coding")]
    assert collect_multiset(top_anomalies_df, "description", "reason") == Counter(
        expected
    )


def test_edge_case_rows_get_finite_anomaly_score_and_rank(
    spark, awkward_dir, like_a_cluster
):
    scored_df = learning.score_unusual_payments(spark, awkward_dir)
    assert collect_multiset(scored_df, *CLEAN_COLUMNS) == collect_multiset(
        stages.clean(spark, awkward_dir)
    )
    positions, scores = zip(*sorted(rows(scored_df, "position", "score")))
    assert positions == tuple(range(1, len(positions) + 1))
    assert np.isfinite(scores).all() and list(scores) == sorted(scores, reverse=True)


@pytest.mark.parametrize(
    "query",
    [
        learning.learn_expense_type,
        learning.learn_supplier_type,
        learning.learn_name_matcher,
        learning.forecast_monthly_spend,
        learning.cluster_suppliers,
        learning.score_unusual_payments,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert rows(query(spark, empty_dir)) == []


def test_frequent_supplier_rows_are_shuffled_only_for_ranking(
    spark, like_a_cluster, configure, tmp_path
):
    lines = make_long_lines(range(2000)) + [
        {"supplier": f"F{n}", "amount": str(n)} for n in range(100)
    ]
    make_raw_ledger(spark, lines + lines[:10]).write.parquet(
        str(tmp_path / "payment_lines.parquet")
    )
    expected = collect_multiset(score_unusual_payments(stages.clean(spark, tmp_path)))
    configure({"spark.outlay.broadcastLimitBytes": "5000"})
    with logged_tasks(spark) as tasks:
        scored = collect_multiset(learning.score_unusual_payments(spark, tmp_path))
    assert shuffled_bytes(tasks) < 1.5 * 2000 * 1000
    assert scored == expected and scored.total() == 2100
