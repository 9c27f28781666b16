"""Tests that streaming queries match their batch results after being interrupted and restarted."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from outlay.jobs.cleaning import CLEAN, QUARANTINE
from outlay.jobs.loading import MALFORMED, RAW
from outlay.jobs.reissues import VersionedLedger
from outlay.operators import kpis
from outlay.operators.cleaning import clean_lines, standardize, find_invalid_lines
from outlay.operators.duplicates import duplicate_candidates
from outlay.queries import stages
from outlay.schema import DELIVERY_SCHEMA
from outlay.session import LISTING_TASKS_SETTING
from outlay.streaming import files, lines
from outlay.streaming.feed import Feed
from tests.builders import (
    EDGE_CASE_FILES,
    collect_multiset,
    make_delivery_lines,
    make_long_lines,
    make_raw_ledger,
    rows,
    stopped_at_commit,
    table,
    write_files,
)
from tests.metrics import logged_tasks, shuffled_bytes


def run_with_restarts(start_stream, *args):
    """Interrupt a stream just before and after its second batch commits, then run to completion."""
    with stopped_at_commit(2):
        start_stream(*args).awaitTermination()
    with stopped_at_commit(1, after=True):
        start_stream(*args).awaitTermination()
    start_stream(*args).awaitTermination()


@pytest.fixture(scope="module")
def raw(spark, awkward_dir):
    return stages.raw(spark, awkward_dir)


@pytest.fixture(scope="module")
def feed(raw, tmp_path_factory):
    source_dir = str(tmp_path_factory.mktemp("feed") / "lines")
    raw.repartition(3).write.parquet(source_dir)
    return Feed(source_dir, files_per_batch=1, state_partitions=2)


def test_clean_rows_are_appended_exactly_once(raw, feed, store):
    run_with_restarts(lines.start_clean_ledger, feed, store)
    assert collect_multiset(store.read(CLEAN)) == collect_multiset(clean_lines(raw))
    assert collect_multiset(store.read(QUARANTINE)) == collect_multiset(
        find_invalid_lines(raw)
    )
    assert not Path(store.root, "_stream", "state").exists()


def test_monthly_trend_matches_batch_result(raw, feed, store):
    run_with_restarts(lines.start_monthly_trend, feed, store)
    assert rows(lines.monthly_trend(store)) == rows(
        kpis.monthly_trend(clean_lines(raw))
    )


def test_supplier_totals_match_batch_result(raw, feed, store):
    run_with_restarts(lines.start_supplier_totals, feed, store)
    agg_exprs = count("*"), F.sum("amount").cast("double"), F.max("payment_date")
    expected = clean_lines(raw).groupBy("supplier").agg(*agg_exprs)
    assert collect_multiset(lines.supplier_totals(store)) == collect_multiset(expected)


def test_duplicate_alerts_match_batch_result(raw, feed, store):
    run_with_restarts(lines.start_duplicate_alerts, feed, store)
    expected = duplicate_candidates(standardize(raw), limit=None)
    assert collect_multiset(
        lines.duplicate_alerts(store), *expected.columns
    ) == collect_multiset(expected)


def test_duplicates_are_partially_aggregated_before_shuffle(
    spark, store, tmp_path, capsys
):
    feed = Feed(str(tmp_path / "feed"), state_partitions=2)
    make_raw_ledger(spark, [{}] * 5000).write.parquet(feed.folder)
    stream = lines.start_supplier_totals(feed, store)
    stream.awaitTermination()
    stream.explain()
    assert "partial_min" in capsys.readouterr().out.split("Exchange")[-1]
    assert rows(lines.supplier_totals(store)) == [
        ("ACME LTD", 1, 100, date(2024, 1, 15))
    ]


def test_processing_time_stream_alerts_on_second_occurrence(spark, store, tmp_path):
    feed = Feed(
        write_files(tmp_path / "feed", {}),
        interval="100 milliseconds",
        state_partitions=2,
    )
    original_settings = spark.conf.getAll
    stream = lines.start_duplicate_alerts(feed, store)
    assert spark.conf.getAll == original_settings
    try:
        for filename, expected in [
            ("m", []),
            ("z", [(2, "m", "z")]),
            ("a", [(3, "a", "z")]),
        ]:
            make_raw_ledger(spark, [{"filename": filename}]).write.parquet(
                feed.folder, mode="append"
            )
            stream.processAllAvailable()
            assert (
                rows(lines.duplicate_alerts(store), "n", "first_file", "last_file")
                == expected
            )
    finally:
        stream.stop()


def test_files_with_varying_schemas_are_ingested_exactly_once(spark, store, tmp_path):
    # Synthetic test data, intentionally malformed.
    initial_files = {
        "a.csv": b"Amount\n5\nn/a\n1,2\n",
        "b +1%.csv": b"Supplier\nAcme",
        "c.txt": b"a\n1",
    }
    feed = Feed(write_files(tmp_path / "in", initial_files), files_per_batch=1)
    run_with_restarts(files.start_file_ingest, feed, store)
    write_files(
        tmp_path / "in", {"d.csv": b"VAT,Date of Payment,Amount\n20,3/4/2024,\xa37\n"}
    )
    files.start_file_ingest(feed, store).awaitTermination()

    assert sorted(rows(store.read(files.FILE_QUALITY))) == [
        ("a.csv", 2, 1, None, None, 5),
        ("b +1%.csv", 1, 0, None, None, None),
        ("d.csv", 1, 0, date(2024, 4, 3), date(2024, 4, 3), 7),
    ]
    assert collect_multiset(store.read(RAW).selectExpr("inline(other_columns)")) == {
        ("vat", "20"): 1
    }
    assert store.read(RAW).count() == 4
    assert rows(store.read(MALFORMED), "filename", "fields") == [("a.csv", ["1", "2"])]


def test_files_with_edge_case_names_are_ingested_exactly_once(spark, store, tmp_path):
    feed = Feed(write_files(tmp_path / "in", EDGE_CASE_FILES), files_per_batch=3)
    run_with_restarts(files.start_file_ingest, feed, store)
    write_files(tmp_path / "in", {"_alone.csv": b"Amount\n6"})
    for _ in range(2):
        files.start_file_ingest(feed, store).awaitTermination()
    assert sorted(rows(store.read(files.FILE_QUALITY), "spend")) == [
        (n + 1,) for n in range(6)
    ]


def test_late_arriving_delivery_does_not_overwrite_newer_version(
    spark, store, tmp_path
):
    ledger = VersionedLedger(store)
    ledger.initialize(make_raw_ledger(spark, [{"filename": name} for name in "abc"]))
    feed = Feed(str(tmp_path / "notices"), files_per_batch=1)
    lines_path = str(tmp_path / "lines")
    lines_by_delivery = {
        1: [{"amount": "1"}] * 2,
        2: [{"amount": "2"}],
        9: [{"amount": "9"}],
    }
    make_delivery_lines(spark, lines_by_delivery).write.parquet(lines_path)
    for delivery_id, filename, day in [(1, "a", 9), (3, "b", 1), (2, "a", 8)]:
        delivery_df = table(
            spark, DELIVERY_SCHEMA, [(delivery_id, filename, datetime(2024, 6, day))]
        )
        delivery_df.write.parquet(feed.folder, mode="append")

    run_with_restarts(files.start_reissues, feed, lines_path, ledger)
    assert sorted(rows(ledger.files())) == [
        ("a", 1, 2, 2),
        ("b", 3, 0, None),
        ("c", None, 1, 100),
    ]


def test_ingestion_uses_far_fewer_tasks_than_files(spark, configure, store, tmp_path):
    configure({LISTING_TASKS_SETTING: "10000"})
    feed = Feed(
        write_files(tmp_path / "in", {f"{n}.csv": b"Amount\n1" for n in range(400)})
    )
    with logged_tasks(spark) as tasks:
        files.start_file_ingest(feed, store).awaitTermination()
    assert len(tasks) < 100 + 10 * spark.sparkContext.defaultParallelism
    assert collect_multiset(store.read(files.FILE_QUALITY), "spend") == {(1,): 400}
    assert spark.conf.get(LISTING_TASKS_SETTING) == "10000"


def test_large_batch_does_not_shuffle_existing_rows(
    spark, like_a_cluster, store, tmp_path
):
    feed = Feed(str(tmp_path / "feed"))
    for transaction_numbers in (range(2000), range(1990, 2200)):
        make_raw_ledger(spark, make_long_lines(transaction_numbers)).write.parquet(
            feed.folder, mode="append"
        )
        with logged_tasks(spark) as tasks:
            lines.start_clean_ledger(feed, store).awaitTermination()
    assert shuffled_bytes(tasks) < 2000 * 1000 / 2
    assert collect_multiset(store.read(CLEAN), "transaction_number") == {
        (str(n),): 1 for n in range(2200)
    }
