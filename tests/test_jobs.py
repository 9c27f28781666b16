"""Tests for batch job outputs, failure recovery and idempotency.

The unparseable values and malformed files are synthetic.
"""

import re
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest

from outlay.jobs import cleaning, loading, profiling, publishing, spend_mart
from outlay.jobs.analysis_run import run_spend_analysis
from outlay.jobs.reissues import LINES, VersionedLedger, get_delivery_lines
from outlay.jobs.sql_stages import register_stages, stage_counts
from outlay.jobs.supplier_months import SupplierMonths
from outlay.operators.cleaning import ReadingRules
from outlay.schema import DELIVERY_SCHEMA
from outlay.session import LISTING_TASKS_SETTING
from outlay.sources.drop_folder import DropFolder
from outlay.sources.extract import read_extract
from outlay.sources.store import Store
from tests.builders import (
    EDGE_CASE_FILES,
    DEFAULT_RAW_LINE,
    collect_multiset,
    make_delivery_lines,
    get_final_plan,
    make_long_lines,
    make_raw_ledger,
    rows,
    stopped_at_commit,
    table,
    write_files,
)
from tests.comparison import assert_same_rows
from tests.metrics import logged_tasks, shuffled_bytes

FILES = {
    "a.csv": b"Supplier,Amount,Date of Payment\nAcme,5,1/1/2024\nacme ,5.00,2024-01-01\nBolt,?,\n",
    "b.csv": b"Amount,Supplier,VAT Rate\n15,Bolt,20\ncut short\n",
    "c.csv": b"",
    "d.csv": b"Supplier\n",
    "e.txt": b"Supplier\nnot loaded\n",
}
JANUARY = date(2024, 1, 1)


def test_analysis_rerun_writes_all_outputs_after_interruption(spark, store, tmp_path):
    input_dir = write_files(tmp_path / "in", FILES)
    with stopped_at_commit():
        run_spend_analysis(spark, input_dir, store.root)
    assert not store.commits()

    summary_df = run_spend_analysis(spark, input_dir, store.root)
    assert rows(summary_df) == [(2, 4, 1, 1, 2, 2, 0.0, 10.0, 100.0, 100.0, 2)]
    expected_counts = {"raw": 4, "malformed_records": 1, "quarantine": 1}
    expected_counts |= {
        "raw_columns": 20,
        "rows_per_file": 2,
        "duplicate_candidates_raw": 0,
    }
    expected_counts |= {
        "null_profile": 18,
        "uncastable_amounts": 1,
        "duplicate_candidates": 1,
    }
    expected_counts |= {
        "split_payments": 1,
        "top_suppliers": 2,
        "monthly_trend": 2,
        "expense_tiers": 1,
    }
    assert {
        name: store.read(name).count() for name in expected_counts
    } == expected_counts
    assert rows(store.read("duplicate_summary")) == [(1, 2, 1)]
    assert rows(store.read("amount_sanity"), "rows", "total_spend") == [
        (3, 25),
        (2, 20),
    ]
    extract_df = read_extract(spark, store.folder(publishing.EXTRACT))
    assert rows(extract_df, "supplier") == [("ACME",), ("BOLT",)]


@pytest.mark.parametrize("after", [False, True], ids=["before commit", "after commit"])
def test_resumed_load_matches_uninterrupted_load(spark, store, tmp_path, after):
    folder = DropFolder(spark, write_files(tmp_path / "in", FILES))
    with stopped_at_commit(2, after):
        loading.load_new_files(folder, store, files_per_batch=1)
    assert loading.load_new_files(folder, store) == (2 if after else 3)
    assert loading.load_new_files(folder, store) == 0

    baseline_store = Store(spark, tmp_path / "unbroken")
    loading.load_folder(folder, baseline_store)
    for name in (loading.RAW, loading.LOADED_FILES):
        assert_same_rows(rows(store.read(name)), rows(baseline_store.read(name)))
    manifest = rows(
        store.read(loading.LOADED_FILES), "filename", "loaded_rows", "malformed_records"
    )
    assert sorted(manifest) == [
        ("a.csv", 3, 0),
        ("b.csv", 1, 1),
        ("c.csv", 0, 0),
        ("d.csv", 0, 0),
    ]


def test_loads_files_with_edge_case_names_and_headers(spark, store, tmp_path):
    folder = DropFolder(spark, write_files(tmp_path / "in", EDGE_CASE_FILES))
    full_load_store = Store(spark, tmp_path / "at once")
    typed_store = Store(spark, tmp_path / "typed")
    loading.load_folder(folder, full_load_store)
    assert loading.load_new_files(folder, store, files_per_batch=4) == len(
        EDGE_CASE_FILES
    )
    for target_store in (store, full_load_store):
        assert sorted(rows(target_store.read(loading.RAW), "amount")) == [
            (n,) for n in "12345"
        ]
        file_sizes = dict(
            rows(target_store.read(loading.LOADED_FILES), "filename", "size_bytes")
        )
        assert file_sizes == {
            name: len(content) for name, content in EDGE_CASE_FILES.items()
        }
    loading.load_typed(folder.parse(), typed_store)
    type_counts = collect_multiset(
        typed_store.read(loading.COLUMN_TYPES), "non_null", "column_type"
    )
    assert type_counts == {(5, "bigint"): 1, (0, "string"): 1001}


def test_analysis_consolidates_custom_format_files_with_table(spark, store, tmp_path):
    files = {
        "own.csv": b"Paid,Amount\n2-1-2024,1\n02/01/24,2\n",
        "serial.csv": b"Paid,Amount\n45293,3\n002-1-2024,3\n",
        "_wide 10:30.csv": EDGE_CASE_FILES["wide.csv"],
    }
    base_line = {
        "supplier": None,
        "transaction_number": None,
        "date_of_payment": "2024-01-02",
    }
    run_spend_analysis(
        spark,
        write_files(tmp_path / "in", files),
        store.root,
        column_names={"Paid": "date_of_payment"},
        date_formats=["d-M-yyyy", "d/M/yy"],
        loaded_lines=make_raw_ledger(
            spark, [base_line | {"amount": amount} for amount in "24"]
        ),
    )
    sources = sorted(rows(store.read("consolidated"), "amount", "source"))
    assert sources == [(1, "folder"), (2, "both"), (4, "table"), (5, "folder")]
    assert rows(store.read("unreadable_files"), "filename", "rows") == [
        ("serial.csv", 2)
    ]


def test_load_typed_uses_headers_as_column_names(spark, store, tmp_path):
    loading.load_typed(
        DropFolder(spark, write_files(tmp_path / "in", FILES)).parse(), store
    )
    typed_df = (
        store.read(loading.TYPED)
        .filter("filename = 'b.csv' OR amount = '5'")
        .sort("filename")
    )
    assert typed_df.columns == [
        "filename",
        "amount",
        "date of payment",
        "supplier",
        "vat rate",
    ]
    assert rows(typed_df) == [
        ("a.csv", "5", JANUARY, "Acme", None),
        ("b.csv", "15", None, "Bolt", 20),
    ]


def test_narrow_table_preserves_all_rows(spark, store):
    profiling.narrow_table(
        make_raw_ledger(spark, [{}] * 9 + [{"nac_code": "7"}]), store
    )
    assert collect_multiset(store.read(profiling.NARROWED)) == {
        tuple(DEFAULT_RAW_LINE.values()): 10
    }


def test_rebuild_overwrites_clean_table_reports_and_extract(spark, store, tmp_path):
    report_store = Store(spark, tmp_path / "reports")
    extract_store = Store(spark, tmp_path / "extract")
    for lines in ([{"supplier": "Old"}], [{}, {}, {"amount": "-40"}, {"amount": "?"}]):
        cleaning.build_clean_ledger(make_raw_ledger(spark, lines), store)
        publishing.publish_kpis(store.read(cleaning.CLEAN), report_store)
        exported_count = publishing.export_extract(
            store.read(cleaning.CLEAN), extract_store
        )
    assert rows(store.read(cleaning.CONTROL_TOTALS)) == [(2, 60, 30, 1, 1)]
    assert rows(store.read(cleaning.QUARANTINE), "amount", "reason") == [
        ("?", "amount")
    ]
    assert rows(report_store.read("top_suppliers")) == [("ACME LTD", 0, 2)]
    assert (
        exported_count
        == read_extract(spark, extract_store.folder(publishing.EXTRACT)).count()
        == 2
    )


def test_merge_is_atomic_and_idempotent(spark, store):
    undated_line = {"date_of_payment": None, "supplier": None}
    cleaning.build_clean_ledger(
        make_raw_ledger(spark, [{}, undated_line, {"amount": "?"}]), store
    )
    new_lines = [{"amount": "7"}, {"amount": "7.00"}, {"date_of_payment": "1/1/0202"}]
    late_df = make_delivery_lines(
        spark,
        {1: [{"supplier": "ACME ltd"}, undated_line, *new_lines, {"amount": "!"}]},
    )
    with stopped_at_commit():
        cleaning.merge_lines(late_df, store)
    assert store.read(cleaning.CLEAN).count() == 2
    for _ in range(2):
        cleaning.merge_lines(late_df, store)
        assert store.read(cleaning.CLEAN).count() == 4
        assert collect_multiset(store.read(cleaning.QUARANTINE), "amount") == {
            ("?",): 1,
            ("!",): 1,
        }


def test_replay_recovers_lines_once_and_keeps_invalid_lines_quarantined(spark, store):
    amounts = ["-5", "(£5.00)", " 7 CR", "(7)", "(-7)", "7CR", "7CR"]
    lines = [{"amount": amount} for amount in amounts] + [
        {"date_of_payment": "15/1/2024 23:59"}
    ]
    lines += [{"date_of_payment": "15/1/2024 24:00", "amount": "(1)"}]
    cleaning.build_clean_ledger(make_raw_ledger(spark, lines), store)
    rules = ReadingRules(("d/M/yyyy HH:mm",), credit_notations=True)
    with stopped_at_commit():
        cleaning.replay_quarantine(store, rules)
    outcomes = {
        ("held", None): 4,
        ("known", -5): 1,
        ("recovered", -7): 2,
        ("recovered", 100): 1,
    }
    for expected in (outcomes, {("held", None): 4}):
        assert (
            collect_multiset(
                cleaning.replay_quarantine(store, rules), "outcome", "amount"
            )
            == expected
        )
        assert sorted(rows(store.read(cleaning.CLEAN), "amount")) == [
            (-7,),
            (-5,),
            (100,),
        ]
        assert collect_multiset(store.read(cleaning.QUARANTINE), "reason") == {
            ("amount",): 3,
            ("date",): 1,
        }
        store.compact()


def test_mart_load_is_idempotent_with_stable_surrogate_keys(spark, store):
    first_batch = [{"supplier": name} for name in ("M", None, "")] + [{"amount": "?"}]
    spend_mart.load_mart(make_raw_ledger(spark, first_batch), store)
    initial_facts = collect_multiset(spend_mart.read_mart(store))
    second_batch = [
        *first_batch,
        {"supplier": "A"},
        {"supplier": "m", "date_of_payment": None},
    ]
    for _ in range(2):
        spend_mart.load_mart(make_raw_ledger(spark, second_batch), store)
    facts = spend_mart.read_mart(store).collect()
    assert initial_facts < Counter(map(tuple, facts)) and len(facts) == 5
    suppliers_by_key = {
        fact.supplier_key: (fact.supplier, fact.supplier_load) for fact in facts
    }
    assert Counter(suppliers_by_key.values()) == Counter(
        [("M", 1), (None, 1), ("", 1), ("A", 2)]
    )
    assert len({fact.date_key for fact in facts} - {None}) == 2
    assert store.read(cleaning.QUARANTINE).count() == 1

    dims = {
        name: store.read(spend_mart.dimension_table(name))
        for name in spend_mart.DIMENSIONS
    }
    dims_with_duplicates = dims | {"date": dims["date"].union(dims["date"])}
    with pytest.raises(ValueError, match="date_key . has 2 members"):
        spend_mart.validate_foreign_keys(
            store.read(spend_mart.FACTS), dims_with_duplicates
        )


def test_merge_filter_prunes_unaffected_month_partitions(spark, store):
    cleaning.build_clean_ledger(
        make_raw_ledger(spark, [{}, {"date_of_payment": "1/2/2024"}]), store
    )
    january_filter = cleaning.month_partition_filter(
        table(spark, "payment_month date", [(JANUARY,)])
    )
    january_df = store.read(cleaning.CLEAN).filter(january_filter)
    partition_filters = re.search(
        r"PartitionFilters: \[(.*?)\]", get_final_plan(january_df)
    )[1]
    assert re.search(rf"payment_month#\d+ = {JANUARY}", partition_filters)
    assert january_df.count() == 1


def test_publish_valid_files_excludes_all_lines_of_rejected_file(spark, store):
    bad_file_lines = [{"filename": "bad.csv"}, {"filename": "bad.csv", "amount": "n/a"}]
    raw_df = make_raw_ledger(spark, [{}, {}, *bad_file_lines])
    with pytest.raises(cleaning.RefusedFiles, match="bad.csv.*n/a"):
        cleaning.publish_valid_files(raw_df, store, fail_on_refusal=True)
    assert not Path(store.root).exists()

    cleaning.publish_valid_files(raw_df, store)
    assert rows(store.read(cleaning.PUBLISHED), "filename") == [
        (DEFAULT_RAW_LINE["filename"],)
    ]
    rejected_df = store.read(cleaning.FILE_VERDICTS).filter("NOT accepted")
    assert rows(rejected_df, "filename", "offending_amount") == [("bad.csv", "n/a")]


def test_register_stages_replaces_existing_views(spark):
    register_stages(make_raw_ledger(spark, [{"supplier": "Old"}]))
    lines = [{}, {"supplier": "acme ltd"}, {"supplier": "Bolt", "amount": "?"}]
    register_stages(make_raw_ledger(spark, lines), materialize_clean=True)
    assert rows(stage_counts(spark)) == [
        ("raw", 3, 3),
        ("standardized", 2, 1),
        ("clean", 1, 1),
    ]


def apply_reissue(
    ledger, delivery_id: int, filename: str, day: int, lines: list[dict]
) -> None:
    spark = ledger.store.spark
    delivery_df = table(
        spark, DELIVERY_SCHEMA, [(delivery_id, filename, datetime(2024, 6, day))]
    )
    ledger.apply(delivery_df, make_delivery_lines(spark, {delivery_id: lines}))


def test_reissue_is_atomic_and_ignores_stale_deliveries(spark, store):
    ledger = VersionedLedger(store)
    initial_lines = [
        {"filename": name, "amount": amount}
        for name, amount in ["a1", "a2", "a?", "b2"]
    ]
    ledger.initialize(make_raw_ledger(spark, initial_lines))
    with stopped_at_commit():
        apply_reissue(ledger, 5, "a", 9, [{"amount": "3"}])
    assert sorted(rows(ledger.clean(), "amount")) == [(1,), (2,)]

    ledger.initialize(make_raw_ledger(spark, initial_lines))
    for _ in range(2):
        apply_reissue(ledger, 5, "a", 9, [{"amount": "3"}, {"amount": "!"}])
    apply_reissue(ledger, 4, "a", 9, [{"amount": "4"}])
    apply_reissue(ledger, 6, "a", 8, [{"amount": "6"}])
    for _ in range(2):
        assert sorted(rows(ledger.clean(), "amount")) == [(2,), (3,)]
        assert rows(ledger.quarantine(), "amount") == [("!",)]
        assert sorted(rows(ledger.files())) == [("a", 5, 2, 3), ("b", None, 1, 2)]
        ledger.compact()
    assert store.read(LINES).count() == 3


def test_reissue_prunes_month_partitions_and_pushes_down_delivery_filter(
    spark, store, tmp_path
):
    ledger = VersionedLedger(store)
    ledger.initialize(
        make_raw_ledger(spark, [{"filename": "a"}, {"date_of_payment": "1/2/2024"}])
    )
    apply_reissue(ledger, 1, "a", 1, [{"date_of_payment": "1/3/2024"}])
    plan = get_final_plan(ledger.reissued_lines(store.commits(), after=1))
    months = re.search(r"PartitionFilters: \[payment_month#\d+ IN \((.*?)\)", plan)[1]
    assert sorted(months.split(",")) == ["2024-01-01", "2024-03-01"]

    make_delivery_lines(spark, {1: [{}], 2: [{}]}).write.parquet(
        str(tmp_path / "lines")
    )
    all_lines_df = spark.read.parquet(str(tmp_path / "lines"))
    accepted_df = store.read("versions")
    assert "EqualTo(delivery_id,1)" in get_final_plan(
        get_delivery_lines(accepted_df, all_lines_df)
    )
    assert "FileScan" not in get_final_plan(
        get_delivery_lines(accepted_df.limit(0), all_lines_df)
    )


@pytest.mark.parametrize("compacted", [False, True])
def test_refresh_inserts_updates_and_deletes_groups(spark, store, tmp_path, compacted):
    ledger = VersionedLedger(store)
    summary = SupplierMonths(Store(spark, tmp_path / "summary"), ledger)
    initial_lines = [
        ("a", "KEPT"),
        ("a", None),
        ("b", None),
        ("c", "GONE"),
        ("d", "OTHER"),
    ]
    ledger.initialize(
        make_raw_ledger(
            spark, [{"filename": f, "supplier": s} for f, s in initial_lines]
        )
    )
    summary.refresh()

    reissued_lines = [
        {"supplier": "kept"},
        {"supplier": None, "amount": "1"},
        {"supplier": "NEW"},
    ]
    apply_reissue(ledger, 1, "a", 1, reissued_lines)
    apply_reissue(ledger, 2, "c", 1, [])
    if compacted:
        ledger.compact()
    with stopped_at_commit():
        summary.refresh()
    for _ in range(2):
        summary.refresh()
        assert collect_multiset(summary.read()) == Counter(
            [
                ("KEPT", JANUARY, 1, 100, "unchanged"),
                ("OTHER", JANUARY, 1, 100, "unchanged"),
                (None, JANUARY, 2, 101, "updated"),
                ("NEW", JANUARY, 1, 100, "inserted"),
            ]
        )


def test_analysis_shuffles_unique_lines_only_for_extract(spark, store, tmp_path):
    input_dir = write_files(tmp_path / "in", {"a.csv": b"Amount\n1"})
    raw_df = make_raw_ledger(
        spark, make_long_lines(range(2000)) + make_long_lines(range(20))
    )
    with logged_tasks(spark) as tasks:
        summary_df = run_spend_analysis(
            spark, input_dir, store.root, loaded_lines=raw_df
        )
    assert shuffled_bytes(tasks) < 1.5 * 2000 * 1000
    assert rows(summary_df, "raw_rows", "rows_removed", "rows_exported") == [
        (2021, 20, 2001)
    ]
    assert rows(store.read("duplicate_summary")) == [(20, 40, 20)]
    assert rows(store.read("amount_sanity"), "rows") == [(2021,), (2001,)]
    assert collect_multiset(store.read("duplicate_candidates_raw"), "n") == {(2,): 20}


def test_batch_load_launches_tasks_only_for_files_in_batch(spark, configure, tmp_path):
    # Force one scan task per file to simulate a large folder, which has one per few dozen files.
    configure(
        {LISTING_TASKS_SETTING: "10000", "spark.sql.files.openCostInBytes": "128m"}
    )
    files = {f"{n:03}.csv": b"Amount\n1" for n in range(150)}
    folder = DropFolder(spark, write_files(tmp_path / "in", files))
    task_counts = []
    for num_batches in (1, 2):
        store = Store(spark, tmp_path / str(num_batches))
        with logged_tasks(spark) as tasks:
            assert (
                loading.load_new_files(folder, store, 3, num_batches) == 3 * num_batches
            )
        task_counts.append(len(tasks))
    assert task_counts[1] - task_counts[0] < len(files) / 2
    manifest = rows(store.read(loading.LOADED_FILES), "filename", "loaded_rows")
    assert sorted(manifest) == [(name, 1) for name in list(files)[:6]]


def test_mart_joins_skewed_supplier_keys_without_shuffle(
    spark, like_a_cluster, configure, store
):
    configure({"spark.outlay.broadcastLimitBytes": "3000"})
    lines = make_long_lines(range(2000)) + [
        {"supplier": f"Firm {n}"} for n in range(100)
    ]
    with logged_tasks(spark) as tasks:
        spend_mart.load_mart(make_raw_ledger(spark, lines), store)
        supplier_counts = collect_multiset(spend_mart.read_mart(store), "supplier")
    assert shuffled_bytes(tasks) < 1.5 * 2000 * 1000
    assert supplier_counts == {("ACME LTD",): 2000} | {
        (f"FIRM {n}",): 1 for n in range(100)
    }


def test_refresh_of_many_groups_does_not_shuffle_unaggregated_lines(
    spark, like_a_cluster, configure, store, tmp_path
):
    configure({"spark.outlay.broadcastLimitBytes": "1000"})
    ledger = VersionedLedger(store)
    summary = SupplierMonths(Store(spark, tmp_path / "summary"), ledger)
    ledger.initialize(make_raw_ledger(spark, make_long_lines(range(2000))))
    late_lines = make_long_lines(range(1999, 2001)) + [
        {"supplier": f"Firm {n}"} for n in range(50)
    ]
    with logged_tasks(spark) as tasks:
        summary.refresh()
        apply_reissue(ledger, 1, "late", 1, late_lines)
        summary.refresh()
    assert shuffled_bytes(tasks) < 2000 * 1000 / 2
    assert collect_multiset(summary.read(), "txns", "state") == {
        (2001, "updated"): 1,
        (1, "inserted"): 50,
    }


def test_build_and_merge_shuffle_ledger_once(spark, like_a_cluster, store):
    initial_df = make_raw_ledger(
        spark, make_long_lines(range(2000)) + make_long_lines(range(10))
    )
    with logged_tasks(spark) as tasks:
        cleaning.build_clean_ledger(initial_df, store)
        cleaning.merge_lines(
            make_raw_ledger(spark, make_long_lines(range(1990, 2010))), store
        )
    assert shuffled_bytes(tasks) < 1.5 * 2000 * 1000
    txn_counts = collect_multiset(store.read(cleaning.CLEAN), "transaction_number")
    assert txn_counts == {(str(n),): 1 for n in range(2010)}
