"""Tests for Store and KeyedTable."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.sql.functions import isnull
from pyspark.sql.types import StructType

from outlay.sources.filesystem import claim_folder
from outlay.sources.keyed_table import KeyedTable
from outlay.sources.store import Store, Table
from tests.builders import collect_multiset, rows, stopped_at_commit, table


def test_append_accumulates_and_replace_overwrites(spark, store):
    steps = [(store.append, 1, 1), (store.append, 2, 3), (store.replace, 4, 4)]
    for begin_txn, num_rows, expected in steps:
        with begin_txn() as txn:
            txn.write_all({"a": spark.range(num_rows), "b": spark.range(num_rows)})
        assert store.read("a").count() == store.read("b").count() == expected
    unused_paths = [Path(path) for path in store.unused_paths()]
    assert [path.name[:25] for path in unused_paths] == [
        "commit=0000000001-append-",
        "commit=0000000002-append-",
        "0000000001",
        "0000000002",
    ]
    assert all(path.is_dir() for path in unused_paths)


def test_uncommitted_writes_are_not_visible_to_readers(spark, store):
    with store.append(progress=5) as txn:
        txn.write("a", spark.range(1))
    with stopped_at_commit(), store.replace(progress=6) as txn:
        txn.write("a", spark.range(9))
        assert txn.read("a").count() == 9
    assert (store.read("a").count(), store.progress()) == (1, 5)
    with store.append() as txn:
        txn.write("a", spark.range(2))
    assert (store.read("a").count(), store.progress()) == (3, 5)


def test_replace_preserves_existing_files_and_reader_snapshots(spark, store):
    with store.replace() as txn:
        txn.write("a", spark.range(1))
    Path(store.root, "notes.txt").write_text("somebody else's file")
    snapshot_df = store.read("a")
    paths_before = set(Path(store.root).rglob("*"))
    with store.replace() as txn:
        txn.write("a", spark.range(2))
    assert paths_before < set(Path(store.root).rglob("*"))
    assert snapshot_df.count() == 1


def test_stale_transaction_aborts_on_write_conflict(spark, store):
    with pytest.raises(
        RuntimeError, match="Another writer"
    ), store.append() as stale_txn:
        stale_txn.write("a", spark.range(1))
        with store.append() as concurrent_txn:
            concurrent_txn.write("a", spark.range(2))
    assert store.read("a").count() == 2


def test_only_one_concurrent_commit_succeeds(spark, store, monkeypatch):
    num_writers = 6
    commit_barrier = Barrier(num_writers)

    def claim_after_barrier(*args):
        commit_barrier.wait(timeout=120)
        return claim_folder(*args)

    def try_commit(progress):
        with suppress(RuntimeError):
            with Store(spark, store.root).append(progress):
                pass
            return progress

    monkeypatch.setattr("outlay.sources.store.claim_folder", claim_after_barrier)
    with ThreadPoolExecutor(num_writers) as pool:
        committed = list(filter(None, pool.map(try_commit, range(1, num_writers + 1))))
    assert [commit.progress for commit in store.commits()] == committed and len(
        committed
    ) == 1


def test_read_before_first_commit_requires_declared_schema(store):
    assert store.read(Table("a", StructType().add("n", "long"))).isEmpty()
    with pytest.raises(FileNotFoundError):
        store.read("a")


def test_partitioned_table_spans_commits_and_survives_compaction(spark, tmp_path):
    store = Store(spark, tmp_path / "run=1" / "100% [draft] {a,b}")
    partitioned_table = Table(
        "parts",
        StructType().add("key", "long").add("n", "long"),
        partition_column="key",
    )
    for batch in ([(1, 1), (None, 2)], [], [(1, 3)]):
        with store.append(progress=7) as txn:
            txn.write_all(
                {
                    partitioned_table: table(spark, partitioned_table.schema, batch),
                    "log": spark.range(1),
                }
            )
    for expected_commits in (3, 1):
        assert collect_multiset(store.read(partitioned_table)) == Counter(
            [(1, 1), (None, 2), (1, 3)]
        )
        assert store.read("log").count() == 3
        assert (len(store.commits()), store.progress()) == (expected_commits, 7)
        store.compact()


def test_keyed_table_applies_upserts_and_deletes_across_compaction(spark, store):
    keyed_table, expected = KeyedTable(store, "totals", ["key"], max_revisions=3), {}
    batches = [{"a": 1, None: 1}, {"b": 2, None: 2}, {"a": None}]
    batches += [{"b": 4}, {}, {"a": 6, None: None}]
    for batch in batches:
        keyed_table.upsert(
            table(spark, "key string, n int", batch.items()), delete_when=isnull("n")
        )
        expected = {key: n for key, n in (expected | batch).items() if n is not None}
        assert collect_multiset(keyed_table.read()) == Counter(expected.items())
        assert len(store.commits()) <= 3
    assert rows(keyed_table.read().filter("key = 'a'")) == [("a", 6)]
