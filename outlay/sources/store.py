"""Parquet storage with atomic multi-table commits.

Spark's ``overwrite`` deletes the old table before writing the new one, and its ``append`` exposes
partial output. An interrupted job could therefore lose or double-count spend. Here each transaction
writes to a new directory and becomes visible only after claiming the next commit number::

    <root>/commit=0000000001-replace-0-5f0c1a2b/table=clean/part-....parquet
    <root>/_commits/0000000001/0000000001-replace-0-5f0c1a2b

Files are never deleted or overwritten, so readers are isolated from writers. Concurrency control is
optimistic: if two writers start from the same snapshot, only one commits.
"""

import json
import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from outlay.plans.concurrency import run_concurrently
from outlay.plans.partitions import rebalance_by
from outlay.sources.filesystem import (
    claim_folder,
    create_file,
    list_names,
    literal_path,
    read_first_bytes,
)

_APPEND, _REPLACE = "append", "replace"

# Sidecar metadata for tables whose schema cannot be inferred from their Parquet files alone.
_DECLARATION_FILE = "_declaration.json"

_CODEC_SETTING = "spark.sql.parquet.compression.codec"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Table:
    """A table definition. A plain name is enough if no schema or partitioning is declared.

    With a ``schema``, a table reads as empty before its first commit. Partitioned tables require
    one, because an empty partitioned write leaves no file to infer it from.
    """

    name: str
    schema: StructType | None = None
    partition_column: str | None = None

    @classmethod
    def of(cls, table: "Table | str") -> "Table":
        return table if isinstance(table, cls) else cls(table)


@dataclass(frozen=True)
class Commit:
    """Metadata for one commit to a store. ``progress`` is the writer's offset in its input."""

    number: int
    kind: str
    progress: int
    attempt: str

    @classmethod
    def parse(cls, name: str) -> "Commit":
        number, kind, progress, attempt = name.split("-")
        return cls(int(number), kind, int(progress), attempt)

    @property
    def name(self) -> str:
        return f"{self.number:010d}-{self.kind}-{self.progress}-{self.attempt}"

    def renews(self, table_name: str) -> bool:
        """Return whether this commit replaces the table's existing rows."""
        return self.kind == _REPLACE or table_name in self.kind.split(".")[1:]


class Store:
    """A transactional store for the tables under the ``root`` directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._markers = f"{self.root}/_commits"
        self._known: dict[str, Commit] = {}

    def commits(self) -> list[Commit]:
        """Return the active commits: the latest replace and all subsequent appends."""
        active_commits: list[Commit] = []
        for number in reversed(list_names(self.spark, self._markers, "[0-9]*")):
            if number not in self._known:
                (name,) = list_names(self.spark, f"{self._markers}/{number}", "[0-9]*")
                self._known[number] = Commit.parse(name)
            active_commits.append(self._known[number])
            if active_commits[-1].kind == _REPLACE:
                break
        return active_commits[::-1]

    def progress(self) -> int:
        """Return the input offset of the latest commit, from which a restarted writer resumes."""
        commits = self.commits()
        return commits[-1].progress if commits else 0

    def read(
        self, table: Table | str, commits: list[Commit] | None = None
    ) -> DataFrame:
        """Read a table's current snapshot, or only the data written by the given commits."""
        table = Table.of(table)
        commits = self.commits() if commits is None else commits
        start_index = max(
            (i for i, commit in enumerate(commits) if commit.renews(table.name)),
            default=0,
        )
        paths = [
            literal_path(self.folder(table, commit)) for commit in commits[start_index:]
        ]
        if table.schema is None:
            if not paths:
                raise FileNotFoundError(f"Nothing has been committed to {self.root}")
            return self.spark.read.parquet(*paths, mergeSchema=len(paths) > 1)
        reader = self.spark.read.schema(table.schema)
        if table.partition_column and paths:
            reader = reader.option("basePath", self.root)
        return reader.parquet(*paths).select(*table.schema.names)

    def folder(self, table: Table | str, commit: Commit | None = None) -> str:
        """Return a table's data directory for ``commit``, which defaults to the latest."""
        if commit is None and not (commit := next(reversed(self.commits()), None)):
            raise FileNotFoundError(f"Nothing has been committed to {self.root}")
        return f"{self.root}/commit={commit.name}/table={Table.of(table).name}"

    def table_names(self) -> list[str]:
        """List the tables written by the latest commit."""
        return [
            name.removeprefix("table=")
            for commit in self.commits()[-1:]
            for name in list_names(
                self.spark, f"{self.root}/commit={commit.name}", "table=*"
            )
        ]

    def unused_paths(self) -> list[str]:
        """List paths left by superseded or incomplete commits. They can be deleted between runs."""
        active_names = {
            key
            for commit in self.commits()
            for key in (commit.name, f"{commit.number:010d}")
        }
        return [
            f"{folder}/{name}"
            for folder, prefix in ((self.root, "commit="), (self._markers, ""))
            for name in list_names(self.spark, folder, f"{prefix}*")
            if name.removeprefix(prefix) not in active_names
        ]

    def append(
        self, progress: int | None = None, renewing: Sequence[str] = ()
    ) -> AbstractContextManager["Change"]:
        """Open an append transaction that commits on exit. It must write every table in the store.

        The tables named in ``renewing`` are replaced instead.
        """
        return self._change(".".join([_APPEND, *renewing]), progress)

    def replace(self, progress: int | None = None) -> AbstractContextManager["Change"]:
        """Open a transaction that, on exit, replaces all tables with the ones it wrote."""
        return self._change(_REPLACE, progress)

    def compact(self) -> None:
        """Compact the active commits into one with the same rows, to reduce file listing on read."""
        commits = self.commits()
        tables = [self.describe(name) for name in self.table_names()]
        with self.replace() as transaction:
            transaction.write_all(
                {table: self.read(table, commits) for table in tables}
            )

    def describe(self, name: str) -> Table:
        """Return the definition that a table was last written with."""
        metadata_json = read_first_bytes(
            self.spark, f"{self.folder(name)}/{_DECLARATION_FILE}", 2**31 - 1
        )
        if not metadata_json:
            return Table(name)
        schema, partition_column = json.loads(metadata_json)
        return Table(name, StructType.fromJson(schema), partition_column)

    @contextmanager
    def _change(self, kind: str, progress: int | None) -> Iterator["Change"]:
        commits = self.commits()
        last_number, last_progress = (
            (commits[-1].number, commits[-1].progress) if commits else (0, 0)
        )
        progress = last_progress if progress is None else progress
        commit = Commit(last_number + 1, kind, progress, uuid.uuid4().hex[:8])
        yield Change(self, commit)
        marker = f"{self._markers}/{commit.number:010d}"
        if self.commits() != commits or not claim_folder(
            self.spark, marker, commit.name
        ):
            raise RuntimeError(
                f"Another writer has changed {self.root}; nothing was committed"
            )
        _log.info("Committed %s to %s", commit.name, self.root)


@dataclass(frozen=True)
class Change:
    """An open transaction. Its writes are invisible to others until the ``with`` block succeeds."""

    store: Store
    commit: Commit
    _written: dict[str, Table] = field(default_factory=dict)

    def folder(self, table: Table | str) -> str:
        """Return a table's directory in this transaction, for writing non-Parquet output."""
        return self.store.folder(table, self.commit)

    def write(self, table: Table | str, df: DataFrame) -> None:
        """Write ``df`` to a table as part of this transaction."""
        table = Table.of(table)
        self._written[table.name] = (
            table if table.schema else Table(table.name, df.schema)
        )
        partition_key = table.partition_column
        writer = (
            rebalance_by(df, partition_key).write.partitionBy(partition_key)
            if partition_key
            else df.write
        )
        writer.parquet(self.folder(table), compression=self._codec())
        if partition_key:
            self._declare(table)

    def write_split(
        self, df: DataFrame, table_name: Column, tables: Sequence[Table]
    ) -> None:
        """Route each row to one of the declared ``tables`` by ``table_name``, in a single write."""
        commit_folder = self.folder(tables[0]).rpartition("/")[0]
        writer = df.withColumn("table", table_name).write
        writer.parquet(commit_folder, "append", ["table"], compression=self._codec())
        for table in tables:
            self._declare(table)

    def write_all(self, tables: Mapping[Table | str, DataFrame]) -> None:
        """Write several tables concurrently."""
        run_concurrently(
            self.store.spark, *[partial(self.write, *entry) for entry in tables.items()]
        )

    def read(self, table: Table | str) -> DataFrame:
        """Read back the rows this transaction has written to a table, for use in later steps."""
        return self.store.read(
            self._written.get(Table.of(table).name, table), [self.commit]
        )

    def _codec(self) -> str:
        # Ledger text compresses much better with Zstandard than with Spark's default, Snappy.
        return self.store.spark.conf.get(_CODEC_SETTING, "zstd")

    def _declare(self, table: Table) -> None:
        metadata_json = json.dumps(
            [table.schema.jsonValue(), table.partition_column]
        ).encode()
        create_file(
            self.store.spark, f"{self.folder(table)}/{_DECLARATION_FILE}", metadata_json
        )
