"""Load a drop folder into the raw table, either in full or in incremental batches."""

from collections.abc import Mapping
from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import ArrayType, StringType, StructType

from outlay.operators.column_types import apply_column_types, infer_cell_types
from outlay.plans.checkpoints import materialize
from outlay.plans.ranking import with_global_row_number
from outlay.schema import LOADED_SCHEMA
from outlay.sources.csv_files import align_columns, unpivot_fields, is_csv, tag_records
from outlay.sources.drop_folder import DropFolder
from outlay.sources.store import Change, Store, Table

RAW = Table("raw", LOADED_SCHEMA)
MALFORMED = Table(
    "malformed_records",
    StructType()
    .add("filename", "string")
    .add("header", ArrayType(StringType()))
    .add("fields", ArrayType(StringType())),
)
COLUMN_TYPES = "column_types"
TYPED = "typed"
LOADED_FILES = Table(
    "loaded_files",
    StructType()
    .add("filename", "string")
    .add("size_bytes", "long")
    .add("loaded_rows", "long")
    .add("malformed_records", "long"),
)


def load_folder(folder: DropFolder, store: Store) -> None:
    """Overwrite the raw table with all ``.csv`` files and record them in the load manifest."""
    with store.replace() as change:
        _load_and_record(change, _list_csv_files(folder), folder.parse())


def load_new_files(
    folder: DropFolder,
    store: Store,
    files_per_batch: int = 10_000,
    max_batches: int | None = None,
) -> int:
    """Append the ``.csv`` files not yet in the load manifest and return the number loaded.

    Each batch's rows and manifest entries are committed atomically. If the job is interrupted, a
    file is either loaded and recorded or neither, so the next run resumes with the remaining files.
    """
    manifest = store.read(LOADED_FILES)
    new_files = _list_csv_files(folder).join(manifest, "filename", "left_anti")
    # Number the files up front so each filename is collected only once. A sort and limit would
    # make every task send its own top N filenames again for each batch.
    pending = materialize(
        with_global_row_number(new_files.hint("rebalance"), [col("filename")])
    )
    loaded_count = 0
    for _ in islice(count(), max_batches):
        in_batch = col("position").between(
            loaded_count + 1, loaded_count + files_per_batch
        )
        batch = pending.filter(in_batch).drop("position")
        filenames = [row.filename for row in batch.collect()]
        if not filenames:
            break
        with store.append() as change:
            _load_and_record(change, batch, folder.only(filenames).parse())
        loaded_count += len(filenames)
    return loaded_count


def write_raw(
    change: Change,
    parsed_chunks: DataFrame,
    column_names: Mapping[str, str] | None = None,
) -> None:
    """Write raw rows with all columns and malformed records to separate tables in one pass."""
    records = tag_records(parsed_chunks, column_names).filter("is_sound IS NOT NULL")
    table_name = when(col("is_sound"), RAW.name).otherwise(MALFORMED.name)
    change.write_split(records, table_name, [RAW, MALFORMED])


def load_typed(parsed_chunks: DataFrame, store: Store) -> None:
    """Write parsed files using their header names, inferring each column's type from all values.

    A header with no values in any file is listed in ``COLUMN_TYPES`` but omitted from ``TYPED``.
    """
    with store.replace() as change:
        # The loader's filename column takes precedence over a source header with the same name.
        values = unpivot_fields(parsed_chunks).filter("column_name != 'filename'")
        change.write(COLUMN_TYPES, infer_cell_types(values))
        types = change.read(COLUMN_TYPES).filter("non_null > 0")
        names = sorted(row.column_name for row in types.collect())
        change.write(
            TYPED, apply_column_types(align_columns(parsed_chunks, names), types)
        )


def _list_csv_files(folder: DropFolder) -> DataFrame:
    return folder.listing().filter(is_csv("filename"))


def _load_and_record(
    change: Change, files: DataFrame, parsed_chunks: DataFrame
) -> None:
    write_raw(change, parsed_chunks)
    for table, count_column in ((RAW, "loaded_rows"), (MALFORMED, "malformed_records")):
        row_counts = (
            change.read(table).groupBy("filename").agg(F.count("*").alias(count_column))
        )
        files = files.join(row_counts, "filename", "left")
    change.write(LOADED_FILES, files.fillna(0))
