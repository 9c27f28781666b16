"""File-level streaming jobs: CSV ingestion from a drop folder, and processing of reissue notices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from outlay.jobs.loading import RAW, write_raw
from outlay.jobs.reissues import VersionedLedger
from outlay.operators.source_files import file_quality
from outlay.schema import DELIVERY_SCHEMA
from outlay.session import few_listing_tasks, open_stream_with_current_settings
from outlay.sources.csv_files import LATIN_1
from outlay.sources.drop_folder import DropFolder, source_filename
from outlay.sources.hidden_files import HIDDEN_PREFIXES, create_filename_df
from outlay.sources.store import Store, Table
from outlay.streaming.feed import Feed

FILE_QUALITY = Table(
    "file_quality",
    StructType()
    .add("filename", "string")
    .add("rows", "long")
    .add("bad_rows", "long")
    .add("earliest", "date")
    .add("latest", "date")
    .add("spend", "double"),
)

# Tracks ingested hidden files, which the stream's own file source log does not record.
_HIDDEN_FILES = Table("hidden_files", StructType().add("filename", "string"))

# The fixed schema of Spark's binary file source.
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def start_file_ingest(
    feed: Feed, store: Store, encoding: str = LATIN_1
) -> StreamingQuery:
    """Append each new ``.csv`` file to the raw table and record its data quality metrics.

    The stream carries only filenames, at most ``feed.files_per_batch`` per batch. The batch loader
    reads just those files, so it handles new layouts and splits large files here too.

    Spark's file source ignores names that start with ``_`` or ``.``. A rate source therefore adds
    one null row per trigger, which prompts a separate scan for these hidden files.
    """
    spark = store.spark
    with few_listing_tasks(spark):
        filename_stream = open_stream_with_current_settings(
            spark,
            lambda session: feed.read(session, _FILE_SCHEMA, "binaryFile").select(
                source_filename()
            ),
        )
    rate_reader = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1)
    heartbeat_stream = (
        rate_reader.option("numPartitions", 1).load().select(lit(None).cast("string"))
    )

    def commit_batch(batch_df: DataFrame, progress: int) -> None:
        folder = DropFolder(spark, feed.folder, encoding)
        batch_filenames = [name for (name,) in batch_df.distinct().collect()]
        hidden_files = (
            _filter_unprocessed_files(folder.hidden_names, store)
            if None in batch_filenames
            else []
        )
        visible_files = [
            name
            for name in batch_filenames
            if name and not name.startswith(HIDDEN_PREFIXES)
        ]
        if visible_files or hidden_files:
            with store.append(progress) as transaction:
                write_raw(
                    transaction, folder.only(visible_files + hidden_files).parse()
                )
                quality_df = file_quality(transaction.read(RAW))
                transaction.write_all(
                    {
                        FILE_QUALITY: quality_df,
                        _HIDDEN_FILES: create_filename_df(spark, hidden_files),
                    }
                )

    return feed.start(filename_stream.union(heartbeat_stream), store, commit_batch)


def _filter_unprocessed_files(hidden_names: list[str], store: Store) -> list[str]:
    if not hidden_names:
        return []
    unprocessed_df = create_filename_df(store.spark, hidden_names).join(
        store.read(_HIDDEN_FILES), "filename", "anti"
    )
    return [name for (name,) in unprocessed_df.collect()]


def start_reissues(
    feed: Feed, delivery_lines_path: str, ledger: VersionedLedger
) -> StreamingQuery:
    """Apply delivery notices to ``ledger`` as they arrive. Superseded notices have no effect.

    A delivery's lines must be in the Parquet table at ``delivery_lines_path`` before its notice
    arrives, because a delivery without lines withdraws its file.
    """
    spark = ledger.store.spark

    def commit_batch(notices: DataFrame, progress: int) -> None:
        ledger.apply(notices, spark.read.parquet(delivery_lines_path), progress)

    return feed.start(feed.read(spark, DELIVERY_SCHEMA), ledger.store, commit_batch)
