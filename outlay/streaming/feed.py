"""File streaming into a store with exactly-once semantics for each micro-batch."""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from outlay.session import temporary_settings
from outlay.sources.filesystem import literal_path
from outlay.sources.store import Store

# A duplicate may arrive years after the original, so no watermark can expire the state. RocksDB
# keeps state on disk instead of the heap, and changelog checkpoints scale with the batch size.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_stream_start_lock = threading.Lock()


@dataclass(frozen=True)
class Feed:
    """A streaming source directory with its batch size and trigger settings.

    Without ``interval`` the stream processes the available files and then stops, which suits a
    scheduled job. With one, such as ``"5 minutes"``, it keeps polling for new files.
    ``state_partitions`` is fixed by a stream's first run, and defaults to the shuffle partitions.
    """

    folder: str
    files_per_batch: int = 10_000
    interval: str | None = None
    state_partitions: int | None = None

    def read(
        self,
        spark: SparkSession,
        schema: StructType | str,
        source_format: str = "parquet",
    ) -> DataFrame:
        """Read the source directory as a streaming DataFrame with the given ``schema``."""
        if source_format == "parquet" and literal_path(str(self.folder)) != str(
            self.folder
        ):
            # With a glob-like path, Spark would read each file N times in a batch of N files.
            raise ValueError(
                f"A feed's path must not look like a pattern: {self.folder}"
            )
        reader = spark.readStream.format(source_format).schema(schema)
        reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.load(literal_path(str(self.folder)))

    def start(
        self,
        stream_df: DataFrame,
        store: Store,
        commit_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start streaming new and updated rows to ``commit_batch``, with the progress to record.

        On restart, Spark replays the batch that was in flight. If the store's progress shows that
        the batch was already committed, it is not applied again. The checkpoint is stored under
        the store's root so that it always stays with the data.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if store.progress() <= batch_id:
                commit_batch(batch_df, batch_id + 1)
            else:
                # A replayed batch must still be evaluated for the streaming state to advance.
                batch_df.write.format("noop").mode("append").save()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        settings = dict(STATE_SETTINGS)
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A streaming query copies the session's settings at startup.
        with _stream_start_lock, temporary_settings(stream_df.sparkSession, settings):
            return (
                stream_df.writeStream.outputMode("update")
                .foreachBatch(process_batch)
                .option("checkpointLocation", f"{store.root}/_stream")
                .trigger(**trigger)
                .start()
            )
