"""Read hidden files (names starting with ``_`` or ``.``), which Spark's file sources skip."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from outlay.sources.filesystem import folder_uri

HIDDEN_PREFIXES = ("_", ".")
HIDDEN_CSV_FILES = "[_.]*.csv"


def create_filename_df(spark: SparkSession, filenames: Sequence[str]) -> DataFrame:
    """Create a DataFrame with a single ``filename`` column from ``filenames``."""
    return spark.createDataFrame(
        pa.table({"filename": pa.array(filenames, pa.string())})
    )


def read_hidden_files(
    spark: SparkSession, folder: str, filenames: Sequence[str], block_bytes: int | None
) -> DataFrame:
    """Read hidden files on the executors with Arrow.

    Return ``(filename, size_bytes, received_at, run, file_bytes)`` rows. Each file is split at line
    boundaries into blocks of about ``block_bytes``, indexed by ``run``. Pass None to read whole
    files, or 0 to read only metadata. Every file yields at least block 0.
    """
    uri = folder_uri(spark, folder).replace("s3a://", "s3://")

    # Nested and self-contained, so that executors do not need this package installed.
    def read_partition(batches):
        import io
        import itertools

        import pyarrow.fs

        file_system, root = pyarrow.fs.FileSystem.from_uri(uri)
        for name in (
            name for batch in batches for name in batch["filename"].to_pylist()
        ):
            file_info = file_system.get_file_info(f"{root}/{name}")
            metadata = {
                "filename": [name],
                "size_bytes": [file_info.size],
                "received_at": [file_info.mtime],
            }
            with io.BufferedReader(file_system.open_input_file(file_info.path)) as file:
                for block_index in itertools.count():
                    content = (
                        file.read(block_bytes) + file.readline()
                        if block_bytes != 0
                        else b""
                    )
                    yield pyarrow.record_batch(
                        metadata | {"run": [block_index], "file_bytes": [content]}
                    )
                    if not content or not file.peek(1):
                        break

    schema = "filename string, size_bytes long, received_at timestamp, run long, file_bytes binary"
    num_partitions = min(len(filenames), spark.sparkContext.defaultParallelism)
    return (
        create_filename_df(spark, filenames)
        .repartition(num_partitions)
        .mapInArrow(read_partition, schema)
    )
