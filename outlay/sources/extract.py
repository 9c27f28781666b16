"""Read and write the clean ledger as a date-ordered UTF-8 CSV extract for BI tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    from_json,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StringType

from outlay.plans.checkpoints import new_scratch_path
from outlay.plans.partitions import get_shuffle_partitions
from outlay.schema import CLEAN_COLUMNS, CLEAN_SCHEMA
from outlay.sources.csv_files import align_columns
from outlay.sources.drop_folder import DropFolder
from outlay.sources.filesystem import (
    concatenate_files,
    file_size,
    list_names,
    literal_path,
    read_first_bytes,
)
from outlay.sources.large_files import CHUNK_BYTES

_HEADER = f"{','.join(CLEAN_COLUMNS)}\n".encode()

# Spark numbers part files with five digits; with more files, name order would not be date order.
_MAX_PARTS = 100_000

_TEXT_COLUMNS = [field.name for field in CLEAN_SCHEMA if field.dataType == StringType()]

# Standard CSV. By default Spark would trim values and escape quotes with a backslash.
_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_extract(clean: DataFrame, folder: str, header: bool = True) -> int:
    """Write ``clean`` to a new folder and return the record count read back from it.

    With the part files in name order, records are sorted by payment date, nulls last.
    """
    spark = clean.sparkSession
    # The hash acts as a salt, spreading the rows of a skewed date across several files.
    range_keys = [asc_nulls_last("payment_date"), xxhash64("amount", "texts")]
    num_partitions_arg = (
        [_MAX_PARTS] if get_shuffle_partitions(spark) > _MAX_PARTS else []
    )
    partitioned_df = _pack_text_columns(clean).repartitionByRange(
        *num_partitions_arg, *range_keys
    )
    writer = _unpack_text_columns(
        partitioned_df.sortWithinPartitions(range_keys[0])
    ).write
    writer.options(**_CSV_OPTIONS, header=header, maxRecordsPerFile=0).csv(folder)
    return read_extract(spark, folder, header).count()


def write_extract_file(clean: DataFrame, path: str) -> int:
    """Write ``clean`` as a single file of any size at exactly ``path``; return its record count.

    Executors sort and format the part files, which are then concatenated byte for byte. An existing
    extract at ``path`` is replaced atomically. Any other file there raises ``FileExistsError``.
    """
    spark = clean.sparkSession
    require_replaceable(spark, path)
    staging_dir = new_scratch_path(spark, "extract-parts")
    record_count = write_extract(clean, staging_dir, header=False)
    part_paths = [
        f"{staging_dir}/{name}" for name in list_names(spark, staging_dir, "part-*")
    ]
    concatenate_files(spark, _HEADER, part_paths, path)
    return record_count


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``OSError`` unless ``path`` is missing, an empty file or an existing extract."""
    if read_first_bytes(spark, path, len(_HEADER)) not in (b"", _HEADER):
        raise FileExistsError(f"{path} is not an extract, so it is not replaced")


def read_extract(
    spark: SparkSession, path: str, header: bool = True, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read an extract with the clean schema.

    CSV cannot distinguish empty strings from nulls, so both are read as null.

    Spark's CSV reader cannot split files in multiline mode. A single-file extract larger than
    ``piece_bytes`` is therefore split across tasks like a large source file, and its row order is
    not preserved.
    """
    if header and file_size(spark, path) > piece_bytes:
        folder, separator, filename = path.rpartition("/")
        source = DropFolder(
            spark, folder if separator else ".", "UTF-8", piece_bytes
        ).only([filename])
        typed_columns = [col(field.name).cast(field.dataType) for field in CLEAN_SCHEMA]
        return align_columns(source.parse_large(), CLEAN_COLUMNS, strict=True).select(
            *typed_columns
        )
    reader = spark.read.schema(CLEAN_SCHEMA).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(literal_path(path), header=header)


def _pack_text_columns(clean: DataFrame) -> DataFrame:
    """Pack the string columns into one JSON column, ``texts``, to reduce shuffle and sort size."""
    texts_json = to_json(array(*[col(name).cast("string") for name in _TEXT_COLUMNS]))
    return clean.select(*CLEAN_COLUMNS, texts_json.alias("texts")).drop(*_TEXT_COLUMNS)


def _unpack_text_columns(packed_df: DataFrame) -> DataFrame:
    texts_array = from_json("texts", "array<string>", {"mode": "FAILFAST"})
    columns = {name: col("texts")[i] for i, name in enumerate(_TEXT_COLUMNS)}
    return (
        packed_df.withColumn("texts", texts_array)
        .withColumns(columns)
        .select(*CLEAN_COLUMNS)
    )
