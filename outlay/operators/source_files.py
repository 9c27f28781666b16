"""Source file checks: size, encoding, duplicate content, header layout and data quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    concat_ws,
    count,
    count_distinct,
    is_valid_utf8,
    length,
    lit,
    min_by,
    nullif,
    octet_length,
    sha2,
    sort_array,
    struct,
    when,
)

from outlay.functions.money import to_pounds
from outlay.operators.cleaning import with_parsed_values
from outlay.plans.checkpoints import materialize
from outlay.plans.joins import join_on
from outlay.sources.csv_files import LATIN_1, SOURCE_HEADERS, decode


def audit_source_files(files: DataFrame) -> DataFrame:
    """Report size, encoding and duplicates for ``(filename, received_at, file_bytes)`` rows.

    A ``utf8`` file would be garbled if loaded as Latin-1. ``copy_of`` names the earliest received
    file with identical content. Each file is read once, and only its SHA-256 digest is shuffled.
    """
    size = length("file_bytes").cast("long")
    # After Latin-1 decoding, each byte >= 128 takes two bytes in UTF-8 and all others take one.
    non_ascii_bytes = octet_length(decode("file_bytes", LATIN_1)) - size
    file_stats = materialize(
        files.select(
            "filename",
            "received_at",
            size.alias("size_bytes"),
            non_ascii_bytes.alias("non_ascii_bytes"),
            is_valid_utf8(col("file_bytes").cast("string")).alias("valid_utf8"),
            sha2("file_bytes", 256).alias("digest"),
        )
    )
    originals = (
        file_stats.filter("size_bytes > 0")
        .groupBy("digest")
        .agg(F.min(struct("received_at", "filename"))["filename"].alias("original"))
    )
    encoding = (
        when(col("size_bytes") == 0, "empty")
        .when(col("non_ascii_bytes") == 0, "ascii")
        .when(col("valid_utf8"), "utf8")
        .otherwise("latin1")
    )
    return join_on(file_stats, originals, ["digest"], "left").select(
        "filename",
        "size_bytes",
        "non_ascii_bytes",
        encoding.alias("encoding"),
        nullif("original", "filename").alias("copy_of"),
    )


def header_layouts(parsed_chunks: DataFrame) -> DataFrame:
    """List each distinct header layout in the parsed files, with its missing and extra columns.

    If a ``|`` in a column name makes two layouts collide, the first file's header is used.
    """
    expected = lit(list(SOURCE_HEADERS))
    missing = array_except(expected, "header")
    extra = array_except("header", expected)
    return (
        parsed_chunks.filter("header IS NOT NULL")
        .groupBy(array_join("header", "|").alias("layout"))
        .agg(
            count_distinct("filename").alias("files"),
            F.min("filename").alias("first_file"),
            min_by("header", "filename").alias("header"),
        )
        .select(
            "layout",
            "files",
            "first_file",
            F.size("header").cast("long").alias("n_columns"),
            concat_ws("|", sort_array(missing)).alias("missing_columns"),
            concat_ws("|", sort_array(extra)).alias("extra_columns"),
        )
    )


def file_quality(raw: DataFrame) -> DataFrame:
    """Return each file's total and invalid row counts, and its valid rows' date range and spend."""
    is_valid = col("reason").isNull()
    date = when(is_valid, col("read_date"))
    amount = when(is_valid, col("read_amount"))
    return (
        with_parsed_values(raw)
        .groupBy("filename")
        .agg(
            count("*").alias("rows"),
            count("reason").alias("bad_rows"),
            F.min(date).alias("earliest"),
            F.max(date).alias("latest"),
            to_pounds(F.sum(amount)).alias("spend"),
        )
    )
