"""Parse CSV files with differing headers and align them to one schema.

Spark's CSV source and ``from_csv`` apply a fixed schema by position, so a reordered header silently
puts values in the wrong columns. This module keeps records with their own file's header, in one or
more *chunks* per file: ``(filename, header: array<string>, records: array<string>)``. A single
query plan can therefore handle any number of layouts and header names without scanning them first.
"""

import codecs
import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_remove,
    array_size,
    col,
    concat,
    explode,
    explode_outer,
    from_json,
    get,
    length,
    lit,
    lower,
    ltrim,
    nullif,
    posexplode,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    struct,
    substring,
    transform,
    when,
)

from outlay.functions.columns import ColumnOrName, column
from outlay.functions.text import SPACE_SEPARATORS, trim_text
from outlay.schema import LOADED_SCHEMA, SOURCE_COLUMNS

LATIN_1 = "ISO-8859-1"

# Maps each lowercase header name to its source column.
SOURCE_HEADERS = {name.replace("_", " "): name for name in SOURCE_COLUMNS}

# Maps the Python codec name of each supported encoding to its JVM charset name.
_CHARSETS = {"iso8859-1": LATIN_1, "utf-8": "UTF-8", "ascii": "US-ASCII"}

# Spreadsheets prefix UTF-8 files with a BOM. Read as Latin-1, its three bytes are ordinary text.
_BYTE_ORDER_MARK = "\ufeff"

# A quote opens a quoted field only at the start of a field. The quantifiers are possessive, so
# matching takes linear time and constant stack space regardless of field length.
QUOTED_FIELD_PATTERN = r'(?<![^,\n])"(?:[^"]++|"")*+"'
_RECORD_PATTERN = (
    rf'\G(?:\r?\n)*+((?:[^"\r\n]++|{QUOTED_FIELD_PATTERN}|"|\r(?!\n|\z))++)'
)
_FIELD_PATTERN = rf"\G((?:{QUOTED_FIELD_PATTERN})?+[^,]*+),"


def is_csv(filename: ColumnOrName) -> Column:
    """Check for a ``.csv`` extension, since publishers also upload notes and spreadsheets."""
    return column(filename).endswith(".csv")


def decode(content: ColumnOrName, encoding: str = LATIN_1) -> Column:
    """Decode bytes to a string. ``encoding`` accepts standard aliases such as ``latin-1``."""
    charset = _CHARSETS.get(codecs.lookup(encoding).name)
    if charset is None:
        raise ValueError(
            f"Unsupported encoding {encoding!r}; use one of {list(_CHARSETS)}"
        )
    return F.decode(column(content), charset)


def parse_header(text: ColumnOrName) -> Column:
    """Return the trimmed, lowercase names in the first record, or null if there is no record."""
    first_record = nullif(
        regexp_extract(column(text), "^" + _RECORD_PATTERN, 1), lit("")
    )
    names = _split_fields(ltrim(first_record, lit(_BYTE_ORDER_MARK)))
    return transform(names, lambda name: lower(trim_text(_unquote(name))))


def split_records(text: ColumnOrName, has_header: Column) -> Column:
    """Split CSV text into unparsed data records, skipping empty lines."""
    records = regexp_extract_all(column(text), lit(_RECORD_PATTERN), 1)
    return F.filter(records, lambda _, index: (index > 0) | ~has_header)


def parse_files(files_df: DataFrame, encoding: str = LATIN_1) -> DataFrame:
    """Parse each ``.csv`` file in a ``(filename, file_bytes)`` DataFrame into one chunk."""
    return (
        files_df.filter(is_csv("filename"))
        .select("filename", decode("file_bytes", encoding).alias("text"))
        .select(
            "filename",
            parse_header("text").alias("header"),
            split_records("text", has_header=lit(True)).alias("records"),
        )
    )


def tag_records(
    chunks_df: DataFrame, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Return all records with the columns of :func:`to_raw_lines` and :func:`malformed_records`.

    ``is_sound`` flags well-formed records and determines which set of columns is populated.
    """
    header_aliases = {name: [header] for header, name in SOURCE_HEADERS.items()}
    for header, name in (column_mapping or {}).items():
        if name not in header_aliases:
            raise ValueError(
                f"{name!r} is no source column; use one of {', '.join(header_aliases)}"
            )
        header_aliases[name].append(header.strip(SPACE_SEPARATORS).lower())

    def to_named_value(place: Column) -> Column:
        return struct(
            col("header")[place].alias("name"), _value_at(place).alias("value")
        )

    all_indexes = transform("header", lambda _, place: place)
    indexed_df = _with_column_indexes(chunks_df, list(header_aliases.values()))
    records_df = _explode_records(
        indexed_df.withColumn("others", array_except(all_indexes, "places"))
    )
    is_valid = col("is_sound")
    unmapped_columns = transform("others", to_named_value)
    values = {
        name: _value_at(col("places")[i]) for i, name in enumerate(header_aliases)
    }
    return records_df.select(
        "filename",
        "is_sound",
        *[when(is_valid, value).alias(name) for name, value in values.items()],
        when(is_valid & (size("others") > 0), unmapped_columns).alias("other_columns"),
        when(~is_valid, col("header")).alias("header"),
        when(~is_valid, transform("fields", _unquote)).alias("fields"),
    )


def to_raw_lines(
    chunks_df: DataFrame, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Build the raw ledger: ``filename``, the source columns, and the rest in ``other_columns``.

    Values are unchanged, except that empty fields and columns missing from the file become null.
    ``column_mapping`` maps alternative headers to source columns, as in ``{"Net Value": "amount"}``.
    An alternative is used only when the standard header is missing.
    """
    return (
        tag_records(chunks_df, column_mapping)
        .filter("is_sound")
        .select(*LOADED_SCHEMA.names)
    )


def malformed_records(chunks_df: DataFrame) -> DataFrame:
    """Return records that cannot be aligned because their field count differs from the header's."""
    return (
        tag_records(chunks_df)
        .filter("NOT is_sound")
        .select("filename", "header", "fields")
    )


def align_columns(
    chunks_df: DataFrame, headers: Sequence[str], strict: bool = False
) -> DataFrame:
    """Return one row per well-formed record: ``filename``, then a column for each of ``headers``.

    With ``strict``, a malformed record fails the job.
    """
    is_valid = col("is_sound")
    if strict:
        error = raise_error(concat(lit("Malformed record: "), "records"))
        is_valid = when(~is_valid, error).otherwise(is_valid)
    records_df = _explode_records(
        _with_column_indexes(chunks_df, [[header] for header in headers])
    ).filter(is_valid)
    value_exprs = [f"values[{i}]" for i in range(len(headers))]
    return (
        records_df.withColumn("values", transform("places", _value_at))
        .selectExpr("filename", *value_exprs)
        .toDF("filename", *headers)
    )


def unpivot_fields(chunks_df: DataFrame) -> DataFrame:
    """Unpivot well-formed records into one ``(column_name, value)`` row per field.

    Header names from files with no well-formed records are also included, with null values.
    """
    fields_df = _explode_records(chunks_df).select(
        "*", posexplode("header").alias("place", "column_name")
    )
    value = when(col("is_sound"), _value_at(col("place")))
    return fields_df.select("column_name", value.alias("value"))


def _with_column_indexes(
    chunks_df: DataFrame, header_aliases: Sequence[Sequence[str]]
) -> DataFrame:
    """Add ``places``: for each list of aliases, the header index of the first one that matches."""

    def find_column_index(aliases: Column) -> Column:
        indexes = transform(
            aliases, lambda name: array_position("header", name).cast("int") - 1
        )
        return get(array_remove(indexes, -1), 0)

    aliases_col = from_json(lit(json.dumps(header_aliases)), "array<array<string>>")
    return chunks_df.withColumn("places", transform(aliases_col, find_column_index))


def _explode_records(chunks_df: DataFrame) -> DataFrame:
    """Explode chunks to one row per record. An empty chunk yields a row with null ``is_sound``."""
    return (
        chunks_df.withColumn("records", explode_outer("records"))
        .withColumn("fields", explode(array(_split_fields(col("records")))))
        .withColumn("is_sound", array_size("fields") == array_size("header"))
    )


def _split_fields(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1)


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(field)


def _value_at(place: Column) -> Column:
    field = get("fields", place)
    return when(~field.isin("", '""'), _unquote(field))
