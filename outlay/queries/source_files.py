"""Pre-ingestion checks on the archived source files in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from outlay.jobs.loading import COLUMN_TYPES, load_typed
from outlay.operators import source_files
from outlay.queries.stages import create_scratch_store
from outlay.sources.archive import parse_archive
from outlay.sources.csv_files import SOURCE_HEADERS, parse_files
from outlay.sources.tables import read_table

_BYTE_VALUES_SQL = (
    "[('0x' || pair)::INT FOR pair IN regexp_extract_all(hex(file_bytes), '..')]"
)

# Defines the ``headers`` (filename, header) and ``records`` (filename, header, fields) CTEs.
CSV_RECORDS_SQL = rf"""
WITH texts AS (
    SELECT filename, array_to_string([chr(code) FOR code IN {_BYTE_VALUES_SQL}], '') AS text
    FROM ledger_files WHERE ends_with(filename, '.csv')
),
parsed AS (
    SELECT filename, [
        [
            if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*")+|[^,]*),', 1)
        ]
        FOR record IN regexp_extract_all(text, '(?:"[^"]*"|[^"\r\n])+')
    ] AS every_record
    FROM texts
),
headers AS (
    SELECT filename, [lower(trim(name)) FOR name IN every_record[1]] AS header, every_record
    FROM parsed WHERE len(every_record) > 0
),
records AS (SELECT filename, header, unnest(every_record[2:]) AS fields FROM headers)"""


def audit_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source file's size, encoding and the file it duplicates, if any."""
    return source_files.audit_source_files(read_table(spark, data_dir, "ledger_files"))


SOURCE_FILE_AUDIT_SQL = f"""
SELECT
    filename,
    octet_length(file_bytes) AS size_bytes,
    len([code FOR code IN {_BYTE_VALUES_SQL} IF code >= 128]) AS non_ascii_bytes,
    CASE
        WHEN size_bytes = 0 THEN 'empty'
        WHEN non_ascii_bytes = 0 THEN 'ascii'
        WHEN TRY(decode(file_bytes)) IS NOT NULL THEN 'utf8'
        ELSE 'latin1'
    END AS encoding,
    if(size_bytes > 0, nullif(first(filename) OVER arrivals, filename), NULL) AS copy_of
FROM ledger_files
WINDOW arrivals AS (PARTITION BY file_bytes ORDER BY received_at, filename)"""


def header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct header layouts with their missing and extra columns."""
    return source_files.header_layouts(
        parse_files(read_table(spark, data_dir, "ledger_files"))
    )


HEADER_LAYOUTS_SQL = f"""{CSV_RECORDS_SQL},
compared AS (
    SELECT array_to_string(header, '|') AS layout, count(*) AS files, min(filename) AS first_file,
        arg_min(header, filename) AS header, {list(SOURCE_HEADERS)} AS expected
    FROM headers GROUP BY layout
)
SELECT
    layout,
    files,
    first_file,
    len(header) AS n_columns,
    array_to_string(list_sort([n FOR n IN expected IF n NOT IN header]), '|') AS missing_columns,
    array_to_string(list_sort(list_distinct([n FOR n IN header IF n NOT IN expected])), '|')
        AS extra_columns
FROM compared"""


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the source rows with an inferred schema and return each column's type."""
    store = create_scratch_store(spark, "typed")
    load_typed(parse_archive(read_table(spark, data_dir, "ledger_files")), store)
    return store.read(COLUMN_TYPES)


COLUMN_TYPES_SQL = rf"""{CSV_RECORDS_SQL},
cells AS (
    SELECT unnest(header) AS column_name, trim(nullif(unnest(fields), '')) AS value
    FROM records WHERE len(fields) = len(header)
    UNION ALL
    SELECT unnest(header), NULL FROM headers
)
SELECT column_name, count(value) AS non_null,
    CASE
        WHEN non_null = 0 OR column_name = 'transaction number' THEN 'string'
        WHEN non_null = count(TRY_CAST(regexp_extract(value, '^[+-]?\d+$') AS BIGINT)) THEN 'bigint'
        WHEN bool_and(regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
            THEN 'double'
        WHEN non_null = count(try_strptime(
            regexp_extract(value, '^(\d\d?/\d\d?/\d\d\d\d|\d\d\d\d-\d\d-\d\d)$'),
            ['%d/%m/%Y', '%Y-%m-%d']
        )) THEN 'date'
        ELSE 'string'
    END AS column_type
FROM cells GROUP BY column_name"""
