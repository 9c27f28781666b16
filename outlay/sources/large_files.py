"""Parallel parsing of a single CSV file whose quoted fields may contain line breaks.

A file is split into chunks of whole lines (``runs``). A chunk starts either at a record boundary or
inside a quoted field, and its task cannot tell which. Each task therefore computes the final quote
state for both cases, and the actual state is propagated from the start of the file. If a chunk
starts inside a field, the remainder of that record moves to the chunk where the record began.

Every aligned chunk thus starts at a record boundary, so results do not depend on the split points.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    desc,
    last,
    left,
    length,
    lit,
    min_by,
    nullifzero,
    regexp_extract,
    sort_array,
    struct,
    substr,
    when,
)

from outlay.plans.checkpoints import materialize_as_table
from outlay.plans.joins import lookup
from outlay.sources.csv_files import QUOTED_FIELD_PATTERN, parse_header, split_records

# Maximum bytes parsed per task, unless a single record is longer. Does not affect results.
CHUNK_BYTES = 8 * 1024 * 1024

_QUOTE_PATTERN = rf'{QUOTED_FIELD_PATTERN}|(?<=[^,\n])"'
_BALANCED_QUOTES_PATTERN = rf'^(?:[^"]++|{_QUOTE_PATTERN})*+\z'
_FIRST_RECORD_PATTERN = rf'^(?:[^"\n]++|{_QUOTE_PATTERN})*+\n'


def parse_runs(runs: DataFrame, skipped_start: Column | None = None) -> DataFrame:
    """Parse file chunks given as ``(filename, run, text)``, where ``run`` sorts in file order.

    If the reader strips a known file prefix, pass it as ``skipped_start`` and include the columns
    ``run_bytes`` and ``size_bytes``. It is restored where the chunks total less than the file size.
    """
    runs = materialize_as_table(_with_quote_states(runs))
    if skipped_start is not None:
        runs = _restore_file_prefixes(runs, skipped_start)
    aligned_chunks = _align_to_record_boundaries(runs)
    headers = (
        aligned_chunks.select("filename", "run", parse_header("text").alias("header"))
        .filter("header IS NOT NULL")
        .groupBy("filename")
        .agg(F.min("run").alias("header_run"), min_by("header", "run").alias("header"))
    )
    records = split_records("text", has_header=col("run") == col("header_run")).alias(
        "records"
    )
    return lookup(aligned_chunks, headers, ["filename"]).select(
        "filename", "header", records
    )


def _restore_file_prefixes(runs: DataFrame, prefix: Column) -> DataFrame:
    """Prepend ``prefix`` to the first chunk of each file that is larger than its chunks combined."""
    missing_bytes = (F.max("size_bytes") - F.sum("run_bytes")).alias("missing")
    stripped_files = (
        runs.groupBy("filename")
        .agg(F.min("run").alias("run"), missing_bytes)
        .filter("missing > 0")
    )
    if stripped_files.isEmpty():
        return runs
    first_chunks, other_chunks = (
        lookup(runs, stripped_files, ["filename", "run"], how)
        for how in ("semi", "anti")
    )
    return other_chunks.unionByName(
        _with_quote_states(first_chunks.withColumn("text", concat(prefix, "text")))
    )


def _with_quote_states(runs: DataFrame) -> DataFrame:
    """Add quote-state columns for both cases: the chunk starts outside or inside a quoted field."""
    quote_prefixed = concat(lit('"'), "text")
    remainder_length = (
        nullifzero(length(regexp_extract(quote_prefixed, _FIRST_RECORD_PATTERN, 0))) - 1
    )
    return runs.withColumns(
        {
            "opens": ~col("text").rlike(_BALANCED_QUOTES_PATTERN),
            "stays_open": ~quote_prefixed.rlike(_BALANCED_QUOTES_PATTERN),
            "closes_field": quote_prefixed.rlike("^" + QUOTED_FIELD_PATTERN),
            "rest_of_record": remainder_length,
        }
    )


def _align_to_record_boundaries(runs: DataFrame) -> DataFrame:
    """Return ``(filename, run, text)``, where each text contains only complete records."""
    runs = lookup(runs, _find_continuation_chunks(runs), ["filename", "run"])
    is_continuation = col("opened_in").isNotNull()
    fragment_length = when(
        is_continuation, coalesce("rest_of_record", length("text"))
    ).otherwise(0)
    fragment = struct("run", left("text", fragment_length).alias("text"))
    sorted_fragments = sort_array(collect_list(fragment))
    record_suffixes = (
        runs.filter(is_continuation)
        .groupBy("filename", "opened_in")
        .agg(array_join(sorted_fragments["text"], "").alias("ending"))
        .withColumnRenamed("opened_in", "run")
    )
    text = concat_ws("", substr("text", fragment_length + 1), "ending")
    return lookup(runs, record_suffixes, ["filename", "run"]).select(
        "filename", "run", text.alias("text")
    )


def _find_continuation_chunks(runs: DataFrame) -> DataFrame:
    """Return ``(filename, run, opened_in)`` for the chunks that start inside a quoted field."""
    file_window = Window.partitionBy("filename").orderBy("run")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    reverse_window = Window.partitionBy("filename").orderBy(desc("run"))
    opens = col("opens")
    stays_open = col("stays_open")
    flipped = col("flipped")
    # A chunk preserves, flips or sets the quote state. Only the last set and later flips matter.
    last_set_state = last(when(opens == stays_open, opens != flipped), True).over(
        preceding_window
    )
    # A quote that is never closed is literal text, so the chunks after it start outside quotes.
    starts_in_quotes = (last_set_state.eqNullSafe(True) != flipped) & F.max(
        "closes_field"
    ).over(reverse_window)
    has_record_boundary = ~col("inside") | col("rest_of_record").isNotNull()
    return (
        runs.withColumn(
            "flipped", count_if(opens & ~stays_open).over(preceding_window) % 2 == 1
        )
        .withColumn("inside", starts_in_quotes)
        .withColumn(
            "opened_in",
            last(when(has_record_boundary, col("run")), True).over(preceding_window),
        )
        .filter("inside")
        .select("filename", "run", "opened_in")
    )
