"""Column helpers for processing long strings and arrays in linear time."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    get,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    substr,
    transform,
    when,
)

_SUMS_PER_STEP = 256
_CHARACTERS_PER_PAGE = 1024


def text_or_empty() -> Column:
    """Return the ``text`` column, with null as an empty string and invalid UTF-8 as U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text"), lit("")).cast("binary")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(F.array(value), lambda x: body(x))[0]


def indices(stop: Column, step: int = 1) -> Column:
    """Return ``range(0, stop, step)`` as an array, which is empty unless ``stop`` is positive."""
    sequence = F.sequence(lit(0), stop - 1, lit(step))
    return when(stop > 0, sequence).otherwise(F.array().cast("array<int>"))


def running_sums(values: Column) -> Column:
    """Return the prefix sums of an integer array, starting with 0 and ending with the total.

    Appending copies the array, so sums are computed in small chunks and then concatenated.
    """

    def append_sum(acc: Column, value: Column) -> Column:
        return array_append(acc, element_at(acc, -1) + value)

    def append_chunk_sums(acc: Column, chunk: Column) -> Column:
        chunk_sums = aggregate(chunk, F.slice(acc, -1, 1), append_sum)
        return concat(acc, F.slice(chunk_sums, 2, _SUMS_PER_STEP))

    return let(
        values,
        lambda array: aggregate(
            indices(size(array), _SUMS_PER_STEP),
            F.array(lit(0)),
            lambda acc, i: append_chunk_sums(
                acc, F.slice(array, i + 1, _SUMS_PER_STEP)
            ),
        ),
    )


def group_adjacent(values: Column, key: Callable[[Column], Column]) -> Column:
    """Split an array into groups of consecutive elements with the same ``key``."""

    def split_groups(array: Column) -> Column:
        group_starts = F.filter(
            indices(size(array)),
            lambda i: (i == 0) | (key(array[i]) != key(get(array, i - 1))),
        )
        return let(
            group_starts,
            lambda starts: transform(
                starts,
                lambda start, i: F.slice(
                    array, start + 1, coalesce(get(starts, i + 1), size(array)) - start
                ),
            ),
        )

    return let(values, split_groups)


def substrings(text: Column, spans: Column) -> Column:
    """Extract a substring for each zero-based, end-exclusive ``(start, end)`` code point span.

    Seeking to an offset in UTF-8 takes a linear scan, so the text is first split into short pages.
    """

    def extract_span(pages: Column, span: Column) -> Column:
        first, last = (
            (span[key] / _CHARACTERS_PER_PAGE).cast("int") for key in ("start", "end")
        )
        page_text = array_join(F.slice(pages, first + 1, last - first + 1), "")
        offset = span["start"] % _CHARACTERS_PER_PAGE
        return substr(page_text, offset + 1, span["end"] - span["start"])

    return let(
        regexp_extract_all(text, lit(f"(?s).{{1,{_CHARACTERS_PER_PAGE}}}+"), 0),
        lambda pages: transform(spans, lambda span: extract_span(pages, span)),
    )


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` so the optimizer does not inline it into downstream filters and lambdas."""
    return explode(F.array(value))


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add or replace columns with the named fields of an expensive ``struct``, evaluated once."""
    temp_col = field_names[0]
    struct_df = df.withColumn(temp_col, prevent_inlining(struct))
    return struct_df.withColumns({name: col(temp_col)[name] for name in field_names})
