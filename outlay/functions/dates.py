"""Parse payment dates and derive calendar and fiscal periods."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    lit,
    nullif,
    regexp_extract,
    reverse,
    split,
    trunc,
    try_to_date,
    when,
    year,
)

from outlay.functions.columns import ColumnOrName, column
from outlay.functions.text import trim_text

MARCH = 3

_YEAR = r"(?!0000)[0-9]{4}"
_DATE_TEXT = rf"^(?:[0-9][0-9]?/[0-9][0-9]?/{_YEAR}|{_YEAR}-[0-9][0-9]-[0-9][0-9])\z"
_MONTH_IN_FILENAME = rf"^[^_]*_({_YEAR}-(?:0[1-9]|1[0-2]))"

# Validation regex for each datetime pattern field. Spark alone would accept "003" as a day.
_FIELD_PATTERNS = {
    **dict.fromkeys(["d", "M", "H"], "[0-9][0-9]?"),
    **dict.fromkeys(["dd", "MM", "yy", "HH", "mm", "ss"], "[0-9][0-9]"),
    "yyyy": _YEAR,
}


def parse_date(text: ColumnOrName) -> Column:
    """Parse ``d/M/yyyy`` or ``yyyy-MM-dd``, returning null for other formats or invalid dates.

    The format is validated with a regex rather than a datetime pattern, so the result depends on
    neither the session's time zone nor its parser policy.
    """
    text = trim_text(text)
    year_first = array_join(reverse(split(text, "/")), "-")
    return when(text.rlike(_DATE_TEXT), year_first.try_cast("date"))


def parse_date_as(text: ColumnOrName, pattern: str) -> Column:
    """Parse trimmed text with a Spark datetime pattern such as ``d-M-yy``; null if invalid.

    Two-digit years map to 2000-2099, and any time component is dropped.
    """

    def to_regex(token: str) -> str:
        if token.isalpha():
            return _FIELD_PATTERNS.get(token, ".+")
        return re.escape(token.strip("'"))

    tokens = (match[0] for match in re.finditer(r"'[^']*'|(.)\1*", pattern))
    text = trim_text(text)
    return when(
        text.rlike(rf"^{''.join(map(to_regex, tokens))}\z"), try_to_date(text, pattern)
    )


def month_bucket(date: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(column(date), "month")


def month_index(date: ColumnOrName) -> Column:
    """Return a sequential month index for month arithmetic and window range frames."""
    date = column(date)
    return year(date) * 12 + F.month(date)


def fiscal_year(date: ColumnOrName, last_month: int = MARCH) -> Column:
    """Return the calendar year in which the date's fiscal year ends."""
    date = column(date)
    return year(date) + (F.month(date) > last_month).cast("int")


def file_month(filename: ColumnOrName) -> Column:
    """Extract the month from a ``<publisher>_<yyyy-MM>...`` filename; null if it does not match."""
    month = nullif(regexp_extract(column(filename), _MONTH_IN_FILENAME, 1), lit(""))
    return month.cast("date")
