"""Trim and normalize ledger text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    length,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    trim,
    upper,
    when,
)

from outlay.functions.columns import ColumnOrName, column
from outlay.schema import UNKNOWN_SUPPLIER_TYPE

# Unicode space separators (category Zs), which exclude tabs and line breaks.
SPACE_SEPARATORS = (
    "\u0020\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"
)


def trim_text(text: ColumnOrName) -> Column:
    """Strip leading and trailing space separators, including the Latin-1 no-break space."""
    text = column(text)
    # Trimming by a character set is several times slower, and ASCII text does not need it.
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, trim(text)).otherwise(btrim(text, lit(SPACE_SEPARATORS)))


def normalize_name(name: ColumnOrName) -> Column:
    """Trim and uppercase a name. Sharp s maps to capital sharp s to avoid collisions with SS."""
    return upper(replace(trim_text(name), lit("ß"), lit("ẞ")))


def blank_to_null(text: ColumnOrName) -> Column:
    """Return the trimmed text, or null if it is blank."""
    return nullif(trim_text(text), lit(""))


def default_blank(text: ColumnOrName, default: str = UNKNOWN_SUPPLIER_TYPE) -> Column:
    """Trim text and fill nulls and blanks with ``default`` so missing values show in reports."""
    return coalesce(blank_to_null(text), lit(default))


def has_text(text: ColumnOrName) -> Column:
    """Return whether the text is non-null and non-empty. The result is never null."""
    text = column(text)
    return text.isNotNull() & (text != "")


def name_stem(normalized_name: ColumnOrName) -> Column:
    """Strip non-alphanumerics from a normalized name and shorten a trailing LIMITED to LTD."""
    alphanumeric = regexp_replace(column(normalized_name), r"[^\p{L}0-9]+", "")
    return regexp_replace(alphanumeric, r"LIMITED\z", "LTD")
