"""Helpers for referencing columns whose names come from file headers."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def column(name: ColumnOrName) -> Column:
    """Return the column named exactly ``name``, even if it contains dots, spaces or backticks."""
    if isinstance(name, Column):
        return name
    return col("`" + name.replace("`", "``") + "`")
