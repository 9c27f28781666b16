"""Write the data profile of a raw ledger, and a copy of the table without its sparse columns."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from outlay.operators.profiling import (
    drop_sparse_columns,
    profile_reports,
    profile_summary,
    sparse_column_decisions,
)
from outlay.sources.store import Change, Store

PROFILE_SUMMARY = "profile_summary"
COLUMN_DECISIONS = "column_decisions"
NARROWED = "narrowed"


def publish_profile(raw: DataFrame, store: Store) -> None:
    """Overwrite the stored profile: a one-row summary and the underlying detailed reports."""
    with store.replace() as change:
        write_profile(change, raw)


def write_profile(change: Change, raw: DataFrame) -> None:
    """Write the detailed reports, and then their summary."""
    reports = profile_reports(raw)
    change.write_all(reports)
    change.write(
        PROFILE_SUMMARY, profile_summary({name: change.read(name) for name in reports})
    )


def narrow_table(
    df: DataFrame,
    store: Store,
    threshold: float = 0.85,
    keep_columns: Collection[str] = (),
) -> None:
    """Write all rows with sparse columns dropped, plus the keep/drop decision for each column."""
    with store.replace() as change:
        change.write(
            COLUMN_DECISIONS, sparse_column_decisions(df, threshold, keep_columns)
        )
        change.write(NARROWED, drop_sparse_columns(df, change.read(COLUMN_DECISIONS)))
