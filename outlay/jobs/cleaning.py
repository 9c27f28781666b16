"""Build the clean ledger in lenient or strict mode, and merge late-arriving rows into it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit

from outlay.jobs.loading import RAW
from outlay.operators.cleaning import (
    LINE_KEY_COLUMNS,
    ReadingRules,
    clean_lines,
    deduplicate,
    file_verdicts,
    select_valid_lines,
    standardize,
    select_invalid_lines,
    find_invalid_lines,
    with_parsed_values,
)
from outlay.operators.reconciliation import control_totals
from outlay.plans.checkpoints import materialize
from outlay.plans.joins import join_on, lookup
from outlay.plans.sieve import Sieve
from outlay.plans.totals import union_by_name
from outlay.schema import CLEAN_SCHEMA
from outlay.sources.store import Store, Table

CLEAN = Table("clean", CLEAN_SCHEMA, partition_column="payment_month")
QUARANTINE = "quarantine"
CONTROL_TOTALS = "control_totals"
PUBLISHED = "published"
FILE_VERDICTS = "file_verdicts"

_MAX_REJECTIONS_SHOWN = 5


class RefusedFiles(ValueError):
    """Raised when strict cleaning finds files with an unparseable date or amount."""


def build_clean_ledger(raw: DataFrame, store: Store, progress: int = 0) -> None:
    """Overwrite the clean and quarantine tables, and compute control totals for the clean table."""
    with store.replace(progress) as change:
        change.write_all(
            {CLEAN: clean_lines(raw, sift=True), QUARANTINE: find_invalid_lines(raw)}
        )
        change.write(CONTROL_TOTALS, control_totals(change.read(CLEAN)))


def merge_lines(raw: DataFrame, store: Store, progress: int | None = None) -> None:
    """Run an insert-only merge of ``raw`` into the clean ledger.

    Only the affected month partitions are read, and only candidate matches are compared in full.
    Merging the same rows again adds nothing to the clean or quarantine tables. Each merge
    appends one row of control totals for the rows it inserted.
    """
    new_lines = find_new_lines(materialize(clean_lines(raw)), store)
    with store.append(progress) as change:
        change.write_all(
            {CLEAN: new_lines, QUARANTINE: find_new_invalid_lines(raw, store)}
        )
        change.write(CONTROL_TOTALS, control_totals(change.read(CLEAN)))


def replay_quarantine(store: Store, rules: ReadingRules) -> DataFrame:
    """Reprocess quarantined rows with relaxed parsing ``rules`` and merge those that now parse.

    A single commit appends the deduplicated recovered rows and overwrites the quarantine with the
    rows that are still invalid. Returns every reprocessed row with its ``outcome``: ``held``,
    ``recovered``, or ``known`` if it was already in the ledger.
    """
    parsed = with_parsed_values(store.read(QUARANTINE).drop("reason"), rules)
    raw_columns = {"raw_date": col("date_of_payment"), "raw_amount": col("amount")}
    replayed = parsed.withColumns(raw_columns)
    valid = materialize(select_valid_lines(replayed, "filename", *raw_columns))
    with store.append(renewing=[QUARANTINE]) as change:
        recovered = find_new_lines(deduplicate(valid), store)
        change.write_all({CLEAN: recovered, QUARANTINE: select_invalid_lines(parsed)})
        change.write(CONTROL_TOTALS, control_totals(change.read(CLEAN)))

    inserted = change.read(CLEAN).select(
        *LINE_KEY_COLUMNS, lit("recovered").alias("outcome")
    )
    merged = join_on(valid, inserted, LINE_KEY_COLUMNS, "left").fillna(
        {"outcome": "known"}
    )
    source_columns = ["filename", "transaction_number", *raw_columns]
    invalid = select_invalid_lines(replayed).select(
        *source_columns, lit("held").alias("outcome")
    )
    return union_by_name(
        invalid, merged.select(*invalid.columns, "payment_date", "amount")
    )


def find_new_lines(incoming: DataFrame, store: Store) -> DataFrame:
    """Return incoming clean rows not yet in the store, reading only their month partitions."""
    return exclude_existing_rows(
        incoming,
        store.read(CLEAN).filter(month_partition_filter(incoming)),
        LINE_KEY_COLUMNS,
    )


def exclude_existing_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join ``incoming`` to ``existing``, shuffling only candidate matches from each side."""
    if existing.isEmpty():
        return incoming
    prefilter = Sieve.of_shared(existing, incoming, keys)
    candidates, new_rows = prefilter.split(incoming)
    return union_by_name(
        new_rows, join_on(candidates, prefilter.caught(existing), keys, "anti")
    )


def find_new_invalid_lines(raw: DataFrame, store: Store) -> DataFrame:
    """Return the invalid rows of ``raw`` that are not already quarantined."""
    invalid = find_invalid_lines(raw)
    if not store.commits():
        return invalid
    quarantined = union_by_name(invalid.limit(0), store.read(QUARANTINE)).to(
        invalid.schema
    )
    return join_on(invalid, quarantined.distinct(), invalid.columns, "anti")


def update_clean_ledger(raw_store: Store, store: Store) -> None:
    """Update a clean store with the unprocessed loads from a raw store.

    Appended loads are merged incrementally. A full reload of the raw table triggers a rebuild.
    """
    loads = raw_store.commits()
    last_processed = store.progress()
    pending = [load for load in loads if load.number > last_processed]
    if pending == loads:
        build_clean_ledger(raw_store.read(RAW, loads), store, loads[-1].number)
    elif pending:
        merge_lines(raw_store.read(RAW, pending), store, loads[-1].number)


def quarantine_lines(raw: DataFrame, store: Store) -> None:
    """Write only the invalid rows, with all raw columns and the failure reason, for correction."""
    with store.replace() as change:
        change.write(QUARANTINE, find_invalid_lines(raw))


def publish_valid_files(
    raw: DataFrame, store: Store, fail_on_refusal: bool = False
) -> None:
    """Publish the distinct standardized rows of each file that has no invalid rows.

    Also writes per-file validation results, with a sample invalid value for each rejected file.
    With ``fail_on_refusal``, any rejection raises :class:`RefusedFiles` before writing.
    """
    file_results = materialize(file_verdicts(with_parsed_values(raw)))
    if fail_on_refusal:
        require_no_rejected_files(file_results)
    valid = lookup(
        raw,
        file_results.filter("NOT accepted").select("filename"),
        ["filename"],
        "anti",
    )
    with store.replace() as change:
        change.write(PUBLISHED, standardize(valid, "filename").distinct())
        published_rows = count("*").alias("published_rows")
        row_counts = change.read(PUBLISHED).groupBy("filename").agg(published_rows)
        change.write(
            FILE_VERDICTS, file_results.join(row_counts, "filename", "left").fillna(0)
        )


def require_no_rejected_files(file_results: DataFrame) -> None:
    """Raise :class:`RefusedFiles` with sample invalid values if any file was rejected."""
    rejected = file_results.filter("NOT accepted")
    failures = rejected.select(
        "filename", "offending_date", "offending_amount"
    ).orderBy("filename")
    if examples := [row.asDict() for row in failures.take(_MAX_REJECTIONS_SHOWN)]:
        raise RefusedFiles(f"{rejected.count()} file(s) refused, such as {examples}")


def month_partition_filter(df: DataFrame) -> Column:
    """Build a partition pruning predicate for the ``payment_month`` values in ``df``."""
    months = df.select(col("payment_month").cast("string")).distinct().collect()
    date_literals = (
        ", ".join(f"DATE '{month}'" for (month,) in months if month) or "NULL"
    )
    null_clause = " OR payment_month IS NULL" if (None,) in months else ""
    return expr(f"payment_month IN ({date_literals}){null_clause}")
