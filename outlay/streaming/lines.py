"""Streaming jobs over raw payment lines: the clean table, running totals and duplicate alerts.

Results are independent of arrival order and batch boundaries. Late data is never dropped: it
updates the totals for its month and supplier.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, sha2, struct, to_json, unhex
from pyspark.sql.streaming import StreamingQuery

from outlay.functions.money import to_pounds
from outlay.jobs.cleaning import CLEAN, QUARANTINE, find_new_lines
from outlay.operators.cleaning import (
    LINE_KEY_COLUMNS,
    deduplicate,
    select_valid_lines,
    standardize,
    select_invalid_lines,
    with_parsed_values,
)
from outlay.operators.duplicates import PAYMENT_KEYS, find_duplicate_groups
from outlay.operators.kpis import trend_report
from outlay.plans.checkpoints import materialize
from outlay.plans.joins import join_on
from outlay.plans.totals import union_by_name
from outlay.schema import RAW_SCHEMA
from outlay.sources.keyed_table import KeyedTable
from outlay.sources.store import Store
from outlay.streaming.feed import Feed


def start_clean_ledger(feed: Feed, store: Store) -> StreamingQuery:
    """Append new, deduplicated lines to the clean table and quarantine invalid ones.

    The stream is stateless: each batch is deduplicated against the stored months it covers.
    """

    def commit_batch(parsed_df: DataFrame, progress: int) -> None:
        new_lines = find_new_lines(
            materialize(deduplicate(select_valid_lines(parsed_df))), store
        )
        with store.append(progress) as transaction:
            transaction.write_all(
                {CLEAN: new_lines, QUARANTINE: select_invalid_lines(parsed_df)}
            )

    return feed.start(
        with_parsed_values(feed.read(store.spark, RAW_SCHEMA)), store, commit_batch
    )


def start_monthly_trend(feed: Feed, store: Store) -> StreamingQuery:
    """Start a stream that upserts spend and line counts for the months affected by each batch."""
    return _start_totals_stream(feed, _monthly_trend_table(store))


def monthly_trend(store: Store) -> DataFrame:
    """Return the trend maintained by :func:`start_monthly_trend`, rounding the exact stored sums."""
    return trend_report(_monthly_trend_table(store).read())


def start_supplier_totals(feed: Feed, store: Store) -> StreamingQuery:
    """Start a stream that upserts running totals for the suppliers affected by each batch."""
    return _start_totals_stream(feed, _suppliers(store))


def supplier_totals(store: Store) -> DataFrame:
    """Return line count, spend and last payment date per supplier from :func:`start_supplier_totals`."""
    return _suppliers(store).read().withColumn("spend", to_pounds("spend"))


def start_duplicate_alerts(feed: Feed, store: Store) -> StreamingQuery:
    """Insert an alert in the batch that first duplicates a payment; update it on later duplicates."""
    lines = standardize(feed.read(store.spark, RAW_SCHEMA), "filename")
    file_aggs = F.min("filename").alias("first_file"), F.max("filename").alias(
        "last_file"
    )
    return feed.start(
        find_duplicate_groups(lines, PAYMENT_KEYS, *file_aggs),
        store,
        _duplicate_alerts_table(store).upsert,
    )


def duplicate_alerts(store: Store) -> DataFrame:
    """Return the duplicate payments found by :func:`start_duplicate_alerts`, with source files."""
    return _duplicate_alerts_table(store).read()


def _deduplicate_stream(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of ``keys`` once, in the batch where it first appears.

    On a stream, ``dropDuplicates`` shuffles all duplicates of a line to one task, whereas an
    aggregation combines them map-side first. It emits the keys updated by a batch, and a key is new
    if all its occurrences so far have the same batch timestamp. This relies on no two batches
    starting in the same millisecond, which holds unless the system clock is set back.
    """
    return (
        lines.withColumn("batch", current_timestamp())
        .groupBy(*keys)
        .agg((F.min("batch") == F.max("batch")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def _start_totals_stream(feed: Feed, table: KeyedTable) -> StreamingQuery:
    """Start a stream that merges each batch's new clean lines into the stored totals per key."""
    store, keys = table.store, table.keys
    # Keep a hash in the state store instead of the line's full text.
    digest = unhex(sha2(to_json(struct(*LINE_KEY_COLUMNS)), 256))
    lines = standardize(feed.read(store.spark, RAW_SCHEMA)).withColumn("digest", digest)
    new_lines = _deduplicate_stream(
        lines, ["digest", *keys, "amount", "payment_date"]
    ).selectExpr(*keys, "1 AS txns", "amount AS spend", "payment_date AS last_payment")

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("txns").alias("txns"),
            F.sum("spend").cast("decimal(38,2)").alias("spend"),
            F.max("last_payment").alias("last_payment"),
        )

    def commit_batch(batch_df: DataFrame, progress: int) -> None:
        totals = materialize(aggregate_totals(batch_df))
        if store.commits():
            totals = aggregate_totals(
                union_by_name(totals, join_on(table.read(), totals, keys, "semi"))
            )
        table.upsert(totals, progress)

    return feed.start(new_lines, store, commit_batch)


def _monthly_trend_table(store: Store) -> KeyedTable:
    return KeyedTable(store, "monthly_trend", ["payment_month"])


def _suppliers(store: Store) -> KeyedTable:
    return KeyedTable(store, "supplier_totals", ["supplier"])


def _duplicate_alerts_table(store: Store) -> KeyedTable:
    return KeyedTable(store, "duplicate_alerts", PAYMENT_KEYS)
