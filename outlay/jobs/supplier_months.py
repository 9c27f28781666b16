"""A summary table of spend per supplier and month, updated incrementally from a versioned ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from outlay.functions.money import to_pounds
from outlay.functions.text import normalize_name
from outlay.jobs.cleaning import month_partition_filter
from outlay.jobs.reissues import VersionedLedger
from outlay.operators.cleaning import deduplicate, select_valid_lines
from outlay.operators.spend import aggregate_spend_by
from outlay.plans.checkpoints import materialize
from outlay.plans.sieve import Sieve
from outlay.plans.totals import union_by_name
from outlay.sources.keyed_table import REVISION_COLUMN, KeyedTable
from outlay.sources.store import Store

GROUP = ("supplier", "payment_month")


class SupplierMonths:
    """Clean line counts and spend per supplier and month, refreshed only for reissued groups.

    The summary's store records the last ledger commit processed. After an interrupted or skipped
    refresh, the next one therefore processes exactly the deliveries that were missed.
    """

    def __init__(self, store: Store, ledger: VersionedLedger):
        self.store = store
        self.ledger = ledger
        self.table = KeyedTable(store, "supplier_months", GROUP)

    def read(self) -> DataFrame:
        """Return the summary, with each group's change type in the last refresh as ``state``."""
        is_latest_revision = col(REVISION_COLUMN) == self.store.commits()[-1].number
        return self.table.read(with_revision=True).select(
            *GROUP,
            "txns",
            to_pounds("spend").alias("spend"),
            when(is_latest_revision, col("state"))
            .otherwise("unchanged")
            .alias("state"),
        )

    def refresh(self) -> None:
        """Build the summary on the first run; afterwards insert, update or delete changed groups."""
        commits = self.ledger.store.commits()
        last_processed = self.store.progress()
        latest_commit = commits[-1].number
        if last_processed == latest_commit:
            return
        lines_df = self.ledger.lines(commits)
        if not self.store.commits():
            self.table.upsert(
                _summarize(lines_df).withColumn("state", lit("unchanged")),
                latest_commit,
            )
            return

        existing_df = self.table.read()
        # Compaction drops superseded lines, so one since the last refresh forces a full recompute.
        if commits[0].number <= last_processed:
            reissued_df = _with_group_keys(
                self.ledger.reissued_lines(commits, after=last_processed)
            )
            affected_df = materialize(reissued_df.select(*GROUP).distinct())
            # False positives are harmless: those groups are fully recomputed and produce no diff.
            month_filter = month_partition_filter(affected_df)
            group_filter = Sieve.of_values(affected_df, GROUP)
            lines_df = group_filter.caught(
                _with_group_keys(lines_df.filter(month_filter))
            )
            existing_df = group_filter.caught(existing_df.filter(month_filter))
        changes_df = _diff_summaries(existing_df, _summarize(lines_df))
        self.table.upsert(
            changes_df, latest_commit, delete_when=col("state") == "deleted"
        )


def _with_group_keys(lines_df: DataFrame) -> DataFrame:
    """Normalize ``supplier`` for grouping. Stored lines already have ``payment_month``."""
    return lines_df.withColumn("supplier", normalize_name("supplier"))


def _summarize(lines_df: DataFrame) -> DataFrame:
    clean_df = deduplicate(select_valid_lines(lines_df), sift=True)
    return aggregate_spend_by(clean_df, *GROUP).select(*GROUP, "txns", "spend")


def _diff_summaries(existing_df: DataFrame, recomputed_df: DataFrame) -> DataFrame:
    old_df = existing_df.selectExpr(*GROUP, "txns AS old_txns", "spend AS old_spend")
    state = (
        when(col("txns").isNull(), "deleted")
        .when(col("old_txns").isNull(), "inserted")
        .otherwise("updated")
    )
    return (
        union_by_name(recomputed_df, old_df)
        .groupBy(*GROUP)
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("txns", "spend", "old_txns", "old_spend")
            ]
        )
        .filter("NOT (txns <=> old_txns AND spend <=> old_spend)")
        .select(*GROUP, "txns", "spend", state.alias("state"))
    )
