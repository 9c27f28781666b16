"""Versioned storage for the raw ledger, exposing only the latest version of each source file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, zeroifnull
from pyspark.sql.types import StructType

from outlay.functions.dates import month_bucket
from outlay.functions.money import to_pounds
from outlay.jobs.cleaning import QUARANTINE, month_partition_filter
from outlay.operators.cleaning import (
    deduplicate,
    select_valid_lines,
    with_parsed_values,
)
from outlay.operators.reissues import get_latest_deliveries
from outlay.plans.checkpoints import materialize
from outlay.plans.joins import broadcast_if_small, join_on, lookup
from outlay.plans.totals import union_by_name
from outlay.schema import DELIVERY_SCHEMA, MONEY, RAW_COLUMNS, RAW_SCHEMA
from outlay.sources.store import Change, Commit, Store, Table

VERSIONS = Table("versions", DELIVERY_SCHEMA)

# Parsed values are stored with the raw lines so that downstream jobs need not parse them again.
LINES = Table(
    "lines",
    StructType([*RAW_SCHEMA])
    .add("delivery_id", "long")
    .add("read_date", "date")
    .add("read_amount", MONEY)
    .add("reason", "string")
    .add("payment_month", "date"),
    partition_column="payment_month",
)

# Maps each file to the months covered by any of its versions, for partition pruning.
FILE_MONTHS = Table(
    "file_months", StructType([LINES.schema["filename"], LINES.schema[-1]])
)

_MAX_IN_LIST_IDS = 1000


class VersionedLedger:
    """Stores raw lines tagged with their delivery id, along with the accepted deliveries.

    Replacing a file commits its new lines together with the delivery record, which supersedes the
    old lines. The cost depends on the number of new lines, not on the size of the ledger.
    Lines are tracked per file, so a line removed from one file remains if another contains it.
    """

    def __init__(self, store: Store):
        self.store = store

    def initialize(self, raw_df: DataFrame) -> None:
        """Run the initial load of the ledger. Do nothing if the store already has commits."""
        if self.store.commits():
            return
        initial_df = raw_df.withColumn("delivery_id", lit(None).cast("long"))
        with self.store.replace() as change:
            _write(change, initial_df, versions=self.store.read(VERSIONS))

    def apply(
        self,
        deliveries: DataFrame,
        delivery_lines: DataFrame,
        progress: int | None = None,
    ) -> None:
        """Replace every file for which ``deliveries`` has a version newer than the current one.

        Stale and duplicate deliveries are ignored, so out-of-order arrival and replays are safe.
        """
        existing_df = self.store.read(VERSIONS)
        latest_df = get_latest_deliveries(
            existing_df.unionByName(deliveries.to(DELIVERY_SCHEMA))
        )
        accepted_df = materialize(
            latest_df.join(existing_df, "delivery_id", "left_anti")
        )
        with self.store.append(progress) as change:
            _write(change, get_delivery_lines(accepted_df, delivery_lines), accepted_df)

    def lines(self, commits: list[Commit] | None = None) -> DataFrame:
        """Return current lines, optionally as of ``commits``. Only reissues have a delivery id."""
        return self._in_force(LINES, commits or self.store.commits())

    def reissued_lines(self, commits: list[Commit], after: int) -> DataFrame:
        """Return the lines of every version of the files reissued since commit ``after``.

        Only the month partitions that contain lines from those files are scanned.
        """
        new_commits = [commit for commit in commits if commit.number > after]
        reissued_df = broadcast_if_small(
            self.store.read(VERSIONS, new_commits).select("filename")
        )
        months_df = join_on(
            self.store.read(FILE_MONTHS, commits), reissued_df, ["filename"], "semi"
        )
        lines_df = self.store.read(LINES, commits).filter(
            month_partition_filter(months_df)
        )
        return join_on(lines_df, reissued_df, ["filename"], "semi")

    def clean(self) -> DataFrame:
        """Return the current valid lines, deduplicated."""
        return deduplicate(select_valid_lines(self.lines()))

    def quarantine(self) -> DataFrame:
        """Return the lines of the current file versions that failed parsing."""
        return self._in_force(QUARANTINE, self.store.commits())

    def files(self) -> DataFrame:
        """Return each file's current version, with its row count and sum of parsed amounts."""
        commits = self.store.commits()
        file_totals_df = (
            self.lines(commits)
            .groupBy("filename", "delivery_id")
            .agg(count("*").alias("rows"), F.sum("read_amount").alias("spend"))
        )
        return (
            union_by_name(
                file_totals_df,
                get_latest_deliveries(self.store.read(VERSIONS, commits)),
            )
            .groupBy("filename", "delivery_id")
            .agg(
                zeroifnull(F.sum("rows")).alias("rows"),
                to_pounds(F.sum("spend")).alias("spend"),
            )
        )

    def compact(self) -> None:
        """Rewrite the ledger without superseded lines. The current snapshot is unchanged."""
        with self.store.replace() as change:
            _write(
                change, self.lines(), get_latest_deliveries(self.store.read(VERSIONS))
            )

    def _in_force(self, table: Table | str, commits: list[Commit]) -> DataFrame:
        versions_df = get_latest_deliveries(self.store.read(VERSIONS, commits))
        current_df = versions_df.selectExpr("filename", "delivery_id AS in_force")
        joined_df = lookup(self.store.read(table, commits), current_df, ["filename"])
        return joined_df.filter("delivery_id <=> in_force").drop("in_force")


def get_delivery_lines(deliveries: DataFrame, delivery_lines: DataFrame) -> DataFrame:
    """Return the lines of ``deliveries`` with their filename, pushing down the id filter."""
    candidates_df = delivery_lines.filter(_delivery_id_filter(deliveries))
    return lookup(
        candidates_df, deliveries.drop("received_at"), ["delivery_id"], "inner"
    )


def _delivery_id_filter(deliveries: DataFrame) -> Column:
    ids = [row.delivery_id for row in deliveries.take(_MAX_IN_LIST_IDS + 1)]
    if len(ids) <= _MAX_IN_LIST_IDS:
        return (
            expr(f"delivery_id IN ({', '.join(map(str, ids))})") if ids else lit(False)
        )
    bounds = deliveries.agg(F.min("delivery_id"), F.max("delivery_id")).first()
    return col("delivery_id").between(*bounds)


def _write(change: Change, lines_df: DataFrame, versions: DataFrame) -> None:
    source_columns = [*RAW_COLUMNS, "delivery_id"]
    parsed_df = with_parsed_values(lines_df.select(*source_columns))
    change.write_all(
        {
            LINES: parsed_df.withColumn("payment_month", month_bucket("read_date")),
            VERSIONS: versions,
        }
    )
    written_df = change.read(LINES)
    change.write_all(
        {
            QUARANTINE: written_df.filter("reason IS NOT NULL").select(
                *source_columns, "reason"
            ),
            FILE_MONTHS: written_df.select(*FILE_MONTHS.schema.names).distinct(),
        }
    )
