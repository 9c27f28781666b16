"""A merge-on-read table with one row per key, where upserts write only the changed rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number

from outlay.sources.store import Store

REVISION_COLUMN = "_revision"
_DELETED_COLUMN = "_deleted"


class KeyedTable:
    """A table where upserts append row revisions and reads return the latest revision per key.

    Once there are ``max_revisions`` commits, the next upsert compacts them into one. This bounds
    the number of stored rows per key, so reads stay fast regardless of the table's age.
    """

    def __init__(
        self, store: Store, name: str, keys: Sequence[str], max_revisions: int = 16
    ):
        self.store = store
        self.name = name
        self.keys = list(keys)
        self.max_revisions = max_revisions

    def read(self, with_revision: bool = False) -> DataFrame:
        """Return the current rows, optionally with the number of the commit that wrote each."""
        commits = self.store.commits()
        stored_df = self.store.read(self.name, commits)
        current_df = (
            self._current(stored_df)
            if len(commits) > 1
            else stored_df.filter(~col(_DELETED_COLUMN))
        )
        return (
            current_df.drop(_DELETED_COLUMN)
            if with_revision
            else current_df.drop(_DELETED_COLUMN, REVISION_COLUMN)
        )

    def upsert(
        self,
        df: DataFrame,
        progress: int | None = None,
        delete_when: Column | None = None,
    ) -> None:
        """Upsert ``df``, which must have one row per key. Rows matching ``delete_when`` are deletes."""
        commits = self.store.commits()
        should_compact = len(commits) >= self.max_revisions
        is_deleted = lit(False) if delete_when is None else delete_when.eqNullSafe(True)
        with (
            self.store.replace(progress)
            if should_compact
            else self.store.append(progress)
        ) as transaction:
            revision = lit(transaction.commit.number).cast("long")
            df = df.withColumns(
                {REVISION_COLUMN: revision, _DELETED_COLUMN: is_deleted}
            )
            if should_compact:
                df = self._current(self.store.read(self.name, commits).unionByName(df))
            transaction.write(self.name, df)

    def _current(self, revisions: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.keys).orderBy(desc(REVISION_COLUMN))
        return (
            revisions.withColumn("_age", row_number().over(newest_first))
            .filter((col("_age") == 1) & ~col(_DELETED_COLUMN))
            .drop("_age")
        )
