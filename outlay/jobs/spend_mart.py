"""A star schema of the clean ledger for BI tools, with surrogate keys stable across loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, zeroifnull
from pyspark.sql.types import LongType, StructField, StructType

from outlay.jobs.cleaning import (
    QUARANTINE,
    find_new_invalid_lines,
    exclude_existing_rows,
)
from outlay.operators.cleaning import clean_lines
from outlay.plans.checkpoints import materialize
from outlay.plans.joins import join_on, lookup, skew_aware_lookup
from outlay.plans.ranking import with_global_row_number
from outlay.plans.totals import union_by_name
from outlay.schema import CLEAN_COLUMNS, CLEAN_SCHEMA
from outlay.sources.store import Store, Table

# The ledger columns that form each dimension's natural key.
DIMENSIONS = {
    "supplier": ("supplier", "supplier_type", "supplier_post_code"),
    "category": ("expense_type", "expense_area"),
    "date": ("payment_date", "payment_month"),
}
KEYS = tuple(f"{name}_key" for name in DIMENSIONS)
_SMALL_DIMENSIONS = ("category", "date")

FACTS = Table(
    "payments",
    StructType(
        [StructField(key, LongType()) for key in KEYS]
        + [
            CLEAN_SCHEMA[name]
            for name in ("amount", "transaction_number", "description")
        ]
    ),
)


def dimension_table(name: str) -> Table:
    """Define a dimension: its columns, ``<name>_key`` and ``<name>_load`` (the inserting load)."""
    schema = StructType([CLEAN_SCHEMA[column] for column in DIMENSIONS[name]])
    return Table(name, schema.add(f"{name}_key", "long").add(f"{name}_load", "integer"))


def load_mart(raw_df: DataFrame, store: Store) -> None:
    """Append new dimension members and facts from ``raw_df``, and quarantine invalid lines.

    Each load is a single append-only commit, so it is safe to interrupt or rerun.
    """
    incoming_df = materialize(clean_lines(raw_df))
    with store.append() as change:
        load_id = change.commit.number
        inserts = {
            dimension_table(name): _new_members(incoming_df, store, name, load_id)
            for name in DIMENSIONS
        }
        change.write_all({**inserts, QUARANTINE: find_new_invalid_lines(raw_df, store)})
        dimension_dfs = {
            table.name: union_by_name(store.read(table), change.read(table))
            for table in inserts
        }

        # Join the small dimensions first so that keys replace their columns before any shuffle.
        keyed_df = incoming_df
        for name in _SMALL_DIMENSIONS:
            keyed_df = lookup(keyed_df, dimension_dfs[name], DIMENSIONS[name])
        keyed_df = skew_aware_lookup(
            keyed_df, dimension_dfs["supplier"], DIMENSIONS["supplier"]
        )
        facts_df = keyed_df.select(*FACTS.schema.names)
        if store.commits():
            facts_df = materialize(facts_df)
        change.write(
            FACTS, exclude_existing_rows(facts_df, store.read(FACTS), facts_df.columns)
        )
        validate_foreign_keys(change.read(FACTS), dimension_dfs)


def read_mart(store: Store) -> DataFrame:
    """Return denormalized facts: the ten ledger columns, surrogate keys and dimension load ids."""
    commits = store.commits()
    suppliers_df = store.read(dimension_table("supplier"), commits)
    facts_df = skew_aware_lookup(
        store.read(FACTS, commits), suppliers_df, ["supplier_key"]
    )
    for name in _SMALL_DIMENSIONS:
        facts_df = lookup(
            facts_df, store.read(dimension_table(name), commits), [f"{name}_key"]
        )
    return facts_df.select(
        *CLEAN_COLUMNS, *KEYS, *[f"{name}_load" for name in DIMENSIONS]
    )


def validate_foreign_keys(
    facts_df: DataFrame, dimension_dfs: dict[str, DataFrame]
) -> None:
    """Raise ``ValueError`` unless every foreign key matches exactly one dimension row."""
    fact_keys_df = facts_df.unpivot([], list(KEYS), "name", "key").withColumn(
        "used", lit(True)
    )
    dimension_key_dfs = [
        df.unpivot([], f"{name}_key", "name", "key").withColumn("used", lit(False))
        for name, df in dimension_dfs.items()
    ]
    grouped = union_by_name(fact_keys_df, *dimension_key_dfs).groupBy("name", "key")
    counts_df = grouped.agg(
        F.max("used").alias("used"), count_if(~col("used")).alias("members")
    )
    if violation := counts_df.filter("used AND members != 1").first():
        raise ValueError(
            f"{violation.name} {violation.key} has {violation.members} members"
        )


def _new_members(
    incoming_df: DataFrame, store: Store, name: str, load_id: int
) -> DataFrame:
    """Return new dimension members, with surrogate keys continuing from the current maximum."""
    columns = DIMENSIONS[name]
    key = f"{name}_key"
    existing_df = store.read(dimension_table(name))
    new_df = join_on(
        incoming_df.select(*columns).distinct(), existing_df, columns, "anti"
    )
    max_key = existing_df.agg(zeroifnull(F.max(key))).scalar()
    return with_global_row_number(new_df, list(map(col, columns))).select(
        *columns,
        (col("position") + max_key).alias(key),
        lit(load_id).alias(f"{name}_load"),
    )
