"""Supplier name normalization checks, fuzzy matching and entity resolution.

Two names are *variants* if their stems (see :func:`outlay.functions.text.name_stem`) are equal or
one edit apart. Blocking avoids an all-pairs comparison: two stems are one edit apart if and only if
deleting a character from one gives the other, or deleting the same position from both gives the
same text. Using these deletions as blocking keys lets a regular shuffle co-locate matching stems,
regardless of the edit's position.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    overlay,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from outlay.functions.money import percentage, to_pounds
from outlay.functions.text import name_stem, normalize_name
from outlay.operators.spend import spend_desc_order, aggregate_spend_by
from outlay.plans.checkpoints import materialize
from outlay.plans.components import connected_components
from outlay.plans.joins import join_on
from outlay.plans.partitions import repartition_for_fanout
from outlay.plans.ranking import top
from outlay.plans.totals import with_global_aggregates

# Names that share a stem are paired in blocks of about this size to spread hot stems across tasks.
_NAMES_PER_BLOCK = 256


def supplier_spellings(raw: DataFrame) -> DataFrame:
    """Return raw spellings that normalize to the same name, to check for over-merging."""
    spellings_df = materialize(
        raw.filter("supplier IS NOT NULL")
        .groupBy(col("supplier").alias("raw_supplier"))
        .agg(count("*").alias("rows"))
        .select(
            "raw_supplier", normalize_name("raw_supplier").alias("supplier"), "rows"
        )
    )
    spelling_counts_df = spellings_df.groupBy("supplier").agg(
        count("*").alias("spellings")
    )
    return join_on(
        spellings_df, spelling_counts_df.filter("spellings > 1"), ["supplier"]
    )


def supplier_name_variants(clean_df: DataFrame) -> DataFrame:
    """Return each distinct pair of name variants, with their stems' edit distance as ``edits``.

    No candidate pairs need filtering by distance, so the cost scales with the output size.
    """
    names_df = _with_stems(clean_df.select("supplier").distinct())
    stems_df = materialize(_aggregate_stems(names_df))
    longer_df, shorter_df = edit_sides(
        materialize(_find_shared_blocking_keys(stems_df))
    )
    one_edit_df = (
        longer_df.join(
            shorter_df.withColumnRenamed("stem_id", "other_stem_id"), ["key", "cut"]
        )
        .filter("cut = 0 OR stem_id < other_stem_id")
        .selectExpr("stem_id", "other_stem_id", "1 AS edits")
    )
    same_stem_df = stems_df.filter("names > 1").selectExpr(
        "stem_id", "stem_id other_stem_id", "0 edits"
    )
    return _expand_to_name_pairs(
        one_edit_df.unionByName(same_stem_df), names_df, stems_df
    )


def supplier_entities(clean_df: DataFrame) -> DataFrame:
    """Map each name to its ``entity``, the most frequent of its transitively linked variants."""
    names_df = materialize(_with_components(clean_df))
    entities_df = names_df.groupBy("component").agg(
        _canonical_value("supplier").alias("entity"), count("*").alias("entity_names")
    )
    return join_on(names_df, entities_df, ["component"]).select(
        "supplier", "entity", "entity_names"
    )


def top_supplier_entities(clean_df: DataFrame, n: int = 50) -> DataFrame:
    """Return the top ``n`` entities by spend, with the portion recorded under variant names."""
    entities_df = materialize(
        _with_components(clean_df)
        .groupBy("component")
        .agg(
            _canonical_value("supplier").alias("entity"),
            count("*").alias("entity_names"),
            F.sum("txns").alias("txns"),
            F.sum("spend").alias("spend"),
            zeroifnull(_canonical_value("spend")).alias("own_spend"),
        )
        .filter("spend IS NOT NULL")
    )
    return top(
        with_global_aggregates(entities_df, total=F.sum("spend")),
        spend_desc_order("entity"),
        n,
    ).select(
        "entity",
        "position",
        "entity_names",
        "txns",
        to_pounds("spend").alias("spend"),
        to_pounds(col("spend") - col("own_spend")).alias("variant_spend"),
        percentage("spend", "total").alias("share_pct"),
    )


def _canonical_value(value: str) -> Column:
    """Select ``value`` for the entity's canonical name, the one with the most transactions."""
    return min_by(value, struct(-col("txns"), "supplier"))


def _with_stems(suppliers_df: DataFrame) -> DataFrame:
    """Add ``stem`` and ``name_id`` to non-null suppliers, checkpointing to keep the IDs stable."""
    new_columns = {
        "stem": name_stem("supplier"),
        "name_id": monotonically_increasing_id(),
    }
    return materialize(
        suppliers_df.filter("supplier IS NOT NULL").withColumns(new_columns)
    )


def _aggregate_stems(names: DataFrame) -> DataFrame:
    return (
        names.filter("stem != ''")
        .groupBy("stem")
        .agg(F.min("name_id").alias("stem_id"), count("*").alias("names"))
    )


def _find_shared_blocking_keys(stems_df: DataFrame) -> DataFrame:
    """Return ``(stem_id, cut, key)`` for blocking keys shared by more than one stem.

    ``cut`` is the position of the deleted character, or 0 for the full stem. The key is a 128-bit
    hash of the resulting text, which keeps shuffle size linear in the length of the name.
    """
    stem, delete_pos = col("stem"), col("cut")
    key_text = when(delete_pos == 0, stem).otherwise(
        overlay(stem, lit(""), delete_pos, 1)
    )
    key = struct(xxhash64("text").alias("high"), xxhash64(lit(1), "text").alias("low"))
    key_window = Window.partitionBy("key.high", "key.low")
    is_shared = F.min("stem_id").over(key_window) < F.max("stem_id").over(key_window)
    return (
        repartition_for_fanout(stems_df, "stem_id")
        .select("stem_id", stem, explode(sequence(lit(0), length(stem))).alias("cut"))
        .withColumn("text", key_text)
        .select("stem_id", delete_pos, key.alias("key"))
        .withColumn("shared", is_shared)
        .filter("shared")
        .drop("shared")
    )


def edit_sides(meetings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build both sides of a join on ``key`` and ``cut`` that pairs stems one edit apart.

    ``meetings`` holds the shared blocking keys as ``(stem_id, cut, key)``; both sides keep that
    schema. A substitution matches at its own position. For an insertion, the shortened stem matches
    the full one at cut 0, deduplicated because every deletion in a run of equal characters gives
    the same text. As a result, each join key has at most one row per stem on each side.
    """
    deletions_df = meetings.filter("cut > 0")
    return (
        deletions_df.union(deletions_df.withColumn("cut", lit(0)).distinct()),
        meetings,
    )


def _expand_to_name_pairs(
    stem_pairs_df: DataFrame, names: DataFrame, stems_df: DataFrame
) -> DataFrame:
    """Expand stem pairs into name pairs, joining in blocks of names to limit skew."""
    num_blocks = ceil(col("names") / _NAMES_PER_BLOCK)
    name_blocks_df = join_on(names, stems_df, ["stem"]).select(
        "stem_id", pmod(xxhash64("supplier"), num_blocks), "supplier"
    )
    stem_blocks_df = stems_df.select(
        "stem_id", explode(sequence(lit(0), num_blocks - 1))
    )
    block_pairs_df = stem_pairs_df.join(
        stem_blocks_df.toDF("stem_id", "block"), "stem_id"
    ).join(stem_blocks_df.toDF("other_stem_id", "other_block"), "other_stem_id")
    left_keys = ["stem_id", "block"]
    right_keys = ["other_stem_id", "other_block"]
    return (
        repartition_for_fanout(block_pairs_df, *left_keys, *right_keys)
        .join(name_blocks_df.toDF(*left_keys, "name"), left_keys)
        .join(name_blocks_df.toDF(*right_keys, "other_name"), right_keys)
        .filter("edits = 1 OR name < other_name")
        .selectExpr(
            "least(name, other_name) name_a",
            "greatest(name, other_name) name_b",
            "edits",
        )
    )


def _with_components(clean_df: DataFrame) -> DataFrame:
    """Return each name's spend, transaction count and the ``component`` ID of its entity.

    Linking each stem to one representative per blocking key gives the same connected components
    as linking all matching pairs, with at most one edge per character of a stem.
    """
    names_df = _with_stems(aggregate_spend_by(clean_df, "supplier"))
    stems_df = _aggregate_stems(names_df)
    full_stem_id = F.min(when(col("cut") == 0, col("stem_id"))).over(
        Window.partitionBy("key")
    )
    min_stem_id = F.min("stem_id").over(Window.partitionBy("key", "cut"))
    edges_df = (
        _find_shared_blocking_keys(stems_df)
        .select(
            col("stem_id").alias("a"), coalesce(full_stem_id, min_stem_id).alias("b")
        )
        .filter("a != b")
    )
    components_df = connected_components(edges_df).withColumnRenamed("node", "stem_id")
    component = coalesce("component", "stem_id", "name_id").alias("component")
    return join_on(
        names_df, stems_df.join(components_df, "stem_id", "left"), ["stem"], "left"
    ).select("supplier", "txns", "spend", component)
