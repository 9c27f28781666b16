"""Block-wise linking of matching documents within each group, without materializing all pairs."""

from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from outlay.llm.batches import adjacent_groups
from outlay.llm.expressions import indices
from outlay.llm.staging import materialize
from outlay.plans.joins import join_on, lookup
from outlay.plans.partitions import repartition_for_fanout

# Takes a block's payloads and returns a function: (probe row, candidate rows) -> matching rows.
Matcher = Callable[[list[bytes]], Callable[[int, np.ndarray], np.ndarray]]

_BLOCK_BYTES = 32 << 20
_MEMBERS_PER_PROBE = 32
_TILE = ("group", "block", "loose_block")
_LABELLED = ("group", "doc_id", "label")
_ROWS_PER_BATCH = 50_000


def link_within_groups(
    members: DataFrame, payloads: DataFrame, matcher: Matcher, block_size: int
) -> DataFrame:
    """Return edges ``(a, b)`` connecting documents that match, even transitively, within a group.

    ``members`` is ``(group, doc_id, n_bytes)`` and ``payloads`` is ``(doc_id, payload)``. Documents
    that are already connected are not compared, and each emits at most one edge per block.

    A group of more than ``block_size`` documents is hash-partitioned into blocks, and a few pivot
    documents are replicated to every block. Documents linked to the same pivot are connected
    without a direct comparison, so the cost of a large cluster of duplicates is linear in its size.
    Only the remaining unmatched documents are compared with every block.
    """
    members = materialize(members)
    member_payloads = lookup(
        payloads, members.select("doc_id").distinct(), ["doc_id"], "left_semi"
    )
    payloads = materialize(member_payloads.distinct())
    n_blocks = ceil(greatest(count("*") / block_size, F.sum("n_bytes") / _BLOCK_BYTES))
    n_blocks = n_blocks.cast("int")

    large_groups = (
        members.groupBy("group").agg(n_blocks.alias("blocks")).filter("blocks > 1")
    )
    members = lookup(members, large_groups, ["group"]).fillna(1, "blocks")
    is_pivot = _assign_block(col("blocks") * _MEMBERS_PER_PROBE) == 0
    blocks = when(is_pivot, indices(col("blocks"))).otherwise(
        array(_assign_block("blocks"))
    )
    block_assignments = members.select(
        "group",
        explode(blocks).alias("block"),
        lit(-1).alias("loose_block"),
        is_pivot.alias("leads"),
        "doc_id",
        col("doc_id").alias("label"),
    )
    labels = materialize(_label_tiles(block_assignments, payloads, matcher))

    large_group_members = members.filter("blocks > 1")
    if not large_group_members.isEmpty():
        tiles = _build_unmatched_tiles(large_group_members, labels, n_blocks)
        labels = labels.unionByName(_label_tiles(tiles, payloads, matcher))
    return labels.selectExpr("doc_id AS a", "label AS b")


def _assign_block(n_blocks: Column | str) -> Column:
    return pmod(xxhash64("doc_id"), n_blocks).cast("int")


def _build_unmatched_tiles(
    members: DataFrame, labels: DataFrame, n_blocks: Column
) -> DataFrame:
    """Build tiles pairing each block of a large group with each block of its unmatched documents.

    A document is unmatched if it is outside the group's largest connected component.
    """
    min_labels = labels.groupBy("group", "doc_id").agg(F.min("label").alias("label"))
    members = materialize(
        members.join(min_labels, ["group", "doc_id"], "left").withColumn(
            "label", coalesce("label", "doc_id")
        )
    )
    largest_components = (
        members.groupBy("group", "label")
        .count()
        .groupBy("group")
        .agg(max_by("label", struct("count", "label")).alias("label"))
    )
    unmatched = join_on(members, largest_components, ["group", "label"], "left_anti")
    block_counts = unmatched.groupBy("group").agg(n_blocks.alias("loose_blocks"))

    def to_tiles(
        df: DataFrame, block: Column, probe_block: Column, is_probe: bool
    ) -> DataFrame:
        return join_on(df, block_counts, ["group"]).select(
            *_LABELLED,
            block.alias("block"),
            probe_block.alias("loose_block"),
            lit(is_probe).alias("leads"),
        )

    probes = to_tiles(
        unmatched, explode(indices(col("blocks"))), _assign_block("loose_blocks"), True
    )
    candidates = to_tiles(
        members, _assign_block("blocks"), explode(indices(col("loose_blocks"))), False
    )
    return probes.unionByName(candidates)


def _label_tiles(tiles: DataFrame, payloads: DataFrame, matcher: Matcher) -> DataFrame:
    """Return ``(group, doc_id, label)`` for each label that is merged into another in its tile."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for tile in adjacent_groups(batches, _TILE)
            for row in _relabel(tile, matcher)
        )
        for batch_rows in batched(rows, _ROWS_PER_BATCH):
            yield pa.record_batch(
                list(np.array(batch_rows, np.int64).T), names=_LABELLED
            )

    return (
        repartition_for_fanout(tiles.join(payloads, "doc_id"), *_TILE)
        .sortWithinPartitions(*_TILE, desc("leads"), "doc_id")
        .mapInArrow(label_batches, "group long, doc_id long, label long")
    )


def _relabel(tile: dict[str, list], matcher: Matcher) -> set[tuple[int, int, int]]:
    """Merge the labels of matching rows and return the ``(group, old, new)`` label changes.

    In a regular block all rows are compared with each other. In an unmatched tile only the probe
    rows, which sort first, are compared with the rest.
    """
    find_matches = matcher(tile["payload"])
    labels = tile["label"]
    first_row = {}
    components = np.array(
        [first_row.setdefault(label, row) for row, label in enumerate(labels)]
    )
    n_unmatched = 0 if tile["loose_block"][0] < 0 else sum(tile["leads"])
    for probe in range(n_unmatched or len(components) - 1):
        start = n_unmatched or probe + 1
        candidates = start + (components[start:] != components[probe]).nonzero()[0]
        if len(candidates) and len(matches := find_matches(probe, candidates)):
            is_merged = np.zeros(len(components), bool)
            is_merged[components[matches]] = is_merged[components[probe]] = True
            components[is_merged[components]] = is_merged.argmax()
    label_pairs = zip(labels, map(labels.__getitem__, components.tolist()))
    return {(tile["group"][0], old, new) for old, new in label_pairs if old != new}
