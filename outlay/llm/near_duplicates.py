"""Near-duplicate detection by MinHash banding, sequential Bayesian pruning and an exact check.

1. Compute a signature for each text. Texts with identical shingle sets are deduplicated.
2. Compare signatures that share a band batch by batch, pruning a pair as soon as it is almost
   certain to miss the threshold. The remaining pairs connect documents into candidate clusters.
3. Shuffle only the texts in candidate clusters, once each, and verify the remaining pairs against
   their full shingle sets.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, struct
from xxhash import xxh3_128_digest

from outlay.llm.banding import candidate_groups
from outlay.llm.batches import with_computed_columns
from outlay.llm.expressions import text_bytes
from outlay.llm.linking import link_within_groups
from outlay.llm.minhash import SIGNATURE_BYTES, SIGNATURE_TYPE, MinHashScheme
from outlay.llm.staging import materialize
from outlay.plans.components import connected_components
from outlay.plans.joins import join_on, lookup
from outlay.plans.ranking import top


def near_duplicate_groups(
    documents: DataFrame, scheme: MinHashScheme | None = None, block_size: int = 1024
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every row of ``documents``.

    Texts are split on ASCII whitespace, with A-Z lowercased. By default two documents are linked if
    their 5-word shingle sets have Jaccard similarity of at least 0.75. There are no false positives,
    and false negatives occur only with the scheme's miss probability. ``component_id`` is the
    smallest id in the connected component, and that document is marked ``kept``. A task holds about
    ``block_size`` texts at a time.

    A text that is null or has no words has no shingles and no links. Rows that share a ``doc_id``
    are treated as one document, with the links of all its texts. A row with a null id is never
    linked: its ``component_id`` is null and it is kept.
    """
    scheme = scheme or MinHashScheme()
    texts = documents.select(col("doc_id").cast("long"), text_bytes().alias("payload"))
    sketches = materialize(_compute_sketches(texts, scheme))
    linkable = _with_canonical_id(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    )
    canonical_sketches = linkable.filter("doc_id = original")

    candidates = candidate_groups(canonical_sketches, scheme, block_size)
    candidate_edges = link_within_groups(
        candidates.withColumn("n_bytes", lit(SIGNATURE_BYTES)),
        sketches.select("doc_id", col("signature").alias("payload")),
        partial(_signature_matcher, scheme),
        block_size,
    )
    candidate_clusters = connected_components(candidate_edges).toDF("doc_id", "group")
    sizes = sketches.groupBy("doc_id").agg(F.max("n_bytes").alias("n_bytes"))
    verified_edges = link_within_groups(
        candidate_clusters.join(sizes, "doc_id"),
        texts,
        partial(_text_matcher, scheme),
        block_size,
    )

    exact_edges = linkable.filter("doc_id != original").selectExpr(
        "doc_id AS a", "original AS b"
    )
    components = materialize(
        connected_components(verified_edges.unionByName(exact_edges))
    )
    min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
    labelled_nodes = join_on(components, min_ids, ["component"])
    component_id = coalesce("smallest", "doc_id")
    return sketches.join(labelled_nodes, col("doc_id") == col("node"), "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, scheme: MinHashScheme | None = None
) -> DataFrame:
    """Keep one row per near-duplicate group, preserving all columns.

    If several rows share the kept id, the one whose text sorts first is kept. All rows with a null
    id are kept.
    """
    groups = near_duplicate_groups(documents, scheme).filter("kept")
    kept_ids = materialize(
        groups.groupBy("doc_id").agg((count("doc_id") > 1).alias("repeats"))
    )
    rows = documents.select(struct("*").alias("row"), "doc_id")
    unique_id_rows, duplicate_id_rows = (
        lookup(
            rows, kept_ids.filter(condition).select("doc_id"), ["doc_id"], "left_semi"
        )
        for condition in ("NOT repeats", "repeats")
    )
    deduplicated = top(
        duplicate_id_rows, [col("row.text").asc_nulls_last()], 1, per=["doc_id"]
    )
    return unique_id_rows.select("row.*").union(deduplicated.select("row.*"))


def _compute_sketches(texts: DataFrame, scheme: MinHashScheme) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> tuple:
        shingle_sets = list(map(scheme.shingles, batch.to_pylist()))
        signatures = [scheme.signature(shingles).tobytes() for shingles in shingle_sets]
        return (
            list(map(len, shingle_sets)),
            list(map(xxh3_128_digest, shingle_sets)),
            signatures,
        )

    schema = "n_shingles long, digest binary, signature binary"
    with_size = texts.withColumn("n_bytes", length("payload"))
    return with_computed_columns(with_size, col("payload"), sketch_batch, schema).drop(
        "payload"
    )


def _with_canonical_id(sketches: DataFrame) -> DataFrame:
    """Add ``original``: the smallest id among the documents with the same shingle set."""
    canonical_ids = (
        sketches.groupBy("digest")
        .agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("last"))
        .filter("original != last")
        .drop("last")
    )
    joined = lookup(sketches, canonical_ids, ["digest"])
    return joined.withColumn("original", coalesce("original", "doc_id"))


def _signature_matcher(scheme: MinHashScheme, payloads: list[bytes]) -> Callable:
    signatures = np.frombuffer(b"".join(payloads), SIGNATURE_TYPE).reshape(
        len(payloads), -1
    )
    return partial(scheme.plausible, signatures)


def _text_matcher(scheme: MinHashScheme, texts: list[bytes]) -> Callable:
    shingle_sets = list(map(scheme.shingles, texts))
    signatures = np.array(list(map(scheme.signature, shingle_sets)))

    def find_matches(probe: int, candidates: np.ndarray) -> np.ndarray:
        if not len(shingle_sets[probe]):
            return candidates[:0]
        return scheme.similar(
            shingle_sets, probe, scheme.plausible(signatures, probe, candidates)
        )

    return find_matches
