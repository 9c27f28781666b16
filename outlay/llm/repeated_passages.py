"""Exact substring deduplication using a sparse, distributed suffix array.

1. About one suffix in 85 is selected, such that every byte window is covered by one of them (see
   :mod:`outlay.llm.suffixes`). Suffixes whose leading bytes are unique are dropped before sorting.
2. The rest are range-partitioned on sampled boundaries, and each bucket is sorted by multikey
   quicksort. Equal suffixes may span many buckets, so very common passages do not cause skew.
3. Windows at a bucket boundary are compared across it in another pass, as suffixes that start
   further left. By the third pass each suffix equals its window, and equal ones share a bucket.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from outlay.llm.batches import (
    bounded_batches,
    set_default_batch_size,
    with_computed_columns,
)
from outlay.llm.expressions import text_bytes
from outlay.llm.staging import materialize
from outlay.llm.suffixes import SEED_LENGTH, select_suffixes, compare_bucket
from outlay.plans.joins import join_on
from outlay.plans.partitions import get_shuffle_partitions

# "version" is a hash of the text, which distinguishes rows that share a doc_id.
_DOCUMENT_KEYS = ("doc_id", "version")
_KEY_FIELDS = [("doc_id", pa.int64()), ("version", pa.int32())]
_SPAN_FIELDS = [("start", pa.int32()), ("end", pa.int32())]
_SUFFIX_FIELDS = [("at", pa.int32()), ("suffix", pa.binary()), ("lead", pa.binary())]
_SELECTED_SCHEMA = pa.schema(
    [*_KEY_FIELDS, ("seed", pa.int64()), ("at", pa.int32()), *_SPAN_FIELDS]
)
_SUFFIX_SCHEMA = pa.schema([*_KEY_FIELDS, *_SUFFIX_FIELDS])
_COMPARISON_SCHEMA = pa.schema([*_KEY_FIELDS, *_SPAN_FIELDS, *_SUFFIX_FIELDS])

_KNOWN_REPEAT = -1
_MIN_SUFFIXES_PER_TASK = 10_000


def remove_repeated_passages(
    documents: DataFrame, min_bytes: int = 200, bucket_size: int = 100_000
) -> DataFrame:
    """Add ``removed`` (the maximal repeated byte ranges) and ``kept_bytes`` (the remaining text).

    A byte of the UTF-8 text is removed if it is part of a ``min_bytes``-long substring that also
    occurs elsewhere, in the same document or another. All occurrences are removed, including the
    first, and a range may split a multi-byte character. A task sorts about ``bucket_size`` suffixes.

    Each row is a separate document regardless of ``doc_id``, so duplicate rows count as repeats.
    Null text is treated as empty, and text shorter than ``min_bytes`` is never modified.
    """
    if not SEED_LENGTH <= min_bytes <= 4096:
        raise ValueError(f"min_bytes must be between {SEED_LENGTH} and 4096")
    set_default_batch_size(documents.sparkSession)
    text_hash = F.hash(text_bytes())
    texts = documents.select(
        col("doc_id").cast("long"),
        text_hash.alias("version"),
        text_bytes().alias("text"),
    )
    doc_spans = (
        _repeated_spans(texts, min_bytes, bucket_size)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(collect_list("start").alias("starts"), collect_list("end").alias("ends"))
        .select(struct("*").alias("removed"))
    )
    spans = col("removed")
    join_condition = col("doc_id").eqNullSafe(spans["doc_id"]) & (
        text_hash == spans["version"]
    )
    return with_computed_columns(
        documents.drop("removed").join(
            doc_spans.hint("shuffle_hash"), join_condition, "left"
        ),
        struct(
            text_bytes().alias("text"), *[spans[c].alias(c) for c in ("starts", "ends")]
        ),
        _remove_spans,
        "removed array<struct<start: int, end: int>>, kept_bytes binary",
    )


def _repeated_spans(texts: DataFrame, window: int, bucket_size: int) -> DataFrame:
    """Return ``(doc_id, version, start, end)`` spans covering exactly the repeated bytes.

    The spans may overlap.
    """
    select_fn = partial(_select_suffixes_in_batches, window)
    selected = materialize(
        texts.mapInArrow(select_fn, from_arrow_schema(_SELECTED_SCHEMA))
    )
    spans = selected.where(col("at") == _KNOWN_REPEAT).select(
        *_DOCUMENT_KEYS, "start", "end"
    )
    selected = selected.where(col("at") != _KNOWN_REPEAT)

    shared_seeds = materialize(selected.groupBy("seed").count().where("count > 1"))
    n_suffixes = shared_seeds.agg(F.sum("count")).first()[0]
    suffix_offsets = (
        join_on(selected, shared_seeds.hint("shuffle_hash"), ["seed"], "left_semi")
        .groupBy(*_DOCUMENT_KEYS)
        .agg(flatten(collect_set(array("at", "start", "end"))).alias("places"))
    )
    suffixes = texts.join(
        suffix_offsets.hint("shuffle_hash").withColumnsRenamed(
            {"doc_id": "id", "version": "of"}
        ),
        expr("doc_id <=> id AND version = of"),
    ).mapInArrow(_read_suffixes, from_arrow_schema(_SUFFIX_SCHEMA))

    for next_spacing in (isqrt(window), 1, None):
        if not n_suffixes:
            break
        min_buckets = min(
            get_shuffle_partitions(texts.sparkSession),
            n_suffixes // _MIN_SUFFIXES_PER_TASK,
        )
        n_buckets = max(ceil(n_suffixes / bucket_size), min_buckets)
        tiebreakers = [*_DOCUMENT_KEYS, "at"] if next_spacing else []
        compare_fn = partial(
            _compare_in_bucket, window, next_spacing if n_buckets > 1 else None
        )
        buckets = suffixes.repartitionByRange(n_buckets, "suffix", *tiebreakers)
        results = materialize(
            buckets.mapInArrow(compare_fn, from_arrow_schema(_COMPARISON_SCHEMA))
        )
        spans = spans.union(results.where("start IS NOT NULL").select(spans.columns))
        suffixes = results.where("at IS NOT NULL").select(_SUFFIX_SCHEMA.names)
        n_suffixes = suffixes.count()
    return spans


def _select_suffixes_in_batches(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches, "text"):
        row_selections = [
            (row, _collapse_self_repeats(text, selected))
            for row, text in enumerate(batch["text"].to_pylist())
            for selected in select_suffixes(text, window)
        ]
        if row_selections:
            rows, selected = zip(*row_selections)
            columns = zip(("seed", "at", "start", "end"), np.concatenate(selected).T)
            yield _build_batch(
                _SELECTED_SCHEMA,
                batch,
                np.repeat(rows, list(map(len, selected))),
                **dict(columns),
            )


def _collapse_self_repeats(text: bytes, selected: np.ndarray) -> np.ndarray:
    """Deduplicate a text's suffixes that have identical windows, and mark their spans as repeated.

    A text that repeats a short pattern would otherwise emit one suffix per repetition.
    """
    if len(set(selected[:, 0].tolist())) == len(selected):
        return selected
    seen = {}
    passages = (text[start:end] for start, end in selected[:, 2:].tolist())
    first_rows = np.array(
        [seen.setdefault(passage, row) for row, passage in enumerate(passages)]
    )
    starts, ends = _merge_spans(
        *selected[np.bincount(first_rows)[first_rows] > 1, 2:].T
    )
    known_repeats = np.column_stack(
        [np.full((len(starts), 2), _KNOWN_REPEAT), starts, ends]
    )
    return np.concatenate([selected[list(seen.values())], known_repeats])


def _read_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches, "text"):
        texts = batch["text"].to_pylist()
        rows = np.arange(len(batch)).repeat(
            batch["places"].value_lengths().to_numpy() // 3
        )
        offsets, starts, ends = (
            batch["places"].flatten().to_numpy().reshape(-1, 3).T.tolist()
        )
        row_texts = list(map(texts.__getitem__, rows.tolist()))
        suffixes = [
            text[offset:end] for text, offset, end in zip(row_texts, offsets, ends)
        ]
        leads = [
            text[start:offset][::-1]
            for text, offset, start in zip(row_texts, offsets, starts)
        ]
        yield _build_batch(
            _SUFFIX_SCHEMA, batch, rows, at=offsets, suffix=suffixes, lead=leads
        )


def _compare_in_bucket(
    window: int, next_spacing: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's repeated spans, then its boundary suffixes if there is another pass."""
    batches = list(filter(len, batches))
    if not batches:
        return
    bucket = pa.concat_batches(batches)
    offsets = bucket["at"].to_numpy()
    suffixes, leads = (np.array(bucket[name]).tolist() for name in ("suffix", "lead"))
    repeated, at_boundary = compare_bucket(suffixes, leads, window)
    rows = (repeated.farthest >= 0).nonzero()[0]
    starts = (offsets - repeated.farthest)[rows]
    ends = (offsets - repeated.nearest + window)[rows]
    yield _build_batch(_COMPARISON_SCHEMA, bucket, rows, start=starts, end=ends)

    shifted_suffixes = []
    for row in (at_boundary.farthest >= 0).nonzero()[0] if next_spacing else ():
        nearest = at_boundary.nearest[row]
        farthest = at_boundary.farthest[row]
        lead = leads[row]
        for shift in range(
            nearest - nearest % next_spacing, farthest + 1, next_spacing
        ):
            suffix = (lead[:shift][::-1] + suffixes[row])[
                : window - max(0, nearest - shift)
            ]
            new_lead = lead[shift : min(farthest, shift + next_spacing - 1)]
            shifted_suffixes.append((row, offsets[row] - shift, suffix, new_lead))
    if shifted_suffixes:
        rows, offsets, suffixes, leads = zip(*shifted_suffixes)
        yield _build_batch(
            _COMPARISON_SCHEMA,
            bucket,
            np.array(rows),
            at=offsets,
            suffix=suffixes,
            lead=leads,
        )


def _remove_spans(batch: pa.StructArray) -> tuple[list, list]:
    removed_spans, kept_bytes = [], []
    columns = (column.to_numpy(zero_copy_only=False) for column in batch.flatten())
    for text, starts, ends in zip(*columns):
        spans = () if starts is None else _merge_spans(starts, ends)
        starts, ends = [bounds.tolist() for bounds in spans] or ([], [])
        removed_spans.append(list(zip(starts, ends)))
        kept_bytes.append(
            b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))
        )
    return removed_spans, kept_bytes


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. Starts and ends need not be in matching order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def _build_batch(
    schema: pa.Schema, source: pa.RecordBatch, rows: np.ndarray, **values
) -> pa.RecordBatch:
    """Build a batch from ``values`` and the document keys at ``rows`` of ``source``.

    Any other columns in ``schema`` are filled with nulls.
    """
    values |= {name: source[name].take(rows) for name in _DOCUMENT_KEYS}
    columns = [
        (
            pa.array(values[f.name], f.type)
            if f.name in values
            else pa.nulls(len(rows), f.type)
        )
        for f in schema
    ]
    return pa.record_batch(columns, schema)
