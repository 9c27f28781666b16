"""Helpers for running Python code on executors over size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from outlay.llm.expressions import with_struct_fields

_SLICE_LENGTH = 1 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size for the session, unless one is already configured.

    Several copies of each batch are held off-heap and in the Python worker, so the 64 MB default
    costs hundreds of megabytes per task. This setting does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _SLICE_LENGTH)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Sequence[Any]],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to slices of ``input_col``.

    ``input_col`` must contain non-null strings, arrays, or structs whose first field is one of
    those. Each slice is non-empty and has about a million bytes or elements, unless a single value
    is larger.
    """
    set_default_batch_size(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_schema(output_schema))

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, end in slice_bounds(batch, _SLICE_LENGTH):
                columns = zip(compute(batch[start:end]), arrow_fields, strict=True)
                arrays = [pa.array(column, field.type) for column, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)
            pa.default_memory_pool().release_unused()

    return with_struct_fields(
        df, arrow_udf(evaluate, output_schema)(input_col), output_schema.names
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable, data: Any
) -> Callable[[], Any]:
    """Return a getter that lazily evaluates ``factory(data)`` once per Python worker.

    ``data`` is broadcast. The resulting object, including any caches, is reused across tasks.
    """
    broadcast_state = spark.sparkContext.broadcast({"data": data})

    def get_or_create() -> Any:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(state["data"])
        return state["built"]

    return get_or_create


def bounded_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split the input into non-empty batches with about 1 MB of ``column`` data each."""
    for batch in batches:
        for start, end in slice_bounds(batch[column], _SLICE_LENGTH):
            yield batch[start:end]


def adjacent_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[dict[str, list]]:
    """Group consecutive rows by ``keys`` into dicts of column lists. Nulls are not supported."""
    group: dict[str, list] = {}
    for batch in filter(len, batches):
        arrays = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.column_names
        }
        key_changed = np.any(
            [arrays[key][1:] != arrays[key][:-1] for key in keys], axis=0
        )
        columns = {name: array.tolist() for name, array in arrays.items()}
        for start, end in pairwise(
            [0, *(np.flatnonzero(key_changed) + 1).tolist(), len(batch)]
        ):
            if group and any(group[key][0] != columns[key][start] for key in keys):
                yield group
                group = {}
            for name, values in columns.items():
                group.setdefault(name, []).extend(values[start:end])
    if group:
        yield group


def slice_bounds(values: pa.Array, target_size: int) -> Iterator[tuple[int, int]]:
    """Return index ranges of ``values`` with about ``target_size`` bytes or elements each."""
    if pa.types.is_struct(values.type):
        values = values.field(0)
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    sizes = length_fn(values).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // target_size
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(values)]
    )
