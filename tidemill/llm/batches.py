"""Run NumPy code on Arrow batches, in slices small enough to bound worker memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemill.scratch import unique_name
from tidemill.session import get_shuffle_partitions

ColumnBatch = Mapping[str, np.ndarray | pa.Array | list]

SLICE_SIZE = 1 << 19
MAX_BATCH_BYTES = 6 << 20
_OUTPUT_BATCH_ROWS = 8192


def flatten_with_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated string bytes or list elements, and the row offsets. Nulls are treated as empty."""
    if pa.types.is_list(values.type):
        lengths = pc.list_value_length(values).fill_null(0).to_numpy()
        return values.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
            lengths
        )
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and row offsets. Inverse of :func:`flatten_with_offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(elements: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from elements and row offsets. Inverse of :func:`flatten_with_offsets`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), elements)


def expand_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the half-open ranges ``[start, stop)``."""
    offsets = lengths_to_offsets(stops - starts)
    return np.repeat(starts - offsets[:-1], stops - starts) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of each row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def iter_slices(values: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Split a string or list array into row slices of about ``slice_size`` bytes or elements.

    A struct array is measured by its first field.
    """
    values = values.field(0) if pa.types.is_struct(values.type) else values
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    starts = lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1]
    return (
        slice(*bounds)
        for bounds in pairwise([*find_run_starts(starts // slice_size), len(values)])
    )


def _limit_arrow_batch_bytes(df: DataFrame) -> DataFrame:
    """Lower the Arrow batch size limit unless the session already sets one.

    Spark defaults to 64 MB, and a task holds several copies of a batch at once.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    conf = df.sparkSession.conf
    conf.set(conf_key, conf.get(conf_key, None) or str(MAX_BATCH_BYTES))
    return df


def _to_record_batch(columns: ColumnBatch, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def append_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], ColumnBatch],
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to slices of ``input_col`` (see :func:`iter_slices`).

    All other columns stay in the JVM.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_to_slices(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in arrays:
            for row_slice in iter_slices(values, slice_size):
                yield _to_record_batch(
                    func(values[row_slice]), arrow_schema
                ).to_struct_array()

    result_col = unique_name("result")
    result_df = _limit_arrow_batch_bytes(df).withColumn(
        result_col, F.arrow_udf(apply_to_slices, spark_schema)(input_col)
    )
    return (
        result_df.drop(*spark_schema.names)
        .select("*", f"{result_col}.*")
        .drop(result_col)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields named columns, combining small outputs into larger batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_to_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows, buffered_bytes = [], 0, 0
        for columns in func(batch for batch in batches if len(batch)):
            buffer.append(batch := _to_record_batch(columns, arrow_schema))
            buffered_rows = buffered_rows + max(len(batch), 1)
            buffered_bytes = buffered_bytes + batch.get_total_buffer_size()
            if buffered_rows >= _OUTPUT_BATCH_ROWS or buffered_bytes >= SLICE_SIZE:
                yield pa.concat_batches(buffer)
                buffer, buffered_rows, buffered_bytes = [], 0, 0
        if buffer:
            yield pa.concat_batches(buffer)

    return _limit_arrow_batch_bytes(df).mapInArrow(apply_to_batches, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], ColumnBatch],
    schema: str,
    *sort_cols: str,
) -> DataFrame:
    """Group by the integer ``keys`` and apply ``func`` to each group, sorted by ``sort_cols``.

    The caller must bound the group size. Unlike ``applyInArrow``, this transfers many small groups in one batch.
    """

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        group_chunks, current_key = [], None
        for batch in batches:
            key_columns = [batch[key].to_numpy() for key in keys]
            for start, stop in pairwise([*find_run_starts(*key_columns), len(batch)]):
                group_key = [column[start] for column in key_columns]
                if group_chunks and group_key != current_key:
                    yield func(pa.concat_batches(group_chunks))
                    group_chunks = []
                group_chunks.append(batch[start:stop])
                current_key = group_key
        if group_chunks:
            yield func(pa.concat_batches(group_chunks))

    partitioned_df = df.repartition(get_shuffle_partitions(df), *keys)
    return map_batches(
        partitioned_df.sortWithinPartitions(*keys, *sort_cols), apply_to_groups, schema
    )
