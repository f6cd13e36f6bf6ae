"""Run vectorized code over a DataFrame in Arrow batches of bounded size."""

from __future__ import annotations

import ctypes
import itertools
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from caregrade.llm.settings import BATCH_BYTES, limit_batch_bytes

_GROUPS_PER_TASK = 4


def add_columns(
    df: DataFrame,
    schema: str,
    init_task: Callable[[], Callable[..., Iterable[dict]]],
    *inputs: Column | str,
) -> DataFrame:
    """Add the columns of ``schema`` to every row, replacing existing columns of the same name.

    ``init_task`` runs once per task and returns a function that maps the Arrow arrays of
    ``inputs`` to one dict per row. Only the inputs leave the JVM, and nothing is shuffled.
    """
    limit_batch_bytes(df.sparkSession)
    struct = DataType.fromDDL(schema)
    arrow_struct = to_arrow_type(struct)

    def compute_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        compute = init_task()
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            yield pa.array(list(compute(*arrays)), arrow_struct)

    def run_task(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        return _release_memory_after(compute_batches(batches))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    udf = arrow_udf(run_task, struct).asNondeterministic()
    result_column = temp_column_name()
    fields = {name: col(result_column)[name] for name in struct.names}
    return (
        df.withColumn(result_column, udf(*inputs))
        .withColumns(fields)
        .drop(result_column)
    )


def map_batches(
    df: DataFrame,
    schema: str,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
) -> DataFrame:
    """Apply ``compute`` to each partition; it yields output batches as dicts of columns."""
    limit_batch_bytes(df.sparkSession)
    arrow_schema = to_arrow_schema(schema)

    def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _release_memory_after(
            pa.record_batch(columns, arrow_schema) for columns in compute(batches)
        )

    return df.mapInArrow(run_task, schema)


def map_groups(
    df: DataFrame,
    sort_columns: Sequence[str],
    schema: str,
    compute: Callable[[int, Iterator[pa.RecordBatch]], Iterable[dict]],
    num_groups: int = 1,
) -> DataFrame:
    """Group by the first of ``sort_columns``, an integer, and stream each group to ``compute``.

    Each group arrives sorted by ``sort_columns`` and in batches of bounded size, so it need not
    fit in memory. ``num_groups`` is passed to :func:`repartition_by_group`.
    """

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys, starts, sizes = np.unique(
                batch[sort_columns[0]], return_index=True, return_counts=True
            )
            yield from zip(keys.tolist(), map(batch.slice, starts, sizes), strict=True)

    def compute_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for key, group in itertools.groupby(
            split_by_key(batches), key=lambda item: item[0]
        ):
            yield from compute(key, _coalesce_batches(batch for _, batch in group))

    sorted_df = repartition_by_group(
        df, sort_columns[0], num_groups
    ).sortWithinPartitions(*sort_columns)
    return map_batches(sorted_df, schema, compute_groups)


def repartition_by_group(df: DataFrame, key: str, num_groups: int) -> DataFrame:
    """Repartition about ``num_groups`` large groups by ``key``, aiming for at most a few per task."""
    num_partitions = num_groups // _GROUPS_PER_TASK
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartition(num_partitions, key)
        if num_partitions > shuffle_partitions
        else df.repartition(key)
    )


def to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema to an Arrow schema."""
    return pa.schema(to_arrow_type(DataType.fromDDL(schema)))


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def whole_text(column: str) -> Column:
    """Return a text column with nulls as empty strings and any malformed UTF-8 replaced."""
    return coalesce(make_valid_utf8(col(column)), lit(""))


def row_id_column() -> Column:
    """Return an ``identity`` key for a document's row, even if its id is null or duplicated."""
    return F.struct("doc_id", xxhash64("text").alias("text_hash")).alias("identity")


def iter_text_blocks(
    texts: pa.Array, max_bytes: int = 2**20, max_rows: int = 4096
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts; a text over ``max_bytes`` gets its own slice."""
    for start, stop in iter_slice_bounds(
        pc.binary_length(texts).to_numpy(), max_bytes, max_rows
    ):
        yield texts[start:stop]


def iter_slice_bounds(
    sizes: np.ndarray, max_size: int, max_rows: int
) -> Iterator[tuple[int, int]]:
    """Yield slice bounds within both limits; a row over ``max_size`` gets its own slice."""
    row_offsets = offsets(sizes)
    start = 0
    while start < len(sizes):
        max_stop = (
            int(
                np.searchsorted(
                    row_offsets, row_offsets[start] + max_size, side="right"
                )
            )
            - 1
        )
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield start, stop
        start = stop


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment, given the segment lengths."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return starts.repeat(lengths) + segment_positions(lengths)


def _release_memory_after(results: Iterable) -> Iterator:
    """Yield a task's results, then release its freed memory to the operating system.

    Python workers are reused across tasks. Without this, each idle worker's allocators retain
    roughly its peak memory usage, all of which counts against the executor.
    """
    yield from results
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches that Spark split by row count until they reach ``BATCH_BYTES``."""
    pending, pending_bytes = [], 0
    for batch in batches:
        if pending_bytes >= BATCH_BYTES:
            yield pa.concat_batches(pending)
            pending, pending_bytes = [], 0
        pending.append(batch)
        pending_bytes += batch.nbytes
    yield pa.concat_batches(pending)
