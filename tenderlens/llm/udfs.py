"""Helpers for running Python UDFs on executors with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from functools import wraps

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderlens.llm.arrays import run_offsets, slice_by_size
from tenderlens.session import default_setting

# Working memory is a small multiple of this many bytes or list items, or of the longest value.
SLICE_SIZE = 2 << 20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Kernel = Callable[[pa.Array], pa.Array]


def batch_size_limit(
    spark: SparkSession, max_bytes: int = SLICE_SIZE
) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches to about `max_bytes`, unless the session already has a limit.

    Both the executor and its Python workers retain the memory allocated for their largest batch.
    """
    return default_setting(spark, _MAX_BATCH_BYTES_KEY, str(max_bytes))


def set_batch_size_limit(spark: SparkSession, max_bytes: int) -> None:
    """Like `batch_size_limit`, but for the rest of the session, as lazy results require."""
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, str(max_bytes))


def in_small_batches[T](steps: Callable[..., T]) -> Callable[..., T]:
    """Decorate a DataFrame function to apply `batch_size_limit` to the jobs it runs eagerly."""

    @wraps(steps)
    def wrapper(df: DataFrame, *args, **kwargs) -> T:
        with batch_size_limit(df.sparkSession):
            return steps(df, *args, **kwargs)

    return wrapper


def apply_kernel(
    kernel: Kernel,
    input_col: Column | str,
    result_type: str,
    slice_size: int = SLICE_SIZE,
) -> Column:
    """Apply a kernel to a string or array column in slices, without splitting any value."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            kernel(batch[row_slice])
            for batch in batches
            for row_slice in _iter_slices(batch, slice_size)
        )

    return F.arrow_udf(process_batches, result_type)(input_col)


def with_kernel_columns(
    df: DataFrame,
    kernel: Kernel,
    input_col: Column | str,
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add or replace one column for each field of the kernel's struct output."""
    result = apply_kernel(kernel, input_col, schema, slice_size)
    return df.withColumns(
        {name: result[name] for name in StructType.fromDDL(schema).names}
    )


def cache_per_worker[S, T](
    spark: SparkSession, factory: Callable[[S], T], source: S
) -> Callable[[], T]:
    """Return a getter for use in tasks that computes `factory(source)` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"source": cloudpickle.dumps(source)})

    def get_or_create() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(
                cloudpickle.loads(broadcast.value["source"])
            )
        return broadcast.value["built"]

    return get_or_create


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices based on the size of a string or array column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in _iter_slices(batch[column])
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer key so that no group is split across batches."""
    buffered = []
    for batch in _releasing_memory(filter(len, batches)):
        last_group_start = run_offsets(batch[key].to_numpy())[-2]
        if last_group_start or buffered and buffered[0][key][0] != batch[key][0]:
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _iter_slices(values: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[slice]:
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return _releasing_memory(
        slice_by_size(length_fn(values).fill_null(0).to_numpy(), slice_size)
    )


def _releasing_memory[T](steps: Iterable[T]) -> Iterator[T]:
    """Yield each item of `steps`, releasing unused memory to the OS after each one.

    Arrow shares NumPy's allocator during iteration. Separate allocators would each retain their
    peak memory for the lifetime of the worker, which is reused by all later jobs.
    """
    original_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        for step in steps:
            yield step
            original_pool.release_unused()
            system_pool.release_unused()
    finally:
        pa.set_memory_pool(original_pool)
