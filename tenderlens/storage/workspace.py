"""Working space under `spark.checkpoint.dir`, where data outlives the loss of any executor."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.session import default_setting
from tenderlens.storage.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Small row groups allow a single task's output to be read in parallel.
SCRATCH_ROW_GROUP_BYTES = 16 << 20

BROADCAST_LIMIT_BYTES = 256 << 20
_CELL_OVERHEAD_BYTES = 48

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_folder: ContextVar[Folder | None] = ContextVar("scratch_folder", default=None)


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the shared checkpoint folder. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tenderlens-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path) / "tenderlens"


def resolve_output_folder(spark: SparkSession, out: str | None) -> Folder:
    """Return the folder at `out`, defaulting to a unique path under the shared folder."""
    return (
        Folder(spark, str(out))
        if out
        else get_shared_folder(spark) / f"output-{uuid4().hex}"
    )


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect `materialize` output to a temporary folder that is deleted on exit."""
    with get_shared_folder(spark).temporary() as folder:
        token = _scratch_folder.set(folder)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the shared folder and read it back.

    This computes it once, truncates the lineage, gives the optimizer accurate size statistics and
    enables column pruning downstream.
    """
    return _write_and_reload(rows, _new_table_folder(rows.sparkSession))


def stored_result(steps: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to materialize its result and delete its intermediate tables."""

    @wraps(steps)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        result_folder = _new_table_folder(rows.sparkSession)
        with scratch(rows.sparkSession):
            return _write_and_reload(steps(rows, *args, **kwargs), result_folder)

    return wrapper


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether a materialized DataFrame's measured size is within the broadcast limit."""
    cell_bytes = [F.octet_length(F.col(name).cast("string")) for name in df.columns]
    row_bytes = sum(
        F.coalesce(size, F.lit(0)) + _CELL_OVERHEAD_BYTES for size in cell_bytes
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it is within the size limit.

    This avoids shuffling the much larger side of a join, such as file contents. Above the limit,
    the join falls back to a regular shuffle join.
    """
    return F.broadcast(df) if is_broadcastable(df) else df


def materialize_lookup(lookup_df: DataFrame) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if it is small enough."""
    return broadcast_if_small(materialize(lookup_df))


def _new_table_folder(spark: SparkSession) -> Folder:
    return (_scratch_folder.get() or get_shared_folder(spark)) / f"table-{uuid4().hex}"


def _write_and_reload(rows: DataFrame, table: Folder) -> DataFrame:
    # Enable shuffle file cleanup, since the files are not read again once the table is written.
    with default_setting(table.spark, _SHUFFLE_CLEANUP, "true"):
        rows.write.option("parquet.block.size", SCRATCH_ROW_GROUP_BYTES).parquet(
            table.path
        )
    return table.spark.read.schema(rows.schema).parquet(table.path)
