"""Read input tables, each stored as a `<name>.parquet` file or folder in one data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tenderlens.schema import TABLES
from tenderlens.storage.folders import Folder

# Process a backlog in micro-batches of this size, so an interruption loses at most one batch.
DEFAULT_BATCH_BYTES = 256 << 30

_ROW_GROUP_BYTES = 128 << 20
_TINY_TABLE_BYTES = 4 << 20
_RUN_ROWS = 2048


def table_folder(spark: SparkSession, data_dir: str, name: str) -> Folder:
    """Return the storage location of a table."""
    return Folder(spark, data_dir) / f"{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema.

    Each row group is read by a single task. For expensive per-row work, set `spread` to
    repartition a table with too few row groups across all cores. Larger tables are not shuffled.
    """
    table = table_folder(spark, data_dir, name)
    df = spark.read.schema(TABLES[name]).parquet(table.path)
    return _repartition_for_cores(df, table) if spread else df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Check whether the table exists in the data folder."""
    return table_folder(spark, data_dir, name).exists()


def read_optional_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table with `read_table`, or return an empty DataFrame if it does not exist."""
    if not has_table(spark, data_dir, name):
        return empty_table(spark, TABLES[name])
    return read_table(spark, data_dir, name, spread)


def file_stream(
    spark: SparkSession, schema: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataStreamReader:
    """Create a streaming file reader.

    Overrides `maxFileAge`, since by default Spark skips files over a week older than the newest.
    """
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    spread: bool = False,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Return the streaming equivalent of `read_table`. Each micro-batch has at least one file."""
    # A streaming source cannot take a plain path to a single file, but a glob matches a file or folder.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    df = file_stream(spark, TABLES[name], batch_bytes).parquet(pattern)
    return (
        _repartition_for_cores(df, table_folder(spark, data_dir, name))
        if spread
        else df
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so it can prune joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def needs_repartition(table: Folder) -> bool:
    """Check whether a table is big enough to parallelize but has too few row groups for the cores."""
    num_files, total_bytes = table.usage() if table.exists() else (0, 0)
    num_cores = table.spark.sparkContext.defaultParallelism
    return (
        total_bytes >= _TINY_TABLE_BYTES
        and max(num_files, total_bytes / _ROW_GROUP_BYTES) * 2 < num_cores
    )


def _repartition_for_cores(rows: DataFrame, table: Folder) -> DataFrame:
    if not needs_repartition(table):
        return rows
    num_cores = table.spark.sparkContext.defaultParallelism
    # Distribute rows that hold whole files individually. Keep other rows in contiguous chunks, so
    # a write partitioned by source file still produces few output files.
    rows_per_chunk = 1 if "content" in rows.columns else _RUN_ROWS
    chunk_id = F.floor(F.col("_metadata.row_index") / rows_per_chunk)
    return rows.withColumn("run", chunk_id).repartition(num_cores, "run").drop("run")
