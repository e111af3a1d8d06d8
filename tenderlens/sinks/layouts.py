"""Table storage layouts: file format, partitioning and sort order."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderlens.sources.tables import empty_table
from tenderlens.storage.folders import Folder
from tenderlens.storage.versions import Versions

ZSTD = {"compression": "zstd"}


@dataclass(frozen=True)
class Layout:
    """A file format with an optional string partition column and sort order.

    A sorted table is range-partitioned on all its sort columns, so that one large region
    or authority is written by many tasks. A `compact` table is rebalanced into few files.
    """

    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=lambda: ZSTD)
    split_by: str | None = None
    sort_by: Sequence[str] = ()
    compact: bool = False

    def write(self, df: DataFrame, folder: Folder) -> None:
        """Write `df` to a folder that must not already exist."""
        partition_cols = [self.split_by] if self.split_by else []
        if self.sort_by:
            sort_cols = [*partition_cols, *self.sort_by]
            df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        elif self.compact:
            df = df.hint("rebalance", *partition_cols)
        df.write.options(**self.options).partitionBy(*partition_cols).save(
            folder.path, self.format
        )

    def read(self, folder: Folder, schema: StructType | str) -> DataFrame:
        """Read a table written with this layout."""
        df = self.read_all(folder.spark, [folder], schema)
        if not self.split_by:
            return df
        # Empty partition values read back as null. Ours are never null, so restore empty strings.
        df = df.withColumn(self.split_by, F.coalesce(self.split_by, F.lit("")))
        return df.select(empty_table(folder.spark, schema).columns)

    def read_all(
        self, spark: SparkSession, folders: Sequence[Folder], schema: StructType | str
    ) -> DataFrame:
        """Read zero or more tables with the same schema into one DataFrame."""
        if not folders:
            return empty_table(spark, schema)
        paths = [folder.path for folder in folders]
        return spark.read.options(**self.options).load(paths, self.format, schema)

    def store(self, df: DataFrame, folder: Folder) -> DataFrame:
        """Write `df` and read it back from storage."""
        self.write(df, folder)
        return self.read(folder, df.schema)

    def save(self, df: DataFrame, root: Folder) -> DataFrame:
        """Commit `df` as the table's next version and read it back from storage."""
        versions = Versions(root)
        with versions.commit() as staging:
            self.write(df, staging)
        return self.read(versions.latest(), df.schema)


PARQUET = Layout()
BY_SOURCE_FILE = Layout(split_by="src")
REPORT = Layout(compact=True)
JSON_LINES = Layout(
    "json",
    options={
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
)
