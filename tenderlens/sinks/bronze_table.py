"""The typed lot table, partitioned by source file so each file can be reloaded independently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderlens.sinks.layouts import BY_SOURCE_FILE
from tenderlens.sources.tables import empty_table
from tenderlens.storage.folders import Folder
from tenderlens.storage.versions import Versions


def load_files(df: DataFrame, root: Folder) -> None:
    """Replace the `src` partitions present in `df`, leaving other partitions unchanged."""
    with Versions(root).commit() as staging:
        BY_SOURCE_FILE.write(df, staging)


def read_loaded_files(root: Folder, schema: StructType | str) -> DataFrame:
    """Read the latest version of each `src` partition."""
    latest_partitions = {
        name: version / name
        for version in Versions(root).folders()
        for name in version.names()
    }
    if not latest_partitions:
        return empty_table(root.spark, schema)
    reader = root.spark.read.schema(schema).option("basePath", root.path)
    df = reader.parquet(*[folder.path for folder in latest_partitions.values()])
    return df.drop("version").withColumn("src", F.coalesce("src", F.lit("")))
