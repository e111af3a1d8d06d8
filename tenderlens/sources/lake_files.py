"""Expose raw files as one table, whether they are stored inline in a table or in a lake folder.

Each row has a `path`, its size in `bytes`, its `sha256`, and either the `content` or a `location`
from which tasks stream it. A file is read only if a query needs its hash or content.
"""

import math
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tenderlens.functions.files import content_hash
from tenderlens.schema import TABLES
from tenderlens.sources.tables import empty_table, file_stream
from tenderlens.storage import blobs
from tenderlens.storage.folders import Folder
from tenderlens.storage.workspace import broadcast_if_small, materialize

# Pickle `blobs` by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(blobs)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_BYTES_PER_TASK = 128 << 20
_DATASET_DEPTH = 2


def with_file_metadata(files: DataFrame) -> DataFrame:
    """Add `bytes`, `sha256` and a null `location` to rows that have only `path` and `content`."""
    if "location" in files.columns:
        return files
    content = F.col("content")
    metadata = {
        "bytes": F.length(content).cast("long"),
        "sha256": content_hash(content),
    }
    return files.withColumns({"location": F.lit(None).cast("string"), **metadata})


def has_files(root: Folder) -> bool:
    """Return whether the `<root>/raw` landing folder exists."""
    return (root / "raw").exists()


def read_files(root: Folder) -> DataFrame:
    """Read all files under `<root>/raw`, including empty ones, listing datasets in parallel."""
    spark = root.spark
    schema = from_arrow_schema(blobs.LISTED)
    if not has_files(root):
        return with_file_metadata(empty_table(spark, TABLES["raw_files"]))
    listing = materialize(
        spark.range(1, numPartitions=1)
        .select(F.lit((root / "raw").uri).alias("location"))
        .mapInArrow(partial(blobs.expand, depth=_DATASET_DEPTH), schema)
        .repartition(spark.sparkContext.defaultParallelism, "location")
        .mapInArrow(partial(blobs.expand, depth=math.inf), schema)
    )
    return _listing_to_files(repartition_by_bytes(listing, "location"), root)


def stream_files(root: Folder) -> DataFrame:
    """Streaming version of `read_files`. The folder does not need to exist yet.

    An empty file triggers a micro-batch but produces no row.
    """
    reader = file_stream(root.spark, _BINARY_FILE_SCHEMA)
    stream = reader.load((root / "{raw}").path, "binaryFile", recursiveFileLookup=True)
    listing = stream.select("path", "length", F.unix_micros("modificationTime"))
    return _listing_to_files(listing.toDF(*blobs.LISTED.names), root)


def exclude_stored_paths(files: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the files whose path is not already in `stored`."""
    return files.join(broadcast_if_small(stored.select("path")), "path", "left_anti")


def repartition_by_bytes(files: DataFrame, key: str) -> DataFrame:
    """Repartition by `key`, deriving the partition count from the files' total `bytes`."""
    num_partitions = (files.agg(F.sum("bytes")).first()[0] or 0) // _BYTES_PER_TASK + 1
    return files.repartition(num_partitions, key)


def _listing_to_files(listing: DataFrame, root: Folder) -> DataFrame:
    relative_path = F.substr(F.col("location"), F.lit(len(root.uri) + 2))
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    hash_udf = F.arrow_udf(
        lambda locations: blobs.hash_files(locations.to_pylist()), "string"
    )
    return listing.select(
        F.array_join(F.transform(F.split(relative_path, "/"), _unescape), "/").alias(
            "path"
        ),
        F.timestamp_add("microsecond", "changed_micros", epoch).alias("landed_at"),
        F.lit(None).cast("binary").alias("content"),
        "location",
        "bytes",
        hash_udf("location").alias("sha256"),
    )


def _unescape(name: Column) -> Column:
    escaped = F.when(name.startswith(blobs.ESCAPE), F.substr(name, F.lit(2)))
    return F.coalesce(F.try_url_decode(escaped), name)
