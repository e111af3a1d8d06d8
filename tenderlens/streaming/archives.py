"""Exactly-once ingestion of newly landed archives into the bronze layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.files import is_archive
from tenderlens.plans.bronze import Bronze, write_bronze
from tenderlens.sources import lake_files
from tenderlens.sources.archives import unpack_archives
from tenderlens.storage.folders import Folder
from tenderlens.storage.versions import Versions
from tenderlens.storage.workspace import broadcast_if_small
from tenderlens.streaming.runner import run_available_now


def ingest_archives(table_stream: DataFrame, lake: Folder, root: Folder) -> Bronze:
    """Ingest new files from a table stream and a lake folder into the bronze tables under `root`.

    Invalid files are quarantined. Previously ingested paths are skipped, even if a source
    redelivers them.
    """
    bronze_versions = Versions(root / "bronze")

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in bronze_versions:
            return
        if lake_files.has_files(lake):
            batch_df = _reconcile_with_listing(batch_df, lake_files.read_files(lake))
        if committed_dirs := bronze_versions.folders():
            batch_df = lake_files.exclude_stored_paths(
                batch_df, Bronze(root.spark, committed_dirs).table("files")
            )
        with bronze_versions.commit(batch_id) as staging_dir:
            write_bronze(
                unpack_archives(batch_df.filter(is_archive(F.col("path")))), staging_dir
            )

    files_df = lake_files.with_file_metadata(table_stream).unionByName(
        lake_files.stream_files(lake)
    )
    run_available_now(files_df, root, ingest_batch)
    return Bronze(root.spark, bronze_versions.folders())


def _reconcile_with_listing(batch_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Add the lake folder's empty files and drop table rows superseded by a file in that folder."""
    superseded_df = broadcast_if_small(
        listing_df.select("path", F.lit(True).alias("in_table"))
    )
    flagged_df = batch_df.withColumn("in_table", F.col("location").isNull())
    current_df = flagged_df.join(
        superseded_df, superseded_df.columns, "left_anti"
    ).drop("in_table")
    return current_df.unionByName(listing_df.filter(F.col("bytes") == 0))
