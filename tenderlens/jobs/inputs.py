"""Readers for the data layers shared by jobs, derived from a data directory's input tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tenderlens.operators.awards import recipients
from tenderlens.operators.bronze import clean_winners, cast_lot_columns
from tenderlens.operators.contracts import select_merge_columns, merge_contracts
from tenderlens.schema import LOT_FIELDS
from tenderlens.sinks.lake import Lake
from tenderlens.sources.tables import has_table, read_optional_table, read_table
from tenderlens.storage.folders import Folder


def open_lake(root: Folder, data_dir: str, spread: bool = False) -> Lake:
    """Open the lake at `<root>/lake`, layered over any raw files and manifest in `data_dir`."""
    files = read_optional_table(root.spark, data_dir, "raw_files", spread)
    return Lake(
        root / "lake",
        files,
        read_optional_table(root.spark, data_dir, "manifest_lines"),
    )


def read_lake(spark: SparkSession, data_dir: str, spread: bool = False) -> Lake:
    """Read the raw files and manifest in `data_dir`, including anything added by later syncs."""
    lake = open_lake(Folder(spark, data_dir), data_dir, spread)
    tables_exist = [
        has_table(spark, data_dir, name) for name in ("raw_files", "manifest_lines")
    ]
    if not (any(tables_exist) or lake.root.exists()):
        raise FileNotFoundError(
            f"{data_dir} holds neither the tables of a lake nor a lake folder"
        )
    return lake


def read_bronze(
    spark: SparkSession, data_dir: str, fields: Collection[str] = LOT_FIELDS
) -> DataFrame:
    """Read typed lot rows with the given fields plus `cig`, the main-row flag and `src`."""
    return cast_lot_columns(
        select_merge_columns(read_table(spark, data_dir, "lots", spread=True), fields)
    )


def read_contracts(
    spark: SparkSession, data_dir: str, fields: Collection[str]
) -> DataFrame:
    """Read the given fields, merging each lot's versions into one current row."""
    return merge_contracts(read_bronze(spark, data_dir, fields))


def read_clean_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the winners table."""
    return clean_winners(read_table(spark, data_dir, "winners", spread=True))


def read_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per lot and recipient, excluding auxiliary firms and subcontractors."""
    return recipients(read_clean_winners(spark, data_dir))
