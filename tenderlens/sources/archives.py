"""Read zipped CSV files into DataFrames."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tenderlens.functions.files import is_archive, src_of_path
from tenderlens.schema import LAYOUTS
from tenderlens.sources import zips
from tenderlens.sources.lake_files import with_file_metadata
from tenderlens.sources.portal_csv import parse_record
from tenderlens.storage.workspace import broadcast_if_small, materialize

# Pickle the helper module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(zips)


def is_zip(content: Column) -> Column:
    """Check whether the content has a readable zip central directory, regardless of file name."""
    return F.arrow_udf(zips.are_zips, "boolean")(content)


def inspect_archives(files_df: DataFrame) -> DataFrame:
    """Return `is_zip`, `members`, `intact` and `usable` for each file, plus `header` if usable."""
    input_df = with_file_metadata(files_df).select("path", "content", "location")
    return input_df.mapInArrow(zips.inspect, from_arrow_schema(zips.INSPECTED))


@dataclass(frozen=True)
class UnpackedArchives:
    """File statuses and CSV records from a set of archives, staged in one splittable table."""

    staged: DataFrame

    def rows(self, layout: str) -> DataFrame:
        """Parse valid `lots` or `winners` records as strings, with `src`, `path` and `sha256`."""
        is_selected = (
            F.col("is_record") & F.col("problem").isNull() & (F.col("layout") == layout)
        )
        return self.staged.where(is_selected).select(
            parse_record(F.col("record"), LAYOUTS[layout]),
            src_of_path(F.col("path")).alias("src"),
            "path",
            "sha256",
        )

    def files(self) -> DataFrame:
        """Return one row per file, with either its `layout` or a rejection reason in `problem`."""
        return self.staged.where(~F.col("is_record")).select(
            "path", "sha256", "layout", "problem"
        )

    def rejected(self) -> DataFrame:
        """Return rejected records and files with their `problem`. `record` is null for files."""
        return self.staged.where(F.col("problem").isNotNull()).select(
            "path", "problem", "record"
        )


def unpack_archives(
    files_df: DataFrame, layouts: Collection[str] = tuple(LAYOUTS)
) -> UnpackedArchives:
    """Hash and decompress each archive once, and stage the records matching `layouts`.

    A zip member can only be decompressed by a single task. Staging its records lets downstream
    work be partitioned evenly without a shuffle, even when archive sizes are skewed. A file with
    a value in the optional `problem` column is reported with that problem and is not opened.
    """
    known_problem = F.col("problem") if "problem" in files_df.columns else F.lit(None)
    extension_problem = F.when(~is_archive(F.col("path")), "not named .zip")
    problem = F.coalesce(known_problem, extension_problem).alias("problem")
    candidates_df = with_file_metadata(files_df).select(
        "path", "sha256", problem, "content", "location"
    )
    layouts_by_header = {columns: layout for layout, columns in LAYOUTS.items()}
    unpack = partial(zips.unpack, layouts=layouts_by_header, wanted=set(layouts))
    staged_df = materialize(
        candidates_df.mapInArrow(unpack, from_arrow_schema(zips.UNPACKED))
    )
    retracted_df = staged_df.where("retracts").select(
        "path", F.lit(True).alias("is_record")
    )
    if not retracted_df.isEmpty():
        staged_df = staged_df.join(
            broadcast_if_small(retracted_df), retracted_df.columns, "left_anti"
        )
    return UnpackedArchives(staged_df)
