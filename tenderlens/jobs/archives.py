"""Jobs that read the zip archives in the lake."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.functions.files import is_archive
from tenderlens.jobs.inputs import read_lake
from tenderlens.operators.manifest import schema_drift
from tenderlens.operators.reshape import headline_view
from tenderlens.plans import profiles
from tenderlens.sinks.layouts import PARQUET
from tenderlens.sources.archives import inspect_archives, unpack_archives
from tenderlens.sources.portal_csv import read_csv_folder
from tenderlens.storage.workspace import resolve_output_folder

log = logging.getLogger(__name__)


def validate_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw file's content to detect error pages and corrupt zips before a build."""
    return inspect_archives(read_lake(spark, data_dir, spread=True).files()).drop(
        "header"
    )


def archive_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift across archives: added, dropped or reordered columns."""
    return schema_drift(inspect_archives(_select_archives(spark, data_dir)))


def scan_lot_archives(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    all_columns: bool = False,
) -> DataFrame:
    """Load the zipped lot files as one all-text table; `out` lists what cannot be read.

    With `all_columns` the result can be stored as the `lots` table that other jobs read.
    """
    lots = _scan(spark, data_dir, out, "lots")
    return lots if all_columns else headline_view(lots, "src", "path")


def scan_winner_archives(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the zipped winner files as one all-text table; `out` lists what cannot be read."""
    return _scan(spark, data_dir, out, "winners")


def load_csv_folder(
    spark: SparkSession, data_dir: str, all_columns: bool = False
) -> DataFrame:
    """Load a directory of lot CSVs into one all-string table, tagging rows by source file."""
    lots = read_csv_folder(spark, data_dir)
    return lots if all_columns else headline_view(lots, "src")


def lot_profile_report(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    delta: str | None = None,
    archives: Sequence[str] = (),
) -> DataFrame:
    """Profile the lot archives, write a Markdown report and return its metrics.

    `delta` is the file to compare with the others (default: the latest delta).
    `archives` lists the lake paths to read (default: all).
    """
    selected = _select_archives(spark, data_dir, archives)
    return profiles.profile_lots(selected, resolve_output_folder(spark, out), delta)


def winner_profile_report(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    with_lots: bool = True,
    archives: Sequence[str] = (),
) -> DataFrame:
    """Profile the winner archives, write a Markdown report and return its metrics.

    `with_lots` also reads the lot archives to measure how many of the winners' lots they contain.
    `archives` lists the lake paths to read, for both winners and lots (default: all).
    """
    selected = _select_archives(spark, data_dir, archives)
    lot_archives = selected if with_lots else None
    return profiles.profile_winners(
        selected, resolve_output_folder(spark, out), lot_archives
    )


def _select_archives(
    spark: SparkSession, data_dir: str, paths: Sequence[str] = ()
) -> DataFrame:
    files = (
        read_lake(spark, data_dir, spread=True)
        .files()
        .filter(is_archive(F.col("path")))
    )
    if not paths:
        return files
    selected = files.filter(F.col("path").isin(*paths))
    if missing_paths := set(paths) - {
        row.path for row in selected.select("path").collect()
    }:
        raise FileNotFoundError(
            f"the lake holds no archive at {', '.join(sorted(missing_paths))}"
        )
    return selected


def _scan(
    spark: SparkSession, data_dir: str, out: str | None, layout: str
) -> DataFrame:
    unpacked = unpack_archives(_select_archives(spark, data_dir), [layout])
    quarantine = resolve_output_folder(spark, out) / "quarantine"
    if rejected_count := PARQUET.save(unpacked.rejected(), quarantine).count():
        log.error(
            "%d archives or records cannot be read; see %s",
            rejected_count,
            quarantine.path,
        )
    return unpacked.rows(layout).drop("sha256")
