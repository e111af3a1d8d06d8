"""Streaming jobs. Each run ingests the files that arrived since the last run for the same `out`."""

from pyspark.sql import DataFrame, SparkSession

from tenderlens.jobs.inputs import read_lake
from tenderlens.operators.reshape import headline_view
from tenderlens.session import wide_rows
from tenderlens.sources.lake_files import stream_files
from tenderlens.sources.tables import stream_table
from tenderlens.storage.workspace import resolve_output_folder
from tenderlens.streaming import archives, contracts, staleness


@wide_rows
def stream_new_archives(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Ingest each new archive into bronze exactly once and return the full ingestion ledger.

    Watches both the `raw_files` table and the data folder's `lake`; either may appear later.
    """
    lake_root = read_lake(spark, data_dir).root
    raw_files_df = stream_table(spark, data_dir, "raw_files", spread=True)
    bronze = archives.ingest_archives(
        raw_files_df, lake_root, resolve_output_folder(spark, out)
    )
    return bronze.ledger().select("path", "status", "layout", "n_rows", "euros")


@wide_rows
def stream_silver_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert incoming lot rows into the contracts table, handling out-of-order files."""
    lots_df = stream_table(spark, data_dir, "lots", spread=True)
    return headline_view(
        contracts.upsert_contracts(lots_df, resolve_output_folder(spark, out)),
        "last_src",
    )


def stream_authority_totals(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update yearly totals per authority as new lots and corrections arrive."""
    lots_df = stream_table(spark, data_dir, "lots", spread=True)
    return contracts.maintain_authority_totals(
        lots_df, resolve_output_folder(spark, out)
    )


def stream_winner_lot_match(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Match winners to lots regardless of arrival order, and flag unmatched records."""
    lots_df, winners_df = (
        stream_table(spark, data_dir, name) for name in ("lots", "winners")
    )
    return contracts.match_winners(
        lots_df, winners_df, resolve_output_folder(spark, out)
    )


def stream_mirror_staleness(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    days: int = staleness.STALENESS_THRESHOLD_DAYS,
) -> DataFrame:
    """Report every period longer than `days` days in which a mirrored dataset was not updated."""
    commits_df = stream_table(spark, data_dir, "mirror_files")
    return staleness.monitor_mirror_staleness(
        commits_df, resolve_output_folder(spark, out), days
    )
