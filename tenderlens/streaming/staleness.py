"""Staleness alerts for datasets whose mirror has stopped updating."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.functions.files import dataset_of
from tenderlens.sinks.layouts import PARQUET
from tenderlens.storage.folders import Folder
from tenderlens.storage.versions import Versions
from tenderlens.streaming.runner import run_available_now

STALENESS_THRESHOLD_DAYS = 40
DAYS_SCHEMA = (
    "dataset string, day date, first_commit timestamp_ntz, last_commit timestamp_ntz"
)
ALERTS_SCHEMA = "dataset string, quiet_from timestamp_ntz, quiet_until timestamp_ntz, quiet_days int"


def update_active_days(state_df: DataFrame, commits_df: DataFrame) -> DataFrame:
    """Merge new commits into the first and last commit timestamps per dataset and day.

    These are enough to detect gaps of a day or more, so the stream keeps no other state.
    """
    committed_at = F.col("committed_at")
    incoming_df = commits_df.select(
        dataset_of(F.col("path")), committed_at.cast("date"), committed_at, committed_at
    )
    return (
        state_df.union(incoming_df)
        .groupBy("dataset", "day")
        .agg(
            F.min("first_commit").alias("first_commit"),
            F.max("last_commit").alias("last_commit"),
        )
    )


def find_commit_gaps(
    active_days_df: DataFrame, threshold_days: int = STALENESS_THRESHOLD_DAYS
) -> DataFrame:
    """Return gaps longer than `threshold_days` in the output of `update_active_days`.

    Open gaps are measured up to the latest commit across all datasets. The window holds one row
    per calendar day, regardless of how many commits a dataset has.
    """
    if threshold_days < 1:
        raise ValueError("the limit must be at least one day")
    latest_commit = active_days_df.select(F.max("last_commit")).scalar()
    dataset_window = Window.partitionBy("dataset").orderBy("day")
    gaps_df = active_days_df.select(
        "dataset",
        F.col("last_commit").alias("quiet_from"),
        F.lead("first_commit").over(dataset_window).alias("quiet_until"),
    ).withColumn(
        "length", F.coalesce("quiet_until", latest_commit) - F.col("quiet_from")
    )
    return (
        gaps_df.filter(F.col("length") > F.make_dt_interval(F.lit(threshold_days)))
        .withColumn("quiet_days", F.extract(F.lit("DAY"), "length"))
        .drop("length")
    )


def monitor_mirror_staleness(
    commits_df: DataFrame, root: Folder, threshold_days: int = STALENESS_THRESHOLD_DAYS
) -> DataFrame:
    """Update the alerts table from a stream of commits and return it.

    Each batch writes a full snapshot of the alerts, so a late commit can split or retract an
    alert and no alert is duplicated.
    """
    versions = Versions(root / "watch")

    def read_latest(table_name: str, schema: str) -> DataFrame:
        folders = [folder / table_name for folder in versions.folders()[-1:]]
        return PARQUET.read_all(root.spark, folders, schema)

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in versions:
            return
        with versions.commit(batch_id) as staging_dir:
            active_days_df = PARQUET.store(
                update_active_days(read_latest("days", DAYS_SCHEMA), batch_df),
                staging_dir / "days",
            )
            PARQUET.write(
                find_commit_gaps(active_days_df, threshold_days), staging_dir / "alerts"
            )

    run_available_now(commits_df.select("path", "committed_at"), root, update_alerts)
    return read_latest("alerts", ALERTS_SCHEMA)
