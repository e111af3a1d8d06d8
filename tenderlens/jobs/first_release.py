"""Job wrappers with cutoffs pinned to the first public release, `v0.1.0`.

Use these to audit and reproduce that release. For other releases, call the underlying jobs.
"""

from pyspark.sql import DataFrame, SparkSession

from tenderlens.jobs import builds, gold, lake, signals

# The release cutoff timestamp, the first delta after the cutoff, and the year of the release.
CUT_AT = "2026-08-15 00:00:00"
NEXT_DELTA = "20260901"
YEAR = 2026


def manifest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files added or changed since the first release."""
    return lake.manifest_changes(spark, data_dir, since=CUT_AT)


def bronze_cache_refresh(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Seed a bronze cache as of the first release, then refresh it incrementally."""
    return builds.bronze_cache_refresh(spark, data_dir, out, since=CUT_AT)


def publish_release(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the first release if no release exists, then publish the current one."""
    return builds.publish_release(spark, data_dir, out, first_release_at=CUT_AT)


def reproduce_past_release(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rebuild the contracts of the first release."""
    return builds.reproduce_past_release(spark, data_dir, out, at=CUT_AT)


def release_changelog(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the contracts added or changed since the first release."""
    return gold.release_changelog(spark, data_dir, out, first_delta=NEXT_DELTA)


def predict_missing_cpv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing CPV divisions, training on the complete years before the first release."""
    return signals.predict_missing_cpv(spark, data_dir, holdout_from=YEAR)


def expected_lot_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare new lot amounts with similar lots from the complete years before the first release."""
    return signals.expected_lot_amount(spark, data_dir, score_from=YEAR)
