"""Jobs that profile the lot files and compare deltas with earlier files."""

from pyspark.sql import DataFrame, SparkSession

from tenderlens.operators import deltas, lot_profile
from tenderlens.sources.tables import read_table


def file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts and publication date range of each lot file."""
    return lot_profile.file_summary(read_table(spark, data_dir, "lots"))


def format_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed keys, CPV codes, ISTAT codes and dates, plus encoding errors, per file."""
    return lot_profile.format_checks(read_table(spark, data_dir, "lots"))


def null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's null rate over the main rows of each lot file."""
    return lot_profile.null_rates(read_table(spark, data_dir, "lots"))


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top procedures, contract types, sectors, statuses and outcomes, with shares."""
    return lot_profile.category_shares(read_table(spark, data_dir, "lots"))


def amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile lot and tender amounts: invalid values, exact quantiles and extremes."""
    return lot_profile.amount_profile(read_table(spark, data_dir, "lots"))


def authority_code_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct tax codes by authority column and kind, with an example masked if personal."""
    return lot_profile.authority_code_profile(read_table(spark, data_dir, "lots"))


def main_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each lot has exactly one main row per file, as all counts and sums assume."""
    return lot_profile.main_row_audit(read_table(spark, data_dir, "lots"))


def cpv_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count CPV codes and missing descriptions by file and code format."""
    return lot_profile.cpv_anomalies(read_table(spark, data_dir, "lots"))


def placeholder_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count authorities with a placeholder tax code and the affected rows."""
    return lot_profile.placeholder_authorities(read_table(spark, data_dir, "lots"))


def delta_publication_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delta's lots by publication year and month to show the period it covers."""
    return deltas.publication_periods(read_table(spark, data_dir, "lots"))


def delta_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lots that each delta shares with each earlier delta."""
    return deltas.compute_delta_overlap(read_table(spark, data_dir, "lots"))


def field_diff_counts(
    spark: SparkSession, data_dir: str, delta: str | None = None
) -> DataFrame:
    """Count differences per column between a delta (the latest by default) and the other files."""
    return deltas.field_diff_counts(_split_lots_by_delta(spark, data_dir, delta))


def field_change_kinds(
    spark: SparkSession, data_dir: str, delta: str | None = None
) -> DataFrame:
    """Classify a delta's differences as added, removed, case-only, format-only or value changes."""
    return deltas.field_change_kinds(_split_lots_by_delta(spark, data_dir, delta))


def outcome_transitions(
    spark: SparkSession, data_dir: str, delta: str | None = None
) -> DataFrame:
    """Return the most frequent outcome transitions in a delta, including transitions to null."""
    return deltas.outcome_transitions(_split_lots_by_delta(spark, data_dir, delta))


def _split_lots_by_delta(
    spark: SparkSession, data_dir: str, delta: str | None
) -> DataFrame:
    lots = read_table(spark, data_dir, "lots")
    return deltas.flag_delta_rows(lots, delta or deltas.get_latest_delta(lots))
