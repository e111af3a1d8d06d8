"""Jobs that profile each winners file separately."""

from pyspark.sql import DataFrame, SparkSession

from tenderlens.operators import winner_profile
from tenderlens.sources.tables import read_table, read_tables


def winners_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, lots, awards, tax codes and nulls in each winners file."""
    return winner_profile.overview(read_table(spark, data_dir, "winners"))


def winners_per_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of the number of winner rows per lot."""
    return winner_profile.winners_per_lot(read_table(spark, data_dir, "winners"))


def winner_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count winner rows by role and by entity type."""
    return winner_profile.label_counts(read_table(spark, data_dir, "winners"))


def code_kind_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of distinct tax codes by kind: company, person, repairable or other."""
    return winner_profile.code_kind_shares(read_table(spark, data_dir, "winners"))


def person_entity_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entity types of natural persons, who cannot be detected from that label alone."""
    return winner_profile.person_entity_types(read_table(spark, data_dir, "winners"))


def top_code_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common patterns of foreign and malformed tax codes, with values masked."""
    return winner_profile.top_code_shapes(read_table(spark, data_dir, "winners"))


def names_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of the number of distinct names per tax code."""
    return winner_profile.names_per_code(read_table(spark, data_dir, "winners"))


def joint_venture_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lots won by joint ventures with zero, one or multiple lead members."""
    return winner_profile.joint_venture_leads(read_table(spark, data_dir, "winners"))


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each winners file's lots found in the matching lot files, and those with no outcome."""
    return winner_profile.join_coverage(
        *read_tables(spark, data_dir, "winners", "lots")
    )
