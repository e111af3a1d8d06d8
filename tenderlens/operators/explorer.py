"""Explorer queries over raw lot rows, exactly as published by the portal."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.values import to_amount
from tenderlens.schema import AMOUNT, AUTHORITY_NAME, LOT_COLUMNS, PROCEDURE, SECTION


def row_count(lots: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return lots.agg(F.count("*").alias("n_rows"))


def top_procedures(lots: DataFrame, k: int = 10) -> DataFrame:
    """Return the top k procedure types by row count."""
    counts = lots.groupBy(PROCEDURE).agg(F.count("*").alias("lots"))
    return counts.orderBy(F.desc("lots"), F.asc_nulls_last(PROCEDURE)).limit(k)


def top_authorities(lots: DataFrame, section: str, k: int = 10) -> DataFrame:
    """Return the top k authority names in a regional section by total value, in whole euros."""
    euros = F.round(F.sum(to_amount(F.col(AMOUNT))))
    return (
        lots.filter(F.col(SECTION) == section)
        .groupBy(F.col(AUTHORITY_NAME).alias("authority"))
        .agg(euros.cast("double").alias("euros"), F.count("*").alias("lots"))
        .orderBy(F.desc_nulls_last("euros"), F.asc_nulls_last("authority"))
        .limit(k)
    )


def content_counts(lots: DataFrame) -> DataFrame:
    """Count rows, non-null cells and characters per file to detect data loss in a copy."""
    return lots.groupBy("src").agg(
        F.count("*").alias("n_rows"),
        reduce(add, map(F.count, LOT_COLUMNS)).alias("filled_cells"),
        F.sum(F.length(F.concat_ws("", *LOT_COLUMNS))).alias("n_chars"),
    )
