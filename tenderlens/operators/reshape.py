"""Helpers to union and unpivot DataFrames and to condense wide lot rows for display."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens import schema

HEADLINE_COLUMNS = (
    "cig",
    schema.TITLE,
    schema.AMOUNT,
    schema.PUBLISHED,
    schema.PROCEDURE,
    schema.AUTHORITY_CODE,
    schema.MONTH,
    schema.CATEGORY,
    schema.MAIN_FLAG,
    schema.OUTCOME,
)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cells(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot `columns` into (`column_name`, `value`) rows, including nulls."""
    return df.unpivot(list(keep), list(columns), "column_name", "value")


def fill_missing_column_stats(
    stats: DataFrame, columns: Sequence[str], counts: list[str] | None = None
) -> DataFrame:
    """Return stats by `column_name` for each of `columns`, filling missing counts with 0."""
    column_names = stats.sparkSession.tvf.explode(F.lit(list(columns))).toDF(
        "column_name"
    )
    return column_names.join(stats, "column_name", "left").fillna(0, counts)


def headline_view(lots: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ten lot columns for display, concatenating the other 51 with `|` as `other_fields`."""
    other_cols = [name for name in schema.LOT_COLUMNS if name not in HEADLINE_COLUMNS]
    string_values = F.array(*[F.col(name).cast("string") for name in other_cols])
    other_fields = F.array_join(string_values, "|", "").alias("other_fields")
    return lots.select(*HEADLINE_COLUMNS, other_fields, *extra_cols)
