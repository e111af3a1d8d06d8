"""Helpers for adding result columns to a DataFrame while preserving its other columns."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.operators.joins import join_lookup


def document_key() -> Column:
    """Build a non-null join key that distinguishes documents even with null or duplicate IDs."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row however often lambdas reference it."""
    return F.transform(F.array(value), func)[0]


def nest_row(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns`, and nest all input columns in a `row` struct to avoid name collisions."""
    return df.select(*columns, F.struct("*").alias("row"))


def unnest_row(df: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Flatten the `row` struct and add `new_columns`, overwriting columns with the same names."""
    original_columns = {
        name.lower() if name.lower() in new_columns else name: F.col("row")[name]
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            column.alias(name)
            for name, column in (original_columns | dict(new_columns)).items()
        )
    )


def join_results(
    docs: DataFrame, results: DataFrame, new_columns: Mapping[str, Column]
) -> DataFrame:
    """Left join `results` on the document `key`, and add `new_columns` to every document.

    The new columns may reference both the document's `row` struct and the result columns.
    """
    return unnest_row(
        join_lookup(nest_row(docs, document_key()), results, "key", "left"), new_columns
    )
