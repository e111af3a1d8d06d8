"""Silver contracts: merge all versions of a lot into one current row.

Deltas sometimes null out a value present in an older file, so the merge works field by field.
Each field takes its latest non-null value by file order, breaking ties by the greatest value.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.files import file_order, src_from_file_order
from tenderlens.functions.lots import is_main_row
from tenderlens.functions.measures import latest_non_null
from tenderlens.functions.text import holds
from tenderlens.functions.values import is_cig
from tenderlens.operators.joins import join_lookup
from tenderlens.schema import CATEGORY, LOT_FIELDS, MAIN_FLAG, lot_type, text_schema


def get_lot_fields(df: DataFrame) -> list[str]:
    """Return the non-key lot columns present in the DataFrame."""
    return [name for name in df.columns if name in LOT_FIELDS]


def last_src() -> Column:
    """Return an aggregate for a group's latest source file. Requires a `file_order` column."""
    return src_from_file_order(F.max("file_order")).alias("last_src")


def select_merge_columns(lots: DataFrame, fields: Collection[str]) -> DataFrame:
    """Select only the columns required to merge the given fields."""
    required = {"cig", MAIN_FLAG, "src", *fields}
    return lots.select([name for name in lots.columns if name in required])


def versions(bronze: DataFrame) -> DataFrame:
    """Return the merge input: main rows with a well-formed key, with `file_order` added."""
    valid_rows = bronze.filter(is_main_row() & is_cig(F.col("cig")))
    return valid_rows.withColumn("file_order", file_order(F.col("src")))


def merge_contracts(bronze: DataFrame) -> DataFrame:
    """Merge typed rows into one row per lot, with the input's lot columns and `last_src`."""
    fields = [
        latest_non_null(name, "file_order")["value"].alias(name)
        for name in get_lot_fields(bronze)
    ]
    return versions(bronze).groupBy("cig").agg(*fields, last_src())


def tracked_schema(fields: Collection[str]) -> str:
    """Return the DDL schema of the table that `merge_into` maintains for the given fields."""
    names = [name for name in LOT_FIELDS if name in fields or name == MAIN_FLAG]
    fields_ddl = ", ".join(f"{name} {lot_type(name)}" for name in names)
    return f"cig string, {fields_ddl}, last_src string, origins struct<{text_schema(names)}>"


def merge_into(stored: DataFrame, bronze: DataFrame) -> DataFrame:
    """Upsert typed rows into stored contracts, regardless of file arrival order.

    The `origins` struct tracks the `file_order` of each current value, so a late-arriving row from
    an older file fills nulls but never overwrites a newer value.
    """
    fields = get_lot_fields(bronze)
    incoming = versions(bronze).select(
        "cig", *fields, "file_order", F.lit(None).alias("origins")
    )
    existing = stored.select("cig", *fields, file_order(F.col("last_src")), "origins")
    latest_values = [
        latest_non_null(name, f"coalesce(origins.{name}, file_order)").alias(name)
        for name in fields
    ]
    values = [f"{name}.value AS {name}" for name in fields]
    origins = ", ".join(f"{name}.order AS {name}" for name in fields)
    return (
        incoming.union(existing)
        .groupBy("cig")
        .agg(*latest_values, last_src())
        .selectExpr("cig", *values, "last_src", f"struct({origins}) AS origins")
    )


def find_excluded_lots(bronze: DataFrame) -> DataFrame:
    """Return the keys excluded from the contracts table, with the `reason` and row count."""
    key_counts = bronze.groupBy("cig").agg(
        F.count("*").alias("n_rows"), F.count_if(is_main_row()).alias("main_rows")
    )
    reason = F.when(~holds(is_cig(F.col("cig"))), "bad cig").when(
        F.col("main_rows") == 0, "no main row"
    )
    return key_counts.select("cig", reason.alias("reason"), "n_rows").dropna(
        subset="reason"
    )


def category_bridge(bronze: DataFrame, contracts: DataFrame) -> DataFrame:
    """Build the lot-category bridge table from all rows, flagging the current category as main."""
    categories = (
        bronze.filter(is_cig(F.col("cig")))
        .select("cig", F.col(CATEGORY).alias("cpv8"))
        .dropna()
        .distinct()
    )
    return join_lookup(
        categories, contracts.select("cig", CATEGORY), "cig", "left"
    ).select("cig", "cpv8", F.col("cpv8").eqNullSafe(F.col(CATEGORY)).alias("is_main"))
