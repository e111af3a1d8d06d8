"""Field-level lineage and change history of contracts across source files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.functions.files import src_from_file_order
from tenderlens.functions.measures import sum_if
from tenderlens.operators.contracts import get_lot_fields, last_src, versions
from tenderlens.operators.reshape import fill_missing_column_stats
from tenderlens.schema import MAIN_FLAG
from tenderlens.storage.workspace import materialize


def build_provenance(bronze: DataFrame) -> DataFrame:
    """Return each lot's first and last file, file count, and source file of each current value."""
    fields = [name for name in get_lot_fields(bronze) if name != MAIN_FLAG]
    file_order = F.col("file_order")
    per_file = (
        versions(bronze)
        .groupBy("cig", "file_order")
        .agg(*[F.bool_or(F.col(name).isNotNull()).alias(name) for name in fields])
    )
    return per_file.groupBy("cig").agg(
        src_from_file_order(F.min(file_order)).alias("first_src"),
        last_src(),
        F.count("*").alias("n_files"),
        *[
            src_from_file_order(F.max(F.when(F.col(name), file_order))).alias(
                f"{name}_src"
            )
            for name in fields
        ],
    )


def count_retained_values(bronze: DataFrame) -> DataFrame:
    """Count, per field, the lots with a value and how many of them lack it in their latest file.

    Shuffles a bitmask of non-null fields instead of the values.
    """
    fields = get_lot_fields(bronze)
    non_null_mask_sql = " + ".join(
        f"nvl2({name}, {1 << bit}L, 0L)" for bit, name in enumerate(fields)
    )
    mask_counts = (
        versions(bronze)
        .groupBy("cig", "file_order")
        .agg(F.bit_or(F.expr(non_null_mask_sql)).alias("known"))
        .groupBy("cig")
        .agg(
            F.bit_or("known").alias("ever"),
            F.max_by("known", "file_order").alias("last"),
        )
        .groupBy("ever", "last")
        .agg(F.count("*").alias("lots"))
    )
    in_any_file, in_latest_file = (
        F.bit_get(mask, "bit") == 1 for mask in ("ever", "last")
    )
    counts = (
        materialize(mask_counts)
        .select("*", F.posexplode(F.lit(fields)).alias("bit", "column_name"))
        .groupBy("column_name")
        .agg(
            sum_if(in_any_file, F.col("lots")).alias("filled"),
            sum_if(in_any_file & ~in_latest_file, F.col("lots")).alias("saved"),
        )
    )
    return fill_missing_column_stats(counts, fields)


def build_change_history(bronze: DataFrame) -> DataFrame:
    """Return one row for each time a later file changed a lot field's last non-null value.

    Rows are first aggregated by lot and file, so window partitions are bounded by the file count.
    """
    fields = [name for name in get_lot_fields(bronze) if name != MAIN_FLAG]
    per_file = (
        versions(bronze)
        .groupBy("cig", "file_order")
        .agg(*[F.max(name).cast("string").alias(name) for name in fields])
    )
    lot_window = Window.partitionBy("cig").orderBy("file_order")
    revisions = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.last(name, ignorenulls=True)
            .over(lot_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("old_value"),
            F.col(name).alias("new_value"),
        )
        for name in fields
    ]
    return (
        per_file.withColumn("revisions", F.array(*revisions))
        .select(
            "cig",
            src_from_file_order(F.col("file_order")).alias("src"),
            F.inline("revisions"),
        )
        .filter(F.col("old_value") != F.col("new_value"))
    )
