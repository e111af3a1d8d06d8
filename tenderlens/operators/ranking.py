"""Rank rows without shuffling them to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.storage.workspace import materialize


def top_per_group(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top k rows per group, with a 1-based row number in `place`.

    Spark pushes the `row_number` limit down to each map task, before the shuffle, so even the
    largest group shuffles at most k rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(F.col("place") <= k)


def with_global_row_number(rows: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add a global 1-based row number as `place`. The ordering must have no ties.

    Range partitions are sorted in parallel, then offset by the row counts of preceding partitions.
    """
    partitioned = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {
        "range": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    indexed = materialize(partitioned.withColumns(id_cols))
    offset = F.sum(F.count("*")).over(Window.orderBy("range")) - F.max("place")
    with_offsets = indexed.join(
        indexed.groupBy("range").agg(offset.alias("shift")), "range"
    )
    return with_offsets.select(
        *rows.columns, (F.col("place") + F.col("shift")).alias("place")
    )
