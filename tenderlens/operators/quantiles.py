"""Exact and approximate quantiles of amounts, without shuffling a group to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.functions.measures import integer_divide
from tenderlens.storage.workspace import materialize

PERCENTS = (50, 90, 99)

# A KLL sketch of this size has a rank error below 0.1%.
SKETCH_SIZE = 4096


def slice_by_value(histogram: DataFrame, group_col: str) -> DataFrame:
    """Materialize a (`value`, count `n`) histogram in even range partitions numbered by `slice`."""
    partitioned = histogram.repartitionByRange(group_col, "value")
    return materialize(partitioned.withColumn("slice", F.spark_partition_id()))


def exact_percentiles(
    histogram: DataFrame, group_col: str, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Compute `p<percent>` per group of `slice_by_value`, interpolated and rounded to an integer.

    Partition sizes identify the few partitions that contain the target ranks. Only those are sorted.
    """
    values = histogram.dropna(subset="value")
    slice_window = Window.partitionBy(group_col, "slice").orderBy("value")
    cumulative_count = F.sum("n").over(
        slice_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    bounding_values = (
        values.join(
            _percentile_ranks(values, group_col, percents), [group_col, "slice"]
        )
        .withColumn("end", cumulative_count)
        .select(group_col, "value", "n", "end", F.inline("wanted"))
        .filter(F.col("rank").between(F.col("end") - F.col("n"), F.col("end") - 1))
    )

    def interpolate_percentile(percent: int) -> Column:
        weighted = F.col("value") * F.col("weight").cast("decimal(3,0)")
        weighted_sum = F.sum(F.when(F.col("percent") == percent, weighted))
        return (F.round(weighted_sum, -2) / 100).cast("double").alias(f"p{percent}")

    return bounding_values.groupBy(group_col).agg(
        *map(interpolate_percentile, percents)
    )


def estimated_percentiles(
    df: DataFrame,
    group_cols: Sequence[Column],
    amount: str,
    percents: Sequence[int] = PERCENTS,
) -> DataFrame:
    """Compute the row count (`lots`) and approximate `p<percent>` per group, without interpolation.

    The sketch stores integer cents because a double cannot represent the largest amounts exactly.
    """
    sketches = (
        df.dropna(subset=amount)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("lots"),
            F.kll_sketch_agg_bigint(
                (F.col(amount) * 100).cast("long"), SKETCH_SIZE
            ).alias("cents"),
        )
    )

    def estimate_percentile(percent: int) -> Column:
        cents = F.kll_sketch_get_quantile_bigint("cents", F.lit(percent / 100))
        return (cents.cast("decimal(20,0)") / 100).cast("decimal(18,2)")

    estimates = {f"p{percent}": estimate_percentile(percent) for percent in percents}
    return sketches.withColumns(estimates).drop("cents")


def _percentile_ranks(
    values: DataFrame, group_col: str, percents: Sequence[int]
) -> DataFrame:
    """Locate each percentile's two bounds as a slice-relative `rank` and a `weight` out of 100."""
    group_window = Window.partitionBy(group_col)
    size, position = F.col("size"), F.col("position")
    lower_rank = integer_divide(position, F.lit(100))
    fraction = position % 100
    bounding_ranks = F.array(
        F.struct(lower_rank.alias("rank"), (100 - fraction).alias("weight")),
        F.struct((lower_rank + 1).alias("rank"), fraction.alias("weight")),
    )
    return (
        values.groupBy(group_col, "slice")
        .agg(F.sum("n").alias("size"))
        .withColumn("start", F.sum(size).over(group_window.orderBy("slice")) - size)
        .withColumn("total", F.sum(size).over(group_window))
        .withColumn("percent", F.explode(F.lit(list(percents))))
        .withColumn("position", (F.col("total") - 1) * F.col("percent"))
        .select("*", F.inline(bounding_ranks))
        .withColumn("rank", F.col("rank") - F.col("start"))
        .filter(F.col("rank").between(0, size - 1))
        .groupBy(group_col, "slice")
        .agg(F.collect_list(F.struct("percent", "rank", "weight")).alias("wanted"))
    )
