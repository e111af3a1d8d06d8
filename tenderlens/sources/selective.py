"""Filter wide Parquet tables by key without scanning or shuffling them in full."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.storage.workspace import broadcast_if_small, materialize


def filter_by_keys(tables: Sequence[DataFrame], keys_df: DataFrame) -> list[DataFrame]:
    """Semi-join each table with `keys_df`, using all columns of `keys_df` as the join key.

    Matching rows are first located by scanning only the key columns. The remaining columns are
    then read only from files with a match and filtered using row position bitmaps. The bitmaps
    use at most one bit per stored row, regardless of the number of keys.
    """
    file_path = F.col("_metadata.file_path")
    row_number = F.col("_metadata.row_index") + 1
    bucket = F.bitmap_bucket_number(row_number)
    position = F.bitmap_bit_position(row_number)
    row_location = (
        file_path.alias("_file"),
        bucket.alias("_bucket"),
        position.alias("_position"),
    )
    bitmaps_df = materialize(
        reduce(
            DataFrame.union,
            (df.select(*keys_df.columns, *row_location) for df in tables),
        )
        .join(keys_df, keys_df.columns, "left_semi")
        .groupBy("_file", "_bucket")
        .agg(F.bitmap_construct_agg("_position").alias("_bitmap"))
    )
    # Safe to collect: no larger than the file list Spark already holds for the scan.
    matched_files = [row[0] for row in bitmaps_df.select("_file").distinct().collect()]
    if not matched_files:
        return [df.limit(0) for df in tables]
    bitmaps_df, bit_index = broadcast_if_small(bitmaps_df), F.col("own._position").cast(
        "int"
    )
    bitmap_byte = F.conv(
        F.hex(F.substr("_bitmap", F.shiftright(bit_index, 3) + 1, F.lit(1))), 16, 10
    )
    join_conditions = [
        F.col("own._file") == F.col("marks._file"),
        F.col("own._bucket") == F.col("marks._bucket"),
        F.bit_get(bitmap_byte.cast("int"), bit_index % 8) == 1,
    ]
    return [
        df.filter(file_path.isin(matched_files))
        .select("*", *row_location)
        .alias("own")
        .join(bitmaps_df.alias("marks"), join_conditions, "left_semi")
        .select(df.columns)
        for df in tables
    ]
