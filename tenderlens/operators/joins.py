"""Join helpers for skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a lookup with unique keys, letting adaptive query execution (AQE) handle skew.

    Spark splits a skewed partition only if both sides come directly from a shuffle. A lookup that
    was just aggregated by the join key does not, so a hot key would stay in one task. Adding the
    key's hash to the join keys forces a new shuffle on both sides. A lookup that turns out to be
    small is still broadcast.
    """
    hashed_dfs = [df.withColumn("key_hash", F.xxhash64(key)) for df in (rows, lookup)]
    return hashed_dfs[0].join(hashed_dfs[1], ["key_hash", key], how).drop("key_hash")
