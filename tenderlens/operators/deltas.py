"""Compare delta files with earlier files, using raw values.

Comparisons are defined over all pairs of a delta row and another row of the same lot. The pairs
are never materialized: rows are counted per side and the counts multiplied, so the cost stays
linear even when the data is heavily skewed towards one lot.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.files import is_delta
from tenderlens.functions.lots import is_main_row
from tenderlens.functions.measures import percent, sum_if
from tenderlens.functions.text import matches
from tenderlens.functions.values import NUMBER_PATTERN, shortest_number
from tenderlens.operators.joins import join_lookup
from tenderlens.schema import LOT_FIELDS, MONTH, OUTCOME, YEAR
from tenderlens.storage.workspace import broadcast_if_small, materialize


def get_latest_delta(lots: DataFrame) -> str | None:
    """Return the name of the latest delta, or None if there are no deltas."""
    return lots.filter(is_delta(F.col("src"))).agg(F.max("src")).first()[0]


def publication_periods(lots: DataFrame) -> DataFrame:
    """Count each delta's main rows by publication year and month, with yearly totals."""
    monthly_counts = (
        lots.filter(is_main_row() & is_delta(F.col("src")))
        .groupBy("src", F.col(YEAR).alias("pub_year"), F.col(MONTH).alias("pub_month"))
        .agg(F.count("*").alias("n_rows"))
        .withColumn("file_year", F.struct("src", "pub_year"))
    )
    yearly_counts = monthly_counts.groupBy("file_year").agg(
        F.sum("n_rows").alias("year_rows")
    )
    return join_lookup(monthly_counts, yearly_counts, "file_year").drop("file_year")


def flag_delta_rows(lots: DataFrame, delta: str | None) -> DataFrame:
    """Return main rows with a non-null key, flagging those from the given delta as `in_delta`."""
    main_rows = lots.filter(is_main_row() & F.col("cig").isNotNull())
    return main_rows.withColumn("in_delta", F.col("src").eqNullSafe(delta))


def field_diff_counts(sided: DataFrame) -> DataFrame:
    """Count differing pairs per column of `flag_delta_rows` output, with the total pair count."""
    repeated_lots = _repeated_lots(sided)
    return (
        _value_counts(sided, repeated_lots)
        .groupBy("cig", "column_name")
        .agg((F.sum("new") * F.sum("old") - F.sum(_pair_count())).alias("n_different"))
        .groupBy("column_name")
        .agg(F.sum("n_different").alias("n_different"))
        .withColumn("cigs_in_both", repeated_lots.select(F.sum(_pair_count())).scalar())
    )


def field_change_kinds(sided: DataFrame) -> DataFrame:
    """Count differing pairs in `flag_delta_rows` output by column and change type."""
    value = F.col("value")
    is_number = F.col("is_number")
    normalized_value = F.when(is_number, shortest_number(value)).otherwise(
        F.upper(value)
    )
    normalized_counts = (
        _value_counts(sided, _repeated_lots(sided))
        .withColumn("is_number", matches(value, NUMBER_PATTERN))
        .groupBy("cig", "column_name", "is_number", normalized_value)
        .agg(
            F.sum("new").alias("new"),
            F.sum("old").alias("old"),
            F.sum(_pair_count()).alias("equal"),
        )
    )
    new = F.col("new")
    old = F.col("old")
    has_value = is_number.isNotNull()
    format_only_pairs = _pair_count() - F.col("equal")
    change_counts = {
        "added": sum_if(has_value, new) * sum_if(~has_value, old),
        "removed": sum_if(~has_value, new) * sum_if(has_value, old),
        "case only": sum_if(~is_number, format_only_pairs),
        "number format only": sum_if(is_number, format_only_pairs),
        "changed": sum_if(has_value, new) * sum_if(has_value, old)
        - sum_if(has_value, _pair_count()),
    }
    return (
        normalized_counts.groupBy("cig", "column_name")
        .agg(*[n_pairs.alias(kind) for kind, n_pairs in change_counts.items()])
        .groupBy("column_name")
        .agg(*[F.sum(kind).alias(kind) for kind in change_counts])
        .unpivot("column_name", list(change_counts), "change_type", "n_pairs")
        .filter(F.col("n_pairs") > 0)
    )


def outcome_transitions(sided: DataFrame, k: int = 8) -> DataFrame:
    """Return the k most frequent outcome transitions in `flag_delta_rows`, including nulls."""

    def count_outcomes(side: str, df: DataFrame) -> DataFrame:
        outcome = F.col(OUTCOME).alias(f"{side}_outcome")
        return df.groupBy("cig", outcome).agg(F.count("*").alias(side))

    return (
        count_outcomes("old", sided.filter(~F.col("in_delta")))
        .join(count_outcomes("new", sided.filter("in_delta")), "cig")
        .groupBy("old_outcome", "new_outcome")
        .agg(F.sum(_pair_count()).alias("n_pairs"))
        .orderBy(
            F.desc("n_pairs"), *map(F.asc_nulls_last, ["old_outcome", "new_outcome"])
        )
        .limit(k)
    )


def compute_delta_overlap(lots: DataFrame) -> DataFrame:
    """For each pair of deltas, count the lots in each and the lots they share.

    Lots are first aggregated by the set of deltas containing them. Only those sets, each bounded
    by the number of deltas (one per month), are exploded into file pairs.
    """
    deltas_per_lot = (
        lots.filter(is_delta(F.col("src"))).groupBy("cig").agg(_sorted_set("src"))
    )
    combinations = materialize(
        deltas_per_lot.groupBy("deltas").agg(F.count("cig").alias("cigs"))
    )
    overlap_counts = (
        _ordered_pairs(combinations)
        .groupBy(
            F.col("earlier").alias("earlier_src"), F.col("later").alias("later_src")
        )
        .agg(F.sum("cigs").alias("shared_cigs"))
    )
    lot_counts = (
        combinations.select(F.explode("deltas").alias("src"), "cigs")
        .groupBy("src")
        .agg(F.sum("cigs").alias("cigs"))
    )
    delta_pairs = _ordered_pairs(
        lot_counts.agg(_sorted_set(F.struct("src", "cigs")))
    ).select(
        F.col("earlier.src").alias("earlier_src"),
        F.col("later.src").alias("later_src"),
        F.col("earlier.cigs").alias("earlier_cigs"),
        F.col("later.cigs").alias("later_cigs"),
    )
    return (
        delta_pairs.join(overlap_counts, ["earlier_src", "later_src"], "left")
        .fillna(0)
        .withColumn("pct_of_later", percent(F.col("shared_cigs"), F.col("later_cigs")))
    )


def _repeated_lots(sided: DataFrame) -> DataFrame:
    """Return row counts for keys present in both the delta (`new`) and other files (`old`)."""
    in_delta = F.col("in_delta")
    row_counts = sided.groupBy("cig").agg(
        F.count_if(in_delta).alias("new"), F.count_if(~in_delta).alias("old")
    )
    return materialize(row_counts.filter(F.least("new", "old") > 0))


def _value_counts(sided: DataFrame, repeated_lots: DataFrame) -> DataFrame:
    """Count `new` and `old` rows per `value` for each lot and column with differing values.

    Most values within a lot match, so rows are compared with one reference row and only the
    mismatches are expanded. The reference value starts with the lot's full row count; each
    mismatch decrements that count and increments the count of its own value.
    """
    rows = sided.select("cig", "in_delta", F.array(*LOT_FIELDS).alias("cells"))
    reference_rows = (
        rows.filter("in_delta").groupBy("cig").agg(F.max("cells").alias("model"))
    )
    reference_value = F.col("model")[F.col("position")]
    adjustments = F.array(
        F.struct(F.col("cell").alias("value"), F.lit(1).alias("moved")),
        F.struct(reference_value.alias("value"), F.lit(-1).alias("moved")),
    )

    def count_rows(side: str, side_filter: Column) -> Column:
        initial_count = F.max(F.when(F.col("moved") < 0, F.col(side)).otherwise(0))
        return (initial_count + sum_if(side_filter, F.col("moved"))).alias(side)

    return (
        join_lookup(
            rows.join(broadcast_if_small(repeated_lots), "cig"), reference_rows, "cig"
        )
        .select("*", F.posexplode("cells").alias("position", "cell"))
        .filter(~F.col("cell").eqNullSafe(reference_value))
        .select("*", F.inline(adjustments))
        .groupBy(
            "cig",
            F.lit(list(LOT_FIELDS))[F.col("position")].alias("column_name"),
            "value",
        )
        .agg(
            count_rows("new", F.col("in_delta")), count_rows("old", ~F.col("in_delta"))
        )
    )


def _pair_count() -> Column:
    return F.col("new") * F.col("old")


def _sorted_set(delta: Column | str) -> Column:
    return F.sort_array(F.collect_set(delta)).alias("deltas")


def _ordered_pairs(df: DataFrame) -> DataFrame:
    exploded = df.select("*", F.posexplode("deltas").alias("position", "later"))
    return exploded.withColumn(
        "earlier", F.explode(F.slice("deltas", 1, F.col("position")))
    )
