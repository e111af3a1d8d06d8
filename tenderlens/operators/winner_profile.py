"""Per-file data profiling of the winner files. Tax codes are reported only as counts and shapes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.functions import tax_codes
from tenderlens.functions.files import is_delta
from tenderlens.functions.lots import is_main_row
from tenderlens.functions.measures import percent
from tenderlens.functions.text import label
from tenderlens.operators.identifiers import with_code_kind
from tenderlens.operators.ranking import top_per_group
from tenderlens.operators.reshape import cells
from tenderlens.schema import OUTCOME, VENTURE_LEAD, VENTURE_MEMBER, WINNER_CODE


def overview(winners: DataFrame) -> DataFrame:
    """Count rows, distinct lots, awards and tax codes, and null codes and roles per file."""
    return winners.groupBy("src").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("cig").alias("cigs"),
        F.count_distinct("id_aggiudicazione").alias("awards"),
        F.count_distinct(WINNER_CODE).alias("distinct_codes"),
        F.count_if(F.col(WINNER_CODE).isNull()).alias("null_code"),
        F.count_if(F.col("ruolo").isNull()).alias("null_role"),
    )


def winners_per_lot(winners: DataFrame) -> DataFrame:
    """Return a histogram of winner rows per lot for each file."""
    winner_counts = winners.groupBy("src", "cig").count()
    return winner_counts.groupBy(
        "src", _bucket(F.col("count"), 5).alias("rows_per_cig")
    ).agg(F.count("*").alias("cigs"))


def label_counts(winners: DataFrame) -> DataFrame:
    """Count rows by role and by entity type for each file."""
    return (
        cells(winners, ["ruolo", "tipo_soggetto"], keep=["src"])
        .groupBy("src", "column_name", label(F.col("value")).alias("category"))
        .agg(F.count("*").alias("n_rows"))
    )


def code_kind_shares(winners: DataFrame) -> DataFrame:
    """Return the count and percentage of distinct tax codes by kind for each file."""
    codes = _distinct_codes(winners)
    kind_counts = codes.groupBy("src", "kind").agg(F.count("*").alias("distinct_codes"))
    # Each window partition has at most eight rows, one per kind.
    total_codes = F.sum("distinct_codes").over(Window.partitionBy("src"))
    return kind_counts.withColumn("pct", percent(F.col("distinct_codes"), total_codes))


def person_entity_types(winners: DataFrame, k: int = 8) -> DataFrame:
    """Return the k most frequent entity types per file among rows with a personal tax code."""
    counts = (
        winners.filter(
            tax_codes.has_non_numeric_personal_code_format(F.col(WINNER_CODE))
        )
        .groupBy("src", "tipo_soggetto")
        .agg(F.count("*").alias("n_rows"))
    )
    order_by = [F.desc("n_rows"), F.asc_nulls_last("tipo_soggetto")]
    return top_per_group(counts, ["src"], order_by, k).drop("place")


def top_code_shapes(winners: DataFrame, k: int = 12) -> DataFrame:
    """Return the k most frequent shapes per file of codes that cannot be validated or repaired."""
    is_unusable = F.col("kind").isin(tax_codes.FOREIGN, tax_codes.SHORT_INVALID)
    shape_counts = (
        _distinct_codes(winners)
        .groupBy("src", tax_codes.shape(F.col(WINNER_CODE)).alias("shape"))
        .agg(F.count_if(is_unusable).alias("distinct_codes"))
        .filter(F.col("distinct_codes") > 0)
    )
    order_by = [F.desc("distinct_codes"), F.asc("shape")]
    return top_per_group(shape_counts, ["src"], order_by, k).drop("place")


def names_per_code(winners: DataFrame) -> DataFrame:
    """Return a histogram of distinct names per tax code for each file."""
    name_counts = (
        winners.dropna(subset=WINNER_CODE)
        .groupBy("src", WINNER_CODE)
        .agg(F.count_distinct("denominazione").alias("names"))
    )
    return name_counts.groupBy("src", _bucket(F.col("names"), 3).alias("n_names")).agg(
        F.count("*").alias("codes")
    )


def joint_venture_leads(winners: DataFrame) -> DataFrame:
    """Count lots with joint-venture members per file, split by zero, one or multiple leads."""
    role, leads = F.col("ruolo"), F.col("leads")
    has_members = F.bool_or(role == VENTURE_MEMBER)
    # Rows with neither role share a null key, so files without joint ventures stay in the result.
    lot_key = F.when(role.isin(VENTURE_LEAD, VENTURE_MEMBER), F.col("cig"))
    lead_counts = winners.groupBy("src", lot_key).agg(
        F.when(has_members, F.count_if(role == VENTURE_LEAD)).alias("leads")
    )
    return lead_counts.groupBy("src").agg(
        F.count(leads).alias("cigs"),
        F.count_if(leads == 1).alias("one_lead"),
        F.count_if(leads == 0).alias("no_lead"),
        F.count_if(leads > 1).alias("many_leads"),
    )


def join_coverage(winners: DataFrame, lots: DataFrame) -> DataFrame:
    """Report each winner file's match rate and null outcomes against its release's main lot rows.

    A delta joins to the lot delta with the same date, a snapshot to all monthly files. A lot counts
    once per matching row; rows are pre-aggregated to avoid join fan-out.
    """
    src = F.col("src")
    release = F.when(is_delta(src), F.substring(src, 1, 8)).otherwise("").alias("issue")
    lot_counts = (
        lots.filter(is_main_row())
        .groupBy(release, "cig")
        .agg(
            F.count("*").alias("found"),
            F.count_if(F.col(OUTCOME).isNull()).alias("no_outcome"),
        )
    )
    awarded_lots = winners.select("src", "cig").distinct().select("*", release)
    total_rows = F.sum(F.greatest("found", F.lit(1)))
    return (
        awarded_lots.join(lot_counts, ["issue", "cig"], "left")
        .fillna(0)
        .groupBy("src")
        .agg(
            total_rows.alias("winner_cigs"),
            F.sum("found").alias("found_in_cig_file"),
            percent(F.sum("found"), total_rows).alias("pct_found"),
            F.sum("no_outcome").alias("found_but_no_outcome"),
        )
    )


def _distinct_codes(winners: DataFrame) -> DataFrame:
    return with_code_kind(winners.select("src", WINNER_CODE).dropna().distinct())


def _bucket(count: Column, max_bucket: int) -> Column:
    return F.when(count >= max_bucket, f"{max_bucket}+").otherwise(count.cast("string"))
