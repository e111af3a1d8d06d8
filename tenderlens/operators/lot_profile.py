"""Data profiling for lot files, on raw values and without deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens import schema
from tenderlens.functions import tax_codes, values
from tenderlens.functions.lots import is_main_row
from tenderlens.functions.measures import percent, sum_if
from tenderlens.functions.text import label, matches, strip
from tenderlens.operators.quantiles import exact_percentiles, slice_by_value
from tenderlens.operators.ranking import top_per_group
from tenderlens.operators.reshape import cells, fill_missing_column_stats

CATEGORY_COLUMNS = (
    schema.PROCEDURE,
    schema.CONTRACT_TYPE,
    "settore",
    "stato",
    schema.OUTCOME,
)
AMOUNT_COLUMNS = (schema.AMOUNT, schema.TENDER_AMOUNT)


def file_summary(lots: DataFrame) -> DataFrame:
    """Return each file's counts of rows, lots and secondary category rows, and its date range."""
    # String min/max uses sort-based aggregation, so pre-aggregate to one row per file and day.
    daily_counts = lots.groupBy("src", schema.PUBLISHED).agg(
        F.count("*").alias("rows"), F.count_if(~is_main_row()).alias("secondary")
    )
    file_stats = daily_counts.groupBy("src").agg(
        F.sum("rows").alias("n_rows"),
        F.sum("secondary").alias("secondary_cpv_rows"),
        F.min(schema.PUBLISHED).alias("first_published"),
        F.max(schema.PUBLISHED).alias("last_published"),
    )
    lot_counts = lots.groupBy("src").agg(F.count_distinct("cig").alias("cigs"))
    return file_stats.join(lot_counts, "src").select(
        "src", "n_rows", "cigs", *file_stats.columns[2:]
    )


def format_checks(lots: DataFrame) -> DataFrame:
    """Count malformed keys, categories, municipality codes, dates and encoding errors per file."""
    municipality = F.col(schema.TOWN)
    free_text = F.concat_ws("", "cig", schema.TITLE, "tipo_appalto_riservato")
    return lots.groupBy("src").agg(
        F.count_if(~values.is_cig(F.col("cig"))).alias("bad_cig"),
        F.count_if(~matches(F.col(schema.CATEGORY), values.CPV_WITH_CHECK_DIGIT)).alias(
            "bad_cpv"
        ),
        F.count_if(~values.is_municipality_code(municipality)).alias("bad_istat"),
        F.count_if(municipality.isNull()).alias("null_istat"),
        F.count_if(values.parse_iso_date(F.col(schema.PUBLISHED)).isNull()).alias(
            "bad_date"
        ),
        F.count_if(free_text.contains("�")).alias("replacement_chars"),
    )


def null_rates(
    lots: DataFrame, columns: Sequence[str] = schema.LOT_COLUMNS
) -> DataFrame:
    """Compute the percentage of nulls in main rows for each file and column."""
    non_null_counts = (
        lots.filter(is_main_row())
        .groupBy("src")
        .agg(
            F.count("*").alias("n_rows"),
            *[F.count(name).alias(name) for name in columns],
        )
    )
    null_pct = percent(F.col("n_rows") - F.col("value"), F.col("n_rows"))
    return cells(non_null_counts, columns, keep=["src", "n_rows"]).select(
        "src", "column_name", null_pct.alias("null_pct")
    )


def category_shares(
    lots: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS, k: int = 15
) -> DataFrame:
    """Return the `k` most frequent values of each column with their share of all main rows."""
    counts = (
        cells(lots.filter(is_main_row()), columns)
        .groupBy("column_name", label(F.col("value")).alias("category"))
        .agg(F.count("*").alias("n_rows"))
    )
    totals = counts.groupBy("column_name").agg(F.sum("n_rows").alias("main_rows"))
    top_k = top_per_group(
        counts, ["column_name"], [F.desc("n_rows"), F.asc("category")], k
    )
    return top_k.join(totals, "column_name").select(
        "column_name",
        "category",
        "n_rows",
        percent(F.col("n_rows"), F.col("main_rows")).alias("pct"),
    )


def amount_profile(
    lots: DataFrame, columns: Sequence[str] = AMOUNT_COLUMNS
) -> DataFrame:
    """Profile each amount column over main rows.

    Reports invalid value and outlier counts, plus exact quantiles and the maximum in whole euros.
    """
    text = strip(F.col("value"))
    value = F.col("value")
    frequency = F.col("n")
    is_number = matches(text, values.NUMBER_PATTERN)
    issue_type = (
        F.when(text.isNull(), "n_null")
        .when(~is_number, "unparseable")
        .when(~text.rlike("[1-9]"), "zero")
        .when(text.startswith("-"), "negative")
    )
    # Truncate to 18 decimal places instead of rounding, so no value crosses a .5 boundary.
    truncated = F.substring(text, 1, F.instr(F.concat(text, F.lit(".")), ".") + 18)
    histogram = (
        cells(lots.filter(is_main_row()), columns)
        .groupBy(
            "column_name",
            issue_type.alias("sign"),
            F.when(is_number, truncated.try_cast("decimal(33,18)")).alias("value"),
        )
        .agg(F.count("*").alias("n"))
    )
    bucketed = slice_by_value(histogram, "column_name")
    issues = ["n_null", "unparseable", "zero", "negative"]
    summary = bucketed.groupBy("column_name").agg(
        *[sum_if(F.col("sign") == issue, frequency).alias(issue) for issue in issues],
        sum_if(value >= 1_000_000_000, frequency).alias("ge_1_billion"),
        F.round(F.max(value)).cast("double").alias("max_amount"),
    )
    return (
        fill_missing_column_stats(summary, columns, counts=[*issues, "ge_1_billion"])
        .join(exact_percentiles(bucketed, "column_name"), "column_name", "left")
        .select(
            "column_name", *issues, "p50", "p90", "p99", "max_amount", "ge_1_billion"
        )
    )


def authority_code_profile(lots: DataFrame) -> DataFrame:
    """Count distinct codes by authority column and kind, with an example (redacted if personal)."""
    code, example = F.col("value"), F.col("example")
    profile = (
        cells(lots, schema.AUTHORITY_CODE_COLUMNS)
        .dropna()
        .distinct()
        .groupBy("column_name", tax_codes.authority_code_kind(code).alias("kind"))
        .agg(F.count("*").alias("distinct_codes"), F.min(code).alias("example"))
    )
    redacted = F.when(
        tax_codes.is_possible_personal_code(example), tax_codes.REDACTION_MARKER
    ).otherwise(example)
    return profile.withColumn("example", redacted)


def main_row_audit(lots: DataFrame) -> DataFrame:
    """Count lots with one, zero or multiple main rows per file, plus the extra row percentage."""
    main_row_count = F.col("main_rows")
    per_lot = (
        lots.dropna(subset="cig")
        .groupBy("src", "cig")
        .agg(F.count("*").alias("n_rows"), F.count_if(is_main_row()).alias("main_rows"))
    )
    return per_lot.groupBy("src").agg(
        F.count("*").alias("cigs"),
        F.count_if(main_row_count == 1).alias("one_main"),
        F.count_if(main_row_count == 0).alias("no_main"),
        F.count_if(main_row_count > 1).alias("many_main"),
        percent(F.sum("n_rows") - F.count("*"), F.count("*")).alias("extra_rows_pct"),
    )


def cpv_anomalies(lots: DataFrame) -> DataFrame:
    """Count rows and missing descriptions by file and CPV code format."""
    code = F.col(schema.CATEGORY)
    code_format = (
        F.when(code.startswith(values.CPV_UNAVAILABLE), "unavailable")
        .when(matches(code, values.CPV_WITH_CHECK_DIGIT), "full")
        .when(matches(code, "[0-9]{8}"), "no check digit")
        .otherwise("other")
    )
    return lots.groupBy("src", code_format.alias("cpv_form")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("descrizione_cpv").isNull()).alias("no_description"),
    )


def placeholder_authorities(lots: DataFrame) -> DataFrame:
    """Count distinct placeholder codes and the rows containing them for each authority column."""
    counts = (
        cells(lots, schema.AUTHORITY_CODE_COLUMNS)
        .filter(tax_codes.is_placeholder(F.col("value")))
        .groupBy("column_name")
        .agg(
            F.count_distinct("value").alias("distinct_codes"),
            F.count("*").alias("n_rows"),
        )
    )
    return fill_missing_column_stats(counts, schema.AUTHORITY_CODE_COLUMNS)
