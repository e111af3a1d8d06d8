"""Coverage and completeness metrics for the published tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens import schema
from tenderlens.functions.files import is_delta
from tenderlens.functions.measures import latest_non_null, total
from tenderlens.functions.values import parse_iso_date
from tenderlens.operators.bronze import cast_lot_columns
from tenderlens.operators.contracts import versions
from tenderlens.operators.reshape import union_all
from tenderlens.storage.workspace import materialize

# Lot columns that contain a label. The matching code is in `cod_<column>`.
LABEL_COLUMNS = tuple(
    name for name in schema.LOT_COLUMNS if f"cod_{name}" in schema.LOT_COLUMNS
)


def month_coverage(bronze: DataFrame) -> DataFrame:
    """Count total and delta-only contracts per month, and flag whether it has a source file.

    Months between the first and last covered by a file are `expected`. An expected month is a gap
    if it has no file or no contracts; corrections in deltas do not replace a missing file.
    Other months appear only if they have contracts, and undated contracts get a separate row.
    """
    pub_date = latest_non_null(schema.PUBLISHED, "file_order")["value"]
    month = F.col("pub_month")
    contracts = (
        versions(bronze)
        .groupBy("cig")
        .agg(
            pub_date.alias("day"),
            F.bool_and(is_delta(F.col("src"))).alias("delta_only"),
        )
        .select(F.trunc("day", "month").alias("pub_month"), "delta_only")
    )
    file_months = _months_with_file(materialize(bronze.select("src").distinct()))
    span = file_months.agg(_month_range(F.min(month), F.max(month)).alias("span"))
    expected = span.select(
        F.explode("span").alias("pub_month"), F.lit(True).alias("expected")
    )
    months = (
        union_all(contracts, file_months.withColumn("has_file", F.lit(True)), expected)
        .groupBy(month)
        .agg(
            F.count("delta_only").alias("lots"),
            F.count_if("delta_only").alias("delta_only_lots"),
            *((F.count(name) > 0).alias(name) for name in ("expected", "has_file")),
        )
    )
    is_covered = F.col("has_file") & (F.col("lots") > 0)
    return months.withColumn("is_gap", F.col("expected") & ~is_covered)


def _months_with_file(files: DataFrame) -> DataFrame:
    """Return the covered months: a monthly file's own month, or the month before a delta's date.

    The first delta also covers the earlier months of that year, which have no monthly files.
    """

    def parse_month(pattern: str) -> Column:
        year, month = (F.regexp_extract("src", pattern, group) for group in (1, 2))
        return parse_iso_date(F.concat_ws("-", year, month, F.lit("01")))

    file_month = parse_month(r"\Acig_csv_([0-9]{4})_([0-9]{2})\z")
    delta_month = F.add_months(parse_month(r"\A([0-9]{4})([0-9]{2})01-cig_csv\z"), -1)
    first_delta_span = files.agg(
        _month_range(F.trunc(F.min(delta_month), "year"), F.min(delta_month)).alias(
            "span"
        )
    )
    months = files.select(
        F.coalesce(file_month, delta_month).alias("pub_month")
    ).dropna()
    return months.union(first_delta_span.select(F.explode("span")))


def _month_range(start: Column, end: Column) -> Column:
    return F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))


def recipient_coverage(contracts: DataFrame, recipients: DataFrame) -> DataFrame:
    """Aggregate contract count and value by year and recipient kind.

    `won_by` is the kind shared by all of a lot's recipients, `mixed`, or `nobody`. Each contract
    is counted once, so the rows reconcile with the totals on the town pages.
    """
    kind = F.col("recipient_kind")
    won_by = F.when(F.min(kind) == F.max(kind), F.min(kind)).otherwise("mixed")
    return (
        contracts.join(
            recipients.groupBy("cig").agg(won_by.alias("won_by")), "cig", "left"
        )
        .fillna({"won_by": "nobody"})
        .groupBy(F.col(schema.YEAR).alias("pub_year"), "won_by")
        .agg(F.count("*").alias("lots"), total(schema.AMOUNT).alias("euros"))
    )


def code_labels(lots: DataFrame) -> DataFrame:
    """Return the most frequent label for each code of the label columns in raw lot rows.

    A code with no label or multiple labels has not been mapped to a name by the portal.
    """
    columns = [name for label in LABEL_COLUMNS for name in (f"cod_{label}", label)]
    pairs = [
        F.struct(
            F.lit(label).alias("column_name"),
            F.col(f"cod_{label}").alias("code"),
            F.col(label).alias("label"),
        )
        for label in LABEL_COLUMNS
    ]
    frequency_order = F.when(
        F.col("label").isNotNull(), F.struct(-F.col("n_rows"), "label")
    )
    return (
        cast_lot_columns(lots.groupBy(columns).count())
        .select(F.inline(F.array(*pairs)), "count")
        .dropna(subset="code")
        .groupBy("column_name", "code", "label")
        .agg(F.sum("count").alias("n_rows"))
        .groupBy("column_name", "code")
        .agg(
            F.min(frequency_order)["label"].alias("label"),
            F.count("label").alias("n_labels"),
            F.sum("n_rows").alias("n_rows"),
        )
    )
