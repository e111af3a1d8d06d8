"""Jobs that cast the source rows and merge them into contracts, recipients and entities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens import schema
from tenderlens.jobs.inputs import read_bronze, read_contracts, read_recipients
from tenderlens.operators import awards, contracts, lineage
from tenderlens.operators.reshape import headline_view
from tenderlens.plans.concurrency import run_concurrently
from tenderlens.plans.upsert import upsert_newest_delta
from tenderlens.session import wide_rows
from tenderlens.sinks import bronze_table
from tenderlens.sinks.layouts import PARQUET
from tenderlens.sources.tables import read_table, read_tables
from tenderlens.storage.workspace import resolve_output_folder

PROVENANCE_FIELDS = (
    schema.AMOUNT,
    schema.PUBLISHED,
    schema.PROCEDURE,
    schema.AUTHORITY_CODE,
    schema.CATEGORY,
    schema.OUTCOME,
)


@wide_rows
def bronze_lots(
    spark: SparkSession, data_dir: str, out: str | None = None, src: str | None = None
) -> DataFrame:
    """Load typed lot rows from all files, or only `src`, overwriting each file's existing rows."""
    bronze_df = read_bronze(spark, data_dir)
    output_dir = resolve_output_folder(spark, out)
    bronze_table.load_files(
        bronze_df if src is None else bronze_df.filter(F.col("src") == src), output_dir
    )
    return headline_view(
        bronze_table.read_loaded_files(output_dir, bronze_df.schema), "src"
    )


@wide_rows
def silver_contracts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge all versions of each lot, keeping the latest non-null value of each field.

    Keys that are malformed or have no main row are written to `<out>/left_out`.
    """
    bronze_df = read_bronze(spark, data_dir)
    output_dir = resolve_output_folder(spark, out)
    contracts_df, _ = run_concurrently(
        spark,
        lambda: PARQUET.save(
            contracts.merge_contracts(bronze_df), output_dir / "contracts"
        ),
        lambda: PARQUET.save(
            contracts.find_excluded_lots(bronze_df), output_dir / "left_out"
        ),
    )
    return headline_view(contracts_df, "last_src")


@wide_rows
def upsert_latest_delta(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the latest delta into the contracts table and report the inserts and updates.

    Any other unprocessed files, including late-arriving or older ones, are merged first.
    """
    lots_df = read_table(spark, data_dir, "lots", spread=True)
    upserted_df = upsert_newest_delta(lots_df, resolve_output_folder(spark, out))
    return upserted_df.select(
        "cig", "action", "fields_set", "fields_kept", schema.AMOUNT, schema.OUTCOME
    )


def merge_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source file of each tracked contract field so that values can be audited."""
    return lineage.build_provenance(read_bronze(spark, data_dir, PROVENANCE_FIELDS))


def contract_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each change to a tracked contract field, with the source file that introduced it."""
    return lineage.build_change_history(read_bronze(spark, data_dir, PROVENANCE_FIELDS))


@wide_rows
def values_saved_by_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null values per column that a latest-row-wins merge would lose."""
    return lineage.count_retained_values(read_bronze(spark, data_dir))


def cpv_bridge(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write a bridge table of all CPV categories per lot, so contracts stay at one row per lot."""
    bronze_df = read_bronze(spark, data_dir, [schema.CATEGORY])
    bridge_df = contracts.category_bridge(
        bronze_df, contracts.merge_contracts(bronze_df)
    )
    return PARQUET.save(bridge_df, resolve_output_folder(spark, out))


def silver_winners(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write one row per lot and actual recipient. Contains personal tax codes; keep it internal."""
    internal_dir = resolve_output_folder(spark, out) / "internal"
    return PARQUET.save(read_recipients(spark, data_dir), internal_dir / "recipients")


def current_entities(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the current record for each authority and company, keyed by code rather than name."""
    entities_df = awards.entities(*read_tables(spark, data_dir, "lots", "winners"))
    return PARQUET.save(entities_df, resolve_output_folder(spark, out))


def link_awards(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write contracts joined to their recipients. Individuals are counted but not identified."""
    fields = [schema.AUTHORITY_CODE, schema.YEAR, schema.PROCEDURE, schema.AMOUNT]
    contracts_df = read_contracts(spark, data_dir, fields)
    awards_df = awards.awards(read_recipients(spark, data_dir), contracts_df)
    return PARQUET.save(
        awards.select_public_columns(awards_df), resolve_output_folder(spark, out)
    )
