"""Stateless full build from the raw lake through the bronze, silver and gold layers."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.operators import awards, gold
from tenderlens.operators.bronze import cast_lot_columns
from tenderlens.operators.changes import build_changelog
from tenderlens.operators.contracts import (
    category_bridge,
    select_merge_columns,
    merge_contracts,
)
from tenderlens.operators.manifest import fetched_before
from tenderlens.operators.reshape import union_all
from tenderlens.plans.bronze import Bronze, unpack_verified, write_bronze
from tenderlens.plans.concurrency import run_concurrently
from tenderlens.sinks.gold_tables import SUMMARY_KEYS, read_gold, write_gold
from tenderlens.sinks.layouts import PARQUET, REPORT
from tenderlens.storage.folders import Folder
from tenderlens.storage.versions import Versions
from tenderlens.storage.workspace import scratch


@dataclass(frozen=True)
class Silver:
    """The stored silver tables used to build the gold layer."""

    contracts: DataFrame
    recipients: DataFrame
    entities: DataFrame


def build(
    manifest: DataFrame,
    files: DataFrame,
    region_codes: DataFrame,
    internal: Folder,
    public: Folder,
    released: DataFrame | None = None,
) -> None:
    """Write bronze and silver (which contain personal tax codes) to `internal`, gold to `public`.

    Each layer reads the previous one from storage. `bronze/quarantine` lists every rejected file
    and record. If `released` (the last release's contracts) is given, gold includes a changelog.
    """
    with scratch(internal.spark):
        unpacked = unpack_verified(manifest, files)
        bronze = write_bronze(unpacked, internal / "bronze", keep=gold.QUALITY_COLUMNS)
        silver = _write_silver(bronze, internal / "silver")
        tables = _site_tables(silver, region_codes)
        tables["quality_report"] = gold.quality_report(
            bronze.as_written("lots", gold.QUALITY_COLUMNS),
            bronze.as_written("winners", ["src", "cig"]),
            silver.contracts,
        )
        if released is not None:
            tables["release_changelog"] = build_changelog(silver.contracts, released)
        writes = [partial(write_gold, df, public, name) for name, df in tables.items()]
        run_concurrently(public.spark, *writes)


def rebuild(
    manifest: DataFrame, files: DataFrame, region_codes: DataFrame, root: Folder
) -> Folder:
    """Commit a full build as the next version of `root` and return its gold folder."""
    versions = Versions(root)
    with versions.commit() as staging:
        build(manifest, files, region_codes, staging, staging / "gold")
    return versions.latest() / "gold"


def entity_totals(gold_folder: Folder) -> DataFrame:
    """Union the three stored summary tables, with `entity_type` and `entity_id` columns."""
    summaries = [
        read_gold(gold_folder, f"{entity_type}_totals")
        .withColumnRenamed(key_col, "entity_id")
        .select(F.lit(entity_type).alias("entity_type"), "*")
        for entity_type, key_col in SUMMARY_KEYS.items()
    ]
    return union_all(*summaries)


def reproduce_contracts(
    manifest: DataFrame,
    files: DataFrame,
    region_codes: DataFrame,
    as_of: datetime | str,
    root: Folder,
) -> DataFrame:
    """Rebuild the published contracts from raw files, using the manifest as of a point in time.

    Also writes `unavailable_files`, listing that manifest's files that are now missing or modified.
    """
    versions = Versions(root)
    with scratch(root.spark), versions.commit() as staging:
        unpacked = unpack_verified(
            manifest.filter(fetched_before(as_of)), files, ["lots"]
        )
        unavailable = unpacked.files().filter(
            F.col("problem").isin("missing", "mismatch")
        )
        bronze = cast_lot_columns(
            select_merge_columns(unpacked.rows("lots"), gold.REGIONAL_FIELDS)
        )
        regional = gold.regional_contracts(merge_contracts(bronze), region_codes)
        run_concurrently(
            root.spark,
            lambda: REPORT.write(
                unavailable.select("path", "problem"), staging / "unavailable_files"
            ),
            lambda: write_gold(regional, staging, "regional_contracts"),
        )
    return read_gold(versions.latest(), "regional_contracts")


def _write_silver(bronze: Bronze, folder: Folder) -> Silver:
    lots = bronze.table("lots")
    winners = bronze.table("winners")

    def write_contracts() -> DataFrame:
        contracts = PARQUET.store(merge_contracts(lots), folder / "contracts")
        PARQUET.write(category_bridge(lots, contracts), folder / "cpv_bridge")
        return contracts

    tables = run_concurrently(
        folder.spark,
        write_contracts,
        lambda: PARQUET.store(awards.recipients(winners), folder / "recipients"),
        lambda: PARQUET.store(awards.entities(lots, winners), folder / "entities"),
    )
    return Silver(*tables)


def _site_tables(silver: Silver, region_codes: DataFrame) -> dict[str, DataFrame]:
    contracts = silver.contracts
    return {
        "municipality_totals": gold.municipality_totals(contracts),
        "authority_totals": gold.authority_totals(contracts),
        "company_totals": gold.company_totals(
            awards.company_awards(silver.recipients, contracts)
        ),
        "regional_contracts": gold.regional_contracts(contracts, region_codes),
        "search_index": gold.search_index(silver.entities),
    }
