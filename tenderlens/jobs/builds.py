"""Jobs that build complete layers and releases from the manifest and the raw lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.jobs.inputs import read_lake
from tenderlens.operators.manifest import fetched_before
from tenderlens.plans import rebuild
from tenderlens.plans.bronze import build_bronze
from tenderlens.plans.bronze_cache import build_with_cache
from tenderlens.plans.releases import Releases
from tenderlens.session import wide_rows
from tenderlens.sources.tables import read_table
from tenderlens.storage.workspace import resolve_output_folder


@wide_rows
def build_bronze_from_archives(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Ingest hash-verified manifest files as typed bronze rows and report each file's status."""
    lake = read_lake(spark, data_dir, spread=True)
    bronze = build_bronze(
        lake.manifest(), lake.files(), resolve_output_folder(spark, out)
    )
    return bronze.ledger().filter(F.col("status") != "unlisted").drop("sha256")


@wide_rows
def bronze_cache_refresh(
    spark: SparkSession, data_dir: str, out: str | None = None, since: str | None = None
) -> DataFrame:
    """Refresh a bronze cache incrementally, processing only new content.

    If `since` is given, an empty cache is first seeded from the manifest as of that timestamp.
    """
    lake = read_lake(spark, data_dir, spread=True)
    cache = resolve_output_folder(spark, out)
    manifest, files = lake.manifest(), lake.files()
    if since and not cache.names():
        build_with_cache(manifest.filter(fetched_before(since)), files, cache)
    return build_with_cache(manifest, files, cache).report()


@wide_rows
def full_rebuild(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build bronze, silver and gold from the raw lake, and return the three gold summaries."""
    tables = _read_build_inputs(spark, data_dir)
    return rebuild.entity_totals(
        rebuild.rebuild(*tables, resolve_output_folder(spark, out))
    )


@wide_rows
def publish_release(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    first_release_at: str | None = None,
) -> DataFrame:
    """Publish gold as a new immutable version if the manifest has changed, and list all versions.

    If `first_release_at` is given and no release exists, first publish one as of that timestamp.
    """
    manifest, files, region_codes = _read_build_inputs(spark, data_dir)
    releases = Releases(resolve_output_folder(spark, out))
    if first_release_at and not releases.versions():
        releases.publish(
            manifest.filter(fetched_before(first_release_at)), files, region_codes
        )
    releases.publish(manifest, files, region_codes)
    return releases.inventory()


def reproduce_past_release(
    spark: SparkSession, data_dir: str, out: str | None = None, *, at: str
) -> DataFrame:
    """Rebuild the contracts as published at a past timestamp and report files no longer available."""
    tables = _read_build_inputs(spark, data_dir)
    return rebuild.reproduce_contracts(*tables, at, resolve_output_folder(spark, out))


def _read_build_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    lake = read_lake(spark, data_dir, spread=True)
    return lake.manifest(), lake.files(), read_table(spark, data_dir, "region_codes")
