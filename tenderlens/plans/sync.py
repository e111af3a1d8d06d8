"""Ingest files from the portal into the lake. Each plan returns the run's status for each file.

The downloads table is append-only, so each plan first filters it to the relevant downloads.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.files import LAKE_PREFIX, content_hash
from tenderlens.operators import catalog
from tenderlens.plans.concurrency import run_concurrently
from tenderlens.sinks.lake import Lake
from tenderlens.sinks.layouts import JSON_LINES
from tenderlens.sources.selective import filter_by_keys
from tenderlens.storage.workspace import broadcast_if_small, materialize

log = logging.getLogger(__name__)


def sync_catalog(
    lake: Lake, responses: DataFrame, downloads: DataFrame, dataset: str | None = None
) -> DataFrame:
    """Ingest catalog files that are missing from the lake, optionally for a single dataset.

    Unparseable catalog responses are written to the lake's `catalog_errors` and do not fail the run.
    """
    if dataset is not None:
        responses = responses.filter(F.col("dataset") == dataset)
    _, resources = run_concurrently(
        lake.root.spark, lake.prepare, lambda: _load_resources(lake, responses)
    )

    pending = materialize(catalog.pending(resources, lake.files()))
    (downloads,) = filter_by_keys([downloads], pending.select("url"))
    selected = materialize(
        catalog.choose_downloads(pending, catalog.answers(downloads), "url")
    )
    _land_files(lake, selected.filter(F.col("status") == "landed"), downloads)
    metadata_cols = [
        f"download.{name}"
        for name in ("sha256", "bytes", "fetched_at", "last_modified")
    ]
    return selected.select("path", "url", "status", *metadata_cols)


def backfill(lake: Lake, expected: DataFrame, downloads: DataFrame) -> DataFrame:
    """Ingest files in `catalog.monthly_files` that are missing from the lake, matched by name only."""
    lake.prepare()
    path = F.col("path")
    existing = (
        lake.files()
        .filter(path.startswith(f"{LAKE_PREFIX}/cig-") & path.contains("/cig_csv_"))
        .select("path", F.col("sha256").alias("held_sha256"))
    )
    url_suffix = F.explode(catalog.url_ends(F.col("url")))
    missing = expected.join(existing, "path", "left_anti")
    urls = downloads.select("url", url_suffix.alias("url_end")).join(
        missing, "url_end", "left_semi"
    )
    (downloads,) = filter_by_keys([downloads], urls.select("url"))
    responses = catalog.answers(downloads).withColumn("url_end", url_suffix)
    selected = materialize(
        catalog.choose_downloads(expected, responses, "url_end")
        .join(existing, "path", "left")
        .withColumn("status", F.nvl2("held_sha256", F.lit("present"), "status"))
    )
    _land_files(lake, selected.filter(F.col("status") == "landed"), downloads)
    sha256 = F.coalesce("held_sha256", "download.sha256").alias("sha256")
    return selected.select("dataset", "file_month", "path", "status", sha256)


def refresh_republished(lake: Lake, downloads: DataFrame) -> DataFrame:
    """Replace files that the portal republished under the same name with new content."""
    lake.prepare()
    manifest = lake.manifest()
    (downloads,) = filter_by_keys(
        [downloads], catalog.fetched_again(manifest, downloads)
    )
    compared = materialize(catalog.republished(manifest, catalog.answers(downloads)))
    is_replaced = F.col("action") == "replaced"
    _land_files(lake, compared.filter(is_replaced), downloads, replace=True)
    current = F.when(is_replaced, F.col("download")).otherwise(F.col("line"))
    metadata_cols = [
        current[name].alias(name) for name in ("sha256", "bytes", "last_modified")
    ]
    return compared.select("path", "action", *metadata_cols)


def _load_resources(lake: Lake, responses: DataFrame) -> DataFrame:
    resources = materialize(catalog.resources(responses))
    errors = JSON_LINES.save(
        resources.filter(~F.col("readable")), lake.root / "catalog_errors"
    )
    if error_count := errors.count():
        log.error(
            "%d catalogue replies are unreadable; see %s", error_count, lake.root.path
        )
    return resources


def _land_files(
    lake: Lake, selected: DataFrame, downloads: DataFrame, replace: bool = False
) -> None:
    """Join the selected paths to their content and ingest them. Selection used only hashes."""
    entries = selected.select("path", "download.*")
    targets = broadcast_if_small(
        entries.select(F.col("url").alias("chosen_url"), "sha256", "path")
    )
    # Null-safe equality stops the optimizer from null-checking the hash of every scanned row.
    hash_matches = F.col("sha256").eqNullSafe(content_hash(F.col("content")))
    contents = downloads.join(
        targets, (F.col("url") == F.col("chosen_url")) & hash_matches
    )
    lake.land(entries, contents, replace)
