"""Replicate the lake to its public mirror, standalone or as the second stage of the weekly run."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.files import dataset_of
from tenderlens.operators.manifest import mirror_actions
from tenderlens.operators.reshape import union_all
from tenderlens.plans.sync import sync_catalog
from tenderlens.schema import TABLES
from tenderlens.sinks.json_log import JsonLog
from tenderlens.sinks.lake import Lake, manifest_log, store_files
from tenderlens.storage.folders import Folder
from tenderlens.storage.workspace import broadcast_if_small, materialize

log = logging.getLogger(__name__)

UPLOAD_ACTIONS = ("new", "changed")


def mirror(
    files: DataFrame, manifest: DataFrame, listing: DataFrame, root: Folder
) -> DataFrame:
    """Copy new and changed files and the manifest into the mirror. Nothing is deleted.

    `listing` describes the mirror's contents before the first run. Uploads are committed to the
    mirror's own `listing` log only once complete, so a restart finishes an interrupted copy.
    """
    commit_log = JsonLog(root / "listing", TABLES["mirror_files"])
    actions = materialize(
        mirror_actions(files, _current_listing(listing, commit_log.read()))
    )
    uploads = actions.filter(F.col("action").isin(*UPLOAD_ACTIONS)).drop("action")
    if not uploads.isEmpty():
        contents = files.join(
            broadcast_if_small(uploads.select("path")), "path", "left_semi"
        )
        store_files(contents, root, replace=True)
        now = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
        commit_log.append(uploads.withColumn("committed_at", now))
    manifest_log(root).catch_up(manifest)
    return actions


def run_weekly_sync(
    lake: Lake,
    replies: DataFrame,
    downloads: DataFrame,
    listing: DataFrame,
    mirror_root: Folder,
) -> DataFrame:
    """Sync, then mirror, and summarize both per dataset. If the sync fails, nothing is mirrored.

    Start, failure and end events are written to the logger and to the lake's `runs` folder.
    """
    _log_event(lake, "start")
    stage = "sync"
    try:
        synced = sync_catalog(lake, replies, downloads)
        stage = "mirror"
        manifest = lake.manifest()
        mirrored = mirror(lake.files(), manifest, listing, mirror_root)
    except Exception as error:
        _log_event(lake, f"failed in stage {stage}: {error}", logging.ERROR)
        raise
    _log_event(lake, "end")
    return _summarize_run(synced, mirrored, manifest)


def _current_listing(initial_listing: DataFrame, commits: DataFrame) -> DataFrame:
    latest_commit = F.max(F.struct("committed_at", "sha256", "bytes")).alias("copy")
    updates = (
        commits.groupBy("path")
        .agg(latest_commit)
        .select("path", "copy.sha256", "copy.bytes")
    )
    return updates.union(
        initial_listing.join(updates, "path", "left_anti").select(updates.columns)
    )


def _log_event(lake: Lake, event: str, level: int = logging.INFO) -> None:
    log.log(level, "weekly run: %s", event)
    now = datetime.now(UTC)
    (lake.root / "runs").write_text(
        f"{now:%Y%m%dT%H%M%S%f}.log", f"{now.isoformat()} {event}\n"
    )


def _summarize_run(
    synced: DataFrame, mirrored: DataFrame, manifest: DataFrame
) -> DataFrame:
    status, action = F.col("status"), F.col("action")
    events = union_all(
        synced.select("path", status),
        mirrored.select("path", action, "bytes"),
        manifest.select("path"),
    )
    statuses = ("landed", "rejected", "not_fetched")
    summary = events.groupBy(dataset_of(F.col("path")).alias("dataset")).agg(
        *[F.count_if(status == name).alias(name) for name in statuses],
        F.count_if(action.isin(*UPLOAD_ACTIONS)).alias("uploaded"),
        F.count_if(action == "unchanged").alias("skipped"),
        F.count(action).alias("mirrored_files"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("mirrored_bytes"),
        F.count_if(status.isNull() & action.isNull()).alias("logged_lines"),
    )
    return summary.filter(F.greatest(*statuses, "mirrored_files") > 0)
