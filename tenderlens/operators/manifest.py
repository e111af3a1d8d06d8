"""Reconcile data lake files with the manifest, the mirror and the expected schemas.

File contents are hashed where they are read; only paths and hashes are shuffled.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.files import is_partial_download, path_segment
from tenderlens.schema import LOT_COLUMNS, WINNER_COLUMNS
from tenderlens.sources.lake_files import with_file_metadata
from tenderlens.storage.workspace import (
    is_broadcastable,
    materialize,
    materialize_lookup,
)

HASH_PROBLEMS = ("missing", "mismatch", "unlisted")


def fetched_before(cutoff: datetime | str) -> Column:
    """Check whether a manifest entry predates `cutoff`. Naive timestamps are treated as UTC."""
    cutoff_ts = datetime.fromisoformat(str(cutoff))
    if cutoff_ts.tzinfo:
        cutoff_ts = cutoff_ts.astimezone(UTC).replace(tzinfo=None)
    return F.col("fetched_at") < F.lit(cutoff_ts.isoformat()).cast("timestamp_ntz")


def get_latest_hashes(manifest: DataFrame) -> DataFrame:
    """Return the hash from each path's latest manifest entry as `listed_sha256`."""
    return manifest.groupBy("path").agg(_latest_hash().alias("listed_sha256"))


def verify_hashes(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Classify each path as `ok`, `mismatch`, `missing` or `unlisted`, and return both hashes."""
    actual_hashes = _drop_unfinished(with_file_metadata(files)).select(
        "path", F.col("sha256").alias("actual_sha256")
    )
    status = F.coalesce(_hash_problem(F.col("actual_sha256")), F.lit("ok"))
    return (
        get_latest_hashes(manifest)
        .join(actual_hashes, "path", "full")
        .select("path", status.alias("status"), "listed_sha256", "actual_sha256")
    )


def validate_files(expected_hashes: DataFrame, files: DataFrame) -> DataFrame:
    """Return every expected or stored file, setting `problem` where hash validation fails.

    If the expected hashes are too large to broadcast, joining them would shuffle inline file
    contents. Rows with inline contents are then validated in a separate pass and joined only to
    the resulting failures.
    """
    stored_files = _drop_unfinished(with_file_metadata(files))
    expected_hashes = materialize(expected_hashes)
    if is_broadcastable(expected_hashes):
        checked_files = _with_hash_problem(stored_files, F.broadcast(expected_hashes))
    else:
        inline_files = stored_files.filter("location IS NULL")
        external_files = stored_files.filter("location IS NOT NULL")
        failures = materialize_lookup(
            _with_hash_problem(inline_files, expected_hashes)
            .select("path", "problem")
            .dropna()
        )
        checked_files = inline_files.join(failures, "path", "left").unionByName(
            _with_hash_problem(external_files, expected_hashes)
        )
    unmatched = expected_hashes.join(
        _drop_unfinished(files).select("path"), "path", "left_anti"
    )
    missing_files = unmatched.select("path", F.lit("missing").alias("problem"))
    return checked_files.unionByName(missing_files, allowMissingColumns=True)


def changes_since(manifest: DataFrame, cutoff: datetime | str) -> DataFrame:
    """Return paths that are new or have a different hash than in the manifest as of `cutoff`."""
    old_hash = F.col("old_sha256")
    new_hash = F.col("new_sha256")
    return (
        _drop_unfinished(manifest)
        .groupBy("path")
        .agg(
            _latest_hash(fetched_before(cutoff)).alias("old_sha256"),
            _latest_hash().alias("new_sha256"),
        )
        .filter(~old_hash.eqNullSafe(new_hash))
        .select(
            "path",
            F.nvl2(old_hash, F.lit("changed"), F.lit("new")).alias("change_type"),
            old_hash,
            new_hash,
        )
    )


def mirror_actions(files: DataFrame, mirror_files: DataFrame) -> DataFrame:
    """Mark each path `new`, `changed`, `unchanged` or `kept`, with its post-sync hash and size."""
    lake_files = _drop_unfinished(with_file_metadata(files)).select(
        "path", F.col("sha256").alias("lake_sha256"), F.col("bytes").alias("lake_bytes")
    )
    action = (
        F.when(F.col("lake_sha256").isNull(), "kept")
        .when(F.col("sha256").isNull(), "new")
        .when(F.col("lake_sha256") == F.col("sha256"), "unchanged")
        .otherwise("changed")
    )
    return lake_files.join(mirror_files, "path", "full").select(
        "path",
        action.alias("action"),
        F.coalesce("lake_sha256", "sha256").alias("sha256"),
        F.coalesce("lake_bytes", "bytes").alias("bytes"),
    )


def schema_drift(inspected_archives: DataFrame) -> DataFrame:
    """Compare each usable archive's header with the schema expected from its file name."""
    is_winners_file = path_segment(F.col("path"), 1).contains("aggiudicatari")
    expected_columns = F.when(is_winners_file, F.lit(list(WINNER_COLUMNS))).otherwise(
        F.lit(list(LOT_COLUMNS))
    )
    header = F.col("header")
    extra_columns = F.filter(
        header, lambda name: ~F.array_contains(expected_columns, name)
    )
    status = (
        F.when(header == expected_columns, "same")
        .when(F.sort_array(header) == F.sort_array(expected_columns), "reordered")
        .otherwise("different")
    )
    return inspected_archives.filter("usable").select(
        "path",
        F.when(is_winners_file, "winners").otherwise("lots").alias("layout"),
        F.size(header).alias("n_columns"),
        F.array_join(F.array_except(expected_columns, header), ",").alias(
            "missing_columns"
        ),
        F.array_join(extra_columns, ",").alias("extra_columns"),
        status.alias("status"),
    )


def _drop_unfinished(df: DataFrame) -> DataFrame:
    return df.filter(~is_partial_download(F.col("path")))


def _latest_hash(condition: Column | None = None) -> Column:
    entry = F.struct("fetched_at", "sha256")
    return F.max(entry if condition is None else F.when(condition, entry))["sha256"]


def _with_hash_problem(files: DataFrame, expected_hashes: DataFrame) -> DataFrame:
    joined = files.join(expected_hashes, "path", "left")
    return joined.withColumn("problem", _hash_problem(F.col("sha256"))).drop(
        "listed_sha256"
    )


def _hash_problem(actual_hash: Column) -> Column:
    expected_hash = F.col("listed_sha256")
    return (
        F.when(actual_hash.isNull(), "missing")
        .when(expected_hash.isNull(), "unlisted")
        .when(actual_hash != expected_hash, "mismatch")
    )
