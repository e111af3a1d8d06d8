"""Content-addressed cache of bronze rows. Entries are keyed by raw file hash and never go stale."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.files import is_archive, src_of_path
from tenderlens.operators.manifest import verify_hashes
from tenderlens.plans.bronze import Bronze, write_bronze
from tenderlens.sources.archives import unpack_archives
from tenderlens.storage.folders import Folder
from tenderlens.storage.versions import Versions
from tenderlens.storage.workspace import materialize, scratch, materialize_lookup


@dataclass(frozen=True)
class CachedBuild:
    """A build's verified archives (`path`, `sha256`) and the cache state before and after it."""

    archives: DataFrame
    before: Bronze
    after: Bronze

    def table(self, layout: str) -> DataFrame:
        """Read bronze `lots` or `winners`. The result is identical to an uncached build."""
        entries = self.after.table(layout)
        matched = entries.drop("src", "path").join(
            materialize_lookup(self.archives), "sha256"
        )
        return matched.withColumn("src", src_of_path(F.col("path"))).select(
            entries.columns
        )

    def report(self) -> DataFrame:
        """Report the action (`reused` or `converted`), path count and row count per loaded hash."""
        path_counts = self.archives.groupBy("sha256").agg(F.count("*").alias("paths"))
        cached_hashes = self.before.table("files").select(
            "sha256", F.lit("reused").alias("action")
        )
        return (
            self.after.ledger()
            .filter(F.col("status") == "loaded")
            .join(path_counts, "sha256")
            .join(cached_hashes, "sha256", "left")
            .fillna({"action": "converted"})
            .select("sha256", "action", "paths", "layout", "n_rows")
        )


def build_with_cache(
    manifest: DataFrame, files: DataFrame, root: Folder
) -> CachedBuild:
    """Verify all checksums, deduplicate archives by hash and convert the cache misses.

    New entries are committed atomically, so an interrupted run never exposes a partial entry.
    Unusable archives get no entry, but are recorded in `files` to avoid reopening them.
    """
    spark, versions = root.spark, Versions(root)
    archives = materialize(
        verify_hashes(manifest, files)
        .filter((F.col("status") == "ok") & is_archive(F.col("path")))
        .select("path", F.col("actual_sha256").alias("sha256"))
    )
    before = Bronze(spark, versions.folders())
    deduplicated = archives.groupBy("sha256").agg(F.min("path").alias("path"))
    cache_misses = deduplicated.join(
        before.table("files").select("sha256"), "sha256", "left_anti"
    )
    if not cache_misses.isEmpty():
        with scratch(spark), versions.commit() as staging_dir:
            uncached = files.join(
                materialize_lookup(cache_misses.select("path")), "path", "left_semi"
            )
            write_bronze(unpack_archives(uncached), staging_dir)
    return CachedBuild(archives, before, Bronze(spark, versions.folders()))
