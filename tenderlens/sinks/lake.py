"""The raw lake: unmodified downloaded files and the manifest that tracks them."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.schema import TABLES
from tenderlens.sinks.json_log import JsonLog
from tenderlens.sources import lake_files
from tenderlens.storage import blobs
from tenderlens.storage.folders import Folder

MANIFEST_COLUMNS = ("url", "path", "sha256", "bytes", "fetched_at", "last_modified")


def store_files(files: DataFrame, root: Folder, replace: bool) -> None:
    """Write each file to its `path` under `root`, directly from the executors."""
    write_partition = partial(blobs.put, root=root.uri, replace=replace)
    lake_files.with_file_metadata(files).select(
        "path", "content", "location"
    ).foreachPartition(write_partition)


def manifest_log(root: Folder) -> JsonLog:
    """Return the manifest log stored alongside the files of a lake or mirror."""
    return JsonLog(root / "manifest", TABLES["manifest_lines"])


class Lake:
    """A writable lake folder overlaid on a read-only, possibly empty set of base files.

    Ingestion records manifest entries in a write-ahead journal, writes the files, then commits
    the entries of verified files to the manifest. `prepare` completes that last step after a
    failure, so every file is logged exactly once wherever a run is interrupted.
    """

    def __init__(self, root: Folder, base_files: DataFrame, base_manifest: DataFrame):
        self.root = root
        self._stock = base_files
        self._stock_manifest = base_manifest
        self._manifest = manifest_log(root)
        self._journal = JsonLog(root / "journal", TABLES["manifest_lines"])

    def prepare(self) -> None:
        """Recover interrupted ingestion and import the base manifest. Call before planning a load."""
        self._log_finished_files()
        self._manifest.catch_up(self._stock_manifest)

    def manifest(self) -> DataFrame:
        """Return all manifest entries, for both base and ingested files."""
        return (
            self._manifest.read()
            if self._manifest.segments.numbers()
            else self._stock_manifest
        )

    def files(self) -> DataFrame:
        """Return one row per path. Ingested files take precedence over base files."""
        base_files = lake_files.with_file_metadata(self._stock)
        if not lake_files.has_files(self.root):
            return base_files
        ingested = lake_files.read_files(self.root)
        return lake_files.exclude_stored_paths(base_files, ingested).unionByName(
            ingested
        )

    def land(
        self, entries: DataFrame, contents: DataFrame, replace: bool = False
    ) -> None:
        """Write `contents` to their paths and log the manifest entries, one per path.

        Raises OSError if any file is missing or has the wrong checksum after the write.
        """
        segment = self._manifest.segments.next_number()
        expected_count = entries.count()
        if not expected_count:
            return
        self._journal.append(entries.select(*MANIFEST_COLUMNS), segment)
        store_files(contents, self.root, replace)
        self._log_finished_files()
        if missing_count := expected_count - self._manifest.read(segment).count():
            raise OSError(
                f"{missing_count} of {expected_count} files did not land in {self.root.path}"
            )

    def _log_finished_files(self) -> None:
        committed_segments = set(self._manifest.segments.numbers())
        for segment in self._journal.segments.numbers():
            if segment not in committed_segments:
                self._manifest.append(
                    self._in_place(self._journal.read(segment)), segment
                )

    def _in_place(self, entries: DataFrame) -> DataFrame:
        """Keep entries matching their stored file's hash. Tasks are sized by file bytes, not rows."""
        root = self.root.uri

        def compute_hashes(paths: pa.Array) -> pa.Array:
            return blobs.hash_files(
                blobs.resolve_location(root, path) for path in paths.to_pylist()
            )

        # Nondeterministic because the UDF reads files and must not be pushed below the repartition.
        hash_udf = F.arrow_udf(compute_hashes, "string").asNondeterministic()
        repartitioned = lake_files.repartition_by_bytes(entries, "path")
        return repartitioned.filter(hash_udf("path") == F.col("sha256")).hint(
            "rebalance"
        )
