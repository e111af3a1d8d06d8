"""Ingest raw archives into typed bronze tables, tracking the load status of every file."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens import schema
from tenderlens.functions.lots import is_main_row
from tenderlens.operators.bronze import clean_winners, cast_lot_columns
from tenderlens.operators.manifest import (
    HASH_PROBLEMS,
    validate_files,
    get_latest_hashes,
)
from tenderlens.operators.reshape import union_all
from tenderlens.plans.concurrency import run_concurrently
from tenderlens.sinks.layouts import PARQUET
from tenderlens.sources.archives import UnpackedArchives, unpack_archives
from tenderlens.storage.folders import Folder
from tenderlens.storage.versions import Versions
from tenderlens.storage.workspace import scratch

_LINEAGE_SCHEMA = "src string, path string, sha256 string"
_SCHEMAS = {
    "lots": f"{schema.TYPED_LOT_SCHEMA}, {_LINEAGE_SCHEMA}",
    "winners": f"{schema.text_schema(schema.WINNER_COLUMNS)}, {_LINEAGE_SCHEMA}",
    "files": "path string, sha256 string, layout string, problem string",
    "quarantine": "path string, problem string, record string",
}


@dataclass(frozen=True)
class Bronze:
    """One or more folders written by `write_bronze`, read as a single dataset."""

    spark: SparkSession
    folders: Sequence[Folder]

    def table(self, name: str) -> DataFrame:
        """Read `lots`, `winners`, `files` or `quarantine`. Each row has its raw file's `path`."""
        table_dirs = [folder / name for folder in self.folders]
        return PARQUET.read_all(self.spark, table_dirs, _SCHEMAS[name])

    def as_written(self, layout: str, columns: Sequence[str]) -> DataFrame:
        """Read the raw string values of columns passed to `write_bronze` in `keep`."""
        table_dirs = [folder / layout for folder in self.folders]
        raw_schema = f"written struct<{schema.text_schema(columns)}>"
        return PARQUET.read_all(self.spark, table_dirs, raw_schema).select("written.*")

    def ledger(self) -> DataFrame:
        """Return each raw file's `status` and, if loaded, stats computed from its stored rows."""
        euros = F.when(is_main_row(), F.col(schema.AMOUNT)).alias("euros")
        records = union_all(
            self.table("lots").select("path", euros, schema.PUBLISHED),
            self.table("winners").select("path"),
            self.table("quarantine").select("path", "problem"),
        )
        file_stats = records.groupBy("path").agg(
            F.count_if(F.col("problem").isNull()).alias("n_rows"),
            F.count("problem").alias("bad_records"),
            F.sum("euros").alias("euros"),
            F.min(schema.PUBLISHED).alias("first_published"),
            F.max(schema.PUBLISHED).alias("last_published"),
        )
        problem = F.col("problem")
        status = F.when(problem.isNull(), "loaded").when(
            problem.isin(*HASH_PROBLEMS), problem
        )
        count_cols = [
            F.when(problem.isNull(), F.coalesce(name, F.lit(0))).alias(name)
            for name in ("n_rows", "bad_records")
        ]
        return (
            self.table("files")
            .join(file_stats, "path", "left")
            .select(
                "path",
                "sha256",
                status.otherwise("unusable").alias("status"),
                "layout",
                *count_cols,
                "euros",
                "first_published",
                "last_published",
            )
        )


def unpack_verified(
    manifest: DataFrame,
    files: DataFrame,
    layouts: Sequence[str] = tuple(schema.LAYOUTS),
) -> UnpackedArchives:
    """Unpack files whose checksum matches the manifest, and report the rest."""
    return unpack_archives(validate_files(get_latest_hashes(manifest), files), layouts)


def write_bronze(
    unpacked: UnpackedArchives, folder: Folder, keep: Collection[str] = ()
) -> Bronze:
    """Write typed lots, cleaned winners, the file list, and quarantined records with their reasons.

    Raw values of the columns in `keep` are also stored, to avoid parsing them again.
    """

    def read_rows(layout: str) -> DataFrame:
        parsed = unpacked.rows(layout)
        raw_cols = [name for name in parsed.columns if name in keep]
        return parsed.withColumn("written", F.struct(*raw_cols)) if raw_cols else parsed

    run_concurrently(
        folder.spark,
        lambda: PARQUET.write(cast_lot_columns(read_rows("lots")), folder / "lots"),
        lambda: PARQUET.write(clean_winners(read_rows("winners")), folder / "winners"),
        lambda: PARQUET.write(unpacked.files(), folder / "files"),
        lambda: PARQUET.write(unpacked.rejected(), folder / "quarantine"),
    )
    return Bronze(folder.spark, [folder])


def build_bronze(manifest: DataFrame, files: DataFrame, root: Folder) -> Bronze:
    """Rebuild bronze from all verified files and commit it as the next version under `root`."""
    versions = Versions(root)
    with scratch(root.spark), versions.commit() as staging_dir:
        write_bronze(unpack_verified(manifest, files), staging_dir)
    return Bronze(root.spark, [versions.latest()])
