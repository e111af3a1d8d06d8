"""Test raw file ingestion, manifest logging, refresh and mirroring, including failure recovery."""

import json
from collections import Counter
from pathlib import Path

import pytest

from tenderlens.jobs import archives, builds, streams
from tenderlens.sinks.lake import store_files
from tenderlens.sources.lake_files import read_files
from tenderlens.sources.tables import read_table
from tenderlens.storage.folders import Folder
from tests.support import tables
from tests.support.compare import assert_same_rows, collect_as_map, collect_rows
from tests.support.tables import read_rows, sha256


def count_manifest_entries(lake_dir: Path) -> Counter:
    files = (lake_dir / "manifest").glob("version=*/*.json")
    entries = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    return listing(entries)


def listing(rows: list[dict]) -> Counter:
    return Counter((row["path"], row["sha256"]) for row in rows)


def count_stored_files(folder) -> Counter:
    return Counter((file.path, file.sha256) for file in read_files(folder).collect())


def landed(rows: list[dict]) -> Counter:
    return listing([row for row in rows if row["status"] == "landed"])


def assert_files_added_to_lake(root, data_dir: str, expected_files: Counter) -> None:
    assert count_stored_files(root / "lake") == expected_files
    existing_entries = listing(read_rows(data_dir, "manifest_lines"))
    assert (
        count_manifest_entries(Path(root.path) / "lake")
        == existing_entries + expected_files
    )


@pytest.fixture(scope="module")
def folder_dir(spark, awkward_dir, tmp_path_factory) -> str:
    """Return a copy of the edge-case lake with its raw files stored in a directory."""
    top_level_files = [
        file for file in read_rows(awkward_dir, "raw_files") if "/" not in file["path"]
    ]
    log_tables = {
        name: read_rows(awkward_dir, name)
        for name in ("manifest_lines", "mirror_files")
    }
    data_dir = tables.write_tables(
        tmp_path_factory.mktemp("folder"), raw_files=top_level_files, **log_tables
    )
    files_df = read_table(spark, awkward_dir, "raw_files").filter("path LIKE 'raw/%'")
    store_files(files_df, Folder(spark, data_dir) / "lake", replace=False)
    return data_dir


@pytest.mark.parametrize(
    "job",
    [
        archives.validate_archives,
        builds.build_bronze_from_archives,
        streams.stream_new_archives,
    ],
)
def test_folder_source_matches_table_source(spark, awkward_dir, folder_dir, job):
    assert_same_rows(job(spark, folder_dir), collect_rows(job(spark, awkward_dir)))


def test_validates_archive_larger_than_2_gib(spark, tmp_path):
    (tmp_path / "lake" / "raw").mkdir(parents=True)
    with (tmp_path / "lake" / "raw" / "sparse.zip").open("wb") as file:
        file.seek(3 << 30)
        file.write(tables.make_zip("a;b"))
    validation_df = archives.validate_archives(spark, str(tmp_path))
    assert collect_as_map(validation_df, "path", "usable") == {"raw/sparse.zip": True}
