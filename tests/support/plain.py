"""Pure Python reference implementations of the zip ingestion rules that SQL cannot express."""

import io
import re
import zipfile
import zlib
from collections import defaultdict
from pathlib import Path
from typing import NamedTuple

from tenderlens.jobs import lake_sql
from tenderlens.schema import LAYOUTS
from tests.support.compare import run_sql
from tests.support.tables import read_rows, sha256, write_tables


class Scan(NamedTuple):
    layout: str
    rows: list[dict]
    bad_records: int


def parse_csv(text: str) -> list[list[str | None]]:
    records = []
    fields = []
    value = ""
    in_quotes = False
    at_line_start = True
    characters = iter(text + "\n")
    for character in characters:
        if in_quotes and character == "\\":
            next_char = next(characters)
            value += next_char if next_char in '"\\' else character + next_char
        elif character == '"':
            in_quotes = not in_quotes
        elif in_quotes or character not in ";\n":
            value += character
        elif character == ";" or not at_line_start:
            fields.append(value or None)
            value = ""
        at_line_start = character == "\n" and not in_quotes
        if at_line_start and fields:
            records.append(fields)
            fields = []
    return records


def members(content: bytes) -> list[bytes | None] | None:
    """Return each zip member's bytes (None if corrupt), or None if the content is not a zip."""

    def read_member(archive: zipfile.ZipFile, name: str) -> bytes | None:
        try:
            return archive.read(name)
        except (zipfile.BadZipFile, zlib.error):
            return None

    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None
    return [read_member(archive, name) for name in archive.namelist()]


def records(file: dict) -> list[list[str | None]] | None:
    """Return an archive's CSV records with the header lowercased, or None if it is invalid."""
    contents = members(file["content"])
    if (
        not file["path"].endswith(".zip")
        or not contents
        or len(contents) > 1
        or contents[0] is None
    ):
        return None
    header, *data_rows = parse_csv(contents[0].decode()) or [[]]
    return [[name.lower() for name in header], *data_rows]


def scan(file: dict) -> Scan | None:
    header, *data_rows = records(file) or [None]
    for layout, columns in LAYOUTS.items():
        if header == list(columns):
            lineage = {"src": file["path"].split("/")[-1][:-4], "path": file["path"]}
            rows = [
                dict(zip(columns, r)) | lineage
                for r in data_rows
                if len(r) == len(columns)
            ]
            return Scan(layout, rows, len(data_rows) - len(rows))
    return None


def read_verified_files(data_dir: str, before: str = "9999") -> list[dict]:
    lines = read_rows(data_dir, "manifest_lines")
    lines.sort(key=lambda line: (line["fetched_at"], line["sha256"]))
    checksums = {
        line["path"]: line["sha256"]
        for line in lines
        if str(line["fetched_at"]) < before
    }
    files = read_rows(data_dir, "raw_files")
    return [
        file for file in files if checksums.get(file["path"]) == sha256(file["content"])
    ]


def scan_archive_rows(files: list[dict]) -> dict[str, list[dict]]:
    rows_by_layout = defaultdict(list)
    for result in filter(None, map(scan, files)):
        rows_by_layout[result.layout] += result.rows
    return rows_by_layout


def build_unpacked_dir(output_dir: Path, data_dir: str, files: list[dict]) -> str:
    """Write a data directory with lots and winners tables extracted from the given archives."""
    region_codes = read_rows(data_dir, "region_codes")
    return write_tables(
        output_dir, region_codes=region_codes, **scan_archive_rows(files)
    )


def described(download: dict) -> dict:
    return {
        "sha256": sha256(download["content"]),
        "bytes": len(download["content"]),
        "fetched_at": download["fetched_at"],
        "last_modified": download["last_modified"],
    }


def select_first_zip(downloads: list[dict]) -> tuple[str, dict]:
    zips = [described(d) for d in downloads if members(d["content"]) is not None]
    if not zips:
        null_metadata = dict.fromkeys(
            ["sha256", "bytes", "fetched_at", "last_modified"]
        )
        return "rejected" if downloads else "not_fetched", null_metadata
    zips.sort(key=lambda d: (d["fetched_at"], d["sha256"], d["last_modified"] or "~"))
    return "landed", zips[0]


def expected_sync_rows(data_dir: str) -> list[dict]:
    downloads = read_rows(data_dir, "downloads")
    rows = []
    for pending in run_sql(data_dir, lake_sql.PENDING_FILES):
        status, metadata = select_first_zip(
            [d for d in downloads if d["url"] == pending["url"]]
        )
        rows.append(
            {"path": pending["path"], "url": pending["url"], "status": status}
            | metadata
        )
    return rows


def expected_backfill_rows(data_dir: str) -> list[dict]:
    checksums = {
        file["path"]: sha256(file["content"])
        for file in read_rows(data_dir, "raw_files")
    }
    datasets = {reply["dataset"] for reply in read_rows(data_dir, "catalog_replies")}
    downloads = read_rows(data_dir, "downloads")
    rows = []
    for dataset in filter(re.compile("cig-[0-9]{4}").match, datasets):
        for month in range(1, 13):
            name = f"cig_csv_{dataset[4:8]}_{month:02d}.zip"
            path, url_suffix = (
                f"raw/portal/{dataset}/{name}",
                f"/{dataset}/filesystem/{name}",
            )
            status, metadata = select_first_zip(
                [d for d in downloads if d["url"].endswith(url_suffix)]
            )
            rows.append(
                {
                    "dataset": dataset,
                    "file_month": month,
                    "path": path,
                    "status": "present" if path in checksums else status,
                    "sha256": checksums.get(path, metadata["sha256"]),
                }
            )
    return rows


def expected_refresh_rows(data_dir: str) -> list[dict]:
    def recency_key(row: dict) -> tuple:
        return row["fetched_at"], row["sha256"], row["last_modified"] or ""

    lines = sorted(read_rows(data_dir, "manifest_lines"), key=recency_key)
    zips = [
        d for d in read_rows(data_dir, "downloads") if members(d["content"]) is not None
    ]
    rows = []
    for path, line in {line["path"]: line for line in lines}.items():
        url_downloads = [d for d in zips if d["url"] == line["url"]]
        newer_downloads = [
            d for d in url_downloads if d["fetched_at"] > line["fetched_at"]
        ]
        if not newer_downloads:
            continue
        latest = max(map(described, newer_downloads), key=recency_key)
        if line["last_modified"] and line["last_modified"] == latest["last_modified"]:
            action = "not_modified"
        else:
            action = (
                "same_content" if latest["sha256"] == line["sha256"] else "replaced"
            )
        current = latest if action == "replaced" else line
        metadata = {
            name: current[name] for name in ("sha256", "bytes", "last_modified")
        }
        rows.append({"path": path, "action": action} | metadata)
    return rows
