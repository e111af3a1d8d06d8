"""Builders for input rows, archives and data directories. All codes and names are synthetic."""

import hashlib
import io
import json
import zipfile
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tenderlens.schema import LOT_COLUMNS, TABLES

JANUARY = "cig_csv_2025_01"
FEBRUARY = "cig_csv_2025_02"
APRIL_DELTA = "20260401-cig_csv"
OCTOBER_DELTA = "20261001-cig_csv"
SPRING = datetime(2026, 4, 6, 19)
AUTUMN = datetime(2026, 10, 5, 19)
PORTAL_URL = "https://portal.example/dataset"

# Synthetic personal tax code with a valid check character.
PERSON_TAX_CODE = "TSTTST00A00Z001V"

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def cig(number: int) -> str:
    return f"T{number:09d}"


def vat(number: int) -> str:
    """Return a valid VAT code: `number` zero-padded to ten digits, plus a check digit."""
    body = f"{number:010d}"
    total = sum(
        sum(divmod(int(digit) * (1 + i % 2), 10)) for i, digit in enumerate(body)
    )
    return f"{body}{-total % 10}"


def make_lot(number: int, src: str = JANUARY, **values) -> dict:
    """Build a lot row, marked as the lot's primary row (`flag_prevalente`) by default."""
    return {"cig": cig(number), "src": src, "flag_prevalente": "1"} | values


def make_winner(
    number: int, code: str | None, src: str = "aggiudicatari_csv", **values
) -> dict:
    return {"cig": cig(number), "codice_fiscale": code, "src": src} | values


def csv_line(values) -> str:
    escapes = str.maketrans({'"': '\\"', "\\": "\\\\"})
    return (
        ";".join("" if v is None else f'"{v.translate(escapes)}"' for v in values)
        + "\n"
    )


def make_csv(rows, columns=LOT_COLUMNS) -> str:
    return csv_line(columns) + "".join(csv_line(map(row.get, columns)) for row in rows)


def make_zip(*members: str | bytes, method: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for number, text in enumerate(members):
            archive.writestr(zipfile.ZipInfo(f"member{number}.csv"), text, method)
    return buffer.getvalue()


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def make_url(path: str) -> str:
    dataset, _, name = path.removeprefix("raw/portal/").rpartition("/")
    return f"{PORTAL_URL}/{dataset}/filesystem/{name}"


def make_raw_file(path: str, content: bytes) -> dict:
    return {"path": path, "landed_at": SPRING, "content": content}


def make_manifest_line(file: dict, fetched_at=SPRING, last_modified=None) -> dict:
    return {
        "url": make_url(file["path"]),
        "path": file["path"],
        "sha256": sha256(file["content"]),
        "bytes": len(file["content"]),
        "fetched_at": fetched_at,
        "last_modified": last_modified,
    }


def download(url: str, content: bytes, fetched_at=AUTUMN, last_modified=None) -> dict:
    return {
        "url": url,
        "fetched_at": fetched_at,
        "last_modified": last_modified,
        "content_type": "application/zip",
        "content": content,
    }


def make_catalog_reply(
    dataset: str, *urls: str, body: str | None = None, fetched_at=AUTUMN
) -> dict:
    payload = {"result": {"resources": [{"format": "CSV", "url": url} for url in urls]}}
    body = json.dumps(payload) if body is None else body
    return {"dataset": dataset, "fetched_at": fetched_at, "body": body}


def append_rows(data_dir: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet part file."""
    columns = [column.split() for column in TABLES[table_name].split(", ")]
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in columns}
    )
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema), part_path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write the given tables to a data directory and return its path. Other tables are empty."""
    for table_name in TABLES:
        append_rows(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
