"""Schemas of the published tables, and layouts that minimize the bytes read per web page.

Summaries are sorted by entity, so a lookup reads one row group. Contracts are partitioned by
region and sorted by authority and date. The search index is partitioned by first letter.
"""

from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.sinks.layouts import REPORT, ZSTD, Layout
from tenderlens.storage.folders import Folder
from tenderlens.storage.versions import Versions

# The key column for each entity type that has a summary table.
SUMMARY_KEYS = {
    "municipality": "luogo_istat",
    "authority": "authority_id",
    "company": "company_id",
}


class GoldTable(NamedTuple):
    """A published table definition. `euros` names its amount column, if any."""

    schema: str
    layout: Layout
    euros: str | None = None


def _summary_table(key_col: str) -> GoldTable:
    return GoldTable(
        f"{key_col} string, pub_year int, procedure_type string, lots bigint, "
        "euros decimal(28,2), flagged_lots bigint, euros_unflagged decimal(28,2)",
        Layout(sort_by=(key_col, "pub_year", "procedure_type")),
        euros="euros",
    )


GOLD_TABLES = {
    **{
        f"{entity_type}_totals": _summary_table(key)
        for entity_type, key in SUMMARY_KEYS.items()
    },
    "regional_contracts": GoldTable(
        "cig string, region string, authority_id string, authority_name string, "
        "luogo_istat string, data_pubblicazione date, title string, cpv8 string, "
        "procedure_type string, importo_lotto decimal(18,2), esito string, flagged boolean, "
        "last_src string",
        Layout(
            options=ZSTD | {"parquet.block.row.count.limit": "100000"},
            split_by="region",
            sort_by=("authority_id", "data_pubblicazione", "cig"),
        ),
        euros="importo_lotto",
    ),
    "search_index": GoldTable(
        "prefix string, name string, entity_type string, entity_id string",
        Layout("json", options={}, split_by="prefix", compact=True),
    ),
    "quality_report": GoldTable("check_name string, scope string, n bigint", REPORT),
    "release_changelog": GoldTable(
        "cig string, change_type string, changed_columns string, old_amount decimal(18,2), "
        "new_amount decimal(18,2)",
        REPORT,
    ),
}


def write_gold(rows: DataFrame, folder: Folder, name: str) -> None:
    """Write a gold table to a build or release folder."""
    GOLD_TABLES[name].layout.write(rows, folder / name)


def read_gold(folder: Folder, name: str) -> DataFrame:
    """Read a gold table from a build or release folder."""
    table = GOLD_TABLES[name]
    return table.layout.read(folder / name, table.schema)


def read_region(folder: Folder, region: str) -> DataFrame:
    """Read one region's contracts (latest version, if versioned) without listing others' files."""
    if not folder.exists():
        raise FileNotFoundError(f"no contracts are published in {folder.path}")
    if Versions(folder).numbers():
        folder = Versions(folder).latest()
    table = GOLD_TABLES["regional_contracts"]
    partitions = [
        folder / name for name in folder.names() if unquote(name) == f"region={region}"
    ]
    df = table.layout.read_all(folder.spark, partitions, table.schema)
    return df.withColumn("region", F.lit(region))
