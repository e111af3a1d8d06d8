"""Tests for the physical file layout of published tables."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tenderlens.jobs import explorer, gold
from tenderlens.sinks.gold_tables import SUMMARY_KEYS, write_gold


def is_sorted(rows: list[dict]) -> bool:
    keys = [[(value is not None, value) for value in row.values()] for row in rows]
    return keys == sorted(keys)


@pytest.mark.parametrize("entity_type", SUMMARY_KEYS)
def test_summaries_are_globally_sorted_across_files(
    spark, sample_dir, out, session_settings, entity_type
):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    getattr(gold, f"{entity_type}_totals")(spark, sample_dir, out)
    files = sorted(out.rglob("*.parquet"))
    tables = [
        pq.read_table(file, columns=[SUMMARY_KEYS[entity_type]]) for file in files
    ]
    assert len(files) > 1 and is_sorted(
        [row for table in tables for row in table.to_pylist()]
    )


def test_region_partitions_are_sorted_and_independently_readable(
    spark, sample_dir, out
):
    contracts = gold.regional_contracts(spark, sample_dir, out)
    for file in out.rglob("*.parquet"):
        keys = pq.read_table(file, columns=["authority_id", "data_pubblicazione"])
        assert is_sorted(keys.to_pylist())
    row_counts = Counter(row.region for row in contracts.collect())
    for region in ("VEN", "NONE"):
        assert (
            pq.read_table(out / "version=000000" / f"region={region}").num_rows
            == row_counts[region]
        )


def test_row_groups_are_capped_at_100_000_rows(spark, out, root, session_settings):
    session_settings({"spark.sql.shuffle.partitions": "1"})
    contracts = spark.range(250_000).select(
        F.lit("VEN").alias("region"),
        F.lit("A").alias("authority_id"),
        F.current_date().alias("data_pubblicazione"),
        F.col("id").alias("cig"),
    )
    write_gold(contracts, root, "regional_contracts")
    (footer,) = map(pq.read_metadata, out.rglob("*.parquet"))
    row_counts = [footer.row_group(i).num_rows for i in range(footer.num_row_groups)]
    assert row_counts == [100_000, 100_000, 50_000]


def test_search_index_writes_one_json_file_per_prefix(spark, sample_dir, out):
    entries = gold.search_index(spark, sample_dir, out).collect()
    files = list(out.rglob("*.json"))
    assert len(files) == len({entry.prefix for entry in entries})
    names = [
        json.loads(line)["name"]
        for file in files
        for line in file.read_text().splitlines()
    ]
    assert sorted(names) == sorted(entry.name for entry in entries)


def test_explorer_export_writes_zstd_strings_partitioned_by_src(
    spark, awkward_dir, out
):
    source_count = explorer.explorer_export(spark, awkward_dir, out).count()
    assert len(list(out.glob("version=000000/src=*"))) == source_count
    column = pq.read_metadata(next(out.rglob("*.parquet"))).row_group(0).column(7)
    assert (column.compression, column.physical_type) == ("ZSTD", "BYTE_ARRAY")
