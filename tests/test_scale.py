"""Test the query plan properties that let jobs scale to large and skewed tables."""

import re
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tenderlens.cli import JOBS
from tenderlens.operators import deltas, manifest, quantiles, ranking
from tenderlens.operators.joins import join_lookup
from tenderlens.operators.partners import partner_counts
from tenderlens.schema import LOT_FIELDS
from tenderlens.sinks.keyed_table import KeyedTable
from tenderlens.sources import lake_files, tables
from tenderlens.storage import workspace
from tests.support.compare import assert_same_rows, collect_as_map, collect_rows
from tests.support.tables import sha256

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_skew_join_applies_to_aggregated_lookup(spark, session_settings, plan_of):
    session_settings(
        NO_BROADCAST
        | {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS load"
    )
    joined_df = join_lookup(df, df.groupBy("key").count(), "key")
    assert sum(row["count"] for row in joined_df.collect()) == 10_000**2 + 20_000
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize("limit, is_broadcast", [(1 << 20, True), (100, False)])
def test_lookup_is_broadcast_only_below_size_limit(
    spark, session_settings, plan_of, monkeypatch, limit, is_broadcast
):
    session_settings(NO_BROADCAST)
    monkeypatch.setattr(workspace, "BROADCAST_LIMIT_BYTES", limit)
    joined_df = spark.range(1000).join(
        workspace.materialize_lookup(spark.range(10)), "id"
    )
    assert ("BroadcastHashJoin" in plan_of(joined_df)) == is_broadcast
    assert joined_df.count() == 10


@pytest.mark.parametrize("limit", [1 << 20, 1000])
def test_file_contents_are_not_shuffled_regardless_of_manifest_size(
    spark, session_settings, plan_of, monkeypatch, out, root, limit
):
    session_settings(NO_BROADCAST)
    monkeypatch.setattr(workspace, "BROADCAST_LIMIT_BYTES", limit)
    problems = {"sound": None, "altered": "mismatch", "stray": "unlisted"}
    (out / "raw").mkdir(parents=True)
    for name in problems:
        (out / "raw" / name).write_text(name)
    table_files_df = spark.createDataFrame(
        [(name, name.encode()) for name in problems], ["path", "content"]
    )
    table_files_df = lake_files.with_file_metadata(
        workspace.materialize(table_files_df)
    )
    paths = ["sound", "altered", "raw/sound", "raw/altered", *"abcdef"]
    entries = [(path, sha256(b"sound")) for path in paths]
    manifest_df = spark.createDataFrame(entries, ["path", "listed_sha256"])

    plan = plan_of(manifest.validate_files(manifest_df, table_files_df))
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert shuffle_inputs and not any(
        "content" in columns for columns in shuffle_inputs
    )
    all_files_df = table_files_df.unionByName(
        lake_files.read_files(root).drop("landed_at")
    )
    validation_df = manifest.validate_files(manifest_df, all_files_df)
    folder_problems = {f"raw/{name}": problem for name, problem in problems.items()}
    missing_files = dict.fromkeys("abcdef", "missing")
    assert (
        collect_as_map(validation_df, "path", "problem")
        == problems | folder_problems | missing_files
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(JOBS["top_authorities_in_region"](spark, sample_dir))
    assert "EqualTo(sezione_regionale,SEZIONE REGIONALE VENETO)" in plan
    assert re.search("ReadSchema: (.*)", plan)[1].count(":") == 3


def test_merge_shuffles_once_after_partial_aggregation(spark, sample_dir, plan_of):
    plan = plan_of(JOBS["amount_flags"](spark, sample_dir))
    assert plan.count("hashpartitioning") == 1 and "partial_max" in plan


@pytest.mark.parametrize(
    "name",
    [
        "authority_top_categories",
        "category_shares",
        "person_entity_types",
        "top_code_shapes",
        "town_top_recipients",
    ],
)
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of, name
):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(JOBS[name](spark, sample_dir))
    )


def test_repartitions_only_tables_with_few_row_groups(
    spark, sample_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(tables, "_TINY_TABLE_BYTES", 0)
    repartitioned_df = tables.read_table(spark, sample_dir, "lots", spread=True)
    assert "Exchange" in plan_of(repartitioned_df)
    assert (
        tables.read_table(spark, sample_dir, "lots")
        .exceptAll(repartitioned_df)
        .isEmpty()
    )
    monkeypatch.setattr(tables, "_ROW_GROUP_BYTES", 1024)
    assert "Exchange" not in plan_of(
        tables.read_table(spark, sample_dir, "lots", spread=True)
    )


@pytest.mark.parametrize(
    "name",
    ["build_bronze_from_archives", "stream_new_archives", "bronze_lots", "link_awards"],
)
def test_repartitioning_preserves_results(spark, awkward_dir, monkeypatch, name):
    expected = collect_rows(JOBS[name](spark, awkward_dir))
    monkeypatch.setattr(tables, "_TINY_TABLE_BYTES", 0)
    assert_same_rows(JOBS[name](spark, awkward_dir), expected)


def test_field_diffs_count_100m_pairs_for_one_lot_without_cross_join(spark):
    df = spark.range(20_000).selectExpr(
        "'ONE' AS cig",
        "id < 10000 AS in_delta",
        *[f"string(NULL) AS {name}" for name in LOT_FIELDS if name != "esito"],
        "array('a', 'A', '1', '1.0', NULL)[int(id % 5)] AS esito",
    )
    pairs_per_combination = 2000**2
    assert deltas.field_diff_counts(df).collect() == [
        ("esito", 20 * pairs_per_combination, 25 * pairs_per_combination)
    ]
    assert collect_as_map(deltas.field_change_kinds(df), "change_type", "n_pairs") == {
        "added": 4 * pairs_per_combination,
        "removed": 4 * pairs_per_combination,
        "case only": 2 * pairs_per_combination,
        "number format only": 2 * pairs_per_combination,
        "changed": 8 * pairs_per_combination,
    }


def test_partner_counts_avoid_enumerating_pairs_in_large_overlapping_groups(spark):
    def make_group(name: str, start: int, end: int):
        return spark.range(start, end).select(F.lit(name), "id").toDF("group", "member")

    counts_df = partner_counts(
        make_group("a", 0, 100_000).union(make_group("b", 60_000, 150_000))
    )
    histogram = collect_as_map(
        counts_df.groupBy("partners").count(), "partners", "count"
    )
    assert histogram == {99_999: 60_000, 149_999: 40_000, 89_999: 50_000}


def test_partner_counts_with_many_randomly_overlapping_groups(spark):
    is_member = np.random.default_rng(1).random((24, 8_000)) < np.linspace(
        0.02, 0.6, 8_000
    )
    memberships = pa.table(dict(zip(["group", "member"], np.nonzero(is_member))))
    masks = (1 << np.arange(24)) @ is_member
    expected = {
        member: np.count_nonzero(masks & mask) - 1
        for member, mask in enumerate(masks)
        if mask
    }
    assert (
        collect_as_map(
            partner_counts(spark.createDataFrame(memberships)), "member", "partners"
        )
        == expected
    )


def test_key_lookup_prunes_files_and_avoids_shuffling_stored_rows(
    spark, root, session_settings, plan_of
):
    session_settings(NO_BROADCAST | {"spark.sql.files.openCostInBytes": "1g"})
    df = spark.range(0, 400_000, 1, 10).selectExpr("id", "md5(string(id)) AS wide")
    table = KeyedTable(root, "id", df.schema)
    table.upsert(df)
    assert table.read(spark.range(7, 8)).rdd.getNumPartitions() == 1
    matched_df = table.read(spark.range(0, 500_000, 3))
    assert "hashpartitioning" not in plan_of(matched_df)
    assert matched_df.groupBy(F.col("id") % 3).count().collect() == [(0, 133_334)]


def test_authority_page_scans_one_region_partition_with_predicate_pushdown(
    spark, sample_dir, out, plan_of
):
    JOBS["regional_contracts"](spark, sample_dir, out)
    page_job = JOBS["published_authority_page"]
    with mock.patch.object(
        ranking, "materialize", wraps=workspace.materialize
    ) as materialize_spy:
        authority_id = page_job(spark, "no data folder", out).first().authority_id
    (scanned_df,) = materialize_spy.call_args.args
    assert f"EqualTo(authority_id,{authority_id})" in plan_of(scanned_df)
    assert all("/region=VEN/" in file for file in scanned_df.inputFiles())
    assert (
        page_job(spark, "", out, "ven").isEmpty()
        and page_job(spark, "", out, "VEN", "0").isEmpty()
    )


def test_global_row_numbers_are_consecutive_across_range_partitions(
    spark, session_settings
):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = ranking.with_global_row_number(spark.range(100), [F.desc("id")])
    assert collect_as_map(numbered_df, "id", "place") == {
        number: 100 - number for number in range(100)
    }


def test_exact_percentiles_across_many_partitions(spark, session_settings):
    session_settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "10"}
    )
    histogram_df = spark.range(10).selectExpr(
        "'g' AS g", "decimal(id * 101) AS value", "1L AS n"
    )
    partitioned_df = quantiles.slice_by_value(histogram_df, "g")
    assert partitioned_df.select("slice").distinct().count() == 10
    assert quantiles.exact_percentiles(
        partitioned_df, "g", [0, 50, 90, 100]
    ).collect() == [("g", 0, 455, 818, 909)]
