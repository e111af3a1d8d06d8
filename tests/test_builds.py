"""Tests for builds from the raw lake: bronze, the bronze cache, full rebuilds and releases."""

import json
import re
from collections import Counter
from decimal import Decimal

import pytest

from tenderlens.jobs import (
    builds,
    first_release,
    gold_sql,
    lake_sql,
    silver_sql,
    streams,
)
from tenderlens.jobs.first_release import CUT_AT
from tenderlens.jobs.inputs_sql import LAYER_CTES
from tenderlens.operators.reshape import headline_view
from tenderlens.plans.bronze import build_bronze
from tenderlens.plans.bronze_cache import build_with_cache
from tenderlens.plans.releases import Releases
from tenderlens.sinks.gold_tables import GOLD_TABLES, SUMMARY_KEYS, read_gold
from tenderlens.sources.tables import read_tables
from tests.support import plain, tables
from tests.support.compare import (
    assert_same_rows,
    collect_as_map,
    collect_rows,
    run_sql,
    snapshot,
    stopped_at,
)
from tests.support.tables import PERSON_TAX_CODE, read_rows, sha256

FILE_METRICS_SQL = f"""{LAYER_CTES}
SELECT src, sum(importo_lotto) FILTER (flag_prevalente = '1') AS euros,
    min(data_pubblicazione) AS first_published, max(data_pubblicazione) AS last_published
FROM bronze GROUP BY src
"""


def ledger(tmp_dir, files: list[dict], statuses: dict[str, str]) -> list[dict]:
    """Return the expected ledger rows for `statuses`, loading only the paths marked `ok`."""
    lots = [
        row | {"src": row["path"]} for row in plain.scan_archive_rows(files)["lots"]
    ]
    metric_rows = run_sql(tables.write_tables(tmp_dir, lots=lots), FILE_METRICS_SQL)
    metrics_by_path = {row.pop("src"): row for row in metric_rows}
    scans = {file["path"]: plain.scan(file) for file in files}
    nullable_columns = [
        "layout",
        "n_rows",
        "bad_records",
        "euros",
        "first_published",
        "last_published",
    ]
    rows = []
    for path, status in statuses.items():
        row = {"path": path, "status": "unusable" if status == "ok" else status}
        row |= dict.fromkeys(nullable_columns)
        if status == "ok" and (scan := scans[path]):
            row |= {"status": "loaded", "layout": scan.layout, "n_rows": len(scan.rows)}
            row |= {"bad_records": scan.bad_records, **metrics_by_path.get(path, {})}
        rows.append(row)
    return rows


def expected_summaries(unpacked_dir: str) -> list[dict]:
    return [
        {"entity_type": entity_type, "entity_id": row.pop(key)} | row
        for entity_type, key in SUMMARY_KEYS.items()
        for row in run_sql(
            unpacked_dir, getattr(gold_sql, f"{entity_type}_totals".upper())
        )
    ]


@pytest.fixture
def unpacked(tmp_path):
    """Return a function that unpacks the verified files as of a cutoff into a data directory."""

    def unpack_as_of(data_dir: str, cutoff: str = "9999") -> str:
        files = plain.read_verified_files(data_dir, cutoff)
        return plain.build_unpacked_dir(tmp_path / cutoff[:4], data_dir, files)

    return unpack_as_of


def test_bronze_ledger_covers_every_file_in_manifest(spark, data_dir, tmp_path):
    verified = run_sql(data_dir, lake_sql.VERIFY_MANIFEST)
    statuses = {
        row["path"]: row["status"] for row in verified if row["status"] != "unlisted"
    }
    expected = ledger(tmp_path, read_rows(data_dir, "raw_files"), statuses)
    assert_same_rows(builds.build_bronze_from_archives(spark, data_dir), expected)


def test_streaming_bronze_ledger_covers_every_archive(spark, data_dir, tmp_path):
    files = read_rows(data_dir, "raw_files")
    statuses = {file["path"]: "ok" for file in files if file["path"].endswith(".zip")}
    columns = ["path", "status", "layout", "n_rows", "euros"]
    expected = [
        {name: row[name] for name in columns}
        for row in ledger(tmp_path, files, statuses)
    ]
    assert_same_rows(streams.stream_new_archives(spark, data_dir), expected)


def test_bronze_build_is_idempotent_after_interruption(spark, awkward_dir, root):
    inputs = read_tables(spark, awkward_dir, "manifest_lines", "raw_files")
    with stopped_at("tenderlens.plans.bronze.write_bronze", after=True):
        build_bronze(*inputs, root)
    assert root.names() == []
    build_bronze(*inputs, root)
    bronze = build_bronze(*inputs, root)
    for layout, rows in plain.scan_archive_rows(
        plain.read_verified_files(awkward_dir)
    ).items():
        row_counts = Counter(row.path for row in bronze.table(layout).collect())
        assert row_counts == Counter(row["path"] for row in rows)
    problems = collect_as_map(bronze.table("quarantine"), "path", "problem")
    assert problems["raw/x.zip"] == "missing"
    assert problems["raw/portal/x/altered.zip"] == "mismatch"
    assert problems["bare.zip"] == "unlisted"


def test_cache_converts_only_new_content(spark, data_dir):
    def scan_verified_files(cutoff: str) -> list[tuple[str, plain.Scan]]:
        files = filter(plain.scan, plain.read_verified_files(data_dir, cutoff))
        return [(sha256(file["content"]), plain.scan(file)) for file in files]

    cached_scans = dict(scan_verified_files(CUT_AT))
    current_scans = scan_verified_files("9999")
    expected = [
        {
            "sha256": digest,
            "action": "reused" if digest in cached_scans else "converted",
            "paths": sum(digest == other_digest for other_digest, _ in current_scans),
            "layout": scan.layout,
            "n_rows": len(scan.rows),
        }
        for digest, scan in dict(current_scans).items()
    ]
    assert_same_rows(first_release.bronze_cache_refresh(spark, data_dir), expected)


def test_cache_matches_fresh_build_and_ignores_incomplete_entries(
    spark, awkward_dir, out, root
):
    inputs = read_tables(spark, awkward_dir, "manifest_lines", "raw_files")
    with stopped_at("tenderlens.plans.bronze_cache.write_bronze", after=True):
        build_with_cache(*inputs, root / "cache")
    retried = build_with_cache(*inputs, root / "cache")
    assert {row.action for row in retried.report().collect()} == {"converted"}

    before = snapshot(out)
    cached = build_with_cache(*inputs, root / "cache")
    assert {row.action for row in cached.report().collect()} == {"reused"}
    assert snapshot(out) == before
    fresh = build_bronze(*inputs, root / "fresh")
    for layout in ("lots", "winners"):
        assert_same_rows(cached.table(layout), collect_rows(fresh.table(layout)))


def test_rebuild_returns_summaries_of_verified_files(spark, data_dir, unpacked):
    assert_same_rows(
        builds.full_rebuild(spark, data_dir), expected_summaries(unpacked(data_dir))
    )


def test_rebuild_after_interruption_writes_every_layer(
    spark, awkward_dir, unpacked, out, root
):
    with stopped_at("tenderlens.plans.rebuild.write_gold", after=True):
        builds.full_rebuild(spark, awkward_dir, out)
    assert root.names() == []
    unpacked_dir = unpacked(awkward_dir)
    assert_same_rows(
        builds.full_rebuild(spark, awkward_dir, out), expected_summaries(unpacked_dir)
    )

    build_dir = root / "version=000000"

    def read_silver(name: str):
        return spark.read.parquet((build_dir / "silver" / name).path)

    for actual, query in [
        (
            headline_view(read_silver("contracts"), "last_src"),
            silver_sql.SILVER_CONTRACTS,
        ),
        (read_silver("cpv_bridge"), silver_sql.CPV_BRIDGE),
        (read_silver("recipients"), silver_sql.SILVER_WINNERS),
        (read_silver("entities"), silver_sql.CURRENT_ENTITIES),
        (
            read_gold(build_dir / "gold", "regional_contracts"),
            gold_sql.REGIONAL_CONTRACTS,
        ),
        (read_gold(build_dir / "gold", "quality_report"), gold_sql.QUALITY_REPORT),
    ]:
        assert_same_rows(actual, run_sql(unpacked_dir, query))


def test_release_tables_reflect_their_manifests(spark, data_dir, unpacked):
    cutoffs = {"v0.1.0": CUT_AT}
    lines = read_rows(data_dir, "manifest_lines")
    if any(str(line["fetched_at"]) >= CUT_AT for line in lines):
        cutoffs["v0.2.0"] = "9999"
    expected, previous = [], {}
    for version, cutoff in cutoffs.items():
        unpacked_dir = unpacked(data_dir, cutoff)
        merged = run_sql(unpacked_dir, silver_sql.SILVER_CONTRACTS)
        contracts = {row["cig"]: row | {"last_src": None} for row in merged}
        changed_keys = [
            key
            for key in contracts | previous
            if contracts.get(key) != previous.get(key)
        ]
        for name, table in GOLD_TABLES.items():
            if name == "release_changelog":
                rows = changed_keys
            else:
                rows = run_sql(unpacked_dir, getattr(gold_sql, name.upper()))
            euros = table.euros and sum(
                (row[table.euros] or 0 for row in rows), Decimal("0.00")
            )
            expected.append(
                dict(version=version, artifact=name, n_rows=len(rows), euros=euros)
            )
        previous = contracts
    assert_same_rows(first_release.publish_release(spark, data_dir), expected)


def test_releases_are_atomic_immutable_and_omit_personal_tax_codes(
    spark, awkward_dir, out, root
):
    table_names = ("manifest_lines", "raw_files", "region_codes")
    manifest, *other_inputs = read_tables(spark, awkward_dir, *table_names)
    releases = Releases(root)
    assert releases.publish(manifest, *other_inputs) == "v0.1.0"
    first_snapshot = snapshot(out / "public")
    assert releases.publish(manifest.union(manifest), *other_inputs) is None

    filtered_manifest = manifest.filter("path LIKE '%/2026%'")
    with stopped_at("tenderlens.plans.releases.build", after=True):
        releases.publish(filtered_manifest, *other_inputs)
    assert snapshot(out / "public") == first_snapshot
    assert releases.publish(filtered_manifest, *other_inputs) == "v0.2.0"
    assert snapshot(out / "public" / "v0.1.0") == first_snapshot

    second_release = releases.public / "v0.2.0"
    assert json.loads(second_release.read_text("release.json"))["previous"] == "v0.1.0"
    assert set(second_release.names()) == {*GOLD_TABLES, "manifest", "release.json"}
    change_types = {
        row.change_type
        for row in read_gold(second_release, "release_changelog").collect()
    }
    assert change_types == {"removed", "changed"}
    for name in GOLD_TABLES:
        text = str(read_gold(releases.public / "v0.1.0", name).collect())
        assert not re.search(rf"\b{PERSON_TAX_CODE}\b", text, re.ASCII), name


def test_past_release_uses_only_files_fetched_before_cutoff(spark, data_dir, unpacked):
    expected = run_sql(unpacked(data_dir, CUT_AT), gold_sql.REGIONAL_CONTRACTS)
    assert_same_rows(first_release.reproduce_past_release(spark, data_dir), expected)


def test_past_release_reports_unavailable_files(spark, awkward_dir, out):
    builds.reproduce_past_release(spark, awkward_dir, out, at="2026-05-01")
    unavailable = spark.read.parquet(str(out / "version=000000" / "unavailable_files"))
    assert collect_as_map(unavailable, "path", "problem") == {
        "raw/x.zip": "missing",
        "raw/portal/cig-2025/cig_csv_2025_05.zip.part": "missing",
        "raw/portal/x/altered.zip": "mismatch",
        "raw/portal/x/_again.zip": "mismatch",
    }


def test_new_lake_publishes_single_release_with_all_files(spark, tmp_path):
    content = tables.make_zip(tables.make_csv([tables.make_lot(1)]))
    file = tables.make_raw_file("raw/portal/cig/20261001-cig_csv.zip", content)
    lines = [tables.make_manifest_line(file, tables.AUTUMN)]
    data_dir = tables.write_tables(tmp_path, raw_files=[file], manifest_lines=lines)
    published = builds.publish_release(spark, data_dir).filter(
        "artifact = 'regional_contracts'"
    )
    assert collect_as_map(published, "version", "n_rows") == {"v0.1.0": 1}
