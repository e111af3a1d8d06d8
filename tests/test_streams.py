"""Test that streams match batch results regardless of micro-batching, arrival order and restarts."""

import os
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tenderlens.jobs import silver_sql, streams, streams_sql
from tenderlens.sources.tables import stream_table
from tenderlens.streaming.contracts import maintain_authority_totals
from tests.support.compare import (
    assert_same_rows,
    collect_as_map,
    collect_rows,
    run_sql,
    snapshot,
    stopped_at,
)
from tests.support.tables import (
    APRIL_DELTA,
    append_rows,
    cig,
    make_lot,
    read_rows,
    vat,
    make_winner,
    write_tables,
)

COMMIT_PATCH_TARGET = "tenderlens.storage.folders.Folder.move_to"

STREAMS = {
    streams.stream_new_archives: (["raw_files"], None),
    streams.stream_silver_upsert: (["lots"], silver_sql.SILVER_CONTRACTS),
    streams.stream_authority_totals: (["lots"], streams_sql.YEARLY_AUTHORITY_TOTALS),
    streams.stream_winner_lot_match: (
        ["lots", "winners"],
        streams_sql.WINNER_LOT_MATCH,
    ),
    streams.stream_mirror_staleness: (["mirror_files"], streams_sql.MIRROR_STALENESS),
}


@pytest.fixture
def arriving(tmp_path) -> str:
    """Return an initially empty data directory for streaming input."""
    return write_tables(tmp_path / "arriving")


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_results_are_unaffected_by_micro_batching_and_restarts(
    spark, awkward_dir, arriving, out, job
):
    tables, reference_sql = STREAMS[job]
    for batch_index in range(3):
        for table in tables:
            rows = read_rows(awkward_dir, table)
            random.Random(7).shuffle(rows)
            append_rows(arriving, table, rows[batch_index::3])
        if batch_index:
            with stopped_at(COMMIT_PATCH_TARGET, after=batch_index == 2):
                job(spark, arriving, out)
        result = job(spark, arriving, out)
    expected = (
        run_sql(awkward_dir, reference_sql)
        if reference_sql
        else collect_rows(job(spark, awkward_dir))
    )
    assert_same_rows(result, expected)

    snapshot_before = snapshot(out)
    assert_same_rows(job(spark, arriving, out), expected)
    assert snapshot(out) == snapshot_before


def test_deduplicates_redelivered_archive(spark, awkward_dir, arriving, out):
    results = []
    for _ in range(2):
        append_rows(arriving, "raw_files", read_rows(awkward_dir, "raw_files")[:1])
        results.append(collect_rows(streams.stream_new_archives(spark, arriving, out)))
    assert results[0] == results[1] and results[0][0]["n_rows"] == 40


def test_ingests_file_with_old_modification_time(spark, awkward_dir, arriving, out):
    streams.stream_new_archives(spark, arriving, out)
    append_rows(arriving, "raw_files", read_rows(awkward_dir, "raw_files")[:1])
    os.utime(f"{arriving}/raw_files.parquet/part-1.parquet", (86_400, 86_400))
    assert streams.stream_new_archives(spark, arriving, out).count() == 1


def test_correction_retracts_previous_contribution_to_totals(spark, arriving, root):
    for row in [
        make_lot(1, cf_amministrazione_appaltante=vat(1), importo_lotto="10"),
        make_lot(1, APRIL_DELTA, cf_amministrazione_appaltante=vat(2)),
        make_lot(1, "cig_csv_2023_01", importo_lotto="99", anno_pubblicazione="2023"),
    ]:
        append_rows(arriving, "lots", [row])
    per_file_stream = stream_table(spark, arriving, "lots", batch_bytes=1)
    totals_df = maintain_authority_totals(per_file_stream, root)
    assert totals_df.collect() == [(vat(2), 2023, 1, 0, Decimal(10))]
    assert len((root / "totals").names()) == 4


def test_match_status_updates_when_other_join_side_arrives(spark, arriving, out):
    def ingest_and_get_statuses(table: str, *rows: dict) -> dict:
        append_rows(arriving, table, list(rows))
        return collect_as_map(
            streams.stream_winner_lot_match(spark, arriving, out), "cig", "status"
        )

    assert ingest_and_get_statuses("winners", make_winner(1, vat(1))) == {
        cig(1): "no_lot"
    }
    awarded_lot = make_lot(2, esito="AGGIUDICATA")
    assert ingest_and_get_statuses("lots", make_lot(1), awarded_lot, make_lot(3)) == {
        cig(1): "no_outcome",
        cig(2): "no_winner",
    }
    assert ingest_and_get_statuses("winners", make_winner(2, None)) == {
        cig(1): "no_outcome",
        cig(2): "awarded",
    }


def test_late_commit_splits_inactivity_gap(spark, arriving, out):
    def ingest_and_get_gaps(*day_offsets: int) -> list[int]:
        timestamps = [
            datetime(2026, 3, 1) + timedelta(days=offset) for offset in day_offsets
        ]
        append_rows(
            arriving,
            "mirror_files",
            [{"path": "a/b", "committed_at": ts} for ts in timestamps],
        )
        alerts_df = streams.stream_mirror_staleness(spark, arriving, out)
        return sorted(alert.quiet_days for alert in alerts_df.collect())

    assert ingest_and_get_gaps(0, 130) == [130]
    assert ingest_and_get_gaps(80) == [50, 80]
    assert ingest_and_get_gaps(40) == [50]
