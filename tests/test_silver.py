"""Test record version merging and the persisted bronze and silver tables."""

import random
from decimal import Decimal

import pytest

from tenderlens.jobs import identifiers, silver, silver_sql
from tenderlens.operators.reshape import headline_view
from tenderlens.schema import AUTHORITY_CODE_COLUMNS, CONTRACT_SCHEMA, LOT_COLUMNS
from tenderlens.sinks.keyed_table import KeyedTable
from tests.support.compare import assert_same_rows, collect_as_map, run_sql, stopped_at
from tests.support.tables import (
    APRIL_DELTA,
    FEBRUARY,
    JANUARY,
    OCTOBER_DELTA,
    append_rows,
    cig,
    make_lot,
    read_rows,
    write_tables,
)


@pytest.fixture
def versions_dir(tmp_path) -> str:
    lots = [
        make_lot(1, OCTOBER_DELTA, importo_lotto="150", esito=" "),
        make_lot(1, FEBRUARY, importo_lotto="900", esito="aggiudicata"),
        make_lot(1, OCTOBER_DELTA, importo_lotto="7000", flag_prevalente="0"),
        make_lot(2, APRIL_DELTA, importo_lotto="9"),
        make_lot(2, APRIL_DELTA, importo_lotto="10"),
        make_lot(2, OCTOBER_DELTA, importo_lotto="n/d"),
        make_lot(3, flag_prevalente="0"),
        make_lot(4, OCTOBER_DELTA),
        make_lot(5, cig="SHORT"),
    ]
    return write_tables(tmp_path / "data", lots=lots)


def test_merge_keeps_latest_non_null_value_per_field(spark, versions_dir, out):
    contracts_df = silver.silver_contracts(spark, versions_dir, out)
    assert sorted(
        contracts_df.select("cig", "importo_lotto", "esito", "last_src").collect()
    ) == [
        (cig(1), Decimal(150), "AGGIUDICATA", OCTOBER_DELTA),
        (cig(2), Decimal(10), None, OCTOBER_DELTA),
        (cig(4), None, None, OCTOBER_DELTA),
    ]
    stored_df = spark.read.parquet(str(out / "contracts" / "version=000000"))
    assert stored_df.columns == [*LOT_COLUMNS, "last_src"]
    rejected_df = spark.read.parquet(str(out / "left_out"))
    assert collect_as_map(rejected_df, "cig", "reason") == {
        cig(3): "no main row",
        "SHORT": "bad cig",
    }


def test_merge_is_unaffected_by_row_order_and_replayed_files(
    spark, awkward_dir, tmp_path
):
    lots = read_rows(awkward_dir, "lots") * 2
    random.Random(5).shuffle(lots)
    contracts_df = silver.silver_contracts(spark, write_tables(tmp_path, lots=lots))
    assert_same_rows(contracts_df, run_sql(awkward_dir, silver_sql.SILVER_CONTRACTS))


def test_reloading_file_overwrites_only_its_partition(spark, tmp_path, out):
    first_dir = write_tables(
        tmp_path / "first", lots=[make_lot(1), make_lot(2), make_lot(3, FEBRUARY)]
    )
    second_dir = write_tables(
        tmp_path / "second", lots=[make_lot(4), make_lot(5, FEBRUARY)]
    )
    silver.bronze_lots(spark, first_dir, out)
    reloaded_df = silver.bronze_lots(spark, second_dir, out, src=JANUARY).select(
        "cig", "src"
    )
    assert sorted(reloaded_df.collect()) == [(cig(3), FEBRUARY), (cig(4), JANUARY)]


def test_upsert_reports_actions_and_field_counts(spark, versions_dir):
    report_df = silver.upsert_latest_delta(spark, versions_dir)
    assert sorted(
        report_df.select("cig", "action", "fields_set", "fields_kept").collect()
    ) == [
        (cig(1), "updated", 1, 1),
        (cig(2), "unchanged", 0, 1),
        (cig(4), "inserted", 1, 0),
    ]


def test_upsert_recovers_from_failure_and_is_idempotent(spark, awkward_dir, out, root):
    with stopped_at("tenderlens.sinks.keyed_table.KeyedTable.upsert", after=True):
        silver.upsert_latest_delta(spark, awkward_dir, out)
    recovery_report_df = silver.upsert_latest_delta(spark, awkward_dir, out)
    assert_same_rows(
        recovery_report_df, run_sql(awkward_dir, silver_sql.UPSERT_LATEST_DELTA)
    )
    rerun_report_df = silver.upsert_latest_delta(spark, awkward_dir, out)
    assert {row.action for row in rerun_report_df.collect()} == {"unchanged"}
    stored_df = headline_view(
        KeyedTable(root, "cig", CONTRACT_SCHEMA).read(), "last_src"
    )
    assert_same_rows(stored_df, run_sql(awkward_dir, silver_sql.SILVER_CONTRACTS))


def test_upsert_backfills_skipped_late_and_appended_files(spark, tmp_path, out, root):
    lots = [
        make_lot(1, importo_lotto="10"),
        make_lot(2, APRIL_DELTA, importo_lotto="20", esito="new"),
    ]
    data_dir = write_tables(tmp_path / "data", lots=lots)
    silver.upsert_latest_delta(spark, data_dir, out)
    new_lots = [
        make_lot(2, "20260501-cig_csv", importo_lotto="30"),
        make_lot(3, "20260601-cig_csv"),
        make_lot(2, "cig_csv_2023_01", importo_lotto="99", esito="old", stato="ATTIVO"),
        make_lot(4, "cig_csv_2023_01"),
        make_lot(5),
    ]
    append_rows(data_dir, "lots", new_lots)
    report_df = silver.upsert_latest_delta(spark, data_dir, out)
    assert collect_as_map(report_df, "cig", "action") == {cig(3): "inserted"}
    stored_df = headline_view(
        KeyedTable(root, "cig", CONTRACT_SCHEMA).read(), "last_src"
    )
    assert_same_rows(stored_df, run_sql(data_dir, silver_sql.SILVER_CONTRACTS))


def test_redaction_preserves_all_rows_and_columns(spark, awkward_dir, out):
    identifiers.redact_persons(spark, awkward_dir, out)
    lots_df = spark.read.parquet(str(out / "lots" / "version=000000"))
    flag_columns = [f"{name}_is_person" for name in AUTHORITY_CODE_COLUMNS]
    assert lots_df.columns == [*LOT_COLUMNS, "src", *flag_columns]
    for table in ("lots", "winners"):
        assert spark.read.parquet(str(out / table)).count() == len(
            read_rows(awkward_dir, table)
        )
