"""Tests for data entry errors and project links, using synthetic contracts as ground truth."""

import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tenderlens.jobs import amounts, links
from tests.support.compare import collect_as_map
from tests.support.tables import (
    APRIL_DELTA,
    cig,
    make_lot,
    read_rows,
    vat,
    write_tables,
)

DIRECT_AWARD = {"tipo_scelta_contraente": "AFFIDAMENTO DIRETTO"}
OPEN_PROCEDURE = {"tipo_scelta_contraente": "PROCEDURA APERTA"}


def test_evidence_separates_entry_errors_from_valid_outliers(spark, tmp_path):
    town, agency = ({"cf_amministrazione_appaltante": vat(number)} for number in (1, 2))
    lots = [
        make_lot(n, importo_lotto="20000", **DIRECT_AWARD, **town)
        for n in range(100, 150)
    ]
    lots += [
        make_lot(n, importo_lotto="5000000", **OPEN_PROCEDURE, **agency)
        for n in range(200, 250)
    ]
    lots += [
        make_lot(1, importo_lotto="4000000000", **DIRECT_AWARD, **town),
        make_lot(2, importo_lotto="90000", **OPEN_PROCEDURE, **agency),
        make_lot(2, APRIL_DELTA, importo_lotto="90000000"),
        make_lot(
            3,
            importo_lotto="50000000",
            importo_complessivo_gara="50000",
            **OPEN_PROCEDURE,
            **agency,
        ),
        make_lot(
            4,
            importo_lotto="3000000000",
            modalita_realizzazione="CONCESSIONE",
            **OPEN_PROCEDURE,
            **agency,
        ),
        make_lot(
            5,
            importo_lotto="200000000",
            importo_sicurezza="4000000",
            **DIRECT_AWARD,
            **agency,
        ),
        make_lot(6, importo_lotto="80000000", **DIRECT_AWARD, **agency),
        make_lot(
            7,
            importo_lotto="9000000",
            cig_accordo_quadro=cig(6),
            **OPEN_PROCEDURE,
            **agency,
        ),
        make_lot(8, importo_lotto="80000000", **DIRECT_AWARD, **agency),
        make_lot(9, importo_lotto="10000000"),
    ]
    classified = amounts.classify_amount_outliers(
        spark, write_tables(tmp_path, lots=lots)
    )
    assert collect_as_map(classified, "cig", "verdict") == {
        **dict.fromkeys(map(cig, (1, 2, 3)), "entry_error"),
        **dict.fromkeys(map(cig, (4, 5, 6, 9)), "plausible"),
        cig(8): "undecided",
    }
    assert (
        collect_as_map(classified, "cig", "evidence")[cig(2)]
        == "hundred_times_another_version"
    )


def test_detects_injected_entry_errors(spark, sample_dir, tmp_path):
    lots = read_rows(sample_dir, "lots")
    rng = random.Random(17)
    injected = {}
    for number, row in enumerate(rng.sample(lots, 40)):
        outlier_amount = str(rng.randrange(10**9, 10**10))
        amount_fields = {
            "importo_lotto": outlier_amount,
            "importo_complessivo_gara": outlier_amount,
        }
        injected[cig(number)] = row | make_lot(number, **amount_fields)
    data_dir = write_tables(tmp_path, lots=lots + list(injected.values()))
    verdicts = collect_as_map(
        amounts.classify_amount_outliers(spark, data_dir), "cig", "verdict"
    )
    assert sum(verdicts[key] == "entry_error" for key in injected) >= 0.9 * len(
        injected
    )


def test_award_value_resolves_otherwise_undecided_outliers(spark, tmp_path):
    agency = {"cf_amministrazione_appaltante": vat(1)}
    amount_fields = dict.fromkeys(
        ["importo_lotto", "importo_complessivo_gara"], "120000000"
    )
    lots = [
        make_lot(n, importo_lotto="9000000", **OPEN_PROCEDURE, **agency)
        for n in range(100, 700)
    ]
    lots += [
        make_lot(n, importo_lotto="20000", **DIRECT_AWARD) for n in range(700, 800)
    ]
    lots += [make_lot(n, **amount_fields, **DIRECT_AWARD, **agency) for n in (1, 2, 3)]
    lots.append(make_lot(1, APRIL_DELTA, **amount_fields))
    award_amounts = [(2, "110000"), (2, "0"), (3, "110000000"), (3, "110000")]
    award_values = [
        {"cig": cig(number).lower(), "amount": amount}
        for number, amount in award_amounts
    ]
    data_dir = write_tables(tmp_path, lots=lots, award_values=award_values)
    classified = amounts.classify_amount_outliers(spark, data_dir)
    assert sorted(classified.select("cig", "verdict", "counted_euros").collect()) == [
        (cig(1), "undecided", 120_000_000),
        (cig(2), "entry_error", 0),
        (cig(3), "plausible", 120_000_000),
    ]


def test_injected_valid_outliers_have_low_false_positive_rate(
    spark, sample_dir, tmp_path
):
    lots = read_rows(sample_dir, "lots")
    rng = random.Random(19)
    injected = []
    award_values = []
    for number, row in enumerate(rng.sample(lots, 100)):
        euros = int(10 ** rng.uniform(7, 9))
        amount_fields = dict.fromkeys(
            ["importo_lotto", "importo_complessivo_gara"], str(euros)
        )
        safety_cost = row["importo_sicurezza"] and str(euros // 50)
        injected.append(
            row | make_lot(number, importo_sicurezza=safety_cost, **amount_fields)
        )
        award_values += [{"cig": cig(number), "amount": str(euros * 4 // 5)}] * (
            number % 4 > 0
        )
    data_dir = write_tables(tmp_path, lots=lots + injected, award_values=award_values)
    verdicts = collect_as_map(
        amounts.classify_amount_outliers(spark, data_dir), "cig", "verdict"
    )
    false_positives = [
        number for number in range(100) if verdicts[cig(number)] == "entry_error"
    ]
    assert len(false_positives) <= 15 and all(
        number % 4 == 0 for number in false_positives
    )


def test_only_entry_errors_are_excluded_from_totals(spark, data_dir):
    outliers = amounts.amount_flags(spark, data_dir).filter("importo_lotto >= 10000000")
    classified = amounts.classify_amount_outliers(spark, data_dir).collect()
    assert sorted(row.cig for row in classified) == sorted(
        row.cig for row in outliers.collect()
    )
    for row in classified:
        assert row.counted_euros == (
            0 if row.verdict == "entry_error" else row.importo_lotto
        )


def test_links_contracts_to_projects_and_funds_by_valid_codes(spark, tmp_path):
    cui_code = f"S{vat(1)}202500001"
    cup_code = "B12C34000560007"
    lots = [
        make_lot(
            1, cui_programma=cui_code.lower(), flag_pnrr_pnc="1", importo_lotto="10"
        ),
        make_lot(2, cui_programma=cui_code, flag_pnrr_pnc="0", importo_lotto="5"),
        make_lot(2, APRIL_DELTA),
        make_lot(3, oggetto_lotto=f"Scuola, cup {cup_code}.", oggetto_gara=cup_code),
        make_lot(
            4, cui_programma="S00000000019202500001", oggetto_lotto=f"X{cup_code}"
        ),
    ]
    register_path = tmp_path / "register.parquet"
    funds = pa.table({"project_id": [cup_code, cup_code, None], "fund": ["FESR"] * 3})
    pq.write_table(funds, register_path)
    linked = links.programme_links(
        spark, write_tables(tmp_path, lots=lots), str(register_path)
    )
    columns = ["cig", "link_id", "evidence", "linked_lots", "linked_euros"]
    assert sorted(linked.select(columns).collect()) == [
        (cig(1), "PNRR_PNC", "own flag", 2, Decimal(15)),
        (cig(1), cui_code, "programme code", 2, Decimal(15)),
        (cig(2), "PNRR_PNC", "shared project", 2, Decimal(15)),
        (cig(2), cui_code, "programme code", 2, Decimal(15)),
        (cig(3), cup_code, "code in title", 1, Decimal(0)),
        (cig(3), "FESR", "fund register", 1, Decimal(0)),
    ]


def test_programme_links_have_no_duplicates(spark, data_dir):
    link_keys = links.programme_links(spark, data_dir).select(
        "cig", "link_type", "link_id"
    )
    assert link_keys.count() == link_keys.distinct().count()
