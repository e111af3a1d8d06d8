"""Test jobs on small synthetic datasets against hand-calculated results."""

from datetime import date

from pytest import approx

from tenderlens.jobs import amounts, coverage, gold, identifiers, links, signals, silver
from tests.support.compare import collect_as_map
from tests.support.tables import (
    APRIL_DELTA,
    PERSON_TAX_CODE,
    cig,
    make_lot,
    vat,
    make_winner,
    write_tables,
)

DIRECT_AWARD = {"tipo_scelta_contraente": "AFFIDAMENTO DIRETTO"}
TOWN, PORT = (
    {"cf_amministrazione_appaltante": vat(number), "anno_pubblicazione": "2025"}
    for number in (1, 2)
)


def make_priced_lot(number: int, euros: int, **overrides) -> dict:
    return make_lot(number, importo_lotto=str(euros), **overrides)


def test_month_coverage_flags_missing_files_but_not_mistyped_years(spark, tmp_path):
    publications = [
        ("cig_csv_2025_10", "2025-10-05"),
        ("cig_csv_2025_10", "0205-10-05"),
        ("cig_csv_2025_12", "2025-12-24"),
        ("cig_csv_2025_12", None),
        ("20260301-cig_csv", "2025-11-30"),
        ("20260301-cig_csv", "2026-01-02"),
        ("20260501-cig_csv", "2026-03-31"),
        ("20260501-cig_csv", "2026-04-01"),
    ]
    lots = [
        make_lot(n, src, data_pubblicazione=day)
        for n, (src, day) in enumerate(publications)
    ]
    result = coverage.publication_month_coverage(
        spark, write_tables(tmp_path, lots=lots)
    )
    assert set(result.collect()) == {
        (None, 1, 0, False, False, False),
        (date(205, 10, 1), 1, 0, False, False, False),
        (date(2025, 10, 1), 1, 0, True, True, False),
        (date(2025, 11, 1), 1, 1, True, False, True),
        (date(2025, 12, 1), 1, 0, True, True, False),
        (date(2026, 1, 1), 1, 1, True, True, False),
        (date(2026, 2, 1), 0, 0, True, True, True),
        (date(2026, 3, 1), 1, 1, True, False, True),
        (date(2026, 4, 1), 1, 1, True, True, False),
    }


def test_contract_history(spark, tmp_path):
    lots = [
        make_priced_lot(1, 10, esito="x"),
        make_lot(1, APRIL_DELTA, importo_lotto="12"),
        make_priced_lot(2, 5),
    ]
    (change,) = silver.contract_history(
        spark, write_tables(tmp_path, lots=lots)
    ).collect()
    assert {cig(1), "importo_lotto", "10.00", "12.00", APRIL_DELTA} <= set(change)


def test_recipient_coverage(spark, tmp_path):
    lots = [make_priced_lot(number, 10**number, **TOWN) for number in range(5)]
    codes = [
        (0, vat(7)),
        (0, vat(8)),
        (1, PERSON_TAX_CODE),
        (2, PERSON_TAX_CODE),
        (2, vat(7)),
        (3, vat(7)),
    ]
    data_dir = write_tables(
        tmp_path, lots=lots, winners=[make_winner(*pair) for pair in codes]
    )
    assert sorted(coverage.recipient_coverage(spark, data_dir).collect()) == [
        (2025, "company", 2, 1001),
        (2025, "mixed", 1, 100),
        (2025, "nobody", 1, 10_000),
        (2025, "person", 1, 10),
    ]


def test_code_labels(spark, tmp_path):
    pairs = [
        ("1", "b"),
        ("1.0", "B "),
        ("1", "a"),
        ("1", None),
        ("2", None),
        (None, "c"),
    ]
    lots = [make_lot(1, cod_esito=code, esito=label) for code, label in pairs]
    result = coverage.code_labels(spark, write_tables(tmp_path, lots=lots))
    assert sorted(result.collect()) == [
        ("esito", "1", "B", 2, 4),
        ("esito", "2", None, 0, 1),
    ]


def test_direct_award_exemptions_are_capped_except_urgency(spark, tmp_path):
    utility = {"settore": "SETTORI SPECIALI"}
    works = {"oggetto_principale_contratto": "LAVORI"}
    awards = [
        (140_000, {}),
        (200_000, {"cig_accordo_quadro": cig(99)}),
        (200_000, {}),
        (200_000, {"flag_urgenza": "1"}),
        (150_000, works),
        (443_000, utility),
        (5_538_000, utility | works),
        (150_001, works),
        (443_001, utility),
        (5_000_000_000, utility | works),
    ]
    lots = [
        make_priced_lot(n, euros, **DIRECT_AWARD, **TOWN, **fields)
        for n, (euros, fields) in enumerate(awards)
    ]
    lots += [
        make_priced_lot(20, 900_000, **TOWN),
        make_priced_lot(21, 5, **DIRECT_AWARD, **PORT),
    ]
    winners = [make_winner(2, vat(9), tipo_soggetto="STAZIONE APPALTANTE")]
    data_dir = write_tables(tmp_path, lots=lots, winners=winners)
    result = signals.direct_award_threshold_signal(spark, data_dir)
    assert sorted(result.collect()) == [
        (vat(1), 2025, 10, 9, 1, 1, 4, 3, 5_000_593_002, 0.3, 1, 0.0),
        (vat(2), 2025, 1, 0, 0, 0, 0, 0, 0, 0.0, 1, 0.3),
    ]


def test_direct_award_shares_and_amount_bands(spark, tmp_path):
    lots = [
        make_priced_lot(n, e, **DIRECT_AWARD, **TOWN)
        for n, e in enumerate([140_000, 140_001, 2 * 10**8])
    ]
    lots += [
        make_priced_lot(3, 2_000_000, **TOWN),
        make_priced_lot(4, -5, **PORT),
        make_lot(5, **DIRECT_AWARD, **PORT),
    ]
    data_dir = write_tables(tmp_path, lots=lots)
    assert sorted(signals.direct_award_peer_signal(spark, data_dir).collect()) == [
        (vat(1), "NONE", 2025, 4, 3, 0.75, 1, 0.5),
        (vat(2), "NONE", 2025, 2, 1, 0.5, 1, 0.75),
    ]
    assert sorted(amounts.amount_bands(spark, data_dir).collect()) == [
        (False, 2, 1_999_995, 1, 1, 0, 0),
        (True, 4, 200_280_001, 2, 1, 1, 200_000_000),
    ]


def test_supplier_concentration(spark, tmp_path):
    lots = [
        make_priced_lot(1, 60, **TOWN),
        make_priced_lot(2, 40, **TOWN),
        make_priced_lot(3, 8, **PORT),
    ]
    codes = [(1, vat(7)), (2, vat(7)), (2, vat(8)), (3, vat(8)), (3, PERSON_TAX_CODE)]
    data_dir = write_tables(
        tmp_path, lots=lots, winners=[make_winner(*pair) for pair in codes]
    )
    assert sorted(signals.supplier_concentration(spark, data_dir).collect()) == [
        (vat(1), 2025, 2, 100, 0.8, 1),
        (vat(2), 2025, 1, 4, 1, 0.8),
    ]


def test_reconciles_tender_and_framework_totals_with_lots(spark, tmp_path):
    tender = {
        "numero_gara": "A",
        "importo_complessivo_gara": "100",
        "n_lotti_componenti": "3",
    }
    lots = [
        make_priced_lot(1, 50, numero_gara="B", cig_accordo_quadro=cig(1)),
        make_priced_lot(2, 30, cig_accordo_quadro=cig(1), **tender, **TOWN),
        make_priced_lot(3, 40, cig_accordo_quadro=cig(1), **tender, **PORT),
        make_priced_lot(4, 7, cig_accordo_quadro=cig(9)),
    ]
    data_dir = write_tables(tmp_path, lots=lots)
    assert sorted(amounts.tender_reconciliation(spark, data_dir).collect()) == [
        ("A", 2, 3, 70, 100, 1, "lots_below"),
        ("B", 1, None, 50, None, 0, "unknown"),
    ]
    assert sorted(amounts.framework_call_offs(spark, data_dir).collect()) == [
        (cig(1), 2, 2, 70, True, 50, True),
        (cig(9), 1, 0, 7, False, None, False),
    ]


def test_fund_recipients_deduplicates_contracts_per_fund_and_splits_amounts(
    spark, tmp_path
):
    school_cup = "B12C34000560007"
    road_cup = "B12C34000560008"
    lot_cups = [
        (1, school_cup),
        (1, f" {school_cup.lower()}"),
        (1, road_cup),
        (2, road_cup),
        (9, road_cup),
    ]
    lot_cups.append((3, f"{road_cup};{school_cup}"))
    grants = [
        (school_cup, "PNRR"),
        (school_cup, "pnrr "),
        (school_cup, "FESR"),
        (road_cup, "PNRR"),
        (road_cup, " "),
    ]
    codes = [vat(7), f"IT{vat(7)}", PERSON_TAX_CODE, PERSON_TAX_CODE[::-1]]
    data_dir = write_tables(
        tmp_path,
        lots=[
            make_priced_lot(1, 90, **DIRECT_AWARD),
            make_priced_lot(2, 5, importo_complessivo_gara="1"),
            make_priced_lot(3, 1),
        ],
        winners=[make_winner(1, code) for code in codes],
        lot_projects=[{"cig": cig(number), "cup": cup} for number, cup in lot_cups],
        project_funds=[{"cup": cup, "fund": fund} for cup, fund in grants],
    )
    assert sorted(links.fund_recipients(spark, data_dir).collect()) == [
        ("FESR", "company", vat(7), 1, 1, approx(30), approx(30)),
        ("FESR", "person", None, 1, 1, approx(60), approx(60)),
        ("PNRR", "company", vat(7), 1, 1, approx(30), approx(30)),
        ("PNRR", "none", None, 1, 0, 5, 0),
        ("PNRR", "person", None, 1, 1, approx(60), approx(60)),
    ]


def test_reports_sole_traders_and_redacts_tax_codes_in_names(spark, tmp_path):
    sole_trader = {"tipo_soggetto": "ditta individuale "}
    winners = [
        make_winner(1, vat(7).lstrip("0"), **sole_trader),
        make_winner(2, vat(7), denominazione=f"{PERSON_TAX_CODE} snc"),
        make_winner(1, vat(8), ruolo="IMPRESA AUSILIARIA", **sole_trader),
        make_winner(1, vat(9)),
        make_winner(1, PERSON_TAX_CODE, **sole_trader),
    ]
    data_dir = write_tables(
        tmp_path, lots=[make_priced_lot(1, 10), make_priced_lot(2, 5)], winners=winners
    )
    assert sorted(identifiers.sole_trader_exposure(spark, data_dir).collect()) == [
        (vat(7), 1, 2, True, 2, 15),
        (vat(8), 1, 1, False, 0, 0),
    ]
    assert collect_as_map(gold.search_index(spark, data_dir), "name", "prefix") == {
        "(hidden) SNC": "OTHER"
    }
