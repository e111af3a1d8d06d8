"""Edge case table generators. All codes, names, malformed text and corrupt zips are synthetic."""

import random
import zipfile
from datetime import datetime, timedelta

from tenderlens import schema
from tests.support import tables
from tests.support.tables import (
    AUTUMN,
    PERSON_TAX_CODE,
    SPRING,
    cig,
    make_csv,
    make_url,
    vat,
    make_zip,
)

LOT_FILES = ["cig_csv_2024_12", "cig_csv_2025_01", "#odd+name %41=x", "Z", "007"]
LOT_FILES += ["20260401-cig_csv", "20260901-cig_csv", "20261001-cig_csv"]
WINNER_FILES = [
    "aggiudicatari_csv",
    "20260401-aggiudicatari_csv",
    "20260501-aggiudicatari_csv",
]

KEYS = [cig(n) for n in range(60)] + [cig(1)] * 20
KEYS += [cig(2).lower(), f" {cig(3)}\t", f"{cig(4)}\n", "SHORT", "T00000000٣", "", None]
CODES = [vat(n) for n in (0, 7, 12345, 123456789, 9876543210, 5550001112)] * 3
CODES += [
    vat(12345).lstrip("0"),
    f"IT{vat(7)}",
    f"it{vat(7)} ",
    f"IT{vat(12345)[1:]}",
    "0",
    "12",
]
CODES += [
    PERSON_TAX_CODE,
    PERSON_TAX_CODE.lower(),
    f" {PERSON_TAX_CODE}\r\n",
    PERSON_TAX_CODE[:-1] + "A",
    "1234567890123456",
]
CODES += [
    "00000000019",
    f"{vat(7)}\n",
    "CFAVCP-0001",
    "cfavcp-0001",
    "DE-12.345",
    "０" * 11,
]
AMOUNTS = [
    "0",
    "-0.0",
    "0.004",
    "-0.005",
    "1.005",
    "100.25",
    "0100.250",
    "100.75",
    " 7\n",
    "-31.5",
]
AMOUNTS += ["140000", "140000.01", "145000", "1000000.01", "100000000", "100000000.005"]
AMOUNTS += ["999999999.999", "1000000000", "999999999999999.99", "1234567890123456"]
AMOUNTS += ["n/d", "12,5", "NaN", "1e3", "+5", "5.", ".5", "1d", "٣"]
DATES = [
    "2024-02-29",
    "2025-01-31",
    " 2026-03-01\t",
    "2026-10-01",
    "2025-02-29",
    "0000-01-01",
]
DATES += ["2025", "2025-1-5", "05/01/2025", "2025-01-05T00:00", "2025-13-01"]
INTEGERS = [
    "2",
    "02",
    "2.0",
    "2.00",
    "2025",
    " 2025 ",
    "2026.0",
    "-1",
    "1234567890",
    "n/d",
]
TEXTS = [
    "calamità",
    "CALAMITÀ",
    ' "a";\\b\r\nc\\ ',
    "(null)",
    "a|b",
    "x ",
    "N�",
    "😀",
    "ｚ",
]
TEXTS += [
    f"per {PERSON_TAX_CODE.lower()}, {PERSON_TAX_CODE}",
    f"X{PERSON_TAX_CODE}",
    f"è{PERSON_TAX_CODE}",
    "ABCDEFGHIJKLMNOP",
    "7.0",
]
SECTIONS = ["SEZIONE REGIONALE VENETO"] * 3 + [
    " sezione regionale veneto",
    "NORD",
    "SUD",
    "CENTRO",
]

_CHOICES = {
    "cig_accordo_quadro": KEYS,
    "cig_collegamento": KEYS + [None] * 400,
    "cod_cpv": [
        "45000000-7",
        "45000000",
        " 33690000-3",
        "99999999-9",
        "4500",
        "450000001x",
    ],
    "esito": ["AGGIUDICATA", "Aggiudicata ", "RITIRATA"],
    "flag_prevalente": ["1"] * 24 + ["0", "0", " 1", "1.0"],
    "flag_urgenza": ["0", "0", "1"],
    "luogo_istat": ["001001", "027042", " 027042", "1001", "02704A"],
    "oggetto_principale_contratto": ["LAVORI", "SERVIZI"],
    "ruolo": [
        "MANDANTE",
        "MANDATARIA",
        "mandante ",
        "Impresa Ausiliaria",
        *schema.LENDING_ROLES,
    ],
    "sezione_regionale": SECTIONS,
    schema.PROCEDURE: [
        "AFFIDAMENTO DIRETTO",
        "affidamento diretto ",
        "AFFIDAMENTO DIRETTO X",
    ],
    "tipo_soggetto": TEXTS + ["STAZIONE APPALTANTE"],
}
_CHOICES_BY_TYPE = {
    "decimal(18,2)": AMOUNTS,
    "date": DATES,
    "int": INTEGERS,
    "string": TEXTS,
}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    lots = [
        _generate_row(rng, schema.LOT_COLUMNS, rng.choice(LOT_FILES))
        for _ in range(300)
    ]
    lots += lots[:20] + [tables.make_lot(99, "20260701-cig_csv", cig=None)]
    lots += [
        tables.make_lot(
            98, data_scadenza_offerta="0001-01-01", data_cancellazione="1582-10-10"
        )
    ]
    winners = [
        _generate_row(rng, schema.WINNER_COLUMNS, rng.choice(WINNER_FILES))
        for _ in range(250)
    ]
    winners += [
        tables.make_winner(1, code, tipo_soggetto="Ditta individuale")
        for code in CODES[16:]
    ]
    regions = {"SEZIONE REGIONALE VENETO": "VEN", "NORD": "007", "SUD": "007"}
    return {
        "lots": lots,
        "winners": winners
        + winners[:20]
        + [tables.make_winner(97, None, "snapshot of nothing")],
        "region_codes": [
            {"sezione_regionale": k, "region_code": v} for k, v in regions.items()
        ],
        **_generate_lake_tables(rng),
        **_generate_funding_tables(rng),
    }


def _generate_funding_tables(rng: random.Random) -> dict[str, list[dict]]:
    cups = [f"Q{number:014d}" for number in range(12)]
    cup_variants = [
        *cups,
        cups[0].lower(),
        f" {cups[1]}\n",
        ";".join(cups[:2]),
        "N.D.",
        "",
        None,
    ]
    choices = {"cig": KEYS, "cup": cup_variants, "fund": ["PNRR", "fesr ", " ", None]}
    choices["amount"] = [*AMOUNTS, None]
    rows = [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(120)
    ]
    return {
        "lot_projects": rows + rows[:9],
        "project_funds": rows[:30],
        "award_values": rows,
        "projects": [
            {"cup": cup, "title": rng.choice([*TEXTS, " ", None])} for cup in cups[2:]
        ],
    }


def _generate_row(rng: random.Random, columns: tuple[str, ...], src: str) -> dict:
    def sample_value(name: str) -> str | None:
        if name.startswith(("cf_", "codice_")):
            choices = CODES
        elif name.startswith("cod_") and name not in _CHOICES:
            choices = ["7", "7.0", "07.0", "7.00", "a.0", " 1.0 "]
        else:
            choices = _CHOICES.get(name, _CHOICES_BY_TYPE[schema.lot_type(name)])
        return rng.choice(choices if rng.random() < 0.85 else [None, None, "", " \t"])

    return {name: sample_value(name) for name in columns} | {
        "cig": rng.choice(KEYS),
        "src": src,
    }


def _generate_archives(rng: random.Random) -> dict[str, bytes]:
    def generate_csv(columns: tuple[str, ...], num_rows: int) -> str:
        return make_csv(
            [_generate_row(rng, columns, "") for _ in range(num_rows)], columns
        )

    lot_cols = schema.LOT_COLUMNS
    winner_cols = schema.WINNER_COLUMNS
    monthly_zip = make_zip(generate_csv(lot_cols, 40))
    uncompressed_zip = make_zip(generate_csv(lot_cols, 3), method=zipfile.ZIP_STORED)
    backslash_line = '"a\\b";"";;x\\y; ;"\\\\"\n'
    return {
        "cig-2025/cig_csv_2025_01.zip": monthly_zip,
        "cig-2025-copy/cig_csv_2025_02.zip": monthly_zip,
        "cig-2025/cig_csv_2025_02.zip": make_zip(
            generate_csv(lot_cols, 30) + '\n"too";"few"\n\n' + ";" * 61
        ),
        "cig-2025/cig_csv_2025_03.zip": make_zip(";".join(lot_cols).upper()),
        "cig-2025/cig_csv_2025_04.zip": b"<html>Refused</html>",
        "cig-2025/cig_csv_2025_05.zip.part": monthly_zip,
        "cig-2025/cig_csv_2025_05.zip.old": monthly_zip,
        "cig/20260401-cig_csv.zip": make_zip(
            "\n" + generate_csv(lot_cols, 30).rstrip("\n")
        ),
        "cig/20261001-cig_csv.zip": make_zip(generate_csv(lot_cols, 30)),
        "broken/cut.zip": monthly_zip[:-30],
        "broken/empty.zip": b"",
        "broken/checksum.zip": uncompressed_zip.replace(b'"stato"', b'"STATO"'),
        "broken/no_member.zip": make_zip(),
        "broken/two_members.zip": make_zip(generate_csv(lot_cols, 2), "note"),
        "broken/empty_member.zip": make_zip(""),
        "drift/reordered.zip": make_zip(generate_csv(lot_cols[::-1], 2)),
        "drift/renamed.zip": make_zip(
            generate_csv((*lot_cols[2:], 'No;te "1"', " cig", " cig"), 2)
        ),
        "drift/aggiudicatari_doubled.zip": make_zip(
            generate_csv((*winner_cols, "cig"), 2)
        ),
        "aggiudicatari/aggiudicatari_csv.zip": make_zip(
            generate_csv(winner_cols, 80) + backslash_line
        ),
        "aggiudicatari/20261001-aggiudicatari_csv.zip": make_zip(
            generate_csv(winner_cols, 40) + '"lonely"\n'
        ),
    }


def _generate_lake_tables(rng: random.Random) -> dict[str, list[dict]]:
    files = [
        tables.make_raw_file(f"raw/portal/{k}", v)
        for k, v in _generate_archives(rng).items()
    ]
    monthly_zip = files[0]["content"]
    lines = [
        tables.make_manifest_line(
            file, AUTUMN if "202610" in file["path"] else SPRING, "first issue"
        )
        for file in files
    ]
    altered, reissued, missing, unlisted = (
        tables.make_raw_file(path, monthly_zip)
        for path in (
            "raw/portal/x/altered.zip",
            "raw/portal/x/_again.zip",
            "raw/x.zip",
            "bare.zip",
        )
    )
    files += [altered, reissued, unlisted]
    lines += [
        lines[0],
        tables.make_manifest_line(missing),
        tables.make_manifest_line(altered | {"content": b"other"}),
        tables.make_manifest_line(reissued | {"content": b"first"}),
        tables.make_manifest_line(reissued | {"content": b"tie"}),
        tables.make_manifest_line(reissued, datetime(2026, 8, 15)),
    ]
    offsets = [
        timedelta(0),
        timedelta(40),
        timedelta(80, microseconds=1),
        timedelta(hours=2),
    ]
    mirrored = {line["path"]: line for line in lines[3:-1]}.values()
    return {
        "raw_files": files,
        "manifest_lines": lines,
        "mirror_files": [
            line | {"committed_at": SPRING + rng.choice(offsets)} for line in mirrored
        ],
        **_generate_portal_tables(files),
    }


def _generate_portal_tables(files: list[dict]) -> dict[str, list[dict]]:
    month_urls = {
        n: make_url(f"raw/portal/cig-2025/cig_csv_2025_{n:02d}.zip")
        for n in range(1, 13)
    }
    short_url = "https://host/short.zip"
    traversal_url = "https://host/../filesystem/up.zip"
    special_chars_url = make_url("raw/portal/città [1]/a:b+c%20è.zip")
    zip_one = make_zip("one")
    zip_two = make_zip("two")
    later = AUTUMN + timedelta(microseconds=1)
    valid_body = tables.make_catalog_reply("", month_urls[9])["body"]
    entries = '1, null, [], {}, {"format": "csv", "url": "a/b/c/d.zip"}'
    entries += ', {"format": "CSV", "url": 5}'
    bodies = [
        "",
        "<html>",
        "null",
        valid_body[:-1],
        f"{valid_body} x",
        f"[{valid_body}]",
        valid_body.replace('"', "'"),
    ]
    bodies += [
        '{"result": {"resources": {}}}',
        valid_body.replace("[", f"[{entries}, "),
        f" {valid_body}\n",
    ]
    listed_urls = [month_urls[n] for n in (1, 4, 5, 6, 6, 7, 8)]
    replies = [
        tables.make_catalog_reply("cig-2025", *listed_urls, "a/b.zip", "a/b/c/d.ZIP"),
        tables.make_catalog_reply(
            "cig-2024",
            short_url,
            traversal_url,
            month_urls[6].replace("https", "httpz"),
        ),
        tables.make_catalog_reply("cig"),
        tables.make_catalog_reply(
            "città", body=valid_body.replace(month_urls[9], special_chars_url)
        ),
        *[
            tables.make_catalog_reply(f"odd-{i}", body=body)
            for i, body in enumerate(bodies)
        ],
    ]
    downloads = [
        tables.download(month_urls[1], zip_one, last_modified="first issue"),
        tables.download(
            month_urls[2], files[2]["content"], last_modified="second issue"
        ),
        tables.download(month_urls[3], zip_one, SPRING),
        tables.download(month_urls[4], zip_one),
        tables.download(month_urls[4], zip_two, last_modified="second issue"),
        tables.download(month_urls[4], b"<html>", later),
        tables.download(month_urls[5], b"<html>"),
        tables.download(month_urls[5], zip_one, later),
        tables.download(month_urls[5], zip_one, later, "dated"),
        *[
            tables.download(month_urls[6], content)
            for content in (zip_one, zip_two, zip_two)
        ],
        tables.download(month_urls[7], zip_one[:-5]),
        tables.download(month_urls[7], b""),
        tables.download(
            month_urls[10].replace("portal.example", "elsewhere.example"), zip_two
        ),
        tables.download(short_url, zip_one),
        tables.download(traversal_url, zip_two),
        tables.download(special_chars_url, zip_two),
    ]
    return {"catalog_replies": replies + replies[:1], "downloads": downloads}
