"""Tests for column expressions against hand-computed values. All tax codes are synthetic."""

import random
from datetime import date
from decimal import Decimal
from string import ascii_uppercase, digits

import pytest
from pyspark.sql import functions as F

from tenderlens.functions import files, tax_codes, text, values
from tenderlens.functions.measures import percent
from tests.support.tables import PERSON_TAX_CODE, vat

CASES = {
    text.clean: {
        " a b\t\r\n": "A B",
        "straße è": "STRASSE È",
        " \n": None,
        "\xa0": "\xa0",
    },
    values.to_amount: {
        " 38754.65\n": Decimal("38754.65"),
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.004" + "9" * 50: Decimal("1.00"),
        "999999999999999.999": Decimal("1000000000000000.00"),
        **dict.fromkeys(["1" * 16, "12,5", "NaN", "1e3", "+1", "1.", ".5", "", "٣"]),
    },
    values.to_date: {
        " 2024-02-29 ": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        **dict.fromkeys(
            ["2025-02-29", "0000-01-01", "2025", "2025-1-5", "2025-01-05 10:00"]
        ),
    },
    values.to_integer: {
        "02": 2,
        "2.0": 2,
        "2.00": None,
        "-2": None,
        "1234567890": None,
    },
    values.to_code: {
        "7.0": "7",
        "07.0": "07",
        "7.00": "7.00",
        "a.0": "A.0",
        ".0": ".0",
    },
    values.to_cpv8: {"03110000-5": "03110000", "99999999-9": None, "0311000": None},
    values.shortest_number: {
        "02.50": "2.5",
        "100": "100",
        "100.0": "100",
        "-0.00": "0",
        "-0.1": "-0.1",
    },
    tax_codes.is_vat_code: {
        "00000000018": True,
        "12345678903": True,
        **dict.fromkeys(
            ["12345678904", "0000000018", "000000000018", "00000000018\n", ""], False
        ),
    },
    tax_codes.is_personal_code: {
        PERSON_TAX_CODE: True,
        **dict.fromkeys(
            [
                PERSON_TAX_CODE[:-1] + "W",
                PERSON_TAX_CODE.lower(),
                PERSON_TAX_CODE[1:],
                f"{PERSON_TAX_CODE}\n",
                "",
            ],
            False,
        ),
    },
    tax_codes.repaired: {
        "18": vat(1),
        f"IT{vat(1)}": vat(1),
        "IT18": "IT18",
        "19": "19",
    },
    tax_codes.authority_id: {
        vat(1): vat(1),
        "CFAVCP-1": "CFAVCP-1",
        "18": None,
        PERSON_TAX_CODE: None,
    },
    tax_codes.winner_code_kind: {
        vat(1): "11 digits, valid check",
        "00000000019": "11 digits, bad check",
        "18": "under 11 digits, valid once zero-padded",
        "19": "under 11 digits, invalid",
        f"IT{vat(1)}": "IT + valid partita IVA",
        PERSON_TAX_CODE: "16 chars, personal, valid check",
        PERSON_TAX_CODE[:-1] + "0": "16 chars, personal shape, bad check",
        **dict.fromkeys(
            ["1" * 16, PERSON_TAX_CODE.lower(), ""], "other (foreign or malformed)"
        ),
    },
    tax_codes.shape: {"CHe-123.4 è": "AAA-999.9 è"},
    tax_codes.hide_personal_codes: {
        f"{PERSON_TAX_CODE}/{PERSON_TAX_CODE}È": "(hidden)/(hidden)È",
        f"X{PERSON_TAX_CODE}": f"X{PERSON_TAX_CODE}",
        "RISTRUTTURAZIONE": "RISTRUTTURAZIONE",
    },
    tax_codes.personal_codes_in: {
        f"{PERSON_TAX_CODE.lower()},{PERSON_TAX_CODE} {PERSON_TAX_CODE[:-1]}W": [
            PERSON_TAX_CODE
        ]
    },
    files.dataset_of: {"raw/portal/cig/a.zip": "cig", "a.zip": ""},
    files.src_of_path: {"raw/x.zip/a.zip.zip": "a.zip"},
    files.is_delta: {"0": True, "9z": True, ":": False, "/": False, "": False},
}


def evaluate(spark, function, inputs) -> dict:
    df = spark.createDataFrame([(value,) for value in inputs], "value string")
    return dict(df.select("value", function(F.col("value"))).collect())


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_returns_expected_values_and_propagates_null(spark, function):
    expected = CASES[function] | {None: None}
    assert evaluate(spark, function, expected) == expected


def test_each_tax_code_prefix_has_exactly_one_valid_check_character(spark):
    rng = random.Random(3)
    for validator, alphabet, length in [
        (tax_codes.is_vat_code, digits, 10),
        (tax_codes.is_personal_code, ascii_uppercase + digits, 15),
    ]:
        prefixes = ["".join(rng.choices(alphabet, k=length)) for _ in range(50)]
        is_valid = evaluate(
            spark,
            validator,
            [prefix + char for prefix in prefixes for char in alphabet],
        )
        assert sorted(code[:-1] for code in is_valid if is_valid[code]) == sorted(
            prefixes
        )


def test_percent_rounds_half_up(spark):
    pairs = spark.createDataFrame(
        [(1, 16), (29, 2000), (1, 3), (0, 0)], "part long, whole long"
    )
    percentages = pairs.select(percent(F.col("part"), F.col("whole"))).collect()
    assert [row[0] for row in percentages] == [6.3, 1.5, 33.3, None]
