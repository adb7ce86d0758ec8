"""Tests for column-level cleaning functions, using synthetic malformed values."""

import sys
import unicodedata
from datetime import date

import pytest
from pyspark.sql import functions as F

from leadweave.functions.dates import date_layout, parse_date
from leadweave.functions.numbers import parse_amount, parse_integer, rounded_rate
from leadweave.functions.text import (
    SPACE_SEPARATORS,
    normalize_text,
    text_shape,
    trim_spaces,
)
from tests.odd_tables import EM_SPACE, NO_BREAK
from tests.support import make_df

ARABIC_ONE = chr(0x661)
MARCH_7_VARIANTS = [
    "2023-03-07",
    "2023-3-7",
    " 2023-03-07\t\n",
    "07.03.2023",
    "7.3.2023",
    "3/7/2023",
]
INVALID_DATES = [
    *[
        None,
        "",
        "2023-02-30",
        "31.04.2023",
        "13/07/2023",
        "2023-03-07 10:00",
        "7.3.23",
        "epoch",
    ],
    *[
        "2023/03/07",
        "0000-01-01",
        "12023-03-07",
        f"{NO_BREAK}2023-03-07",
        f"{ARABIC_ONE}.3.2023",
    ],
]
INVALID_AMOUNTS = [
    *[None, "", ".", "1.234,5", "1 000", "1_000"],
    *["1d", "1f", "NaN", "inf", "1e999", "0x1p3"],
]
DATE_FORMAT_CASES = {
    "2023-02-30": "YYYY-MM-DD",
    "07.03.2023": "DD.MM.YYYY",
    "13/13/2023": "MM/DD/YYYY",
}
UNRECOGNIZED_FORMAT_DATES = [
    "2023-3-7",
    " 2023-03-07",
    "2023-03-07\n",
    "07x03x2023",
    None,
]

CASES = {
    trim_spaces: {
        f"{NO_BREAK} A b{EM_SPACE}": "A b",
        "\ta\t": "\ta\t",
        "  ": "",
        None: None,
    },
    normalize_text: {
        " ŽO@Example.COM ": "žo@example.com",
        "Straße": "straße",
        None: None,
    },
    text_shape: {"1.234,56": "9.9,9", " EUR 12": " EUR 9", ARABIC_ONE: ARABIC_ONE},
    parse_date: dict.fromkeys(MARCH_7_VARIANTS, date(2023, 3, 7))
    | dict.fromkeys(INVALID_DATES),
    parse_amount: {
        "1,5": 1.5,
        "1,234": 1.234,
        "1e3": 1000,
        "-.5": -0.5,
        f"{NO_BREAK}\t+5.": 5,
    }
    | dict.fromkeys(INVALID_AMOUNTS),
    parse_integer: {"+007": 7, str(-(2**63)): -(2**63)}
    | dict.fromkeys([str(2**63), "1.0", " 1", ARABIC_ONE, ""]),
    date_layout: DATE_FORMAT_CASES | dict.fromkeys(UNRECOGNIZED_FORMAT_DATES, "OTHER"),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("clean", CASES, ids=lambda clean: clean.__name__)
def test_cleaning_functions_return_expected_values(spark, configure, clean, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    input_df = make_df(spark, "text string", [(text,) for text in CASES[clean]])
    assert dict(input_df.select("text", clean(F.col("text"))).collect()) == CASES[clean]


def test_all_unicode_space_separators_are_trimmed():
    characters = map(chr, range(sys.maxunicode))
    assert set(SPACE_SEPARATORS) == {
        c for c in characters if unicodedata.category(c) == "Zs"
    }


def test_rounded_rate_rounds_the_scaled_double(spark):
    counts_df = make_df(
        spark, "part long, whole long", [(57, 800), (1, 32), (2, 3), (0, 0)]
    )
    rates = counts_df.select(rounded_rate(F.col("part"), F.col("whole"))).collect()
    assert [rate for (rate,) in rates] == [0.0712, 0.0313, 0.6667, None]
