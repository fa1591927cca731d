"""Tests for column functions with ANSI mode on and off. All corrupted text is synthetic."""

import itertools
import random
import re
import unicodedata
from decimal import Decimal

import pytest

from loanlake.functions import dates, delinquency, numbers
from loanlake.functions.names import NameRule, SchemaError
from loanlake.functions.text import clean_text
from loanlake.sources.feeds import (
    ATTRIBUTE_NUMERIC_RULE,
    CLICK_MEASURES,
    CUSTOMER_KEY,
    FINANCIAL_NUMERIC_RULE,
)
from loanlake.uploads.splitting import split_cells
from tests.rows import JULY, apply_to_texts


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"], autouse=True)
def ansi_mode(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


def reference_clean_text(text: str) -> str | None:
    visible = "".join(
        char for char in text if not unicodedata.category(char).startswith("C")
    )
    words = filter(None, re.split("[ Â\u00a0]|ï»¿", visible))
    parts = filter(None, " ".join(words).split("_"))
    return "_".join(parts).removesuffix("_p") or None


def reference_parse_number(text: str) -> float | None:
    stripped = re.sub("[%$, ]", "", reference_clean_text(text) or "")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", stripped):
        return None
    return float(stripped) if abs(float(stripped)) < float("inf") else None


def make_fuzz_strings(fragments: list[str]) -> set[str]:
    """Generate every concatenation of up to four fragments, plus a random sample of longer ones."""
    rng = random.Random(3)
    exhaustive = (
        parts
        for length in range(5)
        for parts in itertools.product(fragments, repeat=length)
    )
    sampled = (rng.choices(fragments, k=rng.randint(5, 9)) for _ in range(3000))
    return {"".join(parts) for parts in itertools.chain(exhaustive, sampled)}


def test_text_is_cleaned(spark):
    expected = {
        "a\tb": "ab",
        "a\u00a0\u00a0b": "a b",
        "\ufeffx\u200by": "xy",
        "Âge": "ge",
        "ï»¿id": "id",
        "\ue000z": "z",
        "é😀\u3000": "é😀\u3000",
        "__a__b_p_": "a_b",
        "a_p_p": "a_p",
        "_p": "p",
        "a_p b": "a_p b",
        "_ a": " a",
        "  ": None,
        "__": None,
        None: None,
    }
    assert apply_to_texts(spark, clean_text, expected) == expected


def test_clean_text_matches_reference(spark):
    texts = make_fuzz_strings(
        ["a", "p", "_", " ", "\n", "Â", "\u00a0", "ï»¿", "ï", "\u200b"]
    )
    assert apply_to_texts(spark, clean_text, texts) == {
        text: reference_clean_text(text) for text in texts
    }


def test_clean_number_matches_reference(spark):
    texts = make_fuzz_strings(["7", "0", ".", "-", "e", "_", "p", " ", "$", "\t"])
    assert apply_to_texts(spark, numbers.clean_number, texts) == {
        text: reference_parse_number(text) for text in texts
    }


def test_clean_text_handles_very_long_values(spark):
    texts = [
        "word " * 200_000 + "end",
        "a_" * 200_000 + "\tz",
        "Â " * 200_000 + "x",
        "_" * 200_000 + "y",
    ]
    assert apply_to_texts(spark, clean_text, texts) == {
        text: reference_clean_text(text) for text in texts
    }


def test_clean_number_handles_dirty_values(spark):
    valid_cases = {
        "28_": 28,
        "1,234.5%": 1234.5,
        "$ 5 000": 5000,
        "__-333__": -333,
        "1e3": 1000,
        "12_p": 12,
        ".5": 0.5,
    }
    expected = valid_cases | dict.fromkeys(
        ["1_000", "NM", "", "_", "NaN", "Infinity", "1e999", "1d", "٣", None]
    )
    assert apply_to_texts(spark, numbers.clean_number, expected) == expected


def test_to_count_truncates_fractions_and_rejects_exponents_and_overflow(spark):
    expected = {"2.0": 2, "-1.5": -1, "1,200": 1200, "+7": 7, "2147483647.9": 2**31 - 1}
    expected |= dict.fromkeys(["2147483648", "1e2", "two", "", None])
    assert apply_to_texts(spark, numbers.to_count, expected) == expected


def test_loan_numbers_allow_spaces_and_exponents_but_not_currency_formatting(spark):
    invalid_cases = dict.fromkeys(["$5", "1,200", "n/a", "NaN", "1e99", "", None])
    integers = {"06": 6, " 6 ": 6, "6.9": 6, "-6.9": -6, "1e1": 10} | invalid_cases
    amounts = {" 2.50": 2.5, "1e3": 1000, "16777217": 16777216} | invalid_cases
    assert apply_to_texts(spark, numbers.to_integer, integers) == integers
    assert apply_to_texts(spark, numbers.to_money, amounts) == amounts


def test_to_cents_rounds_off_floating_point_error(spark):
    expected = {"0.1": Decimal("0.10"), "-0.125": Decimal("-0.13"), "1e30": None}
    assert (
        apply_to_texts(
            spark, lambda text: numbers.to_cents(numbers.to_money(text)), expected
        )
        == expected
    )


ISO = "2023-07-01"
UNPADDED = "2023-7-1"
SLASHES = "2023/7/01"
DOTS = "2023.07.01"
MIXED = "2023/07-01"
SPACED = " 2023-07-01\t"
MIDNIGHT = "2023-07-01 00:00:00"
MORNING = "2023-07-01T07:45:10"
INVALID_DATES = [
    "2023-07",
    "2023-02-30",
    "01-07-2023",
    "23-07-01",
    "20230701",
    "2023-07-01x",
    "0000-07-01",
    "",
    None,
]


@pytest.mark.parametrize(
    ("reader", "accepted"),
    [
        (dates.iso_date, [ISO]),
        (dates.hyphenated_date, [ISO, UNPADDED]),
        (dates.midnight_date, [ISO, UNPADDED, SPACED, MIDNIGHT]),
        (dates.date_without_time, [ISO, UNPADDED, SPACED, MIDNIGHT, MORNING]),
        (dates.normalized_date, [ISO, UNPADDED, SLASHES, DOTS, MIXED]),
        (dates.key_date, [ISO, UNPADDED, SLASHES]),
    ],
)
def test_date_parsers_accept_only_supported_formats(spark, reader, accepted):
    texts = [
        ISO,
        UNPADDED,
        SLASHES,
        DOTS,
        MIXED,
        SPACED,
        MIDNIGHT,
        MORNING,
        *INVALID_DATES,
    ]
    assert apply_to_texts(spark, reader, texts) == {
        text: JULY if text in accepted else None for text in texts
    }


def test_delinquency_buckets_have_inclusive_lower_bounds(spark):
    expected = {
        "0": "current",
        "1": "1-29",
        "29": "1-29",
        "30": "30-59",
        "89": "60-89",
        "90": "90+",
        None: "unknown",
    }
    assert (
        apply_to_texts(
            spark,
            lambda text: delinquency.delinquency_bucket(text.cast("int")),
            expected,
        )
        == expected
    )


@pytest.mark.parametrize(
    ("rule", "picked"),
    [
        (CLICK_MEASURES, ["fe_1"]),
        (ATTRIBUTE_NUMERIC_RULE, ["Home_Language", "SCORE"]),
        (FINANCIAL_NUMERIC_RULE, ["SCORE", "Payment_of_Min_Amount"]),
        (NameRule(), []),
    ],
)
def test_name_rules_match_consistently_in_schemas_and_headers(spark, rule, picked):
    names = [
        "fe_1",
        "FE_2",
        "Home_Language",
        "SCORE",
        "Payment_of_Min_Amount",
        "num_bank_accounts",
    ]
    assert rule.pick(names) == picked
    assert apply_to_texts(spark, rule.matches, names) == {
        name: name in picked for name in names
    }


def test_keys_resolve_consistently_in_schemas_and_headers(spark):
    positions = {
        "customerId,Customer_ID": 2,
        "CUSTOMER_ID,CustomerId": 2,
        "x,CUSTOMER_ID,Customer_Id": 2,
    }
    for header, position in positions.items():
        assert (
            CUSTOMER_KEY.resolve(header.split(",")) == header.split(",")[position - 1]
        )
    with pytest.raises(SchemaError):
        CUSTOMER_KEY.resolve(["CUSTOMERID"])
    expected = positions | {"CUSTOMERID": None}
    assert (
        apply_to_texts(
            spark, lambda line: CUSTOMER_KEY.position(split_cells(line)), expected
        )
        == expected
    )
