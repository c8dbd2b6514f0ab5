"""Tests for parsing, exact rounding and pseudonymisation. Malformed values are synthetic."""

from __future__ import annotations

import hmac
import random
from datetime import datetime
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starhash import HashKey
from starhash.functions import exact, parsing, times
from starhash.functions.privacy import HASH_KEY_ENV_VAR, MissingHashKey, pseudonym
from starhash.operators import cleaning
from starhash.vocabulary import (
    CONSULTATION_EVENT,
    FAILURE_EVENT,
    SUCCESS_EVENT,
    UNKNOWN_EVENT,
)
from tests.support import (
    TEST_HASH_KEY,
    make_df,
    get_query_plan,
    record,
    collect_sorted_rows,
)


def parse_field_values(spark, field: str, raw_values) -> dict:
    records_df = make_df(
        spark, [record(**{field: value, "params": value}) for value in raw_values]
    )
    return dict(collect_sorted_rows(cleaning.parse_fields(records_df), "params", field))


def test_parses_only_valid_timestamps_in_exact_format(spark):
    invalid = [
        *[
            "2026-02-29 00:00:00",
            "2026-07-01 24:00:00",
            "2026-07-01 23:59:60",
            "2026-07-01",
            "",
        ],
        *["2026-7-01 10:00:00", "2026-07-01T10:00:00", "2026-07-01 10:00:00\n", None],
    ]
    expected = {
        "2028-02-29 23:59:59": datetime(2028, 2, 29, 23, 59, 59),
        **dict.fromkeys(invalid),
    }
    assert parse_field_values(spark, "event_time", expected) == expected


def test_parses_only_finite_decimal_prices(spark):
    valid = {" 2.50\t": 2.5, "-.5": -0.5, "+3.": 3.0, "1.5E2": 150.0, "1e300": 1e300}
    expected = valid | dict.fromkeys(
        ["", "NaN", "inf", "1e999", "1,5", "1d", "0x1p3", ".", "1e"]
    )
    assert parse_field_values(spark, "price", expected) == expected


def test_parses_only_int32_result_codes(spark):
    valid = {"12.0": 12, " 0012": 12, "1.2e1": 12, "-2147483648": -(2**31), "-0.0": 0}
    expected = valid | dict.fromkeys(["1.5", "2147483648", "1e999", "ERR", ""])
    expected |= {
        "12.00000000000000001": None,
        "1e-400": None,
        "11.99999999999999999": None,
    }
    expected |= {"12.000000000000000000": 12, "0e-400": 0, "2.147483647e9": 2**31 - 1}
    assert parse_field_values(spark, "result_code", expected) == expected


def test_scan_filter_matches_parsed_event_type(spark):
    expected_types = {
        "Suivi conso": CONSULTATION_EVENT,
        "success": SUCCESS_EVENT,
        "": UNKNOWN_EVENT,
        None: UNKNOWN_EVENT,
    }
    expected_types |= dict.fromkeys(["Success", "success ", " "], FAILURE_EVENT)
    type_subsets = [
        c
        for size in (1, 2, 3, 4)
        for c in combinations(set(expected_types.values()), size)
    ]
    msg = F.col("msg")
    df = make_df(spark, [(text,) for text in expected_types], "msg string").select(
        msg,
        parsing.event_type(parsing.type_code(msg)),
        F.array(*[parsing.has_event_type(msg, subset) for subset in type_subsets]),
    )
    for text, event_type, matches in df.collect():
        assert event_type == expected_types[text]
        assert [bool(match) for match in matches] == [
            event_type in subset for subset in type_subsets
        ]


def test_rates_round_half_to_even(spark):
    rng = random.Random(1)
    pairs = [
        (1, 32),
        (3, 32),
        (-1, 32),
        (1, 20000),
        (3, 20000),
        (5 * 10**7 + 1, 10**12),
    ]
    pairs += [
        (rng.randrange(-900, 900), rng.choice([3, 160, 800, 4000])) for _ in range(300)
    ]
    rates_df = make_df(spark, pairs, "a long, b long").select(
        "a", "b", exact.rounded_rate("a", "b")
    )
    for numerator, denominator, rate in rates_df.collect():
        assert rate == float(round(Fraction(numerator, denominator), 4))


def test_revenue_is_summed_and_rounded_with_decimal_precision(spark):
    prices = [("tie up", 2.675), ("tie down", 1.005), ("none", None), ("huge", 1e300)]
    prices += [
        ("large", 1e15),
        ("large", 2.0),
        ("fine", 0.00500000001),
        ("cents", 3e9 + 0.125),
    ]
    prices += [("many", 0.1), ("many", 0.2), ("many", 0.005)]
    grouped = make_df(spark, prices, "name string, price double").groupBy("name")
    sum_exprs = [
        F.sum(func("price")).alias(func.__name__)
        for func in (exact.amount, exact.excess)
    ]
    assert dict(grouped.agg(*sum_exprs).select("name", exact.revenue()).collect()) == {
        **{"tie up": 2.68, "tie down": 1.0, "none": 0.0, "many": 0.3},
        **{"huge": 1e300, "large": 1e15 + 2, "fine": 0.01, "cents": 3000000000.12},
    }


def test_slots_floor_to_half_hour_including_before_epoch(spark):
    timestamps = [
        (datetime(1969, 12, 31, 23, 59, 59),),
        (datetime(2026, 7, 1, 10, 29, 59),),
    ]
    slots_df = make_df(spark, timestamps, "event_time timestamp").select(
        times.event_slot()
    )
    assert collect_sorted_rows(slots_df) == [
        (datetime(1969, 12, 31, 23, 30),),
        (datetime(2026, 7, 1, 10),),
    ]


# Dummy keys: shorter than, equal to and longer than the SHA-256 block size, and non-ASCII.
@pytest.mark.parametrize("secret", ["k", "k" * 64, "k" * 65, "clé"])
def test_pseudonyms_match_standard_hmac(spark, secret):
    numbers_df = make_df(
        spark, [("555123",), (" 555123",), ("５５５",), ("",)], "number string"
    )
    hashed_df = numbers_df.select(
        "number", pseudonym(spark, F.col("number"), HashKey(secret))
    )
    for number, actual in hashed_df.collect():
        digest = hmac.new(secret.encode(), number.encode(), "sha256").hexdigest()
        assert actual == (digest if number else "")


def test_hash_key_does_not_leak_in_query_plan_or_repr(spark):
    plan_and_repr = get_query_plan(
        cleaning.pseudonymise(make_df(spark, [record()]), TEST_HASH_KEY), "extended"
    ) + repr(TEST_HASH_KEY)
    for key_material in (
        TEST_HASH_KEY.secret,
        TEST_HASH_KEY.secret.encode().hex(),
        *[pad.hex() for pad in TEST_HASH_KEY.pads()],
    ):
        assert key_material[:12].lower() not in plan_and_repr.lower()


def test_missing_hash_key_env_var_raises(monkeypatch):
    monkeypatch.delenv(HASH_KEY_ENV_VAR)
    with pytest.raises(MissingHashKey):
        HashKey.from_environment()
