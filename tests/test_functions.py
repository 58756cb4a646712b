"""Edge-case tests for the column expressions."""

from datetime import UTC, date, datetime
from fractions import Fraction
from math import floor, inf

import pytest
from pyspark.sql.functions import col

from tallybridge.functions import dates, numbers, rates, text
from tallybridge.functions.hashes import checksum
from tallybridge.operators.frames import literal_frame

CASES = {
    numbers.leading_number: {
        **{
            "4.70": 4.7,
            "4,7": 4.0,
            ".5kg": 0.5,
            "6e": 6.0,
            "7.5-": 7.5,
            "\t\r 3.5": 3.5,
        },
        **{
            "8.0.1": 8.0,
            "1d": 1.0,
            "+2.5E+01x": 25.0,
            "1e400": inf,
            "-1e400": -inf,
            None: None,
        },
        **dict.fromkeys(["", "- 3", "0x1F", "NaN", "Infinity", ".", "\xa04", "٤"], 0.0),
    },
    numbers.is_number: {
        **dict.fromkeys(["4", " 4.5\n", "-.5", "5.", "1e5"], True),
        **dict.fromkeys(["", "4,5", "4 kg", "6e", "1d", "NaN", "4\xa0"], False),
        None: None,
    },
    text.is_blank: {
        None: True,
        "": True,
        "   ": True,
        "\t": False,
        "\xa0": False,
        " a": False,
    },
    text.folded: {" ÅRE ": "åre", "  ": None, "A\xa0": "a\xa0", None: None},
    text.plain_key: {
        " 00ab-01 ": "AB-01",
        "000": "",
        "0é": "é",
        "0 1": " 1",
        None: None,
    },
    text.value_pattern: {"Ab-12 é٤": "Aa-99 é٤", "": "", None: None},
    text.without_spaces: {" a\xa0b\t": "ab\t"},
    text.composed: {"é": "é", "ﬁ": "ﬁ"},
    # The mojibake is intentional, synthetic test data.
    text.misread_as_latin1: {"ö": "Ã¶", "a": "a"},
    dates.is_iso_date: {
        **dict.fromkeys(["2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31"], True),
        **dict.fromkeys(
            ["2023-02-29", "0000-01-01", "2024-1-5", "2024-01-31\n", None], False
        ),
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_string_input_edge_cases(spark, function):
    df = literal_frame(spark, [(value,) for value in CASES[function]], "given string")
    assert dict(df.select("given", function(col("given"))).collect()) == CASES[function]


def test_pass_rate_rounds_half_up_exactly(spark):
    counts = [
        (total, failed)
        for total in (0, 7, 80, 400, 2000)
        for failed in range(total + 1)
    ]
    counts += [(2 * 10**18, 10**15), (2 * 10**18, 10**15 + 1)]
    df = literal_frame(spark, counts, "total_records long, failed_records long")
    for total, failed, rate in df.select("*", rates.pass_rate()).collect():
        tenths = total and floor(
            Fraction(1000 * (total - failed), total) + Fraction(1, 2)
        )
        assert rate == (tenths / 10 if total else None)


def test_band_lower_bounds_are_inclusive(spark):
    bands = {
        100.0: "ok",
        99.0: "ok",
        98.9: "warn",
        90.0: "warn",
        89.9: "bad",
        None: "bad",
    }
    df = literal_frame(spark, [(rate,) for rate in bands], "rate double")
    assert dict(df.select("rate", rates.band("rate")).collect()) == bands


def test_timestamps_convert_to_utc_dates(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999_999, UTC) for year in (1969, 2024)
    ]
    df = literal_frame(
        spark, [(timestamp,) for timestamp in timestamps], "moment timestamp"
    )
    days = [day for (day,) in df.select(dates.utc_date("moment")).collect()]
    assert days == [date(1969, 12, 31), date(2024, 12, 31)]


def test_checksum_detects_changes_and_ignores_row_order(spark):
    first, second = ("ab", "c", 0.0), ("x", None, 1.5)
    groups = {
        "original": [first, second],
        "reordered": [second, ("ab", "c", -0.0)],
        "doubled": [first, second, second, second],
        "text moved": [("a", "bc", 0.0), second],
        "null moved": [first, (None, "x", 1.5)],
        "null emptied": [first, ("x", "", 1.5)],
    }
    rows = [(name, *row) for name, group_rows in groups.items() for row in group_rows]
    df = literal_frame(spark, rows, "name string, a string, b string, c double")
    checksums = dict(df.groupBy("name").agg(checksum(["a", "b", "c"])).collect())
    assert checksums.pop("reordered") == checksums["original"]
    assert len(set(checksums.values())) == len(checksums)
