"""Tests for parsing ids, timestamps, names and free-form dates from strings."""

from contextlib import suppress

import pytest
from dateutil import parser as lenient_parser
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from muster import jobs
from muster.functions.cells import blank_if_missing
from muster.functions.names import normalize_name
from muster.functions.numbers import parse_id
from muster.functions.timestamps import (
    parse_iso_like_timestamp,
    parse_strict_timestamp,
    seconds_between,
)
from muster.plans.cleaning.dates import with_parsed_dates
from tests import one_by_one
from tests.support import parse_timestamp, make_dataframe, read_table, rows

few_large_examples = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def apply_column_function(spark, function, cells) -> dict:
    df = make_dataframe(spark, "cell string", [(cell,) for cell in cells])
    return dict(rows(df.select("cell", function(col("cell")))))


def test_missing_tokens_require_exact_match(spark):
    expected = {
        None: "",
        "NA": "",
        "#N/A N/A": "",
        "None": "None",
        " NA": " NA",
        " ": " ",
    }
    assert apply_column_function(spark, blank_if_missing, expected) == expected


def test_missing_tokens_are_configurable(spark):
    expected = {None: "", "?": "", "NA": "NA"}
    assert (
        apply_column_function(
            spark, lambda cell: blank_if_missing(cell, ("?",)), expected
        )
        == expected
    )


def test_parse_id_preserves_precision_and_truncates_toward_zero(spark):
    expected = {
        " 12 ": 12,
        "12.7": 12,
        "-12.7": -12,
        "1.2E+1": 12,
        "-.5": 0,
        "12.": 12,
        "0.00120e4": 12,
        "9007199254740993.0": 2**53 + 1,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "0." + "9" * 60: 0,
        "0" * 60 + "7": 7,
        "7" + "0" * 60 + "e-60": 7,
        "0e" + "9" * 400: 0,
        "1e-" + "9" * 400: 0,
    }
    expected |= dict.fromkeys(
        [
            None,
            "",
            ".",
            "1e",
            "e1",
            "1 2",
            "1\n",
            "\t1",
            "0x1",
            "inf",
            "1d",
            "٣",
            "--1",
            "1e19",
        ]
        + ["9223372036854775808", "1e" + "9" * 400]
    )
    assert apply_column_function(spark, parse_id, expected) == expected


@few_large_examples
@given(random=st.randoms(use_true_random=True))
def test_parse_id_matches_exact_arithmetic(spark, random):
    tokens = [
        "",
        "-",
        "+",
        " ",
        ".",
        ".",
        "e",
        "E-",
        "0",
        "00",
        "1",
        "7",
        "19",
        "922337203685477580",
    ]
    cells = {
        "".join(random.choices(tokens, k=random.randint(1, 6))) for _ in range(3000)
    }
    assert apply_column_function(spark, parse_id, cells) == {
        cell: one_by_one.parse_id(cell) for cell in cells
    }


@few_large_examples
@given(random=st.randoms(use_true_random=True))
def test_parse_strict_timestamp_matches_strptime(spark, random):
    parts = [
        ["2021", "2020", "0001", "1582", "9999", "0000", "21", " 2021"],
        ["-03-", "-2-", "-10-", "-13-", "-0-"],
        ["14", "29", " 9", "10", "5", "31", "00", " 0"],
        ["T", "T", "t", " "],
        ["02", "2", "23", "24"],
        [":30:", ":0:", ":59:", ":60:"],
        ["00", "7", "59", "60", "00.5"],
        ["Z", "Z", "z", "", "Z\n", "+00:00"],
    ]
    cells = {"".join(map(random.choice, parts)) for _ in range(5000)}
    expected = {cell: one_by_one.parse_time(cell) for cell in cells}
    assert any(expected.values())
    assert apply_column_function(spark, parse_strict_timestamp, cells) == expected


def test_parse_iso_like_timestamp_preserves_wall_clock_time(spark):
    expected = {
        "2021-3-4": parse_timestamp("2021-03-04"),
        "\t2021-03-14 2:30:0 ": parse_timestamp("2021-03-14 02:30"),
        "2021-01-01t00:00:00.9999999999z": parse_timestamp(
            "2021-01-01 00:00:00.999999"
        ),
        "2021-01-01T23:00:00-99:99": parse_timestamp("2021-01-01 23:00"),
    }
    expected |= dict.fromkeys(
        ["2021", "2021-01-01Z", "2021-01-01 10:00", "2021-02-30", "2021-1-1\n"]
    )
    assert apply_column_function(spark, parse_iso_like_timestamp, expected) == expected


def test_seconds_between_ignores_dst_and_truncates_toward_zero(spark):
    intervals = [
        (
            parse_timestamp("2021-03-14 01:00"),
            parse_timestamp("2021-03-14 04:00"),
            3 * 3600,
        ),
        (parse_timestamp("2021-01-01 00:00:01.900"), parse_timestamp("2021-01-01"), -1),
    ]
    df = make_dataframe(
        spark, "a timestamp_ntz, b timestamp_ntz, seconds bigint", intervals
    )
    assert (
        rows(df.withColumn("seconds", seconds_between(col("a"), col("b")))) == intervals
    )


def test_normalize_name_changes_only_case_and_spacing(spark):
    expected = {" ANA \t Ruiz\t": "ana ruiz", "ÉA\xa0B\n": "éa\xa0b\n", "ΟΔΟΣ": "οδος"}
    assert apply_column_function(spark, normalize_name, expected) == expected


def parse_free_form_dates(spark, cells, **options) -> dict:
    df = make_dataframe(spark, "cell string", [(cell,) for cell in cells])
    return {
        cell: tuple(parsed)
        for cell, *parsed in rows(with_parsed_dates(df, "cell", **options))
    }


def test_free_form_dates_match_dateutil(spark):
    date_formats = [
        *[
            "%d/%m/%Y",
            "%m/%d/%Y",
            "%d.%m.%y",
            "%m-%d-%y %H:%M",
            "%Y/%m/%d %H:%M:%S",
            "%Y%m%d",
        ],
        *[
            "%Y%m%dT%H%M%S",
            "%d %B %Y",
            "%b %d, %Y %I:%M %p",
            "%A, %B %d, %Y at %I %p",
            "%d-%b-%y",
        ],
        *[
            "%a %b %d %H:%M:%S %Y",
            "%a, %d %b %Y %H:%M:%S +0200",
            "%Y-%m-%d %H:%M UTC",
            "%d%b%Y",
        ],
        *["%dth of %B, %Y", "%Y %b %d", "%y-%m-%dT%H:%M:%SZ", "%d/%m/%Y %H:%M:%S.%f"],
    ]
    timestamps = [
        "2021-03-14 02:30",
        "2019-12-25 12:05:06.25",
        "1999-01-02 00:00:59",
        "2020-02-29 23:00",
    ]
    cells = [
        parse_timestamp(ts).strftime(fmt) for fmt in date_formats for ts in timestamps
    ]
    actual = {
        cell: parsed[0] for cell, parsed in parse_free_form_dates(spark, cells).items()
    }
    assert actual == {cell: lenient_parser.parse(cell, ignoretz=True) for cell in cells}


def test_written_dates_match_dateutil_whenever_it_can_parse_them(spark, sample_source):
    parsed_rows = rows(jobs.parse_written_dates(spark, sample_source))
    assert len(parsed_rows) == len(read_table(sample_source, "written_dates"))
    for _, text, actual, *_ in parsed_rows:
        with suppress(lenient_parser.ParserError):
            # Ignore the century: for two-digit years, dateutil infers it from the current date.
            expected = lenient_parser.parse(text or "", ignoretz=True)
            assert (
                actual and f"{actual:%y-%m-%d %T.%f}" == f"{expected:%y-%m-%d %T.%f}"
            ), text


@pytest.mark.parametrize(
    ("day_first", "reading"),
    [
        (False, (parse_timestamp("2021-03-04"), "mdy", parse_timestamp("2021-04-03"))),
        (True, (parse_timestamp("2021-04-03"), "dmy", parse_timestamp("2021-03-04"))),
    ],
)
def test_ambiguous_date_includes_alternative_interpretation(spark, day_first, reading):
    actual = parse_free_form_dates(
        spark,
        ["03/04/2021", "18/10/2021", " 2021-03- 4T05:06:07Z, "],
        day_first=day_first,
    )
    assert list(actual.values()) == [
        reading,
        (parse_timestamp("2021-10-18"), "dmy", None),
        (parse_timestamp("2021-03-04 05:06:07"), "ymd", None),
    ]


def test_incomplete_or_invalid_dates_parse_to_null(spark):
    cells = [
        None,
        "",
        "pending",
        "March 2021",
        "30/02/2021",
        "13/13/2021",
        "30-Feb-19",
        "31.04.18 11:15 am",
        "1/2/2021 25:00",
        "12:30",
    ]
    cells += [
        "1/2/2021 13:00 pm",
        "1 marchy 2021",
        "0000-10-16",
        "1/2/2021 10:00 11:00",
        "1/2/3/4",
    ]
    assert set(parse_free_form_dates(spark, cells).values()) == {(None, None, None)}
