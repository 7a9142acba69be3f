"""Tests for column expressions. All malformed values and crew tokens are synthetic."""

from __future__ import annotations

import datetime as dt
import statistics
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from crewbalance.functions import cells, crew, exact, labels, text, times
from crewbalance.plans.schedule import with_crew_columns
from tests.support import create_df


def assert_maps(spark, column_fn, expected: dict, data_type: str = "string") -> None:
    result_df = create_df(
        spark, f"cell {data_type}", [(value,) for value in expected]
    ).select("cell", column_fn("cell"))
    assert dict(result_df.collect()) == expected


def test_null_tokens_require_exact_untrimmed_match(spark):
    unchanged = {value: value for value in (" NA", "na", "0", " ", "NONE")}
    assert_maps(
        spark,
        cells.present,
        {None: None, **dict.fromkeys(cells.MISSING_TOKENS), **unchanged},
    )


def test_trim_strips_only_unicode_whitespace(spark):
    expected = {
        "\ta b\u3000": "a b",
        "\xa0\x85é\n": "é",
        "a ": "a",
        " ": "",
        "\u200ba\x1f": "\u200ba\x1f",
        "~~": "~~",
    }
    assert_maps(spark, cells.trimmed, expected)


def test_parse_date(spark):
    valid = {
        "1/2/2025": dt.date(2025, 2, 1),
        "29/02/2024": dt.date(2024, 2, 29),
        "1/1/1678": dt.date(1678, 1, 1),
    }
    invalid = (
        "29/02/2025",
        "1/13/2025",
        "1/1/2262",
        "1/1/25",
        "001/1/2025",
        "1/1/2025\n",
        "١/1/2025",
        "2025-01-01",
    )
    assert_maps(spark, cells.parse_date, {**valid, **dict.fromkeys(invalid)})


def test_parse_clock_and_block_times(spark):
    common_cases = {
        "0:00": 0,
        "7:05": 425,
        "23:59": 1439,
        **dict.fromkeys(("7:5", "7:60", "-1:00", "7:05:00", "100:00", "")),
    }
    assert_maps(spark, cells.parse_clock, {**common_cases, "24:00": None})
    assert_maps(
        spark, cells.parse_block, {**common_cases, "24:00": 1440, "99:59": 5999}
    )


def test_parse_id_preserves_leading_zeros(spark):
    assert_maps(
        spark,
        cells.parse_id,
        {" 0012345\t": "0012345", "a\nb": "a\nb", " NA": "NA", "NA": None, "  ": None},
    )


def test_parse_period(spark):
    rows = [
        ("01", "2025"),
        (" 12\t", " 2261"),
        ("13", "2025"),
        ("0", "2025"),
        (None, "2025"),
    ]
    rows += [("1", "2262"), ("1", "25")]
    periods = (
        create_df(spark, "m string, y string", rows)
        .select(cells.parse_period("m", "y"))
        .collect()
    )
    assert [row[0] for row in periods] == [
        dt.date(2025, 1, 1),
        dt.date(2261, 12, 1),
        *[None] * 5,
    ]


def test_extracts_rank_and_id_from_crew_tokens(spark):
    expected = {
        "01 CPT 1000001 ADA": ("CPT", "1000001"),
        "02 FO 2000001 BEN": ("FO", "2000001"),
        "03 FA1 3000001 CY": ("FA1", "3000001"),
        "04 FA K00001\tDEE": ("FA", "K00001"),
        "04 FA 4000001 ALFORD": ("FO", "4000001"),
        "03 FA1 3000002 ALFORD": ("FO", "3000002"),
        "04 FA 4000002 EX CPT": ("CPT", "000002"),
        "05 OBS 9000001 EVE": ("0", "0"),
        "FO": ("FO", ""),
        None: ("0", "0"),
    }
    parsed_df = with_crew_columns(
        create_df(spark, "crew string", [(token,) for token in expected])
    )
    assert {
        row.crew: (row.crew_rank, row.crew_id) for row in parsed_df.collect()
    } == expected


def test_crew_type_requires_exact_position_match(spark):
    expected = {
        "CPT": "cockpit",
        "FO": "cockpit",
        "FA1": "cabin",
        "FA": "cabin",
        "CPT ": None,
        "fo": None,
        None: None,
    }
    assert_maps(spark, crew.crew_type, expected)


def test_rounding_matches_numpy_for_every_thousandth(spark):
    rounded = (
        spark.range(200_000)
        .select(exact.monthly_hundredths("id") / 100)
        .toArrow()
        .column(0)
        .to_numpy()
    )
    assert (rounded == np.round(np.arange(200_000) / 1000, 2)).all()
    assert (rounded[125], rounded[1015]) == (0.12, 1.01)


def test_block_hours_match_numpy_for_every_block_time(spark):
    hours = (
        spark.range(6000)
        .select(exact.block_thousandths("id") / 1000)
        .toArrow()
        .column(0)
        .to_numpy()
    )
    assert (hours == np.round(np.arange(6000) * 60 / 3600, 3)).all()


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 10**12), min_size=2, max_size=12), st.integers(0, 10**12)
)
@example([6000, 7000, 8000], 10000)
@example([6000, 7000, 8000], 10001)
def test_moments_are_exact(spark, values, candidate):
    moments = exact.Moments.of_columns()
    sums_df = create_df(spark, "x long", [(value,) for value in values]).agg(
        *exact.Moments.aggregates("x")
    )
    mean, sd, is_outlier = sums_df.select(
        moments.mean(), moments.sd(), moments.is_beyond(lit(candidate), 3)
    ).first()
    fractions = [Fraction(value) for value in values]
    assert (mean, sd) == pytest.approx(
        (statistics.mean(values), statistics.stdev(values))
    )
    assert is_outlier == (
        (candidate - statistics.mean(fractions)) ** 2
        > 9 * statistics.variance(fractions)
    )


def test_sigma_check_does_not_overflow_with_trillion_rows(spark):
    size = 10**12
    moments = exact.Moments(
        lit(size),
        lit(7000 * size),
        exact.to_wide_decimal(lit(size)) * (7000**2 + 1000**2),
    )
    flags_df = spark.range(1).select(
        *(moments.is_beyond(lit(value), 3) for value in (7000, 9999, 10001, 20000))
    )
    assert tuple(flags_df.first()) == (False, False, True, True)


def test_deviation_equal_to_threshold_is_not_outlier(spark):
    expected = {
        10.0: "distributedExponent",
        32.02 - 22.02: "outlierAbove",
        -10.01: "outlierBelow",
    }
    assert_maps(
        spark, lambda column: labels.classify(col(column), 10.0), expected, "double"
    )


def test_night_and_weekend_minutes_match_brute_force_count(spark):
    intervals = [
        (start, start + length)
        for start in range(-9000, 9000, 617)
        for length in (0, 1, 500, 5999)
    ]
    count_exprs = (times.night_minutes("a", "b"), times.weekend_minutes("a", "b"))
    for start, end, night, weekend in (
        create_df(spark, "a long, b long", intervals)
        .select("*", *count_exprs)
        .collect()
    ):
        minutes = [
            dt.datetime(1970, 1, 1) + dt.timedelta(minutes=minute)
            for minute in range(start, end)
        ]
        assert night == sum(not 6 <= minute.hour < 22 for minute in minutes)
        assert weekend == sum(minute.weekday() >= 5 for minute in minutes)


def test_split_cells_handles_quoting_and_malformed_lines(spark):
    long_cell = 'x"; ' * 50_000
    expected = {
        "a;;b;": ["a", "", "b", ""],
        '"a;b";"say ""hi""";""': ["a;b", 'say "hi"', ""],
        'a"b; "c"': ['a"b', ' "c"'],
        '"' + long_cell.replace('"', '""') + '"': [long_cell],
        **dict.fromkeys(('"open;a', '"a"b;c', 'a;"b""', '"')),
    }
    assert_maps(spark, text.split_cells, expected)


def test_line_content_strips_one_bom_and_one_carriage_return(spark):
    assert_maps(
        spark,
        text.line_content,
        {"\ufeff\ufeffa\r\r": "\ufeffa\r", "\ufeff\r": "", "a\r\n": "a\r\n"},
    )


def test_decimal_text_matches_python_float_repr(spark):
    formatted = (
        spark.range(300_000)
        .select(text.decimal_text(col("id") / 1000))
        .toArrow()
        .column(0)
        .to_pylist()
    )
    assert formatted == [repr(number / 1000) for number in range(300_000)]
    edge_cases = {
        12345678.9: "12345678.9",
        1e10: "10000000000.0",
        float("inf"): "inf",
        None: None,
    }
    assert_maps(
        spark, lambda column: text.decimal_text(col(column)), edge_cases, "double"
    )


def test_duration_text_formats_minutes(spark):
    assert_maps(
        spark,
        text.duration_text,
        {85: "0 days 01:25:00", 5999: "4 days 03:59:00", None: None},
        "int",
    )
