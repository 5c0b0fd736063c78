"""Tests for column expressions and settings."""

import re
from datetime import date, datetime
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedaudit import AuditWindow, FenceRule, ReportSpec
from feedaudit.functions import days
from feedaudit.functions.measures import finite_or_null, cast_number_strict
from feedaudit.functions.names import normalize_name
from tests.support import WINDOW, make_df, jan


def evaluate(spark, expression, dtype, values):
    """Evaluate ``expression`` on a column ``x`` containing ``values`` and return the results."""
    df = make_df(spark, {"x": dtype}, [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


def python_day(text):
    match = re.fullmatch(r" *([0-9]{4})/([0-9]{2})/([0-9]{2}) *", text)
    try:
        return date(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def test_parse_day_accepts_only_valid_dates_in_strict_format(spark):
    valid = {
        "2024/01/15": jan(15),
        "  2024/02/29 ": date(2024, 2, 29),
        "0001/01/01": date.min,
    }
    invalid = [
        None,
        "",
        "2023/02/29",
        "2024/1/15",
        "2024-01-15",
        "0000/01/01",
        "2024/01/15\n",
    ]
    invalid += [
        "2024/01/1T",
        "\t2024/01/15",
        "٢٠٢٤/01/15",
        "12024/01/15",
        "2024/01/15 00:00",
    ]

    parsed = evaluate(spark, days.parse_day("x"), "string", [*valid, *invalid])

    assert parsed == [*valid.values(), *[None] * len(invalid)]


DATE_LIKE_STRINGS = st.from_regex(
    r"[ \t]?[0-2]{3,5}[/-][01]?[0-3]/[0-3]?[0189][ T]?", fullmatch=True
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        DATE_LIKE_STRINGS | st.dates().map(lambda day: f"{day}".replace("-", "/")),
        max_size=40,
    )
)
def test_parse_day_matches_python_reference(spark, texts):
    assert evaluate(spark, days.parse_day("x"), "string", texts) == list(
        map(python_day, texts)
    )


def test_day_key_format_day_and_week_start(spark):
    dates = [jan(7), jan(8), date(987, 6, 5)]

    assert evaluate(spark, days.day_key("x"), "date", dates) == [
        20240107,
        20240108,
        9870605,
    ]
    assert evaluate(spark, days.format_day("x"), "date", dates)[::2] == [
        "2024/01/07",
        "0987/06/05",
    ]
    assert evaluate(spark, days.week_start("x"), "date", dates)[:2] == [jan(1), jan(8)]


def test_execution_time_is_truncated_to_minute():
    timestamp = datetime(2024, 1, 31, 9, 5, 59)

    assert days.format_execution_time(timestamp) == "2024/01/31-09:05"
    assert days.execution_key(timestamp) == 202401310905


def test_next_audit_date_uses_inclusive_cutoff(spark):
    load_times = [
        datetime(2024, 1, 16),
        datetime(2024, 1, 16, 9, 30),
        datetime(2024, 1, 16, 9, 30, 0, 1),
        datetime(2024, 3, 10, 10),
    ]

    audit_dates = evaluate(
        spark, days.next_audit_date("x"), "timestamp_ntz", load_times
    )

    assert audit_dates == [jan(16), jan(16), jan(17), date(2024, 3, 11)]


def test_non_finite_measures_become_null(spark):
    values = [1.5, -2.0, 0.0, nan, inf, -inf, None]

    assert evaluate(spark, finite_or_null("x"), "double", values) == [
        1.5,
        -2.0,
        0.0,
        *[None] * 4,
    ]


def test_strict_cast_raises_on_non_numeric_text(spark):
    texts = ["1.5", " 2 ", "-1E3", None]

    assert evaluate(spark, cast_number_strict("x"), "string", texts) == [
        1.5,
        2.0,
        -1000.0,
        None,
    ]
    with pytest.raises(Exception, match="x is not a number: N/D"):
        evaluate(spark, cast_number_strict("x"), "string", ["1", "N/D"])


def test_normalize_name_only_trims_spaces_and_uppercases(spark):
    names = [" caña  dulce ", "\tacme"]

    assert evaluate(spark, normalize_name("x"), "string", names) == [
        "CAÑA  DULCE",
        "\tACME",
    ]


def test_window_covers_21_days_before_audit_date():
    assert (WINDOW.first_day, WINDOW.last_day) == (jan(10), jan(30))


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="at least one day"):
        AuditWindow(jan(31), days=0)
    with pytest.raises(ValueError, match="negative"):
        FenceRule(multiplier=-1)
    with pytest.raises(ValueError, match="KPIs of ORDERS"):
        ReportSpec("ORDERS", "orders", {"ordered": "units"})
