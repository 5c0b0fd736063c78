"""Tests for the IQR fence rule, using worked examples and a NumPy reference implementation."""

from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedaudit import FenceRule
from feedaudit.functions.fences import iqr_fences_from_sorted
from feedaudit.operators.baselines import iterative_outliers, trailing_outliers
from feedaudit.operators.outliers import (
    audit_table,
    metric_outliers,
    score_days,
    compute_series_fences,
)
from tests.support import make_df, jan, numpy_fences, collect_sorted_rows

# Each case holds the daily totals, expected (q1, q3, lower fence, upper fence) and expected outliers.
EXAMPLES = {
    "doubled day": (
        [100, 102, 98, 101, 99, 100, 103, 97, 200],
        (99, 102, 90, 111),
        [200],
    ),
    "collapsed day": (
        [100, 102, 98, 101, 99, 100, 103, 97, 1],
        (98, 101, 89, 110),
        [1],
    ),
    "floor applies": ([0, 1, 10, 20, 30, 40, 50, 60, 70], (10, 50, 1, 170), [0]),
    "on the fences": (
        [90, 98, 99, 100, 100, 101, 102, 103, 111],
        (99, 102, 90, 111),
        [],
    ),
    "no spread": ([5, 5, 5, 5, 6], (5, 5, 5, 5), [6]),
    "all zero": ([0, 0, 0, 0], (0, 0, 1, 0), [0, 0, 0, 0]),
    "fence below the floor stands": ([0.75, 3.5, 4, 4.5, 5], (3.5, 4.5, 0.5, 7.5), []),
    "fence of exactly zero": ([0.5, 3, 3.5, 4, 5], (3, 4, 1, 7), [0.5]),
    "one day": ([7], (7, 7, 7, 7), []),
    "interpolation": ([10, 20, 30, 1000], (17.5, 272.5, 1, 1037.5), []),
    "both low and high": ([0, 0, 0, 0, 0.5], (0, 0, 1, 0), [0, 0, 0, 0, 0.5]),
    "negative total": ([-5, 10, 20, 30, 40], (10, 30, 1, 90), [-5]),
}
SCHEMA = {"series": "string", "daily": "date", "kpi": "double", "rows": "bigint"}

TOTAL_STRATEGY = st.sampled_from([0, -2, 0.5, 9, 10, 10, 10, 11, 12, 25, 80, 1000])
SERIES_STRATEGY = st.dictionaries(
    st.sampled_from("abcdefgh"),
    st.lists(
        st.tuples(TOTAL_STRATEGY, st.sampled_from([4, 4, 4, 5, 30])),
        min_size=1,
        max_size=14,
    ),
    min_size=3,
)
few_examples = settings(max_examples=6, deadline=None, database=None, derandomize=True)


def totals(spark, values_by_series):
    """Build a DataFrame of daily totals from 1 January, given a KPI or (KPI, row count) per day."""
    rows = [
        (
            name,
            jan(1) + timedelta(days=offset),
            *(value if isinstance(value, tuple) else (value, 1)),
        )
        for name, values in values_by_series.items()
        for offset, value in enumerate(values)
    ]
    return make_df(spark, SCHEMA, rows)


@pytest.fixture(scope="module")
def examples(spark):
    totals_df = totals(spark, {name: example[0] for name, example in EXAMPLES.items()})
    arrays_df = totals_df.groupBy("series").agg(
        F.sort_array(F.collect_list("kpi")).alias("values")
    )
    return {
        "fences": compute_series_fences(totals_df, ["series"], ["kpi"]).collect(),
        "sorted": arrays_df.select(
            "series", iqr_fences_from_sorted(F.col("values"), FenceRule())
        ).collect(),
        "outliers": metric_outliers(totals_df, ["series"], "kpi").collect(),
    }


@pytest.mark.parametrize("name", EXAMPLES)
def test_fences_and_outliers_match_worked_example(examples, name):
    values, fences, outliers = EXAMPLES[name]
    actual = {
        kind: [row for row in rows if row.series == name]
        for kind, rows in examples.items()
    }

    assert actual["fences"] == [(name, "kpi", len(values), *fences)]
    assert actual["sorted"] == [(name, fences)]
    assert sorted((row.kpi, row.direction) for row in actual["outliers"]) == [
        (value, "low" if value < fences[2] else "high") for value in outliers
    ]


def test_row_count_outliers_are_flagged_only_in_series_with_kpi_outlier(spark):
    row_count_spike = [(100, 10)] * 3 + [(100, 50)]
    totals_df = totals(
        spark,
        {"calm": [(100, 10), *row_count_spike], "hit": [(200, 10), *row_count_spike]},
    )

    def collect_flagged_days(rule):
        scored_df = score_days(totals_df, ["series"], ["kpi"], "rows", rule)
        return collect_sorted_rows(scored_df.filter("flagged"), "series", "daily")

    default_flags = [("hit", jan(1)), ("hit", jan(5))]
    assert collect_flagged_days(FenceRule()) == default_flags
    assert collect_flagged_days(FenceRule(require_kpi_outlier=False)) == [
        ("calm", jan(5)),
        *default_flags,
    ]


def test_multiplier_and_floor_are_configurable(spark):
    totals_df = totals(spark, {"a": [4, 10, 20, 30, 65]})

    outliers_df = metric_outliers(
        totals_df, ["series"], "kpi", FenceRule(multiplier=1.5, floor=5)
    )

    assert collect_sorted_rows(outliers_df, "kpi", "lower_fence", "upper_fence") == [
        (4, 5, 60),
        (65, 5, 60),
    ]


def test_audit_table_supports_arbitrary_schema(spark):
    input_df = totals(spark, {"a": [5, 5, 5, 5, 9], None: [5, 5, 5, 5, 9]})

    flagged_df = audit_table(
        input_df, ["series"], F.col("daily"), {"twice": F.col("kpi") * 2}
    )

    assert collect_sorted_rows(flagged_df) == [("a", jan(5), 18, 1)]


@few_examples
@given(SERIES_STRATEGY)
def test_flags_match_numpy_reference(spark, series):
    expected = []
    for name, days in series.items():
        (kpi_low, kpi_high), (rows_low, rows_high) = map(numpy_fences, zip(*days))
        kpi_outliers = {
            i for i, (kpi, _) in enumerate(days) if not kpi_low <= kpi <= kpi_high
        }
        row_count_outliers = {
            i
            for i, (_, row_count) in enumerate(days)
            if not rows_low <= row_count <= rows_high
        }
        expected += [
            (name, jan(1 + i))
            for i in kpi_outliers | row_count_outliers
            if kpi_outliers
        ]

    scored_df = score_days(
        totals(spark, series).repartition(3), ["series"], ["kpi"], "rows"
    )

    assert collect_sorted_rows(
        scored_df.filter("flagged"), "series", "daily"
    ) == sorted(expected)


@few_examples
@given(SERIES_STRATEGY)
def test_iterative_outliers_match_reference_implementation(spark, series):
    expected = []
    for name, days in series.items():
        remaining = {jan(1 + i): kpi for i, (kpi, _) in enumerate(days)}
        for iteration in range(1, len(days) + 1):
            low, high = numpy_fences(list(remaining.values()) or [0])
            for day in [
                day for day, kpi in remaining.items() if not low <= kpi <= high
            ]:
                expected.append((name, day, iteration, remaining.pop(day), low, high))

    assert collect_sorted_rows(
        iterative_outliers(totals(spark, series), ["series"], "kpi")
    ) == sorted(expected)


def test_iterative_removal_continues_until_no_outliers_remain(spark):
    outliers_df = iterative_outliers(
        totals(spark, {"a": [8.0**n for n in range(200)]}), ["series"], "kpi"
    )

    iterations = [
        iteration
        for (iteration,) in collect_sorted_rows(outliers_df, "removed_in_round")
    ]

    assert len(iterations) == 196
    assert (
        set(iterations) == set(range(1, max(iterations) + 1)) and max(iterations) > 10
    )


def test_trailing_outliers_require_seven_prior_days_and_ignore_later_days(spark):
    totals_df = totals(spark, {"new": [10] * 6 + [99], "grown": [10] * 7 + [99] * 30})

    outliers_df = trailing_outliers(totals_df, ["series"], "kpi")

    assert collect_sorted_rows(outliers_df, "series", "daily", "baseline_days") == [
        ("grown", jan(8), 7),
        ("grown", jan(9), 8),
        ("grown", jan(10), 9),
    ]
