"""Tests for model accuracy on held-out days and for data leakage from those days."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedaudit.columns import FEED_KEY, FEED_DAY_KEY
from feedaudit.models import fault_patterns, fault_scores
from feedaudit.models.fault_patterns import discover_patterns
from feedaudit.models.fault_scores import train_and_score_days
from feedaudit.models.fitting import NotConvergedError
from feedaudit.models.forecast import forecast_quantity
from feedaudit.models.symptoms import day_symptoms
from feedaudit.plans.learning import (
    expected_daily_quantity,
    fault_likelihood,
    fault_pattern_discovery,
)
from feedaudit.plans.sandbox import create_audit
from feedaudit.plans.sql import compose_sql, get_sql
from tests.support import (
    assert_same_rows,
    make_detail_row,
    make_df,
    jan,
    make_single_client_tables,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

FORECAST_ROWS_SQL = compose_sql("""
-- uses: history_totals
WITH feeds AS (
    SELECT report_type, client, provider, median(quantity) AS baseline
    FROM history_totals
    WHERE report_type = 'SELLOUT' AND daily <= DATE '2024-01-23'
    GROUP BY ALL
    HAVING count(*) >= 14
)
SELECT client, provider, daily, quantity, baseline
FROM (SELECT *, DATE '2024-01-24' + unnest(range(7))::INT AS daily FROM feeds)
LEFT JOIN history_totals USING (report_type, client, provider, daily)
""")
LABELLED_DAYS_SQL = compose_sql("""
-- uses: history_totals, attempt_totals
SELECT report_type, client, provider, daily, abs(quantity - truth) > 0.2 * abs(truth)
FROM history_totals
LEFT JOIN (
    SELECT *, scrapper_pos_qty + scrapper_curr_on_hand_qty AS truth
    FROM attempt_totals
    WHERE is_highest
) USING (report_type, client, provider, daily)
WHERE daily >= DATE '2024-01-20'
""")


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir", "empty_dir"])
def test_forecast_covers_established_feeds_and_beats_median_baseline(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)

    result = expected_daily_quantity(spark, data_dir).collect()

    assert_same_rows(
        [row[:-1] for row in result], run_sql(data_dir, FORECAST_ROWS_SQL)[1]
    )
    assert all(0 <= row.predicted < np.inf for row in result)
    if data == "sample_dir":
        trading_days = [row[3:] for row in result if (row.actual or 0) > 0]
        actual, baseline, predicted = np.array(trading_days).T
        assert np.median(abs(predicted / actual - 1)) < 0.9 * np.median(
            abs(baseline / actual - 1)
        )


def test_forecast_learns_weekly_seasonality_and_ignores_days_after_cutoff(spark):
    weekly_pattern = [100, 100, 100, 100, 100, 150, 0]
    history = weekly_pattern * 4
    history[2] = 700
    schema = dict.fromkeys(FEED_KEY, "string") | {"daily": "date", "quantity": "double"}
    rows = [
        ("SELLOUT", "ACME", "SHOP", jan(1) + timedelta(days=n), quantity)
        for n, quantity in enumerate(history + [9999] * 7)
    ]

    forecast_df = forecast_quantity(make_df(spark, schema, rows), trained_until=jan(28))

    assert [
        row[1] for row in collect_sorted_rows(forecast_df, "daily", "predicted")
    ] == pytest.approx(weekly_pattern)


@pytest.fixture(scope="module")
def scored_sample(spark, sample_dir):
    return collect_sorted_rows(fault_likelihood(spark, sample_dir))


def test_faulty_days_score_higher_than_normal_days(scored_sample, sample_dir):
    faulty_scores, normal_scores = (
        np.array([score for *_, label, score in scored_sample if label is target_label])
        for target_label in (True, False)
    )

    assert_same_rows(
        [row[:-1] for row in scored_sample], run_sql(sample_dir, LABELLED_DAYS_SQL)[1]
    )
    assert min(len(faulty_scores), len(normal_scores)) >= 40
    assert np.greater.outer(faulty_scores, normal_scores).mean() > 0.9


def test_scores_are_identical_without_rescrapes_after_cutoff(
    spark, scored_sample, sample_dir
):
    audit = create_audit(spark, sample_dir)
    training_rescrapes_df = audit.rescrapes.filter(F.trim("daily") <= "2024/01/19")

    scored_df = train_and_score_days(
        day_symptoms(audit.all_rows.repartition(5)), training_rescrapes_df, jan(19)
    )

    assert collect_sorted_rows(scored_df, *FEED_DAY_KEY, "score") == [
        (*row[:4], row[5]) for row in scored_sample
    ]


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
def test_scores_every_day_on_edge_case_inputs(spark, request, data):
    data_dir = request.getfixturevalue(data)

    result = fault_likelihood(spark, data_dir).collect()

    assert_same_rows(
        [row[:-1] for row in result], run_sql(data_dir, LABELLED_DAYS_SQL)[1]
    )
    assert all(0 <= row.score <= 1 for row in result)


def test_score_is_constant_without_rescrapes(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, **make_single_client_tables(sellout_detail=[make_detail_row(25, 1)])
    )

    assert collect_sorted_rows(
        fault_likelihood(spark, data_dir), "was_faulty", "score"
    ) == [(None, 0.5)]


def test_injected_faults_cluster_into_separate_patterns(spark, tmp_path):
    def make_day_rows(day, quantity=11, stores=8, copies=1):
        return [
            make_detail_row(day, quantity, store=f"S{n}") for n in range(stores)
        ] * copies

    daily_rows = [
        make_day_rows(1, copies=2),
        make_day_rows(2, copies=3),
        make_day_rows(3, copies=2),
        make_day_rows(4, None),
        make_day_rows(5, None),
    ]
    daily_rows += [make_day_rows(6, stores=1), *map(make_day_rows, range(7, 30))]
    data_dir = write_tables(
        tmp_path, **make_single_client_tables(sellout_detail=sum(daily_rows, []))
    )
    symptoms_df = day_symptoms(create_audit(spark, data_dir).all_rows)

    patterns_df = discover_patterns(
        symptoms_df.filter(F.col("daily") <= jan(6)), patterns=3
    )

    pattern_rows = collect_sorted_rows(patterns_df, "daily", "pattern", "description")
    assert [
        (pattern, set(description.split(", ")))
        for _, pattern, description in pattern_rows
    ] == [
        *[(1, {"more rows", "repeated items"})] * 3,
        *[(2, {"null values", "lower values"})] * 2,
        (3, {"fewer rows", "fewer stores"}),
    ]


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
def test_assigns_one_pattern_per_flagged_day(spark, request, data):
    data_dir = request.getfixturevalue(data)

    result = fault_pattern_discovery(spark, data_dir).collect()

    flagged_days = run_sql(data_dir, get_sql("flagged_days"))[1]
    assert sorted(row[:4] for row in result) == sorted(row[:4] for row in flagged_days)
    cluster_sizes = Counter(row.pattern for row in result)
    assert [cluster_sizes[n + 1] for n in range(len(cluster_sizes))] == sorted(
        cluster_sizes.values(), reverse=True
    )


def test_forecast_level_uses_history_older_than_four_weeks(spark):
    # Using only the latest four weeks would predict 20, even with weighting.
    quantities = [10] * 56 + [20] * 14
    rows = [
        ("SELLOUT", "A", "B", jan(1) + timedelta(days=n), x)
        for n, x in enumerate(quantities)
    ]
    schema = dict.fromkeys(FEED_KEY, "string") | {"daily": "date", "quantity": "double"}

    forecast_df = forecast_quantity(make_df(spark, schema, rows), rows[-1][3])

    assert collect_sorted_rows(forecast_df, "predicted") == [(10,)] * 7


def test_duplicates_are_counted_exactly(spark, tmp_path):
    rows = [
        make_detail_row(day, 1, product=f"P{n}")
        for day in range(1, 9)
        for n in range(50 * day)
    ]
    rows += [
        make_detail_row(9, 1, store=store, product="x")
        for store in (None, None, "x", "y")
    ]
    data_dir = write_tables(tmp_path, **make_single_client_tables(sellout_detail=rows))

    symptoms_df = day_symptoms(create_audit(spark, data_dir).all_rows)

    assert collect_sorted_rows(symptoms_df, "repeated") == [(0,)] * 8 + [(0.25,)]


@pytest.mark.parametrize(
    ("module", "plan"),
    [(fault_patterns, fault_pattern_discovery), (fault_scores, fault_likelihood)],
)
def test_fit_raises_when_iteration_limit_is_reached(
    spark, sample_dir, monkeypatch, module, plan
):
    monkeypatch.setattr(module, "RUNAWAY_ITERATIONS", 1)

    with pytest.raises(NotConvergedError):
        plan(spark, sample_dir)
