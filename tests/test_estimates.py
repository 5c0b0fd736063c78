"""Tests for sketch-based estimates and sampling, compared against exact results."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedaudit.operators.exploration import sample_per_group, approx_weekly_listings
from feedaudit.plans.diagnosis import review_sample
from feedaudit.plans.raw_data import approx_assortment_size, approx_row_quartiles
from feedaudit.plans.sql import compose_sql
from tests.support import collect_sorted_rows, run_sql

ALL_QUANTITIES_SQL = compose_sql("""
-- uses: feed_rows
SELECT report_type, provider, list(quantity ORDER BY quantity)
FROM feed_rows
WHERE quantity IS NOT NULL
GROUP BY ALL
""")
EXACT_LISTINGS_SQL = compose_sql("""
-- uses: feed_rows
SELECT report_type, provider, date_trunc('week', daily)::DATE, count(*),
       count(DISTINCT (client, store, upper(trim(product, ' '))))
FROM feed_rows
WHERE daily IS NOT NULL AND store IS NOT NULL AND product IS NOT NULL
GROUP BY ALL
""")
FLAGGED_ROWS_SQL = compose_sql("""
-- uses: feed_extract, flagged_days
SELECT report_type, client, provider, daily, scrapper_rows, run_id, store, product,
       e.scrapper_pos_qty, e.scrapper_pos_sales, e.scrapper_curr_on_hand_qty
FROM feed_extract e JOIN flagged_days USING (report_type, client, provider, daily)
""")


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = {
        row[:2]: np.array(row[2]) for row in run_sql(data_dir, ALL_QUANTITIES_SQL)[1]
    }

    result = approx_row_quartiles(spark, data_dir).collect()

    assert sorted(row[:2] for row in result) == sorted(exact)
    for row in result:
        values = exact[row[:2]]
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            *values[[0, -1]],
        )
        assert list(row[3:]) == sorted(row[3:])
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.99), row[4:8]):
            assert (values < estimate).sum() <= (quantile + 0.005) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.005) * len(values) - 1


def test_approx_listing_counts_are_close_to_exact_counts(spark, data_dir):
    exact = {row[:4]: row[4] for row in run_sql(data_dir, EXACT_LISTINGS_SQL)[1]}

    estimated = {
        row[:4]: row[4] for row in approx_assortment_size(spark, data_dir).collect()
    }

    assert estimated.keys() == exact.keys()
    errors = [(abs(estimated[key] - count), count) for key, count in exact.items()]
    assert all(error <= max(0.15 * count, 3) for error, count in errors)
    assert np.mean([error <= max(0.05 * count, 2) for error, count in errors]) >= 0.95


def test_large_assortment_estimate_is_within_five_percent(spark):
    constants = {
        "report_type": "SELLOUT",
        "provider": "A",
        "client": "B",
        "daily": "2024/01/10",
    }
    df = spark.range(400_000).select(
        *(F.lit(value).alias(name) for name, value in constants.items()),
        (F.col("id") % 100).cast("string").alias("store"),
        (F.col("id") % 2001).cast("string").alias("product"),
    )

    assert approx_weekly_listings(df).first().approx_listings == pytest.approx(
        200_100, rel=0.05
    )


def test_review_sample_draws_up_to_ten_rows_from_each_flagged_day(spark, data_dir):
    population = Counter(run_sql(data_dir, FLAGGED_ROWS_SQL)[1])

    sample = collect_sorted_rows(review_sample(spark, data_dir))

    assert Counter(sample) <= population
    assert Counter(row[:5] for row in sample) == {
        row[:5]: min(row[4], 10) for row in population
    }


@pytest.fixture(scope="module")
def half_copies(spark):
    """Return 500 groups of 40 rows, each with 20 identical rows and 20 unique rows."""
    row_index = F.col("id") % 40
    return spark.range(20_000).select(
        F.floor(F.col("id") / 40).alias("group"),
        F.when(row_index >= 20, row_index).alias("value"),
    )


def test_duplicate_rows_are_sampled_in_proportion_to_frequency(half_copies):
    duplicate_counts = defaultdict(int)

    for group, value in sample_per_group(half_copies, ["group"], 10, seed=1).collect():
        duplicate_counts[group] += value is None

    # Sampling 10 of 40 without replacement gives a mean of 5 and a variance of 1.92.
    assert np.mean(list(duplicate_counts.values())) == pytest.approx(5, abs=0.25)
    assert np.var(list(duplicate_counts.values())) == pytest.approx(1.92, abs=0.4)


def test_sample_depends_on_seed_not_row_order(half_copies):
    def collect_sample(df, seed):
        return collect_sorted_rows(sample_per_group(df, ["group"], 3, seed))

    assert (
        collect_sample(half_copies.repartition(7), 1)
        == collect_sample(half_copies, 1)
        != collect_sample(half_copies, 2)
    )
