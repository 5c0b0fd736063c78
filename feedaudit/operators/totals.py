"""Daily aggregation, the only audit step that processes every detail row.

Rows are aggregated by date string directly after the scan, and dates are parsed afterwards.
Detail rows are never shuffled, regardless of feed or run size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedaudit.columns import FEED_KEY, FEED_DAY_KEY, RUN_KEY
from feedaudit.functions.days import filter_valid_days, trimmed_day_text
from feedaudit.functions.measures import (
    finite_or_null,
    total,
    detail_aggregates,
    rollup_aggregates,
)


def compute_run_day_totals(detail: DataFrame, *extra_keys: Column) -> DataFrame:
    """Compute the four totals per run and day, dropping rows with an invalid date."""
    return filter_valid_days(
        detail.groupBy(*RUN_KEY, trimmed_day_text(), *extra_keys).agg(
            *detail_aggregates()
        )
    )


def daily_totals(
    run_days: DataFrame, runs: DataFrame, by: Sequence[str | Column] = FEED_DAY_KEY
) -> DataFrame:
    """Compute the four totals per feed and day for the given runs. Overlapping runs are summed."""
    return run_days.join(runs, RUN_KEY).groupBy(*by).agg(*rollup_aggregates())


def compute_feed_day_totals(rows: DataFrame) -> DataFrame:
    """Compute the four totals per feed and day from rows that already have the feed key."""
    return filter_valid_days(
        rows.groupBy(*FEED_KEY, trimmed_day_text()).agg(*detail_aggregates())
    )


def compute_series_totals(
    df: DataFrame, series_keys: Sequence[str], day: Column, kpis: Mapping[str, Column]
) -> DataFrame:
    """Aggregate any table by series and day into a sum per KPI expression and ``row_count``.

    Rows with a null key or day are dropped. Null and non-finite values count as 0.
    """
    sums = [total(finite_or_null(value)).alias(name) for name, value in kpis.items()]
    totals = df.groupBy(*series_keys, day.alias("daily")).agg(
        *sums, F.count("*").alias("row_count")
    )
    return totals.dropna(subset=[*series_keys, "daily"])
