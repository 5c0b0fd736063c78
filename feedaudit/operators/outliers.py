"""Detect outlier days using IQR fences computed over each full series.

The detector works on daily totals, one row per series and day. A series' size is therefore
bounded by its number of days regardless of detail row count, and all metrics share one shuffle.
Missing days are not imputed, a single day is enough to compute fences, and nulls are not tested.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedaudit.columns import FEED_KEY, MEASURES, ROW_COUNT
from feedaudit.functions.fences import (
    direction,
    iqr_fences,
    is_outside_fences,
    quartiles,
)
from feedaudit.operators.totals import compute_series_totals
from feedaudit.settings import OUTER_FENCES, REPORTS, FenceRule, ReportSpec


def fences_column(metric: str) -> Column:
    """Return the struct column that :func:`with_fences` adds for a metric."""
    return F.col(f"{metric}_fences")


def any_outside_fences(metrics: Sequence[str]) -> Column:
    """Return whether any of the row's metrics falls outside its fences."""
    return reduce(
        or_,
        (is_outside_fences(F.col(metric), fences_column(metric)) for metric in metrics),
    )


def with_fences(
    totals: DataFrame,
    series: Sequence[str],
    metrics: Sequence[str],
    rule: FenceRule = OUTER_FENCES,
) -> DataFrame:
    """Add each metric's fences, computed over the whole series, as ``<metric>_fences``."""
    series_window = Window.partitionBy(*series)
    fence_columns = {f"{metric}_fences": metric for metric in metrics}
    return totals.withColumns(
        {
            name: quartiles(metric).over(series_window)
            for name, metric in fence_columns.items()
        }
    ).withColumns(
        {
            name: iqr_fences(F.col(name)[0], F.col(name)[1], rule)
            for name in fence_columns
        }
    )


def score_days(
    totals: DataFrame,
    series: Sequence[str],
    kpis: Sequence[str],
    row_count_column: str,
    rule: FenceRule = OUTER_FENCES,
) -> DataFrame:
    """Add fences and outlier flags to each day.

    ``kpi_outlier`` and ``rows_outlier`` mark KPI and row count outliers, ``series_has_kpi_outlier``
    marks series with a KPI outlier on any day, and ``flagged`` marks the days to report.
    """
    scored = with_fences(totals, series, [*kpis, row_count_column], rule).withColumns(
        {
            "kpi_outlier": any_outside_fences(kpis),
            "rows_outlier": any_outside_fences([row_count_column]),
        }
    )
    has_kpi_outlier = F.bool_or("kpi_outlier").over(Window.partitionBy(*series))
    flagged = F.col("kpi_outlier") | F.col("rows_outlier")
    if rule.require_kpi_outlier:
        flagged &= F.col("series_has_kpi_outlier")
    return scored.withColumn("series_has_kpi_outlier", has_kpi_outlier).withColumn(
        "flagged", flagged
    )


def score_feed_days(
    totals: DataFrame,
    rule: FenceRule = OUTER_FENCES,
    reports: Sequence[ReportSpec] = REPORTS,
    series: Sequence[str] = FEED_KEY,
) -> DataFrame:
    """Apply :func:`score_days` to feeds of mixed report types, testing each on its own KPIs only."""
    scored = score_days(
        nullify_inapplicable_measures(totals, reports),
        series,
        MEASURES,
        ROW_COUNT,
        rule,
    )
    return scored.withColumns({name: F.coalesce(name, F.lit(0.0)) for name in MEASURES})


def nullify_inapplicable_measures(
    df: DataFrame, reports: Sequence[ReportSpec] = REPORTS
) -> DataFrame:
    """Set measures to null where they do not apply to the row's report type."""

    def measure_or_null(name: str) -> Column:
        inapplicable_reports = [
            report.name for report in reports if name not in report.measures
        ]
        return F.when(~F.col("report_type").isin(inapplicable_reports), F.col(name))

    return df.withColumns({name: measure_or_null(name) for name in MEASURES})


def audit_table(
    rows: DataFrame,
    series: Sequence[str],
    day: Column,
    kpis: Mapping[str, Column],
    rule: FenceRule = OUTER_FENCES,
) -> DataFrame:
    """Return the flagged days of any table, given its series key, day column and KPI expressions."""
    totals = compute_series_totals(rows, series, day, kpis)
    scored = score_days(totals, series, list(kpis), "row_count", rule)
    return scored.filter("flagged").select(*totals.columns)


def metric_outliers(
    totals: DataFrame,
    series: Sequence[str],
    metric: str,
    rule: FenceRule = OUTER_FENCES,
) -> DataFrame:
    """Return the outlier rows for one metric, with both fences and the ``direction``."""
    value = F.col(metric)
    bounds = fences_column(metric)
    return (
        with_fences(totals, series, [metric], rule)
        .filter(is_outside_fences(value, bounds))
        .select(
            *totals.columns,
            bounds["lower_fence"].alias("lower_fence"),
            bounds["upper_fence"].alias("upper_fence"),
            direction(value, bounds).alias("direction"),
        )
    )


def compute_series_fences(
    totals: DataFrame,
    series: Sequence[str],
    metrics: Sequence[str],
    rule: FenceRule = OUTER_FENCES,
) -> DataFrame:
    """Return the day count, quartiles and fences, with one row per series and tested metric."""
    series_stats = totals.groupBy(*series).agg(
        F.count("*").alias("day_count"),
        *(quartiles(metric).alias(metric) for metric in metrics),
    )
    metric_structs = (
        F.struct(F.lit(name).alias("metric"), F.col(name).alias("pair"))
        for name in metrics
    )
    quartile_pair = F.col("pair")
    return (
        series_stats.select(*series, "day_count", F.inline(F.array(*metric_structs)))
        .filter(quartile_pair.isNotNull())
        .withColumn("fences", iqr_fences(quartile_pair[0], quartile_pair[1], rule))
        .select(*series, "metric", "day_count", "fences.*")
    )
