"""Detect persistent level shifts, such as a provider adding stores or changing its unit.

The IQR fences flag the first days after a shift, but re-scraping those days is unnecessary. Unlike
a spike, a shift does not revert to the previous level.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedaudit.columns import FEED_KEY, FEED_DAY_KEY
from feedaudit.frames import repartition_by_keys
from feedaudit.functions.days import filter_valid_days, trimmed_day_text
from feedaudit.functions.fences import (
    is_above_fence,
    is_below_fence,
    iqr_fences_from_sorted,
    quantile_from_sorted,
)
from feedaudit.functions.measures import finite_or_null, rounding_tolerance, total
from feedaudit.settings import OUTER_FENCES, REPORTS, FenceRule

# A level is the rolling median over this many consecutive days, enough to cover every weekday.
LEVEL_DAYS = 7


def with_trial_days(days: DataFrame, trial_rows: DataFrame) -> DataFrame:
    """Add trial feed rows, which the run log does not track, to the daily ``quantity`` totals."""
    report_type = F.col("report_type")
    quantity_columns = {spec.name: spec.measures[spec.quantity] for spec in REPORTS}
    quantity = F.coalesce(
        *(
            F.when(report_type == name, finite_or_null(column))
            for name, column in quantity_columns.items()
        )
    )
    audited_rows = trial_rows.filter(report_type.isin(list(quantity_columns)))
    trial_totals = filter_valid_days(
        audited_rows.groupBy(*FEED_KEY, trimmed_day_text()).agg(
            total(quantity).alias("quantity")
        )
    )
    return (
        days.unionByName(trial_totals)
        .groupBy(*FEED_DAY_KEY)
        .agg(F.sum("quantity").alias("quantity"))
    )


def level_shifts(
    totals: DataFrame,
    series_keys: Sequence[str],
    metric: str,
    lookback_days: int = 21,
    min_days: int = 7,
    rule: FenceRule = OUTER_FENCES,
) -> DataFrame:
    """Return the days on which a persistent level shift starts. Days without rows are ignored.

    A day's baseline is the preceding ``lookback_days`` calendar days, at least ``min_days`` of
    which must have rows. A value is ``up`` if it is above the baseline's upper fence, and ``down``
    if it is below both the lower fence and the median. A day starts a shift if its value, the next
    day's value and every level from that day onward share a direction. It is reported unless its
    baseline already contains a shift start in the same direction.

    ``old_level`` is the baseline median and ``new_level`` is the rolling median starting that day.
    ``outlier_days`` counts the days in that rolling window that are outliers in the same direction
    against their own baselines.
    """
    value = F.col(metric)
    series_window = Window.partitionBy(*series_keys).orderBy("day_number")
    baseline_window = series_window.rangeBetween(-lookback_days, -1)
    level_window = series_window.rowsBetween(0, LEVEL_DAYS - 1)
    remaining_window = Window.partitionBy(*series_keys).orderBy(F.desc("day_number"))

    level_values = F.sort_array(F.collect_list(value).over(level_window))
    level = F.when(
        F.count("*").over(level_window) == LEVEL_DAYS,
        quantile_from_sorted(level_values, 0.5),
    )
    sorted_baseline = F.when(F.size("baseline") >= min_days, F.sort_array("baseline"))
    direction = F.col("direction")
    is_persistent = F.lit(True)
    for column in ("next_value", "lowest_level", "highest_level"):
        is_persistent &= _classify_direction(F.col(column)) == direction

    return (
        repartition_by_keys(totals.dropna(subset=[metric]), list(series_keys))
        .withColumn("day_number", F.unix_date("daily"))
        .withColumn("baseline", F.collect_list(value).over(baseline_window))
        .withColumns(
            {"next_value": F.lead(value).over(series_window), "new_level": level}
        )
        .withColumn("lowest_level", F.min("new_level").over(remaining_window))
        .withColumn("highest_level", F.max("new_level").over(remaining_window))
        # explode() stops the optimizer from inlining the sort and the fences at every reference.
        .withColumn("baseline", F.explode(F.array(sorted_baseline)))
        .withColumn(
            "fences",
            F.explode(F.array(iqr_fences_from_sorted(F.col("baseline"), rule))),
        )
        .withColumn("old_level", quantile_from_sorted(F.col("baseline"), 0.5))
        .withColumn("direction", _classify_direction(value))
        .withColumn("start", F.when(is_persistent, direction))
        .withColumn("earlier_starts", F.collect_set("start").over(baseline_window))
        .withColumn("directions", F.collect_list(direction).over(level_window))
        .filter(~F.array_contains("earlier_starts", F.col("start")))
        .select(
            *series_keys,
            F.col("daily").alias("shift_day"),
            direction,
            "old_level",
            "new_level",
            F.size(F.filter("directions", lambda x: x == direction))
            .cast("bigint")
            .alias("outlier_days"),
        )
    )


def _classify_direction(value: Column) -> Column:
    """Classify a value as ``up``, ``down`` or null relative to the baseline.

    The floor can raise the lower fence above typical values, so ``down`` also checks the median.
    """
    bounds = F.col("fences")
    median = F.col("old_level")
    is_down = is_below_fence(value, bounds) & (
        median - value > rounding_tolerance(value, median)
    )
    return F.when(is_above_fence(value, bounds), "up").when(is_down, "down")
