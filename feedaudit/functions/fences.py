"""Tukey (IQR) fences, as a struct of ``q1``, ``q3``, ``lower_fence`` and ``upper_fence``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedaudit.functions.measures import rounding_tolerance
from feedaudit.settings import FenceRule


def quartiles(value: Column | str) -> Column:
    """Aggregate: the exact, linearly interpolated first and third quartiles, as an array.

    Exact percentiles buffer each group in memory. Use this on daily totals, where group size is
    bounded by the number of days, and never on detail rows.
    """
    return F.percentile(value, [0.25, 0.75])


def iqr_fences(q1: Column, q3: Column, rule: FenceRule) -> Column:
    """Compute IQR fences from the quartiles; the fences are null if the quartiles are null.

    ``rule.floor`` only replaces a lower fence at or below 0. A fence between 0 and the floor is
    unchanged, and for an all-zero series the lower fence ends up above the upper fence.
    """
    margin = (q3 - q1) * float(rule.multiplier)
    lower = F.when(
        q1 - margin <= rounding_tolerance(q1, q3), float(rule.floor)
    ).otherwise(q1 - margin)
    return F.struct(
        q1.alias("q1"),
        q3.alias("q3"),
        lower.alias("lower_fence"),
        (q3 + margin).alias("upper_fence"),
    )


def iqr_fences_from_sorted(values: Column, rule: FenceRule) -> Column:
    """Compute IQR fences from an ascending array; the fences are null if it is empty."""
    return iqr_fences(
        quantile_from_sorted(values, 0.25), quantile_from_sorted(values, 0.75), rule
    )


def is_below_fence(value: Column, bounds: Column) -> Column:
    """Whether the value is strictly below the lower fence: the sign of a collapsed day."""
    return bounds["lower_fence"] - value > rounding_tolerance(
        value, bounds["q1"], bounds["q3"]
    )


def is_above_fence(value: Column, bounds: Column) -> Column:
    """Check whether the value is strictly above the upper fence, suggesting duplicated data."""
    return value - bounds["upper_fence"] > rounding_tolerance(
        value, bounds["q1"], bounds["q3"]
    )


def is_outside_fences(value: Column, bounds: Column) -> Column:
    """Check whether the value is outside either fence; false if the fences are null."""
    return F.coalesce(
        is_below_fence(value, bounds) | is_above_fence(value, bounds), F.lit(False)
    )


def direction(value: Column, bounds: Column) -> Column:
    """Return ``low`` or ``high`` for an outlier, otherwise null. ``low`` takes precedence."""
    return F.when(is_below_fence(value, bounds), "low").when(
        is_above_fence(value, bounds), "high"
    )


def quantile_from_sorted(values: Column, probability: float) -> Column:
    """Return the exact, linearly interpolated quantile of an ascending array; null if empty."""
    position = (F.size(values) - 1) * probability
    index = F.floor(position).cast("int")
    left = F.get(values, index)
    right = F.get(values, F.ceil(position).cast("int"))
    return left + (right - left) * (position - index)
