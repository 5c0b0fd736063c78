"""Parsing and aggregation of measures. Null and non-finite values do not count toward totals."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedaudit.columns import MEASURES, ROW_COUNT
from feedaudit.settings import REPORTS

# Relative tolerance for floating-point differences caused by summation order.
ROUNDING_ERROR = 1e-12

# Matches decimal numbers, infinity and NaN. A plain cast would also accept 12f or 0x1p3.
_NUMBER_PATTERN = r"(?i)\A\s*([+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)|nan)\s*\z"


def finite_or_null(value: Column | str) -> Column:
    """Cast the value to double, replacing NaN and infinity with null."""
    number = (F.col(value) if isinstance(value, str) else value).cast("double")
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.when(F.abs(number) < math.inf, number)


def total(value: Column | str) -> Column:
    """Sum a group's values, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0.0))


def rounding_tolerance(*totals: Column) -> Column:
    """Return the absolute tolerance for summation-order error in values derived from ``totals``.

    Integer sums are exact and their quartiles are exact multiples of 0.25, so the tolerance is 0
    when every input is such a multiple.
    """
    is_exact = reduce(and_, (F.rint(value * 4) == value * 4 for value in totals))
    return F.when(is_exact, 0.0).otherwise(
        F.greatest(*map(F.abs, totals)) * ROUNDING_ERROR
    )


def detail_aggregates() -> list[Column]:
    """Return aggregate expressions that sum each measure and count the detail rows."""
    return [
        *(total(name).alias(name) for name in MEASURES),
        F.count("*").alias(ROW_COUNT),
    ]


def rollup_aggregates() -> list[Column]:
    """Return aggregate expressions that roll up pre-aggregated measure sums and row counts."""
    return [
        *(total(name).alias(name) for name in MEASURES),
        F.sum(ROW_COUNT).alias(ROW_COUNT),
    ]


def cast_number_strict(column: str, data_type: str = "double") -> Column:
    """Cast a string column to a number. Nulls are preserved; non-numeric values fail the job."""
    raw = F.col(column)
    parsed = F.when(raw.cast("string").rlike(_NUMBER_PATTERN), raw.try_cast(data_type))
    error = F.raise_error(F.concat(F.lit(f"{column} is not a number: "), raw))
    return F.when(raw.isNotNull(), F.coalesce(parsed, error))


def quantity() -> Column:
    """Return units sold for sellout rows and units on hand for inventory rows."""
    report_type = F.col("report_type")
    return F.coalesce(
        *(F.when(report_type == spec.name, F.col(spec.quantity)) for spec in REPORTS)
    )
