"""Reconciliation of loaded warehouse facts against computed audit results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedaudit.columns import TOTALS
from feedaudit.functions.measures import finite_or_null, total
from feedaudit.warehouse.star import FACT_COLUMNS, LOAD_KEY, Star

# A loaded total passes if it is within 20% of the computed total, or within the absolute tolerance.
RELATIVE_TOLERANCE = 0.2
ABSOLUTE_TOLERANCE = 1e-12


class ReconciliationError(RuntimeError):
    """Raised when the loaded facts do not match the computed audit results."""


def reconcile(
    computed: DataFrame,
    loaded: Star,
    tolerance: float = RELATIVE_TOLERANCE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Run six checks on a load, returning a ``check_name, expected, actual, passed`` row for each.

    Four compare the totals, and ``unexpected_days`` fails if a day was loaded but not computed.
    ``unloaded_days`` counts the opposite case and is informational only. A loaded fact is
    included only if its day exists in the day dimension, since reports would otherwise omit it.
    To check multiple loads separately, pass the grouping columns in ``by``.
    """
    visible_facts = loaded.facts.join(loaded.days, "daily_id", "left_semi")
    is_loaded = F.col("is_loaded")
    combined = computed.select(
        *by, "daily_id", *TOTALS, F.lit(False).alias("is_loaded")
    ).unionByName(
        visible_facts.select(*by, "daily_id", *TOTALS, F.lit(True).alias("is_loaded"))
    )
    per_day = combined.groupBy(*by, "daily_id").agg(
        F.bool_and(is_loaded).alias("only_loaded"),
        F.bool_and(~is_loaded).alias("only_computed"),
        *(
            F.sum(F.when(~is_loaded, F.col(name))).alias(f"computed_{name}")
            for name in TOTALS
        ),
        *(
            F.sum(F.when(is_loaded, F.col(name))).alias(f"loaded_{name}")
            for name in TOTALS
        ),
    )
    unexpected_count = F.count_if("only_loaded")
    unloaded_count = F.count_if("only_computed")
    checks = F.array(
        *(
            _build_total_check(
                name, total(f"computed_{name}"), total(f"loaded_{name}"), tolerance
            )
            for name in TOTALS
        ),
        _build_check(
            "unexpected_days", F.lit(0), unexpected_count, unexpected_count == 0
        ),
        _build_check("unloaded_days", F.lit(0), unloaded_count, F.lit(True)),
    )
    return (
        per_day.groupBy(*by).agg(checks.alias("checks")).select(*by, F.inline("checks"))
    )


def require_checks_passed(checks: DataFrame, load_name: str) -> None:
    """Raise :class:`ReconciliationError` listing the failed :func:`reconcile` checks, if any."""
    load_columns = checks.columns[: checks.columns.index("check_name")]
    failures = [
        f"{row.check_name} is {row.actual}, expected {row.expected}"
        + "".join(f", {name} {row[name]}" for name in load_columns)
        for row in checks.filter(~F.col("passed")).collect()
    ]
    if failures:
        raise ReconciliationError(
            f"The {load_name} load does not reconcile: {'; '.join(failures)}"
        )


def reconcile_history(
    facts: DataFrame, days: DataFrame, tolerance: float = RELATIVE_TOLERANCE
) -> DataFrame:
    """Check each past load's four totals to detect retry duplicates or missing day dimension rows.

    The original audit results are no longer available, so deduplicated facts serve as the baseline.
    """
    known_days = days.select("daily_id", F.lit(True).alias("visible"))
    distinct_facts = (
        facts.groupBy(*FACT_COLUMNS).count().join(known_days, "daily_id", "left")
    )
    visible_count = F.when(F.col("visible"), F.col("count"))
    checks = (
        _build_total_check(
            name,
            total(finite_or_null(name)),
            total(finite_or_null(name) * visible_count),
            tolerance,
        )
        for name in TOTALS
    )
    per_load = distinct_facts.groupBy(*LOAD_KEY).agg(F.array(*checks).alias("checks"))
    return per_load.select(*LOAD_KEY, F.inline("checks"))


def _build_total_check(
    name: str, expected: Column, actual: Column, tolerance: float
) -> Column:
    max_difference = F.greatest(F.abs(expected) * tolerance, F.lit(ABSOLUTE_TOLERANCE))
    return _build_check(
        name, expected, actual, F.abs(actual - expected) <= max_difference
    )


def _build_check(name: str, expected: Column, actual: Column, passed: Column) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        expected.cast("double").alias("expected"),
        actual.cast("double").alias("actual"),
        passed.alias("passed"),
    )
