"""IQR outlier detection against baselines other than a feed's full window.

Like the detector, these take one row per series and day, so the date range bounds group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedaudit.columns import FEED_KEY, FEED_DAY_KEY
from feedaudit.frames import repartition_by_keys
from feedaudit.functions.days import filter_valid_days, trimmed_day_text
from feedaudit.functions.fences import iqr_fences_from_sorted, is_outside_fences
from feedaudit.functions.measures import quantity, total
from feedaudit.functions.names import normalize_name
from feedaudit.operators.outliers import metric_outliers
from feedaudit.settings import OUTER_FENCES, FenceRule

_FENCE_COLUMNS = ["fences.lower_fence", "fences.upper_fence"]
_FENCES_TYPE = (
    "struct<q1: double, q3: double, lower_fence: double, upper_fence: double>"
)


def daily_quantity(totals: DataFrame) -> DataFrame:
    """Select the key columns and each report type's ``quantity`` from daily totals."""
    return totals.select(*FEED_DAY_KEY, quantity().alias("quantity"))


def trailing_outliers(
    totals: DataFrame,
    series_key: Sequence[str],
    metric: str,
    lookback_days: int = 21,
    min_days: int = 7,
    rule: FenceRule = OUTER_FENCES,
) -> DataFrame:
    """Return days outside the IQR fences of the preceding ``lookback_days`` calendar days.

    Later data never changes a result. Days with fewer than ``min_days`` baseline days are skipped.
    """
    series_window = Window.partitionBy(*series_key).orderBy(F.unix_date("daily"))
    baseline = F.collect_list(metric).over(
        series_window.rangeBetween(-lookback_days, -1)
    )
    # explode() stops the optimizer from inlining the sort into every expression that uses it.
    sorted_baseline = F.explode(F.array(F.sort_array("baseline")))
    return (
        totals.withColumn("baseline", baseline)
        .withColumn("baseline_days", F.size("baseline").cast("bigint"))
        .filter(F.col("baseline_days") >= min_days)
        .withColumn("baseline", sorted_baseline)
        .withColumn("fences", iqr_fences_from_sorted(F.col("baseline"), rule))
        .filter(is_outside_fences(F.col(metric), F.col("fences")))
        .select(*totals.columns, "baseline_days", *_FENCE_COLUMNS)
    )


def weekday_outliers(
    totals: DataFrame,
    series_key: Sequence[str],
    metric: str,
    rule: FenceRule = OUTER_FENCES,
) -> DataFrame:
    """Return days outside the IQR fences for their series and weekday (Monday is 1)."""
    weekday_key = [*series_key, "weekday"]
    days = totals.withColumn("weekday", F.weekday("daily") + 1).withColumn(
        "baseline_days", F.count("*").over(Window.partitionBy(*weekday_key))
    )
    return metric_outliers(days, weekday_key, metric, rule).select(
        *series_key,
        "daily",
        "weekday",
        metric,
        "baseline_days",
        "lower_fence",
        "upper_fence",
    )


def iterative_outliers(
    totals: DataFrame,
    series_key: Sequence[str],
    metric: str,
    rule: FenceRule = OUTER_FENCES,
) -> DataFrame:
    """Iteratively remove outliers from each series until none remain.

    Returns the removed days with ``removed_in_round`` and that round's fences. Series are
    independent, so each is processed in a single row, and any number of rounds costs one shuffle.
    """

    def run_round(state: Column, _: Column) -> Column:
        """Run one round. The state holds past fences and the sorted values (null once converged)."""
        values = state["values"]

        def remove_outliers(bounds: Column) -> Column:
            has_outliers = is_outside_fences(
                F.array_min(values), bounds
            ) | is_outside_fences(F.array_max(values), bounds)
            remaining = F.when(
                has_outliers,
                F.filter(values, lambda value: ~is_outside_fences(value, bounds)),
            )
            rounds = F.array_append(state["rounds"], bounds)
            return F.struct(remaining.alias("values"), rounds.alias("rounds"))

        # Wrap the fences in a one-element array so they are computed once rather than per value.
        next_state = F.transform(
            F.array(iqr_fences_from_sorted(values, rule)), remove_outliers
        )[0]
        return F.when(values.isNull(), state).otherwise(next_state)

    day_struct = F.struct(F.col(metric).cast("double").alias(metric), "daily")
    all_values = F.col("days")[metric]
    empty_rounds = F.array().cast(f"array<{_FENCES_TYPE}>")
    initial_state = F.struct(all_values.alias("values"), empty_rounds.alias("rounds"))
    # Every round removes at least one day, so one iteration per day is always enough.
    rounds = F.aggregate(all_values, initial_state, run_round)["rounds"]
    outlier_flags = F.transform(
        "rounds", lambda bounds: is_outside_fences(F.col(metric), bounds)
    )
    return (
        repartition_by_keys(totals.dropna(subset=[metric]), list(series_key))
        .groupBy(*series_key)
        .agg(F.sort_array(F.collect_list(day_struct)).alias("days"))
        .withColumn("rounds", rounds)
        .select(*series_key, "rounds", F.inline("days"))
        .withColumn(
            "removed_in_round", F.array_position(outlier_flags, True).cast("int")
        )
        .filter(F.col("removed_in_round") > 0)
        .withColumn("fences", F.get("rounds", F.col("removed_in_round") - 1))
        .select(*series_key, "daily", "removed_in_round", metric, *_FENCE_COLUMNS)
    )


def product_outliers(rows: DataFrame, rule: FenceRule = OUTER_FENCES) -> DataFrame:
    """Return outlier days per feed and product, with quantities summed across stores."""
    series_key = [*FEED_KEY, "product"]
    products = rows.dropna(subset=["product"]).withColumn(
        "product", normalize_name("product")
    )
    total_quantity = total(quantity()).alias("quantity")
    totals = filter_valid_days(
        products.groupBy(*series_key, trimmed_day_text()).agg(total_quantity)
    )
    return metric_outliers(
        repartition_by_keys(totals, series_key), series_key, "quantity", rule
    ).drop("direction")
