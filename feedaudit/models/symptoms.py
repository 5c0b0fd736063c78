"""Features measuring each day's deviation from its feed's baseline, comparable across feeds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedaudit.columns import FEED_KEY, FEED_DAY_KEY
from feedaudit.functions.days import filter_valid_days, trimmed_day_text
from feedaudit.functions.measures import quantity, total

# Log2 ratios to the feed's daily median: +1 is double, -1 is half.
SHIFTS = ["quantity_shift", "rows_shift", "stores_shift", "value_shift"]
MAX_SHIFT = 3.0

# In [0, 1]. ``even_values`` approaches 1 when many values are all even, a sign of doubling.
SHARES = [
    "repeated",
    "several_runs",
    "nulls",
    "extra_zeros",
    "negatives",
    "even_values",
]


def day_symptoms(rows: DataFrame) -> DataFrame:
    """Aggregate detail rows to one row per feed and day with ``quantity``, shifts and shares."""
    feed_window = Window.partitionBy(*FEED_KEY)
    row_count = F.col("rows")

    def feed_median(value: Column) -> Column:
        return F.percentile(value, 0.5).over(feed_window)

    def compute_shift(value: Column) -> Column:
        ratio = F.try_divide(value, F.greatest(feed_median(value), F.lit(0.0)))
        # The ratio is undefined for a zero median, so any positive value gets the maximum shift.
        ratio = F.coalesce(ratio, F.when(value > 0, 2**MAX_SHIFT).otherwise(1.0))
        return F.log2(
            F.least(F.greatest(ratio, F.lit(2**-MAX_SHIFT)), F.lit(2**MAX_SHIFT))
        )

    zero_share = F.col("zeros") / row_count
    nonzero_count = row_count - F.col("nulls") - F.col("zeros")
    all_even_score = F.when(
        F.col("odds") == 0, 1 - F.pow(0.75, nonzero_count)
    ).otherwise(0.0)
    return _day_counts(rows).select(
        *FEED_DAY_KEY,
        "quantity",
        compute_shift(F.col("quantity")).alias("quantity_shift"),
        compute_shift(row_count).alias("rows_shift"),
        compute_shift(F.col("stores")).alias("stores_shift"),
        compute_shift(F.col("quantity") / row_count).alias("value_shift"),
        (1 - F.col("items") / row_count).alias("repeated"),
        F.col("several_runs").cast("double"),
        (F.col("nulls") / row_count).alias("nulls"),
        F.greatest(zero_share - feed_median(zero_share), F.lit(0.0)).alias(
            "extra_zeros"
        ),
        (F.col("negatives") / row_count).alias("negatives"),
        F.greatest(all_even_score - feed_median(all_even_score), F.lit(0.0)).alias(
            "even_values"
        ),
    )


def _day_counts(rows: DataFrame) -> DataFrame:
    """Aggregate per feed and day, using one sort for exact distinct store and item counts.

    A null store or product counts as a distinct value.
    """
    value = F.col("value")
    day_window = Window.partitionBy(*FEED_DAY_KEY)
    return filter_valid_days(
        rows.select(
            *FEED_KEY,
            trimmed_day_text(),
            "store",
            "product",
            "run_id",
            quantity().alias("value"),
        )
        .withColumn(
            "item_number", F.dense_rank().over(day_window.orderBy("store", "product"))
        )
        .withColumn("store_number", F.dense_rank().over(day_window.orderBy("store")))
        .groupBy(*FEED_DAY_KEY)
        .agg(
            total(value).alias("quantity"),
            F.count("*").alias("rows"),
            F.count_if(value.isNull()).alias("nulls"),
            F.count_if(value == 0).alias("zeros"),
            F.count_if(value < 0).alias("negatives"),
            F.count_if(value % 2 != 0).alias("odds"),
            (F.min("run_id") != F.max("run_id")).alias("several_runs"),
            F.max("item_number").alias("items"),
            F.max("store_number").alias("stores"),
        )
    )
