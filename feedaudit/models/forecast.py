"""Forecast each feed's daily quantity as its recent level times a weekday factor.

Both are medians, so faulty days in the history need not be identified or removed. A feed has few
observations per weekday, so its factors are shrunk towards those pooled across feeds.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedaudit.columns import FEED_KEY, FEED_DAY_KEY
from feedaudit.frames import materialize
from feedaudit.functions.days import date_range
from feedaudit.functions.measures import finite_or_null

# Weight of the pooled weekday factor, as an equivalent number of per-feed observations.
SHARED_WEIGHT = 8
# Half-life of the level's weights, in observed days. Every training day keeps a nonzero weight.
HALF_LIFE_DAYS = 21
_LATEST_DAY_WEIGHT = 1000


def forecast_quantity(
    days: DataFrame, trained_until: date, horizon_days: int = 7, min_history: int = 14
) -> DataFrame:
    """Forecast the days after ``trained_until`` for every feed with enough history.

    ``days`` has one ``quantity`` per feed and day. Returns ``predicted``, the feed's unweighted
    median as a ``baseline`` for comparison, and the ``actual`` quantity where available.
    """
    days = materialize(days)
    feed_window = Window.partitionBy(*FEED_KEY)
    history = materialize(
        days.filter(F.col("daily") <= trained_until)
        .withColumns(
            {
                "weekday": F.weekday("daily"),
                "baseline": F.percentile("quantity", 0.5).over(feed_window),
                "history_days": F.count("*").over(feed_window),
                "age": F.row_number().over(feed_window.orderBy(F.desc("daily"))),
            }
        )
        .filter(F.col("history_days") >= min_history)
    )
    factors = materialize(_weekday_factors(history))
    weight = F.ceil(
        _LATEST_DAY_WEIGHT * F.pow(0.5, (F.col("age") - 1) / HALF_LIFE_DAYS)
    )
    levels = (
        history.join(factors, [*FEED_KEY, "weekday"])
        .groupBy(*FEED_KEY, "baseline")
        .agg(
            F.percentile(F.try_divide("quantity", "factor"), 0.5, weight).alias("level")
        )
    )
    start_date, end_date = (
        F.lit(trained_until + timedelta(days=n)) for n in (1, horizon_days)
    )
    predicted = finite_or_null(F.col("level") * F.coalesce("factor", F.lit(1.0)))
    return (
        levels.withColumn("daily", F.explode(date_range(start_date, end_date)))
        .withColumn("weekday", F.weekday("daily"))
        .join(factors, [*FEED_KEY, "weekday"], "left")
        .join(days.filter(F.col("daily") > trained_until), FEED_DAY_KEY, "left")
        .select(
            *FEED_DAY_KEY,
            F.col("quantity").alias("actual"),
            "baseline",
            F.greatest(predicted, F.lit(0.0)).alias("predicted"),
        )
    )


def _weekday_factors(history: DataFrame) -> DataFrame:
    """Compute a seasonal factor per feed and weekday, relative to the feed's median quantity."""
    ratio = F.when(F.col("baseline") > 0, F.col("quantity") / F.col("baseline"))
    feed_factors = history.groupBy(*FEED_KEY, "weekday").agg(
        F.percentile(ratio, 0.5).alias("own"), F.count(ratio).alias("seen")
    )
    # Decimal sums are order-independent, which keeps predictions exactly reproducible.
    clipped = F.least(F.greatest("own", F.lit(0.5)), F.lit(2.0)).cast("decimal(8, 6)")
    pooled_factors = (
        feed_factors.filter(F.col("own") > 0)
        .groupBy("report_type", "weekday")
        .agg(F.avg(clipped).cast("double").alias("shared"))
    )
    num_obs = F.col("seen")
    blended = (F.col("own") * num_obs + F.col("shared") * SHARED_WEIGHT) / (
        num_obs + SHARED_WEIGHT
    )
    is_closed = (F.col("own") <= 0) & (num_obs >= 3)
    factor = F.when(is_closed, 0.0).otherwise(F.coalesce(blended, "shared", F.lit(1.0)))
    return feed_factors.join(pooled_factors, ["report_type", "weekday"], "left").select(
        *FEED_KEY, "weekday", factor.alias("factor")
    )
