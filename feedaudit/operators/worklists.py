"""Build re-scrape worklists."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedaudit.columns import FEED_KEY, FEED_DAY_KEY, TOTALS
from feedaudit.functions.fences import is_below_fence, direction
from feedaudit.operators.feeds import RUN_DATES
from feedaudit.operators.outliers import fences_column


def find_fence_violations(scored: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return one row per flagged day and outlier metric, with its fence and scraper config."""

    def build_violation_struct(metric: str) -> Column:
        value = F.col(metric).cast("double")
        bounds = fences_column(metric)
        fence = F.when(is_below_fence(value, bounds), bounds["lower_fence"]).otherwise(
            bounds["upper_fence"]
        )
        return F.struct(
            F.lit(metric).alias("metric"),
            value.alias("metric_value"),
            direction(value, bounds).alias("direction"),
            fence.alias("fence"),
        )

    return (
        scored.filter("flagged")
        .select(*FEED_DAY_KEY, F.inline(F.array(*map(build_violation_struct, TOTALS))))
        .dropna(subset=["direction"])
        .join(feeds, FEED_KEY)
    )


def rescrape_ranges(
    flagged: DataFrame, missing: DataFrame, feeds: DataFrame
) -> DataFrame:
    """Merge each feed's flagged and missing days into the fewest ranges that cover them exactly."""
    rescrape_days = flagged.select(
        *FEED_DAY_KEY, F.lit(True).alias("flagged")
    ).unionByName(missing.select(*FEED_DAY_KEY, F.lit(False).alias("flagged")))
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    island_id = F.unix_date("daily") - F.row_number().over(
        Window.partitionBy(*FEED_KEY).orderBy("daily")
    )
    ranges = (
        rescrape_days.withColumn("stretch", island_id)
        .groupBy(*FEED_KEY, "stretch")
        .agg(
            F.min("daily").alias("report_start_date"),
            F.max("daily").alias("report_end_date"),
            F.count_if("flagged").alias("flagged_day_count"),
            F.count_if(~F.col("flagged")).alias("missing_day_count"),
        )
    )
    return ranges.join(feeds, FEED_KEY).select(
        *FEED_KEY,
        "config_report_id",
        *RUN_DATES,
        "flagged_day_count",
        "missing_day_count"
    )
