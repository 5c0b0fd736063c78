"""Aggregate scored days by provider, client and week for reporting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedaudit.columns import FEED_KEY, POS_QTY, POS_SALES
from feedaudit.functions.days import week_start
from feedaudit.functions.fences import direction
from feedaudit.functions.measures import total
from feedaudit.operators.outliers import fences_column
from feedaudit.settings import REPORTS

_PROVIDER_KEY = ["report_type", "provider"]


def provider_incidents(
    scored: DataFrame, min_clients: int = 2, min_share: float = 0.5
) -> DataFrame:
    """Return the days on which a provider's flagged clients meet both the count and share minimums.

    ``clients_low`` and ``clients_high`` count the clients whose quantity violated each fence.
    """
    quantity_columns = [report.quantity for report in REPORTS]
    outlier_direction = F.coalesce(
        *(direction(F.col(name), fences_column(name)) for name in quantity_columns)
    )
    flagged_count = F.col("clients_flagged")
    return (
        scored.groupBy(*_PROVIDER_KEY, "daily")
        .agg(
            F.count("*").alias("clients_reporting"),
            F.count_if("flagged").alias("clients_flagged"),
            F.count_if(outlier_direction == "low").alias("clients_low"),
            F.count_if(outlier_direction == "high").alias("clients_high"),
        )
        .filter(
            (flagged_count >= min_clients)
            & (flagged_count >= min_share * F.col("clients_reporting"))
        )
    )


def provider_reliability(scored: DataFrame) -> DataFrame:
    """Rank each report type's providers by their share of flagged days; 1 is the worst."""
    rank_window = Window.partitionBy("report_type").orderBy(F.desc("flagged_share"))
    return (
        scored.groupBy(*FEED_KEY)
        .agg(F.count("*").alias("days"), F.count_if("flagged").alias("flagged_days"))
        .groupBy(*_PROVIDER_KEY)
        .agg(
            F.count("*").alias("feed_count"),
            F.sum("days").alias("day_count"),
            F.count_if(F.col("flagged_days") > 0).alias("flagged_feed_count"),
            F.sum("flagged_days").alias("flagged_day_count"),
        )
        .withColumn("flagged_share", F.col("flagged_day_count") / F.col("day_count"))
        .withColumn("worst_rank", F.rank().over(rank_window))
    )


def get_top_outlier_days(scored_sellout: DataFrame, per_client: int = 5) -> DataFrame:
    """Return each client's flagged days whose sales deviate most from the feed's median."""
    median_sales = F.percentile(POS_SALES, 0.5).over(Window.partitionBy(*FEED_KEY))
    rank_window = Window.partitionBy("client").orderBy(
        F.abs("excess_sales").desc(), "provider", "daily"
    )
    return (
        scored_sellout.withColumn("usual_sales", median_sales)
        .filter("flagged")
        .withColumn("excess_sales", F.col(POS_SALES) - F.col("usual_sales"))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= per_client)
        .select(
            "client",
            "position",
            "provider",
            "daily",
            POS_SALES,
            "usual_sales",
            "excess_sales",
        )
    )


def aggregate_unflagged_weekly_sellout(scored_sellout: DataFrame) -> DataFrame:
    """Aggregate weekly sellout per feed, excluding flagged days without imputing them."""
    is_flagged = F.col("flagged")
    week = week_start("daily").alias("week_start")
    return scored_sellout.groupBy("client", "provider", week).agg(
        F.count_if(~is_flagged).alias("trusted_days"),
        F.count_if(is_flagged).alias("withheld_days"),
        total(F.when(~is_flagged, F.col(POS_QTY))).alias("pos_qty"),
        total(F.when(~is_flagged, F.col(POS_SALES))).alias("pos_sales"),
        total(F.when(is_flagged, F.col(POS_SALES))).alias("withheld_sales"),
    )
