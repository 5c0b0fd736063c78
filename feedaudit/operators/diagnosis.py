"""Diagnose flagged days: contributing runs, duplicate rows, missing stores, cross-report checks.

``rows`` are detail rows tagged with their feed, with ``daily`` still unparsed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedaudit.columns import FEED_KEY, FEED_DAY_KEY, MEASURES, ROW_COUNT, RUN_KEY
from feedaudit.frames import prepare_hash_lookup, materialize, repartition_by_keys
from feedaudit.functions.days import filter_valid_days, trimmed_day_text
from feedaudit.functions.measures import quantity, total
from feedaudit.functions.names import first_matching_label
from feedaudit.settings import REPORTS, ReportSpec


def mark_flagged(df: DataFrame, flagged: DataFrame, flag_column: str) -> DataFrame:
    """Add a boolean column indicating whether the row's feed and day are in ``flagged``."""
    flags = flagged.select(*FEED_DAY_KEY, F.lit(True).alias(flag_column))
    joined = df.join(flags, FEED_DAY_KEY, "left")
    return joined.select(*df.columns, F.col(flag_column).isNotNull().alias(flag_column))


def run_totals_for_days(
    days: DataFrame, run_days: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return the totals per run and day that contribute to the given feed days."""
    return run_days.join(runs, RUN_KEY).join(days, FEED_DAY_KEY, "left_semi")


def run_contributions(
    days: DataFrame, run_days: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return the row count and quantity that each run contributes to the given feed days.

    ``runs_on_day`` above 1 suggests overlapping runs rather than a problem with the site.
    """
    output_columns = [
        F.col(ROW_COUNT).alias("row_count"),
        quantity().alias("quantity"),
        "finished_at",
    ]
    run_totals = materialize(
        run_totals_for_days(days, run_days, runs).select(
            *FEED_DAY_KEY, "run_id", *output_columns
        )
    )
    return run_totals.join(
        run_totals.groupBy(*FEED_DAY_KEY).agg(F.count("*").alias("runs_on_day")),
        FEED_DAY_KEY,
    )


def repeated_row_days(rows: DataFrame) -> DataFrame:
    """Return feed days with duplicates on store, product and all measures, regardless of run.

    ``surplus_quantity`` is the quantity that deduplication would remove from the day.
    """
    occurrences = F.col("count")
    return filter_valid_days(
        rows.groupBy(*FEED_KEY, trimmed_day_text(), "store", "product", *MEASURES)
        .count()
        .groupBy(*FEED_DAY_KEY)
        .agg(
            F.sum(occurrences).alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.max(occurrences).alias("max_copies"),
            total(quantity() * (occurrences - 1)).alias("surplus_quantity"),
        )
        .filter(F.col("max_copies") > 1)
    )


def store_dropouts(rows: DataFrame, scored: DataFrame) -> DataFrame:
    """Return stores that report on most of a feed's days but have no rows on a flagged day."""
    flagged_feeds = prepare_hash_lookup(
        scored.groupBy(*FEED_KEY)
        .agg(
            F.count("*").alias("feed_days"),
            F.collect_list(F.when(F.col("flagged"), F.col("daily"))).alias(
                "flagged_days"
            ),
        )
        .filter(F.size("flagged_days") > 0)
    )
    store_days = (
        rows.dropna(subset=["store"])
        .groupBy(*FEED_KEY, "store", trimmed_day_text())
        .agg(total(quantity()).alias("quantity"))
    )
    stores = (
        repartition_by_keys(filter_valid_days(store_days), [*FEED_KEY, "store"])
        .groupBy(*FEED_KEY, "store")
        .agg(
            F.collect_list("daily").alias("present_on"),
            F.count("*").alias("days_present"),
            F.avg("quantity").alias("usual_quantity"),
        )
    )
    missing_day = F.explode(F.array_except("flagged_days", "present_on"))
    return (
        stores.join(flagged_feeds, FEED_KEY)
        .filter(F.col("days_present") * 2 > F.col("feed_days"))
        .select(
            *FEED_KEY,
            missing_day.alias("daily"),
            "store",
            "days_present",
            "usual_quantity",
        )
    )


def crosscheck_reports(scored: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return each report's status and quantity per client, site and day flagged in any report."""
    client_site_key = ["client", "provider"]

    def report_value(report: ReportSpec, column: str) -> Column:
        return F.max(F.when(F.col("report_type") == report.name, F.col(column)))

    def report_status(report: ReportSpec) -> Column:
        flagged = F.col(f"{report.name}_flagged")
        status_conditions = {
            "no_feed": ~F.array_contains("report_types", report.name),
            "no_rows": flagged.isNull(),
            "flagged": flagged,
        }
        return first_matching_label(status_conditions, "ok").alias(
            f"{report.name.lower()}_status"
        )

    days = scored.groupBy(*client_site_key, "daily").agg(
        F.bool_or("flagged").alias("flagged"),
        *(
            report_value(report, "flagged").alias(f"{report.name}_flagged")
            for report in REPORTS
        ),
        *(
            report_value(report, report.quantity).alias(report.quantity)
            for report in REPORTS
        ),
    )
    available_reports = feeds.groupBy(*client_site_key).agg(
        F.collect_set("report_type").alias("report_types")
    )
    return (
        days.filter("flagged")
        .join(available_reports, client_site_key)
        .select(
            *client_site_key,
            "daily",
            *map(report_status, REPORTS),
            *(report.quantity for report in REPORTS),
        )
    )
