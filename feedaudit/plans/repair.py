"""Plans for re-scraping and replacing flagged days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedaudit.columns import FEED_DAY_KEY
from feedaudit.frames import materialize
from feedaudit.functions.days import filter_valid_days, trimmed_day_text
from feedaudit.functions.measures import detail_aggregates
from feedaudit.jobs import cleaning
from feedaudit.operators import regeneration, worklists
from feedaudit.operators.coverage import missing_days
from feedaudit.operators.extract import filter_identified_items
from feedaudit.plans.sandbox import DEFAULT_WINDOW, create_audit
from feedaudit.session import make_scratch_path
from feedaudit.settings import AuditWindow


def regeneration_worklist(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """List the days to re-scrape, with feed names and each violated metric and fence."""
    audit = create_audit(spark, data_dir, window)
    return worklists.find_fence_violations(audit.scored_days, audit.feeds)


def rescrape_ranges(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the fewest date ranges covering flagged days and requested but undelivered days."""
    audit = create_audit(spark, data_dir, window)
    days_df = materialize(audit.scored_days.select(*FEED_DAY_KEY, "flagged"))
    undelivered_df = missing_days(audit.feeds, audit.runs, days_df, window).filter(
        "was_requested"
    )
    return worklists.rescrape_ranges(
        days_df.filter("flagged"), undelivered_df, audit.feeds
    )


def purge_flagged_days(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Copy the detail tables without their flagged days, and count removed rows per client."""
    audit = create_audit(spark, data_dir, window)
    return cleaning.purge_flagged(audit, make_scratch_path(spark, "purge"))


def regenerate_days(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Write the extract with flagged days replaced by their re-scrapes, and return daily totals."""
    audit = create_audit(spark, data_dir, window)
    regenerated_df = cleaning.regenerate_flagged(
        audit, make_scratch_path(spark, "regeneration")
    )
    return regenerated_df.groupBy(*FEED_DAY_KEY, "origin").agg(*detail_aggregates())


def rescrape_outcomes(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Report whether each flagged day is within its fences after re-scraping."""
    audit = create_audit(spark, data_dir, window)
    return regeneration.rescrape_outcomes(audit.scored_days, audit.rescrapes)


def flag_accuracy(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count true positives, false negatives and false positives per site, based on re-scrapes."""
    audit = create_audit(spark, data_dir, window)
    return regeneration.flag_accuracy(audit.scored_days, audit.rescrapes)


def rescrape_item_changes(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count item-level differences between each flagged day's original rows and its re-scrape."""
    audit = create_audit(spark, data_dir, window)
    replacements_df = regeneration.get_replacement_rows(
        audit.rescrapes, audit.flagged_days
    )
    return regeneration.count_item_changes(audit.delivered_rows, replacements_df)


def regenerate_until_stable(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Alternate auditing and replacing until no flagged day has a re-scrape left to try."""
    audit = create_audit(spark, data_dir, window)
    return regeneration.regenerate_until_stable(audit.daily_totals, audit.rescrapes)


def latest_delivery_merge(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Upsert the rows loaded before the window, then all others, into a table of current items."""
    items_df = filter_identified_items(
        create_audit(spark, data_dir, window).all_rows_by_day
    )
    items_df = items_df.withColumn("daily", trimmed_day_text())
    is_history = F.col("loaded_at").cast("date") < window.first_day
    table = cleaning.current_items_table(
        spark, make_scratch_path(spark, "current-items")
    )
    for delivery_id, predicate in enumerate([is_history, ~is_history]):
        # Parse the day last: Spark only knows the rows are partitioned by day while it is a string.
        table.merge(
            filter_valid_days(regeneration.current_items(items_df.filter(predicate))),
            delivery_id,
            reduced=True,
        )
    return table.read()
