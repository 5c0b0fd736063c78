"""Root cause analysis and summaries of flagged days for staff and clients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedaudit.columns import FEED_DAY_KEY, MEASURES, ROW_COUNT
from feedaudit.operators import diagnosis, summaries
from feedaudit.operators.exploration import sample_per_group
from feedaudit.operators.extract import filter_by_feed_days
from feedaudit.plans.sandbox import (
    DEFAULT_WINDOW,
    create_audit,
    create_scratch_database,
    create_scratch_exports,
)
from feedaudit.settings import SELLOUT, AuditWindow
from feedaudit.sources.storage import publish_table


def flagged_day_evidence(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Export the raw rows for every flagged day as CSV, and read them back."""
    audit = create_audit(spark, data_dir, window)
    exports = create_scratch_exports(spark)
    exports.write_evidence(
        filter_by_feed_days(audit.delivered_rows, audit.flagged_days)
    )
    return exports.read_evidence()


def review_sample(
    spark: SparkSession,
    data_dir: str,
    window: AuditWindow = DEFAULT_WINDOW,
    size: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Randomly sample up to ``size`` raw rows per flagged day for manual review."""
    audit = create_audit(spark, data_dir, window)
    rows = filter_by_feed_days(
        audit.delivered_rows, audit.flagged_days, F.col(ROW_COUNT).alias("day_rows")
    )
    review_rows = rows.select(
        *FEED_DAY_KEY, "day_rows", "run_id", "store", "product", *MEASURES
    )
    return sample_per_group(review_rows, FEED_DAY_KEY, size, seed)


def flagged_day_runs(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the scrape runs that contributed to each flagged day and need to be rerun."""
    audit = create_audit(spark, data_dir, window).scanned()
    return diagnosis.run_contributions(audit.flagged_days, audit.run_days, audit.runs)


def repeated_row_days(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the days with exact duplicate rows and whether each was flagged."""
    audit = create_audit(spark, data_dir, window)
    days_with_duplicates = diagnosis.repeated_row_days(audit.rows_by_day)
    return diagnosis.mark_flagged(days_with_duplicates, audit.flagged_days, "flagged")


def store_dropouts(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Find expected stores missing on flagged days, to tell truncated downloads from bad values."""
    audit = create_audit(spark, data_dir, window)
    return diagnosis.store_dropouts(audit.rows_by_day, audit.scored_days)


def report_type_crosscheck(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compare the sellout and inventory results for each flagged day's client and provider."""
    audit = create_audit(spark, data_dir, window)
    return diagnosis.crosscheck_reports(audit.scored_days, audit.feeds)


def provider_incidents(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the days a provider was flagged for at least two, and at least half, of its clients."""
    return summaries.provider_incidents(
        create_audit(spark, data_dir, window).scored_days
    )


def provider_reliability(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Rank providers by their share of flagged days."""
    return summaries.provider_reliability(
        create_audit(spark, data_dir, window).scored_days
    )


def worst_days_per_client(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return each client's top five flagged days by sales deviation, to prioritize repairs."""
    return summaries.get_top_outlier_days(
        create_audit(spark, data_dir, window, SELLOUT).scored_days
    )


def trusted_weekly_totals(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Publish weekly sellout for dashboards, excluding flagged days."""
    table = f"{create_scratch_database(spark)}.trusted_weekly_totals"
    audit = create_audit(spark, data_dir, window, SELLOUT)
    publish_table(
        summaries.aggregate_unflagged_weekly_sellout(audit.scored_days), table
    )
    return spark.table(table)
