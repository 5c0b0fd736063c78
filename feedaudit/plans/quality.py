"""Data quality checks for input errors and gaps that outlier detection cannot find."""

from pyspark.sql import DataFrame, SparkSession

from feedaudit.jobs.cleaning import quarantine_bad_rows
from feedaudit.operators import coverage, validation
from feedaudit.plans.sandbox import DEFAULT_WINDOW, create_audit
from feedaudit.session import make_scratch_path
from feedaudit.settings import AuditWindow
from feedaudit.sources.tables import SourceTables


def detail_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows with an invalid date, run or measure, and count all rows by status."""
    return quarantine_bad_rows(
        SourceTables(spark, data_dir), make_scratch_path(spark, "quarantine")
    )


def run_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scrape runs that are invalid, unfinished, unregistered or empty."""
    audit = create_audit(spark, data_dir)
    tables = audit.tables
    return validation.find_run_issues(
        tables["scrape_runs"], tables["feed_registry"], audit.detail
    )


def registry_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find configuration errors in the feed registry."""
    tables = SourceTables(spark, data_dir)
    return validation.find_registry_issues(
        tables["feed_registry"],
        tables["client_roster"],
        tables["scrape_runs"],
        tables["provider_ids"],
        tables["report_ids"],
    )


def window_blind_spots(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Find runs that have rows in the window but are not selected by the audit."""
    audit = create_audit(spark, data_dir, window)
    return coverage.unselected_runs_in_window(
        audit.all_run_days, audit.all_runs, window
    )


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of runs that scraped the same report and days, causing double counting."""
    return coverage.overlapping_runs(SourceTables(spark, data_dir)["scrape_runs"])


def missing_days(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the days in the window on which a feed has no rows."""
    audit = create_audit(spark, data_dir, window)
    return coverage.missing_days(audit.feeds, audit.runs, audit.daily_totals, window)


def audit_row_accounting(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count each client's audited detail rows, and its skipped rows by reason."""
    audit = create_audit(spark, data_dir, window)
    run_log = audit.tables["scrape_runs"]
    return coverage.reconcile_row_counts(audit.detail, run_log, audit.all_runs, window)


def frozen_days(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the days on which a provider delivered rows identical to the previous day's."""
    return coverage.frozen_days(create_audit(spark, data_dir, window).delivered_rows)


def feed_freshness(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Measure each feed's lag at the scheduled audit time to detect stalled scrapers."""
    audit = create_audit(spark, data_dir, window)
    return coverage.freshness(audit.feeds, audit.all_runs, audit.detail, window)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each feed's data arrives too late for the next morning's audit."""
    audit = create_audit(spark, data_dir)
    return coverage.late_arrivals(audit.all_runs, audit.detail)
