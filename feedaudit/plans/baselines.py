"""IQR outlier detection with baselines, dates and settings that differ from the daily audit's."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from feedaudit.columns import FEED_KEY
from feedaudit.jobs.backfill import read_backfill, run_backfill
from feedaudit.operators import baselines, replay, shifts
from feedaudit.operators.diagnosis import mark_flagged
from feedaudit.plans.sandbox import DEFAULT_WINDOW, create_audit
from feedaudit.session import make_scratch_path
from feedaudit.settings import AuditWindow

REPLAYED_DATES = 24
WINDOW_LENGTHS = (21, 31)


def trailing_fence_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier days across the full history using a trailing 21-day baseline."""
    days = baselines.daily_quantity(create_audit(spark, data_dir).all_daily_totals)
    return baselines.trailing_outliers(days, FEED_KEY, "quantity")


def weekday_fence_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier days across the full history using a day-of-week baseline."""
    days = baselines.daily_quantity(create_audit(spark, data_dir).all_daily_totals)
    return baselines.weekday_outliers(days, FEED_KEY, "quantity")


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect persistent level shifts across the full history, including trial feeds."""
    audit = create_audit(spark, data_dir)
    logged_days = baselines.daily_quantity(audit.all_daily_totals)
    days = shifts.with_trial_days(logged_days, audit.tables["trial_detail"])
    return shifts.level_shifts(days, FEED_KEY, "quantity")


def masked_outlier_peeling(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Find quantity outliers iteratively, including those masked by more extreme ones."""
    days = baselines.daily_quantity(create_audit(spark, data_dir, window).daily_totals)
    return baselines.iterative_outliers(days, FEED_KEY, "quantity")


def product_outliers(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return product-level outlier days and whether each is also flagged at feed level."""
    audit = create_audit(spark, data_dir, window)
    outliers = baselines.product_outliers(audit.rows_by_day)
    return mark_flagged(outliers, audit.flagged_days, "day_flagged")


def audit_backfill(
    spark: SparkSession,
    data_dir: str,
    window: AuditWindow = DEFAULT_WINDOW,
    dates: int = REPLAYED_DATES,
) -> DataFrame:
    """Backfill the last ``dates`` audit dates, writing per date, and return the flagged days."""
    output_dir = make_scratch_path(spark, "backfill")
    first_date = window.audit_date - timedelta(days=dates - 1)
    run_backfill(create_audit(spark, data_dir, window), first_date, output_dir)
    return read_backfill(spark, output_dir)


def detection_delay(
    spark: SparkSession,
    data_dir: str,
    window: AuditWindow = DEFAULT_WINDOW,
    dates: int = REPLAYED_DATES,
) -> DataFrame:
    """Measure detection delay per flagged day by replaying audits on point-in-time data."""
    audit = create_audit(spark, data_dir, window)
    first_date = window.audit_date - timedelta(days=dates - 1)
    arrivals = replay.aggregate_run_days_by_arrival(audit.detail)
    findings = replay.replay_audits(arrivals, audit.all_runs, first_date, window)
    return replay.summarize_detection_history(findings)


def fence_sensitivity(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compare flag counts for 21- or 31-day windows, inner or outer fences, KPI gate on or off."""
    max_window_audit = create_audit(
        spark, data_dir, AuditWindow(window.audit_date, max(WINDOW_LENGTHS))
    )
    return replay.compute_sensitivity(
        max_window_audit.run_days,
        max_window_audit.runs,
        window.audit_date,
        WINDOW_LENGTHS,
    )
