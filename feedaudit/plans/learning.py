"""Models trained on historical feed data."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from feedaudit.columns import FEED_DAY_KEY
from feedaudit.models.fault_patterns import discover_patterns
from feedaudit.models.fault_scores import train_and_score_days
from feedaudit.models.forecast import forecast_quantity
from feedaudit.models.symptoms import day_symptoms
from feedaudit.operators.baselines import daily_quantity
from feedaudit.plans.sandbox import DEFAULT_WINDOW, create_audit
from feedaudit.settings import SELLOUT, AuditWindow


def expected_daily_quantity(
    spark: SparkSession,
    data_dir: str,
    window: AuditWindow = DEFAULT_WINDOW,
    held_out_days: int = 7,
) -> DataFrame:
    """Forecast each sellout feed's quantity for the holdout period, training on earlier days."""
    days = daily_quantity(
        create_audit(spark, data_dir, window, SELLOUT).all_daily_totals
    )
    training_cutoff = window.last_day - timedelta(days=held_out_days)
    return forecast_quantity(days, training_cutoff, held_out_days).drop("report_type")


def fault_likelihood(
    spark: SparkSession,
    data_dir: str,
    window: AuditWindow = DEFAULT_WINDOW,
    held_out_days: int = 11,
) -> DataFrame:
    """Score all days after the training cutoff, using re-scrapes of earlier days as labels."""
    audit = create_audit(spark, data_dir, window)
    training_cutoff = window.last_day - timedelta(days=held_out_days)
    return train_and_score_days(
        day_symptoms(audit.all_rows_by_day), audit.rescrapes, training_cutoff
    )


def fault_pattern_discovery(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Assign each flagged day to its closest fault pattern."""
    audit = create_audit(spark, data_dir, window)
    features = day_symptoms(audit.rows_by_day)
    return discover_patterns(
        features.join(audit.flagged_days, FEED_DAY_KEY, "left_semi")
    )
