"""Export and profile the raw rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedaudit.columns import MEASURES
from feedaudit.frames import union_all
from feedaudit.operators import exploration
from feedaudit.operators.extract import preview
from feedaudit.operators.totals import daily_totals
from feedaudit.plans.sandbox import DEFAULT_WINDOW, create_audit, create_scratch_exports
from feedaudit.session import run_concurrently
from feedaudit.settings import REPORTS, SELLOUT, AuditWindow


def raw_csv_export(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Export each report type's extracted rows as anonymized CSV, and read both exports back."""
    rows = create_audit(spark, data_dir, window).delivered_rows
    exports = create_scratch_exports(spark)
    rows_by_report = {
        report: rows.filter(F.col("report_type") == report.name) for report in REPORTS
    }
    run_concurrently(
        spark, *(partial(exports.write_raw, *item) for item in rows_by_report.items())
    )
    report_dfs = (
        exports.read_raw(report).withColumn("report_type", F.lit(report.name))
        for report in REPORTS
    )
    return union_all(report_dfs, allow_missing=True).select(
        "report_type", "daily", *MEASURES
    )


def raw_export_profile(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Write the raw sellout export and return summary statistics for its daily totals."""
    exports = create_scratch_exports(spark)
    exports.write_raw(
        SELLOUT, create_audit(spark, data_dir, window, SELLOUT).delivered_rows
    )
    totals = exploration.totals_by_day(exports.read_raw(SELLOUT), SELLOUT.kpis)
    return exploration.describe_days(totals, SELLOUT.kpis)


def raw_daily_totals(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Aggregate the extracted rows by report type and day across all feeds."""
    audit = create_audit(spark, data_dir, window)
    return daily_totals(audit.run_days, audit.runs, by=["report_type", "daily"])


def raw_preview(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return a deterministic ten-row preview of the sellout extract."""
    return preview(
        create_audit(spark, data_dir, window, SELLOUT).rows.select(
            "daily", *SELLOUT.kpis
        )
    )


def approx_row_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of row-level quantity per provider across the full history."""
    return exploration.row_quantiles(create_audit(spark, data_dir).all_rows)


def approx_assortment_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct listing count per provider and week to reveal coverage loss."""
    return exploration.approx_weekly_listings(create_audit(spark, data_dir).all_rows)
