"""One plan per detection pipeline stage, from the feed registry to the flagged days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedaudit.columns import FEED_KEY, FEED_DAY_KEY, ROW_COUNT, TOTALS
from feedaudit.operators import outliers
from feedaudit.operators.feeds import RUN_DATES, with_sources
from feedaudit.plans.sandbox import (
    DEFAULT_WINDOW,
    create_audit,
    build_staggered_executions,
)
from feedaudit.settings import AuditWindow, FenceRule
from feedaudit.sources.exports import EVIDENCE_SCHEMA
from feedaudit.sources.tables import SourceTables
from feedaudit.warehouse.rows import stamp


def active_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feeds to audit, with their config ids and data sources."""
    audit = create_audit(spark, data_dir)
    return with_sources(audit.feeds, audit.tables["client_roster"])


def runs_in_window(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return each feed's scrape runs that start or end in the window."""
    return create_audit(spark, data_dir, window).runs.select(
        *FEED_KEY, "run_id", *RUN_DATES
    )


def feed_extract(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return all detail rows of the selected runs, with their feed keys."""
    return create_audit(spark, data_dir, window).rows.select(*EVIDENCE_SCHEMA)


def daily_totals(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the summed measures and row count per feed and day."""
    return create_audit(spark, data_dir, window).daily_totals


def series_fences(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute the quartiles and IQR fences of each feed's KPIs and row count."""
    totals = create_audit(spark, data_dir, window).daily_totals
    return outliers.compute_series_fences(
        outliers.nullify_inapplicable_measures(totals), FEED_KEY, TOTALS
    )


def metric_outliers(
    spark: SparkSession,
    data_dir: str,
    window: AuditWindow = DEFAULT_WINDOW,
    metric: str = ROW_COUNT,
) -> DataFrame:
    """Return each feed's ``low`` and ``high`` outlier days for one metric."""
    totals = outliers.nullify_inapplicable_measures(
        create_audit(spark, data_dir, window).daily_totals
    )
    values = totals.select(
        *FEED_DAY_KEY, F.col(metric).cast("double").alias("metric_value")
    )
    return outliers.metric_outliers(values, FEED_KEY, "metric_value")


def flagged_days(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the days flagged as abnormally high or low, with their audit's execution minute."""
    return stamp(
        create_audit(spark, data_dir, window).flagged_days,
        build_staggered_executions(window),
    )


def flagged_days_ungated(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return every day that violates a fence, including in feeds with only row count outliers."""
    totals = create_audit(spark, data_dir, window).daily_totals
    scored = outliers.score_feed_days(totals, FenceRule(require_kpi_outlier=False))
    has_kpi_outlier = F.col("series_has_kpi_outlier").alias("feed_has_kpi_outlier")
    return scored.filter("flagged").select(
        *FEED_DAY_KEY, *TOTALS, "kpi_outlier", "rows_outlier", has_kpi_outlier
    )


def custom_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run outlier detection on a non-feed table: supplier shipments in ``lineitem``."""
    shipments = spark.read.parquet(SourceTables(spark, data_dir).path("lineitem"))
    kpis = {
        "quantity": F.col("l_quantity"),
        "gross": F.col("l_extendedprice"),
        "net": F.col("l_extendedprice") * (1 - F.col("l_discount")),
    }
    return outliers.audit_table(
        shipments, ["l_suppkey"], F.col("l_shipdate").cast("date"), kpis
    )
