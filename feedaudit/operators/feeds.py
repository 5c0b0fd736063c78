"""Select the feeds and scrape runs to audit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedaudit.columns import FEED_KEY
from feedaudit.functions.days import in_window
from feedaudit.functions.names import normalize_name
from feedaudit.settings import REPORTS, AuditWindow, ReportSpec

RUN_DATES = ["report_start_date", "report_end_date"]


def active_clients(roster: DataFrame) -> DataFrame:
    """Return one row per active client, with its warehouse id and source location.

    The roster is maintained manually and may list a client under several spellings. If those
    entries conflict, the minimum id and the minimum host are used.
    """
    return (
        roster.filter("active")
        .groupBy(normalize_name("client").alias("client"))
        .agg(
            F.min("client_id").alias("client_id"),
            F.min("source_host").alias("source_host"),
        )
        .withColumn("source_name", F.lower("client"))
    )


def audited_feeds(
    registry: DataFrame, roster: DataFrame, reports: Sequence[ReportSpec] = REPORTS
) -> DataFrame:
    """Return the registered feeds of the given report types whose client is active."""
    clients = roster.filter("active").select(normalize_name("client").alias("client"))
    feeds = registry.filter(
        F.col("report_type").isin([report.name for report in reports])
    )
    return feeds.join(clients, "client", "left_semi").select(
        *FEED_KEY, "config_report_id"
    )


def with_sources(feeds: DataFrame, roster: DataFrame) -> DataFrame:
    """Add the name and host of the source that holds each feed's rows."""
    joined = feeds.join(active_clients(roster), "client")
    return joined.select(*feeds.columns, "source_name", "source_host")


def feed_runs(feeds: DataFrame, run_log: DataFrame) -> DataFrame:
    """Return one row per feed and run. Feeds that share a config id each get all of its runs."""
    runs = run_log.join(feeds, ["client", "config_report_id"])
    return runs.select(
        *FEED_KEY, F.col("id").alias("run_id"), *RUN_DATES, "finished_at"
    )


def is_selected(window: AuditWindow) -> Column:
    """Return whether a run starts or ends in the window.

    This is not an overlap test: a run that spans the whole window is not selected.
    """
    return in_window("report_start_date", window) | in_window("report_end_date", window)
