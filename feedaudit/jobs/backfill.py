"""Backfill a table of audit findings for a range of audit dates."""

from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedaudit.audit import Audit
from feedaudit.columns import FEED_KEY, MEASURES, ROW_COUNT
from feedaudit.operators.replay import replay_audits
from feedaudit.session import run_concurrently
from feedaudit.sources.storage import (
    Folder,
    overwrite_partitions,
    read_parquet_or_empty,
)

BACKFILL_SCHEMA = {
    "audit_date": "date",
    **dict.fromkeys(FEED_KEY, "string"),
    "daily": "date",
    **dict.fromkeys(MEASURES, "double"),
    ROW_COUNT: "bigint",
}
_PARTITION_COLUMNS = ["audit_date", "report_type"]


def run_backfill(audit: Audit, first_date: date, table_path: str) -> None:
    """Write the findings for each date from ``first_date`` through ``audit.window.audit_date``.

    The table is partitioned by audit date and report type. Only partitions for the audited report
    types in the date range are overwritten, and only runs selected by those dates are aggregated.
    """
    spark = audit.tables.spark
    last_window = audit.window
    range_audit = replace(audit, window=last_window.reaching_back_to(first_date))
    findings = replay_audits(
        range_audit.run_days,
        range_audit.runs,
        first_date,
        last_window,
        audit.rule,
        audit.reports,
    )

    audit_dates = (
        first_date + timedelta(days=n)
        for n in range((last_window.audit_date - first_date).days + 1)
    )
    partitions = [
        Folder(spark, f"{table_path}/audit_date={audit_date}/report_type={report.name}")
        for audit_date in (audit_dates if Folder(spark, table_path).exists() else ())
        for report in audit.reports
    ]
    existing_files = {
        partition: set(partition.names("part-*")) for partition in partitions
    }
    overwrite_partitions(
        findings.hint("rebalance", *_PARTITION_COLUMNS), table_path, _PARTITION_COLUMNS
    )

    # The overwrite skips partitions with no findings, so clear any that still have their old files.
    stale_paths = [
        partition.path
        for partition, files in existing_files.items()
        if files & set(partition.names("part-*"))
    ]
    empty_df = findings.drop(*_PARTITION_COLUMNS).limit(0)
    run_concurrently(
        spark,
        *(partial(empty_df.write.parquet, path, "overwrite") for path in stale_paths),
    )


def read_backfill(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the findings for all backfilled audit dates."""
    return read_parquet_or_empty(spark, table_path, BACKFILL_SCHEMA)
