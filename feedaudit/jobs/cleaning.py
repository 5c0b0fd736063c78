"""Jobs that write cleaned copies of the detail tables.

Source tables are never modified, and existing output is never overwritten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedaudit.audit import Audit
from feedaudit.columns import FEED_KEY, FEED_DAY_KEY, MEASURES
from feedaudit.frames import materialize, union_all
from feedaudit.operators.diagnosis import run_totals_for_days
from feedaudit.operators.regeneration import (
    current_items,
    purge_deliveries,
    replace_flagged_days,
)
from feedaudit.operators.validation import prepare_run_log, with_validation_status
from feedaudit.settings import REPORTS, ReportSpec
from feedaudit.sources.merged import MergeOnReadTable
from feedaudit.sources.storage import write_new_parquet
from feedaudit.sources.tables import SourceTables

CURRENT_ITEMS_SCHEMA = {
    **dict.fromkeys(FEED_KEY, "string"),
    "daily": "date",
    "store": "string",
    "product": "string",
    "run_id": "bigint",
    "loaded_at": "timestamp_ntz",
    **dict.fromkeys(MEASURES, "double"),
}


def quarantine_bad_rows(tables: SourceTables, output_dir: str) -> DataFrame:
    """Write each detail table's invalid rows to ``<output_dir>/quarantined_<table>``.

    Returns row counts per report type, client and status, including ``ok``.
    """
    counts = []
    runs = prepare_run_log(tables["scrape_runs"])
    for report in REPORTS:
        source_df = tables[report.table]
        invalid_df = with_validation_status(source_df, report, runs).filter(
            F.col("status") != "ok"
        )
        invalid_df = write_new_parquet(
            invalid_df, f"{output_dir}/quarantined_{report.table}"
        )
        invalid_counts = invalid_df.groupBy("client", "status").agg(
            F.count("*").alias("row_count")
        )
        # Derive the valid counts by subtraction to avoid validating the table twice.
        valid_counts = _count_rows_per_client(report, source_df, invalid_df).select(
            "client",
            F.lit("ok").alias("status"),
            F.col("difference").alias("row_count"),
        )
        status_counts = invalid_counts.unionByName(
            valid_counts.filter(F.col("row_count") > 0)
        )
        counts.append(
            status_counts.select(F.lit(report.name).alias("report_type"), "*")
        )
    return union_all(counts)


def purge_flagged(audit: Audit, output_dir: str) -> DataFrame:
    """Write each detail table, excluding flagged days' rows, to ``<output_dir>/purged_<table>``.

    Returns the before, deleted and after row counts per report type and client.
    """
    audit = audit.scanned()
    to_purge = materialize(
        run_totals_for_days(audit.flagged_days, audit.run_days, audit.runs)
    )
    counts = []
    for report in audit.reports:
        source_df = audit.tables[report.table]
        purged_df = write_new_parquet(
            purge_deliveries(source_df, report, to_purge),
            f"{output_dir}/purged_{report.table}",
        )
        counts.append(_count_rows_per_client(report, source_df, purged_df))
    return union_all(counts).select(
        "report_type",
        "client",
        F.col("whole").alias("rows_before"),
        F.col("difference").alias("rows_deleted"),
        F.col("part").alias("rows_after"),
    )


def regenerate_flagged(audit: Audit, output_dir: str) -> DataFrame:
    """Write audited rows to ``<output_dir>/regenerated``, replacing flagged days with re-scrapes.

    Returns the written table.
    """
    regenerated_df = replace_flagged_days(
        audit.rows, audit.flagged_days, audit.rescrapes
    )
    return write_new_parquet(regenerated_df, f"{output_dir}/regenerated")


def current_items_table(spark: SparkSession, table_dir: str) -> MergeOnReadTable:
    """Return a table that keeps the latest delivery per feed, day, store and product."""
    return MergeOnReadTable(
        spark, table_dir, CURRENT_ITEMS_SCHEMA, current_items, within=FEED_DAY_KEY
    )


def _count_rows_per_client(
    report: ReportSpec, df: DataFrame, subset_df: DataFrame
) -> DataFrame:
    """Return per-client row counts for a table and a subset of it, and their difference."""
    return (
        df.groupBy("client")
        .agg(F.count("*").alias("whole"))
        .join(
            subset_df.groupBy("client").agg(F.count("*").alias("part")),
            "client",
            "left",
        )
        .fillna(0, "part")
        .withColumn("difference", F.col("whole") - F.col("part"))
        .withColumn("report_type", F.lit(report.name))
    )
