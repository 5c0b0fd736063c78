"""Reporting, history and maintenance plans for the stored warehouse."""

from pyspark.sql import DataFrame, SparkSession

from feedaudit.plans.sandbox import (
    create_scratch_database,
    create_scratch_exports,
    create_scratch_warehouse,
    read_stored_star,
)
from feedaudit.session import make_scratch_path
from feedaudit.sources.storage import publish_table
from feedaudit.sources.tables import SourceTables
from feedaudit.warehouse import history, reports, tenants, upkeep
from feedaudit.warehouse.reconciliation import reconcile_history
from feedaudit.warehouse.star import INDICATORS


def loaded_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest execution's facts into daily totals."""
    tables = SourceTables(spark, data_dir)
    latest_df = reports.latest_execution(tables["stored_indicators"])
    return reports.totals_per_day(latest_df, tables["stored_days"])


def latest_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest execution's report as sorted CSV, and read it back."""
    exports = create_scratch_exports(spark)
    exports.write_report(
        "latest", reports.latest_report(read_stored_star(spark, data_dir))
    )
    return exports.read_report("latest")


def published_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each report type's latest findings, with dimension names, as a shared table."""
    table_name = f"{create_scratch_database(spark)}.published_report"
    publish_table(
        reports.current_findings(read_stored_star(spark, data_dir)), table_name
    )
    return spark.table(table_name)


def execution_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify findings as new, persisting or resolved since each report's previous execution."""
    return history.execution_changes(SourceTables(spark, data_dir)["stored_indicators"])


def flag_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each finding was reported and whether it recurred."""
    return history.compute_finding_lifetimes(
        SourceTables(spark, data_dir)["stored_indicators"]
    )


def flag_history_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all findings by report, provider and month, with subtotals."""
    tables = SourceTables(spark, data_dir)
    return history.roll_up_findings(tables["stored_indicators"], tables["stored_days"])


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension rows missing after failed loads, and count the orphaned facts for each."""
    return upkeep.find_missing_dimension_rows(read_stored_star(spark, data_dir))


def stored_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run load reconciliation for every past execution."""
    tables = SourceTables(spark, data_dir)
    return reconcile_history(tables["stored_indicators"], tables["stored_days"])


def retry_duplicate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the warehouse, remove duplicates caused by load retries, and return the fact table."""
    warehouse = create_scratch_warehouse(spark, read_stored_star(spark, data_dir))
    upkeep.deduplicate_imported_facts(warehouse)
    return warehouse.read(INDICATORS)


def tenant_warehouse_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a separate star schema per client, then read back and summarize each one."""
    output_dir = make_scratch_path(spark, "client-stars")
    tenants.write_client_stars(read_stored_star(spark, data_dir), output_dir)
    return tenants.describe_client_stars(spark, output_dir)
