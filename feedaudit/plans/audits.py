"""End-to-end audits, each run against its own copy of the stored warehouse."""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedaudit.columns import TOTALS
from feedaudit.functions.measures import total
from feedaudit.jobs.daily_audit import run_audit
from feedaudit.plans.sandbox import (
    DEFAULT_WINDOW,
    create_audit,
    create_scratch_exports,
    create_scratch_warehouse,
    build_staggered_executions,
    read_stored_star,
)
from feedaudit.settings import INVENTORY, SELLOUT, AuditWindow, ReportSpec
from feedaudit.warehouse.catalog import CatalogWarehouse
from feedaudit.warehouse.reports import anonymous_report, named_report
from feedaudit.warehouse.star import INDICATORS, LOAD_KEY, Load


def sellout_audit_job(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Run the daily sellout audit and return its report, read from the warehouse."""
    return _run_single_audit(spark, data_dir, window, SELLOUT)


def inventory_audit_job(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Run the daily inventory audit and return its report, read from the warehouse."""
    return _run_single_audit(spark, data_dir, window, INVENTORY)


def morning_audit_job(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Run both audits and return a report with client and provider names.

    The audits share one execution minute, as in ``python -m feedaudit audit``.
    """
    warehouse = create_scratch_warehouse(spark, read_stored_star(spark, data_dir))
    audit = create_audit(spark, data_dir, window)
    loads = run_audit(audit, window.due_at, warehouse, create_scratch_exports(spark))
    return named_report(warehouse.star(loads)).select(
        *LOAD_KEY, "client_id", "provider_id", "daily", "client", "provider", *TOTALS
    )


def audit_job_restart(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Simulate failure recovery and return the resulting fact counts and totals per load.

    The previous day's sellout audit succeeds. The current day's fails between the dimension and
    fact writes, is restarted, and is then rerun to exercise idempotency.
    """
    warehouse = create_scratch_warehouse(spark, read_stored_star(spark, data_dir))
    exports = create_scratch_exports(spark)

    def run_sellout_audit(
        audit_window: AuditWindow,
        warehouse_cls: type[CatalogWarehouse] = CatalogWarehouse,
    ) -> None:
        audit = create_audit(spark, data_dir, audit_window, SELLOUT)
        run_audit(
            audit,
            audit_window.due_at,
            warehouse_cls(spark, warehouse.database),
            exports,
        )

    run_sellout_audit(replace(window, audit_date=window.audit_date - timedelta(days=1)))
    with suppress(_SimulatedOutageError):
        run_sellout_audit(window, _FailingWarehouse)
    run_sellout_audit(window)
    run_sellout_audit(window)
    facts_by_load = warehouse.read(INDICATORS).groupBy(*LOAD_KEY)
    return facts_by_load.agg(
        F.count("*").alias("fact_rows"), *(total(name).alias(name) for name in TOTALS)
    )


def _run_single_audit(
    spark: SparkSession, data_dir: str, window: AuditWindow, report: ReportSpec
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, read_stored_star(spark, data_dir))
    audit = create_audit(spark, data_dir, window, report)
    executed_at = build_staggered_executions(window)[report]
    loads = run_audit(audit, executed_at, warehouse, create_scratch_exports(spark))
    return anonymous_report(warehouse.star(loads))


class _SimulatedOutageError(Exception):
    """Raised to simulate a warehouse outage."""


class _FailingWarehouse(CatalogWarehouse):
    """A warehouse that fails on fact writes and accepts all others."""

    def replace_facts(self, facts: DataFrame, loads: Sequence[Load]) -> None:
        raise _SimulatedOutageError
