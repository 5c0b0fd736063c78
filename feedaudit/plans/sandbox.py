"""Defaults and scratch outputs that let a plan run with only a data directory."""

import uuid
from datetime import date, timedelta

from pyspark.sql import SparkSession

from feedaudit.audit import Audit
from feedaudit.session import make_scratch_path
from feedaudit.settings import INVENTORY, REPORTS, SELLOUT, AuditWindow, ReportSpec
from feedaudit.sources.exports import ExportStore
from feedaudit.sources.storage import create_database
from feedaudit.sources.tables import SourceTables
from feedaudit.warehouse.catalog import CatalogWarehouse
from feedaudit.warehouse.rows import Executions
from feedaudit.warehouse.star import Star

# Plans never read the clock, so results are reproducible. Pass a window to audit another date.
DEFAULT_WINDOW = AuditWindow(date(2024, 1, 31))


def create_audit(
    spark: SparkSession,
    data_dir: str,
    window: AuditWindow = DEFAULT_WINDOW,
    *reports: ReportSpec,
) -> Audit:
    """Create an audit of the tables in ``data_dir``, covering all report types by default."""
    return Audit(SourceTables(spark, data_dir), window, reports or REPORTS)


def read_stored_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the warehouse dump in ``data_dir``."""
    return Star.stored(SourceTables(spark, data_dir))


def build_staggered_executions(window: AuditWindow) -> Executions:
    """Return the usual schedule: sellout when the audit is due, inventory five minutes later."""
    return {SELLOUT: window.due_at, INVENTORY: window.due_at + timedelta(minutes=5)}


def create_scratch_exports(spark: SparkSession) -> ExportStore:
    """Create an export store in a new scratch directory."""
    return ExportStore(spark, make_scratch_path(spark, "exports"))


def create_scratch_database(spark: SparkSession) -> str:
    """Create an empty catalog database in the shared directory and return its name."""
    name = f"feedaudit_{uuid.uuid4().hex}"
    create_database(spark, name, make_scratch_path(spark, "database"))
    return name


def create_scratch_warehouse(
    spark: SparkSession, star: Star | None = None
) -> CatalogWarehouse:
    """Create a warehouse with no tables, or with a copy of ``star`` if given."""
    warehouse = CatalogWarehouse(spark, create_scratch_database(spark))
    if star is not None:
        warehouse.import_star(star)
    return warehouse
