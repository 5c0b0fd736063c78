"""Command-line interface for scheduled and manual runs. Exits non-zero on any failure."""

import argparse
import inspect
import json
import logging
import os
import sys
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from feedaudit.audit import Audit
from feedaudit.frames import union_all
from feedaudit.jobs import cleaning
from feedaudit.jobs.backfill import run_backfill
from feedaudit.jobs.daily_audit import run_audit
from feedaudit.jobs.database_audit import audit_databases, from_databases
from feedaudit.jobs.ingest import combine_tenant_sources
from feedaudit.jobs.mirror import SourceMirror
from feedaudit.operators.extract import standardize_detail
from feedaudit.operators.feeds import active_clients
from feedaudit.plans import PLANS
from feedaudit.session import session_builder
from feedaudit.settings import (
    BUSINESS_TIMEZONE,
    REPORTS,
    AuditWindow,
    FenceRule,
    business_now,
)
from feedaudit.sources.databases import SourceHost
from feedaudit.sources.exports import ExportStore
from feedaudit.sources.jdbc import Database
from feedaudit.sources.registry import read_nested_registry
from feedaudit.sources.storage import publish_table
from feedaudit.sources.tables import SourceTables, read_table_stream
from feedaudit.streaming.job import poll_business_clock
from feedaudit.streaming.mornings import MorningAudits, union_detail_and_run_log
from feedaudit.streaming.totals import AuditRefresh
from feedaudit.warehouse.catalog import CatalogWarehouse
from feedaudit.warehouse.loading import UnmappedNameError
from feedaudit.warehouse.relational import RelationalWarehouse
from feedaudit.warehouse.reports import current_findings, latest_report
from feedaudit.warehouse.star import Star, Warehouse
from feedaudit.warehouse.tenants import write_client_stars
from feedaudit.warehouse.upkeep import deduplicate_imported_facts

Options = argparse.Namespace
Parser = argparse.ArgumentParser

_REPORT_NAMES = [spec.name for spec in REPORTS]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, reusing the active Spark session if there is one."""
    options = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("feedaudit").setLevel(logging.INFO)
    builder = session_builder(f"feedaudit {options.command}")
    if "warehouse" in options or "table" in options:
        # Catalog tables need a metastore to persist after the job ends.
        builder = builder.enableHiveSupport()
    options.run(SparkSession.getActiveSession() or builder.getOrCreate(), options)


def parse_arguments(argv: Sequence[str] | None = None) -> Options:
    """Parse CLI arguments, reading the clock once so dates stay consistent across midnight."""
    options = _build_parser().parse_args(argv)
    options.executed_at = getattr(options, "executed_at", None) or business_now()
    options.follows_clock = getattr(options, "audit_date", None) is None
    options.audit_date = (
        getattr(options, "audit_date", None) or options.executed_at.date()
    )
    return options


def _run_audit(spark: SparkSession, options: Options) -> None:
    """Flag days, load them into the warehouse, reconcile the load and export the reports."""
    audit = _build_audit(spark, options)
    warehouse = _get_warehouse(spark, options)
    exports = ExportStore(spark, options.output)
    if options.source_hosts:
        audit = from_databases(audit, _load_source_hosts(spark, options))
    try:
        run_audit(audit, options.executed_at, warehouse, exports, options.strict)
    except UnmappedNameError as error:
        for name in error.every_name():
            print(f"No warehouse id for {name}", file=sys.stderr)
        raise


def _audit_databases(spark: SparkSession, options: Options) -> None:
    """Audit the client databases directly, publish the flagged days and write control totals."""
    totals = audit_databases(
        _build_audit(spark, options), _load_source_hosts(spark, options), options.table
    )
    totals.write.parquet(f"{options.output}/control_totals", mode="overwrite")


def _run_mirror_sync(spark: SparkSession, options: Options) -> None:
    """Sync the mirror with the detail tables in the data directory."""
    changes = SourceMirror(spark, options.output).sync(
        SourceTables(spark, options.data)
    )
    changes.groupBy("report_type").sum("rows_inserted", "rows_deleted").show()


def _run_backfill(spark: SparkSession, options: Options) -> None:
    """Backfill audit findings from the first date through the audit date."""
    run_backfill(_build_audit(spark, options), options.first_date, options.output)


def _refresh(spark: SparkSession, options: Options) -> None:
    """Process new detail files incrementally and publish the flagged days."""
    audit = _build_audit(spark, options)
    job = AuditRefresh(audit, options.output, options.table)
    stream = _read_landing_rows(audit, options)
    if options.interval and options.follows_clock:
        job.follow(stream, _get_poll_times(spark, options))
    else:
        job.start(stream, options.interval).awaitTermination()


def _run_daily_audits(spark: SparkSession, options: Options) -> None:
    """Stream detail rows and runs, loading each daily audit's findings from the audit date on."""
    audit = _build_audit(spark, options)
    run_log = read_table_stream(spark, "scrape_runs", f"{options.landing}/scrape_runs")
    job = MorningAudits(
        audit, _get_warehouse(spark, options), options.output, options.table
    )
    job.follow(
        union_detail_and_run_log(_read_landing_rows(audit, options), run_log),
        _get_poll_times(spark, options),
    )


def _run_ingest(spark: SparkSession, options: Options) -> None:
    """Ingest the active clients' CSV sources for one report type into a single detail table."""
    (report,) = (spec for spec in REPORTS if spec.name == options.report)
    sources = active_clients(SourceTables(spark, options.data)["client_roster"])
    combine_tenant_sources(sources, dict(options.host), report, options.output)


def _run_quarantine(spark: SparkSession, options: Options) -> None:
    """Quarantine detail rows with an invalid date, run or measure."""
    cleaning.quarantine_bad_rows(SourceTables(spark, options.data), options.output)


def _run_purge(spark: SparkSession, options: Options) -> None:
    """Write copies of the detail tables without the flagged days."""
    cleaning.purge_flagged(_build_audit(spark, options), options.output)


def _run_regenerate(spark: SparkSession, options: Options) -> None:
    """Write the audited rows with the flagged days replaced by their re-scrapes."""
    cleaning.regenerate_flagged(_build_audit(spark, options), options.output)


def _export_latest_report(spark: SparkSession, options: Options) -> None:
    """Export the report for the latest execution in the warehouse."""
    report = latest_report(_get_warehouse(spark, options).star())
    ExportStore(spark, options.output).write_report("latest", report)


def _publish(spark: SparkSession, options: Options) -> None:
    """Publish each report type's latest findings, with dimension names, as a catalog table."""
    publish_table(
        current_findings(_get_warehouse(spark, options).star()), options.table
    )


def _import_warehouse(spark: SparkSession, options: Options) -> None:
    """Initialize a catalog warehouse from the stored_* tables in the data directory."""
    _get_catalog_warehouse(spark, options).import_star(
        Star.stored(SourceTables(spark, options.data))
    )


def _repair_warehouse(spark: SparkSession, options: Options) -> None:
    """Remove duplicates caused by retried loads from the imported facts."""
    deduplicate_imported_facts(_get_catalog_warehouse(spark, options))


def _split_warehouse(spark: SparkSession, options: Options) -> None:
    """Write a separate star schema for each client."""
    write_client_stars(_get_warehouse(spark, options).star(), options.output)


def _drop_warehouse(spark: SparkSession, options: Options) -> None:
    """Drop the six warehouse tables with all their history."""
    _get_warehouse(spark, options).drop_all()


def _run_plan(spark: SparkSession, options: Options) -> None:
    """Run a predefined plan, and show its first rows or save the full result."""
    plan = PLANS[options.name]
    accepts_window = "window" in inspect.signature(plan).parameters
    result = plan(
        spark,
        options.data,
        **({"window": _build_audit_window(options)} if accepts_window else {}),
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=40)


def _build_audit_window(options: Options) -> AuditWindow:
    return AuditWindow(options.audit_date, options.window_days)


def _build_audit(spark: SparkSession, options: Options) -> Audit:
    window = _build_audit_window(options)
    reports = [
        spec for spec in REPORTS if not options.report or spec.name in options.report
    ]
    tables = SourceTables(spark, options.data)
    if options.nested_registry:
        registry = read_nested_registry(spark, options.nested_registry)
        tables = tables.replacing(feed_registry=registry)
    if options.mirror:
        tables = tables.replacing(
            **SourceMirror(spark, options.mirror, reports).tables()
        )
    rule = FenceRule(options.multiplier, require_kpi_outlier=not options.ungated)
    return Audit(tables, window, reports, rule)


def _load_source_hosts(spark: SparkSession, options: Options) -> dict[str, SourceHost]:
    def build_host(
        url: str, max_connections: int = Database.max_connections, **kwargs
    ) -> SourceHost:
        return SourceHost(
            Database(spark, url, _get_credentials("SOURCE"), max_connections), **kwargs
        )

    host_configs = json.loads(options.source_hosts.read_text(encoding="utf-8"))
    return {name: build_host(**config) for name, config in host_configs.items()}


def _read_landing_rows(audit: Audit, options: Options) -> DataFrame:
    spark = audit.tables.spark
    return union_all(
        standardize_detail(
            read_table_stream(spark, spec.table, f"{options.landing}/{spec.table}"),
            spec,
        )
        for spec in audit.reports
    )


def _get_poll_times(spark: SparkSession, options: Options) -> Iterable[datetime]:
    """Return one timestamp per ``--interval``, or only the execution time if it is unset."""
    if not options.interval:
        return [options.executed_at]
    return poll_business_clock(
        spark.sql("SELECT INTERVAL {text}", text=options.interval).first()[0]
    )


def _get_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    if options.warehouse.startswith("jdbc:"):
        return RelationalWarehouse(
            Database(spark, options.warehouse, _get_credentials("WAREHOUSE"))
        )
    return _get_catalog_warehouse(spark, options)


def _get_catalog_warehouse(spark: SparkSession, options: Options) -> CatalogWarehouse:
    if options.warehouse.startswith("jdbc:"):
        raise SystemExit(f"{options.command} needs a catalog database, not a jdbc: URL")
    return CatalogWarehouse(spark, options.warehouse, options.warehouse_location)


def _get_credentials(role: str) -> dict[str, str]:
    """Read credentials from environment variables to keep them out of the process list."""
    env_vars = {key: f"FEEDAUDIT_{role}_{key.upper()}" for key in ("user", "password")}
    return {
        key: os.environ[name] for key, name in env_vars.items() if name in os.environ
    }


def _add_data_options(parser: Parser) -> None:
    parser.add_argument("--data", required=True, help="folder of the input tables")


def _add_window_options(parser: Parser) -> None:
    _add_data_options(parser)
    parser.add_argument(
        "--audit-date",
        type=date.fromisoformat,
        help=f"default: today in {BUSINESS_TIMEZONE}",
    )
    parser.add_argument(
        "--window-days", type=int, default=AuditWindow.days, help="default: %(default)s"
    )


def _add_audit_options(parser: Parser) -> None:
    _add_window_options(parser)
    parser.add_argument(
        "--report", action="append", choices=_REPORT_NAMES, help="default: all"
    )
    parser.add_argument(
        "--multiplier",
        type=float,
        default=FenceRule.multiplier,
        help="interquartile ranges from quartile to fence; default: %(default)s",
    )
    parser.add_argument(
        "--ungated",
        action="store_true",
        help="also flag feeds where only the row count is odd",
    )
    parser.add_argument(
        "--nested-registry", help="JSON lines to use in place of feed_registry"
    )
    parser.add_argument(
        "--mirror", help="folder of a synced copy to take the detail rows from"
    )


def _add_warehouse_options(parser: Parser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="a catalog database or a jdbc: URL"
    )
    parser.add_argument(
        "--warehouse-location", help="folder for a new catalog database"
    )


def _add_output_options(parser: Parser) -> None:
    parser.add_argument(
        "--output", required=True, help="folder in which the job keeps its files"
    )


def _add_table_options(parser: Parser) -> None:
    parser.add_argument("--table", required=True, help="catalog table to publish to")


def _add_execution_options(parser: Parser) -> None:
    parser.add_argument(
        "--executed-at",
        type=datetime.fromisoformat,
        help=f"default: now in {BUSINESS_TIMEZONE}",
    )


def _add_stream_options(parser: Parser) -> None:
    for add_options in (_add_audit_options, _add_output_options, _add_table_options):
        add_options(parser)
    parser.add_argument(
        "--landing", required=True, help="folder with one subfolder per table"
    )
    parser.add_argument(
        "--interval", help="keep running and poll this often, e.g. '5 minutes'"
    )


def _build_parser() -> Parser:
    parser = Parser(prog="feedaudit", description="Audit scraped retail feeds.")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable[[Parser], None]
    ) -> Parser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    audit_parser = add_command(
        "audit",
        _run_audit,
        _add_audit_options,
        _add_warehouse_options,
        _add_output_options,
    )
    _add_execution_options(audit_parser)
    audit_parser.add_argument(
        "--strict", action="store_true", help="fail if a flagged name has no id"
    )
    hosts_help = (
        "JSON with one database setting per source host, to read runs and rows from"
    )
    audit_parser.add_argument("--source-hosts", type=Path, help=hosts_help)

    databases_parser = add_command(
        "audit-databases",
        _audit_databases,
        _add_audit_options,
        _add_output_options,
        _add_table_options,
    )
    databases_parser.add_argument(
        "--source-hosts", type=Path, required=True, help=hosts_help
    )

    backfill_parser = add_command(
        "backfill", _run_backfill, _add_audit_options, _add_output_options
    )
    backfill_parser.add_argument("--first-date", type=date.fromisoformat, required=True)

    add_command("refresh", _refresh, _add_stream_options)
    add_command(
        "mornings",
        _run_daily_audits,
        _add_stream_options,
        _add_warehouse_options,
        _add_execution_options,
    )
    add_command("sync-mirror", _run_mirror_sync, _add_data_options, _add_output_options)

    ingest_parser = add_command(
        "ingest", _run_ingest, _add_data_options, _add_output_options
    )
    ingest_parser.add_argument("--report", required=True, choices=_REPORT_NAMES)
    ingest_parser.add_argument(
        "--host", required=True, action="append", nargs=2, metavar=("NAME", "DIR")
    )

    add_command("quarantine", _run_quarantine, _add_data_options, _add_output_options)
    add_command("purge", _run_purge, _add_audit_options, _add_output_options)
    add_command("regenerate", _run_regenerate, _add_audit_options, _add_output_options)
    add_command(
        "report", _export_latest_report, _add_warehouse_options, _add_output_options
    )
    add_command("publish", _publish, _add_warehouse_options, _add_table_options)
    add_command(
        "import-warehouse", _import_warehouse, _add_data_options, _add_warehouse_options
    )
    add_command("repair-warehouse", _repair_warehouse, _add_warehouse_options)
    add_command(
        "split-warehouse", _split_warehouse, _add_warehouse_options, _add_output_options
    )
    add_command("drop-warehouse", _drop_warehouse, _add_warehouse_options)

    plan_parser = add_command("plan", _run_plan, _add_window_options)
    plan_parser.add_argument(
        "name", choices=PLANS, metavar="name", help="one of: %(choices)s"
    )
    plan_parser.add_argument(
        "--save", help="new folder to write the whole result to, as Parquet"
    )
    return parser
