"""Load findings into the warehouse. Each plan uses its own copy of the stored warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedaudit.frames import materialize, union_all
from feedaudit.jobs.daily_audit import findings_of, loads_of
from feedaudit.plans.sandbox import (
    DEFAULT_WINDOW,
    create_audit,
    create_scratch_exports,
    create_scratch_warehouse,
    build_staggered_executions,
    read_stored_star,
)
from feedaudit.settings import AuditWindow
from feedaudit.sources.storage import no_rows
from feedaudit.sources.tables import SourceTables
from feedaudit.warehouse import rows
from feedaudit.warehouse.loading import load_findings
from feedaudit.warehouse.reconciliation import reconcile, require_checks_passed
from feedaudit.warehouse.star import (
    CLIENTS,
    DAYS,
    DUMP_TABLE_NAMES,
    EXECUTIONS,
    PROVIDERS,
    REPORT_TYPES,
    StarTable,
    Warehouse,
)
from feedaudit.warehouse.upkeep import count_table_rows


def fact_indicators(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the flagged days as fact rows with five dimension keys and four measures."""
    return rows.fact_rows(_findings(spark, data_dir, window))


def unmapped_name_guard(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the names in the findings with no warehouse id. Any such name blocks a strict load."""
    return rows.unmapped_names(_findings(spark, data_dir, window))


def day_dimension_upsert(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Insert newly flagged days into the day dimension and return its contents."""
    return _upsert_and_read_dimensions(spark, data_dir, window, [DAYS])[DAYS]


def name_dimensions_upsert(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Insert new names into the client, provider and report dimensions and return their union."""
    dimensions = _upsert_and_read_dimensions(
        spark, data_dir, window, [CLIENTS, PROVIDERS, REPORT_TYPES]
    )
    return union_all(
        df.select(F.lit(table.name), "*").toDF("table_name", "id", "name", "is_new")
        for table, df in dimensions.items()
    )


def execution_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the execution dimension for every execution in the stored facts."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.create(EXECUTIONS)
    facts = SourceTables(spark, data_dir)["stored_indicators"]
    warehouse.insert_absent({EXECUTIONS: rows.execution_rows(facts)})
    return warehouse.read(EXECUTIONS)


def star_load(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Load both report types' findings, and count each table's rows before and after."""
    warehouse = create_scratch_warehouse(spark, read_stored_star(spark, data_dir))
    counts_before = count_table_rows(spark, warehouse).select(
        "table_name", F.col("rows").alias("rows_before")
    )
    _load_findings(spark, data_dir, window, warehouse)
    counts_after = count_table_rows(spark, warehouse).select(
        "table_name", F.col("rows").alias("rows_after")
    )
    return counts_before.join(counts_after, "table_name")


def load_reconciliation(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Load both report types and reconcile each against the warehouse. Raise if a check fails."""
    warehouse = create_scratch_warehouse(spark, read_stored_star(spark, data_dir))
    findings = _load_findings(spark, data_dir, window, warehouse)
    report_ids = SourceTables(spark, data_dir)["report_ids"]
    results = []
    for report, executed_at in build_staggered_executions(window).items():
        expected = rows.fact_rows(findings.filter(F.col("report_type") == report.name))
        loaded = warehouse.star(loads_of(report, executed_at, report_ids))
        checks = materialize(reconcile(expected, loaded))
        require_checks_passed(checks, report.name)
        results.append(checks.select(F.lit(report.name).alias("report_type"), "*"))
    return union_all(results)


def warehouse_reset(
    spark: SparkSession, data_dir: str, window: AuditWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Drop the star schema twice to demonstrate idempotency, then rebuild it from one audit."""
    warehouse = create_scratch_warehouse(spark, read_stored_star(spark, data_dir))
    warehouse.drop_all()
    warehouse.drop_all()
    counts_after_drop = count_table_rows(spark, warehouse).withColumnRenamed(
        "present", "exists_after_drop"
    )
    _load_findings(spark, data_dir, window, warehouse)
    counts_after_reload = count_table_rows(spark, warehouse).withColumnRenamed(
        "rows", "rows_after_reload"
    )
    return counts_after_drop.join(counts_after_reload, "table_name").drop(
        "rows", "present"
    )


def _findings(spark: SparkSession, data_dir: str, window: AuditWindow) -> DataFrame:
    audit = create_audit(spark, data_dir, window)
    return findings_of(
        audit.flagged_days, audit.tables, build_staggered_executions(window)
    )


def _load_findings(
    spark: SparkSession, data_dir: str, window: AuditWindow, warehouse: Warehouse
) -> DataFrame:
    """Load the findings that have all ids, quarantine the rest, and return all findings."""
    findings = materialize(_findings(spark, data_dir, window))
    create_scratch_exports(spark).set_aside(
        "unmapped_days", findings.filter(~rows.has_all_ids())
    )
    load_findings(warehouse, findings)
    return findings


def _upsert_and_read_dimensions(
    spark: SparkSession, data_dir: str, window: AuditWindow, tables: list[StarTable]
) -> dict[StarTable, DataFrame]:
    """Insert missing rows and read back each dimension, marking inserted rows with ``is_new``."""
    source_tables = SourceTables(spark, data_dir)
    existing = {
        table: (
            source_tables[DUMP_TABLE_NAMES[table]]
            if table in DUMP_TABLE_NAMES
            else no_rows(spark, table.schema)
        )
        for table in tables
    }
    incoming = rows.dimension_rows(materialize(_findings(spark, data_dir, window)))
    warehouse = create_scratch_warehouse(spark)
    for table in tables:
        warehouse.create(table)
    warehouse.insert_absent(existing)
    warehouse.insert_absent({table: incoming[table] for table in tables})

    def read_with_new_flag(table: StarTable) -> DataFrame:
        existing_keys = existing[table].select(table.key, F.lit(False).alias("is_new"))
        return (
            warehouse.read(table)
            .join(existing_keys, table.key, "left")
            .fillna(True, "is_new")
        )

    return {table: read_with_new_flag(table) for table in tables}
