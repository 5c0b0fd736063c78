"""The daily audit as a long-running streaming job."""

from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedaudit.audit import Audit
from feedaudit.columns import FEED_DAY_KEY, RUN_DAY_KEY, TOTALS
from feedaudit.frames import materialize, union_all
from feedaudit.functions.days import format_day, execution_key, next_audit_date
from feedaudit.functions.measures import rollup_aggregates
from feedaudit.operators.extract import RunSelection
from feedaudit.operators.replay import replay_audits, aggregate_run_days_by_arrival
from feedaudit.session import run_concurrently
from feedaudit.settings import AUDIT_TIME, AuditWindow
from feedaudit.sources.merged import MergeOnReadTable
from feedaudit.sources.schemas import SCHEMAS
from feedaudit.sources.storage import Folder, PublishedTable, overwrite_partitions
from feedaudit.streaming.job import StreamJob
from feedaudit.streaming.totals import RUN_DAYS_SCHEMA
from feedaudit.warehouse.loading import load_findings
from feedaudit.warehouse.reconciliation import reconcile, require_checks_passed
from feedaudit.warehouse.rows import fact_rows, has_all_ids, with_ids
from feedaudit.warehouse.star import LOAD_KEY, Load, Warehouse

_ONE_DAY = timedelta(days=1)


def union_detail_and_run_log(detail: DataFrame, run_log: DataFrame) -> DataFrame:
    """Union standardized detail rows and run-log entries as input for :class:`MorningAudits`."""
    return union_all(
        [detail, run_log.select(F.struct("*").alias("run"))], allow_missing=True
    )


class MorningAudits(StreamJob):
    """Audits every date from ``first_audit`` onward and loads each as a separate execution.

    Micro-batches only store totals and runs, along with when each becomes visible to audits. Run
    the job with :meth:`follow`: once a date's audit time has passed, it is audited using the data
    received by that cutoff, even if there is no new data. Late-arriving data never changes a past
    audit, so rerunning one after a restart is idempotent.

    ``table`` always holds the latest audit's flagged days. Flagged days whose names cannot be
    mapped to ids are quarantined in ``<folder>/unmapped_days``.
    """

    def __init__(
        self, first_audit: Audit, warehouse: Warehouse, folder: str, table: str
    ) -> None:
        super().__init__(first_audit.tables.spark, folder)
        self.first = first_audit
        self.warehouse = warehouse
        schema = {**RUN_DAYS_SCHEMA, "seen_from": "date"}
        self._totals = MergeOnReadTable(self.spark, f"{folder}/totals", schema, _add_up)
        self._run_log = MergeOnReadTable(
            self.spark, f"{folder}/runs", SCHEMAS["scrape_runs"]
        )
        self._audited = Folder(self.spark, f"{folder}/audited")
        self._published = PublishedTable(self.spark, table)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_run = F.col("run").isNotNull()
        run_concurrently(
            self.spark,
            lambda: self._totals.merge(
                aggregate_run_days_by_arrival(batch.filter(~is_run)), batch_id
            ),
            lambda: self._run_log.merge(batch.filter(is_run).select("run.*"), batch_id),
        )

    def settle(self, now: datetime) -> None:
        """Run all pending audits that are due by ``now`` in a single pass."""
        resume_dates = (
            date.fromisoformat(name) + _ONE_DAY
            for name in self._audited.names("[0-9]*")
        )
        start_date = max(resume_dates, default=self.first.window.audit_date)
        end_date = now.date() if now.time() >= AUDIT_TIME else now.date() - _ONE_DAY
        if start_date > end_date:
            return

        findings = materialize(self._findings(start_date, end_date))
        loads = self._loads(start_date, end_date)
        load_findings(self.warehouse, findings, loads)
        checks = reconcile(fact_rows(findings), self.warehouse.star(loads), by=LOAD_KEY)
        require_checks_passed(checks, "morning")

        unmapped = findings.filter(~has_all_ids())
        overwrite_partitions(unmapped, f"{self.folder}/unmapped_days", ["audit_date"])
        latest_findings = findings.filter(F.col("audit_date") == end_date)
        self._published.replace(
            latest_findings.select(*FEED_DAY_KEY, *TOTALS, "execution_date")
        )
        self._audited.mark(end_date.isoformat())

    def result(self) -> DataFrame:
        return self._published.read()

    def _findings(self, start_date: date, end_date: date) -> DataFrame:
        window = replace(self.first.window, audit_date=end_date)
        tables = self.first.tables.replacing(scrape_runs=self._run_log.read())
        audit = replace(
            self.first, tables=tables, window=window.reaching_back_to(start_date)
        )
        runs = audit.runs.withColumn("logged_from", next_audit_date("finished_at"))
        totals = self._totals.read(RunSelection(runs).narrow)
        flagged = replay_audits(
            totals, runs, start_date, window, audit.rule, audit.reports
        )
        execution_date = F.concat(
            format_day("audit_date"), F.lit(f"-{AUDIT_TIME:%H:%M}")
        )
        id_lookups = (
            tables[name] for name in ("client_roster", "provider_ids", "report_ids")
        )
        return with_ids(
            flagged.withColumn("execution_date", execution_date), *id_lookups
        )

    def _loads(self, start_date: date, end_date: date) -> list[Load]:
        is_audited = F.col("report_type").isin(
            [report.name for report in self.first.reports]
        )
        report_rows = self.first.tables["report_ids"].filter(is_audited).collect()
        windows = (
            AuditWindow(start_date + n * _ONE_DAY)
            for n in range((end_date - start_date).days + 1)
        )
        return [
            Load(execution_key(window.due_at), report_id)
            for window in windows
            for report_id in sorted({row.report_id for row in report_rows})
        ]


def _add_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*RUN_DAY_KEY, "seen_from").agg(*rollup_aggregates())
