"""Incremental audits that aggregate each detail file once and audit the stored totals."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedaudit.audit import Audit
from feedaudit.columns import (
    FEED_KEY,
    FEED_DAY_KEY,
    MEASURES,
    ROW_COUNT,
    RUN_DAY_KEY,
    TOTALS,
)
from feedaudit.frames import materialize
from feedaudit.functions.days import with_parsed_day
from feedaudit.functions.measures import rollup_aggregates
from feedaudit.operators.extract import RunSelection
from feedaudit.operators.outliers import score_feed_days
from feedaudit.operators.totals import daily_totals, compute_run_day_totals
from feedaudit.sources.merged import MergeOnReadTable
from feedaudit.sources.storage import PublishedTable
from feedaudit.streaming.changes import FeedChangeTracker
from feedaudit.streaming.job import StreamJob

RUN_DAYS_SCHEMA = {
    "report_type": "string",
    "client": "string",
    "run_id": "bigint",
    "daily": "date",
    **dict.fromkeys(MEASURES, "double"),
    ROW_COUNT: "bigint",
}


class RunDayTotals(StreamJob):
    """Maintains totals per run and day, from which the audit for any date can be computed.

    Consumes a stream of standardized detail rows. Rows with an invalid day or a null run id are
    written to ``<folder>/quarantine``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.totals = MergeOnReadTable(
            spark, f"{folder}/totals", RUN_DAYS_SCHEMA, _add_up
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.add(batch, batch_id)

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Apply a micro-batch and return the totals for that batch only."""
        has_run_id = F.col("run_id").isNotNull()
        invalid_rows = (
            with_parsed_day(batch, into="day")
            .filter(~has_run_id | F.col("day").isNull())
            .drop("day")
        )
        invalid_rows.write.parquet(
            f"{self.folder}/quarantine/batch_id={batch_id}", mode="overwrite"
        )
        batch_totals = materialize(compute_run_day_totals(batch.filter(has_run_id)))
        self.totals.merge(batch_totals, batch_id)
        return batch_totals

    def result(self) -> DataFrame:
        return self.totals.read()


class AuditRefresh(StreamJob):
    """Republishes an audit's flagged days after each micro-batch of standardized detail rows.

    Outlier fences are recomputed from the stored totals, so a day can be flagged and later cleared,
    and later batches never reread a detail file. Only changed feeds are rescored. With
    :meth:`follow`, the audit date advances with the clock; otherwise it is fixed.
    """

    def __init__(self, audit: Audit, folder: str, table: str) -> None:
        super().__init__(audit.tables.spark, folder)
        self.audit = audit
        self.run_days = RunDayTotals(self.spark, folder)
        self._published = PublishedTable(self.spark, table)
        self._changes = FeedChangeTracker()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._publish(self.run_days.add(batch, batch_id))

    def settle(self, now: datetime) -> None:
        self.audit = replace(
            self.audit, window=replace(self.audit.window, audit_date=now.date())
        )
        self._publish(None)

    def result(self) -> DataFrame:
        return self._published.read()

    def _publish(self, new_totals: DataFrame | None) -> None:
        # Copy the audit so that it reads the current run log and registry.
        audit = replace(self.audit)
        with self._changes.judging(audit.runs, new_totals) as (changed_feeds, runs):
            totals = daily_totals(
                self.run_days.totals.read(RunSelection(runs).narrow), runs
            )
            scored = score_feed_days(totals, audit.rule, audit.reports)
            flagged = scored.filter("flagged").select(*FEED_DAY_KEY, *TOTALS)
            if changed_feeds is not None:
                flagged = flagged.unionByName(
                    self._published.read().join(changed_feeds, FEED_KEY, "left_anti")
                )
            self._published.replace(flagged)


def _add_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*RUN_DAY_KEY).agg(*rollup_aggregates())
