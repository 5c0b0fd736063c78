"""Streaming alerts for days with duplicate deliveries, raised ahead of the morning audit."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedaudit.audit import Audit
from feedaudit.columns import FEED_KEY, FEED_DAY_KEY, ROW_COUNT, RUN_KEY, RUN_DAY_KEY
from feedaudit.frames import materialize
from feedaudit.functions.days import filter_valid_days, trimmed_day_text
from feedaudit.operators.extract import RunSelection
from feedaudit.operators.feeds import feed_runs
from feedaudit.operators.outliers import compute_series_fences
from feedaudit.sources.merged import MergeOnReadTable
from feedaudit.streaming.changes import FeedChangeTracker
from feedaudit.streaming.job import StreamJob

_FEED_SCHEMA = dict.fromkeys(FEED_KEY, "string")
_FENCES_SCHEMA = _FEED_SCHEMA | {"upper_fence": "double"}
_ALERTS_SCHEMA = {
    **_FEED_SCHEMA,
    "daily": "date",
    "upper_fence": "double",
    "rows_at_alert": "bigint",
}
_COUNTS_SCHEMA = {
    "report_type": "string",
    "client": "string",
    "run_id": "bigint",
    "daily": "date",
    ROW_COUNT: "bigint",
}


class RowCountAlerts(StreamJob):
    """Alerts once per feed and day, as soon as the row count exceeds the feed's upper fence.

    Consumes a stream of standard detail rows and monitors days on or after the audit date of
    ``baseline``. Fences are computed from that audit and persisted on the first start, so a
    restart uses the same thresholds.

    Rows are counted per run and day, and only these aggregates are joined to the run log, which
    is reloaded on every check. Rows are therefore included as soon as their run is logged, no
    matter how late the log entry arrives.
    """

    def __init__(self, baseline: Audit, folder: str) -> None:
        super().__init__(baseline.tables.spark, folder)
        self.baseline = baseline
        self._fences = MergeOnReadTable(self.spark, f"{folder}/fences", _FENCES_SCHEMA)
        self._counts = MergeOnReadTable(
            self.spark, f"{folder}/counts", _COUNTS_SCHEMA, _add_up
        )
        self._alerts = MergeOnReadTable(self.spark, f"{folder}/alerts", _ALERTS_SCHEMA)
        self._changes = FeedChangeTracker()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        if self._fences.next_delivery() == 0:
            fences_df = compute_series_fences(
                self.baseline.daily_totals, FEED_KEY, [ROW_COUNT], self.baseline.rule
            )
            self._fences.merge(fences_df, 0)
        return stream_df.select(*RUN_DAY_KEY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = filter_valid_days(
            batch_df.groupBy(*RUN_KEY, trimmed_day_text()).agg(
                F.count("*").alias(ROW_COUNT)
            )
        )
        monitored_counts_df = materialize(
            counts_df.filter(F.col("daily") >= self.baseline.window.audit_date)
        )
        self._counts.merge(monitored_counts_df, batch_id)
        self._alert(monitored_counts_df)

    def settle(self, now: datetime) -> None:
        self._alert(None)

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _alert(self, new_counts_df: DataFrame | None) -> None:
        logged_runs_df = feed_runs(
            self.baseline.feeds, self.baseline.tables["scrape_runs"]
        )
        with self._changes.judging(logged_runs_df, new_counts_df) as (_, runs_df):
            new_alerts_df = materialize(
                self._counts.read(RunSelection(runs_df).narrow)
                .join(runs_df, RUN_KEY)
                .groupBy(*FEED_DAY_KEY)
                .agg(F.sum(ROW_COUNT).alias("rows_at_alert"))
                .join(self._fences.read(), FEED_KEY)
                .filter(F.col("rows_at_alert") > F.col("upper_fence"))
                .join(self._alerts.read(), FEED_DAY_KEY, "left_anti")
            )
            if not new_alerts_df.isEmpty():
                self._alerts.merge(new_alerts_df, self._alerts.next_delivery())


def _add_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*RUN_DAY_KEY).agg(F.sum(ROW_COUNT).alias(ROW_COUNT))
