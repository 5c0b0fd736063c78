"""The DataFrames of an audit pipeline, from feed selection to flagged days."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from feedaudit.columns import FEED_DAY_KEY, TOTALS
from feedaudit.frames import materialize, union_all
from feedaudit.functions.days import with_parsed_day
from feedaudit.operators.extract import RunSelection, standardize_detail
from feedaudit.operators.feeds import audited_feeds, feed_runs, is_selected
from feedaudit.operators.outliers import score_feed_days
from feedaudit.operators.regeneration import standardize_rescrapes
from feedaudit.operators.totals import daily_totals, compute_run_day_totals
from feedaudit.settings import OUTER_FENCES, REPORTS, AuditWindow, FenceRule, ReportSpec
from feedaudit.sources.tables import SourceTables


@dataclass(frozen=True)
class Audit:
    """Applies the audit operators to a set of source tables. Each stage is built lazily.

    Properties prefixed with ``all_`` cover every run of a feed; the others cover the runs selected
    by the audit window. If ``stored_run_days`` is set (e.g. to a table maintained by a streaming
    job), totals and outlier flags are derived from it without scanning the detail rows.
    """

    tables: SourceTables
    window: AuditWindow
    reports: Sequence[ReportSpec] = REPORTS
    rule: FenceRule = OUTER_FENCES
    stored_run_days: DataFrame | None = None

    def scanned(self) -> "Audit":
        """Return a copy of this audit with its per-run daily totals materialized for reuse."""
        return replace(self, stored_run_days=materialize(self.run_days))

    @cached_property
    def feeds(self) -> DataFrame:
        """The active clients' feeds, with their config ids."""
        registry = self.tables["feed_registry"]
        roster = self.tables["client_roster"]
        return audited_feeds(registry, roster, self.reports)

    @cached_property
    def all_runs(self) -> DataFrame:
        """One row per feed and run."""
        return feed_runs(self.feeds, self.tables["scrape_runs"])

    @cached_property
    def runs(self) -> DataFrame:
        """One row per feed and run that starts or ends in the window."""
        return self.all_runs.filter(is_selected(self.window))

    @cached_property
    def detail(self) -> DataFrame:
        """All detail rows of the audited report types, in the standard schema."""
        return union_all(self._detail_per_report)

    @cached_property
    def delivered_rows(self) -> DataFrame:
        """The selected runs' rows, tagged with their feed; ``daily`` is unparsed."""
        return self._selection.rows(self._detail_per_report)

    @cached_property
    def rows_by_day(self) -> DataFrame:
        """The ``delivered_rows`` with a ``daily`` value, partitioned for per-feed-day work."""
        return self._selection.rows_by_day(self._detail_per_report)

    @cached_property
    def rows(self) -> DataFrame:
        """The selected runs' rows, tagged with their feed; ``daily`` is a date or null."""
        return with_parsed_day(self.delivered_rows)

    @cached_property
    def all_rows(self) -> DataFrame:
        """The rows of all runs, tagged with their feed; ``daily`` is unparsed."""
        return self._history.rows(self._detail_per_report)

    @cached_property
    def all_rows_by_day(self) -> DataFrame:
        """The rows of ``all_rows`` with a ``daily`` value, partitioned for per-feed-day work."""
        return self._history.rows_by_day(self._detail_per_report)

    @cached_property
    def run_days(self) -> DataFrame:
        """Partial aggregates per run and day, covering at least the selected runs."""
        if self.stored_run_days is not None:
            return self.stored_run_days
        return self._selection.run_days(self._detail_per_report)

    @cached_property
    def all_run_days(self) -> DataFrame:
        """Partial aggregates per run and day, which can be rolled up for any audit window."""
        if self.stored_run_days is not None:
            return self.stored_run_days
        # Aggregate before the union so whole-stage codegen fuses each scan with its aggregation.
        return union_all(compute_run_day_totals(df) for df in self._detail_per_report)

    @cached_property
    def daily_totals(self) -> DataFrame:
        """Measure sums and row count per feed and day."""
        if self.stored_run_days is not None:
            return daily_totals(self.stored_run_days, self.runs)
        return self._selection.daily_totals(self._detail_per_report)

    @cached_property
    def all_daily_totals(self) -> DataFrame:
        """Measure sums and row count per feed and day, over the full history."""
        return daily_totals(self.all_run_days, self.all_runs)

    @cached_property
    def scored_days(self) -> DataFrame:
        """The daily totals with their IQR fences and outlier flags."""
        return score_feed_days(self.daily_totals, self.rule, self.reports)

    @cached_property
    def flagged_days(self) -> DataFrame:
        """The feed days flagged for re-scraping, with their totals."""
        return self.scored_days.filter("flagged").select(*FEED_DAY_KEY, *TOTALS)

    @cached_property
    def rescrapes(self) -> DataFrame:
        """The re-scraped rows of all feeds and attempts; ``daily`` is unparsed."""
        return standardize_rescrapes(self.tables["rescrape_detail"])

    @cached_property
    def _selection(self) -> RunSelection:
        return RunSelection(self.runs)

    @cached_property
    def _history(self) -> RunSelection:
        return RunSelection(self.all_runs)

    @cached_property
    def _detail_per_report(self) -> list[DataFrame]:
        """One detail DataFrame per report type, limited to the columns common to all of them."""
        dfs = [
            standardize_detail(self.tables[report.table], report)
            for report in self.reports
        ]
        common_columns = set.intersection(*(set(df.columns) for df in dfs))
        return [df.drop(*set(df.columns) - common_columns) for df in dfs]
