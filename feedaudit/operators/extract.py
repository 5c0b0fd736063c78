"""Standardize detail rows to a common schema and tag them with the feeds they belong to."""

from collections.abc import Iterable
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedaudit.columns import FEED_KEY, FEED_DAY_KEY, MEASURES, RUN_KEY, SOURCE_RUN_ID
from feedaudit.frames import (
    fits_broadcast,
    prepare_hash_lookup,
    materialize,
    repartition_by_keys,
    try_broadcast,
    union_all,
)
from feedaudit.functions.days import format_day, with_parsed_day, trimmed_day_text
from feedaudit.functions.measures import finite_or_null
from feedaudit.functions.names import normalize_name
from feedaudit.operators.totals import (
    daily_totals,
    compute_feed_day_totals,
    compute_run_day_totals,
)
from feedaudit.settings import AuditWindow, ReportSpec


def standardize_detail(source: DataFrame, report: ReportSpec) -> DataFrame:
    """Convert a report's batch or streaming source to the schema that all operators expect.

    Adds ``report_type``, ``run_id`` and the three measures; invalid values and other reports'
    measures are null. ``daily`` and the remaining columns pass through unchanged.
    """
    null_double = F.lit(None).cast("double")
    replaced_columns = {SOURCE_RUN_ID, *report.measures.values()}
    return source.select(
        F.lit(report.name).alias("report_type"),
        F.col(SOURCE_RUN_ID).alias("run_id"),
        *(name for name in source.columns if name not in replaced_columns),
        *(
            (
                finite_or_null(report.measures[name])
                if name in report.measures
                else null_double
            ).alias(name)
            for name in MEASURES
        ),
    )


class RunSelection:
    """Selected feed runs, with the statistics needed to prune other runs' rows at scan time.

    The minimum and maximum run id are pushed down so the scan can skip the files of older runs.
    The runs are then broadcast if they fit. Otherwise, each client's run id range is broadcast,
    which prunes most of its history because run ids increase over time. The remaining rows use
    a shuffle hash join; a sort-merge join would have to buffer and sort them.

    Rows are neither filtered by day nor deduplicated, because the audit must detect duplicates.
    """

    def __init__(self, runs: DataFrame) -> None:
        selected_runs = materialize(runs.select(*RUN_KEY, "provider"))
        stats = selected_runs.agg(
            fits_broadcast(selected_runs), F.min("run_id"), F.max("run_id")
        )
        self._fits, self._low, self._high = stats.first()
        self._runs = (
            F.broadcast(selected_runs)
            if self._fits
            else selected_runs.hint("shuffle_hash")
        )

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Prefilter rows or totals to the selected runs without a shuffle; a few others may remain."""
        if self._fits:
            return self._bounded(rows).join(self._runs, RUN_KEY, "left_semi")
        if self._spans is None:
            return self._bounded(rows)
        rows_with_bounds = self._bounded(rows).join(
            self._spans, ["report_type", "client"]
        )
        return rows_with_bounds.filter("run_id BETWEEN low AND high").drop(
            "low", "high"
        )

    def rows(self, details: Iterable[DataFrame]) -> DataFrame:
        """Return the selected runs' rows from all detail DataFrames, with ``provider`` added."""
        if self._fits:
            return union_all(
                self._bounded(detail).join(self._runs, RUN_KEY) for detail in details
            )
        return self.narrow(union_all(details)).join(self._runs, RUN_KEY)

    def rows_by_day(self, details: Iterable[DataFrame]) -> DataFrame:
        """Return the :meth:`rows` with a non-null ``daily``, with each feed day in one partition.

        Rows are shuffled once regardless of the number of runs, and grouping within a feed and
        ``trimmed_day_text`` needs no further shuffle. A day's rows are similar and compress well.
        """
        partition_keys = [F.col("report_type"), F.col("client"), F.trim("daily")]
        if self._fits:
            return repartition_by_keys(
                self.rows(details).dropna(subset=["daily"]), partition_keys
            )
        rows = self.narrow(union_all(details))
        run_days = (
            rows.select(*RUN_KEY, trimmed_day_text())
            .distinct()
            .join(self._runs, RUN_KEY)
        )
        key_aliases = ["of_report", "of_client", "of_day"]
        run = F.struct(F.col("run_id").alias("of_run"), "provider").alias("run")
        runs = run_days.select(
            *(key.alias(name) for key, name in zip(partition_keys, key_aliases)), run
        )
        runs_by_day = (
            repartition_by_keys(runs, key_aliases)
            .groupBy(*key_aliases)
            .agg(F.collect_list("run").alias("runs"))
        )
        join_conditions = [
            key == F.col(name) for key, name in zip(partition_keys, key_aliases)
        ]
        return (
            repartition_by_keys(rows, partition_keys)
            .join(runs_by_day.hint("shuffle_hash"), join_conditions)
            .select(*rows.columns, F.inline("runs"))
            .filter(F.col("run_id") == F.col("of_run"))
            .drop("of_run")
        )

    def run_days(self, details: Iterable[DataFrame]) -> DataFrame:
        """Compute totals per run and day over the rows returned by :meth:`narrow`."""
        return union_all(
            compute_run_day_totals(self.narrow(detail)) for detail in details
        )

    def daily_totals(self, details: Iterable[DataFrame]) -> DataFrame:
        """Compute the four totals per feed and day, shuffling only aggregates for any run count."""
        if self._fits:
            return union_all(
                compute_feed_day_totals(self.rows([detail])) for detail in details
            )
        return daily_totals(self.run_days(details), self._runs)

    def _bounded(self, rows: DataFrame) -> DataFrame:
        return rows.filter(F.col("run_id").between(F.lit(self._low), F.lit(self._high)))

    @cached_property
    def _spans(self) -> DataFrame | None:
        bounds = F.min("run_id").alias("low"), F.max("run_id").alias("high")
        return try_broadcast(
            materialize(self._runs.groupBy("report_type", "client").agg(*bounds))
        )


def filter_by_feed_days(
    rows: DataFrame, days: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Filter rows to the given feed days, replacing the raw ``daily`` string with a date.

    ``extra_columns`` are additional columns of ``days`` to add to the matching rows.
    """
    day_lookup = prepare_hash_lookup(
        days.select(*FEED_DAY_KEY, format_day("daily").alias("written"), *extra_columns)
    )
    keyed_rows = rows.withColumn("written", trimmed_day_text()).drop("daily")
    return keyed_rows.join(day_lookup, [*FEED_KEY, "written"]).drop("written")


def filter_invalid_days(rows: DataFrame, window: AuditWindow) -> DataFrame:
    """Return the raw rows excluded from daily totals because ``daily`` is null or invalid."""
    # Nearly all rows match one of the window's date strings, so they are valid without parsing.
    window_dates = [
        f"{window.first_day + timedelta(days=n):%Y/%m/%d}" for n in range(window.days)
    ]
    rows_to_parse = rows.filter(
        F.col("daily").isNull() | ~F.col("daily").isin(window_dates)
    )
    return (
        with_parsed_day(rows_to_parse, into="day")
        .filter(F.col("day").isNull())
        .drop("day")
    )


def filter_identified_items(rows: DataFrame) -> DataFrame:
    """Keep rows with a non-null store and product, and normalize the product name."""
    return rows.dropna(subset=["store", "product"]).withColumn(
        "product", normalize_name("product")
    )


def preview(rows: DataFrame, size: int = 10) -> DataFrame:
    """Return the first ``size`` rows, numbered and sorted by all columns for determinism."""
    sort_order = [F.col(name).asc_nulls_last() for name in rows.columns]
    position = F.row_number().over(Window.orderBy(*sort_order))
    return rows.orderBy(*sort_order).limit(size).select(position.alias("position"), "*")
