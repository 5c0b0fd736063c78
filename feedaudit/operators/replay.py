"""Replay audits across dates, arrival times and settings in one pass over the detail rows."""

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedaudit.columns import FEED_KEY, FEED_DAY_KEY, MEASURES, TOTALS
from feedaudit.frames import repartition_by_keys
from feedaudit.functions.days import date_range, next_audit_date
from feedaudit.functions.fences import iqr_fences
from feedaudit.functions.measures import rollup_aggregates
from feedaudit.operators.feeds import RUN_DATES, is_selected
from feedaudit.operators.outliers import (
    any_outside_fences,
    fences_column,
    nullify_inapplicable_measures,
    score_feed_days,
    with_fences,
)
from feedaudit.operators.totals import daily_totals, compute_run_day_totals
from feedaudit.settings import OUTER_FENCES, REPORTS, AuditWindow, FenceRule, ReportSpec


def aggregate_run_days_by_arrival(detail: DataFrame) -> DataFrame:
    """Compute totals per run, day and ``seen_from``, the first audit date the rows are visible."""
    return compute_run_day_totals(
        detail, next_audit_date("loaded_at").alias("seen_from")
    )


def replay_audits(
    run_days: DataFrame,
    all_runs: DataFrame,
    first_date: date,
    last_window: AuditWindow,
    rule: FenceRule = OUTER_FENCES,
    reports: Sequence[ReportSpec] = REPORTS,
) -> DataFrame:
    """Return the days flagged on each ``audit_date`` from ``first_date`` through ``last_window``.

    If ``run_days`` comes from :func:`aggregate_run_days_by_arrival`, each audit includes only rows
    loaded by its due time. If runs have a ``logged_from`` date, it includes only runs logged by
    then. A run is selected by the audits shortly after its start and end dates, so its totals are
    exploded to those dates only, which avoids a calendar join.
    """
    arrival_columns = sorted(
        {"seen_from", "logged_from"} & {*run_days.columns, *all_runs.columns}
    )
    seen_from = (
        F.greatest(F.lit(first_date), *arrival_columns)
        if arrival_columns
        else F.lit(first_date)
    )

    def get_audit_dates(date_column: str) -> Column:
        earliest = F.greatest(F.date_add(date_column, 1), "seen_from")
        latest = F.least(
            F.date_add(date_column, last_window.days), F.lit(last_window.audit_date)
        )
        dates = F.when(F.col(date_column).isNotNull(), date_range(earliest, latest))
        return F.coalesce(dates, F.array())

    partial_totals = daily_totals(
        run_days,
        all_runs.filter(is_selected(last_window.reaching_back_to(first_date))),
        by=[*FEED_DAY_KEY, *RUN_DATES, seen_from.alias("seen_from")],
    )
    # Repartition by feed while the data is still small, so no shuffle is needed after the explode.
    totals = (
        repartition_by_keys(partial_totals, FEED_KEY)
        .withColumn(
            "audit_date", F.explode(F.array_union(*map(get_audit_dates, RUN_DATES)))
        )
        .groupBy("audit_date", *FEED_DAY_KEY)
        .agg(*rollup_aggregates())
    )
    scored = score_feed_days(totals, rule, reports, series=[*FEED_KEY, "audit_date"])
    return scored.filter("flagged").select(*totals.columns)


def summarize_detection_history(findings: DataFrame) -> DataFrame:
    """Summarize when and how often replayed audits flagged each feed day, and the detection delay."""
    return (
        findings.groupBy(*FEED_DAY_KEY)
        .agg(
            F.min("audit_date").alias("first_audit_date"),
            F.max("audit_date").alias("last_audit_date"),
            F.count("*").alias("audit_count"),
        )
        .withColumn("delay_days", F.datediff("first_audit_date", "daily"))
    )


def compute_sensitivity(
    run_days: DataFrame,
    all_runs: DataFrame,
    audit_date: date,
    window_lengths: Sequence[int] = (21, 31),
    multipliers: Sequence[float] = (1.5, 3.0),
) -> DataFrame:
    """Count flagged days and feeds per window length, IQR multiplier and ``require_kpi_outlier``.

    Quartiles are computed once per window length. Every report type and setting gets a row.
    """
    matching_lengths = [
        F.when(is_selected(AuditWindow(audit_date, n)), n) for n in window_lengths
    ]
    runs = all_runs.withColumn(
        "window_days", F.explode(F.array_compact(F.array(*matching_lengths)))
    )
    series = ["window_days", *FEED_KEY]
    totals = nullify_inapplicable_measures(
        daily_totals(run_days, runs, by=[*series, "daily"])
    )

    def build_fences(multiplier: float) -> Column:
        rule = FenceRule(multiplier)
        scaled_fences = (
            iqr_fences(
                fences_column(name)["q1"], fences_column(name)["q3"], rule
            ).alias(f"{name}_fences")
            for name in TOTALS
        )
        return F.struct(F.lit(float(multiplier)).alias("multiplier"), *scaled_fences)

    is_suppressed = F.col("require_kpi_outlier") & ~F.col("has_kpi_outlier")
    grid_key = ["report_type", "window_days", "multiplier", "require_kpi_outlier"]
    counts = (
        with_fences(totals, series, TOTALS)
        .select(*series, *TOTALS, F.inline(F.array(*map(build_fences, multipliers))))
        .groupBy(*series, "multiplier")
        .agg(
            F.count("*").alias("days"),
            F.count_if(any_outside_fences(TOTALS)).alias("outliers"),
            F.bool_or(any_outside_fences(MEASURES)).alias("has_kpi_outlier"),
        )
        .withColumn("require_kpi_outlier", F.explode(F.lit([True, False])))
        .withColumn("flagged", F.when(is_suppressed, 0).otherwise(F.col("outliers")))
        .groupBy(*grid_key)
        .agg(
            F.sum("days").alias("day_count"),
            F.sum("flagged").alias("flagged_day_count"),
            F.count_if(F.col("flagged") > 0).alias("flagged_feed_count"),
        )
    )
    report_names = [report.name for report in REPORTS]
    combinations = [
        F.struct(*(F.lit(value).alias(name) for name, value in zip(grid_key, values)))
        for values in product(
            report_names, window_lengths, map(float, multipliers), (True, False)
        )
    ]
    parameter_grid = all_runs.sparkSession.tvf.inline(F.array(*combinations))
    return parameter_grid.join(counts, grid_key, "left").fillna(0)
