"""Checks beyond outlier detection: missing or stale days, skipped or late rows, run overlaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedaudit.columns import FEED_KEY, FEED_DAY_KEY, MEASURES, ROW_COUNT, RUN_KEY
from feedaudit.functions.days import (
    filter_valid_days,
    date_range,
    next_audit_date,
    in_window,
    local_timestamp_literal,
    with_parsed_day,
    trimmed_day_text,
)
from feedaudit.functions.measures import quantity, total
from feedaudit.functions.names import content_hash, first_matching_label
from feedaudit.operators.feeds import is_selected
from feedaudit.settings import AuditWindow

_OVERLAP_BIN_DAYS = 7


def missing_days(
    feeds: DataFrame, runs: DataFrame, totals: DataFrame, window: AuditWindow
) -> DataFrame:
    """Return the feed days in the window that have no rows, and whether a run requested them."""
    first_day = F.lit(window.first_day)
    last_day = F.lit(window.last_day)
    start = F.col("report_start_date")
    end = F.col("report_end_date")
    expected = feeds.select(
        *FEED_KEY, F.explode(date_range(first_day, last_day)).alias("daily")
    )
    requested_dates = date_range(F.greatest(start, first_day), F.least(end, last_day))
    requested = (
        runs.filter(start <= end)
        .select(*FEED_KEY, F.explode(requested_dates).alias("daily"))
        .distinct()
        .withColumn("requested", F.lit(True))
    )
    return (
        expected.join(totals, FEED_DAY_KEY, "left_anti")
        .join(requested, FEED_DAY_KEY, "left")
        .select(*FEED_DAY_KEY, F.col("requested").isNotNull().alias("was_requested"))
    )


def unselected_runs_in_window(
    run_days: DataFrame, all_runs: DataFrame, window: AuditWindow
) -> DataFrame:
    """Return each feed's unselected runs with rows in the window, and why each was excluded."""
    start = F.col("report_start_date")
    end = F.col("report_end_date")
    reasons = {
        "missing_date": start.isNull() | end.isNull(),
        "spans_window": (start < window.first_day) & (end > window.last_day),
    }
    unselected = all_runs.filter(~is_selected(window))
    return (
        run_days.filter(in_window("daily", window))
        .join(unselected, RUN_KEY)
        .groupBy(
            *FEED_KEY,
            "run_id",
            first_matching_label(reasons, "other_dates").alias("reason"),
        )
        .agg(
            F.sum(ROW_COUNT).alias("row_count"),
            F.count("*").alias("day_count"),
            total(quantity()).alias("quantity"),
        )
    )


def reconcile_row_counts(
    detail: DataFrame, run_log: DataFrame, all_runs: DataFrame, window: AuditWindow
) -> DataFrame:
    """Count audited rows, and skipped rows by reason, for each report type and client.

    Every detail row gets exactly one status in ``fate``, so the counts sum to the source row counts.
    """
    logged_runs = run_log.select(
        "client", F.col("id").alias("run_id"), F.lit(True).alias("logged")
    )
    audited_feed_runs = all_runs.select(
        *RUN_KEY, is_selected(window).alias("selected")
    ).distinct()
    skip_reasons = {
        "unknown_run": F.col("logged").isNull(),
        "no_audited_feed": F.col("selected").isNull(),
        "run_not_in_window": ~F.col("selected"),
        "unusable_day": F.col("daily").isNull(),
    }
    return (
        with_parsed_day(detail.groupBy(*RUN_KEY, trimmed_day_text()).count())
        .join(logged_runs, ["client", "run_id"], "left")
        .join(audited_feed_runs, RUN_KEY, "left")
        .groupBy(
            "report_type",
            "client",
            first_matching_label(skip_reasons, "audited").alias("fate"),
        )
        .agg(F.sum("count").alias("row_count"))
    )


def frozen_days(rows: DataFrame) -> DataFrame:
    """Return feed days whose rows are identical to the previous day's, e.g. from a cached page.

    These days have normal totals, so outlier detection misses them. Days are compared by the sum
    of their 64-bit row hashes, which is order-independent and needs no sort. Days with a quantity
    of 0 are excluded because they are expected to match.
    """
    hash_columns = ["store", "product", *MEASURES]
    days = filter_valid_days(
        rows.groupBy(*FEED_KEY, trimmed_day_text()).agg(
            F.count("*").alias("row_count"),
            total(quantity()).alias("quantity"),
            F.sum(content_hash(*hash_columns).cast("decimal(28, 0)")).alias(
                "fingerprint"
            ),
        )
    )
    feed_window = Window.partitionBy(*FEED_KEY).orderBy("daily")
    is_consecutive = F.datediff("daily", F.lag("daily").over(feed_window)) == 1
    is_unchanged = is_consecutive & (
        F.col("fingerprint") == F.lag("fingerprint").over(feed_window)
    )
    return (
        days.withColumn("frozen", is_unchanged)
        .filter(F.col("frozen") & (F.col("quantity") != 0))
        .select(*FEED_DAY_KEY, "row_count", "quantity")
    )


def freshness(
    feeds: DataFrame, all_runs: DataFrame, detail: DataFrame, window: AuditWindow
) -> DataFrame:
    """Return each feed's latest day and load time as of the audit's due time, or nulls if none."""
    latest_load = F.max("loaded_at").alias("loaded_at")
    loaded_rows = detail.filter(
        F.col("loaded_at") <= local_timestamp_literal(window.due_at)
    )
    latest = (
        filter_valid_days(
            loaded_rows.groupBy(*RUN_KEY, trimmed_day_text()).agg(latest_load)
        )
        .filter(F.col("daily") <= window.last_day)
        .join(all_runs, RUN_KEY)
        .groupBy(*FEED_KEY)
        .agg(
            F.max("daily").alias("latest_day"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .withColumn("days_behind", F.datediff(F.lit(window.last_day), "latest_day"))
    )
    return feeds.select(*FEED_KEY).join(latest, FEED_KEY, "left")


def late_arrivals(all_runs: DataFrame, detail: DataFrame) -> DataFrame:
    """Count each feed's rows that missed the next morning's audit, and summarize their delays.

    A row's delay is the number of morning audits that it missed. The 95th percentile is exact.
    It is computed from a histogram of delays, so a feed's rows are never sorted or collected.
    """
    first_audit_date = next_audit_date("loaded_at").alias("seen_on")
    missed_audits = F.greatest(F.datediff("seen_on", "daily") - 1, F.lit(0))
    histogram = (
        filter_valid_days(
            detail.groupBy(*RUN_KEY, trimmed_day_text(), first_audit_date).count()
        )
        .join(all_runs, RUN_KEY)
        .groupBy(*FEED_KEY, missed_audits.alias("delay"))
        .agg(F.sum("count").alias("rows"))
    )
    feed_window = Window.partitionBy(*FEED_KEY)
    reaches_p95 = (
        F.sum("rows").over(feed_window.orderBy("delay")) * 100
        >= F.sum("rows").over(feed_window) * 95
    )
    delay = F.col("delay")
    return (
        histogram.withColumn("covers_95", reaches_p95)
        .groupBy(*FEED_KEY)
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(delay > 0, F.col("rows")).otherwise(0)).alias("late_rows"),
            F.max(delay).alias("max_delay_days"),
            F.min(F.when(F.col("covers_95"), delay)).alias("p95_delay_days"),
        )
    )


def overlapping_runs(run_log: DataFrame) -> DataFrame:
    """Return pairs of finished runs of the same report whose date ranges overlap.

    Two ranges overlap exactly when one starts inside the other. A binned range join therefore
    matches each run only with runs that start in a week it covers, so the cost is proportional
    to the number of pairs found rather than quadratic in a report's runs.
    """
    report_key = ["client", "config_report_id"]
    start = F.col("report_start_date")
    end = F.col("report_end_date")
    runs = run_log.dropna(subset=["config_report_id", "finished_at"]).filter(
        start <= end
    )
    run = F.struct(start.alias("start"), F.col("id"), end.alias("end"))
    first_bin, last_bin = (
        F.floor(F.unix_date(day) / _OVERLAP_BIN_DAYS) for day in (start, end)
    )
    runs_by_covered_bin = runs.select(
        *report_key,
        run.alias("earlier"),
        F.explode(F.sequence(first_bin, last_bin)).alias("bin"),
    )
    runs_by_start_bin = runs.select(
        *report_key, run.alias("later"), first_bin.alias("bin")
    )

    earlier, later = F.col("earlier"), F.col("later")
    overlap_end = F.least(earlier["end"], later["end"])
    return (
        runs_by_covered_bin.join(runs_by_start_bin, [*report_key, "bin"])
        .filter((earlier < later) & (later["start"] <= earlier["end"]))
        .select(
            *report_key,
            F.least(earlier["id"], later["id"]).alias("first_run_id"),
            F.greatest(earlier["id"], later["id"]).alias("second_run_id"),
            later["start"].alias("overlap_start"),
            overlap_end.alias("overlap_end"),
            (F.datediff(overlap_end, later["start"]) + 1).alias("overlap_days"),
        )
    )
