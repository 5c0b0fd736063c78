"""Input validation for scraped rows, the run log and the feed registry."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedaudit.columns import FEED_KEY, SOURCE_RUN_ID
from feedaudit.frames import SparseLookup, prepare_hash_lookup
from feedaudit.functions.days import with_parsed_day
from feedaudit.functions.measures import finite_or_null
from feedaudit.functions.names import (
    normalize_name,
    explode_matching_labels,
    first_matching_label,
)
from feedaudit.operators.feeds import RUN_DATES
from feedaudit.settings import ReportSpec

# The width of the name columns in existing relational warehouses.
MAX_NAME_LENGTH = 50

_CONFIG_KEY = ["client", "config_report_id"]


def prepare_run_log(run_log: DataFrame) -> DataFrame:
    """Build a run log lookup that :func:`with_validation_status` can reuse across reports."""
    run_id = F.col("id").alias(SOURCE_RUN_ID)
    logged = F.lit(True).alias("logged")
    return prepare_hash_lookup(run_log.select("client", run_id, *RUN_DATES, logged))


def with_validation_status(
    source: DataFrame, report: ReportSpec, runs: DataFrame
) -> DataFrame:
    """Add a ``status`` column with each source row's first failed check, or ``ok``.

    Zero and negative measures are valid, and a null run date is treated as unbounded. Dates and
    runs are validated once per run and day, so valid rows are not shuffled to join the run log.
    """
    day = F.col("day")
    failure_conditions = {
        "no_day": F.col("daily").isNull(),
        "bad_day": day.isNull(),
        "unknown_run": F.col("logged").isNull(),
        "day_outside_run": (day < F.col("report_start_date"))
        | (day > F.col("report_end_date")),
    }
    run_key = ["client", SOURCE_RUN_ID]
    # A struct join key makes the run and day comparison null-safe.
    run_day = F.struct(*run_key, "daily").alias("run_day")
    run_days = with_parsed_day(
        source.select(*run_key, "daily").distinct(), into="day"
    ).join(runs, run_key, "left")
    validated = run_days.select(
        run_day, first_matching_label(failure_conditions, "ok").alias("defect")
    )
    defect_lookup = SparseLookup(validated.filter(F.col("defect") != "ok"), ["run_day"])

    has_invalid_measure = reduce(
        or_, (finite_or_null(name).isNull() for name in report.measures.values())
    )
    status = F.coalesce(
        "defect", first_matching_label({"bad_measure": has_invalid_measure}, "ok")
    ).alias("status")
    return defect_lookup.attach(source.select("*", run_day)).select(
        *source.columns, status
    )


def find_run_issues(
    run_log: DataFrame, registry: DataFrame, detail: DataFrame
) -> DataFrame:
    """Return one row per run and issue: invalid dates, unfinished, unregistered or empty."""
    runs = run_log.withColumnRenamed("id", "run_id")
    runs = _with_match_flag(runs, registry, _CONFIG_KEY, "registered")
    runs = _with_match_flag(runs, detail, ["client", "run_id"], "has_rows")
    start = F.col("report_start_date")
    end = F.col("report_end_date")
    failure_conditions = {
        "no_start_date": start.isNull(),
        "no_end_date": end.isNull(),
        "reversed_dates": start > end,
        "unfinished": F.col("finished_at").isNull(),
        "unregistered": ~F.col("registered"),
        "no_rows": ~F.col("has_rows"),
    }
    return runs.select(
        "client", "run_id", explode_matching_labels(failure_conditions).alias("problem")
    )


def find_registry_issues(
    registry: DataFrame,
    roster: DataFrame,
    run_log: DataFrame,
    provider_ids: DataFrame,
    report_ids: DataFrame,
) -> DataFrame:
    """Return one row per entry and issue that would make an audit skip, duplicate or reject data."""
    clients = roster.select(normalize_name("client").alias("client"), "client_id")
    shared_configs = registry.groupBy(*_CONFIG_KEY).count().filter(F.col("count") > 1)
    feeds = _with_match_flag(registry, clients, ["client"], "listed")
    feeds = _with_match_flag(feeds, clients.dropna(), ["client"], "has_client_id")
    feeds = _with_match_flag(feeds, provider_ids, ["provider"], "has_provider_id")
    feeds = _with_match_flag(feeds, report_ids, ["report_type"], "has_report_id")
    feeds = _with_match_flag(feeds, shared_configs, _CONFIG_KEY, "shared")
    feeds = _with_match_flag(feeds, run_log, _CONFIG_KEY, "has_runs")
    has_config = F.col("config_report_id").isNotNull()
    failure_conditions = {
        "unknown_client": ~F.col("listed"),
        "no_client_id": F.col("listed") & ~F.col("has_client_id"),
        "unknown_provider": ~F.col("has_provider_id"),
        "unknown_report_type": ~F.col("has_report_id"),
        "no_config": ~has_config,
        "shared_config": F.col("shared"),
        "no_runs": has_config & ~F.col("has_runs"),
        "long_name": F.greatest(*map(F.char_length, FEED_KEY)) > MAX_NAME_LENGTH,
    }
    return feeds.select(
        *FEED_KEY, explode_matching_labels(failure_conditions).alias("problem")
    )


def _with_match_flag(
    df: DataFrame, other: DataFrame, join_keys: list[str], flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether ``other`` has a row with the same join keys."""
    lookup = other.select(*join_keys).distinct().withColumn(flag_column, F.lit(True))
    return df.join(lookup, join_keys, "left").withColumn(
        flag_column, F.col(flag_column).isNotNull()
    )
