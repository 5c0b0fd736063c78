"""Replace flagged days with their re-scrapes and evaluate the results.

A re-scrape *attempt* is a full delivery of one feed day, so days are always replaced in full.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedaudit.columns import (
    FEED_KEY,
    FEED_DAY_KEY,
    MEASURES,
    POS_SALES,
    ROW_COUNT,
    SOURCE_RUN_ID,
    TOTALS,
)
from feedaudit.frames import (
    SparseLookup,
    prepare_hash_lookup,
    materialize,
    stage,
    union_all,
)
from feedaudit.functions.days import filter_valid_days, format_day, trimmed_day_text
from feedaudit.functions.measures import (
    finite_or_null,
    quantity,
    rounding_tolerance,
    total,
    detail_aggregates,
)
from feedaudit.functions.names import first_matching_label
from feedaudit.operators.extract import filter_identified_items, filter_by_feed_days
from feedaudit.operators.outliers import (
    any_outside_fences,
    nullify_inapplicable_measures,
    score_feed_days,
)
from feedaudit.settings import OUTER_FENCES, REPORTS, FenceRule, ReportSpec

ITEM_DAY_KEY = [*FEED_DAY_KEY, "store", "product"]

# A day is faulty if its quantity differs by more than this fraction of the re-scraped quantity.
FAULT_TOLERANCE = 0.2


def standardize_rescrapes(source: DataFrame) -> DataFrame:
    """Clean and rename all three measures of re-scraped rows, leaving ``daily`` unparsed."""
    source_columns = {
        name: column for report in REPORTS for name, column in report.measures.items()
    }
    cleaned_measures = (
        finite_or_null(source_columns[name]).alias(name) for name in MEASURES
    )
    return source.select(*ITEM_DAY_KEY, "attempt", "loaded_at", *cleaned_measures)


def highest_attempts(rescrapes: DataFrame) -> DataFrame:
    """Return the rows of each feed day's highest attempt. ``daily`` must already be a date."""
    max_attempts = rescrapes.groupBy(*FEED_DAY_KEY).agg(
        F.max("attempt").alias("attempt")
    )
    return rescrapes.join(
        prepare_hash_lookup(max_attempts), [*FEED_DAY_KEY, "attempt"], "left_semi"
    )


def attempt_totals(rescrapes: DataFrame) -> DataFrame:
    """Compute the four totals per attempt, excluding the other report type's measures."""
    attempts = nullify_inapplicable_measures(rescrapes).groupBy(
        *FEED_KEY, trimmed_day_text(), "attempt"
    )
    return filter_valid_days(attempts.agg(*detail_aggregates()))


def with_fault_labels(days: DataFrame, rescrapes: DataFrame) -> DataFrame:
    """Add ``was_faulty`` by comparing each day's ``quantity`` with its highest attempt, if any."""
    new_quantity = F.col("new_quantity")
    attempts_by_day = attempt_totals(rescrapes).groupBy(*FEED_DAY_KEY)
    ground_truth = attempts_by_day.agg(
        F.max_by(quantity(), "attempt").alias("new_quantity")
    )
    was_faulty = F.abs(F.col("quantity") - new_quantity) > FAULT_TOLERANCE * F.abs(
        new_quantity
    )
    return (
        days.join(ground_truth, FEED_DAY_KEY, "left")
        .withColumn("was_faulty", was_faulty)
        .drop(new_quantity)
    )


def flag_accuracy(scored: DataFrame, rescrapes: DataFrame) -> DataFrame:
    """Compute flag precision and recall on re-scraped days, per report type and site."""
    days = with_fault_labels(scored.withColumn("quantity", quantity()), rescrapes)
    flagged = F.col("flagged")
    faulty = F.col("was_faulty")
    true_positives = F.col("caught_days")
    return (
        days.dropna(subset=["was_faulty"])
        .groupBy("report_type", "provider")
        .agg(
            F.count("*").alias("checked_days"),
            F.count_if(flagged & faulty).alias("caught_days"),
            F.count_if(flagged & ~faulty).alias("false_alarms"),
            F.count_if(~flagged & faulty).alias("missed_days"),
        )
        .withColumn(
            "flag_precision",
            F.try_divide(true_positives, true_positives + F.col("false_alarms")),
        )
        .withColumn(
            "flag_recall",
            F.try_divide(true_positives, true_positives + F.col("missed_days")),
        )
    )


def get_replacement_rows(rescrapes: DataFrame, flagged: DataFrame) -> DataFrame:
    """Return the rows that replace flagged days. Re-scrapes of other days are ignored."""
    return nullify_inapplicable_measures(
        highest_attempts(filter_by_feed_days(rescrapes, flagged))
    )


def replace_flagged_days(
    rows: DataFrame, flagged: DataFrame, rescrapes: DataFrame
) -> DataFrame:
    """Replace each flagged day with its re-scrape, or remove the day if it has none.

    Rows with a null ``daily`` are dropped. ``origin`` is ``kept`` or ``rescraped``.
    """
    flagged = prepare_hash_lookup(flagged.select(*FEED_DAY_KEY))
    rows_by_origin = {
        "kept": rows.dropna(subset=["daily"]).join(flagged, FEED_DAY_KEY, "left_anti"),
        "rescraped": get_replacement_rows(rescrapes, flagged),
    }
    return union_all(
        df.select(*ITEM_DAY_KEY, *MEASURES, F.lit(origin).alias("origin"))
        for origin, df in rows_by_origin.items()
    )


def purge_deliveries(
    source: DataFrame, report: ReportSpec, deliveries: DataFrame
) -> DataFrame:
    """Return a report's source table with only the rows of the given runs and days removed."""
    delete_keys = deliveries.filter(F.col("report_type") == report.name).select(
        "client", F.col("run_id").alias(SOURCE_RUN_ID), format_day("daily").alias("day")
    )
    remaining_rows = SparseLookup(delete_keys, delete_keys.columns).others(
        source.withColumn("day", trimmed_day_text())
    )
    return remaining_rows.select(*source.columns)


def current_items(rows: DataFrame) -> DataFrame:
    """Deduplicate by feed, day, store and product, keeping the most recently loaded row.

    Ties are broken by highest run id, then quantity, then sales, so merge order never matters.
    Spark drops superseded rows within each task before the shuffle.
    """
    sort_columns = [F.col("loaded_at"), F.col("run_id"), quantity(), F.col(POS_SALES)]
    dedup_window = Window.partitionBy(*ITEM_DAY_KEY).orderBy(
        *map(F.desc_nulls_last, sort_columns)
    )
    ranked = rows.withColumn("place", F.row_number().over(dedup_window))
    return ranked.filter(F.col("place") == 1).drop("place")


def rescrape_outcomes(scored: DataFrame, rescrapes: DataFrame) -> DataFrame:
    """Check whether each flagged day's highest attempt falls within the original fences."""
    latest_attempts = (
        attempt_totals(rescrapes)
        .groupBy(*FEED_DAY_KEY)
        .agg(*(F.max_by(name, "attempt").alias(name) for name in ["attempt", *TOTALS]))
    )
    outcomes = {
        "not_rescraped": F.col("attempt").isNull(),
        "still_outside": any_outside_fences(TOTALS),
    }
    return (
        scored.filter("flagged")
        .withColumns({"old_quantity": quantity(), "old_rows": F.col(ROW_COUNT)})
        .drop(*TOTALS)
        .join(latest_attempts, FEED_DAY_KEY, "left")
        .select(
            *FEED_DAY_KEY,
            "old_quantity",
            "old_rows",
            "attempt",
            quantity().alias("new_quantity"),
            F.col(ROW_COUNT).alias("new_rows"),
            first_matching_label(outcomes, "repaired").alias("outcome"),
        )
    )


def count_item_changes(rows: DataFrame, replacements: DataFrame) -> DataFrame:
    """Diff raw rows against replacements, counting (store, product) items per day and change type."""
    null_double = F.lit(None).cast("double")
    row_quantity = F.coalesce(quantity(), F.lit(0.0))
    replacements = stage(replacements, "replacements")
    original_rows = filter_by_feed_days(
        rows, replacements.select(*FEED_DAY_KEY).distinct()
    )
    combined = original_rows.select(
        *ITEM_DAY_KEY, row_quantity.alias("old"), null_double.alias("new")
    ).unionByName(
        replacements.select(
            *ITEM_DAY_KEY, null_double.alias("old"), row_quantity.alias("new")
        )
    )
    old, new = F.col("old"), F.col("new")
    tolerance = rounding_tolerance(old, new, F.col("largest"))
    change_conditions = {
        "added": old.isNull(),
        "removed": new.isNull(),
        "same": F.abs(old - new) <= tolerance,
        "was_doubled": F.abs(old - new * 2) <= tolerance,
        "was_higher": old > new,
    }
    return (
        filter_identified_items(combined)
        .groupBy(*ITEM_DAY_KEY)
        .agg(
            F.sum(old).alias("old"),
            F.sum(new).alias("new"),
            F.max(F.abs(F.coalesce(old, new))).alias("largest"),
        )
        .groupBy(
            *FEED_DAY_KEY,
            first_matching_label(change_conditions, "was_lower").alias("change_type"),
        )
        .agg(
            F.count("*").alias("item_count"),
            total(old).alias("old_quantity"),
            total(new).alias("new_quantity"),
        )
    )


def regenerate_until_stable(
    totals: DataFrame, rescrapes: DataFrame, rule: FenceRule = OUTER_FENCES
) -> DataFrame:
    """Audit, replace each flagged day with its next attempt, and repeat until nothing is replaced.

    Repairing one day tightens the fences and can expose another outlier. Returns every day that
    was ever flagged, with its final totals. A feed leaves the loop as soon as it is stable, and
    each iteration consumes an attempt, so the loop terminates without an iteration limit.
    """
    # The array has one entry per re-scrape attempt, regardless of each attempt's row count.
    sorted_attempts = F.sort_array(F.collect_list(F.struct("attempt", *TOTALS)))
    attempts = (
        attempt_totals(rescrapes)
        .groupBy(*FEED_DAY_KEY)
        .agg(sorted_attempts.alias("attempts"))
    )
    days = totals.join(attempts, FEED_DAY_KEY, "left").withColumns(
        {"first_round": F.lit(None).cast("int"), "attempts_used": F.lit(0)}
    )
    stable_results = []
    for iteration in count(1):
        days = materialize(_audit_and_replace(days, iteration, rule))
        stable_results.append(days.filter(~F.col("feed_changed")))
        days = days.filter("feed_changed")
        if days.isEmpty():
            break
    return union_all(stable_results).select(
        *FEED_DAY_KEY,
        "first_round",
        "attempts_used",
        *TOTALS,
        F.col("flagged").alias("still_flagged"),
    )


def _audit_and_replace(days: DataFrame, iteration: int, rule: FenceRule) -> DataFrame:
    """Run one iteration. For feeds with no replacements, keep only the days ever flagged."""
    next_attempt = F.when(F.col("flagged"), F.get("attempts", F.col("attempts_used")))
    is_replaced = F.col("next").isNotNull()
    return (
        score_feed_days(days, rule)
        .withColumn("next", next_attempt)
        .select(
            *FEED_DAY_KEY,
            *(F.coalesce(F.col("next")[name], name).alias(name) for name in TOTALS),
            "attempts",
            (F.col("attempts_used") + is_replaced.cast("int")).alias("attempts_used"),
            F.coalesce("first_round", F.when(F.col("flagged"), iteration)).alias(
                "first_round"
            ),
            "flagged",
            F.bool_or(is_replaced)
            .over(Window.partitionBy(*FEED_KEY))
            .alias("feed_changed"),
        )
        .filter(F.col("feed_changed") | F.col("first_round").isNotNull())
    )
