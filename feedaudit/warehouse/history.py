"""History of findings across warehouse executions.

In this module a finding is keyed by report, client, provider and day, and may span multiple facts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedaudit.columns import ROW_COUNT
from feedaudit.frames import prepare_lookup
from feedaudit.functions.names import first_matching_label
from feedaudit.warehouse.star import LOAD_KEY

FINDING_KEY = ["report_id", "client_id", "provider_id", "daily_id"]


def execution_changes(facts: DataFrame) -> DataFrame:
    """Classify findings as new, persisting or gone between each report's last two executions."""
    recent_executions = _rank_executions_by_recency(facts).filter(F.col("age") <= 2)
    is_latest = F.col("age") == 1
    statuses = {"new": F.bool_and(is_latest), "gone": F.bool_and(~is_latest)}
    return (
        facts.join(prepare_lookup(recent_executions), LOAD_KEY)
        .groupBy(*FINDING_KEY)
        .agg(
            first_matching_label(statuses, "persisting").alias("status"),
            F.max(F.when(~is_latest, F.col(ROW_COUNT))).alias("previous_rows"),
            F.max(F.when(is_latest, F.col(ROW_COUNT))).alias("latest_rows"),
        )
    )


def compute_finding_lifetimes(facts: DataFrame) -> DataFrame:
    """Count each finding's executions and consecutive streaks, and flag whether it is open."""
    occurrences = (
        facts.join(prepare_lookup(_rank_executions_by_recency(facts)), LOAD_KEY)
        .select(*FINDING_KEY, "execution_id", "age")
        .distinct()
    )
    newer_age = F.lag("age").over(Window.partitionBy(*FINDING_KEY).orderBy("age"))
    return (
        occurrences.withColumn("ends_spell", ~newer_age.eqNullSafe(F.col("age") - 1))
        .groupBy(*FINDING_KEY)
        .agg(
            F.min("execution_id").alias("first_execution_id"),
            F.max("execution_id").alias("last_execution_id"),
            F.count("*").alias("execution_count"),
            F.count_if("ends_spell").alias("spell_count"),
            (F.min("age") == 1).alias("is_open"),
        )
    )


def roll_up_findings(facts: DataFrame, days: DataFrame) -> DataFrame:
    """Count findings and affected clients per report, provider and month, with subtotals."""
    group_columns = ["report_id", "provider_id", "daily_year", "daily_month"]
    # Pre-aggregate by client and month so that fewer rows are expanded into the four grouping sets.
    findings = facts.select(*FINDING_KEY).distinct().join(days, "daily_id")
    per_client = findings.groupBy(*group_columns, "client_id").count()
    levels = {
        "month": F.grouping("daily_month") == 0,
        "provider": F.grouping("provider_id") == 0,
        "report": F.grouping("report_id") == 0,
    }
    return (
        per_client.groupingSets(
            [group_columns, group_columns[:2], group_columns[:1], []], *group_columns
        )
        .agg(
            first_matching_label(levels, "total").alias("level"),
            F.sum("count").alias("finding_count"),
            F.count_distinct("client_id").alias("client_count"),
        )
        .filter(F.col("client_count") > 0)
        .select("level", *group_columns, "finding_count", "client_count")
    )


def _rank_executions_by_recency(facts: DataFrame) -> DataFrame:
    """Rank each report's executions (at most one per minute), starting at 1 for the latest."""
    recency_window = Window.partitionBy("report_id").orderBy(F.desc("execution_id"))
    return (
        facts.select(*LOAD_KEY)
        .distinct()
        .withColumn("age", F.row_number().over(recency_window))
    )
