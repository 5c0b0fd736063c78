"""Profile raw rows with totals, distributions, sketches and samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedaudit.functions.days import filter_valid_days, week_start, trimmed_day_text
from feedaudit.functions.measures import quantity, total
from feedaudit.functions.names import content_hash
from feedaudit.operators.extract import filter_identified_items

_SITE_KEY = ["report_type", "provider"]


def totals_by_day(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the measures per day over all rows, such as those of a raw export."""
    sums = [total(name).alias(name) for name in measures]
    return filter_valid_days(rows.groupBy(trimmed_day_text()).agg(*sums))


def describe_days(totals: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return one row of summary statistics per metric, given a table with one row per day.

    Unlike ``DataFrame.summary``, the quartiles are exact and interpolated.
    """

    def summarize_metric(metric: str) -> Column:
        return F.struct(
            F.lit(metric).alias("metric"),
            F.count(metric).alias("day_count"),
            F.avg(metric).alias("mean"),
            F.stddev_samp(metric).alias("stddev"),
            F.min(metric).alias("min_value"),
            F.percentile(metric, 0.25).alias("q1"),
            F.percentile(metric, 0.5).alias("median"),
            F.percentile(metric, 0.75).alias("q3"),
            F.max(metric).alias("max_value"),
        )

    return totals.agg(F.array(*map(summarize_metric, metrics)).alias("rows")).select(
        F.inline("rows")
    )


def row_quantiles(rows: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute approximate quantiles of row-level quantities per report type and site.

    The sketches are merged across tasks, and the relative rank error is at most ``1 / accuracy``.
    """
    probabilities = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p99": 0.99}
    site_stats = (
        rows.select(*_SITE_KEY, quantity().alias("value"))
        .dropna(subset=["value"])
        .groupBy(*_SITE_KEY)
        .agg(
            F.count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            F.percentile_approx("value", list(probabilities.values()), accuracy).alias(
                "estimates"
            ),
            F.max("value").alias("max_value"),
        )
    )
    estimates = (
        F.col("estimates")[index].alias(name)
        for index, name in enumerate(probabilities)
    )
    return site_stats.select(
        *_SITE_KEY, "value_count", "min_value", *estimates, "max_value"
    )


def approx_weekly_listings(rows: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Estimate the distinct (client, store, product) count per report type, site and week.

    Uses a HyperLogLog sketch with ``relative_error`` as its standard error.
    """
    listing_count = F.approx_count_distinct("listing", relative_error)
    return (
        filter_identified_items(filter_valid_days(rows))
        .withColumn("listing", F.xxhash64("client", "store", "product"))
        .groupBy(*_SITE_KEY, week_start("daily").alias("week_start"))
        .agg(F.count("*").alias("row_count"), listing_count.alias("approx_listings"))
    )


def sample_per_group(
    rows: DataFrame, group_columns: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows uniformly from each group, keeping all rows of smaller groups.

    Each row gets a random sort key (``ticket``), and each group's lowest keys are selected. Keys
    are hashed from the seed and row content, so row order and task retries do not affect the
    sample. Duplicate rows are counted first and only their ``size`` lowest keys are generated:
    the gaps between n sorted exponential keys are exponential with rates n, n - 1, and so on.
    """
    columns = rows.columns

    def add_exponential_gap(acc: Column, rank: Column) -> Column:
        bits = F.xxhash64(F.lit(seed), "content", rank)
        uniform = (F.shiftrightunsigned(bits, 11) + 1) / float(2**53)
        return acc - F.log(uniform) / (F.col("copies") - rank)

    sample_window = Window.partitionBy(*group_columns).orderBy("ticket", "content")
    return (
        rows.groupBy(*columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("content", content_hash(*columns))
        .withColumn(
            "rank", F.explode(F.sequence(F.lit(0), F.least("copies", F.lit(size)) - 1))
        )
        .withColumn(
            "ticket",
            F.aggregate(F.sequence(F.lit(0), "rank"), F.lit(0.0), add_exponential_gap),
        )
        .withColumn("place", F.row_number().over(sample_window))
        .filter(F.col("place") <= size)
        .select(*columns)
    )
