"""Streaming jobs that keep the latest version of the data, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession

from feedaudit.columns import FEED_KEY, FEED_DAY_KEY, MEASURES, TOTALS
from feedaudit.functions.days import filter_valid_days
from feedaudit.functions.measures import detail_aggregates
from feedaudit.operators.regeneration import highest_attempts, standardize_rescrapes
from feedaudit.sources.merged import MergeOnReadTable
from feedaudit.sources.storage import PublishedTable
from feedaudit.streaming.job import StreamJob
from feedaudit.warehouse.reports import (
    FINDING_IN_LOAD,
    fact_sums,
    latest_per_report,
    named_report,
)
from feedaudit.warehouse.star import Star

_ROWS_SCHEMA = {
    **dict.fromkeys(FEED_KEY, "string"),
    "daily": "date",
    "attempt": "int",
    "store": "string",
    "product": "string",
    "loaded_at": "timestamp_ntz",
    **dict.fromkeys(MEASURES, "double"),
}
_FACTS_SCHEMA = dict.fromkeys(FINDING_IN_LOAD, "bigint") | dict.fromkeys(
    TOTALS, "double"
)


class LatestRescrapes(StreamJob):
    """Keeps all rows of each feed day's highest attempt, from a stream of ``rescrape_detail``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.rows = MergeOnReadTable(
            spark, f"{folder}/rows", _ROWS_SCHEMA, highest_attempts
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_days(standardize_rescrapes(stream))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.rows.merge(batch, batch_id)

    def result(self) -> DataFrame:
        return self.rows.read()

    def totals(self) -> DataFrame:
        """Return the attempt number and four totals for each stored feed day."""
        return self.result().groupBy(*FEED_DAY_KEY, "attempt").agg(*detail_aggregates())


class ReportPublisher(StreamJob):
    """Publishes each report's latest findings from a fact stream, enriched with dimension names.

    Facts for the latest executions are stored separately from the published rows, so an execution
    supersedes the previous one even if none of its facts have matching dimension rows.
    """

    def __init__(self, dimensions: Star, folder: str, table: str) -> None:
        super().__init__(dimensions.days.sparkSession, folder)
        self.dimensions = dimensions
        self.published = PublishedTable(self.spark, table)
        self.facts = MergeOnReadTable(
            self.spark, f"{folder}/facts", _FACTS_SCHEMA, _aggregate_latest_facts
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.facts.merge(batch, batch_id)
        self.published.replace(
            named_report(self.dimensions.with_facts(self.facts.read()))
        )

    def result(self) -> DataFrame:
        return self.published.read()


def _aggregate_latest_facts(facts: DataFrame) -> DataFrame:
    return latest_per_report(facts).groupBy(*FINDING_IN_LOAD).agg(*fact_sums())
