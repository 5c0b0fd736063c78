"""Streaming jobs that monitor sellout ingestion ahead of the morning audit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedaudit.columns import POS_QTY, POS_SALES
from feedaudit.functions.days import with_parsed_day
from feedaudit.functions.measures import total
from feedaudit.sources.merged import MergeOnReadTable
from feedaudit.streaming.job import StreamJob

_COUNT_COLUMNS = ["row_count", "bad_day_rows", "bad_measure_rows"]
_HOURS_SCHEMA = {
    "client": "string",
    "hour_start": "timestamp_ntz",
    **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
}
_RUNS_SCHEMA = {
    "client": "string",
    "run_id": "bigint",
    "matched": "boolean",
    "config_report_id": "bigint",
    "finished_at": "timestamp_ntz",
    "row_count": "bigint",
    "pos_qty": "double",
}


class HourlyIngestionCounts(StreamJob):
    """Counts total and invalid standardized sellout rows per client and ingestion hour."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.hours = MergeOnReadTable(
            spark, f"{folder}/hours", _HOURS_SCHEMA, self._add_up
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        day_start = F.col("loaded_at").cast("date").cast("timestamp_ntz")
        hour_start = day_start + F.make_dt_interval(hours=F.hour("loaded_at"))
        has_null_measure = F.col(POS_QTY).isNull() | F.col(POS_SALES).isNull()
        counts = batch.groupBy("client", hour_start.alias("hour_start"), "daily").agg(
            F.count("*").alias("row_count"),
            F.count_if(has_null_measure).alias("bad_measure_rows"),
        )
        bad_day_rows = F.when(F.col("daily").isNull(), F.col("row_count")).otherwise(0)
        self.hours.merge(
            with_parsed_day(counts).withColumn("bad_day_rows", bad_day_rows), batch_id
        )

    def result(self) -> DataFrame:
        return self.hours.read()

    @staticmethod
    def _add_up(rows: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        return rows.groupBy("client", "hour_start").agg(*sums)


def union_sellout_and_run_log(sellout: DataFrame, run_log: DataFrame) -> DataFrame:
    """Union standardized sellout rows and run-log entries as input for :class:`RunMatcher`."""
    sellout_events = sellout.dropna(subset=["run_id"]).select(
        "client",
        "run_id",
        F.lit(False).alias("matched"),
        F.lit(1).alias("row_count"),
        F.col(POS_QTY).alias("pos_qty"),
    )
    run_events = run_log.select(
        "client",
        F.col("id").alias("run_id"),
        F.lit(True).alias("matched"),
        F.lit(0).alias("row_count"),
        "config_report_id",
        "finished_at",
    )
    return sellout_events.unionByName(run_events, allowMissingColumns=True)


class RunMatcher(StreamJob):
    """Matches sellout rows to run-log entries, regardless of arrival order.

    A stream-stream join would have to keep every row in state indefinitely. Instead, both sides
    are aggregated into one stored row per run, which is marked matched once its log entry arrives.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.runs = MergeOnReadTable(spark, f"{folder}/runs", _RUNS_SCHEMA, self._fold)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.runs.merge(batch, batch_id)

    def result(self) -> DataFrame:
        return self.runs.read().filter(F.col("row_count") > 0)

    @staticmethod
    def _fold(events: DataFrame) -> DataFrame:
        return events.groupBy("client", "run_id").agg(
            *(
                F.max(name).alias(name)
                for name in ("matched", "config_report_id", "finished_at")
            ),
            F.sum("row_count").alias("row_count"),
            total("pos_qty").alias("pos_qty"),
        )
