"""Base class and scheduling helper for streaming jobs."""

import time
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedaudit.settings import business_now


def poll_business_clock(interval: timedelta) -> Iterator[datetime]:
    """Yield the current business time immediately, then after every ``interval``, indefinitely."""
    while True:
        yield business_now()
        time.sleep(interval.total_seconds())


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables in one folder.

    On restart, Spark replays the last uncommitted micro-batch with the same batch id. Every job
    applies batches idempotently, which gives its tables exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that processes available data and stops, or triggers every ``interval``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.apply)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all new data since the last checkpoint, blocking until done."""
        self.start(stream).awaitTermination()

    def follow(self, stream: DataFrame, clock: Iterable[datetime]) -> None:
        """Call :meth:`catch_up` and then :meth:`settle` for each timestamp from ``clock``."""
        for now in clock:
            self.catch_up(stream)
            self.settle(now)

    def settle(self, now: datetime) -> None:
        """Run scheduled work due at ``now``, even if no new files arrived. No-op by default."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last micro-batch."""
