"""Feed-level change detection, so that each micro-batch rescores only the affected feeds."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from feedaudit.columns import FEED_KEY, RUN_KEY
from feedaudit.frames import materialize, union_all


class FeedChangeTracker:
    """Tracks the feed runs a job last scored. On startup, all feeds are treated as changed."""

    def __init__(self) -> None:
        self._judged_runs: DataFrame | None = None

    @contextmanager
    def judging(
        self, runs: DataFrame, new_rows: DataFrame | None
    ) -> Iterator[tuple[DataFrame | None, DataFrame]]:
        """Yield the changed feeds (None means all) and the subset of ``runs`` for those feeds.

        A feed has changed if one of its runs appears in ``new_rows``, or if a run was added or
        removed by a late-arriving log entry, a registry update, or a shift in the audit window.
        """
        runs = materialize(runs.select(*RUN_KEY, "provider"))
        previous, self._judged_runs = self._judged_runs, None
        if previous is None:
            yield None, runs
        else:
            changes = [
                runs.unionByName(previous)
                .groupBy(*runs.columns)
                .count()
                .filter("count <> 2")
            ]
            if new_rows is not None:
                changes.append(runs.join(new_rows, RUN_KEY, "left_semi"))
            changed_feeds = materialize(
                union_all(df.select(*FEED_KEY) for df in changes).distinct()
            )
            yield changed_feeds, runs.join(changed_feeds, FEED_KEY, "left_semi")
        self._judged_runs = runs
