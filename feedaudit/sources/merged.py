"""Upserts into plain Parquet, which has no native ``MERGE``."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedaudit.frames import SparseLookup, repartition_by_keys, union_all
from feedaudit.sources.schemas import Schema, conform_to_schema, to_ddl
from feedaudit.sources.storage import Folder, no_rows

_COMPLETION_MARKER = "_complete"


class _Segment(NamedTuple):
    """A directory containing the merged rows of deliveries ``first`` through ``last``.

    Each write ``attempt`` uses its own directory, so nothing is ever overwritten.
    """

    first: int
    last: int
    attempt: str


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table that appends each delivery as a reduced segment and merges segments on read.

    An append reads no stored rows, so its cost depends only on the delivery's size. To limit read
    amplification, ``compact_at`` segments of similar age are periodically compacted into one. Each
    row is rewritten a logarithmic number of times.

    A segment is visible only once it has a completion marker, so interrupted writes have no effect.
    Concurrent writers are not supported.

    Attributes:
        combine: reduce function that returns the rows to keep. It must be associative: reducing
            incrementally must give the same result as reducing all rows at once.
        within: grouping columns; only rows with equal values are combined. If set, readers shuffle
            only the groups that span multiple segments and pass the rest through unchanged.
    """

    spark: SparkSession
    folder: str
    schema: Schema
    combine: Callable[[DataFrame], DataFrame] = lambda df: df
    compact_at: int = 8
    within: Sequence[str] = ()
    _own_parts: set[_Segment] = field(default_factory=set, init=False, repr=False)

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the table. ``key_filter`` may drop entire keys before their rows are merged."""
        return self._combined(self._parts(), key_filter)

    def next_delivery(self) -> int:
        """Return the lowest ID available for a new delivery."""
        return max((segment.last + 1 for segment in self._parts()), default=0)

    def merge(self, df: DataFrame, delivery_id: int, reduced: bool = False) -> None:
        """Merge ``df`` idempotently. Delivery IDs must increase; a replayed ID is ignored.

        Set ``reduced`` to skip ``combine`` when it would leave ``df`` unchanged.
        """
        if delivery_id < self.next_delivery():
            return
        df = conform_to_schema(df, self.schema)
        self._write(df if reduced else self.combine(df), delivery_id, delivery_id)
        while (
            len(latest_segments := self._parts()[-self.compact_at :]) == self.compact_at
        ):
            first_id = latest_segments[0].first
            last_id = latest_segments[-1].last
            if 2 * (latest_segments[0].last - first_id + 1) > last_id - first_id + 1:
                break
            self._write(self._combined(latest_segments), first_id, last_id)
            for segment in self._own_parts.intersection(latest_segments):
                self._folder_of(segment).remove()
                self._own_parts.remove(segment)

    def _parts(self) -> list[_Segment]:
        """List the committed segments not superseded by compaction, oldest first."""
        dir_names = Folder(self.spark, self.folder).holding(_COMPLETION_MARKER)
        fields = (name.split("-") for name in dir_names)
        committed = (
            _Segment(int(first), int(last), attempt)
            for _, first, last, attempt in fields
        )
        segments: list[_Segment] = []
        for segment in sorted(
            committed, key=lambda segment: (segment.first, -segment.last)
        ):
            if not segments or segment.first > segments[-1].last:
                segments.append(segment)
        return segments

    def _combined(
        self, segments: Sequence[_Segment], key_filter: Callable = lambda df: df
    ) -> DataFrame:
        if not segments:
            return no_rows(self.spark, self.schema)
        df = key_filter(self._stored(segments))
        if len(segments) == 1:
            return conform_to_schema(df, self.schema)
        if not self.within:
            return conform_to_schema(self.combine(df), self.schema)
        group_key = F.struct(*self.within).alias("_group")
        tagged_df = union_all(
            self._stored([s]).withColumn("_part", F.lit(s.first)) for s in segments
        )
        spans_segments = (F.min("_part") < F.max("_part")).alias("_several")
        overlap_keys_df = (
            tagged_df.groupBy(*self.within)
            .agg(spans_segments)
            .filter("_several")
            .select(group_key)
        )
        overlap_lookup, df = SparseLookup(overlap_keys_df, ["_group"]), df.select(
            "*", group_key
        )
        merged_df = self.combine(
            repartition_by_keys(overlap_lookup.matching(df).drop("_group"), self.within)
        )
        return union_all(
            conform_to_schema(subset_df, self.schema)
            for subset_df in (merged_df, overlap_lookup.others(df))
        )

    def _stored(self, segments: Sequence[_Segment]) -> DataFrame:
        paths = (self._folder_of(segment).path for segment in segments)
        return self.spark.read.schema(to_ddl(self.schema)).parquet(*paths)

    def _write(self, df: DataFrame, first_id: int, last_id: int) -> None:
        segment = _Segment(first_id, last_id, uuid.uuid4().hex)
        folder = self._folder_of(segment)
        conform_to_schema(df, self.schema).write.parquet(folder.path)
        folder.mark(_COMPLETION_MARKER)
        self._own_parts.add(segment)

    def _folder_of(self, segment: _Segment) -> Folder:
        return Folder(
            self.spark, f"{self.folder}/deliveries-{'-'.join(map(str, segment))}"
        )
