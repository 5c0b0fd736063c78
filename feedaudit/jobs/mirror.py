"""A synced mirror of the detail tables, for sources under too much load to audit directly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedaudit.columns import RUN_KEY, SOURCE_RUN_ID
from feedaudit.frames import (
    SparseLookup,
    materialize,
    repartition_by_keys,
    stage,
    union_all,
)
from feedaudit.functions.names import content_hash
from feedaudit.settings import REPORTS, ReportSpec
from feedaudit.sources.merged import MergeOnReadTable
from feedaudit.sources.schemas import SCHEMAS, conform_to_schema
from feedaudit.sources.storage import no_rows
from feedaudit.sources.tables import SourceTables

_ROW_SCHEMA = {"report_type": "string"} | {
    name: dtype for report in REPORTS for name, dtype in SCHEMAS[report.table].items()
}
# A run whose rows have all been deleted is stored as a single tombstone row.
_STORED_SCHEMA = _ROW_SCHEMA | {"version": "bigint", "emptied": "boolean"}


class SourceMirror:
    """A single-directory mirror that tracks late-arriving rows and days deleted by regeneration.

    A sync compares row counts and checksums per run without shuffling the detail rows. Changed runs
    are rewritten in full as a new version, which supersedes earlier versions on read. All report
    types are updated in a single write, so a failed sync leaves the mirror unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        reports: Sequence[ReportSpec] = REPORTS,
    ) -> None:
        self.reports = reports
        self._table = MergeOnReadTable(
            spark, table_dir, _STORED_SCHEMA, _get_latest_versions
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the mirrored tables with their source schemas, for ``SourceTables.replacing``."""
        if self._table.next_delivery() == 0:
            raise FileNotFoundError(f"No copy has been synced to {self._table.folder}")
        df = self._rows()
        return {
            report.table: df.filter(df.report_type == report.name).select(
                *SCHEMAS[report.table]
            )
            for report in self.reports
        }

    def sync(self, sources: SourceTables) -> DataFrame:
        """Update the mirror to match the sources, including duplicates. Sources are not modified.

        Returns ``rows_before``, ``rows_inserted``, ``rows_deleted`` and ``rows_after`` (read back
        after writing) for each changed run. A client's rows with a null run id count as one run.
        """
        source_df = self._source_rows(sources)
        version = self._table.next_delivery()
        if version == 0:
            return self._first_copy(source_df)

        mirror_df = self._rows()
        changed_runs = SparseLookup(_find_changed_runs(mirror_df, source_df), ["run"])
        staged_df = stage(_filter_by_runs(source_df, changed_runs), "changed-runs")
        changes = materialize(
            _diff_rows(_filter_by_runs(mirror_df, changed_runs), staged_df)
        )
        if not changes.isEmpty():
            empty_runs = changes.filter(
                "rows_before + rows_inserted = rows_deleted"
            ).select("run.*")
            tombstones = empty_runs.withColumnRenamed("run_id", SOURCE_RUN_ID)
            updates_df = union_all(
                [staged_df, tombstones.withColumn("emptied", F.lit(True))],
                allow_missing=True,
            )
            self._table.merge(
                updates_df.withColumn("version", F.lit(version)), version, reduced=True
            )

        after_counts = (
            _filter_by_runs(self._rows(), changed_runs)
            .groupBy(_run_key_struct())
            .count()
            .toDF("run", "rows_after")
        )
        counts = changes.join(after_counts, "run", "left").fillna(0, "rows_after")
        return counts.select("run.*", *counts.columns[1:])

    def _first_copy(self, rows: DataFrame) -> DataFrame:
        """Run the initial load, storing all rows as read and counting them as inserts."""
        self._table.merge(
            rows.selectExpr("*", "0 AS version", "NULL AS emptied"), 0, reduced=True
        )
        row_count = F.col("count")
        zero = F.lit(0).cast("bigint")
        run_counts = self._rows().groupBy(_run_key_struct()).count()
        return run_counts.select(
            "run.*",
            zero.alias("rows_before"),
            row_count.alias("rows_inserted"),
            zero.alias("rows_deleted"),
            row_count.alias("rows_after"),
        )

    def _rows(self) -> DataFrame:
        is_mirrored = F.col("report_type").isin(
            [report.name for report in self.reports]
        )
        return (
            self._table.read()
            .filter(is_mirrored & F.col("emptied").isNull())
            .select(*_ROW_SCHEMA)
        )

    def _source_rows(self, sources: SourceTables) -> DataFrame:
        report_dfs = (
            sources[report.table]
            .select(*SCHEMAS[report.table])
            .withColumn("report_type", F.lit(report.name))
            for report in self.reports
        )
        df = union_all(
            [no_rows(sources.spark, _ROW_SCHEMA), *report_dfs], allow_missing=True
        )
        return conform_to_schema(df, _ROW_SCHEMA)


def _run_key_struct() -> Column:
    """Return the run key as a struct, which makes run id comparisons null-safe."""
    return F.struct(*RUN_KEY[:2], F.col(SOURCE_RUN_ID).alias("run_id")).alias("run")


def _filter_by_runs(rows: DataFrame, runs: SparseLookup) -> DataFrame:
    return runs.matching(rows.select("*", _run_key_struct())).drop("run")


def _union_with_sign(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return old_df.withColumn("sign", F.lit(-1)).unionByName(
        new_df.withColumn("sign", F.lit(1))
    )


def _find_changed_runs(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the runs whose row count or checksum changed.

    The checksum sums 64-bit hashes because duplicate rows would cancel out under XOR.
    """
    checksum_diff = F.sum(
        content_hash(*_ROW_SCHEMA).cast("decimal(20, 0)") * F.col("sign")
    )
    has_changed = (F.sum("sign") != 0) | (checksum_diff != 0)
    runs = (
        _union_with_sign(old_df, new_df)
        .groupBy(_run_key_struct())
        .agg(has_changed.alias("differs"))
    )
    return runs.filter("differs").select("run")


def _diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    net_change = F.col("gained")
    return (
        repartition_by_keys(
            _union_with_sign(old_df, new_df), [*RUN_KEY[:2], SOURCE_RUN_ID, "daily"]
        )
        .groupBy(*_ROW_SCHEMA)
        .agg(
            F.count_if(F.col("sign") < 0).alias("before"), F.sum("sign").alias("gained")
        )
        .groupBy(_run_key_struct())
        .agg(
            F.sum("before").alias("rows_before"),
            F.sum(F.greatest(net_change, F.lit(0))).alias("rows_inserted"),
            F.sum(F.greatest(-net_change, F.lit(0))).alias("rows_deleted"),
        )
        .filter("rows_inserted + rows_deleted > 0")
    )


def _get_latest_versions(rows: DataFrame) -> DataFrame:
    """Return the rows of each run's latest version. Version 0 (initial load) supersedes nothing."""
    updates = rows.filter("version > 0").select(_run_key_struct(), "version").distinct()
    prev_version = F.lag("version", default=0).over(
        Window.partitionBy("run").orderBy("version")
    )
    superseded = SparseLookup(
        updates.select("run", prev_version.alias("version")), ["run", "version"]
    )
    return superseded.others(rows.select("*", _run_key_struct())).drop("run")
