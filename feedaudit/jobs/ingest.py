"""Ingest per-client sources into the single table that audits read."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedaudit.columns import SOURCE_RUN_ID
from feedaudit.frames import cluster_by, stage
from feedaudit.functions.measures import finite_or_null, total
from feedaudit.settings import ReportSpec
from feedaudit.sources.storage import write_new_parquet
from feedaudit.sources.tables import SourceTables
from feedaudit.sources.tenants import read_tenant_sources


def combine_tenant_sources(
    sources: DataFrame, host_dirs: Mapping[str, str], report: ReportSpec, data_dir: str
) -> DataFrame:
    """Write all sources to the report's detail table in ``data_dir``. The table must not exist yet.

    Files are sorted by run and client so that audits can skip files from older runs.
    Returns per-client control totals from the written table, to reconcile against the sources.
    """
    path = SourceTables(sources.sparkSession, data_dir).path(report.table)
    staged_df = stage(read_tenant_sources(sources, host_dirs, report), "ingest")
    written_df = write_new_parquet(
        cluster_by(staged_df, [SOURCE_RUN_ID, "client"]), path
    )
    sums = (
        total(finite_or_null(name)).alias(name) for name in report.measures.values()
    )
    return written_df.groupBy("client", "source_host").agg(
        F.count("*").alias("row_count"), *sums
    )
