"""User-facing audit exports: raw rows, reports, evidence and quarantined rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedaudit.columns import FEED_DAY_KEY, MEASURES, TOTALS
from feedaudit.frames import cluster_by, materialize, stage
from feedaudit.settings import ReportSpec
from feedaudit.sources.csv_files import create_csv_reader, write_csv
from feedaudit.sources.schemas import Schema

REPORT_KEY = {"client_id": "bigint", "provider_id": "bigint", "daily": "string"}
REPORT_SCHEMA = REPORT_KEY | dict.fromkeys(TOTALS, "double")
EVIDENCE_SCHEMA = {
    "report_type": "string",
    "client": "string",
    "provider": "string",
    "run_id": "bigint",
    "daily": "date",
    "store": "string",
    "product": "string",
    **dict.fromkeys(MEASURES, "double"),
}


@dataclass(frozen=True)
class ExportStore:
    """Exports under a root directory. Each has its own subdirectory, overwritten on every write."""

    spark: SparkSession
    folder: str

    def write_raw(
        self, report: ReportSpec, df: DataFrame, with_names: bool = False
    ) -> None:
        """Export extracted rows with their day unparsed; anonymized unless ``with_names``."""
        write_csv(
            df.select(*_build_raw_schema(report, with_names)), self.raw_path(report)
        )

    def read_raw(self, report: ReportSpec, with_names: bool = False) -> DataFrame:
        """Read a raw export. ``with_names`` must match the value it was written with."""
        return create_csv_reader(
            self.spark, _build_raw_schema(report, with_names)
        ).load(self.raw_path(report))

    def raw_path(self, report: ReportSpec) -> str:
        return f"{self.folder}/raw_data_{report.name}"

    def write_report(self, name: str, report_df: DataFrame) -> None:
        """Export a report, sorted by client, provider and day."""
        # Sorting samples its input first, so materialize to avoid computing the report twice.
        materialized_df = materialize(report_df.select(*REPORT_SCHEMA))
        write_csv(materialized_df.orderBy(*REPORT_KEY), self.report_path(name))

    def read_report(self, name: str) -> DataFrame:
        """Read an exported report. Its days are never null, so blanks become empty strings."""
        df = create_csv_reader(self.spark, REPORT_SCHEMA).load(self.report_path(name))
        return df.fillna("", "daily")

    def report_path(self, name: str) -> str:
        return f"{self.folder}/results_{name.lower()}"

    def write_evidence(self, df: DataFrame) -> None:
        """Export detail rows partitioned by report type, keeping each feed day's rows contiguous.

        A day spans multiple files only if it is too large for one task.
        """
        clustered_df = cluster_by(
            stage(df.select(*EVIDENCE_SCHEMA), "evidence"), FEED_DAY_KEY
        )
        write_csv(clustered_df, self.evidence_path, ["report_type"])

    def read_evidence(self) -> DataFrame:
        """Read the exported evidence for all report types."""
        df = create_csv_reader(self.spark, EVIDENCE_SCHEMA).load(self.evidence_path)
        return df.select(*EVIDENCE_SCHEMA)

    @property
    def evidence_path(self) -> str:
        return f"{self.folder}/evidence"

    def set_aside(self, name: str, rejected_df: DataFrame) -> None:
        """Quarantine rows that a job could not process, so they are never silently dropped."""
        rejected_df.write.parquet(self.set_aside_path(name), mode="overwrite")

    def set_aside_path(self, name: str) -> str:
        return f"{self.folder}/set_aside/{name}"


def _build_raw_schema(report: ReportSpec, with_names: bool) -> Schema:
    name_columns = {"client": "string", "provider": "string"} if with_names else {}
    return name_columns | {"daily": "string"} | dict.fromkeys(report.kpis, "double")
