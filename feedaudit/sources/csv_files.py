"""CSV reading and writing in a single dialect (RFC 4180 quoting, UTF-8, a header row).

Whitespace, quotes and line breaks survive a round trip. Empty strings are read back as null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from feedaudit.sources.schemas import Schema, to_ddl

_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_WRITE_OPTIONS = {
    # Multiline CSV is not splittable (one task reads each file), so limit the file size.
    "maxRecordsPerFile": 2_000_000,
    "partitionOverwriteMode": "static",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the export at ``path``. If ``df`` is sorted, file names follow its sort order."""
    writer = df.write.options(**_DIALECT_OPTIONS, **_WRITE_OPTIONS)
    writer.partitionBy(*partition_by).csv(path, mode="overwrite")


def create_csv_reader(spark: SparkSession, schema: Schema) -> DataFrameReader:
    """Create a reader that fails on a header mismatch, a malformed value or an unreadable file."""
    return (
        spark.read.format("csv")
        .schema(to_ddl(schema))
        .options(
            **_DIALECT_OPTIONS, multiLine=True, mode="FAILFAST", enforceSchema=False
        )
        .options(ignoreCorruptFiles=False, ignoreMissingFiles=False)
    )
