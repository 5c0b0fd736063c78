"""Access to an audit's input tables by name."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from feedaudit.sources.schemas import SCHEMAS, Schema, to_ddl
from feedaudit.sources.storage import Folder

# The daily audit does not need these. If one is missing, a job fails only when it references it.
_OPTIONAL_COLUMNS = {"store", "product", "loaded_at"}


class MissingColumnsError(ValueError):
    """Raised when a stored table is missing required columns."""


@dataclass(frozen=True)
class SourceTables:
    """Tables stored as ``<folder>/<name>.parquet``, each a file or a (partitioned) directory."""

    spark: SparkSession
    folder: str
    replacements: Mapping[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.replacements:
            return self.replacements[name]
        path = self.path(name)
        return self.spark.read.schema(
            to_ddl(_resolve_schema(self.spark, name, path))
        ).parquet(path)

    def path(self, name: str) -> str:
        """Return the storage path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def replacing(self, **overrides: DataFrame) -> "SourceTables":
        """Return a copy with the named tables overridden, e.g. by DataFrames from a database."""
        return replace(self, replacements={**self.replacements, **overrides})


def read_table_stream(
    spark: SparkSession, name: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files of table ``name`` as they arrive anywhere under ``path``."""
    schema = _resolve_schema(spark, name, path)
    reader = spark.readStream.schema(to_ddl(schema)).option("recursiveFileLookup", True)
    # By default Spark skips a file whose timestamp is a week older than the newest it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _resolve_schema(spark: SparkSession, name: str, path: str) -> Schema:
    """Return the declared columns present in the files. Spark would read missing ones as null."""
    folder = Folder(spark, path)
    declared_schema = SCHEMAS[name]
    file_columns = folder.parquet_columns() if folder.exists() else None
    if file_columns is None:
        return declared_schema
    if missing := [
        column
        for column in declared_schema
        if column not in file_columns | _OPTIONAL_COLUMNS
    ]:
        raise MissingColumnsError(
            f"{name} in {path} has no column {', '.join(missing)}"
        )
    return {
        column: data_type
        for column, data_type in declared_schema.items()
        if column in file_columns
    }
