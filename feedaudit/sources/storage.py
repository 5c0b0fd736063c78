"""Writers for tables updated in place: published tables and partitioned Parquet directories."""

import uuid
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedaudit.sources.schemas import Schema, to_ddl


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database in the session's catalog if it does not exist."""
    statement = f"CREATE DATABASE IF NOT EXISTS {name}"
    if location is None:
        spark.sql(statement)
    else:
        spark.sql(statement + " LOCATION {location}", location=location)


class PublishedTable:
    """A catalog table updated by full refresh. It is created once, so its grants are preserved.

    Each version is written to a new directory before the table location is switched to it. If a
    write fails, readers still see the previous version.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.name = name
        self._own_versions: list[Folder] = []

    def read(self) -> DataFrame:
        """Read the current version."""
        return self.spark.table(self.name)

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``, which may itself read from this table."""
        catalog = self.spark.catalog
        database, _, table = self.name.rpartition(".")
        database_uri = catalog.getDatabase(
            database or catalog.currentDatabase()
        ).locationUri
        version = Folder(
            self.spark, f"{database_uri}/{table.strip('`')}.versions/{uuid.uuid4().hex}"
        )
        if catalog.tableExists(self.name):
            schema = self.read().schema
            df.select(*schema.names).to(schema).write.parquet(version.path)
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {{path}}", path=version.path
            )
        else:
            df.write.parquet(version.path)
            catalog.createTable(
                self.name, version.path, "parquet", df.schema.toNullable()
            )
        catalog.refreshTable(self.name)

        # Delete old versions written by this instance, keeping the previous one for running queries.
        self._own_versions.append(version)
        if len(self._own_versions) > 2:
            self._own_versions.pop(0).remove()


def publish_table(df: DataFrame, table_name: str) -> None:
    """Replace the contents of a :class:`PublishedTable` with ``df``."""
    PublishedTable(df.sparkSession, table_name).replace(df)


def write_new_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table to a path that must not exist yet, and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite the partitions present in ``df``, leaving all others unchanged."""
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._java = spark._jvm
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._to_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._files.exists(self._to_path(self.path))

    def names(self, pattern: str) -> list[str]:
        """List the names of entries that match a glob pattern."""
        matches = self._files.globStatus(self._entry(pattern)) or []
        return [match.getPath().getName() for match in matches]

    def holding(self, name: str) -> list[str]:
        """List the names of subdirectories that contain an entry called ``name``."""
        matches = self._files.globStatus(self._entry(f"*/{name}")) or []
        return [match.getPath().getParent().getName() for match in matches]

    def parquet_columns(self) -> set[str] | None:
        """Return the lowercased columns of the first Parquet file at or below this path, if any.

        Includes partition columns. Unlike schema inference, this does not trigger a Spark job.
        """
        root = self._files.makeQualified(self._to_path(self.path))
        files = self._files.listFiles(root, True)
        while files.hasNext():
            status = files.next()
            path_parts = (
                status.getPath().toString().removeprefix(root.toString()).split("/")
            )
            if not any(part.startswith(("_", ".")) for part in path_parts):
                partition_cols = [
                    part.partition("=")[0] for part in path_parts[:-1] if "=" in part
                ]
                return {
                    name.lower()
                    for name in [*partition_cols, *self._footer_columns(status)]
                }
        return None

    def make(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._to_path(self.path))

    def remove(self) -> None:
        """Delete the directory recursively. Use only on paths the current job named and created."""
        self._files.delete(self._to_path(self.path), True)

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        self._files.create(self._entry(name)).close()

    def rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"Cannot rename {name} to {new_name} in {self.path}")

    def _entry(self, name: str):
        return self._to_path(self.path, name)

    def _footer_columns(self, status) -> list[str]:
        parquet = self._java.org.apache.parquet.hadoop
        input_file = parquet.util.HadoopInputFile.fromStatus(
            status, self._files.getConf()
        )
        with closing(parquet.ParquetFileReader.open(input_file)) as reader:
            return [
                field.getName()
                for field in reader.getFileMetaData().getSchema().getFields()
            ]


def read_parquet_or_empty(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if ``path`` does not exist."""
    if not Folder(spark, path).exists():
        return no_rows(spark, schema)
    return spark.read.schema(to_ddl(schema)).parquet(path).select(*schema)


def no_rows(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_columns = (
        F.lit(None).cast(data_type).alias(name) for name, data_type in schema.items()
    )
    return spark.range(0).select(*null_columns).limit(0)
