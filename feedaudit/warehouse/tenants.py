"""Per-client star schemas, stored separately to allow folder-level access control.

``<folder>/client_id=<id>`` contains one client's full star schema and no other client's data. Each
dimension has only a few rows per client, so dimensions share the fact files to avoid quadrupling
the number of small files. The ``table_name`` column identifies each row's table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedaudit.frames import cluster_by, materialize, union_all
from feedaudit.sources.schemas import to_ddl
from feedaudit.warehouse.star import (
    CLIENTS,
    DAYS,
    INDICATORS,
    PROVIDERS,
    Star,
    StarTable,
)

_TABLES = (INDICATORS, DAYS, CLIENTS, PROVIDERS)
_SCHEMA = to_ddl(
    {"table_name": "string"}
    | {name: dtype for t in _TABLES for name, dtype in t.schema.items()}
)


def write_client_stars(star: Star, folder: str) -> None:
    """Write each client's facts and only the dimension rows they reference to a new folder."""

    def get_referenced_rows(table: StarTable) -> DataFrame:
        referenced_keys = star.facts.select(
            *dict.fromkeys(["client_id", table.key])
        ).distinct()
        return _with_table_name(
            referenced_keys.join(star.dimensions[table], table.key), table
        )

    dimensions = materialize(
        union_all(map(get_referenced_rows, star.dimensions), allow_missing=True)
    )
    rows = union_all(
        [_with_table_name(star.facts, INDICATORS), dimensions], allow_missing=True
    )
    cluster_by(rows, ["client_id"]).write.parquet(folder, partitionBy="client_id")


def read_client_star(spark: SparkSession, folder: str, client_id: int) -> Star:
    """Read one client's star schema, accessing only that client's partition."""
    rows = spark.read.schema(_SCHEMA).parquet(f"{folder}/client_id={client_id:d}")
    rows = rows.withColumn("client_id", F.lit(client_id).cast("bigint"))
    return Star(
        *(rows.filter(_is_from_table(table)).select(*table.schema) for table in _TABLES)
    )


def describe_client_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per exported client with its name, table row counts and latest execution."""
    rows = spark.read.schema(_SCHEMA).parquet(folder)
    return rows.groupBy("client_id").agg(
        F.max("client").alias("client"),
        F.count_if(_is_from_table(INDICATORS)).alias("fact_rows"),
        F.count_if(_is_from_table(DAYS)).alias("day_rows"),
        F.count_if(_is_from_table(PROVIDERS)).alias("provider_rows"),
        F.max("execution_id").alias("latest_execution_id"),
    )


def _with_table_name(rows: DataFrame, table: StarTable) -> DataFrame:
    return rows.withColumn("table_name", F.lit(table.name))


def _is_from_table(table: StarTable) -> Column:
    return F.col("table_name") == table.name
