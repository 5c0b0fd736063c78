"""Warehouse implementation backed by Parquet tables in a Spark catalog database."""

import json
import secrets
import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedaudit.frames import cluster_by, materialize, union_all
from feedaudit.session import run_concurrently
from feedaudit.sources.schemas import conform_to_schema, to_ddl
from feedaudit.sources.storage import Folder, create_database
from feedaudit.warehouse.star import (
    INDICATORS,
    LOAD_KEY,
    Load,
    Star,
    StarTable,
    Warehouse,
    build_load_filter,
)

# An append commits every completed file in its staging folder, including files left by a killed
# job. This setting determines the staging folder's id, so each append can use an isolated one.
_STAGING_ID_SETTING = "mapreduce.job.application.attempt.id"


class CatalogWarehouse(Warehouse):
    """Partitions facts by execution and report, so a load never reads or rewrites history.

    New facts are written to a new folder before the partition locations are updated, so a failed
    write leaves the existing facts unchanged.

    Args:
        database: Database name. The database is created along with the first table.
        location: Database location. Defaults to a folder under ``spark.sql.warehouse.dir``.
    """

    def __init__(
        self, spark: SparkSession, database: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self.database = database
        self.location = location

    def exists(self, table: StarTable) -> bool:
        return self.spark.catalog.tableExists(self._name(table))

    def create(self, table: StarTable) -> None:
        if self.exists(table):
            return
        create_database(self.spark, self.database, self.location)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(LOAD_KEY)})" if table == INDICATORS else ""
        )
        columns = to_ddl(table.schema)
        self.spark.sql(
            f"CREATE TABLE {self._name(table)} ({columns}) USING parquet {partition_clause}"
        )

    def drop(self, table: StarTable) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self._name(table)}")

    def read(self, table: StarTable, loads: Sequence[Load] | None = None) -> DataFrame:
        rows = self.spark.table(self._name(table)).select(*table.schema)
        return rows if loads is None else rows.filter(build_load_filter(loads))

    def insert_absent(self, rows: Mapping[StarTable, DataFrame]) -> None:
        def find_missing_rows(table: StarTable) -> DataFrame:
            # Another job may have added files since this session last listed them.
            self._refresh(table)
            new_rows = conform_to_schema(rows[table], table.schema).join(
                self.read(table), table.key, "left_anti"
            )
            return new_rows.select(F.struct("*").alias(table.name))

        def append_missing_rows(table: StarTable) -> None:
            new_rows = missing_rows.filter(F.col(table.name).isNotNull()).select(
                f"{table.name}.*"
            )
            writer = new_rows.write.option(_STAGING_ID_SETTING, secrets.randbits(31))
            writer.parquet(self._folder(table), mode="append")
            self._refresh(table)

        # Check all dimensions in a single pass, since most usually have no new rows.
        missing_rows = materialize(
            union_all(map(find_missing_rows, rows), allow_missing=True)
        )
        counts = missing_rows.agg(*(F.count(table.name) for table in rows)).first()
        tables_to_update = (table for table, count in zip(rows, counts) if count)
        run_concurrently(
            self.spark,
            *(partial(append_missing_rows, table) for table in tables_to_update),
        )

    def replace_facts(self, facts: DataFrame, loads: Sequence[Load]) -> None:
        rows = conform_to_schema(
            facts.withColumn(INDICATORS.key, F.lit(None)), INDICATORS.schema
        )
        self._switch_loads(rows.filter(build_load_filter(loads)), loads)

    def import_star(self, star: Star) -> None:
        """Initialize the warehouse from ``star``. None of its four tables may already exist."""
        source_dfs = {INDICATORS: star.facts, **star.dimensions}
        existing_tables = [table.name for table in source_dfs if self.exists(table)]
        if existing_tables:
            raise ValueError(
                f"{self.database} already has the tables {', '.join(existing_tables)}"
            )

        def populate_table(table: StarTable) -> None:
            table_name = self._name(table)
            rows = (
                cluster_by(star.facts, LOAD_KEY)
                if table == INDICATORS
                else source_dfs[table]
            )
            # insertInto resolves columns by position, and the catalog puts partition columns last.
            rows.select(*self.spark.table(table_name).columns).write.insertInto(
                table_name
            )

        for table in source_dfs:
            self.create(table)
        run_concurrently(
            self.spark, *(partial(populate_table, table) for table in source_dfs)
        )

    def rewrite_loads(self, facts: DataFrame) -> None:
        """Overwrite each load that appears in ``facts`` with those rows, preserving their ids."""
        rows = materialize(conform_to_schema(facts, INDICATORS.schema))
        loads = [Load(*row) for row in rows.select(*LOAD_KEY).distinct().collect()]
        self._switch_loads(cluster_by(rows, LOAD_KEY), loads)

    def _switch_loads(self, facts: DataFrame, loads: Sequence[Load]) -> None:
        if not loads:
            return
        table_name = self._name(INDICATORS)
        version_path = f"{self._folder(INDICATORS)}/versions/{uuid.uuid4().hex}"
        facts.write.parquet(version_path, partitionBy=LOAD_KEY)
        existing_partitions = {
            row[0] for row in self.spark.sql(f"SHOW PARTITIONS {table_name}").collect()
        }
        for load in loads:
            partition = "/".join(
                f"{column}={value:d}" for column, value in load._asdict().items()
            )
            folder = Folder(self.spark, f"{version_path}/{partition}")
            folder.make()
            partition_spec = f"PARTITION ({partition.replace('/', ', ')})"
            action = (
                f"{partition_spec} SET"
                if partition in existing_partitions
                else f"ADD {partition_spec}"
            )
            self.spark.sql(
                f"ALTER TABLE {table_name} {action} LOCATION {{path}}", path=folder.path
            )
        self._refresh(INDICATORS)

    def _folder(self, table: StarTable) -> str:
        description = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self._name(table)} AS JSON"
        )
        return json.loads(description.first()[0])["location"]

    def _refresh(self, table: StarTable) -> None:
        self.spark.catalog.refreshTable(self._name(table))

    def _name(self, table: StarTable) -> str:
        return f"{self.database}.{table.name}"
