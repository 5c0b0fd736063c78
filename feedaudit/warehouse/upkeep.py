"""Warehouse maintenance: detect and repair inconsistencies from failed or retried loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedaudit.frames import materialize, union_all
from feedaudit.sources.storage import no_rows
from feedaudit.warehouse.catalog import CatalogWarehouse
from feedaudit.warehouse.star import (
    FACT_COLUMNS,
    INDICATORS,
    LOAD_KEY,
    TABLES,
    Star,
    Warehouse,
)


def count_table_rows(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return whether each of the six tables exists (``present``) and its current row count."""
    row_counts = []
    for table in TABLES:
        exists = warehouse.exists(table)
        rows = warehouse.read(table) if exists else no_rows(spark, table.schema)
        labels = F.lit(table.name).alias("table_name"), F.lit(exists).alias("present")
        row_counts.append(rows.agg(*labels, F.count("*").alias("rows")))
    return materialize(union_all(row_counts))


def find_missing_dimension_rows(star: Star) -> DataFrame:
    """Return foreign keys with no dimension row, and the number of orphaned facts for each."""
    foreign_keys = (
        F.struct(F.lit(table.name).alias("table_name"), F.col(table.key).alias("id"))
        for table in star.dimensions
    )
    referenced_keys = (
        star.facts.select("execution_id", F.inline(F.array(*foreign_keys)))
        .groupBy("table_name", "id")
        .agg(
            F.count("*").alias("fact_rows"),
            F.min("execution_id").alias("first_execution_id"),
            F.max("execution_id").alias("last_execution_id"),
        )
    )
    dimension_keys = union_all(
        rows.select(F.lit(table.name).alias("table_name"), F.col(table.key).alias("id"))
        for table, rows in star.dimensions.items()
    )
    return referenced_keys.join(dimension_keys, ["table_name", "id"], "left_anti")


def deduplicate_imported_facts(warehouse: CatalogWarehouse) -> None:
    """Deduplicate imported facts that differ only in ``id``, keeping the lowest id.

    Only loads containing duplicates are rewritten. Facts without an id were loaded by this library,
    whose retries are idempotent, so identical rows among them are separate findings and are kept.
    """
    facts = warehouse.read(INDICATORS)
    has_id = F.col("id").isNotNull()
    deduplicated = materialize(
        facts.filter(has_id)
        .groupBy(*FACT_COLUMNS)
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    affected_loads = (
        deduplicated.filter(F.col("copies") > 1).select(*LOAD_KEY).distinct()
    )
    retained_facts = deduplicated.drop("copies").unionByName(facts.filter(~has_id))
    warehouse.rewrite_loads(retained_facts.join(affected_loads, LOAD_KEY, "left_semi"))
