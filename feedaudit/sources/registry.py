"""Reader for feed registries stored as nested configuration rather than as a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedaudit.functions.names import normalize_name

NESTED_SCHEMA = "client string, reports map<string, map<string, bigint>>"


def read_nested_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON lines, one per client, as a ``feed_registry`` table.

    Each line maps report types to providers to config IDs::

        {"client": "acme", "reports": {"SELLOUT": {"CORNER SHOP": 18, "BIG MART": 17}}}
    """
    clients_df = spark.read.json(path, schema=NESTED_SCHEMA, mode="FAILFAST")
    return clients_df.select(
        normalize_name("client").alias("client"),
        F.explode("reports").alias("report_type", "providers"),
    ).select(
        "client",
        "report_type",
        F.explode("providers").alias("provider", "config_report_id"),
    )
