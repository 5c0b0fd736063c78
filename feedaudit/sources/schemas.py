"""Declared schemas of the input tables. Columns are resolved by name, with no schema inference."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedaudit.columns import SOURCE_RUN_ID, TOTALS

Schema = Mapping[str, str]
"""Column names, in order, with their Spark SQL types."""

_DETAIL_KEYS = {"client": "string", SOURCE_RUN_ID: "bigint", "daily": "string"}
_SELLOUT_MEASURES = {"pos_qty": "double", "pos_sales": "double"}
_INVENTORY_MEASURES = {"curr_on_hand_qty": "double"}
_ITEM_COLUMNS = {"store": "string", "product": "string", "loaded_at": "timestamp_ntz"}

SCHEMAS: Mapping[str, Schema] = {
    "sellout_detail": _DETAIL_KEYS | _SELLOUT_MEASURES | _ITEM_COLUMNS,
    "inventory_detail": _DETAIL_KEYS | _INVENTORY_MEASURES | _ITEM_COLUMNS,
    "rescrape_detail": {
        "client": "string",
        "report_type": "string",
        "provider": "string",
        "daily": "string",
        "attempt": "int",
        **_SELLOUT_MEASURES,
        **_INVENTORY_MEASURES,
        **_ITEM_COLUMNS,
    },
    "trial_detail": {
        **dict.fromkeys(["client", "report_type", "provider", "daily"], "string"),
        **_SELLOUT_MEASURES,
        **_INVENTORY_MEASURES,
        **dict.fromkeys(["store", "product"], "string"),
    },
    "scrape_runs": {
        "client": "string",
        "id": "bigint",
        "config_report_id": "bigint",
        "report_start_date": "date",
        "report_end_date": "date",
        "finished_at": "timestamp_ntz",
    },
    "feed_registry": {
        "client": "string",
        "report_type": "string",
        "provider": "string",
        "config_report_id": "bigint",
    },
    "client_roster": {
        "client": "string",
        "client_id": "bigint",
        "active": "boolean",
        "source_host": "string",
    },
    "provider_ids": {"provider": "string", "provider_id": "bigint"},
    "report_ids": {"report_type": "string", "report_id": "bigint"},
    "stored_indicators": {
        "id": "bigint",
        "client_id": "bigint",
        "report_id": "bigint",
        "provider_id": "bigint",
        "execution_id": "bigint",
        "daily_id": "bigint",
        **dict.fromkeys(TOTALS, "double"),
    },
    "stored_days": {
        "daily_id": "bigint",
        "daily": "string",
        "daily_year": "int",
        "daily_month": "int",
        "daily_day": "int",
    },
    "stored_clients": {"client_id": "bigint", "client": "string"},
    "stored_providers": {"provider_id": "bigint", "provider": "string"},
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers and ``CREATE TABLE``."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    return df.select(
        *(F.col(name).cast(data_type).alias(name) for name, data_type in schema.items())
    )
