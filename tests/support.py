"""Helpers for building small test tables and comparing results."""

import math
import uuid
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from feedaudit import AuditWindow
from feedaudit.columns import SOURCE_RUN_ID
from feedaudit.sources.schemas import SCHEMAS, to_ddl

WINDOW = AuditWindow(date(2024, 1, 31))

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
LINEITEM_SCHEMA = {
    "l_suppkey": "bigint",
    "l_shipdate": "timestamp_ntz",
    "l_quantity": "double",
    "l_extendedprice": "double",
    "l_discount": "double",
}


def jan(day):
    return date(2024, 1, day)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples in schema order or dicts (missing columns become null)."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    fields = [(name, ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(spark, schema, rows):
    """Create a DataFrame. ``schema`` is a column-to-type mapping or an input table name."""
    schema = SCHEMAS[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, schema in {**SCHEMAS, "lineitem": LINEITEM_SCHEMA}.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def make_detail_row(day, quantity, run=1, client="ACME", **overrides):
    """Build a row for any detail table. An integer ``day`` is a day in January 2024."""
    return {
        "client": client,
        SOURCE_RUN_ID: run,
        "daily": f"2024/01/{day:02d}" if isinstance(day, int) else day,
        "pos_qty": quantity,
        "pos_sales": quantity,
        "curr_on_hand_qty": quantity,
        "store": "S1",
        "product": "P1",
        "loaded_at": datetime(2024, 1, 31, 6),
        **overrides,
    }


def make_rescrape_row(day, quantity, attempt, **overrides):
    feed = {"report_type": "SELLOUT", "provider": "SHOP"}
    return make_detail_row(day, quantity, attempt=attempt, **{**feed, **overrides})


def series(*quantities, **overrides):
    """Build one detail row per quantity, on consecutive days from 2024-01-10."""
    return [
        make_detail_row(10 + n, quantity, **overrides)
        for n, quantity in enumerate(quantities)
    ]


def make_trial_series(provider, *quantities):
    """Build one sellout row per quantity for a trial feed, on consecutive days from 2023-10-01."""
    days = (
        f"{date(2023, 10, 1) + timedelta(days=n):%Y/%m/%d}"
        for n in range(len(quantities))
    )
    feed = {"report_type": "SELLOUT", "provider": provider}
    return [
        make_detail_row(day, quantity, **feed)
        for day, quantity in zip(days, quantities)
    ]


def make_single_client_tables(**tables):
    """Build tables for one client and provider, with sellout as run 1 and inventory as run 2."""
    finished_at = datetime(2024, 1, 31, 5)
    return {
        "client_roster": [("Acme", 7, True, "host-a")],
        "feed_registry": [
            ("ACME", "SELLOUT", "SHOP", 1),
            ("ACME", "INVENTORY", "SHOP", 2),
        ],
        "scrape_runs": [
            ("ACME", run, run, jan(10), jan(30), finished_at) for run in (1, 2)
        ],
        "provider_ids": [("SHOP", 3)],
        "report_ids": [("SELLOUT", 1), ("INVENTORY", 2)],
        **tables,
    }


def make_read_only(database):
    """Make the embedded Derby database read-only for the default user and return it."""
    database.execute(
        "CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('derby.database.readOnlyAccessUsers', 'app')"
    )
    return database


def with_failing_column(df, column):
    """Return ``df`` with ``column`` raising "power cut" in every task that evaluates it."""
    is_in_task = F.spark_partition_id() >= 0
    failing_expr = F.when(is_in_task, F.raise_error(F.lit("power cut"))).otherwise(
        F.col(column)
    )
    return df.repartition(1).withColumn(column, failing_expr)


def numpy_fences(values):
    """Compute Tukey's outer fences with NumPy. A non-positive lower fence becomes 1."""
    q1, q3 = np.percentile(values, [25, 75])
    lower = q1 - 3 * (q3 - q1)
    return float(lower if lower > 0 else 1), float(q3 + 3 * (q3 - q1))


def run_sql(data_dir, statement):
    """Run a DuckDB statement on the tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for name in [*SCHEMAS, "lineitem"]:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual, expected):
    """Assert that rows match, including duplicates, ignoring order and floating-point rounding."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sort_rows(rows):
    def sort_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, round(value, 6))
        return (0, 0) if value is None else (1, value)

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
