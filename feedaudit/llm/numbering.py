"""Assign consecutive row numbers without moving a whole group or table to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedaudit.frames import prepare_lookup, materialize


def with_row_number(
    df: DataFrame, keys: Sequence[str], *order_by: str | Column
) -> DataFrame:
    """Replace the partition id column ``stretch`` with ``number``, a 0-based row number per key.

    A key's rows are sorted by ``order_by`` within each partition, then offset by the key's row
    count in earlier partitions. ``df`` is read twice, so it must be deterministic.
    """
    partition_keys = [*keys, "stretch"]
    running_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("stretch"))
    counts = df.groupBy(*partition_keys).count()
    offsets = counts.select(
        *partition_keys, (running_count - F.col("count")).alias("offset")
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy(*order_by)
    )
    return (
        df.withColumn("number", local_row_number)
        .join(prepare_lookup(offsets), partition_keys)
        .withColumn("number", F.col("offset") + F.col("number") - 1)
        .drop("stretch", "offset")
    )


def with_partition_id(df: DataFrame) -> DataFrame:
    """Add the partition id as ``stretch``, materialized so that retries cannot change it."""
    return materialize(df.withColumn("stretch", F.spark_partition_id()))


def with_global_row_number(df: DataFrame, order_by: str | Column) -> DataFrame:
    """Add ``number``, a global 0-based row number ordered by ``order_by``."""
    return with_row_number(
        with_partition_id(df.repartitionByRange(order_by)), [], order_by
    )
