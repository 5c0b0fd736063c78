"""Tests for contiguous row numbering across partitions."""

from pyspark.sql import functions as F

from feedaudit.llm.numbering import (
    with_partition_id,
    with_row_number,
    with_global_row_number,
)
from tests.llm.support import table


def test_duplicate_rows_get_unique_contiguous_numbers_across_partitions(spark):
    df = table(spark, [("hot",)] * 200 + [("cold",)] * 3, "key string").repartition(7)

    actual = with_row_number(with_partition_id(df), ["key"], "key").collect()

    assert sorted(actual) == [
        *(("cold", n) for n in range(3)),
        *(("hot", n) for n in range(200)),
    ]


def test_global_row_numbers_are_contiguous_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    values = [*range(0, 900, 3), None]
    df = table(spark, [(value,) for value in values[::-1]], "value int")

    actual = with_global_row_number(df, F.asc_nulls_last("value")).collect()

    assert dict(actual) == {
        value: row_number for row_number, value in enumerate(values)
    }
    assert with_global_row_number(df.limit(0), "value").isEmpty()
