"""Tests that merge-on-read upserts scale with batch size and are crash-safe and idempotent."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedaudit.sources.merged import MergeOnReadTable
from feedaudit.sources.storage import Folder
from tests.support import with_failing_column, make_df, jan, collect_sorted_rows

SCHEMA = {"daily": "date", "key": "string", "amount": "bigint"}


def add_up(rows):
    return rows.groupBy("daily", "key").agg(F.sum("amount").alias("amount"))


def list_data_files(table):
    return set(Path(table.folder).glob("*/*.parquet"))


def list_segment_ranges(table):
    return sorted(
        "-".join(path.name.split("-")[1:3]) for path in Path(table.folder).iterdir()
    )


@pytest.fixture
def table(spark, tmp_path):
    totals_table = MergeOnReadTable(spark, str(tmp_path), SCHEMA, add_up, compact_at=3)
    totals_table.merge(
        make_df(spark, SCHEMA, [(jan(1), "a", 1), (jan(2), "a", 1), (jan(2), "b", 1)]),
        0,
    )
    return totals_table


@pytest.fixture
def delivery(spark):
    return make_df(spark, SCHEMA, [(jan(2), "a", 10), (jan(3), "a", 10)])


EXPECTED_MERGED_ROWS = [
    (jan(1), "a", 1),
    (jan(2), "a", 11),
    (jan(2), "b", 1),
    (jan(3), "a", 10),
]


def test_merge_is_idempotent(table, delivery):
    table.merge(delivery, 1)
    table.merge(delivery, 1)
    table.merge(delivery.limit(0), 2)

    assert collect_sorted_rows(table.read()) == EXPECTED_MERGED_ROWS


def test_merge_does_not_read_or_rewrite_existing_files(spark, table, delivery):
    existing_files = list_data_files(table)
    for file in existing_files:
        file.write_text("made unreadable by the test")

    table.merge(delivery, 1)

    assert existing_files and existing_files < list_data_files(table)
    assert collect_sorted_rows(
        spark.read.parquet(*map(str, list_data_files(table) - existing_files))
    ) == collect_sorted_rows(delivery)


def test_merge_handles_extreme_dates(spark, table):
    days = [date.min, date(1582, 10, 10), date.max]
    df = make_df(spark, SCHEMA, [(day, "odd", 1) for day in days])

    table.merge(df, 1)
    table.merge(df, 2)

    assert collect_sorted_rows(table.read().filter("key = 'odd'")) == [
        (day, "odd", 2) for day in days
    ]


def test_compacts_only_segments_of_similar_age(table, delivery):
    for batch_id in range(1, 7):
        table.merge(delivery, batch_id)

    assert list_segment_ranges(table) == ["0-6"]
    table.merge(delivery, 7)
    table.merge(delivery, 8)
    assert list_segment_ranges(table) == ["0-6", "7-7", "8-8"]
    assert collect_sorted_rows(table.read(), "amount") == [(1,), (1,), (80,), (81,)]


def test_failed_write_leaves_table_unchanged(table, delivery):
    before = collect_sorted_rows(table.read())
    with pytest.raises(Exception, match="power cut"):
        table.merge(with_failing_column(delivery, "amount"), 1)
    assert collect_sorted_rows(table.read()) == before

    table.merge(delivery, 1)
    assert collect_sorted_rows(table.read()) == EXPECTED_MERGED_ROWS


@pytest.mark.parametrize("cut_off", ["deliveries-2-2", "deliveries-0-2"])
def test_interrupted_merge_or_compaction_is_safe_to_retry(
    table, delivery, monkeypatch, cut_off
):
    original_mark = Folder.mark

    def failing_mark(folder, name):
        if Path(folder.path).name.startswith(cut_off):
            raise OSError
        original_mark(folder, name)

    table.merge(delivery.limit(0), 1)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "mark", failing_mark)
        table.merge(delivery, 2)

    reopened_table = replace(table)
    reopened_table.merge(delivery, 2)
    reopened_table.merge(delivery.limit(0), 3)

    assert collect_sorted_rows(reopened_table.read()) == EXPECTED_MERGED_ROWS
