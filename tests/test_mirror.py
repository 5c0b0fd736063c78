"""Tests for syncing a mirror of the detail tables with their sources."""

from math import nan
from pathlib import Path

import pytest

from feedaudit import Audit, SourceTables
from feedaudit.jobs.mirror import SourceMirror
from feedaudit.sources.storage import Folder
from tests.support import (
    WINDOW,
    assert_same_rows,
    make_detail_row,
    jan,
    make_single_client_tables,
    collect_sorted_rows,
    series,
    write_tables,
)

UNCHANGED_ROWS = [
    *series(10, 10, 10, 10, 20),
    make_detail_row(None, nan, run=9, store=None),
]
TABLES_BEFORE = make_single_client_tables(
    sellout_detail=[
        *UNCHANGED_ROWS,
        *[make_detail_row(10, 1, run=3)] * 2,
        make_detail_row(10, 1, run=None),
    ],
    inventory_detail=[
        *series(8, 8, run=2),
        make_detail_row(10, 1, run=4, store="x", product=None),
    ],
)
TABLES_AFTER = make_single_client_tables(
    sellout_detail=[
        *UNCHANGED_ROWS,
        *[make_detail_row(10, 1, run=3)] * 5,
        make_detail_row(10, 1, run=5),
    ],
    inventory_detail=[
        *series(8, 9, run=2),
        make_detail_row(10, 1, run=4, store=None, product="x"),
    ],
)


@pytest.fixture
def sources(spark, tmp_path):
    source_dirs = (
        write_tables(tmp_path / str(i), **tables)
        for i, tables in enumerate([TABLES_BEFORE, TABLES_AFTER])
    )
    return [SourceTables(spark, source_dir) for source_dir in source_dirs]


@pytest.fixture
def mirror(spark, sources, tmp_path):
    source_mirror = SourceMirror(spark, str(tmp_path / "copy"))
    source_mirror.sync(sources[0])
    return source_mirror


def assert_mirror_matches(mirror, source_tables):
    for name, mirrored_df in mirror.tables().items():
        assert mirrored_df.dtypes == source_tables[name].dtypes
        assert_same_rows(mirrored_df.collect(), source_tables[name].collect())


def test_sync_counts_duplicates_and_writes_only_changed_runs(
    spark, mirror, sources, tmp_path
):
    files_before = set(Path(tmp_path, "copy").rglob("*.parquet"))

    changes_df = mirror.sync(sources[1])

    assert collect_sorted_rows(changes_df) == [
        ("INVENTORY", "ACME", 2, 2, 1, 1, 2),
        ("INVENTORY", "ACME", 4, 1, 1, 1, 1),
        ("SELLOUT", "ACME", None, 1, 0, 1, 0),
        ("SELLOUT", "ACME", 3, 2, 3, 0, 5),
        ("SELLOUT", "ACME", 5, 0, 1, 0, 1),
    ]
    assert_mirror_matches(mirror, sources[1])
    files_after = set(Path(tmp_path, "copy").rglob("*.parquet"))
    written_df = spark.read.parquet(*map(str, files_after - files_before))
    assert written_df.filter("historical_execution_result_id IN (1, 9)").isEmpty()

    assert mirror.sync(sources[1]).isEmpty()
    assert set(Path(tmp_path, "copy").rglob("*.parquet")) == files_after


def test_failed_sync_preserves_previous_snapshot_for_audits(
    mirror, sources, monkeypatch
):
    def raise_os_error(*_):
        raise OSError

    monkeypatch.setattr(Folder, "mark", raise_os_error)
    with pytest.raises(OSError):
        mirror.sync(sources[1])

    assert_mirror_matches(mirror, sources[0])
    audit = Audit(sources[1].replacing(**mirror.tables()), WINDOW)
    assert collect_sorted_rows(audit.flagged_days, "daily") == [(jan(14),)]


def test_reading_unsynced_mirror_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        SourceMirror(spark, str(tmp_path)).tables()
