"""Tests for shuffles and sorts when the run and day tables are too large to broadcast."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from feedaudit import SourceTables
from feedaudit.frames import BROADCAST_BYTES_SETTING, SparseLookup
from feedaudit.jobs.mirror import SourceMirror
from feedaudit.models.symptoms import day_symptoms
from feedaudit.plans import PLANS, learning
from feedaudit.plans.sandbox import create_audit
from feedaudit.plans.sql import get_sql
from tests.support import (
    assert_same_rows,
    make_single_client_tables,
    collect_sorted_rows,
    run_sql,
    series,
    write_tables,
)


@pytest.fixture(autouse=True)
def no_broadcast(configure):
    configure(
        {
            BROADCAST_BYTES_SETTING: -1,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "false",
        }
    )


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written as Parquet during the test."""
    dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return dfs


def steps(node_name, column_pattern, *dfs):
    """Return physical plan nodes named ``node_name`` with an output column matching the pattern."""

    def walk(node):
        yield node
        children = node.children()
        for index in range(children.size()):
            yield from walk(children.apply(index))

    return [
        node
        for df in dfs
        for node in walk(df._jdf.queryExecution().executedPlan())
        if node.nodeName() == node_name
        and re.search(rf"\b{column_pattern}#", node.output().toString())
    ]


def count_shuffled_rows(column, *dfs):
    """Execute the DataFrames and count the rows written by shuffles that include ``column``."""
    for df in dfs:
        df.collect()
    exchanges = steps("Exchange", column, *dfs)
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
    )


def assert_matches_sql(plan, spark, data_dir):
    result = plan(spark, data_dir)
    assert_same_rows(result.collect(), run_sql(data_dir, get_sql(plan.__name__))[1])
    return result


@pytest.mark.parametrize(
    ("limit", "most_shuffled"), [(-1, 5000), (3000, 250), (100_000, 0)]
)
def test_sparse_lookup_is_exact_and_limits_shuffled_rows(
    spark, configure, limit, most_shuffled
):
    configure({BROADCAST_BYTES_SETTING: limit})
    df = spark.range(5000).select(
        F.nullif("id", F.lit(0)).cast("int").alias("key"), "id"
    )

    lookup = SparseLookup(spark.range(0, 5000, 25).toDF("key"), ["key"])

    assert collect_sorted_rows(lookup.matching(df), "id") == [
        (n,) for n in range(25, 5000, 25)
    ]
    assert collect_sorted_rows(lookup.others(df), "id") == [
        (n,) for n in range(5000) if n % 25 or n == 0
    ]
    assert count_shuffled_rows("id", lookup.others(df)) <= most_shuffled


def test_delivery_merge_reshuffles_only_overlapping_days(spark, tmp_path, written):
    newer_rows = series(1, 2, 3, 4)
    older_rows = series(9, loaded_at=newer_rows[0]["loaded_at"].replace(day=2))
    data_dir = write_tables(
        tmp_path, **make_single_client_tables(sellout_detail=[*older_rows, *newer_rows])
    )

    merged = PLANS["latest_delivery_merge"](spark, data_dir)

    assert count_shuffled_rows("store", *written) == 5
    assert collect_sorted_rows(merged, "scrapper_pos_qty") == [(1,), (2,), (3,), (4,)]
    merged.collect()
    (window_node,) = steps("Window", "store", merged)
    assert not re.search(r"hashpartitioning\([^)]*store#", window_node.toString())
    exchange = steps("Exchange", "store", merged)[0]
    assert exchange.metrics().apply("shuffleRecordsWritten").value() == 2


def test_delivery_merge_matches_sql_without_broadcast(spark, awkward_dir):
    assert_matches_sql(PLANS["latest_delivery_merge"], spark, awkward_dir)


def test_row_quartiles_do_not_sort_detail_rows(spark, awkward_dir):
    assert not steps(
        "Sort", "run_id", PLANS["approx_row_quartiles"](spark, awkward_dir)
    )


def test_symptoms_shuffle_and_sort_detail_rows_once(spark, awkward_dir):
    audit = create_audit(spark, awkward_dir)

    symptoms = day_symptoms(audit.all_rows_by_day)

    assert (
        len(steps("Exchange", "store", symptoms))
        == len(steps("Sort", "store", symptoms))
        == 1
    )
    assert_same_rows(symptoms.collect(), day_symptoms(audit.all_rows).collect())


def test_mirror_sync_shuffles_only_changed_runs(spark, configure, tmp_path, written):
    configure({BROADCAST_BYTES_SETTING: 1000})
    mirror = SourceMirror(spark, str(tmp_path / "copy"))

    def sync(quantity):
        rows = [
            row
            for run in range(500)
            for row in series(quantity if run < 20 else 1, run=run)
        ]
        data_dir = write_tables(tmp_path / str(quantity), sellout_detail=rows)
        return mirror.sync(SourceTables(spark, data_dir))

    assert collect_sorted_rows(sync(1)) == [
        ("SELLOUT", "ACME", run, 0, 1, 0, 1) for run in range(500)
    ]
    assert count_shuffled_rows("store", *written) == 0
    for quantity in (2, 3):
        written.clear()
        changes = sync(quantity)
        assert collect_sorted_rows(changes) == [
            ("SELLOUT", "ACME", run, 1, 1, 1, 1) for run in range(20)
        ]
        assert 20 <= count_shuffled_rows("store", *written) < 50
    assert (
        collect_sorted_rows(mirror.tables()["sellout_detail"], "pos_qty")
        == [(1,)] * 480 + [(3,)] * 20
    )


def test_product_outliers_repartition_series_across_all_tasks(spark, awkward_dir):
    result = assert_matches_sql(PLANS["product_outliers"], spark, awkward_dir)

    origins = [
        node.shuffleOrigin().toString() for node in steps("Exchange", "product", result)
    ]
    # Only the shuffle of outliers for the join with flagged days may be coalesced.
    assert origins == [
        "ENSURE_REQUIREMENTS",
        "REPARTITION_BY_NUM",
        "REPARTITION_BY_NUM",
    ]


def test_review_sample_sorts_only_candidate_rows(spark, awkward_dir):
    sample = PLANS["review_sample"](spark, awkward_dir)

    assert len(steps("Sort", "store", sample)) == len(steps("Sort", "ticket", sample))


def test_fault_pattern_discovery_shuffles_detail_rows_once(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(learning, "discover_patterns", lambda symptoms: symptoms)

    symptoms = learning.fault_pattern_discovery(spark, awkward_dir)

    assert len(steps("Exchange", "store", symptoms)) == 1


def test_duplicate_row_detection_shuffles_once_across_all_tasks(spark, awkward_dir):
    result = assert_matches_sql(PLANS["repeated_row_days"], spark, awkward_dir)

    (exchange,) = steps("Exchange", "store", result)
    assert exchange.shuffleOrigin().toString() == "REPARTITION_BY_NUM"


def test_assortment_size_does_not_sort_detail_rows(spark, awkward_dir):
    assert not steps(
        "Sort", "store", PLANS["approx_assortment_size"](spark, awkward_dir)
    )


def test_missing_stores_shuffles_detail_rows_once_without_sorting(spark, awkward_dir):
    result = assert_matches_sql(PLANS["store_dropouts"], spark, awkward_dir)

    assert len(steps("Exchange", "scrapper_pos_qty", result)) == 1
    assert not steps("Sort", "scrapper_pos_qty", result)


def test_flagged_day_evidence_does_not_sort_extract(spark, awkward_dir, written):
    assert_matches_sql(PLANS["flagged_day_evidence"], spark, awkward_dir)

    assert written and not steps("Sort", "store", *written)


def test_regenerate_days_does_not_sort_detail_rows(spark, awkward_dir, written):
    assert_matches_sql(PLANS["regenerate_days"], spark, awkward_dir)

    assert written and not steps("Sort", "store", *written)


def test_feed_extract_does_not_sort_detail_rows(spark, awkward_dir):
    assert not steps("Sort", "store", PLANS["feed_extract"](spark, awkward_dir))


def test_unchanged_days_does_not_sort_detail_rows(spark, awkward_dir):
    result = assert_matches_sql(PLANS["frozen_days"], spark, awkward_dir)

    assert not steps("Sort", "store", result)


def test_item_changes_do_not_sort_detail_rows(spark, awkward_dir, written):
    result = assert_matches_sql(PLANS["rescrape_item_changes"], spark, awkward_dir)

    assert not steps("Sort", "store", result, *written)


def test_validation_does_not_shuffle_valid_rows(spark, configure, tmp_path, written):
    configure({BROADCAST_BYTES_SETTING: 150})
    rows = [*series(1, 2, 3) * 20, *series(1, run=9), *series(None)]
    data_dir = write_tables(tmp_path, **make_single_client_tables(sellout_detail=rows))

    counts = collect_sorted_rows(
        PLANS["detail_validation"](spark, data_dir), "status", "row_count"
    )

    assert counts == [("bad_measure", 1), ("ok", 60), ("unknown_run", 1)]
    assert count_shuffled_rows("store", *written) == 0


def test_validation_matches_sql_when_defects_exceed_broadcast_limit(
    spark, configure, awkward_dir
):
    configure({BROADCAST_BYTES_SETTING: 150})

    assert_matches_sql(PLANS["detail_validation"], spark, awkward_dir)
