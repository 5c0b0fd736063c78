"""Tests for the streaming jobs, including replay of micro-batches applied but not committed."""

import itertools
import os
from datetime import datetime
from math import nan

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feedaudit import SELLOUT, Audit, AuditWindow, SourceTables
from feedaudit.columns import FEED_KEY, POS_QTY, ROW_COUNT
from feedaudit.operators.extract import standardize_detail
from feedaudit.plans.sandbox import create_scratch_database, create_scratch_warehouse
from feedaudit.sources.schemas import SCHEMAS
from feedaudit.sources.storage import Folder
from feedaudit.sources.tables import read_table_stream
from feedaudit.streaming.alerts import RowCountAlerts
from feedaudit.streaming.changes import FeedChangeTracker
from feedaudit.streaming.latest import LatestRescrapes, ReportPublisher
from feedaudit.streaming.monitoring import (
    HourlyIngestionCounts,
    RunMatcher,
    union_sellout_and_run_log,
)
from feedaudit.streaming.mornings import MorningAudits, union_detail_and_run_log
from feedaudit.streaming.totals import AuditRefresh, RunDayTotals
from feedaudit.warehouse.star import INDICATORS, Star
from tests.support import (
    WINDOW,
    make_arrow_table,
    make_detail_row,
    make_df,
    jan,
    make_single_client_tables,
    make_rescrape_row,
    collect_sorted_rows,
    series,
    write_tables,
)


class LandingZone:
    """Landing directories for incoming files, one per input table."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.numbers = itertools.count()

    def stream(self, table, **options):
        (self.folder / table).mkdir()
        return read_table_stream(self.spark, table, str(self.folder / table), **options)

    def sellout(self, **options):
        return standardize_detail(self.stream("sellout_detail", **options), SELLOUT)

    def deliver(self, *rows, table="sellout_detail"):
        path = self.folder / table / f"{next(self.numbers)}.parquet"
        pq.write_table(
            make_arrow_table(SCHEMAS[table], rows), self.folder / "in transit"
        )
        return (self.folder / "in transit").rename(path)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def crash_and_restart(job, stream_df):
    """Fail the job right after it applies its next micro-batch, then restart it to catch up."""
    original_apply = job.apply

    def apply_and_crash(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(job, "apply", apply_and_crash)
        with pytest.raises(StreamingQueryException, match="power cut"):
            job.catch_up(stream_df)
    job.catch_up(stream_df)


def test_totals_count_valid_rows_exactly_once_and_quarantine_invalid_rows(
    spark, landing, folder
):
    job = RunDayTotals(spark, folder)
    stream_df = landing.sellout(files_per_batch=1)
    landing.deliver(
        make_detail_row(10, 1), make_detail_row(11, 2), make_detail_row("N/D", 9)
    )
    landing.deliver(
        make_detail_row(" 2024/01/10", 4),
        make_detail_row(10, nan),
        make_detail_row(10, 9, run=None),
    )

    crash_and_restart(job, stream_df)

    assert collect_sorted_rows(job.result(), "daily", POS_QTY, ROW_COUNT) == [
        (jan(10), 5, 3),
        (jan(11), 2, 1),
    ]
    quarantine_df = spark.read.parquet(f"{folder}/quarantine")
    assert collect_sorted_rows(quarantine_df, "run_id", "daily") == [
        (None, "2024/01/10"),
        (1, "N/D"),
    ]


def test_refresh_clears_flag_without_rereading_processed_files(
    spark, landing, folder, tmp_path
):
    audit = Audit(
        SourceTables(
            spark, write_tables(tmp_path / "data", **make_single_client_tables())
        ),
        WINDOW,
    )
    job = AuditRefresh(audit, folder, f"{create_scratch_database(spark)}.findings")
    stream_df = landing.sellout()
    first_file = landing.deliver(*series(5, 5, 5, 5, 5), *series(5, 5, 5, 5))
    job.catch_up(stream_df)
    assert collect_sorted_rows(job.result(), "daily", POS_QTY) == [(jan(14), 5)]

    first_file.write_text("made unreadable by the test")
    late_file = landing.deliver(make_detail_row(14, 5))
    os.utime(late_file, (1e9, 1e9))
    crash_and_restart(job, stream_df)

    assert collect_sorted_rows(job.result()) == []


def test_refresh_advances_window_at_midnight_without_new_files(
    spark, landing, folder, tmp_path
):
    runs = [("ACME", 1, 1, jan(10), jan(10), None)]
    tables = SourceTables(
        spark,
        write_tables(tmp_path / "data", **make_single_client_tables(scrape_runs=runs)),
    )
    job = AuditRefresh(
        Audit(tables, WINDOW), folder, f"{create_scratch_database(spark)}.findings"
    )
    stream_df = landing.sellout()
    published_results = []
    landing.deliver(*series(5, 5, 5, 5, 9))

    def fake_clock():
        for now in (datetime(2024, 1, 31, 23, 59), datetime(2024, 2, 1)):
            yield now
            published_results.append(collect_sorted_rows(job.result(), "daily"))

    job.follow(stream_df, fake_clock())

    assert published_results == [[(jan(14),)], []]


def test_only_feeds_with_new_rows_or_changed_runs_are_reevaluated(spark):
    def make_runs_df(**run_id_by_provider):
        rows = [("SELLOUT", "ACME", *item) for item in run_id_by_provider.items()]
        return make_df(
            spark, dict.fromkeys(FEED_KEY, "string") | {"run_id": "bigint"}, rows
        )

    tracker = FeedChangeTracker()
    with tracker.judging(make_runs_df(QUIET=1, BUSY=2, ENDED=3), None) as (
        changed_feeds_df,
        _,
    ):
        assert changed_feeds_df is None

    with tracker.judging(make_runs_df(QUIET=1, BUSY=2, NEW=4), make_runs_df(ANY=2)) as (
        changed_feeds_df,
        feed_runs_df,
    ):
        assert collect_sorted_rows(changed_feeds_df, "provider") == [
            ("BUSY",),
            ("ENDED",),
            ("NEW",),
        ]
        assert collect_sorted_rows(feed_runs_df, "run_id") == [(2,), (4,)]


def test_each_morning_audit_is_loaded_once_with_data_as_of_its_cutoff(
    spark, landing, folder, tmp_path
):
    tables = SourceTables(
        spark,
        write_tables(tmp_path / "data", **make_single_client_tables(scrape_runs=[])),
    )
    warehouse = create_scratch_warehouse(spark)
    first_audit = Audit(tables, AuditWindow(jan(15)), [SELLOUT])
    stream_df = union_detail_and_run_log(
        landing.sellout(), landing.stream("scrape_runs")
    )

    def run_until(day, hour):
        job = MorningAudits(
            first_audit, warehouse, folder, f"{warehouse.database}.latest"
        )
        job.follow(stream_df, [datetime(2024, 1, day, hour)])
        return (
            collect_sorted_rows(warehouse.read(INDICATORS), "execution_id"),
            job.result().count(),
        )

    # Data for the 14th is incomplete until the audit on the 18th. Its run is logged
    # exactly at the cutoff for the audit on the 16th.
    landing.deliver(*series(5, 5, 5, 5, 2, loaded_at=datetime(2024, 1, 15)))
    landing.deliver(make_detail_row(14, 3, loaded_at=datetime(2024, 1, 17, 9, 30, 1)))
    run_log_row = ("ACME", 1, 1, jan(10), jan(14), datetime(2024, 1, 16, 9, 30))
    landing.deliver(run_log_row, table="scrape_runs")
    assert run_until(17, 9) == ([(202401160930,)], 1)

    def raise_os_error(*_):
        raise OSError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "mark", raise_os_error)
        run_until(17, 10)

    assert run_until(18, 10) == ([(202401160930,), (202401170930,)], 0)


def test_hourly_counts_include_arbitrarily_late_rows(spark, landing, folder):
    job = HourlyIngestionCounts(spark, folder)
    stream_df = landing.sellout()
    landing.deliver(make_detail_row(10, 1, loaded_at=datetime(2024, 3, 10, 2, 59, 59)))
    job.catch_up(stream_df)
    landing.deliver(
        make_detail_row("N/D", nan, loaded_at=datetime(2024, 3, 10, 2)),
        make_detail_row(
            10, 1, pos_sales=None, loaded_at=datetime(1969, 12, 31, 23, 30)
        ),
    )

    crash_and_restart(job, stream_df)

    assert collect_sorted_rows(job.result()) == [
        ("ACME", datetime(1969, 12, 31, 23), 1, 0, 1),
        ("ACME", datetime(2024, 3, 10, 2), 2, 1, 1),
    ]


def test_rows_and_runs_match_regardless_of_arrival_order(spark, landing, folder):
    job = RunMatcher(spark, folder)
    stream_df = union_sellout_and_run_log(
        landing.sellout(), landing.stream("scrape_runs")
    )
    finished_at = datetime(2024, 1, 11, 5)
    landing.deliver(make_detail_row(10, 1, run=1), make_detail_row(10, 9, run=None))
    landing.deliver(("ACME", 2, 20, None, None, None), table="scrape_runs")
    job.catch_up(stream_df)
    assert collect_sorted_rows(job.result()) == [("ACME", 1, False, None, None, 1, 1)]

    landing.deliver(
        make_detail_row(10, 2),
        make_detail_row(10, nan, run=2),
        make_detail_row(10, 4, client="BOLT"),
    )
    landing.deliver(("ACME", 1, 10, None, None, finished_at), table="scrape_runs")
    crash_and_restart(job, stream_df)

    assert collect_sorted_rows(job.result()) == [
        ("ACME", 1, True, 10, finished_at, 2, 3),
        ("ACME", 2, True, 20, None, 1, 0),
        ("BOLT", 1, False, None, None, 1, 4),
    ]


def test_alert_is_emitted_once_when_row_count_exceeds_upper_fence(
    spark, landing, folder, tmp_path
):
    history_dir = write_tables(
        tmp_path / "data",
        **make_single_client_tables(sellout_detail=series(1, 1, 1) * 2),
    )
    baseline_audit = Audit(
        SourceTables(spark, history_dir), AuditWindow(jan(17)), [SELLOUT]
    )
    job = RowCountAlerts(baseline_audit, folder)
    stream_df = landing.sellout()
    landing.deliver(
        *[make_detail_row(17, 1), make_detail_row(18, 1)] * 2,
        *[make_detail_row(16, 1)] * 9,
    )
    job.catch_up(stream_df)
    assert collect_sorted_rows(job.result()) == []

    landing.deliver(make_detail_row(17, 1))
    crash_and_restart(job, stream_df)
    landing.deliver(make_detail_row(17, 1))
    job.catch_up(stream_df)

    assert collect_sorted_rows(job.result()) == [
        ("SELLOUT", "ACME", "SHOP", jan(17), 2, 3)
    ]


def test_alert_is_emitted_once_when_run_is_logged_after_its_rows(
    spark, landing, folder, tmp_path
):
    tables = make_single_client_tables(sellout_detail=series(1, 1, 1) * 2)
    source_tables = SourceTables(spark, write_tables(tmp_path / "data", **tables))
    job = RowCountAlerts(Audit(source_tables, AuditWindow(jan(17)), [SELLOUT]), folder)
    query = job.start(landing.sellout(), "100 milliseconds")
    try:
        landing.deliver(*[make_detail_row(17, 1, run=9)] * 3)
        query.processAllAvailable()
        assert collect_sorted_rows(job.result()) == []

        tables["scrape_runs"].append(("ACME", 9, 1, jan(17), jan(17), None))
        write_tables(source_tables.folder, **tables)
        landing.deliver(make_detail_row(18, 1, run=77))
        query.processAllAvailable()
    finally:
        query.stop()
    job.settle(datetime(2024, 1, 19))

    assert collect_sorted_rows(job.result()) == [
        ("SELLOUT", "ACME", "SHOP", jan(17), 2, 3)
    ]


def test_day_is_replaced_only_by_higher_attempt(spark, landing, folder):
    job = LatestRescrapes(spark, folder)
    stream_df = landing.stream("rescrape_detail")
    landing.deliver(
        *(make_rescrape_row(day, 1, 2) for day in (1, 2, 3)), table="rescrape_detail"
    )
    job.catch_up(stream_df)
    landing.deliver(
        *(make_rescrape_row(day, 1, day) for day in (1, 2, 3)), table="rescrape_detail"
    )
    landing.deliver(make_rescrape_row("N/D", 1, 9), table="rescrape_detail")

    crash_and_restart(job, stream_df)

    stored_rows = collect_sorted_rows(job.result(), "daily", "attempt")
    assert stored_rows == [(jan(1), 2), (jan(2), 2), (jan(2), 2), (jan(3), 3)]


def test_newer_execution_replaces_report_even_with_no_output_rows(
    spark, landing, folder, tmp_path
):
    dimensions_dir = write_tables(
        tmp_path / "data",
        stored_days=[(20240110, "2024/01/10", 2024, 1, 10)],
        stored_clients=[(7, "ACME")],
        stored_providers=[(3, "SHOP")],
    )
    table = f"{create_scratch_database(spark)}.report"
    job = ReportPublisher(
        Star.stored(SourceTables(spark, dimensions_dir)), folder, table
    )
    stream_df = landing.stream("stored_indicators")

    def write_facts(*facts):
        rows = (
            (0, client_id, report_id, 3, execution_id, 20240110, 1, 1, 1, 1)
            for report_id, execution_id, client_id in facts
        )
        landing.deliver(*rows, table="stored_indicators")

    write_facts((1, 100, 7), (2, 100, 7))
    job.catch_up(stream_df)
    write_facts((1, 300, 999), (2, 100, 7))
    crash_and_restart(job, stream_df)
    write_facts((1, 200, 7))
    job.catch_up(stream_df)

    assert collect_sorted_rows(job.result(), "report_id", "execution_id", POS_QTY) == [
        (2, 100, 2)
    ]
