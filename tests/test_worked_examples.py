"""Tests that run plans on small synthetic datasets and check hand-calculated results.

The examples cover ties, nulls and boundary values, and are independent of the plans' SQL.
"""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from feedaudit.columns import ON_HAND, POS_QTY, POS_SALES, ROW_COUNT
from feedaudit.plans import PLANS
from tests.support import (
    assert_same_rows,
    make_detail_row,
    jan,
    make_single_client_tables,
    make_rescrape_row,
    series,
    make_trial_series,
    write_tables,
)

FINISHED_AT = datetime(2024, 1, 31, 5)
SALES = ("SELLOUT", "ACME", "SHOP")
STOCK = ("INVENTORY", "ACME", "SHOP")
BOLT = ("SELLOUT", "BOLT", "SHOP")
IDLE = ("SELLOUT", "BOLT", "KIOSK")


def make_normal_day_rows(day, run=1):
    return [
        make_detail_row(day, 6, run),
        make_detail_row(day, 4, run, store="S2", product="P2"),
    ]


def audit_time_on(day, **offset):
    """Return the audit timestamp for the given January day, plus an optional offset."""
    return datetime(2024, 1, day, 9, 30) + timedelta(**offset)


# ACME sells 10 a day in two rows. A second run duplicates the 14th, the 15th has one row totalling
# 0, and the 16th and 17th are missing. Its stock is 0 on the 12th. BOLT drops from 5 to 1 on the
# 14th. Runs 4, 5 and 6 are not selected.
TWO_CLIENTS = make_single_client_tables(
    client_roster=[("Acme", 7, True, "host-a"), ("bolt ", 8, True, "host-b")],
    feed_registry=[
        ("ACME", "SELLOUT", "SHOP", 1),
        ("ACME", "INVENTORY", "SHOP", 2),
        ("BOLT", "SELLOUT", "SHOP", 1),
        ("BOLT", "SELLOUT", "KIOSK", None),
    ],
    scrape_runs=[
        ("ACME", 1, 1, jan(10), jan(17), FINISHED_AT),
        ("ACME", 2, 2, jan(10), jan(14), FINISHED_AT),
        ("ACME", 3, 1, jan(14), jan(14), None),
        ("ACME", 4, 1, jan(9), jan(31), FINISHED_AT),
        ("ACME", 5, 1, None, jan(9), FINISHED_AT),
        ("ACME", 6, 1, jan(1), jan(9), FINISHED_AT),
        ("BOLT", 1, 1, jan(10), jan(14), FINISHED_AT),
    ],
    sellout_detail=[
        *(row for day in range(10, 15) for row in make_normal_day_rows(day)),
        *make_normal_day_rows(14, run=3),
        make_detail_row(" 2024/01/15 ", None),
        make_detail_row("N/D", 9),
        *(
            make_detail_row(day, x, run=4)
            for day, x in [(10, 1), (10, math.nan), (30, 2), (31, 5)]
        ),
        *(make_detail_row(*row) for row in [(12, 3, 5), (10, 4, 6), (9, 10, 6)]),
        *(make_detail_row(10, 9, run) for run in (None, 2)),
        *series(5, 5, 5, 5, 1, client="BOLT"),
    ],
    inventory_detail=series(8, 8, 0, 8, 8, run=2),
    rescrape_detail=[
        *(
            make_rescrape_row(*row)
            for row in [(14, 99, 1), (14, 6, 2), (10, 12.5, 1), (11, 30, 1)]
        ),
        make_rescrape_row(14, 4, 2, store="S2", product=" p2 "),
        make_rescrape_row(15, 3, 1, store="S3"),
        make_rescrape_row(14, 1, 1, client="BOLT"),
    ],
)
TWO_CLIENTS_EXPECTED = {
    "window_blind_spots": [
        (*SALES, 4, "spans_window", 3, 2, 3),
        (*SALES, 5, "missing_date", 1, 1, 3),
        (*SALES, 6, "other_dates", 1, 1, 4),
    ],
    "missing_days": [
        (*feed, jan(day), feed == SALES and day <= 17)
        for feed, first_missing_day in {
            SALES: 16,
            STOCK: 15,
            BOLT: 15,
            IDLE: 10,
        }.items()
        for day in range(first_missing_day, 31)
    ],
    "audit_row_accounting": [
        ("SELLOUT", "ACME", "audited", 13),
        ("SELLOUT", "ACME", "unusable_day", 1),
        ("SELLOUT", "ACME", "run_not_in_window", 7),
        ("SELLOUT", "ACME", "no_audited_feed", 1),
        ("SELLOUT", "ACME", "unknown_run", 1),
        ("SELLOUT", "BOLT", "audited", 5),
        ("INVENTORY", "ACME", "audited", 5),
    ],
    "frozen_days": [
        *((*SALES, jan(day), 2, 10) for day in (11, 12, 13)),
        *((*BOLT, jan(day), 1, 5) for day in (11, 12, 13)),
        *((*STOCK, jan(day), 1, 8) for day in (11, 14)),
    ],
    "flagged_day_runs": [
        (*SALES, jan(14), 1, 2, 10, FINISHED_AT, 2),
        (*SALES, jan(14), 3, 2, 10, None, 2),
        (*SALES, jan(15), 1, 1, 0, FINISHED_AT, 1),
        (*STOCK, jan(12), 2, 1, 0, FINISHED_AT, 1),
        (*BOLT, jan(14), 1, 1, 1, FINISHED_AT, 1),
    ],
    "repeated_row_days": [(*SALES, jan(14), 4, 2, 2, 10, True)],
    "store_dropouts": [(*SALES, jan(15), "S2", 5, 24 / 5)],
    "report_type_crosscheck": [
        ("ACME", "SHOP", jan(12), "ok", "flagged", 10, 0),
        ("ACME", "SHOP", jan(14), "flagged", "ok", 20, 8),
        ("ACME", "SHOP", jan(15), "flagged", "no_rows", 0, None),
        ("BOLT", "SHOP", jan(14), "flagged", "no_feed", 1, None),
    ],
    "provider_incidents": [("SELLOUT", "SHOP", jan(14), 2, 2, 1, 1)],
    "trusted_weekly_totals": [
        ("ACME", "SHOP", jan(8), 4, 1, 40, 40, 20),
        ("ACME", "SHOP", jan(15), 0, 1, 0, 0, 0),
        ("BOLT", "SHOP", jan(8), 4, 1, 20, 20, 1),
    ],
    "regeneration_worklist": [
        *((*SALES, jan(14), kpi, 20, "high", 10, 1) for kpi in (POS_QTY, POS_SALES)),
        *((*SALES, jan(15), kpi, 0, "low", 10, 1) for kpi in (POS_QTY, POS_SALES)),
        *((*BOLT, jan(14), kpi, 1, "low", 5, 1) for kpi in (POS_QTY, POS_SALES)),
        (*SALES, jan(14), ROW_COUNT, 4, "high", 2, 1),
        (*SALES, jan(15), ROW_COUNT, 1, "low", 2, 1),
        (*STOCK, jan(12), ON_HAND, 0, "low", 8, 2),
    ],
    "rescrape_ranges": [
        (*SALES, 1, jan(14), jan(17), 2, 2),
        (*STOCK, 2, jan(12), jan(12), 1, 0),
        (*BOLT, 1, jan(14), jan(14), 1, 0),
    ],
    "raw_daily_totals": [
        *(("SELLOUT", jan(day), 15, 15, 0, 3) for day in range(10, 14)),
        ("SELLOUT", jan(14), 21, 21, 0, 5),
        ("SELLOUT", jan(15), 0, 0, 0, 1),
        *(
            ("INVENTORY", jan(day), 0, 0, 0 if day == 12 else 8, 1)
            for day in range(10, 15)
        ),
    ],
    "raw_preview": [(n + 1, jan(10 + n // 3), 4 + n % 3, 4 + n % 3) for n in range(10)],
    "raw_export_profile": [
        (kpi, 6, 13.5, math.sqrt(49.5), 0, 15, 15, 15, 21)
        for kpi in (POS_QTY, POS_SALES)
    ],
    "product_outliers": [
        (*SALES, "P1", jan(14), 12, 6, 6, True),
        (*SALES, "P1", jan(15), 0, 6, 6, True),
        (*SALES, "P2", jan(14), 8, 4, 4, True),
        (*STOCK, "P1", jan(12), 0, 8, 8, True),
        (*BOLT, "P1", jan(14), 1, 5, 5, True),
    ],
    # Over 31 days, runs 4 to 6 widen ACME's quartiles to 5 and 13, and only its 15th is flagged.
    "fence_sensitivity": [
        (report_type, window_days, multiplier, gated, *counts)
        for report_type, window_days, *counts in [
            ("SELLOUT", 21, 11, 3, 2),
            ("SELLOUT", 31, 14, 2, 2),
            ("INVENTORY", 21, 5, 1, 1),
            ("INVENTORY", 31, 5, 1, 1),
        ]
        for multiplier in (1.5, 3.0)
        for gated in (True, False)
    ],
    "rescrape_outcomes": [
        (*SALES, jan(14), 20, 4, 2, 10, 2, "repaired"),
        (*SALES, jan(15), 0, 1, 1, 3, 1, "still_outside"),
        (*STOCK, jan(12), 0, 1, None, None, None, "not_rescraped"),
        (*BOLT, jan(14), 1, 1, 1, 1, 1, "still_outside"),
    ],
    "rescrape_item_changes": [
        (*SALES, jan(14), "was_doubled", 2, 20, 10),
        (*SALES, jan(15), "added", 1, 0, 3),
        (*SALES, jan(15), "removed", 1, 0, 0),
        (*BOLT, jan(14), "same", 1, 1, 1),
    ],
    # The 10th differs by exactly 20% of its re-scrape, which does not exceed the fault threshold.
    "flag_accuracy": [("SELLOUT", "SHOP", 5, 2, 1, 1, 2 / 3, 2 / 3)],
}

# Sites A and B share a run with three outlier days out of thirteen; C has no outliers.
TIED_SITES = make_single_client_tables(
    feed_registry=[
        ("ACME", "SELLOUT", site, 2 if site == "C" else 1) for site in "BAC"
    ],
    sellout_detail=[*series(20, 0, 15, *[10] * 10), *series(3, 3, run=2)],
)
TIED_SITES_EXPECTED = {
    "provider_reliability": [
        *(("SELLOUT", site, 1, 13, 1, 3, 3 / 13, 1) for site in "AB"),
        ("SELLOUT", "C", 1, 2, 0, 0, 0, 3),
    ],
    "worst_days_per_client": [
        ("ACME", 1, "A", jan(10), 20, 10, 10),
        ("ACME", 2, "A", jan(11), 0, 10, -10),
        ("ACME", 3, "B", jan(10), 20, 10, 10),
        ("ACME", 4, "B", jan(11), 0, 10, -10),
        ("ACME", 5, "A", jan(12), 15, 10, 5),
    ],
}

# Seventeen rows are loaded exactly at the deadline. The 14th is a day and a microsecond late, the
# 30th is a microsecond late, and the 31st is early.
ARRIVALS = make_single_client_tables(
    sellout_detail=[
        *(
            make_detail_row(day, 5, loaded_at=audit_time_on(day + 1))
            for day in range(10, 28)
            if day != 14
        ),
        make_detail_row(14, 50, loaded_at=audit_time_on(16, microseconds=1)),
        make_detail_row(30, 50, loaded_at=audit_time_on(31, microseconds=1)),
        make_detail_row(31, 5, loaded_at=audit_time_on(31)),
    ]
)
ARRIVALS_EXPECTED = {
    "feed_freshness": [
        (*SALES, jan(27), audit_time_on(28), 3),
        (*STOCK, None, None, None),
    ],
    "late_arrivals": [(*SALES, 20, 2, 2, 1)],
    "detection_delay": [(*SALES, jan(14), jan(17), jan(31), 15, 3)],
}

REDELIVERIES = make_single_client_tables(
    scrape_runs=[("ACME", run, 1, jan(1), jan(9), FINISHED_AT) for run in (1, 2)],
    sellout_detail=[
        make_detail_row(1, 9, run=2, loaded_at=audit_time_on(2)),
        make_detail_row(1, None, product=" p1 ", loaded_at=audit_time_on(20)),
        *(
            make_detail_row(2, x, run, loaded_at=audit_time_on(3))
            for x, run in [(9, 1), (1, 2)]
        ),
        *(make_detail_row(3, x, loaded_at=audit_time_on(4)) for x in (None, -1, -2)),
        *(
            make_detail_row(4, 1, pos_sales=x, loaded_at=audit_time_on(20))
            for x in (3, 7, None)
        ),
        make_detail_row(5, 1, store=None),
    ],
)
REDELIVERIES_EXPECTED = {
    "latest_delivery_merge": [
        (*SALES, jan(1), "S1", "P1", 1, audit_time_on(20), None, None, None),
        (*SALES, jan(2), "S1", "P1", 2, audit_time_on(3), 1, 1, None),
        (*SALES, jan(3), "S1", "P1", 1, audit_time_on(4), -1, -1, None),
        (*SALES, jan(4), "S1", "P1", 1, audit_time_on(20), 1, 7, None),
    ]
}

INVALID_INPUTS = make_single_client_tables(
    client_roster=[("acme ", 7, False, "host-a"), ("Bolt", None, True, "host-a")],
    provider_ids=[("SHOP", 3), ("é" * 50, 4)],
    feed_registry=[
        ("ACME", "SELLOUT", "SHOP", 1),
        ("ACME", "ORDERS", "é" * 50, 1),
        ("BOLT", "SELLOUT", "é" * 51, None),
        ("CORE", "SELLOUT", "SHOP", 1),
    ],
    scrape_runs=[
        ("ACME", 1, 1, jan(1), jan(20), FINISHED_AT),
        ("ACME", 2, 1, jan(20), jan(22), FINISHED_AT),
        ("ACME", 3, 1, jan(23), jan(23), FINISHED_AT),
        ("ACME", 4, 1, jan(2), jan(19), FINISHED_AT),
        ("ACME", 5, 1, jan(9), jan(3), FINISHED_AT),
        ("ACME", 6, 1, jan(3), jan(9), None),
        ("BOLT", 1, 1, jan(1), jan(20), FINISHED_AT),
        ("BOLT", 2, None, None, None, FINISHED_AT),
    ],
    sellout_detail=[make_detail_row(None, None, run) for run in range(1, 6)],
    inventory_detail=[
        make_detail_row(1, 1, run=6),
        make_detail_row(1, 1, run=2, client="BOLT"),
    ],
)
INVALID_INPUTS_EXPECTED = {
    "overlapping_runs": [
        ("ACME", 1, 1, 2, jan(20), jan(20), 1),
        ("ACME", 1, 1, 4, jan(2), jan(19), 18),
    ],
    "run_log_validation": [
        ("ACME", 5, "reversed_dates"),
        ("ACME", 6, "unfinished"),
        *(("BOLT", 1, problem) for problem in ("unregistered", "no_rows")),
        *(
            ("BOLT", 2, problem)
            for problem in ("unregistered", "no_start_date", "no_end_date")
        ),
    ],
    "registry_validation": [
        (*feed, problem)
        for feed, problems in {
            SALES: "shared_config",
            ("ORDERS", "ACME", "é" * 50): "shared_config unknown_report_type",
            (
                "SELLOUT",
                "BOLT",
                "é" * 51,
            ): "no_client_id unknown_provider no_config long_name",
            ("SELLOUT", "CORE", "SHOP"): "unknown_client no_runs",
        }.items()
        for problem in problems.split()
    ],
}

# Client 1 is flagged, absent, then flagged again with a duplicate row. Day 99 and client 3 have no
# dimension row, and report 3's execution ID is not a valid timestamp.
EARLY = 202302280000
MIDDLE = 202312310930
LATE = 202402292359
NEVER = 202302291200
NOVEMBER, DECEMBER = 20231130, 20231201
STORED_WAREHOUSE = {
    "stored_indicators": [
        (row_id, client, report, 3, execution, day, quantity, None, 0, row_count)
        for row_id, (execution, report, client, day, quantity, row_count) in enumerate(
            [
                (EARLY, 1, 1, NOVEMBER, 8, 7),
                (EARLY, 1, 3, 99, 2, 3),
                (MIDDLE, 1, 2, NOVEMBER, 1, 1),
                (MIDDLE, 1, 3, 99, 0, None),
                *[(LATE, 1, 1, NOVEMBER, 5, 2)] * 2,
                (LATE, 1, 2, NOVEMBER, 20, 3),
                (LATE, 2, 3, DECEMBER, None, 4),
                (NEVER, 3, 1, DECEMBER, 0, 0),
            ]
        )
    ],
    "stored_days": [
        (NOVEMBER, "2023/11/30", 2023, 11, 30),
        (DECEMBER, "2023/12/01", 2023, 12, 1),
    ],
    "stored_clients": [(1, "ACME"), (2, "BOLT"), (4, "UNUSED")],
    "stored_providers": [(3, "SHOP")],
}
STORED_WAREHOUSE_EXPECTED = {
    "loaded_daily_totals": [
        ("2023/11/30", 30, None, 0, 7),
        ("2023/12/01", None, None, 0, 4),
    ],
    "execution_dimension": [
        (EARLY, "2023/02/28-00:00", 2023, 2, 28, 0, 0),
        (MIDDLE, "2023/12/31-09:30", 2023, 12, 31, 9, 30),
        (LATE, "2024/02/29-23:59", 2024, 2, 29, 23, 59),
    ],
    "warehouse_integrity": [
        ("daily", 99, 2, EARLY, MIDDLE),
        ("clients", 3, 3, EARLY, LATE),
    ],
    "stored_load_reconciliation": [
        (*load_key, *check)
        for load_key, quantity_check, row_count_check in [
            ((EARLY, 1), (10, 8, True), (10, 7, False)),
            ((MIDDLE, 1), (1, 1, True), (1, 1, True)),
            ((LATE, 1), (25, 30, True), (5, 7, False)),
            ((LATE, 2), (0, 0, True), (4, 4, True)),
            ((NEVER, 3), (0, 0, True), (0, 0, True)),
        ]
        for check in [
            (POS_QTY, *quantity_check),
            (POS_SALES, 0, 0, True),
            (ON_HAND, 0, 0, True),
            (ROW_COUNT, *row_count_check),
        ]
    ],
    "execution_changes": [
        (1, 1, 3, NOVEMBER, "new", None, 2),
        (1, 2, 3, NOVEMBER, "persisting", 1, 3),
        (1, 3, 3, 99, "gone", None, None),
        (2, 3, 3, DECEMBER, "new", None, 4),
        (3, 1, 3, DECEMBER, "new", None, 0),
    ],
    "flag_lifetimes": [
        (1, 1, 3, NOVEMBER, EARLY, LATE, 2, 2, True),
        (1, 2, 3, NOVEMBER, MIDDLE, LATE, 2, 1, True),
        (1, 3, 3, 99, EARLY, MIDDLE, 2, 1, False),
        (2, 3, 3, DECEMBER, LATE, LATE, 1, 1, True),
        (3, 1, 3, DECEMBER, NEVER, NEVER, 1, 1, True),
    ],
    "flag_history_rollup": [
        *(
            (level, report, *keys, finding_count, finding_count)
            for report, month, finding_count in [(1, 11, 2), (2, 12, 1), (3, 12, 1)]
            for level, *keys in [
                ("month", 3, 2023, month),
                ("provider", 3, None, None),
                ("report", None, None, None),
            ]
        ),
        ("total", None, None, None, None, 4, 3),
    ],
}

# After 21 constant days, the sixth day at the new level is still outside its baseline's fences.
# The seventh day's 21-day baseline includes six days at the new level, which shifts a quartile.
BASELINE_QUANTITIES = [10] * 21
TRIALS = {
    "trial_detail": [
        *make_trial_series("STEP UP", *BASELINE_QUANTITIES, *[20] * 10),
        *make_trial_series("DEAD", *BASELINE_QUANTITIES, *[None] * 7),
        *make_trial_series(
            "SPIKE", *BASELINE_QUANTITIES, 20, 20, 20, *BASELINE_QUANTITIES
        ),
        *make_trial_series("SEASON", *BASELINE_QUANTITIES, *[20] * 10, *[10] * 4),
        *make_trial_series("TOO RECENT", *BASELINE_QUANTITIES, *[20] * 6),
        *make_trial_series("TOO YOUNG", *[10] * 4, *[20] * 20),
        *make_trial_series("ALWAYS ZERO", *[0] * 30),
        *make_trial_series("STUMBLES", *BASELINE_QUANTITIES, 20, 10, *[20] * 7),
    ]
}
TRIALS_EXPECTED = {
    "level_shifts": [
        ("SELLOUT", "ACME", "STEP UP", date(2023, 10, 22), "up", 10, 20, 6),
        ("SELLOUT", "ACME", "DEAD", date(2023, 10, 22), "down", 10, 0, 7),
        ("SELLOUT", "ACME", "STUMBLES", date(2023, 10, 24), "up", 10, 20, 5),
    ]
}

EXAMPLES = {
    name: (tables, expected_rows)
    for tables, expected_by_plan in [
        (TWO_CLIENTS, TWO_CLIENTS_EXPECTED),
        (TIED_SITES, TIED_SITES_EXPECTED),
        (ARRIVALS, ARRIVALS_EXPECTED),
        (REDELIVERIES, REDELIVERIES_EXPECTED),
        (INVALID_INPUTS, INVALID_INPUTS_EXPECTED),
        (STORED_WAREHOUSE, STORED_WAREHOUSE_EXPECTED),
        (TRIALS, TRIALS_EXPECTED),
    ]
    for name, expected_rows in expected_by_plan.items()
}
EMPTY_INPUT_ROW_COUNTS = {"raw_export_profile": 2, "fence_sensitivity": 16}


@pytest.fixture(scope="module")
def results(spark, request, empty_dir, tmp_path_factory):
    """Run the selected plans concurrently on example and empty tables; yield futures by name."""

    def run(name, data_dir):
        return [
            PLANS[name](spark, input_dir).collect()
            for input_dir in (data_dir, empty_dir)
        ]

    selected_plans = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_a_plan_gives_the_rows_worked_out_by_hand
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            name: pool.submit(
                run,
                name,
                write_tables(tmp_path_factory.mktemp(name), **EXAMPLES[name][0]),
            )
            for name in selected_plans
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_a_plan_gives_the_rows_worked_out_by_hand(results, name):
    actual_rows, empty_input_rows = results[name].result()

    assert_same_rows(actual_rows, EXAMPLES[name][1])
    assert len(empty_input_rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
