"""Tests that results are independent of summation order and exact totals are compared strictly."""

import pytest

from feedaudit import SELLOUT, Audit, SourceTables
from feedaudit.plans.repair import rescrape_item_changes
from tests.support import (
    WINDOW,
    make_detail_row,
    jan,
    make_single_client_tables,
    make_rescrape_row,
    collect_sorted_rows,
    series,
    write_tables,
)

ORDERS = [(0.1, 0.2, 0.3), (0.3, 0.2, 0.1)]


def collect_flagged_days(spark, data_dir, rows):
    tables = SourceTables(
        spark, write_tables(data_dir, **make_single_client_tables(sellout_detail=rows))
    )
    return [
        day.day
        for (day,) in collect_sorted_rows(
            Audit(tables, WINDOW, [SELLOUT]).flagged_days, "daily"
        )
    ]


@pytest.mark.parametrize("order", ORDERS)
def test_zero_lower_fence_is_floored_regardless_of_summation_order(
    spark, tmp_path, order
):
    rows = [
        *series(0.7, 0.8, 0.8),
        *(make_detail_row(day, qty) for day in (13, 14) for qty in order),
    ]

    assert collect_flagged_days(spark, tmp_path, rows) == [10, 11, 12, 13, 14]


@pytest.mark.parametrize("step", [1, -1])
def test_one_unit_deviation_is_flagged_for_large_totals(spark, tmp_path, step):
    assert collect_flagged_days(
        spark, tmp_path, series(2e12, 2e12, 2e12, 2e12, 2e12 + step)[::step]
    ) == [14]


@pytest.mark.parametrize(("old", "new"), [ORDERS, ORDERS[::-1]])
def test_items_with_equal_sums_are_unchanged_regardless_of_summation_order(
    spark, tmp_path, old, new
):
    items = {
        "same": (old, new),
        "was_doubled": ([2 * qty for qty in old], new),
        "was_higher": ([2e12 + 1], [2e12]),
    }
    rows, rescrapes = series(5, 5, 5, 5), []
    for product, (original_quantities, rescraped_quantities) in items.items():
        rows += [
            make_detail_row(14, qty, product=product) for qty in original_quantities
        ]
        rescrapes += [
            make_rescrape_row(14, qty, 1, product=product)
            for qty in rescraped_quantities
        ]
    data_dir = write_tables(
        tmp_path,
        **make_single_client_tables(sellout_detail=rows, rescrape_detail=rescrapes)
    )

    changes_df = rescrape_item_changes(spark, data_dir)

    assert collect_sorted_rows(changes_df, "daily", "change_type", "item_count") == [
        (jan(14), change_type, 1) for change_type in items
    ]
