"""Tests for replacing flagged days with re-scraped data."""

from collections import defaultdict
from itertools import count

import pytest

from feedaudit import Audit, SourceTables
from feedaudit.columns import ON_HAND, POS_QTY
from feedaudit.operators.regeneration import replace_flagged_days
from feedaudit.plans.repair import regenerate_until_stable
from feedaudit.plans.sql import get_sql
from tests.support import (
    WINDOW,
    assert_same_rows,
    jan,
    numpy_fences,
    make_single_client_tables,
    make_rescrape_row,
    collect_sorted_rows,
    run_sql,
    series,
    write_tables,
)

KPI_POSITIONS = {"SELLOUT": [0, 1], "INVENTORY": [2]}
ROWS_POSITION = 3


def find_flagged_days(report_type, totals_by_day):
    """Return a feed's flagged days, given a dict mapping each day to its four totals."""

    def find_outlier_days(position):
        low, high = numpy_fences(
            [totals[position] for totals in totals_by_day.values()]
        )
        return {
            day
            for day, totals in totals_by_day.items()
            if not low <= totals[position] <= high
        }

    kpi_outliers = set().union(*map(find_outlier_days, KPI_POSITIONS[report_type]))
    return kpi_outliers and kpi_outliers | find_outlier_days(ROWS_POSITION)


def regenerate_feed_by_feed(data_dir):
    totals_by_feed = defaultdict(dict)
    attempts = defaultdict(list)
    result = []
    for row in run_sql(data_dir, get_sql("daily_totals"))[1]:
        totals_by_feed[row[:3]][row[3]] = row[-4:]
    for row in sorted(run_sql(data_dir, get_sql("attempt_totals"))[1]):
        attempts[row[:3], row[3]].append(row[-4:])
    for feed, totals_by_day in totals_by_feed.items():
        first_round, attempts_used = {}, defaultdict(int)
        for iteration in count(1):
            flagged_days = find_flagged_days(feed[0], totals_by_day)
            first_round = dict.fromkeys(flagged_days, iteration) | first_round
            replaceable_days = [day for day in flagged_days if attempts[feed, day]]
            if not replaceable_days:
                break
            for day in replaceable_days:
                totals_by_day[day] = attempts[feed, day].pop(0)
                attempts_used[day] += 1
        result += [
            (
                *feed,
                day,
                first_round[day],
                attempts_used[day],
                *totals_by_day[day],
                day in flagged_days,
            )
            for day in first_round
        ]
    return result


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir", "empty_dir"])
def test_regenerate_until_stable_matches_reference_implementation(spark, request, data):
    data_dir = request.getfixturevalue(data)

    result = regenerate_until_stable(spark, data_dir).collect()

    assert_same_rows(result, regenerate_feed_by_feed(data_dir))


def test_repairing_one_day_can_expose_another_outlier(spark, tmp_path):
    tables = make_single_client_tables(
        sellout_detail=series(10, 10, 10, 10, 10, 10, 14, 500),
        rescrape_detail=[
            make_rescrape_row(17, 10, 2),
            make_rescrape_row(17, 400, 1),
            make_rescrape_row(17, 9, 3),
        ],
    )

    result_df = regenerate_until_stable(spark, write_tables(tmp_path, **tables))

    assert collect_sorted_rows(
        result_df, "daily", "first_round", "attempts_used", POS_QTY, "still_flagged"
    ) == [
        (jan(16), 3, 0, 14, True),
        (jan(17), 1, 2, 10, False),
    ]


def test_flagged_day_is_fully_replaced_or_removed(spark, tmp_path):
    rescrapes = [
        *[make_rescrape_row(11, 4, 2)] * 2,
        make_rescrape_row(11, 7, 1),
        make_rescrape_row(12, 7, 1),
    ]
    tables = make_single_client_tables(
        sellout_detail=series(0, 20, 10, 10, 10, 10, 10), rescrape_detail=rescrapes
    )
    audit = Audit(SourceTables(spark, write_tables(tmp_path, **tables)), WINDOW)

    repaired_df = replace_flagged_days(audit.rows, audit.flagged_days, audit.rescrapes)

    assert collect_sorted_rows(repaired_df, "daily", "origin", POS_QTY, ON_HAND) == [
        *[(jan(11), "rescraped", 4, None)] * 2,
        *((jan(day), "kept", 10, None) for day in range(12, 17)),
    ]
    assert collect_sorted_rows(
        replace_flagged_days(repaired_df, audit.flagged_days, audit.rescrapes)
    ) == collect_sorted_rows(repaired_df)
