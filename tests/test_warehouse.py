"""Tests for loading, reconciling and dropping the star schema, in the catalog and in a database."""

import pytest

from feedaudit import SELLOUT
from feedaudit.columns import FEED_KEY, MEASURES, POS_QTY, ROW_COUNT
from feedaudit.plans.sandbox import create_scratch_warehouse
from feedaudit.warehouse.reconciliation import (
    ReconciliationError,
    reconcile,
    require_checks_passed,
)
from feedaudit.warehouse.star import (
    CLIENTS,
    Star,
)
from feedaudit.warehouse.tenants import read_client_star, write_client_stars
from feedaudit.warehouse.upkeep import deduplicate_imported_facts
from tests.support import make_df, collect_sorted_rows

FLAGGED_SCHEMA = {
    **dict.fromkeys(FEED_KEY, "string"),
    "daily": "date",
    **dict.fromkeys(MEASURES, "double"),
    ROW_COUNT: "bigint",
}
FIRST, SECOND = 202401310930, 202401310931


def make_star(spark, *facts):
    """Build a star schema from (client ID, day of January, quantity) facts.

    The date dimension contains only days 1 to 3.
    """
    fact_rows = [
        (fact_id, client_id, 1, 3, FIRST, 20240100 + day, quantity, 0, 0, 0)
        for fact_id, (client_id, day, quantity) in enumerate(facts)
    ]
    date_rows = [(20240100 + day, f"2024/01/0{day}", 2024, 1, day) for day in (1, 2, 3)]
    return Star(
        make_df(spark, "stored_indicators", fact_rows),
        make_df(spark, "stored_days", date_rows),
        make_df(spark, "stored_clients", [(1, "A"), (2, "B")]),
        make_df(spark, "stored_providers", [(3, "SHOP"), (4, "UNUSED")]),
    )


def test_drop_all_preserves_unrelated_tables(spark):
    warehouse = create_scratch_warehouse(spark, make_star(spark, (1, 1, 5)))
    spark.range(3).write.saveAsTable(f"{warehouse.database}.neighbour")

    warehouse.drop_all()

    assert spark.table(f"{warehouse.database}.neighbour").count() == 3


def test_import_raises_when_tables_already_exist(spark):
    warehouse = create_scratch_warehouse(spark)
    warehouse.create(CLIENTS)

    with pytest.raises(ValueError, match="already has the tables clients"):
        warehouse.import_star(make_star(spark))


@pytest.mark.parametrize(
    ("computed", "loaded", "passed"),
    [(100, 80, True), (100, 120, True), (100, 79, False), (100, 121, False)]
    + [(0, 0, True), (0, 1, False), (-100, -119, True)],
)
def test_loaded_total_reconciles_within_20_percent_tolerance(
    spark, computed, loaded, passed
):
    checks_df = reconcile(
        make_star(spark, (1, 1, computed)).facts, make_star(spark, (1, 1, loaded))
    )

    assert checks_df.first() == (POS_QTY, computed, loaded, passed)


def test_day_check_fails_for_unexpected_days_but_not_missing_days(spark):
    computed_df = make_star(spark, (1, 1, 100), (1, 2, 1)).facts

    missing_day_checks_df = reconcile(computed_df, make_star(spark, (1, 1, 100)))
    extra_day_checks_df = reconcile(
        computed_df, make_star(spark, (1, 1, 100), (1, 3, 1))
    )

    assert missing_day_checks_df.tail(2) == [
        ("unexpected_days", 0, 0, True),
        ("unloaded_days", 0, 1, True),
    ]
    with pytest.raises(ReconciliationError, match="SELLOUT.*: unexpected_days is 1.0"):
        require_checks_passed(extra_day_checks_df, "SELLOUT")


def test_fact_without_date_dimension_row_is_not_counted_as_loaded(spark):
    star = make_star(spark, (1, 1, 50), (1, 9, 50))

    assert reconcile(star.facts, star).first() == (POS_QTY, 100, 50, False)


def test_client_star_schema_excludes_other_clients_data(spark, tmp_path):
    output_dir = str(tmp_path / "stars")
    write_client_stars(
        make_star(spark, (1, 1, 5), (1, 1, 5), (1, 9, 5), (2, 2, 6)), output_dir
    )

    client_star = read_client_star(spark, output_dir, 1)

    assert collect_sorted_rows(client_star.facts, "id", "client_id") == [
        (0, 1),
        (1, 1),
        (2, 1),
    ]
    assert collect_sorted_rows(client_star.days, "daily") == [("2024/01/01",)]
    assert collect_sorted_rows(client_star.clients) == [(1, "A")]
    assert collect_sorted_rows(client_star.providers) == [(3, "SHOP")]
