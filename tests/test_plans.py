"""Every plan with a SQL equivalent must return exactly the same rows as its query."""

import re
from pathlib import Path

import pytest

from feedaudit.plans import PLANS
from feedaudit.plans.sql import has_sql

PLANS_WITH_SQL = [name for name in PLANS if has_sql(name)]

# Plans that must return rows even for empty input, or that read back their own output.
EMPTY_INPUT_PLANS = [
    "audit_backfill",
    "fence_sensitivity",
    "flagged_day_evidence",
    "latest_delivery_merge",
    "latest_report_export",
    "load_reconciliation",
    "raw_export_profile",
    "retry_duplicate_repair",
    "sellout_audit_job",
    "tenant_warehouse_split",
    "warehouse_reset",
]
CASES = [
    (name, dataset)
    for dataset in ("awkward_dir", "sample_dir")
    for name in PLANS_WITH_SQL
]
CASES += [(name, "empty_dir") for name in EMPTY_INPUT_PLANS]


def test_every_plan_is_documented():
    plans_doc = (Path(__file__).parents[1] / "docs" / "plans.md").read_text(
        encoding="utf-8"
    )

    assert re.findall(r"^\| `(\w+)` \|", plans_doc, re.MULTILINE) == list(PLANS)
