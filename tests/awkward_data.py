"""Small tables that cover every edge case the jobs must handle.

All names and values, including the corrupted text, are synthetic test data.
"""

import random
from datetime import date, datetime, time, timedelta
from math import inf, nan

from tests.support import make_detail_row, jan, make_trial_series

LONG_NAME = "ALMACÉN " + "MUY " * 15 + "LARGO"
EDGE_CASE_CLIENT = "O'HARA/[SUR]: 100% {*}, S.A."

ROSTER = [
    ("Acme", 2, True, "host-b"),
    ("  acme ", 1, True, "host-a"),
    ("ACME", 0, False, "host-0"),
    ("caña dulce", 5, True, "host-b"),
    ("Twin", 5, True, "host-a"),
    (EDGE_CASE_CLIENT.lower(), 6, True, "host-a"),
    ("No Id", None, True, "host-a"),
    ("Dormant", 8, False, "host-a"),
    ("No Feeds", 9, True, "host-b"),
    ("\tTabbed", 10, True, "host-b"),
]
REGISTRY = [
    ("ACME", "SELLOUT", "SHOP", 1),
    ("ACME", "SELLOUT", "SHOP ONLINE", 1),
    ("ACME", "INVENTORY", "SHOP", 2),
    ("ACME", "SELLOUT", "UNLISTED", 3),
    ("ACME", "ORDERS", "SHOP", 4),
    ("ACME", "INVENTORY", LONG_NAME, None),
    ("ACME ", "INVENTORY", "SHOP", 2),
    ("CAÑA DULCE", "INVENTORY", "SHOP", 1),
    ("CAÑA DULCE", "INVENTORY", LONG_NAME, 2),
    ("TWIN", "SELLOUT", "SHOP", 1),
    ("TWIN", "INVENTORY", "SHOP", 1),
    (EDGE_CASE_CLIENT, "SELLOUT", "SHOP", -1),
    ("NO ID", "SELLOUT", "UNLISTED", 1),
    ("DORMANT", "SELLOUT", "SHOP", 1),
    ("TABBED", "SELLOUT", "SHOP", 1),
]
RUN_RANGES = [
    (date(2023, 12, 26), jan(1)),
    (jan(2), jan(9)),
    (jan(9), jan(10)),
    (jan(11), jan(20)),
    (jan(21), jan(29)),
    (jan(30), date(2024, 2, 1)),
]
EDGE_CASE_RUN_RANGES = [
    (jan(1), date(2024, 2, 5)),
    (None, jan(15)),
    (jan(12), None),
    (None, None),
    (jan(25), jan(22)),
    (date(1900, 1, 1), date(2100, 1, 1)),
]
EDGE_CASE_DAYS = [
    None,
    "",
    "  ",
    " 2024/01/15  ",
    "2024/01/15\n",
    "\t2024/01/15",
    "2024/1/9",
    "2024-01-15",
    "2024/02/30",
    "0000/01/01",
    "２０２４/01/15",
    "2023/01/15",
    "2025/01/15",
    "1582/10/10",
    '<td>"expired",\r\n' * 40,
]
EDGE_CASE_VALUES = [None, nan, inf, -inf, 0.0, -0.0, -3.0, 0.25]
EDGE_CASE_LABELS = [None, "", " p1 ", "p1", '2x1 "offer",\nline two\\', "#café\r"]
# Just before, at and just after an audit, and in the hour that daylight saving time skips.
EDGE_CASE_TIMESTAMPS = [
    datetime(2024, 1, 16, 9, 29, 59, 999_999),
    datetime(2024, 1, 16, 9, 30),
    datetime(2024, 1, 16, 9, 30, 0, 1),
    datetime(2024, 1, 31, 9, 30),
    datetime(2024, 1, 31, 9, 30, 0, 1),
    datetime(2024, 3, 10, 2, 30),
]


def make_edge_case_tables(seed=1):
    rng = random.Random(seed)
    runs = []
    details = {"SELLOUT": [], "INVENTORY": [], "ORDERS": []}
    rescrapes = []
    for client, report_type, provider, config_id in REGISTRY:
        for start, end in RUN_RANGES + EDGE_CASE_RUN_RANGES:
            run_id = sum(run[0] == client for run in runs) - 3
            runs.append(
                (
                    client,
                    run_id,
                    config_id,
                    start,
                    end,
                    rng.choice([None, *EDGE_CASE_TIMESTAMPS]),
                )
            )
            rows = [_make_edge_case_row(rng) for _ in range(rng.randrange(4))]
            if (start, end) in RUN_RANGES:
                days = (
                    start + timedelta(days=n) for n in range((end - start).days + 1)
                )
                rows += [row for day in days for row in _make_day_rows(rng, day)]
            details[report_type] += [
                {
                    **row,
                    "client": client,
                    "historical_execution_result_id": _maybe_inject_edge_case(
                        rng, run_id
                    ),
                }
                for row in rows
            ]
        feed = {"client": client, "report_type": report_type, "provider": provider}
        for day in range(9, 31):
            for attempt in rng.sample([1, 2, 5], rng.randrange(4)):
                rows = [*_make_day_rows(rng, jan(day)), _make_edge_case_row(rng)]
                rescrapes += [{**row, **feed, "attempt": attempt} for row in rows]
    runs.append(("ACME", 500, 50, jan(10), jan(16), None))
    near_duplicate_days = [
        (10, "A", None),
        (11, "A", None),
        (12, None, "A"),
        (14, None, "A"),
    ]
    details["SELLOUT"] += [
        make_detail_row(day, 4.0, run=500, store=store, product=product)
        for day, store, product in near_duplicate_days
    ]
    feed_without_runs = ("TWIN", "SELLOUT", "KIOSK", 77)
    stale_feed = ("ACME", "SELLOUT", "KIOSK", 50)
    return {
        "client_roster": ROSTER,
        "feed_registry": [*REGISTRY, feed_without_runs, stale_feed],
        "scrape_runs": runs,
        "sellout_detail": details["SELLOUT"] + details["ORDERS"],
        "inventory_detail": details["INVENTORY"],
        "rescrape_detail": rescrapes,
        "trial_detail": _make_trial_rows(),
        "provider_ids": [("SHOP", 1), ("SHOP ONLINE", 1), (LONG_NAME, 4)],
        "report_ids": [("SELLOUT", 1), ("INVENTORY", 2)],
        "lineitem": _make_shipments(rng),
        **_make_stored_warehouse(rng),
    }


def _maybe_inject_edge_case(rng, value, edge_cases=(None, 999)):
    return value if rng.random() < 0.96 else rng.choice(edge_cases)


def _make_day_rows(rng, day):
    """Generate one day's rows, occasionally injecting a fault typical of scraped sites."""
    faults = ["doubled", "huge", "repeated", "padded", "zero", "null", "cut", "absent"]
    fault = "zero" if day == jan(18) else rng.choice(faults + ["none"] * 32)
    factor = {"doubled": 2, "huge": 40, "zero": 0, "null": nan}.get(fault, 1)
    loaded_at = datetime.combine(day, time(6)) + timedelta(
        days=rng.choice([1, 1, 1, 4])
    )
    rows = [
        make_detail_row(
            f"{day:%Y/%m/%d}",
            _maybe_inject_edge_case(
                rng, factor * rng.choice([9.0, 10.0, 11.5]), EDGE_CASE_VALUES
            ),
            pos_sales=_maybe_inject_edge_case(
                rng, factor * rng.choice([100.0, 112.25]), EDGE_CASE_VALUES
            ),
            store=_maybe_inject_edge_case(rng, store, EDGE_CASE_LABELS),
            product=_maybe_inject_edge_case(rng, product, EDGE_CASE_LABELS),
            loaded_at=_maybe_inject_edge_case(rng, loaded_at, EDGE_CASE_TIMESTAMPS),
        )
        for store in ("S1", "S2", "S3")
        for product in ("P1", "P2")
    ]
    zero_measures = dict.fromkeys(["pos_qty", "pos_sales", "curr_on_hand_qty"], 0.0)
    padded_rows = rows + [{**row, **zero_measures} for row in rows]
    return {
        "repeated": rows * 3,
        "padded": padded_rows,
        "cut": rows[:1],
        "absent": [],
    }.get(fault, rows)


def _make_edge_case_row(rng):
    return make_detail_row(
        rng.choice(EDGE_CASE_DAYS),
        rng.choice(EDGE_CASE_VALUES),
        store=rng.choice(EDGE_CASE_LABELS),
        product=rng.choice(EDGE_CASE_LABELS),
        loaded_at=rng.choice(EDGE_CASE_TIMESTAMPS),
    )


def _make_trial_rows():
    """Generate trial feeds with level shifts, gaps, and edge-case dates and values."""
    rng, rows = random.Random(1), []
    for feed_index in range(12):
        levels = [rng.choice([0, 0.5, 8, 40]) for _ in range(4)]
        base_values = [
            level + rng.choice([0, 0, 0.25]) for level in levels for _ in range(28)
        ]
        values = (
            _maybe_inject_edge_case(rng, value, EDGE_CASE_VALUES)
            for value in base_values
        )
        report_type = rng.choice(["SELLOUT", "SELLOUT", "INVENTORY", "ORDERS"])
        rows += [
            {
                **row,
                "report_type": report_type,
                "daily": _maybe_inject_edge_case(rng, row["daily"], EDGE_CASE_DAYS),
            }
            for row in make_trial_series(
                f"SITE {feed_index}" if feed_index else "SHOP", *values
            )
        ]
    return rows


def _make_shipments(rng):
    return [
        (
            _maybe_inject_edge_case(rng, rng.randrange(3), [None]),
            _maybe_inject_edge_case(
                rng, datetime(2024, 1, rng.randint(1, 12), 23, 59), [None]
            ),
            _maybe_inject_edge_case(rng, 5.0, [500.0, *EDGE_CASE_VALUES]),
            _maybe_inject_edge_case(rng, 64.0, EDGE_CASE_VALUES),
            _maybe_inject_edge_case(rng, 0.25, EDGE_CASE_VALUES),
        )
        for _ in range(300)
    ] + [(0, datetime(2024, 1, 13), 0.0, nan, None)]


def _make_stored_warehouse(rng):
    """Generate warehouse tables with duplicates, gaps, invalid timestamps and an execution ID the audit reuses."""

    def make_measures():
        return [_maybe_inject_edge_case(rng, 8.0, EDGE_CASE_VALUES) for _ in range(4)]

    execution_ids = [
        7,
        202302301200,
        202312012400,
        202312010960,
        202312020930,
        202403100230,
    ]
    loads = [
        (execution_id, report_id)
        for execution_id in execution_ids
        for report_id in (1, 2)
    ]
    facts = [
        (client_id, report_id, provider_id, execution_id, date_key, *make_measures())
        for execution_id, report_id in [*loads, (202401310930, 1), (202312030930, 3)]
        for client_id in (1, 3, 99)
        for provider_id in (1, 98)
        for date_key in (20231130, 20231201, 20240118, 20231299)
        if rng.random() < 0.6
    ]
    facts += rng.sample(facts, 40)
    facts += [(3, 1, 2, 202403100230, 20231130, None, None, None, None)] * 2
    facts += [(1, 4, 1, 202312010930, 20231130, 1, 1, 1, 1)]
    facts += [(99, 4, 1, 202312020930, 1, 1, 1, 1, 1)]
    return {
        "stored_indicators": [(row_id, *fact) for row_id, fact in enumerate(facts)],
        "stored_days": [
            (20231130, "2023/11/30", 2023, 11, 30),
            (20231201, "2023/12/01", 2023, 12, 1),
            (20240118, ' 18, "January" ', 2024, 1, 18),
        ],
        "stored_clients": [(1, "ACME, FORMERLY"), (3, "GONE")],
        "stored_providers": [(1, "OLD SHOP"), (2, "CLOSED")],
    }
