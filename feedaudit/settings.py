"""Audit scope and thresholds: report types, the audit window and the outlier fence rule."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from feedaudit.columns import MEASURES, ON_HAND, POS_QTY, POS_SALES

# The audit is due every morning at this local time, before clients open their dashboards.
BUSINESS_TIMEZONE = "America/Mexico_City"
AUDIT_TIME = time(9, 30)


@dataclass(frozen=True)
class ReportSpec:
    """A report type: its registry name, its detail table and its KPIs.

    ``measures`` maps each KPI (a warehouse measure) to its source column.
    The first KPI is the report's *quantity*, which single-metric analyses use.
    For other KPIs or series keys, see ``feedaudit.operators.outliers.audit_table``.
    """

    name: str
    table: str
    measures: Mapping[str, str] = field(hash=False)

    def __post_init__(self) -> None:
        if not self.measures or not set(self.measures) <= set(MEASURES):
            raise ValueError(
                f"The KPIs of {self.name} must be one or more of {MEASURES}"
            )

    @property
    def kpis(self) -> list[str]:
        return list(self.measures)

    @property
    def quantity(self) -> str:
        return self.kpis[0]


SELLOUT = ReportSpec(
    "SELLOUT", "sellout_detail", {POS_QTY: "pos_qty", POS_SALES: "pos_sales"}
)
INVENTORY = ReportSpec("INVENTORY", "inventory_detail", {ON_HAND: "curr_on_hand_qty"})
REPORTS = (SELLOUT, INVENTORY)


@dataclass(frozen=True)
class AuditWindow:
    """A lookback window of ``days`` days, ending the day before ``audit_date``."""

    audit_date: date
    days: int = 21

    def __post_init__(self) -> None:
        if self.days < 1:
            raise ValueError(f"A window needs at least one day, not {self.days}")

    @property
    def first_day(self) -> date:
        return self.audit_date - timedelta(days=self.days)

    @property
    def last_day(self) -> date:
        return self.audit_date - timedelta(days=1)

    @property
    def due_at(self) -> datetime:
        """The local time at which this window's audit is due."""
        return datetime.combine(self.audit_date, AUDIT_TIME)

    def reaching_back_to(self, first_date: date) -> "AuditWindow":
        """Return this window extended to cover the window of every audit since ``first_date``."""
        if first_date > self.audit_date:
            raise ValueError(
                f"The first audit date {first_date} is after {self.audit_date}"
            )
        return AuditWindow(
            self.audit_date, self.days + (self.audit_date - first_date).days
        )


@dataclass(frozen=True)
class FenceRule:
    """Outlier thresholds for daily totals. The defaults are Tukey's outer fences.

    Attributes:
        multiplier: distance from a quartile to its fence, in interquartile ranges.
        floor: replaces a lower fence at or below 0, so that an all-zero day is flagged even in
            a high-variance feed.
        require_kpi_outlier: report a series only if one of its KPIs, and not just its row
            count, has an outlier on some day.
    """

    multiplier: float = 3.0
    floor: float = 1.0
    require_kpi_outlier: bool = True

    def __post_init__(self) -> None:
        if self.multiplier < 0:
            raise ValueError(
                f"The fence multiplier cannot be negative: {self.multiplier}"
            )


OUTER_FENCES = FenceRule()


def business_now() -> datetime:
    """Return the current naive datetime in the business time zone, truncated to the minute."""
    return datetime.now(ZoneInfo(BUSINESS_TIMEZONE)).replace(
        second=0, microsecond=0, tzinfo=None
    )
