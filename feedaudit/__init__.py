"""Detect days with likely duplicated or missing data in scraped retail feeds, using PySpark."""

from feedaudit.audit import Audit
from feedaudit.session import session_builder
from feedaudit.settings import (
    INVENTORY,
    REPORTS,
    SELLOUT,
    AuditWindow,
    FenceRule,
    ReportSpec,
)
from feedaudit.sources.tables import SourceTables

__all__ = [
    "INVENTORY",
    "REPORTS",
    "SELLOUT",
    "Audit",
    "AuditWindow",
    "FenceRule",
    "ReportSpec",
    "SourceTables",
    "session_builder",
]
