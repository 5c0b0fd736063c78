"""Star schema definition (one fact table, five dimensions) and the warehouse storage interface."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedaudit.sources.schemas import SCHEMAS, Schema
from feedaudit.sources.tables import SourceTables


@dataclass(frozen=True)
class StarTable:
    """A warehouse table definition. The first column is the key."""

    name: str
    schema: Schema = field(hash=False)

    @property
    def key(self) -> str:
        return next(iter(self.schema))


# Only imported facts have a serial ``id``; it is not required for loading or reporting.
INDICATORS = StarTable("indicators", SCHEMAS["stored_indicators"])
DAYS = StarTable("daily", SCHEMAS["stored_days"])
CLIENTS = StarTable("clients", SCHEMAS["stored_clients"])
PROVIDERS = StarTable("providers", SCHEMAS["stored_providers"])
REPORT_TYPES = StarTable("reports", {"report_id": "bigint", "report_type": "string"})
EXECUTIONS = StarTable(
    "executions",
    {
        "execution_id": "bigint",
        "execution_date": "string",
        "execution_year": "int",
        "execution_month": "int",
        "execution_day": "int",
        "execution_hour": "int",
        "execution_minute": "int",
    },
)
DIMENSIONS = (DAYS, CLIENTS, PROVIDERS, REPORT_TYPES, EXECUTIONS)
TABLES = (INDICATORS, *DIMENSIONS)

# The input tables that hold the dump of an existing warehouse.
DUMP_TABLE_NAMES = {
    INDICATORS: "stored_indicators",
    DAYS: "stored_days",
    CLIENTS: "stored_clients",
    PROVIDERS: "stored_providers",
}

FACT_COLUMNS = [name for name in INDICATORS.schema if name != INDICATORS.key]
LOAD_KEY = ["execution_id", "report_id"]


class Load(NamedTuple):
    """Identifies one report type's facts in one execution, which a retry overwrites as a unit."""

    execution_id: int
    report_id: int


def build_load_filter(loads: Sequence[Load]) -> Column:
    """Build a predicate matching facts in ``loads``. Both warehouse backends push it down."""
    predicates = (
        (F.col("execution_id") == load.execution_id)
        & (F.col("report_id") == load.report_id)
        for load in loads
    )
    return reduce(or_, predicates, F.lit(False))


class Star(NamedTuple):
    """The fact table and three dimensions used for reporting."""

    facts: DataFrame
    days: DataFrame
    clients: DataFrame
    providers: DataFrame

    @classmethod
    def stored(cls, tables: SourceTables) -> "Star":
        """Read a warehouse dump from the ``stored_*`` tables."""
        return cls(*(tables[name] for name in DUMP_TABLE_NAMES.values()))

    @property
    def dimensions(self) -> dict[StarTable, DataFrame]:
        return {DAYS: self.days, CLIENTS: self.clients, PROVIDERS: self.providers}

    def with_facts(self, facts: DataFrame) -> "Star":
        """Return a copy with the given facts and the same dimensions."""
        return self._replace(facts=facts)


class Warehouse(ABC):
    """Storage interface for the star schema. Writes are idempotent and assume a single writer."""

    @abstractmethod
    def exists(self, table: StarTable) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def create(self, table: StarTable) -> None:
        """Create the table if it does not exist."""

    @abstractmethod
    def drop(self, table: StarTable) -> None:
        """Drop the table if it exists."""

    @abstractmethod
    def read(self, table: StarTable, loads: Sequence[Load] | None = None) -> DataFrame:
        """Read the table's declared columns, optionally filtering facts to ``loads``."""

    @abstractmethod
    def insert_absent(self, rows: Mapping[StarTable, DataFrame]) -> None:
        """Insert each dimension's rows (one per key), skipping keys that already exist."""

    @abstractmethod
    def replace_facts(self, facts: DataFrame, loads: Sequence[Load]) -> None:
        """Overwrite the given loads with ``facts``, leaving all other loads unchanged."""

    def star(self, loads: Sequence[Load] | None = None) -> Star:
        """Return the reporting tables, optionally filtering facts to ``loads``."""
        return Star(
            self.read(INDICATORS, loads), *map(self.read, (DAYS, CLIENTS, PROVIDERS))
        )

    def drop_all(self) -> None:
        """Drop only the six warehouse tables, fact table first. Audits never call this."""
        for table in TABLES:
            self.drop(table)
