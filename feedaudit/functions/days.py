"""Parsing, formatting, keys and arithmetic for business dates and execution timestamps."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedaudit.settings import AUDIT_TIME, AuditWindow

# Dates are formatted as yyyy/MM/dd and execution timestamps as yyyy/MM/dd-HH:mm.
DAY_PATTERN = r"\A(?!0000)[0-9]{4}/[0-9]{2}/[0-9]{2}\z"
EXECUTION_TEMPLATE = "%04d/%02d/%02d-%02d:%02d"


def parse_day(column: Column | str) -> Column:
    """Trim a string column and parse it strictly as yyyy/MM/dd; invalid dates become null."""
    trimmed = F.trim(column)
    iso_date = F.replace(trimmed, F.lit("/"), F.lit("-"))
    return F.when(trimmed.rlike(DAY_PATTERN), iso_date.try_cast("date"))


def trimmed_day_text() -> Column:
    """Trim the ``daily`` string so that each valid date has a single representation.

    Date parsing costs more than the rest of a scan. Grouping or joining on this string first
    allows it to be parsed once per group.
    """
    return F.trim("daily").alias("daily")


def with_parsed_day(df: DataFrame, into: str = "daily") -> DataFrame:
    """Parse the ``daily`` string into a date column; invalid dates become null.

    The single-element explode blocks predicate pushdown, so the string is parsed only at this
    point in the plan and not a second time at the scan.
    """
    return df.withColumn(into, F.explode(F.array(parse_day("daily"))))


def filter_valid_days(df: DataFrame) -> DataFrame:
    """Parse ``daily`` as a date and drop the rows where it is missing or invalid."""
    return with_parsed_day(df).filter(F.col("daily").isNotNull())


def in_window(date_col: str, window: AuditWindow) -> Column:
    """Check whether the date is in the window. Never null, and supports predicate pushdown."""
    return F.col(date_col).isNotNull() & F.col(date_col).between(
        window.first_day, window.last_day
    )


def week_start(date_col: Column | str) -> Column:
    """Return the Monday of the week containing the date."""
    return F.date_sub(date_col, F.weekday(date_col))


def date_range(start: Column, end: Column) -> Column:
    """Return the dates from ``start`` through ``end``; null if either is null or start > end."""
    return F.when(start <= end, F.sequence(start, end))


def day_key(date_col: Column | str) -> Column:
    """Convert the date to a yyyyMMdd integer key."""
    return (
        F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)
    ).cast("bigint")


def format_day(date_col: str) -> Column:
    """Format the date as yyyy/MM/dd."""
    return F.replace(F.col(date_col).cast("string"), F.lit("-"), F.lit("/"))


def format_execution_time(dt: datetime) -> str:
    """Format the timestamp as yyyy/MM/dd-HH:mm."""
    return EXECUTION_TEMPLATE % (dt.year, dt.month, dt.day, dt.hour, dt.minute)


def execution_key(dt: datetime) -> int:
    """Convert the timestamp to a yyyyMMddHHmm integer key."""
    return int(dt.strftime("%Y%m%d%H%M"))


def local_timestamp_literal(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, which is unaffected by time zone conversion."""
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def next_audit_date(loaded_at: str) -> Column:
    """Return the date of the first daily audit scheduled at or after ``loaded_at``."""
    load_date = F.col(loaded_at).cast("date")
    cutoff_time = F.make_dt_interval(
        hours=F.lit(AUDIT_TIME.hour), mins=F.lit(AUDIT_TIME.minute)
    )
    is_after_cutoff = F.col(loaded_at) > load_date.cast("timestamp_ntz") + cutoff_time
    return F.date_add(load_date, is_after_cutoff.cast("int"))
