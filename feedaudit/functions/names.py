"""Column expressions for normalizing names and for hashing and labelling rows."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(name: Column | str) -> Column:
    """Trim and uppercase a name for matching."""
    return F.upper(F.trim(name))


def content_hash(*columns: str) -> Column:
    """Return a 64-bit hash of the columns and their null flags, since ``xxhash64`` skips nulls."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def first_matching_label(conditions: Mapping[str, Column], otherwise: str) -> Column:
    """Return the first label whose condition is true, else ``otherwise``. Null counts as false."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items()),
        F.lit(otherwise)
    )


def explode_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Explode into one row for each label whose condition is true."""
    labels = F.array(
        *(F.when(condition, label) for label, condition in conditions.items())
    )
    return F.explode(F.array_compact(labels))
