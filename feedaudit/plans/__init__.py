"""Predefined plans: functions that take a SparkSession and a data directory and return a DataFrame.

Plans never modify their inputs. Those that write use a new path under the shared directory and
return the data read back from it. To write to a custom location, use ``feedaudit.jobs``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from feedaudit.plans import (
    audits,
    baselines,
    detection,
    diagnosis,
    learning,
    loading,
    quality,
    raw_data,
    repair,
    reporting,
)

_MODULES = (
    audits,
    detection,
    loading,
    reporting,
    raw_data,
    quality,
    diagnosis,
    repair,
    baselines,
    learning,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in _MODULES
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
"""Registry of all plans, keyed by name."""
