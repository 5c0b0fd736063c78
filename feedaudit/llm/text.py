"""Shared word tokenization and Arrow UDF helpers for the text operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# A word is a run of characters other than ASCII whitespace. In Python, ``bytes.split()`` produces
# the same words, and ``bytes.lower()`` affects only A-Z.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def to_utf8_bytes(text: str | Column) -> Column:
    """Convert a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def word_count(text: str | Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast(
        "bigint"
    )


def apply_arrow_udf(
    func_factory: Callable[[], Callable], return_type: str, column: Column
) -> Column:
    """Apply a Python function to each value in ``column`` using an Arrow UDF.

    ``func_factory`` creates the function once per task, so it can load a model or set up a cache.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            yield pa.array([func(value.as_py()) for value in batch], arrow_type)

    # Mark the UDF nondeterministic so the optimizer does not inline it into filters and run it twice.
    return process_batches.asNondeterministic()(column)
