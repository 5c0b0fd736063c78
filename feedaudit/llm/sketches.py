"""Mergeable quantile sketches with a relative error bound, stored as DataFrame rows.

Implements DDSketch (Masson, Rim and Lee, 2019), which counts values in logarithmic buckets. Merging
sums the counts, so a sketch is independent of input partitioning and ordering, and per-group or
per-delivery sketches can be stored and merged later. Values from 1e-9 to 1e9 need at most about
4,000 buckets.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005

_GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Sentinel index, low enough that the bucket's representative value underflows to 0.
_ZERO_BUCKET = -(2**31)


def build_sketches(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Build one sketch per key, as rows of ``bucket`` and ``count``.

    Null, negative and non-finite values are excluded.
    """
    value = F.col(value_column).cast("double")
    bucket = F.when(value > 0, F.ceil(F.log(value) / math.log(_GROWTH))).otherwise(
        _ZERO_BUCKET
    )
    valid_df = df.filter((value >= 0) & (value < math.inf))
    return valid_df.groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by key. The result is identical to sketching all the values at once."""
    return sketches_df.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the value ``count`` and estimated quantiles for each key.

    ``quantiles`` maps output column names to probabilities in [0, 1]. Each estimate is within
    ``RELATIVE_ERROR`` of the smallest value whose cumulative fraction reaches that probability.
    """
    key_window = Window.partitionBy(*keys)
    cumulative_df = sketches_df.withColumns(
        {
            "up_to": F.sum("count").over(key_window.orderBy("bucket")),
            "total": F.sum("count").over(key_window),
        }
    )
    bucket_value = F.pow(F.lit(_GROWTH), "bucket") * (2 / (1 + _GROWTH))
    return cumulative_df.groupBy(*keys).agg(
        F.sum("count").alias("count"),
        *(
            F.min(
                F.when(F.col("up_to") >= probability * F.col("total"), bucket_value)
            ).alias(name)
            for name, probability in quantiles.items()
        ),
    )
