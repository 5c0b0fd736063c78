"""Discover recurring site failure patterns by clustering the symptoms of flagged days."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedaudit.columns import FEED_DAY_KEY
from feedaudit.frames import materialize
from feedaudit.models.fitting import RUNAWAY_ITERATIONS, require_converged
from feedaudit.models.symptoms import SHIFTS

# Clustering features, mapped to their labels for high and low centroid values.
_SYMPTOM_LABELS = {
    "rows_shift": ("more rows", "fewer rows"),
    "stores_shift": ("more stores", "fewer stores"),
    "value_shift": ("higher values", "lower values"),
    "repeated": ("repeated items", None),
    "several_runs": ("delivered by several runs", None),
    "nulls": ("null values", None),
    "extra_zeros": ("zero values", None),
    "negatives": ("negative values", None),
    "even_values": ("only even values", None),
}
_SYMPTOM_THRESHOLD = 0.3


def discover_patterns(
    symptoms: DataFrame, patterns: int = 10, seed: int = 0
) -> DataFrame:
    """Group days into at most ``patterns`` clusters with k-means.

    Returns each day with its ``pattern``, numbered from 1 for the most frequent, a
    ``description`` of that pattern's dominant symptoms, and the day's own symptoms.
    """
    # Scale shifts to [-1, 1] so they carry the same weight as the share features.
    scaled = (
        F.tanh(F.col(name) * 0.75) if name in SHIFTS else F.col(name)
        for name in _SYMPTOM_LABELS
    )
    days = materialize(
        symptoms.repartition(*FEED_DAY_KEY).sortWithinPartitions(*FEED_DAY_KEY)
    )
    if days.isEmpty():
        placeholders = F.lit(0).alias("pattern"), F.lit("").alias("description")
        return days.select(*FEED_DAY_KEY, *placeholders, *_SYMPTOM_LABELS)

    features_df = days.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(k=patterns, seed=seed, maxIter=RUNAWAY_ITERATIONS, tol=1e-3).fit(
        features_df
    )
    require_converged(model.summary.numIter, RUNAWAY_ITERATIONS, "the fault patterns")
    sizes = model.summary.clusterSizes
    clusters_by_size = sorted(range(len(sizes)), key=lambda cluster: -sizes[cluster])
    descriptions = [_describe_cluster(centroid) for centroid in model.clusterCenters()]
    cluster = F.col("prediction")
    return model.transform(features_df).select(
        *FEED_DAY_KEY,
        F.array_position(F.lit(clusters_by_size), cluster).cast("int").alias("pattern"),
        F.get(F.lit(descriptions), cluster).alias("description"),
        *_SYMPTOM_LABELS,
    )


def _describe_cluster(centroid: Sequence[float]) -> str:
    """Describe a centroid's dominant symptoms, in descending order of magnitude."""
    ranked = sorted(
        zip(centroid, _SYMPTOM_LABELS.values()), key=lambda pair: -abs(pair[0])
    )
    labels = [
        high if x > 0 else low
        for x, (high, low) in ranked
        if abs(x) >= _SYMPTOM_THRESHOLD
    ]
    return ", ".join(labels) or "only slight deviations"
