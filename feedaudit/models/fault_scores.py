"""Estimate the probability that a day is faulty, using changes in past re-scrapes as labels."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedaudit.columns import FEED_DAY_KEY
from feedaudit.frames import materialize
from feedaudit.models.fitting import RUNAWAY_ITERATIONS, require_converged
from feedaudit.models.symptoms import SHARES, SHIFTS
from feedaudit.operators.regeneration import with_fault_labels

# Task completion order adds floating-point noise to a fit. Rounding keeps scores reproducible.
_WEIGHT_DECIMALS = 3


@dataclass(frozen=True)
class FaultModel:
    """A logistic regression on a day's symptoms."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(cls, labelled: DataFrame) -> "FaultModel":
        """Fit on symptoms labelled by ``was_faulty``; intercept-only if either class is missing."""
        features = _build_features()
        examples = labelled.dropna(subset=["was_faulty"]).select(
            F.col("was_faulty").cast("double").alias("label"),
            array_to_vector(F.array(*features.values())).alias("features"),
        )
        label = F.col("label")
        positives, negatives = examples.agg(
            F.count_if(label == 1), F.count_if(label == 0)
        ).first()
        if not positives or not negatives:
            return cls(math.log((positives + 1) / (negatives + 1)), {})
        estimator = LogisticRegression(
            regParam=0.01, maxIter=RUNAWAY_ITERATIONS, tol=1e-5
        )
        model = estimator.fit(examples)
        require_converged(
            model.summary.totalIterations, RUNAWAY_ITERATIONS, "the fault model"
        )
        weights = model.coefficients.toArray().round(_WEIGHT_DECIMALS).tolist()
        return cls(
            round(model.intercept, _WEIGHT_DECIMALS), dict(zip(features, weights))
        )

    def score(self) -> Column:
        """Return a column with the fault probability for each row of symptoms."""
        features = _build_features()
        terms = (features[name] * weight for name, weight in self.weights.items())
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def train_and_score_days(
    symptoms: DataFrame, rescrapes: DataFrame, trained_until: date
) -> DataFrame:
    """Train on the days up to ``trained_until`` and score all later ones.

    Labels for the scored days are returned for evaluation and are never used in training.
    """
    days = materialize(with_fault_labels(symptoms, rescrapes))
    is_train = F.col("daily") <= trained_until
    model = FaultModel.fit(days.filter(is_train))
    return days.filter(~is_train).select(
        *FEED_DAY_KEY, "was_faulty", model.score().alias("score")
    )


def _build_features() -> dict[str, Column]:
    """Build features, capping absolute shifts at 1 (a doubling) as larger ones add no signal."""
    magnitudes = {name: F.least(F.abs(name), F.lit(1.0)) for name in SHIFTS}
    return magnitudes | {name: F.col(name) for name in SHARES}
