"""Multi-label toxicity classification with a chain of linear classifiers.

Each classifier uses the text's terms and the probabilities from earlier classifiers as features
(Read et al., "Classifier Chains for Multi-label Classification", 2011). Training uses out-of-fold
probabilities, so the weight given to an earlier classifier reflects how well it performs on
unseen text.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedaudit.frames import prepare_lookup, stage
from feedaudit.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from feedaudit.llm.text import apply_arrow_udf, to_utf8_bytes

STEM_LENGTHS = (4, 5, 7)

_TOKEN_PATTERN = re.compile(r"[^\W_]+|[^\w\s]+")
# Longer tokens are represented only by their stems.
_MAX_TERM_LENGTH = 40
# Length normalization is 1 for a text with this many distinct tokens.
_TYPICAL_TOKENS = 200
_NO_FOLD = -1


@dataclass(frozen=True)
class Training:
    """Hyperparameters for training a classifier chain.

    At most ``max_documents`` labelled documents are sampled by id hash. Each model is limited to
    the ``max_terms`` terms most predictive of its category, and the ``l1`` and ``l2``
    regularization penalties prune those further.
    """

    max_documents: int = 20_000
    max_terms: int = 1000
    folds: int = 3
    l1: float = 0.1
    l2: float = 0.003

    def __post_init__(self):
        if self.folds < 2:
            raise ValueError("Out-of-fold predictions need at least two folds")


class TermIndex:
    """Vectorizes text into sparse features over a fixed vocabulary."""

    def __init__(self, terms: Iterable[str]):
        self.columns = {term: column for column, term in enumerate(terms)}
        self._openings = {term[: STEM_LENGTHS[0]] for term in self.columns}

    def features(self, text: bytes) -> tuple[list[int], list[float]]:
        """Return column indices and values, normalized to discount chance matches in long texts."""
        tokens = _extract_tokens(text)
        prefix_len = STEM_LENGTHS[0]
        counts = _count_terms(
            [token for token in tokens if token[:prefix_len] in self._openings]
        )
        matched_terms = sorted(counts.keys() & self.columns.keys())
        scale = (_TYPICAL_TOKENS / max(len(tokens), 1)) ** 0.25
        values = [scale * (1 + math.log(counts[term])) for term in matched_terms]
        return [self.columns[term] for term in matched_terms], values


@dataclass(frozen=True, eq=False)
class ClassifierChain:
    """A fitted classifier chain.

    ``weights`` has one row per category: a weight per term, the bias, and a weight for each
    category's probability, which is 0 unless that category comes earlier in the chain.
    """

    categories: tuple[str, ...]
    terms: tuple[str, ...]
    weights: np.ndarray

    def probabilities(self, text: str | Column) -> Column:
        """Return a struct of per-category probabilities for the full text; null counts as empty."""
        index = TermIndex(self.terms)
        bias_idx = len(self.terms)

        def predict(text_bytes: bytes) -> tuple[float, ...]:
            columns, values = index.features(text_bytes)
            logits = self.weights[:, columns] @ values + self.weights[:, bias_idx]
            probs = np.zeros(len(logits))
            for label_idx, logit in enumerate(logits):
                probs[label_idx] = sigmoid(
                    logit + self.weights[label_idx, bias_idx + 1 :] @ probs
                )
            return tuple(probs)

        fields = ", ".join(f"`{category}`: double" for category in self.categories)
        return apply_arrow_udf(
            lambda: predict, f"struct<{fields}>", to_utf8_bytes(text)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the chain as Parquet to a new directory."""
        schema = "categories array<string>, terms array<string>, weights array<array<double>>"
        row = (self.categories, self.terms, self.weights.tolist())
        spark.createDataFrame([row], schema).repartition(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClassifierChain":
        """Load a chain written by ``save``."""
        row = spark.read.parquet(path).first()
        return cls(tuple(row.categories), tuple(row.terms), np.array(row.weights))


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: Training = Training(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ClassifierChain:
    """Fit one classifier per category, in the given order; ``labels`` has a 0/1 column for each.

    A null label excludes the document from that classifier only. Duplicate ids are resolved by
    taking the maximum label and the maximum text. Rows with a null id and labels with no matching
    document are ignored. A category with no labels predicts 0.5 for every text, which flags
    nothing at the default threshold.
    """
    sample = _labelled_sample(docs, labels, categories, config, id_column, text_column)
    terms_by_model = _select_discriminative_terms(sample, len(categories), config)
    terms = sorted(
        {term for model_terms in terms_by_model.values() for term in model_terms}
    )
    features, folds, targets = _collect_training_data(
        sample, TermIndex(terms), len(categories)
    )

    features = features.with_column(np.ones(len(folds)))
    weights = np.zeros((len(categories), len(terms) + 1 + len(categories)))
    for label_idx, target in enumerate(targets.T):

        def fit_excluding(fold: int) -> np.ndarray:
            mask = np.ones(features.shape[1], bool)
            mask[: len(terms)] = [
                term in terms_by_model.get((label_idx, fold), ()) for term in terms
            ]
            train_features = features.masked((folds != fold) & ~np.isnan(target), mask)
            return fit_logistic(
                train_features, np.nan_to_num(target), config.l1, config.l2
            )

        weights[label_idx, : features.shape[1]] = fit_excluding(_NO_FOLD)
        if label_idx + 1 < len(categories):
            logits = np.stack(
                [features.dot(fit_excluding(fold)) for fold in range(config.folds)]
            )
            features = features.with_column(
                sigmoid(logits[folds, np.arange(len(folds))])
            )

    unused = np.flatnonzero(~weights[:, : len(terms)].any(axis=0))
    used_terms = np.delete(np.array(terms, object), unused)
    return ClassifierChain(
        tuple(categories), tuple(used_terms), np.delete(weights, unused, axis=1)
    )


def score_toxicity(
    docs: DataFrame,
    chain: ClassifierChain,
    reject: Sequence[str] | None = None,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace the ``probabilities`` and ``kept`` columns, preserving all rows.

    ``kept`` is true unless a category in ``reject`` (default: all) scores above ``threshold``.
    """
    is_kept = F.lit(True)
    for category in chain.categories if reject is None else reject:
        is_kept &= F.col("probabilities")[category] <= threshold
    return docs.withColumn(
        "probabilities", chain.probabilities(text_column)
    ).withColumn("kept", is_kept)


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    reject: Sequence[str] | None = None,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Filter out rows rejected by ``score_toxicity``, leaving the input columns unchanged."""
    rows = docs.select(F.col(text_column).alias("text"), F.struct("*").alias("row"))
    return score_toxicity(rows, chain, reject, threshold).filter("kept").select("row.*")


def _extract_tokens(text: bytes) -> set[str]:
    return set(_TOKEN_PATTERN.findall(text.decode(errors="replace").lower()))


def _count_terms(tokens: Sequence[str] | set[str]) -> Counter:
    """Count distinct tokens and their prefix stems, so inflected forms are counted together."""
    terms = Counter([token for token in tokens if len(token) <= _MAX_TERM_LENGTH])
    for length in STEM_LENGTHS:
        terms.update([f"{token[:length]}-" for token in tokens if len(token) > length])
    return terms


def _labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: Training,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Sample ``text``, ``fold`` and ``labels``. Duplicate texts share a fold to prevent leakage."""
    max_labels = [
        F.max(F.col(category).cast("boolean")).cast("double") for category in categories
    ]
    texts = docs.select(
        F.col(id_column).alias("id"), to_utf8_bytes(text_column).alias("text")
    )
    sampled_labels = (
        labels.groupBy(F.col(id_column).alias("id"))
        .agg(F.array(*max_labels).alias("labels"))
        .join(texts.select("id").distinct(), "id", "left_semi")
        .orderBy(F.xxhash64("id"), "id")
        .limit(config.max_documents)
    )
    sample = (
        texts.join(prepare_lookup(sampled_labels), "id")
        .groupBy("id", "labels")
        .agg(F.max("text").alias("text"))
        .select(
            "text",
            "labels",
            F.pmod(F.xxhash64("text"), F.lit(config.folds)).alias("fold"),
        )
    )
    return stage(sample, "labelled-sample")


def _select_discriminative_terms(
    sample: DataFrame, num_labels: int, config: Training
) -> dict[tuple, set[str]]:
    """Select the terms most over-represented in training positives, per label and held-out fold."""
    models = [
        (i, fold)
        for i in range(num_labels)
        for fold in (*range(config.folds), _NO_FOLD)
    ]
    labels = [F.when(F.col("fold") != fold, F.col("labels")[i]) for i, fold in models]
    positive_rates = sample.agg(*map(F.avg, labels)).first()

    def extract_terms(text: bytes) -> list[str]:
        return list(_count_terms(_extract_tokens(text)))

    scores = [
        F.when(
            F.sum(label) > 1,
            (F.sum(label) - rate * F.count(label)) / F.sqrt(F.count(label)),
        )
        for label, rate in zip(labels, (rate or 0 for rate in positive_rates))
    ]
    rank_window = Window.partitionBy("model").orderBy(F.desc("score"), "term")
    top_terms = (
        sample.withColumn(
            "terms",
            apply_arrow_udf(lambda: extract_terms, "array<string>", F.col("text")),
        )
        .select("fold", "labels", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.array(*scores).alias("scores"))
        .select("term", F.posexplode("scores").alias("model", "score"))
        .filter("score > 0")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= config.max_terms)
        .groupBy("model")
        .agg(F.collect_list("term"))
    )
    return {models[model_idx]: set(terms) for model_idx, terms in top_terms.collect()}


def _collect_training_data(
    sample: DataFrame, index: TermIndex, num_labels: int
) -> tuple[SparseMatrix, np.ndarray, np.ndarray]:
    """Collect features, folds and labels to the driver, in an order independent of partitioning."""
    schema = "struct<columns: array<int>, values: array<double>>"
    table = (
        sample.withColumn(
            "entries", apply_arrow_udf(lambda: index.features, schema, F.col("text"))
        )
        .select(
            "entries.*", "fold", "labels", F.xxhash64("text", "labels").alias("order")
        )
        .toArrow()
        .sort_by("order")
    )
    columns, values, labels = (
        pc.list_flatten(table[name]).to_numpy()
        for name in ("columns", "values", "labels")
    )
    rows = pc.list_parent_indices(table["columns"]).to_numpy()
    features = SparseMatrix(rows, columns, values, (len(table), len(index.columns)))
    return features, table["fold"].to_numpy(), labels.reshape(len(table), num_labels)
