"""A hidden Markov language model, trained by Baum-Welch over all partitions of a corpus.

Latent states emit symbols, and a symbol emits its tokens in proportion to their smoothed counts:

    P(token | state) = P(symbol | state) * (count + smoothing) / mass of the symbol

The first factor is a fixed-size matrix. The second needs the full vocabulary, which grows with the
corpus and so stays a DataFrame: common tokens are sent to every task, and rare tokens are joined.
"""

import json
import math
import warnings
from collections.abc import Iterator
from dataclasses import asdict, astuple, dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedaudit.frames import stage
from feedaudit.llm.hmm import HiddenMarkovModel, SequenceBatch
from feedaudit.llm.text import to_utf8_bytes
from feedaudit.llm.vocabulary import Alphabet, count_vocabulary

_SYMBOL_TYPE = np.dtype("<u2")
# Matrix elements (symbols x states) that a task processes per batch; 8 bytes each.
_CELLS_PER_BATCH = 2**23
_TEXT_BYTES_PER_BATCH = 2**23
_PARAMETERS_SCHEMA = (
    "settings string, start array<double>, transitions array<array<double>>, "
    "emissions array<array<double>>, history array<double>, converged boolean"
)


@dataclass(frozen=True)
class ModelSettings:
    """Model size and stopping criteria for training.

    ``common_tokens`` limits the vocabulary sent to every task and does not affect scores; see
    ``Alphabet`` for the symbol settings. Training stops when a pass gains less than ``tolerance``
    nats per token. Reaching ``max_passes`` first emits a warning and marks the model as not
    converged. To bound the backward pass's memory, training splits long texts into sequences of
    ``stretch_tokens`` tokens and uses all of them. Scoring never splits a text.
    """

    states: int = 8
    own_symbols: int = 8192
    ending_symbols: int = 4096
    common_tokens: int = 2**18
    smoothing: float = 0.1
    tolerance: float = 0.01
    max_passes: int = 100
    stretch_tokens: int = 2048
    seed: int = 0

    def __post_init__(self):
        all_positive = (
            min(self.states, self.ending_symbols, self.smoothing, self.stretch_tokens)
            > 0
        )
        fits_dtype = (
            self.own_symbols + self.ending_symbols <= np.iinfo(_SYMBOL_TYPE).max + 1
        )
        if not (
            all_positive and fits_dtype and 0 <= self.own_symbols <= self.common_tokens
        ):
            raise ValueError(f"Not a usable setting: {self}")


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A trained model. ``history`` is the symbols' log likelihood per token before each pass."""

    settings: ModelSettings
    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    alphabet: Alphabet
    masses: np.ndarray
    hmm: HiddenMarkovModel
    history: tuple[float, ...]
    converged: bool

    def save(self, path: str) -> None:
        """Write the vocabulary and the parameters as two new Parquet tables under ``path``."""
        matrices = (matrix.tolist() for matrix in astuple(self.hmm))
        history = list(map(float, self.history))
        row = (json.dumps(asdict(self.settings)), *matrices, history, self.converged)
        self.vocabulary.write.parquet(f"{path}/vocabulary")
        parameters = self.vocabulary.sparkSession.createDataFrame(
            [row], _PARAMETERS_SCHEMA
        )
        parameters.repartition(1).write.parquet(f"{path}/parameters")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by ``save``. The vocabulary is read lazily from ``path``."""
        settings_json, *matrices, history, converged = spark.read.parquet(
            f"{path}/parameters"
        ).first()
        settings = ModelSettings(**json.loads(settings_json))
        vocabulary = spark.read.parquet(f"{path}/vocabulary")
        summary = _summarize_vocabulary(vocabulary, settings)
        hmm = HiddenMarkovModel(*map(np.array, matrices))
        return cls(settings, vocabulary, *summary, hmm, tuple(history), converged)


def train(
    docs: DataFrame,
    settings: ModelSettings = ModelSettings(),
    text_column: str = "text",
) -> LanguageModel:
    """Train a model on every token in ``docs``.

    Null text is treated as empty and contributes only the end token. An empty DataFrame yields an
    untrained model in which all endings are equally likely.
    """
    vocabulary = count_vocabulary(docs, text_column)
    total_tokens, distinct_tokens, alphabet, masses = _summarize_vocabulary(
        vocabulary, settings
    )
    sequences_df = docs.select(to_utf8_bytes(text_column).alias("text")).mapInArrow(
        partial(_encode_sequences, alphabet, settings), "symbols binary"
    )
    hmm, history, converged = _baum_welch(
        stage(sequences_df, "symbols"), masses, total_tokens, settings
    )
    if not converged:
        warnings.warn(f"Training was cut off after {len(history)} passes", stacklevel=2)
    return LanguageModel(
        settings,
        vocabulary,
        total_tokens,
        distinct_tokens,
        alphabet,
        masses,
        hmm,
        history,
        converged,
    )


def score(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score each document with the language model.

    Returns the id, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.
    ``score`` is the exact log10 probability of the full text, including the end token, and
    ``base_score`` is the smoothed unigram baseline. ``n_known`` counts tokens seen in training.
    Null text is treated as empty. Rows with null or duplicate ids are scored normally. Other
    columns are ignored.
    """
    smoothing = model.settings.smoothing
    texts = docs.select(
        F.col(id_column).alias("id"), to_utf8_bytes(text_column).alias("text")
    )
    symbol_scores = texts.mapInArrow(
        partial(
            _score_symbols, model.alphabet, model.hmm, model.masses, model.settings
        ),
        f"id {texts.schema['id'].dataType.simpleString()}, n_tokens bigint, n_common bigint, "
        "common_logs double, symbol_logs double, rare array<binary>",
    )
    staged_scores = stage(
        symbol_scores.withColumn("row", F.monotonically_increasing_id()),
        "symbol-scores",
    )
    # Common tokens never reach this join. If a rare token causes skew, AQE splits its partition.
    rare_token_stats = (
        staged_scores.select("row", F.explode("rare").alias("token"))
        .join(model.vocabulary, "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            # Sum as decimals so the result does not depend on row order.
            F.sum(F.log10(F.col("count") + smoothing).cast("decimal(18, 15)")).alias(
                "rare_logs"
            ),
        )
    )
    n_tokens = F.col("n_tokens")
    n_known = F.col("n_common") + F.coalesce("n_rare", F.lit(0))
    log_count_sum = (
        F.col("common_logs")
        + F.coalesce(F.col("rare_logs").cast("double"), F.lit(0.0))
        + (n_tokens - n_known) * math.log10(smoothing)
    )
    unigram_mass = model.train_tokens + smoothing * (model.distinct_tokens + 1)
    log_probability = log_count_sum + F.col("symbol_logs")
    return staged_scores.join(rare_token_stats, "row", "left").select(
        F.col("id").alias(id_column),
        n_tokens,
        n_known.alias("n_known"),
        (log_count_sum - n_tokens * math.log10(unigram_mass)).alias("base_score"),
        log_probability.alias("score"),
        F.pow(10.0, -log_probability / n_tokens).alias("perplexity"),
    )


def _summarize_vocabulary(
    vocabulary: DataFrame, settings: ModelSettings
) -> tuple[int, int, Alphabet, np.ndarray]:
    """Return the total and distinct token counts, the alphabet and the symbol masses."""
    total_tokens, distinct_tokens = (
        vocabulary.agg(F.sum("count"), F.count("*")).fillna(0).first()
    )
    alphabet = Alphabet.of(
        vocabulary,
        settings.common_tokens,
        settings.own_symbols,
        settings.ending_symbols,
    )
    return (
        total_tokens,
        distinct_tokens,
        alphabet,
        alphabet.masses(vocabulary, settings.smoothing),
    )


def _baum_welch(
    sequences_df: DataFrame,
    masses: np.ndarray,
    total_tokens: int,
    settings: ModelSettings,
) -> tuple[HiddenMarkovModel, tuple[float, ...], bool]:
    frequencies = masses / masses.sum()
    # Smooth each state toward the corpus frequencies, averaging one pseudocount per symbol.
    prior = frequencies * len(frequencies)
    if total_tokens == 0:
        counts = np.zeros((1 + settings.states + len(masses), settings.states))
        return HiddenMarkovModel.from_counts(counts, prior), (), True
    hmm = HiddenMarkovModel.initial(frequencies, settings.states, settings.seed)
    history = []
    for _ in range(settings.max_passes):
        counts, log_likelihood = _expected_counts(sequences_df, hmm)
        hmm = HiddenMarkovModel.from_counts(counts, prior)
        history.append(log_likelihood / total_tokens)
        if len(history) > 1 and history[-1] - history[-2] < settings.tolerance:
            return hmm, tuple(history), True
    return hmm, tuple(history), False


def _expected_counts(
    sequences_df: DataFrame, hmm: HiddenMarkovModel
) -> tuple[np.ndarray, float]:
    """Run one E-step: accumulate expected counts per partition, then sum them by matrix row."""
    state_columns = [f"state_{state}" for state in range(len(hmm.start))]
    batch_bytes = _SYMBOL_TYPE.itemsize * _CELLS_PER_BATCH // len(state_columns)

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The first row holds the log likelihood.
        totals = np.zeros(
            (2 + len(state_columns) + len(hmm.emissions), len(state_columns))
        )
        for batch in _split_batches(batches, "symbols", batch_bytes):
            sequences = [
                np.frombuffer(value, _SYMBOL_TYPE) for value in batch[0].to_pylist()
            ]
            counts, log_likelihood = hmm.expected_counts(SequenceBatch(sequences))
            totals[0, 0] += log_likelihood
            totals[1:] += counts
        yield pa.record_batch(
            [np.arange(len(totals)), *totals.T.copy()], ["row", *state_columns]
        )

    schema = ", ".join(
        ["row bigint", *(f"{column} double" for column in state_columns)]
    )
    sums = (
        sequences_df.mapInArrow(accumulate_counts, schema)
        .groupBy("row")
        .sum(*state_columns)
        .toArrow()
        .sort_by("row")
    )
    totals = np.column_stack(sums.columns[1:])
    return totals[1:], totals[0, 0]


def _encode_sequences(
    alphabet: Alphabet, settings: ModelSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoded_texts = (
            alphabet.spell(text.as_py())[0].astype(_SYMBOL_TYPE)
            for text in batch["text"]
        )
        sequences = [
            symbols[start : start + settings.stretch_tokens].tobytes()
            for symbols in encoded_texts
            for start in range(0, len(symbols), settings.stretch_tokens)
        ]
        yield pa.record_batch({"symbols": pa.array(sequences, pa.binary())})


def _score_symbols(
    alphabet: Alphabet,
    hmm: HiddenMarkovModel,
    masses: np.ndarray,
    settings: ModelSettings,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each text's score components, except rare-token counts, which require a join."""
    log_masses = np.log10(masses)
    for batch in _split_batches(batches, "text", _TEXT_BYTES_PER_BATCH):
        sequences, common_counts, rare_tokens = zip(
            *(alphabet.spell(text.as_py()) for text in batch["text"])
        )
        log_likelihoods = hmm.log_likelihoods(SequenceBatch(sequences)) / math.log(10)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_tokens": list(map(len, sequences)),
                "n_common": list(map(len, common_counts)),
                "common_logs": [
                    np.log10(counts + settings.smoothing).sum()
                    for counts in common_counts
                ],
                "symbol_logs": log_likelihoods
                - [log_masses[symbols].sum() for symbols in sequences],
                "rare": pa.array(rare_tokens, pa.list_(pa.binary())),
            }
        )


def _split_batches(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices with up to roughly ``max_bytes`` bytes in ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        _, starts = np.unique(
            np.cumsum(sizes, dtype=np.int64) // max_bytes, return_index=True
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
