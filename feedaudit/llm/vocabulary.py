"""Exact token counts for a corpus, and an encoding of tokens into a bounded symbol alphabet.

Text is tokenized into ASCII-lowercased words, followed by one end token.
"""

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedaudit.frames import stage
from feedaudit.llm.text import to_utf8_bytes

# Words are never empty, so this sentinel cannot collide with one.
END_TOKEN = b""

SUFFIX_BYTES = 4
MAX_COMMON_TOKEN_BYTES = 64
_MAX_PENDING_COUNTS = 500_000


def tokenize(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters, split on whitespace and append the end token."""
    return [*text.lower().split(), END_TOKEN]


def count_vocabulary(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Return each distinct ``token`` with its ``count``, staged in the shared directory."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def flush() -> pa.RecordBatch:
            columns = [
                pa.array(counts.keys(), pa.binary()),
                pa.array(counts.values(), pa.int64()),
            ]
            counts.clear()
            return pa.record_batch(columns, ["token", "count"])

        for batch in batches:
            for value in batch["text"]:
                counts.update(tokenize(value.as_py()))
                if len(counts) >= _MAX_PENDING_COUNTS:
                    yield flush()
        yield flush()

    partial_counts = docs.select(to_utf8_bytes(text_column).alias("text")).mapInArrow(
        count_tokens, "token binary, count bigint"
    )
    return stage(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")), "vocabulary"
    )


@dataclass(frozen=True, eq=False)
class Alphabet:
    """The most common tokens of a vocabulary, held in memory by every task.

    The top ``own_symbols`` tokens get dedicated symbols. All others, including out-of-vocabulary
    tokens, are hashed by suffix into ``ending_symbols`` buckets, which take the lowest symbol ids.
    """

    ranks: dict[bytes, int]
    counts: np.ndarray
    symbols: np.ndarray
    own_symbols: int
    ending_symbols: int

    @classmethod
    def of(
        cls,
        vocabulary: DataFrame,
        max_tokens: int,
        num_dedicated: int,
        num_buckets: int,
    ) -> "Alphabet":
        """Build an alphabet of the top ``max_tokens`` short tokens, breaking ties by byte order."""
        short_tokens = vocabulary.filter(F.length("token") <= MAX_COMMON_TOKEN_BYTES)
        top_tokens = (
            short_tokens.filter(
                F.col("count") >= _min_common_token_count(short_tokens, max_tokens)
            )
            .orderBy(F.desc("count"), "token")
            .limit(max_tokens)
            .toArrow()
        )
        tokens = top_tokens["token"].to_pylist()
        num_dedicated = min(num_dedicated, len(tokens))
        symbols = np.array(
            [_suffix_bucket(token, num_buckets) for token in tokens], np.int32
        )
        symbols[:num_dedicated] = num_buckets + np.arange(num_dedicated)
        ranks = {token: rank for rank, token in enumerate(tokens)}
        return cls(
            ranks, top_tokens["count"].to_numpy(), symbols, num_dedicated, num_buckets
        )

    def spell(self, text: bytes) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Encode a text, returning its symbols, common tokens' corpus counts and other tokens."""
        tokens = tokenize(text)
        ranks = np.fromiter(
            map(self.ranks.get, tokens, repeat(-1)), np.int64, len(tokens)
        )
        is_common = ranks >= 0
        common_ranks = ranks[is_common]
        rare_positions = np.flatnonzero(~is_common)
        rare_tokens = [tokens[position] for position in rare_positions.tolist()]
        symbols = np.empty(len(tokens), np.int32)
        symbols[is_common] = self.symbols[common_ranks]
        symbols[rare_positions] = [
            _suffix_bucket(token, self.ending_symbols) for token in rare_tokens
        ]
        return symbols, self.counts[common_ranks], rare_tokens

    def masses(self, vocabulary: DataFrame, smoothing: float) -> np.ndarray:
        """Sum smoothed token counts per symbol; each suffix bucket includes one unknown token."""
        bucket = _suffix_bucket_column(F.col("token"), self.ending_symbols)
        counts = np.zeros(self.ending_symbols, np.int64)
        bucket_sizes = np.ones(self.ending_symbols)
        totals = vocabulary.groupBy(bucket).agg(F.sum("count"), F.count("*"))
        for symbol, total, num_distinct in totals.collect():
            counts[symbol], bucket_sizes[symbol] = total, num_distinct + 1
        dedicated_counts = self.counts[: self.own_symbols]
        for token, count in zip(self.ranks, dedicated_counts):
            counts[_suffix_bucket(token, self.ending_symbols)] -= count
            bucket_sizes[_suffix_bucket(token, self.ending_symbols)] -= 1
        return np.concatenate(
            [counts + smoothing * bucket_sizes, dedicated_counts + smoothing]
        )


def _min_common_token_count(vocabulary: DataFrame, max_tokens: int) -> int:
    """Return the count cutoff for the top ``max_tokens`` tokens, used to filter before sorting."""
    histogram = vocabulary.groupBy("count").agg(F.count("*").alias("tokens"))
    cumulative_tokens = 0
    for count, num_tokens in (
        histogram.orderBy(F.desc("count")).limit(max_tokens).collect()
    ):
        cumulative_tokens += num_tokens
        if cumulative_tokens >= max_tokens:
            return count
    return 0


def _suffix_bucket(token: bytes, num_buckets: int) -> int:
    return zlib.crc32(token[-SUFFIX_BYTES:]) % num_buckets


def _suffix_bucket_column(token: Column, num_buckets: int) -> Column:
    return F.crc32(F.substring(token, -SUFFIX_BYTES, SUFFIX_BYTES)) % num_buckets
