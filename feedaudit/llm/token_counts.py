"""BPE token counting using a heap and a linked list, without generating token IDs."""

from heapq import heapify, heappop, heappush

from pyspark.sql import Column, DataFrame

from feedaudit.llm.pieces import PieceModel
from feedaudit.llm.text import apply_arrow_udf, to_utf8_bytes

# Together, these limits keep each task's token count cache under about 100 MB.
MAX_REMEMBERED_CHUNKS = 650_000
MAX_CACHED_CHUNK_BYTES = 64

_MERGED = -1


def count_bpe_tokens(chunk: str, ranks: dict[str, int]) -> int:
    """Count a chunk's BPE tokens as the number of initial symbols minus the number of merges.

    A min-heap yields the lowest-ranked adjacent pair, breaking ties by leftmost position. Symbols
    are spans of the chunk, indexed by start offset in a doubly linked list, so each merge takes
    constant time and a chunk of n characters takes O(n log n). Out-of-vocabulary characters fall
    back to one symbol per byte, and those symbols are never merged.
    """
    n_chars, get_rank = len(chunk), ranks.get
    n_symbols = n_chars + sum(
        [len(char.encode()) - 1 for char in chunk if char not in ranks]
    )
    next_start = [*range(1, n_chars + 1), _MERGED]
    prev_start = [*range(-1, n_chars)]
    heap = [
        (rank, start, start + 2)
        for start in range(n_chars - 1)
        if (rank := get_rank(chunk[start : start + 2])) is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        _, start, end = heappop(heap)
        middle = next_start[start]
        if middle == _MERGED or next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, _MERGED, start
        n_merges += 1
        if start > 0 and (rank := get_rank(chunk[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], end))
        if (
            end < n_chars
            and (rank := get_rank(chunk[start : next_start[end]])) is not None
        ):
            heappush(heap, (rank, start, next_start[end]))
    return n_symbols - n_merges


class _TokenCountCache(dict):
    """Per-task cache of token counts by chunk, cleared when it reaches capacity."""

    def __init__(self, ranks: dict[str, int]):
        self.ranks = ranks

    def __missing__(self, chunk: bytes) -> int:
        n_tokens = count_bpe_tokens(chunk.decode(), self.ranks)
        if len(self) >= MAX_REMEMBERED_CHUNKS:
            self.clear()
        if len(chunk) <= MAX_CACHED_CHUNK_BYTES:
            self[chunk] = n_tokens
        return n_tokens


def token_count(text: str | Column, model: PieceModel) -> Column:
    """Count the tokens in a text, excluding BOS and EOS. Return 0 for null or empty text."""
    ranks = model.merge_ranks()

    def make_token_counter():
        split_chunks = model.chunker()
        get_token_count = _TokenCountCache(ranks).__getitem__
        return lambda text_bytes: sum(map(get_token_count, split_chunks(text_bytes)))

    return apply_arrow_udf(make_token_counter, "bigint", to_utf8_bytes(text))


def count_tokens(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Add or replace the ``n_tokens`` column, preserving all rows. No shuffle is required."""
    return docs.withColumn("n_tokens", token_count(text, model))
