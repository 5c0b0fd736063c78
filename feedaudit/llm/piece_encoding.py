"""SentencePiece encoding via a lookup table of the corpus's distinct chunks, and decoding.

No piece crosses a whitespace marker, so a text's token ids are the concatenated ids of its chunks
(marker-prefixed words), and each distinct chunk in the corpus only needs to be tokenized once.

Joining every occurrence to that table would shuffle several times the corpus size, with heavy skew
on a few frequent words. The join is therefore done per *block* of adjacent documents:

1. Each block is dictionary-encoded: its texts become positions in a list of its distinct chunks.
2. The dictionaries are hash-partitioned and sent to the table's shards. A chunk is shuffled once
   per block regardless of its frequency, which avoids skew.
3. Each shard tokenizes its chunks once and responds to each request with their token ids.
4. The responses are joined back to their blocks, which are not reshuffled, and the token ids are
   assembled by position.
"""

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from feedaudit.frames import get_shuffle_partitions, repartition_by_keys, stage_bucketed
from feedaudit.llm.pieces import PieceModel
from feedaudit.llm.text import to_utf8_bytes

# These delimiters cannot occur in the data: 0xFF is invalid UTF-8, and -1 is not a token id.
_CHUNK_SEPARATOR = b"\xff"
_END_OF_CHUNK = -1

_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class EncodingSettings:
    """BOS/EOS token and partitioning settings for encoding.

    ``block_bytes`` (text bytes per block) and ``shard_chunks`` (distinct chunks per shard) bound
    memory usage and do not affect the results.
    """

    add_begin: bool = True
    add_end: bool = True
    block_bytes: int = 16 * 2**20
    shard_chunks: int = 500_000


def encode(
    docs: DataFrame,
    model: PieceModel,
    settings: EncodingSettings = EncodingSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and token ``ids``, matching sentencepiece's output for the full text.

    Null text is treated as empty and gets only the BOS and EOS ids. Rows with null or duplicate
    ids are encoded normally. Other columns are ignored.
    """

    def build_columns(
        _: SentencePieceProcessor, ids: list[np.ndarray]
    ) -> dict[str, pa.Array]:
        return {"ids": pa.array(ids, pa.list_(pa.int32()))}

    texts = docs.select(
        F.col(id_column).alias("id"), to_utf8_bytes(text_column).alias("text")
    )
    return _encode(texts, model, settings, build_columns, "ids array<int>").toDF(
        id_column, "ids"
    )


def encode_and_decode(
    docs: DataFrame,
    model: PieceModel,
    settings: EncodingSettings = EncodingSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Like ``encode``, but return ``packed_ids`` and the ``decoded`` text of those ids.

    The ids are packed as little-endian unsigned 32-bit integers, the usual format for training.
    They are decoded in the UDF that assembles them, which needs half as many Python workers as
    calling ``decode`` after ``encode``.
    """

    def build_columns(
        processor: SentencePieceProcessor, ids: list[np.ndarray]
    ) -> dict[str, pa.Array]:
        return {
            "packed_ids": pa.array(
                [row.astype("<u4").tobytes() for row in ids], pa.binary()
            ),
            "decoded": pa.array([processor.decode(row) for row in ids], pa.string()),
        }

    texts = docs.select(
        F.col(id_column).alias("id"), to_utf8_bytes(text_column).alias("text")
    )
    result = _encode(
        texts, model, settings, build_columns, "packed_ids binary, decoded string"
    )
    return result.withColumnRenamed("id", id_column)


def decode(ids: str | Column, model: PieceModel) -> Column:
    """Decode a column of token id arrays to text using the sentencepiece library.

    Null decodes to null, and null elements are skipped. An out-of-vocabulary id raises an error.
    """

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = model.processor()
        for batch in batches:
            texts = [
                (
                    processor.decode(row.values.drop_null().to_numpy())
                    if row.is_valid
                    else None
                )
                for row in batch
            ]
            yield pa.array(texts, pa.string())

    return decoded(ids)


def _encode(
    texts: DataFrame,
    model: PieceModel,
    settings: EncodingSettings,
    build_columns: Callable,
    output_schema: str,
) -> DataFrame:
    """Return ``id`` plus the columns that ``build_columns`` derives from each batch's token ids."""
    chunk_model = model.for_chunks()
    processor = model.processor()
    bos_ids = np.array([processor.bos_id()] * settings.add_begin, np.int32)
    eos_ids = np.array([processor.eos_id()] * settings.add_end, np.int32)
    if min([*bos_ids, *eos_ids], default=0) < 0:
        raise ValueError("The model has no begin or end id to add")

    id_type = texts.schema["id"].dataType.simpleString()
    indexed_docs = texts.mapInArrow(
        partial(_index_chunks, model, settings.block_bytes),
        f"id {id_type}, block bigint, row int, positions array<int>, new_chunks array<binary>",
    )
    blocks = stage_bucketed(indexed_docs, "chunk-blocks", "block")
    chunks = blocks.select(F.explode("new_chunks").alias("chunk"))
    distinct_chunks = chunks.agg(F.approx_count_distinct("chunk")).first()[0]
    num_shards = max(
        get_shuffle_partitions(texts), distinct_chunks // settings.shard_chunks + 1
    )

    def build_requests(block: pa.Table) -> pa.Table:
        return _build_shard_requests(block, num_shards)

    def process_requests(
        requests: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _process_shard_requests(requests, chunk_model)

    def assemble_documents(block: pa.Table, responses: pa.Table) -> pa.Table:
        lookup_ids = _build_id_lookup(block, responses, num_shards)
        decoder = model.processor()
        batches = []
        for batch in block.to_batches(_ROWS_PER_BATCH):
            positions = (row.values.to_numpy() for row in batch["positions"])
            ids = [
                np.concatenate([bos_ids, lookup_ids(row), eos_ids]) for row in positions
            ]
            batches.append(
                pa.record_batch({"id": batch["id"], **build_columns(decoder, ids)})
            )
        return pa.Table.from_batches(batches)

    message_schema = "block bigint, shard int, packed binary"
    requests_df = (
        blocks.select("block", "row", "new_chunks")
        .groupBy("block")
        .applyInArrow(build_requests, message_schema)
    )
    responses_df = (
        repartition_by_keys(requests_df, ["shard"])
        .groupBy("shard")
        .applyInArrow(process_requests, message_schema)
    )
    cogrouped = blocks.groupBy("block").cogroup(responses_df.groupBy("block"))
    return cogrouped.applyInArrow(assemble_documents, f"id {id_type}, {output_schema}")


class _Block:
    """A dictionary of the distinct chunks in adjacent documents, indexed in first-seen order."""

    # Per-row overhead, so that empty texts also count toward the block size.
    ROW_BYTES = 128

    def __init__(self, block_id: int):
        self.number, self.rows, self.size = block_id, 0, 0
        self._positions = defaultdict(count().__next__)

    def add(self, chunks: list[bytes], text_bytes: int) -> tuple:
        """Add a document and return its block id, row number, chunk positions and new chunks."""
        num_known = len(self._positions)
        positions = np.fromiter(
            map(self._positions.__getitem__, chunks), np.int32, len(chunks)
        )
        new_chunks = list(
            islice(reversed(self._positions), len(self._positions) - num_known)
        )
        self.rows += 1
        self.size += text_bytes + self.ROW_BYTES
        return self.number, self.rows, positions, new_chunks[::-1]


def _index_chunks(
    model: PieceModel, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    split_chunks = model.chunker()
    block = _Block(TaskContext.get().partitionId() << 32)
    types = [pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.binary())]
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            docs = batch.slice(start, _ROWS_PER_BATCH)
            rows = []
            for text in docs["text"].to_pylist():
                if block.size >= block_bytes:
                    block = _Block(block.number + 1)
                rows.append(block.add(split_chunks(text), len(text)))
            columns = [docs["id"], *map(pa.array, zip(*rows), types)]
            yield pa.record_batch(
                columns, ["id", "block", "row", "positions", "new_chunks"]
            )


def _chunks_by_shard(
    block: pa.Table, num_shards: int
) -> tuple[pa.Array, dict[int, np.ndarray]]:
    """Return a block's distinct chunks and a mapping from shard id to chunk positions."""
    chunks = pc.list_flatten(block["new_chunks"].take(pc.sort_indices(block["row"])))
    shard_ids = (
        np.fromiter(map(zlib.crc32, chunks.to_numpy()), np.int64, len(chunks))
        % num_shards
    )
    # Sorting the chunks improves compression of both requests and responses.
    sorted_indices = pc.sort_indices(chunks).to_numpy().astype(np.int64)
    order = sorted_indices[np.argsort(shard_ids[sorted_indices], kind="stable")]
    unique_shards, starts = np.unique(shard_ids[order], return_index=True)
    return chunks, dict(zip(unique_shards.tolist(), np.split(order, starts[1:])))


def _build_shard_requests(block: pa.Table, num_shards: int) -> pa.Table:
    chunks, shard_positions = _chunks_by_shard(block, num_shards)
    payloads = (
        _CHUNK_SEPARATOR.join(chunks.take(positions).to_numpy())
        for positions in shard_positions.values()
    )
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(shard_positions)),
            "shard": pa.array(list(shard_positions), pa.int32()),
            "packed": _compress(payloads),
        }
    )


def _process_shard_requests(
    requests: Iterator[pa.RecordBatch], model: PieceModel
) -> Iterator[pa.RecordBatch]:
    """Tokenize one shard's stream of requests, caching the token ids of each distinct chunk."""
    processor = model.processor()

    @cache
    def encode_chunk(chunk: bytes) -> bytes:
        return np.array([*processor.encode(chunk), _END_OF_CHUNK], "<i4").tobytes()

    for batch in requests:
        chunk_lists = (
            payload.split(_CHUNK_SEPARATOR) for payload in _decompress(batch["packed"])
        )
        packed = _compress(
            b"".join(map(encode_chunk, chunks)) for chunks in chunk_lists
        )
        yield pa.record_batch(
            {"block": batch["block"], "shard": batch["shard"], "packed": packed}
        )


def _build_id_lookup(
    block: pa.Table, responses: pa.Table, num_shards: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps a block's chunk positions to their concatenated token ids."""
    _, shard_positions = _chunks_by_shard(block, num_shards)
    token_ids = np.frombuffer(
        b"".join(_decompress(responses.sort_by("shard")["packed"])), "<i4"
    )
    ends = np.flatnonzero(token_ids == _END_OF_CHUNK)
    response_indices = np.argsort(
        np.concatenate([np.empty(0, np.int64), *shard_positions.values()])
    )
    lengths = (np.diff(ends, prepend=-1) - 1)[response_indices]
    ends = ends[response_indices]

    def lookup_ids(positions: np.ndarray) -> np.ndarray:
        sizes = lengths[positions]
        offsets = np.repeat(ends[positions] - np.cumsum(sizes), sizes)
        return token_ids[offsets + np.arange(len(offsets))]

    return lookup_ids


def _compress(values: Iterable[bytes]) -> pa.Array:
    return pa.array(map(zstandard.ZstdCompressor().compress, values), pa.binary())


def _decompress(values: pa.Array) -> Iterator[bytes]:
    decompress = zstandard.ZstdDecompressor().decompress
    return (decompress(value.as_py()) for value in values)
