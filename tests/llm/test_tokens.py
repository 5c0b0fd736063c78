"""Tests for token counting, encoding and decoding, with SentencePiece as the reference."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from feedaudit.llm import token_counts
from feedaudit.llm.piece_encoding import (
    EncodingSettings,
    decode,
    encode,
    encode_and_decode,
)
from feedaudit.llm.pieces import PieceModel
from feedaudit.llm.token_counts import count_tokens, count_bpe_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    get_executed_plan,
    prose,
    table,
)
from tests.support import collect_sorted_rows

NO_SPECIAL_TOKENS = EncodingSettings(add_begin=False, add_end=False)
TEXTS = [*EDGE_CASE_TEXTS, prose(0, 30_000), *map(prose, range(40)), prose(1)]


@pytest.fixture(scope="module")
def counters(model):
    chunker = model.chunker()
    ranks = model.merge_ranks()
    processor = model.processor()

    def count_by_chunk(text):
        return sum(
            count_bpe_tokens(chunk.decode(), ranks) for chunk in chunker(text.encode())
        )

    return count_by_chunk, lambda text: len(processor.encode(text))


def make_modified_model(model, output_dir, modify_proto):
    proto = ModelProto.FromString(model.serialized)
    modify_proto(proto)
    path = output_dir / "altered.model"
    path.write_bytes(proto.SerializeToString())
    return PieceModel.load(path)


@settings(max_examples=500, deadline=None)
@given(st.text() | st.text("aeinst ▁\n\r.=-é語🦜", max_size=80))
def test_token_count_matches_sentencepiece(counters, text):
    count_by_chunk, count_with_sentencepiece = counters

    assert count_by_chunk(text) == count_with_sentencepiece(text)


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    char_ranks = dict.fromkeys("abc", 9)

    assert count_bpe_tokens("abc", char_ranks | {"ab": 2, "bc": 1, "abc": 3}) == 1
    assert count_bpe_tokens("abca", char_ranks | {"ab": 2, "bc": 1, "ca": 2}) == 3
    assert count_bpe_tokens("aaab", char_ranks | {"aa": 1, "ab": 2}) == 2
    assert count_bpe_tokens("a語b", char_ranks) == 5


def test_cache_eviction_does_not_change_token_count(model, monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_REMEMBERED_CHUNKS", 3)
    cache = token_counts._TokenCountCache(model.merge_ranks())
    text = prose(0)

    total = sum(cache[chunk] for chunk in model.chunker()(text.encode()))

    assert total == len(model.processor().encode(text)) and len(cache) <= 3


def test_count_tokens_overwrites_existing_column_without_shuffle(spark, model):
    result = count_tokens(
        make_documents_df(spark, TEXTS).withColumn("n_tokens", F.lit("old")), model
    )

    expected = model.processor().encode([text or "" for text in TEXTS])
    assert collect_by_id(result, "n_tokens") == dict(enumerate(map(len, expected)))
    assert "Exchange" not in get_executed_plan(result)


@pytest.mark.parametrize(
    "encoding",
    [EncodingSettings(), EncodingSettings(block_bytes=1500, shard_chunks=1000)],
)
def test_token_ids_and_decoded_text_match_sentencepiece(spark, model, encoding):
    rows = [*enumerate(TEXTS), (None, "no id"), (3, "same id"), (3, "same id")]
    docs = make_documents_df(spark, rows).withColumns(
        {"block": F.lit("x"), "ids": F.lit("x")}
    )

    encoded = (
        encode(docs, model, encoding)
        .withColumn("decoded", decode("ids", model))
        .collect()
    )
    packed = encode_and_decode(docs, model, encoding).collect()

    processor = model.processor()
    expected_ids = [
        (n, processor.encode(text or "", add_bos=True, add_eos=True))
        for n, text in rows
    ]
    expected = sorted(
        ((n, ids, processor.decode(ids)) for n, ids in expected_ids), key=repr
    )
    unpacked = [
        (n, np.frombuffer(buffer, "<u4").tolist(), text) for n, buffer, text in packed
    ]
    assert (
        sorted(map(tuple, encoded), key=repr) == sorted(unpacked, key=repr) == expected
    )


def test_encode_shuffles_only_chunk_lists_and_their_token_ids(spark, model):
    assert (
        get_executed_plan(encode(make_documents_df(spark, ["some text"]), model)).count(
            "Exchange"
        )
        == 2
    )


def test_encode_handles_corpus_without_chunks(spark, model):
    encoded = encode(make_documents_df(spark, [None, ""]), model, NO_SPECIAL_TOKENS)

    assert collect_sorted_rows(encoded) == [(0, []), (1, [])]


def test_invalid_utf8_handling_matches_sentencepiece(spark, model):
    # Synthetic text with deliberately invalid UTF-8 bytes.
    invalid_utf8 = b"caf\xe9 \xff\xfe ok"
    docs = table(spark, [(0, invalid_utf8)], "doc_id int, raw binary").withColumn(
        "text", F.col("raw").cast("string")
    )

    expected = model.processor().encode(invalid_utf8)
    assert encode(docs, model).first().ids[1:-1] == expected
    assert count_tokens(docs, model).select("n_tokens").first()[0] == len(expected)


def test_null_ids_decode_to_null(spark, model):
    ids = table(spark, [(0, None), (1, []), (2, [264, None])], "n int, ids array<int>")

    assert collect_sorted_rows(ids, "n", decode("ids", model)) == [
        (0, None),
        (1, ""),
        (2, "a"),
    ]


def test_encode_respects_model_normalizer_spec(spark, model, tmp_path):
    def override_normalizer(proto):
        proto.normalizer_spec.remove_extra_whitespaces = True
        proto.normalizer_spec.add_dummy_prefix = False

    modified_model = make_modified_model(model, tmp_path, override_normalizer)

    encoded = encode(
        make_documents_df(spark, EDGE_CASE_TEXTS), modified_model, NO_SPECIAL_TOKENS
    )

    expected = modified_model.processor().encode(
        [text or "" for text in EDGE_CASE_TEXTS]
    )
    assert collect_by_id(encoded, "ids") == dict(enumerate(expected))


def test_rejects_model_with_pieces_spanning_whitespace_markers(model, tmp_path):
    with pytest.raises(ValueError, match="cross whitespace markers"):
        make_modified_model(
            model, tmp_path, lambda proto: proto.pieces.add(piece="▁of▁the")
        )
