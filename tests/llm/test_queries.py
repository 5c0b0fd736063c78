"""Tests for the production queries and the pipeline on sample and empty tables."""

import hashlib
import struct
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedaudit.frames import BROADCAST_BYTES_SETTING, stage
from feedaudit.llm import queries, sql
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, prose
from tests.support import assert_same_rows, collect_sorted_rows

TABLES = ["documents", "embeddings", "pages", "labels"]
QUERIES_WITH_SQL = {
    queries.language_model_scores: sql.UNIGRAM_SCORES,
    queries.embedding_duplicates: sql.EMBEDDING_GROUPS,
    queries.url_verdicts: sql.OWN_URL_RULES,
    queries.quality_verdicts: sql.QUALITY_COUNTS,
    queries.source_mix: sql.SOURCE_SIZES,
}
QUERIES_WITHOUT_SQL = [
    queries.token_counts,
    queries.piece_round_trip,
    queries.toxicity_verdicts,
    queries.shard_assignment,
    queries.simhash_groups,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_corpus(sample_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in TABLES:
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def run_pipeline_stages(spark, docs_df, data_dir):
    """Return the input DataFrame followed by the output of each pipeline stage."""
    results = [docs_df]
    for name, transform in corpus_pipeline.STAGES:
        results.append(stage(transform(spark, results[-1], data_dir), name))
    return results


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        connection.create_function(
            "crc32", lambda s: zlib.crc32(s.encode()), ["VARCHAR"], "BIGINT"
        )
        expected = connection.sql(QUERIES_WITH_SQL[query])
        columns = expected.columns
        expected_rows = expected.fetchall()

    assert_same_rows(query(spark, sample_dir).select(columns).collect(), expected_rows)


@pytest.mark.parametrize("query", [*QUERIES_WITH_SQL, *QUERIES_WITHOUT_SQL])
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, model, query):
    assert query(spark, empty_corpus).collect() == []


def test_each_stage_transforms_previous_stage_output(spark, sample_dir, model):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    labels_df = queries.read_table(spark, sample_dir, "labels")

    _, non_toxic_df, high_quality_df, deduplicated_df, mixed_df, encoded_df = (
        run_pipeline_stages(spark, docs_df, sample_dir)
    )

    def compute_retention_rate(input_df, output_df, condition):
        matching_labels_df = labels_df.filter(condition)
        return (
            output_df.join(matching_labels_df, "doc_id").count()
            / input_df.join(matching_labels_df, "doc_id").count()
        )

    assert all(
        df.dtypes == docs_df.dtypes
        for df in (non_toxic_df, high_quality_df, deduplicated_df, mixed_df)
    )
    assert compute_retention_rate(docs_df, non_toxic_df, "toxic = 1") < 0.1
    assert compute_retention_rate(docs_df, non_toxic_df, "toxic = 0") > 0.99
    assert compute_retention_rate(non_toxic_df, high_quality_df, "quality = 0") < 0.05
    assert compute_retention_rate(non_toxic_df, high_quality_df, "quality = 1") > 0.95
    assert (
        deduplicated_df.select("text").distinct().count()
        == deduplicated_df.count()
        < high_quality_df.count()
    )
    assert set(Counter(collect_sorted_rows(mixed_df, "doc_id")).values()) == {1, 2}
    assert collect_sorted_rows(encoded_df, "doc_id") == collect_sorted_rows(
        mixed_df, "doc_id"
    )
    texts = dict(mixed_df.select("doc_id", "text").collect())
    reference_tokenizer = model.processor()
    for row in encoded_df.collect():
        ids = reference_tokenizer.encode(texts[row.doc_id], add_bos=True, add_eos=True)
        assert (row.n_tokens, row.packed_ids) == (
            len(ids),
            struct.pack(f"<{len(ids)}I", *ids),
        )
        assert row.ids_sha256 == hashlib.sha256(row.packed_ids).hexdigest()
        assert (
            row.decoded_sha256
            == hashlib.sha256(reference_tokenizer.decode(ids).encode()).hexdigest()
        )


def test_edge_case_output_matches_with_and_without_broadcast_joins(
    spark, empty_corpus, model
):
    rows = [
        (n, text, None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, prose(0, 30_000)])
    ]
    rows += [
        (None, prose(1), "en", "a"),
        *[(50, prose(2), "en", "b")] * 2,
        (51, prose(2)),
    ]
    conflicting_columns = (
        "id",
        "row",
        "kept",
        "counts",
        "group",
        "fingerprint",
        "copies",
        "ids",
        "block",
    )
    docs_df = make_documents_df(spark, rows).withColumns(
        {name: F.lit(name) for name in conflicting_columns}
    )

    *stage_dfs, encoded_df = run_pipeline_stages(spark, docs_df, empty_corpus)
    spark.conf.set(BROADCAST_BYTES_SETTING, "-1")
    try:
        no_broadcast_df = run_pipeline_stages(spark, docs_df, empty_corpus)[-1]
    finally:
        spark.conf.unset(BROADCAST_BYTES_SETTING)

    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    assert collect_sorted_rows(stage_dfs[3], "doc_id") == [
        (None,),
        (len(EDGE_CASE_TEXTS),),
        (50,),
    ]
    assert collect_sorted_rows(encoded_df) == collect_sorted_rows(no_broadcast_df) != []
