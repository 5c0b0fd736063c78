"""Queries and pipeline stages that run the operators on a data directory with production settings.

A query takes ``(spark, data_dir)`` and returns a result for every row of its input table. A stage
takes ``(spark, docs, data_dir)`` and applies the same logic to filter or transform ``docs``.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedaudit.llm import (
    language_model,
    mixing,
    piece_encoding,
    quality,
    sharding,
    simhash,
    toxicity,
    url_filter,
)
from feedaudit.llm.embedding_duplicates import near_duplicate_vectors
from feedaudit.llm.pieces import PieceModel
from feedaudit.llm.text import to_utf8_bytes
from feedaudit.llm.token_counts import count_tokens

TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
COSINE_THRESHOLD = 0.95
SHARDS = 24
RECORD_OVERHEAD_BYTES = 8
SIMHASH = simhash.SimHash(shingle_words=4, max_distance=4, seed=42)
MIXTURE = mixing.Mixture(scale=1.5, max_copies=2)
SOURCE_WEIGHTS = (3, 1, 2)
REJECTED_CATEGORIES = ("toxic",)
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

# Stages run sequentially in one application, and executors retain the memory each one allocates.
# They therefore use smaller batches than standalone queries. This does not affect results.
STAGE_BATCH_BYTES = 2 * 2**20
STAGE_ENCODING = piece_encoding.EncodingSettings(block_bytes=4 * 2**20)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on a 90% split."""
    docs = read_table(spark, data_dir, "documents")
    split_bucket = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10
    is_held_out = split_bucket.eqNullSafe(0)
    model = language_model.train(docs.filter(~is_held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), load_tokenizer()
    ).select(
        "doc_id",
        F.length(to_utf8_bytes("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group and whether deduplication keeps it."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), COSINE_THRESHOLD
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token IDs and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return _with_digests(piece_encoding.encode_and_decode(docs, load_tokenizer())).drop(
        "packed_ids"
    )


def toxicity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag toxic documents and report the probability from each classifier in the chain."""
    docs = read_table(spark, data_dir, "documents")
    chain = _train_toxicity_chain(spark, data_dir)
    return toxicity.score_toxicity(docs, chain, REJECTED_CATEGORIES).select(
        "doc_id",
        (~F.col("kept")).alias("toxic"),
        "kept",
        F.col("probabilities.toxic").alias("toxic_probability"),
        F.col("probabilities.junk").alias("junk_probability"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, by a direct rule match or through an alias."""
    rules_df = url_filter.build_rule_table(spark, URL_RULES)
    return url_filter.classify_urls(
        read_table(spark, data_dir, "pages"), rules_df
    ).drop("url")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and quality results for its language and source."""
    return quality.assess_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_measures", ",").alias("failed_measures"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard after adding one more shard."""
    records_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(to_utf8_bytes("text")).cast("bigint") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(to_utf8_bytes("text")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    new_shard = sharding.shard_for_key("doc_id", SHARDS + 1)
    return sharding.assign_shards(records_df, SHARDS).withColumn(
        "grown_shard", new_shard
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SIMHASH
    )
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the data mixture."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(docs, mixing.cycled_weights(docs, SOURCE_WEIGHTS), MIXTURE)


def toxicity_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on labelled data in ``data_dir``."""
    _limit_arrow_batch_size(spark)
    return toxicity.drop_toxic(
        docs, _train_toxicity_chain(spark, data_dir), REJECTED_CATEGORIES
    )


def quality_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a base rule or are outliers for their language and source."""
    _limit_arrow_batch_size(spark)
    return quality.drop_low_quality(docs)


def near_duplicate_stage(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one per near-duplicate group."""
    _limit_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs, SIMHASH)


def mixing_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target size. Copies keep the original ID."""
    return mixing.mix(docs, mixing.cycled_weights(docs, SOURCE_WEIGHTS), MIXTURE)


def encoding_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each row as packed token IDs for training, with digests of IDs and decoded text."""
    _limit_arrow_batch_size(spark)
    return _with_digests(
        piece_encoding.encode_and_decode(docs, load_tokenizer(), STAGE_ENCODING)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_tokenizer(model_dir: str | None = None) -> PieceModel:
    """Load the production tokenizer from ``model_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return PieceModel.load(
        Path(model_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def _train_toxicity_chain(
    spark: SparkSession, data_dir: str
) -> toxicity.ClassifierChain:
    """Train a classifier chain on ``junk`` and ``toxic``; ``junk`` is only an auxiliary label."""
    labels_df = read_table(spark, data_dir, "labels").withColumn(
        "junk", F.col("quality") == 0
    )
    return toxicity.train_chain(
        read_table(spark, data_dir, "documents"), labels_df, ["junk", "toxic"]
    )


def _with_digests(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.select(
        "doc_id",
        (F.length("packed_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "packed_ids",
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size unless a limit is already configured."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, STAGE_BATCH_BYTES)
