"""Prepare raw documents for training: filter, deduplicate, mix sources and tokenize."""

from pyspark.sql import DataFrame, SparkSession

from feedaudit.frames import stage
from feedaudit.llm import queries

STAGES = [
    ("toxicity", queries.toxicity_stage),
    ("quality_rules", queries.quality_stage),
    ("simhash_near_dedup", queries.near_duplicate_stage),
    ("source_mixing", queries.mixing_stage),
    ("sentencepiece_encoding", queries.encoding_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes its output as Parquet to the shared directory for the next stage to read.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for stage_name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), stage_name)
    return docs
