"""Tests for quantile sketches, text counts and per-group quality thresholds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedaudit.llm import sketches
from feedaudit.llm.quality import (
    QualityRules,
    assess_quality,
    drop_low_quality,
    text_counts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    prose,
    table,
)
from tests.support import collect_sorted_rows


def make_code_text(seed):
    return prose(seed).replace(" ", " && ")


def test_merged_sketches_match_single_sketch_and_preserve_error_bound(spark):
    values = [0.0] * 300 + np.random.default_rng(0).lognormal(0, 4, 2000).tolist()
    rows = [
        ("all", n % 7, v)
        for n, v in enumerate([*values, None, math.nan, math.inf, -1.0])
    ]
    df = table(spark, rows, "whole string, part int, value double")
    probabilities = {"low": 0.1, "q1": 0.25, "median": 0.5, "top": 1.0}

    merged_df = sketches.merge(
        sketches.build_sketches(df, ["whole", "part"], "value"), ["whole"]
    )

    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        sketches.build_sketches(df, ["whole"], "value")
    )
    _, count, *estimates = sketches.estimate_quantiles(
        merged_df, ["whole"], probabilities
    ).first()
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert count == len(values) and estimates == pytest.approx(
        exact, rel=sketches.RELATIVE_ERROR
    )


def test_text_counts_match_hand_computed_values(spark):
    line = "é# a\N{NO-BREAK SPACE}b <|>"
    texts = [None, f"{line}\n\n \n{line}\n \nx x", "a b c d e f a b c d e", "z " * 6]

    actual = collect_by_id(
        make_documents_df(spark, texts).withColumn("counts", text_counts("text")),
        "counts",
    )

    assert [tuple(actual[n]) for n in range(4)] == [
        (0, 0, 0, 0, 0, 0, 0),
        (8, 18, 8, 1, 0, 3, 1),
        (11, 11, 0, 0, 10, 1, 0),
        (6, 6, 0, 0, 6, 1, 5),
    ]


def test_base_rules_at_threshold_boundaries(spark):
    repeated_ngram = "v w x y z v w x y z "
    texts = [
        prose(0, 9),
        prose(0, 10),
        repeated_ngram + prose(1, 40),
        repeated_ngram + prose(1, 39),
    ]

    result_df = assess_quality(
        make_documents_df(spark, texts), QualityRules(measures=(), group_by=())
    )

    assert collect_sorted_rows(result_df, "doc_id", "base_failed", "kept") == [
        (0, True, False),
        (1, False, True),
        (2, False, True),
        (3, True, False),
    ]


def test_thresholds_are_computed_per_language_and_source(spark):
    baseline_rows = [
        *((None, prose(n), "en", "web") for n in range(200)),
        *((None, make_code_text(n), "en", "code") for n in range(60)),
        *((None, prose(n, length=11), None, None) for n in range(60)),
    ]
    long_words = prose(0, length=11)
    doubled_words = " ".join(f"{w} {w}" for w in prose(0, 30).split())
    test_rows = [
        (1, make_code_text(99), "en", "web"),
        (2, make_code_text(99), "en", "code"),
        (3, long_words, "en", "web"),
        (4, long_words, None, None),
        (5, prose(0), None, None),
        (6, doubled_words, "en", "web"),
        # Groups too small for their own thresholds fall back to per-language (7) or global (8) ones.
        (7, long_words, None, "new"),
        (8, make_code_text(99), "xx", "new"),
    ]

    result_df = assess_quality(make_documents_df(spark, baseline_rows + test_rows))

    assert collect_by_id(result_df.filter("NOT kept"), "failed_measures") == {
        1: ["symbols"],
        3: ["word_length"],
        5: ["word_length"],
        6: ["doubled_words"],
        8: ["symbols"],
    }


def test_drop_low_quality_keeps_passing_rows_and_preserves_schema(spark):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                prose(0, 50_000),
                make_code_text(0),
                *map(prose, range(20)),
            ]
        )
    ]
    conflicting_columns = {
        name: F.lit(name) for name in ("counts", "group", "kept", "carried", "a.b")
    }
    docs_df = make_documents_df(spark, [*rows, rows[-1]]).withColumns(
        conflicting_columns
    )

    filtered_df = drop_low_quality(docs_df)

    assert filtered_df.dtypes == docs_df.dtypes and filtered_df.count() == 22
    assert collect_sorted_rows(filtered_df, "doc_id") == collect_sorted_rows(
        assess_quality(docs_df).filter("kept"), "doc_id"
    )
