"""Tests for source targets, pivotal rounding and corpus mixing."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedaudit.llm.mixing import Mixture, cycled_weights, mix, plan_mix, source_targets
from feedaudit.llm.rounding import pivotal_round, pivot_fractions
from tests.llm.support import collect_by_id, make_documents_df, table

MIXTURE = Mixture(scale=1.5, max_copies=2)
WEIGHTS_SCHEMA = "source string, weight double"


def compute_reference_targets(sizes, weights, scale):
    """Iteratively cap source targets and redistribute the excess until none exceeds its cap."""
    targets = {}
    while len(targets) < len(sizes):
        uncapped = [source for source in sizes if source not in targets]
        target_per_weight = (scale * sum(sizes.values()) - sum(targets.values())) / sum(
            map(weights.get, uncapped)
        )
        capped = {
            s: 2 * sizes[s]
            for s in uncapped
            if target_per_weight * weights[s] > 2 * sizes[s]
        }
        targets |= capped or {
            source: target_per_weight * weights[source] for source in uncapped
        }
    return targets


@given(
    st.lists(
        st.tuples(st.floats(0, 1), st.integers(1, 10**6), st.floats(0, 0.999)),
        min_size=1,
    )
)
def test_pivoting_preserves_weighted_sum_and_leaves_at_most_one_fraction(units):
    fractions, weights, draws = zip(*units)

    pivoted = pivot_fractions(fractions, weights, draws)

    assert np.dot(pivoted, weights) == pytest.approx(
        np.dot(fractions, weights), abs=1e-6
    )
    assert all(0 <= value <= 1 for value in pivoted)
    assert sum(0 < value < 1 for value in pivoted) <= 1


def test_pivoting_is_unbiased():
    fractions = [0.1, 0.5, 0.9, 0.3, 0.7]
    weights = [5, 100, 1, 0, 30]
    draws = np.random.default_rng(0).random((20_000, 5)).tolist()

    means = np.mean([pivot_fractions(fractions, weights, row) for row in draws], axis=0)

    assert means == pytest.approx(fractions, abs=0.015)


def test_multilevel_rounding_preserves_group_totals_and_inclusion_probabilities(spark):
    units_df = spark.range(3000).select(
        F.when(F.col("id") < 2600, -1).otherwise(F.col("id")).alias("group"),
        F.xxhash64("id").alias("unit"),
        (F.col("id") % 9 + 1).alias("weight"),
        F.when(F.col("id") % 2 == 0, 0.2).otherwise(0.7).alias("fraction"),
    )

    sampled_rows = units_df.join(
        pivotal_round(units_df, fan_in=16), ["group", "unit"]
    ).collect()

    expected_total = (
        units_df.filter("group = -1")
        .agg(F.sum(F.col("weight") * F.col("fraction")))
        .first()[0]
    )
    assert (
        abs(sum(row.weight for row in sampled_rows if row.group == -1) - expected_total)
        < 9
    )
    counts = Counter((row.group == -1, row.fraction) for row in sampled_rows)
    for (is_hot_key, fraction), count in counts.items():
        assert count / (1300 if is_hot_key else 200) == pytest.approx(
            fraction, abs=0.09
        )
    assert len(counts) == 4


@pytest.mark.parametrize("scale", [0.0, 0.4, 1.5, 2.0, 3.0])
def test_source_targets_match_iterative_reference(spark, scale):
    rng = random.Random(0)
    sizes = {f"s{n}": rng.choice([0, 10, 10, 300, 5000, 90_000]) for n in range(30)}
    weights = {source: rng.choice([1.0, 2.0, 3.0]) for source in sizes}
    rows = [(source, weights[source], sizes[source]) for source in sizes]

    targets_df = source_targets(
        table(spark, rows, f"{WEIGHTS_SCHEMA}, source_size bigint"), Mixture(scale)
    )

    assert collect_by_id(targets_df, "target") == pytest.approx(
        compute_reference_targets(sizes, weights, scale)
    )


def test_weights_cycle_over_sources_by_code_point_with_null_last(spark):
    sources = ["", "B", "a", "src10", "src2", "\uffff", "🦜", None]
    docs_df = make_documents_df(
        spark, [(0, "x", "en", source) for source in sources[::-1] * 2]
    )

    assert dict(cycled_weights(docs_df, (3, 1, 2)).collect()) == dict(
        zip(sources, [3, 1, 2] * 3)
    )


def test_source_totals_are_within_one_document_of_target(spark):
    rng = random.Random(1)
    sources = ["hot"] * 400 + ["a", "b", None] * 70 + ["tiny"] * 3
    rows = [
        (n, "w " * rng.randint(0, 40), "en", source) for n, source in enumerate(sources)
    ]
    docs_df = make_documents_df(spark, rows)
    weights_df = cycled_weights(docs_df, (3, 1, 2))

    plan = plan_mix(docs_df, weights_df, MIXTURE).collect()

    for source in set(sources):
        source_rows = [row for row in plan if sources[row.doc_id] == source]
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) < 40
        assert all(
            abs(row.copies - row.target / row.source_size) < 1 for row in source_rows
        )
    assert all(row.taken == row.size * row.copies <= 2 * row.size for row in plan)
    rerun_df = plan_mix(make_documents_df(spark, rows[::-1]), weights_df, MIXTURE)
    assert sorted(rerun_df.collect()) == sorted(plan)


@pytest.mark.parametrize(
    "rows",
    [[(None, f"text number {n}") for n in range(300)], [(7, "always the same")] * 300],
    ids=["null ids", "one repeated row"],
)
def test_rows_with_duplicate_ids_are_rounded_individually(spark, rows):
    docs_df = make_documents_df(spark, rows)
    weights_df = table(spark, [("web", 1.0)], WEIGHTS_SCHEMA)

    plan = plan_mix(docs_df, weights_df, MIXTURE).collect()
    row_counts = Counter(mix(docs_df, weights_df, MIXTURE).collect())

    assert Counter(row.copies for row in plan) == {1: 150, 2: 150}
    assert row_counts.total() == 450
    assert (
        Counter(mix(docs_df.repartition(5), weights_df, MIXTURE).collect())
        == row_counts
    )


def test_mix_replicates_full_rows_according_to_plan(spark):
    rows = [
        *((n, "one two three", "en", "a") for n in range(20)),
        *[
            (None, "no id", "en", "a"),
            (20, "twice", "en", "a"),
            (20, "twice", "en", "a"),
        ],
        *[(21, None, None, "empty"), (22, "w " * 30, "en", "unlisted")],
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {n: F.lit(n) for n in ("copies", "group", "size")}
    )
    weights_df = table(
        spark, [("a", 1.0), ("empty", 1.0), ("absent", 1.0)], WEIGHTS_SCHEMA
    )

    mixed_df = mix(docs_df, weights_df)

    planned_copies = Counter()
    for row in plan_mix(docs_df, weights_df).collect():
        planned_copies[row.doc_id] += row.copies
    assert mixed_df.dtypes == docs_df.dtypes and set(mixed_df.collect()) <= set(
        docs_df.collect()
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_copies
    assert planned_copies[21] == planned_copies[22] == 0 and {
        planned_copies[n] for n in range(20)
    } == {1, 2}
