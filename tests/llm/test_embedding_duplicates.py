"""Tests for cover trees and dual-tree traversal against brute-force pairwise comparison."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedaudit.llm import meetings
from feedaudit.llm.cell_tree import CellTree
from feedaudit.llm.cover_tree import (
    CoverTree,
    cosine_to_distance,
    next_level_radius,
    find_pairs_above_threshold,
)
from feedaudit.llm.embedding_duplicates import near_duplicate_vectors, similar_pairs
from tests.llm.support import compute_reference_components, table
from tests.support import collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def make_clustered_vectors(seed, num_vectors, dimensions):
    """Generate unit vectors clustered around a few centres with varying noise scales."""
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(0).normal(size=(6, dimensions))
    scales = rng.choice([1e-9, 0.02, 0.2, 0.3, 2], size=(num_vectors, 1))
    vectors = rng.choice(centres, num_vectors) + scales * rng.normal(
        size=(num_vectors, dimensions)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def get_subtree_points(tree, node):
    if tree.is_point(node):
        return [tree.centre[node]]
    return [
        point
        for child in tree.children(node)
        for point in get_subtree_points(tree, child)
    ]


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree.build(make_clustered_vectors(0, 400, 3))

    assert sorted(get_subtree_points(tree, 0)) == list(range(400))
    for node in np.flatnonzero(tree.radius > 1e-5):
        children = tree.children(node)
        child_radius = next_level_radius(tree.radius[node])
        centres = tree.vectors[tree.centre[children]]
        cosines = (
            tree.vectors[get_subtree_points(tree, node)]
            @ tree.vectors[tree.centre[node]]
        )
        assert tree.centre[children[0]] == tree.centre[node]
        assert cosine_to_distance(cosines).max() == pytest.approx(tree.radius[node])
        assert tree.radius[children].max() <= child_radius + 1e-9
        assert (
            cosine_to_distance(centres @ centres.T)[
                np.triu_indices(len(centres), 1)
            ].min()
            > child_radius
        )


@pytest.mark.parametrize("dimensions", [1, 2, 8, 64])
@pytest.mark.parametrize("threshold", [-0.5, 0.8, 0.95, 0.9999])
def test_dual_tree_traversal_finds_each_pair_once(dimensions, threshold):
    left = make_clustered_vectors(1, 500, dimensions)
    right = make_clustered_vectors(2, 300, dimensions)

    batches = find_pairs_above_threshold(
        CoverTree.build(left), CoverTree.build(right), threshold
    )

    actual = sorted(pair for batch in batches for pair in zip(*batch))
    assert actual == list(zip(*np.nonzero(left @ right.T >= threshold)))


def test_cell_sizes_are_bounded_and_distant_pairs_are_pruned(spark):
    angles = np.random.default_rng(0).uniform(0, 2 * math.pi, 600).tolist()
    points_df = table(
        spark, [([math.cos(a), math.sin(a)],) for a in angles], "vector array<double>"
    )

    tree = CellTree.build(points_df, cell_size=90)

    cell_sizes = [row["count"] for row in tree.points.groupBy("node").count().collect()]
    assert sum(cell_sizes) == 600 and max(cell_sizes) <= 90
    assert tree.near_cells(0.05).count() < len(cell_sizes) ** 2 / 3


def test_subtrees_are_replicated_once_per_bundle_and_cover_all_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(meetings, "BUNDLE_BYTES", 300)
    trees_df = table(
        spark, [([n], bytes(100)) for n in range(60)], "node array<int>, tree binary"
    )
    pairs = [([a], [b]) for a in range(60) for b in range(a, 60)]

    assignments_df = meetings.assign_comparison_groups(
        table(spark, pairs, "left array<int>, right array<int>"), trees_df
    )

    assignments = assignments_df.collect()
    assert (
        sorted((partner, row.node) for row in assignments for partner in row.partners)
        == pairs
    )
    assert set(Counter(row.node[0] for row in assignments).values()) == {20}
    assert set(Counter(tuple(row.meeting) for row in assignments).values()) == {3, 6}


@pytest.mark.parametrize("cell_size", [60, 4096])
def test_neighbour_counts_and_groups_match_brute_force(spark, configure, cell_size):
    # Force comparison groups to span multiple Arrow batches.
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    unit_vectors = make_clustered_vectors(3, 240, 8)
    unit_vectors = np.vstack([unit_vectors, np.repeat(unit_vectors[:2], 60, axis=0)])
    embeddings_df = table(
        spark, list(enumerate((3 * unit_vectors).tolist())), EMBEDDINGS_SCHEMA
    )

    result_df = near_duplicate_vectors(embeddings_df, cell_size=cell_size)

    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    groups = compute_reference_components(
        range(len(unit_vectors)), list(zip(*np.nonzero(adjacency)))
    )
    assert collect_sorted_rows(result_df) == [
        (n, adjacency[n].sum() - 1, groups[n], groups[n] == n) for n in groups
    ]


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        *[
            (10, [1e300, 0.0]),
            (11, [1e-300, -0.0]),
            (None, [1.0, 0.0]),
            (12, [1.0, 0.0, 0.0]),
        ],
        *[(13, [0.0, 1.0]), (13, [0.0, 1.0])],
        # Vectors 20 and 21 have a cosine similarity of exactly 0.95; 22 is just below the threshold.
        *[(20, [1.0, 0.0, 0.0, 0.0, 0.0]), (21, [19.0, 6.0, 1.0, 1.0, 1.0])],
        (22, [19.0, -6.000001, -1.0, -1.0, -1.0]),
    ]
    embeddings_df = table(spark, rows, EMBEDDINGS_SCHEMA).withColumns(
        {"id": F.lit(0), "kept": F.lit("x")}
    )

    assert collect_sorted_rows(near_duplicate_vectors(embeddings_df)) == [
        (None, 2, 10, False),
        *((n, 0, n, True) for n in range(len(invalid_vectors))),
        *[(10, 2, 10, True), (11, 2, 10, False), (12, 0, 12, True)],
        *[(13, 1, 13, True), (13, 1, 13, True)],
        *[(20, 1, 20, True), (21, 1, 20, False), (22, 0, 22, True)],
    ]


def test_similar_pairs_only_pairs_distinct_vectors(spark):
    rows = [
        (4, [1.0, 0.0]),
        (2, [2.0, 0.0]),
        (3, [1.0, 0.3]),
        (1, [1.0, 0.6]),
        (0, [0.0, 1.0]),
    ]

    assert collect_sorted_rows(
        similar_pairs(table(spark, rows, EMBEDDINGS_SCHEMA), cell_size=3)
    ) == [(1, 3), (2, 3)]
