"""Tests for distributed and task-local connected components."""

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from feedaudit.llm.components import connected_components
from feedaudit.llm.forest import SpanningForest
from tests.llm.support import compute_reference_components, table


def test_handles_chains_hubs_self_loops_and_nulls(spark):
    chain = random.Random(1).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 500)),
        (2, 1),
        (1, 2),
    ]
    edges_df = table(
        spark, [*edges, (7, 7), (None, 3), (None, None)], "left int, right int"
    )

    actual = dict(connected_components(edges_df).collect())

    expected = compute_reference_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_empty_edge_list_returns_no_rows(spark):
    assert (
        connected_components(table(spark, [], "left string, right string")).collect()
        == []
    )


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))), st.integers(1, 4))
def test_spanning_forest_matches_reference_components(edges, num_batches):
    forest = SpanningForest(30)

    for batch in np.array_split(np.array(edges, int).reshape(-1, 2), num_batches):
        forest.link(*batch.T)

    assert dict(enumerate(forest.roots)) == compute_reference_components(
        range(30), edges
    )
