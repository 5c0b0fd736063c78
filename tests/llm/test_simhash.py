"""Tests for SimHash fingerprints, pivot-based search and near-duplicate removal."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from feedaudit.llm.pivots import Pivots, choose_family_count
from feedaudit.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    fingerprint_links,
    near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    prose,
    compute_reference_components,
    table,
)
from tests.support import collect_sorted_rows


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[n : n + 4] for n in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def flip_random_bits(value, num_bits, rng):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


@pytest.mark.parametrize("distance, families", [(0, 1), (4, 5), (4, 8), (9, 11)])
def test_fingerprints_within_max_distance_share_a_cell(distance, families):
    rng = random.Random(distance)
    originals = [rng.getrandbits(64) for _ in range(2000)]
    perturbed = [flip_random_bits(value, distance, rng) for value in originals]
    pivots = Pivots(distance, families)

    original_cells, perturbed_cells = (
        pivots.cells(np.array(values, np.uint64)) for values in (originals, perturbed)
    )

    assert (original_cells == perturbed_cells).any(axis=1).all()
    assert (original_cells[1:] == original_cells[:-1]).any(axis=1).mean() < 0.05


def test_pivot_table_prunes_most_pairs_without_false_negatives():
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(30)]
    values = np.array(
        [flip_random_bits(c, num_bits, rng) for c in centres for num_bits in range(7)],
        np.uint64,
    )
    pivots = Pivots(4, 5)

    actual_pairs = {
        pair for batch in pivots.close_pairs(values, values) for pair in zip(*batch)
    }

    assert actual_pairs == set(
        zip(*np.nonzero(np.bitwise_count(values[:, None] ^ values) <= 4))
    )
    distances = pivots.distance_table(values)
    assert (
        np.abs(distances[:, :, None] - distances[:, None]).max(axis=0) <= 4
    ).mean() < 0.03


def test_family_count_grows_with_corpus_size():
    counts = [choose_family_count(size, 4) for size in (0, 10**6, 10**8, 10**11)]

    assert counts == sorted(counts) and counts[0] == 5 < counts[-1] < 12


def test_splitting_skewed_cell_preserves_components_without_emitting_all_pairs(spark):
    rng = random.Random(2)
    dense = {rng.getrandbits(9) for _ in range(400)}
    sparse = {flip_random_bits(2**40 - 1, rng.randint(2, 6), rng) for _ in range(200)}
    values = np.array(sorted(dense | sparse), np.uint64).view(np.int64).tolist()
    fingerprints = table(spark, [(value,) for value in values], "fingerprint bigint")

    edges = fingerprint_links(fingerprints, SimHash(tile_size=100)).collect()

    close_pairs = [
        pair for pair in combinations(values, 2) if hamming_distance(*pair) <= 4
    ]
    assert compute_reference_components(values, edges) == compute_reference_components(
        values, close_pairs
    )
    assert len(edges) < len(close_pairs) / 4


def test_refining_oversized_cell_preserves_components(spark):
    values = random.Random(3).sample(range(2**17), 900)
    fingerprints = table(spark, [(value,) for value in values], "fingerprint bigint")

    edges = fingerprint_links(fingerprints, SimHash(max_distance=2, tile_size=2))

    close_pairs = [
        pair for pair in combinations(values, 2) if hamming_distance(*pair) <= 2
    ]
    assert "Union" in get_executed_plan(edges) and len(close_pairs) > 300
    assert compute_reference_components(
        values, edges.collect()
    ) == compute_reference_components(values, close_pairs)


def test_groups_match_brute_force_comparison(spark):
    long_text = prose(0, 1500)
    near_duplicates = [
        long_text.replace(word, "changed") for word in long_text.split()[:60:10]
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.upper(),
        *near_duplicates,
        prose(1, 40_000),
        *map(prose, range(2, 20)),
    ]

    result = near_duplicate_groups(
        make_documents_df(spark, texts).withColumn("fingerprint", F.lit("x"))
    )

    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    groups = compute_reference_components(fingerprints, edges)
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    assert [
        (n, value % 2**64, group) for n, value, group in collect_sorted_rows(result)
    ] == [(n, fingerprints[n], groups[n]) for n in fingerprints]


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    a, b, c, d, e = map(prose, range(5))
    rows = [
        (5, a),
        (3, a),
        (None, a),
        (7, b),
        (7, b),
        (None, c),
        (None, c),
        (5, d),
        (9, e),
    ]
    docs = make_documents_df(spark, [*rows, (11, None), (10, "")])
    docs = docs.withColumns(
        {name: F.lit(name) for name in ("id", "row", "fingerprint")}
    )

    deduplicated = drop_near_duplicates(docs)

    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        (None, c),
        (3, a),
        (5, d),
        (7, b),
        (9, e),
        (10, ""),
    ]


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
