"""Exact search for near-duplicate embeddings using dual-tree traversal of a cover tree.

The tree's upper levels are DataFrames (``cell_tree``), and each cell has a subtree small enough
for one task (``cover_tree``). The search is always exact, but pruning depends on the data's
intrinsic dimension: for vectors distributed uniformly on a high-dimensional sphere, all covering
radii are large and the cost approaches that of a blocked all-pairs comparison.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedaudit.frames import prepare_lookup, materialize
from feedaudit.llm.cell_tree import CellTree
from feedaudit.llm.components import connected_components
from feedaudit.llm.cover_tree import cosine_to_distance
from feedaudit.llm.forest import SpanningForest
from feedaudit.llm.meetings import Meeting, assign_comparison_groups, build_subtrees
from feedaudit.llm.text import apply_arrow_udf

CELL_SIZE = 4096


def unit_vector(vector_column: str) -> Column:
    """L2-normalize a vector column in double precision.

    Returns null if the vector is null, empty or zero, or has a null or non-finite component.
    """

    def normalize(components: list | None) -> np.ndarray | None:
        values = np.array(components or [], np.float64)
        max_abs = np.abs(values).max(initial=0)
        if not 0 < max_abs < np.inf:
            return None
        # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
        values = np.ldexp(values, -np.frexp(max_abs)[1])
        return values / np.sqrt(np.sum(values * values))

    return apply_arrow_udf(
        lambda: normalize, "array<double>", F.col(vector_column).cast("array<double>")
    )


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Cluster near-duplicates and return each row's id, ``n_links``, ``component_id`` and ``kept``.

    Rows are linked if their cosine similarity is at least ``threshold``. ``n_links`` counts the
    other rows linked directly, ``component_id`` is the smallest id in the connected component, and
    ``kept`` marks the row with that id. Vectors with a null ``unit_vector`` are never linked, nor
    are pairs with different dimensions. Duplicate rows link to each other and get the same result.
    Null ids are excluded from the minimum, so such a row is kept only if every id in its component
    is null. Other columns are ignored.

    Identical vectors are deduplicated before the search. Tasks return link counts and a spanning
    forest, so large clusters are never materialized as pairs. ``cell_size``, the maximum number of
    vectors per subtree, bounds memory use and does not affect the result.
    """
    normalized_df = _normalize_embeddings(embeddings, id_column, vector_column)
    points = _deduplicate_vectors(normalized_df)
    partial_results = materialize(
        _build_comparison_groups(points, threshold, cell_size).mapInArrow(
            partial(_count_links, threshold), "point bigint, links bigint, root bigint"
        )
    )
    link_counts = partial_results.groupBy("point").agg(F.sum("links").alias("links"))
    components = connected_components(
        partial_results.select("point", "root").toDF("left", "right")
    )
    linked_points = materialize(
        points.join(link_counts, "point", "left")
        .join(components.withColumnRenamed("node", "point"), "point", "left")
        .withColumn("component", F.coalesce("component", "point"))
        .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        .filter("n_links > 0")
    )
    canonical_ids = prepare_lookup(
        linked_points.groupBy("component").agg(F.min("id").alias("leader"))
    )
    assignments = linked_points.join(canonical_ids, "component").select(
        "vector", "n_links", "leader"
    )
    component_id = F.coalesce("leader", "id")
    return normalized_df.join(prepare_lookup(assignments), "vector", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def similar_pairs(
    embeddings: DataFrame,
    threshold: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return one ``left_id``, ``right_id`` row per pair linked by ``near_duplicate_vectors``.

    Identical vectors are deduplicated and represented by their smallest id.
    """
    points = _deduplicate_vectors(
        _normalize_embeddings(embeddings, id_column, vector_column)
    )
    pairs = _build_comparison_groups(points, threshold, cell_size).mapInArrow(
        partial(_list_links, threshold), "left bigint, right bigint"
    )
    ids = points.select("point", "id")
    id_pairs = pairs.join(ids.toDF("left", "a"), "left").join(
        ids.toDF("right", "b"), "right"
    )
    sorted_ids = F.sort_array(F.array("a", "b"))
    return id_pairs.select(
        sorted_ids[0].alias("left_id"), sorted_ids[1].alias("right_id")
    )


def _normalize_embeddings(
    embeddings: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    normalized_df = embeddings.select(
        F.col(id_column).alias("id"), unit_vector(vector_column).alias("vector")
    )
    return materialize(normalized_df)


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Return distinct non-null vectors with their minimum ``id``, ``copies`` and a ``point`` id."""
    return materialize(
        df.filter(F.col("vector").isNotNull())
        .groupBy("vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumn("point", F.monotonically_increasing_id())
    )


def _build_comparison_groups(
    points: DataFrame, threshold: float, cell_size: int
) -> DataFrame:
    """Build the cell subtrees and group them so each candidate pair is co-located in one task."""
    if not -1 <= threshold <= 1 or cell_size < 1:
        raise ValueError(
            "The threshold must be a cosine and cell_size must be positive"
        )
    tree = CellTree.build(points.select("point", "copies", "vector"), cell_size)
    return assign_comparison_groups(
        tree.near_cells(float(cosine_to_distance(threshold))),
        build_subtrees(tree.points),
    )


def _count_links(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for group in Meeting.each_in(batches):
        points, copies = group.points, group.copies
        link_counts = np.zeros(len(points), np.int64)
        forest = SpanningForest(len(points))
        for left, right in group.links(threshold):
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            forest.link(left, right)
        result = pa.record_batch(
            {"point": points, "links": link_counts, "root": points[forest.roots]}
        )
        yield result.filter(link_counts > 0)


def _list_links(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for group in Meeting.each_in(batches):
        for left, right in group.links(threshold):
            yield pa.record_batch(
                {"left": group.points[left], "right": group.points[right]}
            )
