"""Co-locate and traverse the subtrees of cells that may contain similar points.

Shuffling two subtrees for every candidate cell pair would replicate each subtree once per pair.
Instead, cells that are adjacent in the tree are grouped into *bundles*, and each pair of bundles
forms a *comparison group* (the ``meeting`` column). A cell is shuffled to a group at most once, and
only if it belongs to a candidate pair in that group.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedaudit.frames import prepare_lookup, repartition_by_keys, stage
from feedaudit.llm.cover_tree import (
    CoverTree,
    Pairs,
    serialize_arrays,
    find_pairs_above_threshold,
    deserialize_arrays,
)
from feedaudit.llm.numbering import with_global_row_number

# A task holds two bundles in memory at a time. Only a single-cell bundle can exceed this limit.
BUNDLE_BYTES = 32 * 2**20


def build_subtrees(points: DataFrame) -> DataFrame:
    """Build a serialized cover ``tree`` per ``node`` from ``point``, ``copies`` and ``vector``."""

    def build_cell_tree(cell: pa.Table) -> pa.Table:
        vectors = pc.list_flatten(cell["vector"]).to_numpy().reshape(len(cell), -1)
        tree = serialize_arrays(
            cell["point"].to_numpy(),
            cell["copies"].to_numpy(),
            *CoverTree.build(vectors)
        )
        return pa.table({"node": cell["node"].slice(0, 1), "tree": [tree]})

    cells = repartition_by_keys(points, ["node"]).groupBy("node")
    return stage(
        cells.applyInArrow(build_cell_tree, "node array<int>, tree binary"),
        "cover-trees",
    )


def assign_comparison_groups(cell_pairs: DataFrame, trees: DataFrame) -> DataFrame:
    """Return one row per group (``meeting``) and ``node``, with its ``tree`` and ``partners``.

    Each (``left``, ``right``) pair in ``cell_pairs`` appears once, in the ``partners`` of its right
    cell. A group's rows are contiguous within a single partition.
    """
    bundles = _assign_bundles(trees)
    partner = F.when(F.col("node") == F.col("right"), F.col("left"))
    members = (
        cell_pairs.join(bundles.toDF("left", "left_bundle"), "left")
        .join(bundles.toDF("right", "right_bundle"), "right")
        .withColumn("node", F.explode(F.array("left", "right")))
        .groupBy(F.array("left_bundle", "right_bundle").alias("meeting"), "node")
        .agg(F.collect_set(partner).alias("partners"))
    )
    members_with_trees = repartition_by_keys(members, ["node"]).join(trees, "node")
    sorted_members = repartition_by_keys(
        members_with_trees, ["meeting"]
    ).sortWithinPartitions("meeting")
    return sorted_members.select("meeting", "node", "tree", "partners")


class Meeting:
    """A comparison group loaded in a task. ``points`` and ``copies`` concatenate all its cells."""

    def __init__(self, rows: Iterable[tuple[pa.Scalar, ...]]):
        self._cells, self._pairs = {}, []
        points, copies, offset = [], [], 0
        for _, node, tree, partners in rows:
            cell_key = tuple(node.as_py())
            cell_points, cell_copies, *tree_arrays = deserialize_arrays(tree.as_py())
            self._cells[cell_key] = offset, CoverTree(*tree_arrays)
            self._pairs += [(tuple(partner), cell_key) for partner in partners.as_py()]
            points.append(cell_points)
            copies.append(cell_copies)
            offset += len(cell_points)
        self.points = np.concatenate(points)
        self.copies = np.concatenate(copies)

    @classmethod
    def each_in(cls, batches: Iterator[pa.RecordBatch]) -> Iterator["Meeting"]:
        """Lazily load each group in a partition of ``assign_comparison_groups`` output."""
        rows = (row for batch in batches for row in zip(*batch.columns))
        return (
            cls(group_rows)
            for _, group_rows in groupby(rows, lambda row: row[0].as_py())
        )

    def links(self, threshold: float) -> Iterator[Pairs]:
        """Yield batches of unique ``points`` index pairs with cosine similarity >= ``threshold``."""
        for left_key, right_key in self._pairs:
            (left_offset, left_tree), (right_offset, right_tree) = (
                self._cells[left_key],
                self._cells[right_key],
            )
            for left, right in find_pairs_above_threshold(
                left_tree, right_tree, threshold
            ):
                dedup_filter = left < right if left_key == right_key else slice(None)
                yield left_offset + left[dedup_filter], right_offset + right[
                    dedup_filter
                ]


def _assign_bundles(trees: DataFrame) -> DataFrame:
    """Assign each ``node`` to a ``bundle``.

    Bundles are as large as ``BUNDLE_BYTES`` allows while leaving a comparison group for each core.
    """
    num_cells, max_tree_bytes = trees.agg(F.count("*"), F.max(F.length("tree"))).first()
    min_bundles = math.ceil(
        math.sqrt(2 * trees.sparkSession.sparkContext.defaultParallelism)
    )
    cells_per_bundle = max(
        min(BUNDLE_BYTES // (max_tree_bytes or 1), math.ceil(num_cells / min_bundles)),
        1,
    )
    bundle = F.floor(F.col("number") / cells_per_bundle).alias("bundle")
    return prepare_lookup(
        with_global_row_number(trees.select("node"), "node").select("node", bundle)
    )
