"""The upper levels of a cover tree, built and traversed with Spark.

Nodes are split until each is small enough for one task; these leaf nodes are called *cells*. The
dual-tree traversal joins level by level and returns the cell pairs that may contain nearby points.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedaudit.frames import prepare_lookup, materialize, repartition_by_keys, union_all
from feedaudit.llm import cover_tree
from feedaudit.llm.text import apply_arrow_udf

MAX_CHILDREN = 16
# Approximate number of points sampled per node as candidate child centres.
CENTRE_CANDIDATES = 256


@dataclass(frozen=True)
class CellTree:
    """Holds ``points``, labelled with their cell's ``node``, and the nodes per level in ``levels``.

    Each node is identified by its path and has a ``centre`` and a measured covering ``radius``.
    There is one root per vector dimensionality.
    """

    points: DataFrame
    levels: list[DataFrame]

    @classmethod
    def build(cls, points: DataFrame, cell_size: int) -> "CellTree":
        """Build a tree from distinct unit vectors in ``vector``. Reads ``points`` more than once.

        Child centres are more than half their level's radius apart, and each point is assigned to
        the nearest one. If ``MAX_CHILDREN`` centres cannot cover a node at that radius, the child
        radii shrink by less than half. Pruning uses the measured radii, so it remains exact.
        """
        columns = points.columns
        root_points = points.withColumn("node", F.array(F.size("vector")))
        # Each root is centred at the origin and covers the entire unit sphere.
        nodes = root_points.groupBy("node").agg(
            F.count("*").alias("size"),
            F.array_repeat(F.lit(0.0), F.col("node")[0]).alias("centre"),
            F.lit(1.0).alias("radius"),
        )
        pending_df, leaf_dfs, levels = root_points, [], []
        while True:
            levels.append(
                materialize(nodes.withColumn("is_cell", F.col("size") <= cell_size))
            )
            oversized_nodes = levels[-1].filter("NOT is_cell").select("node", "size")
            if oversized_nodes.isEmpty():
                return cls(union_all([*leaf_dfs, pending_df]), levels)
            oversized_nodes = prepare_lookup(oversized_nodes)
            leaf_dfs.append(pending_df.join(oversized_nodes, "node", "left_anti"))
            centres = prepare_lookup(
                _select_child_centres(
                    pending_df.join(oversized_nodes, "node"), cell_size
                )
            )
            assigned_df = materialize(
                _assign_to_nearest_centre(pending_df.join(centres, "node"), columns)
            )
            nodes = _compute_child_stats(assigned_df, centres)
            pending_df = assigned_df.drop("distance")

    def near_cells(self, max_distance: float) -> DataFrame:
        """Return cell pairs, ``left`` <= ``right``, whose points may be within ``max_distance``."""
        pairs = self.levels[0].select(
            F.col("node").alias("left"), F.col("node").alias("right")
        )
        for depth in range(1, len(self.levels)):
            # Treat each cell from a shallower level as its own child.
            cells = union_all(self.levels[:depth]).filter("is_cell")
            leaves = cells.withColumn("parent", F.col("node"))
            children = self.levels[depth].withColumn(
                "parent", F.slice("node", 1, depth)
            )
            next_level = leaves.unionByName(children).select(
                "parent", F.struct("node", "centre", "radius")
            )
            distance = _distance(F.col("a.centre"), F.col("b.centre"))
            pairs = materialize(
                repartition_by_keys(
                    pairs.join(next_level.toDF("left", "a"), "left"), ["right"]
                )
                .join(next_level.toDF("right", "b"), "right")
                .filter("a.node <= b.node")
                .filter(
                    distance
                    <= F.col("a.radius")
                    + F.col("b.radius")
                    + max_distance
                    + cover_tree.DISTANCE_TOLERANCE
                )
                .select(F.col("a.node").alias("left"), F.col("b.node").alias("right"))
            )
        return pairs


def _select_child_centres(points: DataFrame, cell_size: int) -> DataFrame:
    """Select up to ``MAX_CHILDREN`` child ``centres`` per ``node``, targeting half-full cells."""

    def select_centres(node: dict) -> list[list[float]]:
        vectors = np.array([candidate["vector"] for candidate in node["candidates"]])
        radius = cover_tree.cosine_to_distance((vectors @ vectors[0]).min())
        if radius > cover_tree.DISTANCE_TOLERANCE:
            groups = cover_tree.build_cover(vectors, radius / 2)
            vectors = vectors[[group[0] for group in groups]]
        return vectors[: node["wanted"]].tolist()

    sample_hash = F.xxhash64("node", "vector")
    num_centres = F.least(
        F.ceil(2 * F.col("size") / cell_size), F.lit(MAX_CHILDREN)
    ).alias("wanted")
    centres = apply_arrow_udf(
        lambda: select_centres,
        "array<array<double>>",
        F.struct("candidates", num_centres),
    )
    return (
        points.filter(F.pmod(sample_hash, "size") < CENTRE_CANDIDATES)
        .groupBy("node", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct(sample_hash, "vector"))).alias(
                "candidates"
            )
        )
        .select("node", centres.alias("centres"))
    )


def _assign_to_nearest_centre(points: DataFrame, columns: list[str]) -> DataFrame:
    """Assign each point to the child with the nearest centre, breaking ties evenly by hash."""

    def build_sort_key(centre: Column, child: Column) -> Column:
        distance = _distance(F.col("vector"), centre).alias("distance")
        return F.struct(
            distance, F.xxhash64("node", child, "vector"), child.alias("child")
        )

    return points.withColumn(
        "nearest", F.array_min(F.transform("centres", build_sort_key))
    ).select(
        *columns,
        F.array_append("node", F.col("nearest.child")).alias("node"),
        "nearest.distance"
    )


def _compute_child_stats(points: DataFrame, centres: DataFrame) -> DataFrame:
    children = centres.select(
        "node", F.posexplode("centres").alias("child", "centre")
    ).select(F.array_append("node", F.col("child")).alias("node"), "centre")
    agg_exprs = [F.count("*").alias("size"), F.max("distance").alias("radius")]
    return points.groupBy("node").agg(*agg_exprs).join(children, "node")


def _distance(left: Column, right: Column) -> Column:
    squared_diffs = F.zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
