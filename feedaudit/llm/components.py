"""Connected components for graphs of any size, using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedaudit.frames import prepare_lookup, materialize

EDGES_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component`` root, the smallest node reachable from it.

    ``edges`` has ``left`` and ``right`` columns of the same orderable type. Edge direction,
    duplicates, self-loops and edges with a null endpoint are ignored.

    Alternating large-star and small-star steps (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014) reduce each component to a star graph. A chain converges in a
    logarithmic number of iterations, and the edge count never grows. A high-degree node's
    neighbours are never collected: their minimum is aggregated and joined back to the edges.
    """
    parent_edges = materialize(
        edges.filter(F.col("left") != F.col("right"))
        .select(
            F.greatest("left", "right").alias("node"),
            F.least("left", "right").alias("parent"),
        )
        .distinct()
    )
    num_edges = parent_edges.count()
    num_partitions = num_edges // EDGES_PER_TASK + 1
    has_changed = num_edges > 0
    while has_changed:
        parent_edges = materialize(
            _small_star(
                _large_star(parent_edges, num_partitions), num_partitions
            ).coalesce(num_partitions)
        )
        has_changed = not parent_edges.filter("moved").isEmpty()
    return parent_edges.select("node", F.col("parent").alias("component"))


def _large_star(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges, num_partitions).withColumnRenamed(
        "node", "parent"
    )
    return edges.join(min_neighbours, "parent", "left").select(
        "node",
        F.coalesce("lowest", "parent").alias("parent"),
        F.col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    is_reassigned = F.col("parent") != F.col("lowest")
    return (
        edges.join(_min_neighbours(edges, num_partitions), "node")
        .groupBy(
            F.when(is_reassigned, F.col("parent"))
            .otherwise(F.col("node"))
            .alias("node"),
            F.col("lowest").alias("parent"),
        )
        .agg(F.bool_or(F.col("moved") | is_reassigned).alias("moved"))
    )


def _min_neighbours(edges: DataFrame, num_partitions: int) -> DataFrame:
    return prepare_lookup(
        edges.groupBy("node")
        .agg(F.min("parent").alias("lowest"))
        .coalesce(num_partitions)
    )
