"""Pivotal rounding: unbiased randomized rounding that preserves each group's weighted total.

Each step randomly transfers mass between two fractions until one is 0 or 1 (Deville and Tillé,
"Unequal Probability Sampling without Replacement through a Splitting Method", 1998). This preserves
their weighted sum and each one's expected value. The remaining fraction is paired with the next.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedaudit.frames import prepare_lookup, materialize, union_all


def pivotal_round(units_df: DataFrame, seed: int = 0, fan_in: int = 2048) -> DataFrame:
    """Return the ``group`` and ``unit`` of each row whose ``fraction`` is rounded up.

    ``unit`` must be a hash that is unique within its group, and ``weight`` must be non-negative.
    Each unit is rounded up with probability exactly equal to its fraction. Rounding changes a
    group's weighted total by less than the weight of one unit.

    Each group is processed by a tree reduction with about ``fan_in`` units per node. A node rounds
    all but one of its units and passes the residual to its parent; the root rounds the last one
    with a Bernoulli draw. The tree and random draws are determined by the units and the seed, so
    reruns and retries give the same result. ``units_df`` is read more than once.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    widths_df = units_df.groupBy("group").agg(
        F.ceil(F.count("*") / fan_in).alias("width")
    )
    pending_df = units_df.join(prepare_lookup(widths_df), "group")
    levels = []
    while not levels or not pending_df.isEmpty():
        levels.append(materialize(_reduce_level(pending_df, [seed, len(levels)])))
        residuals_df = levels[-1].filter("fraction > 0 AND fraction < 1")
        pending_df = residuals_df.withColumn("width", F.ceil(F.col("width") / fan_in))
    return union_all(levels).filter("fraction = 1").select("group", "unit")


def pivot_fractions(
    fractions: Sequence[float], weights: Sequence[float], draws: Sequence[float]
) -> list:
    """Apply pivotal rounding in input order, leaving at most one value fractional.

    ``draws`` are uniform in [0, 1). Zero-weight units have no mass to transfer and are rounded
    independently with a Bernoulli draw.
    """
    result, pending = list(fractions), []
    for current, (weight, draw) in enumerate(zip(weights, draws)):
        if weight == 0:
            result[current] = float(draw < result[current])
        elif pending and 0 < result[current] < 1:
            (prev,) = pending
            result[prev], result[current] = _pivot_pair(
                result[prev], weights[prev], result[current], weight, draw
            )
        pending = [index for index in (*pending, current) if 0 < result[index] < 1]
    return result


def _pivot_pair(
    first: float, first_weight: float, second: float, second_weight: float, draw: float
):
    gain = min((1 - first) * first_weight, second * second_weight)
    loss = min((1 - second) * second_weight, first * first_weight)
    if draw * (gain + loss) < loss:
        return _transfer_mass(first, first_weight, second, second_weight)
    return _transfer_mass(second, second_weight, first, first_weight)[::-1]


def _transfer_mass(
    target: float, target_weight: float, source: float, source_weight: float
):
    """Transfer weighted mass until ``target`` reaches 1 or ``source`` reaches 0."""
    total_mass = target * target_weight + source * source_weight
    if total_mass >= target_weight:
        return 1.0, min((total_mass - target_weight) / source_weight, 1.0)
    return total_mass / target_weight, 0.0


def _reduce_level(units_df: DataFrame, seed: list[int]) -> DataFrame:
    """Apply pivotal rounding within each of a group's ``width`` nodes at this tree level."""

    def reduce_node(node: pa.Table) -> pa.Table:
        # Process the largest weights first so that the residual tends to have a small weight.
        node = node.sort_by([("weight", "descending"), ("unit", "ascending")])
        rng = np.random.default_rng(
            [part % 2**64 for part in (*seed, node["unit"][0].as_py())]
        )
        fractions = node["fraction"].to_pylist()
        weights = node["weight"].to_pylist()
        fractions = np.array(
            pivot_fractions(fractions, weights, rng.random(len(node)).tolist())
        )
        if node["width"][0].as_py() == 1:
            fractions = (rng.random() < fractions).astype(float)
        return node.drop_columns(["node", "fraction"]).append_column(
            "fraction", [fractions]
        )

    units_df = units_df.select("group", "unit", "weight", "width", "fraction")
    nodes = units_df.withColumn("node", F.pmod("unit", "width")).groupBy(
        "group", "node"
    )
    return nodes.applyInArrow(reduce_node, units_df.schema.toNullable())
