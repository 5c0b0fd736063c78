"""Near-duplicate document detection using SimHash fingerprints and pivot distance tables."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedaudit.frames import prepare_lookup, materialize, union_all
from feedaudit.llm.components import connected_components
from feedaudit.llm.forest import SpanningForest
from feedaudit.llm.pivots import (
    FINGERPRINT_BITS,
    Pivots,
    choose_family_count,
    min_cell_size_to_refine,
)
from feedaudit.llm.text import apply_arrow_udf, to_utf8_bytes

_HASHES_PER_BATCH = 32_768
# Cells with more tiles than this are subdivided with additional pivots when it is worth the cost.
_MAX_TILES = 8


@dataclass(frozen=True)
class SimHash:
    """Configuration for SimHash fingerprinting and near-duplicate matching.

    ``tile_size`` is the approximate maximum number of a cell's fingerprints collected into one
    row. It limits memory usage and does not affect results.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    tile_size: int = 1024

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.tile_size < 1
            or not 0 <= self.max_distance < FINGERPRINT_BITS
        ):
            raise ValueError(f"Not a usable setting: {self}")

    def fingerprint(self, text: str | Column) -> Column:
        """Compute the SimHash fingerprint of a text as a signed 64-bit integer.

        A bit is set if it is set in more than half of the shingle hashes. ASCII letters are
        lowercased, and each shingle's words are joined with spaces and hashed with XXH64. Repeated
        shingles count once per occurrence. A text shorter than a shingle is treated as one shingle.
        Null and blank texts have fingerprint 0.
        """
        return apply_arrow_udf(lambda: self._fingerprint, "bigint", to_utf8_bytes(text))

    def _fingerprint(self, text: bytes) -> int:
        words = text.lower().split()
        shingles = zip(
            *(words[start:] for start in range(min(self.shingle_words, len(words))))
        )
        hash_iter = map(
            xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(self.seed)
        )
        hashes = np.fromiter(hash_iter, np.uint64)
        bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
        for start in range(0, len(hashes), _HASHES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _HASHES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(
                axis=0, dtype=np.uint16
            )
        return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def near_duplicate_groups(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ID, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest non-null ID in the row's connected component, or null if all
    of its IDs are null. Null and blank texts are matched like any other text with fingerprint 0.
    Duplicate rows are preserved. Other columns are ignored.
    """
    fingerprints_df = materialize(
        docs.select(
            F.col(id_column).alias("id"), simhash.fingerprint(text).alias("fingerprint")
        )
    )
    return fingerprints_df.join(
        prepare_lookup(_min_id_per_group(fingerprints_df, simhash)),
        "fingerprint",
        "left",
    ).select(
        F.col("id").alias(id_column),
        "fingerprint",
        F.coalesce("leader", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest ID in each near-duplicate group.

    Null IDs sort last. Ties are broken by text hash, then arbitrarily, so exactly one row per group
    remains. All columns are preserved. ``docs`` is read twice, and its text is not shuffled as long
    as the IDs to drop are small enough to broadcast.
    """
    row_key = F.struct(
        F.isnull(id_column).alias("is_null"),
        F.col(id_column).alias("value"),
        F.xxhash64(text).alias("text_hash"),
    ).alias("id")
    fingerprints_df = materialize(
        docs.select(row_key, simhash.fingerprint(text).alias("fingerprint"))
    )
    groups_df = fingerprints_df.join(
        prepare_lookup(_min_id_per_group(fingerprints_df, simhash)), "fingerprint"
    )
    is_canonical = (F.col("id") == F.col("leader")).alias("leads")
    duplicate_keys_df = materialize(
        groups_df.groupBy("id", is_canonical).count().filter("NOT leads OR count > 1")
    )

    keyed_df = docs.select(row_key, F.struct("*").alias("row"))
    deduplicated_df = keyed_df.join(
        prepare_lookup(duplicate_keys_df.select("id")), "id", "left_anti"
    )
    tied_keys_df = duplicate_keys_df.filter("leads").select("id")
    if not tied_keys_df.isEmpty():
        tied_rows_df = keyed_df.join(prepare_lookup(tied_keys_df), "id", "left_semi")
        deduplicated_df = deduplicated_df.unionByName(
            tied_rows_df.dropDuplicates(["id"])
        )
    return deduplicated_df.select("row.*")


def fingerprint_links(
    fingerprints_df: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return edges (``left``, ``right``) with the same connected components as all matching pairs.

    ``fingerprints_df`` must contain distinct ``fingerprint`` values and is read more than once.
    Near-duplicates fall into the same cells, causing skew. Oversized cells are subdivided with
    additional pivots, remaining large cells are split into tiles, and each pair of tiles in a cell
    is compared independently. Each comparison emits only a spanning forest of its matching pairs.
    """
    num_families = choose_family_count(fingerprints_df.count(), simhash.max_distance)
    pivots = Pivots(simhash.max_distance, num_families)
    return (
        _assign_cells(fingerprints_df, pivots, simhash.tile_size)
        .groupBy(
            "cell", "tiles", F.pmod(F.xxhash64("fingerprint"), "tiles").alias("tile")
        )
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter((F.size("members") > 1) | (F.col("tiles") > 1))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .groupBy("cell", F.least("tile", "other"), F.greatest("tile", "other"))
        .agg(F.collect_list("members").alias("sides"))
        .select("sides")
        .mapInArrow(partial(_compare_tiles, pivots), "left bigint, right bigint")
    )


def _min_id_per_group(fingerprints_df: DataFrame, simhash: SimHash) -> DataFrame:
    """Map each fingerprint to the smallest ``id`` in its group, omitting single-row groups."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("id").alias("id"), F.count("*").alias("rows")
        )
    )
    components_df = connected_components(fingerprint_links(distinct_df, simhash))
    lookup_df = prepare_lookup(components_df.withColumnRenamed("node", "fingerprint"))
    members_df = distinct_df.join(lookup_df, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    min_ids_df = members_df.groupBy("component").agg(
        F.min("id").alias("leader"), F.sum("rows").alias("size")
    )
    return members_df.join(
        prepare_lookup(min_ids_df.filter("size > 1")), "component"
    ).select("fingerprint", "leader")


def _assign_cells(
    fingerprints_df: DataFrame, pivots: Pivots, tile_size: int
) -> DataFrame:
    """Return one row per ``fingerprint`` and ``cell``, with the cell's tile count in ``tiles``.

    A matching pair shares a cell under any set of pivots, so subdividing cells loses no matches.
    """
    max_distance = pivots.max_distance
    is_oversized = F.col("count") > float(
        max(_MAX_TILES * tile_size, min_cell_size_to_refine(max_distance))
    )
    assigned_df = fingerprints_df.select(
        "fingerprint", _explode_cells(pivots).alias("cell")
    )
    final_dfs = []
    for seed in count(1):
        cell_sizes_df = prepare_lookup(
            assigned_df.groupBy("cell").count().filter(F.col("count") > tile_size)
        )
        with_sizes_df = assigned_df.join(cell_sizes_df, "cell", "left").fillna(
            {"count": 1}
        )
        final_dfs.append(with_sizes_df.filter(~is_oversized))
        if cell_sizes_df.filter(is_oversized).isEmpty():
            return union_all(final_dfs).withColumn(
                "tiles", F.ceil(F.col("count") / tile_size)
            )
        subcell = _explode_cells(Pivots(max_distance, max_distance + 1, seed))
        refined_df = materialize(with_sizes_df.filter(is_oversized)).withColumn(
            "subcell", subcell
        )
        assigned_df = refined_df.select(
            "fingerprint", F.xxhash64("cell", "subcell").alias("cell")
        )


def _explode_cells(pivots: Pivots) -> Column:
    """Return an expression that explodes each ``fingerprint`` into one row per cell."""

    @F.arrow_udf("array<bigint>")
    def compute_cells(fingerprints: pa.Array) -> pa.Array:
        cell_ids = pivots.cells(fingerprints.to_numpy().view(np.uint64))
        return pa.ListArray.from_arrays(
            np.arange(len(cell_ids) + 1) * cell_ids.shape[1], cell_ids.ravel()
        )

    return F.explode(compute_cells("fingerprint"))


def _compare_tiles(
    pivots: Pivots, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forest edges between matching fingerprints.

    Each input row holds either two tiles to compare or one tile to compare with itself.
    """
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for row_tiles in batch.column("sides"):
            tiles = [tile.values.to_numpy().view(np.uint64) for tile in row_tiles]
            fingerprints = np.concatenate(tiles).view(np.int64)
            forest = SpanningForest(len(fingerprints))
            for left_indices, right_indices in pivots.close_pairs(tiles[0], tiles[-1]):
                forest.link(
                    left_indices, right_indices + len(fingerprints) - len(tiles[-1])
                )
            edges.append(fingerprints[np.stack(forest.edges())])
        yield pa.record_batch(
            list(np.concatenate(edges, axis=1)), names=["left", "right"]
        )
