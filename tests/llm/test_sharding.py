"""Tests for jump consistent hashing against the published algorithm and slot assignment within shards."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedaudit.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_reshard,
    write_shards,
)
from tests.llm.support import make_documents_df, get_executed_plan, table
from tests.support import collect_sorted_rows


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(0)
    shard_counts = [1, 2, 24, 1000, 2**31 - 1]
    keys = [0, -1, 2**63 - 1, -(2**63), 2**32 - 1]
    keys += [rng.getrandbits(64) - 2**63 for _ in range(2000)]
    df = table(spark, [(key,) for key in keys], "key bigint")

    actual = df.select(
        "key", *(jump_hash(F.col("key"), n) for n in shard_counts)
    ).collect()

    assert actual == [
        (key, *(reference_jump_hash(key, n) for n in shard_counts)) for key in keys
    ]


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark):
    moved_rows = find_rows_to_reshard(spark.range(50_000), 24, 25, key="id").collect()

    assert {row.shard for row in moved_rows} == {24}
    assert len(moved_rows) == pytest.approx(50_000 / 25, rel=0.1)


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    df = spark.range(12_000).toDF("doc_id")

    sharded_df = assign_shards(df, 6)

    rows = sharded_df.collect()
    assert_contiguous_slots(rows)
    assert list(Counter(row.shard for row in rows).values()) == pytest.approx(
        [2000] * 6, rel=0.1
    )
    assert collect_sorted_rows(sharded_df) == collect_sorted_rows(
        assign_shards(df.repartition(7), 6, rows_per_sort=5)
    )
    assert "Python" not in get_executed_plan(
        sharded_df
    ) and "SinglePartition" not in get_executed_plan(sharded_df)


def test_preserves_rows_with_null_duplicate_and_skewed_keys(spark):
    rows = [
        (None, None),
        (None, None),
        (1, "a"),
        (1, "a"),
        *((n, "hot") for n in range(300)),
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {name: F.lit("x") for name in ("Slot", "row", "id")}
    )

    sharded_df = assign_shards(docs_df, 5, key="text", id_column="doc_id")

    assert sharded_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "row",
        "id",
        "shard",
        "slot",
    ]
    assert sharded_df.count() == len(rows)
    assert sharded_df.select("text", "shard").distinct().count() == 3
    assert_contiguous_slots(sharded_df.collect())


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    write_shards(assign_shards(spark.range(500), 3, key="id"), str(tmp_path / "shards"))

    slots_per_shard = [
        [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"]
        ]
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]

    assert len(slots_per_shard) == 3 and sum(map(len, slots_per_shard)) == 500
    assert all(
        [slot.as_py() for slot in shard] == list(range(len(shard)))
        for shard in slots_per_shard
    )


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="number of shards"):
        assign_shards(spark.range(1), 0, key="id")
