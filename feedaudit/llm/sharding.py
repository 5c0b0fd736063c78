"""Sharding with jump consistent hashing, implemented using only DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedaudit.frames import get_shuffle_partitions
from feedaudit.llm.numbering import with_row_number

# Linear congruential generator (LCG) multiplier from Lamping and Veach, "A Fast, Minimal Memory,
# Consistent Hash Algorithm" (2014).
_MULTIPLIER = 2862933555777941757
_LOW_32_BITS_MASK = 2**32 - 1
# A key needs about ln(num_shards) jumps. The probability of exceeding this limit is below 1e-50,
# and such a key would fail the job rather than be assigned to the wrong shard.
_MAX_JUMPS = 128
_RANGES_PER_TASK = 8


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit key to a shard in ``[0, num_shards)``, matching the published algorithm.

    Adding a shard moves 1 in ``num_shards + 1`` keys to the new shard and leaves the rest in place.
    """
    if not 0 < num_shards < 2**31:
        raise ValueError(f"Not a usable number of shards: {num_shards}")

    def make_state(rng_state: Column, shard: Column) -> Column:
        return F.struct(rng_state.alias("random"), shard.alias("shard"))

    def get_next_shard(state: Column) -> Column:
        draw = F.shiftrightunsigned(state["random"], 33) + 1
        return F.floor((state["shard"] + 1) * (F.lit(float(2**31)) / draw))

    def jump(state: Column, _: Column) -> Column:
        next_state = make_state(_next_random(state["random"]), get_next_shard(state))
        return F.when(get_next_shard(state) < num_shards, next_state).otherwise(state)

    def finalize(state: Column) -> Column:
        jump_limit_error = F.raise_error(
            F.lit(f"A key needs more than {_MAX_JUMPS} jumps")
        )
        return (
            F.when(get_next_shard(state) < num_shards, jump_limit_error)
            .otherwise(state["shard"])
            .cast("int")
        )

    initial_state = make_state(_next_random(key), F.lit(0).cast("bigint"))
    return F.aggregate(
        F.array_repeat(F.lit(0), min(num_shards - 1, _MAX_JUMPS)),
        initial_state,
        jump,
        finalize,
    )


def shard_for_key(key: str | Column, num_shards: int) -> Column:
    """Map a key of any type to a shard using its XXH64 hash. All null keys share one shard."""
    return jump_hash(F.xxhash64(key), num_shards)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    id_column: str | None = None,
    rows_per_sort: int = 100_000,
) -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` columns, preserving all rows.

    The shard depends only on ``key``. Slots are consecutive zero-based row numbers within a shard,
    ordered by a hash of ``id_column`` to randomize the training order. ``id_column`` defaults to
    ``key``; set it when many rows share a key. Rows with null or duplicate IDs get adjacent slots
    in unspecified order.

    To avoid sorting a whole shard in one task, the leading hash bits split each shard into ranges
    of at most about ``rows_per_sort`` rows. Each range is numbered independently and offset by the
    row count of the preceding ranges.
    """
    shard = shard_for_key(key, num_shards)
    row_id = F.col(id_column or key)
    num_ranges = max(
        df.count() // rows_per_sort, _RANGES_PER_TASK * get_shuffle_partitions(df)
    )
    range_bits = max((num_ranges // num_shards).bit_length(), 1)
    sharded_df = df.select(
        F.struct("*").dropFields("shard", "slot").alias("row"),
        shard.alias("shard"),
        F.xxhash64(F.lit("slot"), row_id).alias("order"),
        row_id.alias("id"),
    ).withColumn("stretch", F.shiftright("order", 64 - range_bits))
    numbered_df = with_row_number(sharded_df, ["shard"], "order", "id")
    return numbered_df.select("row.*", "shard", F.col("number").alias("slot"))


def find_rows_to_reshard(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding to ``new_num_shards``, with their new ``shard``."""
    moved_df = df.filter(
        shard_for_key(key, new_num_shards) != shard_for_key(key, num_shards)
    )
    return moved_df.withColumn("shard", shard_for_key(key, new_num_shards))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new Parquet directory, partitioned by shard.

    Large shards are written by multiple tasks; reading their files by name preserves slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _next_random(value: Column) -> Column:
    """Compute ``value * _MULTIPLIER + 1`` modulo 2**64.

    The arithmetic is split into 32-bit halves because Spark raises an error on integer overflow.
    """
    # Treat the multiplier's low half as signed to keep every product within 63 bits.
    multiplier_high, multiplier_low = divmod(_MULTIPLIER + 2**31, 2**32)
    multiplier_low -= 2**31
    high = F.shiftright(value, 32)
    low = value.bitwiseAND(_LOW_32_BITS_MASK)
    result_low = low * multiplier_low + 1
    result_high = (
        high * multiplier_low + low * multiplier_high + F.shiftright(result_low, 32)
    )
    return F.shiftleft(result_high, 32).bitwiseOR(
        result_low.bitwiseAND(_LOW_32_BITS_MASK)
    )
