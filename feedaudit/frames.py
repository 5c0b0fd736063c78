"""DataFrame helpers for joining and writing large or skewed datasets."""

import uuid
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from feedaudit.session import make_scratch_path, get_shared_folder

BROADCAST_BYTES_SETTING = "spark.feedaudit.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

SPLIT_ROWS_SETTING = "spark.feedaudit.minRowsToSplit"
DEFAULT_SPLIT_ROWS = 100_000

_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType)
_HASH_ENTRY_BYTES = 48


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name; ``allow_missing`` fills missing columns with null."""
    return reduce(lambda left, right: left.unionByName(right, allow_missing), dfs)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    # toDF assigns new expression ids, so joining the result back to its source is unambiguous.
    return df.toDF(*df.columns).checkpoint()


def stage(df: DataFrame, label: str) -> DataFrame:
    """Like ``materialize``, but as Parquet, for large results that benefit from column pruning."""
    path = make_scratch_path(df.sparkSession, label)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_bucketed(df: DataFrame, label: str, key: str) -> DataFrame:
    """Like ``stage``, but bucketed so that grouping or joining on ``key`` avoids a shuffle."""
    spark = df.sparkSession
    table = f"feedaudit_{uuid.uuid4().hex}"
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    df.write.bucketBy(min(get_shuffle_partitions(df), max_buckets), key).saveAsTable(
        table,
        format="parquet",
        path=make_scratch_path(spark, label),
        compression="zstd",
    )
    staged_df = spark.table(table)
    # The DataFrame retains the bucket spec, and dropping an external table keeps its files.
    spark.sql(f"DROP TABLE {table}")
    return staged_df


def fits_broadcast(df: DataFrame) -> Column:
    """Aggregate: whether a hash table of the rows fits ``spark.feedaudit.maxBroadcastBytes``."""
    row_bytes = F.lit(_HASH_ENTRY_BYTES + 8 * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, _VARIABLE_WIDTH):
            row_bytes += F.coalesce(
                F.octet_length(df[field.name].cast("string")), F.lit(0)
            )
    max_bytes = _get_int_conf(df, BROADCAST_BYTES_SETTING, DEFAULT_BROADCAST_BYTES)
    return F.coalesce(F.sum(row_bytes), F.lit(0)) <= max_bytes


def try_broadcast(materialized_df: DataFrame) -> DataFrame | None:
    """Return the DataFrame with a broadcast hint, or None if it exceeds the broadcast limit."""
    (can_broadcast,) = materialized_df.agg(fits_broadcast(materialized_df)).first()
    return F.broadcast(materialized_df) if can_broadcast else None


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join with detail rows, and broadcast it if it fits.

    Spark cannot estimate the output size of a join or aggregation, and would shuffle the detail
    rows before discovering that a broadcast was possible, so the DataFrame is materialized and
    measured first. If it is too large to broadcast, it falls back to a shuffle join, where
    adaptive query execution (AQE) handles skewed keys.
    """
    materialized_df = materialize(df)
    broadcast_df = try_broadcast(materialized_df)
    return materialized_df if broadcast_df is None else broadcast_df


def prepare_hash_lookup(df: DataFrame) -> DataFrame:
    """Like ``prepare_lookup``, for a narrow table such as a list of runs or days.

    Falls back to a shuffle hash join if the table is too large to broadcast. This streams the
    detail rows, whereas a sort-merge join would buffer and sort them.
    """
    materialized_df = materialize(df)
    broadcast_df = try_broadcast(materialized_df)
    return (
        materialized_df.hint("shuffle_hash") if broadcast_df is None else broadcast_df
    )


class SparseLookup:
    """A lookup table of any size that matches only a small fraction of the detail rows.

    The table is broadcast if it fits. Otherwise a Bloom filter of its join keys, capped at the
    broadcast limit, is broadcast and only the rows that pass it are shuffled for the exact join.
    """

    def __init__(self, side: DataFrame, keys: Sequence[str]) -> None:
        materialized_df = materialize(side.withColumn("_found", F.lit(True)))
        broadcast_df = try_broadcast(materialized_df)
        self._keys = list(keys)
        self._side = (
            materialized_df.hint("shuffle_hash")
            if broadcast_df is None
            else broadcast_df
        )
        max_bytes = _get_int_conf(
            side, BROADCAST_BYTES_SETTING, DEFAULT_BROADCAST_BYTES
        )
        self._words = max_bytes // (_HASH_ENTRY_BYTES + 16)
        self._filter = None
        if broadcast_df is None and self._words > 0:
            word_index, mask = self._signature(materialized_df)
            bloom_df = materialized_df.groupBy(word_index.alias("_word")).agg(
                F.bit_or(mask).alias("_bits")
            )
            self._filter = F.broadcast(materialize(bloom_df))

    def attach(self, df: DataFrame) -> DataFrame:
        """Left join the lookup's non-key columns onto ``df``; they are null for unmatched rows."""
        return self._left_join(df).drop("_found")

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the lookup (semi join). Lookup keys must be unique."""
        return self._left_join(df).filter("_found").select(*df.columns)

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the lookup (anti join)."""
        return self._left_join(df).filter("_found IS NULL").select(*df.columns)

    def _left_join(self, df: DataFrame) -> DataFrame:
        if self._filter is None:
            return df.join(self._side, self._keys, "left")
        word_index, mask = self._signature(df)
        probed_df = df.join(self._filter, word_index == F.col("_word"), "left")
        might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        joined_df = (
            probed_df.filter(might_match)
            .select(*df.columns)
            .join(self._side, self._keys, "left")
        )
        return union_all(
            [joined_df, probed_df.filter(~might_match).select(*df.columns)],
            allow_missing=True,
        )

    def _signature(self, df: DataFrame) -> tuple[Column, Column]:
        """Return the key's Bloom filter word index and a mask with up to five bits set.

        Keys are cast to the lookup's types first, because the hash depends on the data type.
        """
        input_types = dict(df.dtypes)
        lookup_types = dict(self._side.dtypes)
        keys = (
            (
                k
                if input_types[k] == lookup_types[k]
                else F.col(k).try_cast(lookup_types[k])
            )
            for k in self._keys
        )
        key_hash = F.xxhash64(*keys)
        one = F.lit(1).cast("bigint")
        positions = (
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in range(34, 64, 6)
        )
        bits = (F.call_function("shiftleft", one, position) for position in positions)
        return F.pmod(key_hash, F.lit(self._words)), reduce(
            lambda a, b: a.bitwiseOR(b), bits
        )


def repartition_by_keys(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Repartition by ``keys`` with a fixed partition count, for small inputs to expensive steps.

    AQE coalesces partitions by byte size and would otherwise leave only one or two tasks.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)


def cluster_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """Range partition and sort by ``keys`` so that each key's rows are contiguous in file order.

    Each key stays in one partition unless it is a hot key, with a row count above both half the
    average partition size and ``spark.feedaudit.minRowsToSplit``. Hot keys are salted across
    adjacent partitions. ``df`` is counted and sampled first, so it should be stored or
    materialized.
    """
    key_counts = df.groupBy(*keys).count()
    total_rows, max_key_rows = (
        key_counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    num_partitions = get_shuffle_partitions(df)
    skew_threshold = max(
        total_rows // (2 * num_partitions),
        _get_int_conf(df, SPLIT_ROWS_SETTING, DEFAULT_SPLIT_ROWS),
    )
    if max_key_rows <= skew_threshold:
        return df.repartitionByRange(num_partitions, *keys).sortWithinPartitions(*keys)
    hot_keys = prepare_lookup(
        key_counts.filter(F.col("count") > skew_threshold).select(
            F.struct(*keys).alias("hot_key")
        )
    )
    # Both terms are stable across task retries, and the partition id spreads out duplicate rows.
    salt = F.hash(*df.columns).cast("bigint") + F.spark_partition_id()
    return (
        df.withColumn("salt", salt)
        .join(hot_keys, F.struct(*keys) == F.col("hot_key"), "left")
        .repartitionByRange(
            num_partitions, *keys, F.when(F.col("hot_key").isNotNull(), F.col("salt"))
        )
        .select(*df.columns)
        .sortWithinPartitions(*keys)
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_int_conf(df: DataFrame, key: str, default: int) -> int:
    return int(df.sparkSession.conf.get(key, str(default)))
