"""Resample whole documents to mix sources according to target weights."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedaudit.frames import prepare_lookup, materialize
from feedaudit.llm.numbering import (
    with_partition_id,
    with_row_number,
    with_global_row_number,
)
from feedaudit.llm.rounding import pivotal_round
from feedaudit.llm.text import word_count


@dataclass(frozen=True)
class Mixture:
    """Output size and input column settings for a data mix.

    The mix targets ``scale`` times the corpus word count, with at most ``max_copies`` copies of
    any document. ``seed`` controls which documents are sampled.
    """

    scale: float = 1.0
    max_copies: int = 2
    seed: int = 0
    id_column: str = "doc_id"
    source: str = "source"
    text: str = "text"

    def __post_init__(self):
        if self.scale < 0 or self.max_copies < 1:
            raise ValueError(f"Not a usable setting: {self}")


def cycled_weights(
    docs: DataFrame, pattern: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``.

    Sources are ordered by code point, nulls last.
    """
    sources = docs.select(F.col(source_column).alias("source")).distinct()
    pattern_index = (F.col("number") % len(pattern)).cast("int")
    weight = F.get(F.lit([float(value) for value in pattern]), pattern_index).alias(
        "weight"
    )
    return with_global_row_number(sources, F.asc_nulls_last("source")).select(
        "source", weight
    )


def source_targets(source_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Add a ``target`` word count, given one row per source with ``source_size`` and ``weight``.

    Words are allocated by weight using water-filling. Each target is capped at ``max_copies``
    times its source's size, and the excess is redistributed until no source exceeds its cap. Each
    target is therefore ``min(cap, weight * level)`` for a shared level. Each iteration runs one
    aggregation to raise the level, until no further source reaches its cap. Sources without a
    positive weight get a target of 0. ``source_sizes`` is read once per iteration.
    """
    weight = F.when(F.col("weight") > 0, F.col("weight"))
    cap = F.col("source_size") * float(mixture.max_copies)

    def compute_next_level(level: float) -> float:
        is_capped = cap <= weight * level
        remaining_words = mixture.scale * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        return (
            source_sizes.agg(
                F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
            ).first()[0]
            or 0.0
        )

    level = 0.0
    while (next_level := compute_next_level(level)) > level:
        level = next_level
    return source_sizes.withColumn(
        "target", F.least(cap, F.coalesce(weight * level, F.lit(0.0)))
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, mixture: Mixture = Mixture()
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns the id, ``size``, ``source_size``, ``target``, ``taken`` (sampled words) and ``copies``.

    ``weights`` has the columns ``source`` and ``weight``. Null is a valid source, and unlisted
    sources are excluded from the mix. A document's expected copy count is target / source_size.
    It always gets the integer part, and pivotal rounding decides whether it gets an extra copy, so
    each source deviates from its target by less than one document.

    Null text has size 0, and a source with no words gets no copies. Each row is rounded separately,
    even if its id is null or duplicated. Among rows with the same source, id and text, the number
    of extra copies is deterministic, but which rows get them is not. Other columns are ignored.
    """
    doc_sizes = materialize(_compute_doc_sizes(docs, mixture))
    targets = _build_target_lookup(doc_sizes, weights, mixture)
    return _with_copies(doc_sizes, doc_sizes, targets, mixture).select(
        F.col("id").alias(mixture.id_column),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "copies",
    )


def mix(docs: DataFrame, weights: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Repeat each row of ``docs`` by its ``plan_mix`` copy count, preserving all columns."""
    doc_sizes = materialize(_compute_doc_sizes(docs, mixture))
    keyed_docs = docs.select(*_keys(mixture), F.struct("*").alias("row"))
    docs_with_copies = _with_copies(
        keyed_docs,
        doc_sizes,
        _build_target_lookup(doc_sizes, weights, mixture),
        mixture,
    )
    return docs_with_copies.select(F.inline(F.array_repeat("row", "copies")))


def _keys(mixture: Mixture) -> list[Column]:
    """Return the ``group`` and ``unit`` join keys. ``group`` is a struct to make it null-safe."""
    unit = F.xxhash64(
        F.lit(mixture.seed), mixture.source, mixture.id_column, mixture.text
    )
    return [
        F.struct(F.col(mixture.source).alias("source")).alias("group"),
        unit.alias("unit"),
    ]


def _compute_doc_sizes(docs: DataFrame, mixture: Mixture) -> DataFrame:
    size = word_count(mixture.text).alias("size")
    return docs.select(*_keys(mixture), F.col(mixture.id_column).alias("id"), size)


def _build_target_lookup(
    doc_sizes: DataFrame, weights: DataFrame, mixture: Mixture
) -> DataFrame:
    source_sizes = doc_sizes.groupBy("group").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(F.struct("source").alias("group")).agg(
        F.max("weight").alias("weight")
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets = source_targets(
        materialize(source_sizes.join(source_weights, "group", "left")), mixture
    )
    return prepare_lookup(
        targets.select("group", "source_size", "target", rate.alias("rate"))
    )


def _with_copies(
    df: DataFrame, doc_sizes: DataFrame, targets: DataFrame, mixture: Mixture
) -> DataFrame:
    duplicate_units = prepare_lookup(
        doc_sizes.groupBy("unit").count().filter("count > 1").select("unit")
    )
    if not duplicate_units.isEmpty():
        df = _disambiguate_units(df, duplicate_units)
        doc_sizes = _disambiguate_units(doc_sizes, duplicate_units)
    fractional_units = (
        doc_sizes.join(targets, "group")
        .withColumn("fraction", F.col("rate") % 1)
        .filter("fraction > 0")
        .select("group", "unit", "fraction", F.col("size").alias("weight"))
    )
    extra_copies = pivotal_round(
        materialize(fractional_units), mixture.seed
    ).withColumn("extra", F.lit(1))
    copies = (F.floor("rate") + F.coalesce("extra", F.lit(0))).cast("int")
    joined = df.join(targets, "group").join(
        prepare_lookup(extra_copies), ["group", "unit"], "left"
    )
    return joined.withColumn("copies", copies)


def _disambiguate_units(df: DataFrame, duplicate_units: DataFrame) -> DataFrame:
    """Make duplicate ``unit`` keys unique by rehashing each with its row number within the key."""
    duplicates = with_row_number(
        with_partition_id(df.join(duplicate_units, "unit", "left_semi")),
        ["unit"],
        "unit",
    )
    rekeyed = duplicates.withColumn("unit", F.xxhash64("unit", "number")).drop("number")
    return df.join(duplicate_units, "unit", "left_anti").unionByName(rekeyed)
