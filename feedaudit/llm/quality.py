"""Document quality filters with adaptive thresholds per language and source.

Fixed symbol or word-length thresholds tuned for English prose would reject source code or Finnish.
Instead, a quantile sketch is built for each metric and group, and the resulting quartiles are
joined back to the documents to derive their thresholds.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from operator import eq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedaudit.frames import prepare_lookup, materialize, stage
from feedaudit.llm import sketches
from feedaudit.llm.text import apply_arrow_udf, to_utf8_bytes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_doubled_words",
)

# Bytes excluded when counting word characters: ASCII whitespace and UTF-8 continuation bytes.
_UNCOUNTED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class Measure:
    """A quality metric defined as the ratio of two counts.

    High outliers always fail; low outliers fail only if ``two_sided`` is set.

    ``resolution`` is a lower bound on a group's interquartile range (IQR). Without it, a group
    whose Q1 and Q3 are both 0 would reject every document containing even one symbol.
    """

    name: str
    count: str
    per: str
    resolution: float
    two_sided: bool = False

    def value(self) -> Column:
        """Compute the ratio from the ``counts`` struct column."""
        return F.try_divide(F.col("counts")[self.count], F.col("counts")[self.per])


@dataclass(frozen=True)
class QualityRules:
    """Configuration for quality metrics and their outlier thresholds.

    Two base rules apply to every document: it needs at least ``min_words`` words, with at most
    ``max_repeat_percent`` of them in repeated n-grams. Documents that fail either rule are
    excluded from threshold estimation.

    A metric may fall up to ``fence_width`` IQRs outside its group's quartiles. Because a mean over
    few words is noisy, this margin is scaled by ``sqrt(median_words / n_words)`` for documents
    shorter than the group median. Groups with fewer than ``min_documents`` documents fall back to
    merged sketches, dropping trailing ``group_by`` keys until the sample is large enough.
    """

    measures: tuple[Measure, ...] = (
        Measure("word_length", "word_chars", "n_words", resolution=0.5, two_sided=True),
        Measure("symbols", "n_symbols", "n_words", resolution=0.03),
        Measure("duplicate_lines", "n_dup_lines", "n_lines", resolution=0.12),
        Measure("doubled_words", "n_doubled_words", "n_words", resolution=0.025),
    )
    group_by: tuple[str, ...] = ("lang", "source")
    fence_width: float = 3.0
    min_documents: int = 50
    min_words: int = 10
    max_repeat_percent: int = 20

    def base_failed(self) -> Column:
        """Return whether the ``counts`` struct column violates a base rule."""
        n_words = F.col("counts.n_words")
        n_repeat_words = F.col("counts.n_repeat_words")
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )


def text_counts(text: str | Column) -> Column:
    """Return a struct of the ``COUNTS`` fields for a text, all 0 if it is null or has no words.

    ``word_chars`` counts code points in words, and ``n_symbols`` counts characters in ``SYMBOLS``.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a 5-gram that occurs more than once, and
    ``n_doubled_words`` counts words equal to the previous word.
    """
    fields = ", ".join(f"{name}: bigint" for name in COUNTS)
    return apply_arrow_udf(
        lambda: _count_text_stats, f"struct<{fields}>", to_utf8_bytes(text)
    )


def compute_text_counts(
    docs: DataFrame, passthrough: Column, group_by: Sequence[str], text: str
) -> DataFrame:
    """Return each row's ``group`` and ``counts``, with ``passthrough`` aliased as ``carried``.

    Null is treated as a regular grouping value.
    """
    group = F.array(*(F.col(key).cast("string") for key in group_by)).cast(
        "array<string>"
    )
    return docs.select(
        passthrough.alias("carried"),
        group.alias("group"),
        text_counts(text).alias("counts"),
    )


def sketch_measures(counts_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Build a quantile sketch per ``group`` and ``measure``.

    Sketches from multiple deliveries can be combined with a union.
    """
    metrics = {measure.name: measure.value() for measure in rules.measures}
    metrics["n_words"] = F.col("counts.n_words").cast("double")
    metric_cols = [value.alias(name) for name, value in metrics.items()]
    valid_df = counts_df.filter(~rules.base_failed()).select("group", *metric_cols)
    unpivoted_df = valid_df.unpivot("group", list(metrics), "measure", "value")
    return sketches.build_sketches(unpivoted_df, ["group", "measure"], "value")


def group_quartiles(sketches_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return a ``quartiles`` map per ``group``, from metric name to ``q1``, ``median``, ``q3``."""
    materialized_df = materialize(sketches_df)
    depths = F.sequence(F.lit(0), F.size("group"))
    group_prefix = F.explode(
        F.transform(depths, lambda depth: F.slice("group", 1, depth))
    )
    keys = ["scope", "measure"]
    merged_df = sketches.merge(materialized_df.withColumn("scope", group_prefix), keys)
    map_entry = F.struct("measure", F.struct("q1", "median", "q3"))
    scope_quartiles_df = (
        sketches.estimate_quantiles(
            merged_df, keys, {"q1": 0.25, "median": 0.5, "q3": 0.75}
        )
        .filter((F.col("count") >= rules.min_documents) | (F.size("scope") == 0))
        .groupBy("scope")
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("quartiles"))
    )
    return (
        materialized_df.select("group")
        .distinct()
        .withColumn("scope", group_prefix)
        .join(prepare_lookup(scope_quartiles_df), "scope")
        .groupBy("group")
        .agg(F.max_by("quartiles", F.size("scope")).alias("quartiles"))
    )


def apply_quality_rules(
    counts_df: DataFrame, quartiles_df: DataFrame, rules: QualityRules
) -> DataFrame:
    """Add the ``base_failed``, ``failed_measures`` and ``kept`` columns.

    Values equal to a threshold pass. Only the base rules apply to groups without quartiles.
    """
    failed_measures = [
        F.when(_is_outlier(measure, rules), F.lit(measure.name))
        for measure in rules.measures
    ]
    return (
        counts_df.join(prepare_lookup(quartiles_df), "group", "left")
        .withColumn("base_failed", rules.base_failed())
        .withColumn(
            "failed_measures",
            F.array_compact(F.array(*failed_measures)).cast("array<string>"),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_measures") == 0))
        .drop("quartiles")
    )


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ID, ``COUNTS`` fields and ``apply_quality_rules`` results.

    Thresholds are fitted on all of ``docs``. Null and empty texts fail the base rules. Rows with
    null or duplicate IDs are evaluated and counted normally. Other columns are ignored. The text
    is read once and never shuffled.
    """
    counts_df = stage(
        compute_text_counts(docs, F.col(id_column), rules.group_by, text),
        "quality-counts",
    )
    return _apply_rules_with_fitted_quartiles(counts_df, rules).select(
        F.col("carried").alias(id_column),
        "counts.*",
        "base_failed",
        "kept",
        "failed_measures",
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all columns unchanged.

    The text is read twice, which is cheaper than persisting or shuffling it.
    """
    counts_df = compute_text_counts(docs, F.struct("*"), rules.group_by, text)
    return (
        _apply_rules_with_fitted_quartiles(counts_df, rules)
        .filter("kept")
        .select("carried.*")
    )


def _apply_rules_with_fitted_quartiles(
    counts_df: DataFrame, rules: QualityRules
) -> DataFrame:
    return apply_quality_rules(
        counts_df, group_quartiles(sketch_measures(counts_df, rules), rules), rules
    )


def _is_outlier(measure: Measure, rules: QualityRules) -> Column:
    quartiles = F.col("quartiles")[measure.name]
    length_quartiles = F.col("quartiles")["n_words"]
    length_ratio = F.try_divide(length_quartiles["median"], F.col("counts.n_words"))
    iqr = F.greatest(quartiles["q3"] - quartiles["q1"], F.lit(measure.resolution))
    margin = rules.fence_width * iqr * F.sqrt(F.greatest(length_ratio, F.lit(1.0)))
    too_high = measure.value() > quartiles["q3"] + margin
    too_low = measure.value() < quartiles["q1"] - margin
    return too_high | too_low if measure.two_sided else too_high


def _count_text_stats(text: bytes) -> dict[str, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return {
        "n_words": len(words),
        "word_chars": len(text.translate(None, _UNCOUNTED_BYTES)),
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _words_in_repeated_windows(words),
        "n_lines": len(lines),
        "n_doubled_words": sum(map(eq, words, words[1:])),
    }


def _words_in_repeated_windows(words: list[bytes]) -> int:
    shifted_words = [words[offset:] for offset in range(REPEAT_WINDOW)]
    ngram_counts = Counter(zip(*shifted_words))
    if len(ngram_counts) == len(shifted_words[-1]):
        return 0
    n_covered = end = 0
    for start, ngram in enumerate(zip(*shifted_words)):
        if ngram_counts[ngram] > 1:
            n_covered += start + REPEAT_WINDOW - max(start, end)
            end = start + REPEAT_WINDOW
    return n_covered
