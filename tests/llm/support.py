"""Small test corpora and plain Python reference implementations of the operators."""

import random

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Synthetic edge cases: unusual whitespace, control characters, non-Latin scripts and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "one",
    "One  TWO   three ",
    "  leading and trailing  ",
    " " * 70 + "indented" + " " * 33,
    "no\u00a0break\u2003em\x1cfile\x85next",
    "ÉCOLE İstanbul Straße ǅ",
    "日本語のテキスト 🦜🦜 \U0010ffff e\u0301",
    "line\r\nline\r\n\nline\r\n",
    "<s> </s> <unk> <0x0A> ▁marker a▁▁b ▁",
    "nul\x00byte \ufffd",
    "a" * 5000,
    "ab ab ab ab ab ab ab ab ab ab ab ab",
]


def prose(seed, words=60, letters="etaoinshrdlu", length=5):
    """Generate random text with no repeated word n-grams or lines."""
    rng = random.Random(seed)
    word_lengths = (rng.randint(length - 2, length + 2) for _ in range(words))
    return " ".join(
        "".join(rng.choices(letters, k=word_length)) for word_length in word_lengths
    )


def make_documents_df(spark, rows):
    """Create a documents DataFrame from texts (IDs start at 0) or (id, text[, lang[, source]]) tuples."""
    rows_with_ids = (
        row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)
    )
    rows_with_defaults = [
        (*row, *("en", "web")[len(row) - 2 :]) for row in rows_with_ids
    ]
    return table(spark, rows_with_defaults, DOCUMENTS_SCHEMA)


def table(spark, rows, schema):
    """Create a DataFrame with two partitions."""
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)


def compute_reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def collect_by_id(df, column):
    """Collect a column into a dict keyed by the DataFrame's first column."""
    return {row[0]: row[column] for row in df.collect()}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
