"""Learned quality scoring using a sparse ensemble of interpretable rules over text features."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, xxhash64

from offerlens.llm.rule_ensemble import RuleEnsemble
from offerlens.llm.staging import StagingArea, stage
from offerlens.llm.text_statistics import (
    UPPERCASE_PATTERN,
    SYMBOL_PATTERN,
    compute_text_counts,
    count_ratio,
)

_CHARACTER_PATTERNS = {
    "n_symbols": SYMBOL_PATTERN,
    "n_capitals": UPPERCASE_PATTERN,
    "n_digits": "[0-9]",
    "n_punctuation": r"\p{Punct}",
}

# Ratio features used alongside the word count, as (numerator, denominator).
_RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_words": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
}
FEATURE_COLUMNS = ("n_words", *_RATIOS)


def extract_text_features(documents: DataFrame) -> DataFrame:
    """Return doc_id and FEATURE_COLUMNS for each (doc_id, text) row. All features are 0 for null or empty text."""
    counts = compute_text_counts(
        documents, {"doc_id": col("doc_id")}, _CHARACTER_PATTERNS
    )
    return counts.select(
        "doc_id",
        "n_words",
        *(count_ratio(*operands).alias(name) for name, operands in _RATIOS.items()),
    )


def fit_quality_model(
    features: DataFrame, labels: DataFrame, max_examples: int = 50_000, seed: int = 0
) -> RuleEnsemble:
    """Fit a rule ensemble to document `features` and their `labels` (doc_id, quality).

    At most `max_examples` labelled documents are sampled using `seed` and collected to the driver for training.
    Labels other than 0 and 1 are ignored, and multiple labels for the same document are averaged.
    """
    targets = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    sample_key = xxhash64(lit(seed), "doc_id", *FEATURE_COLUMNS) / 2.0**64 + 0.5
    with StagingArea(features.sparkSession, "examples") as staging:
        examples = staging.stage(
            features.join(targets, "doc_id").withColumn("draw", sample_key)
        )
        # Downsample before the limit so that each partition does not send up to max_examples rows.
        downsampled = examples.filter(
            col("draw") * examples.count() <= 1.1 * max_examples
        )
        sample = downsampled.orderBy("draw").limit(max_examples).toArrow()
    feature_arrays = {
        name: sample[name].to_numpy().astype(float) for name in FEATURE_COLUMNS
    }
    return RuleEnsemble.fit(feature_arrays, sample["label"].to_numpy(), seed=seed)


def score_quality(
    documents: DataFrame, labels: DataFrame, max_examples: int = 50_000, seed: int = 0
) -> DataFrame:
    """Train on `labels` and return doc_id and `score`, the probability of label 1, for each (doc_id, text) row.

    Scores depend only on the text. Null and empty texts are scored as having no words. Duplicate rows are
    preserved, and doc_id may be null. Without labels every score is 0.5, and empty input gives an empty result.
    To score another corpus with the same model, select its `probability()` from the output of `extract_text_features`.
    """
    features = stage(extract_text_features(documents), "text-statistics")
    return features.select(
        "doc_id",
        fit_quality_model(features, labels, max_examples, seed)
        .probability()
        .alias("score"),
    )
