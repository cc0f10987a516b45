"""Rule-based quality filtering: two fixed thresholds, then robust outlier detection per language and source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    min_by,
    posexplode,
    sqrt,
    struct,
    to_json,
    when,
)

from offerlens.llm.documents import bloom_join, pack_rows, row_key
from offerlens.llm.robust_covariance import RobustCovariance, chi_square_quantile
from offerlens.llm.staging import StagingArea, stage
from offerlens.llm.text_statistics import (
    UPPERCASE_PATTERN,
    SYMBOL_PATTERN,
    compute_text_counts,
    count_ratio,
)
from offerlens.operators.skew import join_dimension

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Ratio features, as (numerator, denominator, noise floor). A square-root transform stabilises the
# variance across rare and common counts. The floors prevent a few symbols or one duplicate line
# from being flagged as an outlier in a source where most documents have none.
RATIOS = (
    ("word_chars", "n_words", 0.08),
    ("n_symbols", "word_chars", 0.03),
    ("n_capitals", "word_chars", 0.05),
    ("n_dup_lines", "n_lines", 0.18),
    ("n_repeat_words", "n_words", 0.15),
)


def evaluate_quality(
    documents: DataFrame, confidence: float = 0.9999, min_peers: int = 50
) -> DataFrame:
    """Return text counts and a `kept` flag for each row of `documents` (doc_id, text, lang, source).

    A document is marked `base_failed` if it has fewer than 50 words or over half of them are in repeated word
    trigrams. Every other document is compared with the minimum covariance determinant estimate of its peer
    group (`peers`), and is kept unless its squared Mahalanobis `distance` exceeds the chi-square quantile at
    `confidence`. Peers are the documents with the same language and source that pass the base checks. A group
    smaller than `min_peers` falls back to the language, then to the whole corpus. If that is still too small,
    the distance is null and the document is kept.

    Null or empty text has no words and fails. A null language or source is treated as a regular group value.
    Duplicate rows are all counted and returned, regardless of doc_id. Empty input gives an empty result.
    """
    return _compute_verdicts(documents, confidence, min_peers).drop("key")


def filter_by_quality(
    documents: DataFrame, confidence: float = 0.9999, min_peers: int = 50
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all input columns."""
    rejected_keys = stage(
        _compute_verdicts(documents, confidence, min_peers)
        .filter("NOT kept")
        .select("key")
        .distinct(),
        "rejected",
    )
    return bloom_join(
        pack_rows(documents, key=_document_key()), rejected_keys, "key", "left_anti"
    ).select("row.*")


def _document_key() -> Column:
    return struct(row_key().alias("document"), "lang", "source")


def _compute_verdicts(
    documents: DataFrame, confidence: float, min_peers: int
) -> DataFrame:
    passthrough_columns = {"key": _document_key()} | {
        name: col(name) for name in ("doc_id", "lang", "source")
    }
    counts = compute_text_counts(
        documents,
        passthrough_columns,
        {"n_symbols": SYMBOL_PATTERN, "n_capitals": UPPERCASE_PATTERN},
    )
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    counts = stage(counts, "text-counts").withColumn("base_failed", base_failed)
    feature_vector = array(
        *(
            sqrt(count_ratio(numerator, denominator))
            for numerator, denominator, _ in RATIOS
        )
    )
    features = counts.withColumns(
        {"point": feature_vector, "own": _peer_group_key("lang", "source")}
    )

    estimator = RobustCovariance([floor for *_, floor in RATIOS])
    estimates = _estimate_peer_groups(
        features.filter("NOT base_failed"), estimator, min_peers
    )
    is_outlier = coalesce(
        col("distance") > chi_square_quantile(confidence, len(RATIOS)), lit(False)
    )
    return (
        join_dimension(features, estimates, "own")
        .withColumn("distance", when(~col("base_failed"), estimator.squared_distance()))
        .select(
            *counts.columns,
            "peers",
            "distance",
            (~col("base_failed") & ~is_outlier).alias("kept"),
        )
    )


def _peer_group_key(*columns: str) -> Column:
    """Build a JSON group key from the given columns, such as ["en",null]."""
    return (
        to_json(array(*(col(name).cast("string") for name in columns)))
        if columns
        else lit("[]")
    )


def _estimate_peer_groups(
    features: DataFrame, estimator: RobustCovariance, min_peers: int
) -> DataFrame:
    """Return the most specific group of at least `min_peers` rows, and its estimate, per language and source (`own`)."""
    group_levels = posexplode(
        array(
            _peer_group_key("lang", "source"),
            _peer_group_key("lang"),
            _peer_group_key(),
        )
    ).alias("width", "group")
    with StagingArea(features.sparkSession, "peers") as staging:
        candidates = (
            features.groupBy("own", "lang", "source")
            .count()
            .select("own", "count", group_levels)
        )
        eligible_groups = (
            candidates.groupBy("group")
            .agg(F.sum("count").alias("size"))
            .filter(col("size") >= min_peers)
        )
        assignments = staging.stage(
            candidates.join(eligible_groups, "group")
            .groupBy("own")
            .agg(min_by("group", "width").alias("group"))
        )
        used_groups = staging.stage(
            assignments.groupBy("group").agg(lit(True).alias("in_use"))
        )
        members = join_dimension(
            features.select("point", group_levels), used_groups, "group"
        ).filter("in_use")
        estimates = estimator.fit(staging.stage(members.select("group", "point")))
        return stage(
            assignments.join(estimates, "group").withColumnRenamed("group", "peers"),
            "peer-estimates",
        )
