"""Language identification for web pages by Bayesian fusion of text, markup and URL signals.

    P(language | page) is proportional to P(text | language) * P(declared | language) * P(language | host)

Text is scored with a byte trigram model. The reliability of declared languages and the language distribution
of each host and top-level domain (TLD) are estimated from all pages. Counts are smoothed hierarchically: host
towards domain, domain towards TLD, and TLD towards the corpus and the language of the TLD's country. The text
likelihood therefore dominates for long texts, while short or empty ones fall back on the other signals.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    create_map,
    exp,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    log,
    lower,
    map_from_arrays,
    nullif,
    regexp_extract,
    regexp_replace,
    right,
    transform,
    when,
    zip_with,
)

from offerlens.llm.addresses import extract_host
from offerlens.llm.documents import text_or_empty
from offerlens.llm.kernels import trigrams
from offerlens.llm.staging import stage
from offerlens.operators.skew import join_dimension

# At this limit, the broadcast trigram table takes 64 MB on every executor.
MAX_LANGUAGES = 256

UNDETERMINED = "und"

# Primary language (ISO 639-1 code) for common country-code TLDs.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "tw": "zh",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}

# Prior probability that a declared language or a country-code TLD indicates the correct language.
_HINT_PRIOR_WEIGHT = 0.8

_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w{1,10};"
)

# Site hierarchy from TLD to full host: the last one, two and three labels, then the full host if it has more.
_SITE_PATTERNS = (
    r"([^.]+)$",
    r"([^.]+\.[^.]+)$",
    r"([^.]+\.[^.]+\.[^.]+)$",
    r"^((?:[^.]*\.){3}.+)$",
)
_MAX_HOST_LENGTH = 253


@dataclass(frozen=True)
class TrigramLanguageModel:
    """Log probability of each trigram bucket in each of the `languages`."""

    languages: Sequence[str]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame) -> Self:
        """Fit on the (lang, text) rows that have both values. If there are none, the only language is "und"."""
        labelled_df = documents.filter(isnotnull("lang"))
        if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(f"A text model holds at most {MAX_LANGUAGES} languages")
        counts_table = (
            labelled_df.select("lang", text_or_empty().cast("binary").alias("data"))
            .mapInArrow(trigrams.count_trigrams, "lang string, bucket long, count long")
            .groupBy("lang", "bucket")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        languages, language_indices = np.unique(
            counts_table["lang"].to_numpy(), return_inverse=True
        )
        counts = np.zeros((trigrams.NUM_BUCKETS, max(len(languages), 1)))
        counts[counts_table["bucket"].to_numpy(), language_indices] = counts_table[
            "count"
        ].to_numpy()
        # Interpolate with a uniform distribution so an unseen trigram has the same probability in every language.
        probabilities = (
            0.99 * counts / np.maximum(counts.sum(axis=0), 1)
            + 0.01 / trigrams.NUM_BUCKETS
        )
        return cls(
            languages.tolist() or [UNDETERMINED],
            np.log(probabilities).astype(np.float32),
        )


def detect_page_languages(
    pages: DataFrame, model: TrigramLanguageModel, smoothing: float = 5.0
) -> DataFrame:
    """Predict the most likely `language` and its `confidence` for each (page_id, url, html) row of `pages`.

    The result also has page_id, host, the `probabilities` of all languages, and the prediction from each signal
    on its own: text_language, declared_language and host_language. `smoothing` is the number of pages a site
    needs for its own counts to weigh as much as its parent level. Site counts are leave-one-out, so they
    exclude the page being scored.

    Missing signals are ignored: a null or text-free page has a null text_language, a null URL gets the corpus
    prior, and a declared language unknown to the model is reported but not used. Ties are broken by language
    in code point order. Duplicate rows are each counted and returned. Empty input returns an empty result.
    """
    html = text_or_empty("html")
    host = regexp_replace(extract_host(col("url")), r"^.*@|\.?(:\d*)?$", "")
    declared = coalesce(
        *(
            nullif(regexp_extract(html, pattern, 1), lit(""))
            for pattern in _DECLARATION_PATTERNS
        )
    )
    texts_df = pages.select(
        "page_id", host, lower(declared), regexp_replace(html, _MARKUP_PATTERN, " ")
    )
    return _predict_languages(texts_df, model, smoothing)


def detect_document_languages(
    documents: DataFrame, model: TrigramLanguageModel, smoothing: float = 5.0
) -> DataFrame:
    """Like `detect_page_languages`, for (doc_id, text, source) rows, with source as host and no declared language."""
    texts_df = documents.select(
        "doc_id", text_or_empty("source"), lit(None).cast("string"), text_or_empty()
    )
    return _predict_languages(texts_df, model, smoothing)


def _predict_languages(
    texts_df: DataFrame, model: TrigramLanguageModel, smoothing: float
) -> DataFrame:
    """Predict languages for rows whose columns are, in order: id, host, declared language and text."""
    if smoothing <= 0:
        raise ValueError("smoothing must be positive")
    id_column = texts_df.columns[0]
    languages = lit(list(model.languages))
    evidence_df = _compute_page_evidence(
        texts_df.toDF(id_column, "host", "declared_language", "data"), model
    )
    df = _with_site_priors(evidence_df, model.languages, smoothing)
    df = _with_declaration_likelihoods(df, evidence_df, len(model.languages), smoothing)
    log_posterior = zip_with(
        zip_with("text_evidence", "declaration_likelihood", _add_log), "prior", _add_log
    )

    def argmax_language(column: str) -> Column:
        return languages[array_position(column, array_max(column)) - 1]

    return df.withColumn("posterior", _softmax(log_posterior)).select(
        id_column,
        "host",
        argmax_language("posterior").alias("language"),
        array_max("posterior").alias("confidence"),
        when(col("has_text"), argmax_language("text_evidence")).alias("text_language"),
        "declared_language",
        argmax_language("prior").alias("host_language"),
        map_from_arrays(languages, "posterior").alias("probabilities"),
    )


def _compute_page_evidence(
    texts_df: DataFrame, model: TrigramLanguageModel
) -> DataFrame:
    """Score each page independently and add the soft votes it contributes to the aggregate counts.

    `vote` feeds the site priors and uses both text and declared language. `declared_vote` measures the reliability
    of declarations and uses only the text. A vote is all zeros if the page lacks the signals it needs.
    """
    languages = lit(list(model.languages))
    num_languages = len(model.languages)
    log_probs_broadcast = texts_df.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    schema = texts_df.drop("data").schema.toDDL() + ", text_evidence array<double>"
    score_fn = partial(trigrams.score_trigrams, log_probabilities=log_probs_broadcast)
    scored_df = stage(
        texts_df.withColumn("data", col("data").cast("binary")).mapInArrow(
            score_fn, schema
        ),
        "text-evidence",
    )

    truncated_host = right("host", lit(_MAX_HOST_LENGTH))
    feature_columns = {
        "sites": array(
            *(regexp_extract(truncated_host, pattern, 1) for pattern in _SITE_PATTERNS)
        ),
        "has_text": array_min("text_evidence") < 0,
        "declares": coalesce(
            array_contains(languages, col("declared_language")), lit(False)
        ),
        "trust": _bias_toward_language(
            array_repeat(lit(1 / num_languages), num_languages),
            col("declared_language"),
            languages,
        ),
    }
    text_probs = _softmax(col("text_evidence"))
    combined_probs = _softmax(zip_with("text_evidence", "trust", _add_log))
    zero_vote = array_repeat(lit(0.0), num_languages)
    vote_columns = {
        "vote": when(expr("has_text OR declares"), combined_probs).otherwise(zero_vote),
        "declared_vote": when(expr("has_text AND declares"), text_probs).otherwise(
            zero_vote
        ),
    }
    return scored_df.withColumns(feature_columns).withColumns(vote_columns)


def _with_site_priors(
    evidence_df: DataFrame, languages: Sequence[str], smoothing: float
) -> DataFrame:
    """Add each page's `prior`, starting from the corpus and TLD language and refining it at each site level."""
    vote_sum = _elementwise_sum("vote", len(languages))
    sites_df = evidence_df.select(explode("sites").alias("site"), "vote").filter(
        "site != ''"
    )
    site_votes_df = stage(
        sites_df.groupBy("site").agg(vote_sum.alias("site_votes")), "site-languages"
    )
    corpus_votes = lit(
        [
            votes + smoothing / len(languages)
            for votes in evidence_df.agg(vote_sum).first()[0]
        ]
    )
    tld_language = create_map(
        *(lit(part) for entry in SUFFIX_LANGUAGES.items() for part in entry)
    )[col("sites")[0]]

    leave_one_out_votes = zip_with(
        coalesce("site_votes", "vote"),
        "vote",
        lambda total, vote: greatest(total - vote, lit(0.0)),
    )
    smoothed_prior = _normalise(
        zip_with(
            leave_one_out_votes,
            "prior",
            lambda votes, parent_prior: votes + smoothing * parent_prior,
        )
    )
    df = evidence_df.withColumn(
        "prior",
        _bias_toward_language(
            _normalise(corpus_votes), tld_language, lit(list(languages))
        ),
    )
    for level in range(len(_SITE_PATTERNS)):
        df = join_dimension(
            df.withColumn("site", col("sites")[level]), site_votes_df, "site"
        )
        df = df.withColumn("prior", smoothed_prior).drop("site", "site_votes")
    return df


def _with_declaration_likelihoods(
    df: DataFrame, evidence_df: DataFrame, num_languages: int, smoothing: float
) -> DataFrame:
    """Add the smoothed P(declared | language) for each language, estimated from the pages that declare one."""
    vote_sum = _elementwise_sum("declared_vote", num_languages)
    confusion_df = stage(
        evidence_df.groupBy("declared_language").agg(vote_sum.alias("declaring")),
        "declared-languages",
    )
    smoothed_probs = transform(
        lit(evidence_df.agg(vote_sum).first()[0]),
        lambda total, i: (col("declaring")[i] + smoothing * col("trust")[i])
        / (total + smoothing),
    )
    likelihood = when(col("declares"), smoothed_probs).otherwise(
        array_repeat(lit(1.0), num_languages)
    )
    return join_dimension(df, confusion_df, "declared_language").withColumn(
        "declaration_likelihood", likelihood
    )


def _bias_toward_language(probs: Column, language: Column, languages: Column) -> Column:
    """Shift most of the probability mass to `language`, if it is one of `languages`."""

    def interpolate(prob: Column, candidate: Column) -> Column:
        return (
            prob * (1 - _HINT_PRIOR_WEIGHT)
            + (candidate == language).cast("int") * _HINT_PRIOR_WEIGHT
        )

    return when(
        array_contains(languages, language), zip_with(probs, languages, interpolate)
    ).otherwise(probs)


def _elementwise_sum(column: str, size: int) -> Column:
    return array(*(coalesce(F.sum(col(column)[i]), lit(0.0)) for i in range(size)))


def _add_log(log_likelihood: Column, probability: Column) -> Column:
    return log_likelihood + log(probability)


def _normalise(weights: Column) -> Column:
    """Scale the weights to sum to 1. Wrapping them in an array makes Spark evaluate them once, not once per use."""

    def divide_by_sum(values: Column) -> Column:
        return aggregate(
            values,
            lit(0.0),
            lambda acc, x: acc + x,
            lambda total: transform(values, lambda w: w / total),
        )

    return transform(array(weights), divide_by_sum)[0]


def _softmax(log_weights: Column) -> Column:
    """Apply softmax. Safe from underflow because the maximum text evidence is 0 and the other terms are moderate."""
    return _normalise(transform(log_weights, lambda log_weight: exp(log_weight)))
