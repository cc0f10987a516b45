"""Predefined queries that take `(spark, folder)` and run each corpus operator over a full table."""

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from offerlens.llm import (
    language_id,
    mixing,
    quality_classifier,
    quality_rules,
    url_filter,
)
from offerlens.llm.bpe import ByteBpe
from offerlens.llm.jaccard_join import JaccardJoin
from offerlens.llm.neighbours import ForestIndex
from offerlens.llm.repeats import DuplicateSpanFinder

URL_RULES = """
VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
       ('net', '/es/', 'block'), ('net', '/fr/', 'block') AS rules (host, path, verdict)
"""

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "byte_bpe_50k.json"
MIN_QUALITY_SCORE = 0.7


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_query_sql(query_name: str) -> str:
    """Return the equivalent DuckDB SQL for a query. Not every query has one."""
    return resources.files(__package__).joinpath("sql", f"{query_name}.sql").read_text()


def load_default_tokenizer(tokenizer_folder: str | None = None) -> ByteBpe:
    """Load the 50k byte-level tokenizer from `tokenizer_folder`, defaulting to $TOKENIZER_DIR."""
    return ByteBpe(
        os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding, excluding itself."""
    embeddings = read_table(spark, folder, "embeddings")
    return ForestIndex.build(embeddings, neighbours=20).search(
        embeddings.filter("vec_id % 20 = 0"), neighbours=20
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = load_default_tokenizer()
    return tokenizer.encode(read_table(spark, folder, "documents")).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2(tokenizer.decode(col("ids")), 256).alias("decoded_sha256"),
        "reused_bytes",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's duplicate spans of 400 bytes or more, and hash the remaining bytes."""
    document_spans = DuplicateSpanFinder(window=400).find(
        read_table(spark, folder, "documents")
    )
    return document_spans.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 25% holdout set."""
    train_labels = read_table(spark, folder, "labels").filter(~_is_held_out())
    scores = quality_classifier.score_quality(
        read_table(spark, folder, "documents"), train_labels
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the language of every page and document using a trigram model fitted on all documents.

    Each row has either a page_id or a doc_id.
    """
    documents = read_table(spark, folder, "documents")
    model = language_id.TrigramLanguageModel.fit(documents)
    page_languages = language_id.detect_page_languages(
        read_table(spark, folder, "pages"), model
    )
    combined = language_id.detect_document_languages(documents, model).unionByName(
        page_languages, allowMissingColumns=True
    )
    return combined.select("doc_id", *page_languages.columns).drop("probabilities")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents by linking pairs whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return JaccardJoin(shingle_words=3, threshold=0.9).groups(
        read_table(spark, folder, "documents")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page's URL."""
    return url_filter.apply_url_rules(
        read_table(spark, folder, "pages"), spark.sql(URL_RULES)
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text counts and whether it passes the fixed thresholds and peer outlier check."""
    verdicts = quality_rules.evaluate_quality(read_table(spark, folder, "documents"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return verdicts.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word allocation, with round-robin source weights 1, 2, 3 and at most three repeats."""
    mixture = mixing.SourceMixture.plan(
        read_table(spark, folder, "documents"),
        mixing.round_robin_weights(SOURCE_WEIGHTS),
    )
    return mixture.allocation().select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats"
    )
