"""Turn raw documents into token ids for training: filter, deduplicate, mix and encode.

Each stage takes the session, the previous stage's output and the input table directory.
All stages except the last preserve the schema of `documents`. To run the full pipeline:

    spark-submit corpus_pipeline.py <folder with documents.parquet> <new folder for the tokens>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from offerlens.llm.jaccard_join import JaccardJoin
from offerlens.llm.mixing import SourceMixture, round_robin_weights
from offerlens.llm.quality_rules import filter_by_quality
from offerlens.llm.queries import SOURCE_WEIGHTS, load_default_tokenizer, read_table
from offerlens.llm.repeats import DuplicateSpanFinder
from offerlens.llm.staging import StagingArea, stage
from offerlens.session import build_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short or repetitive, or outliers within their language and source."""
    return filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Identical rows are deduplicated. Documents with no words or no doc_id are not clustered and are always kept.
    """
    return JaccardJoin(shingle_words=5, threshold=0.8).deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans of 200 bytes or more, and drop documents that end up empty.

    Fifty words of prose take about 300 bytes, so a span of that length is well above the threshold.
    """
    deduplicated_df = DuplicateSpanFinder(window=200).remove(docs)
    return deduplicated_df.withColumn("n_chars", length("text").cast("long")).filter(
        "n_chars > 0"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times so that each source, including null, matches its target weight."""
    return SourceMixture.plan(
        docs, round_robin_weights(SOURCE_WEIGHTS), budget_share=1.0, max_epochs=3
    ).apply(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning doc_id, lang, source, the token ids, the token count and the decoded text.

    Null or empty text produces no ids and decodes to an empty string.
    """
    tokenizer = load_default_tokenizer()
    encoded_df = tokenizer.encode(docs, keep=("doc_id", "lang", "source")).drop(
        "reused_bytes"
    )
    return encoded_df.withColumns(
        {"n_tokens": size("ids").cast("long"), "text": tokenizer.decode(col("ids"))}
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_transform) = STAGES
    with StagingArea(spark, "pipeline") as staging:
        for _, transform in intermediate_stages:
            docs = staging.stage(transform(spark, docs, sf_dir))
        return stage(final_transform(spark, docs, sf_dir), "tokens")


def main() -> None:
    """Run the pipeline with the input and output directories given on the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and encode a table of documents."
    )
    parser.add_argument("input", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
