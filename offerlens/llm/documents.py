"""Row keys for document tables, and helpers that join results back without shuffling every text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from offerlens.llm.bloom import BloomFilter

# Maximum lookup table size for Bloom pre-filtering (about a 5 MB filter), which lets unmatched rows skip the join.
MAX_FILTERED_KEYS = 4_000_000


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(column, lit(""))


def row_key() -> Column:
    """Return a non-null join key that distinguishes rows even if their `doc_id` is null or duplicated."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash"))


def to_keyed_bytes(documents: DataFrame) -> DataFrame:
    """Select each row's join key as `key` and its UTF-8 encoded text as `data`."""
    return documents.select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("data")
    )


def schema_with_key(df: DataFrame, columns: str) -> str:
    """Build a DDL schema string from the `key` field of `df` followed by `columns`."""
    return f"key {df.schema['key'].dataType.simpleString()}, {columns}"


def pack_rows(documents: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `extra_columns` alongside it."""
    return documents.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def bloom_join(df: DataFrame, lookup_df: DataFrame, key: str, how: str) -> DataFrame:
    """Join wide rows (inner, left or left_anti) to a materialized lookup table that matches only some of them.

    Rows rejected by a Bloom filter on the lookup keys bypass the join, so their text is not shuffled.
    """
    num_keys = lookup_df.count()
    if num_keys > MAX_FILTERED_KEYS:
        return df.join(lookup_df, key, how)
    might_match = BloomFilter.of(lookup_df.select(key), num_keys, 0.01).might_contain(
        col(key)
    )
    joined_df = df.filter(might_match).join(lookup_df, key, how)
    return (
        joined_df
        if how == "inner"
        else joined_df.unionByName(df.filter(~might_match), allowMissingColumns=True)
    )
