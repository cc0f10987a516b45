"""Handle data skew so that a hot key, such as the id shared by all signed-out users, does not overload a task.

Aggregations need no special handling, as Spark partially aggregates rows before the shuffle. These
helpers are for joins, and for outputs with one row per event or per offer instance.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    rand,
    when,
)

from offerlens.sources.scratch import materialize
from offerlens.sources.tables import estimate_size_bytes

type Route = Callable[[DataFrame], DataFrame]

CHUNK_ROWS = 4096

# Maximum size of a table to broadcast, based on Spark's estimate from its files.
BROADCAST_BYTES = 10 * 2**20

# Maximum number of keys to broadcast in a semi join.
BROADCAST_KEYS = 50_000

# A key is hot if it has more rows than this, regardless of its share of the table.
DOMINANT_ROWS = 50_000

# Maximum number of hot keys to collect, largest first.
MAX_DOMINANT_KEYS = 10_000

# Expected number of sampled rows for a key at the hot key threshold; determines the sampling fraction.
_SIGHTINGS = 50


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast threshold."""
    return estimate_size_bytes(df) <= BROADCAST_BYTES


def join_offer_terms(
    df: DataFrame, portfolio: DataFrame, *columns: Column | str, how: str = "left"
) -> DataFrame:
    """Join the given portfolio columns onto `df` by offer `id`; an inner join drops unknown offers.

    Sends are skewed towards a few offers, so the portfolio is broadcast whenever it is small enough, regardless
    of the session's threshold. A larger one uses a shuffle join, relying on AQE to split skewed partitions.
    """
    offer_terms = portfolio.select("id", *columns)
    return df.join(
        broadcast(offer_terms) if is_broadcastable(portfolio) else offer_terms,
        "id",
        how,
    )


def sample_keys_with_totals(
    df: DataFrame, key: str, totals: Sequence[Column]
) -> DataFrame:
    """Return the sampled row `count` per value of the string column `key`, computing `totals` in the same pass.

    Unsampled rows are grouped under an empty-string key, so the totals across all keys cover every row.
    """
    flagged_df = df.withColumn(
        "sighted", isnotnull(key) & (rand(seed=0) < _SIGHTINGS / DOMINANT_ROWS)
    )
    sampled_key = when(col("sighted"), col(key)).otherwise("").alias(key)
    sample_counts = flagged_df.groupBy(sampled_key).agg(
        count_if("sighted").alias("count"), *totals
    )
    return sample_counts if is_broadcastable(df) else materialize(sample_counts)


def find_hot_keys(
    df: DataFrame, key: str, sample_counts: DataFrame | None = None
) -> list:
    """Return the values of `key` that are frequent enough to cause straggler tasks, estimated by sampling.

    The list only selects each row's execution path, so sampling error affects performance but not correctness.
    Sampling is skipped if `df` is small enough for a single task or `sample_counts` is given.
    """
    if is_broadcastable(df):
        return []
    if sample_counts is None:
        sampled_keys = (
            df.select(key).dropna().sample(min(_SIGHTINGS / DOMINANT_ROWS, 1.0), seed=0)
        )
        sample_counts = sampled_keys.groupBy(key).count()
    top_keys = (
        sample_counts.filter(col("count") > _SIGHTINGS)
        .orderBy(desc("count"), key)
        .limit(MAX_DOMINANT_KEYS)
    )
    return [value for value, *_ in top_keys.collect()]


def apply_with_skew_handling(
    df: DataFrame,
    key: str,
    ordinary: Route,
    skew_safe: Route,
    hot_keys: Sequence | None = None,
) -> DataFrame:
    """Apply the `skew_safe` transform to rows with hot keys, and the cheaper `ordinary` transform to the rest.

    The two transforms must produce the same results. If the number of hot keys reaches
    `MAX_DOMINANT_KEYS`, `skew_safe` is applied to all rows.
    """
    hot_keys = find_hot_keys(df, key) if hot_keys is None else hot_keys
    if not hot_keys:
        return ordinary(df)
    if len(hot_keys) >= MAX_DOMINANT_KEYS:
        return skew_safe(df)
    is_hot_key = col(key).isin(*hot_keys)
    return ordinary(df.filter(~is_hot_key | isnull(key))).unionByName(
        skew_safe(df.filter(is_hot_key))
    )


def join_dimension(
    facts: DataFrame, dimension: DataFrame, key: str, hot_keys: Sequence | None = None
) -> DataFrame:
    """Left join facts to a dimension table of any size that has at most one row per join key.

    A small dimension is broadcast in full. For a large one, only the hot key rows are broadcast, so that
    the matching facts avoid the shuffle. If `hot_keys` is not given, it is estimated by sampling the facts.
    """
    if is_broadcastable(dimension):
        return facts.join(broadcast(dimension), key, "left")
    hot_keys = find_hot_keys(facts, key) if hot_keys is None else hot_keys
    if not hot_keys:
        return facts.join(dimension, key, "left")
    is_hot_key = col(key).isin(*hot_keys)
    hot_joined = facts.filter(is_hot_key).join(
        broadcast(dimension.filter(is_hot_key)), key, "left"
    )
    return (
        facts.filter(~is_hot_key | isnull(key))
        .join(dimension, key, "left")
        .unionByName(hot_joined)
    )


def semi_join_tables(
    keys: DataFrame, tables: Sequence[DataFrame], partitions: int
) -> list[DataFrame]:
    """Semi join each table to `keys` on all columns of `keys`, whose rows must be distinct.

    A small key set is broadcast. Otherwise both sides are repartitioned into `partitions` and inner joined,
    because Spark would push a semi join below that shuffle and into every union branch, each with its own sorts.
    """
    join_keys = keys.columns
    if keys.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS:
        return [table.join(broadcast(keys), join_keys, "left_semi") for table in tables]
    return [
        table.repartition(partitions, *join_keys).join(
            keys.repartition(partitions, *join_keys), join_keys
        )
        for table in tables
    ]


def explode_copies(df: DataFrame, keys: Sequence[str], index_col: str) -> DataFrame:
    """Repeat each row `copies` times, incrementing `index_col` from its initial value.

    One row can expand to billions, so rows are first split into chunks, which are repartitioned
    by `keys` and `index_col` before being exploded.
    """
    chunks = df.withColumn("last_copy", expr(f"{index_col} + copies - 1")).withColumn(
        index_col, expr(f"explode(sequence({index_col}, last_copy, {CHUNK_ROWS}))")
    )
    row_index = expr(
        f"explode(sequence({index_col}, least({index_col} + {CHUNK_ROWS - 1}, last_copy)))"
    )
    return (
        chunks.repartition(*keys, index_col)
        .withColumn(index_col, row_index)
        .drop("copies", "last_copy")
    )
