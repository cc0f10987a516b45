"""Bloom filters and filter cascades that are built by aggregation and probed by column expressions."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_repeat,
    bitmap_construct_agg,
    bool_and,
    col,
    decode,
    exists,
    explode,
    expr,
    forall,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    transform,
    when,
    xxhash64,
)

from offerlens.llm.staging import StagingArea

# A filter is embedded in the plan of every query that probes it. This limit fits about 20 million keys.
MAX_FILTER_BYTES = 32 * 2**20

# Size of the bitmaps produced by Spark's `bitmap_construct_agg`.
_BLOCK_BYTES = 4096


@dataclass(frozen=True)
class BloomFilter:
    """A bitmap for approximate membership tests, with occasional false positives but no false negatives."""

    bits: bytes
    probes: int
    seed: int

    @classmethod
    def of(
        cls,
        keys_df: DataFrame,
        num_keys: int,
        false_positive_rate: float,
        seed: int = 0,
    ) -> Self:
        """Build a filter from the single column of `keys_df`, sized for `num_keys` keys."""
        num_probes = max(1, round(-math.log2(false_positive_rate)))
        num_words = math.ceil(num_keys * num_probes / math.log(2) / 64) + 1
        if num_words * 8 > MAX_FILTER_BYTES:
            raise ValueError(
                f"A Bloom filter of {num_keys} keys would take more than {MAX_FILTER_BYTES} bytes"
            )
        positions = _bit_positions(
            xxhash64(keys_df[0]), num_probes, seed, num_words * 64
        )
        blocks_df = (
            keys_df.select(explode(positions).alias("place"))
            .groupBy(expr(f"place div {8 * _BLOCK_BYTES}"))
            .agg(bitmap_construct_agg(col("place") % (8 * _BLOCK_BYTES)))
        )
        blocks = dict(blocks_df.collect())
        empty_block = bytes(_BLOCK_BYTES)
        bits = b"".join(
            blocks.get(index, empty_block)
            for index in range(math.ceil(num_words * 8 / _BLOCK_BYTES))
        )
        return cls(bits[: num_words * 8], num_probes, seed)

    def might_contain(self, key: Column) -> Column:
        """Return false if the key is definitely absent; never null. The key's type must match the inserted keys."""
        positions = _bit_positions(
            xxhash64(key), self.probes, self.seed, len(self.bits) * 8
        )

        def is_bit_set(bits: Column, pos: Column) -> Column:
            byte = substring(bits, shiftright(pos, 3).cast("int") + 1, 1)
            return (
                getbit(F.ascii(decode(byte, "ISO-8859-1")), (pos % 8).cast("int")) == 1
            )

        # The session retains plan strings, which print a binary literal in full unless it is wrapped in an array.
        return exists(
            array(lit(self.bits)),
            lambda bits: forall(positions, lambda pos: is_bit_set(bits, pos)),
        )


def _bit_positions(
    key_hash: Column, num_probes: int, seed: int, num_bits: int
) -> Column:
    return transform(
        array_repeat(key_hash, num_probes),
        lambda value, probe_index: pmod(
            xxhash64(value, lit(seed), probe_index), lit(num_bits)
        ),
    )


@dataclass(frozen=True)
class BloomCascade:
    """Exact membership tests for keys in a known universe (Larisch et al., "CRLite", 2017).

    The first level stores the members, the second the non-members that are false positives of the first, the
    third the members that are false positives of the second, and so on until a level has no false positives.
    A key is a member if the first level that rejects it stores non-members.
    """

    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(cls, members_df: DataFrame, universe_df: DataFrame) -> Self:
        """Build a cascade separating `members_df` from the rest of `universe_df`. Both have one column; keys may repeat."""
        members_df = members_df.toDF("key")
        universe_df = universe_df.toDF("key")
        num_keys = members_df.count()
        if not num_keys:
            return cls(())
        # At this rate, false positives do not outnumber the members, regardless of the universe size.
        universe_size = universe_df.agg(approx_count_distinct("key")).first()[0]
        levels = [
            BloomFilter.of(
                members_df, num_keys, num_keys / max(universe_size, 4 * num_keys)
            )
        ]
        with StagingArea(members_df.sparkSession, "cascade") as staging:
            candidates_df = universe_df.filter(levels[0].might_contain(col("key")))
            include_df, exclude_df = (
                staging.stage(_subtract_keys(candidates_df, members_df)),
                members_df,
            )
            while num_keys := include_df.count():
                levels.append(
                    BloomFilter.of(include_df, num_keys, 1 / 8, seed=len(levels))
                )
                include_df, exclude_df = (
                    staging.stage(
                        exclude_df.filter(levels[-1].might_contain(col("key")))
                    ),
                    include_df,
                )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Return whether the key is a member. Keys outside the universe may produce false positives."""
        is_member = lit(len(self.levels) % 2 == 1)
        for depth, level in reversed(list(enumerate(self.levels))):
            is_member = when(level.might_contain(key), is_member).otherwise(
                depth % 2 == 1
            )
        return is_member


def _subtract_keys(keys_df: DataFrame, exclude_df: DataFrame) -> DataFrame:
    tagged_df = keys_df.withColumn("wanted", lit(True)).union(
        exclude_df.withColumn("wanted", lit(False))
    )
    return (
        tagged_df.groupBy("key")
        .agg(bool_and("wanted").alias("wanted"))
        .filter("wanted")
        .select("key")
    )
