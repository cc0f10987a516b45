"""Sample sources according to target mixture weights, with a cap on the number of epochs per source."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    create_map,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from offerlens.llm.documents import pack_rows, text_or_empty
from offerlens.llm.staging import StagingArea, stage
from offerlens.llm.text_statistics import word_count
from offerlens.operators.skew import join_dimension

# A function that adds a `weight` column to a (source, source_size) DataFrame.
type Weights = Callable[[DataFrame], DataFrame]

# Sampling hashes have 62 bits. The top 12 select a band, so only one band per source needs to be sorted.
_BAND_SHIFT = 50


def weights_by_name(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> Weights:
    """Assign weights by source name. Unlisted sources and the null source get `default_weight`."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        weight_map = create_map(
            *(
                lit(part)
                for name, weight in weights.items()
                for part in (name, float(weight))
            )
        )
        return sources_df.withColumn(
            "weight",
            coalesce(
                weight_map[col("source")].cast("double"), lit(float(default_weight))
            ),
        )

    return assign_weights


def round_robin_weights(cycle: Sequence[float]) -> Weights:
    """Assign the weights in `cycle` round-robin to the sources, sorted in code point order with nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        source_weight = lit([float(weight) for weight in cycle])[
            col("place") % len(cycle)
        ]
        return (
            _with_source_index(sources_df)
            .withColumn("weight", source_weight)
            .drop("place")
        )

    return assign_weights


@dataclass(frozen=True)
class SourceMixture:
    """A sampling plan that determines how many times each document appears in the mixture.

    `sources` has one row per source with its source_size, weight, target word count, number of full `epochs`
    and a `cutoff`. Documents whose seeded sampling hash is below the cutoff are sampled one extra time.
    """

    sources: DataFrame
    sizes: DataFrame
    seed: int

    @classmethod
    def plan(
        cls,
        documents: DataFrame,
        weights: Weights,
        budget_share: float = 1.0,
        max_epochs: float = 3.0,
        seed: int = 0,
    ) -> Self:
        """Allocate `budget_share` times the word count of `documents` (doc_id, text, source) across their sources.

        Each source's sampled word count is within half a document of its target. The result is deterministic for
        a given seed, regardless of partitioning. If the caps sum to less than the budget, so does the mixture.

        A null text counts as zero words, and null is treated as a regular source. Sources with no words or no
        positive weight are not sampled. Duplicate rows all count and are sampled together, as if they were one
        document. Empty input produces an empty mixture.
        """
        if budget_share < 0 or max_epochs <= 0:
            raise ValueError(
                "budget_share must not be negative, and max_epochs must be positive"
            )
        derived_columns = {
            "source_key": _source_key(),
            "size": word_count(text_or_empty()),
            "draw": _sampling_hash(seed),
        }
        sizes_df = stage(
            documents.select("doc_id", "source", "text")
            .withColumns(derived_columns)
            .drop("text"),
            "sizes",
        )
        with StagingArea(documents.sparkSession, "mixing") as staging:
            totals_df = sizes_df.groupBy("source_key", "source").agg(
                F.sum("size").alias("source_size")
            )
            targets_df = allocate_targets(
                staging.stage(weights(totals_df)), budget_share, max_epochs
            )
            targets_df = targets_df.withColumn(
                "epochs", floor(col("target") / greatest("source_size", lit(1)))
            )
            sources_df = targets_df.join(
                _compute_sampling_cutoffs(sizes_df, targets_df, staging),
                "source_key",
                "left",
            ).fillna({"cutoff": 0})
            return cls(stage(sources_df, "mix"), sizes_df, seed)

    def allocation(self) -> DataFrame:
        """Return doc_id, source, size, source_size, target, repeats and sampled words (`taken`) for each row."""
        df = join_dimension(
            self.sizes, self.sources.drop("source"), "source_key"
        ).withColumn("repeats", _repeat_count())
        sampled_words = (col("size") * col("repeats")).alias("taken")
        return df.select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "repeats",
            sampled_words,
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the mixture: each row of the planned documents, with all columns, once per time it is sampled."""
        df = join_dimension(
            pack_rows(
                documents, source_key=_source_key(), draw=_sampling_hash(self.seed)
            ),
            self.sources,
            "source_key",
        )
        return df.select("row", explode(array_repeat(lit(0), _repeat_count()))).select(
            "row.*"
        )


def allocate_targets(
    sources_df: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add a `target` word count to each (source_size, weight) row using capped water-filling.

    The level is the number of words per unit of weight. Each iteration clamps the sources that exceed their
    cap and redistributes the excess among the rest, until the level stops increasing.
    """
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level > cap
        remaining_budget = F.sum("source_size") * budget_share - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_level = sources_df.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources_df.withColumn("target", least(weight * level, cap))
        level = next_level


def _with_source_index(sources_df: DataFrame) -> DataFrame:
    """Add each source's zero-based index in name order as `place`.

    There may be one source per host, so rows are numbered in parallel within range partitions.
    """
    order = asc_nulls_last("source")
    partitioned_df = stage(
        sources_df.repartitionByRange(order).withColumn("range", spark_partition_id()),
        "source-ranges",
    )
    offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    offsets_df = (
        partitioned_df.groupBy("range").count().select("range", offset.alias("first"))
    )
    source_index = (
        col("first") + row_number().over(Window.partitionBy("range").orderBy(order)) - 1
    )
    return partitioned_df.join(offsets_df, "range").select(
        *sources_df.columns, source_index.alias("place")
    )


def _compute_sampling_cutoffs(
    sizes_df: DataFrame, targets_df: DataFrame, staging: StagingArea
) -> DataFrame:
    """Find the hash cutoff per source whose sample best matches the word count remaining after the full epochs."""

    def sum_preceding_words(order_column: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("source_key").orderBy(order_column)
        ) - col("size")

    band = shiftright("draw", _BAND_SHIFT)
    remainders_df = targets_df.selectExpr(
        "source_key", "target - epochs * source_size AS wanted"
    )
    cutoff_bands_df = staging.stage(
        sizes_df.groupBy("source_key", band.alias("band"))
        .agg(F.sum("size").alias("size"))
        .join(remainders_df, "source_key")
        .withColumn("wanted", col("wanted") - sum_preceding_words("band"))
        .filter("wanted > 0 AND wanted <= size")
        .drop("size")
    )
    min_excluded_hash = F.min(
        when(col("before") + col("size") / 2 > col("wanted"), col("draw"))
    )
    return (
        join_dimension(sizes_df, cutoff_bands_df, "source_key")
        .filter(band == col("band"))
        .groupBy("source_key", "band", "wanted", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn("before", sum_preceding_words("draw"))
        .groupBy("source_key")
        .agg(
            coalesce(
                min_excluded_hash, shiftleft(F.max("band") + 1, _BAND_SHIFT)
            ).alias("cutoff")
        )
    )


def _source_key() -> Column:
    return to_json(array("source"))


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 2)


def _repeat_count() -> Column:
    return (col("epochs") + (col("draw") < col("cutoff")).cast("int")).cast("int")
