"""Segment profiling reports. Reports that take `by` accept any segment column, with numeric IDs or labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    format_string,
    inline,
    lit,
    map_from_arrays,
    map_from_entries,
    row_number,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from offerlens.functions.funnel import FunnelMetrics
from offerlens.functions.numbers import Z_95, money_sum, roi_percent, round_two_decimals
from offerlens.operators.financials import COST_BASES, customer_aggregates
from offerlens.operators.quantiles import (
    unpivot_numeric,
    quantile,
    rank_values,
    value_counts,
)
from offerlens.schemas import AVERAGE_SIZES, RATES, REWARDED_TYPES
from offerlens.segmentation.encoding import unpivot_features
from offerlens.segmentation.model import SegmentModel
from offerlens.segmentation.quality import MAX_SEGMENTS
from offerlens.sources.tables import create_small_table

# Demographic, spending and reward metrics whose distribution is reported per segment.
BOX_PLOT_METRICS = (
    "age",
    "income",
    "total_amount",
    "total_rewarded",
    "total_bogo",
    "total_discount",
    "transactions_num",
    *AVERAGE_SIZES,
)

# Display labels for the gender codes in the profile feed.
GENDER_LABELS = {"F": "Female", "M": "Male", "O": "Other"}


def segment_sizes(segmented_df: DataFrame, by: str = "segments") -> DataFrame:
    """Return each segment's size, rounded percentage, caption and rank by ascending size."""
    sizes_df = segmented_df.groupBy(by).agg(count("*").alias("customers"))
    # The unpartitioned windows process only one row per segment.
    return sizes_df.withColumn(
        "percent", expr("int(rint(customers / sum(customers) OVER () * 100))")
    ).withColumns(
        {
            "caption": format_string("%d (%d%%)", "customers", "percent"),
            "position": row_number().over(Window.orderBy("customers", by)),
        }
    )


def segment_rates(
    segmented_df: DataFrame, by: str = "segments", metrics: Sequence[str] = tuple(RATES)
) -> DataFrame:
    """Compute the unweighted mean of each rate per segment, with a normal-approximation 95% confidence interval."""
    margin = Z_95 * stddev_samp("value") / sqrt(count("*"))
    return (
        unpivot_numeric(segmented_df, metrics, "metric", [by])
        .groupBy(by, "metric")
        .agg(
            count("*").alias("customers"),
            avg("value").alias("mean"),
            (avg("value") - margin).alias("ci_low"),
            (avg("value") + margin).alias("ci_high"),
        )
    )


def segment_composition(segmented_df: DataFrame, by: str = "segments") -> DataFrame:
    """Compute the share of each gender and membership year in each segment, including zero shares."""
    attributes_df = segmented_df.unpivot(
        by, ["gender", "became_member_on"], "attribute", "level"
    )
    counts_df = attributes_df.groupBy(by, "attribute", "level").count()
    # Attach the full segment list to each level, so that the level also gets a row in segments where it never occurs.
    segment_size = F.sum("count").over(Window.partitionBy("attribute", by))
    all_segments = collect_set(struct(by, "size")).over(Window.partitionBy("attribute"))
    levels_df = (
        counts_df.repartition("attribute")
        .withColumn("size", segment_size)
        .withColumn("all_segments", all_segments)
        .filter("level IS NOT NULL")
        .groupBy("attribute", "level")
        .agg(
            any_value("all_segments").alias("all_segments"),
            map_from_entries(collect_list(struct(by, "count"))).alias("counts"),
        )
    )
    gender_labels = map_from_arrays(
        lit(list(GENDER_LABELS)), lit(list(GENDER_LABELS.values()))
    )
    label = when(col("attribute") == "gender", try_element_at(gender_labels, "level"))
    customer_count = zeroifnull(try_element_at("counts", by))
    return levels_df.select("*", inline("all_segments")).select(
        by,
        "attribute",
        "level",
        coalesce(label, "level").alias("label"),
        customer_count.alias("customers"),
        (customer_count / col("size")).alias("share"),
    )


def segment_box_stats(
    segmented_df: DataFrame,
    by: str = "segments",
    metrics: Sequence[str] = BOX_PLOT_METRICS,
) -> DataFrame:
    """Compute exact quartiles, whiskers and the number of outliers beyond 1.5 * IQR per segment and metric.

    A metric with no values in a segment still gets a row, with null quartiles and whiskers.
    """
    keys = [by, "metric"]
    counts_df = value_counts(
        unpivot_numeric(segmented_df, metrics, "metric", [by]), keys
    )
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    quartiles_df = (
        rank_values(counts_df, keys)
        .groupBy(keys)
        .agg(*[quantile(q).alias(name) for name, q in quartiles.items()])
    )
    # With few segments, broadcast to avoid a skewed shuffle. With many, the shuffle is balanced and the table is large.
    if segmented_df.select(by).distinct().count() <= MAX_SEGMENTS:
        quartiles_df = broadcast(quartiles_df)
    is_inlier = (
        "value BETWEEN q1 - 1.5D * (q3 - q1) - 1e-9 AND q3 + 1.5D * (q3 - q1) + 1e-9"
    )
    stats_df = (
        counts_df.join(quartiles_df, keys)
        .groupBy(*keys, *quartiles)
        .agg(
            expr(f"least(q1, min(if({is_inlier}, value, NULL))) AS whisker_low"),
            expr(f"greatest(q3, max(if({is_inlier}, value, NULL))) AS whisker_high"),
            expr(f"sum(if({is_inlier}, 0, copies)) AS outliers"),
        )
    )
    stats_by_metric = map_from_entries(
        collect_list(struct("metric", struct(*stats_df.columns[len(keys) :])))
    )
    return (
        stats_df.groupBy(by)
        .agg(stats_by_metric.alias("boxes"))
        .withColumn("metric", explode(lit(list(metrics))))
        .withColumn("box", try_element_at("boxes", "metric"))
        .select(*keys, "box.*")
        .fillna({"outliers": 0})
    )


def segment_economics(
    segmented_df: DataFrame, costs_df: DataFrame, by: str = "segments"
) -> DataFrame:
    """Compute revenue, true and actual cost, wasted rewards and ROI per segment.

    `segmented_df` is any mapping of `person` to segment, and `costs_df` is a rollup built using `with_costs`.
    """
    joined_df = costs_df.drop(by).join(segmented_df.select("person", by), "person")
    totals_df = joined_df.groupBy(by).agg(
        count("*").alias("customers"),
        *customer_aggregates(),
        money_sum("reward_recorded").alias("actual_cost"),
        money_sum("reward_wasted").alias("reward_wasted"),
    )
    return totals_df.select(
        by,
        "customers",
        "transactions",
        "revenue",
        "true_cost",
        "actual_cost",
        "reward_wasted",
        try_divide("revenue", "transactions").alias("average_order_size"),
        *[
            roi_percent("revenue", f"{basis}_cost").alias(f"{basis}_roi")
            for basis in COST_BASES
        ],
    )


def segment_best_offers(
    segmented_df: DataFrame,
    offers: DataFrame,
    by: str = "segments",
    top: int | None = 3,
) -> DataFrame:
    """Return each segment's `top` rewarded offers by earned completions per offer received, or all if `top` is None."""
    per_person_df = (
        offers.filter(col("offer_type").isin(*REWARDED_TYPES))
        .groupBy("person", "id", "offer_type")
        .agg(*FunnelMetrics(offers).measures("received", "completed"))
    )
    rank_window = Window.partitionBy(by).orderBy(
        desc("success_rate"), desc("received"), "id"
    )
    return (
        per_person_df.join(segmented_df.select("person", by), "person")
        .groupBy(by, "id", "offer_type")
        .agg(F.sum("received").alias("received"), F.sum("completed").alias("completed"))
        .withColumn("success_rate", try_divide("completed", "received"))
        .withColumn("position", row_number().over(rank_window))
        .filter("true" if top is None else f"position <= {top}")
        .select(
            by, "position", "id", "offer_type", "received", "completed", "success_rate"
        )
    )


def centroid_table(spark: SparkSession, model: SegmentModel) -> DataFrame:
    """Return one row per feature with each segment's centroid in original units and the population mean.

    With PCA, the centroids are reconstructions and may fall outside a feature's range.
    """
    value_columns = [
        *(f"cluster_{segment_id + 1}" for segment_id in model.numbers),
        "means",
    ]
    rows = list(
        zip(model.space.names, *model.centroids(), model.space.scaler.mean, strict=True)
    )
    centroids_df = create_small_table(
        spark, rows, {"feature": "string", **dict.fromkeys(value_columns, "double")}
    )
    return centroids_df.withColumns(
        {name: round_two_decimals(name) for name in value_columns}
    )


def segment_vs_population(segmented_df: DataFrame, model: SegmentModel) -> DataFrame:
    """Compare the centroid in original units, the observed segment mean and the population mean, per segment and feature."""
    space = model.space
    rows = [
        (segment_id, *values)
        for segment_id, centroid in zip(model.numbers, model.centroids(), strict=True)
        for values in zip(space.names, centroid, space.scaler.mean, strict=True)
    ]
    schema = {
        "segments": "int",
        "feature": "string",
        "centroid": "double",
        "population_mean": "double",
    }
    keys = ["segments", "feature"]
    return (
        unpivot_features(segmented_df, space.encoder.vector(), space.names, "segments")
        .groupBy(keys)
        .agg(avg("value").alias("segment_mean"))
        .join(create_small_table(segmented_df.sparkSession, rows, schema), keys)
        .select(
            *keys,
            *[
                round_two_decimals(name).alias(name)
                for name in ("centroid", "segment_mean", "population_mean")
            ],
        )
    )
