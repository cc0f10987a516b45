"""Approximate metrics from mergeable sketches, for dashboards that need one cheap pass over the event log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from offerlens.functions.events import is_offer_event, is_purchase
from offerlens.operators.skew import join_offer_terms

# 2**14 HyperLogLog registers: a standard error of 0.8%, in at most 16 kB per sketch.
_REGISTER_BITS = 14

# Accuracy for `percentile_approx`: the relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000


def approx_offer_reach(events: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Estimate the distinct people who received, viewed and completed offers, per offer, per offer type and overall.

    One sketch is built per offer and event type; the two rollup levels merge those sketches.
    """
    offer_sketches = (
        join_offer_terms(
            events.filter(is_offer_event()), portfolio, "offer_type", how="inner"
        )
        .groupBy("id", "offer_type", "event")
        .agg(
            count("*").alias("events"),
            hll_sketch_agg(xxhash64("person"), _REGISTER_BITS).alias("sketch"),
        )
    )
    return (
        offer_sketches.selectExpr(
            "*",
            "stack(3, 'offer', id, 'type', offer_type, 'all', 'all') AS (level, item)",
        )
        .groupBy("level", "item", "event")
        .agg(
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("people"),
        )
    )


def approx_spend_quantiles(
    events: DataFrame,
    spend: DataFrame,
    profiles: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Return approximate percentiles of order size, spend per person and income."""

    def estimate_percentiles(measure: str, df: DataFrame, column: str) -> DataFrame:
        values = percentile_approx(
            column, [percentile / 100 for percentile in percentiles], _RANK_ACCURACY
        )
        return df.agg(
            lit(measure).alias("measure"),
            count(column).alias("n"),
            values.alias("values"),
        )

    return (
        estimate_percentiles("order_amount", events.filter(is_purchase()), "amount")
        .unionByName(estimate_percentiles("total_amount", spend, "total_amount"))
        .unionByName(estimate_percentiles("income", profiles, "income"))
        .select(
            "measure", "n", explode(map_from_arrays(lit(list(percentiles)), "values"))
        )
        .selectExpr("measure", "key AS percentile", "n", "value")
    )
