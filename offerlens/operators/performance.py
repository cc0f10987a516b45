"""Funnel metrics by offer, channel and demographic segment, and response latency by offer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
)

from offerlens.functions.funnel import FunnelMetrics
from offerlens.functions.numbers import money_sum, percent
from offerlens.operators.quantiles import quantile, rank_values, value_counts

_FUNNEL_STAGES = ("received", "viewed", "completed")


def _funnel_rates() -> list[Column]:
    return [
        percent("viewed", "received").alias("response_rate"),
        percent("completed", "viewed").alias("conversion_rate"),
    ]


def offer_performance(offers: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Return reach, funnel counts, rates and rewards for every portfolio offer, including those never sent."""
    reward_cols = ("reward_attributed", "reward_wasted")
    totals = offers.groupBy("id").agg(
        count_distinct("person").alias("people"),
        *FunnelMetrics(offers).measures(*_FUNNEL_STAGES, *reward_cols),
    )
    offer_metrics = (
        portfolio.select("id", "offer_type").join(totals, "id", "left").fillna(0)
    )
    return offer_metrics.select(
        "id", "offer_type", "people", *_FUNNEL_STAGES, *_funnel_rates(), *reward_cols
    )


def channel_performance(offers: DataFrame) -> DataFrame:
    """Return funnel counts and rates per channel and offer type. An offer counts once for each of its channels."""
    channel_mix_totals = offers.groupBy("offer_type", "channels").agg(
        *FunnelMetrics(offers).measures(*_FUNNEL_STAGES)
    )
    return (
        channel_mix_totals.withColumn(
            "channel", explode(array_distinct(array_compact("channels")))
        )
        .groupBy("channel", "offer_type")
        .agg(*[F.sum(stage).alias(stage) for stage in _FUNNEL_STAGES])
        .select("*", *_funnel_rates())
    )


def demographic_response(customers: DataFrame) -> DataFrame:
    """Return funnel metrics and revenue by gender, age decade and membership year, with all subtotals.

    Missing values are labelled 'unknown', and dimensions rolled up in a subtotal are labelled 'all'.
    """
    dimensions = {
        "gender": "gender",
        "age_decade": "string(floor(age / 10) * 10)",
        "member_year": "became_member_on",
    }
    group_keys = [
        F.expr(f"coalesce({expr}, 'unknown') AS {name}")
        for name, expr in dimensions.items()
    ]
    segment_totals = customers.groupBy(group_keys).agg(
        count("*").alias("customers"),
        *[F.sum(f"offers_{stage}").alias(stage) for stage in _FUNNEL_STAGES],
        money_sum("total_amount").alias("revenue"),
    )
    # The cube expands its input eightfold, so run it on pre-aggregated segments rather than customer rows.
    subtotals = segment_totals.cube(*dimensions).agg(
        *[F.sum(name).alias(name) for name in ("customers", *_FUNNEL_STAGES)],
        money_sum("revenue").alias("revenue"),
    )
    return subtotals.fillna("all", subset=list(dimensions)).select(
        "*", *_funnel_rates()
    )


def response_latency(offers: DataFrame) -> DataFrame:
    """Summarize, per offer, the hours from receipt to on-time view and from view to attributed completion."""
    latencies = offers.select(
        "id",
        FunnelMetrics(offers).copies.alias("instances"),
        F.expr(
            """if(viewed_on_time = 1 AND 0 < offer_received_time AND offer_received_time <= offer_viewed_time,
                  offer_viewed_time - offer_received_time, NULL) AS view"""
        ),
        F.expr(
            "if(completed_after_viewing = 1, offer_completed_time - offer_viewed_time, NULL) AS completion"
        ),
    ).unpivot(["id", "instances"], ["view", "completion"], "stage", "value")
    group_keys = ["id", "stage"]
    counts = value_counts(
        latencies.filter("value IS NOT NULL"), group_keys, weight=col("instances")
    )
    return (
        rank_values(counts, group_keys)
        .groupBy(group_keys)
        .agg(
            F.max("n").alias("n"),
            F.max("mean").alias("mean_hours"),
            quantile(0.5).alias("median_hours"),
            quantile(0.9).alias("p90_hours"),
        )
    )
