"""Targeting jobs: score offer propensity, backtest segments and plan the next campaign."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    expr,
    isnotnull,
    sort_array,
    struct,
    try_divide,
)

from offerlens.functions.funnel import FunnelMetrics
from offerlens.functions.numbers import percent
from offerlens.operators import propensity
from offerlens.operators.skew import join_dimension, join_offer_terms
from offerlens.plans.campaign import Campaign
from offerlens.plans.modelling import refine_audiences
from offerlens.segmentation.audiences import label_customers
from offerlens.segmentation.reports import segment_best_offers
from offerlens.sources.scratch import materialize
from offerlens.sources.tables import write_table, write_tables

log = logging.getLogger(__name__)


def score_propensity(
    campaign: Campaign, output: str, cutoff: float = propensity.CUTOFF_HOUR
) -> DataFrame:
    """Train on offers closed by hour `cutoff`, then save and return scores for offers sent at or after it.

    Also writes ranking quality metrics to `output`, computed on the scored offers, which are held out from training.
    """
    examples = propensity.build_conversion_examples(
        campaign.runs, campaign.events, campaign.profiles, campaign.portfolio
    )
    result = propensity.fit_and_score_propensity(examples, cutoff)
    saved_tables = write_tables(
        {"propensity_scores": result.scores(), "propensity_quality": result.quality()},
        output,
    )
    log.info("Ranking quality: %s", saved_tables["propensity_quality"].first())
    return saved_tables["propensity_scores"]


def backtest_segments(
    campaign: Campaign, output: str, cutoff: float = propensity.CUTOFF_HOUR
) -> DataFrame:
    """Fit and save segments on events before hour `cutoff`, then save and return their holdout response metrics.

    For each segment and offer type, `lift` is the segment's earned completions per send divided by the overall rate.
    """
    train_campaign = Campaign(
        campaign.portfolio,
        campaign.member_profile,
        campaign.transcript.filter(col("time") < cutoff),
    )
    member_segments = _build_member_segments(train_campaign, output)
    segment_columns = ("segments", "segments_labeled")
    stages = ("received", "viewed", "completed")
    holdout_runs = campaign.runs.filter(
        isnotnull("offer_type") & (col("offer_received_time") >= cutoff)
    )
    offer_type_window = Window.partitionBy("offer_type")
    baseline_rate = F.sum("completed").over(offer_type_window) / F.sum("received").over(
        offer_type_window
    )
    validation = (
        holdout_runs.groupBy("person", "offer_type")
        .agg(*FunnelMetrics(holdout_runs).measures(*stages))
        .join(member_segments, "person")
        .groupBy(*segment_columns, "offer_type")
        .agg(*[F.sum(stage).alias(stage) for stage in stages])
        .join(
            member_segments.groupBy("segments").agg(count("*").alias("customers")),
            "segments",
        )
        .select(*segment_columns, "offer_type", "customers", *stages)
        .withColumn("response_rate", percent("viewed", "received"))
        .withColumn("conversion_rate", percent("completed", "viewed"))
        .withColumn(
            "lift", try_divide(col("completed") / col("received"), baseline_rate)
        )
    )
    return write_table(validation, output, "segment_validation")


def plan_next_campaign(campaign: Campaign, output: str) -> DataFrame:
    """Assign each member their segment's best-converting offer of a matching type, skipping offers they have open.

    Disinterested segments get no offer. Saves and returns the plan. Also writes the segments, their candidate offers,
    a send list per offer and a per-offer forecast of recipients, completions and reward to `output`.
    """
    campaign = campaign.attributed_once()
    member_segments = _build_member_segments(campaign, output)
    matches_segment = (
        "contains(segments_labeled, offer_type) OR endswith(segments_labeled, 'mixed')"
    )
    candidate_struct = struct(
        "position",
        col("id").alias("offer_id"),
        "offer_type",
        "success_rate",
        "expected_reward",
    )
    candidates = (
        join_offer_terms(
            segment_best_offers(member_segments, campaign.runs, top=None),
            campaign.portfolio,
            "reward",
        )
        .join(member_segments.drop("person").distinct(), "segments")
        .filter(matches_segment)
        .withColumn("expected_reward", col("success_rate") * col("reward"))
        .groupBy("segments")
        .agg(sort_array(collect_list(candidate_struct)).alias("candidates"))
    )
    is_unexpired = col("offer_end_time") > campaign.events.agg(F.max("time")).scalar()
    open_offers = campaign.runs.filter(
        "offer_received_time > 0 AND completed_binary = 0"
    ).filter(is_unexpired)
    first_eligible_offer = "get(filter(candidates, c -> open IS NULL OR NOT array_contains(open, c.offer_id)), 0)"
    plan = (
        join_dimension(
            member_segments,
            write_table(candidates, output, "segment_candidates"),
            "segments",
        )
        .join(
            open_offers.groupBy("person").agg(collect_set("id").alias("open")),
            "person",
            "left",
        )
        .withColumn("next", expr(first_eligible_offer))
        .select("person", "segments", "segments_labeled", "next.*")
    )
    plan = write_table(plan.drop("position"), output, "next_offers")

    sends = plan.filter("offer_id IS NOT NULL")
    write_table(
        sends.select("person", "offer_id"),
        output,
        "send_lists",
        partition_by=["offer_id"],
    )
    forecast = sends.groupBy("offer_id").agg(
        count("*").alias("recipients"),
        F.sum("success_rate").alias("expected_completions"),
        F.sum("expected_reward").alias("expected_reward"),
    )
    write_table(forecast, output, "offer_forecast")
    return plan


def _build_member_segments(campaign: Campaign, output: str) -> DataFrame:
    conversion_rates = materialize(
        refine_audiences(campaign).customers.select(
            "person", "segments", "bogo_cvr", "discount_cvr"
        )
    )
    return write_table(
        label_customers(conversion_rates).drop("bogo_cvr", "discount_cvr"),
        output,
        "member_segments",
    )
