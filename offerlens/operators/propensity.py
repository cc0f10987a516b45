"""Propensity model, trained on earlier sends, for the probability that a customer views and then completes an offer."""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count_if, lit

from offerlens.functions.events import (
    funnel_event_counts,
    is_purchase,
    event_hour,
    cumulative_window,
)
from offerlens.functions.numbers import to_cents, null_to_zero
from offerlens.operators.attribution import explode_runs
from offerlens.operators.quantiles import rank_values, value_counts
from offerlens.operators.skew import join_offer_terms
from offerlens.schemas import REWARDED_TYPES
from offerlens.sources.scratch import materialize

# Offers that expired by this hour form the training set; offers sent at or after it are scored.
CUTOFF_HOUR = 480

CHANNELS = ("web", "email", "mobile", "social")

# Early histories are short, so rates are smoothed with a prior worth a few days or sends of average behaviour.
_DAYS_SQL = "(hour / 24 + 3)"
_SPEND_PER_DAY_SQL = f"(greatest(cents, 0) / 100 + 10) / {_DAYS_SQL}"
PREDICTORS = {
    "is_bogo": "offer_type = 'bogo'",
    "difficulty": "ln(1 + difficulty)",
    "reward": "ln(1 + reward)",
    "duration": "ln(1 + duration)",
    **{
        f"on_{channel}": f"array_contains(channels, '{channel}')"
        for channel in CHANNELS
    },
    "age": "age",
    "age_unknown": "age IS NULL",
    "income": "ln(income)",
    "income_unknown": "income IS NULL",
    "is_female": "gender = 'F'",
    "is_male": "gender = 'M'",
    "joined": "unix_date(became_member_on) / 365",
    "joined_unknown": "became_member_on IS NULL",
    "purchases_per_day": f"ln((purchases + 1) / {_DAYS_SQL})",
    "spend_per_day": f"ln({_SPEND_PER_DAY_SQL})",
    "chance_of_enough_spend": f"1 - exp(-{_SPEND_PER_DAY_SQL} * greatest(duration, 0) / greatest(difficulty, 1))",
    "view_share": "least((viewed + 1) / (received + 1.5), 1)",
    "completion_share": "least((completed + 1) / (received + 2), 1)",
    # Attribution is FIFO, so a response to this send is credited to an earlier unmatched send if one exists.
    "earlier_send_unviewed": "same_received > same_viewed",
    "earlier_send_uncompleted": "same_received > same_completed",
    "sent_before": "same_received > 0",
}


@dataclass(frozen=True)
class PropensityResult:
    """Scored sends, stored as runs of identical offer instances with `converted` and `probability` columns."""

    runs: DataFrame

    def scores(self) -> DataFrame:
        """Return one row per scored offer instance."""
        return explode_runs(self.runs).select(
            "person", "id_unique", "converted", "probability"
        )

    def quality(self) -> DataFrame:
        """Return a single row of evaluation metrics: example count, conversions, exact ROC AUC and Brier score."""
        predictions = self.runs.selectExpr(
            "0 AS model", "probability AS value", "converted", "copies"
        )
        positives = predictions.groupBy("value").agg(
            F.expr("sum(converted * copies) AS hits")
        )
        ranked = rank_values(
            value_counts(predictions, ["model"], col("copies")), ["model"]
        ).join(positives, "value")
        return ranked.selectExpr(
            "coalesce(sum(copies), 0) AS cases",
            "coalesce(sum(hits), 0) AS converted",
            "sum(hits * (below + copies / 2)) AS rank_sum",
            "sum(hits * pow(1 - value, 2) + (copies - hits) * pow(value, 2)) AS squared_error",
        ).selectExpr(
            "cases",
            "converted",
            "try_divide(try_divide(rank_sum, converted) - converted / 2, cases - converted) AS auc",
            "try_divide(squared_error, cases) AS brier",
        )


def build_conversion_examples(
    runs: DataFrame, events: DataFrame, profiles: DataFrame, portfolio: DataFrame
) -> DataFrame:
    """Build labelled examples from the BOGO and discount offers that members received.

    `predictors` holds point-in-time features, which use only data known before the hour of receipt.
    """
    sends = runs.filter(
        col("offer_type").isin(*REWARDED_TYPES) & (col("offer_received_time") != 0)
    )
    # Offer ids missing from the portfolio collapse to null, which bounds the rows per person and hour.
    hourly_activity = (
        join_offer_terms(events, portfolio, col("id").alias("known_id"))
        .groupBy("person", col("known_id").alias("id"), event_hour().alias("hour"))
        .agg(
            *funnel_event_counts(),
            count_if(is_purchase()).alias("purchases"),
            F.sum(to_cents("amount")).alias("cents"),
        )
    )
    # Sort sends first within each hour to avoid leakage: their features include only earlier hours.
    sort_keys = ["hour", asc_nulls_last("copies")]
    person_window = cumulative_window(Window.partitionBy("person").orderBy(sort_keys))
    person_offer_window = cumulative_window(
        Window.partitionBy("person", "id").orderBy(sort_keys)
    )
    stages = ("received", "viewed", "completed")
    running_totals = {
        **{
            name: null_to_zero(F.sum(name).over(person_window))
            for name in (*stages, "purchases", "cents")
        },
        **{
            f"same_{name}": null_to_zero(F.sum(name).over(person_offer_window))
            for name in stages
        },
    }
    predictors_sql = ", ".join(
        f"coalesce(double({expr}), 0)" for expr in PREDICTORS.values()
    )
    return (
        sends.withColumnRenamed("offer_received_time", "hour")
        .unionByName(hourly_activity, allowMissingColumns=True)
        .withColumns(running_totals)
        .filter("copies IS NOT NULL")
        .join(profiles, "person")
        .selectExpr(
            "person",
            "id",
            "ordinal",
            "copies",
            "hour",
            "offer_end_time",
            "completed_after_viewing AS converted",
            f"array({predictors_sql}) AS predictors",
        )
    )


def fit_and_score_propensity(
    examples: DataFrame, cutoff: float = CUTOFF_HOUR
) -> PropensityResult:
    """Fit a logistic regression on offers that expired by `cutoff`, and score those received at or after it.

    If the training set does not contain both classes, fall back to its Laplace-smoothed conversion rate.
    """
    examples = materialize(
        examples.filter((col("offer_end_time") <= cutoff) | (col("hour") >= cutoff))
    )
    examples = examples.withColumn("features", array_to_vector(col("predictors")))
    train_df = (
        examples.filter(col("hour") < cutoff)
        .select("features", "converted", "copies")
        .persist()
    )
    test_df = examples.filter(col("hour") >= cutoff)
    try:
        total, positives = train_df.selectExpr(
            "coalesce(sum(copies), 0)", "coalesce(sum(converted * copies), 0)"
        ).first()
        if 0 < positives < total:
            # With so few features, iteratively reweighted least squares needs far fewer passes than L-BFGS.
            regression = GeneralizedLinearRegression(
                family="binomial",
                labelCol="converted",
                weightCol="copies",
                regParam=1e-4,
                tol=1e-3,
            )
            # Round to six decimals to mask floating-point noise in the coefficients caused by summation order.
            scored_df = (
                regression.fit(train_df)
                .transform(test_df)
                .withColumn("probability", F.round("prediction", 6))
            )
        else:
            scored_df = test_df.withColumn(
                "probability", lit((positives + 1) / (total + 2))
            )
    finally:
        train_df.unpersist()
    return PropensityResult(
        scored_df.select(
            "person", "id", "ordinal", "copies", "converted", "probability"
        )
    )
