"""Match purchases to the offers that were active at the time of purchase.

Joining a person's purchases to their offers would be a many-to-many join. Both operators instead union
hourly totals and offer boundaries into one timeline per person and scan it with a cumulative window.
The size of a timeline depends on the number of hours and portfolio offers, not on the number of events.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    lit,
)

from offerlens.functions.events import is_purchase, event_hour, cumulative_window
from offerlens.functions.numbers import to_cents, null_to_zero, sum_if
from offerlens.operators.attribution import explode_runs


def _hourly_purchases(events: DataFrame) -> DataFrame:
    return (
        events.filter(is_purchase())
        .groupBy("person", event_hour().alias("hour"))
        .agg(count("*").alias("purchases"), F.sum(to_cents("amount")).alias("cents"))
    )


def _cumulative_person_window(tiebreaker: Column) -> WindowSpec:
    return cumulative_window(Window.partitionBy("person").orderBy("hour", tiebreaker))


def offer_window_spend(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Return each person's spend during the validity window of each portfolio offer they received.

    The window runs from receipt (inclusive) to expiry (exclusive). `reached_difficulty` can be
    reconciled against `completed_on_time`, which comes from the event log.
    """
    run_cols = ["person", "id", "ordinal", "copies", "difficulty", "completed_on_time"]
    boundaries = runs.filter(
        "offer_received_time != 0 AND offer_end_time IS NOT NULL"
    ).selectExpr(
        *run_cols,
        "stack(2, offer_received_time, -1, greatest(offer_end_time, offer_received_time), 1) AS (hour, sign)",
    )
    prior_hours_window = _cumulative_person_window(asc_nulls_last("sign"))
    # Spend in an offer window is the cumulative spend before its end minus that before its start.
    totals = (
        boundaries.unionByName(_hourly_purchases(events), allowMissingColumns=True)
        .withColumns(
            {
                name: F.sum(name).over(prior_hours_window)
                for name in ("purchases", "cents")
            }
        )
        .filter("sign IS NOT NULL")
        .groupBy(run_cols)
        .agg(
            null_to_zero(expr("sum(sign * purchases)")).alias("purchases"),
            (null_to_zero(expr("sum(sign * cents)")) / 100).alias("spend"),
        )
    )
    return explode_runs(totals).selectExpr(
        "person",
        "id_unique",
        "purchases",
        "spend",
        "spend >= difficulty AS reached_difficulty",
        "completed_on_time",
    )


def influenced_revenue(offers: DataFrame, events: DataFrame) -> DataFrame:
    """Split each buyer's purchases into influenced (made while a viewed offer was still active) and other."""
    views = (
        offers.filter("viewed_on_time = 1")
        .groupBy("person", col("offer_viewed_time").alias("hour"))
        .agg(F.max("offer_end_time").alias("open_until"))
    )
    # A view takes effect from the next hour, so it sorts after purchases in the same hour.
    latest_expiry = F.max("open_until").over(
        _cumulative_person_window(asc_nulls_first("open_until"))
    )
    purchases = (
        _hourly_purchases(events)
        .unionByName(views, allowMissingColumns=True)
        .withColumn("influenced", coalesce(col("hour") < latest_expiry, lit(False)))
        .filter("purchases IS NOT NULL")
    )
    conditions = {"influenced": col("influenced"), "other": ~col("influenced")}
    return purchases.groupBy("person").agg(
        *[
            sum_if(condition, "purchases").alias(f"{label}_purchases")
            for label, condition in conditions.items()
        ],
        *[
            (sum_if(condition, "cents") / 100).alias(f"{label}_amount")
            for label, condition in conditions.items()
        ],
    )
