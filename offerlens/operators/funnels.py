"""Receipt, view and completion funnels for offers and members, and reports on wasted rewards."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit

from offerlens.functions.events import funnel_event_counts, is_event
from offerlens.functions.funnel import FunnelMetrics
from offerlens.functions.numbers import count_rows, money_sum, percent, sum_if
from offerlens.operators.skew import join_offer_terms
from offerlens.operators.summaries import (
    combine_single_row_tables,
    aggregate_to_labelled_rows,
)
from offerlens.schemas import OFFER_EVENTS, RECEIVED, REWARDED_TYPES

# Maps each report row label to its offer type filter: one row per rewarded type, plus an unfiltered total.
_OFFER_TYPE_BY_LABEL = {
    **{offer_type: offer_type for offer_type in REWARDED_TYPES},
    "all": None,
}


def repeat_sends(events: DataFrame) -> DataFrame:
    """Count sends, split by whether the person received that offer once or multiple times."""
    send_counts = (
        events.filter(is_event(RECEIVED))
        .groupBy("person", "id")
        .agg(count("*").alias("sends"))
    )
    conditions = {
        "total_sends": "true",
        "sent_once": "id IS NOT NULL AND sends = 1",
        "sent_repeatedly": "id IS NOT NULL AND sends > 1",
        "sent_without_id": "id IS NULL",
    }
    return send_counts.agg(
        *[
            sum_if(expr(condition), "sends").alias(name)
            for name, condition in conditions.items()
        ]
    )


def offer_funnel(offers: DataFrame) -> DataFrame:
    """Return receipts, on-time views, recorded and attributed completions, and rewards per offer type."""
    funnel = FunnelMetrics(offers)
    return (
        offers.filter("offer_type IS NOT NULL")
        .groupBy("offer_type")
        .agg(
            *funnel.measures("received", "viewed"),
            funnel.measure("recorded").alias("completed_recorded"),
            funnel.measure("completed").alias("completed_attributed"),
            *funnel.measures("reward_attributed", "reward_wasted"),
        )
    )


def attribution_comparison(
    offers: DataFrame, latest_sends: DataFrame, portfolio: DataFrame
) -> DataFrame:
    """Compare the funnel and attributed reward per offer type under ordinal and latest-receipt attribution."""
    metrics = ("received", "viewed", "completed", "conversion_rate", "reward")

    def aggregate_funnel(rule: str, sends: DataFrame) -> DataFrame:
        funnel = FunnelMetrics(sends)
        reward = funnel.measure("reward_attributed").alias("reward")
        return (
            sends.filter("offer_type IS NOT NULL")
            .groupBy("offer_type")
            .agg(*funnel.measures("received", "viewed", "completed"), reward)
            .withColumn("conversion_rate", percent("completed", "viewed"))
            .withColumnsRenamed({name: f"{rule}_{name}" for name in metrics})
        )

    latest_totals = aggregate_funnel(
        "latest", join_offer_terms(latest_sends, portfolio, "offer_type", "reward")
    )
    return (
        aggregate_funnel("nth", offers)
        .join(latest_totals, "offer_type", "full")
        .fillna(0)
        .selectExpr(
            "offer_type",
            *[f"{rule}_{name}" for name in metrics for rule in ("nth", "latest")],
            *[
                f"latest_{name} - nth_{name} AS {name}_difference"
                for name in ("completed", "reward")
            ],
        )
    )


def rewards_by_type(offers: DataFrame) -> DataFrame:
    """Return each offer type's attributed reward and share of the total, omitting types with no attributed completion."""
    funnel = FunnelMetrics(offers)
    attributed_by_type = offers.filter("completed_after_viewing = 1").groupBy(
        "offer_type"
    )
    return attributed_by_type.agg(
        *funnel.measures("completed", "reward_attributed")
    ).withColumn(
        "reward_share",
        expr("try_divide(reward_attributed, sum(reward_attributed) OVER ())"),
    )


def completion_attribution(offers: DataFrame) -> DataFrame:
    """Count recorded, attributed and misattributed completions, per rewarded offer type and in total."""
    funnel = FunnelMetrics(offers)
    measure_by_column = {
        "recorded": "recorded",
        "attributed": "completed",
        "misattributed": "misattributed",
    }
    aggregates_by_label = {
        label: {
            column: funnel.measure(measure, offer_type)
            for column, measure in measure_by_column.items()
        }
        for label, offer_type in _OFFER_TYPE_BY_LABEL.items()
    }
    return aggregate_to_labelled_rows(offers, "offer_type", aggregates_by_label)


def misattribution_reasons(offers: DataFrame) -> DataFrame:
    """Break down misattributed completions and their wasted reward by offer type and reason."""
    reason = expr("""CASE WHEN offer_end_time IS NULL THEN 'unknown_offer'
                WHEN viewed_binary = 0 THEN 'never_viewed'
                WHEN offer_viewed_time > offer_completed_time THEN 'viewed_afterwards'
                WHEN offer_viewed_time = offer_completed_time THEN 'viewed_in_same_hour'
                ELSE 'expired' END AS reason""")
    misattributed = offers.filter(
        "completed_binary = 1 AND completed_after_viewing = 0"
    )
    return misattributed.groupBy("offer_type", reason).agg(
        *FunnelMetrics(offers).measures("misattributed", "reward_wasted")
    )


def customer_misattribution(offers: DataFrame, events: DataFrame) -> DataFrame:
    """Return the completions and rewards that were recorded but not attributed, for each person with an offer."""
    funnel = FunnelMetrics(offers)
    misattribution_measures = {
        "offers_completed_on_time": funnel.measure("on_time"),
        **{
            f"{offer_type}_completed_incorr": funnel.measure(
                "misattributed", offer_type
            )
            for offer_type in REWARDED_TYPES
        },
        "informational_incorr": funnel.measure("not_viewed", "informational"),
        **{
            f"total_{offer_type}_incorr": funnel.measure("reward_wasted", offer_type)
            for offer_type in REWARDED_TYPES
        },
    }
    reward_measures = {
        name: funnel.measure(name) for name in ("reward_attributed", "reward_wasted")
    }
    customer_totals = _with_paid_rewards(
        offers, misattribution_measures | reward_measures, events
    )
    return customer_totals.select(
        "person", *misattribution_measures, "reward_recorded", *reward_measures
    )


def wasted_rewards(offers: DataFrame, events: DataFrame) -> DataFrame:
    """Return attributed and wasted rewards, per rewarded offer type and in total.

    The 'all' row also includes the reward logged as paid to people with an offer.
    """
    funnel = FunnelMetrics(offers)
    reward_columns = ("reward_attributed", "reward_wasted")
    measures = {
        f"{label}_{name}": funnel.measure(name, offer_type)
        for label, offer_type in _OFFER_TYPE_BY_LABEL.items()
        for name in reward_columns
    }
    aggregates_by_label = {
        label: {
            "reward_recorded": (
                lit(None).cast("double") if offer_type else money_sum("reward_recorded")
            ),
            **{name: money_sum(f"{label}_{name}") for name in reward_columns},
        }
        for label, offer_type in _OFFER_TYPE_BY_LABEL.items()
    }
    return aggregate_to_labelled_rows(
        _with_paid_rewards(offers, measures, events), "offer_type", aggregates_by_label
    )


def _with_paid_rewards(
    offers: DataFrame, measures: Mapping[str, Column], events: DataFrame
) -> DataFrame:
    totals = offers.groupBy("person").agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )
    paid_rewards = (
        events.filter("rewarded IS NOT NULL")
        .groupBy("person")
        .agg(money_sum("rewarded").alias("reward_recorded"))
    )
    return totals.join(paid_rewards, "person", "left").fillna({"reward_recorded": 0})


def recorded_vs_corrected(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Compare logged receipt, view and completion counts with the member counts after attribution."""
    step_by_event = {name: name.removeprefix("offer ") for name in OFFER_EVENTS}
    recorded = events.agg(*funnel_event_counts(partial(count_rows, events)))
    corrected = customers.selectExpr(
        [
            f"coalesce(sum(offers_{step}), 0) AS offers_{step}"
            for step in step_by_event.values()
        ]
    )
    stack_args = ", ".join(
        f"'{name}', {step}, offers_{step}" for name, step in step_by_event.items()
    )
    return combine_single_row_tables(recorded, corrected).selectExpr(
        f"stack({len(step_by_event)}, {stack_args}) AS (event, recorded, corrected)"
    )


def customer_funnel(customers: DataFrame) -> DataFrame:
    """Count the members who received, viewed and completed an offer, with rates relative to all members."""
    steps = ("received", "viewed", "completed")
    return customers.agg(
        count_rows(customers).alias("customers"),
        *[
            count_rows(customers, col(f"offers_{step}") > 0).alias(step)
            for step in steps
        ],
    ).selectExpr(
        "customers",
        "received",
        "customers - received AS not_received",
        "viewed",
        "received - viewed AS not_viewed",
        "completed",
        "viewed - completed AS not_completed",
        "try_divide(viewed, customers) * 100 AS viewing_rate",
        "try_divide(completed, customers) * 100 AS rewarded_rate",
    )
