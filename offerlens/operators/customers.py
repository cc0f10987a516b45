"""Aggregate offers and purchases to one row per customer, and derive customer features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count_if, year

from offerlens import schemas
from offerlens.functions.events import is_offer_event, is_purchase
from offerlens.functions.funnel import FunnelMetrics
from offerlens.functions.numbers import (
    money_sum,
    percent,
    safe_divide,
    round_two_decimals,
)

SPEND_SCHEMA = {
    "person": "string",
    "total_amount": "double",
    "transactions_num": "bigint",
    "reward_recorded": "double",
}


def spend_aggregates() -> list[Column]:
    """Return the aggregate expressions over events for `total_amount`, `transactions_num` and `reward_recorded`."""
    return [
        money_sum("amount").alias("total_amount"),
        count_if(is_purchase()).alias("transactions_num"),
        money_sum("rewarded").alias("reward_recorded"),
    ]


def customer_spend(events: DataFrame) -> DataFrame:
    """Return total spend, transaction count and rewards paid for each person in the log."""
    return events.groupBy("person").agg(*spend_aggregates())


def merge_customer_spend(spend: DataFrame) -> DataFrame:
    """Merge the `customer_spend` results of several batches into one row per person."""
    return spend.groupBy("person").agg(
        money_sum("total_amount").alias("total_amount"),
        F.sum("transactions_num").alias("transactions_num"),
        money_sum("reward_recorded").alias("reward_recorded"),
    )


def customer_offer_totals(offers: DataFrame) -> DataFrame:
    """Return funnel counts and attributed rewards, overall and by offer type, for each person with an offer."""
    funnel = FunnelMetrics(offers)
    offer_type_by_prefix = {"offers": None} | {
        offer_type: offer_type for offer_type in schemas.OFFER_TYPES
    }
    counts = [
        funnel.measure(step, offer_type).alias(f"{prefix}_{step}")
        for prefix, offer_type in offer_type_by_prefix.items()
        for step in ("received", "viewed", "completed")
        if f"{prefix}_{step}" in schemas.CUSTOMER_ROLLUP_SCHEMA
    ]
    return offers.groupBy("person").agg(
        *counts,
        *[
            funnel.measure("reward_attributed", offer_type).alias(f"total_{offer_type}")
            for offer_type in schemas.REWARDED_TYPES
        ],
        funnel.measure("reward_attributed").alias("total_rewarded"),
        *funnel.measures("reward_wasted"),
    )


def customer_rollup(
    profiles: DataFrame, offers: DataFrame, spend: DataFrame, with_costs: bool = False
) -> DataFrame:
    """Return one row per member with profile, spend, and funnel counts and attributed rewards by offer type.

    "Viewed" means viewed before expiry and "completed" means completed after such a view. Members
    without activity get zeros, and people without a profile are excluded. `with_costs` adds the reward
    actually paid (`reward_recorded`) and the unattributed reward (`reward_wasted`).
    """
    columns = [
        *schemas.CUSTOMER_ROLLUP_SCHEMA,
        *(("reward_recorded", "reward_wasted") if with_costs else ()),
    ]
    return (
        profiles.join(customer_offer_totals(offers), "person", "left")
        .join(spend, "person", "left")
        .selectExpr(
            [
                (
                    name
                    if name in schemas.PROFILES_SCHEMA
                    else f"coalesce({name}, 0) AS {name}"
                )
                for name in columns
            ]
        )
    )


def customer_features(rollup: DataFrame) -> DataFrame:
    """Add average sizes and percentage rates to the rollup, and replace the join date with its year.

    A response rate (`_rr`) is viewed / received; a conversion rate (`_cvr`) is completed / viewed.
    """
    return rollup.withColumns(
        {
            "became_member_on": year("became_member_on").cast("string"),
            **{
                name: round_two_decimals(safe_divide(*operands))
                for name, operands in schemas.AVERAGE_SIZES.items()
            },
            **{
                name: round_two_decimals(percent(*operands))
                for name, operands in schemas.RATES.items()
            },
        }
    )


def customer_rate_fractions(offers: DataFrame) -> DataFrame:
    """Return response and conversion rates as unrounded fractions for each person with an offer."""
    rates = [
        safe_divide(*operands).alias(name) for name, operands in schemas.RATES.items()
    ]
    return customer_offer_totals(offers).select("person", *rates)


def customers_without_offers(events: DataFrame) -> DataFrame:
    """Return the people who appear in the log but have no offer instance."""
    offer_flags = events.groupBy("person").agg(
        bool_or(is_offer_event()).alias("has_offer")
    )
    return offer_flags.filter("NOT has_offer").select("person")
