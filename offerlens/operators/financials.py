"""Campaign revenue, cost and ROI.

The *true* cost is the total reward for attributed completions. The *actual* cost is the total reward
logged as paid, whether attributed or not.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, floor, try_divide, when

from offerlens.functions.events import HOURS_PER_DAY, funnel_event_counts, is_purchase
from offerlens.functions.numbers import to_cents, money_sum, null_to_zero, roi_percent
from offerlens.operators.customers import customer_offer_totals
from offerlens.operators.summaries import combine_single_row_tables

COST_BASES = ("true", "actual")


def customer_aggregates() -> list[Column]:
    """Return the aggregate expressions over customers for `revenue`, `transactions` and `true_cost`."""
    return [
        money_sum("total_amount").alias("revenue"),
        null_to_zero(F.sum("transactions_num")).alias("transactions"),
        money_sum("total_rewarded").alias("true_cost"),
    ]


def campaign_financials(
    profiles: DataFrame, offers: DataFrame, spend: DataFrame
) -> DataFrame:
    """Compute revenue and order size, plus cost per acquisition, revenue per order and ROI for each cost basis.

    Revenue and true cost cover members only; actual cost includes rewards paid to anyone in `spend`.
    """
    members = profiles.selectExpr("person", "true AS member").join(
        customer_offer_totals(offers), "person", "left"
    )
    member_only_columns = {
        name: when(col("member"), col(name))
        for name in ("total_amount", "transactions_num")
    }
    all_customers = members.join(spend, "person", "full").withColumns(
        member_only_columns
    )
    return _with_financial_ratios(
        all_customers.agg(
            *customer_aggregates(), money_sum("reward_recorded").alias("actual_cost")
        )
    )


def financials_from_saved_customers(
    customers: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute the `campaign_financials` metrics from a saved customer table, taking actual cost from the log."""
    actual_cost = events.agg(money_sum("rewarded").alias("actual_cost"))
    return _with_financial_ratios(
        combine_single_row_tables(customers.agg(*customer_aggregates()), actual_cost)
    )


def _with_financial_ratios(totals: DataFrame) -> DataFrame:
    order_size = try_divide("revenue", "transactions")
    cost_per_order = {
        basis: try_divide(f"{basis}_cost", "transactions") for basis in COST_BASES
    }
    return totals.withColumns(
        {
            "average_order_size": order_size,
            **{
                f"{basis}_cost_per_acquisition": cost_per_order[basis]
                for basis in COST_BASES
            },
            **{
                f"{basis}_revenue_per_order": order_size - cost_per_order[basis]
                for basis in COST_BASES
            },
            **{
                f"{basis}_roi": roi_percent("revenue", f"{basis}_cost")
                for basis in COST_BASES
            },
        }
    )


def daily_campaign_ledger(events: DataFrame) -> DataFrame:
    """Return offer activity, buyers, revenue and reward cost for each day with events, plus running totals."""
    daily_totals = events.groupBy(
        floor(col("time") / HOURS_PER_DAY).cast("int").alias("day")
    ).agg(
        *funnel_event_counts(),
        count_if(is_purchase()).alias("transactions"),
        count_distinct(when(is_purchase(), col("person"))).alias("buyers"),
        money_sum("amount").alias("revenue"),
        money_sum("rewarded").alias("reward_recorded"),
    )
    # An unpartitioned window is safe here: with one row per day, the data fits in a single task.
    day_window = Window.orderBy("day")
    return daily_totals.withColumns(
        {
            "cumulative_revenue": F.sum(to_cents("revenue")).over(day_window) / 100,
            "cumulative_reward": F.sum(to_cents("reward_recorded")).over(day_window)
            / 100,
        }
    )
